"""Typing, validating and scoping stored readings.

A reading is *valid* when both interval times are strict instants and its
value is neither null nor NaN. Statistics use valid readings of *listed*
stations, those held by at least one city list; readings of other stations
are kept in the store but left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstats.functions.time import clock_hour, parse_instant, utc_day, utc_hour
from airstats.operators.joins import broadcast_if_small

READING_COLUMNS = ["station_id", "from_ts", "till_ts", "param", "value"]


def parsed_once(**times: str) -> F.Column:
    """The instants written in text columns, as columns to filter on.

    A filter on a plain column moves below it and would parse every time a
    second time; it stays above ``inline``.
    """
    return F.inline(F.array(F.struct(*[parse_instant(c).alias(name) for name, c in times.items()])))


def value_is_usable(value) -> F.Column:
    return value.isNotNull() & ~F.isnan(value)


def typed_readings(readings: DataFrame) -> DataFrame:
    """Every stored row with parsed instants, the UTC hour and a validity flag.

    No row is dropped: unparseable times give null instants and
    ``is_valid = false``. The stored ``hour`` column is returned as
    ``stored_hour`` but never used.
    """
    from_ts = parse_instant("from_datetime")
    till_ts = parse_instant("till_datetime")
    return (readings
            .select("station_id", "from_datetime",
                    from_ts.alias("from_ts"), till_ts.alias("till_ts"),
                    "param", "value", F.col("hour").alias("stored_hour"))
            .select("station_id", "from_datetime", "from_ts", "till_ts", "param", "value",
                    utc_hour("from_ts").alias("hour"), "stored_hour",
                    (F.col("from_ts").isNotNull() & F.col("till_ts").isNotNull()
                     & value_is_usable(F.col("value"))).alias("is_valid")))


def is_typed(readings: DataFrame) -> bool:
    """True for the typed store (parsed instants), false for raw stored rows."""
    return "from_ts" in readings.columns


def within_days(readings: DataFrame, a=None, b=None) -> DataFrame:
    """On the typed store, keep only the day partitions that ``[a, b]`` can touch;
    raw rows are returned unchanged (their days are known only after parsing)."""
    from airstats.functions.time import check_period

    lo, hi = check_period(a, b)
    if "day" not in readings.columns:
        return readings
    if lo is not None:
        readings = readings.where(F.col("day") >= F.lit(lo.date()))
    if hi is not None:
        readings = readings.where(F.col("day") <= F.lit(hi.date()))
    return readings


def valid_readings(readings: DataFrame) -> DataFrame:
    """Valid stored readings, typed: station_id, from_ts, till_ts, param, value.

    The typed store holds valid rows only and is returned as it is.
    """
    if is_typed(readings):
        return readings.select(*READING_COLUMNS)
    return (readings
            .where(F.col("value").isNotNull() & ~F.isnan("value"))
            .select("station_id", parsed_once(from_ts="from_datetime", till_ts="till_datetime"),
                    "param", "value")
            .where(F.col("from_ts").isNotNull() & F.col("till_ts").isNotNull()))


def stored_starts(readings: DataFrame) -> DataFrame:
    """station_id and from_ts of every stored row whose start parses, any value."""
    if is_typed(readings):
        return readings.select("station_id", "from_ts")
    return (readings.select("station_id", parsed_once(from_ts="from_datetime"))
            .where(F.col("from_ts").isNotNull()))


def membership(city_stations: DataFrame) -> DataFrame:
    """Distinct (city_id, station_id) pairs: which cities list which stations."""
    return city_stations.select("city_id", "station_id").distinct()


def listed_station_ids(city_stations: DataFrame) -> DataFrame:
    """Distinct station ids held by at least one city list."""
    return city_stations.select("station_id").distinct()


def only_listed(df: DataFrame, city_stations: DataFrame) -> DataFrame:
    """Rows of ``df`` whose station is listed; each row once however many lists."""
    return df.join(broadcast_if_small(listed_station_ids(city_stations), bound=city_stations),
                   "station_id", "left_semi")


def listed_readings(readings: DataFrame, city_stations: DataFrame) -> DataFrame:
    """Valid readings of listed stations."""
    return only_listed(valid_readings(readings), city_stations)


def scan_readings(readings: DataFrame, city_stations: DataFrame) -> DataFrame:
    """Valid readings of listed stations with the UTC hour and day of their start."""
    return (listed_readings(readings, city_stations)
            .withColumn("hour", utc_hour("from_ts"))
            .withColumn("day", utc_day("from_ts")))


def city_readings(readings: DataFrame, city_stations: DataFrame) -> DataFrame:
    """Valid readings of each city's listed stations, once per city holding them.

    Membership is by list, not by address: a station listed by two cities
    contributes its readings to both. Repeated readings stay repeated.
    """
    return (valid_readings(readings)
            .join(broadcast_if_small(membership(city_stations), bound=city_stations),
                  "station_id")
            .select("city_id", *READING_COLUMNS))


def with_clock_hour(df: DataFrame, name: str = "hour_ts") -> DataFrame:
    return df.withColumn(name, clock_hour("from_ts"))
