"""City and station statistics over valid readings.

Every statistic here is an aggregation with a partial (map-side) stage, so a
station that sends a third of all rows is reduced to one partial row per
task before any shuffle. Ranking and arg-max steps run on the already
aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airstats.functions.time import (hour_index, hour_of_week, in_period, utc_day,
                                     utc_hour)
from airstats.functions.text import two_decimals
from airstats.operators.joins import broadcast_if_small
from airstats.operators.readings import READING_COLUMNS


def hourly_profile(city_rows: DataFrame) -> DataFrame:
    """Mean and count per city, code and UTC hour of day, pooling days and stations."""
    return (city_rows
            .groupBy("city_id", "param", utc_hour("from_ts").alias("hour"))
            .agg(F.avg("value").alias("hour_avg"), F.count(F.lit(1)).alias("n")))


def hourly_profile_of_totals(totals: DataFrame, membership: DataFrame) -> DataFrame:
    """The same from stored sums and the pairs of city and listed station."""
    return (totals.join(broadcast_if_small(membership), "station_id").groupBy("city_id", "param", "hour")
            .agg((F.sum("total") / F.sum("n")).alias("hour_avg"), F.sum("n").alias("n")))


def city_averages(profile: DataFrame) -> DataFrame:
    """Unweighted mean of each city's hour-of-day means, and how many hours had data.

    This weighs every hour of the day alike, so a city is not ranked by when
    its stations happened to report most.
    """
    return (profile.groupBy("city_id", "param")
            .agg(F.avg("hour_avg").alias("avg_value"),
                 F.count(F.lit(1)).cast("int").alias("hours")))


def top_cities(averages: DataFrame, k: int = 10) -> DataFrame:
    """The k cities with the highest average, ties by city id, ranked from 1."""
    top = averages.orderBy(F.desc("avg_value"), "city_id").limit(k)
    # The window below sees at most k rows.
    return top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("avg_value"), "city_id")).cast("int"))


def peak_hours(profile: DataFrame) -> DataFrame:
    """Per city and code, the hour of day with the highest mean (ties: lowest hour)."""
    best = F.max(F.struct(F.col("hour_avg"), (-F.col("hour")).alias("neg_hour")))
    return (profile.groupBy("city_id", "param").agg(best.alias("b"))
            .select("city_id", "param", (-F.col("b.neg_hour")).cast("int").alias("hour"),
                    F.col("b.hour_avg").alias("hour_avg")))


def city_report(averages: DataFrame, cities: DataFrame, parameters: DataFrame,
                k: int = 10) -> DataFrame:
    """Top cities with display name, catalogue limit and a ``name - avg`` line."""
    top = top_cities(averages, k)
    return (top.join(cities.select("city_id", "name"), "city_id", "left")
            .join(F.broadcast(parameters.select("param", "limit_value")), "param", "left")
            .select("rank", "city_id", "name", "param", "limit_value", "avg_value",
                    F.concat(F.col("name"), F.lit(" - "), two_decimals(F.col("avg_value")))
                    .alias("line"))
            .orderBy("rank"))


def peak_hour_report(profile: DataFrame, cities: DataFrame, parameters: DataFrame) -> DataFrame:
    """Peak hour per city and code with an ``H:00 - mean`` line (hour not padded)."""
    peaks = peak_hours(profile)
    return (peaks.join(broadcast_if_small(cities.select("city_id", "name")), "city_id", "left")
            .join(F.broadcast(parameters.select("param", "limit_value")), "param", "left")
            .select("city_id", "name", "param", "limit_value", "hour", "hour_avg",
                    F.concat(F.col("hour").cast("string"), F.lit(":00 - "),
                             two_decimals(F.col("hour_avg"))).alias("line")))


def city_reading_counts(city_rows: DataFrame, cities: DataFrame) -> DataFrame:
    """Readings per catalogue city over every code; 0 when it has none."""
    counts = city_rows.groupBy("city_id").agg(F.count(F.lit(1)).alias("n"))
    return (cities.select("city_id").join(counts, "city_id", "left")
            .select("city_id", F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def hour_of_week_profile(city_rows: DataFrame) -> DataFrame:
    """Mean and count per city, code and UTC hour of the week (0 = Monday 00h)."""
    return (city_rows.groupBy("city_id", "param", hour_of_week("from_ts").alias("how"))
            .agg(F.avg("value").alias("mean_value"), F.count(F.lit(1)).alias("n")))


def daily_station_stats(rows: DataFrame) -> DataFrame:
    """Count, min, max and mean per station, code and UTC day."""
    return (rows.groupBy("station_id", "param", utc_day("from_ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("min_value"),
                 F.max("value").alias("max_value"), F.avg("value").alias("mean_value")))


def city_daily_ranking(city_rows: DataFrame, param: str = "PM10") -> DataFrame:
    """Per UTC day, cities by plain mean of one code, dense-ranked highest first."""
    daily = (city_rows.where(F.col("param") == param)
             .groupBy(utc_day("from_ts").alias("day"), "city_id")
             .agg(F.avg("value").alias("mean_value"), F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("day").orderBy(F.desc("mean_value"))
    return daily.withColumn("rank", F.dense_rank().over(w).cast("int"))


def province_rollup(city_rows: DataFrame, cities: DataFrame, param: str = "PM10") -> DataFrame:
    """Count and mean of one code per city, per province and for the whole network."""
    base = (city_rows.where(F.col("param") == param)
            .join(broadcast_if_small(cities.select("city_id", "province_id")), "city_id"))
    g = F.grouping_id()
    return (base.rollup("province_id", "city_id")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean_value"),
                 g.alias("g"))
            .select(F.when(F.col("g") == 0, "city").when(F.col("g") == 1, "province")
                    .otherwise("all").alias("level"),
                    "province_id", "city_id", "n", "mean_value"))


# Bands of value / limit used by the histogram, lower bound inclusive.
LIMIT_BANDS = [("below_0", None, 0.0), ("0_50", 0.0, 0.5), ("50_100", 0.5, 1.0),
               ("100_150", 1.0, 1.5), ("150_200", 1.5, 2.0), ("over_200", 2.0, None)]


def limit_band(fraction: F.Column) -> F.Column:
    expr = None
    for name, lo, hi in LIMIT_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (fraction >= lo)
        if hi is not None:
            cond = cond & (fraction < hi)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr


def value_histogram(city_rows: DataFrame, cities: DataFrame, parameters: DataFrame) -> DataFrame:
    """Readings of limited codes per province and band of the limit."""
    limited = parameters.where(F.col("limit_value").isNotNull()).select("param", "limit_value")
    base = (city_rows.join(F.broadcast(limited), "param")
            .join(broadcast_if_small(cities.select("city_id", "province_id")), "city_id"))
    return (base.groupBy("province_id", "param",
                         limit_band(F.col("value") / F.col("limit_value")).alias("band"))
            .agg(F.count(F.lit(1)).alias("n")))


def with_limits(rows: DataFrame, parameters: DataFrame, mode: str = "all") -> DataFrame:
    """Readings with their catalogue entry; ``mode`` 'all', 'pollutants' or 'limited'."""
    if mode not in ("all", "pollutants", "limited"):
        raise ValueError(f"mode must be 'all', 'pollutants' or 'limited', not {mode!r}")
    cat = F.broadcast(parameters.select("param", "label", "limit_value", "is_pollutant"))
    out = rows.select(*READING_COLUMNS).join(cat, "param", "left")
    if mode == "pollutants":
        out = out.where(F.col("is_pollutant"))
    elif mode == "limited":
        out = out.where(F.col("limit_value").isNotNull())
    return out.select(*READING_COLUMNS, "label", "limit_value", "is_pollutant",
                      (F.col("value") >= F.col("limit_value")).alias("exceeds"))


def exceedance_hours(rows: DataFrame, parameters: DataFrame) -> DataFrame:
    """Per station, limited code and day: hours and readings at or above the limit."""
    limited = F.broadcast(parameters.where(F.col("limit_value").isNotNull())
                          .select("param", "limit_value"))
    hourly = (rows.join(limited, "param")
              .groupBy("station_id", "param", hour_index("from_ts").alias("h"))
              .agg(F.max("value").alias("hmax"),
                   F.sum((F.col("value") >= F.col("limit_value")).cast("long")).alias("ex"),
                   F.first("limit_value").alias("limit_value"),
                   F.min("from_ts").alias("t")))
    return (hourly.groupBy("station_id", "param", utc_day("t").alias("day"))
            .agg(F.sum((F.col("ex") > 0).cast("int")).cast("int").alias("exceed_hours"),
                 F.sum("ex").cast("long").alias("exceed_readings"),
                 F.max("hmax").alias("max_value")))


def latest_readings(rows: DataFrame) -> DataFrame:
    """Per station and code the reading with the latest start; ties: greatest value."""
    last = F.max(F.struct("from_ts", "value"))
    return (rows.groupBy("station_id", "param").agg(last.alias("r"))
            .select("station_id", "param", "r.from_ts", "r.value"))


def latest_conditions(rows: DataFrame, parameters: DataFrame) -> DataFrame:
    """Latest reading per station and code with its limit and percent of limit."""
    cat = F.broadcast(parameters.select("param", "limit_value"))
    return (latest_readings(rows).join(cat, "param", "left")
            .select("station_id", "param", "from_ts", "value", "limit_value",
                    (F.col("value") / F.col("limit_value") * 100).alias("pct_of_limit")))


def peak_readings(rows: DataFrame, a=None, b=None) -> DataFrame:
    """Per station and code the whole reading with the highest value.

    Ties go to the earliest start, then the earliest end. With bounds, only
    readings starting in ``[a, b]`` compete; ``a > b`` raises ``ValueError``.
    """
    if a is not None or b is not None:
        rows = rows.where(in_period("from_ts", a, b))
    best = F.min(F.struct((-F.col("value")).alias("neg"), "from_ts", "till_ts"))
    return (rows.groupBy("station_id", "param").agg(best.alias("p"))
            .select("station_id", "param", "p.from_ts", "p.till_ts",
                    (-F.col("p.neg")).alias("value")))


def high_water_marks(starts: DataFrame) -> DataFrame:
    """Per station the latest stored interval start."""
    return starts.groupBy("station_id").agg(F.max("from_ts").alias("latest_from_ts"))


def exceedance_days(rows: DataFrame, parameters: DataFrame) -> DataFrame:
    """Per station, limited code and UTC year: days whose daily mean reached the
    limit, out of the days with data (the figure air-quality rules cap per year)."""
    limited = F.broadcast(parameters.where(F.col("limit_value").isNotNull())
                          .select("param", "limit_value"))
    daily = (rows.join(limited, "param")
             .groupBy("station_id", "param", "limit_value", utc_day("from_ts").alias("day"))
             .agg(F.avg("value").alias("daily_mean")))
    return (daily.groupBy("station_id", "param", F.year("day").alias("year"))
            .agg(F.sum((F.col("daily_mean") >= F.col("limit_value")).cast("int"))
                 .cast("int").alias("exceed_days"),
                 F.count(F.lit(1)).cast("int").alias("days_with_data"),
                 F.max("daily_mean").alias("max_daily_mean")))


def city_exceedance_days(rows: DataFrame, members: DataFrame, parameters: DataFrame) -> DataFrame:
    """Per city and UTC year: days on which a listed station's daily mean reached the limit.

    ``rows`` are readings of one code, ``members`` the (city_id, station_id)
    pairs. The join with them sees one row per station and day. A mean that
    only rounding keeps below the limit reaches it.
    """
    limited = F.broadcast(parameters.where(F.col("limit_value").isNotNull()).select("param", "limit_value"))
    daily = (rows.join(limited, "param")
             .groupBy("station_id", "limit_value", utc_day("from_ts").alias("day"))
             .agg(F.avg("value").alias("mean")))
    reached = F.col("mean") >= F.col("limit_value") - F.abs("limit_value") * 1e-9
    per_day = daily.join(members, "station_id").groupBy("city_id", "day").agg(F.bool_or(reached).alias("reached"))
    return (per_day.groupBy("city_id", F.year("day").alias("year"))
            .agg(F.count_if("reached").alias("exceed_days"), F.count("*").alias("data_days")))
