"""The ranked statistics screen: stations whose peak reached a limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airstats.functions.text import round_half_up
from airstats.operators.aggregates import peak_readings
from airstats.operators.joins import broadcast_if_small


def listing_addresses(city_stations: DataFrame) -> DataFrame:
    """Per station the address of its listing row with the smallest city id, then
    the smallest street and number (nulls last)."""
    best = F.min(F.struct("city_id", F.col("street").isNull().alias("s0"), "street",
                          F.col("number").isNull().alias("n0"), "number", "address_city"))
    return (city_stations.groupBy("station_id").agg(best.alias("a"))
            .select("station_id", "a.address_city", "a.street", "a.number"))


def exceedance_report(rows: DataFrame, city_stations: DataFrame, parameters: DataFrame,
                      param: str = "PM10", a=None, b=None, k: int = 10) -> DataFrame:
    """The k stations whose peak of ``param`` in ``[a, b]`` reached its limit.

    Stations without an address city are left out. ``pct_of_limit`` cuts the
    peak to an integer first, as the screen always did; ``pct_of_limit_exact``
    does not.
    """
    lim = parameters.where((F.col("param") == param) & F.col("limit_value").isNotNull()) \
                    .select("param", "limit_value")
    peaks = peak_readings(rows.where(F.col("param") == param), a, b)
    hits = (peaks.join(F.broadcast(lim), "param")
            .where(F.col("value") >= F.col("limit_value"))
            .join(broadcast_if_small(listing_addresses(city_stations)), "station_id")
            .where(F.col("address_city").isNotNull()))
    top = hits.orderBy(F.desc("value"), "station_id").limit(k)
    pct = F.col("value").cast("long") / F.col("limit_value") * 100
    return (top.withColumn("rank", F.row_number().over(
                Window.orderBy(F.desc("value"), "station_id")).cast("int"))
            .select("rank", "station_id", "param", "limit_value",
                    F.concat(F.col("address_city"), F.lit(" - "),
                             F.col("station_id").cast("string")).alias("label"),
                    "street",
                    F.when(F.col("street").isNotNull(), F.col("number")).alias("number"),
                    F.col("value").alias("peak_value"), F.col("from_ts").alias("peak_from_ts"),
                    round_half_up(pct, 2).alias("pct_of_limit"),
                    round_half_up(F.col("value") / F.col("limit_value") * 100, 2)
                    .alias("pct_of_limit_exact"))
            .orderBy("rank"))


def require_limit(parameters: DataFrame, param: str) -> None:
    """Raise ``ValueError`` unless ``param`` is catalogued with a limit."""
    n = parameters.where((F.col("param") == param) & F.col("limit_value").isNotNull()).count()
    if n == 0:
        raise ValueError(f"parameter {param!r} has no limit in the catalogue")
