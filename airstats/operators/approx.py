"""One-pass approximate statistics for dashboards over the full history.

All three use mergeable sketches or counters with a map-side stage, so the
hot station's rows never travel to a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstats.functions.time import utc_day

# Sketch accuracy for percentiles: relative rank error is 1 / accuracy.
PERCENTILE_ACCURACY = 10_000


def city_percentiles(city_rows: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile per city and code, with exact n."""
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return (city_rows.groupBy("city_id", "param")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("city_id", "param", "n", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def distinct_stations_per_day(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct reporting stations per UTC day and code (HyperLogLog++)."""
    return (rows.groupBy(utc_day("from_ts").alias("day"), "param")
            .agg(F.approx_count_distinct("station_id", rsd).alias("n_stations")))


def top_stations(rows: DataFrame, k: int = 20) -> DataFrame:
    """The k stations with the most readings.

    Counting per station is a hash aggregation with map-side combining, so it
    is one pass over the history and one small shuffle of partial counts; the
    counts are then exact, which satisfies any error bound, and the top k is
    taken without a global sort.
    """
    return (rows.groupBy("station_id").agg(F.count(F.lit(1)).alias("est_count"))
            .orderBy(F.desc("est_count"), "station_id").limit(k))
