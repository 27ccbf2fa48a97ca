"""Data-quality audits of the stored readings and robust outlier scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstats.operators.joins import broadcast_if_small
from airstats.operators.readings import value_is_usable
from airstats.sources.payloads import trimmed_key
from airstats.sources.workspace import stored


def repeated_readings(valid: DataFrame) -> DataFrame:
    """(station, start, code) combinations stored more than once, with their spread.

    ``n_values`` tells exact repeats (1) from corrections with another value.
    """
    return (valid.groupBy("station_id", "from_ts", "param")
            .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("value").alias("n_values"),
                 F.min("value").alias("min_value"), F.max("value").alias("max_value"))
            .where(F.col("n") >= 2))


def unknown_codes(valid: DataFrame, parameters: DataFrame) -> DataFrame:
    """Codes absent from the catalogue, with counts and the code they most likely mean."""
    codes = parameters.select("param")
    unknown = valid.join(F.broadcast(codes), "param", "left_anti")
    per = unknown.groupBy("param").agg(F.count(F.lit(1)).alias("n"),
                                       F.count_distinct("station_id").alias("n_stations"))
    suggest = F.broadcast(codes.select(F.col("param").alias("suggested")))
    return (per.join(suggest, F.upper(trimmed_key("param")) == F.col("suggested"), "left")
            .select("param", "n", "n_stations", "suggested"))


def orphan_readings(typed: DataFrame, city_stations: DataFrame) -> DataFrame:
    """Per unlisted station: stored rows, valid rows and the span of valid starts."""
    listed = broadcast_if_small(city_stations.select("station_id").distinct())
    orphans = typed.join(listed, "station_id", "left_anti")
    valid_start = F.when(F.col("is_valid"), F.col("from_ts"))
    return (orphans.groupBy("station_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.sum(F.col("is_valid").cast("long")).alias("n_valid"),
                 F.min(valid_start).alias("first_from_ts"),
                 F.max(valid_start).alias("last_from_ts")))


def hour_drift(typed: DataFrame) -> DataFrame:
    """Rows whose stored hour disagrees with the UTC hour of their parsed start."""
    return (typed.where(F.col("stored_hour").isNotNull() & F.col("from_ts").isNotNull()
                        & (F.col("stored_hour") != F.col("hour")))
            .select("station_id", "from_ts", "param", "stored_hour",
                    F.col("hour").alias("utc_hour")))


# Scale factor that makes the median absolute deviation estimate the standard
# deviation of normally distributed values.
MAD_TO_SIGMA = 1.4826


def robust_outliers(valid: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Readings whose distance to their station's median exceeds ``threshold`` scaled MADs.

    Both medians are exact and come from the number of readings per station,
    code and value, so the readings are scanned twice: to count and to score.
    """
    keys = ["station_id", "param"]
    counts = stored(valid.groupBy(*keys, "value").count())
    medians = counts.groupBy(*keys).agg(F.percentile("value", 0.5, F.col("count")).alias("median"))
    dev = F.abs(F.col("value") - F.col("median"))
    levels = (counts.join(medians, keys).groupBy(*keys, "median")
              .agg(F.percentile(dev, 0.5, F.col("count")).alias("mad")).where("mad > 0"))
    scored = valid.join(levels, keys).withColumn("score", dev / (F.lit(MAD_TO_SIGMA) * F.col("mad")))
    return (scored.where(F.col("score") > threshold)
            .select("station_id", "param", "from_ts", "value", "median", "mad", "score"))


def usable(value: F.Column) -> F.Column:
    return value_is_usable(value)
