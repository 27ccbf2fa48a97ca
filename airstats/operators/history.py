"""Slowly changing history (type 2) of station attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airstats.sources.store import read_or_empty
from airstats.sources.workspace import stored

ATTRIBUTES = ["latitude", "longitude", "address_city", "country", "street", "number"]

VERSIONS = T.StructType([
    T.StructField("station_id", T.LongType()), T.StructField("valid_from", T.TimestampType()),
    T.StructField("valid_to", T.TimestampType()), T.StructField("is_current", T.BooleanType()),
    T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType()),
    T.StructField("address_city", T.StringType()), T.StructField("country", T.StringType()),
    T.StructField("street", T.StringType()), T.StructField("number", T.StringType()),
])


def _order() -> list[F.Column]:
    # Equal instants with different attributes: smaller attribute tuple first, nulls first.
    return [F.col("observed_at")] + [F.col(a).asc_nulls_first() for a in ATTRIBUTES]


def observations_to_versions(obs: DataFrame) -> DataFrame:
    """Collapse time-ordered observations (station_id, observed_at, attributes) into
    versions with validity intervals."""
    w = Window.partitionBy("station_id").orderBy(*_order())
    attrs = F.struct(*ATTRIBUTES)
    starts = (obs.withColumn("prev", F.lag(attrs).over(w))
              .where(F.col("prev").isNull() | ~F.col("prev").eqNullSafe(attrs)))
    w2 = Window.partitionBy("station_id").orderBy(*_order())
    nxt = F.lead("observed_at").over(w2)
    return starts.select("station_id", F.col("observed_at").alias("valid_from"),
                         nxt.alias("valid_to"), nxt.isNull().alias("is_current"), *ATTRIBUTES)


# Hash buckets of the history table; a merge rewrites only the buckets of
# stations with new observations.
HISTORY_BUCKETS = 64


def _bucket() -> F.Column:
    return F.pmod(F.xxhash64("station_id"), F.lit(HISTORY_BUCKETS)).cast("int")


def merge_observations(spark: SparkSession, observations: DataFrame, history_dir: str) -> DataFrame:
    """Add observations (station_id, observed_at, attributes) to the stored history;
    returns the versions that all stored observations give.

    The store keeps every distinct observation, so the versions are the same
    whatever order observations arrive in. It is partitioned by a hash bucket
    of the station id, and only the buckets of observed stations are read and
    rewritten (dynamic partition overwrite).
    """
    columns = ["station_id", "observed_at", *ATTRIBUTES]
    kept = T.StructType([T.StructField("observed_at", T.TimestampType()) if f.name == "valid_from" else f
                         for f in VERSIONS.fields if f.name not in ("valid_to", "is_current")]
                        + [T.StructField("bucket", T.IntegerType())])
    new = observations.select(*columns).withColumn("bucket", _bucket())
    touched = F.broadcast(new.select("bucket").distinct())  # HISTORY_BUCKETS rows at most
    old = read_or_empty(spark, history_dir, kept).join(touched, "bucket", "left_semi")
    merged = stored(old.select(*columns, "bucket").unionByName(new).distinct())
    (merged.repartition("bucket").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(history_dir))
    return observations_to_versions(spark.read.schema(kept).parquet(history_dir).drop("bucket"))
