"""Keeping the stored city lists current as station-list responses land.

Per micro-batch the newest well-formed response of each city is compared with
the response already applied for that city (kept in a small table of one
row per city); only newer ones rewrite their city's partition, so a late,
older response never overrides a newer list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airstats import schemas
from airstats.operators import ingest as ig
from airstats.plans.ingest import newest_lists
from airstats.sources import payloads as pl
from airstats.sources import store
from airstats.sources.store import read_or_empty
from airstats.sources.workspace import stored
from airstats.streaming.common import file_stream, run_available

APPLIED = T.StructType([T.StructField("city_id", T.StringType()),
                        T.StructField("fetched_at", T.TimestampType()),
                        T.StructField("landed_at", T.TimestampType()),
                        T.StructField("body", T.StringType())])


def _newer(a: str, b: str) -> F.Column:
    """Response ``a`` wins over ``b``: later fetch, then later landing, then smaller body."""
    fa, fb = F.col(f"{a}_fetched"), F.col(f"{b}_fetched")
    la, lb = F.col(f"{a}_landed"), F.col(f"{b}_landed")
    ba, bb = F.col(f"{a}_body"), F.col(f"{b}_body")
    return (fa > fb) | ((fa == fb) & ((la > lb) | ((la == lb) & (ba < bb))))


def _prefixed(df: DataFrame, p: str) -> DataFrame:
    return df.select("city_id", F.col("fetched_at").alias(f"{p}_fetched"),
                     F.col("landed_at").alias(f"{p}_landed"), F.col("body").alias(f"{p}_body"))


def refresh_stations_stream(spark: SparkSession, landing_dir: str, cities: DataFrame,
                            store_dir: str, applied_dir: str, checkpoint_dir: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply landed station-list responses to the station store; returns the lists."""
    stream = (file_stream(spark, landing_dir, schemas.PAYLOADS, max_files_per_trigger)
              .where(F.col("kind") == "stations"))
    city_ids = cities.select("city_id")

    def handle(batch: DataFrame, batch_id: int) -> None:
        resp = pl.parse_stations_body(
            pl.distinct_payloads(batch).join(
                F.broadcast(city_ids.withColumnRenamed("city_id", "source_key")),
                "source_key", "left_semi"))
        newest = (ig.newest_per_key(resp.where(F.col("is_array")), "source_key")
                  .select(F.col("source_key").alias("city_id"), "fetched_at", "landed_at", "body"))
        applied = read_or_empty(spark, applied_dir, APPLIED)
        wins = stored(_prefixed(newest, "n").join(_prefixed(applied, "a"), "city_id", "left")
                .where(F.col("a_fetched").isNull() | _newer("n", "a"))
                .select("city_id", F.col("n_fetched").alias("fetched_at"),
                        F.col("n_landed").alias("landed_at"), F.col("n_body").alias("body"))
                )
        if wins.limit(1).count() == 0:
            return
        as_payloads = wins.select(F.lit("stations").alias("kind"),
                                  F.col("city_id").alias("source_key"), "fetched_at",
                                  "landed_at", "body")
        rows, cleared = newest_lists(as_payloads, cities)
        store.overwrite_station_cities(spark, stored(rows), stored(cleared), store_dir)
        merged = stored(applied.join(wins.select("city_id"), "city_id", "left_anti")
                  .unionByName(wins))
        merged.write.mode("overwrite").parquet(applied_dir)

    run_available(stream, handle, checkpoint_dir)
    return store.read_station_store(spark, store_dir)
