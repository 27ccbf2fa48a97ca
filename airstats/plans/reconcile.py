"""Brings the readings store in line with every response that ever landed.

An ingest only looks ahead of a station's high-water mark, so the store keeps
holes, values that the service corrected later, and repeated rows. This job mends
all three and leaves one row per station, interval and code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airstats.operators import readings as rd
from airstats.plans.common_sql import VALID_READINGS_SQL
from airstats.plans.ingest import RESPONSE_VALUES_SQL, STORE_COLUMNS, open_store
from airstats.sources import payloads as pl
from airstats.sources import store
from airstats.sources.tables import Tables
from airstats.sources.workspace import fresh_folder

#: What one row of the reconciled store stands for.
KEY = ["station_id", "from_ts", "till_ts", "param"]


def landed_values(payloads: DataFrame) -> DataFrame:
    """Every value of the readings responses, with ``preference`` among responses fetched and landed together.

    Of such responses the one with the smaller body counts.
    """
    # Dealt by time first, so that finding copies and ties needs no further shuffle of the bodies.
    dealt = payloads.where(F.col("kind") == "readings").repartition("fetched_at", "landed_at")
    together = Window.partitionBy("fetched_at", "landed_at", "station_id").orderBy(F.desc("body"))
    return pl.candidates(pl.readings_responses(dealt).withColumn("preference", F.dense_rank().over(together)), also=("preference", "response"))


def reconciled(stored_rows: DataFrame, values: DataFrame) -> DataFrame:
    """One row per key of valid ``stored_rows`` and ``values``, and whether the store ``differs`` from it.

    The value is that of the response fetched last, or else the greatest stored one.
    """
    old = stored_rows.select(*KEY, F.col("value").alias("old"), F.lit(None).cast("struct<fetched_at:timestamp,landed_at:timestamp,preference:int,value:double>").alias("new"))
    new = values.where(F.col("reason").isNull()).select(
        *KEY, F.lit(None).cast("double").alias("old"), F.struct("fetched_at", "landed_at", "preference", "value").alias("new"))
    merged = old.union(new).groupBy(*KEY).agg(F.count("old").alias("copies"), F.max("old").alias("old"), F.max("new").alias("new"))
    value = F.when(F.col("new").isNotNull(), F.col("new.value")).otherwise(F.col("old"))
    return merged.select(*KEY, value.alias("value"), ((F.col("copies") != 1) | (value != F.col("old"))).alias("differs"))


def stored_row_rejects(raw: DataFrame) -> DataFrame:
    """Stored rows that cannot be typed, in the layout of the rejected responses."""
    from_ts, till_ts = rd.parse_instant("from_datetime"), rd.parse_instant("till_datetime")
    reason = (F.when(from_ts.isNull() | till_ts.isNull(), "bad_time").when(F.col("value").isNull(), "null_value")
              .when(F.isnan("value"), "nan_value"))
    everything = F.to_json(F.struct("station_id", "from_datetime", "till_datetime", "param", "value"))
    return raw.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        F.lit("stored").alias("kind"), F.col("station_id").cast("string").alias("source_key"), F.lit(None).cast("timestamp").alias("fetched_at"),
        "reason", "from_datetime", "param", "value", F.md5(everything).alias("response"))


def reconcile_readings(spark: SparkSession, tables_dir: str, store_dir: str | None = None,
                       rejects_dir: str | None = None) -> DataFrame:
    """The whole readings store after taking over what all landed responses say.

    Only partitions of the store in which something changes are rewritten, so a
    second run writes nothing. Invalid stored rows, responses and values are
    kept once in the rejects table. A store that does not exist yet starts with
    the valid stored readings.
    """
    t = Tables(spark, tables_dir)
    store_dir, rejects_dir = open_store(spark, t, store_dir), rejects_dir or fresh_folder(spark, "reading-rejects")
    values = landed_values(t.payloads).persist()
    store.rewrite_changed(spark, reconciled(store.read_readings_store(spark, store_dir), values), store_dir)
    rejects = pl.response_rejects(t.payloads.where(F.col("kind") == "readings")).unionByName(pl.value_rejects(values))
    store.append_rejects(spark, rejects.unionByName(stored_row_rejects(t.raw_readings)), rejects_dir)
    values.unpersist()
    return store.read_readings_store(spark, store_dir).select(*STORE_COLUMNS)


# Reference SQL (DuckDB) for the reconciled store.
RECONCILE_READINGS_SQL = f"""
WITH landed AS (
  SELECT station_id, from_ts, till_ts, param, value,
         row_number() OVER (PARTITION BY station_id, from_ts, till_ts, param
                            ORDER BY fetched_at DESC NULLS LAST, landed_at DESC NULLS LAST, body, value DESC) AS place
  FROM ({RESPONSE_VALUES_SQL}) c
  WHERE from_ts IS NOT NULL AND till_ts IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)),
held AS (SELECT station_id, from_ts, till_ts, param, max(value) AS value FROM ({VALID_READINGS_SQL}) v GROUP BY ALL),
whole AS (
  SELECT station_id, from_ts, till_ts, param, value FROM landed WHERE place = 1
  UNION ALL
  SELECT * FROM held h WHERE NOT EXISTS (
    SELECT 1 FROM landed l WHERE l.station_id IS NOT DISTINCT FROM h.station_id AND l.from_ts = h.from_ts
                             AND l.till_ts = h.till_ts AND l.param IS NOT DISTINCT FROM h.param))
SELECT *, CAST(from_ts AS DATE) AS day FROM whole
"""
