"""Stored sums per UTC day, station, code and hour, from which the hourly reports follow without a scan of history.

They are a Parquet table partitioned by day. New readings change only the days
they fall on, and only their own sums are computed. Naming the table in the
session setting ``airstats.totals.store`` makes the hourly profile, the city
averages and the reports on them read it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstats import schemas
from airstats.functions.time import utc_day, utc_hour
from airstats.plans import ingest
from airstats.plans.common_sql import VALID_READINGS_SQL
from airstats.sources import store
from airstats.sources.tables import Tables
from airstats.sources.workspace import fresh_folder, stored

KEY = ["station_id", "param", "hour"]


def sums_of(readings: DataFrame) -> DataFrame:
    """The sums of valid readings."""
    return (readings.groupBy(utc_day("from_ts").alias("day"), "station_id", "param", utc_hour("from_ts").alias("hour"))
            .agg(F.count("*").alias("n"), F.sum("value").alias("total"), F.max("value").alias("peak_value"),
                 F.max("from_ts").alias("last_from_ts"))).select(*schemas.HOUR_TOTALS.names)


def combined(sums: DataFrame, by: list[str]) -> DataFrame:
    """Sums of sums."""
    return sums.groupBy(*by).agg(F.sum("n").alias("n"), F.sum("total").alias("total"), F.max("peak_value").alias("peak_value"),
                                 F.max("last_from_ts").alias("last_from_ts"))


def _write(sums: DataFrame, path: str, partitions: str) -> None:
    # Stored first: dealing rows out by range reads them twice, and the write may replace what they are read from.
    (stored(sums).repartitionByRange("day", "station_id").sortWithinPartitions("day", "param", "station_id")
     .write.mode("overwrite").option("partitionOverwriteMode", partitions).partitionBy("day").parquet(path))


def add_readings(spark: SparkSession, readings: DataFrame, path: str) -> None:
    """Count readings new to the store in the totals at ``path``; other days' files stay as they are."""
    new = stored(sums_of(readings))
    days = new.select("day").distinct()
    old = store.read_or_empty(spark, path, schemas.HOUR_TOTALS).join(F.broadcast(days), "day", "left_semi")  # at most a row per calendar day
    merged = combined(old.select(*new.columns).union(new), ["day", *KEY])
    _write(merged, path, "dynamic")


def refresh_totals(spark: SparkSession, tables_dir: str, totals_dir: str | None = None, store_dir: str | None = None,
                   rejects_dir: str | None = None) -> DataFrame:
    """Ingest landed responses and bring the totals up to date; returns them per station, code and hour of day.

    A store and totals that do not exist yet start with the valid stored
    readings. If a run stops after it stored readings and before it counted
    them, remove the totals: the next run counts the whole store.
    """
    t = Tables(spark, tables_dir)
    totals_dir = totals_dir or fresh_folder(spark, "totals")
    store_dir = ingest.open_store(spark, t, store_dir)
    if not store.exists(spark, totals_dir):
        _write(sums_of(store.read_readings_store(spark, store_dir)), totals_dir, "static")
    written = ingest.load_responses(spark, t.payloads, ingest.history_marks(t.raw_readings), store_dir,
                                    rejects_dir or fresh_folder(spark, "payload-rejects"))
    add_readings(spark, written, totals_dir)
    return combined(store.read_or_empty(spark, totals_dir, schemas.HOUR_TOTALS), KEY)


REFRESH_TOTALS_SQL = f"""
SELECT station_id, param, CAST(hour(from_ts) AS INTEGER) AS hour, count(*) AS n, sum(value) AS total, max(value) AS peak_value,
       max(from_ts) AS last_from_ts
FROM (SELECT station_id, param, from_ts, value FROM ({VALID_READINGS_SQL}) v
      UNION ALL SELECT station_id, param, from_ts, value FROM ({ingest.INGEST_READINGS_SQL}) w) r
GROUP BY ALL
"""
