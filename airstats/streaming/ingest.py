"""The readings refresh as a continuous job over the payload landing zone.

Each micro-batch parses its responses and takes them per station in landing
order (ties by fetch time). A value is appended if it starts strictly later
than everything the station had before its response landed. What that was is
kept in a table of marks: the latest start of every response taken in, with
its landing and fetch time, so the order of landing decides and not the
micro-batch that a response came in. A response found in that table again
writes nothing. There is no watermark, so a response counts however late its
file arrives.

A micro-batch records its marks before it appends rows. If it was stopped in
between and runs again, the rows that the store got the first time are left
out. Rejects name their response and are recorded once for each.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstats import schemas
from airstats.operators import ingest as ig
from airstats.functions.time import utc_day
from airstats.plans.ingest import STORE_COLUMNS, history_marks, stored_marks
from airstats.sources import payloads as pl
from airstats.sources import store
from airstats.sources.workspace import stored
from airstats.streaming.common import file_stream, run_available

LANDING_ORDER = ("landed_at", "fetched_at")


def ingest_readings_stream(spark: SparkSession, landing_dir: str, history: DataFrame | None,
                           store_dir: str, rejects_dir: str, checkpoint_dir: str,
                           max_files_per_trigger: int | None = None,
                           marks_dir: str | None = None) -> DataFrame:
    """Process all landed payloads into the readings store; returns the store.

    ``history`` and the store's own rows set the stations' first marks when the
    stream starts for the first time; later runs only read the marks in
    ``marks_dir`` (by default beside the store), so nothing else should load
    responses into the store then.
    """
    payloads = (file_stream(spark, landing_dir, schemas.PAYLOADS, max_files_per_trigger)
                .where(F.col("kind") == "readings"))
    marks_dir = marks_dir or store_dir.rstrip("/") + "_marks"
    stream = hashlib.sha256(checkpoint_dir.encode()).hexdigest()[:12]

    def record(marks: DataFrame, batch: str) -> None:
        marks.write.mode("overwrite").parquet(os.path.join(marks_dir, f"batch={batch}"))

    if not store.exists(spark, os.path.join(marks_dir, "batch=before")):
        before = stored_marks(spark, history_marks(history), store_dir)
        never = [F.lit(None).cast("timestamp").alias(c) for c in LANDING_ORDER]
        record(before.select("station_id", *never, F.lit(None).cast("string").alias("response"),
                             F.col("latest_from_ts").alias("from_ts")), "before")

    def handle(batch: DataFrame, batch_id: int) -> None:
        name = f"{stream}-{batch_id}"
        again = store.exists(spark, os.path.join(marks_dir, f"batch={name}"))
        cands = pl.candidates(pl.readings_responses(batch), also=("response",)).persist()
        first = cands.where(F.col("reason").isNull()).agg(F.min("from_ts")).first()[0]
        if first is not None:
            # Marks before the first start of the batch cannot hold back any of its values.
            known = store.read_or_empty(spark, marks_dir, schemas.STREAM_MARKS).where(
                (F.col("from_ts") >= F.lit(first)) & (F.col("batch") != name))
            new = stored(cands.where(F.col("reason").isNull()).join(known.select("response"), "response", "left_anti"))
            before = known.where(F.col("landed_at").isNull()).select("station_id", F.col("from_ts").alias("latest_from_ts"))
            earlier = known.where(F.col("landed_at").isNotNull()).select("station_id", *LANDING_ORDER, "from_ts")
            written = stored(store.to_store_rows(ig.rows_to_write(new, before, LANDING_ORDER, earlier)))
            if again:
                held = store.read_readings_store(spark, store_dir).where(F.col("day") >= utc_day(F.lit(first)))
                written = stored(written.exceptAll(held.select(*written.columns)))
            record(new.groupBy("station_id", *LANDING_ORDER, "response").agg(F.max("from_ts").alias("from_ts")), name)
            store.append_readings(written, store_dir)
        store.append_rejects(spark, pl.response_rejects(batch).unionByName(pl.value_rejects(cands)), rejects_dir)
        cands.unpersist()

    run_available(payloads, handle, checkpoint_dir)
    return store.read_readings_store(spark, store_dir).select(*STORE_COLUMNS)
