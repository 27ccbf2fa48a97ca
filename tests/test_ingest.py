"""Loading jobs: results against reference SQL, plus the store laws
(reruns add nothing, kept plus quarantined rows are the stored rows)."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from airstats.plans import collector as co
from airstats.sources import store
from tests.compare import same_bag, spark_rows
from tests.conftest import data_dir


def test_store_files_follow_volume_not_tasks_times_days(spark, scratch_dir):
    from airstats.operators import readings as rd

    rows = rd.valid_readings(spark.read.parquet(os.path.join(data_dir("sf0.01"), "readings.parquet")))
    st = os.path.join(scratch_dir, "store")
    store.overwrite_readings(rows.repartition(16), st)
    days = [d for d in os.listdir(st) if d.startswith("day=")]
    files = sum(f.endswith(".parquet") for d in days for f in os.listdir(os.path.join(st, d)))
    assert files <= len(days) + 16


def test_station_history_does_not_depend_on_the_order_of_merges(spark, scratch_dir):
    from airstats.operators.history import merge_observations
    from airstats.sources import payloads as pl

    d = data_dir("sf0.01")
    obs = pl.station_observations(spark.read.parquet(os.path.join(d, "payloads.parquet"))) \
            .select("station_id", F.col("fetched_at").alias("observed_at"), *co.ATTRIBUTES)
    full = spark_rows(co.station_versions(spark, d))[1]
    part = F.pmod(F.xxhash64("observed_at"), F.lit(2))  # neither part is before the other
    for n, order in enumerate([(0, 1), (1, 0, 0)]):
        hist = os.path.join(scratch_dir, f"history{n}")
        for i in order:
            versions = merge_observations(spark, obs.where(part == i), hist)
        assert same_bag(spark_rows(versions)[1], full) is None
