"""Upkeep jobs against reference SQL, and their law that a second run changes nothing."""

from __future__ import annotations

import json
import os
from datetime import datetime

import pytest

from airstats import schemas
from airstats.operators import readings
from airstats.plans import geo, reconcile, statistics, upkeep
from airstats.sources import store
from tests.compare import assert_same_bag, same_bag, spark_rows
from tests.conftest import data_dir, duck

CASES = [
    (upkeep.backfill_readings, upkeep.BACKFILL_READINGS_SQL),
    (upkeep.restate_hourly, upkeep.RESTATE_HOURLY_SQL),
    (upkeep.exclusive_station_lists, upkeep.EXCLUSIVE_STATION_LISTS_SQL),
    (reconcile.reconcile_readings, reconcile.RECONCILE_READINGS_SQL),
    (upkeep.startup_refresh, upkeep.STARTUP_REFRESH_SQL),
    (statistics.city_exceedance_days, statistics.CITY_EXCEEDANCE_DAYS_SQL),
    (geo.neighbour_agreement, geo.NEIGHBOUR_AGREEMENT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, scale):
    assert_same_bag(job(spark, data_dir(scale)), duck(scale), sql, rel=1e-8)


def test_backfilling_again_appends_nothing(spark, scratch_dir):
    st = os.path.join(scratch_dir, "store")
    first = upkeep.backfill_readings(spark, data_dir("sf0.01"), st).count()
    assert first > 0
    assert upkeep.backfill_readings(spark, data_dir("sf0.01"), st).count() == 0
    assert store.read_readings_store(spark, st).count() == first


@pytest.mark.parametrize("job", [upkeep.restate_hourly, upkeep.exclusive_station_lists], ids=lambda j: j.__name__)
def test_a_second_run_changes_nothing(spark, job, scratch_dir):
    st = os.path.join(scratch_dir, "store")
    once = spark_rows(job(spark, data_dir("sf0.01"), st))[1]
    assert same_bag(once, spark_rows(job(spark, data_dir("sf0.01"), st))[1]) is None


def test_refreshing_again_writes_nothing(spark, scratch_dir):
    places = [os.path.join(scratch_dir, x) for x in ("store", "lists", "rejects")]
    upkeep.startup_refresh(spark, data_dir("sf0.01"), *places)
    counts = lambda: (store.read_readings_store(spark, places[0]).count(), store.read_station_store(spark, places[1]).count(),
                      spark.read.parquet(places[2]).count())
    once = counts()
    again = upkeep.startup_refresh(spark, data_dir("sf0.01"), *places).collect()
    assert counts() == once
    assert all(r.rank_before == r.rank_after for r in again)


def _files(folder):
    return {os.path.join(at, f) for at, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_reconciling_takes_over_corrections_and_leaves_other_days_alone(spark, scratch_dir):
    # Responses and readings are made up for the test.
    tables, st, rejects = (os.path.join(scratch_dir, x) for x in ("tables", "store", "rejects"))
    at = lambda day, hour=0: f"2024-05-{day:02}T{hour:02}:00:00.000Z"
    body = lambda day, *values: json.dumps({"history": [{"fromDateTime": at(day), "tillDateTime": at(day, 1), "values": [{"name": "PM10", "value": v} for v in values]}]})
    when = lambda minute: datetime(2024, 6, 1, 12, minute)
    raw = [(1, at(1), at(1, 1), "PM10", 5.0, 0), (1, at(2), at(2, 1), "PM10", 6.0, 0), (1, at(3), at(3, 1), "PM10", 7.0, 0),
           (1, at(3), at(3, 1), "PM10", 8.0, 0), (1, "yesterday", at(3, 1), "PM10", 8.0, 0)]
    landed = [("readings", " 1", when(1), when(2), body(2, 60.0)), ("readings", "1", when(3), when(4), body(2, 61.0, 62.0, None)),
              ("readings", "1", when(3), when(4), body(2, 90.0)), ("readings", "1", when(0), when(9), body(2, 99.0)),
              ("readings", "1", when(5), when(6), body(4, 1.0)), ("readings", "1", when(5), when(6), "{")]
    spark.createDataFrame(raw, schemas.RAW_READINGS).write.parquet(os.path.join(tables, "readings.parquet"))
    spark.createDataFrame(landed, schemas.PAYLOADS).write.parquet(os.path.join(tables, "payloads.parquet"))
    store.overwrite_readings(readings.valid_readings(spark.createDataFrame(raw, schemas.RAW_READINGS)), st)
    before = _files(os.path.join(st, "day=2024-05-01"))
    run = lambda: sorted((r.day.day, r.value) for r in reconcile.reconcile_readings(spark, tables, st, rejects).collect())
    assert run() == [(1, 5.0), (2, 62.0), (3, 8.0), (4, 1.0)]
    assert _files(os.path.join(st, "day=2024-05-01")) == before
    once, kept = _files(st), sorted(r.reason for r in spark.read.parquet(rejects).collect())
    assert kept == ["bad_time", "malformed_body", "null_value"]
    assert run() == [(1, 5.0), (2, 62.0), (3, 8.0), (4, 1.0)] and _files(st) == once and spark.read.parquet(rejects).count() == 3
