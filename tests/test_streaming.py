"""Streaming laws on payloads built by the test: the result does not depend on
how arrivals are cut into micro-batches, a restart from the checkpoint
neither loses nor repeats rows, and replaying processed payloads writes
nothing. Boards end equal to their batch counterparts whatever the order."""

from __future__ import annotations

import json
import os
from datetime import datetime, timedelta, timezone

import pytest

from airstats import schemas
from airstats.sources import store
from airstats.streaming.ingest import ingest_readings_stream
from tests.compare import same_bag, spark_rows

T0 = datetime(2024, 12, 20, tzinfo=timezone.utc)


def _body(start_hour: int, hours: int, value: float, station_bad_time: bool = False) -> str:
    hist = []
    for i in range(hours):
        f = T0 + timedelta(hours=start_hour + i)
        hist.append({"fromDateTime": f.strftime("%Y-%m-%dT%H:%M:%S.000Z"),
                     "tillDateTime": (f + timedelta(hours=1)).strftime("%Y-%m-%dT%H:%M:%S.000Z"),
                     "values": [{"name": "PM10", "value": value + i}]})
    if station_bad_time:
        hist.append({"fromDateTime": "n/a", "tillDateTime": "n/a",
                     "values": [{"name": "PM10", "value": 1.0}]})
    return json.dumps({"history": hist})


def _payloads(spark):
    # Made-up responses: overlapping histories, a late landing, a duplicate,
    # a truncated body and a padded key.
    rows = []
    for k in range(6):
        fetched = T0 + timedelta(hours=24 + 6 * k)
        landed = fetched + timedelta(seconds=30 if k != 2 else 60 * 60 * 20)
        rows.append(("readings", "1", fetched, landed, _body(6 * k, 24, 10.0 * k, k == 1)))
        rows.append(("readings", " 2 ", fetched, landed, _body(6 * k, 24, 5.0 * k)))
    rows.append(rows[0])
    rows.append(("readings", "3", T0, T0, '{"history": [{"fromDa'))
    return spark.createDataFrame(rows, schemas.PAYLOADS)


def _land(spark, payloads, folder, cuts):
    ordered = payloads.orderBy("landed_at", "fetched_at").collect()
    bounds = [0] + list(cuts) + [len(ordered)]
    for a, b in zip(bounds, bounds[1:]):
        if b > a:
            spark.createDataFrame(ordered[a:b], schemas.PAYLOADS).coalesce(1) \
                 .write.mode("append").parquet(folder)


def _run(spark, base, cuts, history):
    landing = os.path.join(base, "landing")
    _land(spark, _payloads(spark), landing, cuts)
    return ingest_readings_stream(spark, landing, history, os.path.join(base, "store"),
                                  os.path.join(base, "rejects"), os.path.join(base, "ck"),
                                  max_files_per_trigger=1)


def test_result_does_not_depend_on_micro_batch_cuts(spark, tmp_path):
    history = spark.createDataFrame([(1, "2024-12-20T03:00:00.000Z", "2024-12-20T04:00:00.000Z",
                                      "PM10", 1.0, None)], schemas.RAW_READINGS)
    one = spark_rows(_run(spark, str(tmp_path / "a"), [], history))[1]
    many = spark_rows(_run(spark, str(tmp_path / "b"), [1, 3, 5, 8, 11], history))[1]
    assert len(one) > 0
    assert same_bag(one, many) is None
    # Station 1 already had hour 3 stored, so its first response starts after it.
    assert min(r[1] for r in one if r[0] == 1) > datetime(2024, 12, 20, 3)


def test_restart_and_replay_add_nothing(spark, tmp_path):
    base = str(tmp_path)
    first = _run(spark, base, [4], None).count()
    landing = os.path.join(base, "landing")
    # Restart on the same checkpoint with nothing new: no change.
    again = ingest_readings_stream(spark, landing, None, os.path.join(base, "store"),
                                   os.path.join(base, "rejects"), os.path.join(base, "ck"))
    assert again.count() == first
    # Replay: the same payloads land again as new files.
    _land(spark, _payloads(spark), landing, [])
    replay = ingest_readings_stream(spark, landing, None, os.path.join(base, "store"),
                                    os.path.join(base, "rejects"), os.path.join(base, "ck"))
    assert replay.count() == first
    assert store.read_readings_store(spark, os.path.join(base, "store")).count() == first


def test_a_response_counts_however_late_its_file_arrives(spark, tmp_path):
    new, old = T0 + timedelta(days=30), T0
    landing, args = str(tmp_path / "in"), [str(tmp_path / x) for x in ("store", "rejects", "progress")]
    rejected = '{"history": [{"fromDa'
    for at, station in ((new, "1"), (new + timedelta(days=1), "1"), (old, "9")):
        spark.createDataFrame([("readings", station, at, at, _body(0, 2, 1.0)), ("readings", "3", T0, T0, rejected)],
                              schemas.PAYLOADS).coalesce(1).write.mode("append").parquet(landing)
        out = ingest_readings_stream(spark, landing, None, *args)
    assert {r.station_id for r in out.collect()} == {1, 9}
    assert spark.read.parquet(args[1]).count() == 1  # the repeated reject counts once


def test_responses_landed_together_need_not_arrive_together(spark, tmp_path):
    # Made up: two responses of one station, and two broken ones, with equal landing and fetch times.
    rows = [("readings", "1", T0, T0, _body(0, 2, 1.0)), ("readings", "1", T0, T0, _body(0, 3, 7.0)),
            ("readings", "2", T0, T0, '{"history'), ("readings", "2", T0, T0, '{"hist')]
    results = []
    for name, cuts in {"one": [rows], "two": [rows[::2], rows[1::2]], "replayed": [rows, rows[1:]]}.items():
        landing, args = str(tmp_path / name / "in"), [str(tmp_path / name / x) for x in ("store", "rejects", "progress")]
        for part in cuts:
            spark.createDataFrame(part, schemas.PAYLOADS).coalesce(1).write.mode("append").parquet(landing)
            out = ingest_readings_stream(spark, landing, None, *args)
        results.append((spark_rows(out)[1], spark.read.parquet(args[1]).count()))
    assert [len(r[0]) for r in results] == [5, 5, 5] and [r[1] for r in results] == [2, 2, 2]
    assert all(same_bag(results[0][0], r[0]) is None for r in results[1:])


def test_a_stopped_batch_that_runs_again_repeats_nothing(spark, tmp_path, monkeypatch):
    landing, args = str(tmp_path / "in"), [str(tmp_path / x) for x in ("store", "rejects", "progress")]
    rows = [("readings", "1", T0, T0, _body(0, 2, 1.0)), ("readings", "2", T0, T0, '{"history')]
    spark.createDataFrame(rows, schemas.PAYLOADS).coalesce(1).write.parquet(landing)

    def fail(*_):
        raise OSError("stopped by the test")

    for name in ("append_readings", "append_rejects"):  # before the rows are written, and after
        with monkeypatch.context() as m:
            m.setattr(store, name, fail)
            with pytest.raises(Exception, match="stopped by the test"):
                ingest_readings_stream(spark, landing, None, *args)
    assert ingest_readings_stream(spark, landing, None, *args).count() == 2
    assert spark.read.parquet(args[1]).count() == 1
