"""Costly steps run once: reading times, and computing rows that are stored; and large groupings stay small in memory."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from airstats import schemas
from airstats.operators import readings as rd
from airstats.operators.models import stuck_runs
from airstats.plans import models
from airstats.sources.workspace import stored

HOUR = ("2024-12-20T03:00:00.000Z", "2024-12-20T04:00:00.000Z")


def _counted(spark, rows):
    """``rows``, and a counter of how often one of them was computed."""
    counter = spark.sparkContext.accumulator(0)

    def count(frames):
        for f in frames:
            counter.add(len(f))
            yield f

    return rows.mapInPandas(count, rows.schema), counter


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_stored_rows_are_computed_once(spark):
    rows, counter = _counted(spark, spark.range(10))
    assert sorted(r.id for r in stored(rows).collect()) == list(range(10))
    assert counter.value == 10


def test_every_time_is_read_once(spark):
    raw = spark.createDataFrame([(1, *HOUR, "PM10", 1.0, None), (1, "n/a", HOUR[1], "PM10", 1.0, None)], schemas.RAW_READINGS)
    raw.write.parquet(path := os.path.join(spark.conf.get("spark.sql.warehouse.dir"), f"raw-{os.urandom(4).hex()}"))
    raw = spark.read.parquet(path)
    valid, starts = rd.valid_readings(raw), rd.stored_starts(raw)
    assert valid.count() == starts.count() == 1
    assert _plan(valid).count("RLIKE") == 2 and _plan(starts).count("RLIKE") == 1


def test_hourly_means_are_not_summed_up_before_the_readings_of_an_hour_meet(spark):
    rows = spark.range(4).select((F.col("id") / 4).cast("long").alias("station_id"), F.timestamp_seconds(F.col("id") * 1800).alias("from_ts"),
                                 F.concat(F.lit("PM"), (F.col("id") / 4).cast("int")).alias("param"), F.col("id").cast("double").alias("value"))
    means = models._hourly(rows, with_param=True)
    assert sorted((r.h, r.v) for r in means.collect()) == [(0, 0.5), (1, 2.5)]
    plan = _plan(models._hourly(rows, with_param=True))
    assert plan.rindex("HashAggregate") < plan.index("Exchange")


def test_runs_of_equal_values_are_found_without_holding_the_short_ones(spark):
    hours = {1: [(h, 5.0) for h in (1, 2, 3, 5, 6)] + [(7, 4.0), (8, 4.0), (9, 4.0)], 2: [(10, 4.0), (11, 4.0), (12, 4.5)]}
    rows = spark.createDataFrame([(s, "PM10", h, v) for s, own in hours.items() for h, v in own], "station_id long, param string, h long, v double")
    runs = stuck_runs(rows, 2)
    assert sorted((r.station_id, r.h1, r.h2, r.n, r.v) for r in runs.collect()) == [(1, 1, 3, 3, 5.0), (1, 5, 6, 2, 5.0), (1, 7, 9, 3, 4.0), (2, 10, 11, 2, 4.0)]
    assert "Aggregate" not in _plan(stuck_runs(rows, 2))
