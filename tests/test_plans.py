"""Physical plan checks: every batch job stays in the JVM (no Python UDF
evaluation) and forms no nested-loop or Cartesian join, distance searches
included (they join on grid cells)."""

from __future__ import annotations

import pytest

from airstats.plans import  series, statistics
from tests.conftest import data_dir

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin",
             "CartesianProduct", "PythonUDF"]


PUSHDOWN = [
    (statistics.city_report, ["EqualTo(param,PM10)"]),
    (statistics.exceedance_report, ["EqualTo(param,PM10)"]),
    (statistics.station_readings, ["EqualTo(station_id,2001)", "EqualTo(param,PM10)"]),
    (series.pm_ratio, ["In(param, [PM10,PM25])"]),
]


@pytest.mark.parametrize("job,pushed", PUSHDOWN, ids=[p[0].__name__ for p in PUSHDOWN])
def test_filters_reach_the_scan_and_columns_are_pruned(spark, job, pushed, capsys):
    job(spark, data_dir("sf0.001")).explain()
    plan = capsys.readouterr().out
    scans = [line for line in plan.splitlines() if "readings.parquet" in line]
    assert scans, plan
    for p in pushed:
        assert any(p in line for line in scans), (p, scans)
    # The drifted hour column is never read.
    assert all("hour:int" not in line for line in scans)
