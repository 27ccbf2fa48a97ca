"""Stored sums: kept current from new readings alone, and equal to a full scan in the reports that read them."""

from __future__ import annotations

import os

import pytest

from airstats.plans import statistics, totals
from airstats.sources import store
from airstats.sources.tables import TOTALS_STORE_CONF
from tests.compare import assert_same_bag, same_bag, spark_rows
from tests.conftest import data_dir, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_totals_follow_the_store(spark, scale, tmp_path, capsys):
    d, places = data_dir(scale), [str(tmp_path / x) for x in ("totals", "store", "rejects")]
    assert_same_bag(totals.refresh_totals(spark, d, *places), duck(scale), totals.REFRESH_TOTALS_SQL)
    afresh = totals.combined(totals.sums_of(store.read_readings_store(spark, places[1])), totals.KEY)
    files = {at: names for at, _, names in os.walk(places[0])}
    again = totals.refresh_totals(spark, d, *places)
    assert same_bag(spark_rows(again)[1], spark_rows(afresh)[1]) is None
    assert {at: names for at, _, names in os.walk(places[0])} == files  # nothing new, so no day was rewritten


def test_reports_from_totals_equal_a_scan(spark, tmp_path, capsys):
    d, path = data_dir("odd"), str(tmp_path / "totals")
    from airstats.operators import readings as rd

    totals.add_readings(spark, rd.valid_readings(spark.read.parquet(os.path.join(d, "readings.parquet"))), path)
    for job in (statistics.hourly_profile, statistics.city_averages, statistics.city_report, statistics.peak_hour_report):
        scanned = spark_rows(job(spark, d))[1]
        spark.conf.set(TOTALS_STORE_CONF, path)
        try:
            report = job(spark, d)
            assert same_bag(scanned, spark_rows(report)[1]) is None
            report.explain()
        finally:
            spark.conf.unset(TOTALS_STORE_CONF)
        assert "readings.parquet" not in capsys.readouterr().out
