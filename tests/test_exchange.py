"""The desktop collector's folders: what is exported reads back, and a round trip through them loses nothing valid."""

from __future__ import annotations

import os
import re

import pytest
from airstats.schemas import CITY_STATIONS, RAW_READINGS
from airstats.sources import store


def test_many_small_folders_are_made_by_several_tasks(spark, tmp_path):
    folder = str(tmp_path / "measurements")
    rows = spark.range(60).selectExpr("id AS station_id", "'a' AS from_datetime", "'b' AS till_datetime", "'PM10' AS param", "1.0D AS value")
    store.write_json_readings(rows, folder)
    back = store.read_json_readings(spark, folder)
    assert sorted(r.station_id for r in back.collect()) == list(range(60))
    assert len({re.search(r"part-(\d+)", f)[1] for f in back.inputFiles()}) > 1
