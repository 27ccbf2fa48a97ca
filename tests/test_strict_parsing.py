"""Texts that look almost right must not load. All texts here are made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from airstats.functions.time import parse_instant
from airstats.operators.quality import unknown_codes
from airstats.sources import payloads as pl


def test_milliseconds_must_be_three_digits(spark):
    texts = ["2024-12-30T20:00:00.12 Z", "2024-12-30T20:00:00.   Z", "2024-12-30T20:00:00.11NZ", "2024-12-30T20:00:00.120Z"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_instant("t").isNotNull().alias("ok")).collect()
    assert [r.ok for r in rows] == [False, False, False, True]


def test_bodies_must_be_one_json_value(spark):
    objects = {'{"history":[]} x': False, '{"history":[]}': True, ' {"history":[]}\n': True, '{"history":[]},0': False,
               '{"history":[]},{}': False, '"{"': False, "": False, "[]": False, '{"history":[{"values":[{"value":NaN}]}]}': True}
    arrays = {'[{"id":1}], "b": 2': False, '[{"id":1}]': True, "[]": True, "[] []": False, "{}": False, "[1": False}
    frame = lambda texts: spark.createDataFrame([(t,) for t in texts], "body string")
    assert {r.body: r.is_object for r in pl.parse_readings_body(frame(objects)).collect()} == objects
    assert {r.body: r.is_array for r in pl.parse_stations_body(frame(arrays)).collect()} == arrays


def test_suggested_codes_ignore_any_white_space(spark):
    valid = spark.createDataFrame([(1, "PM10\t"), (1, " pm25")], "station_id long, param string")
    codes = spark.createDataFrame([("PM10",), ("PM25",)], "param string")
    assert {r.suggested for r in unknown_codes(valid, codes).collect()} == {"PM10", "PM25"}


def test_missing_values_count_as_none(spark):
    history = spark.sql("""select from_json('[{"values":null},{"values":[1,2]}]', 'array<struct<values:array<int>>>') h""")
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for ansi in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", ansi)
            assert history.select(pl.value_count(F.col("h"))).first()[0] == 2
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
