"""Strict time parsing against its specification, JSON-lines stores round
trips, and the approximate statistics within their stated error bounds."""

from __future__ import annotations

import math
import os

from hypothesis import given, settings
from hypothesis import strategies as hs
from pyspark.sql import functions as F

from airstats.functions.time import INSTANT_PATTERN, INSTANT_REGEX, parse_instant
from airstats.plans import series as se
from airstats.plans.common_sql import CITY_READINGS_SQL, LISTED_READINGS_SQL
from airstats.sources import store
from tests.conftest import data_dir, duck

_digits = hs.text("0123456789", min_size=1, max_size=1)
_near_instants = hs.builds(
    lambda y, mo, d, h, mi, s, ms: f"{y}-{mo}-{d}T{h}:{mi}:{s}.{ms}Z",
    hs.sampled_from(["2024", "2023", "1999", "0000", "+202", " 202"]),
    hs.sampled_from(["01", "02", "11", "12", "13", "00", "1a"]),
    hs.sampled_from(["01", "28", "29", "30", "31", "32", "00"]),
    hs.sampled_from(["00", "12", "23", "24", "25"]),
    hs.sampled_from(["00", "59", "60"]),
    hs.sampled_from(["00", "59", "60", "6a"]),
    hs.sampled_from(["000", "999", "12", "1234"]))


@settings(max_examples=1, deadline=None)
@given(hs.lists(hs.one_of(_near_instants, hs.text(max_size=26)), min_size=200, max_size=200))
def test_fast_instant_parser_equals_the_specification(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    spec = F.when(F.regexp_like("s", F.lit(INSTANT_REGEX)),
                  F.try_to_timestamp("s", F.lit(INSTANT_PATTERN)))
    rows = df.select("s", parse_instant("s").alias("fast"), spec.alias("spec")).collect()
    bad = [(r.s, r.fast, r.spec) for r in rows if r.fast != r.spec]
    assert not bad, bad[:5]


def test_json_lines_round_trip(spark, tmp_path):
    raw = spark.read.parquet(os.path.join(data_dir("odd"), "readings.parquet")) \
               .where(F.col("station_id").isNotNull())
    path = str(tmp_path / "measurements")
    store.write_json_readings(raw, path)
    back = store.read_json_readings(spark, os.path.join(path, "*"))
    cols = ["station_id", "from_datetime", "till_datetime", "param", "value"]
    a = raw.select(*cols).exceptAll(back.select(*cols)).count()
    b = back.select(*cols).exceptAll(raw.select(*cols)).count()
    assert a == 0 and b == 0


def test_json_station_lists_map_slugs_to_cities(spark, tmp_path):
    for slug, rows in [("Krakow", ['{"id": 1, "latitude": 50.0, "longitude": 19.9, "city": "Kraków"}',
                                   '{"id": 2, "latitude": 50.1, "longitude": 19.8}']),
                       ("Nowhere", ['{"id": 3, "latitude": 1.0, "longitude": 1.0}'])]:
        d = tmp_path / f"{slug}_installations.json"
        d.mkdir()
        (d / "part-00000.json").write_text("\n".join(rows) + "\n")
    cities = spark.createDataFrame([("KRAKOW", "Kraków", "Krakow", 50.06, 19.94, "P")],
                                   "city_id string, name string, slug string, latitude double, "
                                   "longitude double, province_id string")
    got = store.read_json_station_lists(spark, str(tmp_path / "*_installations.json"), cities)
    assert sorted((r.city_id, r.station_id, r.address_city) for r in got.collect()) == \
        [("KRAKOW", 1, "Kraków"), ("KRAKOW", 2, None)]


def test_city_percentiles_within_rank_error(spark):
    scale = "sf0.01"
    con = duck(scale)
    vals = {}
    for city, param, v in con.execute(
            f"SELECT city_id, param, value FROM ({CITY_READINGS_SQL}) c").fetchall():
        vals.setdefault((city, param), []).append(v)
    out = se.approx_city_percentiles(spark, data_dir(scale)).collect()
    assert {(r.city_id, r.param) for r in out} == set(vals)
    for r in out:
        xs = sorted(vals[(r.city_id, r.param)])
        n = len(xs)
        assert r.n == n and r.p50 <= r.p90 <= r.p99
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(xs) if x == got]
            assert positions, (r.city_id, r.param, q)
            assert min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9 or \
                positions[0] <= target <= positions[-1]


def test_distinct_stations_within_five_percent(spark):
    scale = "sf0.01"
    exact = {(d, p): n for d, p, n in duck(scale).execute(
        f"SELECT CAST(from_ts AS DATE), param, count(DISTINCT station_id) "
        f"FROM ({LISTED_READINGS_SQL}) v GROUP BY ALL").fetchall()}
    got = {(r.day, r.param): r.n_stations
           for r in se.approx_distinct_stations(spark, data_dir(scale)).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= max(round(0.05 * n), 0) and got[k] >= 1


