"""Learned jobs: forecast acceptance against the seasonal baseline, held-out
imputation accuracy, and fault detection on rows built by the test."""

from __future__ import annotations

import math
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from airstats.plans import models as pm
from airstats.plans.common_sql import LISTED_READINGS_SQL
from tests.conftest import data_dir, duck

FORECAST_TRUTH_SQL = f"""
WITH h AS (SELECT station_id, date_trunc('hour', from_ts) AS hour_ts, avg(value) AS v
           FROM ({LISTED_READINGS_SQL}) x WHERE param = 'PM10' GROUP BY ALL),
tr AS (SELECT * FROM h WHERE hour_ts < TIMESTAMP '2024-12-24'),
te AS (SELECT * FROM h WHERE hour_ts BETWEEN TIMESTAMP '2024-12-24' AND TIMESTAMP '2024-12-30 23:00'),
p AS (SELECT station_id, hour(hour_ts) AS hod, avg(v) AS b FROM tr GROUP BY ALL)
SELECT te.station_id, te.hour_ts, te.v,
       coalesce(p.b, (SELECT avg(v) FROM tr)) AS baseline
FROM te LEFT JOIN p ON p.station_id = te.station_id AND p.hod = hour(te.hour_ts)
"""


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_forecast_beats_or_matches_the_seasonal_baseline(spark, scale):
    d = data_dir(scale)
    truth = {(r[0], r[1]): (r[2], r[3])
             for r in duck(scale).execute(FORECAST_TRUTH_SQL).fetchall()}
    got = {(r.station_id, r.hour_ts): r.predicted
           for r in pm.pm10_forecast(spark, d).collect()}
    assert set(got) == set(truth)
    assert all(math.isfinite(v) for v in got.values())
    mae = sum(abs(got[k] - v) for k, (v, _) in truth.items()) / len(truth)
    base = sum(abs(b - v) for v, b in truth.values()) / len(truth)
    assert mae <= base + 1e-9


def test_profile_clusters_cover_complete_profiles(spark):
    out = pm.station_profile_clusters(spark, data_dir("sf0.01")).collect()
    assert out, "expected at least one station with a complete daily profile"
    assert {r.kind for r in out} <= {"traffic", "heating", "background"}
    assert all(0 <= r.peak_hour <= 23 for r in out)


def test_profile_clusters_are_a_k_means_fixed_point(spark):
    """Brute force: each station's normalised profile is nearest to the mean of
    its own cluster, and every listed station with a full profile is assigned."""
    import numpy as np

    from airstats.operators import models as mo
    from airstats.operators import readings as rd
    from airstats.sources.tables import Tables

    d = data_dir("sf0.1")
    t = Tables(spark, d)
    hourly = pm._hourly(mo.plausible(rd.listed_readings(t.readings.where(F.col("param") == "PM10"),
                                                        t.city_stations)))
    prof = mo.daily_profiles(hourly.withColumn("hod", F.pmod("h", F.lit(24)).cast("int")))
    vec = {r.station_id: np.array([r[f"h{i}"] for i in range(24)]) for r in prof.collect()}
    got = {r.station_id: r.cluster for r in pm.station_profile_clusters(spark, d).collect()}
    assert set(got) == set(vec)
    centres = {c: np.mean([vec[s] for s in vec if got[s] == c], axis=0) for c in set(got.values())}
    for s, v in vec.items():
        dist = {c: float(np.sum((v - m) ** 2)) for c, m in centres.items()}
        assert dist[got[s]] <= min(dist.values()) + 1e-6


def test_imputation_beats_station_mean_on_held_out_hours(spark):
    from airstats.operators import readings as rd
    from airstats.sources.tables import Tables

    t = Tables(spark, data_dir("sf0.1"))
    hourly = pm._hourly(rd.listed_readings(t.readings, t.city_stations), with_param=True).cache()
    target = hourly.where(F.col("param").isin("PM10", "PM25"))
    held = target.where(F.pmod(F.xxhash64("station_id", "h", "param"), F.lit(10)) == 0)
    train = hourly.join(held.select("station_id", "param", "h"), ["station_id", "param", "h"],
                        "left_anti")
    filled = pm.impute_hourly(train, rd.membership(t.city_stations))
    means = train.groupBy("station_id", "param").agg(F.avg("v").alias("m"))
    cmp = (held.join(filled.where("imputed"), ["station_id", "param", "h"])
           .join(means, ["station_id", "param"])
           .agg(F.avg(F.abs(F.col("value") - F.col("v"))).alias("model"),
                F.avg(F.abs(F.col("m") - F.col("v"))).alias("naive"), F.count("*").alias("n"))
           .first())
    assert cmp.n > 100
    assert cmp.model < cmp.naive


def test_anomaly_model_flags_stuck_glitch_values(spark, tmp_path):
    # Made-up readings for one listed station: a sensor stuck at 12.5 for
    # eight hours, one failure value and otherwise varying values.
    start = datetime(2024, 12, 1, tzinfo=timezone.utc)
    rows = []
    for i in range(200):
        ts = start + timedelta(hours=i)
        f = ts.strftime("%Y-%m-%dT%H:00:00.000Z")
        e = (ts + timedelta(hours=1)).strftime("%Y-%m-%dT%H:00:00.000Z")
        v = 12.5 if 50 <= i < 58 else 20 + (i * 7) % 13
        if i == 120:
            v = 9999.0
        rows.append((1, f, e, "PM10", float(v), None))
        rows.append((1, f, e, "PM25", float(v) * 0.6 + (i % 3), None))
    readings = spark.createDataFrame(rows, "station_id long, from_datetime string, "
                                     "till_datetime string, param string, value double, hour int")
    stations = spark.createDataFrame([("C1", 1, 50.0, 19.0, None, None, None, None)],
                                     "city_id string, station_id long, latitude double, "
                                     "longitude double, address_city string, country string, "
                                     "street string, number string")
    d = str(tmp_path)
    readings.write.parquet(f"{d}/readings.parquet")
    stations.write.parquet(f"{d}/city_stations.parquet")
    out = pm.reading_anomaly_model(spark, d).collect()
    faults = {(r.param, r.fault) for r in out}
    assert ("PM10", "stuck") in faults
    assert ("PM10", "glitch") in faults
    glitch_hours = {r.start_ts for r in out if r.fault == "glitch" and r.param == "PM10"}
    assert datetime(2024, 12, 6, 0) in {g.replace(tzinfo=None) for g in glitch_hours}
