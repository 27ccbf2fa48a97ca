"""Geographic jobs against reference SQL, and connected components against a
brute-force union-find on the same points."""

from __future__ import annotations

import math

import pytest

from airstats.operators import geo as geo_operators
from airstats.plans import geo
from tests.compare import assert_same_bag
from tests.conftest import data_dir, duck

CASES = [
    (geo.nearest_stations, geo.NEAREST_STATIONS_SQL),
    (geo.nearest_city, geo.NEAREST_CITY_SQL),
    (geo.idw_city_estimate, geo.IDW_CITY_ESTIMATE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, scale):
    assert_same_bag(job(spark, data_dir(scale)), duck(scale), sql)


def _haversine(a, b):
    (la1, lo1), (la2, lo2) = a, b
    p1, p2 = math.radians(la1), math.radians(la2)
    h = (math.sin((p2 - p1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lo2 - lo1) / 2) ** 2)
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


@pytest.mark.parametrize("scale", ["sf0.1"])
def test_station_clusters_match_union_find(spark, scale):
    con = duck(scale)
    pts = con.execute(geo.KNOWN_STATIONS_SQL).fetchall()
    parent = {s: s for s, _, _ in pts}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, (s1, la1, lo1) in enumerate(pts):
        for s2, la2, lo2 in pts[i + 1:]:
            if _haversine((la1, lo1), (la2, lo2)) <= 0.5:
                r1, r2 = find(s1), find(s2)
                parent[max(r1, r2)] = min(r1, r2)
    comp = {}
    for s, _, _ in pts:
        comp.setdefault(find(s), []).append(s)
    expected = {s: (min(m), len(m)) for m in comp.values() for s in m}
    got = {r.station_id: (r.cluster_id, r.cluster_size)
           for r in geo.station_clusters(spark, data_dir(scale)).collect()}
    assert got == expected


def test_pairs_within_crosses_the_antimeridian(spark):
    from airstats.operators.geo import pairs_within

    centres = spark.createDataFrame([("c", 0.0, 179.99)], "city_id string, lat double, lon double")
    points = spark.createDataFrame([(1, 0.0, -179.99), (2, 0.0, 179.0)],
                                   "station_id long, lat double, lon double")
    got = {r.station_id for r in pairs_within(centres, points, 5.0, "city_id",
                                              "station_id").collect()}
    assert got == {1}


def test_a_long_chain_is_joined_up_in_few_steps(spark, monkeypatch):
    steps = []
    monkeypatch.setattr(geo_operators, "stored", lambda df: steps.append(1) or df.checkpoint())
    nodes = spark.range(3001)
    chain = spark.range(1, 3000).selectExpr("id AS src", "id - 1 AS dst")
    labels = geo_operators.connected_components(nodes, chain)
    assert sorted((r.label, r["count"]) for r in labels.groupBy("label").count().collect()) == [(0, 3000), (3000, 1)]
    assert len(steps) <= 4


def test_components_of_links_that_lie_in_many_tasks(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        # Chains of the numbers with the same remainder, in an order that scatters neighbours.
        place = lambda c: f"({c} * 7919) % 1000 * 7 + {c} div 1000"
        links = spark.range(6000).selectExpr(f"{place('id')} AS src", f"{place('((id + 1) % 1000 + id div 1000 * 1000)')} AS dst").repartition(13)
        labels = geo_operators.connected_components(spark.range(7000), links)
        assert {(r.id, r.label) for r in labels.collect()} == {(i, i % 7 if i % 7 < 6 else i) for i in range(7000)}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
