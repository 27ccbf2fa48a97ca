"""Edge cases of loading and planning: fetch freshness, the high-water mark,
rejects and the station-list cap. All payloads here are made up for the test."""

from __future__ import annotations

import json
import os
from datetime import datetime, timedelta, timezone

from airstats.plans import collector, geo
from airstats.sources import payloads
from tests.fixture import write_tables

UTC = timezone.utc
AS_OF = datetime(2025, 1, 5, tzinfo=UTC)


def _hist(*hours, value=10.0, station_shift=0.0):
    out = []
    for h in hours:
        f = datetime(2019, 12, 31, tzinfo=UTC) + timedelta(hours=h)
        out.append({"fromDateTime": f.strftime("%Y-%m-%dT%H:%M:%S.000Z"),
                    "tillDateTime": (f + timedelta(hours=1)).strftime("%Y-%m-%dT%H:%M:%S.000Z"),
                    "values": [{"name": "PM10", "value": value + station_shift + h}]})
    return json.dumps({"history": out})


def test_freshness_boundary(spark, tmp_path):
    body = _hist(0)
    empty = json.dumps({"history": []})
    pays = [("readings", "43", AS_OF - timedelta(minutes=59, seconds=59), AS_OF, body),
            ("readings", "787", AS_OF - timedelta(hours=1), AS_OF, body),
            ("readings", "2920", AS_OF - timedelta(minutes=5), AS_OF, empty)]
    d = write_tables(spark, str(tmp_path), payloads=pays)
    due = {r.station_id for r in collector.stale_stations(spark, d, as_of=AS_OF).collect()}
    assert 43 not in due            # 59:59 ago is fresh
    assert {787, 2920, 9983} <= due  # an hour ago, only empty responses, never fetched


def test_station_list_is_capped_at_fifty_nearest(spark, tmp_path):
    # 51 made-up stations inside 5 km of a centre and one outside.
    extra = [("BIG", 100 + i, 50.0 + 0.0005 * i, 20.0, None, None, None, None) for i in range(51)]
    extra.append(("BIG", 999, 50.2, 20.0, None, None, None, None))
    d = write_tables(spark, str(tmp_path), stations_extra=extra,
                     cities_extra=[("BIG", "Big", "Big", 50.0, 20.0, "SLASKIE")])
    rows = [r for r in geo.nearest_stations(spark, d).collect() if r.city_id == "BIG"]
    assert [r.rank for r in rows] == list(range(1, 51))
    assert [r.station_id for r in rows] == [100 + i for i in range(50)]
    assert os.path.isdir(d)


def test_a_body_that_closes_the_array_around_it_is_malformed(spark):
    # Made-up bodies: only the first is one whole object.
    bodies = ['{"history":[]}', '{"history":[]},0]} x', '{"history":[]} x', '{"history":[]', "[]", None]
    rows = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    assert [r.i for r in payloads.parse_readings_body(rows).where("is_object").collect()] == [0]
