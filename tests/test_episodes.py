"""Smog episodes against a search of the graph of station-hours."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import pytest

from airstats.operators.episodes import spreading_episodes
from airstats.plans import geo
from airstats.plans.common_sql import VALID_READINGS_SQL
from tests.conftest import data_dir, duck

EPOCH = datetime(1970, 1, 1)


def searched(values, near):
    """Start, first station, end, stations, size and peak per component; ``values`` maps (hour, station) to a value."""
    left, found = set(values), []
    while left:
        todo, seen = [left.pop()], []
        while todo:
            hour, station = at = todo.pop()
            seen.append(at)
            around = {(h, s) for h in (hour - 1, hour, hour + 1) for s in (station, *near.get(station, ()))} & left
            left -= around
            todo += around
        start = min(seen)
        found.append((*start, max(seen)[0], len({s for _, s in seen}), len(seen), max(values[x] for x in seen)))
    return sorted(found)


def test_runs_link_across_midnight_and_through_neighbours(spark):
    # Three stations in a row, so that the outer ones only meet through the middle one.
    near = {1: [2], 2: [1, 3], 3: [2]}
    values = {(h, s): float(h % 7 + s) for s, hours in {1: [1, 2, 22, 23, 70], 2: [3, 24, 25, 72], 3: [4, 5, 26, 71, 200]}.items() for h in hours}
    hours = spark.createDataFrame([(s, h, v) for (h, s), v in values.items()], "station_id long, h long, value double")
    pairs = spark.createDataFrame([(a, b) for a in near for b in near[a]], "station_id long, neighbour_id long")
    assert sorted(map(tuple, spreading_episodes(hours, pairs).collect())) == searched(values, near)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_episodes_of_the_tables(spark, scale):
    db = duck(scale)
    places = db.sql(geo.KNOWN_STATIONS_SQL).fetchall()
    rad = math.radians

    def km(a, b):
        x = math.sin(rad(b[1] - a[1]) / 2) ** 2 + math.cos(rad(a[1])) * math.cos(rad(b[1])) * math.sin(rad(b[2] - a[2]) / 2) ** 2
        return 2 * 6371 * math.asin(min(1, math.sqrt(x)))

    places = [p for p in places if None not in p]
    near = {a[0]: [b[0] for b in places if a[0] != b[0] and km(a, b) <= 5] for a in places}
    rows = db.sql(f"""SELECT epoch(date_trunc('hour', from_ts)) // 3600 AS h, station_id, avg(value) AS v FROM ({VALID_READINGS_SQL}) r
                      WHERE param = 'PM10' AND station_id IN (SELECT station_id FROM city_stations) GROUP BY ALL
                      HAVING v >= (SELECT max(limit_value) FROM parameters WHERE param = 'PM10') * (1 - 1e-12)""").fetchall()
    want = searched({(int(h), s): v for h, s, v in rows}, near)
    hour = timedelta(hours=1)
    got = sorted(((r.start_hour - EPOCH) // hour, r.first_station_id, (r.end_hour - EPOCH) // hour, r.n_stations, r.station_hours, r.peak)
                 for r in geo.smog_episodes(spark, data_dir(scale)).collect())
    assert len(want) > 3 and [g[:5] for g in got] == [w[:5] for w in want]
    assert all(math.isclose(g[5], w[5], rel_tol=1e-9) for g, w in zip(got, want))
