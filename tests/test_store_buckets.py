"""Stores split by hash bucket: merges leave other buckets alone, and lookups read one."""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

from airstats import schemas
from airstats.sources import store

T0 = datetime(2024, 12, 1, tzinfo=timezone.utc)


def files(path: str) -> dict[str, set[str]]:
    """The data files of every folder below ``path``, but for the layout."""
    return {os.path.relpath(at, path): {n for n in names if n.endswith(".parquet")} for at, _, names in os.walk(path)
            if "_layout" not in at and any(n.endswith(".parquet") for n in names)}


def readings(spark, stations, days, value=1.0):
    rows = [(s, T0 + timedelta(days=d, hours=h), T0 + timedelta(days=d, hours=h + 1), "PM10", value) for s in stations for d in days for h in range(3)]
    return spark.createDataFrame(rows, "station_id long, from_ts timestamp, till_ts timestamp, param string, value double")


def test_a_station_is_looked_up_in_its_bucket(spark, tmp_path, capsys):
    import duckdb

    path = str(tmp_path / "store")
    store.overwrite_readings(readings(spark, range(40), range(2)), path, buckets=4)
    found = store.read_readings_store(spark, path, [7])
    assert found.count() == 6 and {r.station_id for r in found.collect()} == {7}
    found.explain()
    assert "PartitionFilters: [bucket" in capsys.readouterr().out.replace("isnotnull(bucket", "bucket")
    # Few distinct stations have a dictionary, which skips row groups as well.
    filters = duckdb.sql(f"SELECT bool_and(coalesce(bloom_filter_offset, dictionary_page_offset) IS NOT NULL) FROM parquet_metadata('{path}/day=*/*/*.parquet') WHERE path_in_schema = 'station_id'")
    assert filters.fetchall() == [(True,)]


def test_city_lists_share_files(spark, tmp_path):
    path = str(tmp_path / "lists")
    rows = lambda cities, station: spark.createDataFrame([(f"CITY_{c}", station, 50.0, 20.0, None, None, None, None) for c in cities], schemas.CITY_STATIONS)
    store.write_station_store(rows(range(300), 1), path, buckets=4)
    before = files(path)
    assert sum(map(len, before.values())) == 4
    cleared = spark.createDataFrame([("CITY_5",)], "city_id string")
    store.overwrite_station_cities(spark, rows([3], 2), cleared.limit(0), path)
    assert sum(names != before[d] for d, names in files(path).items()) == 1
    store.overwrite_station_cities(spark, rows([], 2), cleared, path)
    got = {r.city_id: r.station_id for r in store.read_station_store(spark, path).collect()}
    assert got == {f"CITY_{c}": 2 if c == 3 else 1 for c in range(300) if c != 5}


def test_lists_with_a_folder_for_each_city_are_taken_over(spark, tmp_path):
    path = str(tmp_path / "lists")
    rows = spark.createDataFrame([("A", 1, 50.0, 20.0, None, None, None, None), ("B", 2, 50.0, 20.0, None, None, None, None)], schemas.CITY_STATIONS)
    rows.write.partitionBy("city_id").parquet(path)
    store.overwrite_station_cities(spark, rows.where("city_id = 'A'").replace(1, 5, "station_id"), rows.select("city_id").limit(0), path)
    assert {(r.city_id, r.station_id) for r in store.read_station_store(spark, path).collect()} == {("A", 5), ("B", 2)}
    assert set(os.listdir(path)) >= {"_layout", "bucket=0"} and "city_id=A" not in os.listdir(path)
