"""Hand-checked answers on the 27-reading example network, and one case per
semantic rule (membership, tie-breaks, bounds, limits, UTC hours)."""

from __future__ import annotations

from datetime import datetime

import pytest

from airstats.plans import statistics as st
from tests.fixture import write_tables


@pytest.fixture()
def net(spark, tmp_path):
    return write_tables(spark, str(tmp_path))


def test_hour_weighted_city_averages_rank_katowice_first(spark, net):
    out = st.city_report(spark, net).collect()
    assert [r.city_id for r in out] == ["KATOWICE", "BIALYSTOK", "WROCLAW"]
    assert [round(r.avg_value, 6) for r in out] == [45.875, 45.729167, 45.104167]
    assert [r.line for r in out] == ["Katowice - 45.88", "Białystok - 45.73", "Wrocław - 45.10"]


def test_hourly_profile_values(spark, net):
    got = {(r.city_id, r.hour): round(r.hour_avg, 6)
           for r in st.hourly_profile(spark, net).collect()}
    assert got[("KATOWICE", 12)] == 44 and got[("KATOWICE", 22)] == 44.5
    assert got[("BIALYSTOK", 22)] == 48.25 and got[("BIALYSTOK", 23)] == 47.666667
    assert got[("WROCLAW", 23)] == 50.666667 and got[("WROCLAW", 14)] == 45


def test_peak_hours(spark, net):
    got = {r.city_id: (r.hour, round(r.hour_avg, 6), r.line)
           for r in st.peak_hour_report(spark, net).collect()}
    assert got["BIALYSTOK"] == (22, 48.25, "22:00 - 48.25")
    assert got["KATOWICE"][0] == 23 and got["WROCLAW"][0] == 23


def test_reading_counts(spark, net):
    got = {r.city_id: r.n for r in st.city_reading_counts(spark, net).collect()}
    assert got == {"BIALYSTOK": 9, "KATOWICE": 9, "WROCLAW": 9}


def test_exceedance_ranking_follows_the_limit_test(spark, net):
    out = st.exceedance_report(spark, net, a="2019-12-29T00:00:00Z",
                               b="2019-12-31T23:00:00Z").collect()
    # Peaks of 48 and 45 are under the PM10 limit of 50, so seven stations remain;
    # equal peaks of 51 go to the lowest station id.
    assert [(r.station_id, r.peak_value) for r in out] == [
        (43, 60), (787, 55), (2920, 54), (2141, 53), (2227, 51), (7978, 51), (9983, 51)]
    first = out[0]
    assert first.label == "Katowice - 43" and first.street == "Test Street 43" and first.number == "2B"
    assert first.pct_of_limit == 120.0 and first.peak_from_ts == datetime(2019, 12, 30, 22)


def test_percent_of_limit_cuts_the_peak_first(spark, tmp_path):
    net = write_tables(spark, str(tmp_path), readings_extra=[
        (43, "2019-12-30T10:00:00.000Z", "2019-12-30T11:00:00.000Z", "PM10", 77.68, None)])
    top = st.exceedance_report(spark, net, a="2019-12-30T10:00:00Z",
                               b="2019-12-30T10:00:00Z").collect()
    assert [(r.station_id, r.pct_of_limit, r.pct_of_limit_exact) for r in top] == \
        [(43, 154.0, 155.36)]


def test_shared_station_counts_in_both_cities_and_once_in_ranking(spark, tmp_path):
    # Station 43 is also listed by Wrocław, with an address in a third town.
    net = write_tables(spark, str(tmp_path), stations_extra=[
        ("WROCLAW", 43, 50.28, 19.05, "Gliwice", "Poland", "Test Street 43", "2B")])
    counts = {r.city_id: r.n for r in st.city_reading_counts(spark, net).collect()}
    assert counts == {"BIALYSTOK": 9, "KATOWICE": 9, "WROCLAW": 12}
    top = st.exceedance_report(spark, net, a="2019-12-29T00:00:00Z",
                               b="2019-12-31T23:00:00Z").collect()
    assert [r.station_id for r in top].count(43) == 1


def test_unlisted_station_and_invalid_rows_are_left_out(spark, tmp_path):
    net = write_tables(spark, str(tmp_path), readings_extra=[
        (5555, "2019-12-29T12:00:00.000Z", "2019-12-29T13:00:00.000Z", "PM10", 99.0, None),
        (43, "2019-11-31T12:00:00.000Z", "2019-12-01T13:00:00.000Z", "PM10", 99.0, None),
        (43, "2019-12-29T12:00:00.000Z", "2019-12-29T13:00:00.000Z", "PM10", float("nan"), None),
        (43, "2019-12-29T12:00:00.000Z", "2019-12-29T13:00:00.000Z", "PM10", None, None)])
    counts = {r.city_id: r.n for r in st.city_reading_counts(spark, net).collect()}
    assert counts == {"BIALYSTOK": 9, "KATOWICE": 9, "WROCLAW": 9}
    assert 5555 not in {r.station_id for r in st.scan_readings(spark, net).collect()}


def test_city_without_stations_counts_zero_and_city_without_pm10_is_not_ranked(spark, tmp_path):
    net = write_tables(
        spark, str(tmp_path),
        cities_extra=[("LODZ", "Łódź", "Łodz", 51.759, 19.456, "LODZKIE"),
                      ("OPOLE", "Opole", "Opole", 50.675, 17.921, "SLASKIE")],
        stations_extra=[("OPOLE", 7, 50.676, 17.92, "Opole", "Poland", None, None)],
        readings_extra=[(7, "2019-12-29T12:00:00.000Z", "2019-12-29T13:00:00.000Z", "NO2",
                         300.0, None)])
    counts = {r.city_id: r.n for r in st.city_reading_counts(spark, net).collect()}
    assert counts["LODZ"] == 0 and counts["OPOLE"] == 1
    assert "OPOLE" not in {r.city_id for r in st.city_report(spark, net).collect()}


def test_peak_of_exactly_the_limit_is_in_and_null_address_city_is_out(spark, tmp_path):
    net = write_tables(
        spark, str(tmp_path),
        stations_extra=[("KATOWICE", 8, 50.27, 19.04, None, "Poland", None, None)],
        readings_extra=[(8, "2019-12-29T12:00:00.000Z", "2019-12-29T13:00:00.000Z", "PM10",
                         99.0, None)])
    top = st.exceedance_report(spark, net, a="2019-12-29T00:00:00Z",
                               b="2019-12-31T23:00:00Z").collect()
    assert 8 not in {r.station_id for r in top}
    assert 787 in {r.station_id for r in top}  # its peak in the period is 55
    counts = {r.city_id: r.n for r in st.city_reading_counts(spark, net).collect()}
    assert counts["KATOWICE"] == 10


def test_period_bounds(spark, net):
    both = st.readings_in_range(spark, net, a="2019-12-29T22:00:00Z", b="2019-12-29T23:00:00Z")
    assert both.count() == 12  # rows on each bound are kept
    one = st.readings_in_range(spark, net, a="2019-12-29T12:00:00Z", b="2019-12-29T12:00:00Z")
    assert one.count() == 3
    assert st.readings_in_range(spark, net, a=None, b=None).count() == 27
    with pytest.raises(ValueError):
        st.readings_in_range(spark, net, a="2019-12-30T00:00:00Z", b="2019-12-29T00:00:00Z")


def test_hours_are_utc_whatever_the_session_zone(spark, tmp_path):
    net = write_tables(spark, str(tmp_path), readings_extra=[
        (43, "2019-10-27T01:00:00.000Z", "2019-10-27T02:00:00.000Z", "PM10", 10.0, None)])
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Warsaw")
    try:
        hours = {r.hour for r in st.scan_readings(spark, net).collect()
                 if r.from_ts.replace(tzinfo=None) and r.value == 10.0}
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert hours == {1}


def test_equal_peaks_take_the_earliest_start(spark, tmp_path):
    net = write_tables(spark, str(tmp_path), readings_extra=[
        (43, "2019-12-28T05:00:00.000Z", "2019-12-28T06:00:00.000Z", "PM10", 60.0, None)])
    peaks = {r.station_id: r for r in st.peak_reading(spark, net).collect()}
    assert peaks[43].value == 60 and peaks[43].from_ts == datetime(2019, 12, 28, 5)
