"""Statistics jobs against their reference SQL on DuckDB, at sf0.01."""

from __future__ import annotations

import pytest

from airstats.plans import statistics as st
from tests.compare import assert_same_bag
from tests.conftest import data_dir, duck

CASES = [
    (st.typed_readings, st.TYPED_READINGS_JOB_SQL),
    (st.scan_readings, st.SCAN_READINGS_SQL),
    (st.city_readings, st.CITY_READINGS_JOB_SQL),
    (st.hourly_profile, st.HOURLY_PROFILE_SQL),
    (st.city_averages, st.CITY_AVERAGES_SQL),
    (st.city_report, st.CITY_REPORT_SQL),
    (st.peak_hour_report, st.PEAK_HOUR_REPORT_SQL),
    (st.city_reading_counts, st.CITY_READING_COUNTS_SQL),
    (st.hour_of_week_profile, st.HOUR_OF_WEEK_PROFILE_SQL),
    (st.daily_station_stats, st.DAILY_STATION_STATS_SQL),
    (st.city_daily_ranking, st.CITY_DAILY_RANKING_SQL),
    (st.province_rollup, st.PROVINCE_ROLLUP_SQL),
    (st.value_histogram, st.VALUE_HISTOGRAM_SQL),
    (st.readings_with_limits, st.READINGS_WITH_LIMITS_SQL),
    (st.exceedance_hours, st.EXCEEDANCE_HOURS_SQL),
    (st.latest_conditions, st.LATEST_CONDITIONS_SQL),
    (st.peak_reading, st.PEAK_READING_SQL),
    (st.peak_reading_in_range, st.PEAK_READING_IN_RANGE_SQL),
    (st.latest_reading_time, st.LATEST_READING_TIME_SQL),
    (st.station_timestamps, st.STATION_TIMESTAMPS_SQL),
    (st.all_timestamps, st.ALL_TIMESTAMPS_SQL),
    (st.station_parameters, st.STATION_PARAMETERS_SQL),
    (st.station_readings, st.STATION_READINGS_SQL),
    (st.readings_in_range, st.READINGS_IN_RANGE_SQL),
    (st.exceedance_report, st.EXCEEDANCE_REPORT_SQL),
    (st.station_drilldown, st.STATION_DRILLDOWN_SQL),
    (st.exceedance_days, st.EXCEEDANCE_DAYS_SQL),
    (st.city_lookup, st.CITY_LOOKUP_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, scale):
    assert_same_bag(job(spark, data_dir(scale)), duck(scale), sql)
