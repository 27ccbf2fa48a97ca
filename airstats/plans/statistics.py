"""Network statistics: city profiles, rankings, station summaries and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstats.functions.time import in_period, utc_hour
from airstats.operators import aggregates as agg
from airstats.operators import readings as rd
from airstats.operators.reports import exceedance_report as _exceedance_report
from airstats.operators.reports import require_limit
from airstats.operators.series import drilldown
from airstats.plans.common_sql import (CITY_READINGS_SQL, LISTED_READINGS_SQL, VALID_READINGS_SQL,
                                       TYPED_READINGS_SQL)
from airstats.sources.tables import Tables

DEFAULT_PERIOD = ("2024-12-01T00:00:00Z", "2024-12-07T23:00:00Z")


def _city_rows(t: Tables, param: str | None = None) -> DataFrame:
    readings = t.readings
    if param is not None:
        readings = readings.where(F.col("param") == param)
    return rd.city_readings(readings, t.city_stations)


def typed_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored reading with parsed times, the UTC hour and a validity flag."""
    return rd.typed_readings(Tables(spark, tables_dir).raw_readings)


TYPED_READINGS_JOB_SQL = f"""
SELECT station_id, from_datetime, from_ts, till_ts, param, value,
       CAST(hour(from_ts) AS INTEGER) AS hour, stored_hour,
       (from_ts IS NOT NULL AND till_ts IS NOT NULL AND value IS NOT NULL
        AND NOT isnan(value)) AS is_valid
FROM ({TYPED_READINGS_SQL}) t
"""


def scan_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid readings of listed stations with their UTC hour and day."""
    t = Tables(spark, tables_dir)
    return rd.scan_readings(t.readings, t.city_stations)


SCAN_READINGS_SQL = f"""
SELECT station_id, from_ts, till_ts, param, value, CAST(hour(from_ts) AS INTEGER) AS hour,
       CAST(from_ts AS DATE) AS day
FROM ({LISTED_READINGS_SQL}) v
"""


def city_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid readings of each city's listed stations, once per city holding the station."""
    t = Tables(spark, tables_dir)
    return rd.city_readings(t.readings, t.city_stations)


CITY_READINGS_JOB_SQL = CITY_READINGS_SQL


def _profile(t: Tables, param: str | None = None) -> DataFrame:
    """The hourly profile, from stored totals if the session names them."""
    totals = t.hour_totals
    if totals is None:
        return agg.hourly_profile(_city_rows(t, param))
    return agg.hourly_profile_of_totals(totals if param is None else totals.where(F.col("param") == param), rd.membership(t.city_stations))


def hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean per city, code and UTC hour of day, pooling all days and stations."""
    return _profile(Tables(spark, tables_dir))


HOURLY_PROFILE_SQL = f"""
SELECT city_id, param, CAST(hour(from_ts) AS INTEGER) AS hour, avg(value) AS hour_avg,
       count(*) AS n
FROM ({CITY_READINGS_SQL}) c GROUP BY ALL
"""


def city_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each city's average per code as the unweighted mean of its hour-of-day means."""
    return agg.city_averages(_profile(Tables(spark, tables_dir)))


CITY_AVERAGES_SQL = f"""
SELECT city_id, param, avg(hour_avg) AS avg_value, CAST(count(*) AS INTEGER) AS hours
FROM ({HOURLY_PROFILE_SQL}) p GROUP BY ALL
"""


def city_report(spark: SparkSession, tables_dir: str, param: str = "PM10",
                k: int = 10) -> DataFrame:
    """The k cities with the highest hour-weighted average of ``param``, with a line each."""
    t = Tables(spark, tables_dir)
    averages = agg.city_averages(_profile(t, param))
    return agg.city_report(averages, t.cities, t.parameters, k)


CITY_REPORT_SQL = f"""
WITH a AS (
  SELECT city_id, param, avg(hour_avg) AS avg_value FROM (
    SELECT city_id, param, hour(from_ts) AS h, avg(value) AS hour_avg
    FROM ({CITY_READINGS_SQL}) c WHERE param = 'PM10' GROUP BY ALL) GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY avg_value DESC, city_id) AS INTEGER) AS rank
      FROM a)
SELECT rank, r.city_id, c.name, r.param, p.limit_value, avg_value,
       c.name || ' - ' || printf('%.2f', round(avg_value::DECIMAL(38, 10), 2)) AS line
FROM r LEFT JOIN cities c USING (city_id) LEFT JOIN parameters p USING (param)
WHERE rank <= 10 ORDER BY rank
"""


def peak_hour_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every city and code the UTC hour of day with the highest mean, as a line."""
    t = Tables(spark, tables_dir)
    return agg.peak_hour_report(_profile(t), t.cities, t.parameters)


PEAK_HOUR_REPORT_SQL = f"""
WITH p AS (
  SELECT city_id, param, CAST(hour(from_ts) AS INTEGER) AS hour, avg(value) AS hour_avg
  FROM ({CITY_READINGS_SQL}) c GROUP BY ALL),
b AS (SELECT *, row_number() OVER (PARTITION BY city_id, param
                                   ORDER BY hour_avg DESC, hour) AS rn FROM p)
SELECT b.city_id, c.name, b.param, x.limit_value, hour, hour_avg,
       CAST(hour AS VARCHAR) || ':00 - ' || printf('%.2f', round(hour_avg::DECIMAL(38, 10), 2))
         AS line
FROM b LEFT JOIN cities c USING (city_id) LEFT JOIN parameters x USING (param)
WHERE rn = 1
"""


def city_reading_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid readings per catalogue city over every code, 0 when none."""
    t = Tables(spark, tables_dir)
    return agg.city_reading_counts(_city_rows(t), t.cities)


CITY_READING_COUNTS_SQL = f"""
SELECT c.city_id, coalesce(n, 0) AS n
FROM cities c LEFT JOIN (SELECT city_id, count(*) AS n FROM ({CITY_READINGS_SQL}) r
                         GROUP BY city_id) USING (city_id)
"""


def hour_of_week_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean per city, code and UTC hour of the week (0 = Monday 00:00)."""
    return agg.hour_of_week_profile(_city_rows(Tables(spark, tables_dir)))


HOUR_OF_WEEK_PROFILE_SQL = f"""
SELECT city_id, param, CAST((isodow(from_ts) - 1) * 24 + hour(from_ts) AS INTEGER) AS how,
       avg(value) AS mean_value, count(*) AS n
FROM ({CITY_READINGS_SQL}) c GROUP BY ALL
"""


def daily_station_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, minimum, maximum and mean per listed station, code and UTC day."""
    t = Tables(spark, tables_dir)
    return agg.daily_station_stats(rd.listed_readings(t.readings, t.city_stations))


DAILY_STATION_STATS_SQL = f"""
SELECT station_id, param, CAST(from_ts AS DATE) AS day, count(*) AS n, min(value) AS min_value,
       max(value) AS max_value, avg(value) AS mean_value
FROM ({LISTED_READINGS_SQL}) v GROUP BY ALL
"""


def city_daily_ranking(spark: SparkSession, tables_dir: str, param: str = "PM10") -> DataFrame:
    """Daily league table of cities by plain mean of ``param``, dense-ranked."""
    return agg.city_daily_ranking(_city_rows(Tables(spark, tables_dir), param), param)


CITY_DAILY_RANKING_SQL = f"""
WITH d AS (SELECT CAST(from_ts AS DATE) AS day, city_id, avg(value) AS mean_value, count(*) AS n
           FROM ({CITY_READINGS_SQL}) c WHERE param = 'PM10' GROUP BY ALL)
SELECT day, city_id, mean_value, n,
       CAST(dense_rank() OVER (PARTITION BY day ORDER BY mean_value DESC) AS INTEGER) AS rank
FROM d
"""


def province_rollup(spark: SparkSession, tables_dir: str, param: str = "PM10") -> DataFrame:
    """Count and mean of ``param`` per city, per province and for the whole network."""
    t = Tables(spark, tables_dir)
    return agg.province_rollup(_city_rows(t, param), t.cities, param)


PROVINCE_ROLLUP_SQL = f"""
WITH b AS (SELECT c.province_id, r.city_id, r.value FROM ({CITY_READINGS_SQL}) r
           JOIN cities c USING (city_id) WHERE r.param = 'PM10')
SELECT 'city' AS level, province_id, city_id, count(*) AS n, avg(value) AS mean_value
  FROM b GROUP BY province_id, city_id
UNION ALL
SELECT 'province', province_id, NULL, count(*), avg(value) FROM b GROUP BY province_id
UNION ALL
SELECT 'all', NULL, NULL, count(*), avg(value) FROM b HAVING count(*) > 0
"""


def value_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings of limited codes per province and band of the limit."""
    t = Tables(spark, tables_dir)
    return agg.value_histogram(_city_rows(t), t.cities, t.parameters)


VALUE_HISTOGRAM_SQL = f"""
WITH b AS (SELECT c.province_id, r.param, r.value / p.limit_value AS f
           FROM ({CITY_READINGS_SQL}) r JOIN cities c USING (city_id)
           JOIN parameters p ON p.param = r.param AND p.limit_value IS NOT NULL)
SELECT province_id, param,
       CASE WHEN f < 0 THEN 'below_0' WHEN f < 0.5 THEN '0_50' WHEN f < 1 THEN '50_100'
            WHEN f < 1.5 THEN '100_150' WHEN f < 2 THEN '150_200' ELSE 'over_200' END AS band,
       count(*) AS n
FROM b GROUP BY ALL
"""


def readings_with_limits(spark: SparkSession, tables_dir: str, mode: str = "all") -> DataFrame:
    """Valid readings of listed stations with catalogue entry, limit and exceedance flag."""
    t = Tables(spark, tables_dir)
    return agg.with_limits(rd.listed_readings(t.readings, t.city_stations), t.parameters, mode)


READINGS_WITH_LIMITS_SQL = f"""
SELECT v.station_id, v.from_ts, v.till_ts, v.param, v.value, p.label, p.limit_value,
       p.is_pollutant, v.value >= p.limit_value AS exceeds
FROM ({LISTED_READINGS_SQL}) v LEFT JOIN parameters p USING (param)
"""


def exceedance_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listed station, limited code and UTC day: hours and readings at the limit."""
    t = Tables(spark, tables_dir)
    return agg.exceedance_hours(rd.listed_readings(t.readings, t.city_stations), t.parameters)


EXCEEDANCE_HOURS_SQL = f"""
SELECT station_id, v.param, CAST(from_ts AS DATE) AS day,
       CAST(count(DISTINCT CASE WHEN value >= limit_value THEN date_trunc('hour', from_ts) END)
            AS INTEGER) AS exceed_hours,
       CAST(sum(CASE WHEN value >= limit_value THEN 1 ELSE 0 END) AS BIGINT) AS exceed_readings,
       max(value) AS max_value
FROM ({LISTED_READINGS_SQL}) v JOIN parameters p ON p.param = v.param
WHERE p.limit_value IS NOT NULL GROUP BY ALL
"""


def latest_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listed station's latest reading of every code with limit and percent of limit."""
    t = Tables(spark, tables_dir)
    return agg.latest_conditions(rd.listed_readings(t.readings, t.city_stations), t.parameters)


LATEST_CONDITIONS_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY station_id, param
                                        ORDER BY from_ts DESC, value DESC) AS rn
           FROM ({LISTED_READINGS_SQL}) v)
SELECT station_id, r.param, from_ts, value, p.limit_value,
       value / p.limit_value * 100 AS pct_of_limit
FROM r LEFT JOIN parameters p USING (param) WHERE rn = 1
"""


def peak_reading(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole reading with the highest value per listed station and code."""
    t = Tables(spark, tables_dir)
    return agg.peak_readings(rd.listed_readings(t.readings, t.city_stations))


PEAK_READING_SQL = f"""
SELECT station_id, param, from_ts, till_ts, value FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id, param
                               ORDER BY value DESC, from_ts, till_ts) AS rn
  FROM ({LISTED_READINGS_SQL}) v) WHERE rn = 1
"""


def peak_reading_in_range(spark: SparkSession, tables_dir: str, a=DEFAULT_PERIOD[0],
                          b=DEFAULT_PERIOD[1]) -> DataFrame:
    """The highest reading per listed station and code starting within ``[a, b]``."""
    t = Tables(spark, tables_dir)
    rows = rd.listed_readings(rd.within_days(t.readings, a, b), t.city_stations)
    return agg.peak_readings(rows, a, b)


PEAK_READING_IN_RANGE_SQL = f"""
SELECT station_id, param, from_ts, till_ts, value FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id, param
                               ORDER BY value DESC, from_ts, till_ts) AS rn
  FROM ({LISTED_READINGS_SQL}) v
  WHERE from_ts BETWEEN TIMESTAMP '2024-12-01 00:00:00' AND TIMESTAMP '2024-12-07 23:00:00')
WHERE rn = 1
"""


def latest_reading_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's high-water mark: its latest stored interval start, any code or value."""
    return agg.high_water_marks(rd.stored_starts(Tables(spark, tables_dir).raw_readings))


LATEST_READING_TIME_SQL = f"""
SELECT station_id, max(from_ts) AS latest_from_ts FROM ({TYPED_READINGS_SQL}) t
WHERE from_ts IS NOT NULL GROUP BY station_id
"""


def station_timestamps(spark: SparkSession, tables_dir: str,
                       station_id: int | None = None) -> DataFrame:
    """Each listed station's distinct interval starts, ascending."""
    t = Tables(spark, tables_dir)
    starts = rd.only_listed(rd.stored_starts(t.raw_readings), t.city_stations)
    if station_id is not None:
        starts = starts.where(F.col("station_id") == station_id)
    return starts.distinct().orderBy("station_id", "from_ts")


STATION_TIMESTAMPS_SQL = f"""
SELECT DISTINCT station_id, from_ts FROM ({TYPED_READINGS_SQL}) t
WHERE from_ts IS NOT NULL AND station_id IN (SELECT station_id FROM city_stations)
ORDER BY station_id, from_ts
"""


def all_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct interval starts across all listed stations, ascending."""
    t = Tables(spark, tables_dir)
    return (rd.only_listed(rd.stored_starts(t.raw_readings), t.city_stations)
            .select("from_ts").distinct().orderBy("from_ts"))


ALL_TIMESTAMPS_SQL = f"""
SELECT DISTINCT from_ts FROM ({TYPED_READINGS_SQL}) t
WHERE from_ts IS NOT NULL AND station_id IN (SELECT station_id FROM city_stations)
ORDER BY from_ts
"""


def station_parameters(spark: SparkSession, tables_dir: str,
                       station_id: int | None = None) -> DataFrame:
    """The distinct catalogued pollutants each listed station reports."""
    t = Tables(spark, tables_dir)
    rows = rd.listed_readings(t.readings, t.city_stations)
    if station_id is not None:
        rows = rows.where(F.col("station_id") == station_id)
    pollutants = t.parameters.where(F.col("is_pollutant")).select("param")
    return (rows.select("station_id", "param").distinct()
            .join(F.broadcast(pollutants), "param", "left_semi")
            .select("station_id", "param"))


STATION_PARAMETERS_SQL = f"""
SELECT DISTINCT station_id, param FROM ({LISTED_READINGS_SQL}) v
WHERE param IN (SELECT param FROM parameters WHERE is_pollutant)
"""


def station_readings(spark: SparkSession, tables_dir: str, station_id: int = 2001,
                     param: str | None = "PM10") -> DataFrame:
    """All valid readings of one listed station, optionally of one exact code."""
    t = Tables(spark, tables_dir)
    readings = t.readings_of(station_id)
    if param is not None:
        readings = readings.where(F.col("param") == param)
    listed = t.city_stations.where(F.col("station_id") == station_id)
    return rd.only_listed(rd.valid_readings(readings), listed)


STATION_READINGS_SQL = f"""
SELECT * FROM ({LISTED_READINGS_SQL}) v WHERE station_id = 2001 AND param = 'PM10'
"""


def readings_in_range(spark: SparkSession, tables_dir: str, a="2024-11-01T00:00:00Z",
                      b="2024-11-30T23:00:00Z") -> DataFrame:
    """Valid readings of listed stations starting in ``[a, b]``; either bound optional."""
    t = Tables(spark, tables_dir)
    cond = in_period("from_ts", a, b)
    return rd.listed_readings(rd.within_days(t.readings, a, b), t.city_stations).where(cond)


READINGS_IN_RANGE_SQL = f"""
SELECT * FROM ({LISTED_READINGS_SQL}) v
WHERE from_ts BETWEEN TIMESTAMP '2024-11-01 00:00:00' AND TIMESTAMP '2024-11-30 23:00:00'
"""


def exceedance_report(spark: SparkSession, tables_dir: str, param: str = "PM10",
                      a=DEFAULT_PERIOD[0], b=DEFAULT_PERIOD[1], k: int = 10) -> DataFrame:
    """The k stations whose peak of ``param`` in ``[a, b]`` reached its limit, ranked."""
    t = Tables(spark, tables_dir)
    require_limit(t.parameters, param)
    readings = rd.within_days(t.readings.where(F.col("param") == param), a, b)
    rows = rd.listed_readings(readings, t.city_stations)
    return _exceedance_report(rows, t.city_stations, t.parameters, param, a, b, k)


EXCEEDANCE_REPORT_SQL = f"""
WITH v AS (SELECT * FROM ({LISTED_READINGS_SQL}) x WHERE param = 'PM10'
           AND from_ts BETWEEN TIMESTAMP '2024-12-01 00:00:00' AND TIMESTAMP '2024-12-07 23:00:00'),
pk AS (SELECT station_id, param, value, from_ts FROM (
         SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY value DESC, from_ts) rn
         FROM v) WHERE rn = 1),
ad AS (SELECT station_id, address_city, street, number FROM (
         SELECT *, row_number() OVER (PARTITION BY station_id
                                      ORDER BY city_id, street NULLS LAST, number NULLS LAST) rn
         FROM city_stations) WHERE rn = 1),
h AS (SELECT pk.*, p.limit_value, ad.address_city, ad.street, ad.number
      FROM pk JOIN parameters p USING (param) JOIN ad USING (station_id)
      WHERE value >= p.limit_value AND ad.address_city IS NOT NULL),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY value DESC, station_id) AS INTEGER) AS rank
      FROM h)
SELECT rank, station_id, param, limit_value, address_city || ' - ' || CAST(station_id AS VARCHAR)
       AS label, street, CASE WHEN street IS NOT NULL THEN number END AS number,
       value AS peak_value, from_ts AS peak_from_ts,
       round(CAST(trunc(value) AS DOUBLE) / limit_value * 100, 2) AS pct_of_limit,
       round(value / limit_value * 100, 2) AS pct_of_limit_exact
FROM r WHERE rank <= 10 ORDER BY rank
"""


def station_drilldown(spark: SparkSession, tables_dir: str, a=DEFAULT_PERIOD[0],
                      b=DEFAULT_PERIOD[1]) -> DataFrame:
    """Chart rows of every listed station and code in ``[a, b]`` with limit line and span."""
    t = Tables(spark, tables_dir)
    rows = rd.listed_readings(t.readings, t.city_stations)
    recent = rd.listed_readings(rd.within_days(t.readings, a, b), t.city_stations)
    return drilldown(rows, recent, t.parameters, a, b)


STATION_DRILLDOWN_SQL = f"""
WITH v AS ({LISTED_READINGS_SQL}),
s AS (SELECT station_id, param, max(value) AS peak,
             min(from_ts) FILTER (WHERE from_ts BETWEEN TIMESTAMP '2024-12-01 00:00:00'
                                  AND TIMESTAMP '2024-12-07 23:00:00') AS f,
             max(from_ts) FILTER (WHERE from_ts BETWEEN TIMESTAMP '2024-12-01 00:00:00'
                                  AND TIMESTAMP '2024-12-07 23:00:00') AS l
      FROM v GROUP BY ALL),
s2 AS (SELECT s.*, CASE WHEN peak >= p.limit_value THEN p.limit_value END AS limit_line
       FROM s LEFT JOIN parameters p USING (param))
SELECT v.station_id, v.param, v.from_ts, v.value, s2.limit_line,
       CASE WHEN limit_line IS NOT NULL THEN f END AS span_first,
       CASE WHEN limit_line IS NOT NULL THEN l END AS span_last
FROM v JOIN s2 USING (station_id, param)
WHERE v.from_ts BETWEEN TIMESTAMP '2024-12-01 00:00:00' AND TIMESTAMP '2024-12-07 23:00:00'
"""


def exceedance_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listed station, limited code and year: days whose daily mean reached the limit."""
    t = Tables(spark, tables_dir)
    return agg.exceedance_days(rd.listed_readings(t.readings, t.city_stations), t.parameters)


EXCEEDANCE_DAYS_SQL = f"""
WITH d AS (SELECT station_id, v.param, p.limit_value, CAST(from_ts AS DATE) AS day,
                  avg(value) AS m
           FROM ({LISTED_READINGS_SQL}) v JOIN parameters p ON p.param = v.param
           WHERE p.limit_value IS NOT NULL GROUP BY ALL)
SELECT station_id, param, CAST(year(day) AS INTEGER) AS year,
       CAST(sum(CASE WHEN m >= limit_value THEN 1 ELSE 0 END) AS INTEGER) AS exceed_days,
       CAST(count(*) AS INTEGER) AS days_with_data, max(m) AS max_daily_mean
FROM d GROUP BY station_id, param, year(day)
"""


def city_exceedance_days(spark: SparkSession, tables_dir: str, param: str = "PM10") -> DataFrame:
    """Per city and year: days on which any listed station's daily mean reached the limit."""
    t = Tables(spark, tables_dir)
    rows = rd.valid_readings(t.readings.where(F.col("param") == param))
    return agg.city_exceedance_days(rows, rd.membership(t.city_stations), t.parameters)


CITY_EXCEEDANCE_DAYS_SQL = f"""
WITH d AS (SELECT city_id, station_id, CAST(from_ts AS DATE) AS day, avg(value) AS m
           FROM ({CITY_READINGS_SQL}) v WHERE param = 'PM10' GROUP BY ALL),
c AS (SELECT city_id, day, max(m) AS m FROM d GROUP BY ALL)
SELECT city_id, CAST(year(day) AS INTEGER) AS year,
       count(*) FILTER (WHERE m >= limit_value * (1 - 1e-9)) AS exceed_days, count(*) AS data_days
FROM c, parameters WHERE param = 'PM10' AND limit_value IS NOT NULL GROUP BY ALL
"""


def city_lookup(spark: SparkSession, tables_dir: str, city_id: str | None = None, param: str | None = None,
                station_id: int = 2001) -> DataFrame:
    """One city's readings, peak reading and peak hour per code, or for one code.

    Without a city, the first one whose list holds ``station_id``. The city's
    stations and the code are filters of the readings scan.
    """
    t = Tables(spark, tables_dir)
    if city_id is None:
        city_id = t.city_stations.where(F.col("station_id") == station_id).agg(F.min("city_id")).first()[0]
    # A list holds at most the 50 nearest stations.
    stations = [r[0] for r in t.city_stations.where(F.col("city_id") == city_id).select("station_id").distinct().collect()]
    raw = t.readings.where(F.col("station_id").isin(stations))
    rows = rd.valid_readings(raw if param is None else raw.where(F.col("param") == param))
    peak = F.max(F.struct("value", (-F.unix_micros("from_ts")).alias("at"), (-F.col("station_id")).alias("station")))
    hours = rows.groupBy("param", utc_hour("from_ts").alias("hour")).agg(
        F.count("*").alias("n"), F.avg("value").alias("mean"), peak.alias("peak"))
    best = hours.groupBy("param").agg(F.sum("n").alias("n"), F.max("peak").alias("peak"),
                                      F.max(F.struct("mean", (-F.col("hour")).alias("hour"))).alias("best"))
    limits = F.broadcast(t.parameters.select("param", "limit_value"))
    return best.join(limits, "param", "left").select(
        F.lit(city_id).cast("string").alias("city_id"), "param", "limit_value", "n", F.col("peak.value").alias("peak_value"),
        (-F.col("peak.station")).alias("peak_station_id"), F.timestamp_micros(-F.col("peak.at")).alias("peak_from_ts"),
        (-F.col("best.hour")).alias("peak_hour"), F.col("best.mean").alias("hour_avg"))


CITY_LOOKUP_SQL = f"""
WITH c AS (SELECT min(city_id) AS city_id FROM city_stations WHERE station_id = 2001),
r AS (SELECT c.city_id, v.* FROM ({VALID_READINGS_SQL}) v, c
      WHERE station_id IN (SELECT station_id FROM city_stations WHERE city_id = c.city_id)),
h AS (SELECT param, hour(from_ts) AS hour, avg(value) AS mean FROM r GROUP BY ALL),
b AS (SELECT * FROM h QUALIFY row_number() OVER (PARTITION BY param ORDER BY mean DESC, hour) = 1),
p AS (SELECT *, count(*) OVER (PARTITION BY param) AS n FROM r
      QUALIFY row_number() OVER (PARTITION BY param ORDER BY value DESC, from_ts, station_id) = 1)
SELECT p.city_id, p.param, limit_value, p.n, p.value AS peak_value, p.station_id AS peak_station_id,
       p.from_ts AS peak_from_ts, b.hour AS peak_hour, b.mean AS hour_avg
FROM p JOIN b USING (param) LEFT JOIN parameters USING (param)
"""
