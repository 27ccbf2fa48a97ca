"""Hourly-series jobs: rolling means, gap filling, gaps, episodes, ratios, as-of lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstats.operators import approx as ap
from airstats.operators import readings as rd
from airstats.operators import series as se
from airstats.plans.common_sql import LISTED_READINGS_SQL, VALID_READINGS_SQL
from airstats.sources.tables import Tables

# The stored span the coverage job measures, start inclusive, end exclusive.
COVERAGE_SPAN = ("2024-10-01T00:00:00Z", "2025-01-01T00:00:00Z")


def _listed(t: Tables, *codes: str) -> DataFrame:
    readings = t.readings
    if codes:
        readings = readings.where(F.col("param").isin(*codes))
    return rd.listed_readings(readings, t.city_stations)


def rolling_24h_mean(spark: SparkSession, tables_dir: str, hours: int = 24) -> DataFrame:
    """Trailing 24-hour mean of hourly means per listed station, code and hour with data."""
    t = Tables(spark, tables_dir)
    return se.rolling_mean(se.hourly_means(_listed(t)), hours)


ROLLING_24H_MEAN_SQL = f"""
WITH h AS (SELECT station_id, param, date_trunc('hour', from_ts) AS hour_ts, avg(value) AS hour_mean
           FROM ({LISTED_READINGS_SQL}) v GROUP BY ALL)
SELECT station_id, param, hour_ts, hour_mean,
       avg(hour_mean) OVER w AS rolling_mean, CAST(count(*) OVER w AS INTEGER) AS n_hours
FROM h WINDOW w AS (PARTITION BY station_id, param ORDER BY hour_ts
                    RANGE BETWEEN INTERVAL 23 HOURS PRECEDING AND CURRENT ROW)
"""


def gap_filled_series(spark: SparkSession, tables_dir: str, max_gap: int = 6) -> DataFrame:
    """Hourly series per listed station and code with gaps of up to ``max_gap`` hours filled."""
    t = Tables(spark, tables_dir)
    return se.gap_filled(se.hourly_means(_listed(t)), max_gap)


GAP_FILLED_SERIES_SQL = f"""
WITH h AS (SELECT station_id, param, date_trunc('hour', from_ts) AS h1, avg(value) AS v1
           FROM ({LISTED_READINGS_SQL}) v GROUP BY ALL),
p AS (SELECT *, lead(h1) OVER w AS h2, lead(v1) OVER w AS v2 FROM h
      WINDOW w AS (PARTITION BY station_id, param ORDER BY h1))
SELECT station_id, param, h1 AS hour_ts, v1 AS value, false AS filled FROM p
UNION ALL
SELECT station_id, param, g.hh AS hour_ts,
       v1 + (v2 - v1) * (epoch(g.hh) - epoch(h1)) / (epoch(h2) - epoch(h1)) AS value, true
FROM p, LATERAL (SELECT unnest(generate_series(h1 + INTERVAL 1 HOUR, h2 - INTERVAL 1 HOUR,
                                                INTERVAL 1 HOUR)) AS hh) g
WHERE h2 IS NOT NULL AND h2 - h1 >= INTERVAL 2 HOURS AND h2 - h1 <= INTERVAL 7 HOURS
"""


def station_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of missing clock hours between two hours with data per listed station and code."""
    return se.gaps(_listed(Tables(spark, tables_dir)))


STATION_GAPS_SQL = f"""
WITH h AS (SELECT DISTINCT station_id, param, date_trunc('hour', from_ts) AS h1
           FROM ({LISTED_READINGS_SQL}) v),
p AS (SELECT *, lead(h1) OVER (PARTITION BY station_id, param ORDER BY h1) AS h2 FROM h)
SELECT station_id, param, h1 + INTERVAL 1 HOUR AS gap_start, h2 AS gap_end,
       CAST((epoch(h2) - epoch(h1)) / 3600 - 1 AS INTEGER) AS missing_hours
FROM p WHERE h2 - h1 > INTERVAL 1 HOUR
"""


def exceedance_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Episodes of consecutive clock hours at or above a code's limit per listed station."""
    t = Tables(spark, tables_dir)
    return se.exceedance_streaks(_listed(t), t.parameters)


EXCEEDANCE_STREAKS_SQL = f"""
WITH h AS (SELECT station_id, v.param, date_trunc('hour', from_ts) AS hh, max(value) AS peak,
                  any_value(p.limit_value) AS lim
           FROM ({LISTED_READINGS_SQL}) v JOIN parameters p ON p.param = v.param
           WHERE p.limit_value IS NOT NULL GROUP BY ALL),
e AS (SELECT *, epoch(hh) / 3600 - row_number() OVER (PARTITION BY station_id, param ORDER BY hh) AS g
      FROM h WHERE peak >= lim)
SELECT station_id, param, min(hh) AS start_hour, max(hh) AS end_hour,
       CAST(count(*) AS INTEGER) AS hours, max(peak) AS peak
FROM e GROUP BY station_id, param, g
"""


def station_coverage(spark: SparkSession, tables_dir: str, span=COVERAGE_SPAN) -> DataFrame:
    """Share of clock hours in the stored span with at least one valid reading, per station."""
    t = Tables(spark, tables_dir)
    return se.coverage(_listed(t), t.city_stations, *span)


STATION_COVERAGE_SQL = f"""
WITH v AS (SELECT * FROM ({LISTED_READINGS_SQL}) x
           WHERE from_ts >= TIMESTAMP '2024-10-01' AND from_ts < TIMESTAMP '2025-01-01'),
s AS (SELECT station_id, count(DISTINCT date_trunc('hour', from_ts)) AS k, min(from_ts) AS f,
             max(from_ts) AS l FROM v GROUP BY station_id)
SELECT station_id, CAST(coalesce(k, 0) AS INTEGER) AS hours_with_data,
       coalesce(k, 0) / 2208.0 AS coverage, f AS first_from_ts, l AS last_from_ts
FROM (SELECT DISTINCT station_id FROM city_stations) LEFT JOIN s USING (station_id)
"""


def pm_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PM25 over PM10 per listed station and clock hour where both exist and PM10 > 0."""
    return se.pm_ratio(_listed(Tables(spark, tables_dir), "PM25", "PM10"))


PM_RATIO_SQL = f"""
WITH h AS (SELECT station_id, date_trunc('hour', from_ts) AS hour_ts,
                  avg(value) FILTER (WHERE param = 'PM25') AS pm25,
                  avg(value) FILTER (WHERE param = 'PM10') AS pm10
           FROM ({LISTED_READINGS_SQL}) v WHERE param IN ('PM25', 'PM10') GROUP BY ALL)
SELECT station_id, hour_ts, pm25, pm10, pm25 / pm10 AS ratio FROM h
WHERE pm25 IS NOT NULL AND pm10 > 0
"""


def hourly_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per listed station and clock hour with a mean column per code."""
    return se.hourly_wide(_listed(Tables(spark, tables_dir)))


HOURLY_WIDE_SQL = f"""
SELECT station_id, date_trunc('hour', from_ts) AS hour_ts,
       {", ".join(f"avg(value) FILTER (WHERE param = '{c}') AS {c.lower()}" for c in se.WIDE_CODES)}
FROM ({LISTED_READINGS_SQL}) v
WHERE param IN ({", ".join(f"'{c}'" for c in se.WIDE_CODES)})
GROUP BY ALL
"""


def param_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city the Pearson correlation of hourly station means of PM25 and PM10."""
    t = Tables(spark, tables_dir)
    return se.param_correlation(_listed(t, "PM25", "PM10"), t.city_stations)


PARAM_CORRELATION_SQL = f"""
WITH h AS (SELECT station_id, date_trunc('hour', from_ts) AS hh,
                  avg(value) FILTER (WHERE param = 'PM25') AS x,
                  avg(value) FILTER (WHERE param = 'PM10') AS y
           FROM ({LISTED_READINGS_SQL}) v WHERE param IN ('PM25', 'PM10') GROUP BY ALL),
c AS (SELECT m.city_id, count(*) AS n, corr(x, y) AS r, var_samp(x) AS vx, var_samp(y) AS vy
      FROM h JOIN (SELECT DISTINCT city_id, station_id FROM city_stations) m USING (station_id)
      WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY m.city_id)
SELECT city_id, n, CASE WHEN n >= 3 AND vx > 0 AND vy > 0 THEN r END AS corr FROM c
"""


def weather_asof(spark: SparkSession, tables_dir: str, within_hours: int = 3) -> DataFrame:
    """Every PM10 reading with the latest temperature and humidity of its station
    at or before it, within ``within_hours``."""
    t = Tables(spark, tables_dir)
    rows = _listed(t, "PM10", "TEMPERATURE", "HUMIDITY")
    pm10 = rows.where(F.col("param") == "PM10").select("station_id", "from_ts", "value")
    temp = rows.where(F.col("param") == "TEMPERATURE")
    hum = rows.where(F.col("param") == "HUMIDITY")
    with_t = (se.asof_latest(pm10, temp, within_hours)
              .withColumnRenamed("r_value", "temperature")
              .withColumnRenamed("r_ts", "temperature_ts"))
    with_h = (se.asof_latest(with_t, hum, within_hours)
              .withColumnRenamed("r_value", "humidity").withColumnRenamed("r_ts", "humidity_ts"))
    return with_h.select("station_id", "from_ts", "value", "temperature", "temperature_ts",
                         "humidity", "humidity_ts")


WEATHER_ASOF_SQL = f"""
WITH v AS ({LISTED_READINGS_SQL}),
p AS (SELECT station_id, from_ts, value FROM v WHERE param = 'PM10'),
t AS (SELECT p.station_id, p.from_ts, max({{'t': w.from_ts, 'v': w.value}}) AS c
      FROM (SELECT DISTINCT station_id, from_ts FROM p) p JOIN v w
        ON w.station_id = p.station_id AND w.param = 'TEMPERATURE'
       AND w.from_ts <= p.from_ts AND w.from_ts > p.from_ts - INTERVAL 3 HOURS
      GROUP BY ALL),
u AS (SELECT p.station_id, p.from_ts, max({{'t': w.from_ts, 'v': w.value}}) AS c
      FROM (SELECT DISTINCT station_id, from_ts FROM p) p JOIN v w
        ON w.station_id = p.station_id AND w.param = 'HUMIDITY'
       AND w.from_ts <= p.from_ts AND w.from_ts > p.from_ts - INTERVAL 3 HOURS
      GROUP BY ALL)
SELECT p.station_id, p.from_ts, p.value, t.c.v AS temperature, t.c.t AS temperature_ts,
       u.c.v AS humidity, u.c.t AS humidity_ts
FROM p LEFT JOIN t USING (station_id, from_ts) LEFT JOIN u USING (station_id, from_ts)
"""


def approx_city_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of every code per city."""
    t = Tables(spark, tables_dir)
    return ap.city_percentiles(rd.city_readings(t.readings, t.city_stations))


def approx_distinct_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of distinct listed stations reporting each code per day."""
    return ap.distinct_stations_per_day(_listed(Tables(spark, tables_dir)))


def approx_top_stations(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The twenty listed stations with the most valid readings."""
    return ap.top_stations(_listed(Tables(spark, tables_dir)), k)


APPROX_TOP_STATIONS_SQL = f"""
SELECT station_id, count(*) AS est_count FROM ({LISTED_READINGS_SQL}) v
GROUP BY station_id ORDER BY est_count DESC, station_id LIMIT 20
"""


def station_series(spark: SparkSession, tables_dir: str, station_id: int = 2001,
                   param: str = "PM10", a="2024-12-01T00:00:00Z",
                   b="2024-12-07T23:00:00Z") -> DataFrame:
    """Time-ordered points of one listed station and code within a period."""
    t = Tables(spark, tables_dir)
    readings = rd.within_days(t.readings_of(station_id).where(F.col("param") == param), a, b)
    return se.station_series(rd.listed_readings(readings, t.city_stations), station_id, param,
                             a, b)


STATION_SERIES_SQL = f"""
SELECT from_ts, value FROM ({LISTED_READINGS_SQL}) v
WHERE station_id = 2001 AND param = 'PM10'
  AND from_ts BETWEEN TIMESTAMP '2024-12-01 00:00:00' AND TIMESTAMP '2024-12-07 23:00:00'
ORDER BY from_ts, value
"""


def series_limit_span(spark: SparkSession, tables_dir: str, a="2024-12-01T00:00:00Z",
                      b="2024-12-07T23:00:00Z") -> DataFrame:
    """Per listed station and limited code whose all-time peak reaches the limit,
    the first and last start within the period."""
    t = Tables(spark, tables_dir)
    return se.series_limit_span(_listed(t), t.parameters, a, b)


SERIES_LIMIT_SPAN_SQL = f"""
SELECT station_id, v.param, p.limit_value, max(value) AS peak,
       min(from_ts) FILTER (WHERE from_ts BETWEEN TIMESTAMP '2024-12-01 00:00:00'
                            AND TIMESTAMP '2024-12-07 23:00:00') AS span_first,
       max(from_ts) FILTER (WHERE from_ts BETWEEN TIMESTAMP '2024-12-01 00:00:00'
                            AND TIMESTAMP '2024-12-07 23:00:00') AS span_last
FROM ({LISTED_READINGS_SQL}) v JOIN parameters p ON p.param = v.param
WHERE p.limit_value IS NOT NULL
GROUP BY station_id, v.param, p.limit_value
HAVING max(value) >= p.limit_value AND span_first IS NOT NULL
"""


def city_uptime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and clock hour the share of listed stations that reported a valid reading."""
    t = Tables(spark, tables_dir)
    return se.city_uptime(rd.valid_readings(t.readings), t.city_stations)


CITY_UPTIME_SQL = f"""
WITH m AS (SELECT DISTINCT city_id, station_id FROM city_stations),
s AS (SELECT city_id, count(*) AS n_listed FROM m GROUP BY city_id),
a AS (SELECT DISTINCT station_id, date_trunc('hour', from_ts) AS hour_ts
      FROM ({VALID_READINGS_SQL}) v),
r AS (SELECT m.city_id, hour_ts, count(*) AS n_reporting FROM a JOIN m USING (station_id)
      GROUP BY ALL),
g AS (SELECT city_id, n_listed, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour_ts
      FROM s, (SELECT min(hour_ts) AS lo, max(hour_ts) AS hi FROM r))
SELECT g.city_id, g.hour_ts, coalesce(n_reporting, 0) AS n_reporting, n_listed,
       coalesce(n_reporting, 0) / n_listed AS uptime
FROM g LEFT JOIN r USING (city_id, hour_ts)
"""
