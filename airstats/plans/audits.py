"""Data-quality jobs over the stored readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airstats.operators import quality as q
from airstats.operators import readings as rd
from airstats.plans.common_sql import LISTED_READINGS_SQL, TYPED_READINGS_SQL, VALID_READINGS_SQL
from airstats.sources.tables import Tables


def repeated_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(station, start, code) combinations stored more than once: repeats and corrections."""
    return q.repeated_readings(rd.valid_readings(Tables(spark, tables_dir).readings))


REPEATED_READINGS_SQL = f"""
SELECT station_id, from_ts, param, count(*) AS n, count(DISTINCT value) AS n_values,
       min(value) AS min_value, max(value) AS max_value
FROM ({VALID_READINGS_SQL}) v GROUP BY ALL HAVING count(*) >= 2
"""


def unknown_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes in readings missing from the catalogue, with the code they likely mean."""
    t = Tables(spark, tables_dir)
    return q.unknown_codes(rd.valid_readings(t.readings), t.parameters)


UNKNOWN_CODES_SQL = f"""
SELECT v.param, count(*) AS n, count(DISTINCT station_id) AS n_stations, p2.param AS suggested
FROM ({VALID_READINGS_SQL}) v
LEFT JOIN parameters p2 ON p2.param = upper(trim(v.param))
WHERE v.param NOT IN (SELECT param FROM parameters)
GROUP BY v.param, p2.param
"""


def orphan_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored readings of stations that no list holds, summarised per station."""
    t = Tables(spark, tables_dir)
    return q.orphan_readings(rd.typed_readings(t.raw_readings), t.city_stations)


ORPHAN_READINGS_SQL = f"""
WITH t AS (SELECT *, from_ts IS NOT NULL AND till_ts IS NOT NULL AND value IS NOT NULL
                     AND NOT isnan(value) AS ok FROM ({TYPED_READINGS_SQL}) x)
SELECT station_id, count(*) AS n_rows, CAST(sum(CASE WHEN ok THEN 1 ELSE 0 END) AS BIGINT) AS n_valid,
       min(from_ts) FILTER (WHERE ok) AS first_from_ts, max(from_ts) FILTER (WHERE ok) AS last_from_ts
FROM t WHERE station_id NOT IN (SELECT station_id FROM city_stations) GROUP BY station_id
"""


def hour_drift_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose stored hour column disagrees with the UTC hour of their start."""
    return q.hour_drift(rd.typed_readings(Tables(spark, tables_dir).raw_readings))


HOUR_DRIFT_AUDIT_SQL = f"""
SELECT station_id, from_ts, param, stored_hour, CAST(hour(from_ts) AS INTEGER) AS utc_hour
FROM ({TYPED_READINGS_SQL}) t
WHERE stored_hour IS NOT NULL AND from_ts IS NOT NULL AND stored_hour <> hour(from_ts)
"""


def outlier_readings(spark: SparkSession, tables_dir: str, threshold: float = 5.0) -> DataFrame:
    """Readings more than ``threshold`` scaled MADs from their station's median."""
    t = Tables(spark, tables_dir)
    return q.robust_outliers(rd.listed_readings(t.readings, t.city_stations), threshold)


OUTLIER_READINGS_SQL = f"""
WITH v AS ({LISTED_READINGS_SQL}),
m AS (SELECT station_id, param, median(value) AS median FROM v GROUP BY ALL),
d AS (SELECT v.*, m.median, abs(v.value - m.median) AS dev FROM v JOIN m USING (station_id, param)),
a AS (SELECT station_id, param, median(dev) AS mad FROM d GROUP BY ALL)
SELECT station_id, param, from_ts, value, median, mad, dev / (1.4826 * mad) AS score
FROM d JOIN a USING (station_id, param)
WHERE mad > 0 AND dev / (1.4826 * mad) > 5
"""
