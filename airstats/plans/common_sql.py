"""SQL fragments shared by the plain-SQL statements of what each job returns.

They use DuckDB's dialect over views named like the stored tables.
"""

# A strict stored instant: the exact layout and a real calendar time.
INSTANT_SQL_REGEX = "[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}Z"
INSTANT_SQL_FORMAT = "%Y-%m-%dT%H:%M:%S.%gZ"


def parsed(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '{INSTANT_SQL_REGEX}') "
            f"THEN try_strptime({col}, '{INSTANT_SQL_FORMAT}') END")


# Every stored row with its parsed instants.
TYPED_READINGS_SQL = f"""
SELECT station_id, from_datetime, till_datetime,
       {parsed('from_datetime')} AS from_ts, {parsed('till_datetime')} AS till_ts,
       param, value, hour AS stored_hour
FROM readings
"""

# Valid stored readings of every station.
VALID_READINGS_SQL = f"""
SELECT station_id, from_ts, till_ts, param, value
FROM ({TYPED_READINGS_SQL}) t
WHERE from_ts IS NOT NULL AND till_ts IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
"""

# Valid readings of listed stations, each once.
LISTED_READINGS_SQL = f"""
SELECT * FROM ({VALID_READINGS_SQL}) v
WHERE station_id IN (SELECT station_id FROM city_stations)
"""

# Valid readings once per city whose list holds the station.
CITY_READINGS_SQL = f"""
SELECT m.city_id, v.station_id, v.from_ts, v.till_ts, v.param, v.value
FROM ({VALID_READINGS_SQL}) v
JOIN (SELECT DISTINCT city_id, station_id FROM city_stations) m USING (station_id)
"""


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return (f"2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians({lat2} - {lat1}) / 2), 2) + "
            f"cos(radians({lat1})) * cos(radians({lat2})) * "
            f"pow(sin(radians({lon2} - {lon1}) / 2), 2))))")
