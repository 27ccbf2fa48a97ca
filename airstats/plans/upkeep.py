"""Upkeep of the stores: recover missed readings, restate stations by the hour,
give every station one city, and run the whole refresh as the collector does.

Like the loading jobs, these write to the stores given as arguments or to
fresh folders, and a second run over the same input changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airstats.functions.geo import haversine_km
from airstats.functions.time import clock_hour, utc_day, utc_hour
from airstats.operators import readings as rd
from airstats.operators.aggregates import high_water_marks
from airstats.plans import ingest
from airstats.plans.common_sql import CITY_READINGS_SQL, VALID_READINGS_SQL, haversine_sql
from airstats.sources import payloads as pl
from airstats.sources import store
from airstats.sources.tables import Tables
from airstats.sources.workspace import fresh_folder, stored

READING_KEY = ["station_id", "from_ts", "param"]


def missed_readings(payloads: DataFrame, known: DataFrame) -> DataFrame:
    """Valid values of landed responses that ``known`` lacks at or before a station's latest start.

    The response fetched last decides the value (then the one landed later,
    then the smaller body); within it, the greatest value, then the earliest end.
    """
    responses = pl.readings_responses(payloads).where(F.col("is_object") & F.col("station_id").isNotNull())
    # Only responses fetched and landed together share a window.
    together = Window.partitionBy("station_id", "fetched_at", "landed_at").orderBy(F.desc("body"))
    ranked = responses.withColumn("body_rank", F.row_number().over(together))
    values = pl.candidates(ranked, also=("body_rank",)).where(F.col("reason").isNull())
    best = values.groupBy(*READING_KEY).agg(F.max(F.struct(
        "fetched_at", "landed_at", "body_rank", "value", (-F.unix_micros("till_ts")).alias("end"))).alias("b"))
    marks = high_water_marks(known)
    held = known.select(*[F.col(c).alias(f"k_{c}") for c in READING_KEY]).distinct()
    same = [best[c].eqNullSafe(held[f"k_{c}"]) for c in READING_KEY]
    return (best.join(held, same, "left_anti").join(marks, "station_id").where("from_ts <= latest_from_ts")
            .select("station_id", "from_ts", F.timestamp_micros(-F.col("b.end")).alias("till_ts"), "param",
                    F.col("b.value").alias("value")))


def backfill_readings(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Append readings that responses hold but neither the table nor the store has, and that the
    high-water mark keeps out of every load; returns the rows written."""
    t = Tables(spark, tables_dir)
    store_dir = store_dir or fresh_folder(spark, "readings-store")
    known = (rd.valid_readings(t.raw_readings).select(*READING_KEY)
             .unionByName(store.read_readings_store(spark, store_dir).select(*READING_KEY)))
    found = stored(store.to_store_rows(missed_readings(t.payloads, known)))
    store.append_readings(found, store_dir)
    return found.select(*ingest.STORE_COLUMNS)


BACKFILL_READINGS_SQL = f"""
WITH v AS ({VALID_READINGS_SQL}),
m AS (SELECT station_id, max(from_ts) AS latest FROM v GROUP BY station_id),
c AS (SELECT * FROM ({ingest.RESPONSE_VALUES_SQL}) c
      WHERE from_ts IS NOT NULL AND till_ts IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
      QUALIFY row_number() OVER (PARTITION BY station_id, from_ts, param ORDER BY fetched_at DESC,
                                 landed_at DESC, body, value DESC, till_ts) = 1)
SELECT station_id, from_ts, till_ts, param, value, CAST(from_ts AS DATE) AS day
FROM c JOIN m USING (station_id)
WHERE from_ts <= latest AND NOT EXISTS (
  SELECT 1 FROM v WHERE v.station_id = c.station_id AND v.from_ts = c.from_ts AND v.param = c.param)
"""


def hourly_restatement(valid: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stations that mostly report in intervals under an hour, and their rows as hourly means."""
    short = F.unix_micros("till_ts") - F.unix_micros("from_ts") < 3_600_000_000
    stations = (valid.groupBy("station_id").agg(F.count_if(short).alias("short"), F.count("*").alias("n"))
                .where("2 * short > n").select("station_id"))
    hourly = (valid.join(stations, "station_id", "left_semi")
              .groupBy("station_id", "param", clock_hour("from_ts").alias("from_ts")).agg(F.avg("value").alias("value"))
              .withColumn("till_ts", F.col("from_ts") + F.expr("INTERVAL 1 HOUR")))
    return stations, hourly.select(*rd.READING_COLUMNS)


def restate_hourly(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """The readings store after replacing the rows of stations with shorter intervals by hourly
    means, so that such stations no longer outweigh others in pooled averages."""
    store_dir = ingest.open_store(spark, Tables(spark, tables_dir), store_dir)
    stations, hourly = hourly_restatement(store.read_readings_store(spark, store_dir))
    return ingest.replace_stations(spark, stored(stations), stored(hourly), store_dir).select(*rd.READING_COLUMNS)


RESTATE_HOURLY_SQL = f"""
WITH v AS ({VALID_READINGS_SQL}),
s AS (SELECT station_id FROM v GROUP BY station_id
      HAVING 2 * count(*) FILTER (WHERE till_ts - from_ts < INTERVAL 1 HOUR) > count(*))
SELECT * FROM v WHERE station_id NOT IN (SELECT station_id FROM s)
UNION ALL
SELECT station_id, date_trunc('hour', from_ts) AS from_ts, date_trunc('hour', from_ts) + INTERVAL 1 HOUR AS till_ts,
       param, avg(value) AS value
FROM v WHERE station_id IN (SELECT station_id FROM s) GROUP BY ALL
"""


def lists_without_sharing(lists: DataFrame, cities: DataFrame) -> DataFrame:
    """The rows of ``lists`` with ``stays``: false where the station is also listed by a nearer city.

    Distance goes from the row's own position to the city's centre; a city
    missing from ``cities`` is farthest, and ties go to the smallest id.
    """
    centres = cities.select("city_id", F.col("latitude").alias("c_lat"), F.col("longitude").alias("c_lon"))
    distance = F.coalesce(haversine_km(F.col("latitude"), F.col("longitude"), F.col("c_lat"), F.col("c_lon")),
                          F.lit(float("inf")))
    nearest = (lists.join(centres, "city_id", "left").groupBy("station_id")
               .agg(F.min(F.struct(distance.alias("km"), "city_id")).alias("b"))
               .select("station_id", F.col("b.city_id").alias("nearest")))
    return lists.join(nearest, "station_id").withColumn("stays", F.col("city_id") == F.col("nearest")).drop("nearest")


def exclusive_station_lists(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """The city lists after leaving every shared station only to its nearest city, so that totals
    over cities count it once; lists that lose nothing aren't rewritten."""
    t = Tables(spark, tables_dir)
    store_dir = ingest.open_lists(spark, t, store_dir)
    judged = stored(lists_without_sharing(store.read_station_store(spark, store_dir), t.cities))
    losing = judged.where(~F.col("stays")).select("city_id").distinct()
    rows = judged.where("stays").join(losing, "city_id", "left_semi")
    store.overwrite_station_cities(spark, rows, losing.join(rows.select("city_id"), "city_id", "left_anti"), store_dir)
    return store.read_station_store(spark, store_dir)


EXCLUSIVE_STATION_LISTS_SQL = f"""
WITH d AS (SELECT s.station_id, s.city_id, coalesce(
             {haversine_sql('s.latitude', 's.longitude', 'c.latitude', 'c.longitude')}, 1e9) AS km
           FROM city_stations s LEFT JOIN cities c USING (city_id)),
n AS (SELECT station_id, city_id FROM d
      QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY km, city_id) = 1)
SELECT s.* FROM city_stations s JOIN n USING (station_id, city_id)
"""


def hour_sums(valid: DataFrame) -> DataFrame:
    """Per station and UTC hour of day: the sum and number of values."""
    return (valid.groupBy("station_id", utc_hour("from_ts").alias("hour"))
            .agg(F.sum("value").alias("total"), F.count("*").alias("n")))


def ranked_averages(sums: DataFrame, lists: DataFrame, cities: DataFrame, suffix: str) -> DataFrame:
    """Every city's mean of its hour-of-day means, and its rank by it."""
    hours = (sums.join(rd.membership(lists), "station_id").join(cities.select("city_id"), "city_id", "left_semi")
             .groupBy("city_id", "hour").agg((F.sum("total") / F.sum("n")).alias("mean")))
    averages = hours.groupBy("city_id").agg(F.avg("mean").alias(f"avg_{suffix}"))
    # One row per city of the catalogue.
    order = Window.orderBy(F.desc(f"avg_{suffix}"), "city_id")
    return averages.withColumn(f"rank_{suffix}", F.row_number().over(order))


def startup_refresh(spark: SparkSession, tables_dir: str, store_dir: str | None = None, lists_dir: str | None = None,
                    rejects_dir: str | None = None, param: str = "PM10") -> DataFrame:
    """Refresh the station lists, then the readings, and compare the cities' averages before and after.

    Stored readings are those of the table and of the store, which gets the new ones.
    """
    t = Tables(spark, tables_dir)
    store_dir = store_dir or fresh_folder(spark, "readings-store")
    lists_dir = ingest.open_lists(spark, t, lists_dir)
    lists = stored(store.read_station_store(spark, lists_dir))
    known = rd.valid_readings(t.raw_readings).unionByName(
        store.read_readings_store(spark, store_dir).select(*rd.READING_COLUMNS))
    one_code = F.col("param") == param
    sums = stored(hour_sums(known.where(one_code)))
    new_lists = ingest.refresh_lists(spark, t.payloads, t.cities, lists_dir)
    written = ingest.load_responses(spark, t.payloads, high_water_marks(rd.valid_readings(t.raw_readings)), store_dir,
                                    rejects_dir or fresh_folder(spark, "payload-rejects"))
    before = ranked_averages(sums, lists, t.cities, "before")
    after = ranked_averages(sums.unionByName(hour_sums(written.where(one_code))), new_lists, t.cities, "after")
    return before.join(after, "city_id", "full").select("city_id", "avg_before", "rank_before", "avg_after", "rank_after")


def _ranked_sql(rows: str, suffix: str) -> str:
    return f"""
SELECT city_id, avg(mean) AS avg_{suffix},
       CAST(row_number() OVER (ORDER BY avg(mean) DESC, city_id) AS INTEGER) AS rank_{suffix}
FROM (SELECT city_id, hour(from_ts) AS hour, avg(value) AS mean FROM ({rows}) r
      WHERE param = 'PM10' AND city_id IN (SELECT city_id FROM cities) GROUP BY ALL) h
GROUP BY city_id
"""


STARTUP_REFRESH_SQL = f"""
WITH l AS (SELECT DISTINCT city_id, station_id FROM ({ingest.REFRESH_STATIONS_SQL}) x),
w AS (SELECT station_id, from_ts, param, value FROM ({ingest.ingested_sql(VALID_READINGS_SQL)}) x
      UNION ALL SELECT station_id, from_ts, param, value FROM ({VALID_READINGS_SQL}) v),
b AS ({_ranked_sql(CITY_READINGS_SQL, "before")}),
a AS ({_ranked_sql("SELECT * FROM w JOIN l USING (station_id)", "after")})
SELECT city_id, avg_before, rank_before, avg_after, rank_after FROM b FULL JOIN a USING (city_id)
"""
