"""Geographic jobs: nearest stations and cities, spatial estimates, station clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstats.functions.time import hour_index
from airstats.operators import episodes, geo
from airstats.operators import readings as rd
from airstats.operators.joins import broadcast_if_small
from airstats.operators.stations import known_stations
from airstats.plans.common_sql import VALID_READINGS_SQL, haversine_sql
from airstats.sources.tables import Tables
from airstats.sources.workspace import stored

# Search radius and list length the station-list service uses for a city.
LIST_RADIUS_KM = 5.0
LIST_LENGTH = 50
# Stations at most this far apart are neighbours in a cluster.
CLUSTER_LINK_KM = 0.5
# Distances below this are treated as this in inverse-distance weights.
IDW_MIN_DISTANCE_KM = 0.01
# Share of a limit by which a mean may stay below it through rounding alone.
ROUNDING = 1e-12


def _stations(t: Tables) -> DataFrame:
    return known_stations(t.city_stations).select(
        "station_id", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))


def _centres(t: Tables) -> DataFrame:
    return t.cities.select("city_id", F.col("latitude").alias("lat"),
                           F.col("longitude").alias("lon"))


KNOWN_STATIONS_SQL = """
SELECT station_id, latitude, longitude FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY city_id, latitude, longitude) rn
  FROM city_stations) WHERE rn = 1
"""


def nearest_stations(spark: SparkSession, tables_dir: str, radius_km: float = LIST_RADIUS_KM,
                     k: int = LIST_LENGTH) -> DataFrame:
    """Per city centre the k nearest known stations within the radius, ranked."""
    t = Tables(spark, tables_dir)
    return geo.nearest_within(_centres(t), _stations(t), radius_km, k)


NEAREST_STATIONS_SQL = f"""
WITH d AS (SELECT c.city_id, s.station_id,
                  {haversine_sql('c.latitude', 'c.longitude', 's.latitude', 's.longitude')} AS distance_km
           FROM cities c, ({KNOWN_STATIONS_SQL}) s),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY city_id ORDER BY distance_km, station_id)
                     AS INTEGER) AS rank FROM d WHERE distance_km <= 5.0)
SELECT city_id, rank, station_id, distance_km FROM r WHERE rank <= 50
"""


def nearest_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every known station's nearest city centre, and whether that city lists it."""
    t = Tables(spark, tables_dir)
    best = geo.nearest_centre(_stations(t), _centres(t))
    members = t.city_stations.select("city_id", "station_id").distinct() \
                             .withColumn("listed", F.lit(True))
    return (best.join(broadcast_if_small(members), ["station_id", "city_id"], "left")
            .select("station_id", "city_id", "distance_km",
                    F.coalesce("listed", F.lit(False)).alias("listed")))


NEAREST_CITY_SQL = f"""
WITH d AS (SELECT s.station_id, c.city_id,
                  {haversine_sql('c.latitude', 'c.longitude', 's.latitude', 's.longitude')} AS distance_km
           FROM cities c, ({KNOWN_STATIONS_SQL}) s),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY station_id
                                                  ORDER BY distance_km, city_id) rn FROM d)
      WHERE rn = 1)
SELECT station_id, city_id, distance_km,
       EXISTS (SELECT 1 FROM city_stations m WHERE m.city_id = b.city_id
               AND m.station_id = b.station_id) AS listed
FROM b
"""


def idw_city_estimate(spark: SparkSession, tables_dir: str, param: str = "PM10",
                      radius_km: float = LIST_RADIUS_KM) -> DataFrame:
    """Hourly estimate of ``param`` at every city centre by inverse-distance-squared
    weighting of the hourly means of known stations within the radius."""
    t = Tables(spark, tables_dir)
    pairs = geo.pairs_within(_centres(t), _stations(t), radius_km, "city_id", "station_id")
    w = 1.0 / F.pow(F.greatest(F.col("distance_km"), F.lit(IDW_MIN_DISTANCE_KM)), 2)
    pairs = pairs.select("city_id", "station_id", w.alias("w"))
    hourly = (rd.valid_readings(t.readings.where(F.col("param") == param))
              .groupBy("station_id", hour_index("from_ts").alias("h"))
              .agg(F.avg("value").alias("v")))
    return (hourly.join(broadcast_if_small(pairs), "station_id")
            .groupBy("city_id", "h")
            .agg((F.sum(F.col("w") * F.col("v")) / F.sum("w")).alias("estimate"),
                 F.count(F.lit(1)).cast("int").alias("n_stations"))
            .select("city_id", F.timestamp_seconds(F.col("h") * 3600).alias("hour_ts"),
                    "estimate", "n_stations"))


IDW_CITY_ESTIMATE_SQL = f"""
WITH s AS ({KNOWN_STATIONS_SQL}),
p AS (SELECT c.city_id, s.station_id,
             {haversine_sql('c.latitude', 'c.longitude', 's.latitude', 's.longitude')} AS d
      FROM cities c, s),
h AS (SELECT station_id, date_trunc('hour', from_ts) AS hour_ts, avg(value) AS v
      FROM ({VALID_READINGS_SQL}) x WHERE param = 'PM10' GROUP BY ALL)
SELECT city_id, hour_ts, sum(v / pow(greatest(d, 0.01), 2)) / sum(1 / pow(greatest(d, 0.01), 2))
       AS estimate, CAST(count(*) AS INTEGER) AS n_stations
FROM p JOIN h USING (station_id) WHERE d <= 5.0 GROUP BY city_id, hour_ts
"""


def station_clusters(spark: SparkSession, tables_dir: str,
                     link_km: float = CLUSTER_LINK_KM) -> DataFrame:
    """Connected components of the graph linking known stations at most ``link_km`` apart."""
    t = Tables(spark, tables_dir)
    stations = _stations(t)
    edges = (geo.pairs_within(stations.withColumnRenamed("station_id", "src"),
                              stations.withColumnRenamed("station_id", "dst"),
                              link_km, "src", "dst")
             .where(F.col("src") < F.col("dst")).select("src", "dst"))
    labels = geo.connected_components(stations.select(F.col("station_id").alias("id")), edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).cast("int").alias("cluster_size"))
    return (labels.join(sizes, "label")
            .select(F.col("id").alias("station_id"), F.col("label").alias("cluster_id"),
                    "cluster_size"))


def neighbour_agreement(spark: SparkSession, tables_dir: str, param: str = "PM10",
                        radius_km: float = LIST_RADIUS_KM) -> DataFrame:
    """Per known station: medians of its hourly values, of the level around it and of their gap,
    to find sensors that read too high, too low or at random."""
    t = Tables(spark, tables_dir)
    hourly = (rd.valid_readings(t.readings.where(F.col("param") == param))
              .groupBy("station_id", hour_index("from_ts").alias("hour")).agg(F.avg("value").alias("value")))
    # Both sides of the comparison read these means.
    return geo.neighbour_agreement(stored(hourly), _stations(t), radius_km)


def smog_episodes(spark: SparkSession, tables_dir: str, param: str = "PM10",
                  radius_km: float = LIST_RADIUS_KM) -> DataFrame:
    """Smog episodes as they spread between known stations: when and where each began, its end, reach and peak."""
    t = Tables(spark, tables_dir)
    stations = _stations(t)
    near = geo.pairs_within(stations, stations.withColumnRenamed("station_id", "neighbour_id"), radius_km,
                            "station_id", "neighbour_id").where("station_id <> neighbour_id")
    hourly = (rd.only_listed(rd.valid_readings(t.readings.where(F.col("param") == param)), t.city_stations)
              .groupBy("station_id", "param", hour_index("from_ts").alias("h")).agg(F.avg("value").alias("value")))
    limits = t.parameters.where((F.col("param") == param) & F.col("limit_value").isNotNull()).select("param", "limit_value")
    over = hourly.join(broadcast_if_small(limits), "param").where(F.col("value") >= F.col("limit_value") * (1 - ROUNDING))
    found = episodes.spreading_episodes(over.select("station_id", "h", "value"), near)
    hour = lambda c: F.timestamp_seconds(F.col(c) * 3600)
    return found.select(hour("start").alias("start_hour"), "first_station_id", hour("end").alias("end_hour"),
                        "n_stations", "station_hours", "peak")


NEIGHBOUR_AGREEMENT_SQL = f"""
WITH s AS ({KNOWN_STATIONS_SQL}),
n AS (SELECT a.station_id, b.station_id AS neighbour_id FROM s a JOIN s b ON a.station_id <> b.station_id
      WHERE {haversine_sql('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')} <= 5.0),
h AS (SELECT station_id, date_trunc('hour', from_ts) AS hour, avg(value) AS value
      FROM ({VALID_READINGS_SQL}) v WHERE param = 'PM10' GROUP BY ALL),
a AS (SELECT n.station_id, hour, median(value) AS around
      FROM h JOIN n ON h.station_id = n.neighbour_id GROUP BY ALL)
SELECT station_id, count(*) AS n_hours, median(value) AS median_value, median(around) AS median_around,
       median(abs(value - around)) AS median_gap
FROM h JOIN a USING (station_id, hour) GROUP BY station_id
"""
