"""Jobs about the collector itself: fetch health, late landings, list changes,
station attribute history and the next fetch round."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airstats.functions.time import to_instant
from airstats.sources import payloads as pl
from airstats.sources.tables import Tables
from airstats.sources.workspace import fresh_folder

ONE_HOUR_S = 3600.0
DEFAULT_AS_OF = "2025-01-05T00:00:00Z"
ATTRIBUTES = ["latitude", "longitude", "address_city", "country", "street", "number"]


def _delay_s(later: str = "landed_at", earlier: str = "fetched_at") -> F.Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / 1e6


def fetch_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per requested station key: responses, malformed and empty ones, late landings,
    the fetch window and the longest landing delay."""
    resp = pl.parse_readings_body(Tables(spark, tables_dir).payloads
                                  .where(F.col("kind") == "readings"))
    facts = pl.distinct_payload_facts(resp, {
        "is_object": F.col("is_object"),
        "n_values": pl.value_count(F.col("history"))})
    delay = _delay_s()
    return (facts.groupBy(pl.trimmed_key().alias("source_key"))
            .agg(F.count(F.lit(1)).alias("responses"),
                 F.sum((~F.col("is_object")).cast("long")).alias("malformed"),
                 F.sum((F.col("is_object") & (F.col("n_values") == 0)).cast("long")).alias("empty"),
                 F.sum((delay > ONE_HOUR_S).cast("long")).alias("late"),
                 F.min("fetched_at").alias("first_fetched_at"),
                 F.max("fetched_at").alias("last_fetched_at"),
                 F.max(delay).alias("max_delay_s")))


FETCH_ACTIVITY_SQL = """
WITH p AS (SELECT DISTINCT * FROM payloads WHERE kind = 'readings'),
q AS (SELECT trim(source_key, E' \\t\\n\\r') AS source_key, fetched_at, landed_at,
             json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT' AS ok,
             (epoch_us(landed_at) - epoch_us(fetched_at)) / 1e6 AS delay,
             CASE WHEN json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT' THEN
               coalesce(list_sum(list_transform(
                 from_json(CASE WHEN json_valid(body) THEN body END, '{"history":[{"values":["JSON"]}]}').history,
                 lambda h: coalesce(len(h."values"), 0))), 0) END AS n_values
      FROM p)
SELECT source_key, count(*) AS responses, CAST(sum(CASE WHEN ok THEN 0 ELSE 1 END) AS BIGINT) AS malformed,
       CAST(sum(CASE WHEN ok AND n_values = 0 THEN 1 ELSE 0 END) AS BIGINT) AS empty,
       CAST(sum(CASE WHEN delay > 3600 THEN 1 ELSE 0 END) AS BIGINT) AS late,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
       max(delay) AS max_delay_s
FROM q GROUP BY source_key
"""


def later_fetched_min_landing(p: DataFrame, keys: list[str]) -> DataFrame:
    """Adds ``later_min_landed``: the earliest landing among rows of the same keys
    fetched strictly later.

    A suffix minimum in fetch order, computed in two levels so that no window
    spans a key's whole history: within each UTC fetch day of a key (window),
    and across the key's later days (one aggregated row per day).
    """
    day = F.floor(F.unix_seconds("fetched_at") / 86400)
    with_day = p.withColumn("_d", day)
    per_day = with_day.groupBy(*keys, "_d").agg(F.min("landed_at").alias("_dmin"))
    later_days = (per_day.withColumn("_after", F.min("_dmin").over(
        Window.partitionBy(*keys).orderBy("_d").rowsBetween(1, Window.unboundedFollowing)))
        .select(*keys, "_d", "_after"))
    in_day = Window.partitionBy(*keys, "_d").orderBy(F.unix_micros("fetched_at")) \
                   .rangeBetween(1, Window.unboundedFollowing)
    return (with_day.withColumn("_same", F.min("landed_at").over(in_day))
            .join(later_days, [*keys, "_d"], "left")
            .withColumn("later_min_landed", F.least("_same", "_after"))
            .drop("_d", "_same", "_after"))


def late_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses that landed over an hour after fetching, or after a later-fetched one
    of the same kind and key."""
    p = pl.distinct_payload_facts(Tables(spark, tables_dir).payloads
                                  .where(F.col("kind").isin("readings", "stations")), {})
    return (later_fetched_min_landing(p, ["kind", "source_key"])
            .withColumn("delay_s", _delay_s())
            .withColumn("out_of_order", F.coalesce(F.col("later_min_landed") < F.col("landed_at"),
                                                   F.lit(False)))
            .where((F.col("delay_s") > ONE_HOUR_S) | F.col("out_of_order"))
            .select("kind", "source_key", "fetched_at", "landed_at", "delay_s", "out_of_order"))


LATE_PAYLOADS_SQL = """
WITH p AS (SELECT DISTINCT kind, source_key, fetched_at, landed_at, body FROM payloads
           WHERE kind IN ('readings', 'stations')),
q AS (SELECT p.*, (epoch_us(landed_at) - epoch_us(fetched_at)) / 1e6 AS delay_s,
             EXISTS (SELECT 1 FROM p p2 WHERE p2.kind = p.kind AND p2.source_key = p.source_key
                     AND p2.fetched_at > p.fetched_at AND p2.landed_at < p.landed_at) AS out_of_order
      FROM p)
SELECT kind, source_key, fetched_at, landed_at, delay_s, out_of_order FROM q
WHERE delay_s > 3600 OR out_of_order
"""


def _response_order() -> list[F.Column]:
    return [F.col("fetched_at"), F.col("landed_at"), F.col("body")]


def list_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations added to or removed from each city's list between consecutive responses."""
    p = pl.parse_stations_body(pl.distinct_payloads(
        Tables(spark, tables_dir).payloads.where(F.col("kind") == "stations")))
    resp = p.where(F.col("is_array")).select("source_key", "fetched_at", "landed_at", "body",
                                             "elements")
    w = Window.partitionBy("source_key").orderBy(*_response_order())
    seq = resp.withColumn("seq", F.row_number().over(w)).select(
        "source_key", "fetched_at", "seq",
        F.array_distinct(F.filter(F.transform("elements", lambda e: e["id"]),
                                  lambda x: x.isNotNull())).alias("ids"))
    prev = seq.select("source_key", (F.col("seq") + 1).alias("seq"), F.col("ids").alias("prev"))
    pairs = seq.join(prev, ["source_key", "seq"], "left") \
               .withColumn("prev", F.coalesce("prev", F.array().cast("array<bigint>")))
    added = pairs.select("source_key", "fetched_at",
                         F.explode(F.array_except("ids", "prev")).alias("station_id"),
                         F.lit("added").alias("change"))
    removed = pairs.select("source_key", "fetched_at",
                           F.explode(F.array_except("prev", "ids")).alias("station_id"),
                           F.lit("removed").alias("change"))
    return added.unionByName(removed)


LIST_CHANGES_SQL = """
WITH p AS (SELECT DISTINCT kind, source_key, fetched_at, landed_at, body FROM payloads
           WHERE kind = 'stations' AND json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'ARRAY'),
s AS (SELECT source_key, fetched_at,
             row_number() OVER (PARTITION BY source_key ORDER BY fetched_at, landed_at, body) AS seq,
             list_distinct(list_filter(list_transform(from_json(CASE WHEN json_valid(body) THEN body END, '[{"id":"BIGINT"}]'),
                                                      lambda e: e.id), lambda x: x IS NOT NULL)) AS ids
      FROM p),
j AS (SELECT s.source_key, s.fetched_at, s.ids, coalesce(t.ids, []) AS prev
      FROM s LEFT JOIN s t ON t.source_key = s.source_key AND t.seq = s.seq - 1)
SELECT source_key, fetched_at, unnest(list_filter(ids, lambda x: NOT list_contains(prev, x))) AS station_id,
       'added' AS change FROM j
UNION ALL
SELECT source_key, fetched_at, unnest(list_filter(prev, lambda x: NOT list_contains(ids, x))), 'removed'
FROM j
"""


def station_versions(spark: SparkSession, tables_dir: str,
                     history_dir: str | None = None) -> DataFrame:
    """Slowly changing history of station attributes seen in list responses.

    What the responses say is merged into a stored history table (a fresh one
    unless ``history_dir`` is given), in any order.
    """
    from airstats.operators.history import merge_observations

    obs = pl.station_observations(Tables(spark, tables_dir).payloads) \
            .select("station_id", F.col("fetched_at").alias("observed_at"), *ATTRIBUTES)
    history_dir = history_dir or fresh_folder(spark, "station-history")
    return merge_observations(spark, obs, history_dir)


STATION_VERSIONS_SQL = """
WITH p AS (SELECT DISTINCT kind, source_key, fetched_at, landed_at, body FROM payloads
           WHERE kind = 'stations' AND json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'ARRAY'),
e AS (SELECT fetched_at, unnest(from_json(CASE WHEN json_valid(body) THEN body END,
        '[{"id":"BIGINT","location":{"latitude":"DOUBLE","longitude":"DOUBLE"},
           "address":{"city":"VARCHAR","country":"VARCHAR","street":"VARCHAR","number":"VARCHAR"}}]'))
        AS x FROM p),
o AS (SELECT x.id AS station_id, fetched_at, x.location.latitude AS latitude,
             x.location.longitude AS longitude, x.address.city AS address_city,
             x.address.country AS country, x.address.street AS street, x.address.number AS number
      FROM e WHERE x.id IS NOT NULL),
s AS (SELECT *, lag(row(latitude, longitude, address_city, country, street, number)) OVER w AS prev
      FROM o WINDOW w AS (PARTITION BY station_id ORDER BY fetched_at,
        latitude NULLS FIRST, longitude NULLS FIRST, address_city NULLS FIRST, country NULLS FIRST,
        street NULLS FIRST, number NULLS FIRST)),
v AS (SELECT * FROM s WHERE prev IS NULL OR prev IS DISTINCT FROM
        row(latitude, longitude, address_city, country, street, number))
SELECT station_id, fetched_at AS valid_from,
       lead(fetched_at) OVER (PARTITION BY station_id ORDER BY fetched_at, latitude NULLS FIRST,
         longitude NULLS FIRST, address_city NULLS FIRST, country NULLS FIRST, street NULLS FIRST,
         number NULLS FIRST) AS valid_to,
       lead(fetched_at) OVER (PARTITION BY station_id ORDER BY fetched_at, latitude NULLS FIRST,
         longitude NULLS FIRST, address_city NULLS FIRST, country NULLS FIRST, street NULLS FIRST,
         number NULLS FIRST) IS NULL AS is_current,
       latitude, longitude, address_city, country, street, number
FROM v
"""


def stale_stations(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Listed stations due for a fetch at ``as_of``: never fetched with values, or last
    fetched with values an hour or more before."""
    t = Tables(spark, tables_dir)
    at = to_instant(as_of)
    resp = pl.parse_readings_body(
        t.payloads.where((F.col("kind") == "readings") & (F.col("fetched_at") <= F.lit(at))))
    # Duplicates cannot change a maximum, so no de-duplication is needed here.
    fetched = (resp.where(F.col("is_object") & (pl.value_count(F.col("history")) > 0))
               .groupBy(pl.trimmed_key().alias("key"))
               .agg(F.max("fetched_at").alias("last_fetched_at")))
    listed = t.city_stations.select("station_id").distinct() \
                            .withColumn("key", F.col("station_id").cast("string"))
    age_s = F.unix_micros(F.lit(at)) - F.unix_micros("last_fetched_at")
    return (listed.join(fetched, "key", "left")
            .where(F.col("last_fetched_at").isNull() | (age_s >= 3600 * 1_000_000))
            .select("station_id", "last_fetched_at"))


STALE_STATIONS_SQL = """
WITH p AS (SELECT DISTINCT * FROM payloads WHERE kind = 'readings'
           AND fetched_at <= TIMESTAMPTZ '2025-01-05 00:00:00+00'
           AND json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT'),
f AS (SELECT trim(source_key, E' \\t\\n\\r') AS key, max(fetched_at) AS last_fetched_at FROM p
      WHERE coalesce(list_sum(list_transform(from_json(CASE WHEN json_valid(body) THEN body END, '{"history":[{"values":["JSON"]}]}').history,
                     lambda h: coalesce(len(h."values"), 0))), 0) > 0
      GROUP BY 1),
l AS (SELECT DISTINCT station_id FROM city_stations)
SELECT station_id, last_fetched_at FROM l LEFT JOIN f ON f.key = CAST(l.station_id AS VARCHAR)
WHERE last_fetched_at IS NULL
   OR epoch_us(TIMESTAMPTZ '2025-01-05 00:00:00+00') - epoch_us(last_fetched_at) >= 3600000000
"""
