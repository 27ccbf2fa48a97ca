"""Parsing landed API responses.

A landed payload is one response: ``kind`` ('readings', 'stations' or
'status'), the requested ``source_key``, ``fetched_at``, ``landed_at`` and
the raw JSON ``body``. Bodies are parsed with declared schemas by
``from_json`` inside the JVM; a body that is truncated or has the wrong top
level is detected through Spark's corrupt-record column, so no Python runs
per row. ``NaN`` is accepted as a JSON number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airstats import schemas
from airstats.functions.time import parse_instant

_CORRUPT = "_corrupt"
_PARSE_OPTIONS = {"columnNameOfCorruptRecord": _CORRUPT, "allowNonNumericNumbers": "true"}

# A key that is an integer written in decimal, optionally signed.
INTEGER_KEY_REGEX = r"^[+-]?[0-9]+$"


def distinct_payloads(payloads: DataFrame) -> DataFrame:
    """Payload rows with identical copies (the collector landed some twice) removed."""
    return payloads.dropDuplicates(["kind", "source_key", "fetched_at", "landed_at", "body"])


def response_id() -> F.Column:
    """Names a payload row by all it holds; only identical rows share it."""
    return F.md5(F.concat_ws("\n", "kind", "source_key", F.unix_micros("fetched_at"), F.unix_micros("landed_at"), "body"))


def distinct_payload_facts(payloads: DataFrame, facts: dict[str, F.Column]) -> DataFrame:
    """Identical payload rows once, keeping only the envelope and ``facts`` about
    each body (computed before the shuffle), so bodies never cross the network.

    Copies are recognised by the envelope and a SHA-256 of the body.
    """
    keyed = payloads.select("kind", "source_key", "fetched_at", "landed_at",
                            F.sha2(F.col("body"), 256).alias("body_sha"),
                            *[c.alias(n) for n, c in facts.items()])
    return (keyed.dropDuplicates(["kind", "source_key", "fetched_at", "landed_at", "body_sha"])
            .drop("body_sha"))


def trimmed_key(col: str = "source_key") -> F.Column:
    return F.regexp_replace(F.col(col), r"^\s+|\s+$", "")


def station_key(col: str = "source_key") -> F.Column:
    """The requested station id: the trimmed key as a bigint, null when not an integer."""
    k = trimmed_key(col)
    return F.when(k.rlike(INTEGER_KEY_REGEX), k.try_cast("bigint"))


_VALUES = T.StructType([
    T.StructField("a", T.ArrayType(T.StringType())),
    T.StructField(_CORRUPT, T.StringType()),
])


def _is_one(body: F.Column, bracket: str) -> F.Column:
    """True when ``body`` is one well-formed JSON value that starts with ``bracket``.

    The parser alone would ignore text after a value, so the body is read as
    the first of exactly two elements, the second being a marker. The marker is
    the body's own hash, so that no body can bring it along and close the array itself.
    """
    marker = F.xxhash64(body).cast("string")
    probe = F.from_json(F.concat(F.lit('{"a":['), body, F.lit(","), marker, F.lit("]}")), _VALUES, _PARSE_OPTIONS)
    whole = probe[_CORRUPT].isNull() & (F.size(probe["a"]) == 2) & (F.get(probe["a"], 1) == marker)
    return F.coalesce(whole & F.ltrim(F.translate(body, "\t\r\n", "   ")).startswith(bracket), F.lit(False))


def parse_readings_body(df: DataFrame) -> DataFrame:
    """Adds ``is_object`` (well-formed JSON object) and ``history`` (parsed elements)."""
    body = F.col("body")
    return (df.withColumn("is_object", _is_one(body, "{"))
            .withColumn("history", F.when(F.col("is_object"),
                                          F.from_json(body, schemas.READINGS_BODY,
                                                      _PARSE_OPTIONS)["history"])))


def parse_stations_body(df: DataFrame) -> DataFrame:
    """Adds ``is_array`` (the body is a JSON array) and ``elements`` (parsed objects).

    The body is wrapped as ``{"a": body}`` and read as an array of raw JSON
    texts, so any array is accepted whatever its elements; each element is
    then parsed as a station object (non-objects give null fields).
    """
    wrapped = F.from_json(F.concat(F.lit('{"a":'), F.col("body"), F.lit("}")),
                          _VALUES, _PARSE_OPTIONS)
    is_array = _is_one(F.col("body"), "[") & wrapped["a"].isNotNull()
    return (df.withColumn("_w", wrapped)
            .withColumn("is_array", F.coalesce(is_array, F.lit(False)))
            .withColumn("elements", F.when(F.col("is_array"), F.transform(
                F.col("_w.a"), lambda e: F.from_json(e, schemas.STATION_ELEMENT, _PARSE_OPTIONS))))
            .drop("_w"))


def readings_responses(payloads: DataFrame) -> DataFrame:
    """Distinct readings responses with ``station_id`` (null for a bad key), ``response``
    (their id), ``is_object`` and parsed ``history``."""
    return parse_readings_body(
        distinct_payloads(payloads.where(F.col("kind") == "readings"))
        .withColumn("station_id", station_key()).withColumn("response", response_id()))


def value_count(history: F.Column) -> F.Column:
    """Number of values over all history elements (0 for none or an empty history)."""
    return F.coalesce(F.aggregate(history, F.lit(0),
                                  lambda acc, h: acc + F.when(h["values"].isNull(), 0)
                                  .otherwise(F.size(h["values"]))), F.lit(0))


def candidates(responses: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """One row per value of each history element of well-formed responses with a valid key.

    Columns: station_id, fetched_at, landed_at, from_datetime, till_datetime,
    param, value, from_ts, till_ts, reason (null when the value is loadable,
    else 'bad_time', 'null_value' or 'nan_value', first failing test first),
    and the columns of the responses that ``also`` names.
    """
    ok = responses.where(F.col("is_object") & F.col("station_id").isNotNull())
    hist = ok.select("station_id", "source_key", "fetched_at", "landed_at", *also,
                     F.inline_outer(F.col("history")))
    vals = (hist.where(F.col("values").isNotNull())
            .select("station_id", "source_key", "fetched_at", "landed_at", *also,
                    F.col("fromDateTime").alias("from_datetime"),
                    F.col("tillDateTime").alias("till_datetime"),
                    F.inline(F.col("values"))))
    from_ts, till_ts = parse_instant("from_datetime"), parse_instant("till_datetime")
    reason = (F.when(from_ts.isNull() | till_ts.isNull(), "bad_time")
              .when(F.col("value").isNull(), "null_value")
              .when(F.isnan("value"), "nan_value"))
    return vals.select("station_id", "source_key", "fetched_at", "landed_at", "from_datetime",
                       "till_datetime", F.col("name").alias("param"), "value",
                       from_ts.alias("from_ts"), till_ts.alias("till_ts"),
                       reason.alias("reason"), *also)


def response_rejects(payloads: DataFrame) -> DataFrame:
    """Whole responses that cannot be loaded: 'malformed_body' or 'bad_key'."""
    d = distinct_payloads(payloads.where(F.col("kind").isin("readings", "stations")))
    readings = parse_readings_body(d.where(F.col("kind") == "readings")) \
        .withColumn("ok_shape", F.col("is_object"))
    stations = parse_stations_body(d.where(F.col("kind") == "stations")) \
        .withColumn("ok_shape", F.col("is_array"))
    cols = ["kind", "source_key", "fetched_at", "ok_shape", response_id().alias("response")]
    both = readings.select(*cols).unionByName(stations.select(*cols))
    reason = (F.when(~F.col("ok_shape"), "malformed_body")
              .when((F.col("kind") == "readings") & station_key().isNull(), "bad_key"))
    return (both.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("kind", "source_key", "fetched_at", "reason",
                    F.lit(None).cast("string").alias("from_datetime"),
                    F.lit(None).cast("string").alias("param"),
                    F.lit(None).cast("double").alias("value"), "response"))


def value_rejects(cands: DataFrame) -> DataFrame:
    """Response values that cannot be loaded, in the rejects layout; ``cands`` names their ``response``."""
    return (cands.where(F.col("reason").isNotNull())
            .select(F.lit("readings").alias("kind"), "source_key", "fetched_at", "reason",
                    "from_datetime", "param", "value", "response"))


def payload_rejects(payloads: DataFrame) -> DataFrame:
    """All rejects of a set of payloads: whole responses, then single values."""
    return response_rejects(payloads).unionByName(
        value_rejects(candidates(readings_responses(payloads), also=("response",))))


def station_observations(payloads: DataFrame) -> DataFrame:
    """One row per element with an id of every well-formed station-list response.

    Columns: source_key, fetched_at, landed_at, body, pos (element position),
    station_id, latitude, longitude, address_city, country, street, number.
    """
    d = parse_stations_body(distinct_payloads(payloads.where(F.col("kind") == "stations")))
    return (d.where(F.col("is_array"))
            .select("source_key", "fetched_at", "landed_at", "body",
                    F.posexplode("elements").alias("pos", "e"))
            .where(F.col("e.id").isNotNull())
            .select("source_key", "fetched_at", "landed_at", "body", "pos",
                    F.col("e.id").alias("station_id"),
                    F.col("e.location.latitude").alias("latitude"),
                    F.col("e.location.longitude").alias("longitude"),
                    F.col("e.address.city").alias("address_city"),
                    F.col("e.address.country").alias("country"),
                    F.col("e.address.street").alias("street"),
                    F.col("e.address.number").alias("number")))
