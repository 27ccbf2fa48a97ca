"""Declared schemas of the stored tables, the landed responses and the stores."""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _D, _I, _B, _TS, _DT = (T.StringType(), T.LongType(), T.DoubleType(),
                                T.IntegerType(), T.BooleanType(), T.TimestampType(),
                                T.DateType())


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PROVINCES = _struct(("province_id", _S), ("name", _S))

PARAMETERS = _struct(("param", _S), ("label", _S), ("limit_value", _D),
                     ("is_pollutant", _B), ("unit", _S))

CITIES = _struct(("city_id", _S), ("name", _S), ("slug", _S), ("latitude", _D),
                 ("longitude", _D), ("province_id", _S))

CITY_STATIONS = _struct(("city_id", _S), ("station_id", _L), ("latitude", _D),
                        ("longitude", _D), ("address_city", _S), ("country", _S),
                        ("street", _S), ("number", _S))

# Readings as stored by the collector: times are text, ``hour`` is a drifted
# column that some rows carry and that is never trusted.
RAW_READINGS = _struct(("station_id", _L), ("from_datetime", _S), ("till_datetime", _S),
                       ("param", _S), ("value", _D), ("hour", _I))

# The typed readings store, partitioned on disk by ``day``.
READINGS_STORE = _struct(("station_id", _L), ("from_ts", _TS), ("till_ts", _TS),
                         ("param", _S), ("value", _D), ("day", _DT))

# Sums of valid readings, partitioned on disk by ``day``.
HOUR_TOTALS = _struct(("station_id", _L), ("param", _S), ("hour", _I), ("n", _L), ("total", _D),
                      ("peak_value", _D), ("last_from_ts", _TS), ("day", _DT))

PAYLOADS = _struct(("kind", _S), ("source_key", _S), ("fetched_at", _TS),
                   ("landed_at", _TS), ("body", _S))

# Rejected responses and response values, with the reason and the response they came in.
REJECTS = _struct(("kind", _S), ("source_key", _S), ("fetched_at", _TS), ("reason", _S),
                  ("from_datetime", _S), ("param", _S), ("value", _D), ("response", _S))

# What the readings stream has taken in: per response the latest start it held. Rows
# without a landing time hold what the stations had before the stream began.
STREAM_MARKS = _struct(("station_id", _L), ("landed_at", _TS), ("fetched_at", _TS),
                       ("response", _S), ("from_ts", _TS), ("batch", _S))

# Rows of the stored readings that cannot be typed, with the reason.
READING_REJECTS = _struct(("station_id", _L), ("from_datetime", _S), ("till_datetime", _S),
                          ("param", _S), ("value", _D), ("reason", _S))

# JSON-lines layouts written by the original desktop collector: one directory
# of part files per city (stations) or per station (readings).
JSON_STATION_ROW = _struct(("id", _L), ("latitude", _D), ("longitude", _D), ("city", _S),
                           ("country", _S), ("number", _S), ("street", _S))

JSON_READING_ROW = _struct(("installationId", _L), ("fromDateTime", _S),
                           ("tillDateTime", _S), ("paramName", _S), ("value", _D))

# Body of a readings response: 24 hourly history elements of named values.
READINGS_BODY = T.StructType([
    T.StructField("history", T.ArrayType(T.StructType([
        T.StructField("fromDateTime", _S),
        T.StructField("tillDateTime", _S),
        T.StructField("values", T.ArrayType(_struct(("name", _S), ("value", _D)))),
    ]))),
])

# One element of a station-list response.
STATION_ELEMENT = T.StructType([
    T.StructField("id", _L),
    T.StructField("location", _struct(("latitude", _D), ("longitude", _D))),
    T.StructField("address", _struct(("city", _S), ("country", _S), ("street", _S),
                                     ("number", _S))),
])
