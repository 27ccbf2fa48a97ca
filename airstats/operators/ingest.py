"""Incremental loading of landed readings responses.

The store advances per station by a high-water mark: a response's values are
written only when they start strictly after the greatest start the station
already has, counting stored rows and the values of the station's earlier
responses. Late rows, corrections and late parameters for an hour the
station already has are therefore not written, and replaying a response
writes nothing, which makes every load idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airstats.operators.joins import broadcast_if_small
from airstats.operators.readings import READING_COLUMNS


def running_max_before(rows: DataFrame, key: str, order: tuple[str, ...], value: str,
                       out: str) -> DataFrame:
    """Adds ``out``: per ``key`` the greatest ``value`` of the rows strictly earlier in
    ``order`` (rows must be unique per key and order values).

    Two levels keep every window bounded: the maximum of each earlier UTC day
    of the first order column (one aggregated row per key and day), and a
    running maximum within the row's own day.
    """
    day = F.floor(F.unix_seconds(order[0]) / 86400)
    with_day = rows.withColumn("_d", day)
    per_day = with_day.groupBy(key, "_d").agg(F.max(value).alias("_dmax"))
    earlier_days = (per_day.withColumn("_prev_days", F.max("_dmax").over(
        Window.partitionBy(key).orderBy("_d").rowsBetween(Window.unboundedPreceding, -1)))
        .select(key, "_d", "_prev_days"))
    in_day = (Window.partitionBy(key, "_d").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (with_day.withColumn("_same_day", F.max(value).over(in_day))
            .join(earlier_days, [key, "_d"], "left")
            .withColumn(out, F.greatest("_same_day", "_prev_days"))
            .drop("_d", "_same_day", "_prev_days"))


def response_marks(valid: DataFrame, stored_marks: DataFrame,
                   order: tuple[str, ...] = ("fetched_at",)) -> DataFrame:
    """The mark each response is filtered against, per (station_id, *order).

    ``valid`` holds loadable candidates (station_id, *order, from_ts);
    ``stored_marks`` holds (station_id, latest_from_ts). Responses sharing the
    same ordering values share a mark. The running maximum runs over one row
    per response, in bounded windows.
    """
    per_resp = valid.groupBy("station_id", *order).agg(F.max("from_ts").alias("resp_max"))
    prev = running_max_before(per_resp, "station_id", order, "resp_max", "prev_max")
    return (prev.join(broadcast_if_small(stored_marks), "station_id", "left")
            .select("station_id", *order,
                    F.greatest("prev_max", "latest_from_ts").alias("mark")))


def rows_to_write(cands: DataFrame, stored_marks: DataFrame,
                  order: tuple[str, ...] = ("fetched_at",),
                  earlier: DataFrame | None = None) -> DataFrame:
    """Loadable candidates strictly later than their response's mark.

    Repeats inside one response are kept. ``earlier`` holds the latest starts
    (station_id, *order, from_ts) of responses taken in before, which count in
    their place of the order.
    """
    valid = cands.where(F.col("reason").isNull())
    starts = valid.select("station_id", *order, "from_ts")
    marks = response_marks(starts if earlier is None else starts.unionByName(earlier), stored_marks, order)
    return (valid.join(marks, ["station_id", *order])
            .where(F.col("mark").isNull() | (F.col("from_ts") > F.col("mark")))
            .select(*READING_COLUMNS))


def newest_per_key(responses: DataFrame, key: str) -> DataFrame:
    """Per ``key`` the newest response: greatest fetched_at, then later landed_at,
    then the smaller body text.

    Found with aggregations (which combine map-side) and joins rather than a
    window per key, so a key with a large share of all responses is not
    sorted in one task. Responses must be distinct rows.
    """
    latest = (responses.groupBy(key)
              .agg(F.max(F.struct("fetched_at", "landed_at")).alias("_b"))
              .select(key, F.col("_b.fetched_at").alias("_f"), F.col("_b.landed_at").alias("_l")))
    tied = (responses.join(latest, key)
            .where((F.col("fetched_at") == F.col("_f")) & (F.col("landed_at") == F.col("_l")))
            .drop("_f", "_l"))
    smallest = tied.groupBy(key).agg(F.min("body").alias("_body"))
    return (tied.join(smallest, key).where(F.col("body") == F.col("_body")).drop("_body")
            .dropDuplicates([key]))
