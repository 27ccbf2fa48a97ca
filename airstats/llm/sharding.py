"""Sharding by rendezvous hashing over weighted shards.

Each shard draws a score for every record from a hash of the record's key and
the shard's number; the highest score wins. A new shard can only win records,
so growing from n to n + 1 shards moves about 1 in n + 1 records, all of them
into the new shard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstats.llm.shared import cut


def _draw(key: Column, shard: int, weight: float) -> Column:
    """The shard's score for a key: weight / -ln(u), u uniform in (0, 1)."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) * F.lit(2.0 ** -53)
    return F.lit(float(weight)) / -F.log(uniform)


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The number of the key's shard; a weight of 2 gets twice the records of a weight of 1.

    The key alone decides, so rows with equal keys (null among them) share a shard.
    """
    draws = [F.struct(_draw(key, i, w).alias("draw"), F.lit(-i).alias("lower")) for i, w in enumerate(weights) if w > 0]
    if not draws:
        raise ValueError("no shard has a weight above 0")
    return -(F.greatest(*draws) if len(draws) > 1 else draws[0])["lower"]


def number_slots(rows: DataFrame, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Adds each row's place in its shard, from 0 without gaps.

    Rows are numbered within the part of the input they came from, and parts
    are offset by the counts before them, so no shard passes through one task.
    """
    part, place, before = "_slot_part", "_slot_place", "_slot_before"
    # The parts must stay as they are while rows are counted and numbered.
    rows = cut(rows.withColumn(part, F.spark_partition_id()))
    in_part = Window.partitionBy(shard, part).orderBy(F.monotonically_increasing_id())
    earlier = Window.partitionBy(shard).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy(shard, part).count()
               .select(shard, part, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias(before)))
    return (rows.withColumn(place, F.row_number().over(in_part) - 1)
            .join(offsets, [shard, part])
            .withColumn(slot, F.col(before) + F.col(place)).drop(part, place, before))


def write_shards(documents: DataFrame, weights: Sequence[float], path: str, files_per_shard: int = 1) -> None:
    """Writes every document under ``path/shard=N``, in ``files_per_shard`` files each."""
    (documents.withColumn("shard", shard_of(F.col("doc_id"), weights))
     .withColumn("_file", F.pmod(F.xxhash64("doc_id", "text"), F.lit(files_per_shard)))
     .repartition(len(weights) * files_per_shard, "shard", "_file").drop("_file")
     .write.partitionBy("shard").parquet(path))
