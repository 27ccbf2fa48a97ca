"""Near-duplicate documents by SimHash fingerprints and an index of their bytes.

A fingerprint has a bit for each of the 64 bits of a hash, set where more than
half of the document's word shingles have it set. Fingerprints that differ in
at most three bits differ in at most three of their eight bytes, so they share
at least five bytes at the same positions. The index lists fingerprints under
four positional bytes at a time: single bytes would each list 1/256 of a
corpus. The 14 sets of four positions in ``POSITIONS`` are such that any five
positions contain one of them, so no pair within three bits is missed. Pairs
found in a list are kept if they share the guaranteed five bytes and differ in
no more bits than allowed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airstats.llm.components import components
from airstats.llm.shared import cut

SHINGLE_WORDS, MAX_BITS, SEED = 3, 3, 42
#: Four positions of eight whose numbers add up to nothing under exclusive or: every three positions are in one set.
POSITIONS = [(a, b, c, a ^ b ^ c) for a in range(8) for b in range(a + 1, 8) for c in range(b + 1, 8) if a ^ b ^ c > c]
#: Fingerprints of a list that one comparison block takes; longer lists are split into blocks, compared two by two.
BLOCK = 2000
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: str) -> int:
    """The 64-bit SimHash of a text's three-word shingles, as a signed integer; 0 without words."""
    words = text.encode().translate(LOWER).split()  # on the six ASCII spaces
    if not words:
        return 0
    k = min(SHINGLE_WORDS, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(k))))
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(s, SEED) for s in shingles]), np.uint8).reshape(-1, 8)
    ones = sum(np.unpackbits(hashes[i:i + 65536], axis=1).sum(0, dtype=np.int64) for i in range(0, len(hashes), 65536))
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a long) of every document; a null text counts as empty."""

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            prints = pa.array([fingerprint(t or "") for t in b["text"].to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([b["doc_id"], prints], ["doc_id", "fingerprint"])

    rows = documents.select("doc_id", "text")
    return rows.mapInArrow(made, T.StructType([rows.schema["doc_id"], T.StructField("fingerprint", T.LongType())]))


def _linked(block: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join the fingerprints of a block just as all its close pairs would, one per newly reached one."""
    left, links = block, []
    while len(left):
        frontier, left = [left[0]], left[1:]
        while frontier and len(left):
            at = frontier.pop()
            apart = left ^ at
            same_bytes = (apart.view(np.uint8).reshape(-1, 8) == 0).sum(1)
            near = (same_bytes >= 8 - max_bits) & (np.bitwise_count(apart.view(np.uint64)) <= max_bits)
            if near.any():
                reached = left[near]
                links += [(int(at), int(x)) for x in reached]
                frontier += list(reached)
                left = left[~near]
    return links


def _links_of_lists(max_bits: int):
    """Reads rows (key, fingerprint), sorted by key, and yields the links within each key's list."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held = None, []

        def close() -> list[tuple[int, int]]:
            return _linked(np.concatenate(held), max_bits) if sum(map(len, held)) > 1 else []

        for b in batches:
            keys, prints = (np.asarray(b.column(i)) for i in (0, 1))
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else []
            found: list[tuple[int, int]] = []
            for s, e in zip(starts, [*starts[1:], len(keys)]):
                if keys[s] != key:
                    found += close()
                    key, held = keys[s], []
                held.append(prints[s:e])
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], ["a", "b"])
        if found := close():
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], ["a", "b"])

    return links


def close_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values within ``max_bits`` (at most 3) of each other.

    Not every close pair has a link of its own: a chain of links joins it.
    """
    if max_bits > 3:
        raise ValueError("the index guarantees shared bytes for at most 3 differing bits")
    byte = lambda i: F.shiftright("fingerprint", 8 * i).bitwiseAND(255)
    lists = [F.xxhash64(F.lit(n), *map(byte, at)) for n, at in enumerate(POSITIONS)]
    listed = prints.select("fingerprint", F.explode(F.array(*lists)).alias("key"))
    blocks = F.ceil(F.col("count") / BLOCK).cast("int")
    sizes = listed.groupBy("key").count().where("count > 1").select("key", blocks.alias("blocks"))
    mine = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    # A list in n blocks is compared as n * (n - 1) / 2 pairs of blocks.
    other = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: (i != F.col("mine")) | (F.col("blocks") == 1))
    dealt = (listed.join(sizes, "key").withColumn("mine", mine)
             .select("key", "fingerprint", "mine", F.explode(other).alias("other"))
             .select(F.xxhash64("key", F.least("mine", "other"), F.greatest("mine", "other")).alias("key"), "fingerprint"))
    return (dealt.repartition("key").sortWithinPartitions("key")
            .mapInArrow(_links_of_lists(max_bits), "a long, b long").distinct())


def near_duplicates(documents: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of every document.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest id that links reach (null only if every
    document of the component has a null id). Documents without words share
    fingerprint 0 and are linked like any others.
    """
    made = cut(fingerprints(documents))
    classes = cut(made.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    groups = components(close_links(classes, max_bits))
    roots = classes.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    firsts = roots.groupBy("root").agg(F.min("first").alias("component_id"))
    ids = roots.join(firsts, "root").select("fingerprint", "component_id")
    return made.join(ids, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """The first document of each near-duplicate group, by id; ids are taken to be distinct."""
    grouped = near_duplicates(documents)
    kept = grouped.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_kept"))
    return documents.join(kept.distinct(), documents["doc_id"].eqNullSafe(F.col("_kept")), "left_semi")
