"""Removing text that occurs more than once, byte by byte, however the copies lie in their documents.

A suffix array would show every string of ``length`` bytes that occurs twice as
neighbouring suffixes. Here the suffixes are sorted bucket by bucket, and only
those that may have an equal neighbour:

* Every suffix belongs to a sample position near its start: where the string
  of ``length // 3`` bytes with the least hash among its first ``length`` bytes
  begins. Like a difference cover, the samples have equal suffixes meet: both
  begin equally far before their samples. They are 1.5% of all positions.
* The samples are ranked first: those whose surroundings recur as a whole settle
  all their suffixes, and those whose string occurs once have no equal ones.
* Only the rest, at the edges of repeated passages, is sorted suffix by suffix.

Text is kept in compressed blocks of documents. Each block asks the buckets
about its samples and suffixes, once for each distinct one, and gets an answer
of one byte; a passage that millions of documents share costs each bucket
one entry a block. A bucket is all that a task holds. Strings are compared by
hashes of 64 bits.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airstats.llm.shared import saved

LENGTH = 200
#: Bytes of text that a block holds; a longer document has one of its own.
BLOCK = 1 << 22
#: Positions hashed at once, which fit a processor's cache.
SLICE = 1 << 16

RESULT = T.StructType([
    T.StructField("n_bytes", T.LongType()),
    T.StructField("removed", T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))),
    T.StructField("kept", T.BinaryType())])
ASKED = "block long, step int, bucket int, records binary"


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A hash of each two hashes, in this order."""
    x = a * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(32)
    x += b
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    return x


_VALUES = _mix(np.arange(1, 257, dtype=np.uint64), np.uint64(1))


def _hashes(data: np.ndarray, *sizes: int) -> list[np.ndarray]:
    """For each of the rising sizes, the hash of the string of that many bytes at every position."""
    made, width, h = [], 1, _VALUES[data]
    for size in sizes:
        while 2 * width <= size:
            h, width = _mix(h[:-width], h[width:]), 2 * width
        made.append(_mix(h[:len(h) - size + width], h[size - width:]))
    return made


def _ranges(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, one range after the other."""
    return np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())


class Block:
    """A block's text and samples.

    Sample k serves the suffixes from ``first[k]`` to ``last[k]``. ``distinct``
    and ``string`` hash each distinct surrounding and the sample's string in it,
    ``one`` is a sample that has it, ``often`` tells whether others do, and
    ``which`` leads from a sample to its surrounding.
    """

    def __init__(self, text: bytes, ends: bytes, length: int):
        self.length, self.ends = length, np.frombuffer(ends, np.int64)
        raw = zstandard.decompress(text)
        self.data = np.frombuffer(raw + bytes(SLICE + length), np.uint8)
        found = [self._samples(at, min(SLICE, len(raw) - at)) for at in range(0, len(raw), SLICE)]
        self.first, self.last, string, around = map(np.concatenate, zip(*found)) if found else np.zeros((4, 0), np.uint64)
        self.first, self.last = self.first.astype(np.int64), self.last.astype(np.int64)
        self.distinct, self.one, self.which, n = np.unique(around, return_index=True, return_inverse=True, return_counts=True)
        self.string, self.often = string[self.one], n > 1

    def _samples(self, at: int, size: int) -> tuple[np.ndarray, ...]:
        length, part = self.length, self.length // 3
        strings, suffixes = _hashes(self.data[at:at + SLICE + length - 1], part, length)
        # The least hash among the strings of each suffix; the low bits name its position, so that the first of equal ones wins.
        least = strings & ~np.uint64((1 << 20) - 1) | np.arange(len(strings), dtype=np.uint64)
        reach, width = length - part + 1, 1
        while 2 * width <= reach:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        least = np.minimum(least[:len(least) - reach + width], least[reach - width:])[:size]
        whole = np.ones(size, bool)  # suffixes that don't reach into the next document
        for end in self.ends[np.searchsorted(self.ends, at, "right"):np.searchsorted(self.ends, at + size + length)]:
            whole[max(0, end - at - length + 1):max(0, end - at)] = False
        starts = np.flatnonzero(whole)
        samples = (least[starts] & np.uint64((1 << 20) - 1)).astype(np.int64)
        new = np.flatnonzero(np.diff(samples, prepend=-1))
        first, last, samples = starts[new], starts[np.r_[new[1:], len(starts)] - 1] if len(new) else starts, samples[new]
        places = ((last - first) << 20 | samples - first).astype(np.uint64)
        return first + at, last + at, strings[samples], _mix(_mix(suffixes[first], suffixes[last]), places)

    def suffixes(self, samples: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The positions and hashes of the suffixes that the samples serve."""
        first, size = self.first[samples], self.last[samples] - self.first[samples] + 1
        if not len(first):
            return first, np.zeros(0, np.uint64)
        text = self.data[_ranges(first, size + self.length - 1)]
        starts = np.cumsum(size + self.length - 1) - size - self.length + 1
        return _ranges(first, size), _hashes(text, self.length)[0][_ranges(starts, size)]


def _rank_samples(records: np.ndarray) -> np.ndarray:
    """For each pair (string, surrounding): 1 if the surrounding recurs, plus 2 if it is the first like it and the string has others."""
    string, around = records.reshape(-1, 2).T
    often, around = around & np.uint64(1) > 0, around >> np.uint64(1)
    order = np.lexsort((around, string))
    new_string = np.diff(string[order], prepend=~string[order[:1]]) != 0
    new = new_string | (np.diff(around[order], prepend=around[order[:1]]) != 0)
    kinds, group = np.add.reduceat(new, np.flatnonzero(new_string)), np.cumsum(new_string) - 1
    code = np.empty(len(order), np.uint8)
    code[order] = (often[order] | ~new | ~np.r_[new[1:], True]) + 2 * (new & (kinds[group] > 1))
    return code


def _find_equal(hashes: np.ndarray) -> np.ndarray:
    """Whether each suffix has an equal one."""
    order = np.argsort(hashes)
    new = np.r_[True, np.diff(hashes[order]) != 0, True]
    equal = np.empty(len(hashes), bool)
    equal[order] = ~(new[:-1] & new[1:])
    return equal.astype(np.uint8)


def _bucket(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order of the keys by bucket, the buckets' names, and where each begins in that order."""
    bucket = (keys >> np.uint64(32)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    return order, *np.unique(bucket[order], return_index=True)


def _answered(keys: np.ndarray, answers: list[dict], step: int, buckets: int) -> np.ndarray:
    """The buckets' answers in the order of the keys that were asked about."""
    order, names, _ = _bucket(keys, buckets)
    parts = {a["bucket"]: np.frombuffer(a["records"], np.uint8) for a in answers if a["step"] == step}
    got = np.empty(len(keys), np.uint8)
    got[order] = np.concatenate([np.empty(0, np.uint8), *(parts[int(b)] for b in names)])
    return got


def _settled(block: Block, answers: list[dict], buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whether each sample's suffixes all recur, and the position and hash of every suffix to sort."""
    codes = _answered(block.string, answers, 1, buckets)
    return (codes & 1 > 0)[block.which], *block.suffixes(block.one[codes > 1])


def _without_repeats(block: Block, answers: list[dict], buckets: int, ids: pa.Array) -> pa.RecordBatch:
    """The block's documents without the text that recurs."""
    sure, at, hashes = _settled(block, answers, buckets)
    single = at[_answered(hashes, answers, 2, buckets) > 0]
    change = np.zeros(len(block.data) + 1, np.int32)
    np.add.at(change, np.r_[block.first[sure], single], 1)
    np.add.at(change, np.r_[block.last[sure], single] + block.length, -1)
    size = int(block.ends[-1])
    gone = np.cumsum(change[:size]) > 0
    starts = np.r_[0, block.ends[:-1]]
    edge = np.zeros(size + 1, bool)
    edge[block.ends] = edge[starts] = True  # a run ends with its document
    before, after = np.r_[False, gone], np.r_[gone, False]
    begins, stops = np.flatnonzero(after & (~before | edge)), np.flatnonzero(before & (~after | edge))
    of = np.searchsorted(block.ends, begins, "right")
    spans = pa.StructArray.from_arrays([pa.array(begins - starts[of]), pa.array(stops - starts[of])], ["start", "end"])
    spans = pa.ListArray.from_arrays(pa.array(np.searchsorted(of, np.arange(len(starts) + 1)), pa.int32()), spans)
    kept = [block.data[a:b][~gone[a:b]].tobytes() for a, b in zip(starts, block.ends)]
    return pa.RecordBatch.from_arrays([ids, pa.array(block.ends - starts), spans, pa.array(kept, pa.binary())], ["doc_id", *RESULT.names])


def _in_blocks(documents: DataFrame) -> DataFrame:
    """The documents' ids and text in compressed blocks."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if not len(b):
                continue
            sizes = pc.fill_null(pc.binary_length(b["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            block = (np.cumsum(sizes) - 1) // BLOCK
            for rows in np.split(np.arange(len(b)), np.flatnonzero(np.diff(block)) + 1):
                part = b.slice(rows[0], len(rows))
                text = b"".join(pc.fill_null(part["text"].cast(pa.large_binary()), b"").to_pylist())
                ids = pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), part["doc_id"])
                ends = np.cumsum(sizes[rows]).tobytes()
                yield pa.RecordBatch.from_arrays([ids, pa.array([ends]), pa.array([zstandard.compress(text, 1)])], ["ids", "ends", "text"])

    rows = documents.select("doc_id", "text")
    schema = T.StructType([T.StructField("ids", T.ArrayType(rows.schema["doc_id"].dataType)),
                           T.StructField("ends", T.BinaryType()), T.StructField("text", T.BinaryType())])
    return saved(rows.mapInArrow(packed, schema).withColumn("block", F.monotonically_increasing_id()))


def _ask(blocks: DataFrame, step: int, records: Callable[[dict], tuple[np.ndarray, np.ndarray]],
         answer: Callable[[np.ndarray], np.ndarray], buckets: int) -> DataFrame:
    """What the buckets answer about each block's ``records`` (their keys, and a row of numbers for each)."""

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i in range(len(b)):
                row = b.slice(i, 1).to_pylist()[0]
                keys, rows = records(row)
                order, names, starts = _bucket(keys, buckets)
                if len(keys):
                    parts = [x.tobytes() for x in np.split(rows[order], starts[1:])]
                    yield pa.RecordBatch.from_pydict({"block": [row["block"]] * len(parts), "step": pa.array([step] * len(parts), pa.int32()),
                                                      "bucket": pa.array(names.astype(np.int32)), "records": parts})

    def answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = defaultdict(list)
        for b in batches:
            for row in b.to_pylist():
                held[row["bucket"]].append(row)
        for rows in held.values():
            joined = [np.frombuffer(r["records"], np.uint64) for r in rows]
            width = 2 if step == 1 else 1
            parts = np.split(answer(np.concatenate(joined)), np.cumsum([len(x) // width for x in joined])[:-1])
            yield pa.RecordBatch.from_pylist([r | {"records": x.tobytes()} for r, x in zip(rows, parts)], b.schema)

    return saved(blocks.mapInArrow(asked, ASKED).repartitionById(buckets, "bucket").mapInArrow(answered, ASKED))


def remove_repeated(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id``, ``n_bytes``, the ``removed`` spans and the bytes ``kept`` of every document's text in UTF-8.

    A byte goes if a string of ``length`` bytes that covers it begins anywhere
    else too, in the same document or another; strings are those of the texts as
    they came, so no copy stays. ``removed`` lists the start and end of each
    longest run of removed bytes. A null text counts as empty. Rows with equal or
    null ids are documents of their own. ``length`` is at least 3 and at most 60,000.
    """
    if not 3 <= length <= 60_000:
        raise ValueError("length must be from 3 to 60000")
    spark = documents.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = _in_blocks(documents)

    def samples(row: dict) -> tuple[np.ndarray, np.ndarray]:
        block = Block(row["text"], row["ends"], length)
        around = block.distinct & ~np.uint64(1) | block.often
        return block.string, np.column_stack([block.string, around])

    def open_suffixes(row: dict) -> tuple[np.ndarray, np.ndarray]:
        _, _, hashes = _settled(Block(row["text"], row["ends"], length), row["answers"] or [], buckets)
        return hashes, hashes

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i in range(len(b)):
                row = b.slice(i, 1).to_pylist()[0]
                yield _without_repeats(Block(row["text"], row["ends"], length), row["answers"] or [], buckets, b["ids"][i].values)

    def with_answers(answers: DataFrame) -> DataFrame:
        listed = answers.groupBy("block").agg(F.collect_list(F.struct("step", "bucket", "records")).alias("answers"))
        return blocks.join(listed, "block", "left")

    ranked = _ask(blocks, 1, samples, _rank_samples, buckets)
    sorted_ = _ask(with_answers(ranked), 2, open_suffixes, _find_equal, buckets)
    result = T.StructType([documents.schema["doc_id"], *RESULT])
    return with_answers(ranked.union(sorted_)).mapInArrow(cut, result)
