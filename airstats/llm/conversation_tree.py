"""The tree of shared beginnings of conversations, with what each branch would save.

A node stands for the conversations that begin with the same turns. Conversations
are sorted by their turns and dealt into shards, each a range of that order. A
shard writes its part of the tree as balanced parentheses: a node opens before
its subtree and closes behind it. The excess of opened over closed nodes falls
below a node's own where the node closes, and the least excess of each block of
the sequence, kept in a tree of minima, leads there. Between a node and its end,
ranks count leaves ("()" pairs) and running sums give members and savings.

Only the nodes on a shard's first or last path can belong to other shards too.
Every figure of theirs is a sum over the shards, as each counts a node only if
the shard before did not hold it, so the shared nodes are merged by one
aggregation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airstats.llm.shared import cut, saved, text_or_empty

#: Bytes that describe a turn: a digest of its role and text, and the text's length.
TURN = 20
#: Parentheses in a block of the excess search.
BLOCK = 64
#: Conversation ids that one row of a list to be hashed spans.
SPAN = 10_000


def turns_of(conversations: DataFrame) -> DataFrame:
    """``conv_id`` and its ``turns`` in order, each as its digest and length in ``2 * TURN`` hexadecimal digits.

    Null roles and texts count as empty; null turn numbers come first, and rows
    of equal number are ordered by their digests. Rows without a conversation are
    left out, as they belong to none.
    """
    role, text = text_or_empty("role"), text_or_empty("text")
    turn = F.concat(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)),
                    F.lpad(F.hex(F.octet_length(text)), 8, "0"))
    rows = conversations.where(F.col("conv_id").isNotNull()).select("conv_id", F.struct("turn", turn.alias("is")).alias("t"))
    return rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("t"), _earlier).alias("t")).select("conv_id", F.col("t.is").alias("turns"))


def _earlier(a: Column, b: Column) -> Column:
    """Orders turns by number, null first, then by digest."""
    number = lambda t: F.coalesce(t["turn"].cast("long"), F.lit(-2**63))
    return (F.when(number(a) < number(b), -1).when(number(a) > number(b), 1)
            .when(a["is"] < b["is"], -1).when(a["is"] > b["is"], 1).otherwise(0))


def _id_list_hashes(members: DataFrame) -> DataFrame:
    """``key`` and ``ends``, the SHA-256 of its members' ids in rising order, joined by commas.

    The ids are joined in stretches first, so that a sequence of millions of
    conversations passes through its task as few rows, one at a time.
    """
    parts = members.groupBy("key", F.floor(F.col("conv_id") / SPAN).alias("part")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, digest = None, hashlib.sha256()
        for b in batches:
            done = []
            for k, ids in zip(b["key"].to_pylist(), b["ids"].to_pylist()):
                if k != key:
                    if key is not None:
                        done.append((key, digest.hexdigest()))
                    key, digest = k, hashlib.sha256()
                else:
                    digest.update(b",")
                digest.update(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done)], ["key", "ends"])
        if key is not None:
            yield pa.RecordBatch.from_arrays([pa.array([key]), pa.array([digest.hexdigest()])], ["key", "ends"])

    return parts.repartition("key").sortWithinPartitions("key", "part").select("key", "ids").mapInArrow(hashed, "key string, ends string")


class Parentheses:
    """A tree as balanced parentheses: +1 where a node opens, -1 where it closes."""

    def __init__(self, steps: np.ndarray):
        self.opens = np.flatnonzero(steps > 0)
        self.excess = np.cumsum(steps, dtype=np.int64)
        self.excess = np.r_[self.excess, np.zeros(-len(steps) % BLOCK, np.int64)]
        least = self.excess.reshape(-1, BLOCK).min(1)
        # Level k holds the least excess of 2**k blocks each.
        self.minima = [least]
        while len(least) > 1:
            least = np.r_[least, np.full(len(least) % 2, least[-1])].reshape(-1, 2).min(1)
            self.minima.append(least)
        self.leaves = np.cumsum((steps > 0) & (np.r_[steps[1:], 0] < 0))

    def _scan(self, at: np.ndarray, below: np.ndarray) -> np.ndarray:
        """The first position from ``at`` to its block's end with an excess under ``below``; -1 without one."""
        found, at, left = np.full(len(at), -1), at.copy(), np.arange(len(at))
        while len(left):
            hit = self.excess[at[left]] < below[left]
            found[left[hit]] = at[left[hit]]
            left = left[~hit]
            at[left] += 1
            left = left[at[left] % BLOCK > 0]
        return found

    def find_close(self) -> np.ndarray:
        """Where each node closes, in the order they open."""
        below = self.excess[self.opens]
        ends = self._scan(self.opens, below)  # a node's own excess isn't under itself
        far = np.flatnonzero(ends < 0)
        below, block, level = below[far], self.opens[far] // BLOCK + 1, np.full(len(far), -1)
        for k, least in enumerate(self.minima):  # up, until a node to the right holds the place
            here = (level < 0) & (block % 2 > 0)
            hit = here.copy()
            hit[here] = least[block[here]] < below[here]
            level[hit] = k
            up = level < 0
            block[up] = (block[up] + 1) // 2
        for k in range(len(self.minima) - 2, -1, -1):  # and down to its block
            down = level > k
            block[down] *= 2
            block[down] += self.minima[k][block[down]] >= below[down]
        ends[far] = self._scan(block * BLOCK, below)
        return ends


NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
         "ends string, key binary, parent_key binary")
NOBODY = hashlib.sha256().hexdigest()


def _common(a: bytes, b: bytes) -> int:
    """The number of turns with which both sequences begin."""
    depth = 0
    while depth * TURN < min(len(a), len(b)) and a[depth * TURN:(depth + 1) * TURN] == b[depth * TURN:(depth + 1) * TURN]:
        depth += 1
    return depth


def _keys(sequence: bytes, depth: int) -> list[bytes]:
    """A name for each node on a path, from the root to ``depth``."""
    digest = hashlib.blake2b(digest_size=16)
    names = [digest.digest()]
    for d in range(depth):
        digest.update(sequence[d * TURN:(d + 1) * TURN])
        names.append(digest.digest())
    return names


def _shard_nodes(rows: pa.Table, before: int, after: int) -> pa.RecordBatch:
    """The nodes of a shard's distinct, sorted sequences.

    ``before`` and ``after`` are the depths down to which the shards next to it
    share its first and last path; -1 without such a shard.
    """
    sequences = rows["sequence"].to_pylist()
    depths = np.array([len(s) // TURN for s in sequences])
    common = np.array([-1, *map(_common, sequences, sequences[1:])])  # the first one opens the root as well
    fresh = depths - common
    # Between two sequences, the nodes that only the former has close, and those that only the latter has open.
    closed = np.r_[0, depths[:-1] - common[1:]]
    steps = np.repeat(np.tile([-1, 1], len(fresh) + 1), np.r_[np.column_stack([closed, fresh]).ravel(), depths[-1] + 1, 0]).astype(np.int8)
    tree = Parentheses(steps)
    ends = tree.find_close()

    last = np.cumsum(fresh) - 1  # the node where each sequence ends
    depth = np.arange(len(tree.opens)) - np.repeat(last, fresh) + np.repeat(depths, fresh)
    owner = np.repeat(np.arange(len(sequences)), fresh)
    size = np.array([int.from_bytes(sequences[s][d * TURN - 4:d * TURN], "big") if d else 0 for s, d in zip(owner, depth)], np.int64)
    new = (owner > 0) | (depth > before)  # not counted by the shard before
    behind = (ends + 1 + tree.excess[ends]) // 2  # the first node behind each subtree
    start = np.arange(len(behind))

    within = lambda values: (total := np.r_[0, np.cumsum(values)])[behind] - total[start]
    members, first = np.zeros(len(start), np.int64), np.full(len(start), np.iinfo(np.int64).max)
    members[last], first[last] = rows["n"].to_numpy(), rows["first"].to_numpy()
    n_convs = within(members)
    if after == depths[-1]:  # the next shard holds longer ones
        tree.leaves[tree.opens[-1]:] -= 1
    n_leaves = tree.leaves[ends] - np.r_[0, tree.leaves][tree.opens]

    parent, first, path = [], first.tolist(), []
    for node, d in enumerate(depth.tolist()):
        del path[d:]
        parent.append(path[-1] if d else -1)
        path.append(node)
    for node in range(len(parent) - 1, 0, -1):
        first[parent[node]] = min(first[parent[node]], first[node])

    key: list[bytes | None] = [None] * len(parent)
    for node, name in zip(range(before + 1), _keys(sequences[0], before)):
        key[node] = name
    for node, name in zip(path[:after + 1], _keys(sequences[-1], after)):
        key[node] = name
    texts: list[str | None] = [None] * len(parent)
    for node, text in zip(last, rows["ends"].to_pylist()):
        texts[node] = text
    above = [None if p < 0 else key[p] for p in parent]
    children = np.bincount(np.array(parent)[new & (depth > 0)], minlength=len(parent))
    return pa.RecordBatch.from_pydict({
        "conv_id": first, "depth": depth,
        "parent_conv_id": pa.array([None if p < 0 or above[n] else first[p] for n, p in enumerate(parent)], pa.int64()),
        "n_convs": n_convs, "n_children": children, "n_leaves": n_leaves, "saved_tokens": within((n_convs - new) * size),
        "ends": pa.array(texts, pa.string()), "key": pa.array(key, pa.binary()), "parent_key": pa.array(above, pa.binary())})


def tree(sequences: DataFrame) -> DataFrame:
    """One row per node of the tree of ``sequences`` (``conv_id``, ``turns`` as ``turns_of`` gives them).

    A node stands for all conversations that begin with the same ``depth`` turns;
    the root, for all. ``conv_id`` is the smallest of them and names the node
    together with its depth, ``parent_conv_id`` that of the node above, ``n_convs``
    their number. ``n_children`` counts the nodes right below, ``n_leaves`` those
    in the subtree without any below. ``saved_tokens`` is what storing each turn
    of the subtree once would save, a byte counting as a token. ``ends_sha256``
    hashes the ids of the conversations that end here. Conversations may have no
    turns; without conversations there are no nodes.
    """
    sequence = F.unhex(F.array_join(F.coalesce("turns", F.array().cast("array<string>")), ""))
    members = sequences.select(F.col("conv_id").cast("long"), sequence.alias("sequence")).withColumn("key", F.md5("sequence"))
    distinct = members.groupBy("key").agg(F.first("sequence").alias("sequence"), F.count("*").alias("n"), F.min("conv_id").alias("first"))
    shards = cut(distinct.join(_id_list_hashes(members), "key").select("sequence", "n", "first", "ends")
                 .repartitionByRange("sequence").sortWithinPartitions("sequence").withColumn("shard", F.spark_partition_id()))

    # One row per shard; what neighbours share is two numbers for each.
    edges = shards.groupBy("shard").agg(F.min("sequence").alias("low"), F.max("sequence").alias("high")).orderBy("shard").toLocalIterator()
    shared, shard, high = {}, None, b""
    for e in edges:
        if shard is not None:
            shared[e.shard, 0] = shared[shard, 1] = _common(high, e.low)
        shard, high = e.shard, e.high

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(held) if (held := [b for b in batches if len(b)]) else None
        if rows is not None:
            shard = rows["shard"][0].as_py()
            yield _shard_nodes(rows, shared.get((shard, 0), -1), shared.get((shard, 1), -1))

    made = saved(shards.mapInArrow(nodes, NODES))
    total = lambda name: F.sum(name).alias(name)
    merged = made.where("key is not null").groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"),
        *map(total, ["n_convs", "n_children", "n_leaves", "saved_tokens"]), F.max("ends").alias("ends"), F.first("parent_key").alias("parent_key"))
    everything = made.where("key is null").unionByName(merged)
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent"))
    below_shared = everything.where("parent_key is not null").join(parents, "parent_key").withColumn("parent_conv_id", F.col("parent"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
               F.coalesce("ends", F.lit(NOBODY)).alias("ends_sha256")]
    return everything.where("parent_key is null").select(*columns).union(below_shared.select(*columns))
