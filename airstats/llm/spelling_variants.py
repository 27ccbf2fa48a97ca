"""Words that differ in a single letter, and the common word that each rare one most likely stands for.

One inserted, deleted or replaced character leaves the first or the last half of
a word as it is. So a search matches one half exactly and goes on over the other
with one error to spend: from the end of the words leftwards, and over the words
written backwards for the other half. Both run on an FM-index of the words, set
apart by delimiters: the words that end alike are a range of its sorted suffixes,
and one more character to the left narrows the range.

Spark brings together the words that share a half, so every task indexes only
its own share of the vocabulary. The words of a very common half are dealt into
blocks, and those that search there do so in each block.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstats.llm.shared import cut, saved, text_or_empty

#: Runs of these characters are words; only A to Z are made small.
LETTERS = "([A-Za-zÀ-ÿ]+)"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MIN_LENGTH, MIN_COUNT = 6, 5
#: A word is a form of another that occurs at least so many times as often.
TIMES = 5
#: Words with a common half that one block holds.
GROUP = 200_000
#: Words that search at once.
TOGETHER = 20_000


def words_of(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` of every word of every text; a null text has none."""
    small = F.translate(text_or_empty(), CAPITALS, CAPITALS.lower())
    return documents.select("doc_id", F.explode(F.regexp_extract_all(small, F.lit(LETTERS))).alias("word"))


class Index:
    """An FM-index of distinct words, each between delimiters (symbol 0)."""

    def __init__(self, words: list[str]):
        text = np.frombuffer("".join(w + "\0" for w in words).encode("utf-32-le"), np.uint32)
        self.alphabet, text = np.unique(text, return_inverse=True)
        self.size = n = len(text)
        self.starts = np.r_[0, np.flatnonzero(text == 0)[:-1] + 1]
        rank, step = text.astype(np.int64), 1
        while True:  # sorts by twice as many characters each time; the text is a ring
            pairs = rank * n + np.roll(rank, -step)
            order = np.argsort(pairs)
            new = np.diff(pairs[order], prepend=-1) != 0
            rank[order] = np.cumsum(new) - 1
            if new.all():
                break
            step *= 2
        self.order = order
        # Every suffix by the character before it, then its rank.
        self.before = np.sort(text[order - 1] * n + np.arange(n))

    def symbols(self, words: list[str]) -> np.ndarray:
        """Words of equal length as rows of symbols; a character that no indexed word has gets one of its own."""
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        at = np.minimum(np.searchsorted(self.alphabet, codes), len(self.alphabet) - 1)
        return np.where(self.alphabet[at] == codes, at, len(self.alphabet)).reshape(len(words), -1)

    def narrow(self, low: np.ndarray, high: np.ndarray, symbol: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """The ranges of suffixes that hold the symbol and then what the given ranges begin with."""
        return np.searchsorted(self.before, symbol * self.size + low), np.searchsorted(self.before, symbol * self.size + high)

    def word_at(self, rank: np.ndarray) -> np.ndarray:
        """The number of the word before which each suffix's delimiter stands."""
        return np.searchsorted(self.starts, (self.order[rank] + 1) % self.size)

    def near(self, words: list[str], exact: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (place in ``words``, number in the index) of words one error apart whose last ``exact`` characters agree.

        ``words`` have one length.
        """
        own = self.symbols(words)
        all_, n = np.arange(len(words)), len(self.alphabet)
        low, high = self.narrow(np.zeros(len(words), np.int64), np.full(len(words), self.size), 0)
        found = [np.zeros(0, np.int64)]

        def finish(who: np.ndarray, low: np.ndarray, high: np.ndarray, left: int) -> None:
            """Matches the first ``left`` characters as they are, then the delimiter."""
            for at in range(left - 1, -2, -1):
                if not len(who):
                    return
                low, high = self.narrow(low, high, own[who, at] if at >= 0 else 0)
                some = high > low
                who, low, high = who[some], low[some], high[some]
            found.append(who * len(self.starts) + self.word_at(low))

        for left in range(own.shape[1], -1, -1):
            if left <= own.shape[1] - exact:
                # In a run of equal characters, only its last one is doubled or left out, so no word is found twice.
                run = own[:, left] if left < own.shape[1] - exact else np.full(len(words), -1)
                who, symbol = np.repeat(all_, n - 1), np.tile(np.arange(1, n), len(words))
                a, b = self.narrow(low[who], high[who], symbol)
                some = b > a
                who, symbol, a, b = who[some], symbol[some], a[some], b[some]
                more = symbol != run[who]
                finish(who[more], a[more], b[more], left)  # one character more
                if left:
                    other = symbol != own[who, left - 1]
                    finish(who[other], a[other], b[other], left - 1)  # another one
                    less = own[:, left - 1] != run
                    finish(all_[less], low[less], high[less], left - 1)  # one less
            if left:
                low, high = self.narrow(low, high, own[:, left - 1])
        return np.divmod(np.concatenate(found), len(self.starts))


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word that asks, how many near ones are held here, and the most frequent of them."""
    held: defaultdict[tuple, dict[str, int]] = defaultdict(dict)
    asking: defaultdict[tuple, dict[int, set[str]]] = defaultdict(lambda: defaultdict(set))
    for b in batches:
        for word, n, backwards, block, asks, holds in zip(*(b[c].to_pylist() for c in ("word", "n", "backwards", "block", "asks", "holds"))):
            if holds:
                held[block, backwards][word] = n
            if asks:
                asking[block, backwards][len(word)].add(word)
    for (block, backwards), by_length in asking.items():
        if not held[block, backwards]:
            continue
        words = sorted(held[block, backwards])
        n = np.array([held[block, backwards][w] for w in words])
        turned = (lambda w: w[::-1]) if backwards else (lambda w: w)
        index = Index([turned(w) for w in words])
        for length, asked in by_length.items():
            half, asked = length // 2, sorted(asked)
            for at in range(0, len(asked), TOGETHER):
                some = asked[at:at + TOGETHER]
                who, near = index.near([turned(w) for w in some], half if backwards else length - half)
                if backwards:  # those that also share the last half are found there
                    new = np.array([not words[v].endswith(some[u][half:]) for u, v in zip(who, near)], bool)
                    who, near = who[new], near[new]
                order = np.lexsort((near, -n[near], who))
                askers, first, found = np.unique(who[order], return_index=True, return_counts=True)
                best = near[order][first]
                yield pa.RecordBatch.from_pydict({
                    "word": pa.array([some[u] for u in askers], pa.string()), "n_near": found,
                    "rarity": -n[best], "form": pa.array([words[v] for v in best], pa.string())})


def _listed(vocabulary: DataFrame) -> DataFrame:
    """Each word under every half that a word near it may share with it, and whether it searches there itself.

    A near word is at most one character longer or shorter, so its half is too.
    """
    size = F.char_length("word")
    half = lambda backwards, length, own: F.struct(
        F.lit(backwards).alias("backwards"), F.expr(f"{'left' if backwards else 'right'}(word, {length})").alias("half"), own.alias("asks"))
    short, long = "char_length(word) div 2", "(char_length(word) + 1) div 2"
    odd = size % 2 == 1
    halves = F.array(half(False, short, ~odd), half(False, f"{short} + 1", odd),
                     half(True, f"{long} - 1", odd), half(True, long, ~odd))
    listed = vocabulary.select("word", "n", F.explode(halves).alias("h")).select("word", "n", "h.*")
    blocks = F.ceil(F.col("count") / GROUP).cast("int")
    common = listed.groupBy("backwards", "half").count().where(F.col("count") > GROUP).select("backwards", "half", blocks.alias("blocks"))
    own = F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int") + 1
    dealt = listed.join(common, ["backwards", "half"], "left").withColumn(
        "block", F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(1), "blocks"))))
    return (dealt.withColumn("holds", F.col("blocks").isNull() | (F.col("block") == own)).where("holds or asks")
            .withColumn("block", F.when(F.col("block") > 0, F.xxhash64("half", "block")).otherwise(0)))


def group(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """One row per distinct ``word`` with at least ``min_length`` characters and ``min_count`` occurrences (``n``).

    ``n_near`` counts the words that differ from it by one inserted, deleted or
    replaced character. ``form`` is the most frequent of them (the first in
    code-point order of equal ones) if it occurs ``TIMES`` as often as the word,
    and ``form_n`` its count; else both are null. ``root`` follows forms to the
    last. ``words`` has a row per occurrence; null words don't count.
    """
    long_enough = words.where(F.char_length("word") >= min_length)
    vocabulary = saved(long_enough.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count))
    listed = _listed(vocabulary).repartition("backwards", "half", "block")
    near = listed.mapInArrow(_search, "word string, n_near long, rarity long, form string")
    best = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("rarity", "form")).alias("best"))
    form_n = -F.col("best.rarity")
    common = form_n >= TIMES * F.col("n")
    formed = saved(vocabulary.join(best, "word", "left").select(
        "word", F.when(common, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, form_n).alias("form_n")))

    # Each round follows twice as many forms; counts rise at least TIMES-fold from form to form, so few rounds do.
    roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        followed = cut(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = followed.select("word", "root")
        if followed.where("moved").isEmpty():
            break
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
