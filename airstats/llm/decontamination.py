"""Finds benchmark items inside training documents.

The items form an inverted index with BM25 weights, and every passage of every
document is a query. Each item's weights are divided by the score it gives
itself, so a score is the share of an item that a passage covers. Block-max
WAND retrieves all items above a threshold: it skips items that the largest
weights of a query's words, overall or within a block of the lists, can't lift
above it. A hit counts when both the question and the answer overlap the text
around the passage. A short question says little on its own, so its words must be
followed by the answer's; an item of fewer than ``SHINGLE`` words in all, such as a
city's name, is held only by a text that has no other words.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airstats.llm.shared import cut

K1, B = 1.2, 0.75
#: The share of an item's own score that a passage must reach.
THRESHOLD = 0.6
#: Words in a shingle, and the shares of a question's shingles and of an answer's words to be found.
SHINGLE, OVERLAP = 5, 0.8
#: Words between the starts of passages, at least; a passage is twice as long, and never shorter than the longest item.
STEP = 64
#: Postings in a block of a word's list.
BLOCK = 64
#: The share of the threshold that words too common to look up first may give an item.
COMMON = 0.75
#: Items whose index one scan of the documents takes along; more are searched in further scans.
MAX_ITEMS = 20_000

WORD = re.compile(r"[^\W_]+")
SPARK_WORD = r"[\p{L}\p{N}]+"


def question_and_answer(text: Column) -> list[Column]:
    """Splits an item's text: its last sentence or line is the answer; a single sentence is all question."""
    parts = r"(?s)^(.*[.?!\n])\s*([^\s].*)$"
    split = text.rlike(parts)
    return [F.when(split, F.regexp_extract(text, parts, 1)).otherwise(text).alias("question"),
            F.when(split, F.regexp_extract(text, parts, 2)).otherwise("").alias("answer")]


class Index:
    """The items' words with BM25 weights; items are numbered in the order given."""

    def __init__(self, items: list[tuple[object, list[str], list[str]]], found_in: dict[str, int], n_items: int, mean_words: float):
        """items: (id, words of the question, words of the answer); found_in: word -> items that have it."""
        self.items = items
        self.longest = max((len(q) + len(a) for _, q, a in items), default=0)
        lists: dict[str, list[tuple[int, float]]] = {}
        for n, (_, question, answer) in enumerate(items):
            words = question + answer
            norm = K1 * (1 - B + B * len(words) / mean_words)
            weights = {w: math.log(1 + (n_items - found_in[w] + 0.5) / (found_in[w] + 0.5)) * (tf := words.count(w)) * (K1 + 1) / (tf + norm)
                       for w in set(words)}
            own = sum(weights.values())
            for w, x in weights.items():
                lists.setdefault(w, []).append((n, x / own))
        self.lists = {w: ([n for n, _ in at], [x for _, x in at], [max(x for _, x in at[i:i + BLOCK]) for i in range(0, len(at), BLOCK)])
                      for w, at in lists.items()}
        self.most = {w: max(tops) for w, (_, _, tops) in self.lists.items()}
        self._split_words()

    def _split_words(self) -> None:
        """Sets apart the most common words: as many as give no item more than COMMON of the threshold."""
        common = [0.0] * len(self.items)  # what those words can give each item
        self.rare = dict(sorted(self.lists.items(), key=lambda x: (-len(x[1][0]), x[0])))
        for word, (items, weights, _) in list(self.rare.items()):
            if max(common[n] + x for n, x in zip(items, weights)) > COMMON * THRESHOLD:
                break
            for n, x in zip(items, weights):
                common[n] += x
            del self.rare[word]
        self.rare = {w: list(zip(items, weights)) for w, (items, weights, _) in self.rare.items()}
        self.needed = [THRESHOLD - 1e-6 - x for x in common]

    def likely(self, words: list[str], step: int) -> list[int]:
        """The passages (by number) whose rarer words give some item enough to reach the threshold.

        Passage n is parts n and n + 1 of the text, of ``step`` words each.
        """
        rare, needed, size = self.rare, self.needed, len(self.items)
        given: dict[int, float] = {}
        for i in [i for i, w in enumerate(words) if w in rare]:
            part = i // step * size
            for item, weight in rare[words[i]]:
                given[part + item] = given.get(part + item, 0.0) + weight
        found = set()
        for at, weight in given.items():
            part, item = divmod(at, size)
            if 2 * weight < needed[item]:
                continue  # the larger of two parts has half of what is needed
            if weight + given.get(at + size, 0.0) >= needed[item]:
                found.add(part)
            if part and weight + given.get(at - size, 0.0) >= needed[item]:
                found.add(part - 1)
        last = max(0, (len(words) - 1) // step - 1)
        return sorted({min(part, last) for part in found})

    def search(self, words: Iterable[str], threshold: float) -> list[tuple[int, float]]:
        """All items that score ``threshold`` or more, with their scores."""
        # A cursor: the item it stands on, the word's largest weight, its place in the list, and the list.
        cursors = [[self.lists[w][0][0], self.most[w], 0, *self.lists[w]] for w in sorted(set(words)) if w in self.lists]
        found = []

        def forward(cursor: list, item: int) -> None:
            cursor[2] = bisect_left(cursor[3], item, cursor[2])
            cursor[0] = cursor[3][cursor[2]] if cursor[2] < len(cursor[3]) else math.inf

        slack = threshold - 1e-9
        while True:
            cursors = sorted((c for c in cursors if c[0] < math.inf), key=lambda c: c[0])
            reach, pivot = 0.0, None
            for c in cursors:
                reach += c[1]
                if reach >= slack:
                    pivot = c[0]
                    break
            if pivot is None:
                return found
            ahead = [c for c in cursors if c[0] <= pivot]
            places = [(c, bisect_left(c[3], pivot, c[2])) for c in ahead]
            blocks = [(c, at // BLOCK) for c, at in places if at < len(c[3])]
            if sum(c[5][k] for c, k in blocks) < slack:
                # No item up to the nearest end of these blocks can score enough, nor one before the next cursor.
                ends = [c[3][min((k + 1) * BLOCK, len(c[3])) - 1] + 1 for c, k in blocks]
                beyond = min([*ends, *(c[0] for c in cursors[len(ahead):len(ahead) + 1])], default=pivot + 1)
                beyond = max(beyond, pivot + 1)
                for c in ahead:
                    forward(c, beyond)
                continue
            for c in ahead:
                forward(c, pivot)
            here = [c for c in ahead if c[0] == pivot]
            score = sum(c[4][c[2]] for c in here)
            if score >= slack:
                found.append((pivot, score))
            for c in here:
                forward(c, pivot + 1)

    def overlap(self, item: int, near: list[str]) -> tuple[float, float]:
        """Shares of the question's shingles and of the answer's words that the words ``near`` hold."""
        _, question, answer = self.items[item]
        if len(question) < SHINGLE:
            question = question + answer
            if len(question) < SHINGLE:
                return (1.0, 1.0) if near == question else (0.0, 0.0)
        shingles = lambda w: set(zip(*(w[i:] for i in range(SHINGLE))))
        asked, said = shingles(question), set(answer)
        return (len(asked & shingles(near)) / len(asked) if asked else 1.0,
                len(said.intersection(near)) / len(said) if said else 1.0)

    def hits(self, text: str) -> dict[int, tuple[float, float, float]]:
        """Item -> best score, overlap of question and of answer, for the items that a text holds."""
        words = WORD.findall(text.lower())
        step = max(STEP, self.longest)
        found: dict[int, tuple[float, float, float]] = {}
        for start in [step * p for p in self.likely(words, step)]:
            near = words[max(0, start - step):start + 3 * step]
            for item, score in self.search(words[start:start + 2 * step], THRESHOLD):
                asked, said = self.overlap(item, near)
                if min(asked, said) >= OVERLAP:
                    found[item] = max(found.get(item, (0.0, 0.0, 0.0)), (score, asked, said))
        return found


def _indexes(items: DataFrame) -> Iterator[Index]:
    """The items' indexes, MAX_ITEMS at a time, with counts over all items."""
    words = lambda c: F.regexp_extract_all(F.lower(F.coalesce(c, F.lit(""))), F.lit(SPARK_WORD), 0)
    known = items.select("item_id", words(F.col("question")).alias("q"), words(F.col("answer")).alias("a"))
    known = cut(known.where(F.size("q") + F.size("a") > 0).distinct())
    found_in = known.select(F.explode(F.array_distinct(F.concat("q", "a"))).alias("word")).groupBy("word").count()
    n, mean = known.agg(F.count("*"), F.avg(F.size("q") + F.size("a"))).first()
    blocks = -(-n // MAX_ITEMS)
    for i in range(blocks):
        mine = known.where(F.pmod(F.xxhash64("item_id", "q", "a"), F.lit(blocks)) == i)
        its_words = mine.select(F.explode(F.concat("q", "a")).alias("word")).distinct()
        yield Index([(r.item_id, r.q, r.a) for r in mine.orderBy("item_id").collect()],
                    dict(map(tuple, found_in.join(its_words, "word").collect())), n, mean)


def find_items(documents: DataFrame, items: DataFrame) -> DataFrame:
    """A row for each document and benchmark item that it holds.

    ``items`` has ``item_id``, ``question`` and ``answer``; items without words
    are left out. Returns ``doc_id``, ``item_id``, ``score`` (the best passage's
    share of the item), ``question_overlap`` and ``answer_overlap``. A null or
    empty text holds nothing. The documents are read once per MAX_ITEMS items,
    without a shuffle.
    """
    rows = documents.select("doc_id", "text")
    out = T.StructType([rows.schema["doc_id"], items.schema["item_id"], *(
        T.StructField(c, T.DoubleType()) for c in ("score", "question_overlap", "answer_overlap"))])
    item_type = pa.int64() if isinstance(items.schema["item_id"].dataType, T.LongType) else None
    found = None
    for index in _indexes(items):

        def matched(batches: Iterator[pa.RecordBatch], index: Index = index) -> Iterator[pa.RecordBatch]:
            for b in batches:
                hits = [(i, index.items[n][0], *x) for i, t in enumerate(b["text"].to_pylist()) for n, x in index.hits(t or "").items()]
                if hits:
                    at, ids, *shares = zip(*hits)
                    yield pa.RecordBatch.from_arrays(
                        [b["doc_id"].take(pa.array(at)), pa.array(ids, item_type), *(pa.array(x, pa.float64()) for x in shares)], out.names)

        more = rows.mapInArrow(matched, out)
        found = more if found is None else found.union(more)
    return found if found is not None else documents.sparkSession.createDataFrame([], out)


def drop_contaminated(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    at = documents.columns.index("text")  # by position, as other columns may share a name
    for index in _indexes(items):

        def clean(batches: Iterator[pa.RecordBatch], index: Index = index) -> Iterator[pa.RecordBatch]:
            for b in batches:
                yield b.filter(pa.array([not index.hits(t or "") for t in b.column(at).to_pylist()], pa.bool_()))

        documents = documents.mapInArrow(clean, documents.schema)
    return documents
