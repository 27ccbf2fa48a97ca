"""Toxicity by comparing how well two zstandard dictionaries compress a text.

One dictionary holds the words of ordinary text, the other the word stems that
toxic text uses far more often. Every word of a document is a compression
window: where the toxic dictionary saves at least ``MIN_GAIN`` bytes over the
ordinary one, the window counts as toxic. A document's score weighs its toxic
windows against its length, by the rates seen in labelled documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airstats.llm.shared import cut

#: Labelled documents to learn from, about and at most: of each class in each language, those whose id has the smallest hash.
MAX_TOXIC, MAX_ORDINARY = 1000, 2500
#: Ordinary words in the ordinary dictionary.
ORDINARY_WORDS = 4000
#: A stem is toxic if its rate in toxic text is RATIO times that in ordinary text, and surely LEAST times: by a bound SURE standard errors low.
MIN_STEM, RATIO, LEAST, SURE = 4, 8, 6, 3
#: Bytes that the toxic dictionary must save on a window.
MIN_GAIN = 2
#: Windows whose verdict a task remembers.
REMEMBERED = 400_000

WORD = re.compile(r"[^\W\d_]+")
EDGE, TAIL = "\n" * 3, "\n" + "~" * 10  # a longer match saves more; the last bytes of an input are never searched


@dataclass(frozen=True)
class Model:
    """The two dictionaries, the log-odds of a toxic window, its cost per word, and the cut."""

    ordinary: bytes
    toxic: bytes
    per_hit: float
    per_word: float
    cut: float

    def windows(self) -> Windows:
        return Windows(self)

    def score(self, hits: int, n_words: int) -> float:
        """0 to 1; 0.5 and more is toxic."""
        if not self.toxic:
            return 0.0
        x = self.per_hit * hits - self.per_word * n_words - self.cut
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, x))))


class Windows(dict):
    """Word -> whether the toxic dictionary compresses it better; each word is compressed once."""

    def __init__(self, model: Model):
        super().__init__()
        self.pair = [_compressor(d) for d in (model.ordinary, model.toxic)] if model.toxic else None

    def gain(self, word: str) -> int:
        window = f"{EDGE}{word}{TAIL}".encode()
        ordinary, toxic = (len(c.compress(window)) for c in self.pair)
        return ordinary - toxic

    def __missing__(self, word: str) -> bool:
        if len(self) >= REMEMBERED:
            self.clear()
        hit = self[word] = self.pair is not None and self.gain(word) >= MIN_GAIN
        return hit

    def count(self, text: str) -> tuple[int, int]:
        """Toxic windows and all windows of a text."""
        found = WORD.findall(text.lower())
        return sum(map(self.__getitem__, found)), len(found)


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    how = zstandard.ZstdCompressionParameters(
        window_log=16, hash_log=14, chain_log=14, search_log=5, min_match=6, strategy=zstandard.STRATEGY_BTLAZY2,
        write_content_size=False, write_checksum=False, write_dict_id=False, format=zstandard.FORMAT_ZSTD1_MAGICLESS)
    data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(dict_data=data, compression_params=how)


def _uses(texts: Iterable[str]) -> tuple[Counter, int]:
    """How often each word occurs, counting a word between the same two neighbours once.

    So copies of a document, and passages that many documents share, count once.
    """
    seen: set[int] = set()
    uses: Counter = Counter()
    for text in texts:
        found = ["", *WORD.findall(text.lower()), ""]
        for near in zip(found, found[1:], found[2:]):
            if (at := hash(near)) not in seen:
                seen.add(at)
                uses[near[1]] += 1
    return uses, len(seen)


def _stems(words: Counter) -> Counter:
    stems: Counter = Counter()
    for word, n in words.items():
        for k in range(MIN_STEM, len(word) + 1):
            stems[word[:k]] += n
    return stems


def _least_ratio(ours: int, n_ours: int, theirs: int, n_theirs: int) -> float:
    """How many times as frequent something is in our text, at least: the Wilson bound on our share of its uses, as a ratio of rates."""
    n, z = ours + theirs, SURE ** 2
    share = (ours + z / 2 - SURE * math.sqrt(ours * theirs / n + z / 4)) / (n + z)
    return share / (1 - share) * n_theirs / n_ours


def toxic_stems(toxic: Counter, n_toxic: int, ordinary: Counter, n_ordinary: int) -> list[str]:
    """The shortest typical word beginnings, each grown while nearly all its uses go on alike."""
    ours, theirs = _stems(toxic), _stems(ordinary)
    rate = lambda s: (ours[s] + 0.5) / n_toxic / ((theirs[s] + 0.5) / n_ordinary)
    found: list[str] = []
    typical = (s for s, n in ours.items() if rate(s) >= RATIO and _least_ratio(n, n_toxic, theirs[s], n_ordinary) >= LEAST)
    for stem in sorted(typical, key=lambda s: (len(s), s)):
        if not stem.startswith(tuple(found)):
            found.append(stem)
    longer: dict[str, list[str]] = {}
    for s in ours:
        longer.setdefault(s[:-1], []).append(s)
    for i, stem in enumerate(found):
        while nxt := [s for s in longer.get(stem, ()) if ours[s] >= 0.7 * ours[stem]]:
            stem = nxt[0]
        found[i] = stem
    return sorted(found)


def _stems_of_languages(samples: list[tuple[Counter, int, Counter, int]]) -> list[str]:
    """The toxic stems of all texts together, and of each language those that aren't ordinary in another one."""
    bad, good = (sum((x[i] for x in samples), Counter()) for i in (0, 2))
    n_bad, n_good = (sum(x[i] for x in samples) for i in (1, 3))
    if not (n_bad and n_good):
        return []
    found = set(toxic_stems(bad, n_bad, good, n_good))
    if len(samples) > 1:
        ours, theirs = _stems(bad), _stems(good)
        for sample in samples:
            if sample[1] and sample[3]:
                found.update(s for s in toxic_stems(*sample) if ours[s] * n_good >= RATIO * theirs[s] * n_bad)
    return sorted(s for s in found if not any(s[:k] in found for k in range(MIN_STEM, len(s))))


def train(toxic_texts: list[str], ordinary_texts: list[str]) -> Model:
    """The model of texts in one language, or in languages not told apart."""
    return train_languages([(toxic_texts, ordinary_texts)])


def train_languages(samples: list[tuple[list[str], list[str]]]) -> Model:
    """Both dictionaries, the rates of toxic windows in either class, and the cut with the best F1.

    ``samples`` has the toxic and the ordinary texts of each language.
    """
    toxic_texts, ordinary_texts = ([t for sample in samples for t in sample[i]] for i in (0, 1))
    uses = [(*_uses(bad), *_uses(good)) for bad, good in samples]
    good = sum((x[2] for x in uses), Counter())
    stems = _stems_of_languages(uses)
    if not stems:
        return Model(b"", b"", 0.0, 0.0, 0.0)
    common = [w for w, _ in sorted(good.items(), key=lambda x: (-x[1], x[0]))[:ORDINARY_WORDS]]
    ordinary = (EDGE + EDGE.join(reversed(common)) + TAIL).encode()
    toxic = (EDGE + EDGE.join(stems) + TAIL).encode()
    toxic = b"\t" * (len(ordinary) - len(toxic)) + toxic  # the same distances, so the same cost of a match
    windows = Model(ordinary, toxic, 0, 0, 0).windows()
    counts = [[windows.count(t) for t in texts] for texts in (toxic_texts, ordinary_texts)]
    p, q = ((sum(h for h, _ in c) + 1) / (sum(n for _, n in c) + 2) for c in counts)
    if p <= q:
        return Model(b"", b"", 0.0, 0.0, 0.0)
    per_hit, per_word = math.log(p / q), p - q
    scores = sorted(((per_hit * h - per_word * n, y) for y, c in ((1, counts[0]), (0, counts[1])) for h, n in c),
                    reverse=True)
    best, cut, right = 0.0, scores[0][0], 0
    for i, (x, y) in enumerate(scores):
        right += y
        last = i + 1 == len(scores) or scores[i + 1][0] < x
        if last and 2 * right / (i + 1 + len(toxic_texts)) > best:
            below = scores[i + 1][0] if i + 1 < len(scores) else x - 1
            best, cut = 2 * right / (i + 1 + len(toxic_texts)), (x + below) / 2
    return Model(ordinary, toxic, per_hit, per_word, cut)


def held_out(doc_id: str = "doc_id") -> F.Column:
    """A fifth of all ids, never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def fit(documents: DataFrame, labels: DataFrame) -> Model:
    """Learns from labelled documents outside the held-out fifth.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; rows with a null are
    ignored). About MAX_TOXIC and MAX_ORDINARY documents of each language, at
    most, reach the driver, so that rare languages are learned too. Without
    labels of both classes the model scores every text 0.
    """
    known = labels.where(~held_out() & F.col("toxic").isin(0, 1)).select("doc_id", "toxic").distinct()
    lang = F.coalesce("lang", F.lit("")) if "lang" in documents.columns else F.lit("")
    placed = cut(documents.select("doc_id", lang.alias("lang")).join(known, "doc_id"))
    # Hashes are even, so a class's share of them holds the documents wanted.
    wanted = F.when(F.col("toxic") == 1, MAX_TOXIC).otherwise(MAX_ORDINARY)
    shares = placed.groupBy("lang", "toxic").agg(F.count("*").alias("n")).select("lang", "toxic", (wanted / F.col("n")).alias("share"))
    chosen = placed.join(F.broadcast(shares), ["lang", "toxic"]).where(F.xxhash64("doc_id") / F.lit(2.0 ** 64) + 0.5 <= F.col("share"))
    rows = (documents.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "lang", "toxic").distinct()), "doc_id")
            .where(F.col("text").isNotNull()).dropDuplicates(["doc_id"]).select("lang", "toxic", "text").collect())
    texts = lambda lang, y: sorted(r.text for r in rows if (r.lang, r.toxic) == (lang, y))
    return train_languages([(texts(x, 1), texts(x, 0)) for x in sorted({r.lang for r in rows})])


def score(documents: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``toxicity`` (0 to 1) of every document, in one pass without a shuffle."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = model.windows()
        for b in batches:
            scores = [model.score(*windows.count(t or "")) for t in b["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([b["doc_id"], pa.array(scores, pa.float64())], ["doc_id", "toxicity"])

    rows = documents.select("doc_id", "text")
    return rows.mapInArrow(scored, T.StructType([rows.schema["doc_id"], T.StructField("toxicity", T.DoubleType())]))


def drop_toxic(documents: DataFrame, model: Model) -> DataFrame:
    """The documents that score below 0.5, with all their columns."""
    at = documents.columns.index("text")  # by position, as other columns may share a name

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = model.windows()
        for b in batches:
            yield b.filter(pa.array([model.score(*windows.count(t or "")) < 0.5 for t in b.column(at).to_pylist()],
                                    pa.bool_()))

    return documents.mapInArrow(kept, documents.schema)
