"""The N best ways to write a text in the pieces of a SentencePiece vocabulary, and back to text.

The pieces that fit a text form a lattice; a segmentation is a path through it
and scores the sum of its pieces' scores. A forward Viterbi pass gives the best
score up to every character. A backward A-star search then walks from the end:
as the forward scores are exact, it completes paths in the order of their
scores and never explores one it need not. No piece reaches from letters into
other characters or has a space after its first other character, so a text falls
into units with lattices of their own (spaces belong to what follows them), and
the best segmentations of a text combine those of its units.
"""

from __future__ import annotations

import heapq
import math
import re
from collections.abc import Iterable, Iterator
from itertools import chain, count

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airstats.llm.token_counts import SPACE, share_file

N_BEST = 3
#: Units whose segmentations a task remembers.
REMEMBERED = 500_000
#: Units that no piece of the vocabulary crosses: spaces with letters, one digit, one line feed or other characters after them.
UNITS = re.compile(f"{SPACE}*(?:[^\\W\\d_²]+|\\d|\n|(?:[^\\w\n{SPACE}]|[_²])+)|{SPACE}+")
#: Units for any vocabulary whose pieces have spaces only at their start.
WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")

Path = tuple[float, tuple[int, ...]]


class Segmenter(dict):
    """Unit of text -> the ids and score of its best segmentation, and what the second best loses.

    A piece's score is the log of its rank in the vocabulary, negated: frequent
    pieces come first, and frequencies fall with the rank. The scores stored with
    a byte-pair vocabulary only number its merges, so their sums mean nothing. A
    byte of a character outside the vocabulary scores below every piece.
    """

    def __init__(self, model_file: str, n_best: int = N_BEST):
        super().__init__()
        self.n_best = n_best
        self.model = m = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = m.get_piece_size()
        self.edges = ahocorasick.Automaton()
        self.bytes = {}
        for i in range(size):
            piece = m.id_to_piece(i)
            if m.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
            elif not (m.is_control(i) or m.is_unknown(i) or m.is_unused(i)):
                self.edges.add_word(piece, (len(piece), i, -math.log(i + 1)))
        self.edges.make_automaton()
        self.units = UNITS if all(map(UNITS.fullmatch, self.edges)) else WORDS
        self.single = {p for p in self.edges if len(p) == 1}
        self.byte_values = {i: b for b, i in self.bytes.items()}
        self.byte_score = -2 * math.log(size)
        self.texts = [SPACE.join(m.id_to_piece(i).split(SPACE)).replace(SPACE, " ") for i in range(size)]

    def lattice(self, unit: str) -> tuple[list[list[tuple[int, tuple[int, ...], float]]], list[float]]:
        """The pieces (start, ids, score) that end at each position, and the best score up to it."""
        n = len(unit)
        ends: list[list] = [[] for _ in range(n + 1)]
        known = [False] * n
        for at, (size, i, score) in self.edges.iter(unit):
            ends[at + 1].append((at + 1 - size, (i,), score))
            if size == 1:
                known[at] = True
        best = [0.0] * (n + 1)
        for end in range(1, n + 1):
            if not known[end - 1]:
                raw = unit[end - 1].encode()
                ends[end].append((end - 1, tuple(self.bytes[b] for b in raw), self.byte_score * len(raw)))
            best[end] = max([best[start] + score for start, _, score in ends[end]])
        return ends, best

    def n_best_of(self, unit: str) -> list[Path]:
        """The N best segmentations (score, ids) of a unit, by backward A-star."""
        ends, best = self.lattice(unit)
        order, found = count(), []
        # An entry: the best total through it, negated; its pieces so far; where they start; their score.
        queue = [(-best[-1], (), next(order), len(unit), 0.0)]
        while queue and len(found) < self.n_best:
            total, ids, _, at, behind = heapq.heappop(queue)
            if not at:
                found.append((behind, ids))
                continue
            for start, piece, score in ends[at]:
                behind_it = behind + score
                heapq.heappush(queue, (-(best[start] + behind_it), piece + ids, next(order), start, behind_it))
        return found

    def best_of(self, unit: str) -> tuple[tuple[int, ...], float, float]:
        """The best segmentation's ids and score, and the score that the second best loses.

        The search's first path, without a queue: the forward scores name each step.
        """
        if not self.single.issuperset(unit):
            (score, ids), *more = self.n_best_of(unit)
            return ids, score, score - more[0][0] if more else math.inf
        n = len(unit)
        best, second, last = [-math.inf] * (n + 1), [-math.inf] * (n + 1), [(0, 0)] * (n + 1)
        best[0] = 0.0
        for at, (size, i, score) in self.edges.iter(unit):  # by their ends
            at += 1
            through = best[at - size] + score
            if through > best[at]:
                second[at] = max(best[at], second[at - size] + score)
                best[at], last[at] = through, (i, size)
            elif through > second[at]:
                second[at] = through
        ids, at = [], n
        while at:
            i, size = last[at]
            ids.append(i)
            at -= size
        return tuple(ids[::-1]), best[n], best[n] - second[n]

    def __missing__(self, unit: str) -> tuple[tuple[int, ...], float, float]:
        if len(self) >= REMEMBERED:
            self.clear()
        got = self[unit] = self.best_of(unit)
        return got

    def encode(self, text: str) -> tuple[Iterable[tuple[int, ...]], float, list]:
        """The best segmentation's ids, unit by unit; its score; and the next best ones.

        Each of those is its score with the changes to the best one: (first
        token, tokens replaced, ids instead).
        """
        if not text:
            return [], 0.0, []
        units = self.units.findall(SPACE + text.replace(" ", SPACE))
        best, scores, losses = zip(*[self[u] for u in units])
        score = math.fsum(scores)
        # A next best text changes only units whose second way costs least.
        cheapest = [i for _, i in heapq.nsmallest(self.n_best - 1, zip(losses, range(len(units))))]
        return best, score, self._next_best(units, best, score, sorted(i for i in cheapest if losses[i] < math.inf))

    def _next_best(self, units: list[str], best: tuple, score: float, changed: list[int]) -> list:
        ways = {i: self.n_best_of(units[i]) for i in changed}
        combined: list[tuple[float, tuple[int, ...]]] = [(0.0, ())]  # what each combination loses, and the ways taken
        for i in changed:
            more = ((lost + ways[i][0][0] - s, (*taken, k)) for lost, taken in combined for k, (s, _) in enumerate(ways[i]))
            combined = heapq.nsmallest(self.n_best, more)
        starts = {i: sum(map(len, best[:i])) for i in changed}
        return [(score - lost, [(starts[i], len(best[i]), ways[i][k][1]) for i, k in zip(changed, taken) if k])
                for lost, taken in combined[1:]]

    def decode(self, ids: list[int]) -> str:
        """The text that the pieces spell; bytes of one character come together."""
        parts, raw = [], bytearray()
        values = self.byte_values
        for i in ids:
            if (b := values.get(i)) is not None:
                raw.append(b)
                continue
            if raw:
                parts.append(raw.decode())
                raw = bytearray()
            parts.append(self.texts[i])
        if raw:
            parts.append(raw.decode())
        return "".join(parts)[1:]  # the space before the first word was added


ENCODED = T.StructType([
    T.StructField("token_ids", T.ArrayType(T.IntegerType(), False)), T.StructField("score", T.DoubleType()),
    T.StructField("next_best", T.ArrayType(T.StructType([
        T.StructField("score", T.DoubleType()),
        T.StructField("changes", T.ArrayType(T.StructType([
            T.StructField("start", T.IntegerType()), T.StructField("replaced", T.IntegerType()),
            T.StructField("ids", T.ArrayType(T.IntegerType()))])))])))])
_CHANGE = pa.struct([("start", pa.int32()), ("replaced", pa.int32()), ("ids", pa.list_(pa.int32()))])
_NEXT = pa.list_(pa.struct([("score", pa.float64()), ("changes", pa.list_(_CHANGE))]))


def encode(documents: DataFrame, model_file: str, n_best: int = N_BEST) -> DataFrame:
    """``doc_id`` with the best ``token_ids`` of its whole text, their ``score``, and ``next_best``.

    ``next_best`` has up to ``n_best - 1`` further segmentations, each as its
    score and its changes to the best one (see ``with_changes``). A null or
    empty text has no tokens. One pass, without a shuffle.
    """
    name = share_file(documents, model_file)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = Segmenter(SparkFiles.get(name), n_best)
        for b in batches:
            flat, ends, scores, others = [], [0], [], []
            for text in b["text"].to_pylist():
                ids, score, more = segmenter.encode(text or "")
                flat.append(np.fromiter(chain.from_iterable(ids), np.int32))
                ends.append(ends[-1] + len(flat[-1]))
                scores.append(score)
                others.append([{"score": s, "changes": [dict(zip(("start", "replaced", "ids"), c)) for c in changes]}
                               for s, changes in more])
            tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.empty(0, np.int32), *flat])))
            yield pa.RecordBatch.from_arrays([b["doc_id"], tokens, pa.array(scores, pa.float64()), pa.array(others, _NEXT)],
                                             ["doc_id", "token_ids", "score", "next_best"])

    rows = documents.select("doc_id", "text")
    return rows.mapInArrow(encoded, T.StructType([rows.schema["doc_id"], *ENCODED]))


def with_changes(token_ids: F.Column, changes: F.Column) -> F.Column:
    """The ids of a next best segmentation: the best ones with its changes put in, last first."""
    put = lambda ids, c: F.concat(F.slice(ids, 1, c["start"]), c["ids"], F.slice(ids, c["start"] + c["replaced"] + 1, F.size(ids)))
    return F.aggregate(F.reverse(changes), token_ids, put)


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """``doc_id`` and the ``text`` that its ``token_ids`` spell; null ids count as none."""
    name = share_file(encoded, model_file)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = Segmenter(SparkFiles.get(name))
        for b in batches:
            texts = [segmenter.decode(ids or []) for ids in b["token_ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([b["doc_id"], pa.array(texts, pa.string())], ["doc_id", "text"])

    rows = encoded.select("doc_id", "token_ids")
    return rows.mapInArrow(decoded, T.StructType([rows.schema["doc_id"], T.StructField("text", T.StringType())]))
