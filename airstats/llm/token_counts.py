"""Exact token counts at every prefix of a text, for a SentencePiece BPE model.

An encoding is right exactly when each two neighbouring tokens are what the
model makes of their joined text. So the encoding of a prefix is that of a
shorter prefix plus one last token, and one pass over the characters finds the
count at every prefix. The counts are kept as one signed byte per character,
the change from the prefix before; sums of them answer how many tokens a cut
text has, or where to cut for a budget, without encoding again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SPACE = "▁"  # the model's mark for a space
UNITS = re.compile(f"({SPACE}*)([^{SPACE}]*)")
#: Words and pairs of tokens that a task remembers.
REMEMBERED = 400_000


class PrefixCounter(dict):
    """Word -> (tokens, change of the count at each character), for words that follow one space."""

    def __init__(self, model_file: str):
        super().__init__()
        self.model = m = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = [m.id_to_piece(i) for i in range(m.get_piece_size())
                  if not (m.is_control(i) or m.is_byte(i) or m.is_unknown(i) or m.is_unused(i))]
        whole = m.encode(["\n" + p for p in pieces], out_type=str, num_threads=1)
        pieces = [p for p, got in zip(pieces, whole) if got[2:] == [p]]
        self.longest = max(map(len, pieces))
        self.found = ahocorasick.Automaton()
        for p in pieces:
            self.found.add_word(p, (len(p), p))
        self.found.make_automaton()
        self.pairs: dict[tuple[str, str], bool] = {}
        self.bare: dict[str, tuple[int, bytes]] = {}
        # Tokens of runs of spaces; a run longer than the longest piece repeats it.
        self.runs = [len(m.encode(f"\n{' ' * k}\n")) - 3 for k in range(self.longest + 1)]

    def _joined_right(self, a: str, b: str) -> bool:
        if len(self.pairs) >= REMEMBERED:
            self.pairs.clear()
        right = self.pairs[a, b] = self.model.encode(f"\n{a}{b}", out_type=str)[2:] == [a, b]
        return right

    def counts(self, unit: str) -> tuple[list[int], list[bool]]:
        """Tokens of every prefix of a text with no inner space, and whether its first token is a bare space."""
        n = len(unit)
        last, counts, bare_space = [""] * (n + 1), [0] * (n + 1), [False] * (n + 1)
        pairs, done = self.pairs, 0
        # At each end, the pieces that end there come longest first; only one can be the last token.
        for at, (size, piece) in self.found.iter(unit):
            if at < done:
                continue
            while done < at:
                done += 1
                counts[done], bare_space[done] = counts[done - 1] + len(unit[done - 1].encode()), bare_space[done - 1]
            start = at + 1 - size
            before = last[start]
            if before:
                right = pairs.get((before, piece))
                if not (self._joined_right(before, piece) if right is None else right):
                    continue
            done = at + 1
            last[done], counts[done] = piece, counts[start] + 1
            bare_space[done] = bare_space[start] if start else piece == SPACE
        while done < n:  # a character outside the vocabulary is written as its bytes and joins nothing
            done += 1
            counts[done], bare_space[done] = counts[done - 1] + len(unit[done - 1].encode()), bare_space[done - 1]
        return counts, bare_space

    @staticmethod
    def _steps(counts: list[int]) -> bytes:
        return bytes((b - a) & 255 for a, b in zip(counts, counts[1:]))

    def __missing__(self, word: str) -> tuple[int, bytes]:
        if len(self) >= REMEMBERED:
            self.clear()
        counts, _ = self.counts(SPACE + word)
        got = self[word] = counts[-1], self._steps(counts)
        return got

    def _bare(self, word: str) -> tuple[int, bytes]:
        """As for a word, but with no space before it."""
        if len(self.bare) >= REMEMBERED:
            self.bare.clear()
        if (got := self.bare.get(word)) is None:
            counts, _ = self.counts(word)
            got = self.bare[word] = counts[-1], self._steps(counts)
        return got

    def _run(self, k: int) -> int:
        return k // self.longest + self.runs[k % self.longest]

    def _spaced(self, spaces: int, word: str) -> tuple[int, bytes]:
        """A word after several spaces: the last one joins the word if it can, the others join each other."""
        run = [self._run(k) for k in range(spaces + 1)]
        counts, bare_space = self.counts(SPACE + word)
        after = [run[-1] + n - 1 if bare else run[-2] + n for n, bare in zip(counts[2:], bare_space[2:])]
        return (after or run)[-1], self._steps(run + after)

    def line(self, line: str, first: bool) -> tuple[int, list[bytes]]:
        """Tokens of a line, and the changes at its characters; the model puts a space before the text's first."""
        found = line.split(" ")
        if "" not in found:
            got = ([] if first else [self._bare(found[0])]) + [self[w] for w in found[not first:]]
        else:
            text = SPACE * first + line.replace(" ", SPACE)
            got = [self[w] if len(s) == 1 else self._spaced(len(s), w) if s else self._bare(w)
                   for s, w in UNITS.findall(text) if s or w]
        return sum(n for n, _ in got), [s for _, s in got]

    def text(self, text: str) -> tuple[int, bytes]:
        """Tokens of a text, and the change of the count at each of its characters."""
        if not text:
            return 0, b""
        total, steps = 0, []
        for i, line in enumerate(text.replace(SPACE, " ").split("\n")):
            n, changes = self.line(line, not i)
            total += n + (i > 0)  # a line feed is always a token of its own
            if i:
                steps.append(b"\x01")
            steps += changes
        joined = b"".join(steps)
        # The added space is no character of the text: its token counts with the first one.
        return total, bytes([(joined[0] + joined[1]) & 255]) + joined[2:] if len(joined) > len(text) else joined


def tokens_before(steps: bytes, n_chars: int) -> int:
    """Tokens of the text's first ``n_chars`` characters."""
    return int(np.frombuffer(steps, np.int8)[:n_chars].sum(dtype=np.int64))


def longest_prefix(steps: bytes, budget: int) -> int:
    """Characters of the longest prefix with at most ``budget`` tokens."""
    within = np.flatnonzero(np.cumsum(np.frombuffer(steps, np.int8), dtype=np.int64) <= budget)
    return int(within[-1]) + 1 if len(within) else 0


def share_file(df: DataFrame, path: str) -> str:
    """Sends a small local file to every executor; returns the name to open it by there."""
    df.sparkSession.sparkContext.addFile(path)
    return path.rsplit("/", 1)[-1]


def count_tokens(documents: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``token_steps`` of every document's whole text.

    A null text counts as empty: no bytes, no tokens. The model file is a path
    the driver can read. One pass, without a shuffle.
    """
    name = share_file(documents, model_file)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PrefixCounter(SparkFiles.get(name))
        for b in batches:
            got = [counter.text(t or "") for t in b["text"].to_pylist()]
            n_bytes = pc.fill_null(pc.binary_length(b["text"]), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [b["doc_id"], n_bytes, pa.array([n for n, _ in got], pa.int64()), pa.array([s for _, s in got], pa.binary())],
                ["doc_id", "n_bytes", "n_tokens", "token_steps"])

    rows = documents.select("doc_id", "text")
    return rows.mapInArrow(counted, T.StructType([
        rows.schema["doc_id"], T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType()),
        T.StructField("token_steps", T.BinaryType())]))
