"""Repeated text, the tree of conversation starts and near words against brute force.
All texts, turns and words are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from airstats.llm import conversation_tree, repeated_text, spelling_variants


def without_repeats(texts: list[str | None], length: int) -> list[tuple]:
    raw = [(t or "").encode() for t in texts]
    seen = Counter(r[i:i + length] for r in raw for i in range(len(r) - length + 1))
    rows = []
    for r in raw:
        gone = bytearray(len(r) + 1)
        for i in range(len(r) - length + 1):
            if seen[r[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        edges = [i for i in range(len(r) + 1) if gone[i] != (gone[i - 1] if i else 0)]
        rows.append((len(r), list(zip(edges[::2], edges[1::2])), bytes(x for x, g in zip(r, gone) if not g)))
    return rows


@pytest.mark.parametrize("length", [3, 12, 200])
def test_repeated_text_equals_brute_force(spark, length, monkeypatch):
    monkeypatch.setattr(repeated_text, "BLOCK", 20_000)
    rng = random.Random(length)
    base = "".join(rng.choices("abc é", k=6000))
    texts = [None, "", "x" * 500, "ab" * 300, base[:length], base[:length]]
    for _ in range(50):
        parts = [(base[a:a + rng.randint(1, 2 * length + 5)], "".join(rng.choices("xyzw", k=rng.randint(0, length))))
                 for a in rng.choices(range(5000), k=rng.randint(1, 5))]
        texts.append("".join(map("".join, parts)))
    texts.append("".join(rng.choices("pqrs", k=70_000)) + base)  # longer than a slice and a block
    frame = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)], "doc_id long, text string, block long, records string")
    got = {r.doc_id: (r.n_bytes, [tuple(s) for s in r.removed], bytes(r.kept)) for r in repeated_text.remove_repeated(frame.repartition(3), length).collect()}
    assert got == dict(enumerate(without_repeats(texts, length)))


def test_repeated_text_of_odd_rows(spark):
    rows = [(None, "a" * 300), (1, "b c" * 100), (1, "b c" * 100), (2, None)]
    got = repeated_text.remove_repeated(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), bytes(r.kept)) for r in got) == [("1", b""), ("1", b""), ("2", b""), ("None", b"")]
    assert repeated_text.remove_repeated(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def tree_of(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, rows = {}, {}, set()
    for n in sorted(members, key=len, reverse=True):
        leaves[n] = sum(leaves[k] for k in children[n]) or 1
        saved[n] = (len(members[n]) - 1) * (len(n[-1][1].encode()) if n else 0) + sum(saved[k] for k in children[n])
        ends = ",".join(map(str, sorted(c for c in members[n] if len(conversations[c]) == len(n))))
        rows.add((min(members[n]), len(n), min(members[n[:-1]]) if n else None, len(members[n]), len(children[n]), leaves[n], saved[n],
                  hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_conversation_tree_equals_brute_force(spark, coalesce, monkeypatch):
    monkeypatch.setattr(conversation_tree, "SPAN", 7)
    rng = random.Random(3)
    turns = [("user", "é" * n) for n in range(4)] + [("", "x"), ("assistant", "x")]
    conversations = {c: rng.choices(turns, k=rng.choice([1, 2, 3, 6])) for c in range(400)}
    conversations |= {c: turns[:2] * 3 for c in range(1000, 1300)}  # a very common one
    conversations[5000] = rng.choices(turns, k=700)
    rows = [(c, n or None, role or None, text or None, "k") for c, said in conversations.items() for n, (role, text) in enumerate(said)]
    frame = spark.createDataFrame([*rows, (None, 1, "user", "of no conversation", "k")], "conv_id long, turn int, role string, text string, key string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    try:
        got = [tuple(r) for r in conversation_tree.tree(conversation_tree.turns_of(frame)).collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(got) == len(set(got)) and set(got) == tree_of(conversations)


def test_conversations_without_turns_end_at_the_root(spark):
    empty = hashlib.sha256(b"4,11").hexdigest()
    for turns in ([], None):
        frame = spark.createDataFrame([(11, turns), (4, turns)], "conv_id long, turns array<string>")
        assert [tuple(r) for r in conversation_tree.tree(frame).collect()] == [(4, 0, None, 2, 0, 1, 0, empty)]
    assert conversation_tree.tree(frame.limit(0)).collect() == []


def test_closing_parentheses_are_found_across_blocks():
    rng, steps, excess = random.Random(8), [1], 1
    while excess:
        up = rng.random() < (0.5 if len(steps) < 40_000 else 0.3) or excess == 1 and len(steps) < 40_000
        steps.append(1 if up else -1)
        excess += steps[-1]
    stack, closes = [], {}
    for i, s in enumerate(steps):
        if s > 0:
            stack.append(i)
        else:
            closes[stack.pop()] = i
    assert conversation_tree.Parentheses(np.array(steps)).find_close().tolist() == [closes[i] for i in sorted(closes)]


def is_near(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[i + 1:] == b[i + 1:] if len(a) == len(b) else a[i:] == b[i + 1:])


@pytest.mark.parametrize("in_a_block", [3, 10**6])
def test_near_words_equal_brute_force(spark, in_a_block, monkeypatch):
    monkeypatch.setattr(spelling_variants, "GROUP", in_a_block)
    monkeypatch.setattr(spelling_variants, "TOGETHER", 50)
    rng = random.Random(2)
    counts = {"".join(rng.choices("abcÖ", k=rng.randint(1, 7))): rng.choice([1, 5, 6, 30, 31, 200]) for _ in range(500)}
    counts |= {"a" * 3000: 9, "a" * 3001: 50}
    frame = spark.createDataFrame([(w,) for w, n in counts.items() for _ in range(n)] + [(None,)], "word string")
    got = {r.word: tuple(r)[1:] for r in spelling_variants.group(frame, min_length=3).collect()}
    counts = {w: n for w, n in counts.items() if len(w) >= 3 and n >= 5}
    near = {w: sorted((v for v in counts if abs(len(v) - len(w)) < 2 and is_near(w, v)), key=lambda v: (-counts[v], v)) for w in counts}
    form = {w: near[w][0] if near[w] and counts[near[w][0]] >= 5 * counts[w] else None for w in counts}
    root = lambda w: root(form[w]) if form[w] else w
    assert got == {w: (form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_words_are_runs_of_letters(spark):
    frame = spark.createDataFrame([(1, "Ärger, IT'S Öl_x\n9 Жук"), (2, None), (3, "")], "doc_id long, text string")
    assert [tuple(r) for r in spelling_variants.words_of(frame).collect()] == [(1, w) for w in ("Ärger", "it", "s", "Öl", "x")]
    assert spelling_variants.group(spelling_variants.words_of(frame)).collect() == []
