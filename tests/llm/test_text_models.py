"""Token counts, segmentation, toxicity, sharding and near duplicates against
brute force, exact round trips and held-out rows. All texts are made up."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from airstats.llm import segmentation, sharding, simhash, token_counts, toxicity
from airstats.llm.components import components
from airstats.llm.jobs import tokenizer_file

ODD = ["", " ", "a  b ", "\n\n x\ty", "▁x ▁▁", "今日は 🙂🙂", "<s> </s> [INST]", "a" + " " * 40 + "b\n", "The cat's hat, isn't it?"]


def texts(n: int) -> list[str]:
    rng = random.Random(1)
    return ODD + ["".join(rng.choice([" ", "\n", "the", "ing", "é", "Q", "今", "7", "."]) for _ in range(rng.randint(1, 40))) for _ in range(n)]


def test_every_prefix_has_the_count_that_the_library_gives():
    counter = token_counts.PrefixCounter(tokenizer_file())
    for text in texts(150):
        total, steps = counter.text(text)
        want = [len(counter.model.encode(text[:i])) for i in range(len(text) + 1)]
        assert total == want[-1]
        assert [token_counts.tokens_before(steps, i) for i in range(len(text) + 1)] == want
        assert token_counts.longest_prefix(steps, 5) == max(i for i, n in enumerate(want) if n <= 5)


def test_n_best_segmentations_equal_those_of_all_paths(spark):
    s = segmentation.Segmenter(tokenizer_file(), 4)

    def paths(unit):
        ends, _ = s.lattice(unit)
        walk = lambda at: [(0.0, ())] if not at else [(a + b, x + y) for start, y, b in ends[at] for a, x in walk(start)]
        return sorted(walk(len(unit)), reverse=True)[:4]

    for text in ["the cat", "is it", "🙂 no", "a  b", "f(x)  :", "9 x²."]:
        want = [score for score, _ in paths("▁" + text.replace(" ", "▁"))]
        _, score, more = s.encode(text)
        assert np.allclose([score, *(m[0] for m in more)], want)
    frame = spark.createDataFrame(list(enumerate(texts(50))), "doc_id long, text string")
    coded = segmentation.encode(frame, tokenizer_file())
    source = {r.doc_id: r.text.replace("▁", " ") for r in frame.collect()}
    assert {r.doc_id: r.text for r in segmentation.decode(coded, tokenizer_file()).collect()} == source
    other = coded.where(F.size("next_best") > 0).select("doc_id", segmentation.with_changes(
        F.col("token_ids"), F.col("next_best")[0]["changes"]).alias("token_ids"))
    assert all(source[r.doc_id] == r.text for r in segmentation.decode(other, tokenizer_file()).collect())


def test_the_best_segmentation_is_that_of_the_whole_vocabulary():
    s = segmentation.Segmenter(tokenizer_file())
    m = s.model
    pieces = {m.id_to_piece(i): -math.log(i + 1) for i in range(3, m.get_piece_size()) if not m.is_byte(i)}
    longest = max(map(len, pieces))
    code = "def f(a):\n    if a:\n" + " " * 16 + "return [a, 12]\n\n\tx = 'é'"
    for text in [code, *texts(60)]:
        unit = "▁" + text.replace(" ", "▁")
        best = [0.0]
        for end, last in enumerate(unit, 1):
            ways = [best[at] + pieces[unit[at:end]] for at in range(max(0, end - longest), end) if unit[at:end] in pieces]
            if last not in pieces:
                ways.append(best[-1] + s.byte_score * len(last.encode()))
            best.append(max(ways))
        ids, score, _ = s.encode(text)
        assert not text or np.isclose(score, best[-1])
    assert len([i for unit in s.encode(" " * 16 + "x")[0] for i in unit]) == 2


def test_toxic_words_are_learned_from_labels():
    rng = random.Random(2)
    usual = ["".join(rng.choice(["ta", "ri", "mo", "sen", "kul"]) for _ in range(3)) for _ in range(300)]
    make = lambda bad: " ".join(rng.choices(usual, k=80) + (rng.choices(["zwurgle", "blixnark"], k=3) if bad else []))
    model = toxicity.train([make(True) for _ in range(60)], [make(False) for _ in range(120)])
    flagged = lambda text: model.score(*model.windows().count(text)) >= 0.5
    assert sum(flagged(make(True)) for _ in range(40)) >= 38
    assert sum(flagged(make(False)) for _ in range(40)) <= 1


def test_few_toxic_documents_and_rare_languages_are_learned(spark):
    rng = random.Random(7)
    syllables = {"en": ["ta", "ri", "mo", "sen", "kul"], "is": ["jo", "fn", "hve", "rau", "gyl"]}
    usual = {k: ["".join(rng.choices(v, k=3)) for _ in range(60)] for k, v in syllables.items()}
    bad = {"en": "zwurgle", "is": "blixnark"}
    make = lambda lang, toxic: " ".join(rng.sample(usual[lang] + [bad[lang]] * 3 * toxic, 60 + 3 * toxic))
    rows = [(lang, int(i < n), make(lang, i < n)) for lang, n, size in (("en", 200, 800), ("is", 8, 80)) for i in range(size)]
    frame = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, lang string, toxic int, text string")
    for known in (frame, frame.where("lang = 'is'")):
        model = toxicity.fit(known.drop("toxic"), known.select("doc_id", "toxic"))
        flagged = lambda text: model.score(*model.windows().count(text)) >= 0.5
        assert sum(flagged(make("is", True)) for _ in range(40)) >= 38
        assert sum(flagged(make("is", False)) for _ in range(40)) <= 1


def test_a_new_shard_only_takes_rows(spark):
    weights = [1.0, 2.0, 1.0]
    rows = spark.range(20_000).select("id", sharding.shard_of(F.col("id"), weights).alias("shard"), sharding.shard_of(F.col("id"), [*weights, 1.0]).alias("grown"))
    assert rows.where("grown <> shard and grown <> 3").count() == 0
    sizes = {r.shard: r["count"] for r in rows.groupBy("shard").count().collect()}
    assert abs(sizes[1] / 20_000 - 0.5) < 0.02
    for shard, slots in sharding.number_slots(rows).groupBy("shard").agg(F.sort_array(F.collect_list("slot"))).collect():
        assert slots == list(range(sizes[shard]))


def test_fingerprints_follow_their_definition():
    for text in texts(50):
        words = "".join(c.lower() if c < "\x80" else c for c in text).split(" ")
        words = [w for part in words for w in part.replace("\t", "\n").split("\n") if w]
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text) % 2**64 == want


def test_links_and_components_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 20)  # so that lists are split
    rng = random.Random(3)
    values = {0}
    for _ in range(40):
        at = rng.getrandbits(64)
        for _ in range(rng.choice([1, 2, 60])):
            at ^= sum(1 << rng.randrange(64) for _ in range(rng.randint(0, 4)))
            values.add(at & (2**64 - 1))
    values = sorted(values)
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a, b in itertools.combinations(values, 2):
        if (a ^ b).bit_count() <= 3:
            root[find(a)] = find(b)
    signed = lambda v: v - 2**64 if v >> 63 else v
    want = {frozenset(signed(v) for v in values if find(v) == r) for r in map(find, values)}
    frame = spark.createDataFrame([(signed(v),) for v in values], "fingerprint long")
    groups: dict = {}
    for node, top in components(simhash.close_links(frame)).collect():
        groups.setdefault(top, set()).add(node)
    assert {frozenset(g) for g in groups.values()} == {g for g in want if len(g) > 1}
