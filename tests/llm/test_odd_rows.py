"""Every operator on nulls, empty and very long texts, repeated rows, an empty
table, and extra columns named like ones the operators use inside."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from airstats.llm import decontamination, line_templates, outliers, segmentation, sharding, simhash, surrogates, token_counts, toxicity
from airstats.llm.jobs import tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, place int, entity string, count long"
LONG = "word%d " * 30_000 % tuple(range(30_000))
ROWS = [(1, "a b c\nd e f", "en", "s"), (2, None, None, None), (3, "", "en", "s"), (3, "", "en", "s"), (None, "a b c\nd e f", "en", None),
        (5, LONG, "en", "s"), (6, " \n\t ", "de", "s"), (7, "🙂 ▁ x", None, "s")]
MODEL = toxicity.Model(b"", b"", 0.0, 0.0, 0.0)


def items(spark):
    return spark.createDataFrame([(1, "alpha beta gamma delta epsilon zeta", "eta"), (2, None, None)], "item_id long, question string, answer string")


@pytest.fixture()
def frames(spark):
    rows = [(*r, 0, "k", 1, "e", 2) for r in ROWS]
    return spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([], SCHEMA)


PER_ROW = {
    "toxicity": lambda s, d: toxicity.score(d, MODEL), "tokens": lambda s, d: token_counts.count_tokens(d, tokenizer_file()),
    "quality": lambda s, d: outliers.judge(d), "pieces": lambda s, d: segmentation.encode(d, tokenizer_file()),
    "duplicates": lambda s, d: simhash.near_duplicates(d),
    "shards": lambda s, d: sharding.number_slots(d.select("doc_id", sharding.shard_of(F.col("doc_id"), [1, 2]).alias("shard"))),
}
PASS_THROUGH = {
    "toxicity": lambda s, d: toxicity.drop_toxic(d, MODEL), "lines": lambda s, d: line_templates.drop_recurring_lines(d),
    "surrogates": lambda s, d: surrogates.replace_entities(d, "k"), "benchmark": lambda s, d: decontamination.drop_contaminated(d, items(s)),
}


@pytest.mark.parametrize("name", PER_ROW)
def test_a_row_for_every_row(spark, frames, name):
    some, none = frames
    got = [r.doc_id for r in PER_ROW[name](spark, some).collect()]
    assert sorted(got, key=str) == sorted((r[0] for r in ROWS), key=str)
    assert PER_ROW[name](spark, none).collect() == []


@pytest.mark.parametrize("name", PASS_THROUGH)
def test_rows_without_findings_pass_unchanged(spark, frames, name):
    some, none = frames
    got = PASS_THROUGH[name](spark, some)
    assert got.columns == some.columns
    assert sorted(map(str, got.collect())) == sorted(map(str, some.collect()))
    assert PASS_THROUGH[name](spark, none).collect() == []


def test_one_document_of_each_group_stays(spark, frames):
    some, none = frames
    got = simhash.keep_one_of_each(some)
    assert got.columns == some.columns and simhash.keep_one_of_each(none).collect() == []
    assert {r.doc_id for r in got.collect()} == {1, 2, 5, 7}
