"""Quality rules: text statistics, and outliers among them by a robust distance.

Simple rules fail documents that are very short or repeat themselves. For the
others, each language and source has a minimum-covariance-determinant estimate
of where its documents' statistics lie: the mean and covariance of the
``SUBSET`` of documents closest to them, found by concentration steps. A
document too far from it, by Mahalanobis distance, is rejected. Where a source
has few documents, the estimate is that of its language, and where a language
has few, that of all documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstats.llm.shared import cut, text_or_empty, words

WINDOW, MIN_WORDS, MAX_REPEATED = 5, 10, 20
SYMBOLS = "#*$%&|<>"
#: The share of a group's documents that the estimate rests on, and the steps that find them.
SUBSET, STEPS = 0.75, 3
#: Documents a group needs for an estimate of its own; smaller ones take that of the next wider group.
MIN_GROUP = 50
#: Squared distance to reject from, and its median over five normal variables.
CUTOFF, MEDIAN = 150.0, 4.351
#: The least standard deviation of a statistic, so that a constant one gives no infinite distance.
MIN_SPREAD = 0.3

#: The statistics' transforms, to make their distributions compact and even.
VECTOR = {
    "length": "ln(1 + n_words)",
    "word_length": "3 * ln((1 + word_chars) / (1 + n_words))",
    "symbols": "ln(1 + 1000 * n_symbols / (1 + word_chars))",
    "dup_lines": "ln(1 + n_dup_lines)",
    "repeats": "ln(1 + 100 * n_repeat_words / (1 + n_words))",
}
GROUP = ["lang", "source"]
#: The widest group, of all documents; it has an estimate at any size.
ALL = "all"
#: Parts that each group's rows are dealt into, as one group holds all documents.
SALTS, KEY = 96, ["group", "salt"]


def _sum(values: str | Column, size) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, x: total + size(x))


def text_statistics(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``source`` and the counts the rules use, for every document's whole text.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a
    word that equal an earlier one) and ``n_repeat_words`` (words inside
    five-word windows that occur more than once). A null text counts as empty.
    """
    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counted = documents.select("doc_id", *GROUP, words(text).alias("words"), (F.size(lines) - F.size(F.array_distinct(lines))).alias("dup"),
                               (F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, ""))).alias("symbols"))
    window = F.transform(F.sequence(F.lit(1), F.size("words") - (WINDOW - 1)), lambda i: F.xxhash64(F.slice("words", i, WINDOW)))
    basic = counted.select(
        "doc_id", *GROUP, F.size("words").cast("long").alias("n_words"), _sum("words", F.char_length).alias("word_chars"),
        F.col("symbols").cast("long").alias("n_symbols"), F.col("dup").cast("long").alias("n_dup_lines"),
        F.when(F.size("words") > WINDOW, window).alias("windows"))
    # Only texts with a repeated window go on: their windows by hash, those equal to a neighbour, and their places.
    repeated = F.size("windows") > F.size(F.array_distinct("windows"))
    by_hash = F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    found = basic.withColumn("windows", F.when(repeated, by_hash))
    same = lambda x, i: (F.get("windows", i - 1)["h"].eqNullSafe(x["h"])) | (F.get("windows", i + 1)["h"].eqNullSafe(x["h"]))
    found = found.withColumn("places", F.array_sort(F.transform(F.filter("windows", same), lambda x: x["i"])))
    covered = F.transform("places", lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get("places", i + 1) - p, F.lit(WINDOW))))
    return found.withColumn("n_repeat_words", F.coalesce(_sum(covered, lambda x: x), F.lit(0))).drop("windows", "places")


def _distance() -> Column:
    """The squared Mahalanobis distance, by forward substitution through the Cholesky factor."""
    steps: list[Column] = []
    for i, x in enumerate(VECTOR):
        rest = F.col(x) - F.col(f"mean_{x}")
        for j, done in enumerate(steps):
            rest = rest - F.col(f"root_{i}_{j}") * done
        steps.append(rest / F.col(f"root_{i}_{i}"))
    return sum((s * s for s in steps), F.lit(0.0))


def _estimate(subset: DataFrame) -> DataFrame:
    """Each group's mean and the Cholesky factor of its covariance, of the rows given."""
    names = list(VECTOR)
    pairs = [(i, j) for i in range(len(names)) for j in range(i + 1)]
    known = subset.groupBy("group").agg(*[F.avg(x).alias(f"mean_{x}") for x in names], *[
        (F.covar_pop(names[i], names[j]) + (MIN_SPREAD ** 2 if i == j else 0.0)).alias(f"cov_{i}_{j}") for i, j in pairs])
    for i, j in pairs:
        less = sum((F.col(f"root_{i}_{k}") * F.col(f"root_{j}_{k}") for k in range(j)), F.lit(0.0))
        rest = F.col(f"cov_{i}_{j}") - less
        known = known.withColumn(f"root_{i}_{j}", F.sqrt(F.greatest(rest, F.lit(1e-9))) if i == j else rest / F.col(f"root_{j}_{j}"))
    return known.drop(*[f"cov_{i}_{j}" for i, j in pairs])


def _salted(groups: DataFrame) -> DataFrame:
    """A row for each part of each group."""
    return groups.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))


def _groups() -> Column:
    """The names of a row's groups, narrowest first; never null, so a null language is a group too."""
    named = lambda *columns: F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
    return F.array(named(*GROUP), named(GROUP[0]), F.lit(ALL))


def robust_distances(statistics: DataFrame) -> DataFrame:
    """Adds ``distance``, the squared robust distance of each row from the narrowest of its groups that has an estimate."""
    placed = cut(statistics.withColumns({k: F.expr(v) for k, v in VECTOR.items()} | {
        "groups": _groups(), "salt": F.pmod(F.hash("doc_id", "word_chars"), F.lit(SALTS))}))
    rows = placed.select(F.explode("groups").alias("group"), "salt", *VECTOR)
    near = rows.groupBy("group").agg(F.count("*").alias("n"), *[F.percentile_approx(x, 0.5, 1000).alias(f"mean_{x}") for x in VECTOR])
    near = cut(near.where((F.col("n") >= MIN_GROUP) | (F.col("group") == ALL)).drop("n"))
    # The first subset is closest to the medians.
    measured = rows.join(_salted(near), KEY).withColumn("distance", sum((F.abs(F.col(x) - F.col(f"mean_{x}")) for x in VECTOR), F.lit(0.0)))
    for _ in range(STEPS + 1):
        limits = measured.groupBy("group").agg(F.percentile_approx("distance", SUBSET, 1000).alias("limit"))
        within = measured.join(_salted(limits), KEY).where("distance <= limit").select("group", *VECTOR)
        estimate = cut(_estimate(within))
        measured = rows.join(_salted(estimate), KEY).withColumn("distance", _distance())
    # The subset's covariance is too small for the whole; the median distance says by how much.
    scale = measured.groupBy("group").agg((F.percentile_approx("distance", 0.5, 1000) / MEDIAN).alias("scale"))
    scaled = estimate.join(scale, "group")
    wider = placed.select("groups").distinct().select(F.col("groups")[0].alias("narrowest"), F.posexplode("groups").alias("width", "group"))
    wider = wider.withColumn("salt", F.pmod(F.hash("narrowest"), F.lit(SALTS))).join(_salted(scaled), KEY)
    chosen = wider.groupBy("narrowest").agg(F.min_by(F.struct(*scaled.drop("group").columns), "width").alias("chosen"))
    chosen = cut(chosen.select(F.col("narrowest").alias("group"), "chosen.*"))
    known = placed.withColumn("group", F.col("groups")[0]).join(_salted(chosen), KEY)
    return known.select(*statistics.columns, (_distance() / F.greatest("scale", F.lit(1.0))).alias("distance"))


def judge(documents: DataFrame) -> DataFrame:
    """The statistics of every document with ``base_failed``, ``distance`` and ``kept``."""
    known = text_statistics(documents)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    measured = robust_distances(known.withColumn("base_failed", failed))
    return measured.withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= CUTOFF))
