"""Drops lines that recur across documents, allowing for variable fields.

Lines are sorted into a tree of fixed depth, as log parsers do: by their number
of words, then by their first words, down to leaves that hold templates. Words
with digits are variable fields; so are, behind the first words, names in a short
line and either half of the rest of a longer one. A template found in two or more
different documents recurs: its first line, by document id, stays and all others
go. Lines of a few words, such as a closing bracket, an answer or a cell of a
table, say too little to be anybody's template and always stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstats.llm.shared import cut, text_or_empty, words

#: Leading words of a line that lead to its leaf.
DEPTH = 3
#: Words of a line, at least, for it to recur, and words of a short line that names must leave as they are.
MIN_WORDS = 4
#: Words of a line, at least, for half of its rest to be variable.
MIN_GENERAL = 10


def fixed_words(line: Column) -> Column:
    """A line's words, with those that hold digits as fields.

    A line that is mostly fields, such as a row of figures, keeps its words: it
    is an instance of nothing but itself.
    """
    found = words(line)
    fields = F.transform(found, lambda w: F.when(w.rlike("[0-9]"), F.lit("<*>")).otherwise(w))
    few = 2 * F.size(F.array_remove(fields, "<*>")) >= F.size(found)
    return F.when(line.rlike("[0-9]") & few, fields).otherwise(found)


def _without_names(fixed: Column) -> Column:
    """A short line's words, with capitalised ones behind the first words as fields if enough others stay."""
    general = F.transform(fixed, lambda w, i: F.when((i >= DEPTH) & w.rlike(r"^\p{Lu}"), F.lit("<*>")).otherwise(w))
    return F.when(F.size(F.array_remove(general, "<*>")) >= MIN_WORDS, general).otherwise(fixed)


def templates(fixed: Column, min_words: int = MIN_WORDS) -> Column:
    """Hashes of the templates that a line with these words is an instance of; none for a line under ``min_words``."""
    n = F.size(fixed)
    half = F.floor((n - DEPTH) / 2).cast("int")
    path = [n, F.slice(fixed, 1, DEPTH)]
    rest = F.when(n < MIN_GENERAL, _without_names(fixed)).otherwise(fixed)
    whole = F.xxhash64(F.lit("whole"), *path, F.slice(rest, DEPTH + 1, F.greatest(n, F.lit(1))))
    halves = [F.xxhash64(F.lit("start"), *path, F.slice(fixed, F.lit(DEPTH + 1), half)),
              F.xxhash64(F.lit("end"), *path, F.slice(fixed, F.lit(DEPTH + 1) + half, n))]
    return F.when((n == 0) | (n < min_words), F.array().cast("array<bigint>")).when(n < MIN_GENERAL, F.array(whole)).otherwise(F.array(whole, *halves))


def recurring_lines(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``text_hash`` and ``places`` (numbers from 0) of the lines to drop from texts with that hash.

    Copies of a whole text count as one document, so they stay whole.
    """
    lines = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(F.split("text", "\n")).alias("place", "line"))
    lines = cut(lines.withColumn("fixed", fixed_words(F.col("line"))).select(
        "doc_id", "text_hash", "place", F.explode(templates(F.col("fixed"), min_words)).alias("template")))
    recurring = (lines.groupBy("template").agg(
        F.min(F.struct("doc_id", "text_hash", "place")).alias("first"), F.min("text_hash").alias("least"), F.max("text_hash").alias("most"))
        .where("least <> most").select("template", F.col("first.text_hash").alias("first_hash"), F.col("first.place").alias("first_place")))
    later = lines.join(recurring, "template").where("text_hash <> first_hash or place <> first_place")
    return later.groupBy("text_hash").agg(F.collect_set("place").alias("places"))


def drop_recurring_lines(documents: DataFrame, dropped: str | None = None, min_words: int = MIN_WORDS) -> DataFrame:
    """The documents without lines whose template occurs in an earlier one; all columns stay.

    A document may end up with an empty text. A null text stays null. ``dropped``
    names a column to add with the number of lines that went. Lines under
    ``min_words`` words always stay.
    """
    at, text = "_text_hash", F.col("text")
    # Stored first, so that the join can split a partition that many copies of one text fill.
    drops = cut(recurring_lines(documents.select("doc_id", "text").where("text is not null"), min_words)).select(
        F.col("text_hash").alias(at), F.col("places").alias("_places"))
    joined = documents.withColumn(at, F.xxhash64(text_or_empty())).join(drops, at, "left")
    lines = F.when(F.col("_places").isNotNull(), F.split(text, "\n"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_places")
    cleaned = F.array_join(F.transform(kept, lambda i: F.get("_lines", i)), "\n")
    result = joined.withColumn("_lines", lines).withColumn("text", F.when(F.col("_places").isNull(), text).otherwise(cleaned))
    if dropped:
        result = result.withColumn(dropped, F.coalesce(F.size("_places"), F.lit(0)))
    return result.select(*documents.columns, *([dropped] if dropped else []))
