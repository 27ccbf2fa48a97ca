"""Chat formatting that survives a round trip through its own grammar.

A rendered conversation is a sequence of turns::

    <|im_start|>ROLE
    TEXT<|im_end|>

Each turn is parsed again. Where the parsed text isn't the source text, as it
holds control strings or their escaped forms, the turn is rendered with those
escaped: a backslash goes after their first character, one more than there may
be already, and the parser takes one away. The rendered conversation as a whole
is parsed last, and a difference to the source is an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
#: Strings with a meaning to chat models, which no text may hold as they are.
CONTROL = ["<|im_start|>", "<|im_end|>", "<|endoftext|>", "<|startoftext|>", "<s>", "</s>", "<unk>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]

#: Roles whose text a model learns to write.
LEARNED = ["assistant"]

_quoted = lambda s: "".join("\\" + c if c in r"\[]()<>|/." else c for c in s)
_TAILS = "(?:" + "|".join(_quoted(s[1:]) for s in sorted(CONTROL, key=len, reverse=True)) + ")"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*)(?={_TAILS})", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*)(?={_TAILS})", "$1$2")


def render(role: Column, text: Column) -> Column:
    """One turn; the role is URL-encoded, which leaves plain names as they are."""
    return F.concat(F.lit(START), F.url_encode(role), F.lit("\n"), text, F.lit(END))


def parse(formatted: Column) -> Column:
    """The turns of a rendered conversation, as an array of (role, text).

    Null unless all of it is whole turns whose texts hold no control string.
    """
    pieces = F.split(formatted, _quoted(END))  # the last one is empty
    turns = F.slice(pieces, 1, F.size(pieces) - 1)
    body = lambda p: F.substring(p, F.instr(p, "\n") + F.lit(1), F.char_length(p))
    whole = lambda p: p.startswith(START) & p.contains("\n") & ~body(p).rlike(rf"[<\[]{_TAILS}")
    read = lambda p: F.struct(
        F.url_decode(F.substring(F.substring_index(p, "\n", 1), F.lit(len(START) + 1), F.char_length(p))).alias("role"),
        unescape(body(p)).alias("text"))
    return F.when((F.element_at(pieces, -1) == "") & F.forall(turns, whole), F.transform(turns, read))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id``: the ``formatted`` text and its ``loss_spans``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns go by
    number (none first), then role and text; repeated rows stay. A null role or
    text is empty. ``loss_spans`` is an array of (start, length), in characters
    from 0, of what the roles in LEARNED wrote, escapes included.
    """
    source = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    same = parse(render(F.col("role"), F.col("text"))).eqNullSafe(F.array(F.struct("role", "text")))
    safe = source.withColumn("body", F.when(same, F.col("text")).otherwise(escape(F.col("text"))))
    safe = safe.withColumn("piece", render(F.col("role"), F.col("body"))).withColumn("size", F.char_length("piece").cast("long"))
    earlier = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    length = F.char_length("body").cast("long")
    placed = safe.select(
        "conv_id", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("at"), "role", "text", "piece", "size", length.alias("length"))
    whole = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("at", "role", "text", "piece", "size", "length"))).alias("turns"))
    formatted = whole.withColumn("formatted", F.array_join(F.transform("turns", lambda t: t["piece"]), ""))
    learned = F.filter("turns", lambda t: t["role"].isin(LEARNED))
    spans = F.transform(learned, lambda t: F.struct(
        (t["at"] + t["size"] - len(END) - t["length"]).alias("start"), t["length"].alias("length")))
    right = parse(F.col("formatted")).eqNullSafe(F.transform("turns", lambda t: F.struct(t["role"], t["text"])))
    return formatted.select("conv_id", F.when(right, F.col("formatted")).otherwise(
        F.raise_error(F.lit("a formatted conversation does not parse to its turns"))).alias("formatted"), spans.alias("loss_spans"))


def read_back(formatted: DataFrame) -> DataFrame:
    """What the rendered conversations say: ``conv_id``, ``turns`` (role, text), and the unescaped ``loss_text``."""
    learned = F.transform("loss_spans", lambda s: unescape(
        F.substring(F.col("formatted"), (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    return formatted.select("conv_id", "formatted", parse(F.col("formatted")).alias("turns"), F.array_join(learned, "").alias("loss_text"))
