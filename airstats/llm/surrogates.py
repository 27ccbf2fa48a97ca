"""Replaces personal data by made-up data of the same kind.

Emails, phone numbers, IP addresses, card numbers, IBANs, US social security
numbers and secrets are found by patterns. People are found by a title or a
common given name before theirs; each word of a found name then counts as a name
wherever the document has it, so that no later mention stays readable. A
replacement keeps the entity's format and script: digits become digits, letters
become letters of the same case and alphabet, check digits are valid, and a given
name becomes one of the same gender, taken from its title or from the name. It
follows from a secret key and the entity alone, so the same entity has the same
replacement in every document, however it is written. Replacements that meet, or
that meet an entity of the corpus, are drawn again until all differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstats.llm.shared import cut, text_or_empty

#: Titles before names, by gender, and those of any gender.
MEN, WOMEN, ANYBODY = "Mr|Herr|Monsieur|Señor|Sr", "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra", "Dr|Prof|Professor"
#: Common given names that are no ordinary words: a capitalised word behind one is a surname without any title.
HIS = ("Alexander Andreas Andrew Anthony Antonio Brian Carlos Charles Christopher Daniel David Edward Fernando François George Hans "
       "James Javier Jean Johannes John José Joseph Juan Jürgen Kevin Klaus Luis Manuel Matthew Michael Miguel Nicolas Paul Pedro "
       "Peter Philippe Pierre Richard Robert Ronald Stefan Steven Thomas Timothy Wolfgang").split()
HER = ("Amanda Andrea Angela Anna Barbara Brigitte Carmen Catherine Christine Claudia Deborah Elena Elizabeth Emily Emma Hannah "
       "Helen Isabel Jane Jennifer Jessica Julia Karen Katharina Laura Linda Lisa Lucía Margaret Maria María Marie Martina Mary "
       "Michelle Monika Nancy Nathalie Patricia Petra Rebecca Sabine Sandra Sarah Sophie Susan Teresa Ursula").split()
TITLE = rf"(?:(?:{MEN}|{WOMEN}|{ANYBODY})\b\.? )+"
WORD = r"\p{Lu}\p{L}+"
NAME = rf"(?:\p{{Lu}}\. )*{WORD}(?:-{WORD})?"
PERSON = rf"(?<!\p{{L}})(?=\p{{Lu}})(?:{TITLE}{NAME}(?: {NAME})?|(?:{'|'.join(HIS + HER)}) {NAME})"
#: Kind -> pattern; where several fit, the first does.
PATTERNS = {
    "email": r"[\p{L}\p{N}._%+-]+@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    "secret": r"(?<=\b(?:token|secret|password|api_key|apikey)\b ?[=:] ?[\"']?)[A-Za-z0-9+/_-]{16,}",
    "iban": r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "ip": r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9]|\.[0-9])",
    "ip6": r"(?<![\p{L}0-9:])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}"
           r"|(?:[0-9A-Fa-f]{4}|[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){1,6})::(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,5})?)(?![\p{L}0-9:])",
    "card": r"(?<![0-9])[0-9]{4}(?:[ -]?[0-9]{4}){2}[ -]?[0-9]{1,7}(?![0-9])",
    "ssn": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "phone": r"\+[0-9]{1,3}[ .-]?\(?[0-9]{2,4}\)?[ .-]?[0-9]{3,4}(?:[ .-]?[0-9]{2,4})?(?![0-9])|\(?\b[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}\b",
}
ANY = "|".join(PATTERNS.values())
#: Kinds of words in names; the gender of a given name may be unknown.
NAMES = ("man", "woman", "given", "surname")
DIGITS = "0123456789"
#: Letters -> those that replace them, of the same script; accented letters become plain ones, and other scripts Latin.
ALPHABETS = {
    r"[\p{IsLatin}&&\p{Lu}]": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", r"\p{IsLatin}": "abcdefghijklmnopqrstuvwxyz",
    r"[\p{IsCyrillic}&&\p{Lu}]": "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ", r"\p{IsCyrillic}": "абвгдежзиклмнопрстуфхцчшэюя",
    r"[\p{IsGreek}&&\p{Lu}]": "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ", r"\p{IsGreek}": "αβγδεζηθικλμνξοπρστυφχψω",
    r"\p{IsArabic}": "ابتثجحخدذرزسشصضطظعغفقكلمنهوي", r"\p{IsHebrew}": "אבגדהוזחטיכלמנסעפצקרשת",
    r"\p{IsHan}": "安白长大东方高光海和华江金乐林明南平青山天文西小新星雨云中子", r"\p{IsHiragana}": "あいうえおかきくけこさしすせそたちつてとなにぬねの",
    r"\p{IsKatakana}": "アイウエオカキクケコサシスセソタチツテトナニヌネノ", r"\p{IsHangul}": "가나다라마바사아자차카타파하고노도로모보소오조초",
    r"\p{IsDevanagari}": "कखगघचछजझटठडढणतथदधनपफबभमयरलवशषसह", r"\p{IsThai}": "กขคฆงจฉชซญณดตถทธนบปผพภมยรลวสหอ",
    r"\p{Lu}": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", r"\p{L}": "abcdefghijklmnopqrstuvwxyz",
}
#: Draws that keep the length of an email or a name; each later one adds a letter, so that short ones find a free surrogate.
SAME_LENGTH = 3


def people(text: Column) -> Column:
    """Every word of the names found in a text, as ``entity`` and ``kind``, one of NAMES."""

    def named(person: Column) -> Column:
        words = F.regexp_extract_all(F.regexp_replace(person, f"^{TITLE}", ""), F.lit(f"({WORD})"), 1)
        gender = (F.when(person.rlike(rf"^(?:{MEN})\b"), "man").when(person.rlike(rf"^(?:{WOMEN})\b"), "woman")
                  .when(F.get(words, F.lit(0)).isin(HIS), "man").when(F.get(words, F.lit(0)).isin(HER), "woman").otherwise("given"))
        return F.transform(words, lambda w, i: F.struct(w.alias("entity"), F.when((i == 0) & (F.size(words) > 1), gender).otherwise("surname").alias("kind")))

    return F.array_distinct(F.flatten(F.transform(F.regexp_extract_all(text, F.lit(f"({PERSON})"), 1), named)))


def entity_pattern(names: Column) -> Column:
    """The pattern of all entities in a text in which these words are names."""
    return F.when(F.size(names) > 0, F.concat(F.lit(rf"({ANY}|(?<!\p{{L}})(?:"), F.array_join(names, "|"), F.lit(r")(?!\p{L}))"))).otherwise(f"({ANY})")


def kind_of(entity: Column) -> Column:
    """The kind of a found entity other than a name, from its form alone."""
    digits = F.char_length(F.regexp_replace(entity, "[^0-9]", ""))
    return (F.when(entity.contains("@"), "email").when(entity.rlike(r"^(?:[0-9]{1,3}\.){3}[0-9]{1,3}$"), "ip")
            .when(entity.contains(":"), "ip6").when(entity.rlike("^[0-9]{3}-[0-9]{2}-[0-9]{4}$"), "ssn")
            .when(entity.rlike(r"^[A-Z]{2}[0-9]{2}[ A-Z0-9]+$"), "iban").when(entity.rlike("^[+(]|^[0-9]{3}[ .)-]"), "phone")
            .when(entity.rlike("^[0-9 -]+$") & (digits >= 13), "card").otherwise("secret"))


def canonical(kind: Column, entity: Column) -> Column:
    """What two spellings of one entity share: the digits of numbers and the lower case of emails."""
    return (F.when(kind.isin("phone", "card"), F.regexp_replace(entity, "[^0-9]", ""))
            .when(kind == "iban", F.replace(entity, F.lit(" "), F.lit(""))).when(kind.isin("email", "ip6"), F.lower(entity)).otherwise(entity))


def _stream(key: str, kind: Column, core: Column, draw: Column) -> Column:
    """256 keyed hexadecimal digits that only the entity and the draw decide."""
    part = lambda i: F.sha2(F.concat_ws("\x1f", F.lit(key), F.lit(str(i)), kind, core, draw.cast("string")), 256)
    return F.concat(*map(part, range(4)))


def _drawn(stream: Column, i: Column, choices: Column | int) -> Column:
    """A number below the count of choices, or the chosen character, for place i."""
    size = choices if isinstance(choices, int) else F.char_length(choices)
    number = F.conv(F.substring(stream, F.pmod(i, F.lit(62)) * 4 + 1, F.lit(4)), 16, 10).cast("int") % size
    return number if isinstance(choices, int) else F.substring(choices, number + 1, F.lit(1))


def _letter(c: Column, stream: Column, place: Column) -> Column:
    """A digit for a digit, a letter of the same script for a letter; other characters stay."""
    choices = F.when(c.rlike(r"\p{N}"), DIGITS)
    for letters, alphabet in ALPHABETS.items():
        choices = choices.when(c.rlike(letters), alphabet)
    return F.coalesce(_drawn(stream, place, choices), c)


def _sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda total, x: total + x)


def _valid_card(number: Column) -> Column:
    """The number with its last digit as the Luhn check digit of the others."""
    digits = F.reverse(F.split(F.regexp_replace(number, "[^0-9]", ""), ""))
    doubled = lambda d, i: F.when(i == 0, 0).when(i % 2 == 0, d.cast("int")).otherwise((2 * d.cast("int")) % 10 + F.floor(d.cast("int") / 5).cast("int"))
    return F.concat(F.substring(number, F.lit(1), F.char_length(number) - 1), F.pmod(-_sum(F.transform(digits, doubled)), F.lit(10)).cast("string"))


def _valid_iban(number: Column, country: Column) -> Column:
    """The number with this country and the check digits of the rest."""
    rest = F.split(F.concat(F.replace(F.substring(number, F.lit(5), F.char_length(number)), F.lit(" "), F.lit("")), country, F.lit("00")), "")
    over = F.aggregate(rest, F.lit(0), lambda r, c: F.when(c.rlike("[0-9]"), r * 10 + F.try_to_number(c, F.lit("9")).cast("int")).otherwise(r * 100 + F.ascii(c) - 55) % 97)
    return F.concat(country, F.lpad((98 - over).cast("string"), 2, "0"), F.substring(number, F.lit(5), F.char_length(number)))


def replacement(entity: Column, kind: Column, key: str, draw: Column) -> Column:
    """A made-up entity in the same format: punctuation, spaces, countries of IBANs and the last part of a domain stay.

    Given names end in -o for men and -a for women.
    """
    stream = _stream(key, kind, canonical(kind, entity), draw)
    kept = F.when(kind == "email", F.char_length(F.substring_index(entity, ".", -1))).when(kind.isin("man", "woman"), 1).otherwise(0)
    # Places are counted without separators, so all spellings of a number change alike.
    place = lambda i: F.char_length(F.regexp_replace(F.substring(entity, F.lit(1), i + 1), "[ .()-]", ""))
    hexadecimal = lambda c, i: F.when((kind == "ip6") & (c != ":"), F.substring(stream, F.pmod(i, F.lit(62)) * 4 + 1, F.lit(1)))
    spelled = F.array_join(F.transform(F.split(entity, ""), lambda c, i: F.when(i >= F.char_length(entity) - kept, c).otherwise(
        F.coalesce(hexadecimal(c, i), _letter(c, stream, place(i))))), "")
    number = lambda n: (_drawn(stream, F.lit(n), 254) + 1).cast("string")
    more = F.substring(F.translate(stream, DIGITS, "ghijklmnop"), F.lit(1), F.greatest(draw - SAME_LENGTH, F.lit(0)))
    gendered = F.concat(F.substring(spelled, F.lit(1), F.char_length(entity) - 1), more, F.when(kind == "man", "o").otherwise("a"))
    return (F.when(kind == "ip", F.concat_ws(".", *map(number, range(4)))).when(kind.isin("man", "woman"), gendered)
            .when(kind.isin("given", "surname"), F.concat(spelled, more)).when(kind == "card", _valid_card(spelled))
            .when(kind == "iban", _valid_iban(spelled, F.substring(entity, 1, 2)))
            .when((kind == "secret") & entity.rlike("^[0-9a-f]{16,256}$"), F.substring(stream, F.lit(1), F.char_length(entity)))
            .when(kind == "email", F.concat(more, spelled)).otherwise(spelled))


def surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``entity``, ``kind`` and ``surrogate`` of every distinct ``entity`` and ``kind``, no two of which meet.

    Without a column ``kind``, it follows from the entity's form. A round
    replaces the surrogates that several entities share, or that are themselves
    entities; all but the first entity, and all of those, draw again.
    """
    kind = F.col("kind") if "kind" in entities.columns else kind_of(F.col("entity"))
    known = cut(entities.select("entity", kind.alias("kind")).distinct().withColumn("core", canonical(F.col("kind"), F.col("entity"))))
    real = known.select("kind", "core").distinct()
    taken = real.select(F.col("core").alias("made")).distinct()
    waiting, done = real.withColumn("draw", F.lit(0)), None
    while True:
        drawn = waiting.withColumn("made", replacement(F.col("core"), F.col("kind"), key, F.col("draw")))
        first = drawn.groupBy("made").agg(F.min(F.struct("kind", "core")).alias("first")).select("made", "first.*")
        gone = taken if done is None else taken.union(done.select("made"))
        won = cut(drawn.join(first, ["kind", "made", "core"]).join(gone, "made", "left_anti").select("kind", "core", "draw", "made"))
        done = won if done is None else done.union(won)
        waiting = cut(drawn.join(won, ["kind", "core"], "left_anti").select("kind", "core", (F.col("draw") + 1).alias("draw")))
        if waiting.isEmpty():
            break
    made = replacement(F.col("entity"), F.col("kind"), key, F.col("draw"))
    return known.join(done, ["kind", "core"]).select("entity", "kind", made.alias("surrogate"))


def found_entities(texts: DataFrame) -> DataFrame:
    """``_text`` (the text's hash), ``entity`` and ``kind`` of everything to replace in the column ``text``."""
    named = texts.select("text", people(F.col("text")).alias("people"))
    names = F.col("people.entity")
    found = F.when(F.size("people") > 0, F.regexp_extract_all("text", entity_pattern(names), 1)).otherwise(F.regexp_extract_all("text", F.lit(f"({ANY})"), 1))
    # Rows are told apart by their text: equal texts change alike.
    rows = named.select(F.xxhash64("text").alias("_text"), "people", F.explode(F.array_distinct(found)).alias("entity"))
    kind = F.get(F.filter("people", lambda p: p["entity"] == F.col("entity")), F.lit(0))["kind"]
    return rows.select("_text", "entity", F.coalesce(kind, kind_of(F.col("entity"))).alias("kind")).distinct()


def replace_entities(documents: DataFrame, key: str, replaced: str | None = None) -> DataFrame:
    """The documents with every found entity replaced in their texts; all columns stay.

    A null text stays null, and texts without entities pass unchanged.
    ``replaced`` names a column to add with the number of entities replaced.
    The key must stay secret: with it, a guess at an entity can be confirmed. A
    word that is a name in a document is replaced in it even where it means
    something else, if it is capitalised there.
    """
    entities = cut(found_entities(documents))
    # Stored first, so that the join can split a partition that many copies of one text fill.
    pairs = cut(entities.join(surrogates(entities, key), ["entity", "kind"]).groupBy("_text").agg(
        F.map_from_entries(F.collect_list(F.struct("entity", "surrogate"))).alias("_new"),
        F.sort_array(F.collect_list(F.when(F.col("kind").isin(*NAMES), F.col("entity")))).alias("_names")))
    joined = documents.withColumn("_text", F.xxhash64(text_or_empty())).join(pairs, "_text", "left")
    pattern = entity_pattern(F.col("_names"))
    held = joined.withColumn("_found", F.when(F.col("_new").isNotNull(), F.regexp_extract_all("text", pattern, 1)))
    held = held.withColumn("_gaps", F.when(F.col("_new").isNotNull(), F.split("text", pattern)))
    new = F.transform("_found", lambda e: F.element_at("_new", e))
    text = F.array_join(F.transform(F.arrays_zip(F.col("_gaps").alias("gap"), F.concat(new, F.array(F.lit(""))).alias("new")),
                                    lambda x: F.concat(x["gap"], x["new"])), "")
    result = held.withColumn("text", F.when(F.col("_new").isNull(), F.col("text")).otherwise(text))
    if replaced:
        result = result.withColumn(replaced, F.coalesce(F.size("_found"), F.lit(0)))
    return result.select(*documents.columns, *([replaced] if replaced else []))
