"""Personal data in texts, with built-in Spark expressions only.

Four kinds have fixed forms: email addresses, IPv4 addresses, card numbers and
phone numbers. From these seeds the contexts of identifiers are learned. A
pattern is the word before an identifier and the identifier's shape (digits and
letters made equal). Groups of digits with blanks between them are one
identifier, and their shape without a country code is a pattern too. Patterns and the strings they surround form a graph. A
pattern scores the mean of its strings, a string the best of its patterns, in
turn. Strings in patterns of high confidence are personal data too, such as a
phone number whose country code is missing; their kind is ``other``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkvec.llm.shared import written

_MAIL = "A-Za-z0-9._%+-"
#: Possessive forms, which take the same matches and stay linear in long runs of one character.
EMAIL = rf"(?:\G|(?<![{_MAIL}]))[{_MAIL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
ADDRESS = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
#: A whole run of digits with single blanks or hyphens between them, of 13 to 19 digits.
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,18}(?![\x20-]?[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone")

#: A token with a digit, and up to seven short groups of digits before it. Group 1 is the word before (the last 40
#: characters of a longer one), which is not consumed: it may be an identifier itself.
IDENTIFIER = (
    r"(?<!\S)(?=[^\s0-9]*+[0-9])(?:(?<=((?<!\S)\S{1,40}|\S{40})\s{1,3})|)"
    r"(?:\+?[0-9().-]{1,7}\x20(?=\(?[0-9])){0,7}+\S++"
)
LEAST_DIGITS = 4
LEAST_SUPPORT = 5

_SPANS = "array<struct<start:int,end:int,found:string>>"


def located(text: Column, pattern: str) -> Column:
    """Leftmost matches that don't overlap, as (start, end, found) in code points."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.zip_with(found, F.split(text, pattern, -1), lambda m, before: F.struct(m.alias("m"), F.length(before).alias("gap")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("out"))

    def step(done: Column, one: Column) -> Column:
        begin = done["at"] + one["gap"]
        end = begin + F.length(one["m"])
        span = F.struct(begin.alias("start"), end.alias("end"), one["m"].alias("found"))
        return F.struct(end.alias("at"), F.concat(done["out"], F.array(span)).alias("out"))

    return F.aggregate(F.filter(gaps, lambda x: x["m"].isNotNull()), start, step, lambda done: done["out"])


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _passes_luhn(found: Column) -> Column:
    digits = F.reverse(F.split(_digits(found), "(?<=.)(?=.)"))

    def value(digit: Column, at: Column) -> Column:
        once = digit.cast("int")
        twice = once * 2
        return F.when(at % 2 == 0, once).otherwise(F.when(twice > 9, twice - 9).otherwise(twice))

    return F.aggregate(F.transform(digits, value), F.lit(0), lambda s, x: s + x) % 10 == 0


def _has_octets(span: Column) -> Column:
    return F.forall(F.split(span["found"], r"\."), lambda part: (F.length(F.regexp_replace(part, "^0+", "")) <= 3) & (F.right(part, F.lit(3)).cast("int") <= 255))


def _fixed_forms(text: Column) -> dict[str, Column]:
    """Spans of each kind; a cheap test first keeps most texts from the patterns."""
    none = F.array().cast(_SPANS)
    return {
        "email": F.when(text.contains("@"), located(text, EMAIL)).otherwise(none),
        "ip": F.when(text.rlike(r"[0-9]\.[0-9]"), F.filter(located(text, ADDRESS), _has_octets)).otherwise(none),
        "card": F.when(text.rlike(r"[0-9][\x20-]?[0-9][\x20-]?[0-9]"), F.filter(located(text, CARD), lambda x: _passes_luhn(x["found"]))).otherwise(none),
        "phone": F.when(text.contains("+"), F.filter(located(text, PHONE), lambda x: F.length(_digits(x["found"])).between(9, 15))).otherwise(none),
    }


def _of_kind(kind: str) -> Column:
    """The spans in the column named ``kind``, with their kind."""
    return F.transform(kind, lambda x: F.struct(F.lit(kind).alias("kind"), x["start"].alias("start"), x["end"].alias("end")))


def _number_of(kind: str) -> Column:
    return F.size(F.filter("base", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")


def _as_text(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")


def _shape(token: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(F.lower(token), r"\p{L}+", "a"), "[0-9]", "9")


def _identifiers(text: Column) -> Column:
    """Spans of possible identifiers with a key of the string and the keys of its patterns.

    Keys are digests, as a token without blanks can be as long as its text.
    """
    def described(span: Column, before: Column) -> Column:
        # Marks around an identifier don't belong to it, but a plus sign and brackets around its first digits do.
        parts = F.regexp_extract(span["found"], r"^(.*?)(\+?(?:\([0-9]+\)|[\p{L}0-9]).*[\p{L}0-9])", 1)
        token = F.regexp_extract(span["found"], r"^.*?(\+?(?:\([0-9]+\)|[\p{L}0-9]).*[\p{L}0-9])", 1)
        start = span["start"] + F.length(parts)
        context = F.when(before.rlike("[0-9@]"), _shape(before)).otherwise(F.lower(before))
        groups = F.regexp_replace(_shape(token), r"^\+9+\x20", "")
        patterns = F.array(F.md5(F.concat_ws(" ", context, _shape(token)).cast("binary")), F.when(groups.contains(" "), F.md5(groups.cast("binary"))))
        return F.struct(start.alias("start"), (start + F.length(token)).alias("end"), F.md5(token.cast("binary")).alias("token"), F.array_compact(patterns).alias("patterns"))

    spans = F.zip_with(located(text, IDENTIFIER), F.regexp_extract_all(text, F.lit(IDENTIFIER), F.lit(1)), lambda span, before: F.struct(span.alias("span"), before.alias("before")))
    spans = F.filter(spans, lambda x: F.length(_digits(x["span"]["found"])) >= LEAST_DIGITS)
    return F.transform(spans, lambda x: described(x["span"], x["before"]))


def _learned_strings(tokens: DataFrame, rounds: int, confidence: float) -> DataFrame:
    """(pattern, token) pairs of patterns that reach ``confidence``."""
    edges = written(tokens.groupBy("pattern", "token").agg(F.max("seed").alias("seed")), "pattern-graph")
    support = edges.groupBy("pattern").agg(F.count("*").alias("strings")).where(F.col("strings") >= LEAST_SUPPORT)
    edges = edges.join(support, "pattern")
    scores = edges.select("pattern", "token", F.col("seed").cast("double").alias("score"), "seed")
    patterns = None
    for _ in range(rounds):
        patterns = scores.groupBy("pattern").agg((F.sum("score") / (F.count("*") + 1)).alias("trust"))
        best = scores.join(patterns, "pattern").groupBy("token").agg(F.max("trust").alias("best"))
        scores = written(scores.select("pattern", "token", "seed").join(best, "token").select(
            "pattern", "token", F.when(F.col("seed"), 1.0).otherwise(F.col("best")).alias("score"), "seed"), "string-scores")
    return scores.where("not seed").join(patterns.where(F.col("trust") >= confidence), "pattern").select("pattern", "token")


def personal_data(documents: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", rounds: int = 3, confidence: float = 0.8) -> DataFrame:
    """One row for each document: ``doc_id``, ``base`` and ``learned`` spans.

    A span is (kind, start, end) in code points, end exclusive. ``base`` has
    the fixed forms in the order of `KINDS`, then by start; ``learned`` has the
    identifiers found by context that touch none of these. A null text is an
    empty one, without spans. Repeated rows are searched one by one. Other
    columns are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = documents.select(F.col(id_col).alias("doc_id"), text.alias("text"))
    near = F.when(F.col("text").rlike("[0-9]"), _identifiers(F.col("text")))
    found = written(found.select("doc_id", *(spans.alias(kind) for kind, spans in _fixed_forms(F.col("text")).items()), near.alias("near")).withColumn("row", F.monotonically_increasing_id()), "personal-data")

    found = found.withColumn("base", F.concat(*map(_of_kind, KINDS)))
    pairs = found.where(F.size("near") > 0).select("row", "base", F.explode("near").alias("x"))
    tokens = pairs.select("row", "x.start", "x.end", "x.token", F.explode("x.patterns").alias("pattern"),
                          F.exists("base", lambda b: (b["start"] < F.col("x.end")) & (b["end"] > F.col("x.start"))).alias("seed"))
    tokens = written(tokens, "identifier-contexts")
    learned = tokens.where("not seed").join(_learned_strings(tokens, rounds, confidence), ["pattern", "token"])
    spans = learned.groupBy("row").agg(F.array_sort(F.collect_set(F.struct(F.lit("other").alias("kind"), "start", "end"))).alias("learned"))
    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    return found.join(spans, "row", "left").select("doc_id", "base", F.coalesce("learned", none).alias("learned"))


def personal_data_digests(documents: DataFrame) -> DataFrame:
    """Counts of each fixed kind, a digest of their spans, and all spans as text."""
    found = personal_data(documents)
    return found.select(
        "doc_id", *map(_number_of, KINDS), F.sha2(_as_text(F.col("base")), 256).alias("base_sha256"), _as_text(F.concat("base", "learned")).alias("spans"))
