"""Clean documents line by line, then reject those that lose too much text.

Each line faces four rules: headings and menu entries lack closing punctuation,
navigation is mostly separators and symbols, shouting has no lower-case letter, and
boilerplate is a short line with a stock phrase.  Failing lines are removed.  A document is rejected if
that takes away more than half of its text, if it is too short, or if most of it repeats
itself.  Everything is built from DataFrame functions and runs in one pass without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from domusight.llm.common import free_name
from domusight.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5
MAX_LOST_SHARE = 0.5
MIN_UNPUNCTUATED_WORDS = 10
MAX_BOILERPLATE_WORDS = 40  # longer lines may mention a stock phrase

_SPACE = r"[\x20\x09-\x0D]"
_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"
_CLOSED = r"""[.!?:;,…。！？][\p{P}\p{S}\s]*$"""

#: Phrases of page furniture, matched in any case.
BOILERPLATE = [
    "accept cookies", "all rights reserved", "cookie policy", "enable javascript", "forgot your password",
    "lorem ipsum", "privacy policy", "sign up for our newsletter", "subscribe to our newsletter", "terms of service",
    "terms of use", "use of cookies", "uses cookies",
]

_PLACE_BITS = 28  # low bits of a packed number that hold a word position


def good_line(line: Column) -> Column:
    """Whether a line passes all rules; blank lines do."""
    words = F.regexp_count(line, F.lit(_WORD))
    punctuated = (words >= MIN_UNPUNCTUATED_WORDS) | line.rlike(_CLOSED)
    navigation = F.regexp_count(line, F.lit(_SYMBOL)) * 3 > words
    shouting = (words >= 3) & (line == F.upper(line)) & (line != F.lower(line))
    boilerplate = (words <= MAX_BOILERPLATE_WORDS) & line.rlike("(?i)" + "|".join(BOILERPLATE))
    return (words == 0) | (punctuated & ~navigation & ~shouting & ~boilerplate)


def _twice(items: Column, same) -> Column:
    """Those of sorted ``items`` that have an equal neighbour."""
    return F.filter(items, lambda x, i: F.coalesce(same(x, F.get(items, i - 1)), F.lit(False))
                    | F.coalesce(same(x, F.get(items, i + 1)), F.lit(False)))


def measure(docs: DataFrame, name: str = "quality") -> DataFrame:
    """Add a struct ``name`` with each whole text's counts, cleaned text and verdict.

    ``n_words``, ``word_chars`` and ``n_symbols`` describe the text, ``n_dup_lines`` counts
    lines equal to an earlier one, ``n_repeat_words`` the words in runs of three that occur
    again.  ``base_failed`` marks short and repetitive texts, ``clean_text`` lacks the
    failing lines, ``kept`` is the verdict.  Null and empty texts count as zero words and fail.
    """
    words, windows, likely, sure, lines, good = (
        free_name(docs, n) for n in ("words", "windows", "likely", "sure", "lines", "good"))
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    w = F.col(words)

    def run_hash(i: Column) -> Column:
        return F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))

    # Runs of three words that occur twice: sort short hashes with the position in the
    # low bits, then confirm the few equal neighbours by their full hashes.
    low = (1 << _PLACE_BITS) - 1
    some = F.size(w) > 2
    packed = F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: run_hash(i).bitwiseAND(~low).bitwiseOR(i.cast("long")))
    pairs = F.transform(F.col(likely), lambda x: F.struct(
        run_hash(x.bitwiseAND(low).cast("int")).alias("hash"), x.bitwiseAND(low).alias("at")))
    places = F.sort_array(F.transform(_twice(F.col(sure), lambda a, b: a["hash"] == b["hash"]), lambda x: x["at"]))
    start = F.struct(F.lit(-3).cast("long").alias("last"), F.lit(0).cast("long").alias("n"))
    covered = F.aggregate(places, start, lambda s, at: F.struct(
        at.alias("last"), (s["n"] + F.least(F.lit(3).cast("long"), at - s["last"])).alias("n")), lambda s: s["n"])

    measured = (
        docs.withColumn(words, F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, _SPACE + "+")))
        .withColumn(windows, F.when(some, F.sort_array(packed)).otherwise(F.array().cast("array<bigint>")))
        .withColumn(likely, _twice(F.col(windows), lambda a, b: F.shiftrightunsigned(a.bitwiseXOR(b), _PLACE_BITS) == 0))
        .withColumn(sure, F.sort_array(pairs))
        .withColumn(lines, F.split(text, "\n"))
        .withColumn(good, F.array_join(F.filter(F.col(lines), good_line), "\n"))
    )
    full = F.filter(F.col(lines), lambda line: F.btrim(line, F.lit(" \t\x0b\f\r")) != "")
    counts = F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(_SYMBOL)).cast("long").alias("n_symbols"),
        (F.size(full) - F.size(F.array_distinct(full))).cast("long").alias("n_dup_lines"),
        covered.alias("n_repeat_words"),
        F.col(good).alias("clean_text"),
    )
    q = F.col(name)
    failed = (q["n_words"] < MIN_WORDS) | (q["n_repeat_words"] > MAX_REPEATED_SHARE * q["n_words"])
    lost = F.char_length(text) - F.char_length(q["clean_text"])
    verdict = q.withField("base_failed", failed).withField("kept", ~failed & (lost <= MAX_LOST_SHARE * F.char_length(text)))
    # Exploding the one result keeps later filters above it; pushed below, they would
    # work out the word lists again for every word.
    return measured.withColumn(name, counts).select(*(c for c in docs.columns if c != name), F.explode(F.array(verdict)).alias(name))


def clean_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with failing lines removed from ``text`` and ``n_chars`` counted anew."""
    name = free_name(docs, "quality")
    clean = {"text": F.col(name)["clean_text"], "n_chars": F.char_length(F.col(name)["clean_text"]).cast("long")}
    return measure(docs, name).where(F.col(name)["kept"]).select(*(clean.get(c, F.col(c)).alias(c) for c in docs.columns))


def quality_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    found = measure(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return found.select("doc_id", *(f"quality.{c}" for c in columns))
