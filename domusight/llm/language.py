"""Language identification by known words first, character n-grams for the rest.

Training counts words per language on a bounded sample of labelled texts.  A known word
scores its log frequency in each language.  An unseen word backs off to its character
n-grams, the longest first: shorter ones are used only if no longer one is known.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType
from pyspark.sql.window import Window

from domusight.llm.common import add_from_text
from domusight.sources.tables import read_table

SAMPLE_ROWS = 5_000  # labelled texts per language that the model learns from
KNOWN_WORDS = 20_000  # most frequent words kept per language
GRAM_LENGTHS = (5, 4, 3, 2, 1)
KNOWN_GRAMS = 10_000  # most frequent n-grams kept per language and length
UNKNOWN = "und"

_LETTERS = re.compile(r"[^\W\d_]+")
_GUESS = StructType([StructField("lang", StringType()), StructField("score", DoubleType())])


class LanguageModel(NamedTuple):
    """Log frequencies per language (in the order of ``languages``) of words and n-grams."""

    languages: list[str]
    words: dict[str, np.ndarray]
    grams: dict[str, np.ndarray]


def _log_frequencies(counts: list[tuple[str, str, int]], languages: list[str]) -> dict[str, np.ndarray]:
    at = {lang: k for k, lang in enumerate(languages)}
    table: dict[str, np.ndarray] = {}
    for lang, part, n in counts:
        table.setdefault(part, np.zeros(len(languages)))[at[lang]] = n
    total = sum(table.values(), np.zeros(len(languages)))
    return {part: np.log((n + 0.5) / (total + 0.5 * len(table))) for part, n in table.items()}


def train_languages(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Learn from ``text`` and ``lang``; rows without either are left out.

    About ``sample_rows`` texts per language are picked by a hash of the text, so the same
    table gives the same model.  The model's size is bounded by the number of
    languages and the constants above.
    """
    labelled = labelled.where("text is not null and lang is not null").select("lang", "text")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], {}, {})
    share = F.create_map(*(F.lit(x) for lang in languages for x in (lang, min(1.0, sample_rows / sizes[lang]))))
    picked = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    words = (
        picked.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("part")).where("part != ''")
        .groupBy("lang", "part").agg(F.count("*").alias("n"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "part")
    known = words.withColumn("place", F.row_number().over(order)).where(F.col("place") <= KNOWN_WORDS).collect()
    return LanguageModel(languages, _log_frequencies([(r["lang"], r["part"], r["n"]) for r in known], languages),
                         _log_frequencies(_frequent_grams(known), languages))


def _frequent_grams(words: list) -> list[tuple[str, str, int]]:
    """The most frequent n-grams of the known words, for each language and length."""
    counts: dict[tuple[str, int], Counter] = defaultdict(Counter)
    for r in words:
        padded = f"<{r['part']}>"
        for size in GRAM_LENGTHS:
            for k in range(len(padded) - size + 1):
                counts[r["lang"], size][padded[k:k + size]] += r["n"]
    return [(lang, gram, n) for (lang, _), grams in counts.items() for gram, n in sorted(grams.items(), key=lambda g: (-g[1], g[0]))[:KNOWN_GRAMS]]


class _Scores(dict):
    """Row numbers of word scores; unseen words are scored when first met."""

    def __init__(self, model: LanguageModel) -> None:
        super().__init__({word: k for k, word in enumerate(model.words)})
        self.known, self.grams = len(self), model.grams
        self.rows = np.zeros((2 * self.known + 200_000, len(model.languages)))
        self.rows[:self.known] = np.array(list(model.words.values())).reshape(self.known, len(model.languages))

    def __missing__(self, word: str) -> int:
        row = len(self)
        padded, score = f"<{word}>", 0.0
        for size in GRAM_LENGTHS:
            found = [self.grams[g] for g in (padded[k:k + size] for k in range(len(padded) - size + 1)) if g in self.grams]
            if found:
                score = sum(found) / len(found)
                break
        self.rows[row] = score
        self[word] = row
        return row

    def trim(self) -> None:
        """Forget unseen words before the table is full."""
        for word in list(self)[self.known:]:
            del self[word]


def _guesser(shared) -> Callable[[], Callable[[bytes | None], dict]]:
    def make() -> Callable[[bytes | None], dict]:
        model = shared.value
        scores = _Scores(model) if model.languages else None

        def guess(text: bytes | None) -> dict:
            words = _LETTERS.findall((text or b"").decode("utf-8", "replace").lower())
            if scores is None or not any(c.isalpha() for word in words for c in word):
                return {"lang": UNKNOWN, "score": 0.0}
            total = np.zeros(len(model.languages))
            for start in range(0, len(words), 100_000):
                if len(scores) + 100_000 > len(scores.rows):
                    scores.trim()
                rows = [scores[word] for word in words[start:start + 100_000]]
                total += scores.rows[rows].sum(0)
            best = int(total.argmax())
            return {"lang": model.languages[best], "score": float(1 / np.exp((total - total[best]) / len(words)).sum())}

        return guess

    return make


def identify_languages(docs: DataFrame, model: LanguageModel, name: str = "guess", keep_text: bool = True) -> DataFrame:
    """Add a struct ``name`` with the language of each whole text and a score from 0 to 1.

    The score is the language's share when the mean evidence of a word is turned into
    probabilities.  A text that is null or has no letter is ``und`` with score 0, as is
    every text if the model has seen no language.  Ties go to the first language by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return add_from_text(docs, _guesser(shared), StructField(name, _GUESS), keep_text=keep_text)


def language_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages of all documents, learned from three quarters of them; the rest is held out."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = identify_languages(docs.select("doc_id", "text"), train_languages(docs.where(~held_out)), keep_text=False)
    return found.select("doc_id", held_out.alias("held_out"), F.col("guess.lang").alias("lang_pred"), "guess.score")
