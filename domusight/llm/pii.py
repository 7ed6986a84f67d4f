"""Find personal data: strict formats always count, learned candidates are added.

Broad generators propose overlapping spans that could be personal data.  Boosted trees
judge each by its format and by the words around it.  Per kind, a threshold calibrated on
labelled texts decides which spans are added.  Spans of the strict formats need no judgement.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_left
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from domusight.llm.common import add_from_text, free_name, row_key
from domusight.session import materialize

KINDS = ["email", "ip", "card", "phone", "secret"]
TRAINING_SPANS = 20_000  # labelled candidates the model learns from
MIN_PRECISION = 0.95

STRICT = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}

#: Anything that could be of a kind; the model sorts out what is not.
BROAD = {
    "email": re.compile(r"[\w.+-]{1,64}(?:@| ?[\[(]at[\])] ?)[\w-]{1,63}(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]{1,63}){0,4}"),
    "ip": re.compile(r"\b[0-9]{1,3}(?:\.[0-9]{1,3}){3}\b|\b(?:[0-9a-fA-F]{1,4}:){3,7}:?[0-9a-fA-F]{1,4}\b"),
    "card": re.compile(r"\b[0-9]{4}(?:[ .-]?[0-9]{3,6}){2,4}\b"),
    "phone": re.compile(r"(?:\+|\b|\()[0-9]{1,5}\)?(?:[ ./-]?\(?[0-9]{2,5}\)?){2,5}\b"),
    "secret": re.compile(r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{20,}\b"),
}

#: Words before a span that speak for one kind, or (last) for a plain number.
CUES = [
    ("mail", "contact", "write"), ("ip", "address", "host", "server"), ("card", "visa", "pay", "credit"),
    ("phone", "tel", "call", "mobile", "fax"), ("token", "key", "secret", "password", "auth"),
    ("order", "invoice", "version", "isbn", "number", "item", "serial", "commit", "sha"),
]

_SPAN = [StructField("kind", StringType()), StructField("start", LongType()), StructField("end", LongType())]
_SPANS = StructType([
    StructField("base", ArrayType(StructType(_SPAN))),
    StructField("candidates", ArrayType(StructType([*_SPAN, StructField("features", ArrayType(DoubleType()))]))),
])


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = "0246813579"
    return sum(int(doubled[int(d)] if k % 2 else d) for k, d in enumerate(reversed(digits))) % 10 == 0


def _is_strict(kind: str, found: str) -> bool:
    if kind == "email":
        return True
    if kind == "ip":
        return all(len(part) < 4 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in found.split(".")))
    digits = re.sub("[^0-9]", "", found)
    return 14 <= len(digits) <= 19 and passes_luhn(digits) if kind == "card" else 10 <= len(digits) <= 15


_MAILBOX = string.ascii_letters + string.digits + "._%+-"


def _strict_matches(kind: str, text: str) -> Iterator[re.Match]:
    """Leftmost matches of a strict format; addresses are looked for at @ signs only, as long words would take quadratic time."""
    if kind != "email":
        yield from STRICT[kind].finditer(text)
        return
    low = 0
    while (at := text.find("@", low)) >= 0:
        found = STRICT[kind].match(text, low + len(text[low:at].rstrip(_MAILBOX)))
        low = found.end() if found else at + 1
        if found:
            yield found


def strict_spans(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of all spans in a strict format, in text order."""
    found = [(m.start(), KINDS.index(kind), m.end()) for kind in STRICT
             for m in _strict_matches(kind, text) if _is_strict(kind, m[0])]
    return [(start, end, KINDS[kind]) for start, kind, end in sorted(found)]


def _features(text: str, start: int, end: int, kind: str) -> list[float]:
    span, before = text[start:end], text[max(0, start - 40):start].lower()
    digits = re.sub("[^0-9]", "", span)
    near = re.findall(r"[^\W\d_]+", before)[-4:]
    return [
        *(float(kind == k) for k in KINDS), float(len(span)), float(len(digits)), len(digits) / len(span), float(len(re.findall("[^0-9A-Za-z]", span))),
        float(span[0] == "+"), float("(" in span), float("@" in span), float("." in span), float(passes_luhn(digits)),
        float(len(set(span))), float(start > 0 and text[start - 1] in "\"'=:"), *(float(any(w.startswith(c) for w in near for c in cues)) for cues in CUES),
    ]


def propose(text: str) -> list[tuple[int, int, str, list[float]]]:
    """Overlapping candidate spans of all kinds, with their features."""
    return [(m.start(), m.end(), kind, _features(text, m.start(), m.end(), kind)) for kind, pattern in BROAD.items() for m in pattern.finditer(text)]


class _Taken:
    """Stretches of a text that don't overlap, in text order."""

    def __init__(self) -> None:
        self.starts: list[int] = []
        self.ends: list[int] = []

    def is_free(self, start: int, end: int) -> bool:
        before = bisect_left(self.starts, end) - 1
        return before < 0 or self.ends[before] <= start

    def add(self, start: int, end: int) -> None:
        at = bisect_left(self.starts, start)
        self.starts.insert(at, start)
        self.ends.insert(at, end)


def _beside(strict: list[tuple[int, int, str]], proposed: list[tuple]) -> list[tuple]:
    """The proposed spans that overlap no strict one."""
    taken, covered = _Taken(), 0
    for start, end, _ in strict:  # spans of two kinds can overlap; only what is new counts
        if end > covered:
            taken.add(max(start, covered), end)
            covered = end
    return [span for span in proposed if taken.is_free(span[0], span[1])]


_POSSIBLE = re.compile(r"[0-9@]|[\[(]at[\])]")


def _searcher(beside_strict: bool) -> Callable[[bytes | None], dict]:
    def search(text: bytes | None) -> dict:
        text = (text or b"").decode("utf-8", "replace")
        if not _POSSIBLE.search(text):
            return {"base": [], "candidates": []}
        strict, proposed = strict_spans(text), propose(text)
        if beside_strict:
            proposed = _beside(strict, proposed)
        return {
            "base": [{"kind": k, "start": s, "end": e} for s, e, k in strict],
            "candidates": [{"kind": k, "start": s, "end": e, "features": f} for s, e, k, f in proposed]}

    return search


class PrivacyModel(NamedTuple):
    """Boosted trees and the score from which each kind is added."""

    trees: GBTClassificationModel | None
    thresholds: dict[str, float]


def _scored(trees: GBTClassificationModel | None, candidates: DataFrame) -> DataFrame:
    if trees is None:
        return candidates.withColumn("score", F.lit(0.0))
    vectors = candidates.withColumn("vector", array_to_vector("features"))
    return trees.transform(vectors).withColumn("score", vector_to_array("probability")[1]).drop("vector", "rawPrediction", "probability", "prediction")


def train_privacy_model(labelled: DataFrame, max_spans: int = TRAINING_SPANS, min_precision: float = MIN_PRECISION) -> PrivacyModel:
    """Fit on texts with known personal data: columns ``text`` and ``private``, an array of ``kind, start, end``.

    A candidate counts as private if it covers most of a known span and little else.  Three
    quarters of the candidates, ``max_spans`` at most, grow the trees; on the rest each kind gets
    the lowest threshold that reaches ``min_precision``, or none (an impossible score).  Without any
    candidate to learn from, the model adds no spans.
    """
    found = add_from_text(labelled.select("text", "private"), lambda: _searcher(beside_strict=False), StructField("found", _SPANS), keep_text=False)
    c = F.col("c")
    same = F.exists("private", lambda p: (p["kind"] == c["kind"]) & (5 * (F.least(p["end"], c["end"]) - F.greatest(p["start"], c["start"]))
                    >= 4 * (F.greatest(p["end"], c["end"]) - F.least(p["start"], c["start"]))))
    rows = found.select("private", F.explode("found.candidates").alias("c")).select(
        "c.kind", "c.features", same.cast("double").alias("label"), F.xxhash64("c").alias("place"))
    rows = materialize(rows.orderBy("place").limit(max_spans))
    thresholds = dict.fromkeys(KINDS, 2.0)
    growing = rows.where("pmod(place, 4) > 0").withColumn("vector", array_to_vector("features"))
    if growing.isEmpty():
        return PrivacyModel(None, thresholds)
    trees = GBTClassifier(featuresCol="vector", maxIter=12, maxDepth=4, seed=7).fit(growing)
    held = _scored(trees, rows.where("pmod(place, 4) = 0")).select("kind", "score", "label").orderBy(F.desc("score")).collect()
    for kind in KINDS:
        right = 0.0
        ranked = [(r["score"], r["label"]) for r in held if r["kind"] == kind]
        for n, (score, label) in enumerate(ranked, 1):
            right += label
            if right >= min_precision * n and (n == len(ranked) or ranked[n][0] < score):
                thresholds[kind] = score
    return PrivacyModel(trees, thresholds)


_SPAN_LIST = "array<struct<kind:string,start:bigint,end:bigint>>"
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def best_apart(spans: list[dict]) -> list[dict]:
    """Spans taken by falling score, leaving out those that overlap one taken before."""
    taken, best = _Taken(), []
    for span in sorted(spans, key=lambda s: (-s["score"], s["start"], s["end"], s["kind"])):
        if taken.is_free(span["start"], span["end"]):
            taken.add(span["start"], span["end"])
            best.append({k: span[k] for k in ("kind", "start", "end")})
    return best


def find_personal_data(docs: DataFrame, model: PrivacyModel) -> DataFrame:
    """Spans of personal data in each whole text.

    Returns ``doc_id``, ``key`` (see ``row_key``), ``base`` (strict formats) and ``spans`` (these and
    the added ones), arrays of ``kind, start, end`` in code points, sorted by start.  An added span never
    overlaps a strict one or another added one; the better score wins.  Null and empty texts have none.
    Rows repeated whole get equal results.
    """
    @F.arrow_udf(_SPAN_LIST)
    def choose(spans: pa.Array) -> pa.Array:
        return pa.array(map(best_apart, spans.to_pylist()), _ARROW_SPANS)

    rows = docs.select("doc_id", row_key().alias("key"), "text")
    found = materialize(add_from_text(rows, lambda: _searcher(beside_strict=True), StructField("found", _SPANS), keep_text=False))
    candidates = found.select("key", F.explode("found.candidates").alias("c")).select("key", "c.*").distinct()
    limit = F.create_map(*(F.lit(x) for pair in model.thresholds.items() for x in pair))
    added = _scored(model.trees, candidates).where(F.col("score") >= limit[F.col("kind")])
    added = added.groupBy("key").agg(F.collect_list(F.struct("score", "kind", "start", "end")).alias("all")).select("key", choose("all").alias("added"))
    spans = F.concat("found.base", F.coalesce("added", F.array().cast(_SPAN_LIST)))
    place = F.array(*map(F.lit, KINDS))
    ordered = F.transform(F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(place, s["kind"]).alias("place"), s["end"].alias("end"), s["kind"].alias("kind")))),
        lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return found.join(added, "key", "left").select("doc_id", "key", F.col("found.base").alias("base"), ordered.alias("spans"))


def masked(text: str, spans: list[dict]) -> str:
    """The text with each span, sorted by start, replaced by its kind in brackets; of overlapping ones the first names both."""
    parts, at = [], 0
    for span in spans:
        if span["start"] >= at:
            parts += [text[at:span["start"]], f"[{span['kind']}]"]
        at = max(at, span["end"])
    return "".join([*parts, text[at:]])


def redact(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """The documents with the spans that ``find_personal_data`` found in them masked; all other rows and columns stay."""
    @F.arrow_udf("string")
    def mask(texts: pa.Array, found: pa.Array) -> pa.Array:
        return pa.array([t if t is None or not f else masked(t, f) for t, f in zip(texts.to_pylist(), found.to_pylist())], pa.string())

    key, name = free_name(docs, "key"), free_name(docs, "spans")
    hits = spans.where(F.size("spans") > 0).dropDuplicates(["key"]).select(F.col("key").alias(key), F.col("spans").alias(name))
    found = docs.withColumn(key, row_key()).join(hits, key, "left")
    return found.select(*(mask("text", name).alias(c) if c == "text" else F.col(c) for c in docs.columns))


def _listed(spans: str):
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Counts and lists of personal data in all documents, with a model fitted on labelled texts."""
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in STRICT]
    return find_personal_data(docs, train_privacy_model(labelled)).select(
        "doc_id", *counts, F.sha2(_listed("base"), 256).alias("base_sha256"), _listed("spans").alias("spans"))
