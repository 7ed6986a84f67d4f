"""Remove passages that repeat across documents, by winnowing over line hashes.

Texts are cut into lines, lines into sentences, and sentences further at places that only
the words around them choose, so that a passage has the same pieces wherever it is pasted.
A window is a run of pieces with ``min_words`` words that would have fewer without its first
or without its last piece; together the windows cover every longer run to both ends.

Each window selects its smallest piece hash (winnowing).  Two texts that share a window select
the same piece there, so the places of that piece meet in one bucket.  There they are joined and
extended both ways, as far as a window around the place equals one around an earlier place;
matches that overlap grow into one run.  Pieces with very many different surroundings, such as
common lines, are dealt over all buckets window by window.  The first run in order of document and
position stays, later ones are deleted.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domusight.llm.buckets import (
    FOUND,
    NO_ID,
    among,
    by_doc,
    by_group,
    gather_spans,
    packed_groups,
    packed_rows,
    run_starts,
    spans_by_doc,
)
from domusight.llm.common import free_name, row_key
from domusight.sources.tables import read_table

MIN_WORDS = 25
CUT_WORDS = 6  # equal stretches of a sentence with more words than this share a cut
GROUP_CHARS = 1_000_000  # texts handled together, unless a single one is longer
BUCKET_BYTES = 32_000_000  # text whose repeats meet in one task
SAMPLE_DOCS = 10_000  # documents in which common pieces are looked for; they only balance the buckets
COMMON_WINDOWS = 20  # different windows around a common piece in the sample, at least

_WORD = re.compile(r"\S+")
_STOPS, _CLOSING = (np.array([ord(c) for c in found], np.uint32) for found in (".!?", "\"'”’»)]"))

#: An odd factor and its inverse: sums of word hashes times its powers name runs of words.
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 2**64)
_XXH_PRIMES = 0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5
_SPACE = np.array([chr(c).isspace() for c in range(0x3002)])  # no later character is white space


def _slide(choose: np.ufunc, values: np.ndarray, size: int) -> np.ndarray:
    """The smallest or largest of each ``size`` neighbours."""
    done = 1
    while done < size:
        step = min(done, size - done)
        values = choose(values[:-step], values[step:])
        done += step
    return values


def _powers(factor: int, size: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size, factor, np.uint64)]))


def _rotated(values: np.ndarray, bits: int) -> np.ndarray:
    return values << np.uint64(bits) | values >> np.uint64(64 - bits)


def _xxh64(data: bytes, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """XXH64 of many short stretches of ``data`` at once; long ones are hashed one by one."""
    p1, p2, p3, p4, p5 = (np.uint64(p) for p in _XXH_PRIMES)
    padded = data + bytes(8)
    eights = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    size = end - first
    found, at = size.astype(np.uint64) + p5, first.copy()
    for step in range(8, 32, 8):
        more = np.flatnonzero(size >= step)
        lane = _rotated(eights[at[more]] * p2, 31) * p1
        found[more] = _rotated(found[more] ^ lane, 27) * p1 + p4
        at[more] += 8
    more = np.flatnonzero(end - at >= 4)
    found[more] = _rotated(found[more] ^ (eights[at[more]] & np.uint64(0xFFFFFFFF)) * p1, 23) * p2 + p3
    at[more] += 4
    for _ in range(3):
        more = np.flatnonzero(end > at)
        found[more] = _rotated(found[more] ^ (eights[at[more]] & np.uint64(0xFF)) * p5, 11) * p1
        at[more] += 1
    found = (found ^ found >> np.uint64(33)) * p2
    found = (found ^ found >> np.uint64(29)) * p3
    found ^= found >> np.uint64(32)
    for k in np.flatnonzero(size >= 32).tolist():
        found[k] = xxhash.xxh64_intdigest(data[first[k]:end[k]])
    return found


def _ends_sentence(chars: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Whether words end in a full stop, exclamation or question mark, with or without closing quotes and brackets."""
    last = end - 1
    more = np.flatnonzero(np.isin(chars[last], _CLOSING))
    while more.size:
        last[more] -= 1
        more = more[last[more] >= first[more]]
        more = more[np.isin(chars[last[more]], _CLOSING)]
    return (last >= first) & np.isin(chars[last], _STOPS)


class _Pieces:
    """The pieces of some texts, numbered through."""

    def __init__(self, texts: list[str]) -> None:
        text = "\n".join(texts)
        chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        edges = np.flatnonzero(np.diff(_SPACE[np.minimum(chars, _SPACE.size - 1)], prepend=True, append=True))
        first, end = edges[::2], edges[1::2]
        before = np.cumsum([0, *(len(t) + 1 for t in texts)])
        #: Text ``k`` holds the words from ``texts[k]`` to ``texts[k + 1]``.
        self.texts = np.searchsorted(first, before)
        n = first.size
        places = np.concatenate([[0], np.cumsum(1 + (chars > 0x7F) + (chars > 0x7FF) + (chars > 0xFFFF))])
        #: Hashes of words, odd for words that end a sentence.
        self.hashes = _xxh64(text.encode("utf-8", "surrogatepass"), places[first], places[end]) & ~np.uint64(1) | _ends_sentence(chars, first, end)
        ends = np.concatenate([[True], self.hashes & np.uint64(1) == 1])
        ends[np.searchsorted(first, np.flatnonzero(chars == ord("\n")))] = True
        ends[n] = True
        # A place is cut if its hash is the smallest of CUT_WORDS neighbours in the sentence.
        places = np.zeros(n + 2 * CUT_WORDS - 2, np.uint64)
        inside = places[CUT_WORDS - 1:CUT_WORDS - 1 + n]
        inside[1:] = (self.hashes[:-1] * np.uint64(_INVERSE) + self.hashes[1:]) * np.uint64(_FACTOR) >> np.uint64(8) | np.uint64(1)
        inside[ends[:-1]] = 0
        cut = _slide(np.maximum, _slide(np.minimum, places, CUT_WORDS), CUT_WORDS) == inside
        #: Piece ``k`` holds the words from ``cuts[k]`` to ``cuts[k + 1]``.
        self.cuts = np.append(np.flatnonzero(cut), n)


def split_lines(text: str) -> list[str]:
    """The pieces of a text, cut after lines and sentences and within long ones; joined they are the text again."""
    words = [m.start() for m in _WORD.finditer(text)]
    if not words:
        return [text] if text else []
    cuts = [0, *(words[at] for at in _Pieces([text]).cuts[1:-1]), len(text)]
    return [text[a:b] for a, b in zip(cuts, cuts[1:])]


def _groups(texts: pa.Array) -> Iterator[tuple[list[int], list[str]]]:
    """Row numbers and texts of rows that hold text, some at a time."""
    rows, held, size = [], [], 0
    for row, value in enumerate(texts):
        text = value.as_py()
        if text:
            if held and size + len(text) > GROUP_CHARS:
                yield rows, held
                rows, held, size = [], [], 0
            rows.append(row)
            held.append(text)
            size += len(text)
    if held:
        yield rows, held


class _Windows:
    """The windows of some texts, in text order."""

    def __init__(self, texts: list[str], min_words: int) -> None:
        found = _Pieces(texts)
        cuts, n = found.cuts, found.hashes.size
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(found.hashes * _powers(_FACTOR, n)[:-1])])[cuts]
        back = _powers(_INVERSE, n)[cuts]
        pieces = (sums[1:] - sums[:-1]) * back[:-1]
        counts = np.diff(np.searchsorted(cuts, found.texts))
        text, last = np.repeat(np.arange(counts.size), counts), np.repeat(np.cumsum(counts), counts)
        ends = np.searchsorted(cuts, cuts[:-1] + min_words)
        full = cuts[:-1] + min_words <= cuts[last]
        # A start keeps taking pieces until the next start has enough words, or to the end.
        following = np.append(np.where(full[1:] & (text[1:] == text[:-1]), ends[1:], last[:-1] + 1), last[-1:] + 1)
        count = np.where(full, np.maximum(following - ends, 1), 0)
        starts = np.repeat(np.arange(count.size), count)
        ends = np.repeat(ends - np.cumsum(count) + count, count) + np.arange(starts.size)
        # Each window selects the piece with the smallest hash, the last of equals.
        selected, step, more = starts.copy(), 1, np.flatnonzero(ends - starts > 1)
        while more.size:
            at = starts[more] + step
            selected[more] = np.where(pieces[at] <= pieces[selected[more]], at, selected[more])
            step += 1
            more = more[ends[more] - starts[more] > step]
        self.selected = _mixed(pieces[selected])
        #: Hashes of all words of a window and the piece it selects.
        self.hashes = _mixed((sums[ends] - sums[starts]) * back[starts] ^ self.selected)
        #: Number of the text, first word in it, and number of words.
        self.text = text[starts]
        before = found.texts[self.text]
        self.first, self.size = (cuts[starts] - before).astype(np.int32), (cuts[ends] - cuts[starts]).astype(np.int32)


def _mixed(hashes: np.ndarray) -> np.ndarray:
    """Hashes whose lowest bits are as good as the others."""
    mixed = (hashes ^ hashes >> np.uint64(32)) * np.uint64(_FACTOR)
    return mixed ^ mixed >> np.uint64(29)


def _surroundings(min_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Selected pieces with the windows that selected them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in _groups(batch.column(0)):
                windows = _Windows(texts, min_words)
                yield pa.RecordBatch.from_arrays([pa.array(v.view(np.int64)) for v in (windows.selected, windows.hashes)], ["piece", "window"])

    return run


def _common_pieces(docs: DataFrame, rows: int, buckets: int, min_words: int) -> np.ndarray:
    """Selected pieces that would fill much of a bucket, as their surroundings differ; at most as many as the sample has windows."""
    if buckets == 1:
        return np.zeros(0, np.uint64)
    sample = docs.select("text").sample(min(1.0, SAMPLE_DOCS / rows), seed=1)
    around = sample.mapInArrow(_surroundings(min_words), "piece long, window long").distinct().groupBy("piece").agg(F.count("*").alias("n"))
    found = around.where(F.col("n") >= COMMON_WINDOWS).collect()
    return np.sort(np.array([r.piece for r in found], np.int64).view(np.uint64))


_PLACES = "bucket int, docs binary, sizes binary, firsts binary, lengths binary, ids binary, hashes binary"


def _earliest(hashes: np.ndarray, ids: np.ndarray, docs: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The earliest place of each window, and all places after it; rows repeated whole are one place."""
    order = np.lexsort((firsts, docs, ids, hashes))
    at = run_starts(hashes[order])
    own = np.repeat(order[at], np.diff(np.append(at, order.size)))
    return order[at], order[(docs[order] != docs[own]) | (firsts[order] != firsts[own])]


def _send_places(buckets: int, common: np.ndarray, min_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The windows of a batch, each once and from its earliest place, to the buckets of the pieces they select.

    Later places met together with it are repeats for sure and need no answer.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for numbers, texts in _groups(batch.column(2)):
                windows = _Windows(texts, min_words)
                found.append((np.array(numbers)[windows.text], windows.selected, windows.hashes, windows.first, windows.size))
            if not sum(part[0].size for part in found):
                continue
            text, selected, hashes, firsts, lengths = (np.concatenate(part) for part in zip(*found))
            ids, docs = batch.column(0).to_numpy()[text], batch.column(1).to_numpy()[text]
            own, later = _earliest(hashes, ids, docs, firsts)
            rows = []
            if later.size:
                found, spans = spans_by_doc(docs[later], firsts[later], firsts[later] + lengths[later])
                sizes, spans = np.array([len(s) for s in spans], np.int32), np.concatenate(spans)
                rows.append((int(found[0] % buckets), found, sizes, spans[:, 0].astype(np.int32), (spans[:, 1] - spans[:, 0]).astype(np.int32), b"", b""))
            home = (np.where(among(common, selected[own]), hashes[own], selected[own]) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(home, kind="stable")
            for part in np.split(order, run_starts(home[order])[1:]):
                inner, found, sizes, at = by_doc(docs[own[part]])
                place = own[part][inner]
                rows.append((int(home[part[0]]), found, sizes, firsts[place], lengths[place], ids[place[at]], hashes[place]))
            yield packed_rows(rows, ["bucket", "docs", "sizes", "firsts", "lengths", "ids", "hashes"])

    return run


def _later_places(groups: int) -> Callable[[pa.Table], pa.Table]:
    """For a bucket: the runs of words that earlier places hold too, packed by ``groups`` of documents."""
    def find(bucket: pa.Table) -> pa.Table:
        spans, asked = [], []
        for docs, sizes, firsts, lengths, ids, hashes in zip(*(bucket[name].to_pylist() for name in bucket.column_names[-6:])):
            sizes, firsts = np.frombuffer(sizes, np.int32), np.frombuffer(firsts, np.int32)
            docs, ends = np.repeat(np.frombuffer(docs, np.int64), sizes), firsts + np.frombuffer(lengths, np.int32)
            if hashes:
                asked.append((np.frombuffer(hashes, np.uint64), np.repeat(np.frombuffer(ids, np.int64), sizes), docs, firsts, ends))
            else:
                spans.append((docs, firsts, ends))
        if asked:
            hashes, ids, docs, firsts, ends = (np.concatenate(part) for part in zip(*asked))
            later = _earliest(hashes, ids, docs, firsts)[1]
            spans.append((docs[later], firsts[later], ends[later]))
        docs, found = spans_by_doc(*(np.concatenate(part) for part in zip(*spans)))
        runs = np.concatenate([np.zeros((0, 2), np.int64), *found])
        return packed_groups(by_group(np.repeat(docs, np.array([len(f) for f in found], np.int64)), runs, groups), ["group", "docs", "sizes", "spans"])

    return find


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Runs of words seen before in an earlier document or further up in the same one.

    Returns ``doc`` (see ``row_key``) and ``found``, pairs of 64-bit integers with the first word of
    each run and the word after its last, for each row with any.  Rows repeated whole count as one row.
    """
    rows, size = docs.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    buckets = 1 + size // bucket_bytes
    common = _common_pieces(docs, rows, buckets, min_words)
    return (
        docs.select(F.coalesce("doc_id", F.lit(NO_ID)).cast("long").alias("id"), row_key().alias("doc"), "text")
        .mapInArrow(_send_places(buckets, common, min_words), _PLACES)
        .groupBy("bucket").applyInArrow(_later_places(buckets), FOUND)
        .groupBy("group").applyInArrow(gather_spans, "doc long, found binary")
    )


def _without(text: str, runs: bytes) -> str:
    words = [m.start() for m in _WORD.finditer(text)]
    words[0] = 0
    words.append(len(text))
    edges = [0, *(words[at] for at in np.frombuffer(runs, np.int64).tolist()), len(text)]
    return "".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))


def remove_repeats(docs: DataFrame, min_words: int = MIN_WORDS, name: str = "n_removed") -> DataFrame:
    """The documents with later copies of repeated passages cut out of ``text``.

    A passage is a run of whole pieces (see ``split_lines``) of at least ``min_words`` words;
    the kind and amount of white space don't matter.  The added column ``name`` counts the
    characters removed.  Null, empty and short texts stay as they are; rows repeated whole are
    treated alike.
    """
    @F.pandas_udf("string")
    def cut(texts: pd.Series, repeated: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else _without(t, r) for t, r in zip(texts, repeated)], dtype=object)

    key, repeated, left = (free_name(docs, n) for n in ("key", "repeated", "left_text"))
    found = repeated_runs(docs, min_words).withColumnsRenamed({"doc": key, "found": repeated})
    hit = F.col(repeated).isNotNull()
    marked = docs.withColumn(key, row_key()).join(found, key, "left").withColumn(left, cut(F.when(hit, F.col("text")), repeated))
    text = F.when(hit, F.col(left)).otherwise(F.col("text"))
    removed = F.coalesce(F.char_length("text") - F.char_length(text), F.lit(0)).cast("long")
    return marked.select(*(text.alias(c) if c == "text" else F.col(c) for c in docs.columns if c != name), removed.alias(name))


def drop_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The documents without repeated passages and with ``n_chars`` counted anew; those left without text go."""
    name = free_name(docs, "n_removed")
    left = remove_repeats(docs, min_words, name).where((F.col(name) == 0) | F.col("text").rlike(r"\S"))
    changed = {"n_chars": F.when(F.col(name) == 0, F.col("n_chars")).otherwise(F.char_length("text"))} if "n_chars" in docs.columns else {}
    return left.select(*(changed.get(c, F.col(c)).alias(c) for c in docs.columns))


def line_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the passages that repeat earlier ones."""
    return remove_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
