"""Remove byte strings that repeat across documents, found by enhanced suffix arrays.

A string of ``min_bytes`` that stands in two documents has the same smallest gram hash in both
(winnowing), so its copies share that anchor.  The work goes in two rounds of the same
shape: tasks look through a batch of documents, settle what repeats within it and send one
copy of the rest to the bucket of its anchor.

1. Anchors: buckets find the anchors that stand in several documents.
2. Stretches: the text around each shared anchor goes to the anchor's bucket.  There a suffix
   array with common-prefix lengths is built over the stretches that differ.  A stack scan walks
   its tree of intervals and reports each maximal repeat, one that starts after different bytes,
   with all its occurrences, not just neighbours.

As a batch sends each string once, a bucket meets a passage at most once per batch, even if
most documents hold it.  Anchors with many different surroundings, such as parts of a common
line, are dealt over all buckets string by string.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domusight.llm.buckets import (
    ANCHORS,
    FOUND,
    NO_ID,
    SHARED,
    among,
    anchor_rows,
    by_doc,
    by_group,
    gather_anchors,
    gather_spans,
    packed_groups,
    packed_rows,
    places_within,
    run_starts,
    shared_anchors,
    spans_by_doc,
    tags_of,
)
from domusight.llm.common import row_key
from domusight.session import job_dir
from domusight.sources.tables import read_table

MIN_BYTES = 50
GRAM_BYTES = 16
BUCKET_BYTES = 16_000_000  # text whose anchors meet in one task
GROUP_BYTES = 500_000  # texts hashed together, unless a single one is longer
PART_BYTES = 16_000_000  # texts whose copies are found before sending
SCAN_STRINGS = 400_000  # suffixes sorted together, unless a single anchor has more
COMMON_DOCS = 10_000  # anchors in more documents are dealt string by string

_DIVERSE = -1


def _windows_min(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of each ``size`` neighbours."""
    done = 1
    while done < size:
        step = min(done, size - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    words = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, 8)).view("<u8").ravel()
    count = data.size - GRAM_BYTES + 1
    mixed = words[:count] * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ mixed >> np.uint64(29) ^ words[8:8 + count]) * np.uint64(0xBF58476D1CE4E5B9)
    return (mixed ^ mixed >> np.uint64(32)) * np.uint64(0x94D049BB133111EB)


def _stretches(texts: list[bytes], min_bytes: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring strings of ``min_bytes`` that share an anchor.

    Returns arrays: number of the text, anchor, first byte in the text, and number of strings,
    at most as many as hold one gram.
    """
    ends = np.cumsum([len(t) for t in texts])
    data = np.frombuffer(b"".join(texts), np.uint8)
    reach = min_bytes - GRAM_BYTES + 1
    if data.size < min_bytes:
        none = np.zeros(0, np.int64)
        return none, none.view(np.uint64), none, none
    lowest = _windows_min(_gram_hashes(data), reach)
    starts = np.concatenate([[0], ends[:-1]])
    change = np.flatnonzero(lowest[1:] != lowest[:-1]) + 1
    begin = np.union1d(change, starts[starts < lowest.size])
    text = np.searchsorted(ends, begin, "right")
    # A run ends with the next one, or where the text has no further whole string.
    stop = np.minimum(np.append(begin[1:], lowest.size), ends[text] - min_bytes + 1)
    count = np.maximum(stop - begin, 0)
    parts = -(-count // reach)
    within = places_within(parts)
    begin, text, count = (np.repeat(a, parts) for a in (begin, text, count))
    return text, lowest[begin], begin + within * reach - starts[text], np.minimum(count - within * reach, reach)


def _groups(column: pa.Array) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Row numbers and texts of the rows with text, some at a time."""
    rows, held, size = [], [], 0
    for row, value in enumerate(column):
        text = value.as_py()
        if text:
            rows.append(row)
            held.append(text)
            size += len(text)
            if size >= GROUP_BYTES:
                yield np.array(rows), held
                rows, held, size = [], [], 0
    if held:
        yield np.array(rows), held


def _send_anchors(buckets: int, min_bytes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each anchor of a batch once, to its bucket; and those in several documents of the batch as found."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            found = [(keys[rows[text]], anchor) for rows, texts in _groups(batch.column(1))
                     for text, anchor, _, _ in [_stretches(texts, min_bytes)]]
            docs, anchors = (np.concatenate(part) for part in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, np.uint64))
            if not docs.size:
                continue
            yield anchor_rows(docs, anchors, buckets)

    return run


_STRETCHES = "bucket int, docs binary, sizes binary, starts binary, lengths binary, ids binary, tags binary, text binary"


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with at most ``PART_BYTES`` of text, unless a single one is longer."""
    sizes = np.cumsum(pc.binary_length(batch.column(2)).fill_null(0).to_numpy(zero_copy_only=False))
    cuts = np.flatnonzero(np.diff(sizes // PART_BYTES, prepend=-1))
    for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), batch.num_rows]):
        yield batch.slice(a, b - a)


def _send_stretches(buckets: int, min_bytes: int, common: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The text around shared anchors, each different stretch once and from its earliest document.

    Later copies that were met together with it are repeats for sure; their spans need no text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in _parts(batch)):
            keys, ids = part.column(0).to_numpy(), part.column(1).to_numpy()
            shared = np.unique(np.frombuffer(b"".join(part.column(3).to_pylist()), np.uint32))
            found, pieces = [], []
            for rows, texts in _groups(part.column(2)):
                text, anchor, start, count = _stretches(texts, min_bytes)
                kept = among(shared, tags_of(anchor))
                text, anchor, start, count = text[kept], anchor[kept], start[kept], count[kept]
                apart = among(common, tags_of(anchor))
                if apart.any():
                    # One string each for anchors with many surroundings.
                    times = np.where(apart, count, 1)
                    step = places_within(times)
                    text, anchor, start, count, apart = (np.repeat(a, times) for a in (text, anchor, start, count, apart))
                    start, count = start + step, np.where(apart, 1, count)
                size = count + min_bytes - 1
                here = [texts[t][a:a + n] for t, a, n in zip(text.tolist(), start.tolist(), size.tolist())]
                for k in np.flatnonzero(apart).tolist():
                    anchor[k] = xxhash.xxh64_intdigest(here[k])
                pieces += here
                found.append((rows[text], anchor, start, size))
            if not pieces:
                continue
            row, anchor, start, size = (np.concatenate(column) for column in zip(*found))
            code = pa.array(pieces, pa.binary()).dictionary_encode().indices.to_numpy()
            earliest = np.full(int(code.max()) + 1, NO_ID)
            np.minimum.at(earliest, code, ids[row])
            own = ids[row] == earliest[code]
            rows = []
            if not own.all():
                docs, spans = spans_by_doc(keys[row[~own]], start[~own], start[~own] + size[~own])
                counts = np.array([len(s) for s in spans], np.int32)
                spans = np.concatenate(spans)
                rows.append((int(docs[0] % buckets), docs, counts, spans[:, 0].copy(), spans[:, 1] - spans[:, 0], b"", b"", b""))
            own = np.flatnonzero(own)
            home = (anchor[own] % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(home, kind="stable")
            for places in np.split(own[order], run_starts(home[order])[1:]):
                inner, docs, counts, at = by_doc(keys[row[places]])
                places = places[inner]
                text = pa.compress(b"".join(map(pieces.__getitem__, places.tolist())), "zstd", asbytes=True)
                rows.append((int(anchor[places[0]] % np.uint64(buckets)), docs, counts, start[places], size[places], ids[row[places[at]]],
                             tags_of(anchor[places]), text))
            yield packed_rows(rows, ["bucket", "docs", "sizes", "starts", "lengths", "ids", "tags", "text"])

    return run


def scan_intervals(lcp: list[int], left: list[int], min_bytes: int) -> list[tuple[int, int, int]]:
    """Maximal repeats of a suffix array: length, first and last place in the array.

    ``lcp[i]`` is the length of the prefix that suffixes ``i - 1`` and ``i`` share, ``left[i]`` the byte
    before suffix ``i``, or -1 if it has none.  A group whose members all follow the same byte is
    part of the group that starts there, and is left out.
    """
    found, stack = [], []
    for i in range(1, len(lcp) + 1):
        common = lcp[i] if i < len(lcp) else 0
        first, before = i - 1, left[i - 1]
        while stack and stack[-1][0] > common:
            length, first, other = stack.pop()
            before = before if before == other else _DIVERSE
            if before == _DIVERSE:
                found.append((length, first, i - 1))
        if common >= min_bytes:
            if stack and stack[-1][0] == common:
                if stack[-1][2] != before:
                    stack[-1][2] = _DIVERSE
            else:
                stack.append([common, first, before])
    return found


def maximal_repeats(texts: list[bytes], min_bytes: int = MIN_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Strings of ``min_bytes`` or more that ``texts`` repeat, each with all its occurrences.

    Yields the length, the numbers of the texts and the places in them.
    """
    sizes = np.array([len(t) for t in texts])
    width = int(sizes.max(initial=0))
    count = np.maximum(sizes - min_bytes + 1, 0)
    if count.sum() < 2:
        return
    text = np.repeat(np.arange(sizes.size), count)
    start = np.arange(text.size) - np.repeat(np.cumsum(count) - count, count)
    padded = np.frombuffer(b"".join(t + bytes(width) for t in texts), np.uint8)
    at = (np.cumsum(sizes + width) - sizes - width)[text] + start
    suffixes = np.lib.stride_tricks.sliding_window_view(padded, width)[at]
    order = np.argsort(suffixes.view(f"S{width}").ravel(), kind="stable")
    suffixes, text, start, at = suffixes[order], text[order], start[order], at[order]
    rest = sizes[text] - start
    differ = suffixes[1:] != suffixes[:-1]
    lcp = np.where(differ.any(1), differ.argmax(1), width)
    lcp = np.concatenate([[0], np.minimum(lcp, np.minimum(rest[1:], rest[:-1]))])
    # Only suffixes that share enough with a neighbour take part in the scan.
    near = (lcp >= min_bytes) | np.append(lcp[1:] >= min_bytes, False)
    text, start, lcp, left = text[near], start[near], lcp[near], np.where(start > 0, padded[at - 1].astype(np.int64), _DIVERSE)[near]
    for length, first, last in scan_intervals(lcp.tolist(), left.tolist(), min_bytes):
        yield length, text[first:last + 1], start[first:last + 1]


def _texts(packed: bytes, lengths: np.ndarray) -> pa.Array:
    ends = np.cumsum(lengths)
    data = pa.decompress(packed, int(ends[-1]), "zstd")
    return pa.Array.from_buffers(pa.binary(), ends.size, [None, pa.py_buffer(np.append(0, ends).astype(np.int32)), data])


def _repeated_spans(min_bytes: int, groups: int) -> Callable[[pa.Table], pa.Table]:
    """For a bucket: the spans that earlier documents hold too, packed by ``groups`` of documents."""
    def find(bucket: pa.Table) -> pa.Table:
        spans, asked, texts = [], [], []
        for docs, sizes, starts, lengths, ids, tags, text in zip(*(bucket[name].to_pylist() for name in bucket.column_names[-7:])):
            sizes, starts, lengths = np.frombuffer(sizes, np.int32), np.frombuffer(starts, np.int64), np.frombuffer(lengths, np.int64)
            docs = np.repeat(np.frombuffer(docs, np.int64), sizes)
            if text:
                asked.append((docs, starts, np.repeat(np.frombuffer(ids, np.int64), sizes), np.frombuffer(tags, np.uint32)))
                texts.append(_texts(text, lengths))
            else:
                spans.append((docs, starts, starts + lengths))
        if asked:
            spans += _compare([np.concatenate(part) for part in zip(*asked)], pa.concat_arrays(texts), min_bytes)
        docs, found = spans_by_doc(*(np.concatenate(part) for part in zip(*spans)))
        spans = np.concatenate([np.zeros((0, 2), np.int64), *found])
        rows = by_group(np.repeat(docs, np.array([len(f) for f in found], np.int64)), spans, groups)
        return packed_groups(rows, ["group", "docs", "sizes", "spans"])

    return find


def _compare(stretches: list[np.ndarray], texts: pa.Array, min_bytes: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Spans of stretches (documents, starts, ids and tags of anchors) that a document with a smaller id holds."""
    # Different stretches are numbered in order of their anchors, so those of an anchor are neighbours.
    order = np.argsort(stretches[3], kind="stable")
    docs, starts, ids, tags = (column[order] for column in stretches)
    coded = texts.take(pa.array(order)).dictionary_encode()
    code, different = coded.indices.to_numpy(), coded.dictionary
    earliest = np.full(len(different), NO_ID)
    np.minimum.at(earliest, code, ids)
    sizes = pc.binary_length(different).to_numpy().astype(np.int64)
    later = ids > earliest[code]
    spans = [(docs[later], starts[later], starts[later] + sizes[code[later]])]
    own = np.flatnonzero(~later)
    own = own[np.argsort(code[own], kind="stable")]
    held = np.searchsorted(code[own], np.arange(len(different) + 1))
    home = np.zeros(len(different), np.uint32)
    home[code] = tags
    cuts = np.append(run_starts(home), len(different))
    strings = np.concatenate([[0], np.cumsum(sizes - min_bytes + 1)])
    block: list[int] = []

    def scan() -> None:
        numbers, repeats = np.array(block), []
        for length, text, offset in maximal_repeats(different.take(pa.array(numbers)).to_pylist(), min_bytes):
            members = numbers[text]
            later = earliest[members] > earliest[members].min()
            repeats.append((members[later], offset[later], np.full(later.sum(), length)))
        if repeats:
            members, offset, length = (np.concatenate(column) for column in zip(*repeats))
            times = held[members + 1] - held[members]
            places = own[np.repeat(held[members], times) + places_within(times)]
            first = starts[places] + np.repeat(offset, times)
            spans.append((docs[places], first, first + np.repeat(length, times)))

    waiting = 0
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        if b - a > 1:
            block += range(a, b)
            waiting += int(strings[b] - strings[a])
            if waiting >= SCAN_STRINGS:
                scan()
                block, waiting = [], 0
    if block:
        scan()
    return spans


_SPANS = "spans array<struct<first: long, end: long>>, kept binary"


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("first", pa.int64()), ("end", pa.int64())])
    for batch in batches:
        spans, kept = [], []
        for text, found in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            cut = np.frombuffer(found or b"", np.int64).reshape(-1, 2).tolist()
            text = text or b""
            edges = [0, *(edge for pair in cut for edge in pair), len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            spans.append([{"first": a, "end": b} for a, b in cut])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(span)), pa.array(kept, pa.binary())], ["doc_id", "spans", "kept"])


def cut_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES, bucket_bytes: int = BUCKET_BYTES, common_docs: int = COMMON_DOCS) -> DataFrame:
    """Each document's bytes without those that a document with a smaller ``doc_id`` holds too.

    A byte goes if it lies in any string of ``min_bytes`` (at least 32) that also stands in an
    earlier document, whatever happens to that document.  Returns ``doc_id``, ``spans`` (the
    places removed, ends exclusive, in bytes of the UTF-8 text) and ``kept``, the other bytes
    joined.  Null and empty texts keep nothing and lose nothing.  Rows without an id come after
    all others; rows with the same id, or both without, take nothing from each other.
    """
    if min_bytes < 2 * GRAM_BYTES:
        raise ValueError(f"min_bytes must be at least {2 * GRAM_BYTES}")
    spark = docs.sparkSession
    keyed = docs.select("doc_id", F.col("text").cast("binary").alias("text"), row_key().alias("doc"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + size // bucket_bytes
    path = f"{job_dir(spark, 'repeated_bytes')}/anchors"
    (keyed.select("doc", "text").mapInArrow(_send_anchors(buckets, min_bytes), ANCHORS)
     .groupBy("bucket").applyInArrow(shared_anchors(common_docs, buckets), SHARED).write.parquet(path))
    shared = spark.read.parquet(path)
    # Few anchors stand in so many documents: their number is bounded by the text's size over common_docs.
    common = np.unique(np.frombuffer(b"".join(r.tags for r in shared.where("group = -1").select("tags").collect()), np.uint32))
    held = shared.where("group >= 0").groupBy("group").applyInArrow(gather_anchors, "doc long, anchors binary")
    found = (
        keyed.join(held, "doc").select("doc", F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), "text", "anchors")
        .mapInArrow(_send_stretches(buckets, min_bytes, common), _STRETCHES)
        .groupBy("bucket").applyInArrow(_repeated_spans(min_bytes, buckets), FOUND)
        .groupBy("group").applyInArrow(gather_spans, "doc long, found binary")
    )
    return keyed.join(found, "doc", "left").select("doc_id", "text", "found").mapInArrow(_cut, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {_SPANS}")


def repeated_bytes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document earlier documents hold already, and a digest of what is new."""
    cut = cut_repeats(read_table(spark, tables_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["first"])
    return cut.select(
        "doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
