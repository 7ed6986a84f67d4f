"""Exchange of many small facts about documents, packed into arrays for buckets and for groups of documents.

Tasks send what they find in a batch of documents to buckets, chosen by hash, and buckets answer
to groups of documents.  A row holds arrays for many documents, so far fewer rows are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

NO_ID = 2**63 - 1  # rows without an id come after all others


def places_within(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... for each of several ranges."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Where runs of equal values start."""
    return np.flatnonzero(np.append(True, sorted_values[1:] != sorted_values[:-1])) if sorted_values.size else np.zeros(0, int)


#: Rows for a bucket hold arrays: documents, how many entries each has, and the entries.  Rows whose
#: entries need no answer from the bucket leave the last array empty.
ANCHORS = "bucket int, docs binary, sizes binary, tags binary, copies binary"


def by_doc(docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The order that sorts by document, the documents, how many entries each has, and where they start."""
    order = np.argsort(docs, kind="stable")
    at = run_starts(docs[order])
    return order, docs[order][at], np.diff(np.append(at, docs.size)).astype(np.int32), at


def tags_of(anchors: np.ndarray) -> np.ndarray:
    """Half of an anchor's bits tell it apart inside its bucket; a rare mix-up costs work, not results."""
    return (anchors >> np.uint64(32)).astype(np.uint32)


def packed_rows(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    columns = list(zip(*rows))
    arrays = [pa.array(columns[0], pa.int32()), *(pa.array([v if isinstance(v, bytes) else v.tobytes() for v in c], pa.binary()) for c in columns[1:])]
    return pa.RecordBatch.from_arrays(arrays, names)


def anchor_rows(docs: np.ndarray, anchors: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Each anchor of a batch once, for its bucket; and those in several documents of the batch as found."""
    order = np.lexsort((docs, anchors))
    docs, anchors = docs[order], anchors[order]
    new = np.append(True, (docs[1:] != docs[:-1]) | (anchors[1:] != anchors[:-1]))
    docs, anchors = docs[new], anchors[new]
    first = run_starts(anchors)
    copies = np.diff(np.append(first, anchors.size))
    shared = np.repeat(copies > 1, copies)
    rows = []
    if shared.any():
        order, ids, sizes, _ = by_doc(docs[shared])
        rows.append((int(ids[0] % buckets), ids, sizes, tags_of(anchors[shared][order]), b""))
    docs, anchors, copies = docs[first], anchors[first], np.minimum(copies, 65_535).astype(np.uint16)
    home = (anchors % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(home, kind="stable")
    for part in np.split(order, run_starts(home[order])[1:]):
        inner, ids, sizes, _ = by_doc(docs[part])
        rows.append((int(home[part[0]]), ids, sizes, tags_of(anchors[part][inner]), copies[part][inner]))
    return packed_rows(rows, ["bucket", "docs", "sizes", "tags", "copies"])


SHARED = "group int, docs binary, sizes binary, tags binary"


def by_group(docs: np.ndarray, values: np.ndarray, groups: int) -> list[tuple]:
    """Rows for ``groups`` of documents, which hold the documents, how many values each has, and the values."""
    order, group = np.argsort(docs % groups, kind="stable"), docs % groups
    rows = []
    for part in np.split(order, run_starts(group[order])[1:]):
        if part.size:
            inner, ids, sizes, _ = by_doc(docs[part])
            rows.append((int(group[part[0]]), ids, sizes, values[part][inner]))
    return rows


def packed_groups(rows: list[tuple], names: list[str]) -> pa.Table:
    return pa.Table.from_batches([packed_rows(rows, names)]) if rows else pa.table([pa.array([], pa.int32()), *[pa.array([], pa.binary())] * 3], names)


def gather_anchors(group: pa.Table) -> pa.Table:
    """All shared anchors of each document in a group of documents."""
    docs = np.concatenate([np.repeat(np.frombuffer(ids, np.int64), np.frombuffer(sizes, np.int32))
                           for ids, sizes in zip(group["docs"].to_pylist(), group["sizes"].to_pylist())])
    order, ids, sizes, at = by_doc(docs)
    tags = np.frombuffer(b"".join(group["tags"].to_pylist()), np.uint32)[order]
    return pa.table({"doc": pa.array(ids, pa.int64()),
                     "anchors": pa.array([tags[a:a + n].tobytes() for a, n in zip(at.tolist(), sizes.tolist())], pa.binary())})


def shared_anchors(common_docs: int, groups: int) -> Callable[[pa.Table], pa.Table]:
    """For a bucket: the anchors that several documents hold, packed by ``groups`` of documents.

    Group -1 lists anchors that stand in over ``common_docs`` documents.
    """
    def find(bucket: pa.Table) -> pa.Table:
        known, asked = [], []
        for ids, sizes, tags, copies in zip(*(bucket[name].to_pylist() for name in ("docs", "sizes", "tags", "copies"))):
            docs = np.repeat(np.frombuffer(ids, np.int64), np.frombuffer(sizes, np.int32))
            (asked if copies else known).append((docs, np.frombuffer(tags, np.uint32), np.frombuffer(copies, np.uint16)))
        common = np.zeros(0, np.uint32)
        if asked:
            docs, tags, copies = (np.concatenate(part) for part in zip(*asked))
            order = np.argsort(tags)
            docs, tags, copies = docs[order], tags[order], copies[order]
            first = run_starts(tags)
            common = tags[first][np.add.reduceat(copies.astype(np.int64), first) > common_docs]
            times = np.diff(np.append(first, tags.size))
            new = np.repeat(times > 1, times) & (copies == 1)
            known.append((docs[new], tags[new], None))
        rows = by_group(*(np.concatenate(part) for part in list(zip(*known))[:2]), groups)
        if common.size:
            rows.append((-1, b"", b"", common))
        return packed_groups(rows, ["group", "docs", "sizes", "tags"])

    return find


def among(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which ``values`` are among the sorted ones."""
    if not sorted_values.size:
        return np.zeros(values.size, bool)
    return sorted_values[np.minimum(np.searchsorted(sorted_values, values), sorted_values.size - 1)] == values


def joined_spans(spans: np.ndarray) -> np.ndarray:
    """Spans (first, end) joined where they touch or overlap, in order."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.flatnonzero(np.append(True, spans[1:, 0] > reach[:-1]))
    return np.stack([spans[new, 0], reach[np.append(new[1:], reach.size) - 1]], 1)


def spans_by_doc(docs: np.ndarray, firsts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    order, found, sizes, at = by_doc(docs)
    spans = np.stack([firsts[order], ends[order]], 1).astype(np.int64)
    return found, [joined_spans(spans[a:a + n]) for a, n in zip(at.tolist(), sizes.tolist())]


FOUND = "group int, docs binary, sizes binary, spans binary"


def gather_spans(group: pa.Table) -> pa.Table:
    """All spans of each document in a group of documents."""
    docs, spans = [], []
    for ids, sizes, found in zip(*(group[name].to_pylist() for name in ("docs", "sizes", "spans"))):
        docs.append(np.repeat(np.frombuffer(ids, np.int64), np.frombuffer(sizes, np.int32)))
        spans.append(np.frombuffer(found, np.int64).reshape(-1, 2))
    places = np.concatenate(spans)
    ids, joined = spans_by_doc(np.concatenate(docs), places[:, 0], places[:, 1])
    return pa.table({"doc": pa.array(ids, pa.int64()), "found": pa.array([f.tobytes() for f in joined], pa.binary())})
