"""Rank documents by how well they match short texts, with branch-and-bound over document trees.

Of each document only the searched terms count.  Listed from the most to the least frequent,
documents with the same first terms share a path of a tree (as in an FP-tree).  Every subtree
knows the highest count of each term and the shortest document in it, which bounds the scores
of its documents.  The search goes depth first, best bound first, and leaves out subtrees that
cannot beat the best documents found so far.

Documents stay where they are read: each task builds trees of its own documents and returns its best
few for each searched text.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domusight.operators.ranking import top_k_per_group
from domusight.session import job_dir
from domusight.sources.tables import read_table

BEST = 20
TREE_DOCS = 4096  # documents in one tree
LEAF_DOCS = 128  # documents scored together
BLOCK_TERMS = 20_000  # different terms searched in one pass, unless a single text has more

NO_ID = 2**63 - 1
_SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
#: Lower-cases A-Z and turns all other ASCII characters except digits and letters into spaces.
_TERMS = bytes.maketrans(_SEPARATORS + bytes(range(65, 91)), b" " * len(_SEPARATORS) + bytes(range(97, 123)))


def split_terms(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and characters beyond ASCII, with A-Z in lower case."""
    return text.translate(_TERMS).split()


def _count_terms(numbers: dict[bytes, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, counts = [], [], []
            for value in batch.column(1):
                words = split_terms(value.as_py() or b"")
                held = np.fromiter((numbers[word] for word in words if word in numbers), np.int32)
                found, times = np.unique(held, return_counts=True)
                sizes.append(len(words))
                terms.append(found.tobytes())
                counts.append(times.astype(np.int32).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(terms, pa.binary()), pa.array(counts, pa.binary())],
                ["doc_id", "size", "terms", "counts"])

    return run


def _documents_with(n_terms: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int32), minlength=n_terms)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "n"])

    return run


def saturation(count: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What a term adds per weight: it grows with its count and falls with the document's length measure."""
    return 1_000_000_000 * count // (1000 * count + 12 * length)


class DocumentTree:
    """Documents in order of their terms, and the subtrees they form."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, vectors: list[tuple[np.ndarray, np.ndarray]], n_terms: int) -> None:
        order = sorted(range(ids.size), key=lambda k: vectors[k][0].astype(">u4").tobytes())
        self.ids, self.lengths = ids[order], lengths[order]
        vectors = [vectors[k] for k in order]
        self.counts = np.zeros((ids.size, n_terms), np.int32)
        for row, (terms, counts) in zip(self.counts, vectors):
            row[terms] = counts
        self.paths = [terms for terms, _ in vectors]
        self.ranges: list[tuple[int, int]] = []
        self.children: list[list[int]] = []
        self.highest: list[np.ndarray] = []
        self.shortest: list[int] = []
        self._grow()
        self.bounds = np.stack(self.highest), np.array(self.shortest)

    def _node(self, first: int, end: int) -> int:
        self.ranges.append((first, end))
        self.children.append([])
        self.highest.append(self.counts[first:end].max(0))
        self.shortest.append(int(self.lengths[first:end].min()))
        return len(self.ranges) - 1

    def _grow(self) -> None:
        """Split nodes by their documents' next term; neighbouring small subtrees share a leaf."""
        waiting = [(self._node(0, len(self.paths)), 0)]
        while waiting:
            node, depth = waiting.pop()
            first, end = self.ranges[node]
            if end - first <= LEAF_DOCS:
                continue
            terms = np.array([path[depth] if depth < path.size else -1 for path in self.paths[first:end]])
            if terms[0] == terms[-1]:
                if terms[0] >= 0:  # all share this term; equal vectors stay together
                    waiting.append((node, depth + 1))
                continue
            cuts = [first, *(first + 1 + np.flatnonzero(np.diff(terms))).tolist(), end]
            start = first
            for a, b in zip(cuts[:-1], cuts[1:]):
                if b - start > LEAF_DOCS and start < a:
                    self.children[node].append(self._node(start, a))
                    start = a
                if b - start > LEAF_DOCS or b == end:
                    child = self._node(start, b)
                    self.children[node].append(child)
                    if start == a:
                        waiting.append((child, depth + 1))
                    start = b

    def search(self, terms: np.ndarray, weights: np.ndarray, best: list[tuple[int, int]], size: int) -> None:
        """Bring documents into ``best``, a heap of the ``size`` highest (score, -id) so far."""
        highest, shortest = self.bounds
        bounds = (saturation(highest[:, terms].astype(np.int64), shortest[:, None]) @ weights).tolist()
        stack = [0]
        while stack:
            node = stack.pop()
            if bounds[node] == 0 or len(best) == size and bounds[node] < best[0][0]:
                continue
            if self.children[node]:
                stack += sorted(self.children[node], key=bounds.__getitem__)
                continue
            first, end = self.ranges[node]
            scores = saturation(self.counts[first:end, terms].astype(np.int64), self.lengths[first:end, None]) @ weights
            least = best[0][0] if len(best) == size else 1
            for k in np.flatnonzero(scores >= least).tolist():
                found = int(scores[k]), -int(self.ids[first + k])
                if len(best) < size:
                    heapq.heappush(best, found)
                elif found > best[0]:
                    heapq.heapreplace(best, found)


def _search(
    items: list[tuple[np.ndarray, np.ndarray]], place: np.ndarray, n_docs: int, all_terms: int, size: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``items`` have terms by frequency and weights; ``place`` turns stored terms into that order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in items]
        docs = max(LEAF_DOCS, min(TREE_DOCS, 2**24 // place.size))
        for batch in batches:
            for start in range(0, batch.num_rows, docs):
                part = batch.slice(start, docs)
                vectors = []
                for terms, counts in zip(part.column(2).to_pylist(), part.column(3).to_pylist()):
                    terms = place[np.frombuffer(terms, np.int32)]
                    order = np.argsort(terms)
                    vectors.append((terms[order], np.frombuffer(counts, np.int32)[order]))
                lengths = 75 + 25 * part.column(1).to_numpy() * n_docs // all_terms
                tree = DocumentTree(part.column(0).fill_null(NO_ID).to_numpy(), lengths, vectors, place.size)
                for (terms, weights), held in zip(items, best):
                    tree.search(terms, weights, held, size)
        rows = [(item, None if -doc == NO_ID else -doc, score) for item, held in enumerate(best) for score, doc in held]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else ([], [], []))], ["item", "doc_id", "score"])

    return run


def _blocks(queries: DataFrame) -> Iterator[list[tuple[object, list[bytes]]]]:
    """The texts to search for and their terms, some at a time."""
    block, known = [], set()
    for item_id, text in queries.select("item_id", F.col("text").cast("binary")).distinct().toLocalIterator():
        terms = split_terms(bytes(text or b""))
        if block and len(known.union(terms)) > BLOCK_TERMS:
            yield block
            block, known = [], set()
        if terms:
            block.append((item_id, terms))
            known.update(terms)
    if block:
        yield block


def _rank_block(docs: DataFrame, block: list[tuple[object, list[bytes]]], id_type: str, size: int, path: str) -> DataFrame:
    spark = docs.sparkSession
    numbers = {term: k for k, term in enumerate(sorted({term for _, terms in block for term in terms}))}
    (docs.select("doc_id", F.col("text").cast("binary").alias("text"))
     .mapInArrow(_count_terms(numbers), "doc_id long, size long, terms binary, counts binary").where("size > 0").write.parquet(path))
    counted = spark.read.parquet(path)
    n_docs, all_terms = counted.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    held = np.zeros(len(numbers), np.int64)
    for term, n in counted.select("terms").mapInArrow(_documents_with(held.size), "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        held[term] = n
    place = np.empty(held.size, np.int64)
    place[np.argsort(-held, kind="stable")] = np.arange(held.size)
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
    items = []
    for _, terms in block:
        found, times = np.unique([numbers[term] for term in terms], return_counts=True)
        items.append((place[found], weight[found] * times))
    rows = counted.where(F.octet_length("terms") > 0).mapInArrow(
        _search(items, place, n_docs, all_terms, size), "item long, doc_id long, score long")
    ranked = top_k_per_group(rows, ["item"], [F.col("score").desc(), F.col("doc_id").asc_nulls_last()], size, "rank")
    names = spark.createDataFrame([(k, item_id) for k, (item_id, _) in enumerate(block)], f"item long, item_id {id_type}")
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, queries: DataFrame, size: int = BEST) -> DataFrame:
    """The ``size`` best documents for each row of ``queries`` (``item_id``, ``text``).

    A document's score adds up over the searched text's terms, repeats included: rare terms weigh
    more, frequent use in a document counts ever less, and long documents need more of it.  Returns
    ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``; equal scores go by ``doc_id``, without an id last.
    Documents without any of the terms don't appear, nor do null or empty texts on either side.  Rows of
    ``queries`` repeated whole count once; repeated documents count each time.
    """
    spark = docs.sparkSession
    folder = job_dir(spark, "ranked_search")
    id_type = queries.schema["item_id"].dataType.simpleString()
    found = spark.createDataFrame([], f"item_id {id_type}, rank int, doc_id long, score long")
    for number, block in enumerate(_blocks(queries)):
        found = found.unionByName(_rank_block(docs, block, id_type, size, f"{folder}/{number}"))
    return found


def ranked_search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that match each benchmark text best."""
    return rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
