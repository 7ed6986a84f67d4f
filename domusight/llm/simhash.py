"""Near-duplicate documents by SimHash, compared exactly in tiles.

A document's 64-bit fingerprint keeps, for each bit, the majority among the
hashes of its word shingles, so texts that differ in a few words differ in a few
bits.  Equal fingerprints are merged first; the distinct ones are dealt into tiles
by the population counts of four 16-bit quarters.  A differing bit changes one
count by one, so two fingerprints within ``max_bits`` can only lie in tiles whose
counts differ by ``max_bits`` in total: all other pairs of tiles are skipped.
Within a pair of tiles every fingerprint is compared with every other by numpy
exclusive-or and bit counts.  No candidate is dropped, so the links are exact.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from domusight.llm.common import add_from_text, free_name, row_key
from domusight.operators.components import connected_components
from domusight.session import materialize
from domusight.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
TILE_ROWS = 20_000  # fingerprints of one tile compared in one task
_QUARTERS = 4
_BASE = 64  # digits of a tile number; a quarter's count is 0 to 16


def _fingerprinter(shingle_words: int) -> Callable[[], Callable[[bytes | None], int]]:
    def make() -> Callable[[bytes | None], int]:
        def fingerprint(text: bytes | None) -> int:
            words = (text or b"").lower().split()
            if not words:
                return 0
            size = min(shingle_words, len(words))
            total = len(words) - size + 1
            ones = np.zeros(64, np.int64)
            for start in range(0, total, 65_536):  # bounded memory for very long texts
                part = words[start:min(start + 65_536, total) + size - 1]
                shingles = map(b" ".join, zip(*(part[k:] for k in range(size))))
                hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), "<u8")
                ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
            return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])

        return fingerprint

    return make


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, name: str = "fingerprint") -> DataFrame:
    """Replace the column ``text`` by the SimHash of the whole text, a 64-bit integer.

    Words are runs of characters other than ASCII white space, with A-Z in lower
    case.  A text of fewer words than a shingle is one shingle; without words
    (null, empty) the fingerprint is zero.
    """
    return add_from_text(docs, _fingerprinter(shingle_words), StructField(name, LongType()), keep_text=False)


def _forest(points: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join ``points`` as all pairs within ``max_bits`` would: one per point, to the first of its group."""
    members, roots = [], []
    left = points
    while left.size:
        root, edge, left = left[0], left[:1], left[1:]
        while edge.size and left.size:
            near = (np.bitwise_count(edge[:256, None] ^ left) <= max_bits).any(0)
            found = left[near]
            members.append(found)
            roots.append(np.full(found.size, root))
            edge, left = np.concatenate([edge[256:], found]), left[~near]
    none = np.zeros(0, np.uint64)
    return np.concatenate([none, *members]), np.concatenate([none, *roots])


def _compare(max_bits: int) -> Callable[[pa.Table], pa.Table]:
    def compare(tile: pa.Table) -> pa.Table:
        points = tile["fingerprint"].to_numpy().view(np.uint64)
        own = points[tile["home"].to_numpy()]
        linked = np.zeros(points.size, bool)
        step = max(1, 2_000_000 // points.size)
        for start in range(0, own.size, step):
            near = np.bitwise_count(own[start:start + step, None] ^ points) <= max_bits
            linked |= near[near.sum(1) > 1].any(0)  # each point is near itself
        a, b = _forest(points[linked], max_bits)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    return compare


def links(distinct: DataFrame, max_bits: int = MAX_BITS, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints that connect exactly what all pairs within ``max_bits`` connect.

    Each fingerprint goes to its own tile and to the half of the neighbouring
    tiles that come after it.  A tile of over ``tile_rows`` is dealt into parts, each
    compared with itself and with the rest of the tile.
    """
    quarter = [F.bit_count(F.shiftrightunsigned("fingerprint", 16 * k).bitwiseAND(0xFFFF)) for k in range(_QUARTERS)]
    own = sum((count.cast("long") * _BASE**k for k, count in enumerate(quarter)), F.lit(0))
    steps = sorted(
        sum(d * _BASE**k for k, d in enumerate(move))
        for move in product(range(-max_bits, max_bits + 1), repeat=_QUARTERS)
        if sum(map(abs, move)) <= max_bits
    )
    homes = distinct.select("fingerprint", own.alias("own"))
    # At most 17^4 tiles exist, whatever the number of documents.
    tiles = homes.groupBy(F.col("own").alias("tile")).agg(F.ceil(F.count("*") / tile_rows).cast("int").alias("parts"))
    placed = (
        homes.select("fingerprint", "own", F.explode(F.array(*[F.col("own") + s for s in steps if s >= 0])).alias("tile"))
        .join(F.broadcast(tiles), "tile")
        .withColumn("mine", F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int"))
        .withColumn("first", F.when(F.col("tile") == F.col("own"), F.col("mine")).otherwise(0))
        .select("fingerprint", "tile", "mine", "own", F.explode(F.sequence("first", F.col("parts") - 1)).alias("part"))
        .withColumn("home", (F.col("tile") == F.col("own")) & (F.col("part") == F.col("mine")))
    )
    return (
        placed.select("tile", "part", "fingerprint", "home")
        .groupBy("tile", "part").applyInArrow(_compare(max_bits), "a long, b long")
    )


def _with_groups(marked: DataFrame, max_bits: int) -> DataFrame:
    """Add ``component``, the same for all fingerprints that links connect."""
    nodes = marked.select("fingerprint").distinct()
    groups = connected_components(nodes.withColumnRenamed("fingerprint", "node"), links(nodes, max_bits))
    return marked.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Each document with its fingerprint and the smallest ``doc_id`` its chain of near-duplicates reaches.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (64-bit integer) and
    ``component_id``.  Texts without words are near-duplicates of one another.
    A row without an id belongs to a group but names none.
    """
    marked = _with_groups(materialize(fingerprints(docs.select("doc_id", "text"), shingle_words)), max_bits)
    smallest = marked.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return marked.join(smallest, "component").select("doc_id", "fingerprint", "component_id")


def one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents without their near-duplicates: of each group the row with the smallest id stays.

    Rows with an id come before those without one; rows repeated whole leave one.
    """
    keyed = docs.select("doc_id", "text", row_key().alias("key"))
    marked = _with_groups(materialize(fingerprints(keyed, shingle_words)), max_bits)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "key"))
    stay = marked.groupBy("component").agg(first.alias("first")).select("first.key").distinct()
    key = free_name(docs, "key")
    return (
        docs.withColumn(key, row_key()).join(stay.withColumnRenamed("key", key), key, "left_semi")
        .dropDuplicates([key]).select(*docs.columns)
    )


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups over all documents, fingerprints as 16 hexadecimal digits."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
