"""Find benchmark passages in training documents by Wu-Manber search over words.

All benchmark items are cut into windows of 13 words, the search patterns.  A
text is read from window end to window end: the last two words there (the block)
look up how far the search may jump without missing a pattern, which is
the whole window for blocks that no pattern holds.  Where the jump is zero, the
patterns that end in this block and start with the window's first block are
compared word by word.  Items shorter than a window are patterns of their own length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from domusight.llm.common import add_from_text, free_name
from domusight.session import materialize
from domusight.sources.tables import read_table

WINDOW_WORDS = 13
MIN_HIT_SHARE = 0.05
BLOCK_WORDS = 2_000_000  # benchmark words searched for in one pass, which bounds what tasks receive

#: Bytes of words: letters in lower case, digits and everything beyond ASCII; the rest separates.
_FOLD = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))

FOUND = StructType([
    StructField("n_words", LongType()),
    StructField("n_hit", LongType()),
    StructField("spans", ArrayType(ArrayType(LongType()))),
    StructField("items", ArrayType(StringType())),
])


def split_words(text: bytes | None) -> list[bytes]:
    """The words of a text: runs of ASCII letters (in lower case), ASCII digits and characters beyond ASCII."""
    return (text or b"").translate(_FOLD).split()


class Patterns:
    """Shift table and suffix buckets for patterns of one length."""

    def __init__(self, size: int) -> None:
        self.size = size
        self.block = min(2, size)
        self.longest = size - self.block + 1
        self.shift: dict[tuple, int] = {}
        self.buckets: dict[tuple, dict[tuple, set[str | None]]] = defaultdict(lambda: defaultdict(set))

    def add(self, words: tuple[bytes, ...], item: str | None) -> None:
        for end in range(self.block, self.size + 1):
            block = words[end - self.block:end]
            self.shift[block] = min(self.shift.get(block, self.longest), self.size - end)
        self.buckets[words[-self.block:] + words[:self.block]][words].add(item)

    def search(self, words: list[bytes]) -> Iterator[tuple[int, set[str | None]]]:
        """Start and items of each occurrence, in text order."""
        size, block, longest, jump = self.size, self.block, self.longest, self.shift.get
        end = size
        while end <= len(words):
            last = tuple(words[end - block:end])
            step = jump(last, longest)
            if not step:
                start, step = end - size, 1
                same = self.buckets.get(last + tuple(words[start:start + block]))
                items = same and same.get(tuple(words[start:end]))
                if items:
                    yield start, items
            end += step


def build_patterns(items: Iterable[tuple[str | None, list[bytes]]], window: int = WINDOW_WORDS) -> list[Patterns]:
    """Search tables of all windows of the items, one for each pattern length."""
    tables: dict[int, Patterns] = {}
    for item, words in items:
        size = min(window, len(words))
        if size:
            table = tables.setdefault(size, Patterns(size))
            for start in range(len(words) - size + 1):
                table.add(tuple(words[start:start + size]), item)
    return list(tables.values())


def _searcher(shared) -> Callable[[], Callable[[bytes | None], dict]]:
    def make() -> Callable[[bytes | None], dict]:
        tables = build_patterns(*shared.value)

        def search(text: bytes | None) -> dict:
            words = split_words(text)
            found = sorted((start, start + t.size, items) for t in tables for start, items in t.search(words))
            spans: list[list[int]] = []
            for start, end, _ in found:
                if spans and start <= spans[-1][1]:
                    spans[-1][1] = max(end, spans[-1][1])
                else:
                    spans.append([start, end])
            return {
                "n_words": len(words), "n_hit": sum(e - s for s, e in spans), "spans": spans,
                "items": sorted(set().union(*(items for *_, items in found)) - {None}),
            }

        return search

    return make


def _blocks(benchmark: DataFrame, block_words: int) -> Iterator[list[tuple[str | None, list[bytes]]]]:
    held, size = [], 0
    rows = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary"))
    for item, text in rows.toLocalIterator():
        words = split_words(bytes(text) if text is not None else None)
        if held and size + len(words) > block_words:
            yield held
            held, size = [], 0
        held.append((item, words))
        size += len(words)
    yield held


def _union(a: Column, b: Column) -> Column:
    """Spans of two searches merged into spans that don't touch."""
    def put(merged: Column, span: Column) -> Column:
        last = F.element_at(merged, -1)
        joined = F.array(last[0], F.greatest(last[1], span[1]))
        touches = (F.size(merged) > 0) & (span[0] <= F.try_element_at(merged, F.lit(-1))[1])
        return F.when(touches, F.concat(F.slice(merged, 1, F.size(merged) - 1), F.array(joined))).otherwise(
            F.concat(merged, F.array(span)))

    return F.aggregate(F.array_sort(F.concat(a, b)), F.array().cast("array<array<bigint>>"), put)


def search_benchmark(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, name: str = "found",
    keep_text: bool = True, block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Add a struct ``name`` with what each whole text holds of the benchmark items.

    ``n_words`` counts the text's words, ``n_hit`` those inside an occurrence, ``spans``
    lists the merged occurrences as word positions (end exclusive), ``items`` the
    item ids as sorted text.  Null and empty texts hold nothing.  Items without an id
    count as hits but add none to ``items``; those without words are not searched for.  A benchmark of over ``block_words`` is searched
    for in several passes, whose findings are merged.
    """
    spark = docs.sparkSession
    blocks = _blocks(benchmark, block_words)
    block, found = next(blocks), docs
    while block is not None:
        following = next(blocks, None)
        shared = spark.sparkContext.broadcast((block, window))
        first = found is docs
        new = name if first else free_name(found, "next_found")
        found = add_from_text(found, _searcher(shared), StructField(new, FOUND), keep_text=keep_text or following is not None)
        if not first:
            spans = _union(F.col(name)["spans"], F.col(new)["spans"])
            merged = F.struct(
                F.col(name)["n_words"].alias("n_words"),
                F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0]).alias("n_hit"),
                spans.alias("spans"),
                F.array_sort(F.array_union(F.col(name)["items"], F.col(new)["items"])).alias("items"),
            )
            found = found.withColumn(name, merged).drop(new)
        if following is not None:
            found = materialize(found)
            shared.destroy()  # tasks and the driver hold one block at a time
        block = following
    return found


def is_contaminated(found: Column, min_share: float = MIN_HIT_SHARE) -> Column:
    """Whether benchmark passages make up at least ``min_share`` of a text's words."""
    return (found["n_hit"] > 0) & (found["n_hit"] >= F.lit(min_share).cast("decimal(9,6)") * found["n_words"])


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that benchmark passages don't contaminate, unchanged."""
    name = free_name(docs, "found")
    return search_benchmark(docs, benchmark, name=name).where(~is_contaminated(F.col(name))).select(*docs.columns)


def benchmark_hits_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark contamination of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = search_benchmark(docs, read_table(spark, tables_dir, "benchmark"), keep_text=False)
    return found.select(
        "doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"), is_contaminated(F.col("found")).alias("contaminated"),
    )
