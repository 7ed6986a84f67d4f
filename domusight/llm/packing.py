"""Plan training batches: optimal length buckets, then batches within a token budget.

Texts longer than ``max_tokens`` are cut into pieces of that length and a rest.  The
histogram of piece lengths over the whole corpus has at most ``max_tokens`` bars, so
it fits the driver, where dynamic programming picks the bucket lengths that need the
least padding.  Pieces of a bucket are padded to the same length; each batch takes as
many of them as the token budget holds.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable

import numpy as np
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField
from pyspark.sql.window import Window

from domusight.llm.common import add_from_text, free_name
from domusight.session import materialize
from domusight.sources.tables import read_table

MAX_TOKENS = 4096
BUCKETS = 16
BATCH_TOKENS = 65_536
SHARD_ROWS = 20_000  # pieces numbered in one task

#: How the byte-level vocabularies split a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_vocabulary() -> str:
    """Rank file of the byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class _Counts(dict):
    """Token counts of text parts that follow ``before``; parts seen before are looked up."""

    def __init__(self, encoding: tiktoken.Encoding, before: str = "") -> None:
        super().__init__()
        self.encoding, self.before = encoding, before

    def __missing__(self, part: str) -> int:
        if len(self) > 500_000:
            self.clear()
        self[part] = count = len(self.encoding.encode_ordinary(self.before + part))
        return count


def load_encoding(vocabulary: str) -> tiktoken.Encoding:
    """The tokenizer of a rank file."""
    with open(vocabulary, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def _counter(vocabulary: str) -> Callable[[], Callable[[bytes | None], int]]:
    def make() -> Callable[[bytes | None], int]:
        encoding = load_encoding(vocabulary)
        parts, spaced = _Counts(encoding), _Counts(encoding, " ")

        def count(data: bytes | None) -> int:
            text = (data or b"").decode("utf-8", "replace")
            # Words split by single spaces and line breaks are tokenized one by one; in
            # other white space, tokens can reach across it.
            breaks = text.count("\n")
            runs = any(pair in text for pair in ("  ", " \n", "\n ", "\n\n"))
            if runs or len(text.split()) != text.count(" ") + breaks + 1:
                return len(encoding.encode_ordinary(text))
            total = breaks * parts["\n"]
            for line in text.split("\n"):
                first, *rest = line.split(" ")
                total += parts[first] + sum(map(spaced.__getitem__, rest))
            return total

        return count

    return make


def count_tokens(docs: DataFrame, vocabulary: str | None = None, name: str = "n_tokens") -> DataFrame:
    """Replace the column ``text`` by its number of tokens, zero for null and empty texts.

    ``vocabulary`` is the path of a tiktoken rank file that every executor can read.
    """
    return add_from_text(docs, _counter(vocabulary or default_vocabulary()), StructField(name, LongType()), keep_text=False)


def optimal_buckets(lengths: list[int], counts: list[int], buckets: int = BUCKETS) -> list[int]:
    """Bucket lengths, ascending, that pad the given pieces with the fewest tokens.

    ``counts[i]`` pieces have ``lengths[i]`` tokens (ascending); each is padded to the
    next bucket length.  ``waste[j]`` is the least padding of the first ``j`` lengths
    with the buckets so far; each round adds one bucket.
    """
    size = np.array([0, *lengths], float)
    rows = np.cumsum([0, *counts]).astype(float)
    tokens = np.cumsum([0, *(n * c for n, c in zip(lengths, counts))]).astype(float)
    waste = np.where(np.arange(size.size) == 0, 0.0, np.inf)
    cuts = []
    for _ in range(min(buckets, len(lengths))):
        best, cut = waste.copy(), np.zeros(size.size, int)
        for j in range(1, size.size):
            padded = waste[:j] + size[j] * (rows[j] - rows[:j]) - (tokens[j] - tokens[:j])
            cut[j] = padded.argmin()
            best[j] = padded[cut[j]]
        cuts.append(cut)
        waste = best
    chosen, j = [], len(lengths)
    for cut in reversed(cuts):
        if j:
            chosen.append(int(size[j]))
            j = cut[j]
    return chosen[::-1]


def plan_batches(
    lengths: DataFrame, max_tokens: int = MAX_TOKENS, buckets: int = BUCKETS,
    batch_tokens: int = BATCH_TOKENS, shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Assign every token of the documents to a place in a training batch.

    ``lengths`` has ``doc_id`` and ``n_tokens``.  Returns a row per piece: ``doc_id``,
    ``piece`` (from 0), ``first_token``, ``n_tokens``, ``padded_tokens`` (the bucket's
    length), ``batch`` (text, unique over all buckets) and ``place`` in the batch.  Only
    the last batch of a bucket can be short.  Documents without tokens get no
    place; repeated rows and rows without an id get one each.
    """
    pieces = F.floor((F.col("n_tokens") - 1) / max_tokens).cast("long")
    cut = (
        lengths.where(F.col("n_tokens") > 0)
        .select("doc_id", F.col("n_tokens").alias("total"), F.explode(F.sequence(F.lit(0).cast("long"), pieces)).alias("piece"))
        .select("doc_id", "piece", (F.col("piece") * max_tokens).alias("first_token"),
                F.least(F.lit(max_tokens), F.col("total") - F.col("piece") * max_tokens).alias("n_tokens"))
    )
    bars = sorted((r["n_tokens"], r["count"]) for r in cut.groupBy("n_tokens").count().collect())
    sizes = optimal_buckets([n for n, _ in bars], [c for _, c in bars], buckets)
    shards = 1 + sum(c for _, c in bars) // shard_rows
    bucket = F.array_min(F.filter(F.array(*map(F.lit, sizes or [max_tokens])), lambda size: size >= F.col("n_tokens")))
    dealt = cut.withColumn("padded_tokens", bucket.cast("long")).withColumn(
        "shard", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shards)))
    # Places are numbered inside shards; a bucket's shards follow one another.
    counts = dealt.groupBy("padded_tokens", "shard").count()
    before = Window.partitionBy("padded_tokens").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("padded_tokens", "shard", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("padded_tokens", "shard").orderBy("doc_id", "piece")
    number = F.col("offset") + F.row_number().over(inside) - 1
    rows = F.floor(F.lit(batch_tokens) / F.col("padded_tokens"))
    return (
        dealt.join(offsets, ["padded_tokens", "shard"])
        .withColumn("number", number).withColumn("rows", F.greatest(rows, F.lit(1)))
        .select("doc_id", "piece", "first_token", "n_tokens", "padded_tokens",
                F.concat_ws("-", "padded_tokens", F.floor(F.col("number") / F.col("rows"))).alias("batch"),
                F.pmod("number", "rows").alias("place"))
    )


def pack_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Count the tokens of whole documents and plan their batches."""
    name = free_name(docs.select("doc_id", "text"), "n_tokens")
    return plan_batches(materialize(count_tokens(docs.select("doc_id", "text"), vocabulary, name)))


def packing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch plan of all documents."""
    return pack_documents(read_table(spark, tables_dir, "documents"))
