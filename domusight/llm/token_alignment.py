"""Align the tokens of two tokenizers over the same texts, and count which tokens go together.

Both token sequences spell the same bytes.  For each tokenizer a sparse 0/1 matrix holds which
token (row) covers which byte (column), stored by rows (CSR).  The product of one with the other
transposed, computed row by row (Gustavson), links the tokens that share bytes; the same
product of matrices that hold only last bytes links the tokens that end together, and of
matrices that hold groups, those of one group.  A group is the stretch between two places where
both tokenizers start a new token.

Neither tokenizer merges across the space before a word, so each different word is tokenized and
aligned once per task.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domusight.llm.packing import SPLIT_PATTERN
from domusight.session import job_dir
from domusight.sources.tables import read_table

KNOWN_WORDS = 500_000  # aligned words a task remembers
JOINED_WORDS = 1000  # words tokenized in one call
_PIECE_SPACE = "▁"
#: White space other than single spaces and line breaks between words.
_ODD_SPACE = re.compile(r"[^\S \n]|\s\s|^\s|\s$")
_BEFORE_WORD = re.compile(r"(?<=\S)(?= \S)")


class Csr(NamedTuple):
    """A sparse 0/1 matrix: row ``r`` has ones in ``columns[starts[r]:starts[r + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray
    width: int


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers ``start, start + 1, ...`` of each range, one range after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def covers(ends: np.ndarray, width: int) -> Csr:
    """Tokens that follow one another, as rows that hold the bytes before their ends."""
    return Csr(np.concatenate([[0], ends]), np.arange(width), width)


def cells(columns: np.ndarray, width: int) -> Csr:
    """Rows with a single one each."""
    return Csr(np.arange(columns.size + 1), columns, width)


def transpose(matrix: Csr) -> Csr:
    rows = np.repeat(np.arange(matrix.starts.size - 1), np.diff(matrix.starts))
    order = np.argsort(matrix.columns, kind="stable")
    sizes = np.bincount(matrix.columns, minlength=matrix.width)
    return Csr(np.concatenate([[0], np.cumsum(sizes)]), rows[order], matrix.starts.size - 1)


def product(left: Csr, right: Csr) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nonzero cells of ``left`` times ``right``: row, column and value, in order.

    Each one in a row of ``left`` brings in the row of ``right`` that its column names.
    """
    sizes = np.diff(right.starts)[left.columns]
    rows = np.repeat(np.repeat(np.arange(left.starts.size - 1), np.diff(left.starts)), sizes)
    columns = right.columns[_ranges(right.starts[left.columns], sizes)]
    found, value = np.unique(rows * max(right.width, 1) + columns, return_counts=True)
    return found // max(right.width, 1), found % max(right.width, 1), value


def overlaps(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of tokens that share bytes, and how many, given where the tokens of two sequences end."""
    width = int(ends_a[-1]) if ends_a.size else 0
    return product(covers(ends_a, width), transpose(covers(ends_b, width)))


class Alignment(NamedTuple):
    """Tokens of two sequences that end together, as pairs of token numbers, and the group of each token."""

    same_end: tuple[np.ndarray, np.ndarray]
    groups: tuple[np.ndarray, np.ndarray]

    def same_group(self) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of tokens that belong to one group."""
        a, b = self.groups
        width = self.same_end[0].size
        return product(cells(a, width), transpose(cells(b, width)))[:2]


def align(ends_a: np.ndarray, ends_b: np.ndarray) -> Alignment:
    """Align two token sequences over the same bytes, given where their tokens end."""
    width = int(ends_a[-1]) if ends_a.size else 0
    same_end = product(cells(ends_a - 1, width), transpose(cells(ends_b - 1, width)))[:2]
    cuts = ends_a[same_end[0]]
    return Alignment(same_end, (np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)))


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class TokenizerPair:
    """A byte-level tokenizer (JSON file whose ids follow the order of merges) and a piece tokenizer (model file)."""

    def __init__(self, byte_level: str, pieces: str) -> None:
        with open(byte_level, encoding="utf-8") as file:
            loaded = json.load(file)
        special = {token["content"] for token in loaded["added_tokens"]}
        byte_of = _byte_of_character()
        ranks = {bytes(map(byte_of.__getitem__, t)): k for t, k in loaded["model"]["vocab"].items() if t not in special}
        self.a = tiktoken.Encoding("pair", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces)
        self.bytes_a = {k: token for token, k in ranks.items()}
        self.bytes_b = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(k) else piece.replace(_PIECE_SPACE, " ").encode()
            for k, piece in enumerate(map(self.b.id_to_piece, range(len(self.b))))
        ]
        self.sizes_a = np.zeros(max(ranks.values()) + 1, np.int64)
        self.sizes_a[list(self.bytes_a)] = [len(t) for t in self.bytes_a.values()]
        self.sizes_b = np.array([len(t) for t in self.bytes_b])

    def encode(self, text: str) -> tuple[list[int], list[int]] | None:
        """Tokens of a text that starts with a space or line break; None if a tokenizer can't spell it."""
        a = self.a.encode_ordinary(text)
        b = self.b.encode(text.removeprefix(" "))
        if text[:1] == "\n":
            b = b[1:]  # the piece tokenizer always adds a space, here as a token of its own
        spelled_a, spelled_b = b"".join(map(self.bytes_a.__getitem__, a)), b"".join(map(self.bytes_b.__getitem__, b))
        return (a, b) if spelled_a == spelled_b == text.encode() else None


class _Words(dict):
    """Numbers of aligned words, with what texts sum up over them."""

    def __init__(self, pair: TokenizerPair) -> None:
        super().__init__()
        self.pair = pair
        self.reset()

    def reset(self) -> None:
        self.clear()
        self.groups: list[str | None] = []  # None: the tokens don't spell the word
        self.counts = np.zeros((0, 3), np.int64)  # tokens of both kinds and links
        self.links = np.zeros(0, np.uint32)  # links of all words, one word after the other

    def learn(self, words: list[str]) -> None:
        """Tokenize and align words, all at once as one sequence."""
        pair = self.pair
        # Words without white space inside keep their tokens when they follow one another.
        plain = [word for word in words if spelled(word)[1:].split() == [spelled(word)[1:]]]
        waiting = [[word] for word in set(words).difference(plain)] + [plain[k:k + JOINED_WORDS] for k in range(0, len(plain), JOINED_WORDS)]
        words, good, ids_a, ids_b = [], [], [], []
        while waiting:
            part = waiting.pop()
            found = pair.encode("".join(map(spelled, part)))
            if found is None and len(part) > 1:
                waiting += [part[:len(part) // 2], part[len(part) // 2:]]
                continue
            words += part
            good += [found is not None] * len(part)
            if found:
                ids_a += found[0]
                ids_b += found[1]
        ids_a, ids_b = np.array(ids_a, np.int64), np.array(ids_b, np.int64)
        ends_a, ends_b = np.cumsum(pair.sizes_a[ids_a]), np.cumsum(pair.sizes_b[ids_b])
        found = align(ends_a, ends_b)
        cuts = ends_a[found.same_end[0]]
        ends = np.cumsum([len(spelled(word).encode()) if ok else 0 for word, ok in zip(words, good)])
        counts = np.stack([np.diff(np.searchsorted(places, ends, "right"), prepend=0) for places in (ends_a, ends_b, cuts)], 1)
        codes = ids_a[found.same_end[0]] << 15 | ids_b[found.same_end[1]]
        sides = []
        for ids, groups in zip((ids_a, ids_b), found.groups):
            texts, firsts = list(map(str, ids.tolist())), np.flatnonzero(np.diff(groups, prepend=-1)).tolist()
            sides.append([texts[p] if q == p + 1 else ",".join(texts[p:q]) for p, q in zip(firsts, [*firsts[1:], len(texts)])])
        both = list(map("|".join, zip(*sides)))
        stops = np.cumsum(counts[:, 2]).tolist()
        self.update(zip(words, range(len(self.groups), len(self.groups) + len(words))))
        self.groups += [";".join(both[p:q]) if ok else None for p, q, ok in zip([0, *stops], stops, good)]
        self.counts = np.concatenate([self.counts, counts])
        self.links = np.concatenate([self.links, codes.astype(np.uint32)])


def spelled(word: str) -> str:
    """A part as it stands in the text: those that don't start with a space or line break follow a space."""
    return word if word[:1] in (" ", "\n") and word else " " + word


def split_words(text: str) -> list[str]:
    """The parts of a space and the text that both tokenizers treat on their own (see ``spelled``)."""
    if not _ODD_SPACE.search(text):
        return text.replace("\n", " \n").split(" ")
    return [part if part[1:2] in (" ", "\n") else part[1:] for part in _BEFORE_WORD.split(" " + text)]


_TOKENS = pa.schema([("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()),
                     ("groups_sha256", pa.string()), ("links", pa.binary())])


def _align_texts(byte_level: str, pieces: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Words(TokenizerPair(byte_level, pieces))
        for batch in batches:
            for start in range(0, batch.num_rows, 500):  # bounds the words held at once
                part = batch.slice(start, 500)
                texts = part.column(1).to_pylist()
                words = [split_words(text) if text else [] for text in texts]
                if len(known) > KNOWN_WORDS:
                    known.reset()
                new = {word for held in words for word in held if word not in known}
                if new:
                    known.learn(list(new))
                first = np.cumsum(known.counts[:, 2]) - known.counts[:, 2]
                columns: list[list] = [[] for _ in _TOKENS]
                for held in words:
                    numbers = [known[word] for word in held]
                    groups = [known.groups[k] for k in numbers]
                    if not held or None in groups:
                        row = 0, 0, 0, 0, "", b""
                    else:
                        at = np.array(numbers)
                        n_a, n_b, n_links = known.counts[at].sum(0).tolist()
                        links = known.links[_ranges(first[at], known.counts[at, 2])]
                        row = n_a, n_b, n_links, n_links, hashlib.sha256(";".join(groups).encode()).hexdigest(), links.tobytes()
                    for column, value in zip(columns, row):
                        column.append(value)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(c, t) for c, t in zip(columns, _TOKENS.types))], [part.schema.names[0], *_TOKENS.names])

    return run


def _count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codes, counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)
    for batch in batches:
        new, times = np.unique(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint32), return_counts=True)
        codes, place = np.unique(np.concatenate([codes, new]), return_inverse=True)
        counts = np.bincount(place, np.concatenate([counts, times])).astype(np.int64) if codes.size else counts
    yield pa.RecordBatch.from_arrays([pa.array(codes.astype(np.int64)), pa.array(counts)], ["link", "count"])


def _score_links(codes: np.ndarray, counts: np.ndarray, best: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_best, total = [], []
            for links in batch.column(batch.num_columns - 1):
                at = np.searchsorted(codes, np.frombuffer(links.as_py(), np.uint32))
                n_best.append(int(best[at].sum()))
                total.append(int(counts[at].sum()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(n_best, pa.int64()), pa.array(total, pa.int64())],
                                             [*batch.schema.names[:-1], "n_best", "count_sum"])

    return run


def token_links(aligned: DataFrame) -> DataFrame:
    """How often each pair of tokens ends together: ``token_a``, ``token_b``, ``count`` and whether no other
    ``token_a`` ends with this ``token_b`` more often (``best``)."""
    counts = aligned.select("links").mapInArrow(_count_links, "link long, count long").groupBy("link").agg(F.sum("count").alias("count"))
    pairs = counts.select(F.shiftright("link", 15).alias("token_a"), F.col("link").bitwiseAND(2**15 - 1).alias("token_b"), "count")
    most = pairs.groupBy("token_b").agg(F.max("count").alias("most"))
    return pairs.join(most, "token_b").select("token_a", "token_b", "count", (F.col("count") == F.col("most")).alias("best"))


def align_tokens(docs: DataFrame, byte_level: str | None = None, pieces: str | None = None) -> DataFrame:
    """Each document's tokens under both tokenizers and how they go together.

    The tokens are those of a space and the text.  Returns ``doc_id``; ``n_a``, ``n_b``, the tokens of the
    byte-level and the piece tokenizer; ``n_groups``; ``n_links``, pairs that end together; ``n_best`` of
    them, whose pair is the most frequent of its piece in all documents; ``count_sum``, how often their pairs
    occur in all documents; and ``groups_sha256``, a digest of all groups (``a1,a2|b1;a3|b2,b3``).  Null and
    empty texts, and texts that a tokenizer can't spell, have no tokens: zeros and an empty digest.  Repeated
    rows count each time.

    ``byte_level`` (JSON) and ``pieces`` (model) are files that every executor can read, by default those in
    the folder that ``TOKENIZER_DIR`` names.
    """
    byte_level = byte_level or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pieces or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    spark = docs.sparkSession
    kind = docs.schema["doc_id"].dataType.simpleString()
    path = f"{job_dir(spark, 'token_alignment')}/aligned"
    docs.select("doc_id", "text").mapInArrow(
        _align_texts(byte_level, pieces),
        f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links binary",
    ).write.option("compression", "zstd").parquet(path)
    aligned = spark.read.parquet(path)
    # Of two tokens that end together, the shorter ends the longer: there are fewer pairs than
    # bytes in both vocabularies, however many documents.
    table = token_links(aligned).select((F.shiftleft("token_a", 15) + F.col("token_b")).alias("link"), "count", "best").toArrow().sort_by("link")
    codes, counts, best = (table[name].to_numpy() for name in ("link", "count", "best"))
    return aligned.mapInArrow(
        _score_links(codes.astype(np.uint32), counts, best),
        f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long",
    )


def token_alignment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of both vocabularies go together in each document."""
    found = align_tokens(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
