import random
from itertools import combinations

import pytest

from domusight.llm import packing
from tests.llm.rows import documents, odd_documents, prose


def padding(sizes, lengths, counts):
    return sum(c * (min(s for s in sizes if s >= n) - n) for n, c in zip(lengths, counts))


@pytest.mark.parametrize("buckets", [1, 2, 3, 9])
def test_buckets_are_optimal(buckets):
    lengths, counts = [1, 2, 5, 9, 10, 17, 30], [4, 9, 1, 3, 8, 2, 1]
    tried = [(*c, 30) for c in combinations(lengths[:-1], min(buckets, len(lengths)) - 1)]
    chosen = packing.optimal_buckets(lengths, counts, buckets)
    assert padding(chosen, lengths, counts) == min(padding(t, lengths, counts) for t in tried)
    assert len(chosen) <= buckets and chosen == sorted(set(chosen))
    assert packing.optimal_buckets([], [], buckets) == []


def test_every_token_has_one_place(spark):
    sizes = {k: (k * 37) % 150 for k in range(400)}
    lengths = spark.createDataFrame(list(sizes.items()), "doc_id long, n_tokens long")
    plan = packing.plan_batches(lengths, max_tokens=60, buckets=4, batch_tokens=240, shard_rows=30).collect()
    seen = {}
    for r in plan:
        seen.setdefault(r.doc_id, []).extend(range(r.first_token, r.first_token + r.n_tokens))
        assert r.n_tokens <= r.padded_tokens
    assert {k: sorted(v) for k, v in seen.items()} == {k: list(range(n)) for k, n in sizes.items() if n}
    batches = {}
    for r in plan:
        batches.setdefault((r.padded_tokens, r.batch), []).append(r.place)
    assert all(sorted(places) == list(range(len(places))) for places in batches.values())
    assert all(size * len(places) <= 240 for (size, _), places in batches.items())
    for size in {s for s, _ in batches}:
        full = 240 // size
        assert sum(len(p) < full for (s, _), p in batches.items() if s == size) <= 1


def test_token_counts_match_the_tokenizer(spark):
    encoding = packing.load_encoding(packing.default_vocabulary())
    pick = random.Random(3)
    pieces = ["it's", "we'll.", "12,5%", "é漢", " ", "  ", "\n", "\t", "\u00a0", "\x1c", "word", "Next", "!!", "\U0001f600"]
    texts = {k: "".join(pick.choice(pieces) + pick.choice(["", " ", "\n"]) for _ in range(k % 12)) for k in range(400)}
    texts |= {1000: prose(1), 1001: None, 1002: " " * 40, 1003: "one two\nthree"}
    found = {r.doc_id: r.n_tokens for r in packing.count_tokens(documents(spark, texts)).collect()}
    assert found == {k: len(encoding.encode_ordinary(t or "")) for k, t in texts.items()}


def test_odd_rows(spark):
    docs = odd_documents(spark)
    plan = packing.pack_documents(docs)
    assert {r.doc_id for r in plan.collect()} == {None, 3, 4, 5, 6, 7}
    assert plan.where("doc_id = 4").count() == 3
    assert packing.pack_documents(docs.limit(0)).count() == 0
