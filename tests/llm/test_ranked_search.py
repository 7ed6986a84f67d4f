import math
import re
from collections import Counter

import pytest

from domusight.llm import ranked_search
from tests.llm.rows import documents, odd_documents, prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(k): chr(k + 32) for k in range(65, 91)})


def slow_ranks(texts, items, size):
    """Score every document for every item."""
    docs = {k: Counter(TERM.findall((t or "").translate(LOWER))) for k, t in texts.items()}
    docs = {k: c for k, c in docs.items() if c}
    n, total = len(docs), sum(c.total() for c in docs.values())
    holding = Counter(term for c in docs.values() for term in c)
    found = set()
    for item, text in items.items():
        scores = []
        for k, c in docs.items():
            m = 75 + 25 * c.total() * n // total
            terms = TERM.findall((text or "").translate(LOWER))
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms)
            if score:
                scores.append((-score, k))
        found |= {(item, rank, k, -score) for rank, (score, k) in enumerate(sorted(scores)[:size], 1)}
    return found


@pytest.mark.parametrize("small", [False, True])
def test_matches_slow_model(spark, monkeypatch, small):
    texts = {k: prose(k % 170, 1 + k % 7) for k in range(400)}
    texts |= {500: None, 501: "", 502: "--- ...", 503: "É\x85\xa0x É漢字", 504: "river10", 505: "River10 river10", 506: prose(3, 900)}
    items = {"a": prose(5, 2), "b": "river10 stone3 the the", "c": None, "d": "...", "e": "é É漢字 x", "f": "absent", "g": prose(900, 6), "h": "market5 market5"}
    queries = spark.createDataFrame([*items.items(), ("a", items["a"])], "item_id string, text string")
    if small:
        # Trees of real size need more documents; blocks hold one text each.
        monkeypatch.setattr(ranked_search, "BLOCK_TERMS", 1)
    found = ranked_search.rank_documents(documents(spark, texts).repartition(3), queries, 20)
    assert {tuple(r) for r in found.collect()} == slow_ranks(texts, items, 20)


def test_trees_leave_out_no_document():
    import numpy as np

    pick = np.random.default_rng(3)
    vectors = []
    for _ in range(1500):
        terms = np.flatnonzero(pick.random(40) < 1 / (2 + np.arange(40) / 4))
        vectors.append((terms, pick.integers(1, 6, terms.size).astype(np.int32)))
    lengths = pick.integers(76, 400, len(vectors))
    tree = ranked_search.DocumentTree(np.arange(len(vectors)), lengths, vectors, 40)
    leaves = sorted(r for r, children in zip(tree.ranges, tree.children) if not children)
    assert leaves[0][0] == 0 and leaves[-1][1] == len(vectors) and all(a[1] == b[0] for a, b in zip(leaves, leaves[1:]))
    for _ in range(50):
        terms, weights = np.flatnonzero(pick.random(40) < 0.2), pick.integers(1, 9000, 40)
        best = []
        tree.search(terms, weights[terms], best, 20)
        counts = np.zeros((len(vectors), 40), np.int64)
        for row, (t, c) in zip(counts, vectors):
            row[t] = c
        scores = ranked_search.saturation(counts[:, terms], lengths[:, None]) @ weights[terms]
        assert sorted(best, reverse=True) == sorted(((int(s), -k) for k, s in enumerate(scores) if s), reverse=True)[:20]


def test_odd_rows(spark):
    docs = odd_documents(spark)
    queries = docs.selectExpr("doc_id AS item_id", "text", "1 AS item", "2 AS rank")
    found = ranked_search.rank_documents(docs, queries).collect()
    assert {r.doc_id for r in found if r.item_id == 6} == {6}
    assert ranked_search.rank_documents(docs.limit(0), queries).count() == 0
    assert ranked_search.rank_documents(docs, queries.limit(0)).count() == 0
