import random

import numpy as np
import pytest
import xxhash

from domusight.llm import simhash
from tests.llm.rows import documents, odd_documents, prose


def slow_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def slow_groups(points, max_bits):
    group = {p: p for p in points}
    changed = True
    while changed:
        changed = False
        for a in points:
            for b in points:
                if (a ^ b).bit_count() <= max_bits and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


def near_points(seed):
    """Random points with chains and dense balls of near ones around some of them."""
    pick = random.Random(seed)
    points = {pick.getrandbits(64) for _ in range(60)} | {0, 1, 3, 2**64 - 1}
    for centre in list(points)[:8]:
        at = centre
        for _ in range(12):
            at ^= 1 << pick.randrange(64)
            points |= {at, centre ^ (1 << pick.randrange(64))}
    return sorted(points)


@pytest.mark.parametrize("tile_rows", [1, 3, 20_000])
def test_tiles_connect_what_all_pairs_connect(spark, tile_rows):
    points = near_points(tile_rows)
    signed = np.array(points, np.uint64).view(np.int64).tolist()
    links = simhash.links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), 2, tile_rows).collect()
    group = {p: p for p in points}

    def root(p):
        while group[p] != p:
            p = group[p]
        return p

    for a, b in links:
        a, b = a % 2**64, b % 2**64
        assert a in group and b in group
        low, high = sorted((root(a), root(b)))
        group[high] = low
    assert {p: root(p) for p in points} == slow_groups(points, 2)


def test_groups_match_slow_model(spark):
    texts = {k: prose(k % 9, 12) + (" Added." if k % 2 else "") for k in range(30)} | {40: None, 41: "", 42: "A b", 43: "a B"}
    prints = {k: slow_fingerprint(t) for k, t in texts.items()}
    groups = slow_groups(sorted(set(prints.values())), 2)
    found = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    for k, p in prints.items():
        assert found[k].fingerprint % 2**64 == p
        assert found[k].component_id == min(i for i, q in prints.items() if groups[q] == groups[p])


def test_one_of_each_group_stays(spark):
    texts = {k: prose(k % 3) for k in range(9, 0, -1)}
    kept = simhash.one_per_group(documents(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3]


def test_odd_rows(spark):
    docs = odd_documents(spark)
    assert simhash.near_duplicates(docs).count() == docs.count()
    kept = simhash.one_per_group(docs)
    assert kept.columns == docs.columns
    # Texts without words are one group; the row repeated whole leaves one.
    assert sorted((r.doc_id or 0, r.text is None) for r in kept.collect()) == [
        (0, False), (1, True), (4, False), (4, False), (5, False), (6, False), (7, False)]
    assert simhash.one_per_group(docs.limit(0)).collect() == []
