"""Neighbours in sorted order and the reports built on them, against plain models."""

import random

from pyspark.sql import functions as F

from domusight.operators.nearest import with_marked_neighbours, with_near_rows
from domusight.plans import matching
from tests.ads import ads


def test_marked_neighbours_cross_slices(spark):
    pick = random.Random(1)
    # One key holds most rows, so it spans many slices, some of them without any mark.
    rows = sorted({(pick.choice("aaaaaaab"), pick.randrange(2000)) for _ in range(700)})
    marks = {row: f"m{row[1]}" if row[1] % 2000 < 60 or row[1] > 1900 else None for row in rows}
    df = spark.createDataFrame([(*row, marks[row]) for row in rows], "k string, v int, m string")
    for r in with_marked_neighbours(df, ["k"], "v", "m", buckets=9).collect():
        held = [v for k, v in rows if k == r.k and marks[k, v]]
        before, after = max((v for v in held if v < r.v), default=None), min((v for v in held if v > r.v), default=None)
        assert (r.before and r.before.v, r.after and r.after.v) == (before, after)


def test_near_rows_cross_blocks(spark):
    rows = [("a", v * v % 1009) for v in range(300)] + [("b", 5), ("b", 6)]
    rows = sorted(set(rows))
    df = spark.createDataFrame(rows, "k string, v int")
    for r in with_near_rows(df, ["k"], "v", ["v"], 4, "near", block_rows=7).collect():
        held = [v for k, v in rows if k == r.k]
        at = held.index(r.v)
        assert [x.v for x in r.near] == held[max(0, at - 4):at + 5]


def test_comparables_with_equal_areas(spark):
    # Half of the listings have one of two areas: ties go by fingerprint.
    rows = [{"ad_id": n, "listing_fingerprint": f"f{n:03}", "area": float(50 + n % 2 if n < 40 else n), "price": 100 + n} for n in range(80)]
    found = matching.comparable_listings(ads(spark, rows), 3).collect()
    areas = {r["listing_fingerprint"]: r["area"] for r in rows}
    want = {(fp, n): other for fp in areas for n, other in enumerate(
        sorted(areas.keys() - {fp}, key=lambda o: (abs(areas[o] - areas[fp]), o))[:3], 1)}
    assert {(r.listing_fingerprint, r.position): r.comparable_fingerprint for r in found} == want


def test_recovery_without_prices(spark):
    place = {"locality_clean": "L", "bedrooms": 2, "area": 50.4}
    rows = [
        {"ad_id": 1, "listing_fingerprint": "b", "price": None}, {"ad_id": 2, "listing_fingerprint": "a", "price": None},
        {"ad_id": 3, "listing_fingerprint": "d", "price": 100}, {"ad_id": 4, "listing_fingerprint": "c", "price": 300},
        {"ad_id": 5, "price": None}, {"ad_id": 6, "price": 200}, {"ad_id": 7, "price": 199}, {"ad_id": 8, "price": 5, "locality_clean": None},
        {"ad_id": 9, "price": 5, "area": float("nan")}, {"ad_id": 10, "price": 5, "locality_clean": "M"},
    ]
    found = matching.fingerprint_recovery(ads(spark, [place | r for r in rows]))
    assert {tuple(r) for r in found.collect()} == {(5, "a", 4), (6, "c", 4), (7, "d", 4), (8, None, 0), (9, None, 0), (10, None, 0)}


def test_twins_choose_the_closest_price(spark):
    rows = [("f1", "Big house, 5 rooms", 100), ("f2", "5 rooms: big HOUSE", 300), ("f3", "house big 5 rooms", 190), ("f4", "house big 5 rooms", None),
            ("f5", "Big house 5 rooms garden", 290), ("f6", "nothing like it", 1), ("f7", "...", 1), ("f8", "!", 1)]
    found = matching.likely_duplicate_listings(ads(spark, [
        {"ad_id": n, "listing_fingerprint": fp, "title": title, "price": price} for n, (fp, title, price) in enumerate(rows)]))
    assert {tuple(r)[1:] for r in found.collect()} == {("f1", "f3", 1.0), ("f2", "f3", 1.0), ("f3", "f1", 1.0), ("f4", "f1", 1.0), ("f5", "f2", 0.8)}


def test_similar_sets_equal_all_pairs(spark):
    pick = random.Random(4)
    sets = sorted({" ".join(sorted(pick.sample("abcdefghij", pick.randrange(1, 9)))) for _ in range(150)})
    df = spark.createDataFrame([("house", "X", s) for s in sets], "property_type string, commune_clean string, words string")
    found = {(r.words, r.partner): r.similarity for r in matching.similar_sets(df, df).collect()}
    alike = {(a, b): len(set(a.split()) & set(b.split())) / len(set(a.split()) | set(b.split())) for a in sets for b in sets if a != b}
    best = {a: max(s for (x, _), s in alike.items() if x == a) for a in sets}
    assert found == {(a, b): s for (a, b), s in alike.items() if s >= 0.75 and s == best[a]}
    assert matching.similar_sets(df.where(F.lit(False)), df).count() == 0


def test_pairs_of_sets_are_joined_once(spark):
    df = spark.createDataFrame([("house", "X", "a b c d"), ("house", "X", "a b c d e")], "property_type string, commune_clean string, words string")
    plan = matching.similar_sets(df, df)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join Inner") == 1


def test_small_and_large_sets_find_the_same(spark):
    pick = random.Random(5)
    rows = [("house", "X", pick.choice("abc"), f"f{n:02}", pick.choice([None, *range(12)])) for n in range(60)]
    df = spark.createDataFrame(rows, "property_type string, commune_clean string, words string, listing_fingerprint string, price int")
    few, many = ({tuple(r) for r in matching._closest_member(df, df, few).collect()} for few in (60, 0))
    assert few == many and len(few) == 60
