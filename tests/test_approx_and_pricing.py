"""Approximate reports within their error bounds; the price estimate beats a naive one on held-out ads."""

import os

import pytest
from pyspark.sql import functions as F

from domusight.plans import approx, market, pricing
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def ads(spark, request):
    return spark.read.parquet(os.path.join(data_root(), request.param, "listing_ads.parquet"))


def test_portal_estimates(ads):
    exact = {r.site: r["count"] for r in market.portal_distribution(ads).collect()}
    est = {r.site: r.count_estimate for r in approx.approx_portal_distribution(ads).collect()}
    assert set(est) == set(exact)
    for site, n in exact.items():
        assert abs(est[site] - n) <= 0.05 * n


def test_monthly_estimates(ads):
    exact = {r.month: r.new_listings for r in market.monthly_inventory(ads).collect()}
    est = {r.month: r.new_listings_estimate for r in approx.approx_monthly_inventory(ads).collect()}
    assert set(est) == set(exact)
    for month, n in exact.items():
        assert abs(est[month] - n) <= 0.05 * n and (n != 0 or est[month] == 0)


def test_top_agency_estimates(ads):
    exact = {r.agency_name: r["count"] for r in market.top_agencies(ads, k=10_000).collect()}
    kth = sorted(exact.values(), reverse=True)[min(10, len(exact)) - 1]
    got = {r.agency_name: r.count_estimate for r in approx.approx_top_agencies(ads).collect()}
    assert len(got) == min(10, len(exact))
    for name, n in exact.items():
        if n > 1.1 * kth:
            assert name in got
    for name, e in got.items():
        assert exact[name] >= 0.9 * kth and abs(e - exact[name]) <= 0.05 * exact[name]


def test_median_estimates_are_near_middle_values(ads):
    active = ads.where("property_type = 'apartment' and status = 'active' and commune_clean is not null "
                       "and price_per_sqm is not null")
    values = {}
    for r in active.select("commune_clean", F.col("price_per_sqm").cast("double").alias("v")).collect():
        values.setdefault(r.commune_clean, []).append(r.v)
    for r in approx.approx_commune_median_price(ads).collect():
        vs = sorted(values[r.commune])
        n = len(vs)
        assert r.n == n
        ranks = [i + 1 for i, v in enumerate(vs) if v == r.median_estimate]
        assert ranks and any(abs(k - n / 2) <= 0.01 * n + 1 for k in ranks)


def test_price_estimate_beats_type_median_on_held_out_ads(ads):
    current = pricing.current_active_ads(ads)
    held_out = F.pmod(F.xxhash64("ad_id"), F.lit(5)) == 0
    train, test = current.where(~held_out), current.where(held_out & (F.col("price_per_sqm") > 0))
    scored = pricing.apply_price_model(pricing.fit_price_model(train), test)
    naive = train.where(F.col("price_per_sqm") > 0).groupBy("property_type").agg(
        F.median(F.col("price_per_sqm").cast("double")).alias("naive"))
    errors = scored.join(naive, "property_type").select(
        F.abs(F.col("estimate_ppsqm") / F.col("price_per_sqm") - 1).alias("model"),
        F.abs(F.col("naive") / F.col("price_per_sqm") - 1).alias("naive"),
    ).agg(F.median("model").alias("model"), F.median("naive").alias("naive")).first()
    assert errors.model < errors.naive


def test_price_estimate_covers_every_current_active_ad(ads):
    out = pricing.price_per_sqm_estimate(ads)
    assert out.count() == pricing.current_active_ads(ads).count()
    assert out.where(F.col("estimate_ppsqm").isNull()).count() == 0


def test_price_estimate_by_hand(spark):
    # Five ads in commune A, one without a commune, and two ads without a price.
    rows = [(k, "apartment", "A", float(price)) for k, price in enumerate((100, 200, 300, 400, 500))]
    rows += [(5, "apartment", None, 900.0), (6, "apartment", "C", None), (7, "house", "A", None)]
    ads = spark.createDataFrame(
        [(i, t, c, None, None, None, p) for i, t, c, p in rows],
        "ad_id long, property_type string, commune_clean string, area double, bedrooms int, energy_class string, price_per_sqm double")
    found = {r.ad_id: r for r in pricing.apply_price_model(pricing.fit_price_model(ads), ads).collect()}
    assert len(found) == 8
    assert found[6].estimate_ppsqm == 300 and (found[6].segment, found[6].segment_ads) == ("property_type", 6)
    assert found[0].estimate_ppsqm == 300 and found[0].verdict == "under" and found[2].verdict == "fair"
    estimate = 300.0
    for _ in range(4):  # one ad of 900 against the weight of five, at each narrower level
        estimate = (900 + 5 * estimate) / 6
    assert abs(found[5].estimate_ppsqm - estimate) < 1e-9 and found[5].segment == "commune_size_bedrooms_energy"
    assert found[7].estimate_ppsqm is None and found[7].segment is None and found[7].verdict is None
