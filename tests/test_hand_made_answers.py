"""Reports on the made-up listings of ``test_golden`` and on small registries, with answers worked out by hand."""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from domusight.plans import agencies, communes, dedup, quality, registry
from tests.test_golden import AS_OF, listings, values


def test_agency_shares_and_months(listings):
    assert sorted(values(agencies.agency_commune_share(listings))) == [
        ("X", "Acme", 2, 3, 2 / 3), ("X", "Beta", 1, 3, 1 / 3), ("Y", "Acme", 1, 1, 1.0), ("Z", "Beta", 1, 1, 1.0)]
    assert sorted(values(agencies.agency_monthly_inventory(listings, as_of=AS_OF))) == [
        ("Acme", "2023-12", 1), ("Acme", "2024-01", 1), ("Beta", "2023-12", 1), ("Beta", "2024-01", 1), ("Gone", "2023-12", 1), ("New", "2024-01", 1)]


def test_commune_months_and_energy(listings):
    assert sorted(values(communes.commune_monthly_inventory(listings, as_of=AS_OF))) == [
        ("X", "2023-01", 0), ("X", "2023-12", 3), ("X", "2024-01", 2), ("Y", "2023-12", 1), ("Y", "2024-01", 1), ("Z", "2024-01", 1)]
    assert sorted(values(communes.energy_distribution_by_commune(listings))) == [("X", 1, 1, 0, 1), ("Y", 1, 0, 0, 0), ("Z", 0, 0, 1, 0)]


def test_houses_beside_apartments(listings):
    commune = F.when(F.col("ad_id") < 3, "Y").otherwise("W")
    houses = listings.where("commune_clean = 'X'").withColumns({"property_type": F.lit("house"), "commune_clean": commune})
    assert sorted(values(communes.house_apartment_commune_compare(listings.union(houses)))) == [
        ("W", 0, 2, None, 1.0), ("X", 3, 0, 3.0, None), ("Y", 1, 1, 1.0, 5.0), ("Z", 1, 0, None, None)]


def test_portals_of_listings(listings):
    twice = listings.union(listings)  # copies change nothing
    assert sorted(values(dedup.canonical_listings(twice))) == [
        ("apartment", "f1", 2, "u02", "p2", Decimal(200), 2, 2), ("apartment", "f2", 3, "u03", "p1", None, 1, 1),
        ("apartment", "f3", 4, "u04", "p1", Decimal(200), 2, 2), ("apartment", "f4", 7, "u07", "p1", Decimal(101), 1, 1),
        ("apartment", "f6", 9, "u09", "p2", None, 1, 1)]
    lonely = listings.where("ad_id = 7").withColumns({"site": F.lit("p0"), "listing_fingerprint": F.lit("f8")})
    nowhere = lonely.withColumns({"site": F.lit(None).cast("string"), "listing_fingerprint": F.lit("f9")})
    more = twice.union(lonely).union(nowhere)
    assert sorted(values(dedup.cross_portal_overlap(more))) == [("p0", "p1", 0), ("p0", "p2", 0), ("p1", "p2", 2)]
    assert sorted(values(dedup.listing_portal_spread(more))) == [(0, 1), (1, 4), (2, 2)]


def test_repeated_and_stale_ads(listings):
    third = listings.where("ad_id = 3")
    renamed = listings.where("ad_id = 4").withColumn("title", F.lit(None).cast("string"))
    found = quality.duplicate_ad_rows(listings.union(third).union(third).union(renamed))
    assert [(r.ad_id, r.copies) for r in found.collect()] == [(3, 3)]

    def delivered(ads, days):
        return ads.withColumn("ingested_at", F.lit(AS_OF - timedelta(days=days)))

    sold = listings.where("ad_id = 2").withColumn("status", F.lit("sold"))
    feed = delivered(listings, 40).union(delivered(listings.where("ad_id = 1"), 10)).union(delivered(sold, 35))
    assert sorted(r.ad_id for r in quality.stale_active_listings(feed, as_of=AS_OF).collect()) == [3, 4, 5, 6, 7, 9]


def test_spelling_variants(spark):
    names = spark.createDataFrame([(n,) for n in ("Acme", "Acme", "ACME ", "\tacme", "Beta", "Beta", None, "", "ÉTÉ", "été")], "agency_name string")
    assert sorted(values(quality.agency_name_variants(names))) == [
        ("\tacme", "acme", 1), ("ACME ", "acme", 1), ("Acme", "acme", 2), ("ÉTÉ", "été", 1), ("été", "été", 1)]


def test_registry_conflicts(spark):
    # Made-up registry lines for the test.
    lines = ["m1|a|k1|2", " m1 |b|k2|x", "m2|c|k3|2", "old|k4|2", "#m1|a|k|9", "m2", "m1|d|k5|5|extra", "m3|e|k6|x"]
    entries = registry.registry_entries(spark.createDataFrame(list(enumerate(lines, 1)), "line_no long, line string"))
    assert values(registry.registry_duplicate_machines(entries)) == [("m1", 3, 1, 7, ["2", "x", "5"])]
    assert values(registry.registry_suffix_conflicts(entries)) == [(2, 3, [1, 3, 4], ["m1", "m2", "unknown"])]
