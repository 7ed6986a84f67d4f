"""Hand-made listings with known answers for the semantics the reports must keep."""

from datetime import datetime, timedelta, timezone

import pytest

from domusight.plans import agencies, communes, market
from domusight.sources.listings import LISTING_SCHEMA

AS_OF = datetime(2024, 1, 31, tzinfo=timezone.utc)

# Made-up advertisements: url, fp, status, commune, agency, site, price, ppsqm, area, bedrooms,
# energy, days before as_of created, days before as_of first seen.
ROWS = [
    ("u01", "f1", "active", "X", "Acme", "p1", 300, 6, 50, 1, "A", 30, 7),
    ("u02", "f1", "active", "X", "Beta", "p2", 200, 4, 50, 2, "c", 31, 6),
    ("u03", "f2", "active", "X", "Acme", "p1", None, None, 80, 0, "H", 60, 30),
    ("u04", "f3", "active", "X", None, "p1", 200, 2, 120, 4, "", 61, 90),
    ("u05", "f3", "active", "X", None, "p2", None, None, None, None, None, 1, None),
    ("u06", None, "active", "X", "", "p2", 0, 0, 49, 3, "g", 365, -1),
    ("u07", "f4", "active", "Y", "Acme", "p1", 101, 1, 100, 3, "B", 366, 10),
    ("u08", "f5", "inactive", "Y", "Gone", "p1", 900, 10, 90, 2, "D", 45, 45),
    ("u09", "f6", "active", "Z", "Beta", "p2", None, None, 60, 5, "e", 0, 0),
    ("u10", "f7", "Active", "Y", "New", "p1", 500, 5, 100, 2, "a", 5, 5),
]


@pytest.fixture(scope="module")
def listings(spark):
    from decimal import Decimal

    def ts(days):
        return None if days is None else AS_OF - timedelta(days=days)

    rows = []
    for i, (url, fp, status, commune, agency, site, price, ppsqm, area, beds, energy, created, seen) in enumerate(ROWS):
        rows.append((i + 1, AS_OF, "apartment", fp, status, commune, f"street {i}", agency, site, url, f"title {i}",
                     None if price is None else Decimal(price), None if ppsqm is None else Decimal(ppsqm),
                     None if area is None else float(area), beds, energy, ts(created), ts(seen)))
    return spark.createDataFrame(rows, LISTING_SCHEMA)


def values(df):
    return [tuple(r) for r in df.collect()]


def test_commune_stats(listings):
    got = sorted(values(market.commune_stats_build(listings, as_of=AS_OF)))
    assert got == [("X", 3, 3.0, 7.0), ("Y", 1, 1.0, 10.0), ("Z", 1, None, 0.0)]


def test_dashboard_pieces(listings, spark):
    stats = market.commune_stats_build(listings, as_of=AS_OF).withColumn("property_type", market.F.lit("apartment"))
    assert values(market.country_kpis(stats)) == [(5, 2, 3, 6)]
    assert values(market.top_agencies(listings)) == [("Acme", 3), ("Beta", 2), ("", 0)]
    assert values(market.portal_distribution(listings)) == [("p1", 4), ("p2", 3)]
    assert [r[0] for r in values(market.most_expensive_communes(stats))] == ["Z", "X", "Y"]
    assert [r[0] for r in values(market.cheapest_communes(stats))] == ["Y", "X", "Z"]
    assert values(market.energy_distribution(listings)) == [(2, 1, 1, 1)]
    assert values(market.monthly_inventory(listings, as_of=AS_OF)) == [("2023-01", 0), ("2023-12", 4), ("2024-01", 4)]
    assert values(market.bedroom_distribution(listings)) == [(1, 1, 1, 2)]


def test_commune_reports(listings):
    profile = values(communes.commune_profile(listings, commune="X", as_of=AS_OF))
    assert profile == [("X", 1, 1, 1, 1, 1, 2, 1, 1, 2, 1, 1, 1, 1, 1, 1, 6)]
    top = values(communes.commune_top_agencies(listings, commune="X"))
    assert top == [("X", "Acme", 2), ("X", None, 2), ("X", "", 1), ("X", "Beta", 1)]
    assert values(communes.commune_portals(listings, commune="X")) == [("X", "p1", 3), ("X", "p2", 2)]
    assert [r.url for r in communes.commune_listings(listings, commune="X").collect()] == ["u03", "u06", "u02", "u04"]
    on_p2 = communes.commune_listings(listings, commune="X", site="p2").collect()
    assert [r.url for r in on_p2] == ["u05", "u06", "u02"]


def test_agency_reports(listings):
    assert values(agencies.agency_leaderboard(listings)) == [("Acme", 3, 2, 201), ("Beta", 2, 2, 200)]
    assert values(agencies.agency_totals(listings)) == [(2, 5)]
    trends = values(agencies.agency_trends(listings, as_of=AS_OF))
    assert trends == [("New", 1, 0, 1), ("Acme", 1, 1, 0), ("Beta", 1, 1, 0), ("Gone", 0, 1, -1)]
    compared = agencies.agency_compare(listings, "Beta, Nobody,Acme,,Beta").collect()
    assert [(r.position, r.agency_name, r.listings, r.communes_covered, r.avg_price, r.avg_price_per_sqm)
            for r in compared] == [(1, "Beta", 2, 2, 200, 4), (3, "Acme", 3, 2, 201, 4), (4, "Beta", 2, 2, 200, 4)]
    assert [tuple(c) for c in compared[1].top_communes] == [("X", 2), ("Y", 1)]
    top = values(agencies.agency_top_communes(listings, agencies=["Acme", "Beta"]))
    assert top == [("Acme", "X", 2), ("Acme", "Y", 1), ("Beta", "X", 1), ("Beta", "Z", 1)]
    assert values(agencies.agency_communes(listings, agency="Acme")) == [("Acme", "X", 2), ("Acme", "Y", 1)]


def test_compare_rejects_bad_requests(listings):
    for bad in ("", " , ,", "a,b,c,d,e,f"):
        with pytest.raises(ValueError):
            agencies.agency_compare(listings, bad)


def test_limits_must_be_positive(listings):
    with pytest.raises(ValueError):
        market.top_agencies(listings, k=0)
