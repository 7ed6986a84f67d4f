from datetime import datetime, timedelta, timezone

import pytest

from domusight.plans import agencies

AS_OF = datetime(2024, 1, 31, tzinfo=timezone.utc)
COLUMNS = "property_type string, agency_name string, listing_fingerprint string, created_at timestamp"


@pytest.mark.parametrize("days", [1, 30, 70])
def test_each_day_equals_its_own_trend(spark, days):
    second = timedelta(seconds=1)
    borders = [AS_OF - timedelta(days=d) + s for d in (-2, 0, 1, 29, 30, 31, 59, 60, 61, 90, 99, 129) for s in (-second, 0 * second, second)]
    rows = [("apartment", f"agency {k % 3}", None if k % 7 == 0 else f"listing {k % 11}", at) for k, at in enumerate(borders)]
    rows += rows[:5] + [("apartment", "only unknown", None, AS_OF - timedelta(days=40)), ("apartment", "", "x", AS_OF), ("house", "h", "x", AS_OF)]
    ads = spark.createDataFrame(rows, COLUMNS)
    found = {(r.as_of_time.astimezone(timezone.utc), r.agency_name): (r.recent, r.previous, r.change)
             for r in agencies.agency_trends_daily_series(ads, days=days).collect()}
    expected = {}
    for i in sorted({0, 1, days // 2, days - 1} & set(range(days))):
        day = AS_OF - timedelta(days=i)
        expected |= {(day, r.agency_name): (r.recent, r.previous, r.change) for r in agencies.agency_trends(ads, as_of=day).collect()}
    assert {k: v for k, v in found.items() if k[0] in {day for day, _ in expected}} == expected


def test_first_day_by_hand(spark):
    day = timedelta(days=1)
    ads = spark.createDataFrame([
        ("apartment", "a", "x", AS_OF - 30 * day), ("apartment", "a", "x", AS_OF - 31 * day), ("apartment", "a", "y", AS_OF - 60 * day),
        ("apartment", "a", "z", AS_OF - 61 * day), ("apartment", "b", None, AS_OF),
    ], COLUMNS)
    found = [tuple(r)[1:] for r in agencies.agency_trends_daily_series(ads, days=1).collect()]
    assert found == [("b", 0, 0, 0), ("a", 1, 2, -1)]
