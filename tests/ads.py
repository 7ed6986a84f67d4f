"""Made-up advertisements for tests: only the columns that matter need values."""

from datetime import datetime, timedelta, timezone
from decimal import Decimal

from domusight.sources.listings import LISTING_COLUMNS, LISTING_SCHEMA

START = datetime(2023, 6, 1, tzinfo=timezone.utc)


def day(n: float) -> datetime:
    return START + timedelta(days=n)


def ads(spark, rows):
    """Rows as dicts; ``at`` is the day of delivery, counted from ``START``."""
    made = []
    for row in rows:
        row = {"property_type": "house", "status": "active", "commune_clean": "X", "title": "t", "url": "u", **row}
        row["ingested_at"] = day(row.pop("at", 0))
        row.setdefault("created_at", row["ingested_at"])
        if row.get("price") is not None:
            row["price"] = Decimal(str(row["price"])).quantize(Decimal("0.01"))
        made.append(tuple(row.get(c) for c in LISTING_COLUMNS))
    return spark.createDataFrame(made, LISTING_SCHEMA)
