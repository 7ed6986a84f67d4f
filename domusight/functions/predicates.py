"""Row filters every listing report shares."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PROPERTY_TYPES = ("apartment", "house")


def selected_type(property_type: str | None) -> str:
    """Only the exact text 'house' selects houses; anything else means apartments."""
    return "house" if property_type == "house" else "apartment"


def select_property_type(listings: DataFrame, property_type: str | None = "apartment") -> DataFrame:
    """Listings (or statistics) of one property type; a partition filter on stored snapshots."""
    return listings.where(F.col("property_type") == F.lit(selected_type(property_type)))


def is_active() -> Column:
    """Active means status exactly 'active': case and surrounding spaces matter."""
    return F.col("status") == F.lit("active")


def is_named(column: str = "agency_name") -> Column:
    """A name that is neither NULL nor the empty string."""
    c = F.col(column)
    return c.isNotNull() & (c != F.lit(""))


def active_of_type(listings: DataFrame, property_type: str | None) -> DataFrame:
    """Active advertisements of one property type."""
    return select_property_type(listings, property_type).where(is_active())
