"""Band predicates for bedrooms, living area, energy class and listing age.

NULL values fall in no band, and bands need not add up to a total.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from domusight.functions.timeutil import as_instant

# Energy-performance classes of each band, either case.
ENERGY_AB = ["a", "b", "A", "B"]
ENERGY_CD = ["c", "d", "C", "D"]
ENERGY_EFG = ["e", "f", "g", "E", "F", "G"]

ENERGY_BANDS = ("energy_ab", "energy_cd", "energy_efg")
BEDROOM_BANDS = ("bed_1", "bed_2", "bed_3", "bed_4plus")
SIZE_BANDS = ("size_under_50", "size_50_80", "size_80_120", "size_120plus")
AGE_BANDS = ("age_fresh", "age_recent", "age_stale", "age_very_stale")


def energy_bands(column: str = "energy_class") -> dict[str, Column]:
    """Energy classes A-B, C-D and E-G, either case; anything else is in no band."""
    c = F.col(column)
    return {
        "energy_ab": c.isin(ENERGY_AB),
        "energy_cd": c.isin(ENERGY_CD),
        "energy_efg": c.isin(ENERGY_EFG),
    }


def energy_unknown(column: str = "energy_class") -> Column:
    """No energy class given: NULL or empty."""
    c = F.col(column)
    return c.isNull() | (c == F.lit(""))


def bedroom_bands(column: str = "bedrooms") -> dict[str, Column]:
    """1, 2, 3 and 4 or more bedrooms; 0 and NULL are in no band."""
    c = F.col(column)
    return {"bed_1": c == 1, "bed_2": c == 2, "bed_3": c == 3, "bed_4plus": c >= 4}


def size_bands(column: str = "area") -> dict[str, Column]:
    """Living area under 50, 50-80, 80-120 and 120 m² or more (lower bounds included)."""
    c = F.col(column)
    return {
        "size_under_50": c < 50,
        "size_50_80": (c >= 50) & (c < 80),
        "size_80_120": (c >= 80) & (c < 120),
        "size_120plus": c >= 120,
    }


def age_bands(as_of, column: str = "first_seen") -> dict[str, Column]:
    """Age by instants: fresh after as_of - 7d (future included), then 30 and 90 days."""
    t = as_instant(as_of)
    d7, d30, d90 = (F.lit(t - timedelta(days=n)) for n in (7, 30, 90))
    c = F.col(column)
    return {
        "age_fresh": c > d7,
        "age_recent": (c > d30) & (c <= d7),
        "age_stale": (c > d90) & (c <= d30),
        "age_very_stale": c <= d90,
    }
