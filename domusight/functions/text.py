"""Text normalisation that matches common scripting-language semantics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space plus the information separators U+001C..U+001F, which
# Python's str.strip() also removes.  Spark's trim() only removes spaces.
_WS = r"[\s\x{1c}-\x{1f}]"
_STRIP = rf"(?U)^{_WS}+|{_WS}+$"


def strip(column: str | Column) -> Column:
    """Remove leading and trailing white space (Unicode, tabs and line breaks included)."""
    c = F.col(column) if isinstance(column, str) else column
    return F.regexp_replace(c, _STRIP, "")


def normalized_name(column: str | Column) -> Column:
    """Stripped and lower-cased: the form under which spelling variants coincide."""
    return F.lower(strip(column))
