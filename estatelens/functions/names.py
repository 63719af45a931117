"""Name and code comparisons as SQL Server makes them.

Catalog names compare case-insensitively and ignore trailing spaces; the
landed values keep their case and padding, so every comparison goes through
``name_key`` while outputs keep the original text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def name_key(col: Column | str) -> Column:
    """Comparison key: lower case with trailing spaces removed."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.rtrim(c))


def type_code(col: Column | str = "type") -> Column:
    """The two-character object type without its padding."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c)


def names_in(col: Column | str, names: list[str]) -> Column:
    """``col`` equals one of ``names`` ignoring case and trailing spaces."""
    return name_key(col).isin([n.rstrip().lower() for n in names])


def strip_space(col: Column | str) -> Column:
    """Trim white space of any kind (Unicode) from both ends."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def split_list(text: str | None) -> list[str]:
    """A comma-separated parameter: items trimmed, empty ones dropped."""
    if text is None:
        return []
    return [item.strip() for item in text.split(",") if item.strip()]
