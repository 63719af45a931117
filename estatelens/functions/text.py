"""Text functions: secret redaction, byte decoding and path pieces.

Redaction is three ``regexp_replace`` calls inside the JVM, applied in order,
each to every non-overlapping match, ignoring case.  The patterns are a
baseline, not a guarantee: they miss JSON keys, ``<P Name="Password">`` and
leave the quoted value of ``Password = "x"`` in place.  Output is never
described as free of secrets.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# White space, which includes the Unicode kinds such as the non-breaking space, and its opposite.
SPACE, VISIBLE = r"[\s\x{85}\p{Z}]", r"[^\s\x{85}\p{Z}]"

# The three redaction patterns and their replacements, applied in this order.
REDACTIONS = [
    (rf'(?i)(password|pwd){SPACE}*={SPACE}*[^;"\r\n]+', "$1=***REDACTED***"),
    (r'(?i)(password|pwd)="[^"]*"', '$1="***REDACTED***"'),
    (rf"(?i)(token|apikey|secret|api_key){SPACE}*={SPACE}*{VISIBLE}+", "$1=***REDACTED***"),
]

# Any of the three patterns, to tell whether a value holds a secret.
SECRET_PATTERN = "|".join(f"(?:{pattern})" for pattern, _ in REDACTIONS)


def redact(col: Column | str) -> Column:
    """Apply the three redaction patterns in order."""
    c = F.col(col) if isinstance(col, str) else col
    for pattern, replacement in REDACTIONS:
        c = F.regexp_replace(c, pattern, replacement)
    return c


def has_secret(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(SECRET_PATTERN)


@pandas_udf(StringType())
def _decode_utf16le(content: pd.Series) -> pd.Series:
    return content.map(
        lambda b: None if b is None else bytes(b).decode("utf-16-le", errors="replace"),
        na_action="ignore",
    )


def decode_text(content: Column | str) -> Column:
    """Bytes to text: UTF-16LE after an FF FE mark, else UTF-8.

    The byte-order mark is removed and invalid bytes become U+FFFD; decoding
    never fails.  UTF-8 stays in the JVM; only UTF-16 values are handed to
    an Arrow-batched helper, because Spark's ``decode`` rejects bad UTF-16.
    """
    c = F.col(content) if isinstance(content, str) else content
    head = F.substring(c, 1, 2)
    is_utf16 = head == F.lit(bytes([0xFF, 0xFE]))
    utf16 = _decode_utf16le(F.when(is_utf16, F.substring(c, 3, 2147483647)))
    return F.when(is_utf16, utf16).otherwise(_utf8(c))


def _utf8(c: Column) -> Column:
    text = F.make_valid_utf8(c.cast("string"))
    return F.regexp_replace(text, "^\\x{FEFF}", "")


def last_segment(path: Column | str, sep: str = "\\") -> Column:
    """The part of ``path`` after its final ``sep``."""
    c = F.col(path) if isinstance(path, str) else path
    return F.substring_index(c, sep, -1)


def strip_drive(path: Column | str) -> Column:
    """Path without a leading drive letter and colon."""
    c = F.col(path) if isinstance(path, str) else path
    return F.regexp_replace(c, r"^[A-Za-z]:", "")


def extension(path: Column | str) -> Column:
    """Lower-case text after the last dot of the file name, NULL without one."""
    name = last_segment(path)
    return F.when(name.contains("."), F.lower(F.substring_index(name, ".", -1)))


def redact_text(df: DataFrame, keep: set[str] | None = None) -> DataFrame:
    """Apply the redaction patterns to every text column except ``keep``.

    Each pattern needs an equals sign, so text without one is passed on without a search.
    """
    keep = keep or set()
    return df.select(
        *[
            F.when(F.contains(F.col(f.name), F.lit("=")), redact(f.name)).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, StringType) and f.name not in keep
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )
