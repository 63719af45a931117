"""Redaction agrees with an independent implementation on generated text."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from estatelens.functions.text import has_secret, redact

PATTERNS = [
    (re.compile(r'(password|pwd)[ \t\n\x0b\f\r]*=[ \t\n\x0b\f\r]*[^;"\r\n]+', re.IGNORECASE), r"\1=***REDACTED***"),
    (re.compile(r'(password|pwd)="[^"]*"', re.IGNORECASE), r'\1="***REDACTED***"'),
    (re.compile(r"(token|apikey|secret|api_key)[ \t\n\x0b\f\r]*=[ \t\n\x0b\f\r]*[^ \t\n\x0b\f\r]+", re.IGNORECASE), r"\1=***REDACTED***"),
]


def expected(text: str) -> str:
    for pattern, replacement in PATTERNS:
        text = pattern.sub(replacement, text)
    return text


# Text made of the patterns' own words and separators, so matches are frequent.
PIECES = st.sampled_from(
    ["password", "PWD", "Pwd", "token", "ApiKey", "api_key", "secret", "=", " = ", '"', ";", " ", "\r\n", "\t",
     "x", "abc", "é", "{", "}", "<c ", "/>"]
)
TEXTS = st.lists(PIECES, min_size=0, max_size=12).map("".join)


@settings(max_examples=60, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=20))
def test_redaction_matches_independent_regexes(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: (r["r"], r["hit"]) for r in df.select("i", redact(F.col("t")).alias("r"), has_secret(F.col("t")).alias("hit")).collect()}
    for i, text in enumerate(texts):
        assert got[i][0] == expected(text), text
        assert got[i][1] == any(p.search(text) for p, _ in PATTERNS), text
