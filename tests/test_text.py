"""Redaction vectors, byte decoding and path pieces."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from estatelens.functions.text import decode_text, extension, has_secret, redact, strip_drive

# Inputs made up for the test, with the masked text the three patterns give.
REDACTION_VECTORS = [
    ("Server=a;PWD = x y;Db=c", "Server=a;PWD=***REDACTED***;Db=c"),
    ('<c Password="x"/>', '<c Password="***REDACTED***"/>'),
    ("token=x;Db=c next", "token=***REDACTED*** next"),
    ('<c Token="x" b="1"/>', '<c Token=***REDACTED*** b="1"/>'),
    ("<v>Password=x</v>", "<v>Password=***REDACTED***"),
    ('Password = "x"', 'Password=***REDACTED***"x"'),
    ("pwd={a;b}", "pwd=***REDACTED***;b}"),
    ('<P Name="Password">x</P>', '<P Name="Password">x</P>'),
    ('{"password": "x"}', '{"password": "x"}'),
    ("/PASSWORD x", "/PASSWORD x"),
    ("nothing to hide", "nothing to hide"),
]


def test_redaction_vectors(spark):
    df = spark.createDataFrame(REDACTION_VECTORS, "text string, expected string")
    rows = df.select("expected", redact(F.col("text")).alias("got"), has_secret(F.col("text")).alias("hit")).collect()
    for r in rows:
        assert r["got"] == r["expected"]
        assert r["hit"] == (r["got"] != [t for t, e in REDACTION_VECTORS if e == r["expected"]][0])


@pytest.mark.parametrize(
    "raw,text",
    [
        (b"\xff\xfe<\x00a\x00/\x00>\x00", "<a/>"),
        (b"\xef\xbb\xbf<a/>", "<a/>"),
        (b"<a>\xff</a>", "<a>\ufffd</a>"),
        (b"\xff\xfe<\x00a\x00\x00", "<a\ufffd"),
        (b"plain", "plain"),
    ],
)
def test_decode_text(spark, raw, text):
    df = spark.createDataFrame([(bytearray(raw),)], "content binary")
    assert df.select(decode_text(F.col("content")).alias("t")).first()["t"] == text


def test_paths(spark):
    df = spark.createDataFrame([("D:\\ETL\\a.DTSX",), ("\\\\share\\x\\b.dtsConfig",), ("\\MSDB\\pkg",)], "path string")
    rows = df.select(strip_drive("path").alias("r"), extension("path").alias("e")).collect()
    assert [(r["r"], r["e"]) for r in rows] == [
        ("\\ETL\\a.DTSX", "dtsx"),
        ("\\\\share\\x\\b.dtsConfig", "dtsconfig"),
        ("\\MSDB\\pkg", None),
    ]
