"""Folder scans, path reads and report sinks."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from estatelens.plans.sinks import write_delimited, write_report_csv
from estatelens.sources import artifacts as art
from estatelens.sources.files import read_paths, scan_folders


def _tree() -> str:
    root = tempfile.mkdtemp(prefix="pkgs-")
    files = {
        "a.dtsx": b"<a/>",
        "sub/B.DTSX": b"\xef\xbb\xbf<b/>",
        "_hidden/c.dtsx": b"<c/>",
        "notes.txt": b"x",
        "cfg/app.dtsConfig": b"<DTSConfiguration/>",
    }
    for rel, data in files.items():
        full = os.path.join(root, rel)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "wb") as fh:
            fh.write(data)
    return root


def test_scan_skips_missing_roots_and_filters_extensions(spark):
    root = _tree()
    listed = scan_folders(spark, [root, root + "/sub", root + "/does-not-exist"], server_id=7)
    scanned = {os.path.basename(r["path"]): r["text"] for r in art.package_file_scan(listed).collect()}
    assert scanned == {"a.dtsx": "<a/>", "B.DTSX": "<b/>", "app.dtsConfig": "<DTSConfiguration/>"}


def test_read_paths_opens_hidden_folders(spark):
    root = _tree()
    paths = spark.createDataFrame(
        [(7, "filesystem", os.path.join(root, "_hidden/c.dtsx")), (7, "filesystem", os.path.join(root, "gone.dtsx"))],
        "server_id bigint, origin string, path string",
    )
    rows = {os.path.basename(r["path"]): r for r in read_paths(paths).collect()}
    assert bytes(rows["c.dtsx"]["content"]) == b"<c/>" and rows["c.dtsx"]["error"] is None
    assert rows["gone.dtsx"]["content"] is None and rows["gone.dtsx"]["error"]


def test_csv_round_trip_keeps_quotes_newlines_and_spaces(spark):
    # Text made up for the test: quotes, line breaks and padding that CSV must keep.
    rows = [(1, 5, ' a "quoted"\nline '), (1, 6, "plain"), (2, 5, "x,y")]
    df = spark.createDataFrame(rows, "server_id bigint, database_id int, text string")
    out = os.path.join(tempfile.mkdtemp(prefix="csv-"), "report")
    write_report_csv(df, out, order=["text"], partition_by=["server_id", "database_id"])
    back = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(out)
    got = sorted((int(r["server_id"]), int(r["database_id"]), r["text"]) for r in back.collect())
    assert got == sorted(rows)


def test_tab_delimited_without_header(spark):
    df = spark.createDataFrame([(1, "a b"), (2, "c")], "id int, v string")
    out = os.path.join(tempfile.mkdtemp(prefix="tsv-"), "t")
    write_delimited(df, out, sep="\t", header=False, order=["id"])
    text = "".join(r["value"] + "\n" for r in spark.read.text(out).orderBy(F.col("value")).collect())
    assert text == "1\ta b\n2\tc\n"
