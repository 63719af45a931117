"""Reading written reports back: the rows a table scan finds, without the driver holding the names of all files."""

from __future__ import annotations

import pytest

from estatelens.plans import metadata
from estatelens.sources.tables import Estate

# Names and text made up for the test: quotes, separators and line breaks that readers must not take for rows.
TEXTS = ["plain", "", None, ' a "quoted"\nline ', "x,y\tz", "one\r\ntwo", "one\rtwo", "back\\slash", '"', "long " * 50_000]
NAMES = ["dbo", "DBO ", "", None, 'a "b"', "c,d\te"]


@pytest.mark.parametrize("fmt", ["parquet", "csv", "delimited"])
def test_read_back_rows_equal_a_table_scan(spark, tmp_path, monkeypatch, fmt):
    rows = [(s, d, n, t) for s in (1, 2) for d in (5, None) for n in NAMES for t in TEXTS]
    views = spark.createDataFrame(rows, "server_id long, database_id int, schema string, view_name string")
    servers = spark.createDataFrame([(1, "a\nb", 1), (1, None, 2), (2, "c", 3)], "server_id long, name string, position int")
    reports = {"view_code": views, "linked_servers": servers, "function_code": views.withColumnRenamed("view_name", "function_name").limit(0)}
    for name, df in reports.items():
        metadata.write_report(df, f"{tmp_path}/{name}", name, fmt)
    schemas = {name: df.schema for name, df in reports.items()}

    def counted():
        found = metadata._rows_read_back(spark, str(tmp_path), fmt, schemas)
        return {tuple(r)[:4]: r.n for r in found.groupBy("report", "server_id", "database_id", "_listed").agg({"rows": "sum"}).toDF(*found.columns[:4], "n").collect()}

    in_tasks = counted()
    assert sum(in_tasks.values()) == len(rows) + 3
    monkeypatch.setattr(metadata, "local_folder", lambda *_: None)
    assert in_tasks == counted()


def test_audit_lists_no_files_on_the_driver_and_records_failures(spark, sf_small, tmp_path, monkeypatch):
    write = metadata.write_report

    def refuse_views(df, path, report, fmt):
        if report == "view_code":
            raise PermissionError("made up for the test")
        write(df, path, report, fmt)

    monkeypatch.setattr(metadata, "write_report", refuse_views)
    audit, outcomes = metadata.run_reports(spark, Estate(spark, sf_small), f"{tmp_path}/run")
    assert not [f for f in audit.inputFiles() if str(tmp_path) in f]
    assert [name for name, status, *_ in outcomes if status == "ERROR"] == ["view_code"]
    rows = audit.collect()
    assert {r["report"] for r in rows} == {name for name, *_ in outcomes}
    assert {(r["status"], r["rows"]) for r in rows if r["report"] == "view_code"} == {("ERROR", None)}
    assert all(r["status"] == ("OK" if r["rows"] else "EMPTY") for r in rows if r["report"] != "view_code")


def test_summary_counts_every_data_file(spark, tmp_path):
    for name, size in (("a/x/part-0", 1048576), ("a/y/part-1", 524288), ("b/part-0", 0), ("b/_SUCCESS", 9), ("b/.part-1.crc", 9), ("top", 1048576)):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(b"x" * size)
    rows = metadata.summarize_output(spark, str(tmp_path)).collect()
    assert sorted((r["top_dir"] or "", r["is_total"], r["files"], r["size_mb"]) for r in rows) == [("", True, 4, 2.5), ("a", False, 2, 1.5), ("b", False, 1, 0.0)]
