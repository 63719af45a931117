"""Written reports: folders down to the schema, rows in their stated order, text that names its package."""

from __future__ import annotations

import glob

import pytest

from estatelens.plans.metadata import write_report
from estatelens.plans.sinks import write_text_reports

READERS = {
    "parquet": lambda spark, f: spark.read.parquet(f),
    "csv": lambda spark, f: spark.read.option("header", True).csv(f),
    "delimited": lambda spark, f: spark.read.option("header", True).option("sep", "\t").csv(f),
}


def _written(spark, folder, fmt):
    """Table names of a folder's files, in the order of files and rows."""
    return [r.table_name for f in sorted(glob.glob(f"{folder}/part-*")) for r in READERS[fmt](spark, f).collect()]


@pytest.mark.parametrize("fmt", READERS)
def test_reports_keep_their_order_inside_schema_folders(spark, tmp_path, fmt):
    sizes = [(1, 5, "dbo", "small", 1), (1, 5, "DBO ", "large", 90), (1, 5, "dbo", "unknown", None), (1, 5, "dbo", "middle", 20), (2, 5, "etl", "b", 3)]
    missing = spark.createDataFrame(sizes, "server_id long, database_id int, schema string, table_name string, row_count long")
    write_report(missing.repartition(3), f"{tmp_path}/down", "tables_without_pk", fmt)
    assert _written(spark, f"{tmp_path}/down/server_id=1/database_id=5/schema_folder=dbo", fmt) == ["large", "middle", "small", "unknown"]
    assert _written(spark, f"{tmp_path}/down/server_id=2/database_id=5/schema_folder=etl", fmt) == ["b"]

    keys = [(1, 5, "dbo", t, p) for t, p in (("b", 1), ("a", 2), ("c", 1), ("a", 1))]
    write_report(spark.createDataFrame(keys, "server_id long, database_id int, schema string, table_name string, position int"), f"{tmp_path}/up", "primary_keys", fmt)
    assert _written(spark, f"{tmp_path}/up/server_id=1/database_id=5/schema_folder=dbo", fmt) == ["a", "a", "b", "c"]


def test_text_reports_name_the_package_of_their_lines(spark, tmp_path):
    lines = [(1, "catalog", p, "sql", n, f"{p} {n}") for n in (2, 1) for p in ("b", "a")]
    write_text_reports(spark.createDataFrame(lines, "server_id long, origin string, path string, report string, line_no int, line string"), f"{tmp_path}/out")
    text = "".join(open(f).read() for f in glob.glob(f"{tmp_path}/out/server_id=1/report=sql/part-*"))
    assert "== catalog: a\na 1\na 2\n" in text and "== catalog: b\nb 1\nb 2\n" in text
