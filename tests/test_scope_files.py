"""Reports over many scopes on a local disk: the folders, rows and text that Spark's own writer gives, without its extra files."""

from __future__ import annotations

from pathlib import Path

import pytest

from estatelens.plans.sinks import TEXT_OPTIONS, write_delimited, write_report_csv, write_table

SCOPE = ["server_id", "schema_folder"]


@pytest.fixture(scope="module")
def report(spark):
    # Names and text made up for the test: characters that folders, quotes or lines must escape.
    names = ["dbo", "", None, "a b", "50%=x/y", "[q]{r}^", 'it\'s "é"', "c:\\d"]
    texts = ["plain", "", None, ' a "quoted"\nline ', "x,y\tz", "back\\slash"]
    rows = [(s, n, i, t) for s in (1, 2, None) for n in names for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "server_id long, schema_folder string, position int, text string")


def _files(root) -> dict[str, bytes]:
    """Bytes of the data files by folder."""
    found = {}
    for file in sorted(Path(root).rglob("part-*")):
        folder = str(file.parent.relative_to(root))
        found[folder] = found.get(folder, b"") + file.read_bytes()
    return found


@pytest.mark.parametrize("kind", ["csv", "tabs", "no header"])
def test_text_equals_what_spark_writes(spark, report, tmp_path, kind):
    ours, theirs = f"{tmp_path}/ours", f"{tmp_path}/theirs"
    options = TEXT_OPTIONS | ({"header": "true", "quoteAll": "true"} if kind == "csv" else {"sep": "\t", "header": str(kind == "tabs").lower()})
    report.coalesce(1).sortWithinPartitions(*SCOPE, "position").write.partitionBy(*SCOPE).options(**options).csv(theirs)
    one = report.repartition(5)
    if kind == "csv":
        write_report_csv(one, ours, ["position"], SCOPE)
    else:
        write_delimited(one, ours, sep="\t", header=kind == "tabs", order=["position"], partition_by=SCOPE)
    want, got = _files(theirs), _files(ours)
    assert got.keys() == want.keys()
    heading = want["server_id=1/schema_folder=dbo"].split(b"\n")[0] + b"\n" if kind != "no header" else b""
    plain = {k: sorted(v.replace(heading, b"").split(b"\n")) if heading else sorted(v.split(b"\n")) for k, v in want.items()}
    assert {k: sorted(v.replace(heading, b"").split(b"\n")) if heading else sorted(v.split(b"\n")) for k, v in got.items()} == plain
    assert all(v.startswith(heading) for v in got.values())


def test_tables_have_one_small_file_per_scope_and_nothing_beside_it(spark, report, tmp_path):
    ours, theirs = f"{tmp_path}/ours", f"{tmp_path}/theirs"
    write_table(report.repartition(5), f"file://{ours}", SCOPE, ["position"])
    report.write.partitionBy(*SCOPE).parquet(theirs)
    assert _files(ours).keys() == _files(theirs).keys()
    back, want = spark.read.parquet(ours), spark.read.parquet(theirs)
    assert back.schema == want.schema
    assert sorted(map(repr, back.collect())) == sorted(map(repr, want.collect()))
    assert not list(Path(ours).rglob("*.crc"))  # each would cost another process
    assert [p.name for p in Path(tmp_path).iterdir() if p.name.startswith(".")] == []


def test_existing_and_empty_folders(spark, report, tmp_path):
    write_table(report.filter("false"), f"{tmp_path}/none", SCOPE)
    assert spark.read.schema(report.schema).parquet(f"{tmp_path}/none").count() == 0
    with pytest.raises(Exception, match="exists"):
        write_table(report, f"{tmp_path}/none", SCOPE)
