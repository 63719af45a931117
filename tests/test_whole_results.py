"""Cases in which rows are easily lost: case variants, part files, empty results, odd characters."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from estatelens.functions.text import redact
from estatelens.operators import executions, jobs, schema_reports
from estatelens.plans import catalog, landing, mining
from estatelens.sources.tables import read_raw, schema_of
from estatelens.streaming import feeds


def _files(folder: str) -> set[str]:
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names}


def test_schemas_that_differ_in_case_both_keep_their_dependencies(spark):
    objects = spark.createDataFrame([(1, 5, 10, "DBO", "v")], "server_id long, database_id int, object_id int, schema_name string, name string")
    edges = spark.createDataFrame([(1, 5, 10, 0, None, None, "t", None, None)], schema_of("sql_dependencies"))
    schemas = spark.createDataFrame([(1, 5, 1, "dbo"), (1, 5, 2, "DBO")], "server_id long, database_id int, schema_id int, schema_name string")
    found = schema_reports.dependencies(edges, objects, schemas)
    assert sorted(r.scope_schema for r in found.collect()) == ["DBO", "dbo"]


def test_streams_read_a_table_of_part_files(spark, sf_small):
    folder = tempfile.mkdtemp()
    table = read_raw(spark, sf_small, "etl_executions")
    table.repartition(3).write.parquet(f"{folder}/etl_executions.parquet")
    for source in (folder, sf_small):
        copied = feeds.run_append(feeds.read_stream(spark, source, "etl_executions"), tempfile.mkdtemp(), tempfile.mkdtemp())
        assert copied.count() == table.count()


def test_package_path_after_an_emoji(spark):
    row = [(1, "SSIS", '\U0001f600 /FILE "D:\\x.dtsx" /DECRYPT "p"')]
    found = jobs.job_package_paths(spark.createDataFrame(row, "server_id long, subsystem string, command string"))
    assert [r.dtsx_path for r in found.collect()] == ["D:\\x.dtsx"]


def test_secret_after_a_non_breaking_space_is_masked(spark):
    text = "password\u00a0=\u00a0hunter2"  # made up for this test
    masked = spark.createDataFrame([(text,)], "t string").select(redact("t")).first()[0]
    assert masked == "password=***REDACTED***"


def test_an_empty_account_name_counts(spark):
    runs = spark.createDataFrame([(1, ""), (1, "a"), (1, "a"), (1, None)], "server_id long, executed_as_name string")
    assert executions.executor_distinct_counts(runs).first().accounts == 2


def test_procedure_code_reads_objects_without_moving_them(spark, sf_small):
    plan = catalog.procedure_code(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Aggregate" in line and "definition" in line]


def test_landing_again_writes_nothing(spark, sf_small):
    first = landing.catalog_snapshot_ingest(spark, sf_small)
    folder = landing.work_path(spark, "landing", landing.snapshot_version(spark, sf_small)).removeprefix("file:")
    before = _files(folder)
    again = landing.catalog_snapshot_ingest(spark, sf_small)
    assert before and _files(folder) == before
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, first.collect()))


def test_a_package_without_findings_is_still_counted(spark, sf_small):
    folder = tempfile.mkdtemp()
    content = b'<DTS:Executable xmlns:DTS="www.microsoft.com/SqlServer/Dts"/>'
    files = spark.createDataFrame([(1, "filesystem", "C:\\a.dtsx", None, len(content), None, bytearray(content))], schema_of("package_files"))
    files.withColumn("modified_time", F.current_timestamp()).write.parquet(f"{folder}/package_files.parquet")
    row = mining.package_mining_run(spark, folder).first()
    assert row.parsed and row.connections == row.scripts == 0
