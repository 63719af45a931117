"""Plan shape: no row-at-a-time Python, no cartesian products, pruned scans."""

from __future__ import annotations

import pytest

from estatelens.jobs import JOBS
from estatelens.operators.estate import global_rank
from pyspark.sql import functions as F

CATALOG_JOBS = [
    "tables_without_pk", "data_dictionary", "primary_keys", "foreign_keys", "index_definitions",
    "table_sizes", "dependencies", "db_permissions", "execution_history", "package_failure_rates",
    "long_running_executions", "estate_cdc_risk_ranking",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CATALOG_JOBS)
def test_no_python_and_no_cartesian(spark, sf_small, name):
    plan = _plan(JOBS[name](spark, sf_small))
    assert "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_scans_read_only_needed_columns(spark, sf_small):
    df = JOBS["tables_without_pk"](spark, sf_small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "sql_objects.parquet" in line or "FileScan" in line]
    object_scans = [line for line in scans if "schema_name" in line]
    assert object_scans
    for line in object_scans:
        assert "definition" not in line and "properties" not in line and "fk_columns" not in line


@pytest.mark.parametrize("name", ["package_nodes", "package_connections", "package_scripts", "project_archive_unpack"])
def test_package_work_uses_arrow_batches_only(spark, sf_small, name):
    plan = _plan(JOBS[name](spark, sf_small))
    assert "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan


def test_global_rank_is_a_total_order(spark):
    df = spark.range(0, 5000).select((F.col("id") % 97).alias("v"), F.col("id")).repartition(7)
    ranked = global_rank(df, [F.col("v").desc(), F.col("id")]).collect()
    ordered = sorted(ranked, key=lambda r: (-r["v"], r["id"]))
    assert [r["rank"] for r in ordered] == list(range(1, 5001))
