"""Whole-estate runs: audits agree with the reports they ran, and reruns change nothing."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from estatelens.jobs import JOBS
from estatelens.plans import landing, metadata
from estatelens.sources.tables import CATALOG_TABLES, read_raw


def test_metadata_run_counts_every_scope(spark, sf_small):
    audit = JOBS["estate_metadata_run"](spark, sf_small).cache()
    schemas = JOBS["discover_schemas"](spark, sf_small).count()
    databases = JOBS["discover_databases"](spark, sf_small).count()
    servers = read_raw(spark, sf_small, "sql_instances").count()
    per_report = Counter(r["report"] for r in audit.select("report").collect())
    assert len(per_report) == 24
    for report, n in per_report.items():
        if report in metadata.SERVER_REPORTS:
            assert n == servers, report
        elif report in metadata.DATABASE_REPORTS:
            assert n == databases, report
        else:
            assert n == schemas, report
    for report in ["tables_without_pk", "procedure_code", "db_permissions", "agent_jobs"]:
        total = audit.filter(F.col("report") == report).agg(F.sum("rows")).first()[0]
        assert total == JOBS[report](spark, sf_small).count(), report
    bad = audit.filter((F.col("status") == "OK") != (F.col("rows") > 0)).count()
    assert bad == 0
    assert audit.filter(F.col("status") == "ERROR").count() == 0
    csv = JOBS["report_csv_export"](spark, sf_small)
    key = ["report", "server_id", "database_id", "schema_name"]
    assert sorted(tuple(r) for r in csv.select(*key, "rows").collect()) == sorted(
        tuple(r) for r in audit.select(*key, "rows").collect()
    )


def test_ingest_counts_and_rerun(spark, odd_dir):
    first = {(r["table_name"], r["server_id"]): r for r in JOBS["catalog_snapshot_ingest"](spark, odd_dir).collect()}
    second = {(r["table_name"], r["server_id"]): r for r in JOBS["catalog_snapshot_ingest"](spark, odd_dir).collect()}
    assert {k: tuple(v) for k, v in first.items()} == {k: tuple(v) for k, v in second.items()}
    for table in CATALOG_TABLES:
        raw = read_raw(spark, odd_dir, table)
        rows_in = {r["server_id"]: r["count"] for r in raw.groupBy("server_id").count().collect()}
        for server, n in rows_in.items():
            row = first[(table, server)]
            assert row["rows_in"] == n
            assert row["rows_kept"] + row["rows_quarantined"] <= n
        if table == "sql_instances":
            continue
        nulls = raw.filter(F.col("server_id").isNull()).count()
        if nulls:
            assert first[(table, None)]["rows_quarantined"] == nulls
            assert first[(table, None)]["rows_kept"] == 0


def test_mining_run_counts_equal_findings(spark, sf_small):
    summary = JOBS["package_mining_run"](spark, sf_small).cache()
    assert summary.count() == summary.select("server_id", "origin", "path").distinct().count()
    unparsed = summary.filter(~F.col("parsed"))
    assert unparsed.filter(
        (F.col("connections") + F.col("sql_tasks") + F.col("sql_sources") + F.col("cdata_sql")
         + F.col("scripts") + F.col("dataflow_components")) > 0
    ).count() == 0
    totals = summary.agg(*[F.sum(c).alias(c) for c in ["connections", "sql_tasks", "scripts", "dataflow_components"]]).first()
    assert totals["connections"] == JOBS["package_connections"](spark, sf_small).count()
    assert totals["sql_tasks"] == JOBS["package_sql_tasks"](spark, sf_small).count()
    assert totals["scripts"] == JOBS["package_scripts"](spark, sf_small).count()
    assert totals["dataflow_components"] == JOBS["package_dataflows"](spark, sf_small).count()


def test_etl_run_and_artifact_summary_laws(spark, sf_small):
    etl = JOBS["etl_export_run"](spark, sf_small).collect()
    assert len(etl) == read_raw(spark, sf_small, "sql_instances").count()
    for r in etl:
        assert r["parsed_packages"] + r["failed_packages"] == r["package_files"]
    inventory = Counter(r["server_id"] for r in JOBS["package_inventory"](spark, sf_small).collect())
    assert {r["server_id"]: r["deployed_packages"] for r in etl if r["deployed_packages"]} == dict(inventory)
    for r in JOBS["artifact_summary"](spark, sf_small).collect():
        for c in ["sql_files", "connection_files", "dataflow_files", "script_files"]:
            assert r[c] <= r["packages"]


def test_redacted_copies_are_redactions_of_the_artifacts(spark, sf_small):
    from estatelens.functions.text import redact
    from estatelens.sources import artifacts as art
    from estatelens.sources.tables import read_raw

    stored = JOBS["store_redacted_artifacts"](spark, sf_small)
    source = art.artifacts(read_raw(spark, sf_small, "package_files")).select(
        "server_id", "origin", "path", redact(F.col("text")).alias("want")
    )
    joined = stored.join(source, ["server_id", "origin", "path"], "full_outer")
    assert joined.filter(~F.col("text").eqNullSafe(F.col("want"))).count() == 0
    assert stored.count() == source.count()


def test_output_paths_replace_unsafe_characters(spark, sf_small):
    rows = JOBS["report_output_paths"](spark, sf_small).collect()
    assert rows
    for r in rows:
        parts = r["relative_path"].split("/")
        expected = 1 + (r["database_id"] is not None) + (r["schema_name"] is not None)
        assert len(parts) == expected
        assert not any(c in r["relative_path"] for c in '\\:*?"<>|')


def test_per_table_variants_give_one_row_per_table_and_column(spark, sf_mid):
    from estatelens.operators import schema_reports as sr
    from estatelens.operators import scope
    from estatelens.sources.tables import Estate

    est = Estate(spark, sf_mid)
    found = scope.discover_schemas(est.sql_databases, est.sql_objects)
    scoped = scope.in_scope(est.sql_objects, found)
    per_part = sr.tables_without_pk(scoped, est.sql_indexes)
    per_table = sr.tables_without_pk(scoped, est.sql_indexes, per_table=True)
    keys = ["server_id", "database_id", "object_id"]
    assert per_table.count() == per_part.select(*keys).distinct().count()
    want = {tuple(r[:3]): r[3] for r in per_part.groupBy(*keys).agg(F.sum("row_count")).collect()}
    assert {tuple(r[k] for k in keys): r["row_count"] for r in per_table.collect()} == want
    dd = sr.data_dictionary(scoped, est.sql_objects, est.sql_columns, est.sql_indexes, per_table=True)
    assert dd.count() == dd.select(*keys, "column_id").distinct().count()


def test_reports_over_landed_tables_equal_reports_over_the_snapshot(spark, odd_dir):
    import tempfile

    from estatelens.sources.tables import Estate
    from tests.compare import normalized

    target = tempfile.mkdtemp(prefix="landing-")
    landing.land_catalog(spark, odd_dir, target).collect()
    landed, _, _ = metadata.metadata_reports(Estate.landed(spark, target, odd_dir))
    direct, _, _ = metadata.metadata_reports(Estate(spark, odd_dir))
    for name in ["tables_without_pk", "data_dictionary", "object_summary", "db_permissions", "dependencies"]:
        assert normalized(landed[name].collect()) == normalized(direct[name].collect()), name


def test_mining_writes_no_raw_nodes_and_only_redacted_text(spark, sf_mid):
    import os
    import tempfile

    from pyspark.sql.types import StringType

    from estatelens.functions.text import redact
    from estatelens.plans import mining
    from estatelens.sources.tables import read_raw

    work = os.path.join(tempfile.mkdtemp(prefix="mine-"), "run")
    mined = mining.mine(spark, read_raw(spark, sf_mid, "package_files"), work)
    assert sorted(os.listdir(work)) == ["findings", "packages", "parse_errors"]
    for name in mining.FINDINGS:
        df = mined[name]
        for f in df.schema.fields:
            if isinstance(f.dataType, StringType) and f.name not in ("origin", "path"):
                assert df.filter(~redact(F.col(f.name)).eqNullSafe(F.col(f.name))).count() == 0, (name, f.name)


def test_metadata_run_over_landed_tables(spark, sf_small):
    import tempfile

    from estatelens.sources.tables import Estate

    target = tempfile.mkdtemp(prefix="landing-")
    landing.land_catalog(spark, sf_small, target).collect()
    out = tempfile.mkdtemp(prefix="reports-") + "/run"
    audit, outcomes = metadata.run_reports(spark, Estate.landed(spark, target, sf_small), out)
    assert {o[1] for o in outcomes} == {"OK"}
    direct = JOBS["estate_metadata_run"](spark, sf_small)
    key = ["report", "server_id", "database_id", "schema_name", "rows"]
    assert sorted(tuple(r) for r in audit.select(*key).collect()) == sorted(tuple(r) for r in direct.select(*key).collect())
