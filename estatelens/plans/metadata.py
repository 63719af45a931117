"""The metadata run: every catalog report for every server, database and schema.

A run computes the reports from one set of loaded tables, writes each as a
table (Parquet, quoted CSV or tab-delimited text) laid out by scope, and returns an audit of the
rows each report produced for each scope.  A report that fails is recorded
and the others continue.  Output folders are taken as arguments and must be
new; the registered jobs write under the session's shared checkpoint folder.
"""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from estatelens.functions.codes import DENIED, UNSAFE_PATH_CHARS
from estatelens.functions.names import name_key
from estatelens.functions.scope_files import row_counter
from estatelens.functions.text import redact_text
from estatelens.operators import database as db
from estatelens.operators import instance, scope
from estatelens.operators import schema_reports as sr
from estatelens.plans.sinks import write_delimited, write_report_csv, write_table, written_files
from estatelens.session import fresh_work_path, local_folder, run_concurrently
from estatelens.sources.tables import Estate


# Column of each schema report that names the schema a row belongs to.
SCHEMA_REPORT_COLUMN = {
    "data_dictionary": "schema",
    "primary_keys": "schema",
    "tables_without_pk": "schema",
    "foreign_keys": "child_schema",
    "index_definitions": "schema",
    "check_constraints": "schema",
    "procedure_code": "schema",
    "function_code": "schema",
    "trigger_code": "table_schema",
    "view_code": "schema",
    "table_sizes": "schema",
    "extended_properties": "schema",
    "dependencies": "scope_schema",
    "user_types": "schema",
}


SERVER_REPORTS = ["server_version", "server_config", "linked_servers", "agent_jobs", "server_logins", "database_summary"]


DATABASE_REPORTS = ["db_principals", "role_members", "db_permissions", "object_summary"]


# Order of a written report's rows inside each scope; the others have none.
REPORT_ORDER = {
    "linked_servers": ["name"],
    "agent_jobs": ["job_name", "step_id"],
    "server_logins": ["name"],
    "database_summary": ["name"],
    "db_principals": ["type_desc", "name"],
    "role_members": ["role_name", "member_name"],
    "db_permissions": ["principal", "permission_name"],
    "object_summary": ["schema", "type_desc"],
    "data_dictionary": ["table_name", "column_id"],
    "primary_keys": ["table_name", "position"],
    "tables_without_pk": ["row_count desc"],
    "foreign_keys": ["child_table", "fk_name", "position"],
    "index_definitions": ["table_name", "index_name"],
    "check_constraints": ["table_name", "constraint_name"],
    "procedure_code": ["sp_name"],
    "function_code": ["function_name"],
    "trigger_code": ["table_name", "trigger_name"],
    "view_code": ["view_name"],
    "table_sizes": ["total_mb desc"],
    "extended_properties": ["object_name", "minor_id"],
    "user_types": ["type_name"],
}


# Folder column of schema reports: the schema's name as the server compares it.
SCHEMA_FOLDER = "schema_folder"


def metadata_reports(
    est: Estate, databases: str | None = None, schemas: str | None = None
) -> tuple[dict[str, DataFrame], DataFrame, DataFrame]:
    """Every catalog report of a metadata run by name, with the run's databases and schemas."""
    dbs = scope.discover_databases(est.sql_databases, databases)
    # Written once: the run's schema reports all read this small table instead of searching the objects again.
    path = fresh_work_path(est.spark, "schemas")
    scope.discover_schemas(est.sql_databases, est.sql_objects, schemas, dbs if databases else None).write.parquet(path)
    found = est.spark.read.parquet(path)
    scoped = scope.in_scope(est.sql_objects, found)
    return {
        "server_version": instance.server_version(est.sql_instances),
        "server_config": instance.server_config(est.sql_instances, est.sql_databases),
        "linked_servers": instance.linked_servers(est.sql_instances),
        "agent_jobs": instance.agent_jobs(est.agent_job_steps),
        "server_logins": instance.server_logins(est.sql_principals),
        "database_summary": instance.database_summary(est.sql_databases),
        "db_principals": db.db_principals(est.sql_principals, dbs, est.sql_instances),
        "role_members": db.role_members(est.sql_principals, dbs),
        "db_permissions": db.db_permissions(est.sql_principals, dbs, est.sql_objects),
        "object_summary": db.object_summary(est.sql_objects, dbs),
        "data_dictionary": sr.data_dictionary(scoped, est.sql_objects, est.sql_columns, est.sql_indexes),
        "primary_keys": sr.primary_keys(scoped, est.sql_columns, est.sql_indexes),
        "tables_without_pk": sr.tables_without_pk(scoped, est.sql_indexes),
        "foreign_keys": sr.foreign_keys(scoped, est.sql_objects, est.sql_columns),
        "index_definitions": sr.index_definitions(scoped, est.sql_columns, est.sql_indexes),
        "check_constraints": sr.check_constraints(scoped, est.sql_objects),
        "procedure_code": sr.procedure_code(scoped),
        "function_code": sr.function_code(scoped),
        "trigger_code": sr.trigger_code(scoped, est.sql_objects),
        "view_code": sr.view_code(scoped),
        "table_sizes": sr.table_sizes(scoped, est.sql_indexes),
        "extended_properties": sr.extended_properties(scoped, est.sql_columns),
        "dependencies": sr.dependencies(est.sql_dependencies, est.sql_objects, found),
        "user_types": sr.user_types(est.sql_databases, found),
    }, dbs, found


def _scope_columns(report: str) -> list[str]:
    if report in SERVER_REPORTS:
        return ["server_id"]
    return ["server_id", "database_id"]


def write_report(df: DataFrame, path: str, report: str, fmt: str) -> None:
    """Write a report in its stated order, laid out by server, database and schema as far as it has them."""
    cols, order = _scope_columns(report), REPORT_ORDER.get(report)
    if report in SCHEMA_REPORT_COLUMN:
        df = df.withColumn(SCHEMA_FOLDER, name_key(SCHEMA_REPORT_COLUMN[report]))
        cols = [*cols, SCHEMA_FOLDER]
    if fmt == "csv":
        write_report_csv(df, path, order, cols)
    elif fmt == "delimited":
        write_delimited(df, path, sep="\t", order=order, partition_by=cols)
    else:
        write_table(df, path, cols, order)


def _rows_read_back(spark: SparkSession, out: str, fmt: str, schemas: dict[str, StructType]) -> DataFrame:
    """Rows of the written reports by report, server, database and the schema name listed in them."""
    separator = {"parquet": None, "csv": ",", "delimited": "\t"}[fmt]
    folder = local_folder(spark, out)
    if folder:
        # A report has a small file for every scope: tasks open them far faster than a table scan does.
        report = F.split("path", "/")[folder.count("/") + 1]
        listed = F.create_map(*[F.lit(x) for name in schemas for x in (name, SCHEMA_REPORT_COLUMN.get(name))])
        files = written_files(spark, out).select("path", report.alias("report")).filter(F.col("report").isin(list(schemas)))
        spread = files.select("path", listed[F.col("report")].alias("column")).repartition(4 * spark.sparkContext.defaultParallelism)
        scope_id = {c: F.regexp_extract("path", rf"/{c}=(-?\d+)/", 1).try_cast(t) for c, t in (("server_id", "bigint"), ("database_id", "int"))}
        return spread.mapInArrow(row_counter(separator), "path string, value string, rows long").select(
            report.alias("report"), *[c.alias(n) for n, c in scope_id.items()], F.col("value").alias("_listed"), "rows"
        )
    tables = []
    for name, schema in schemas.items():
        # An empty report has no data files; with the known schema it reads as an empty table.
        reader = spark.read.schema(schema)
        if separator:
            reader = reader.options(header=True, multiLine=True, escape='"', sep=separator)
        written = reader.format("csv" if separator else "parquet").load(f"{out}/{name}")
        tables.append(written.select(
            F.lit(name).alias("report"),
            F.col("server_id").cast("bigint").alias("server_id"),
            (F.lit(None) if name in SERVER_REPORTS else F.col("database_id")).cast("int").alias("database_id"),
            (F.col(SCHEMA_REPORT_COLUMN[name]) if name in SCHEMA_REPORT_COLUMN else F.lit(None).cast("string")).alias("_listed"),
            F.lit(1).cast("bigint").alias("rows"),
        ))
    return reduce(DataFrame.unionByName, tables)


def _report_counts(read_back: DataFrame, found: DataFrame) -> DataFrame:
    """Rows per report and scope, from the rows read back; schema reports count under every schema of that name."""
    by_schema = F.col("report").isin(list(SCHEMA_REPORT_COLUMN))
    placed = read_back.withColumn("_skey", name_key("_listed")).join(
        scope.schema_keys(found), ["server_id", "database_id", "_skey"], "left"
    )
    return (
        placed.filter(F.col("_scope").isNotNull() | ~by_schema)
        # Lists each edge under every schema it concerns, by that schema's own name.
        .filter((F.col("report") != "dependencies") | (F.col("_scope") == F.col("_listed")))
        .filter(F.col("server_id").isNotNull() & (F.col("database_id").isNotNull() | F.col("report").isin(SERVER_REPORTS)))
        .groupBy("report", "server_id", "database_id", "_scope")
        .agg(F.sum("rows").alias("_rows"))
        .toDF("_report", "_server", "_database", "_schema", "_rows")
    )


def _report_scopes(servers: DataFrame, dbs: DataFrame, found: DataFrame) -> DataFrame:
    """Every report with every scope it covers."""
    no_database, no_schema = F.lit(None).cast("int").alias("database_id"), F.lit(None).cast("string").alias("schema_name")
    scopes = [
        (SERVER_REPORTS, servers.select("server_id", no_database, no_schema)),
        (DATABASE_REPORTS, dbs.select("server_id", "database_id", no_schema)),
        (list(SCHEMA_REPORT_COLUMN), found.select("server_id", "database_id", "schema_name")),
    ]
    return reduce(
        DataFrame.unionByName, [df.select(F.explode(F.array(*map(F.lit, names))).alias("report"), "*") for names, df in scopes]
    )


def run_reports(
    spark: SparkSession,
    est: Estate,
    out: str,
    databases: str | None = None,
    schemas: str | None = None,
    fmt: str = "parquet",
    parallel: int = 8,
) -> tuple[DataFrame, list[tuple]]:
    """Write every catalog report and return (audit per report and scope, outcomes).

    ``outcomes`` has one (report, status, error, seconds, path) tuple per
    report; a failing report is recorded there and does not stop the others.
    ``fmt`` is parquet, csv (every field quoted) or delimited (tabs, quoted
    where needed).  Free text is redacted before it is written in any of them.
    Up to ``parallel`` reports are written at once: each is its own Spark
    job, and concurrent jobs keep the executors busy while small reports
    finish.
    """
    reports, dbs, found = metadata_reports(est, databases, schemas)

    def write(name: str, df: DataFrame) -> tuple:
        path = f"{out}/{name}"
        started = time.time()
        try:
            write_report(redact_text(df, keep=set(_scope_columns(name))), path, name, fmt)
        except Exception as exc:  # a failed report is recorded, the run goes on
            return name, "ERROR", str(exc), time.time() - started, path
        return name, "OK", None, time.time() - started, path

    outcomes = run_concurrently([lambda n=name, d=df: write(n, d) for name, df in reports.items()], parallel)
    failed = [name for name, status, *_ in outcomes if status == "ERROR"]
    scopes = _report_scopes(est.sql_instances, dbs, found)
    rows = F.lit(0).cast("bigint")
    if len(failed) < len(reports):
        schemas = {name: df.schema for name, df in reports.items() if name not in failed}
        counts = _report_counts(_rows_read_back(spark, out, fmt, schemas), found)
        same_scope = [
            F.col(a).eqNullSafe(F.col(b))
            for a, b in zip(["report", "server_id", "database_id", "schema_name"], counts.columns, strict=False)
        ]
        scopes, rows = scopes.join(counts, same_scope, "left"), F.coalesce("_rows", rows)
    lost = F.col("report").isin(failed)
    return scopes.select(
        "report", "server_id", "database_id", "schema_name",
        F.when(~lost, rows).alias("rows"),
        F.when(lost, "ERROR").when(rows > 0, "OK").otherwise("EMPTY").alias("status"),
    ), outcomes


def estate_metadata_run(
    spark: SparkSession, source_dir: str, databases: str | None = None, schemas: str | None = None
) -> DataFrame:
    """Every catalog report for the whole estate, with rows per report and scope."""
    audit, _ = run_reports(spark, Estate(spark, source_dir), fresh_work_path(spark, "metadata"), databases, schemas)
    return audit


def extract_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outcome of each extract of a metadata run: status, rows, size and time.

    Status is OK, PERMISSION_DENIED when the error text says access was
    refused, or ERROR.
    """
    out = fresh_work_path(spark, "metadata")
    audit, outcomes = run_reports(spark, Estate(spark, source_dir), out)
    rows = audit.groupBy("report").agg(F.sum("rows").alias("rows"))
    sizes = (
        written_files(spark, out)
        .withColumn("report", F.regexp_extract("path", r"/metadata-[^/]+/([^/]+)/", 1))
        .groupBy("report")
        .agg(F.sum("length").alias("_bytes"))
    )
    results = spark.createDataFrame(
        [(name, status, error, float(seconds)) for name, status, error, seconds, _ in outcomes],
        "report string, outcome string, error string, seconds double",
    )
    status = (
        F.when(F.col("outcome") == "OK", F.lit("OK"))
        .when(F.col("error").rlike(DENIED), F.lit("PERMISSION_DENIED"))
        .otherwise(F.lit("ERROR"))
    )
    return (
        results.join(rows, "report", "left")
        .join(sizes, "report", "left")
        .select(
            F.col("report").alias("label"),
            status.alias("status"),
            F.col("rows").cast("bigint").alias("rows"),
            F.round(F.coalesce("_bytes", F.lit(0)) / F.lit(1048576.0), 2).alias("size_mb"),
            F.round("seconds", 3).alias("seconds"),
        )
    )


def safe_part(col) -> F.Column:
    """A name with the characters not allowed in a folder name replaced by '_'."""
    return F.regexp_replace(col, UNSAFE_PATH_CHARS, "_")


def output_paths(instances: DataFrame, dbs: DataFrame, found: DataFrame) -> DataFrame:
    """Relative output folder of every server, in-scope database and schema."""
    server_names = instances.select("server_id", safe_part(F.col("server_name")).alias("_server"))
    db_names = dbs.select("server_id", "database_id", safe_part(F.col("name")).alias("_db"))
    servers = server_names.select(
        "server_id",
        F.lit(None).cast("int").alias("database_id"),
        F.lit(None).cast("string").alias("schema_name"),
        F.col("_server").alias("relative_path"),
    )
    databases = db_names.join(server_names, "server_id", "inner").select(
        "server_id",
        "database_id",
        F.lit(None).cast("string").alias("schema_name"),
        F.concat_ws("/", "_server", "_db").alias("relative_path"),
    )
    schemas = (
        found.join(db_names, ["server_id", "database_id"], "inner")
        .join(server_names, "server_id", "inner")
        .select(
            "server_id",
            "database_id",
            "schema_name",
            F.concat_ws("/", "_server", "_db", safe_part(F.col("schema_name"))).alias("relative_path"),
        )
    )
    return servers.unionByName(databases).unionByName(schemas)


def report_output_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Relative output folder of every server, in-scope database and discovered schema."""
    est = Estate(spark, source_dir)
    dbs = scope.discover_databases(est.sql_databases)
    found = scope.discover_schemas(est.sql_databases, est.sql_objects)
    return output_paths(est.sql_instances, dbs, found)


def report_csv_export(spark: SparkSession, source_dir: str, fmt: str = "csv") -> DataFrame:
    """Every catalog report as quoted UTF-8 CSV with a header, laid out by scope.

    With ``fmt`` "delimited" the files are plain tab-delimited text instead.
    Free text is redacted before it is written.  Returns rows per report and
    scope as read back from the files.
    """
    audit, _ = run_reports(spark, Estate(spark, source_dir), fresh_work_path(spark, "csv"), fmt=fmt)
    return audit


def summarize_output(spark: SparkSession, root: str) -> DataFrame:
    """Files and MB per top folder under ``root`` and in total (halves to even)."""
    rel = F.regexp_replace(F.col("path"), r"^.*?" + root.rstrip("/").split("/")[-1] + "/", "")
    top = F.when(rel.contains("/"), F.substring_index(rel, "/", 1))
    return (
        written_files(spark, root)
        .select(top.alias("top_dir"), "length")
        .rollup("top_dir")
        .agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("_bytes"), F.grouping("top_dir").alias("_g"))
        .filter(F.col("top_dir").isNotNull() | (F.col("_g") == 1))
        .select(
            "top_dir",
            (F.col("_g") == 1).alias("is_total"),
            "files",
            F.bround(F.col("_bytes") / F.lit(1048576.0), 2).alias("size_mb"),
        )
    )


def output_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Files and MB written by a CSV export of the estate, per report folder and in total."""
    out = fresh_work_path(spark, "csv")
    run_reports(spark, Estate(spark, source_dir), out, fmt="csv")
    return summarize_output(spark, out)
