"""Package mining and the ETL export run.

Artifacts are decoded and packages are shredded once into a node table kept
inside Spark (never written: it holds raw attribute values).  The redacted
findings, parse errors and package keys are written under the run's folder,
and every summary and rendered report is computed from those.  Writes run
concurrently; one bad file never stops the others.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatelens.functions.text import redact, redact_text
from estatelens.operators import etl, jobs
from estatelens.operators import packages as pk
from estatelens.plans.sinks import write_table, write_text_reports
from estatelens.session import fresh_work_path, run_concurrently
from estatelens.sources import artifacts as art
from estatelens.sources.tables import Estate


KEYS = ["server_id", "origin", "path"]


FINDINGS = ["connections", "sql_tasks", "sql_sources", "cdata_sql", "scripts", "dataflow_components"]


# Order of a written report's rows inside each server; the others have none.
REPORT_ORDER = {
    "environment_variables": ["folder_name", "environment_name", "variable_name"],
    "project_parameters": ["folder_name", "project_name", "parameter_name"],
    "package_inventory": ["folder_name", "project_name", "package_name"],
    "execution_history": ["start_time desc"],
    "project_list": ["folder_name", "project_name"],
    "legacy_package_inventory": ["folder", "package_name"],
    "job_steps": ["job_name", "step_id"],
    "ssis_job_steps": ["job_name", "step_id"],
    "tsql_job_steps": ["job_name", "step_id"],
    "shell_job_steps": ["job_name", "step_id"],
}


def mine(spark: SparkSession, package_files: DataFrame, work: str, parallel: int = 8) -> dict[str, DataFrame]:
    """Parse every package once and write what mining keeps; return the written tables.

    The node table holds raw attribute values (connection strings with their
    passwords), so it is only persisted inside Spark while the findings are
    computed and is never written: what lands under ``work`` is the redacted
    findings, the parse errors (keys and messages) and the package keys.
    """
    unpacked = art.unpack_archives(package_files)
    artifacts = art.artifacts(package_files, unpacked)
    packages = artifacts.filter(F.col("is_package"))
    nodes = pk.shred_packages(packages).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        nodes.count()  # computed once, before several jobs read it
        findings = {
            "connections": pk.package_connections(nodes),
            "sql_tasks": pk.package_sql_tasks(nodes),
            "sql_sources": pk.package_sql_sources(nodes),
            "cdata_sql": pk.package_cdata_sql(packages, nodes),
            "scripts": pk.package_scripts(nodes),
            "dataflow_components": pk.package_dataflows(nodes),
        }
        writes = [
            lambda n=name, d=df: d.hint("rebalance", "server_id").write.partitionBy("server_id").parquet(
                f"{work}/findings/{n}"
            )
            for name, df in findings.items()
        ]
        writes.append(lambda: pk.parse_errors(nodes).write.parquet(f"{work}/parse_errors"))
        writes.append(lambda: nodes.select(*KEYS).distinct().write.parquet(f"{work}/packages"))
        run_concurrently(writes, parallel)
    finally:
        nodes.unpersist()
    # Read with their schemas: a kind without findings leaves no files to infer one from.
    tables = {name: spark.read.schema(findings[name].schema).parquet(f"{work}/findings/{name}") for name in FINDINGS}
    tables["parse_errors"] = spark.read.schema("server_id bigint, origin string, path string, parse_error string").parquet(
        f"{work}/parse_errors"
    )
    tables["packages"] = spark.read.schema(packages.select(*KEYS).schema).parquet(f"{work}/packages")
    tables["artifacts"] = artifacts
    return tables


def parsed_packages(mined: dict[str, DataFrame]) -> DataFrame:
    """Keys of the packages that parsed."""
    return mined["packages"].join(mined["parse_errors"].select(*KEYS), KEYS, "left_anti")


def mining_summary(mined: dict[str, DataFrame]) -> DataFrame:
    """One row per package artifact: whether it parsed and its finding counts."""
    errors = mined["parse_errors"].select(*KEYS).distinct().withColumn("_bad", F.lit(True))
    result = mined["packages"].join(errors, KEYS, "left").withColumn("parsed", F.col("_bad").isNull())
    for name in FINDINGS:
        result = result.join(mined[name].groupBy(*KEYS).agg(F.count(F.lit(1)).alias(name)), KEYS, "left")
    return result.select(
        *KEYS, "parsed", *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in FINDINGS]
    )


def package_mining_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mine every package into findings, reports and redacted copies; one row per package."""
    work = fresh_work_path(spark, "mining")
    mined = mine(spark, Estate(spark, source_dir).package_files, work)
    run_concurrently(
        [
            lambda: write_text_reports(render_reports(parsed_packages(mined), mined), f"{work}/reports"),
            lambda: redacted_artifacts(mined["artifacts"])
            .hint("rebalance", "origin")
            .write.partitionBy("origin")
            .parquet(f"{work}/artifacts"),
        ]
    )
    return mining_summary(mined)


def artifact_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per server: packages seen and report files of each kind written."""
    work = fresh_work_path(spark, "mining")
    per_package = mining_summary(mine(spark, Estate(spark, source_dir).package_files, work))
    return per_package.groupBy("server_id").agg(
        F.count(F.lit(1)).alias("packages"),
        F.count_if("parsed").alias("sql_files"),
        F.count_if("parsed").alias("connection_files"),
        F.count_if(F.col("parsed") & (F.col("dataflow_components") > 0)).alias("dataflow_files"),
        F.count_if(F.col("parsed") & (F.col("scripts") > 0)).alias("script_files"),
    )


def redacted_artifacts(artifacts: DataFrame) -> DataFrame:
    return artifacts.select(*KEYS, "relative_path", redact(F.col("text")).alias("text"))


def store_redacted_artifacts(spark: SparkSession, source_dir: str) -> DataFrame:
    """A redacted copy of every package, configuration file and archive member."""
    out = fresh_work_path(spark, "artifacts")
    artifacts = art.artifacts(Estate(spark, source_dir).package_files)
    copies = redacted_artifacts(artifacts)
    copies.hint("rebalance", "origin").write.partitionBy("origin").parquet(out)
    return spark.read.schema(copies.schema).parquet(out).select(*KEYS, "relative_path", "text")


def _lines(df: DataFrame, report: str, first, second, line) -> DataFrame:
    """Report lines of one finding kind, ordered by (first, second) inside a package."""
    return df.select(
        *KEYS,
        F.lit(report).alias("report"),
        first.cast("bigint").alias("_o1"),
        second.cast("bigint").alias("_o2"),
        line.alias("line"),
    )


def render_reports(parsed: DataFrame, findings: dict[str, DataFrame]) -> DataFrame:
    """Text reports as ordered lines: (server, origin, path, report, line_no, line).

    Connection and SQL reports exist for every parsed package, with a
    placeholder line when empty; script and dataflow reports only with
    findings.  Lines are numbered inside each package and report, so the
    rendering never gathers a whole report into one value.  ``parsed`` holds
    the keys of the packages that parsed; every line is redacted.
    """

    def nz(c):
        return F.coalesce(F.col(c).cast("string"), F.lit(""))

    last = F.lit(1 << 40)
    parts = [
        _lines(
            findings["connections"], "connections", F.col("node_id"), F.lit(0),
            F.concat(F.lit("[Connection] "), nz("name"), F.lit(" | ConnectionString: "), nz("connection_string"),
                     F.lit(" | Server: "), nz("server"), F.lit(" | Database: "), nz("database")),
        ),
        _lines(
            findings["sql_tasks"], "sql", F.col("node_id"), F.lit(0),
            F.concat(F.lit("[SQLTask] "), nz("task_name"), F.lit(": "), nz("sql_text")),
        ),
        _lines(
            findings["sql_sources"], "sql", F.col("node_id"),
            F.when(F.col("attribute") == "OpenRowset", 1).when(F.col("attribute") == "SqlCommand", 2).otherwise(3),
            F.concat(F.lit("["), nz("attribute"), F.lit("] "), nz("task_name"), F.lit(": "), nz("value")),
        ),
        _lines(findings["cdata_sql"], "sql", last, F.col("ordinal"), F.concat(F.lit("[CDATA] "), nz("sql_text"))),
        _lines(
            findings["scripts"], "scripts", F.col("seq"), F.lit(0),
            F.concat(F.lit("// "), nz("script_name"), F.lit(" / "), nz("file_name"), F.lit("\n"), nz("code")),
        ),
        _lines(
            findings["dataflow_components"], "dataflows", F.col("node_id"), F.lit(0),
            F.concat(F.lit("["), nz("type"), F.lit("] "), nz("object_name"), F.lit(" | DataFlow: "), nz("dataflow")),
        ),
    ]
    lines = parts[0]
    for p in parts[1:]:
        lines = lines.unionByName(p)
    placeholders = (
        parsed.select(*KEYS, F.explode(F.array(F.lit("connections"), F.lit("sql"))).alias("report"))
        .join(lines.select(*KEYS, "report").distinct(), [*KEYS, "report"], "left_anti")
        .select(*KEYS, "report", F.lit(0).cast("bigint").alias("_o1"), F.lit(0).cast("bigint").alias("_o2"),
                F.lit("(none found)").alias("line"))
    )
    numbered = lines.unionByName(placeholders).withColumn(
        "line_no", F.row_number().over(Window.partitionBy(*KEYS, "report").orderBy("_o1", "_o2", "line"))
    )
    return numbered.select(*KEYS, "report", F.col("line_no").cast("int"), redact(F.col("line")).alias("line"))


def job_sql_script(job_steps: DataFrame) -> DataFrame:
    """T-SQL of agent job steps as script lines: one script per job, one line per step.

    Lines are numbered inside their job (a group bounded by the job's step
    count), never across a whole server.
    """
    steps = jobs.tsql_job_steps(job_steps)
    order = Window.partitionBy("server_id", "job_id").orderBy("step_id")
    return steps.select(
        "server_id",
        F.lit("agent_job").alias("origin"),
        F.col("job_name").alias("path"),
        F.lit("job_sql").alias("report"),
        F.row_number().over(order).cast("int").alias("line_no"),
        F.concat(
            F.lit("-- "), F.col("job_name"), F.lit(" / "), F.col("step_name"), F.lit("\n"),
            redact(F.col("sql_text")), F.lit("\nGO"),
        ).alias("line"),
    )


def package_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Connection, SQL, script and dataflow reports per package, and one job SQL script per job."""
    est = Estate(spark, source_dir)
    work = fresh_work_path(spark, "reports")
    mined = mine(spark, est.package_files, work)
    return render_reports(parsed_packages(mined), mined).unionByName(job_sql_script(est.agent_job_steps))


def etl_export_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ETL inventory of the whole estate, with a per-server summary.

    Writes the ETL catalog and job reports (free text redacted), the mined
    findings, the rendered package reports and redacted artifact copies.
    """
    est = Estate(spark, source_dir)
    work = fresh_work_path(spark, "etl")
    presence = etl.etl_presence(est.sql_instances, est.sql_databases, est.package_files)
    inventory = etl.package_inventory(est.ssis_projects)
    history = etl.execution_history(est.etl_executions)
    steps = jobs.job_steps(est.agent_job_steps)
    catalog_reports = {
        "environment_variables": etl.environment_variables(est.ssis_environments),
        "project_parameters": etl.project_parameters(est.ssis_projects),
        "package_inventory": inventory,
        "execution_history": history,
        "project_list": etl.project_list(est.ssis_projects),
        "legacy_package_inventory": etl.legacy_package_inventory(est.package_files),
        "job_steps": steps,
        "ssis_job_steps": jobs.ssis_job_steps(est.agent_job_steps),
        "tsql_job_steps": jobs.tsql_job_steps(est.agent_job_steps),
        "shell_job_steps": jobs.shell_job_steps(est.agent_job_steps),
        "job_package_paths": jobs.job_package_paths(est.agent_job_steps),
    }
    writes = [
        lambda n=name, d=df: write_table(
            redact_text(d, keep={"server_id"}), f"{work}/reports/{n}", ["server_id"], REPORT_ORDER.get(n)
        )
        for name, df in catalog_reports.items()
    ]
    mined_tables = mine(spark, est.package_files, work)
    writes.append(
        lambda: redacted_artifacts(mined_tables["artifacts"]).hint("rebalance", "origin").write.partitionBy(
            "origin"
        ).parquet(f"{work}/artifacts")
    )
    run_concurrently(writes)
    mined = mining_summary(mined_tables).groupBy("server_id").agg(
        F.count(F.lit(1)).alias("package_files"),
        F.count_if("parsed").alias("parsed_packages"),
        F.count_if(~F.col("parsed")).alias("failed_packages"),
    )

    def per_server(report: str, name: str) -> DataFrame:
        written = spark.read.schema(catalog_reports[report].schema).parquet(f"{work}/reports/{report}")
        return written.groupBy("server_id").agg(F.count(F.lit(1)).alias(name))

    result = (
        presence.select("server_id", "has_catalog")
        .join(per_server("package_inventory", "deployed_packages"), "server_id", "left")
        .join(per_server("execution_history", "reported_executions"), "server_id", "left")
        .join(per_server("job_steps", "job_steps"), "server_id", "left")
        .join(mined, "server_id", "left")
    )
    counts = ["deployed_packages", "reported_executions", "job_steps", "package_files", "parsed_packages", "failed_packages"]
    return result.select(
        "server_id", "has_catalog", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts]
    )
