"""ETL catalog reports: presence, environments, parameters, deployed packages,
execution history, projects and packages stored in the agent database."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelens.functions.codes import SENSITIVE_MASK, status_desc
from estatelens.functions.names import name_key, strip_space
from estatelens.functions.text import last_segment

EXECUTION_COLUMNS = [
    "server_id",
    "execution_id",
    "folder_name",
    "project_name",
    "package_name",
    "status",
    "start_time",
    "end_time",
    "executed_as_name",
    "landed_at",
]


def latest_executions(executions: DataFrame) -> DataFrame:
    """One row per (server_id, execution_id): the version landed last.

    ``max_by`` is a partial aggregate, so an execution landed many times is
    combined map-side before the shuffle.
    """
    cols = [c for c in EXECUTION_COLUMNS if c not in ("server_id", "execution_id")]
    latest = F.max_by(F.struct(*cols), F.col("landed_at"))
    return (
        executions.groupBy("server_id", "execution_id")
        .agg(latest.alias("r"))
        .select("server_id", "execution_id", *[F.col(f"r.{c}").alias(c) for c in cols])
    )


def duration_seconds(start, end):
    """Second boundaries crossed between start and end; NULL while open."""
    return (F.unix_seconds(end) - F.unix_seconds(start)).cast("bigint")


def etl_presence(instances: DataFrame, databases: DataFrame, package_files: DataFrame) -> DataFrame:
    """Whether each server hosts the ETL catalog, and its stored package count."""
    catalog = (
        databases.filter(name_key("name") == "ssisdb")
        .select("server_id")
        .distinct()
        .withColumn("has_catalog", F.lit(True))
    )
    legacy = (
        package_files.filter(F.col("origin") == "msdb")
        .groupBy("server_id")
        .agg(F.count_distinct("path").alias("legacy_package_count"))
    )
    return (
        instances.select("server_id")
        .join(catalog, "server_id", "left")
        .join(legacy, "server_id", "left")
        .select(
            "server_id",
            F.coalesce("has_catalog", F.lit(False)).alias("has_catalog"),
            F.coalesce("legacy_package_count", F.lit(0)).cast("bigint").alias("legacy_package_count"),
        )
    )


def _masked(value, sensitive):
    return F.when(sensitive, F.lit(SENSITIVE_MASK)).otherwise(F.substring(value, 1, 4000))


def environment_variables(environments: DataFrame) -> DataFrame:
    """Environment variables with sensitive values masked."""
    return environments.select(
        "server_id",
        "environment_id",
        "folder_name",
        "environment_name",
        "variable_name",
        F.col("type").alias("data_type"),
        _masked(F.col("value"), F.col("sensitive")).alias("value"),
        "description",
    )


def project_parameters(projects: DataFrame) -> DataFrame:
    """Project-level parameters with sensitive defaults masked."""
    return (
        projects.select(
            "server_id", "project_id", "folder_name", "project_name", F.explode("parameters").alias("p")
        )
        .filter(F.col("p.object_type") == 20)
        .select(
            "server_id",
            "project_id",
            "folder_name",
            "project_name",
            F.col("p.parameter_name").alias("parameter_name"),
            F.col("p.data_type").alias("data_type"),
            _masked(F.col("p.design_default_value"), F.col("p.sensitive")).alias("default_value"),
            F.col("p.description").alias("description"),
            F.col("p.required").alias("required"),
        )
    )


def package_inventory(projects: DataFrame) -> DataFrame:
    """Every deployed package with its folder, project and deployment details."""
    return projects.select(
        "server_id",
        "project_id",
        "folder_name",
        "project_name",
        F.explode("packages").alias("pk"),
        "deployed_by_name",
        "last_deployed_time",
        F.col("description").alias("project_desc"),
    ).select(
        "server_id",
        "project_id",
        "folder_name",
        "project_name",
        F.col("pk.name").alias("package_name"),
        "deployed_by_name",
        "last_deployed_time",
        "project_desc",
    )


def execution_history(executions: DataFrame, n: int = 200) -> DataFrame:
    """Each server's ``n`` most recent executions, status decoded.

    Ranking with ``row_number() <= n`` lets Spark keep only the top ``n`` per
    server in every map task before the shuffle, so a server holding a large
    share of the feed never sends more than ``n`` rows per task.
    """
    latest = latest_executions(executions)
    order = Window.partitionBy("server_id").orderBy(F.col("start_time").desc(), F.col("execution_id").desc())
    return (
        latest.withColumn("_rank", F.row_number().over(order))
        .filter(F.col("_rank") <= n)
        .select(
            "server_id",
            "execution_id",
            "folder_name",
            "project_name",
            "package_name",
            "status",
            status_desc(F.col("status")).alias("status_desc"),
            "start_time",
            "end_time",
            duration_seconds(F.col("start_time"), F.col("end_time")).alias("duration_seconds"),
            "executed_as_name",
        )
    )


def project_list(projects: DataFrame) -> DataFrame:
    """Every deployed project, empty ones too."""
    return projects.select("server_id", "project_id", "folder_name", "project_name")


def archive_path_key(folder_name, project_name):
    """Lower-case catalog path of a project's archive."""
    return F.lower(F.concat(F.lit("\\SSISDB\\"), folder_name, F.lit("\\"), project_name, F.lit(".ispac")))


def project_packages(projects: DataFrame, archive_status: DataFrame) -> DataFrame:
    """Package inventory of projects whose archive is missing or unreadable.

    ``archive_status`` has ``server_id``, ``archive_path`` and ``readable``
    for every catalog archive (see ``sources.artifacts.archive_status``).
    """
    readable = archive_status.filter(F.col("readable")).select(
        "server_id", F.lower("archive_path").alias("_key")
    ).distinct()
    failed = projects.withColumn("_key", archive_path_key(F.col("folder_name"), F.col("project_name"))).join(
        readable, ["server_id", "_key"], "left_anti"
    )
    return failed.select("server_id", "project_id", F.explode("packages").alias("pk")).select(
        "server_id",
        "project_id",
        F.col("pk.name").alias("package_name"),
        F.col("pk.package_format_version").alias("package_format_version"),
        F.col("pk.version_build").alias("version_build"),
        F.col("pk.description").alias("description"),
    )


def _stored_packages(package_files: DataFrame) -> DataFrame:
    """One row per distinct stored package (server, path) of the agent database.

    Only the size of the content is kept, so the package bytes never enter
    the de-duplicating shuffle.
    """
    return (
        package_files.filter(F.col("origin") == "msdb")
        .select("server_id", "path", "folder", "modified_time", F.octet_length("content").alias("_bytes"))
        .distinct()
    )


def legacy_package_inventory(package_files: DataFrame) -> DataFrame:
    """Packages stored in the agent database, with folder and size."""
    return _stored_packages(package_files).select(
        "server_id",
        "path",
        last_segment("path").alias("package_name"),
        "folder",
        F.col("modified_time").alias("created"),
        F.expr("_bytes div 1024").cast("bigint").alias("size_kb"),
    )


def legacy_package_paths(package_files: DataFrame) -> DataFrame:
    """Folder-qualified path and file-safe name of each stored package."""
    package_path = F.concat(F.coalesce(F.col("folder"), F.lit("")), F.lit("\\"), last_segment("path"))
    safe = F.regexp_replace(F.regexp_replace(package_path, r"\\", "_"), "^_", "")
    safe = strip_space(safe)
    return _stored_packages(package_files).select(
        "server_id", "path", package_path.alias("package_path"), safe.alias("safe_name")
    )
