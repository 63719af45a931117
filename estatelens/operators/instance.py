"""Instance-level reports: version, configuration, linked servers, agent jobs,
logins and the database summary.  One plan covers every server at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.functions.codes import BUILTIN_LOGINS, release
from estatelens.functions.names import names_in

# Three dot-separated digit runs, as in 15.0.4153; group 1 is the major number.
VERSION_PATTERN = r"(\d+)\.\d+\.\d+"


def _first_major(text: Column) -> Column:
    found = F.regexp_extract(text, VERSION_PATTERN, 1)
    return F.when(text.isNotNull() & (found != ""), found)


def version_columns(instances: DataFrame) -> DataFrame:
    """``server_id`` with ``major`` and ``release`` for every server.

    The major number comes from ``product_version`` and, failing that, from
    the version banner; with no match anywhere it is 10 and the release
    is 'Unknown'.
    """
    matched = F.coalesce(_first_major(F.col("product_version")), _first_major(F.col("full_version")))
    major_int = matched.try_cast("int")
    return instances.select(
        "*",
        F.coalesce(major_int, F.lit(10)).alias("major"),
        F.when(major_int.isNull(), F.lit("Unknown")).otherwise(release(major_int)).alias("release"),
    )


def server_version(instances: DataFrame) -> DataFrame:
    """Major version, release name and the features that depend on them."""
    v = version_columns(instances)
    return v.select(
        "server_id",
        "product_version",
        "product_level",
        "edition",
        "full_version",
        F.col("major").cast("int").alias("major"),
        "release",
        (F.col("major") >= 14).alias("has_string_agg"),
        (F.col("major") >= 13).alias("has_temporal"),
    )


def server_majors(instances: DataFrame) -> DataFrame:
    """One row per server: ``server_id``, ``major``."""
    return version_columns(instances).select("server_id", "major")


def server_config(instances: DataFrame, databases: DataFrame) -> DataFrame:
    """One configuration row per server, with user database count and memory."""
    user_dbs = (
        databases.filter(F.col("database_id") > 4)
        .groupBy("server_id")
        .agg(F.count(F.lit(1)).alias("user_db_count"))
    )
    v = version_columns(instances)
    memory = F.when(F.col("major") >= 11, F.expr("physical_memory_kb div 1024")).otherwise(
        F.expr("physical_memory_in_bytes div 1048576")
    )
    return v.join(user_dbs, "server_id", "left").select(
        "server_id",
        "server_name",
        "machine_name",
        "instance_name",
        "product_version",
        F.col("product_level").alias("service_pack"),
        "edition",
        "engine_edition",
        "collation",
        "is_clustered",
        "is_hadr",
        "fulltext",
        F.coalesce("user_db_count", F.lit(0)).cast("bigint").alias("user_db_count"),
        F.col("sqlserver_start_time").alias("start_time"),
        memory.cast("bigint").alias("memory_mb"),
        "cpu_count",
    )


def linked_servers(instances: DataFrame) -> DataFrame:
    """Linked servers defined on each instance."""
    return (
        instances.select("server_id", F.explode("linked_servers").alias("l"))
        .filter(F.col("l.is_linked"))
        .select(
            "server_id",
            "l.name",
            "l.product",
            "l.provider",
            "l.data_source",
            "l.catalog",
            "l.is_remote_login_enabled",
            "l.is_data_access_enabled",
            "l.modify_date",
        )
    )


def _job_schedule_rows(job_steps: DataFrame) -> DataFrame:
    """One row per step row and schedule; an empty schedule list keeps the step."""
    return job_steps.select("*", F.explode_outer("schedules").alias("s"))


def agent_jobs(job_steps: DataFrame) -> DataFrame:
    """Agent jobs as one row per step and schedule, keeping bare jobs."""
    return _job_schedule_rows(job_steps).select(
        "server_id",
        "job_id",
        "job_name",
        "job_enabled",
        F.col("job_description").alias("description"),
        F.col("category_name").alias("category"),
        "step_id",
        "step_name",
        "subsystem",
        F.col("command").alias("step_command"),
        "database_name",
        "output_file_name",
        F.col("s.schedule_id").alias("schedule_id"),
        F.col("s.name").alias("schedule_name"),
        F.col("s.enabled").alias("schedule_enabled"),
        F.col("s.freq_type").alias("freq_type"),
        F.col("s.freq_interval").alias("freq_interval"),
        F.col("s.freq_subday_type").alias("freq_subday_type"),
        F.col("s.freq_subday_interval").alias("freq_subday_interval"),
        F.col("s.active_start_time").alias("active_start_time"),
    )


def server_logins(principals: DataFrame) -> DataFrame:
    """Server logins without built-in and certificate-internal ones."""
    return principals.filter(
        F.col("database_id").isNull()
        & F.col("type").isin("S", "U", "G")
        & ~F.col("name").startswith("##")
        & ~names_in("name", BUILTIN_LOGINS)
    ).select(
        "server_id",
        "principal_id",
        "name",
        "type_desc",
        "is_disabled",
        "create_date",
        "modify_date",
        "default_database_name",
        "default_language_name",
    )


def _file_mb(files: Column, file_type: int) -> Column:
    chosen = F.filter(files, lambda f: f["file_type"] == file_type)
    pages = F.aggregate(chosen, F.lit(0).cast("bigint"), lambda acc, f: acc + F.coalesce(f["size_pages"], F.lit(0)))
    return F.when(F.size(chosen) > 0, pages.cast("double") * 8.0 / 1024.0)


def database_summary(databases: DataFrame) -> DataFrame:
    """Every user database, online or not, with data and log size in MB."""
    return databases.filter(F.col("database_id") > 4).select(
        "server_id",
        "database_id",
        "name",
        "create_date",
        "compatibility_level",
        "recovery_model_desc",
        "state_desc",
        "collation_name",
        "is_read_only",
        "is_auto_shrink_on",
        _file_mb(F.col("files"), 0).alias("data_mb"),
        _file_mb(F.col("files"), 1).alias("log_mb"),
    )
