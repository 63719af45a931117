"""Agent job analysis: step inventory, ETL, T-SQL and shell steps, package
paths named in job commands, and the folders to scan for package files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.functions.codes import frequency
from estatelens.functions.names import split_list, strip_space
from estatelens.operators.instance import agent_jobs

STEP_KEYS = ["server_id", "job_id", "step_id"]


def job_steps(steps: DataFrame) -> DataFrame:
    """Every step with its schedules and a readable frequency."""
    rows = agent_jobs(steps)
    return rows.select(
        "server_id",
        "job_id",
        "job_name",
        "job_enabled",
        F.col("description").alias("job_description"),
        "category",
        "step_id",
        "step_name",
        "subsystem",
        "step_command",
        "database_name",
        "output_file_name",
        "schedule_id",
        "schedule_name",
        "schedule_enabled",
        frequency(F.col("freq_type")).alias("frequency"),
        "active_start_time",
    )


def _subsystem_in(*names: str):
    return F.lower(F.col("subsystem")).isin([n.lower() for n in names])


def ssis_job_steps(steps: DataFrame) -> DataFrame:
    """Steps that run or reference ETL packages."""
    cmd = F.lower(F.col("command"))
    hit = (
        _subsystem_in("SSIS")
        | cmd.contains("dtsx")
        | cmd.contains("ssisdb")
        | cmd.contains(".ispac")
    )
    return steps.filter(F.col("step_id").isNotNull() & hit).select(
        *STEP_KEYS, "job_name", "step_name", "subsystem", F.col("command").alias("ssis_command")
    )


def tsql_job_steps(steps: DataFrame) -> DataFrame:
    """T-SQL step commands as single-line statements, kept whole."""
    one_line = F.translate(F.col("command"), "\r\n", "  ")
    return steps.filter(
        _subsystem_in("TSQL") & (F.char_length(F.rtrim(F.col("command"))) > 10)
    ).select(*STEP_KEYS, "job_name", "step_name", strip_space(one_line).alias("sql_text"))


def shell_job_steps(steps: DataFrame) -> DataFrame:
    """Steps that run operating-system commands or PowerShell."""
    return steps.filter(_subsystem_in("CmdExec", "PowerShell")).select(
        *STEP_KEYS, "job_name", "step_name", "subsystem", F.col("command").alias("script_command")
    )


def job_package_paths(steps: DataFrame) -> DataFrame:
    """Package locations named in ETL, command and PowerShell steps.

    After ``/FILE `` the path runs from 7 characters past its start up to the
    next double quote (NULL without one); otherwise the command is cut after
    its last backslash.
    """
    named = F.col("command").rlike("(?i)/FILE ")
    in_quotes = r'(?is)^.*?/FILE .([^"]*)"'
    quoted = F.when(F.col("command").rlike(in_quotes), F.regexp_extract("command", in_quotes, 1))
    folder = F.regexp_extract(F.col("command"), r"(?s)^(.*\\)", 1)
    unquoted = F.when(folder != "", folder).otherwise(F.rtrim(F.col("command")))
    cmd = F.lower(F.col("command"))
    rows = steps.filter(
        _subsystem_in("SSIS", "CmdExec", "PowerShell")
        & (cmd.contains("/file ") | cmd.contains(".dtsx") | named)
    )
    return (
        rows.select("server_id", F.when(named, quoted).otherwise(unquoted).alias("dtsx_path"))
        .filter(F.col("dtsx_path").isNotNull())
        .distinct()
    )


def search_roots(steps: DataFrame, roots: str | None = None) -> DataFrame:
    """Configured roots plus the parent folder of every job-referenced package.

    Roots are de-duplicated per server ignoring case; among case variants the
    smallest in code point order is kept.
    """
    paths = job_package_paths(steps).filter(F.col("dtsx_path").contains("\\"))
    trimmed = F.regexp_replace(F.col("dtsx_path"), r"\\+$", "")
    parent = F.regexp_extract(trimmed, r"(?s)^(.*)\\", 1)
    parent = F.when(parent.rlike(r"^[A-Za-z]:$"), F.concat(parent, F.lit("\\"))).otherwise(parent)
    found = paths.select("server_id", parent.alias("root")).filter(F.col("root") != "")
    configured = split_list(roots)
    if configured:
        servers = steps.select("server_id").distinct()
        given = servers.withColumn("root", F.explode(F.array(*[F.lit(r) for r in configured])))
        found = found.unionByName(given)
    return found.groupBy("server_id", F.lower("root").alias("_key")).agg(F.min("root").alias("root")).select(
        "server_id", "root"
    )
