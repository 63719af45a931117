"""Runnable ETL, agent-job, execution-feed and package reports over a snapshot folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from estatelens.operators import etl, executions, jobs, run_history, schedules
from estatelens.operators import packages as pk
from estatelens.sources import artifacts as art
from estatelens.sources.tables import Estate

# ETL catalog ----------------------------------------------------------------


def etl_presence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each server hosts the ETL catalog, and its stored package count."""
    est = Estate(spark, source_dir)
    return etl.etl_presence(est.sql_instances, est.sql_databases, est.package_files)


def environment_variables(spark: SparkSession, source_dir: str) -> DataFrame:
    """ETL environment variables, sensitive values masked."""
    return etl.environment_variables(Estate(spark, source_dir).ssis_environments)


def project_parameters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Project-level ETL parameters, sensitive defaults masked."""
    return etl.project_parameters(Estate(spark, source_dir).ssis_projects)


def package_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every deployed package."""
    return etl.package_inventory(Estate(spark, source_dir).ssis_projects)


def execution_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each server's 200 most recent executions."""
    return etl.execution_history(Estate(spark, source_dir).etl_executions)


def project_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every deployed project: the work list for archive export."""
    return etl.project_list(Estate(spark, source_dir).ssis_projects)


def project_packages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Package inventory of projects whose archive could not be exported."""
    est = Estate(spark, source_dir)
    status = art.archive_status(art.unpack_archives(est.package_files))
    return etl.project_packages(est.ssis_projects, status)


def legacy_package_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Packages stored in each server's agent database."""
    return etl.legacy_package_inventory(Estate(spark, source_dir).package_files)


def legacy_package_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Folder-qualified path and safe file name of each stored package."""
    return etl.legacy_package_paths(Estate(spark, source_dir).package_files)


# Agent jobs -----------------------------------------------------------------


def job_steps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every job step with schedules and readable frequency."""
    return jobs.job_steps(Estate(spark, source_dir).agent_job_steps)


def ssis_job_steps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job steps that run or reference ETL packages."""
    return jobs.ssis_job_steps(Estate(spark, source_dir).agent_job_steps)


def tsql_job_steps(spark: SparkSession, source_dir: str) -> DataFrame:
    """T-SQL job steps as single-line statements."""
    return jobs.tsql_job_steps(Estate(spark, source_dir).agent_job_steps)


def shell_job_steps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job steps that run operating-system commands or PowerShell."""
    return jobs.shell_job_steps(Estate(spark, source_dir).agent_job_steps)


def job_package_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Package locations named in job commands."""
    return jobs.job_package_paths(Estate(spark, source_dir).agent_job_steps)


def search_roots(spark: SparkSession, source_dir: str, roots: str | None = None) -> DataFrame:
    """Folders to scan for packages: configured roots plus job-referenced folders."""
    return jobs.search_roots(Estate(spark, source_dir).agent_job_steps, roots)


# The month after the snapshot, for which planned runs are listed.
PLANNED = (dt.date(2026, 7, 1), dt.date(2026, 8, 1))


def job_schedule_calendar(spark: SparkSession, source_dir: str, start: dt.date = PLANNED[0], end: dt.date = PLANNED[1]) -> DataFrame:
    """Planned run times of every enabled schedule from ``start`` to before ``end``."""
    return schedules.job_schedule_calendar(Estate(spark, source_dir).agent_schedules, start, end)


def job_run_overlaps(spark: SparkSession, source_dir: str, start: dt.date = PLANNED[0], end: dt.date = PLANNED[1]) -> DataFrame:
    """Planned runs that start while other jobs of the same server are running."""
    return schedules.job_run_overlaps(Estate(spark, source_dir).agent_schedules, start, end)


# Execution feed -------------------------------------------------------------


def package_failure_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failure rate and last failure of every package."""
    return executions.package_failure_rates(Estate(spark, source_dir).etl_executions)


def package_duration_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 95th percentile run time of every package."""
    return executions.package_duration_percentiles(Estate(spark, source_dir).etl_executions)


def executor_distinct_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct accounts running packages, per server."""
    return executions.executor_distinct_counts(Estate(spark, source_dir).etl_executions)


def long_running_executions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Finished executions over three times their package's median."""
    return executions.long_running_executions(Estate(spark, source_dir).etl_executions)


def execution_landing_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the execution feed arrives per server."""
    return executions.execution_landing_quality(Estate(spark, source_dir).etl_executions)


def execution_daily_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estate-wide daily runs and failures with a trailing 7-day mean."""
    return executions.execution_daily_trend(Estate(spark, source_dir).etl_executions)


def busiest_packages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten most executed packages of each server."""
    return executions.busiest_packages(Estate(spark, source_dir).etl_executions)


def execution_concurrency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each server's daily peak of executions running at once."""
    return run_history.execution_concurrency(Estate(spark, source_dir).etl_executions)


def package_outages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every package's runs of failures without a success, and its recovery."""
    return run_history.package_outages(Estate(spark, source_dir).etl_executions)


def package_execution_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every deployed package with its number of runs, last start and last failure."""
    est = Estate(spark, source_dir)
    return executions.package_execution_coverage(etl.package_inventory(est.ssis_projects), est.etl_executions)


# Package artifacts and mining ------------------------------------------------


def project_archive_unpack(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members of deployed project archives, one error row per bad archive."""
    return art.project_archive_unpack(Estate(spark, source_dir).package_files)


def legacy_package_decode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Packages stored in the agent database, decoded to text."""
    return art.legacy_package_decode(Estate(spark, source_dir).package_files)


def _nodes(spark: SparkSession, source_dir: str):
    packages = art.packages(Estate(spark, source_dir).package_files)
    return packages, pk.shred_packages(packages)


def package_nodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every package shredded into one row per XML element."""
    return pk.package_nodes(_nodes(spark, source_dir)[1])


def package_connections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Connection managers of every package."""
    return pk.package_connections(_nodes(spark, source_dir)[1])


def package_sql_tasks(spark: SparkSession, source_dir: str) -> DataFrame:
    """SQL statements of Execute SQL tasks."""
    return pk.package_sql_tasks(_nodes(spark, source_dir)[1])


def package_sql_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tables and queries that data-flow components read or write."""
    return pk.package_sql_sources(_nodes(spark, source_dir)[1])


def package_cdata_sql(spark: SparkSession, source_dir: str) -> DataFrame:
    """SQL statements in CDATA sections."""
    packages, nodes = _nodes(spark, source_dir)
    return pk.package_cdata_sql(packages, nodes)


def package_scripts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Script task source files, base64 decoded where stored so."""
    return pk.package_scripts(_nodes(spark, source_dir)[1])


def package_dataflows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Data-flow components classed as source, destination or transform."""
    return pk.package_dataflows(_nodes(spark, source_dir)[1])
