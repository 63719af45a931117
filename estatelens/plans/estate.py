"""Runnable estate-wide queries: rankings, closures, inventories and scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estatelens.operators import estate as es
from estatelens.operators import drift, graphs, jobs, migration, module_access, package_estate, permissions, run_order, scope, table_facts, table_use
from estatelens.operators import packages as pk
from estatelens.session import fresh_work_path
from estatelens.sources import artifacts as art
from estatelens.sources.tables import Estate, read_raw

# Term the registered code search looks for: direct reads of sales orders.
DEFAULT_SEARCH_TERM = "Orders"


def estate_cdc_risk_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every table without a primary key, ranked by rows across the estate."""
    est = Estate(spark, source_dir)
    return es.estate_cdc_risk_ranking(est.sql_instances, est.sql_databases, est.sql_objects, est.sql_indexes)


def dependency_impact_closure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Everything that depends on each object, directly or through other code."""
    return graphs.dependency_impact_closure(Estate(spark, source_dir).sql_dependencies)


def role_membership_closure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Effective (nested) roles of each database principal."""
    return graphs.role_membership_closure(Estate(spark, source_dir).sql_principals)


def foreign_key_load_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load level of every table so referenced tables load first."""
    return graphs.foreign_key_load_order(Estate(spark, source_dir).sql_objects)


def estate_inventory_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-server counts of databases, tables, columns, modules, jobs and packages."""
    est = Estate(spark, source_dir)
    return es.estate_inventory_counts(
        est.sql_instances,
        est.sql_databases,
        est.sql_objects,
        est.sql_columns,
        est.agent_job_steps,
        est.ssis_projects,
        est.package_files,
    )


def secret_exposure_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values per server and source in which the redaction patterns find a secret.

    Rows are counted as landed, repeats included.
    """
    files = read_raw(spark, source_dir, "package_files")
    return es.secret_exposure_scan(
        read_raw(spark, source_dir, "sql_objects"),
        read_raw(spark, source_dir, "agent_job_steps"),
        read_raw(spark, source_dir, "ssis_environments"),
        read_raw(spark, source_dir, "ssis_projects"),
        art.artifacts(files),
    )


def job_package_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether packages named by jobs exist on disk or in the catalog."""
    est = Estate(spark, source_dir)
    on_disk = art.scan_filter(est.package_files)  # steps name packages by path, so no file is decoded
    return es.job_package_coverage(est.agent_job_steps, on_disk, est.ssis_projects)


def package_connection_targets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Servers and databases that packages connect to, known instances flagged."""
    est = Estate(spark, source_dir)
    nodes = pk.shred_packages(art.packages(est.package_files))
    return es.package_connection_targets(pk.package_connections(nodes), est.sql_instances)


def code_search(spark: SparkSession, source_dir: str, term: str = DEFAULT_SEARCH_TERM) -> DataFrame:
    """Code modules whose source mentions ``term``, ignoring case."""
    return es.code_search(Estate(spark, source_dir).sql_objects, term)


def redact_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Module source text with passwords, tokens and keys masked."""
    return es.redact_secrets(Estate(spark, source_dir).sql_objects)


def unused_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tables that no code, foreign key, package or agent job mentions, largest first."""
    est = Estate(spark, source_dir)
    packages = art.packages(est.package_files)
    nodes = pk.shred_packages(packages)
    texts = [
        pk.package_sql_tasks(nodes).select("sql_text"),
        pk.package_cdata_sql(packages, nodes).select("sql_text"),
        pk.package_sql_sources(nodes).select("value"),
        jobs.tsql_job_steps(est.agent_job_steps).select("sql_text"),
    ]
    return table_use.unused_tables(_scoped(est), est.sql_objects, est.sql_databases, est.sql_indexes, est.sql_dependencies, texts)


def schema_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns added, dropped or retyped between successive snapshots of a database."""
    return drift.schema_drift(Estate(spark, source_dir).schema_snapshots)


def effective_permissions(spark: SparkSession, source_dir: str) -> DataFrame:
    """What every database user may do, through own grants and roles."""
    return permissions.effective_permissions(Estate(spark, source_dir).sql_principals)


def package_copy_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each stored copy of a package is current, outdated, damaged or in conflict."""
    return package_estate.package_copy_status(Estate(spark, source_dir).package_versions)


def package_connection_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Connection strings per package that hold a credential, before and after redaction."""
    est = Estate(spark, source_dir)
    return package_estate.package_connection_secrets(art.packages(est.package_files), est.package_versions)


def table_lineage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which tables feed which others through the data flows of packages."""
    return package_estate.table_lineage(pk.shred_packages(art.packages(Estate(spark, source_dir).package_files)))


def _scoped(est: Estate) -> DataFrame:
    return scope.in_scope(est.sql_objects, scope.discover_schemas(est.sql_databases, est.sql_objects))


def migration_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Databases that refer to each other, directly or through others."""
    est = Estate(spark, source_dir)
    return migration.migration_groups(est.sql_instances, est.sql_databases, est.sql_dependencies)


def server_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every place in the estate that names a server to connect to."""
    est = Estate(spark, source_dir)
    connections = pk.connection_managers(pk.shred_packages(art.packages(est.package_files)))
    # Written first, so that Spark knows how few names there are before it decides how to join all words with them.
    path = fresh_work_path(spark, "server-names")
    migration.server_names(est.sql_instances, connections).write.parquet(path)
    return migration.server_references(
        spark.read.parquet(path),
        est.sql_instances,
        est.sql_objects,
        est.agent_job_steps,
        est.ssis_projects,
        est.ssis_environments,
        art.artifacts(est.package_files),
    )


def change_capture_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """The columns that identify each table's rows for change capture."""
    est = Estate(spark, source_dir)
    return table_facts.change_capture_keys(_scoped(est), est.sql_columns, est.sql_indexes)


def table_context_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the catalog knows about each table, one text row per table."""
    est = Estate(spark, source_dir)
    return table_facts.table_context_documents(_scoped(est), est.sql_objects, est.sql_columns, est.sql_indexes, est.sql_dependencies)


def module_table_access(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which tables and views each code module reads and writes."""
    est = Estate(spark, source_dir)
    return module_access.module_table_access(est.sql_databases, est.sql_objects)


def package_run_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Levels in which packages can run, each after those that write what it reads."""
    nodes = pk.shred_packages(art.packages(Estate(spark, source_dir).package_files))
    return run_order.package_run_order(nodes)
