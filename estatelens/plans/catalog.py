"""Runnable catalog reports over a snapshot folder.

Each function takes a session and the folder holding the landed tables and
returns the report for the whole estate: every server, every in-scope
database and every discovered schema in one plan.  ``databases`` and
``schemas`` are the optional comma-separated scope lists of a metadata run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estatelens.operators import database as db
from estatelens.operators import instance as inst
from estatelens.operators import schema_reports as sr
from estatelens.operators import scope
from estatelens.sources.tables import Estate


def _scope(est: Estate, databases: str | None, schemas: str | None):
    dbs = scope.discover_databases(est.sql_databases, databases)
    found = scope.discover_schemas(
        est.sql_databases, est.sql_objects, schemas, dbs if databases else None
    )
    return dbs, found, scope.in_scope(est.sql_objects, found)


# Instance reports -----------------------------------------------------------


def server_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each server's major version, release and version-dependent features."""
    return inst.server_version(Estate(spark, source_dir).sql_instances)


def server_config(spark: SparkSession, source_dir: str) -> DataFrame:
    """One configuration row per server."""
    est = Estate(spark, source_dir)
    return inst.server_config(est.sql_instances, est.sql_databases)


def linked_servers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Linked servers of each instance."""
    return inst.linked_servers(Estate(spark, source_dir).sql_instances)


def agent_jobs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Agent jobs, one row per step and schedule."""
    return inst.agent_jobs(Estate(spark, source_dir).agent_job_steps)


def server_logins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Server logins without the built-in ones."""
    return inst.server_logins(Estate(spark, source_dir).sql_principals)


def database_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every user database with its data and log size."""
    return inst.database_summary(Estate(spark, source_dir).sql_databases)


def discover_databases(spark: SparkSession, source_dir: str, names: str | None = None) -> DataFrame:
    """Databases a metadata run covers."""
    return scope.discover_databases(Estate(spark, source_dir).sql_databases, names)


def discover_schemas(spark: SparkSession, source_dir: str, names: str | None = None) -> DataFrame:
    """Schemas of the in-scope databases that the schema reports cover."""
    est = Estate(spark, source_dir)
    return scope.discover_schemas(est.sql_databases, est.sql_objects, names)


# Database reports -----------------------------------------------------------


def db_principals(spark: SparkSession, source_dir: str, databases: str | None = None) -> DataFrame:
    """Users and roles of each in-scope database."""
    est = Estate(spark, source_dir)
    dbs = scope.discover_databases(est.sql_databases, databases)
    return db.db_principals(est.sql_principals, dbs, est.sql_instances)


def role_members(spark: SparkSession, source_dir: str, databases: str | None = None) -> DataFrame:
    """Direct role memberships in each in-scope database."""
    est = Estate(spark, source_dir)
    dbs = scope.discover_databases(est.sql_databases, databases)
    return db.role_members(est.sql_principals, dbs)


def db_permissions(spark: SparkSession, source_dir: str, databases: str | None = None) -> DataFrame:
    """Permissions of each database principal."""
    est = Estate(spark, source_dir)
    dbs = scope.discover_databases(est.sql_databases, databases)
    return db.db_permissions(est.sql_principals, dbs, est.sql_objects)


def object_summary(spark: SparkSession, source_dir: str, databases: str | None = None) -> DataFrame:
    """User objects per schema and type in each in-scope database."""
    est = Estate(spark, source_dir)
    dbs = scope.discover_databases(est.sql_databases, databases)
    return db.object_summary(est.sql_objects, dbs)


# Schema reports -------------------------------------------------------------


def tables_without_pk(
    spark: SparkSession, source_dir: str, databases: str | None = None, schemas: str | None = None
) -> DataFrame:
    """In-scope tables without a primary key, flagged as change-capture risks."""
    est = Estate(spark, source_dir)
    _, _, scoped = _scope(est, databases, schemas)
    return sr.tables_without_pk(scoped, est.sql_indexes)


def data_dictionary(
    spark: SparkSession, source_dir: str, databases: str | None = None, schemas: str | None = None
) -> DataFrame:
    """Every column of every in-scope table."""
    est = Estate(spark, source_dir)
    _, _, scoped = _scope(est, databases, schemas)
    return sr.data_dictionary(scoped, est.sql_objects, est.sql_columns, est.sql_indexes)


def primary_keys(
    spark: SparkSession, source_dir: str, databases: str | None = None, schemas: str | None = None
) -> DataFrame:
    """Primary key columns of in-scope tables."""
    est = Estate(spark, source_dir)
    _, _, scoped = _scope(est, databases, schemas)
    return sr.primary_keys(scoped, est.sql_columns, est.sql_indexes)


def foreign_keys(
    spark: SparkSession, source_dir: str, databases: str | None = None, schemas: str | None = None
) -> DataFrame:
    """Foreign key column pairs of in-scope child tables."""
    est = Estate(spark, source_dir)
    _, _, scoped = _scope(est, databases, schemas)
    return sr.foreign_keys(scoped, est.sql_objects, est.sql_columns)


def index_definitions(
    spark: SparkSession, source_dir: str, databases: str | None = None, schemas: str | None = None
) -> DataFrame:
    """Named indexes of in-scope tables with their column lists."""
    est = Estate(spark, source_dir)
    _, _, scoped = _scope(est, databases, schemas)
    return sr.index_definitions(scoped, est.sql_columns, est.sql_indexes)


def check_constraints(
    spark: SparkSession, source_dir: str, databases: str | None = None, schemas: str | None = None
) -> DataFrame:
    """Check constraints of in-scope tables."""
    est = Estate(spark, source_dir)
    _, _, scoped = _scope(est, databases, schemas)
    return sr.check_constraints(scoped, est.sql_objects)


def procedure_code(
    spark: SparkSession, source_dir: str, databases: str | None = None, schemas: str | None = None
) -> DataFrame:
    """Source of in-scope stored procedures."""
    est = Estate(spark, source_dir)
    _, _, scoped = _scope(est, databases, schemas)
    return sr.procedure_code(scoped)


def function_code(
    spark: SparkSession, source_dir: str, databases: str | None = None, schemas: str | None = None
) -> DataFrame:
    """Source of in-scope user functions."""
    est = Estate(spark, source_dir)
    _, _, scoped = _scope(est, databases, schemas)
    return sr.function_code(scoped)


def trigger_code(
    spark: SparkSession, source_dir: str, databases: str | None = None, schemas: str | None = None
) -> DataFrame:
    """Source of triggers on in-scope tables."""
    est = Estate(spark, source_dir)
    _, _, scoped = _scope(est, databases, schemas)
    return sr.trigger_code(scoped, est.sql_objects)


def view_code(
    spark: SparkSession, source_dir: str, databases: str | None = None, schemas: str | None = None
) -> DataFrame:
    """Source of in-scope views."""
    est = Estate(spark, source_dir)
    _, _, scoped = _scope(est, databases, schemas)
    return sr.view_code(scoped)


def table_sizes(
    spark: SparkSession, source_dir: str, databases: str | None = None, schemas: str | None = None
) -> DataFrame:
    """Space of in-scope tables by partition row count."""
    est = Estate(spark, source_dir)
    _, _, scoped = _scope(est, databases, schemas)
    return sr.table_sizes(scoped, est.sql_indexes)


def table_sizes_per_table(
    spark: SparkSession, source_dir: str, databases: str | None = None, schemas: str | None = None
) -> DataFrame:
    """Space and rows of in-scope tables, one row per table."""
    est = Estate(spark, source_dir)
    _, _, scoped = _scope(est, databases, schemas)
    return sr.table_sizes_per_table(scoped, est.sql_indexes)


def extended_properties(
    spark: SparkSession, source_dir: str, databases: str | None = None, schemas: str | None = None
) -> DataFrame:
    """Descriptive properties of in-scope objects and columns."""
    est = Estate(spark, source_dir)
    _, _, scoped = _scope(est, databases, schemas)
    return sr.extended_properties(scoped, est.sql_columns)


def dependencies(
    spark: SparkSession, source_dir: str, databases: str | None = None, schemas: str | None = None
) -> DataFrame:
    """Dependency edges into or out of each discovered schema."""
    est = Estate(spark, source_dir)
    _, found, _ = _scope(est, databases, schemas)
    return sr.dependencies(est.sql_dependencies, est.sql_objects, found)


def user_types(
    spark: SparkSession, source_dir: str, databases: str | None = None, schemas: str | None = None
) -> DataFrame:
    """User-defined types of discovered schemas."""
    est = Estate(spark, source_dir)
    _, found, _ = _scope(est, databases, schemas)
    return sr.user_types(est.sql_databases, found)
