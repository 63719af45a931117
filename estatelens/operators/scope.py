"""Which databases and schemas a metadata run reports on.

Scope is data, not a loop: ``discover_databases`` and ``discover_schemas``
return small key tables, and every database or schema report is restricted by
a semi join to them on the scope keys (server, database, schema name key).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.functions.codes import BUILTIN_SCHEMAS, SCHEMA_OBJECT_TYPES
from estatelens.functions.names import name_key, names_in, split_list, type_code

DB_KEYS = ["server_id", "database_id"]
OBJ_KEYS = ["server_id", "database_id", "object_id"]


def online_user_databases(databases: DataFrame) -> DataFrame:
    """User databases (id > 4) that are online."""
    return databases.filter(
        (F.col("database_id") > 4) & (F.upper(F.col("state_desc")) == "ONLINE")
    )


def discover_databases(databases: DataFrame, names: str | None = None) -> DataFrame:
    """Databases a run covers: online user databases, or an explicit name list.

    An explicit comma list (items trimmed, empties dropped) replaces both the
    id and the state test, and matches names ignoring case and trailing spaces.
    """
    items = split_list(names)
    if names is not None and items:
        kept = databases.filter(names_in("name", items))
    else:
        kept = online_user_databases(databases)
    return kept.select("server_id", "database_id", "name")


def discover_schemas(
    databases: DataFrame,
    objects: DataFrame,
    names: str | None = None,
    in_scope_databases: DataFrame | None = None,
) -> DataFrame:
    """Schemas each in-scope database exposes to the schema reports.

    Without a list: schemas owning a table, view, procedure, function or
    trigger, except the built-in ones.  With a comma list: every item in every
    in-scope database, with ``schema_id`` NULL where no such schema exists.
    """
    dbs = (
        in_scope_databases
        if in_scope_databases is not None
        else online_user_databases(databases)
    ).select(*DB_KEYS)
    items = split_list(names)
    if names is not None and items:
        unique_items = list(dict.fromkeys(items))
        listed = dbs.withColumn(
            "schema_name", F.explode(F.array(*[F.lit(item) for item in unique_items]))
        ).withColumn("_skey", name_key("schema_name"))
        known = (
            objects.select(*DB_KEYS, "schema_id", name_key("schema_name").alias("_skey"))
            .groupBy(*DB_KEYS, "_skey")
            .agg(F.min("schema_id").alias("schema_id"))
        )
        return listed.join(known, [*DB_KEYS, "_skey"], "left").select(
            *DB_KEYS, "schema_id", "schema_name"
        )
    owners = objects.filter(type_code("type").isin(SCHEMA_OBJECT_TYPES)).filter(
        ~names_in("schema_name", BUILTIN_SCHEMAS)
    )
    return (
        owners.join(dbs, DB_KEYS, "left_semi")
        .groupBy(*DB_KEYS, "schema_id")
        .agg(F.min("schema_name").alias("schema_name"))
        .select(*DB_KEYS, "schema_id", "schema_name")
    )


def schema_keys(schemas: DataFrame) -> DataFrame:
    """Scope keys of discovered schemas: server, database, schema name key and the schema itself.

    Schemas whose names differ only in case or trailing spaces share a key and all stay.
    """
    return schemas.select(
        *DB_KEYS, name_key("schema_name").alias("_skey"), F.col("schema_name").alias("_scope")
    ).distinct()


def in_scope(objects: DataFrame, schemas: DataFrame, schema_col: str = "schema_name") -> DataFrame:
    """Rows of ``objects`` whose schema is a discovered schema of their database."""
    keys = schema_keys(schemas).select(*DB_KEYS, "_skey")
    return (
        objects.withColumn("_skey", name_key(schema_col))
        .join(keys, [*DB_KEYS, "_skey"], "left_semi")
        .drop("_skey")
    )
