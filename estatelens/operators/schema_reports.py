"""Schema-level catalog reports.

Every report takes ``scoped``: the catalog objects that lie in a discovered
schema of an in-scope database (``scope.in_scope``).  All joins carry the
scope keys, because object ids are only unique inside one database.  Nested
catalog lists (partitions, index columns, key columns, properties) are
exploded next to their parent row, so no per-row Python is involved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.functions.codes import FUNCTION_TYPES, NO_PK_ALERT
from estatelens.functions.names import name_key, type_code
from estatelens.operators.scope import DB_KEYS, OBJ_KEYS, schema_keys

# Pages are 8 KB; MB = pages * 8 / 1024, kept exact in decimal arithmetic.
MB_PER_PAGE = "0.0078125"


def _tables(scoped: DataFrame) -> DataFrame:
    return scoped.filter(type_code("type") == "U")


def _base_partitions(indexes: DataFrame, per_table: bool = False) -> DataFrame:
    """Partitions of each table's heap or clustered index (index_id 0 or 1).

    With ``per_table`` the rows are summed per table first (one row per
    table, partition_number NULL) instead of repeating the table per partition.
    """
    parts = indexes.filter(F.col("index_id").isin(0, 1)).select(
        *OBJ_KEYS, F.explode("partitions").alias("part")
    ).select(
        *OBJ_KEYS,
        F.col("part.partition_number").alias("partition_number"),
        F.col("part.rows").alias("row_count"),
    )
    if per_table:
        parts = parts.groupBy(*OBJ_KEYS).agg(
            F.lit(None).cast("int").alias("partition_number"), F.sum("row_count").alias("row_count")
        )
    return parts


def tables_without_pk(scoped: DataFrame, indexes: DataFrame, per_table: bool = False) -> DataFrame:
    """User tables with no primary key, one row per base partition (or per table)."""
    keyed = indexes.filter(F.col("is_primary_key")).select(*OBJ_KEYS)
    no_pk = _tables(scoped).join(keyed, OBJ_KEYS, "left_anti")
    return no_pk.join(_base_partitions(indexes, per_table), OBJ_KEYS, "left").select(
        *OBJ_KEYS,
        F.col("schema_name").alias("schema"),
        F.col("name").alias("table_name"),
        F.col("partition_number").cast("int").alias("partition_number"),
        F.col("row_count").cast("bigint").alias("row_count"),
        F.lit(NO_PK_ALERT).alias("alerta"),
    )


def data_dictionary(
    scoped: DataFrame, objects: DataFrame, columns: DataFrame, indexes: DataFrame, per_table: bool = False
) -> DataFrame:
    """Every column of every in-scope table, with default, description and rows.

    A partitioned table repeats its columns once per base partition, as the
    catalog report always has; a table without base partitions keeps one row.
    ``per_table`` sums the partitions first, giving one row per column.
    """
    tables = _tables(scoped).select(
        *OBJ_KEYS,
        F.col("schema_name").alias("schema"),
        F.col("name").alias("table_name"),
        "create_date",
        "modify_date",
        "properties",
    )
    descriptions = (
        tables.select(*OBJ_KEYS, F.explode("properties").alias("p"))
        .filter(F.lower(F.col("p.name")) == "ms_description")
        .groupBy(*OBJ_KEYS, F.col("p.minor_id").alias("column_id"))
        .agg(F.max("p.value").alias("column_description"))
    )
    # Most columns have no default and share the id 0, so only true defaults are joined.
    defaults = objects.filter(type_code("type") == "D").select(
        *DB_KEYS,
        F.col("object_id").alias("default_object_id"),
        F.col("definition").alias("default_value"),
    )
    cols = columns.join(tables.drop("properties"), OBJ_KEYS, "inner")
    return (
        cols.join(_base_partitions(indexes, per_table), OBJ_KEYS, "left")
        .join(defaults, [*DB_KEYS, "default_object_id"], "left")
        .join(descriptions, [*OBJ_KEYS, "column_id"], "left")
        .select(
            *DB_KEYS,
            "schema",
            "object_id",
            "table_name",
            "create_date",
            "modify_date",
            F.col("partition_number").cast("int").alias("partition_number"),
            F.col("row_count").cast("bigint").alias("row_count"),
            F.col("name").alias("column_name"),
            "column_id",
            F.col("type_name").alias("data_type"),
            "max_length",
            "precision",
            "scale",
            "is_nullable",
            "is_identity",
            "default_value",
            "column_description",
        )
    )


def _column_names(columns: DataFrame) -> DataFrame:
    return columns.select(*OBJ_KEYS, "column_id", F.col("name").alias("column_name"))


def primary_keys(scoped: DataFrame, columns: DataFrame, indexes: DataFrame) -> DataFrame:
    """Columns of every in-scope primary key with their key position."""
    objs = scoped.select(*OBJ_KEYS, F.col("schema_name").alias("schema"), F.col("name").alias("table_name"))
    entries = (
        indexes.filter(F.col("is_primary_key"))
        .select(*OBJ_KEYS, F.col("name").alias("pk_name"), F.explode("index_columns").alias("ic"))
        .select(*OBJ_KEYS, "pk_name", F.col("ic.column_id").alias("column_id"), F.col("ic.key_ordinal").alias("position"))
    )
    return (
        entries.join(objs, OBJ_KEYS, "inner")
        .join(_column_names(columns), [*OBJ_KEYS, "column_id"], "inner")
        .select(*OBJ_KEYS, "schema", "table_name", "pk_name", "column_name", "position")
    )


def foreign_keys(
    scoped: DataFrame, objects: DataFrame, columns: DataFrame
) -> DataFrame:
    """Foreign key column pairs, child to parent, for in-scope child tables."""
    children = scoped.select(
        *DB_KEYS,
        F.col("object_id").alias("child_id"),
        F.col("schema_name").alias("child_schema"),
        F.col("name").alias("child_table"),
    )
    parents = objects.select(
        *DB_KEYS,
        F.col("object_id").alias("parent_id"),
        F.col("schema_name").alias("parent_schema"),
        F.col("name").alias("parent_table"),
    )
    child_cols = columns.select(
        *DB_KEYS,
        F.col("object_id").alias("child_id"),
        F.col("column_id").alias("child_column_id"),
        F.col("name").alias("fk_column"),
    )
    parent_cols = columns.select(
        *DB_KEYS,
        F.col("object_id").alias("parent_id"),
        F.col("column_id").alias("parent_column_id"),
        F.col("name").alias("parent_column"),
    )
    fks = objects.filter(type_code("type") == "F").select(
        *DB_KEYS,
        F.col("object_id").alias("fk_object_id"),
        F.col("name").alias("fk_name"),
        F.col("parent_object_id").alias("child_id"),
        F.col("referenced_object_id").alias("parent_id"),
        "delete_referential_action_desc",
        "update_referential_action_desc",
        "is_disabled",
        F.explode("fk_columns").alias("fc"),
    ).select(
        "*",
        F.col("fc.constraint_column_id").alias("position"),
        F.col("fc.parent_column_id").alias("child_column_id"),
        F.col("fc.referenced_column_id").alias("parent_column_id"),
    )
    return (
        fks.join(children, [*DB_KEYS, "child_id"], "inner")
        .join(child_cols, [*DB_KEYS, "child_id", "child_column_id"], "inner")
        .join(parent_cols, [*DB_KEYS, "parent_id", "parent_column_id"], "inner")
        .join(parents, [*DB_KEYS, "parent_id"], "left")
        .select(
            *DB_KEYS,
            "fk_object_id",
            "child_schema",
            "child_table",
            "fk_name",
            "fk_column",
            "position",
            "parent_schema",
            "parent_table",
            "parent_column",
            "delete_referential_action_desc",
            "update_referential_action_desc",
            "is_disabled",
        )
    )


def _ordered_names(entries: Column) -> Column:
    """Join the ``name`` fields of sorted structs with ', '; NULL when empty."""
    return F.when(
        F.size(entries) > 0,
        F.array_join(F.transform(F.sort_array(entries), lambda e: e["name"]), ", "),
    )


def index_definitions(scoped: DataFrame, columns: DataFrame, indexes: DataFrame) -> DataFrame:
    """Named indexes with their ordered key and included column lists."""
    objs = scoped.select(*OBJ_KEYS, F.col("schema_name").alias("schema"), F.col("name").alias("table_name"))
    idx = indexes.filter((F.col("object_id") > 100) & F.col("name").isNotNull()).join(
        objs, OBJ_KEYS, "inner"
    )
    entry = F.struct(
        F.col("ic.key_ordinal").alias("key_ordinal"),
        F.col("ic.index_column_id").alias("index_column_id"),
        F.col("column_name").alias("name"),
    )
    lists = (
        idx.select(*OBJ_KEYS, "index_id", F.explode("index_columns").alias("ic"))
        .withColumn("column_id", F.col("ic.column_id"))
        .join(_column_names(columns), [*OBJ_KEYS, "column_id"], "inner")
        .groupBy(*OBJ_KEYS, "index_id")
        .agg(
            F.collect_list(F.when(~F.coalesce(F.col("ic.is_included_column"), F.lit(False)), entry)).alias("keys"),
            F.collect_list(F.when(F.coalesce(F.col("ic.is_included_column"), F.lit(False)), entry)).alias("incl"),
        )
    )
    return idx.join(lists, [*OBJ_KEYS, "index_id"], "left").select(
        *OBJ_KEYS,
        "index_id",
        "schema",
        "table_name",
        F.col("name").alias("index_name"),
        "type_desc",
        "is_unique",
        "is_primary_key",
        "filter_definition",
        _ordered_names(F.col("keys")).alias("key_columns"),
        _ordered_names(F.col("incl")).alias("included_columns"),
    )


def _with_parent(children: DataFrame, scoped: DataFrame) -> DataFrame:
    """Attach the in-scope parent object's schema and name to child objects."""
    parents = scoped.select(
        *DB_KEYS,
        F.col("object_id").alias("parent_object_id"),
        F.col("schema_name").alias("_parent_schema"),
        F.col("name").alias("_parent_name"),
    )
    return children.join(parents, [*DB_KEYS, "parent_object_id"], "inner")


def check_constraints(scoped: DataFrame, objects: DataFrame) -> DataFrame:
    """Check constraint expressions on in-scope tables, as text."""
    checks = objects.filter(type_code("type") == "C")
    return _with_parent(checks, scoped).select(
        *OBJ_KEYS,
        F.col("_parent_schema").alias("schema"),
        F.col("_parent_name").alias("table_name"),
        F.col("name").alias("constraint_name"),
        "definition",
        "is_disabled",
    )


def procedure_code(scoped: DataFrame) -> DataFrame:
    """Full source of every in-scope stored procedure."""
    return scoped.filter(type_code("type") == "P").select(
        *OBJ_KEYS,
        F.col("schema_name").alias("schema"),
        F.col("name").alias("sp_name"),
        "create_date",
        "modify_date",
        F.col("definition").alias("codigo_completo"),
    )


def function_code(scoped: DataFrame) -> DataFrame:
    """Full source of every in-scope user function."""
    return scoped.filter(type_code("type").isin(FUNCTION_TYPES)).select(
        *OBJ_KEYS,
        F.col("schema_name").alias("schema"),
        F.col("name").alias("function_name"),
        "type_desc",
        "create_date",
        "modify_date",
        F.col("definition").alias("codigo_completo"),
    )


def trigger_code(scoped: DataFrame, objects: DataFrame) -> DataFrame:
    """Source of table triggers whose table is in scope."""
    triggers = objects.filter((type_code("type") == "TR") & (F.col("parent_object_id") > 0))
    return _with_parent(triggers, scoped).select(
        *OBJ_KEYS,
        F.col("_parent_schema").alias("table_schema"),
        F.col("_parent_name").alias("table_name"),
        F.col("name").alias("trigger_name"),
        "is_disabled",
        "is_instead_of_trigger",
        F.col("definition").alias("codigo_completo"),
    )


def view_code(scoped: DataFrame) -> DataFrame:
    """Full source of every in-scope view."""
    return scoped.filter(type_code("type") == "V").select(
        *OBJ_KEYS,
        F.col("schema_name").alias("schema"),
        F.col("name").alias("view_name"),
        "create_date",
        "modify_date",
        F.col("definition").alias("codigo_completo"),
    )


def _mb(pages: Column) -> Column:
    """Pages to MB, rounded to 2 places with halves away from zero."""
    exact = pages.cast("decimal(38,0)") * F.lit(MB_PER_PAGE).cast("decimal(10,7)")
    return F.round(exact, 2).cast("decimal(18,2)")


def _all_partitions(indexes: DataFrame) -> DataFrame:
    return indexes.select(*OBJ_KEYS, "index_id", F.explode("partitions").alias("p")).select(
        *OBJ_KEYS,
        "index_id",
        F.col("p.rows").alias("rows"),
        F.col("p.total_pages").alias("total_pages"),
        F.col("p.used_pages").alias("used_pages"),
        F.col("p.data_pages").alias("data_pages"),
    )


def table_sizes(scoped: DataFrame, indexes: DataFrame) -> DataFrame:
    """Space per table and distinct partition row count, as the catalog report groups it.

    Partitions with equal row counts merge, across all indexes of the table.
    """
    tables = _tables(scoped).select(*OBJ_KEYS, F.col("schema_name").alias("schema"), F.col("name").alias("table_name"))
    sums = (
        _all_partitions(indexes)
        .groupBy(*OBJ_KEYS, "rows")
        .agg(
            F.sum("total_pages").alias("total_pages"),
            F.sum("used_pages").alias("used_pages"),
            F.sum("data_pages").alias("data_pages"),
        )
    )
    return sums.join(tables, OBJ_KEYS, "inner").select(
        *OBJ_KEYS,
        "schema",
        "table_name",
        F.col("rows").cast("bigint").alias("row_count"),
        _mb(F.col("total_pages")).alias("total_mb"),
        _mb(F.col("used_pages")).alias("used_mb"),
        _mb(F.col("data_pages")).alias("data_mb"),
    )


def table_sizes_per_table(scoped: DataFrame, indexes: DataFrame) -> DataFrame:
    """One row per in-scope table with base-index rows and space over all indexes."""
    tables = _tables(scoped).select(*OBJ_KEYS, F.col("schema_name").alias("schema"), F.col("name").alias("table_name"))
    base = F.col("index_id").isin(0, 1)
    sums = (
        _all_partitions(indexes)
        .groupBy(*OBJ_KEYS)
        .agg(
            F.sum(F.when(base, F.col("rows"))).alias("row_count"),
            F.sum("total_pages").alias("total_pages"),
            F.sum("used_pages").alias("used_pages"),
            F.sum("data_pages").alias("data_pages"),
        )
    )
    return sums.join(tables, OBJ_KEYS, "inner").select(
        *OBJ_KEYS,
        "schema",
        "table_name",
        F.col("row_count").cast("bigint").alias("row_count"),
        _mb(F.col("total_pages")).alias("total_mb"),
        _mb(F.col("used_pages")).alias("used_mb"),
        _mb(F.col("data_pages")).alias("data_mb"),
    )


def extended_properties(scoped: DataFrame, columns: DataFrame) -> DataFrame:
    """Descriptive properties of in-scope objects and their columns."""
    props = scoped.select(
        *OBJ_KEYS,
        F.col("schema_name").alias("schema"),
        F.col("name").alias("object_name"),
        F.explode("properties").alias("p"),
    ).select(
        "*",
        F.col("p.minor_id").alias("minor_id"),
        F.when(F.col("p.minor_id") > 0, F.col("p.minor_id")).alias("column_id"),
    )
    return props.join(_column_names(columns), [*OBJ_KEYS, "column_id"], "left").select(
        *OBJ_KEYS,
        "schema",
        "object_name",
        F.col("p.name").alias("property_name"),
        F.substring(F.col("p.value"), 1, 4000).alias("property_value"),
        "minor_id",
        "column_name",
    )


def dependencies(dependencies: DataFrame, objects: DataFrame, schemas: DataFrame) -> DataFrame:
    """Distinct dependency edges into or out of each discovered schema.

    An edge is listed under its source schema and, when a target schema is
    stored on the edge, under that schema too.
    """
    referencing = objects.select(
        *DB_KEYS,
        F.col("object_id").alias("referencing_id"),
        F.col("schema_name").alias("referencing_schema"),
        F.col("name").alias("referencing_object"),
    )
    referenced = objects.select(
        *DB_KEYS,
        F.col("object_id").alias("referenced_id"),
        F.col("schema_name").alias("_target_schema"),
        F.col("name").alias("_target_name"),
    )
    edges = (
        dependencies.join(referencing, [*DB_KEYS, "referencing_id"], "left")
        .join(referenced, [*DB_KEYS, "referenced_id"], "left")
        .select(
            *DB_KEYS,
            "referencing_schema",
            "referencing_object",
            "referencing_minor_id",
            F.coalesce("referenced_schema_name", "_target_schema").alias("referenced_schema"),
            F.coalesce("referenced_entity_name", "_target_name").alias("referenced_object"),
            "referenced_server_name",
            "referenced_database_name",
            F.array_distinct(
                F.filter(
                    F.array(name_key("referencing_schema"), name_key("referenced_schema_name")),
                    lambda k: k.isNotNull(),
                )
            ).alias("_keys"),
        )
    )
    scopes = schema_keys(schemas)
    return (
        edges.select("*", F.explode("_keys").alias("_skey"))
        .join(scopes, [*DB_KEYS, "_skey"], "inner")
        .select(
            *DB_KEYS,
            F.col("_scope").alias("scope_schema"),
            "referencing_schema",
            "referencing_object",
            "referencing_minor_id",
            "referenced_schema",
            "referenced_object",
            "referenced_server_name",
            "referenced_database_name",
        )
        .distinct()
    )


def user_types(databases: DataFrame, schemas: DataFrame) -> DataFrame:
    """User-defined types of discovered schemas, with their base type."""
    scopes = schema_keys(schemas).select(*DB_KEYS, "_skey").distinct()
    types = databases.select(*DB_KEYS, F.explode("user_types").alias("t")).withColumn(
        "_skey", name_key(F.col("t.schema_name"))
    )
    return types.join(scopes, [*DB_KEYS, "_skey"], "left_semi").select(
        *DB_KEYS,
        F.col("t.user_type_id").alias("user_type_id"),
        F.col("t.schema_name").alias("schema"),
        F.col("t.name").alias("type_name"),
        F.col("t.base_type").alias("base_type"),
        F.col("t.max_length").alias("max_length"),
        F.col("t.precision").alias("precision"),
        F.col("t.scale").alias("scale"),
        F.col("t.is_nullable").alias("is_nullable"),
        F.col("t.is_table_type").alias("is_table_type"),
    )
