"""One row per table: the key that identifies its rows, and all that the catalog knows about it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.functions.names import type_code
from estatelens.operators.schema_reports import primary_keys
from estatelens.operators.scope import DB_KEYS, OBJ_KEYS


def tables_with_rows(scoped: DataFrame, indexes: DataFrame) -> DataFrame:
    """In-scope tables with the rows of all partitions of their heap or clustered index."""
    rows = (
        indexes.filter(F.col("index_id").isin(0, 1))
        .select(*OBJ_KEYS, F.explode("partitions.rows").alias("rows"))
        .groupBy(*OBJ_KEYS)
        .agg(F.sum("rows").alias("row_count"))
    )
    tables = scoped.filter(type_code("type") == "U").select(*OBJ_KEYS, F.col("schema_name").alias("schema"), F.col("name").alias("table_name"))
    return tables.join(rows, OBJ_KEYS, "left")


def listed(texts: Column) -> Column:
    """The texts of an array joined by commas, null without any."""
    return F.when(F.size(F.array_compact(texts)) > 0, F.array_join(texts, ", "))


def in_order(text: Column, *order: str) -> Column:
    """Aggregate: the texts of a group in ``order``."""
    return F.transform(F.array_sort(F.collect_list(F.struct(*order, text.alias("_text")))), lambda entry: entry["_text"])


def change_capture_keys(scoped: DataFrame, columns: DataFrame, indexes: DataFrame) -> DataFrame:
    """Every in-scope table with the columns that identify its rows for change capture.

    They are the primary key's or else those of the smallest unique index that
    covers all rows and has no nullable column.
    """
    unique = F.col("is_unique") & F.col("filter_definition").isNull()
    keys = indexes.filter(F.col("is_primary_key") | unique).select(
        *OBJ_KEYS, "index_id", "is_primary_key", F.explode_outer(F.filter("index_columns", lambda c: c["key_ordinal"] > 0)).alias("key")
    )
    known = columns.select(*OBJ_KEYS, "column_id", "name", "is_nullable")
    entries = keys.select(*OBJ_KEYS, "index_id", "is_primary_key", "key.column_id", "key.key_ordinal", "key.index_column_id").join(known, [*OBJ_KEYS, "column_id"], "left")
    candidates = entries.groupBy(*OBJ_KEYS, "index_id", "is_primary_key").agg(
        F.count("column_id").alias("width"),
        F.bool_and(F.coalesce(~F.col("is_nullable"), F.lit(False))).alias("complete"),
        in_order(F.col("name"), "key_ordinal", "index_column_id").alias("names"),
    )
    rank = F.struct(~F.col("is_primary_key"), F.when(~F.col("is_primary_key"), F.col("width")), "index_id")
    chosen = (
        candidates.filter("is_primary_key or complete")
        .groupBy(*OBJ_KEYS)
        .agg(F.min_by(F.struct("is_primary_key", "index_id", "names"), rank).alias("best"))
    )
    source = F.when(F.col("best.is_primary_key"), "PRIMARY KEY").when(F.col("best").isNotNull(), "UNIQUE INDEX").otherwise("NONE")
    return (
        tables_with_rows(scoped, indexes)
        .join(chosen, OBJ_KEYS, "left")
        .select(*OBJ_KEYS, "schema", "table_name", "row_count", source.alias("key_source"), "best.index_id", listed(F.col("best.names")).alias("key_columns"))
    )


def table_context_documents(scoped: DataFrame, objects: DataFrame, columns: DataFrame, indexes: DataFrame, dependencies: DataFrame) -> DataFrame:
    """Every in-scope table with its columns, key, related tables and the code that uses it, as text."""
    tables = tables_with_rows(scoped, indexes)
    described = F.concat_ws(" ", "name", "type_name")
    of_table = columns.join(tables.select(*OBJ_KEYS), OBJ_KEYS, "left_semi")
    column_lists = of_table.groupBy(*OBJ_KEYS).agg(listed(in_order(described, "column_id")).alias("columns"))
    keyed = primary_keys(scoped.filter(type_code("type") == "U"), columns, indexes)
    key_lists = keyed.groupBy(*OBJ_KEYS).agg(listed(in_order(F.col("column_name"), "position")).alias("primary_key"))

    def links(rows: DataFrame, kind: str, table: str, other: str) -> DataFrame:
        return rows.select(*DB_KEYS, F.col(table).alias("_table"), F.lit(kind).alias("kind"), F.col(other).alias("object_id"))

    keys = objects.filter(type_code("type") == "F")
    local = dependencies.filter("referenced_server_name is null and referenced_database_name is null")
    related = [
        links(keys, "parents", "parent_object_id", "referenced_object_id"),
        links(keys, "children", "referenced_object_id", "parent_object_id"),
        links(local, "used_by", "referenced_id", "referencing_id"),
    ]
    names = objects.select(*OBJ_KEYS, F.concat("schema_name", F.lit("."), "name").alias("_name"))
    named = reduce(DataFrame.unionByName, related).distinct().join(names, OBJ_KEYS).select(*DB_KEYS, F.col("_table").alias("object_id"), "kind", "_name")
    kinds = ["parents", "children", "used_by"]
    related_lists = named.groupBy(*OBJ_KEYS).agg(
        *(listed(F.array_sort(F.collect_set(F.when(F.col("kind") == kind, F.col("_name"))))).alias(kind) for kind in kinds)
    )
    return (
        tables.join(column_lists, OBJ_KEYS, "left")
        .join(key_lists, OBJ_KEYS, "left")
        .join(related_lists, OBJ_KEYS, "left")
        .select(*OBJ_KEYS, "schema", "table_name", "row_count", "columns", "primary_key", *kinds)
    )
