"""Which tables the estate's code, packages and jobs mention."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.functions.names import name_key, type_code
from estatelens.operators.scope import DB_KEYS, OBJ_KEYS

WORD = r"[\p{L}\p{N}_]+"


def words_of(texts: list[DataFrame]) -> DataFrame:
    """(word): every distinct run of letters, digits and underscores in one-column tables of text, in lower case."""
    found = [F.explode(F.regexp_extract_all(F.lower(t.columns[0]), F.lit(WORD), F.lit(0))).alias("word") for t in texts]
    return reduce(DataFrame.unionByName, (t.select(words) for t, words in zip(texts, found, strict=True))).distinct()


def unused_tables(
    scoped: DataFrame, objects: DataFrame, databases: DataFrame, indexes: DataFrame, dependencies: DataFrame, texts: list[DataFrame]
) -> DataFrame:
    """In-scope tables that nothing in the estate mentions, largest first.

    A table is used when code refers to it by id or, from any server, by its and
    its database's name, when another table's foreign key does, or when its name is
    a word of the SQL ``texts`` of packages and jobs.  The texts are cut into one
    index of distinct words, to which names are joined, so no text is compared with
    every name.
    """
    tables = scoped.filter(type_code("type") == "U").select(
        *OBJ_KEYS, F.col("schema_name").alias("schema"), F.col("name").alias("table_name"), name_key("name").alias("_name")
    )
    referenced = dependencies.filter("referenced_id is not null").select(*DB_KEYS, F.col("referenced_id").alias("object_id"))
    keys = objects.filter((type_code("type") == "F") & (F.col("parent_object_id") != F.col("referenced_object_id")))
    used = referenced.unionByName(keys.select(*DB_KEYS, F.col("referenced_object_id").alias("object_id"))).distinct()
    named = dependencies.select(name_key("referenced_entity_name").alias("_name"), name_key("referenced_database_name").alias("_database")).distinct()
    homes = databases.select(*DB_KEYS, name_key("name").alias("_database"))
    rows = (
        indexes.filter(F.col("index_id").isin(0, 1))
        .select(*OBJ_KEYS, F.explode("partitions").alias("part"))
        .groupBy(*OBJ_KEYS)
        .agg(F.sum("part.rows").alias("row_count"))
    )
    return (
        tables.join(used, OBJ_KEYS, "left_anti")
        .join(homes, DB_KEYS, "left")
        .join(named, ["_name", "_database"], "left_anti")
        .join(words_of(texts).withColumnRenamed("word", "_name"), "_name", "left_anti")
        .join(rows, OBJ_KEYS, "left")
        .select(*OBJ_KEYS, "schema", "table_name", "row_count")
        .orderBy(F.desc_nulls_last("row_count"))
    )
