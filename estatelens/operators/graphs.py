"""Transitive closures over catalog edge lists, as iterated joins.

Reachability is computed breadth-first and semi-naively: each round joins
only the pairs found in the previous round (the frontier) to the edge list,
drops pairs already known, and checkpoints the result into the shared
checkpoint folder so that the plan stays short and a lost executor costs one
round, not the whole history.  The first round that finds a pair is its
shortest chain length.  All joins include the scope keys, since ids are only
unique inside one database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.functions.names import type_code
from estatelens.session import checkpoint_root, cut_lineage

SCOPE = ["server_id", "database_id"]


def transitive_closure(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """All (src, dst, depth) with dst reachable from src, src != dst.

    ``edges`` has ``SCOPE`` plus ``src`` and ``dst`` columns (one hop from src
    to dst); repeated edges count once.  Cycles terminate because a pair is
    only ever added once.
    """
    checkpoint_root(edges.sparkSession)
    hops = edges.select(*SCOPE, F.col(src).alias("_a"), F.col(dst).alias("_b")).distinct()
    hops = cut_lineage(hops)
    frontier = hops.filter(F.col("_a") != F.col("_b")).select(
        *SCOPE, F.col("_a").alias("_src"), F.col("_b").alias("_dst"), F.lit(1).alias("depth")
    )
    frontier = cut_lineage(frontier)
    rounds = [frontier]
    depth = 1
    while frontier.limit(1).count() > 0:
        depth += 1
        known = _union(rounds).select(*SCOPE, "_src", "_dst")
        step = (
            frontier.select(*SCOPE, "_src", F.col("_dst").alias("_a"))
            .join(hops, [*SCOPE, "_a"], "inner")
            .select(*SCOPE, "_src", F.col("_b").alias("_dst"))
            .filter(F.col("_src") != F.col("_dst"))
            .distinct()
            .join(known, [*SCOPE, "_src", "_dst"], "left_anti")
            .withColumn("depth", F.lit(depth))
        )
        frontier = cut_lineage(step)
        rounds.append(frontier)
    known = _union(rounds)
    return known.select(*SCOPE, F.col("_src").alias(src), F.col("_dst").alias(dst), F.col("depth").cast("int"))


def _union(frames: list[DataFrame]) -> DataFrame:
    """Union of the checkpointed rounds; each is a scan, so nothing is rewritten."""
    result = frames[0]
    for f in frames[1:]:
        result = result.unionByName(f)
    return result


def dependency_impact_closure(dependencies: DataFrame) -> DataFrame:
    """Every object with all code that depends on it, directly or through other code.

    Only references resolved inside the same database count: rows naming
    another database or server are left out even when they carry an id.
    """
    local = (
        F.col("referenced_id").isNotNull()
        & F.col("referenced_database_name").isNull()
        & F.col("referenced_server_name").isNull()
    )
    edges = dependencies.filter(local).select(
        *SCOPE,
        F.col("referenced_id").alias("object_id"),
        F.col("referencing_id").alias("dependent_id"),
    )
    return transitive_closure(edges, "object_id", "dependent_id").select(
        *SCOPE, "object_id", "dependent_id", "depth"
    )


def role_membership_closure(principals: DataFrame) -> DataFrame:
    """Each database principal's effective roles, following nested roles."""
    db_level = principals.filter(F.col("database_id").isNotNull())
    ids = db_level.select(*SCOPE, F.col("principal_id").alias("role_principal_id"))
    edges = (
        db_level.select(
            *SCOPE,
            F.col("principal_id").alias("member_principal_id"),
            F.explode(F.array_distinct("member_of")).alias("role_principal_id"),
        )
        .join(ids, [*SCOPE, "role_principal_id"], "left_semi")
    )
    closure = transitive_closure(edges, "member_principal_id", "role_principal_id")
    names = db_level.select(*SCOPE, "principal_id", "name")
    return (
        closure.join(
            names.withColumnRenamed("principal_id", "member_principal_id").withColumnRenamed("name", "member_name"),
            [*SCOPE, "member_principal_id"],
            "left",
        )
        .join(
            names.withColumnRenamed("principal_id", "role_principal_id").withColumnRenamed("name", "role_name"),
            [*SCOPE, "role_principal_id"],
            "left",
        )
        .select(*SCOPE, "member_principal_id", "role_principal_id", "member_name", "role_name", "depth")
    )


def foreign_key_load_order(objects: DataFrame) -> DataFrame:
    """Load level per table: 0 without references, else 1 + deepest referenced table.

    Levels are settled round by round: a table gets its level once every
    table it references has one.  Tables on or behind a reference cycle never
    settle and keep NULL.
    """
    checkpoint_root(objects.sparkSession)
    tables = objects.filter(type_code("type") == "U").select(
        *SCOPE, "object_id", F.col("schema_name").alias("schema"), F.col("name").alias("table_name")
    )
    table_ids = tables.select(*SCOPE, "object_id")
    edges = (
        objects.filter(type_code("type") == "F")
        .select(*SCOPE, F.col("parent_object_id").alias("child"), F.col("referenced_object_id").alias("parent"))
        .filter(F.col("child") != F.col("parent"))
        .join(table_ids.withColumnRenamed("object_id", "child"), [*SCOPE, "child"], "left_semi")
        .join(table_ids.withColumnRenamed("object_id", "parent"), [*SCOPE, "parent"], "left_semi")
        .distinct()
    )
    edges = cut_lineage(edges)
    out_degree = edges.groupBy(*SCOPE, "child").agg(F.count(F.lit(1)).alias("_refs"))
    levels = cut_lineage(
        table_ids.join(out_degree.withColumnRenamed("child", "object_id"), [*SCOPE, "object_id"], "left_anti")
        .withColumn("load_level", F.lit(0))
    )
    newest, rounds = levels, [levels]
    while newest.limit(1).count() > 0:
        levels = _union(rounds)
        touched = edges.join(
            newest.select(*SCOPE, F.col("object_id").alias("parent")), [*SCOPE, "parent"], "left_semi"
        ).select(*SCOPE, "child").distinct()
        candidate = (
            edges.join(touched, [*SCOPE, "child"], "left_semi")
            .join(
                levels.select(*SCOPE, F.col("object_id").alias("parent"), F.col("load_level").alias("_pl")),
                [*SCOPE, "parent"],
                "left",
            )
            .groupBy(*SCOPE, "child")
            .agg(F.count(F.lit(1)).alias("_refs"), F.count("_pl").alias("_settled"), F.max("_pl").alias("_top"))
            .filter(F.col("_refs") == F.col("_settled"))
            .select(*SCOPE, F.col("child").alias("object_id"), (F.col("_top") + 1).alias("load_level"))
            .join(levels.select(*SCOPE, "object_id"), [*SCOPE, "object_id"], "left_anti")
        )
        newest = cut_lineage(candidate)
        rounds.append(newest)
    return tables.join(levels, [*SCOPE, "object_id"], "left").select(
        *SCOPE, "object_id", "schema", "table_name", F.col("load_level").cast("int").alias("load_level")
    )
