"""The order in which packages can run so that each finds its input written."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.operators.package_estate import component_table
from estatelens.operators.packages import KEYS, package_dataflows
from estatelens.session import cut_lineage


def cycles(edges: DataFrame) -> DataFrame:
    """(node, cycle) for every node of ``edges`` (u, v) from which a path leads back to it.

    Nodes that reach each other share a cycle, named after one of them.  Links
    that can't be part of a cycle go first: those whose start nothing leads to, or
    whose end leads nowhere.  Then every node takes the smallest node that
    reaches it as its colour.  Nodes that reach the one they are coloured after
    form a cycle with it, and links between colours belong to none.  Each step is
    a join with a partial minimum, never a list of paths.
    """
    found = None
    left = cut_lineage(edges.select("u", "v").distinct())
    while True:
        left = _without_ends(left)
        if left.isEmpty():
            break
        colours = _spread(left, left.select(F.explode(F.array("u", "v")).alias("node")).distinct().withColumn("colour", F.col("node")))
        of_u = colours.select(F.col("node").alias("u"), "colour")
        of_v = colours.select(F.col("node").alias("v"), F.col("colour").alias("_other"))
        alike = cut_lineage(left.join(of_u, "u").join(of_v, "v").filter("colour = _other").select("u", "v", "colour"))
        members = _reaching(alike)
        found = members if found is None else found.unionByName(members)
        left = cut_lineage(alike.select("u", "v").join(members.select(F.col("node").alias("u")), "u", "left_anti"))
    if found is None:
        return edges.select(F.col("u").alias("node"), F.col("u").alias("cycle")).limit(0)
    return found


def _without_ends(links: DataFrame) -> DataFrame:
    """The links whose start some link leads to and whose end some link leaves, until all are."""
    before = links.count()
    while before:
        starts, ends = links.select(F.col("u").alias("v")).distinct(), links.select(F.col("v").alias("u")).distinct()
        links = cut_lineage(links.join(starts, "v", "left_semi").join(ends, "u", "left_semi").select("u", "v"))
        after = links.count()
        if after == before:
            break
        before = after
    return links


def _spread(links: DataFrame, colours: DataFrame) -> DataFrame:
    """Every node with the smallest colour of all nodes that reach it."""
    while True:
        offered = links.join(colours.withColumnRenamed("node", "u"), "u").groupBy(F.col("v").alias("node")).agg(F.min("colour").alias("_new"))
        smaller = F.col("_new") < F.col("colour")
        stepped = cut_lineage(
            colours.join(offered, "node", "left").select("node", F.least("colour", "_new").alias("colour"), F.coalesce(smaller, F.lit(False)).alias("_changed"))
        )
        colours = stepped.select("node", "colour")
        if stepped.filter("_changed").isEmpty():
            return colours


def _reaching(links: DataFrame) -> DataFrame:
    """(node, cycle): nodes from which links lead to the node that they are coloured after."""
    newest = cut_lineage(links.filter("v = colour").select(F.col("u").alias("node"), F.col("colour").alias("cycle")).distinct())
    found = newest
    while not newest.isEmpty():
        step = links.join(newest.select(F.col("node").alias("v")), "v", "left_semi").select(F.col("u").alias("node"), F.col("colour").alias("cycle"))
        newest = cut_lineage(step.distinct().join(found, "node", "left_anti"))
        found = cut_lineage(found.unionByName(newest))
    return found


def levels(edges: DataFrame) -> DataFrame:
    """(node, level) for every node with a link ``edges`` (u, v, step) to it: the most steps on a path there.

    There must be no cycles.  Nodes not returned have level 0.
    """
    edges = cut_lineage(edges)
    known = newest = cut_lineage(edges.groupBy(F.col("v").alias("node")).agg(F.max("step").alias("level")))
    while not newest.isEmpty():
        reached = edges.join(newest.withColumnRenamed("node", "u"), "u").groupBy(F.col("v").alias("node")).agg(F.max(F.col("level") + F.col("step")).alias("_new"))
        stepped = cut_lineage(
            known.join(reached, "node", "left").select("node", F.greatest("level", "_new").alias("level"), F.coalesce(F.col("_new") > F.col("level"), F.lit(False)).alias("_raised"))
        )
        known, newest = stepped.select("node", "level"), stepped.filter("_raised").select("node", "level")
    return known


def package_run_order(nodes: DataFrame) -> DataFrame:
    """Every package that moves data with its level: it can run once all packages of lower levels have.

    A package comes after those that write a table it reads.  Packages that come
    after each other form a cycle and share a level.  Packages are linked with
    tables rather than with each other, so a table that many packages write and
    read costs one link for each.
    """
    ends = package_dataflows(nodes).withColumn("table", component_table())
    package = F.struct("server_id", F.lit(0).alias("kind"), "origin", "path")
    table = F.struct("server_id", F.lit(1).alias("kind"), F.lit("").alias("origin"), F.col("table").alias("path"))
    ends = cut_lineage(ends.select(package.alias("package"), "type", F.when(F.col("table").isNotNull(), table).alias("table")).distinct())
    writes = ends.filter("type = 'DESTINATION' and table is not null").select(F.col("package").alias("u"), F.col("table").alias("v"), F.lit(1).alias("step"))
    reads = ends.filter("type = 'SOURCE' and table is not null").select(F.col("table").alias("u"), F.col("package").alias("v"), F.lit(0).alias("step"))
    links = cut_lineage(writes.unionByName(reads))

    circular = cut_lineage(cycles(links))
    of_u, of_v = circular.toDF("u", "_cu"), circular.toDF("v", "_cv")
    # A table on a cycle is written by a package there, so what reads it comes a step after the cycle.
    step = F.when(F.col("_cu").isNotNull(), 1).otherwise(F.col("step")).alias("step")
    merged = links.join(of_u, "u", "left").join(of_v, "v", "left").select(F.coalesce("_cu", "u").alias("u"), F.coalesce("_cv", "v").alias("v"), step)
    level = levels(merged.filter("u <> v").groupBy("u", "v").agg(F.max("step").alias("step")))

    placed = ends.select(F.col("package").alias("node")).distinct().join(circular, "node", "left").withColumn("cycle", F.coalesce("cycle", "node"))
    named = F.concat("node.origin", F.lit(":"), "node.path")
    groups = placed.groupBy("cycle").agg(F.count("*").alias("cycle_packages"), F.min(named).alias("_name"))
    return (
        placed.join(groups, "cycle")
        .join(level.withColumnRenamed("node", "cycle"), "cycle", "left")
        .select("node.server_id", "node.origin", "node.path", F.coalesce("level", F.lit(0)).cast("int").alias("run_level"), "cycle_packages", F.col("_name").alias("cycle"))
    )
