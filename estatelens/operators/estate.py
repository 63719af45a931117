"""Estate-wide questions that cut across servers, catalogs, jobs and packages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelens.functions.codes import MODULE_TYPES
from estatelens.functions.names import name_key, strip_space, type_code
from estatelens.functions.text import has_secret, redact
from estatelens.operators.etl import package_inventory
from estatelens.operators.scope import OBJ_KEYS, online_user_databases
from estatelens.session import checkpoint_root, cut_lineage


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """1-based position of every row in a total order, computed in parallel.

    The rows are range-partitioned and sorted; each row's position is the
    number of rows in earlier partitions (a table with one row per partition,
    so its size is bounded by the partition count) plus its place inside its
    own partition.  No step moves all rows into one task.
    """
    checkpoint_root(df.sparkSession)
    sorted_rows = cut_lineage(df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()))
    with_part = sorted_rows.withColumn("_part", F.shiftright("_mid", 33))
    sizes = with_part.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    offsets = sizes.select(
        "_part",
        "_first",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    )
    # One row per partition of the sorted data: a size bounded by the partition count.
    ranked = with_part.join(F.broadcast(offsets), "_part", "inner")
    position = F.coalesce(F.col("_before"), F.lit(0)) + (F.col("_mid") - F.col("_first")) + 1
    return ranked.withColumn(name, position.cast("bigint")).drop("_mid", "_part", "_first", "_before")


def estate_cdc_risk_ranking(
    instances: DataFrame, databases: DataFrame, objects: DataFrame, indexes: DataFrame
) -> DataFrame:
    """Every table without a primary key in the estate, ranked by row count."""
    dbs = online_user_databases(databases).select(
        "server_id", "database_id", F.col("name").alias("database_name")
    )
    keyed = indexes.filter(F.col("is_primary_key")).select(*OBJ_KEYS)
    rows = (
        indexes.filter(F.col("index_id").isin(0, 1))
        .select(*OBJ_KEYS, F.explode("partitions").alias("p"))
        .groupBy(*OBJ_KEYS)
        .agg(F.sum("p.rows").alias("row_count"))
    )
    tables = (
        objects.filter(type_code("type") == "U")
        .join(dbs, ["server_id", "database_id"], "inner")
        .join(keyed, OBJ_KEYS, "left_anti")
        .join(rows, OBJ_KEYS, "left")
        .join(instances.select("server_id", "server_name"), "server_id", "left")
        .select(
            *OBJ_KEYS,
            "server_name",
            "database_name",
            F.col("schema_name").alias("schema"),
            F.col("name").alias("table_name"),
            F.col("row_count").cast("bigint").alias("row_count"),
        )
    )
    order = [F.col("row_count").desc_nulls_last(), F.col("server_id"), F.col("database_id"), F.col("object_id")]
    return global_rank(tables, order)


def estate_inventory_counts(
    instances: DataFrame,
    databases: DataFrame,
    objects: DataFrame,
    columns: DataFrame,
    job_steps: DataFrame,
    projects: DataFrame,
    package_files: DataFrame,
) -> DataFrame:
    """Per server: databases, tables, columns, modules, jobs, projects, packages, files."""
    user_dbs = databases.filter(F.col("database_id") > 4).select("server_id", "database_id")
    objs = objects.join(user_dbs, ["server_id", "database_id"], "left_semi")
    tables = objs.filter(type_code("type") == "U")
    counts = [
        user_dbs.groupBy("server_id").agg(F.count(F.lit(1)).alias("user_databases")),
        tables.groupBy("server_id").agg(F.count(F.lit(1)).alias("tables")),
        columns.join(tables.select(*OBJ_KEYS), OBJ_KEYS, "left_semi")
        .groupBy("server_id")
        .agg(F.count(F.lit(1)).alias("columns")),
        objs.filter(type_code("type").isin(MODULE_TYPES)).groupBy("server_id").agg(F.count(F.lit(1)).alias("modules")),
        job_steps.groupBy("server_id").agg(F.count_distinct("job_id").alias("jobs")),
        projects.groupBy("server_id").agg(
            F.count(F.lit(1)).alias("projects"), F.sum(F.size("packages")).alias("deployed_packages")
        ),
        package_files.select("server_id", "origin", "path")
        .distinct()
        .groupBy("server_id")
        .agg(F.count(F.lit(1)).alias("package_files")),
    ]
    result = instances.select("server_id")
    names = []
    for c in counts:
        result = result.join(c, "server_id", "left")
        names += [n for n in c.columns if n != "server_id"]
    return result.select("server_id", *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names])


def secret_exposure_scan(
    objects: DataFrame,
    job_steps: DataFrame,
    environments: DataFrame,
    projects: DataFrame,
    artifacts: DataFrame,
) -> DataFrame:
    """Per server and free-text source: non-null values, and those holding a secret."""
    sources = [
        objects.select("server_id", F.lit("module").alias("source"), F.col("definition").alias("value")),
        job_steps.select("server_id", F.lit("job_command").alias("source"), F.col("command").alias("value")),
        environments.select("server_id", F.lit("environment_value").alias("source"), F.col("value")),
        projects.select("server_id", F.explode("parameters").alias("p")).select(
            "server_id", F.lit("parameter_default").alias("source"), F.col("p.design_default_value").alias("value")
        ),
        artifacts.select("server_id", F.lit("package_text").alias("source"), F.col("text").alias("value")),
    ]
    values = sources[0]
    for s in sources[1:]:
        values = values.unionByName(s)
    return (
        values.filter(F.col("value").isNotNull())
        .groupBy("server_id", "source")
        .agg(
            F.count(F.lit(1)).alias("values"),
            F.count_if(has_secret(F.col("value"))).alias("matched"),
        )
    )


# A package reference in a job command: a run without quotes or spaces ending in .dtsx.
PACKAGE_REFERENCE = r"""(?i)([^"' ]*\.dtsx)"""


def job_package_coverage(job_steps: DataFrame, scanned: DataFrame, projects: DataFrame) -> DataFrame:
    """Whether each package a job step references exists in the catalog or on disk."""
    ref = F.regexp_extract(F.col("command"), PACKAGE_REFERENCE, 1)
    steps = job_steps.select("server_id", "job_id", "step_id", ref.alias("reference")).filter(
        F.col("reference") != ""
    )
    is_catalog = F.lower(F.col("reference")).startswith("\\ssisdb\\")
    parts = F.split(F.substring(F.col("reference"), 9, 1 << 30), r"\\")
    steps = steps.withColumn("kind", F.when(is_catalog, F.lit("catalog")).otherwise(F.lit("file"))).withColumn(
        "_key",
        F.when(
            is_catalog,
            F.lower(F.concat_ws("\\", F.get(parts, 0), F.get(parts, 1), F.get(parts, 2))),
        ).otherwise(F.lower(F.col("reference"))),
    )
    deployed = package_inventory(projects).select(
        "server_id",
        F.lit("catalog").alias("kind"),
        F.lower(F.concat_ws("\\", "folder_name", "project_name", "package_name")).alias("_key"),
    )
    on_disk = scanned.select("server_id", F.lit("file").alias("kind"), F.lower("path").alias("_key"))
    known = deployed.unionByName(on_disk).distinct().withColumn("_found", F.lit(True))
    return steps.join(known, ["server_id", "kind", "_key"], "left").select(
        "server_id",
        "job_id",
        "step_id",
        "reference",
        "kind",
        F.coalesce(F.col("_found"), F.lit(False)).alias("found"),
    )


def package_connection_targets(connections: DataFrame, instances: DataFrame) -> DataFrame:
    """Servers and databases that packages connect to, and whether the server is known."""
    targets = (
        connections.filter(F.col("server").isNotNull())
        .select(
            "server_id",
            "origin",
            "path",
            F.lower(strip_space(F.col("server"))).alias("target_server"),
            F.lower(strip_space(F.col("database"))).alias("target_database"),
        )
        .groupBy("target_server", "target_database")
        .agg(F.count_distinct("server_id", "origin", "path").alias("packages"))
    )
    names = (
        instances.select(name_key("server_name").alias("_k"))
        .unionByName(instances.select(name_key("machine_name").alias("_k")))
        .filter(F.col("_k").isNotNull())
        .distinct()
        .withColumn("known_server", F.lit(True))
    )
    return targets.join(names, name_key(targets["target_server"]) == names["_k"], "left").select(
        "target_server",
        "target_database",
        "packages",
        F.coalesce(F.col("known_server"), F.lit(False)).alias("known_server"),
    )


def _literal_pattern(term: str) -> str:
    """A Java regex matching ``term`` literally, ignoring case (Unicode)."""
    escaped = "".join(c if c.isalnum() else "\\" + c for c in term)
    return "(?iu)" + escaped


def code_search(objects: DataFrame, term: str) -> DataFrame:
    """Code modules whose source mentions ``term``, with the number of hits."""
    if not term:
        raise ValueError("term must be a non-empty text")
    hits = F.size(F.regexp_extract_all(F.col("definition"), F.lit(_literal_pattern(term)), 0))
    return (
        objects.filter(type_code("type").isin(MODULE_TYPES) & F.col("definition").isNotNull())
        .withColumn("hits", hits.cast("bigint"))
        .filter(F.col("hits") > 0)
        .select(
            *OBJ_KEYS,
            F.col("schema_name").alias("schema"),
            "name",
            type_code("type").alias("type"),
            "hits",
        )
    )


def redact_secrets(objects: DataFrame) -> DataFrame:
    """Module source with passwords, tokens and keys masked by the three patterns."""
    return objects.filter(F.col("definition").isNotNull()).select(
        *OBJ_KEYS,
        redact(F.col("definition")).alias("text"),
        (redact(F.col("definition")) != F.col("definition")).alias("changed"),
    )
