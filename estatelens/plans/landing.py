"""Landing catalog snapshots: validated, de-duplicated and partitioned by server.

Bad rows go to a quarantine table with their reason.  Tables are written once
(``write_once``), so a rerun or a restart after a stop finds the committed
tables, writes nothing and reports the same counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.session import work_path, write_once
from estatelens.sources.tables import CATALOG_TABLES, read_raw


def _bad_row(table: str):
    """Reason a landed row is quarantined, NULL for a good row."""
    server_missing = F.col("_known").isNull()
    if table == "sql_instances":
        return F.when(F.col("server_id").isNull(), F.lit("server_id is null"))
    if table == "sql_principals":
        return F.when(F.col("server_id").isNull(), F.lit("server_id is null")).when(
            server_missing, F.lit("unknown server_id")
        )
    return (
        F.when(F.col("server_id").isNull(), F.lit("server_id is null"))
        .when(F.col("database_id").isNull(), F.lit("database_id is null"))
        .when(server_missing, F.lit("unknown server_id"))
    )


def land_catalog(spark: SparkSession, source_dir: str, target: str) -> DataFrame:
    """Land the seven catalog tables, validated, de-duplicated and partitioned by server.

    Bad rows go to a quarantine table with their reason.  Each table is
    written once (``write_once``): a rerun or a restart after a stop finds
    the committed tables, writes nothing and reports the same counts.
    """
    servers = read_raw(spark, source_dir, "sql_instances").select(
        "server_id", F.lit(True).alias("_known")
    ).filter(F.col("server_id").isNotNull()).distinct()
    counts = []
    for table in CATALOG_TABLES:
        raw = read_raw(spark, source_dir, table)
        checked = raw.join(servers, "server_id", "left").withColumn("_reason", _bad_row(table))
        good = checked.filter(F.col("_reason").isNull()).drop("_reason", "_known").distinct()
        bad = checked.filter(F.col("_reason").isNotNull()).drop("_known")
        landed = write_once(good, f"{target}/landed/{table}", partition_by=["server_id"])
        quarantine = write_once(bad, f"{target}/quarantine/{table}")
        seen = raw.groupBy("server_id").agg(F.count(F.lit(1)).alias("rows_in"))
        quarantined = spark.read.schema(bad.schema).parquet(quarantine).groupBy("server_id").agg(
            F.count(F.lit(1)).alias("rows_quarantined")
        )
        kept = spark.read.schema(good.schema).parquet(landed).groupBy("server_id").agg(
            F.count(F.lit(1)).alias("rows_kept")
        )
        per_server = (
            seen.join(quarantined, seen["server_id"].eqNullSafe(quarantined["server_id"]), "left")
            .drop(quarantined["server_id"])
            .join(kept, "server_id", "left")
        )
        counts.append(
            per_server.select(
                F.lit(table).alias("table_name"),
                "server_id",
                "rows_in",
                F.coalesce("rows_kept", F.lit(0)).cast("bigint").alias("rows_kept"),
                F.coalesce("rows_quarantined", F.lit(0)).cast("bigint").alias("rows_quarantined"),
            )
        )
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def catalog_snapshot_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the catalog snapshot and report rows read, kept and quarantined.

    The target is named after the snapshot's files, their sizes and times, so a
    rerun finds what it landed before and a changed snapshot is landed anew.
    """
    return land_catalog(spark, source_dir, work_path(spark, "landing", snapshot_version(spark, source_dir)))


def snapshot_version(spark: SparkSession, source_dir: str) -> str:
    """A name that changes whenever a file of the catalog tables does."""
    file = F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    marks = [read_raw(spark, source_dir, table).select(file.alias("file")).distinct() for table in CATALOG_TABLES]
    return reduce(DataFrame.unionByName, marks).agg(F.hex(F.bit_xor("file"))).first()[0] or "empty"
