"""Columns that changed between snapshots of the same database."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelens.functions.names import name_key
from estatelens.operators.scope import DB_KEYS

NAMES = ["schema_name", "table_name", "column_name"]
TYPE = ["type", "max_length", "precision", "scale"]


def schema_drift(snapshots: DataFrame) -> DataFrame:
    """Columns added, dropped or retyped from each snapshot of a database to its next.

    Columns match by name, so a table that was dropped and created again is
    compared with itself; of columns that share all names in one snapshot the one
    with the lowest ids counts.  Every row takes part twice, as the later side of
    one step and as the earlier side of the next; a single aggregate then brings
    both sides together, without joining snapshots.
    """
    times = snapshots.select(*DB_KEYS, "snapshot_at").distinct()
    ordered = Window.partitionBy(*DB_KEYS).orderBy("snapshot_at")
    times = times.select("*", F.lag("snapshot_at").over(ordered).alias("_before"), F.lead("snapshot_at").over(ordered).alias("_after"))
    column = F.struct("object_id", "column_id", *NAMES, F.col("type_name").alias("type"), *TYPE[1:])
    steps = F.array(
        F.struct(F.col("_before").alias("from_at"), F.col("snapshot_at").alias("to_at"), F.lit(True).alias("later")),
        F.struct(F.col("snapshot_at").alias("from_at"), F.col("_after").alias("to_at"), F.lit(False).alias("later")),
    )
    keys = [name_key(name).alias(f"_{name}") for name in NAMES]
    sides = snapshots.join(times, [*DB_KEYS, "snapshot_at"]).select(*DB_KEYS, *keys, column.alias("column"), F.explode(steps).alias("step"))
    pairs = (
        sides.select("*", "step.*")
        .filter("from_at is not null and to_at is not null")
        .groupBy(*DB_KEYS, "from_at", "to_at", *(f"_{name}" for name in NAMES))
        .agg(F.min(F.when(~F.col("later"), F.col("column"))).alias("old"), F.min(F.when(F.col("later"), F.col("column"))).alias("new"))
    )
    same = F.lower("old.type") == F.lower("new.type")
    for name in TYPE[1:]:
        same = same & F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}"))
    change = F.when(F.col("old").isNull(), "ADDED").when(F.col("new").isNull(), "DROPPED").when(~same, "RETYPED")
    return (
        pairs.withColumn("change", change)
        .filter("change is not null")
        .select(
            *DB_KEYS,
            "from_at",
            "to_at",
            *(F.coalesce(f"new.{name}", f"old.{name}").alias(name) for name in NAMES),
            "change",
            *(F.col(f"{side}.{name}").alias(f"{side}_{name}") for side in ("old", "new") for name in TYPE),
        )
    )
