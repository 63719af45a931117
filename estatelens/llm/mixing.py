"""Mix sources to target weights by Poisson replication."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.session import fresh_work_path

PART = 16.0  # larger means are drawn as sums of means up to this, which keeps the tables below short
TAIL = 64  # P(more than 64 copies) is below 1e-16 for a mean of 16


def mix_sources(
    docs: DataFrame, weights: Mapping[str, float] | None = None, rows: int | None = None, exponent: float = 0.5, seed: int = 0
) -> DataFrame:
    """``docs`` repeated so that each source has its target share, in a global random order.

    A source's mean repetition rate is its share of ``rows`` (all rows of
    ``docs`` unless given) over its row count.  Each document is repeated as
    often as the Poisson distribution with that mean says for a uniform draw
    hashed from its doc_id and text, so a rerun repeats the same documents and
    equal rows are repeated equally often.  Shares follow ``weights`` by source,
    where sources it doesn't name get none, or else row counts to the power
    ``exponent``.  A null source is a source of its own, without a weight of its
    own.
    """
    return replicated(docs, weights, rows, exponent, seed).select("row.*")


def replicated(
    docs: DataFrame, weights: Mapping[str, float] | None = None, rows: int | None = None, exponent: float = 0.5, seed: int = 0
) -> DataFrame:
    """What ``mix_sources`` returns, as (row, copy, position): copy counts from 1, position is the place in the random order."""
    packed = docs.select(F.struct("*").alias("row"))
    rates = _rates(docs, weights, rows, exponent)
    key = F.xxhash64(F.lit(seed), "row.doc_id", "row.text")
    drawn = packed.withColumn("key", key).join(rates, F.col("row.source").eqNullSafe(F.col("name"))).select("row", "key", _copies("key").alias("copies"))
    spread = drawn.filter("copies > 0").select("row", "key", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
    placed = spread.select("row", "copy", F.xxhash64(F.lit("position"), "key", "copy").alias("position"))
    return placed.repartition("position").sortWithinPartitions("position")


def _rates(docs: DataFrame, weights: Mapping[str, float] | None, rows: int | None, exponent: float) -> DataFrame:
    """Per source the number of draws a document takes and the cumulative distribution of one draw.

    Written as a table, so that the planner knows its size and broadcasts it only when small.
    """
    spark = docs.sparkSession
    counts = docs.groupBy(F.col("source").alias("name")).agg(F.count("*").alias("n"))
    if weights is None:
        share = F.pow("n", F.lit(exponent))
    else:
        share = F.lit(0.0)
        for name, weight in weights.items():
            share = F.when(F.col("name") == name, F.lit(float(weight))).otherwise(share)
    counts = counts.withColumn("share", share)
    total = counts.agg(F.sum("n").alias("n"), F.sum("share").alias("share")).first()
    wanted = float(rows if rows is not None else total["n"] or 0)
    rate = F.col("share") / F.lit(total["share"] or 1.0) * F.lit(wanted) / F.col("n")
    draws = F.greatest(F.ceil(rate / PART), F.lit(1)).cast("int")
    path = fresh_work_path(spark, "rates")
    table = counts.select("name", rate.alias("rate"), draws.alias("draws")).withColumn("mean", F.col("rate") / F.col("draws"))
    table.select("name", "draws", _distribution("mean").alias("upto")).write.parquet(path)
    return spark.read.schema("name string, draws int, upto array<double>").parquet(path)


def _distribution(mean: str) -> Column:
    """P(copies <= k) for k from 0 to TAIL under a Poisson distribution."""
    none = F.exp(-F.col(mean))
    start = F.struct(none.alias("p"), none.alias("sum"), F.array(none).alias("upto"))

    def step(found: Column, k: Column) -> Column:
        p = found["p"] * F.col(mean) / k
        return F.struct(p.alias("p"), (found["sum"] + p).alias("sum"), F.concat(found["upto"], F.array(found["sum"] + p)).alias("upto"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(TAIL)), start, step, lambda found: found["upto"])


def _copies(key: str) -> Column:
    """Invert the distribution at a uniform number hashed from the key, once per draw."""

    def one(copies: Column, draw: Column) -> Column:
        uniform = F.shiftrightunsigned(F.xxhash64(F.lit("draw"), key, draw), 11) / 2.0**53
        return copies + F.size(F.filter("upto", lambda p: p <= uniform))

    return F.aggregate(F.sequence(F.lit(1), "draws"), F.lit(0), one)
