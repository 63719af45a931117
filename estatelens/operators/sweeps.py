"""Running totals and neighbouring rows over keys of any size.

A window over a whole server or package would put all its rows into one task.
Here the order is cut into pieces: rows are summed or compared within their
piece, and one row for each other piece adds what lies beyond.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(rows: DataFrame, keys: list[str], piece: str, order: list[str], value: str, name: str) -> DataFrame:
    """``rows`` with ``name``: the sum of ``value`` over the row and all before it in ``order``, for each of ``keys``.

    The column ``piece`` must never fall along the order.  ``order`` must tell
    the rows of a key apart, and no key may be null.  ``rows`` is read twice.
    """
    upto = Window.partitionBy(*keys, piece).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*keys).orderBy(piece).rowsBetween(Window.unboundedPreceding, -1)
    pieces = rows.groupBy(*keys, piece).agg(F.sum(value).alias("_sum"))
    pieces = pieces.select(*keys, piece, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    within = rows.withColumn("_within", F.sum(value).over(upto))
    return within.join(pieces, [*keys, piece]).withColumn(name, F.col("_before") + F.col("_within")).drop("_before", "_within")


def instants(intervals: DataFrame, keys: list[str], start: Column, end: Column) -> DataFrame:
    """(keys, at, starts, ends, change): how many intervals start and end at each instant at which any does."""
    starts = intervals.select(*keys, start.alias("at"), F.lit(1).alias("starts"), F.lit(0).alias("ends"))
    ends = intervals.select(*keys, end.alias("at"), F.lit(0).alias("starts"), F.lit(1).alias("ends"))
    events = starts.unionByName(ends).groupBy(*keys, "at").agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
    return events.withColumn("change", F.col("starts") - F.col("ends"))


def neighbour(rows: DataFrame, keys: list[str], piece: str, order: str, value: str, name: str, later: bool = False) -> DataFrame:
    """``rows`` with ``name``: a struct of the ``value`` of the row before it in ``order`` (after it if ``later``), null without one.

    ``piece`` and ``order`` are as for ``running_total``.
    """
    shift, end = (F.lead, F.min_by) if later else (F.lag, F.max_by)
    held = F.struct(F.col(value).alias(value))
    pieces = rows.groupBy(*keys, piece).agg(end(held, F.col(order)).alias("_end"))
    pieces = pieces.select(*keys, piece, shift("_end").over(Window.partitionBy(*keys).orderBy(piece)).alias("_beyond"))
    within = rows.withColumn("_within", shift(held).over(Window.partitionBy(*keys, piece).orderBy(order)))
    return within.join(pieces, [*keys, piece]).withColumn(name, F.coalesce("_within", "_beyond")).drop("_within", "_beyond")
