"""What the execution feed says about load and reliability: concurrent runs and outages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.functions.codes import STATUS_FAILED, STATUS_SUCCEEDED
from estatelens.operators.etl import latest_executions
from estatelens.operators.executions import PACKAGE_KEYS, utc_day, with_package_key
from estatelens.operators.sweeps import instants, running_total
from estatelens.session import cut_lineage

DAY = 86_400_000_000  # microseconds
HOUR = 3_600_000_000


def _whole(at: Column, unit: int) -> Column:
    """The last full ``unit`` at an instant, both in microseconds since 1970."""
    return at - F.pmod(at, F.lit(unit))


def execution_concurrency(executions: DataFrame) -> DataFrame:
    """Each server's daily number of executions and the peak of those running at once.

    An execution runs from its start up to, but not at, its end; open ones and
    those that end by their start are left out.  One row per server and UTC day
    on which any runs: ``executions`` counts them, also those that began on an
    earlier day, ``peak`` is the greatest number at one instant and ``peak_at`` the
    day's first instant with it.

    Starts and ends are swept in order, an hour of a server at a time, so a busy
    server is split over tasks and a long execution costs two rows however many
    days it spans.
    """
    runs = latest_executions(executions).filter("end_time > start_time")
    events = instants(runs, ["server_id"], F.unix_micros("start_time"), F.unix_micros("end_time"))
    # Every midnight between a server's first start and last end is an instant too, so that quiet days appear.
    span = events.groupBy("server_id").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    days = F.sequence(_whole(F.col("first"), DAY), _whole(F.col("last"), DAY), F.lit(DAY))
    none = F.lit(0).cast("long")
    midnights = span.select("server_id", F.explode(days).alias("at"), none.alias("starts"), none.alias("ends"), none.alias("change"))
    swept = events.unionByName(midnights).groupBy("server_id", "at").agg(*(F.sum(c).alias(c) for c in ("starts", "ends", "change")))
    swept = cut_lineage(swept.withColumn("hour", _whole(F.col("at"), HOUR)))
    levels = running_total(swept, ["server_id"], "hour", ["at"], "change", "running")

    at_midnight = F.col("at") % DAY == 0
    # Running at midnight already: all that run then, but for those that start then.
    carried = F.when(at_midnight, F.col("running") - F.col("starts")).otherwise(0)
    return (
        levels.groupBy("server_id", _whole(F.col("at"), DAY).alias("_day"))
        .agg(
            F.sum(F.col("starts") + carried).cast("bigint").alias("executions"),
            F.max(F.struct("running", (-F.col("at")).alias("before"))).alias("_top"),
        )
        .filter("executions > 0")
        .select(
            "server_id",
            utc_day(F.timestamp_micros("_day")).alias("day"),
            "executions",
            F.col("_top.running").cast("bigint").alias("peak"),
            F.timestamp_micros(-F.col("_top.before")).alias("peak_at"),
        )
    )


def package_outages(executions: DataFrame) -> DataFrame:
    """Every longest run of failures of a package without a success in between.

    Only failed and succeeded executions count, in order of start and id.  The
    successes before an execution number the outages: failures with the same
    number form one, and the success that has it too is the recovery.  The
    numbering goes a day of a package at a time, and outages are combined before
    they are shuffled, so no package passes through one task.
    """
    finished = latest_executions(executions).filter(F.col("status").isin(STATUS_FAILED, STATUS_SUCCEEDED))
    names = [F.coalesce(c, F.lit("")).alias(c) if c != "server_id" else F.col(c) for c in PACKAGE_KEYS]
    ordered = cut_lineage(
        with_package_key(finished).select(
            *names,
            "execution_id",
            "start_time",
            _whole(F.unix_micros("start_time"), DAY).alias("day"),
            (F.col("status") == STATUS_SUCCEEDED).cast("long").alias("success"),
        )
    )
    numbered = running_total(ordered, PACKAGE_KEYS, "day", ["start_time", "execution_id"], "success", "successes")
    failed = F.col("success") == 0
    return (
        numbered.groupBy(*PACKAGE_KEYS, (F.col("successes") - F.col("success")).alias("_outage"))
        .agg(
            F.min(F.when(failed, F.struct("start_time", "execution_id"))).alias("first"),
            F.max(F.when(failed, F.col("start_time"))).alias("last_failure"),
            F.count_if(failed).alias("failures"),
            F.max(F.when(~failed, F.col("start_time"))).alias("recovered_at"),
        )
        .filter("failures > 0")
        .select(
            "server_id",
            F.col("first.execution_id").alias("first_execution_id"),
            "folder_name",
            "project_name",
            "package_name",
            F.col("first.start_time").alias("first_failure"),
            "last_failure",
            "failures",
            "recovered_at",
        )
    )
