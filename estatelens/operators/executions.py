"""Analytics over the package execution feed.

The feed repeats rows, re-lands executions with newer versions and carries a
hot package that holds a large share of all rows.  Every report therefore
starts from ``latest_executions`` (a partial ``max_by`` aggregate) and uses
only aggregates that combine map-side: counts, sums, approximate percentiles
and HLL sketches.  The exact median goes through a per-package histogram of
durations, so no task ever sorts all runs of one package.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelens.functions.codes import STATUS_FAILED, STATUS_SUCCEEDED
from estatelens.operators.etl import duration_seconds, latest_executions

PACKAGE_KEYS = ["server_id", "folder_name", "project_name", "package_name"]


def with_package_key(executions: DataFrame) -> DataFrame:
    """Lower-case folder, project and package names: the package identity."""
    return executions.withColumns(
        {c: F.lower(F.col(c)) for c in ("folder_name", "project_name", "package_name")}
    )


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def package_failure_rates(executions: DataFrame) -> DataFrame:
    """Runs, failures, failure rate and last failure of every package."""
    failed = F.col("status") == STATUS_FAILED
    return (
        with_package_key(latest_executions(executions))
        .groupBy(*PACKAGE_KEYS)
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.count_if(failed).alias("failed"),
            F.max(F.when(failed, F.col("start_time"))).alias("last_failure"),
        )
        .select(
            *PACKAGE_KEYS,
            "runs",
            "failed",
            (F.col("failed") / F.col("runs")).cast("double").alias("failure_rate"),
            "last_failure",
        )
    )


def finished_runs(executions: DataFrame) -> DataFrame:
    """Latest versions of finished executions with their duration in seconds."""
    return (
        with_package_key(latest_executions(executions))
        .filter(F.col("end_time").isNotNull())
        .withColumn("duration_seconds", duration_seconds(F.col("start_time"), F.col("end_time")))
    )


def package_duration_percentiles(executions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact run count and approximate median and 95th percentile per package.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches, so a hot package costs no more memory than a cold one; the
    default accuracy gives a rank error of 1/10000.
    """
    pct = F.percentile_approx("duration_seconds", [0.5, 0.95], accuracy)
    return (
        finished_runs(executions)
        .groupBy(*PACKAGE_KEYS)
        .agg(F.count(F.lit(1)).alias("runs"), pct.alias("_p"))
        .select(
            *PACKAGE_KEYS,
            "runs",
            F.col("_p")[0].cast("bigint").alias("p50"),
            F.col("_p")[1].cast("bigint").alias("p95"),
        )
    )


def executor_distinct_counts(executions: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct accounts that ran packages, per server.

    An HLL sketch (``hll_sketch_agg``) per server: mergeable, repeat-proof,
    exact while few values are seen and within about 1% beyond that.
    """
    return executions.groupBy("server_id").agg(
        F.coalesce(
            F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("x"), "executed_as_name"), lg_config_k)), F.lit(0)
        ).cast("bigint").alias("accounts")
    )


def package_medians(finished: DataFrame) -> DataFrame:
    """Exact lower median of ``duration_seconds`` per package.

    The smallest duration d with at least half of the package's runs at or
    below d, found from a histogram of (package, duration) counts.
    """
    hist = finished.groupBy(*PACKAGE_KEYS, "duration_seconds").agg(F.count(F.lit(1)).alias("n"))
    by_pkg = Window.partitionBy(*PACKAGE_KEYS)
    running = by_pkg.orderBy("duration_seconds").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        hist.withColumn("_cum", F.sum("n").over(running))
        .withColumn("_total", F.sum("n").over(by_pkg))
        .filter(F.col("_cum") * 2 >= F.col("_total"))
        .groupBy(*PACKAGE_KEYS)
        .agg(F.min("duration_seconds").alias("median"))
    )


def long_running_executions(executions: DataFrame, factor: int = 3) -> DataFrame:
    """Finished executions that took more than ``factor`` times their package median."""
    finished = finished_runs(executions)
    return (
        finished.join(package_medians(finished), PACKAGE_KEYS, "inner")
        .filter(F.col("duration_seconds") > F.col("median") * factor)
        .select(
            "server_id",
            "execution_id",
            "folder_name",
            "project_name",
            "package_name",
            "start_time",
            "duration_seconds",
            F.col("median").cast("bigint").alias("median"),
        )
    )


def execution_landing_quality(executions: DataFrame, late_hours: int = 24) -> DataFrame:
    """How the feed arrives per server: repeats, superseded versions, late and open runs."""
    versions = executions.groupBy("server_id", "execution_id", "landed_at").agg(
        F.count(F.lit(1)).alias("n"),
        F.max("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
    )
    per_exec = versions.groupBy("server_id", "execution_id").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        F.max_by(F.struct("landed_at", "start_time", "end_time"), F.col("landed_at")).alias("last"),
    )
    reference = F.coalesce(F.col("last.end_time"), F.col("last.start_time"))
    late = F.col("last.landed_at") > reference + F.expr(f"INTERVAL {late_hours} HOURS")
    return per_exec.groupBy("server_id").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("executions"),
        (F.sum("rows") - F.sum("versions")).cast("bigint").alias("exact_repeats"),
        (F.sum("versions") - F.count(F.lit(1))).cast("bigint").alias("superseded"),
        F.count_if(late).alias("late"),
        F.count_if(F.col("last.end_time").isNull()).alias("open"),
    )


def execution_daily_trend(executions: DataFrame) -> DataFrame:
    """Estate-wide runs and failures per UTC day, with a trailing 7-day mean.

    The window runs over one row per calendar day (a bounded table), with a
    range frame so that days without runs count as zero.
    """
    daily = (
        latest_executions(executions)
        .groupBy(utc_day(F.col("start_time")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.count_if(F.col("status") == STATUS_FAILED).alias("failed"),
        )
        .withColumn("_d", F.unix_date("day"))
    )
    trailing = Window.orderBy("_d").rangeBetween(-6, 0)
    return daily.select(
        "day",
        "runs",
        "failed",
        (F.sum("runs").over(trailing) / F.lit(7.0)).alias("runs_7d_avg"),
    )


def busiest_packages(executions: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most executed packages of each server."""
    runs = with_package_key(latest_executions(executions)).groupBy(*PACKAGE_KEYS).agg(
        F.count(F.lit(1)).alias("runs")
    )
    order = Window.partitionBy("server_id").orderBy(
        F.col("runs").desc(), "folder_name", "project_name", "package_name"
    )
    return (
        runs.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= n)
        .select(*PACKAGE_KEYS, "runs", F.col("rank").cast("int").alias("rank"))
    )


def execution_status_daily(current: DataFrame) -> DataFrame:
    """Runs, successes, failures and open runs per package and UTC day.

    ``current`` holds one row per execution (its latest version), as
    ``latest_executions`` or the merged execution table gives it.
    """
    return (
        with_package_key(current)
        .groupBy(*PACKAGE_KEYS, utc_day(F.col("start_time")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.count_if(F.col("status") == STATUS_SUCCEEDED).alias("succeeded"),
            F.count_if(F.col("status") == STATUS_FAILED).alias("failed"),
            F.count_if(F.col("end_time").isNull()).alias("open"),
        )
    )


DAILY_COLUMNS = (
    "server_id bigint, folder_name string, project_name string, package_name string, day date, "
    "runs bigint, succeeded bigint, failed bigint, open bigint"
)
_COUNTS = ["runs", "succeeded", "failed", "open"]


def daily_contributions(current: DataFrame, sign: int) -> DataFrame:
    """Each execution's contribution (times ``sign``) to its package-day counts."""
    one = F.lit(sign).cast("bigint")
    zero = F.lit(0).cast("bigint")
    return with_package_key(current).select(
        *PACKAGE_KEYS,
        utc_day(F.col("start_time")).alias("day"),
        one.alias("runs"),
        F.when(F.col("status") == STATUS_SUCCEEDED, one).otherwise(zero).alias("succeeded"),
        F.when(F.col("status") == STATUS_FAILED, one).otherwise(zero).alias("failed"),
        F.when(F.col("end_time").isNull(), one).otherwise(zero).alias("open"),
    )


def fold_daily(daily: DataFrame | None, deltas: DataFrame) -> DataFrame:
    """Add signed deltas to the daily table; package-days left with no runs disappear."""
    rows = deltas if daily is None else daily.select(*deltas.columns).unionByName(deltas)
    return (
        rows.groupBy(*PACKAGE_KEYS, "day")
        .agg(*[F.sum(c).cast("bigint").alias(c) for c in _COUNTS])
        .filter(F.col("runs") != 0)
    )


def package_execution_coverage(inventory: DataFrame, executions: DataFrame) -> DataFrame:
    """Every deployed package with its runs in the feed, 0 when it never ran.

    Executions are reduced per package first (a partial aggregate), then
    joined to the inventory by server and lower-case folder, project and
    package name, so a package that runs constantly costs one row in the join.
    """
    runs = (
        with_package_key(latest_executions(executions))
        .groupBy(*PACKAGE_KEYS)
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.max("start_time").alias("last_start"),
            F.max(F.when(F.col("status") == STATUS_FAILED, F.col("start_time"))).alias("last_failure"),
        )
    )
    deployed = inventory.select(
        "server_id",
        "project_id",
        F.col("folder_name").alias("_folder"),
        F.col("project_name").alias("_project"),
        F.col("package_name").alias("_package"),
        "last_deployed_time",
        F.lower("folder_name").alias("folder_name"),
        F.lower("project_name").alias("project_name"),
        F.lower("package_name").alias("package_name"),
    )
    return deployed.join(runs, PACKAGE_KEYS, "left").select(
        "server_id",
        "project_id",
        F.col("_folder").alias("folder_name"),
        F.col("_project").alias("project_name"),
        F.col("_package").alias("package_name"),
        "last_deployed_time",
        F.coalesce("runs", F.lit(0)).cast("bigint").alias("runs"),
        "last_start",
        "last_failure",
    )
