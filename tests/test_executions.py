"""Approximate execution statistics stay inside their stated error bounds."""

from __future__ import annotations

from collections import defaultdict

from estatelens.operators import executions as ex
from estatelens.sources.tables import read_raw


def test_percentiles_within_rank_error(spark, sf_mid):
    raw = read_raw(spark, sf_mid, "etl_executions")
    durations = defaultdict(list)
    for r in ex.finished_runs(raw).collect():
        durations[(r["server_id"], r["folder_name"], r["project_name"], r["package_name"])].append(r["duration_seconds"])
    for r in ex.package_duration_percentiles(raw).collect():
        values = durations[(r["server_id"], r["folder_name"], r["project_name"], r["package_name"])]
        assert r["runs"] == len(values)
        for q, v in ((0.5, r["p50"]), (0.95, r["p95"])):
            below = sum(1 for d in values if d < v)
            at_most = sum(1 for d in values if d <= v)
            assert below <= (q + 0.01) * len(values)
            assert at_most >= (q - 0.01) * len(values)


def test_distinct_accounts_close_to_exact(spark, sf_mid):
    raw = read_raw(spark, sf_mid, "etl_executions")
    exact = defaultdict(set)
    for r in raw.select("server_id", "executed_as_name").collect():
        if r["executed_as_name"] is not None:
            exact[r["server_id"]].add(r["executed_as_name"])
    got = {r["server_id"]: r["accounts"] for r in ex.executor_distinct_counts(raw).collect()}
    assert set(got) == {r["server_id"] for r in raw.select("server_id").distinct().collect()}
    for server, count in got.items():
        true = len(exact.get(server, ()))
        if true < 100:
            assert count == true
        else:
            assert abs(count - true) <= 0.05 * true


def test_landing_quality_law(spark, sf_mid):
    rows = ex.execution_landing_quality(read_raw(spark, sf_mid, "etl_executions")).collect()
    assert rows
    for r in rows:
        assert r["rows"] == r["executions"] + r["superseded"] + r["exact_repeats"]


def test_daily_trend_counts_missing_days_as_zero(spark):
    raw = spark.createDataFrame(
        [(1, 1, "2025-01-01 10:00:00", 7), (2, 1, "2025-01-01 11:00:00", 4), (3, 1, "2025-01-05 09:00:00", 7)],
        "execution_id bigint, server_id bigint, start_time string, status int",
    ).selectExpr(
        "execution_id", "server_id", "'f' as folder_name", "'p' as project_name", "'k' as package_name", "status",
        "cast(start_time as timestamp) as start_time", "cast(null as timestamp) as end_time",
        "'u' as executed_as_name", "cast(start_time as timestamp) as landed_at",
    )
    got = {str(r["day"]): (r["runs"], r["failed"], round(r["runs_7d_avg"], 6)) for r in ex.execution_daily_trend(raw).collect()}
    assert got == {"2025-01-01": (2, 1, round(2 / 7, 6)), "2025-01-05": (1, 0, round(3 / 7, 6))}


def test_history_keeps_200_latest_with_ties_broken_by_execution_id(spark):
    import datetime as dt

    from estatelens.operators.etl import execution_history

    base = dt.datetime(2025, 3, 1, 12, 0, 0, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(1, 251):
        start = base + dt.timedelta(minutes=i // 2)  # pairs of runs share a start time
        end = None if i == 250 else start + dt.timedelta(seconds=1, microseconds=100000)
        status = None if i == 249 else (0 if i == 248 else 7)
        rows.append((i, 1, "F", "P", "k.dtsx", status, start, end, "svc", start))
    rows.append((250, 1, "F", "P", "k.dtsx", 2, base, None, "svc", base - dt.timedelta(days=1)))
    feed = spark.createDataFrame(
        rows,
        "execution_id bigint, server_id bigint, folder_name string, project_name string, package_name string, "
        "status int, start_time timestamp, end_time timestamp, executed_as_name string, landed_at timestamp",
    )
    got = {r["execution_id"]: r for r in execution_history(feed).collect()}
    assert len(got) == 200
    assert min(got) == 51 and max(got) == 250
    assert got[250]["duration_seconds"] is None and got[250]["status"] == 7
    assert got[249]["status_desc"] == "Unknown" and got[248]["status_desc"] == "Unknown"
    assert got[247]["duration_seconds"] == 1


def test_landing_quality_and_package_identity(spark):
    import datetime as dt

    t0 = dt.datetime(2025, 5, 1, 8, 0, tzinfo=dt.timezone.utc)
    h = dt.timedelta(hours=1)
    rows = [
        (1, 1, "Fin", "Ledger", "Load.dtsx", 2, t0, None, "a", t0),
        (1, 1, "Fin", "Ledger", "Load.dtsx", 4, t0, t0 + h, "a", t0 + 2 * h),
        (1, 1, "Fin", "Ledger", "Load.dtsx", 4, t0, t0 + h, "a", t0 + 2 * h),
        (2, 1, "FIN", "ledger", "LOAD.DTSX", 7, t0, t0 + h, "b", t0 + 26 * h),
        (3, 1, "fin", "LEDGER", "load.dtsx", 2, t0, None, "c", t0 + 25 * h),
        (4, 1, "fin", "ledger", "other.dtsx", 7, t0, t0 + h, "c", t0 + 24 * h),
    ]
    feed = spark.createDataFrame(
        rows,
        "execution_id bigint, server_id bigint, folder_name string, project_name string, package_name string, "
        "status int, start_time timestamp, end_time timestamp, executed_as_name string, landed_at timestamp",
    )
    q = ex.execution_landing_quality(feed).first()
    assert (q["rows"], q["executions"], q["exact_repeats"], q["superseded"], q["late"], q["open"]) == (6, 4, 1, 1, 2, 1)
    rates = {r["package_name"]: (r["folder_name"], r["runs"], r["failed"]) for r in ex.package_failure_rates(feed).collect()}
    assert rates == {"load.dtsx": ("fin", 3, 1), "other.dtsx": ("fin", 1, 0)}
