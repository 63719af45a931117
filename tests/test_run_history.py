"""Concurrent executions and package outages against plain loops over the same rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from estatelens.operators.run_history import execution_concurrency, package_outages
from estatelens.sources.tables import read_raw, schema_of

NOON = dt.datetime(2026, 3, 1, 12)
DAY = dt.timedelta(1)


def feed(spark, runs):
    """Executions from (server, package, status, start, end), landed in order; ids count from 0."""
    rows = [(k, s, "Folder", "Project", p, status, start, end, "svc", NOON) for k, (s, p, status, start, end) in enumerate(runs)]
    return spark.createDataFrame(rows, schema_of("etl_executions"))


def latest(executions):
    found = {}
    for row in executions.collect():
        key = (row.server_id, row.execution_id)
        if key not in found or row.landed_at > found[key].landed_at:
            found[key] = row
    return list(found.values())


def concurrent(rows):
    """(server, day) -> executions, peak and its first instant, by trying every start and midnight."""
    days = defaultdict(list)
    for row in rows:
        if row.end_time and row.end_time > row.start_time:
            day = dt.datetime.combine(row.start_time.date(), dt.time())
            while day < row.end_time:
                days[row.server_id, day].append((row.start_time, row.end_time))
                day += DAY
    found = {}
    for (server, day), spans in days.items():
        instants = sorted({day, *(s for s, _ in spans if s >= day)})
        counts = [sum(s <= t < e for s, e in spans) for t in instants]
        found[server, day.date()] = (len(spans), max(counts), instants[counts.index(max(counts))])
    return found


def assert_concurrency(executions):
    found = {(r.server_id, r.day): (r.executions, r.peak, r.peak_at) for r in execution_concurrency(executions).collect()}
    assert found == concurrent(latest(executions))


def test_days_between_start_and_end_count(spark):
    runs = [
        (1, "p", 7, NOON, NOON + 3 * DAY),  # runs over three midnights
        (1, "p", 7, NOON + DAY, NOON + DAY + dt.timedelta(hours=1)),
        (1, "p", 7, NOON + DAY + dt.timedelta(hours=1), NOON + DAY + dt.timedelta(hours=2)),  # takes over from the one before
        (1, "p", 7, NOON, NOON), (1, "p", 7, NOON, NOON - DAY), (1, "p", 2, NOON, None),  # never counted
        (2, "p", 7, NOON - dt.timedelta(hours=12), NOON + dt.timedelta(hours=12)),  # exactly one day
    ]
    found = {(r.server_id, r.day.day): (r.executions, r.peak, r.peak_at) for r in execution_concurrency(feed(spark, runs)).collect()}
    midnight = dt.datetime(2026, 3, 1)
    assert found == {
        (1, 1): (1, 1, NOON), (1, 2): (3, 2, NOON + DAY), (1, 3): (1, 1, midnight + 2 * DAY), (1, 4): (1, 1, midnight + 3 * DAY),
        (2, 1): (1, 1, midnight),
    }


def test_concurrency_equals_brute_force(spark, odd_dir):
    draw, runs = random.Random(6), []
    for _ in range(600):  # few distinct times, midnights among them, so that starts and ends coincide
        start = dt.datetime(2026, 3, 1) + dt.timedelta(hours=6 * draw.randint(0, 60))
        runs.append((draw.randint(1, 2), "p", 7, start, start + dt.timedelta(hours=6 * draw.randint(0, 9))))
    assert_concurrency(feed(spark, runs))
    assert_concurrency(read_raw(spark, odd_dir, "etl_executions"))
    assert execution_concurrency(feed(spark, [])).isEmpty()


def outages(rows):
    packages = defaultdict(list)
    for row in rows:
        if row.status in (4, 7):
            packages[row.server_id, row.folder_name.lower(), row.project_name.lower(), row.package_name.lower()].append(row)
    found = set()
    for key, runs in packages.items():
        failed = []
        for row in [*sorted(runs, key=lambda r: (r.start_time, r.execution_id)), None]:
            if row is not None and row.status == 4:
                failed.append(row)
            elif failed:
                recovered = row and row.start_time
                found.add((key[0], failed[0].execution_id, *key[1:], failed[0].start_time, failed[-1].start_time, len(failed), recovered))
                failed = []
    return found


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_outages_equal_brute_force(spark, request, folder):
    executions = read_raw(spark, request.getfixturevalue(folder), "etl_executions")
    found = [tuple(r) for r in package_outages(executions).collect()]
    assert found and len(found) == len(set(found)) and set(found) == outages(latest(executions))


def test_an_outage_over_many_days_is_one(spark):
    runs = [(1, "Load.dtsx" if k % 2 else "LOAD.DTSX", 4, NOON + k * DAY, None) for k in range(90)]
    runs += [(1, "load.dtsx", 2, NOON + 5 * DAY, None), (1, "load.dtsx", 7, NOON + 90 * DAY, None), (1, "load.dtsx", 4, NOON + 91 * DAY, None)]
    executions = feed(spark, runs)
    found = sorted((r.first_execution_id, r.failures, r.recovered_at) for r in package_outages(executions).collect())
    assert found == [(0, 90, NOON + 90 * DAY), (92, 1, None)]
    assert package_outages(feed(spark, [])).isEmpty()


def test_ties_are_ordered_by_id(spark):
    runs = [(1, "p", 4, NOON, None), (1, "p", 7, NOON, None), (1, "p", 4, NOON, None)]
    found = sorted((r.first_execution_id, r.recovered_at) for r in package_outages(feed(spark, runs)).collect())
    assert found == [(0, NOON), (2, None)]
