"""Planned job runs, worked out by hand and compared with a plain simulation of the calendar."""

from __future__ import annotations

import calendar
import datetime as dt
import random

import pytest

from estatelens.operators.schedules import job_run_overlaps, job_schedule_calendar
from estatelens.sources.tables import read_raw, schema_of

JULY = (dt.date(2026, 7, 1), dt.date(2026, 8, 1))
DEFAULTS = {
    "server_id": 1, "job_id": "a", "job_name": "load", "job_enabled": True, "schedule_id": 1, "schedule_name": "s", "enabled": True,
    "freq_type": 4, "freq_interval": 1, "freq_subday_type": 1, "freq_subday_interval": 0, "freq_relative_interval": 0,
    "freq_recurrence_factor": 0, "active_start_date": 20260101, "active_end_date": 99991231, "active_start_time": 60000,
    "active_end_time": 235959, "last_run_seconds": 60,
}


def table(spark, rows):
    schema = schema_of("agent_schedules")
    return spark.createDataFrame([tuple({**DEFAULTS, **row}[f.name] for f in schema) for row in rows], schema)


def when(spark, **schedule):
    return sorted(r.run_at.strftime("%d %H:%M:%S") for r in job_schedule_calendar(table(spark, [schedule]), *JULY).collect())


# July 2026 begins on a Wednesday.
WORKED = [
    ("once", {"freq_type": 1, "active_start_date": 20260704}, [4]),
    ("once, before the window", {"freq_type": 1, "active_start_date": 20260630}, []),
    ("every tenth day from 1 July", {"freq_interval": 10, "active_start_date": 20260701}, [1, 11, 21, 31]),
    ("Sundays and Wednesdays of every second week", {"freq_type": 8, "freq_interval": 1 + 8, "freq_recurrence_factor": 2, "active_start_date": 20260701}, [1, 12, 15, 26, 29]),
    ("day 31 of every month", {"freq_type": 16, "freq_interval": 31, "freq_recurrence_factor": 1}, [31]),
    ("day 5 of every second month", {"freq_type": 16, "freq_interval": 5, "freq_recurrence_factor": 2}, [5]),
    ("day 5 of every second month, July not among them", {"freq_type": 16, "freq_interval": 5, "freq_recurrence_factor": 2, "active_start_date": 20260201}, []),
    ("first Monday", {"freq_type": 32, "freq_interval": 2, "freq_relative_interval": 1, "freq_recurrence_factor": 1}, [6]),
    ("fourth Friday", {"freq_type": 32, "freq_interval": 6, "freq_relative_interval": 8, "freq_recurrence_factor": 1}, [24]),
    ("last day", {"freq_type": 32, "freq_interval": 8, "freq_relative_interval": 16, "freq_recurrence_factor": 1}, [31]),
    ("third working day", {"freq_type": 32, "freq_interval": 9, "freq_relative_interval": 4, "freq_recurrence_factor": 1}, [3]),
    ("second weekend day", {"freq_type": 32, "freq_interval": 10, "freq_relative_interval": 2, "freq_recurrence_factor": 1}, [5]),
    ("last weekend day", {"freq_type": 32, "freq_interval": 10, "freq_relative_interval": 16, "freq_recurrence_factor": 1}, [26]),
    ("until 3 July", {"active_end_date": 20260703}, [1, 2, 3]),
    ("at agent start", {"freq_type": 64}, []),
    ("when idle", {"freq_type": 128}, []),
    ("no interval", {"freq_interval": 0}, []),
    ("no factor", {"freq_type": 8, "freq_interval": 127}, []),
    ("a place that doesn't exist", {"freq_type": 32, "freq_interval": 2, "freq_relative_interval": 3, "freq_recurrence_factor": 1}, []),
    ("a date that doesn't exist", {"active_start_date": 20260230}, []),
    ("a time that doesn't exist", {"active_start_time": 66000}, []),
    ("an unknown repetition", {"freq_subday_type": 3, "freq_subday_interval": 1}, []),
    ("a repetition without interval", {"freq_subday_type": 4}, []),
    ("disabled", {"enabled": False}, []),
    ("disabled job", {"job_enabled": False}, []),
]


@pytest.mark.parametrize(("schedule", "days"), [w[1:] for w in WORKED], ids=[w[0] for w in WORKED])
def test_run_days(spark, schedule, days):
    assert when(spark, **schedule) == [f"{d:02} 06:00:00" for d in days]


def test_repetition_over_the_day(spark):
    one_day = {"freq_type": 1, "active_start_date": 20260710, "active_start_time": 83000}
    assert when(spark, **one_day, freq_subday_type=8, freq_subday_interval=5, active_end_time=183000) == ["10 08:30:00", "10 13:30:00", "10 18:30:00"]
    assert when(spark, **one_day, freq_subday_type=4, freq_subday_interval=20, active_end_time=91959) == ["10 08:30:00", "10 08:50:00", "10 09:10:00"]
    assert when(spark, **one_day, freq_subday_type=2, freq_subday_interval=50, active_end_time=83059) == ["10 08:30:00", "10 08:30:50"]
    assert when(spark, **one_day, freq_subday_type=8, freq_subday_interval=12, active_end_time=83000) == ["10 08:30:00"]
    late = {**one_day, "active_start_time": 230000, "active_end_time": 10000, "freq_subday_type": 8, "freq_subday_interval": 1}
    assert when(spark, **late) == ["10 23:00:00", "11 00:00:00", "11 01:00:00"]
    assert when(spark, **{**late, "active_start_date": 20260630}) == ["01 00:00:00", "01 01:00:00"]  # began before the window
    assert when(spark, **{**late, "active_start_date": 20260731}) == ["31 23:00:00"]


def days_of(row, start, end):
    """Run days by stepping through the calendar from the first day on."""
    try:
        begun, ends = (dt.datetime.strptime(f"{row[c]:08}", "%Y%m%d").date() for c in ("active_start_date", "active_end_date"))
    except ValueError:
        return
    day = begun
    while day <= min(ends, end):
        kind, n, factor = row.freq_type, row.freq_interval, row.freq_recurrence_factor
        sunday = day - dt.timedelta((day.weekday() + 1) % 7)
        first_sunday = begun - dt.timedelta((begun.weekday() + 1) % 7)
        weeks, months = (sunday - first_sunday).days // 7, (day.year - begun.year) * 12 + day.month - begun.month
        fits = kind == 1 and day == begun or kind == 4 and n > 0 and (day - begun).days % n == 0
        if kind == 8 and factor > 0:
            fits = weeks % factor == 0 and n >> ((day.weekday() + 1) % 7) & 1
        if kind == 16 and factor > 0:
            fits = months % factor == 0 and day.day == n
        if kind == 32 and factor > 0 and months % factor == 0:
            alike = []
            for d in range(1, calendar.monthrange(day.year, day.month)[1] + 1):
                weekday = (day.replace(day=d).weekday() + 1) % 7
                if n == weekday + 1 or n == 8 or (n == 9 and 0 < weekday < 6) or (n == 10 and weekday in (0, 6)):
                    alike.append(d)
            place = {1: 0, 2: 1, 4: 2, 8: 3, 16: -1}.get(row.freq_relative_interval)
            fits = place is not None and place < len(alike) and alike and alike[place] == day.day
        if fits and day >= start - dt.timedelta(1):
            yield day
        day += dt.timedelta(1)


def simulated(rows, start, end):
    """(server, job, schedule, run time, seconds it lasts) of every run."""
    runs = []
    for row in rows:
        if not (row.job_enabled and row.enabled):
            continue
        begin, until = (t // 10000 * 3600 + t // 100 % 100 * 60 + t % 100 for t in (row.active_start_time, row.active_end_time))
        unit = {2: 1, 4: 60, 8: 3600}.get(row.freq_subday_type)
        seconds = [begin] if row.freq_subday_type == 1 else []
        if unit and row.freq_subday_interval > 0:
            seconds = range(begin, until + 86400 * (until < begin) + 1, unit * row.freq_subday_interval)
        for day in days_of(row, start, end):
            for second in seconds:
                at = dt.datetime.combine(day, dt.time()) + dt.timedelta(seconds=second)
                if start <= at.date() < end:
                    runs.append((row.server_id, row.job_id, row.schedule_id, at, max(row.last_run_seconds or 0, 0)))
    return runs


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_calendar_and_overlaps_equal_a_simulation(spark, request, folder):
    schedules = read_raw(spark, request.getfixturevalue(folder), "agent_schedules")
    runs = simulated(schedules.collect(), *JULY)
    found = [tuple(r)[:4] for r in job_schedule_calendar(schedules, *JULY).collect()]
    assert found and sorted(found) == sorted(r[:4] for r in runs)
    assert_overlaps(job_run_overlaps(schedules, *JULY), runs)


def assert_overlaps(found, runs):
    expected = {}
    by_server = {}
    for run in runs:
        by_server.setdefault(run[0], []).append(run)
    for server, job, schedule, at, _ in runs:
        others = {j for _, j, _, t, lasts in by_server[server] if j != job and t <= at and (t == at or t + dt.timedelta(seconds=lasts) > at)}
        if others:
            expected[server, job, schedule, at] = len(others)
    assert {tuple(r)[:4]: r.other_jobs for r in found.collect()} == expected


def test_overlaps_of_crowded_schedules(spark):
    draw, rows = random.Random(2), []
    for k in range(40):  # few jobs with several schedules, so that runs touch, nest and coincide
        row = {"server_id": k % 2, "job_id": f"j{k % 9}", "schedule_id": k, "active_start_time": draw.choice((0, 500, 1000, 1500))}
        row |= {"freq_subday_type": draw.choice((1, 4)), "freq_subday_interval": draw.choice((5, 10, 25)), "active_end_time": draw.choice((2000, 30000))}
        rows.append(row | {"last_run_seconds": draw.choice((None, -5, 0, 299, 300, 301, 4000))})
    schedules, days = table(spark, rows), (dt.date(2026, 7, 1), dt.date(2026, 7, 3))
    assert_overlaps(job_run_overlaps(schedules, *days), simulated(schedules.collect(), *days))


def test_overlaps_pair_no_runs(spark, sf_mid):
    plan = job_run_overlaps(read_raw(spark, sf_mid, "agent_schedules"), *JULY)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_no_schedules(spark):
    assert job_schedule_calendar(table(spark, []), *JULY).isEmpty() and job_run_overlaps(table(spark, []), *JULY).isEmpty()
