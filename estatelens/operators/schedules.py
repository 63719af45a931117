"""Planned runs of agent jobs: when schedules start them, and where they get in each other's way."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelens.functions.codes import lookup
from estatelens.operators.sweeps import instants, running_total
from estatelens.session import cut_lineage

RUN_KEYS = ["server_id", "job_id", "schedule_id", "run_at"]
DAY = 86_400
HOUR = 3_600

#: Seconds that one unit of freq_subday_interval takes, by freq_subday_type.
SUBDAY_SECONDS = {2: 1, 4: 60, 8: 3600}

#: Weekdays, 0 for Sunday, that freq_interval stands for in a monthly-relative schedule.
DAY_KINDS = {
    **{k: [k - 1] for k in range(1, 8)},
    8: [0, 1, 2, 3, 4, 5, 6],
    9: [1, 2, 3, 4, 5],
    10: [0, 6],
}

#: Which of the matching days of a month freq_relative_interval stands for.
PLACES = {1: 1, 2: 2, 4: 3, 8: 4}
LAST = 16


def _day(yyyymmdd: Column) -> Column:
    """Days since 1970 of a date written as a number; null for one that doesn't exist."""
    return F.unix_date(F.try_to_timestamp(F.lpad(yyyymmdd.cast("string"), 8, "0"), F.lit("yyyyMMdd")).cast("date"))


def _second(hhmmss: Column) -> Column:
    """Second of the day of a time written as a number; null for one that doesn't exist."""
    hours, minutes, seconds = F.floor(hhmmss / 10000), F.floor(hhmmss / 100) % 100, hhmmss % 100
    return F.when((hhmmss >= 0) & (hours < 24) & (minutes < 60) & (seconds < 60), hours * 3600 + minutes * 60 + seconds)


def _weekday(day: Column) -> Column:
    """0 for Sunday; 1970-01-01 was a Thursday."""
    return F.pmod(day + 4, F.lit(7))


def _week(day: Column) -> Column:
    return F.floor((day + 4) / 7)


def _month(day: Column) -> Column:
    date = F.date_from_unix_date(day)
    return F.year(date) * 12 + F.month(date)


def _each(count: Column, n: Column) -> Column:
    """Whether a count from the start falls on an ``n``-th; never for an ``n`` below 1."""
    return F.when(n >= 1, F.pmod(count, F.greatest(n, F.lit(1))) == 0).otherwise(False)


def _matching(before: Column, length: Column, weekdays: list[int]) -> Column:
    """The days of a month that fall on one of ``weekdays``; ``before`` is the day before its first."""
    return F.filter(F.sequence(F.lit(1), length), lambda d: _weekday(before + d).isin(weekdays))


def _runs_on(day: Column) -> Column:
    """Whether a schedule runs on a day, by its freq_type."""
    interval, factor, start = F.col("freq_interval"), F.col("freq_recurrence_factor"), F.col("start_day")
    date = F.date_from_unix_date(day)
    of_month, length = F.dayofmonth(date), F.dayofmonth(F.last_day(date))
    weekly = _each(_week(day) - _week(start), factor)
    monthly = _each(_month(day) - _month(start), factor)

    relative = F.lit(False)
    for kind, weekdays in DAY_KINDS.items():
        days = _matching(day - of_month, length, weekdays)
        nth = lookup(PLACES, F.col("freq_relative_interval"))
        wanted = F.when(F.col("freq_relative_interval") == LAST, F.element_at(days, -1)).otherwise(F.get(days, nth - 1))
        relative = F.when(interval == kind, F.coalesce(wanted == of_month, F.lit(False))).otherwise(relative)

    return (
        F.when(F.col("freq_type") == 1, day == start)
        .when(F.col("freq_type") == 4, _each(day - start, interval))
        .when(F.col("freq_type") == 8, weekly & (interval.bitwiseAND(F.pow(F.lit(2), _weekday(day)).cast("int")) > 0))
        .when(F.col("freq_type") == 16, monthly & (of_month == interval))
        .when(F.col("freq_type") == 32, monthly & relative)
        .otherwise(False)
    )


def job_schedule_calendar(schedules: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """(server_id, job_id, schedule_id, run_at, job_name): planned runs of enabled jobs from ``start`` to before ``end``, in UTC.

    Run days are tested one by one within the window, then repeated over the day.
    A schedule whose daily end lies before its start repeats into the next day, so
    the day before the window counts too.  Schedules without a set time (at agent
    start, when idle) and those with codes, dates or times that don't exist have
    no runs.
    """
    return _runs(schedules, start, end).select(*RUN_KEYS, "job_name")


def _runs(schedules: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    epoch = dt.date(1970, 1, 1)
    first, last = (start - epoch).days, (end - epoch).days
    dated = schedules.filter("job_enabled and enabled").select(
        "*",
        _day(F.col("active_start_date")).alias("start_day"),
        _day(F.col("active_end_date")).alias("end_day"),
        _second(F.col("active_start_time")).alias("from_second"),
        _second(F.col("active_end_time")).alias("to_second"),
    )
    begin, stop = F.greatest("start_day", F.lit(first - 1)), F.least("end_day", F.lit(last - 1))
    known = F.col("start_day").isNotNull() & F.col("end_day").isNotNull() & F.col("from_second").isNotNull() & F.col("to_second").isNotNull()
    days = dated.filter(known & (begin <= stop)).withColumn("day", F.explode(F.sequence(begin, stop))).filter(_runs_on(F.col("day")))

    unit = F.lit(None)
    for code, seconds in SUBDAY_SECONDS.items():
        unit = F.when(F.col("freq_subday_type") == code, F.lit(seconds)).otherwise(unit)
    step = F.when(F.col("freq_subday_interval") >= 1, F.col("freq_subday_interval").cast("long") * unit)
    until = F.col("to_second") + F.when(F.col("to_second") < F.col("from_second"), DAY).otherwise(0)
    once = F.array(F.col("from_second").cast("long"))
    times = F.when(F.col("freq_subday_type") == 1, once).when(step.isNotNull(), F.sequence(F.col("from_second").cast("long"), until.cast("long"), step))
    runs = days.withColumn("second", F.explode(times)).withColumn("at", F.col("day").cast("long") * DAY + F.col("second"))
    return runs.filter((F.col("at") >= first * DAY) & (F.col("at") < last * DAY)).withColumn("run_at", F.timestamp_seconds("at"))


def job_run_overlaps(schedules: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """(server_id, job_id, schedule_id, run_at, other_jobs): planned runs that start while other jobs are running.

    A run lasts as long as the job's last run did; one without a length is in
    progress at its start only.  The runs of a job are first merged into stretches
    in which it is busy, so that each job counts once.  A sweep over the starts
    and ends of these stretches then gives the busy jobs of a server at every
    instant, without pairing runs.
    """
    lasts = F.greatest(F.coalesce("last_run_seconds", F.lit(0)), F.lit(1))  # runs start on whole seconds
    runs = cut_lineage(_runs(schedules, start, end).select(*RUN_KEYS, "at", (F.col("at") + lasts).alias("until")))
    before = Window.partitionBy("server_id", "job_id").orderBy("at", "until").rowsBetween(Window.unboundedPreceding, -1)
    opened = F.coalesce(F.max("until").over(before), F.col("at")) <= F.col("at")
    upto = Window.partitionBy("server_id", "job_id").orderBy("at", "until").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stretches = (
        runs.withColumn("_opened", opened.cast("int"))
        .withColumn("_stretch", F.sum("_opened").over(upto))
        .groupBy("server_id", "job_id", "_stretch")
        .agg(F.min("at").alias("at"), F.max("until").alias("until"))
    )
    none = F.lit(0).cast("long")
    asked = runs.select("server_id", "at", none.alias("starts"), none.alias("ends"), none.alias("change")).distinct()
    events = instants(stretches, ["server_id"], F.col("at"), F.col("until")).unionByName(asked)
    events = events.groupBy("server_id", "at").agg(F.sum("change").alias("change")).withColumn("hour", F.floor(F.col("at") / HOUR))
    busy = running_total(cut_lineage(events), ["server_id"], "hour", ["at"], "change", "jobs").select("server_id", "at", "jobs")
    others = (F.col("jobs") - 1).cast("bigint")  # the run's own job is busy too
    return runs.join(busy, ["server_id", "at"]).filter("jobs > 1").select(*RUN_KEYS, others.alias("other_jobs"))
