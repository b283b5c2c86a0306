"""Whole-pipeline runs: full rebuild, one daily refresh, restart and backfill.

The five daily steps run in dependency order.  Each date that a backfill finishes
leaves a marker file under the warehouse's ``_progress`` folder, so that a
stopped backfill resumes at its first unfinished date.  It runs that date again
from the first step.  Creators by user are the one step whose second attempt
would differ, so a backfill keeps the creators of the first attempt.  A single
refresh that may be rerun takes creators by session.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from playtrace import schemas
from playtrace.plans import models
from playtrace.plans.workspace import Warehouse
from playtrace.sources.feeds import STANDARD_READINGS, DateScope
from playtrace.sources.sinks import write_full
from playtrace.sources.tables import TablePaths, path_exists, read_input, read_stored, write_note

#: The play feeds that session properties are read from.
PLAY_READ = sorted({reading.table for reading in STANDARD_READINGS})


class StopRequested(RuntimeError):
    """Raised by a run asked to stop after a given step (used to rehearse restarts)."""


def _progress(wh: Warehouse, run_date: dt.date) -> str:
    return f"{wh.root}/_progress/{run_date.isoformat()}"


def is_done(spark: SparkSession, wh: Warehouse, run_date: dt.date, step: str = "all") -> bool:
    return path_exists(spark, f"{_progress(wh, run_date)}/{step}.done")


def mark_done(spark: SparkSession, wh: Warehouse, run_date: dt.date, step: str = "all") -> None:
    write_note(spark, f"{_progress(wh, run_date)}/{step}.done")


def full_rebuild(spark: SparkSession, paths: TablePaths, wh: Warehouse, before: dt.date | None = None) -> DataFrame:
    """Rebuild all five tables from the raw inputs; returns the metrics table."""
    models.build_all(spark, paths, wh, before)
    return read_stored(spark, wh.metrics, schemas.SOCIAL_SESSION_METRICS)


def daily_refresh(spark: SparkSession, paths: TablePaths, wh: Warehouse, run_date: dt.date,
                  creators_by: str = "user", stop_after: str | None = None, attempts: str | None = None) -> None:
    """Run the five daily steps for ``run_date`` in order.

    ``attempts`` is a folder of this run, where it keeps what a second attempt must not decide anew.

    ``stop_after`` names a step after which the run stops with ``StopRequested``.
    """
    for name, step in models.daily_steps(spark, paths, wh, run_date, creators_by, attempts):
        step()
        if stop_after == name:
            raise StopRequested(name)


def run_metrics(spark: SparkSession, wh: Warehouse, first: dt.date, last: dt.date) -> DataFrame:
    """Stored metric rows with ``first <= date_interaction <= last``."""
    m = read_stored(spark, wh.metrics, schemas.SOCIAL_SESSION_METRICS)
    return m.filter((F.col("date_interaction") >= F.lit(first)) & (F.col("date_interaction") <= F.lit(last)))


def inputs_of_days(spark: SparkSession, paths: TablePaths, wh: Warehouse, names: Sequence[str], first: dt.date,
                   last: dt.date) -> TablePaths:
    """The inputs for runs from ``first`` to ``last``: the named feeds are copied into partitions by date, with the rows
    that these runs read.  A feed stored without partitions is so read once, not once for each run date."""
    folder = f"{_progress(wh, first)}/inputs-to-{last.isoformat()}"
    copies = {name: f"{folder}/{name}" for name in names}
    if not path_exists(spark, f"{folder}/all.done"):
        scope = DateScope(since=models.two_days(first)[0], before=last + dt.timedelta(days=1))
        for name, location in copies.items():
            write_full(scope.apply(read_input(spark, paths, name)), location, "date", schemas.INPUTS[name])
        write_note(spark, f"{folder}/all.done")
    return TablePaths({**paths.paths, **copies})


def backfill(spark: SparkSession, paths: TablePaths, wh: Warehouse, first: dt.date, last: dt.date,
             creators_by: str = "user") -> None:
    """Restate each date from ``first`` to ``last`` in ascending order, on tables built from the rows before ``first``.

    A backfill that was stopped goes on where it was, given the same warehouse, and ends with the same tables."""
    if not is_done(spark, wh, first, "rebuild"):
        full_rebuild(spark, paths, wh, before=first)
        mark_done(spark, wh, first, "rebuild")
    if not is_done(spark, wh, last):
        paths = inputs_of_days(spark, paths, wh, [*PLAY_READ, "social_feed"], first, last)
    d = first
    while d <= last:
        if not is_done(spark, wh, d):
            daily_refresh(spark, paths, wh, d, creators_by, attempts=_progress(wh, d))
            mark_done(spark, wh, d)
        d += dt.timedelta(days=1)


def keep_users_current(spark: SparkSession, paths: TablePaths, wh: Warehouse, first: dt.date, last: dt.date) -> None:
    """User properties alongside the insert-only session refresh, date by date; resumes like ``backfill``."""
    if not is_done(spark, wh, first, "users"):
        models.build_properties(spark, paths, wh, scope=DateScope(before=first))
        models.refresh_user_properties(spark, wh)
        mark_done(spark, wh, first, "users")
    if not is_done(spark, wh, last, "users-and-sessions"):
        paths = inputs_of_days(spark, paths, wh, PLAY_READ, first, last)
    d = first
    while d <= last:
        if not is_done(spark, wh, d, "users-and-sessions"):
            models.refresh_users_with_sessions(spark, paths, wh, d, _progress(wh, d))
            mark_done(spark, wh, d, "users-and-sessions")
        d += dt.timedelta(days=1)
