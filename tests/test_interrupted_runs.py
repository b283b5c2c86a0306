"""Runs that stop before or after any table write, and are run again, end with the tables of an uninterrupted run."""

from __future__ import annotations

import datetime as dt

import pytest

from playtrace import schemas
from playtrace.plans import models, pipeline
from playtrace.plans.workspace import Warehouse
from playtrace.sources import sinks
from playtrace.sources.tables import TablePaths, read_stored
from tests.frames import spark_rows

FIRST, LAST = dt.date(2022, 4, 19), dt.date(2022, 4, 20)


class Stopped(RuntimeError):
    pass


def stopping(write, before: bool):
    """`write`, but its first call stops the run, before or after its work."""
    calls = []

    def wrapped(*args, **kwargs):
        calls.append(1)
        if len(calls) == 1 and before:
            raise Stopped
        result = write(*args, **kwargs)
        if len(calls) == 1:
            raise Stopped
        return result
    return wrapped


def _backfilled(spark, wh):
    return [spark_rows(read_stored(spark, wh.creators, schemas.SOCIAL_SESSION_CREATORS)),
            spark_rows(read_stored(spark, wh.metrics, schemas.SOCIAL_SESSION_METRICS))]


@pytest.mark.parametrize("step", ["refresh_creators", "refresh_interactions"])
def test_backfill_resumes(spark, sf001, monkeypatch, step):
    paths = TablePaths.in_folder(sf001)
    whole, resumed = Warehouse.fresh(spark, "backfill"), Warehouse.fresh(spark, "backfill-stopped")
    pipeline.backfill(spark, paths, whole, FIRST, LAST)
    monkeypatch.setattr(models, step, stopping(getattr(models, step), before=False))
    with pytest.raises(Stopped):
        pipeline.backfill(spark, paths, resumed, FIRST, LAST)
    pipeline.backfill(spark, paths, resumed, FIRST, LAST)
    assert _backfilled(spark, resumed) == _backfilled(spark, whole)


def test_users_stay_current_after_a_stop_between_sessions_and_users(spark, sf001, monkeypatch):
    paths = TablePaths.in_folder(sf001)
    whole, resumed = Warehouse.fresh(spark, "users"), Warehouse.fresh(spark, "users-stopped")
    pipeline.keep_users_current(spark, paths, whole, FIRST, LAST)
    monkeypatch.setattr(models, "replace_groups", stopping(models.replace_groups, before=True))
    with pytest.raises(Stopped):
        pipeline.keep_users_current(spark, paths, resumed, FIRST, LAST)
    pipeline.keep_users_current(spark, paths, resumed, FIRST, LAST)
    rows = [spark_rows(read_stored(spark, wh.user_properties, schemas.USER_PROPERTIES)) for wh in (resumed, whole)]
    assert rows[0] == rows[1]


def test_half_done_replacement_is_completed(spark, monkeypatch):
    schema = schemas._struct(("date", schemas.D), ("name", schemas.S), ("n", schemas.L))
    location = Warehouse.fresh(spark, "replacement").table("t")
    days = [dt.date(2022, 1, d) for d in (1, 2, 3)]
    sinks.write_full(spark.createDataFrame([(days[0], "a", 1), (days[0], "b", 1), (days[1], "a", 2)], schema),
                     location, "date", schema)
    new = spark.createDataFrame([(days[2], "a", 3)], schema)

    def lost(df, location, partition_col, cluster_by):
        # As when a run stops after Spark deleted a partition and before it moved the new one into place.
        sinks._clear_partitions(spark, location, partition_col, schema, days[:2])
        raise Stopped

    with monkeypatch.context() as patch:
        patch.setattr(sinks, "_replace", lost)
        with pytest.raises(Stopped):
            sinks.upsert_by_key(spark, new, location, ["name"], "date", schema)
    assert not spark_rows(read_stored(spark, location, schema))
    for _ in range(2):
        sinks.finish_replacements(spark, location)
        assert set(spark_rows(read_stored(spark, location, schema))) == {(days[0], "b", 1), (days[2], "a", 3)}
