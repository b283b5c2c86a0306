"""A daily refresh stopped after any step, or part-way through an append, and
then rerun from its first step ends with the same five tables as one
uninterrupted run (idempotent creators)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from playtrace import schemas
from playtrace.plans import models, pipeline
from playtrace.plans.workspace import Warehouse
from playtrace.sources.sinks import append_rows
from playtrace.sources.tables import TablePaths, read_stored
from tests.frames import spark_rows

RUN = dt.date(2022, 4, 30)
TABLES = {
    "properties": schemas.PLAY_SESSION_PROPERTIES,
    "instances": schemas.SOCIAL_SESSION_INSTANCES,
    "creators": schemas.SOCIAL_SESSION_CREATORS,
    "interactions": schemas.SOCIAL_SESSION_INTERACTIONS,
    "metrics": schemas.SOCIAL_SESSION_METRICS,
}
STEPS = [name for name, _ in models.daily_steps(None, None, Warehouse("x"), RUN)]


def _state(spark, wh):
    return {t: spark_rows(read_stored(spark, getattr(wh, t), s)) for t, s in TABLES.items()}


def _fresh(spark, paths, name):
    wh = Warehouse.fresh(spark, name)
    pipeline.full_rebuild(spark, paths, wh, before=RUN)
    return wh


@pytest.fixture(scope="module")
def uninterrupted(spark, sf001):
    paths = TablePaths.in_folder(sf001)
    wh = _fresh(spark, paths, "restart-uninterrupted")
    pipeline.daily_refresh(spark, paths, wh, RUN, creators_by="session")
    return _state(spark, wh)


@pytest.mark.parametrize("stop_after", STEPS)
def test_stop_after_step_then_rerun(spark, sf001, uninterrupted, stop_after):
    paths = TablePaths.in_folder(sf001)
    wh = _fresh(spark, paths, f"restart-{stop_after}")
    with pytest.raises(pipeline.StopRequested):
        pipeline.daily_refresh(spark, paths, wh, RUN, creators_by="session", stop_after=stop_after)
    pipeline.daily_refresh(spark, paths, wh, RUN, creators_by="session")
    assert _state(spark, wh) == uninterrupted


def test_stop_part_way_through_the_properties_append(spark, sf001, uninterrupted):
    paths = TablePaths.in_folder(sf001)
    wh = _fresh(spark, paths, "restart-partial")
    added = models.new_properties(spark, paths, wh, RUN)
    some = added.filter(F.xxhash64("play_session_id") % 2 == 0)
    append_rows(some, wh.properties, "acquisition_date", schemas.PLAY_SESSION_PROPERTIES,
                keep_together=["play_session_id"])
    pipeline.daily_refresh(spark, paths, wh, RUN, creators_by="session")
    assert _state(spark, wh) == uninterrupted


def test_rerun_of_a_finished_refresh_changes_nothing(spark, sf001, uninterrupted):
    paths = TablePaths.in_folder(sf001)
    wh = _fresh(spark, paths, "restart-twice")
    for _ in range(2):
        pipeline.daily_refresh(spark, paths, wh, RUN, creators_by="session")
    assert _state(spark, wh) == uninterrupted
