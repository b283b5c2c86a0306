"""Incremental jobs agree with a date-by-date DuckDB replay of the same runs,
and obey their laws (reruns change nothing, daily tables converge to builds)."""

from __future__ import annotations

import datetime as dt

import pytest

from playtrace.operators.statements import chained_sql
from playtrace.plans import jobs
from tests.conftest import duck_over
from tests.frames import assert_same_rows
from tests.replay import Replay

FIRST, LAST = jobs.DAILY_FIRST, jobs.DAILY_LAST
DATES = jobs.date_range(FIRST, LAST)


@pytest.fixture()
def replay(sf001):
    return Replay(duck_over(sf001))


def test_properties_daily_matches_replay(spark, sf001, replay):
    replay.build_properties(f"date < DATE '{FIRST}'")
    for d in DATES:
        replay.refresh_properties(d)
    assert_same_rows(jobs.play_session_properties_daily(spark, sf001), replay.table("props_t"))


def test_properties_upsert_matches_replay_and_build(spark, sf001, replay, duck001):
    replay.build_properties(f"date < DATE '{FIRST}'")
    for d in DATES:
        replay.upsert_properties(d)
    result = jobs.play_session_properties_upsert(spark, sf001)
    assert_same_rows(result, replay.table("props_t"))
    assert_same_rows(result, duck001.execute(chained_sql("play_session_properties")).df())


def _pipeline_replay(replay: Replay, run_dates, before, creators_by="user"):
    replay.build_all(before)
    for d in run_dates:
        replay.daily(d, creators_by)


def test_user_properties_daily_equals_properties_over_daily_sessions(spark, sf001, replay):
    replay.build_properties(f"date < DATE '{FIRST}'")
    for d in DATES:
        replay.refresh_properties(d)
    replay.q("CREATE OR REPLACE TEMP VIEW play_session_properties AS SELECT * FROM props_t")
    from playtrace.operators.statements import statement
    expected = replay.q(statement("user_properties")).df()
    assert_same_rows(jobs.user_properties_daily(spark, sf001), expected)


@pytest.fixture()
def odd_dir():
    import os
    from tests.conftest import data_root
    return os.path.join(data_root(), "odd")
