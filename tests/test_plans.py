"""Physical-plan properties the models rely on at scale."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from playtrace import schemas
from playtrace.operators import play_sessions as ps
from playtrace.operators import social as so
from playtrace.plans import models
from playtrace.plans.workspace import Warehouse
from playtrace.sources.feeds import DateScope, conformed_feeds
from playtrace.sources.tables import TablePaths, read_input, read_stored

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def built(spark, sf001):
    paths, wh = TablePaths.in_folder(sf001), Warehouse.fresh(spark, "plans")
    models.build_properties(spark, paths, wh)
    models.build_instances(spark, paths, wh)
    models.build_creators(spark, wh)
    models.build_interactions(spark, wh)
    return paths, wh


def test_session_properties_shuffle_once(spark, built):
    paths, _ = built
    plan = _plan(ps.play_session_properties(conformed_feeds(spark, paths)))
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1
    assert "ObjectHashAggregate" in plan and not any(f in plan for f in FORBIDDEN)


def test_first_touch_limits_before_the_shuffle(spark, built):
    paths, _ = built
    plan = _plan(so.social_session_instances(models.social_feed(spark, paths, DateScope())))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_metrics_have_no_expand(spark, built):
    paths, wh = built
    inter = read_stored(spark, wh.interactions, schemas.SOCIAL_SESSION_INTERACTIONS)
    plan = _plan(so.social_session_metrics(inter, read_input(spark, paths, "campaign_users")))
    assert "Expand" not in plan and not any(f in plan for f in FORBIDDEN)


def test_metrics_count_users_before_labels_are_joined(spark, built):
    paths, wh = built
    inter = read_stored(spark, wh.interactions, schemas.SOCIAL_SESSION_INTERACTIONS)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(so.social_session_metrics(inter, read_input(spark, paths, "campaign_users")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # Lower lines of a plan run first.
    assert "SortMergeJoin" in plan
    assert re.search(r"Exchange hashpartitioning\([^)]*user_id", plan[plan.index("SortMergeJoin"):])


def test_daily_scans_prune_dates(spark, built):
    paths, wh = built
    days = models.two_days(dt.date(2022, 4, 30))
    stored = models.stored_instances(spark, wh).filter(F.col("date").isin([F.lit(d) for d in days]))
    assert re.search(r"PartitionFilters: \[[^\]]*date#\d+ IN \(2022-04-29,2022-04-30\)", _plan(stored))
    raw = conformed_feeds(spark, paths, scope=DateScope(dates=days))
    assert re.search(r"PushedFilters: \[[^\]]*In\(date", _plan(raw))


def test_no_model_uses_python_or_cartesian(spark, built):
    paths, wh = built
    creators = read_stored(spark, wh.creators, schemas.SOCIAL_SESSION_CREATORS)
    for df in (so.social_session_creators(models.stored_instances(spark, wh), models.stored_acquisitions(spark, wh)),
               so.social_session_interactions(models.stored_instances(spark, wh), creators)):
        assert not any(f in _plan(df) for f in FORBIDDEN)
