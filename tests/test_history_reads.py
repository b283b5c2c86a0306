"""Runs for single dates and batches read no more of the history than they need."""

from __future__ import annotations

import datetime as dt
import glob

from playtrace import schemas
from playtrace.functions.joins import possible_matches
from playtrace.plans import models, pipeline
from playtrace.plans.workspace import Warehouse
from playtrace.sources.tables import TablePaths, read_input
from playtrace.streaming import social_metrics

FIRST, LAST = dt.date(2022, 4, 10), dt.date(2022, 4, 12)


def test_runs_read_the_days_of_a_feed_from_partitions(spark, sf001, monkeypatch):
    seen = []
    monkeypatch.setattr(pipeline, "full_rebuild", lambda *a, **k: None)
    monkeypatch.setattr(pipeline, "daily_refresh", lambda spark, paths, *a, **k: seen.append(paths))
    raw = TablePaths.in_folder(sf001)
    pipeline.backfill(spark, raw, Warehouse.fresh(spark, "history-reads"), FIRST, LAST)
    assert len(seen) == 3
    # The small tables hold no topic 5 rows on these days, so an empty copy is read as well.
    for name in ("topic1_events", "topic2_events", "topic4_events", "topic5_events", "social_feed"):
        days = {p.rsplit("date=")[1] for p in glob.glob(f"{seen[0][name].removeprefix('file:')}/date=*")}
        stored = read_input(spark, raw, name).filter("date BETWEEN '2022-04-09' AND '2022-04-12'").select("date").distinct()
        assert days == {r.date.isoformat() for r in stored.collect()}
        for run_date in (FIRST, LAST):
            scope = models.DateScope(dates=models.two_days(run_date))
            want, got = (scope.apply(read_input(spark, p, name)) for p in (raw, seen[0]))
            assert got.count() == want.count() and want.exceptAll(got).isEmpty()


def test_possible_matches_keep_every_match(spark):
    table = spark.createDataFrame([(1, "a"), (2, None), (3, "b"), (4, None)], "n long, k string")
    keys = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "c")], "n int, k string")
    assert sorted(r.n for r in possible_matches(table, keys, ["n", "k"]).collect()) == [1, 2]


def test_a_streamed_batch_is_landed_once_without_idle_rows(spark):
    # Made up for the test: two play events, of which one says nothing about its session, and a social one.
    columns = list(dict.fromkeys(schemas.CONFORMED_EVENTS.fieldNames() + schemas.SOCIAL_FEED.fieldNames()))
    types = {f.name: f.dataType.simpleString() for f in [*schemas.CONFORMED_EVENTS.fields, *schemas.SOCIAL_FEED.fields]}
    rows = [{"_source": "play", "event": "session_start", "play_session_id": "p"},
            {"_source": "play", "event": "level_complete", "play_session_id": "q"},
            {"_source": "social", "event": "context_change", "social_session_id": "s"}]
    batch = spark.createDataFrame([(r["_source"], *[r.get(c) for c in columns]) for r in rows],
                                  ", ".join(["_source string", *[f"{c} {types[c]}" for c in columns]]))
    chain = social_metrics.SocialChain(Warehouse.fresh(spark, "landing").root)
    for _ in range(2):
        social_metrics._land_batch(chain, batch, 7)
    landed = social_metrics._landed_rows(spark, chain, "play", schemas.CONFORMED_EVENTS, 7)
    assert [r.play_session_id for r in landed.collect()] == ["p"]
    assert social_metrics._landed_rows(spark, chain, "social", schemas.SOCIAL_FEED).count() == 1
