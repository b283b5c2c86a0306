"""Small hand-built cases with known answers: first values and experiment labels
of play sessions, and the social chain from instances to metrics.

All rows are made up for the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from playtrace import schemas
from playtrace.functions import experiment_group
from playtrace.operators.play_sessions import play_session_properties
from playtrace.operators.social import (social_session_creators, social_session_instances,
                                        social_session_interactions, social_session_metrics)
from playtrace.sources.feeds import conform_feed

DAY = dt.date(2024, 1, 1)


def _t(h, m=0, day=DAY):
    return dt.datetime(day.year, day.month, day.day, h, m)


def _feed(spark, rows):
    cols = schemas.TOPIC1_EVENTS.fieldNames()
    base = {c: None for c in cols}
    data = [tuple({**base, "date": DAY, "game": "g", **r}[c] for c in cols) for r in rows]
    return spark.createDataFrame(data, schemas.TOPIC1_EVENTS)


def test_session_properties_first_values_and_labels(spark):
    rows = [
        dict(play_session_id="p1", channel="web", time=_t(9), event="heartbeat", user_id="u0", country_code="DE"),
        dict(play_session_id="p1", channel="web", time=_t(10), event="session_start", web_url="Z.example"),
        dict(play_session_id="p1", channel="web", time=_t(10, 1), event="device_info", user_id="u1",
             country_code="US", web_url="a.example", entry_point="feed"),
        dict(play_session_id="p1", channel="anonymous_channel", time=_t(10, 2), event="game_play_start",
             user_id="u1", country_code="US"),
        dict(play_session_id="p1", channel="web", time=_t(10, 3), event="ab_Price", user_id="u1",
             country_code="US", _params='{"ab_Price":"B"}'),
        dict(play_session_id="p1", channel="web", time=_t(10, 4), event="ab_layout", user_id="u1",
             country_code="US", _params='{"ab_layout":"A"}'),
        dict(play_session_id="p1", channel="web", time=_t(10, 5), event="iap_request_payment_success",
             user_id="u1", country_code="US"),
        dict(play_session_id="p2", channel="web", time=_t(11), event="about", user_id="u2", country_code="BR"),
        dict(play_session_id="p3", channel="web", time=_t(12), event="heartbeat", user_id="u3", country_code="US"),
    ]
    props = {r.id: r for r in play_session_properties(conform_feed(_feed(spark, rows))).collect()}
    assert len(props) == 3
    web = props["0fa55d77a75869957e0176f94ee655ea"]
    p1 = [r for r in props.values() if r.play_session_id == "p1"]
    assert len(p1) == 2 and {r.first_channel for r in p1} == {"web"}
    assert web.acquisition_time == _t(10) and web.first_country_code is None and web.first_user_id == "u1"
    assert (web.entry_timestamp, web.game_play_start_timestamp, web.first_purchase_time) == (_t(10, 1), _t(10, 2), _t(10, 5))
    assert web.entry_point_local_notification_open is None and web.first_entry_point == "feed"
    assert (web.web_url, web.ab_test, web.ab_group) == ("a.example", "layout", "b")
    p2 = [r for r in props.values() if r.play_session_id == "p2"]
    assert len(p2) == 1 and p2[0].ab_test is None
    assert not [r for r in props.values() if r.play_session_id == "p3"]


def test_experiment_group_forms(spark):
    cases = [('{"ab_x":"B"}', "B"), ('{"o":{"ab_x":"n"}}', "n"), ('{"ab_x":""}', ""), ('{"ab_x": "B"}', None),
             ('{"ab_x":1}', None), (None, None), ('{"ab_x":"A","ab_x":"B"}', "A"), ('{"ab_y":"A"}', None)]
    df = spark.createDataFrame([(p, "ab_x") for p, _ in cases], "params string, event string")
    got = [r[0] for r in df.select(experiment_group(F.col("params"), F.col("event"))).collect()]
    assert got == [g for _, g in cases]


def _social(spark):
    d = lambda n: dt.date(2024, 1, n)
    ts = lambda n, h, m=0: dt.datetime(2024, 1, n, h, m)
    rows = [
        (d(1), ts(1, 7), "G", "g", "US", None, "game_play_start"),
        (d(1), ts(1, 7), "H", "g", "US", "s1", "heartbeat"),
        (d(1), ts(1, 10), "A", "g", "US", "s1", "game_play_start"),
        (d(1), ts(1, 10, 30), "A", "g", "US", "s1", "game_play_start"),
        (d(1), ts(1, 11), "B", "g", "US", "s1", "game_play_start"),
        (d(1), ts(1, 12), "C", "g", "BR", "s1", "game_play_start"),
        (d(2), ts(2, 9), "B", "g", "US", "s1", "game_play_start"),
        (d(2), ts(2, 10), "A", "g", "US", "s1", "game_play_start"),
        (d(10), ts(10, 9), "B", "g", "US", "s1", "game_play_start"),
        (d(1), ts(1, 8), "E", "g", "US", "s2", "game_play_start"),
        (d(1), ts(1, 8), "F", "g", "US", "s2", "game_play_start"),
    ]
    return spark.createDataFrame(rows, schemas.SOCIAL_FEED)


def test_social_chain_case(spark):
    inst = social_session_instances(_social(spark))
    assert inst.count() == 8
    acq = spark.createDataFrame([("A", "g", dt.date(2024, 1, 1))], schemas.USER_ACQUISITION_DATES)
    creators = social_session_creators(inst, acq)
    assert sorted((r.social_session_id, r.user_id) for r in creators.collect()) == [("s1", "A"), ("s2", "E"), ("s2", "F")]
    inter = social_session_interactions(inst, creators)
    got = sorted((r.date_interaction.day, r.user_id, r.session_creator, r.session_age) for r in inter.collect())
    assert got == sorted([(1, "B", "A", 0), (2, "B", "A", 1), (2, "A", "A", 1), (10, "B", "A", 9),
                          (1, "E", "F", 0), (1, "F", "E", 0)])
    labels = spark.createDataFrame([
        (dt.date(2024, 1, 1), "c1", "as1", "ad1", "ad1", "US", "g", "A"),
        (dt.date(2024, 1, 2), "c1", "as1", "ad1", "ad1", "US", "g", "A"),
        (dt.date(2024, 1, 1), "c2", "as2", "ad2", "ad2", "US", "other", "A"),
        (dt.date(2024, 1, 1), None, "as3", "ad3", "ad3", "US", "g", "E"),
    ], schemas.CAMPAIGN_USERS)
    m = social_session_metrics(inter, labels).collect()
    assert len(m) == 6
    by = {(r.date_interaction.day, r.campaign_name): r for r in m}
    for c in ("c1", "c2"):
        assert (by[(1, c)].total_social_installs_new, by[(1, c)].total_social_retarget) == (1, 1)
        assert (by[(1, c)].total_users_age0, by[(1, c)].d0_social_retarget) == (1, 1)
        assert (by[(2, c)].total_social_installs_new, by[(2, c)].total_social_retarget, by[(2, c)].d1_social_retarget) == (0, 2, 2)
        assert (by[(10, c)].total_social_retarget, by[(10, c)].d7_social_retarget) == (1, 0)
        assert sum(getattr(by[(10, c)], f"d{a}_social_retarget") for a in range(8)) == 0
    same_game = social_session_metrics(inter, labels, match_game=True).collect()
    assert {r.campaign_name for r in same_game} == {"c1"}


def _write_feeds(root, sf001, topic1_rows):
    """Input folder with made-up topic1 rows and empty other tables (same schemas as the real ones)."""
    import os

    import pyarrow as pa
    import pyarrow.parquet as pq
    from tests.conftest import INPUT_TABLES
    for name in INPUT_TABLES:
        schema = pq.read_schema(os.path.join(sf001, f"{name}.parquet"))
        if name == "topic1_events":
            cols = {f.name: [r.get(f.name) for r in topic1_rows] for f in schema}
            table = pa.table(cols, schema=schema)
        else:
            table = schema.empty_table()
        pq.write_table(table, os.path.join(root, f"{name}.parquet"))


def test_stored_session_is_frozen_but_upsert_revises_it(spark, sf001):
    import tempfile

    from playtrace.plans import models
    from playtrace.plans.workspace import Warehouse
    from playtrace.sources.tables import TablePaths, read_stored
    day = dt.date(2022, 4, 20)
    ts = lambda h: dt.datetime(2022, 4, 20, h, tzinfo=dt.timezone.utc)
    start = dict(date=day, time=ts(10), play_session_id="p1", channel="web", game="g", event="session_start",
                 user_id="u1")
    buy = dict(start, time=ts(11), event="iap_request_payment_success")
    before, after = tempfile.mkdtemp(prefix="run-", dir="/tmp"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write_feeds(before, sf001, [start])
    _write_feeds(after, sf001, [start, buy])
    for refresh, expected in ((models.refresh_properties, None), (models.upsert_properties, ts(11))):
        wh = Warehouse.fresh(spark, "frozen")
        models.build_properties(spark, TablePaths.in_folder(before), wh)
        refresh(spark, TablePaths.in_folder(after), wh, day)
        rows = read_stored(spark, wh.properties, schemas.PLAY_SESSION_PROPERTIES).collect()
        assert len(rows) == 1
        got = rows[0].first_purchase_time
        assert (got is None) if expected is None else (got == expected.replace(tzinfo=None))


def test_per_user_exclusion_adds_a_later_creator(spark, sf001):
    import os
    import tempfile

    import pyarrow.parquet as pq

    from playtrace.plans import models
    from playtrace.plans.workspace import Warehouse
    from playtrace.sources.tables import TablePaths, read_stored
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    acquire = dict(date=dt.date(2024, 1, 1), time=dt.datetime(2024, 1, 1, 9, tzinfo=dt.timezone.utc),
                   play_session_id="pa", channel="anonymous_channel", game="g", event="session_start", user_id="A")
    _write_feeds(root, sf001, [acquire])
    social = _social(spark).toPandas()
    import pyarrow as pa
    schema = pq.read_schema(os.path.join(sf001, "social_feed.parquet"))
    social["time"] = social["time"].dt.tz_localize("UTC")
    pq.write_table(pa.Table.from_pandas(social, schema=schema, preserve_index=False),
                   os.path.join(root, "social_feed.parquet"))
    day2 = dt.date(2024, 1, 2)
    for exclude_by, expected in (("user", {("s1", "A"), ("s1", "B"), ("s2", "E"), ("s2", "F")}),
                                 ("session", {("s1", "A"), ("s2", "E"), ("s2", "F")})):
        wh = Warehouse.fresh(spark, f"extra-creator-{exclude_by}")
        paths = TablePaths.in_folder(root)
        models.build_properties(spark, paths, wh, scope=models.DateScope(floors=False))
        models.build_instances(spark, paths, wh, models.DateScope(floors=False))
        models.build_creators(spark, wh, before=day2)
        models.refresh_creators(spark, wh, day2, exclude_by)
        got = {(r.social_session_id, r.user_id)
               for r in read_stored(spark, wh.creators, schemas.SOCIAL_SESSION_CREATORS).collect()}
        assert got == expected
