"""Erasure of inactive players, their history, ad credit and session flow, on small rows made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from playtrace import schemas
from playtrace.operators import players
from playtrace.operators.ad_credit import ad_credit_split
from playtrace.operators.session_flow import peak_concurrent_sessions, purchase_paths
from playtrace.plans import models
from playtrace.plans.workspace import Warehouse
from playtrace.sources.sinks import write_full
from playtrace.sources.tables import TablePaths, read_stored

DAY = dt.date(2022, 3, 1)
NOON = dt.datetime(2022, 3, 1, 12, tzinfo=dt.timezone.utc)


def _rows(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)


def _chance_to_win(steps, without=None):
    """By elimination over exact fractions: the chance to reach won from start if arriving at one state means lost."""
    states = [s for s in steps if s != without]
    rows = {s: {t: Fraction(n, sum(steps[s].values())) for t, n in steps[s].items() if t not in (without, "lost")} for s in states}
    for s in [x for x in states if x != "start"]:
        own = rows.pop(s)
        stay = own.pop(s, Fraction(0))
        for other in rows.values():
            into = other.pop(s, Fraction(0))
            for t, p in own.items():
                other[t] = other.get(t, Fraction(0)) + into * p / (1 - stay)
    return rows["start"].get("won", Fraction(0))


def test_ad_credit_against_exact_removal(spark):
    dice = random.Random(2)
    interactions, properties, labels, paths = [], [], [], {}
    ads = ["a", "b", "c", "d", None]
    for i, ad in enumerate(ads):
        labels += [dict(campaign_name="x", ad_id=ad, country_code="DE", user_id=f"maker{i}", ad_name=n) for n in "12"]
    for game in ("won", "none"):
        for u in range(40):
            touches = {(dice.randrange(6), dice.randrange(5)) for _ in range(dice.randint(1, 6))}
            bought = dice.randrange(7) if game == "won" and dice.random() < 0.5 else None
            interactions += 2 * [dict(game=game, user_id=str(u), country_code="DE", session_creator=f"maker{a}", date_interaction=DAY + dt.timedelta(days=d))
                                 for d, a in touches]
            if bought is not None:
                properties += [dict(first_game=game, first_user_id=str(u), first_purchase_time=NOON + dt.timedelta(days=bought + k)) for k in (0, 1)]
            order = sorted(touches, key=lambda x: (x[0], ads[x[1]] or ""))
            if path := [a for d, a in order if bought is None or d <= bought]:
                paths[game, u] = path, bought is not None
    interactions.append(dict(game="won", country_code="DE", session_creator="maker1", date_interaction=DAY))
    got = {(r.game, r.ad_id): tuple(r)[2:] for r in ad_credit_split(
        _rows(spark, schemas.SOCIAL_SESSION_INTERACTIONS, interactions), _rows(spark, schemas.INPUTS["campaign_users"], labels),
        _rows(spark, schemas.PLAY_SESSION_PROPERTIES, properties)).collect()}
    for game in ("won", "none"):
        mine = [(p, w) for (g, _), (p, w) in paths.items() if g == game]
        steps = defaultdict(Counter)
        for path, won in mine:
            for a, b in zip(["start", *path], [*path, "won" if won else "lost"]):
                steps[a][b] += 1
        q = _chance_to_win(steps)
        effect = {a: 1 - _chance_to_win(steps, a) / q if q else None for a in range(5)}
        credit = Counter()
        for path, won in mine:
            for a in set(path) if won else ():
                credit[a] += effect[a] / sum(effect[x] for x in set(path))
        for a, ad in enumerate(ads):
            users, removal, share = got.pop((game, ad))
            assert users == sum(a in path for path, _ in mine) and share == pytest.approx(float(credit[a]))
            assert removal is None if effect[a] is None else removal == pytest.approx(float(effect[a]))
        assert sum(credit.values()) == sum(won for _, won in mine)
    assert not got


def test_open_sessions_by_hand(spark):
    # Hours from midnight: s spans two midnights, t ends when u starts, v is a single event on the last day.
    times = {"s": (23, 50), "t": (25, 26), "u": (26, 27), "v": (50, 50), None: (0, 90)}
    events = [dict(play_session_id=s, game="g", event="x", time=NOON + dt.timedelta(hours=h - 12)) for s, span in times.items() for h in span * 2]
    got = {r.date.day: (r.sessions, r.peak_sessions, r.at) for r in peak_concurrent_sessions(_rows(spark, schemas.CONFORMED_EVENTS, events))
           .selectExpr("*", "unix_seconds(peak_time) AS at").collect()}
    start = int(NOON.timestamp()) - 12 * 3600
    assert got == {1: (1, 1, start + 23 * 3600), 2: (3, 3, start + 26 * 3600), 3: (2, 2, start + 50 * 3600)}


def test_purchase_paths_by_hand(spark):
    buy = "iap_request_payment_success"
    sessions = {"one": [(1, "a"), (2, "b"), (3, buy), (4, "c")], "two": [(1, "a"), (1, "b"), (2, "a")], "three": [(5, buy), (6, "a")]}
    events = [dict(play_session_id=s, game="g", event=e, time=NOON + dt.timedelta(seconds=t)) for s, rows in sessions.items() for t, e in rows * 2]
    got = {r.path: (r.sessions, r.purchasing_sessions) for r in purchase_paths(_rows(spark, schemas.CONFORMED_EVENTS, events)).collect()}
    assert got == {"a": (2, 1), "b": (2, 1), "a > b": (1, 1), "a > a": (1, 0), "b > a": (1, 0)}


def test_paths_of_sessions_are_only_counted(spark, monkeypatch):
    events = [dict(play_session_id=f"s{i}", game="g", event=e, time=NOON + dt.timedelta(seconds=t)) for i in range(60) for t, e in enumerate("abcdef")]
    kept, kind = [], type(spark.range(1))
    checkpoint = kind.checkpoint
    monkeypatch.setattr(kind, "checkpoint", lambda df, *a, **kw: kept.append(checkpoint(df, *a, **kw)) or kept[-1])
    assert purchase_paths(_rows(spark, schemas.CONFORMED_EVENTS, events)).count() == 6 + 15 + 20
    # A row for each session or common path, never for each path of each session.
    assert max(df.count() for df in kept) == 60


def test_only_identifiers_without_late_rows_are_grouped(spark, monkeypatch):
    dice, since = random.Random(5), dt.date(2022, 4, 1)
    rows = [(dice.choice([DAY, DAY, DAY, DAY, None, since]), *[dice.choice([None, "", *map(str, range(40))]) for _ in range(2)]) for _ in range(60)]
    known, late = {}, set()
    for date, user, session in rows:
        ids = {f"{kind}:{value}" for kind, value in (("user_id", user), ("play_session_id", session)) if value}
        group = ids.union(*[known.get(i, ()) for i in ids])
        known.update(dict.fromkeys(group, group))
        late |= ids if date == since else set()
    expected = {i for i, group in known.items() if not group & late}
    grouped, components = [], players.connected_components
    monkeypatch.setattr(players, "connected_components", lambda links: grouped.extend(links.collect()) or components(links))
    feed = spark.createDataFrame(rows, "date date, user_id string, play_session_id string")
    assert {r.node for r in players.inactive_identifiers([feed, feed.select("date", "user_id")], since).collect()} == expected
    assert expected and late and len(known) > len(expected | late)
    assert grouped and not late & {i for link in grouped for i in (link.a, link.b)}


def test_erasure_of_inactive_players(spark, tmp_path):
    late = dt.date(2022, 4, 2)
    feeds = {t: [] for t in ("topic1_events", "topic2_events", "topic3_events", "topic4_events", "topic5_events", "social_feed")}
    # "old" is linked to a device that plays no more; "kept" is active through another game's id; "guest" is only in the social feed.
    feeds["topic1_events"] = [dict(date=DAY, user_id="old", global_user_id="g1", play_session_id="p1"), dict(date=DAY, user_id="kept", global_user_id="g2"),
                              dict(date=DAY, user_id="", global_user_id="g1"), dict(date=late, user_id="", play_session_id="p2")]
    feeds["topic2_events"] = [dict(date=DAY, global_user_id="g1", anonymous_user_id="d1"), dict(date=late, global_user_id="g2", anonymous_user_id="d2")]
    feeds["social_feed"] = [dict(date=DAY, user_id="guest"), dict(date=late, user_id="here")]
    for name, rows in feeds.items():
        _rows(spark, schemas.INPUTS[name], rows).write.parquet(f"{tmp_path}/in/{name}.parquet")
    wh = Warehouse(f"{tmp_path}/stored")
    users = ["old", "kept", "guest", "here", None, ""]
    stored = {
        "play_session_properties": [dict(id="1", play_session_id="p1"), dict(id="2", play_session_id="p2"), dict(id="3", first_global_user_id="d1"),
                                    dict(id="4", first_global_user_id="d2"), dict(id="5", first_user_id="old"), dict(id="6")],
        "social_session_instances": [dict(user_id=u) for u in users * 2],
        "social_session_creators": [dict(user_id=u) for u in users],
        "social_session_interactions": [dict(user_id=u, session_creator=v) for u in users for v in users],
        "social_session_metrics": [dict(session_creator=u, total_social_retarget=3) for u in users],
    }
    for name, (location, schema, partition) in models.stored_models(wh).items():
        write_full(_rows(spark, schema, [r | {partition: DAY} for r in stored[name]]), location, partition, schema)
    expected = {"play_session_properties": (6, 3, 3), "social_session_instances": (12, 4, 8), "social_session_creators": (6, 2, 4),
                "social_session_interactions": (36, 20, 16), "social_session_metrics": (6, 2, 4)}
    paths = TablePaths.in_folder(f"{tmp_path}/in")
    for again in (False, True):
        got = {r[0]: tuple(r[1:]) for r in models.erase_inactive_players(spark, paths, wh, dt.date(2022, 4, 1)).collect()}
        assert got == ({n: (left, 0, left) for n, (_, _, left) in expected.items()} if again else expected)
    assert {r.id for r in read_stored(spark, wh.properties, schemas.PLAY_SESSION_PROPERTIES).collect()} == {"2", "4", "6"}
    assert (tmp_path / "stored/social_session_metrics" / f"date_interaction={DAY}").is_dir()
