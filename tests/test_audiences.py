"""Lifetimes and audiences on small rows, made up for the test, against hand-worked and plainly counted answers."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

import pytest

from playtrace import schemas
from playtrace.operators import audiences

DAY = dt.date(2024, 1, 1)


def _rows(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)


def test_lifetime_curve_by_hand(spark):
    # The last day is 30, so a lapse can be told up to day 23.
    plays = {"a": [0], "b": [0, 7, 20], "c": [1, 8, 15, 22, 29], "d": [3, 10, 17, 24, 30], "late": [24], None: [0, 9]}
    properties = _rows(spark, schemas.PLAY_SESSION_PROPERTIES, [
        dict(id=f"{u}{d}", first_user_id=u, first_game="g", acquisition_date=DAY + dt.timedelta(days=d)) for u, days in plays.items() for d in days * 2])
    followed = {tuple(r)[0]: tuple(r)[3:] for r in audiences.player_lifetimes(properties).collect()}
    assert followed == {"a": (0, True), "b": (7, True), "c": (22, False), "d": (20, False)}
    got = sorted(tuple(r)[2:] for r in audiences.player_lifetime_curves(properties).collect())
    assert [r[:3] for r in got] == [(0, 4, 1), (7, 3, 1)]
    assert got[0][3:] == pytest.approx((0.75, 0.75 - 1.96 * 0.75 * (1 / 12) ** 0.5, 1.0))
    assert got[1][3:] == pytest.approx((0.5, 0.5 - 1.96 * 0.5 * (1 / 12 + 1 / 6) ** 0.5, 0.5 + 1.96 * 0.5 * 0.25 ** 0.5))


def test_a_cohort_of_which_nobody_stays(spark):
    properties = _rows(spark, schemas.PLAY_SESSION_PROPERTIES, [
        dict(id=u, first_user_id=u, first_game=g, acquisition_date=DAY + dt.timedelta(days=d)) for u, g, d in [("a", "g", 0), ("b", "h", 60)]])
    assert [tuple(r)[2:] for r in audiences.player_lifetime_curves(properties).collect()] == [(0, 1, 1, 0.0, None, None)]


def test_audience_overlap(spark):
    dice = random.Random(1)
    reach = {name: set(dice.sample(range(60_000), size)) for name, size in [("big", 40_000), ("wide", 30_000), ("Small", 50), ("small ", 20)]}
    reach["none"] = set()
    labels = _rows(spark, schemas.INPUTS["campaign_users"], [
        dict(campaign_name=name, ad_id=ad, country_code="DE", user_id=f"creator of {name}") for name in reach for ad in "12"])
    interactions = _rows(spark, schemas.SOCIAL_SESSION_INTERACTIONS, [
        dict(session_creator=f"creator of {name}", country_code="DE", user_id=str(u)) for name, users in reach.items() for u in users]
        + [dict(session_creator="creator of none", country_code="DE"), dict(session_creator="creator of none", country_code="FR", user_id="1")])
    got = {(r.campaign_a, r.campaign_b): tuple(r)[2:] for r in audiences.campaign_audience_overlap(interactions, labels).collect()}
    pairs = list(combinations(sorted(n for n in reach if n != "none"), 2))
    assert sorted(got) == pairs
    for a, b in pairs:
        x, y = reach[a], reach[b]
        room = max(1, 0.05 * len(x | y))
        assert got[a, b] == pytest.approx((len(x & y), len(x - y), len(y - x)), abs=room)
