"""Readouts on small rows, made up for the test, with answers worked out by hand."""

from __future__ import annotations

import datetime as dt

from playtrace import schemas
from playtrace.operators import readouts

D = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(40)]


def _rows(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)


def _plays(spark, *plays):
    return _rows(spark, schemas.PLAY_SESSION_PROPERTIES, [
        dict(id=f"{user}-{day}", play_session_id=f"{user}-{day}", first_user_id=user, first_game="g", acquisition_date=D[day],
             first_purchase_time=bought) for user, day, bought in plays])


def test_creator_rule_accuracy(spark):
    receipts = _rows(spark, schemas.CREATION_RECEIPTS, [
        dict(game="g", social_session_id=s, user_id=u)
        for s, u in [("right", "a"), ("right", "a"), ("right", None), ("shared", "a"), ("wrong", "a"), ("missing", "a"),
                     ("unclear", "a"), ("unclear", "b"), ("nobody", None)]])
    creators = _rows(spark, schemas.SOCIAL_SESSION_CREATORS, [
        dict(game="g", social_session_id=s, user_id=u)
        for s, u in [("right", "a"), ("shared", "a"), ("shared", "b"), ("wrong", None), ("unclear", "a")]])
    assert [tuple(r) for r in readouts.creator_rule_accuracy(creators, receipts).collect()] == [("g", 4, 1, 1, 1, 1, 0.25)]


def test_lapsed_player_returns(spark):
    plays = _plays(spark, ("a", 0, None), ("a", 8, None), ("a", 15, None), ("b", 1, None), ("b", 8, None), ("c", 0, None),
                   ("c", 16, None))
    brought = _rows(spark, schemas.SOCIAL_SESSION_INTERACTIONS, [
        dict(date_interaction=D[8], game="g", user_id="a", session_creator="b"),
        dict(date_interaction=D[16], game="g", user_id="c", session_creator="c")])
    got = {tuple(r) for r in readouts.lapsed_player_returns(plays, brought).collect()}
    assert got == {(D[8], "g", 1, 1, 1, 1), (D[16], "g", 1, 0, None, None)}


def test_stored_session_drift(spark):
    noon = dt.datetime(2024, 1, 1, 12)
    fresh = _plays(spark, ("a", 0, noon), ("b", 0, None), ("c", 1, None))
    stored = _plays(spark, ("a", 0, None), ("c", 1, None))
    got = {tuple(r) for r in readouts.stored_session_drift(stored, fresh).collect()}
    assert got == {(D[0], 2, 1, 1, 0, 1), (D[1], 1, 0, 0, 0, 0)}


def test_experiment_readout(spark):
    noon = dt.datetime(2024, 1, 1, 12)
    exposures = spark.createDataFrame(
        [("g", "t", group, user, noon) for group, user in [("x", "a"), ("x", "b"), ("y", "c"), ("y", "d"), ("x", "e"), ("y", "e")]],
        "game string, ab_test string, ab_group string, user_id string, first_exposure_time timestamp")
    plays = _plays(spark, ("a", 7, None), ("c", 0, noon + dt.timedelta(hours=168)), ("d", 0, noon), ("e", 7, None))
    got = {r.ab_group: r for r in readouts.experiment_readout(exposures, plays).collect()}
    assert (got["x"].users, got["x"].returned, got["x"].purchasers) == (2, 1, 0)
    assert (got["y"].users, got["y"].returned, got["y"].purchasers) == (2, 0, 1)
    assert got["x"].return_diff == 0.5 and got["x"].purchase_diff == -0.5 and abs(got["x"].return_error - 0.125 ** 0.5) < 1e-12


def test_uplift_compares_like_with_like(spark):
    """Web users stay more and play socially more; within a channel, social play adds a half."""
    users, plays, social = [], [("late", 30, None)], []
    for channel, n_social, back_social, n_other, back_other in (("web", 4, 4, 2, 1), ("app", 2, 1, 4, 0)):
        for kind, n, back in (("s", n_social, back_social), ("o", n_other, back_other)):
            for i in range(n):
                user = f"{channel}{kind}{i}"
                users.append(dict(user_id=user, game="g", acquisition_date=D[0], first_channel=channel))
                plays += [(user, 0, None)] + [(user, 7, None)] * (i < back)
                social += [dict(date=D[0], game="g", user_id=user)] * (kind == "s")
    got = readouts.social_uplift_on_retention(
        _rows(spark, schemas.USER_PROPERTIES, users), _plays(spark, *plays),
        _rows(spark, schemas.SOCIAL_SESSION_INSTANCES, social)).first()
    assert (got.social_users, got.compared_users, got.uplift_d7) == (6, 6, 0.5)


def test_player_identity_groups(spark):
    feed = spark.createDataFrame([("u1", None, "p1"), (None, "d1", "p1"), ("u2", "d1", ""), ("u3", "", None), (None, None, "p9")],
                                 "user_id string, anonymous_user_id string, play_session_id string")
    got = {(r.id_kind, r.id_value, r.player, r.user_ids) for r in readouts.player_identity_groups([feed, feed]).collect()}
    one = "anonymous_user_id:d1"
    assert got == {("user_id", "u1", one, 2), ("user_id", "u2", one, 2), ("anonymous_user_id", "d1", one, 2),
                   ("user_id", "u3", "user_id:u3", 1)}
