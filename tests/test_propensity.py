"""Learned models on small rows, made up for the test, with a known cause behind each outcome."""

from __future__ import annotations

import datetime as dt
import random

from playtrace import schemas
from playtrace.operators import propensity

DAY = dt.date(2024, 1, 1)


def _date(i):
    return DAY + dt.timedelta(days=i)


def _counted(frame):
    """The frame, and a counter of the rows that were taken from it."""
    taken = frame.sparkSession.sparkContext.accumulator(0)

    def passed(batches):
        for batch in batches:
            taken.add(batch.num_rows)
            yield batch
    return frame.mapInArrow(passed, frame.schema), taken


def test_report_works_its_rows_out_once(spark):
    rows = spark.createDataFrame([(i % 3 % 2, i % 7, _date(i // 10)) for i in range(600)], "label int, n int, day date")
    counted, taken = _counted(rows)
    assert propensity.propensity_report(counted, "day", "day", [], ["n"]).agg({"n": "sum"}).first()[0] > 100
    assert taken.value == 600


def test_report_finds_the_cause_and_is_calibrated(spark):
    dice = random.Random(3)
    rows = []
    for i in range(6000):
        kind = dice.choice(["good", "bad", "", None])
        rows.append((kind, dice.random(), int(dice.random() < (0.8 if kind == "good" else 0.1)), _date(i // 60), _date(i // 60 + 2)))
    frame = spark.createDataFrame(rows, "kind string, noise double, label int, day date, known date")
    got = propensity.propensity_report(frame, "day", "known", ["kind"], ["noise"]).toPandas()
    assert 0.8 < got["auc"].iloc[0] < 0.95 and abs(got["base_rate"].iloc[0] - 0.275) < 0.03
    assert (abs(got["expected"] - got["observed"]) < 0.2).all() and abs(got["n"].sum() - 1200) <= 60


def test_later_outcomes_do_not_help_to_fit(spark):
    rows = spark.createDataFrame([(_date(i), _date(i + 7)) for i in range(100)], "day date, known date")
    fit, calibrate, latest = (p.toPandas() for p in propensity.time_parts(rows, "day", "known"))
    assert fit["known"].max() < calibrate["day"].min() and calibrate["known"].max() < latest["day"].min()


def test_nothing_to_learn_from(spark):
    rows = spark.createDataFrame([(1, DAY)] * 5, "label int, day date")
    assert propensity.propensity_report(rows, "day", "day", [], []).collect() == []
    assert propensity.propensity_report(rows.limit(0), "day", "day", [], []).collect() == []


def test_creator_who_takes_part_most_beats_the_earliest_passer_by(spark):
    dice = random.Random(9)
    feed, receipts = [], []
    start = dt.datetime(2024, 1, 1)
    for s in range(300):
        begun = start + dt.timedelta(hours=8 * s)
        early = dice.random() < 0.4  # somebody passes by before the creator
        if early:
            feed.append((f"s{s}", "passer", begun - dt.timedelta(seconds=20)))
        feed += [(f"s{s}", f"creator{s}", begun + dt.timedelta(minutes=9 * k)) for k in range(6)]
        feed += [(f"s{s}", f"guest{k}", begun + dt.timedelta(minutes=30 + k)) for k in range(dice.randrange(1, 4))]
        receipts.append((f"s{s}", f"creator{s}"))
    receipts += [("s1", None), ("s2", "creator3")]

    def rows(schema, made):
        return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in made], schema)

    feed = rows(schemas.SOCIAL_FEED, [dict(game="g", event="context_change", social_session_id=s, user_id=u, time=t, date=t.date()) for s, u, t in feed])
    receipts = rows(schemas.CREATION_RECEIPTS, [dict(game="g", social_session_id=s, user_id=u) for s, u in receipts])
    counted, taken = _counted(feed)
    (got,) = propensity.creator_identification(counted, receipts).collect()
    assert taken.value <= 2 * feed.count()
    assert 110 <= got.sessions <= 130 and got.model_accuracy > 0.97 and got.earliest_accuracy < 0.8
    found = {r.social_session_id: r for r in propensity.identified_creators(feed, receipts).collect()}
    assert len(found) == 300 and found["s2"].receipt is None and 0 < found["s2"].probability <= 1
    assert propensity.identified_creators(feed, receipts.limit(0)).collect() == []
