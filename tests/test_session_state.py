"""Session properties merged from parts equal those of all events together."""

import re

import pytest
from pyspark.sql import functions as F

from playtrace import schemas
from playtrace.operators.play_sessions import lifecycle_events, play_session_properties
from playtrace.operators.session_state import merge_into_state, merged_state, properties_of_state, session_state, start_state
from playtrace.plans.workspace import Warehouse
from playtrace.sources.feeds import conformed_feeds
from playtrace.sources.sinks import write_full
from playtrace.sources.tables import TablePaths, file_system, read_stored
from tests.frames import assert_same_rows


@pytest.fixture(scope="module")
def events(spark, sf001):
    return conformed_feeds(spark, TablePaths.in_folder(sf001)).withColumn("part", F.pmod(F.xxhash64("time", "event", "user_id"), F.lit(3))).persist()


def test_parts_in_any_order_and_twice(events):
    parts = [session_state(events.filter(F.col("part") == i)) for i in (2, 0, 1)]
    assert_same_rows(properties_of_state(merged_state(*parts, parts[1])), play_session_properties(events).toPandas())


def test_stored_state_is_merged_without_earlier_events(spark, events):
    wh = Warehouse.fresh(spark, "session-state")
    start_state(session_state(events.filter("part = 0")), wh.session_state)
    for part in (1, 1, 2):  # the second time, as after a stop
        merge_into_state(spark, session_state(events.filter(F.col("part") == part)), wh.session_state, wh.properties)
    seen = lifecycle_events(events.filter("part > 0")).select("play_session_id").distinct()
    expected = play_session_properties(events).alias("p").join(
        seen.alias("s"), F.expr("p.play_session_id <=> s.play_session_id"), "left_semi")
    assert_same_rows(read_stored(spark, wh.properties, schemas.PLAY_SESSION_PROPERTIES), expected.toPandas())


def test_merging_a_few_sessions_leaves_other_partitions_alone(spark, events):
    wh = Warehouse.fresh(spark, "session-state")
    write_full(properties_of_state(start_state(session_state(events), wh.session_state)), wh.properties, "acquisition_date",
               schemas.PLAY_SESSION_PROPERTIES)

    def files(table):
        fs, folder = file_system(spark, table)
        found, names = fs.listFiles(folder, True), set()
        while found.hasNext():
            names.add(found.next().getPath().toString())
        return {n for n in names if n.endswith(".parquet")}

    state, table = files(wh.session_state), files(wh.properties)
    session = lifecycle_events(events).filter("play_session_id IS NOT NULL").agg(F.min("play_session_id")).first()[0]
    merge_into_state(spark, session_state(events.filter(F.col("play_session_id") == session)), wh.session_state, wh.properties)
    assert state < files(wh.session_state)  # added to, not rewritten
    assert len({f.rsplit("/", 1)[0] for f in table - files(wh.properties)}) == 1
    assert_same_rows(read_stored(spark, wh.properties, schemas.PLAY_SESSION_PROPERTIES), play_session_properties(events).toPandas())


def test_state_is_combined_before_the_shuffle(events):
    plan = session_state(events)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall("Exchange hashpartitioning", plan)) == 1 and "partial_min" in plan
