"""Session properties as partial results that later events can be merged into.

Every property of a play session is a minimum or a maximum, so what is known of a session so far fits in one row for each of its
channels: the least (time, value) for a first value, the greatest label for a label.  Merging that row with the events of a
new day gives what all events together would give.  Events may be merged twice without harm.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from playtrace import schemas
from playtrace.operators.play_sessions import (ENTRY_EVENTS, NOTIFICATION_EVENT, PLAY_EVENT, PURCHASE_EVENT, lifecycle_events)
from playtrace.functions import event_flag, first_time_of
from playtrace.sources.sinks import staged, upsert_by_key, write_full
from playtrace.sources.tables import read_stored

#: Properties taken from a session's earliest event, and from the earliest one that has them, by column of the events.
AT_FIRST_EVENT = {"acquisition_date": "date", "first_country_code": "country_code", "first_country_name": "country_name",
                  "first_app_version": "app_version", "first_app_build": "app_build", "first_global_user_id": "global_user_id",
                  "first_channel": "channel", "first_game": "game"}
FIRST_KNOWN = {"first_user_id": "user_id", "first_entry_point": "entry_point"}
EARLIEST = {"entry_timestamp": ENTRY_EVENTS, "first_purchase_time": [PURCHASE_EVENT], "game_play_start_timestamp": [PLAY_EVENT]}
GREATEST_LABELS = ("web_url", "ab_test", "ab_group")
FLAG = "entry_point_local_notification_open"

KEYS = ["id", "play_session_id"]
#: Partition column of a stored state: the date of the first event known for the session and channel.
SINCE = "since"


def _with_time(column: str) -> Column:
    return F.struct("time", F.col(column).alias("value"))


def session_state(events: DataFrame) -> DataFrame:
    """The state of each (session, channel) after some conformed events."""
    return lifecycle_events(events).groupBy(*KEYS).agg(
        *(F.min(_with_time(c)).alias(name) for name, c in AT_FIRST_EVENT.items()),
        *(F.min(F.when(F.col(c).isNotNull(), _with_time(c))).alias(name) for name, c in FIRST_KNOWN.items()),
        F.min("time").alias("acquisition_time"), *(first_time_of(events).alias(name) for name, events in EARLIEST.items()),
        event_flag(NOTIFICATION_EVENT).alias(FLAG), *(F.max(c).alias(c) for c in GREATEST_LABELS))


def _merges() -> list[Column]:
    return [*(F.min(c).alias(c) for c in [*AT_FIRST_EVENT, *FIRST_KNOWN, "acquisition_time", *EARLIEST]),
            *(F.max(c).alias(c) for c in [FLAG, *GREATEST_LABELS])]


def merged_state(*states: DataFrame) -> DataFrame:
    """One row for each (session, channel) of several states."""
    return reduce(DataFrame.unionByName, states).groupBy(*KEYS).agg(*_merges())


def properties_of_state(state: DataFrame) -> DataFrame:
    """Session properties as ``play_session_properties`` gives them for all events behind the state.

    A session's channels must all be there, since properties are those of the whole session.
    """
    sessions = state.groupBy("play_session_id").agg(F.collect_set("id").alias("ids"), *_merges())
    values = {c: F.col(c)["value"] for c in [*AT_FIRST_EVENT, *FIRST_KNOWN]} | {c: F.lower(c) for c in GREATEST_LABELS}
    return (sessions.withColumns(values).withColumn("id", F.explode("ids"))
            .select(*schemas.PLAY_SESSION_PROPERTIES.fieldNames()))


def start_state(state: DataFrame, location: str) -> DataFrame:
    """Store a first state, and read it back."""
    dated = state.withColumn(SINCE, F.col("acquisition_date")["value"])
    write_full(dated, location, SINCE, dated.schema)
    return read_stored(state.sparkSession, location, dated.schema)


def merge_into_state(spark: SparkSession, new: DataFrame, location: str, table: str) -> None:
    """Merge new states into the stored one, and revise the properties of the sessions they belong to.

    Reads the stored state, but no earlier events, and only from partitions that hold such a session.  If it stops half-way, running
    it again puts both tables right.
    """
    dated = new.withColumn(SINCE, F.col("acquisition_date")["value"])
    known = read_stored(spark, location, dated.schema)
    # Hashes are small, so they can go to the stored rows.  A session found by a hash of another one is written again as it is.
    hashed = F.xxhash64("play_session_id")
    with staged(spark, new.select(hashed.alias("session")).distinct(), location) as sessions:
        here = hashed == F.col("session")
        dates = [r[0] for r in known.select(SINCE, "play_session_id").join(sessions, here, "left_semi").select(SINCE).distinct().collect()]
        touched = known.filter(F.col(SINCE).isin([F.lit(d) for d in dates])).drop(SINCE).join(sessions, here, "left_semi")
        merged = merged_state(touched, new).withColumn(SINCE, F.col("acquisition_date")["value"])
        with staged(spark, merged, location) as rows:
            upsert_by_key(spark, properties_of_state(rows), table, ["id"], "acquisition_date", schemas.PLAY_SESSION_PROPERTIES)
            # Older rows of these sessions stay: merging them again changes nothing.
            rows.sortWithinPartitions(SINCE).write.partitionBy(SINCE).mode("append").parquet(location)
