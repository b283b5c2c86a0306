"""Full builds and daily refreshes of the five stored models.

Every step reads its inputs (raw tables or earlier stored tables) and writes one
stored table; no lazy DataFrame reading a table is kept across a write to it.
Daily steps take an explicit run date ``D``; the two-day steps cover D-1 and D.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from playtrace import schemas
from playtrace.functions import surrogate_key
from playtrace.functions.joins import possible_matches
from playtrace.operators.play_sessions import play_session_properties, user_acquisition_dates
from playtrace.operators.players import HELD, inactive_identifiers, rows_holding
from playtrace.operators.session_state import merge_into_state, properties_of_state, session_state, start_state
from playtrace.operators.social import (SOCIAL_HISTORY_START, creator_candidates, attach_acquisition,
                                        social_session_creators, social_session_instances,
                                        social_session_interactions, social_session_metrics)
from playtrace.plans.workspace import Warehouse
from playtrace.sources.feeds import ALL_ACTIVITY_TABLES, STANDARD_READINGS, DateScope, FeedReading, conformed_feeds
from playtrace.operators.users import user_properties
from playtrace.sources.sinks import (append_rows, finish_replacements, is_settled, new_keys_only, overwrite_partitions,
                                     replace_groups, settled, write_full)
from playtrace.sources.tables import TablePaths, read_input, read_stored

INSTANCE_CLUSTER = ("game", "country_code")


def two_days(run_date: dt.date) -> list[dt.date]:
    """The dates a two-day daily step covers: the day before and the run date."""
    return [run_date - dt.timedelta(days=1), run_date]


def social_feed(spark: SparkSession, paths: TablePaths, scope: DateScope) -> DataFrame:
    return scope.apply(read_input(spark, paths, "social_feed"), "date", SOCIAL_HISTORY_START)


def stored_instances(spark: SparkSession, wh: Warehouse) -> DataFrame:
    df = read_stored(spark, wh.instances, schemas.SOCIAL_SESSION_INSTANCES)
    return df.filter(F.col("date") >= F.lit(SOCIAL_HISTORY_START))


def stored_acquisitions(spark: SparkSession, wh: Warehouse) -> DataFrame:
    props = read_stored(spark, wh.properties, schemas.PLAY_SESSION_PROPERTIES)
    return user_acquisition_dates(props)


# ---- full builds -----------------------------------------------------------------

def build_properties(spark: SparkSession, paths: TablePaths, wh: Warehouse,
                     readings: Sequence[FeedReading] = STANDARD_READINGS,
                     scope: DateScope = DateScope()) -> None:
    props = play_session_properties(conformed_feeds(spark, paths, readings, scope))
    write_full(props, wh.properties, "acquisition_date", schemas.PLAY_SESSION_PROPERTIES)


def build_instances(spark: SparkSession, paths: TablePaths, wh: Warehouse, scope: DateScope = DateScope()) -> None:
    inst = social_session_instances(social_feed(spark, paths, scope))
    write_full(inst, wh.instances, "date", schemas.SOCIAL_SESSION_INSTANCES, INSTANCE_CLUSTER)


def build_creators(spark: SparkSession, wh: Warehouse, before: dt.date | None = None) -> None:
    inst = stored_instances(spark, wh)
    if before is not None:
        inst = inst.filter(F.col("date") < F.lit(before))
    creators = social_session_creators(inst, stored_acquisitions(spark, wh))
    write_full(creators, wh.creators, "date", schemas.SOCIAL_SESSION_CREATORS)


def build_interactions(spark: SparkSession, wh: Warehouse, before: dt.date | None = None,
                       match_country: bool = True) -> None:
    inst = stored_instances(spark, wh)
    if before is not None:
        inst = inst.filter(F.col("date") < F.lit(before))
    creators = read_stored(spark, wh.creators, schemas.SOCIAL_SESSION_CREATORS)
    inter = social_session_interactions(inst, creators, match_country)
    write_full(inter, wh.interactions, "date_interaction", schemas.SOCIAL_SESSION_INTERACTIONS, INSTANCE_CLUSTER)


def build_metrics(spark: SparkSession, paths: TablePaths, wh: Warehouse, before: dt.date | None = None) -> None:
    inter = read_stored(spark, wh.interactions, schemas.SOCIAL_SESSION_INTERACTIONS)
    if before is not None:
        inter = inter.filter(F.col("date_interaction") < F.lit(before))
    metrics = social_session_metrics(inter, read_input(spark, paths, "campaign_users"))
    write_full(metrics, wh.metrics, "date_interaction", schemas.SOCIAL_SESSION_METRICS, INSTANCE_CLUSTER)


def build_all(spark: SparkSession, paths: TablePaths, wh: Warehouse, before: dt.date | None = None) -> None:
    """Rebuild all five tables in dependency order from input rows dated before
    ``before`` (all rows when None); earlier tables are replaced whole."""
    scope = DateScope(before=before)
    build_properties(spark, paths, wh, scope=scope)
    build_instances(spark, paths, wh, scope)
    build_creators(spark, wh)
    build_interactions(spark, wh)
    build_metrics(spark, paths, wh)


# ---- daily steps -------------------------------------------------------------------

def refresh_properties(spark: SparkSession, paths: TablePaths, wh: Warehouse, run_date: dt.date,
                       readings: Sequence[FeedReading] = STANDARD_READINGS,
                       attempts: str | None = None) -> DataFrame | None:
    """Insert-only: rows dated D-1 or D whose id is not stored yet are aggregated
    per session and appended; stored rows never change.

    With ``attempts``, a folder of this run, the added rows are kept there first and returned, and a second attempt
    returns all of them again, also those that the first one stored."""
    if attempts is None:
        added = fresh = new_properties(spark, paths, wh, run_date, readings)
    else:
        again = is_settled(spark, f"{attempts}/sessions")
        added = fresh = settled(spark, f"{attempts}/sessions", lambda: new_properties(spark, paths, wh, run_date, readings))
        if again:
            fresh = new_keys_only(spark, added, wh.properties, ["id"], schemas.PLAY_SESSION_PROPERTIES)
    append_rows(fresh, wh.properties, "acquisition_date", schemas.PLAY_SESSION_PROPERTIES,
                keep_together=["play_session_id"])
    return None if attempts is None else added


def new_properties(spark: SparkSession, paths: TablePaths, wh: Warehouse, run_date: dt.date,
                   readings: Sequence[FeedReading] = STANDARD_READINGS) -> DataFrame:
    """The session rows a run appends: rows dated D-1 or D whose id is not stored, aggregated per session."""
    rows = conformed_feeds(spark, paths, readings, DateScope(dates=two_days(run_date)))
    # Rows are combined for each id first, since very many can share one, such as those without a session.
    fresh = new_keys_only(spark, session_state(rows), wh.properties, ["id"], schemas.PLAY_SESSION_PROPERTIES)
    return properties_of_state(fresh)


def build_revisable_properties(spark: SparkSession, paths: TablePaths, wh: Warehouse,
                               readings: Sequence[FeedReading] = STANDARD_READINGS,
                               scope: DateScope = DateScope()) -> None:
    """Build session properties together with the state that ``upsert_properties`` merges later events into."""
    state = start_state(session_state(conformed_feeds(spark, paths, readings, scope)), wh.session_state)
    write_full(properties_of_state(state), wh.properties, "acquisition_date", schemas.PLAY_SESSION_PROPERTIES)


def upsert_properties(spark: SparkSession, paths: TablePaths, wh: Warehouse, run_date: dt.date,
                      readings: Sequence[FeedReading] = STANDARD_READINGS) -> None:
    """Revise every session that has rows dated D-1 or D, as if from all its rows dated up to D.

    Reads the events of these two dates and the stored state, never older events."""
    recent = conformed_feeds(spark, paths, readings, DateScope(dates=two_days(run_date)))
    merge_into_state(spark, session_state(recent), wh.session_state, wh.properties)


def refresh_instances(spark: SparkSession, paths: TablePaths, wh: Warehouse, run_date: dt.date) -> None:
    """Replace instance partitions D-1 and D from the feed rows dated D-1 or D;
    rows whose touch falls on another day are added there once."""
    days = two_days(run_date)
    inst = social_session_instances(social_feed(spark, paths, DateScope(dates=days)))
    overwrite_partitions(spark, inst, wh.instances, "date", days, schemas.SOCIAL_SESSION_INSTANCES,
                         INSTANCE_CLUSTER)


def refresh_creators(spark: SparkSession, wh: Warehouse, run_date: dt.date, exclude_by: str = "user",
                     attempts: str | None = None) -> None:
    """Append creators from the instances dated D.

    ``exclude_by='user'`` drops instances whose (user, game, session) id is
    stored, then ranks the rest, so a session active again gains that day's
    earliest unrecorded participant as another creator.  ``exclude_by='session'``
    drops instances of sessions that already have a creator, which makes the
    step idempotent.

    By user, a second attempt would take the creators it finds for those of an
    earlier day and add others.  With ``attempts``, a folder of this run, the
    first attempt keeps its creators there, and a later one only stores those
    still missing.
    """
    if attempts is None:
        creators = new_creators(spark, wh, run_date, exclude_by)
    else:
        again = is_settled(spark, f"{attempts}/creators")
        creators = settled(spark, f"{attempts}/creators", lambda: new_creators(spark, wh, run_date, exclude_by))
        if again:
            creators = new_keys_only(spark, creators, wh.creators, ["id"], schemas.SOCIAL_SESSION_CREATORS)
    append_rows(creators, wh.creators, "date", schemas.SOCIAL_SESSION_CREATORS,
                keep_together=["game", "social_session_id"])


def new_creators(spark: SparkSession, wh: Warehouse, run_date: dt.date, exclude_by: str) -> DataFrame:
    """The creators a run appends; see ``refresh_creators``."""
    inst = stored_instances(spark, wh).filter(F.col("date") == F.lit(run_date))
    keyed = inst.withColumn("id", surrogate_key("user_id", "game", "social_session_id"))
    if exclude_by == "user":
        fresh = new_keys_only(spark, keyed, wh.creators, ["id"], schemas.SOCIAL_SESSION_CREATORS)
    elif exclude_by == "session":
        fresh = new_keys_only(spark, keyed, wh.creators, ["game", "social_session_id"], schemas.SOCIAL_SESSION_CREATORS)
    else:
        raise ValueError(f"exclude_by must be 'user' or 'session', not {exclude_by!r}")
    # Only sessions of the day's users are grouped into acquisition dates.
    users = inst.select(F.col("user_id").alias("first_user_id"), F.col("game").alias("first_game"))
    props = read_stored(spark, wh.properties, schemas.PLAY_SESSION_PROPERTIES)
    acquisitions = user_acquisition_dates(possible_matches(props, users, ["first_user_id", "first_game"]))
    return attach_acquisition(creator_candidates(fresh.drop("id")), acquisitions)


def refresh_interactions(spark: SparkSession, wh: Warehouse, run_date: dt.date) -> None:
    """Replace interaction partitions D-1 and D from instances dated D-1 or D
    joined to all stored creators."""
    days = two_days(run_date)
    inst = stored_instances(spark, wh).filter(F.col("date").isin([F.lit(d) for d in days]))
    creators = possible_matches(read_stored(spark, wh.creators, schemas.SOCIAL_SESSION_CREATORS), inst, ["game", "social_session_id"])
    inter = social_session_interactions(inst, creators)
    overwrite_partitions(spark, inter, wh.interactions, "date_interaction", days,
                         schemas.SOCIAL_SESSION_INTERACTIONS, INSTANCE_CLUSTER)


def refresh_metrics(spark: SparkSession, paths: TablePaths, wh: Warehouse, run_date: dt.date) -> None:
    """Replace metric partitions D-1 and D from the interactions with those dates
    and the current campaign labels."""
    days = two_days(run_date)
    inter = read_stored(spark, wh.interactions, schemas.SOCIAL_SESSION_INTERACTIONS)
    inter = inter.filter(F.col("date_interaction").isin([F.lit(d) for d in days]))
    labels = possible_matches(read_input(spark, paths, "campaign_users"), inter.select(F.col("session_creator").alias("user_id")), ["user_id"])
    metrics = social_session_metrics(inter, labels)
    overwrite_partitions(spark, metrics, wh.metrics, "date_interaction", days, schemas.SOCIAL_SESSION_METRICS,
                         INSTANCE_CLUSTER)


def daily_steps(spark: SparkSession, paths: TablePaths, wh: Warehouse, run_date: dt.date,
                creators_by: str = "user", attempts: str | None = None):
    """The five daily steps for one run date, in dependency order, as callables."""
    return [
        ("play_session_properties", lambda: refresh_properties(spark, paths, wh, run_date)),
        ("social_session_instances", lambda: refresh_instances(spark, paths, wh, run_date)),
        ("social_session_creators", lambda: refresh_creators(spark, wh, run_date, creators_by, attempts)),
        ("social_session_interactions", lambda: refresh_interactions(spark, wh, run_date)),
        ("social_session_metrics", lambda: refresh_metrics(spark, paths, wh, run_date)),
    ]


def refresh_user_properties(spark: SparkSession, wh: Warehouse, added: DataFrame | None = None) -> None:
    """Bring the user-properties table up to date with the stored sessions.

    With ``added`` (session rows a run just appended), only the (user, game)
    pairs those rows mention are recomputed from the stored sessions and
    replaced; without it the table is rebuilt.  Either way the table equals
    user properties over the stored session table.
    """
    props = read_stored(spark, wh.properties, schemas.PLAY_SESSION_PROPERTIES)
    if added is None:
        write_full(user_properties(props), wh.user_properties, "acquisition_date", schemas.USER_PROPERTIES)
        return
    pairs = (added.filter(F.col("first_user_id").isNotNull())
             .select(F.col("first_user_id").alias("user_id"), F.col("first_game").alias("game")).distinct())
    props = possible_matches(props, pairs.select(F.col("user_id").alias("first_user_id"), F.col("game").alias("first_game")),
                             ["first_user_id", "first_game"])
    scoped = props.join(pairs, (props["first_user_id"] == pairs["user_id"])
                        & props["first_game"].eqNullSafe(pairs["game"]), "left_semi")
    replace_groups(spark, user_properties(scoped), pairs, wh.user_properties, ["user_id", "game"],
                   "acquisition_date", schemas.USER_PROPERTIES)


def refresh_users_with_sessions(spark: SparkSession, paths: TablePaths, wh: Warehouse, run_date: dt.date,
                                attempts: str) -> None:
    """Append a run date's new sessions and update their users' properties.  ``attempts`` is a folder of this run, so
    that after a stop between the two, the next attempt still knows whose properties to update."""
    finish_replacements(spark, wh.user_properties)
    refresh_user_properties(spark, wh, refresh_properties(spark, paths, wh, run_date, attempts=attempts))


# ---- erasure -------------------------------------------------------------------------

def stored_models(wh: Warehouse) -> dict[str, tuple[str, StructType, str]]:
    """Location, schema and partition column of each of the five stored tables."""
    return {
        "play_session_properties": (wh.properties, schemas.PLAY_SESSION_PROPERTIES, "acquisition_date"),
        "social_session_instances": (wh.instances, schemas.SOCIAL_SESSION_INSTANCES, "date"),
        "social_session_creators": (wh.creators, schemas.SOCIAL_SESSION_CREATORS, "date"),
        "social_session_interactions": (wh.interactions, schemas.SOCIAL_SESSION_INTERACTIONS, "date_interaction"),
        "social_session_metrics": (wh.metrics, schemas.SOCIAL_SESSION_METRICS, "date_interaction"),
    }


def erase_inactive_players(spark: SparkSession, paths: TablePaths, wh: Warehouse, since: dt.date) -> DataFrame:
    """Delete every stored row that holds an identifier of a player without any event dated ``since`` or later.

    Returns table_name, rows_before, rows_deleted and rows_left for each of the five tables.  Only partitions with such rows are
    rewritten, and other rows stay as they are.  A run that stops half-way is completed by the next, which counts what it
    deletes itself.
    """
    # Written down first: it must not change while tables do.
    gone = inactive_identifiers([read_input(spark, paths, t) for t in ALL_ACTIVITY_TABLES], since).checkpoint()
    account = []
    for name, (location, schema, partition) in stored_models(wh).items():
        finish_replacements(spark, location)
        held = HELD[name]
        before = read_stored(spark, location, schema).count()
        doomed = rows_holding(read_stored(spark, location, schema), gone, held, partition).checkpoint()
        if not doomed.isEmpty():
            cluster = () if partition == "acquisition_date" or name == "social_session_creators" else INSTANCE_CLUSTER
            replace_groups(spark, spark.createDataFrame([], schema), doomed, location, [*held, partition], partition, schema,
                           cluster)
        left = read_stored(spark, location, schema).count()
        account.append((name, before, before - left, left))
    return spark.createDataFrame(account, "table_name string, rows_before bigint, rows_deleted bigint, rows_left bigint")
