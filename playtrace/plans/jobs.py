"""Model jobs over a folder of input tables.

Each job takes a Spark session and the folder holding the raw inputs
(``<name>.parquet`` per table), runs its models, stores what the model stores
under the session's shared checkpoint folder, and returns the resulting table
as a DataFrame read back from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from playtrace import schemas
from playtrace.operators.play_sessions import user_acquisition_dates
from playtrace.operators.social import social_session_metrics
from playtrace.plans import models, pipeline
from playtrace.plans.workspace import Warehouse
from playtrace.sources.feeds import STANDARD_READINGS, TOPIC3_READINGS, DateScope, conformed_feeds
from playtrace.sources.sinks import write_full
from playtrace.sources.tables import TablePaths, read_input, read_stored

# The run dates of the daily jobs: a full build before the first, then one run per date.
DAILY_FIRST = dt.date(2022, 4, 15)
DAILY_LAST = dt.date(2022, 4, 30)
LOCAL_SINCE = dt.date(2022, 4, 10)
# Players without events from this date on are erased as inactive.
ACTIVE_SINCE = dt.date(2022, 4, 1)


def date_range(first: dt.date, last: dt.date) -> list[dt.date]:
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def _setup(spark: SparkSession, source_dir: str, name: str,
           warehouse: str | None = None) -> tuple[TablePaths, Warehouse]:
    return TablePaths.in_folder(source_dir), Warehouse(warehouse) if warehouse else Warehouse.fresh(spark, name)


# ---- conformed feeds and play sessions ---------------------------------------------

def feed_conform_union(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five feed readings conformed to one 17-column staging row and stacked,
    stored partitioned by date."""
    paths, wh = _setup(spark, source_dir, "feed_conform_union")
    write_full(conformed_feeds(spark, paths), wh.conformed, "date", schemas.CONFORMED_EVENTS)
    return read_stored(spark, wh.conformed, schemas.CONFORMED_EVENTS)


def _properties_job(spark: SparkSession, source_dir: str, name: str, readings=STANDARD_READINGS,
                    scope: DateScope = DateScope()) -> DataFrame:
    paths, wh = _setup(spark, source_dir, name)
    models.build_properties(spark, paths, wh, readings, scope)
    return read_stored(spark, wh.properties, schemas.PLAY_SESSION_PROPERTIES)


def play_session_properties_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full build of per-session acquisition properties, stored by acquisition date."""
    return _properties_job(spark, source_dir, "play_session_properties_build")


def play_session_properties_local(spark: SparkSession, source_dir: str, since: dt.date = LOCAL_SINCE) -> DataFrame:
    """Development build over recent days: every reading starts at ``since`` and
    no history floor applies."""
    return _properties_job(spark, source_dir, "play_session_properties_local",
                           scope=DateScope(floors=False, since=since))


def play_session_properties_topic3(spark: SparkSession, source_dir: str) -> DataFrame:
    """Session properties with the third reading taken from its own topic."""
    return _properties_job(spark, source_dir, "play_session_properties_topic3", TOPIC3_READINGS)


def play_session_properties_daily(spark: SparkSession, source_dir: str,
                                  first: dt.date = DAILY_FIRST, last: dt.date = DAILY_LAST) -> DataFrame:
    """A full build before ``first``, then one insert-only run per date."""
    paths, wh = _setup(spark, source_dir, "play_session_properties_daily")
    models.build_properties(spark, paths, wh, scope=DateScope(before=first))
    for d in date_range(first, last):
        models.refresh_properties(spark, paths, wh, d)
    return read_stored(spark, wh.properties, schemas.PLAY_SESSION_PROPERTIES)


def play_session_properties_upsert(spark: SparkSession, source_dir: str,
                                   first: dt.date = DAILY_FIRST, last: dt.date = DAILY_LAST) -> DataFrame:
    """A full build before ``first``, then one upsert run per date that revises
    the rows of every session with new rows."""
    paths, wh = _setup(spark, source_dir, "play_session_properties_upsert")
    models.build_revisable_properties(spark, paths, wh, scope=DateScope(before=first))
    for d in date_range(first, last):
        models.upsert_properties(spark, paths, wh, d)
    return read_stored(spark, wh.properties, schemas.PLAY_SESSION_PROPERTIES)


def user_acquisition_dates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each user's earliest anonymous-channel acquisition date per game."""
    paths, wh = _setup(spark, source_dir, "user_acquisition_dates")
    models.build_properties(spark, paths, wh)
    props = read_stored(spark, wh.properties, schemas.PLAY_SESSION_PROPERTIES)
    return user_acquisition_dates(props).select(*schemas.USER_ACQUISITION_DATES.fieldNames())


# ---- social models -------------------------------------------------------------------

def social_session_instances_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each user's first qualifying touch of a social session per day, stored by
    date and clustered by game and country."""
    paths, wh = _setup(spark, source_dir, "social_session_instances_build")
    models.build_instances(spark, paths, wh)
    return read_stored(spark, wh.instances, schemas.SOCIAL_SESSION_INSTANCES)


def social_session_instances_daily(spark: SparkSession, source_dir: str,
                                   first: dt.date = DAILY_FIRST, last: dt.date = DAILY_LAST) -> DataFrame:
    """A full build before ``first``, then two-day partition replacement per date."""
    paths, wh = _setup(spark, source_dir, "social_session_instances_daily")
    models.build_instances(spark, paths, wh, DateScope(before=first))
    for d in date_range(first, last):
        models.refresh_instances(spark, paths, wh, d)
    return read_stored(spark, wh.instances, schemas.SOCIAL_SESSION_INSTANCES)


def _social_base(spark: SparkSession, source_dir: str, name: str) -> tuple[TablePaths, Warehouse]:
    paths, wh = _setup(spark, source_dir, name)
    models.build_properties(spark, paths, wh)
    models.build_instances(spark, paths, wh)
    return paths, wh


def social_session_creators_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each social session's earliest participant(s) with their acquisition date."""
    paths, wh = _social_base(spark, source_dir, "social_session_creators_build")
    models.build_creators(spark, wh)
    return read_stored(spark, wh.creators, schemas.SOCIAL_SESSION_CREATORS)


def _creators_daily(spark: SparkSession, source_dir: str, name: str, exclude_by: str,
                    first: dt.date, last: dt.date) -> DataFrame:
    paths, wh = _social_base(spark, source_dir, name)
    models.build_creators(spark, wh, before=first)
    for d in date_range(first, last):
        models.refresh_creators(spark, wh, d, exclude_by)
    return read_stored(spark, wh.creators, schemas.SOCIAL_SESSION_CREATORS)


def social_session_creators_daily(spark: SparkSession, source_dir: str,
                                  first: dt.date = DAILY_FIRST, last: dt.date = DAILY_LAST) -> DataFrame:
    """Insert-only creator refresh excluding stored (user, game, session) ids."""
    return _creators_daily(spark, source_dir, "social_session_creators_daily", "user", first, last)


def social_session_creators_by_session(spark: SparkSession, source_dir: str,
                                       first: dt.date = DAILY_FIRST, last: dt.date = DAILY_LAST) -> DataFrame:
    """Idempotent creator refresh: only sessions without a stored creator gain one."""
    return _creators_daily(spark, source_dir, "social_session_creators_by_session", "session", first, last)


def _interactions_base(spark: SparkSession, source_dir: str, name: str) -> tuple[TablePaths, Warehouse]:
    paths, wh = _social_base(spark, source_dir, name)
    models.build_creators(spark, wh)
    return paths, wh


def social_session_interactions_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Instances tagged with creator, creation date and session age."""
    paths, wh = _interactions_base(spark, source_dir, "social_session_interactions_build")
    models.build_interactions(spark, wh)
    return read_stored(spark, wh.interactions, schemas.SOCIAL_SESSION_INTERACTIONS)


def social_session_interactions_any_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Interactions matched to creators on session and game only."""
    paths, wh = _interactions_base(spark, source_dir, "social_session_interactions_any_country")
    models.build_interactions(spark, wh, match_country=False)
    return read_stored(spark, wh.interactions, schemas.SOCIAL_SESSION_INTERACTIONS)


def social_session_interactions_daily(spark: SparkSession, source_dir: str,
                                      first: dt.date = DAILY_FIRST, last: dt.date = DAILY_LAST) -> DataFrame:
    """A full build over instances dated before ``first``, then two-day partition
    replacement per date against all stored creators."""
    paths, wh = _interactions_base(spark, source_dir, "social_session_interactions_daily")
    models.build_interactions(spark, wh, before=first)
    for d in date_range(first, last):
        models.refresh_interactions(spark, wh, d)
    return read_stored(spark, wh.interactions, schemas.SOCIAL_SESSION_INTERACTIONS)


def _metrics_base(spark: SparkSession, source_dir: str, name: str) -> tuple[TablePaths, Warehouse]:
    paths, wh = _interactions_base(spark, source_dir, name)
    models.build_interactions(spark, wh)
    return paths, wh


def social_session_metrics_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Social installs and retargets per day, session, creator and ad."""
    paths, wh = _metrics_base(spark, source_dir, "social_session_metrics_build")
    models.build_metrics(spark, paths, wh)
    return read_stored(spark, wh.metrics, schemas.SOCIAL_SESSION_METRICS)


def social_session_metrics_daily(spark: SparkSession, source_dir: str,
                                 first: dt.date = DAILY_FIRST, last: dt.date = DAILY_LAST) -> DataFrame:
    """A full build over interactions dated before ``first``, then two-day
    partition replacement per date."""
    paths, wh = _metrics_base(spark, source_dir, "social_session_metrics_daily")
    models.build_metrics(spark, paths, wh, before=first)
    for d in date_range(first, last):
        models.refresh_metrics(spark, paths, wh, d)
    return read_stored(spark, wh.metrics, schemas.SOCIAL_SESSION_METRICS)


def _metrics_variant(spark: SparkSession, source_dir: str, name: str, **kw) -> DataFrame:
    paths, wh = _metrics_base(spark, source_dir, name)
    inter = read_stored(spark, wh.interactions, schemas.SOCIAL_SESSION_INTERACTIONS)
    labels = read_input(spark, paths, "campaign_users")
    if kw.pop("participant", False):
        kw["participant_acquisitions"] = models.stored_acquisitions(spark, wh)
    return social_session_metrics(inter, labels, **kw)


def social_session_metrics_participant_installs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Metrics whose installs count participants acquired on the interaction date."""
    return _metrics_variant(spark, source_dir, "social_session_metrics_participant_installs", participant=True)


def social_session_metrics_same_game(spark: SparkSession, source_dir: str) -> DataFrame:
    """Metrics crediting only campaign labels bought for the interaction's game."""
    return _metrics_variant(spark, source_dir, "social_session_metrics_same_game", match_game=True)




# ---- whole-pipeline runs --------------------------------------------------------------

REFRESH_DATE = dt.date(2022, 4, 30)
BACKFILL_FIRST = dt.date(2022, 4, 10)
BACKFILL_LAST = dt.date(2022, 4, 20)


def full_history_rebuild(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild all five tables in dependency order and return the metrics table."""
    paths, wh = _setup(spark, source_dir, "full_history_rebuild")
    return pipeline.full_rebuild(spark, paths, wh)


def inactive_player_erasure(spark: SparkSession, source_dir: str, since: dt.date = ACTIVE_SINCE) -> DataFrame:
    """Rebuild all five tables, then erase players without any event since a date; returns the rows deleted from each."""
    paths, wh = _setup(spark, source_dir, "inactive_player_erasure")
    pipeline.full_rebuild(spark, paths, wh)
    return models.erase_inactive_players(spark, paths, wh, since)


def daily_refresh_run(spark: SparkSession, source_dir: str, run_date: dt.date = REFRESH_DATE) -> DataFrame:
    """Full build before ``run_date``, then one daily refresh; returns that run's
    metric partitions (the day before and the run date)."""
    paths, wh = _setup(spark, source_dir, "daily_refresh_run")
    pipeline.full_rebuild(spark, paths, wh, before=run_date)
    pipeline.daily_refresh(spark, paths, wh, run_date)
    return pipeline.run_metrics(spark, wh, run_date - dt.timedelta(days=1), run_date)


def daily_refresh_restart(spark: SparkSession, source_dir: str, run_date: dt.date = REFRESH_DATE,
                          stop_after: str = "social_session_creators") -> DataFrame:
    """A daily refresh with idempotent creators, stopped after one step and rerun
    from its first step; returns that run's metric partitions."""
    paths, wh = _setup(spark, source_dir, "daily_refresh_restart")
    pipeline.full_rebuild(spark, paths, wh, before=run_date)
    try:
        pipeline.daily_refresh(spark, paths, wh, run_date, creators_by="session", stop_after=stop_after)
    except pipeline.StopRequested:
        pass
    pipeline.daily_refresh(spark, paths, wh, run_date, creators_by="session")
    return pipeline.run_metrics(spark, wh, run_date - dt.timedelta(days=1), run_date)


def backfill_date_range(spark: SparkSession, source_dir: str, first: dt.date = BACKFILL_FIRST,
                        last: dt.date = BACKFILL_LAST, warehouse: str | None = None) -> DataFrame:
    """Full build before ``first``, then the daily refresh for each date in order;
    returns metric rows from the day before ``first`` to ``last``.

    Name a ``warehouse`` folder to resume there after a stop."""
    paths, wh = _setup(spark, source_dir, "backfill_date_range", warehouse)
    pipeline.backfill(spark, paths, wh, first, last)
    return pipeline.run_metrics(spark, wh, first - dt.timedelta(days=1), last)


def user_properties_daily(spark: SparkSession, source_dir: str, first: dt.date = DAILY_FIRST,
                          last: dt.date = DAILY_LAST, warehouse: str | None = None) -> DataFrame:
    """User properties kept current alongside the insert-only session refresh:
    built with the full session build, then upserted for the (user, game) pairs
    each run's new session rows mention.

    Name a ``warehouse`` folder to resume there after a stop."""
    paths, wh = _setup(spark, source_dir, "user_properties_daily", warehouse)
    pipeline.keep_users_current(spark, paths, wh, first, last)
    return read_stored(spark, wh.user_properties, schemas.USER_PROPERTIES)
