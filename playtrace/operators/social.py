"""Social sessions: who started each social context and whom it brought in.

No event marks a social session's creation, so the creator is inferred as its
earliest participant(s).  Later participants are credited to the creator and,
through the creator's ad labels, to a campaign.

Models, in dependency order: instances (daily presence per user), creators,
interactions (instance x creator with session age) and metrics.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from playtrace import schemas
from playtrace.functions import distinct_counts, surrogate_key, utc_date

SOCIAL_EVENTS = (
    "game_play_start",
    "context_change",
    "player_online_message",
    "social_display_show",
    "social_plugin_invite",
)
SOCIAL_HISTORY_START = dt.date(2022, 1, 1)
#: What the metrics are counted by, before campaign labels are added.
SESSION_DAY_KEYS = ["date_interaction", "country_code", "game", "session_creator", "social_session_id"]


def social_events(feed: DataFrame, names: Sequence[str] = SOCIAL_EVENTS) -> DataFrame:
    """Rows that touch a social session through one of the qualifying events."""
    return feed.filter(F.col("social_session_id").isNotNull() & F.col("event").isin(list(names)))


def earliest_rows(df: DataFrame, keys: Sequence[str], order: str = "time") -> DataFrame:
    """Every row whose ``order`` equals the least in its group; ties all stay.

    ``rank() == 1`` plans as a partial group limit before the shuffle, so each
    task forwards only its locally earliest rows of a hot group.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order))
    return df.withColumn("_rank", F.rank().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def social_session_instances(feed: DataFrame) -> DataFrame:
    """Each user's first qualifying touch of a social session per feed date.

    Presence, not frequency: one row per (date, game, session, user) unless
    several rows tie on the earliest time with different values (for example a
    country), in which case each distinct tied row stays.  ``date`` is the UTC
    day of the touch, which can differ from the feed's partition date.
    """
    first = earliest_rows(social_events(feed), ["date", "game", "social_session_id", "user_id"])
    out = first.select(utc_date("time").alias("date"), "time", "user_id", "game", "country_code",
                       "social_session_id").distinct()
    return out.select(*schemas.SOCIAL_SESSION_INSTANCES.fieldNames())


def creator_candidates(instances: DataFrame) -> DataFrame:
    """The earliest instance(s) of each (game, social session), keyed by
    (user, game, session)."""
    first = earliest_rows(instances.filter(F.col("social_session_id").isNotNull()),
                          ["game", "social_session_id"])
    return first.withColumn("id", surrogate_key("user_id", "game", "social_session_id"))


def attach_acquisition(creators: DataFrame, acquisitions: DataFrame) -> DataFrame:
    """Left join each creator to its (user, game) acquisition date; NULL never matches."""
    acq = acquisitions.filter(F.col("user_id").isNotNull() & F.col("game").isNotNull())
    out = creators.join(acq, ["user_id", "game"], "left")
    return out.select(*schemas.SOCIAL_SESSION_CREATORS.fieldNames())


def social_session_creators(instances: DataFrame, acquisitions: DataFrame) -> DataFrame:
    """Earliest participant(s) of each social session with their acquisition date."""
    return attach_acquisition(creator_candidates(instances), acquisitions)


def social_session_interactions(instances: DataFrame, creators: DataFrame,
                                match_country: bool = True) -> DataFrame:
    """Instances tagged with their session's creator, creation date and age in days.

    Instances join creators on session and game, and by default also on
    country, so a participant whose country is NULL or differs from the
    creator's is not matched.  The creator's own touch at age 0 is dropped, as
    is any age-0 row whose user or creator is NULL; other ages keep them.
    """
    keys = ["social_session_id", "game"] + (["country_code"] if match_country else [])
    c = creators.select(
        *keys,
        F.col("acquisition_date"),
        F.col("date").alias("session_creation_date"),
        F.col("user_id").alias("session_creator"),
    )
    i = instances.select(F.col("date").alias("date_interaction"), "game", "country_code", "user_id",
                         "social_session_id")
    joined = i.join(c, keys, "inner")
    age = F.datediff(F.col("date_interaction"), F.col("session_creation_date")).cast("bigint")
    out = joined.withColumn("session_age", age)
    own_first_day = (F.col("user_id") == F.col("session_creator")) & (F.col("session_age") == 0)
    out = out.filter(~own_first_day)
    return out.select(*schemas.SOCIAL_SESSION_INTERACTIONS.fieldNames())


def campaign_labels(labels: DataFrame, match_game: bool = False) -> DataFrame:
    """Distinct campaign labels usable for attribution.

    Only the columns the attribution joins or reports are kept before the
    distinct: cohort (and game, unless matched) never reach the metrics, and
    dropping them cannot change a distinct count.  Labels without a campaign,
    user or country can never match and are removed here.
    """
    cols = ["campaign_name", "adset_id", "ad_id", "ad_name", "country_code", "user_id"]
    if match_game:
        cols.append("game")
    return (labels.filter(F.col("campaign_name").isNotNull() & F.col("user_id").isNotNull()
                          & F.col("country_code").isNotNull())
            .select(*cols).distinct())


def attach_campaign(interactions: DataFrame, labels: DataFrame, match_game: bool = False) -> DataFrame:
    """Join interactions, or counts of them, to their creator's campaign labels on creator and country
    (and game when ``match_game``); those without a campaign are dropped."""
    lab = campaign_labels(labels, match_game).withColumnRenamed("user_id", "session_creator")
    keys = ["session_creator", "country_code"] + (["game"] if match_game else [])
    return interactions.join(lab, keys, "inner")


def metric_measures(install_date_col: str = "acquisition_date", ages: Sequence[int] = schemas.METRIC_AGES):
    """Conditions for the 18 metric measures, in output order."""
    new = F.col(install_date_col) == F.col("date_interaction")
    age = F.col("session_age")
    m = {"total_social_installs_new": new}
    m.update({f"total_users_age{d}": new & (age == d) for d in ages})
    m["total_social_retarget"] = None
    m.update({f"d{d}_social_retarget": age == d for d in ages})
    return m


def social_session_metrics(interactions: DataFrame, labels: DataFrame, match_game: bool = False,
                           participant_acquisitions: DataFrame | None = None) -> DataFrame:
    """Social installs and retargeted users per day, session, creator and ad.

    ``total_social_retarget`` counts distinct participants; installs count those
    whose acquisition date equals the interaction date.  By default that date
    is the creator's (as the interactions table carries it); pass
    ``participant_acquisitions`` (user, game, acquisition_date) to use each
    participant's own.  Age buckets 0-7 restrict both to one session age.

    Users are counted before the labels are joined: all rows of a creator's session day match the same labels, so a
    creator with many participants costs one row per session day in that join.
    """
    install_col = "acquisition_date"
    if participant_acquisitions is not None:
        pa = (participant_acquisitions.filter(F.col("user_id").isNotNull() & F.col("game").isNotNull())
              .select("user_id", "game", F.col("acquisition_date").alias("participant_acquisition_date")))
        interactions = interactions.join(pa, ["user_id", "game"], "left")
        install_col = "participant_acquisition_date"
    counts = distinct_counts(interactions, SESSION_DAY_KEYS, "user_id", metric_measures(install_col))
    return attach_campaign(counts, labels, match_game).select(*schemas.SOCIAL_SESSION_METRICS.fieldNames())
