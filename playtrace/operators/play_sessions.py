"""Play-session properties: what was true when a play session began.

Events from the conformed feeds collapse to one row of acquisition properties
per play session and channel, so downstream jobs never window over raw events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from playtrace import schemas
from playtrace.functions import event_flag, first_non_null, first_time_of, first_value, lower_max

LIFECYCLE_EVENTS = (
    "session_start",
    "local_notification_open",
    "device_info",
    "entry_point",
    "game_play_start",
    "iap_request_payment_success",
)
# LIKE pattern for experiment events; its underscore matches any one character.
EXPERIMENT_LIKE = "ab_%"

ENTRY_EVENTS = ("device_info", "entry_point")
PURCHASE_EVENT = "iap_request_payment_success"
PLAY_EVENT = "game_play_start"
NOTIFICATION_EVENT = "local_notification_open"

ANONYMOUS_CHANNEL = "anonymous_channel"


def lifecycle_events(events: DataFrame, names: Sequence[str] = LIFECYCLE_EVENTS,
                     like: str = EXPERIMENT_LIKE) -> DataFrame:
    """Keep lifecycle events and anything matching the experiment LIKE pattern."""
    e = F.col("event")
    return events.filter(e.isin(list(names)) | e.like(like))


def session_properties(events: DataFrame) -> list[Column]:
    """The 18 per-session aggregates, in output order, over conformed events."""
    return [
        first_value("date").alias("acquisition_date"),
        F.min("time").alias("acquisition_time"),
        first_value("country_code").alias("first_country_code"),
        first_value("country_name").alias("first_country_name"),
        first_value("app_version").alias("first_app_version"),
        first_value("app_build").alias("first_app_build"),
        first_value("global_user_id").alias("first_global_user_id"),
        first_value("channel").alias("first_channel"),
        first_value("game").alias("first_game"),
        first_non_null("user_id").alias("first_user_id"),
        first_time_of(ENTRY_EVENTS).alias("entry_timestamp"),
        first_time_of([PURCHASE_EVENT]).alias("first_purchase_time"),
        first_time_of([PLAY_EVENT]).alias("game_play_start_timestamp"),
        event_flag(NOTIFICATION_EVENT).alias("entry_point_local_notification_open"),
        lower_max("web_url").alias("web_url"),
        first_non_null("entry_point").alias("first_entry_point"),
        lower_max("ab_test").alias("ab_test"),
        lower_max("ab_group").alias("ab_group"),
    ]


def play_session_properties(conformed: DataFrame) -> DataFrame:
    """One row per (play session, channel) id with the session's properties.

    Properties are computed over the whole session across its channels (a
    NULL session id is one session), then repeated for each of the session's
    ids.  One shuffle on ``play_session_id``; every aggregate is combined
    map-side first, and the id set per session is bounded by the channel count.
    """
    kept = lifecycle_events(conformed)
    per_session = kept.groupBy("play_session_id").agg(
        F.collect_set("id").alias("_ids"), *session_properties(kept))
    out = per_session.select(F.explode("_ids").alias("id"), *[c for c in per_session.columns if c != "_ids"])
    return out.select(*schemas.PLAY_SESSION_PROPERTIES.fieldNames())


def user_acquisition_dates(properties: DataFrame, channel: str = ANONYMOUS_CHANNEL) -> DataFrame:
    """Each user's earliest acquisition date per game through ``channel``.

    A NULL user or game is a value of its own here; joins on this table never
    match NULL.
    """
    return (properties.filter(F.col("first_channel") == F.lit(channel))
            .groupBy(F.col("first_user_id").alias("user_id"), F.col("first_game").alias("game"))
            .agg(F.min("acquisition_date").alias("acquisition_date")))
