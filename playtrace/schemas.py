"""Declared input and output schemas.

Inputs are read with these schemas, so a feed whose files drift in type fails
at read time instead of producing silently different results.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
D = T.DateType()
TS = T.TimestampType()
L = T.LongType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Columns shared by every play feed, in storage order, after the identity columns.
_PLAY_TAIL = [
    ("country_code", S), ("country_name", S), ("play_session_id", S), ("channel", S),
    ("game", S), ("app_version", S), ("app_build", S), ("event", S), ("web_url", S),
]

TOPIC1_EVENTS = _struct(("date", D), ("time", TS), ("global_user_id", S), ("user_id", S),
                        *_PLAY_TAIL, ("entry_point", S), ("_params", S))
TOPIC2_EVENTS = _struct(("date", D), ("time", TS), ("global_user_id", S), ("anonymous_user_id", S),
                        ("user_id", S), *_PLAY_TAIL, ("entry_point", S), ("_params", S))
TOPIC3_EVENTS = _struct(("date", D), ("time", TS), ("anonymous_user_id", S), ("user_id", S),
                        *_PLAY_TAIL, ("entry_point", S), ("_params", S))
TOPIC4_EVENTS = _struct(("date", D), ("time", TS), ("global_user_id", S), ("user_id", L),
                        *_PLAY_TAIL, ("entry_point", S), ("_params", S))
TOPIC5_EVENTS = _struct(("date", D), ("time", TS), ("global_user_id", S), ("user_id", S),
                        *_PLAY_TAIL, ("facebook_entrypoint", S), ("_params", S))

SOCIAL_FEED = _struct(("date", D), ("time", TS), ("user_id", S), ("game", S), ("country_code", S),
                      ("social_session_id", S), ("event", S))

CAMPAIGN_USERS = _struct(("cohort", D), ("campaign_name", S), ("adset_id", S), ("ad_id", S),
                         ("ad_name", S), ("country_code", S), ("game", S), ("user_id", S))

CREATION_RECEIPTS = _struct(("date", D), ("time", TS), ("game", S), ("social_session_id", S), ("user_id", S))

INPUTS: dict[str, T.StructType] = {
    "topic1_events": TOPIC1_EVENTS,
    "topic2_events": TOPIC2_EVENTS,
    "topic3_events": TOPIC3_EVENTS,
    "topic4_events": TOPIC4_EVENTS,
    "topic5_events": TOPIC5_EVENTS,
    "social_feed": SOCIAL_FEED,
    "campaign_users": CAMPAIGN_USERS,
    "creation_receipts": CREATION_RECEIPTS,
}

# The conformed staging row: one per feed event, 17 columns.
CONFORMED_EVENTS = _struct(
    ("id", S), ("date", D), ("time", TS), ("global_user_id", S), ("user_id", S),
    ("country_code", S), ("country_name", S), ("play_session_id", S), ("channel", S), ("game", S),
    ("app_version", S), ("app_build", S), ("event", S), ("web_url", S), ("entry_point", S),
    ("ab_test", S), ("ab_group", S),
)

PLAY_SESSION_PROPERTIES = _struct(
    ("id", S), ("play_session_id", S), ("acquisition_date", D), ("acquisition_time", TS),
    ("first_country_code", S), ("first_country_name", S), ("first_app_version", S),
    ("first_app_build", S), ("first_global_user_id", S), ("first_channel", S), ("first_game", S),
    ("first_user_id", S), ("entry_timestamp", TS), ("first_purchase_time", TS),
    ("game_play_start_timestamp", TS), ("entry_point_local_notification_open", L), ("web_url", S),
    ("first_entry_point", S), ("ab_test", S), ("ab_group", S),
)

SOCIAL_SESSION_INSTANCES = _struct(
    ("date", D), ("time", TS), ("user_id", S), ("game", S), ("country_code", S), ("social_session_id", S),
)

SOCIAL_SESSION_CREATORS = _struct(
    ("date", D), ("time", TS), ("user_id", S), ("game", S), ("country_code", S), ("social_session_id", S),
    ("id", S), ("acquisition_date", D),
)

SOCIAL_SESSION_INTERACTIONS = _struct(
    ("date_interaction", D), ("game", S), ("country_code", S), ("user_id", S), ("acquisition_date", D),
    ("social_session_id", S), ("session_creation_date", D), ("session_creator", S), ("session_age", L),
)

METRIC_KEYS = ["date_interaction", "country_code", "game", "session_creator", "social_session_id",
               "campaign_name", "adset_id", "ad_id", "ad_name"]
METRIC_AGES = list(range(8))
METRIC_MEASURES = (["total_social_installs_new"] + [f"total_users_age{d}" for d in METRIC_AGES]
                   + ["total_social_retarget"] + [f"d{d}_social_retarget" for d in METRIC_AGES])

SOCIAL_SESSION_METRICS = _struct(
    *[(k, D if k == "date_interaction" else S) for k in METRIC_KEYS],
    *[(m, L) for m in METRIC_MEASURES],
)

USER_ACQUISITION_DATES = _struct(("user_id", S), ("game", S), ("acquisition_date", D))

USER_PROPERTIES = _struct(
    ("user_id", S), ("game", S), ("acquisition_date", D), ("acquisition_time", TS),
    ("first_channel", S), ("first_country_code", S), ("first_app_version", S),
    ("first_entry_point", S), ("sessions", L),
)

ENRICHED_EVENTS = T.StructType(CONFORMED_EVENTS.fields + [
    T.StructField("session_acquisition_date", D), T.StructField("session_acquisition_time", TS),
    T.StructField("session_first_user_id", S), T.StructField("session_first_entry_point", S),
    T.StructField("session_ab_test", S), T.StructField("session_ab_group", S),
])
