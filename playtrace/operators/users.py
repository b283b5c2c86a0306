"""User-level views of stored session properties: event enrichment, user
properties, acquisition cohorts and retention."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from playtrace import schemas
from playtrace.functions.joins import join_null_safe

ENRICH_COLUMNS = {
    "acquisition_date": "session_acquisition_date",
    "acquisition_time": "session_acquisition_time",
    "first_user_id": "session_first_user_id",
    "first_entry_point": "session_first_entry_point",
    "ab_test": "session_ab_test",
    "ab_group": "session_ab_group",
}


def enriched_events(conformed: DataFrame, properties: DataFrame) -> DataFrame:
    """Every conformed event once, with six properties of its (session, channel) id.

    A left join on ``id``: the properties table holds one row per id, so the
    event count is unchanged; events of ids without properties keep NULLs.
    """
    props = properties.select("id", *[F.col(k).alias(v) for k, v in ENRICH_COLUMNS.items()])
    return conformed.join(props, "id", "left").select(*schemas.ENRICHED_EVENTS.fieldNames())


def count_distinct_with_null(col: str) -> F.Column:
    """Distinct values of ``col``, a NULL counted as one more value."""
    c = F.col(col)
    return F.count_distinct(c) + F.max(F.when(c.isNull(), 1).otherwise(0))


def user_properties(properties: DataFrame) -> DataFrame:
    """Per user and game: acquisition and first-session attributes, and sessions.

    The first session is the row with the least (acquisition_time, id).
    """
    first = F.min(F.struct("acquisition_time", "id", "acquisition_date", "first_channel",
                           "first_country_code", "first_app_version", "first_entry_point")).alias("f")
    agg = (properties.filter(F.col("first_user_id").isNotNull())
           .groupBy(F.col("first_user_id").alias("user_id"), F.col("first_game").alias("game"))
           .agg(first, count_distinct_with_null("play_session_id").cast("bigint").alias("sessions")))
    return agg.select("user_id", "game", "f.acquisition_date", "f.acquisition_time", "f.first_channel",
                      "f.first_country_code", "f.first_app_version", "f.first_entry_point", "sessions")


def active_days(properties: DataFrame) -> DataFrame:
    """(user_id, game, active_date): the days each user started a play session."""
    return (properties.filter(F.col("first_user_id").isNotNull())
            .select(F.col("first_user_id").alias("user_id"), F.col("first_game").alias("game"),
                    F.col("acquisition_date").alias("active_date"))
            .distinct())


def last_activity_date(properties: DataFrame):
    """The greatest acquisition date in the properties table (one value)."""
    return properties.agg(F.max("acquisition_date")).first()[0]


def cohort_retention(users: DataFrame, properties: DataFrame, max_day: int = 30) -> DataFrame:
    """Day-N retention per game and acquisition-date cohort, N from 0 to ``max_day``,
    for every N whose day is not after the last acquisition date seen."""
    last = last_activity_date(properties)
    u = users.select("user_id", "game", F.col("acquisition_date").alias("cohort_date"))
    cohorts = u.groupBy("game", "cohort_date").agg(F.count("*").cast("bigint").alias("cohort_users"))
    hits = join_null_safe(u, active_days(properties), ["user_id", "game"])
    hits = hits.withColumn("day_n", F.datediff("active_date", "cohort_date"))
    hits = hits.filter((F.col("day_n") >= 0) & (F.col("day_n") <= max_day))
    retained = hits.groupBy("game", "cohort_date", "day_n").agg(
        F.count_distinct("user_id").cast("bigint").alias("retained_users"))
    if last is None:
        grid = cohorts.withColumn("day_n", F.lit(0)).limit(0)
    else:
        span = F.least(F.lit(max_day), F.datediff(F.lit(last), F.col("cohort_date")))
        grid = cohorts.filter(F.col("cohort_date") <= F.lit(last)).withColumn(
            "day_n", F.explode(F.sequence(F.lit(0), span)))
    out = join_null_safe(grid, retained, ["game", "cohort_date", "day_n"], "left")
    out = out.withColumn("retained_users", F.coalesce("retained_users", F.lit(0)).cast("bigint"))
    return out.select("game", "cohort_date", F.col("day_n").cast("int"), "cohort_users", "retained_users",
                      (F.col("retained_users") / F.col("cohort_users")).alias("retention"))


def _active_on(users: DataFrame, properties: DataFrame, days: Sequence[int]) -> DataFrame:
    """users with one 0/1 column ``active_d{N}`` per N."""
    hits = join_null_safe(users.select("user_id", "game", "acquisition_date"), active_days(properties),
                          ["user_id", "game"])
    lag = F.datediff("active_date", "acquisition_date")
    flags = hits.groupBy("user_id", "game").agg(
        *[F.max(F.when(lag == n, 1).otherwise(0)).alias(f"active_d{n}") for n in days])
    out = join_null_safe(users, flags, ["user_id", "game"], "left")
    for n in days:
        out = out.withColumn(f"active_d{n}", F.coalesce(f"active_d{n}", F.lit(0)))
    return out


def retention_by_first_attributes(users: DataFrame, properties: DataFrame) -> DataFrame:
    """Day-1 and day-7 retention by game, first channel and first entry point."""
    last = last_activity_date(properties)
    u = _active_on(users, properties, [1, 7])
    aggs = []
    for n in (1, 7):
        eligible = F.date_add("acquisition_date", n) <= F.lit(last)
        aggs += [F.sum(F.when(eligible, 1).otherwise(0)).cast("bigint").alias(f"eligible_d{n}"),
                 F.sum(F.when(eligible, F.col(f"active_d{n}")).otherwise(0)).cast("bigint").alias(f"retained_d{n}")]
    out = u.groupBy("game", "first_channel", "first_entry_point").agg(*aggs)
    rate = lambda n: F.when(F.col(f"eligible_d{n}") > 0, F.col(f"retained_d{n}") / F.col(f"eligible_d{n}"))
    return out.select("game", "first_channel", "first_entry_point",
                      "eligible_d1", "retained_d1", rate(1).alias("rate_d1"),
                      "eligible_d7", "retained_d7", rate(7).alias("rate_d7"))


def new_vs_returning_daily(properties: DataFrame, users: DataFrame) -> DataFrame:
    """Per day and game, distinct users with a play session, split into new and returning."""
    act = active_days(properties).select("user_id", "game", F.col("active_date").alias("date"))
    acq = users.select("user_id", "game", F.col("acquisition_date").alias("_acq"))
    j = join_null_safe(act, acq, ["user_id", "game"], "left")
    out = j.groupBy("date", "game").agg(
        F.count_distinct("user_id").cast("bigint").alias("active_users"),
        F.count_distinct(F.when(F.col("_acq") == F.col("date"), F.col("user_id"))).cast("bigint").alias("new_users"))
    return out.select("date", "game", "active_users", "new_users",
                      (F.col("active_users") - F.col("new_users")).alias("returning_users"))


def first_day_social(users: DataFrame, properties: DataFrame, instances: DataFrame) -> DataFrame:
    """Users acquired at least 7 days before the last activity, with ``active_d7`` and whether they touched a social
    session on their acquisition day."""
    last = last_activity_date(properties)
    u = _active_on(users, properties, [7]).filter(F.date_add("acquisition_date", 7) <= F.lit(last))
    touched = (instances.filter(F.col("user_id").isNotNull())
               .select("user_id", "game", F.col("date").alias("acquisition_date")).distinct()
               .withColumn("social", F.lit(True)))
    j = join_null_safe(u, touched, ["user_id", "game", "acquisition_date"], "left")
    return j.withColumn("social", F.coalesce("social", F.lit(False)))


def social_vs_nonsocial_retention(users: DataFrame, properties: DataFrame, instances: DataFrame) -> DataFrame:
    """Day-7 retention of users who touched a social session on their acquisition day
    versus those who did not."""
    out = first_day_social(users, properties, instances).groupBy("game", "social").agg(
        F.count("*").cast("bigint").alias("users"), F.sum("active_d7").cast("bigint").alias("retained_d7"))
    return out.select("game", "social", "users", "retained_d7", (F.col("retained_d7") / F.col("users")).alias("rate_d7"))


def campaign_cohort_retention(labels: DataFrame, properties: DataFrame) -> DataFrame:
    """Day-1 and day-7 retention of campaign-labelled users per campaign and cohort."""
    last = last_activity_date(properties)
    lab = (labels.filter(F.col("campaign_name").isNotNull() & F.col("cohort").isNotNull())
           .select("campaign_name", "cohort", "game", "user_id").distinct())
    hits = lab.join(active_days(properties), ["user_id", "game"], "inner")
    lag = F.datediff("active_date", "cohort")
    flags = hits.groupBy("campaign_name", "cohort", "game", "user_id").agg(
        F.max(F.when(lag == 1, 1).otherwise(0)).alias("a1"), F.max(F.when(lag == 7, 1).otherwise(0)).alias("a7"))
    j = lab.join(flags, ["campaign_name", "cohort", "game", "user_id"], "left")
    ok = lambda n: F.date_add("cohort", n) <= F.lit(last)
    out = j.groupBy("campaign_name", "cohort").agg(
        F.count("*").cast("bigint").alias("users"),
        F.sum(F.when(ok(1), F.coalesce("a1", F.lit(0))).otherwise(0)).cast("bigint").alias("retained_d1"),
        F.sum(F.when(ok(7), F.coalesce("a7", F.lit(0))).otherwise(0)).cast("bigint").alias("retained_d7"))
    return out
