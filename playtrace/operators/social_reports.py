"""Reports over the social models: creator audits, reach, campaign credit, hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from playtrace import schemas

from playtrace.operators.social import SESSION_DAY_KEYS, attach_campaign
from playtrace.operators.users import count_distinct_with_null


def creator_tie_audit(creators: DataFrame) -> DataFrame:
    """Social sessions whose earliest touch is shared by two or more creator rows."""
    out = creators.groupBy("game", "social_session_id").agg(
        F.count("*").cast("bigint").alias("creator_rows"),
        count_distinct_with_null("user_id").cast("bigint").alias("creators"),
        count_distinct_with_null("country_code").cast("bigint").alias("countries"),
        F.min("time").alias("first_time"))
    return out.filter(F.col("creator_rows") >= 2)


def creator_acquisition_lag(creators: DataFrame) -> DataFrame:
    """Days from a creator's acquisition to the session they created, per game."""
    c = creators.filter(F.col("user_id").isNotNull() & F.col("acquisition_date").isNotNull())
    c = c.withColumn("lag_days", F.datediff("date", "acquisition_date").cast("bigint"))
    return c.groupBy("game", "lag_days").agg(F.count_distinct("user_id").cast("bigint").alias("creators"),
                                             F.count_distinct("social_session_id").cast("bigint").alias("sessions"))


def session_age_distribution(interactions: DataFrame) -> DataFrame:
    """Interactions, users and sessions per game and session age."""
    return interactions.groupBy("game", "session_age").agg(
        F.count("*").cast("bigint").alias("interactions"),
        F.count_distinct("user_id").cast("bigint").alias("users"),
        F.count_distinct("social_session_id").cast("bigint").alias("sessions"))


def social_session_reach(interactions: DataFrame) -> DataFrame:
    """Lifetime reach of each social session.

    Participants are distinct users who are not one of the session's creators:
    (session, user) pairs anti-joined with (session, creator) pairs, so no group
    is ever collected into a list.
    """
    keys = ["game", "social_session_id"]
    base = interactions.groupBy(*keys).agg(
        F.count_distinct("session_creator").cast("bigint").alias("creators"),
        F.min("date_interaction").alias("first_date"), F.max("date_interaction").alias("last_date"),
        F.count_distinct("date_interaction").cast("bigint").alias("active_days"),
        F.max("session_age").alias("max_age"))
    users = interactions.filter(F.col("user_id").isNotNull()).select(*keys, "user_id").distinct()
    made = (interactions.filter(F.col("session_creator").isNotNull())
            .select(*keys, F.col("session_creator").alias("user_id")).distinct())
    part = (users.join(made, keys + ["user_id"], "left_anti")
            .groupBy(*keys).agg(F.count("*").cast("bigint").alias("participants")))
    out = base.join(part, keys, "left").withColumn("participants", F.coalesce("participants", F.lit(0)).cast("bigint"))
    return out.select("game", "social_session_id", "creators", "participants", "first_date", "last_date",
                      "active_days", "max_age")


def top_creators(interactions: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` creators per game by distinct users brought in, ties kept.

    ``rank() <= k`` plans as a partial group limit, so each task forwards at most
    its own top creators per game before the shuffle.
    """
    i = interactions.filter(F.col("session_creator").isNotNull() & F.col("user_id").isNotNull()
                            & (F.col("user_id") != F.col("session_creator")))
    per = i.groupBy("game", "session_creator").agg(F.count_distinct("user_id").cast("bigint").alias("participants"))
    w = Window.partitionBy("game").orderBy(F.col("participants").desc())
    return per.withColumn("rank", F.rank().over(w).cast("int")).filter(F.col("rank") <= k)


def campaign_social_summary(interactions: DataFrame, labels: DataFrame) -> DataFrame:
    """Per day, game and campaign: creators, sessions, reached and new users, each
    user counted once per campaign however many of its ads matched."""
    j = attach_campaign(interactions, labels).select(
        "date_interaction", "game", "campaign_name", "session_creator", "social_session_id", "user_id",
        "acquisition_date").distinct()
    keys = ["date_interaction", "game", "campaign_name"]
    return j.groupBy(*keys).agg(
        F.count_distinct("session_creator").cast("bigint").alias("creators"),
        F.count_distinct("social_session_id").cast("bigint").alias("sessions"),
        F.count_distinct("user_id").cast("bigint").alias("reached_users"),
        F.count_distinct(F.when(F.col("acquisition_date") == F.col("date_interaction"), F.col("user_id")))
         .cast("bigint").alias("new_users"))


def viral_coefficient_by_campaign(interactions: DataFrame, labels: DataFrame) -> DataFrame:
    """Per campaign: labelled creators, users they brought in, and users per creator."""
    j = attach_campaign(interactions, labels).select("campaign_name", "session_creator", "user_id").distinct()
    reached = F.when(F.col("user_id") != F.col("session_creator"), F.col("user_id"))
    out = j.groupBy("campaign_name").agg(F.count_distinct("session_creator").cast("bigint").alias("creators"),
                                         F.count_distinct(reached).cast("bigint").alias("reached_users"))
    return out.withColumn("k_factor", F.col("reached_users") / F.col("creators"))


def country_mismatch_dropouts(instances: DataFrame, creators: DataFrame) -> DataFrame:
    """Per instance date and game, how instances fare in the country-equality match."""
    exact = (creators.select("social_session_id", "game", "country_code").distinct()
             .withColumn("_exact", F.lit(1)))
    loose = creators.select("social_session_id", "game").distinct().withColumn("_loose", F.lit(1))
    j = (instances.join(exact, ["social_session_id", "game", "country_code"], "left")
         .join(loose, ["social_session_id", "game"], "left"))
    matched = F.col("_exact").isNotNull()
    null_c = F.col("country_code").isNull()
    other = ~matched & ~null_c & F.col("_loose").isNotNull()
    n = lambda cond: F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")
    return j.groupBy("date", "game").agg(
        F.count("*").cast("bigint").alias("instances"), n(matched).alias("matched"), n(null_c).alias("null_country"),
        n(other).alias("other_country"), n(~matched & ~null_c & ~other).alias("no_creator"))


def heavy_hitter_social_sessions(feed: DataFrame, share: float = 0.01) -> DataFrame:
    """Social session ids carrying more than ``share`` of the social feed's rows.

    Counts are exact: a grouped count combines map-side, so even an id holding a
    third of all rows costs one small partial per task.
    """
    rows = feed.filter(F.col("social_session_id").isNotNull())
    n = rows.count()
    counts = rows.groupBy("social_session_id").agg(F.count("*").cast("bigint").alias("est_rows"))
    hot = counts.filter(F.col("est_rows") > F.lit(share * n))
    return hot.withColumn("share", F.col("est_rows") / F.lit(float(n) if n else 1.0))


def approx_social_metrics(interactions: DataFrame, labels: DataFrame, lg_k: int = 15) -> DataFrame:
    """Social metrics with approximate distinct counts from mergeable HLL sketches.

    One sketch of participants per (session day, session age, install flag)
    replaces the per-user stage of the exact job; each measure is the union of
    the sketches its condition selects.  Small counts stay exact (sketches
    start in list mode) and an empty measure is exactly 0.  The standard error is about 0.6% with ``lg_k`` 15.
    Campaign labels are joined to the finished estimates.
    """
    new = F.coalesce(F.col("acquisition_date") == F.col("date_interaction"), F.lit(False))
    parts = (interactions.withColumn("_new", new)
             .groupBy(*SESSION_DAY_KEYS, "session_age", "_new")
             .agg(F.hll_sketch_agg("user_id", lg_k).alias("_sk")))
    age = F.col("session_age")
    conds = {"total_social_installs_new": F.col("_new")}
    conds.update({f"total_users_age{d}": F.col("_new") & (age == d) for d in schemas.METRIC_AGES})
    conds["total_social_retarget"] = F.lit(True)
    conds.update({f"d{d}_social_retarget": age == d for d in schemas.METRIC_AGES})
    est = [F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(F.when(c, F.col("_sk")), True)), F.lit(0))
           .cast("bigint").alias(n) for n, c in conds.items()]
    out = parts.groupBy(*SESSION_DAY_KEYS).agg(*est)
    return attach_campaign(out, labels).select(*schemas.SOCIAL_SESSION_METRICS.fieldNames())
