"""How long players stay, and how far the audiences of ad campaigns overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from playtrace.operators.social import attach_campaign
from playtrace.operators.users import active_days, last_activity_date

#: A player who doesn't come back within this many days has lapsed.
LAPSE_DAYS = 7
#: Sketches hold 2**14 hashes, which puts an estimate off by about 1% of both audiences together; smaller ones are exact.
SKETCH_SIZE = 14


def player_lifetimes(properties: DataFrame, gap: int = LAPSE_DAYS) -> DataFrame:
    """For each player of a game: the first play day, the days until the player lapsed or was last followed, and which of
    the two.  Days too recent to tell a lapse don't count, so players who start then are left out."""
    last = last_activity_date(properties)
    own = Window.partitionBy("user_id", "game").orderBy("active_date")
    days = active_days(properties).withColumn("next", F.lead("active_date").over(own))
    end = F.date_sub(F.lit(last), gap)
    lapse = (F.col("active_date") <= end) & F.coalesce(F.datediff("next", "active_date") > gap, F.lit(True))
    players = days.groupBy("user_id", "game").agg(F.min("active_date").alias("first_day"), F.min(F.when(lapse, F.col("active_date"))).alias("lapse"))
    return players.filter(F.col("first_day") <= end).select(
        "user_id", "game", "first_day", F.datediff(F.coalesce("lapse", end), "first_day").alias("days"), F.col("lapse").isNotNull().alias("lapsed"))


def player_lifetime_curves(properties: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of how long players stay, per game and month of their first play day.

    Players who haven't lapsed count for as long as they were followed, so recent cohorts aren't taken for short-lived
    ones.  A row for each day on which players lapse: at_risk, lapsed, survival and its 95% bounds by Greenwood's formula, which
    are NULL once nobody is left.
    """
    cohort = ["game", "cohort_month"]
    left = player_lifetimes(properties).groupBy("game", F.trunc("first_day", "month").alias("cohort_month"), F.col("days").alias("day_n")).agg(
        F.count("*").alias("leaving"), F.count_if("lapsed").alias("lapsed"))
    by_day = Window.partitionBy(*cohort).orderBy("day_n")
    rows = left.withColumn("at_risk", F.sum("leaving").over(by_day.rowsBetween(0, Window.unboundedFollowing))).filter("lapsed > 0")
    staying = F.col("at_risk") - F.col("lapsed")
    survival, spread = F.col("survival"), 1.96 * F.col("survival") * F.sqrt("variance")
    return (rows.withColumn("survival", F.product(staying / F.col("at_risk")).over(by_day))
            .withColumn("variance", F.sum(F.try_divide("lapsed", F.col("at_risk") * staying)).over(by_day))
            .select(*cohort, "day_n", "at_risk", "lapsed", "survival",
                    F.when(survival > 0, F.greatest(survival - spread, F.lit(0.0))).alias("survival_low"),
                    F.when(survival > 0, F.least(survival + spread, F.lit(1.0))).alias("survival_high")))


def campaign_audience_overlap(interactions: DataFrame, labels: DataFrame) -> DataFrame:
    """For each pair of campaigns, how many socially reached users they share and how many only one of them reaches.

    Each campaign's users are kept as a theta sketch, so the users of two campaigns are never joined.  Only sketches are paired,
    one for each campaign.
    """
    reached = interactions.filter(F.col("user_id").isNotNull()).select("session_creator", "country_code", "user_id").distinct()
    audiences = attach_campaign(reached, labels).groupBy("campaign_name").agg(F.theta_sketch_agg("user_id", SKETCH_SIZE).alias("users"))
    a, b = (audiences.select(F.col("campaign_name").alias(f"campaign_{x}"), F.col("users").alias(f"users_{x}")) for x in "ab")
    size = F.theta_sketch_estimate
    return a.join(b, F.col("campaign_a") < F.col("campaign_b")).select(
        "campaign_a", "campaign_b", size(F.theta_intersection("users_a", "users_b")).alias("shared"),
        size(F.theta_difference("users_a", "users_b")).alias("only_a"), size(F.theta_difference("users_b", "users_a")).alias("only_b"))
