"""Answers for decisions: what social play, experiments and stored tables are worth."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from playtrace.operators.components import connected_components
from playtrace.operators.players import identifier_links, identifiers_in
from playtrace.operators.users import active_days, first_day_social, last_activity_date


def _n(condition: Column) -> Column:
    """Number of rows meeting a condition; NULL doesn't."""
    return F.coalesce(F.count_if(condition), F.lit(0)).cast("bigint")


def _difference(p: Column, n: Column, q: Column, m: Column) -> tuple[Column, Column]:
    """Difference of two shares, and its standard error."""
    return p - q, F.sqrt(p * (1 - p) / n + q * (1 - q) / m)


def creator_rule_accuracy(creators: DataFrame, receipts: DataFrame) -> DataFrame:
    """How often a social session's earliest participant is the one its creation receipt names, per game.

    Sessions whose receipts name nobody, or several users, say nothing and are left out.
    """
    keys = ["game", "social_session_id"]
    true = (receipts.filter(F.col("user_id").isNotNull()).groupBy(*keys)
            .agg(F.min("user_id").alias("_true"), F.max("user_id").alias("_other"))
            .filter(F.col("_true") == F.col("_other")).drop("_other"))
    right = F.col("user_id").eqNullSafe(F.col("_true"))
    found = F.col("_found").isNotNull()
    sessions = (true.join(creators.select(*keys, "user_id", F.lit(1).alias("_found")), keys, "left").groupBy(*keys)
                .agg(F.bool_or(found & right).alias("right"), F.bool_or(found & ~right).alias("wrong")))
    out = sessions.groupBy("game").agg(
        F.count("*").cast("bigint").alias("sessions"), _n(F.expr("right AND NOT wrong")).alias("correct"),
        _n(F.expr("right AND wrong")).alias("shared"), _n(F.expr("NOT right AND wrong")).alias("wrong"),
        _n(F.expr("NOT right AND NOT wrong")).alias("missing"))
    return out.withColumn("accuracy", F.col("correct") / F.col("sessions"))


def lapsed_player_returns(properties: DataFrame, interactions: DataFrame, gap: int = 7) -> DataFrame:
    """Players back after more than ``gap`` days, how many through someone else's social session, and how many of them
    play again within ``gap`` days.  The latter are NULL for days too recent to tell."""
    last = last_activity_date(properties)
    own = Window.partitionBy("user_id", "game").orderBy("active_date")
    returns = (active_days(properties)
               .withColumn("_before", F.lag("active_date").over(own)).withColumn("_after", F.lead("active_date").over(own))
               .filter(F.datediff("active_date", "_before") > gap)
               .select("user_id", "game", F.col("active_date").alias("date"),
                       F.coalesce(F.datediff("_after", "active_date") <= gap, F.lit(False)).alias("_stays")))
    invited = (interactions.filter(F.col("session_creator") != F.col("user_id"))
               .select("user_id", "game", F.col("date_interaction").alias("date")).distinct().withColumn("_social", F.lit(True)))
    known = F.date_add("date", gap) <= F.lit(last)
    return returns.join(invited, ["user_id", "game", "date"], "left").groupBy("date", "game").agg(
        F.count("*").cast("bigint").alias("returns"), _n(F.col("_social")).alias("social_returns"),
        _n(F.col("_stays")).alias("stayed"), _n(F.col("_stays") & F.col("_social")).alias("social_stayed")).withColumns(
        {c: F.when(known, F.col(c)) for c in ("stayed", "social_stayed")})


def stored_session_drift(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """What session properties that never change once stored lack against a fresh build, per acquisition date."""
    frozen = stored.select(F.col("id").alias("_id"), F.struct(*[stored[c] for c in fresh.columns]).alias("_old"))
    both = fresh.join(frozen, fresh["id"] == frozen["_id"], "left")
    there = F.col("_id").isNotNull()
    changed = there & reduce(lambda a, b: a | b, [~fresh[c].eqNullSafe(F.col(f"_old.{c}")) for c in fresh.columns])
    return both.groupBy(fresh["acquisition_date"]).agg(
        F.count("*").cast("bigint").alias("fresh_rows"), _n(~there).alias("missing_rows"), _n(changed).alias("changed_rows"),
        _n(there & ~fresh["acquisition_date"].eqNullSafe(F.col("_old.acquisition_date"))).alias("moved_rows"),
        _n(there & fresh["first_purchase_time"].isNotNull() & F.col("_old.first_purchase_time").isNull()).alias("lost_purchases"))


def experiment_readout(exposures: DataFrame, properties: DataFrame, day: int = 7) -> DataFrame:
    """Each experiment group against the test's other users: play again ``day`` days after the first exposure, and
    purchases up to then.  Users seen in several groups of a test don't count, nor do those exposed too recently."""
    last = last_activity_date(properties)
    users = (exposures.filter(F.col("ab_group").isNotNull()).groupBy("game", "ab_test", "user_id")
             .agg(F.count("*").alias("_groups"), F.min("ab_group").alias("ab_group"), F.min("first_exposure_time").alias("_at"))
             .filter(F.col("_groups") == 1)
             .withColumn("_due", F.date_add(F.to_date(F.to_utc_timestamp("_at", F.current_timezone())), day))
             .filter(F.col("_due") <= F.lit(last)))
    play = properties.select(F.col("first_user_id").alias("user_id"), F.col("first_game").alias("game"), "acquisition_date",
                             F.unix_micros("first_purchase_time").alias("_bought"))
    after = F.col("_bought") - F.unix_micros("_at")
    per_user = users.join(play, ["user_id", "game"], "left").groupBy("game", "ab_test", "ab_group", "user_id").agg(
        F.bool_or(F.col("acquisition_date") == F.col("_due")).alias("_returned"),
        F.bool_or((after > 0) & (after <= day * 24 * 3600 * 1_000_000)).alias("_purchased"))
    groups = per_user.groupBy("game", "ab_test", "ab_group").agg(
        F.count("*").cast("bigint").alias("users"), _n(F.col("_returned")).alias("returned"), _n(F.col("_purchased")).alias("purchasers"))
    test = Window.partitionBy("game", "ab_test")
    n = F.col("users")
    m = F.nullif(F.sum("users").over(test) - n, F.lit(0))
    measures = {}
    for name, count in (("return", "returned"), ("purchase", "purchasers")):
        others = F.sum(count).over(test) - F.col(count)
        measures[f"{name}_diff"], measures[f"{name}_error"] = _difference(F.col(count) / n, n, others / m, m)
    return groups.select("*", *[c.alias(name) for name, c in measures.items()])


def social_uplift_on_retention(users: DataFrame, properties: DataFrame, instances: DataFrame) -> DataFrame:
    """Effect, per game, of social play on the acquisition day on playing on day 7.

    Social users are compared with others of the same game, acquisition week, first channel and country.  The uplift is
    the mean difference over these strata, weighted by their social users.  It is the effect on social users if, within
    a stratum, nothing else that bears on retention makes users play socially.  Social users in a stratum without
    others can't be compared: ``social_users`` counts all, ``compared_users`` those in the estimate.
    """
    strata = first_day_social(users, properties, instances).groupBy(
        "game", F.date_trunc("week", "acquisition_date").alias("_week"), "first_channel", "first_country_code").agg(
        _n(F.col("social")).alias("n"), _n(~F.col("social")).alias("m"),
        _n(F.col("social") & (F.col("active_d7") == 1)).alias("_r"), _n(~F.col("social") & (F.col("active_d7") == 1)).alias("_q"))
    n, m = F.nullif(F.col("n"), F.lit(0)), F.nullif(F.col("m"), F.lit(0))
    difference, error = _difference(F.col("_r") / n, n, F.col("_q") / m, m)
    weight = F.when(difference.isNotNull(), F.col("n"))
    total = F.sum(weight)
    return strata.groupBy("game").agg(
        F.sum("n").alias("social_users"), F.coalesce(total, F.lit(0)).alias("compared_users"),
        (F.sum(weight * difference) / F.nullif(total, F.lit(0))).alias("uplift_d7"),
        (F.sqrt(F.sum(F.pow(weight * error, F.lit(2)))) / F.nullif(total, F.lit(0))).alias("standard_error"))


def player_identity_groups(feeds: list[DataFrame]) -> DataFrame:
    """The player behind each user, cross-game and device id: ids met in one row, or in a chain of rows, are one player's.

    Play sessions link ids too, but are no ids of a player themselves.
    """
    rows = reduce(DataFrame.unionByName, [feed.select(identifiers_in(feed).alias("ids")).distinct() for feed in feeds])
    links = identifier_links(rows)
    nodes = connected_components(links).withColumn("id_kind", F.substring_index("node", ":", 1)).filter(
        F.col("id_kind") != "play_session_id")
    players = nodes.groupBy("component").agg(F.min("node").alias("player"), _n(F.col("id_kind") == "user_id").alias("user_ids"))
    return nodes.join(players, "component").select(
        "id_kind", F.expr("substr(node, length(id_kind) + 2)").alias("id_value"), "player", "user_ids")
