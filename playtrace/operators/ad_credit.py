"""Credit for purchases, split among the ads that led to them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from playtrace.functions import utc_date
from playtrace.operators.social import attach_campaign


def ad_touches(interactions: DataFrame, labels: DataFrame, properties: DataFrame) -> DataFrame:
    """Days on which an ad reached a user of a game through a social session, up to the user's first purchase.

    `won` tells whether the user purchases at all.  An ad without id counts as an ad of its own.
    """
    reached = interactions.filter(F.col("user_id").isNotNull()).select(
        "game", "user_id", "date_interaction", "session_creator", "country_code").distinct()
    bought = properties.filter("first_user_id IS NOT NULL AND first_purchase_time IS NOT NULL").groupBy(
        F.col("first_user_id").alias("user_id"), F.col("first_game").alias("game")).agg(utc_date(F.min("first_purchase_time")).alias("bought"))
    touches = attach_campaign(reached, labels.select("campaign_name", "adset_id", "ad_id", "ad_name", "country_code", "user_id", "game")).select(
        "game", "user_id", "date_interaction", "ad_id").distinct()
    return touches.join(bought, ["game", "user_id"], "left").filter("bought IS NULL OR date_interaction <= bought").select(
        "game", "user_id", "date_interaction", "ad_id", F.col("bought").isNotNull().alias("won"))


def removal_effects(steps: pd.DataFrame) -> pd.DataFrame:
    """Share of a chain's chance to end in `won` that is lost if arriving at a state ends the chain.

    Takes counts n of the steps (state, next) from `start` to `won` or `lost`.  What is lost without a state is the chance to
    reach it times the chance to win from there.  Both come from the expected number of visits to each state.  The effect is
    NULL if the chain never wins.
    """
    states = pd.Index(steps["state"].unique())
    chance = (steps["n"] / steps.groupby("state")["n"].transform("sum")).to_numpy()
    here, there = states.get_indexer(steps["state"]), states.get_indexer(steps["next"])
    moves = np.zeros((len(states), len(states)))
    moves[here[there >= 0], there[there >= 0]] = chance[there >= 0]
    wins = np.zeros(len(states))
    wins[here[steps["next"] == "won"]] = chance[steps["next"] == "won"]
    visits = np.linalg.inv(np.eye(len(states)) - moves)
    wins = visits @ wins
    start = states.get_loc("start")
    effect = visits[start] / visits.diagonal() * wins / wins[start] if wins[start] > 0 else None
    return pd.DataFrame({"game": steps["game"].iloc[0], "ad": states, "removal_effect": effect}).astype({"removal_effect": "Float64"})


def ad_credit_split(interactions: DataFrame, labels: DataFrame, properties: DataFrame) -> DataFrame:
    """Each ad's users, removal effect and credit for the purchases of socially reached users, per game.

    A user's path leads through the ads by day, then id.  A Markov chain of all paths gives each ad's removal effect, and the credit
    of 1 for each purchasing user is split among the user's ads in proportion to it, so an ad's credit adds up with
    the others' to the number of purchasing users.

    Only counts of steps between ads leave the paths; one game's fit in a task for some thousand ads.
    """
    ad = F.concat(F.lit("ad"), F.coalesce(F.concat(F.lit(" "), "ad_id"), F.lit("")))
    touches = ad_touches(interactions, labels, properties).withColumn("ad", ad).checkpoint()
    path = Window.partitionBy("game", "user_id").orderBy("date_interaction", "ad")
    end = F.when(F.col("won"), "won").otherwise("lost")
    arrival = F.when(F.row_number().over(path) == 1, F.struct(F.lit("start").alias("state"), F.col("ad").alias("next")))
    departure = F.struct(F.col("ad").alias("state"), F.coalesce(F.lead("ad").over(path), end).alias("next"))
    steps = (touches.withColumns({"arrival": arrival, "departure": departure})
             .select("game", F.explode(F.array_compact(F.array("arrival", "departure"))).alias("step"))
             .groupBy("game", F.col("step.state").alias("state"), F.col("step.next").alias("next")).agg(F.count("*").alias("n")))
    effects = steps.groupBy("game").applyInPandas(removal_effects, "game string, ad string, removal_effect double")
    users = touches.select("game", "user_id", "ad", "ad_id", "won").distinct().join(effects, ["game", "ad"])
    share = F.col("removal_effect") / F.sum("removal_effect").over(Window.partitionBy("game", "user_id"))
    return users.withColumn("share", F.when(F.col("won"), share).otherwise(0.0)).groupBy("game", "ad_id").agg(
        F.count("*").alias("users"), F.first("removal_effect").alias("removal_effect"), F.sum("share").alias("credit"))
