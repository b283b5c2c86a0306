"""Activity and feed-quality reports over the raw tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, functions as F
from functools import reduce

from playtrace.functions import utc_date


def activity_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(feed, date, game, user_id) from every table, user_id as text and date the
    UTC day of the event time."""
    parts = [df.select(F.lit(name).alias("feed"), utc_date("time").alias("date"), F.col("game"),
                       F.col("user_id").cast("string").alias("user_id"))
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def daily_active_users(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Exact distinct active users per event day and game, across all tables."""
    rows = activity_rows(tables).filter(F.col("user_id").isNotNull())
    return rows.groupBy("date", "game").agg(F.count_distinct("user_id").cast("bigint").alias("active_users"))


def approx_daily_active_users(tables: Mapping[str, DataFrame], lg_k: int = 14) -> DataFrame:
    """HLL-sketch estimate of the same counts: one small mergeable sketch per group,
    combined across tasks, insensitive to repeated rows (relative error ~0.8%)."""
    rows = activity_rows(tables).filter(F.col("user_id").isNotNull())
    return rows.groupBy("date", "game").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("bigint").alias("active_users"))


def feed_quality_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per feed and partition date: rows, repeated deliveries, missing identities,
    and rows whose event day is after or before their partition date.

    Rows are first grouped on all their columns (NULLs equal), which yields the
    distinct-row count and carries each group's multiplicity into the sums.
    """
    parts = []
    for name, df in tables.items():
        session_col = "social_session_id" if "social_session_id" in df.columns else "play_session_id"
        g = df.groupBy(*df.columns).agg(F.count("*").alias("_n"))
        day = utc_date("time")
        parts.append(g.select(
            F.lit(name).alias("feed"), "date", "_n",
            F.col("user_id").isNull().alias("_nu"), F.col(session_col).isNull().alias("_ns"),
            (F.col("date") > day).alias("_late"), (F.col("date") < day).alias("_early")))
    rows = reduce(DataFrame.unionByName, parts)
    count_if = lambda c: F.sum(F.when(F.col(c), F.col("_n")).otherwise(0)).cast("bigint")
    return rows.groupBy("feed", "date").agg(
        F.sum("_n").cast("bigint").alias("rows"),
        (F.sum("_n") - F.count("*")).cast("bigint").alias("repeated_rows"),
        count_if("_nu").alias("null_user_id"), count_if("_ns").alias("null_session_id"),
        count_if("_late").alias("late_rows"), count_if("_early").alias("early_rows"))


def late_row_restatement_plan(tables: Mapping[str, DataFrame], window_days: int = 2) -> DataFrame:
    """Event days that received rows ``window_days`` or more days late, per feed and
    arrival date: rows missed by a two-day restatement and their distinct users."""
    parts = [df.select(F.lit(name).alias("feed"), utc_date("time").alias("event_day"),
                       F.col("date").alias("arrival_date"), F.col("user_id").cast("string").alias("user_id"))
             for name, df in tables.items()]
    rows = reduce(DataFrame.unionByName, parts)
    missed = rows.filter(F.datediff("arrival_date", "event_day") >= window_days)
    return missed.groupBy("feed", "event_day", "arrival_date").agg(
        F.count("*").cast("bigint").alias("missed_rows"),
        F.count_distinct("user_id").cast("bigint").alias("users"))
