"""Reports over play sessions and experiments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from playtrace.functions import distinct_counts

EXPERIMENT_LIKE = "ab_%"


def session_funnel_daily(properties: DataFrame) -> DataFrame:
    """Per acquisition day and game, sessions reaching entry, play, notification
    open and purchase (distinct play sessions)."""
    p = (properties.filter(F.col("play_session_id").isNotNull())
         .withColumnRenamed("acquisition_date", "date").withColumnRenamed("first_game", "game"))
    return distinct_counts(p, ["date", "game"], "play_session_id", {
        "sessions": None,
        "with_entry": F.col("entry_timestamp").isNotNull(),
        "with_play": F.col("game_play_start_timestamp").isNotNull(),
        "with_notification": F.col("entry_point_local_notification_open").isNotNull(),
        "with_purchase": F.col("first_purchase_time").isNotNull(),
    })


def experiment_conversion(properties: DataFrame) -> DataFrame:
    """Purchase conversion of play sessions per game, experiment and group."""
    p = (properties.filter(F.col("play_session_id").isNotNull() & F.col("ab_test").isNotNull())
         .withColumnRenamed("first_game", "game"))
    out = distinct_counts(p, ["game", "ab_test", "ab_group"], "play_session_id", {
        "sessions": None, "purchasers": F.col("first_purchase_time").isNotNull()})
    return out.withColumn("conversion", F.col("purchasers") / F.col("sessions"))


def experiment_exposures(conformed: DataFrame) -> DataFrame:
    """Each user's exposures per game, test and group: first time and count."""
    e = conformed.filter(F.col("event").like(EXPERIMENT_LIKE) & F.col("ab_test").isNotNull()
                         & F.col("user_id").isNotNull())
    return (e.groupBy("game", "user_id", F.lower("ab_test").alias("ab_test"), F.lower("ab_group").alias("ab_group"))
            .agg(F.min("time").alias("first_exposure_time"), F.count("*").cast("bigint").alias("exposures")))


def experiment_assignment_conflicts(exposures: DataFrame) -> DataFrame:
    """Per game and test: users, users in two or more groups, users with no group."""
    per_user = exposures.groupBy("game", "ab_test", "user_id").agg(F.count_distinct("ab_group").alias("g"))
    return per_user.groupBy("game", "ab_test").agg(
        F.count("*").cast("bigint").alias("users"),
        F.sum(F.when(F.col("g") >= 2, 1).otherwise(0)).cast("bigint").alias("conflicted_users"),
        F.sum(F.when(F.col("g") == 0, 1).otherwise(0)).cast("bigint").alias("unlabelled_users"))


def _one_per_session(properties: DataFrame, *cols: str) -> DataFrame:
    return properties.filter(F.col("play_session_id").isNotNull()).select("play_session_id", *cols).distinct()


def app_version_adoption(properties: DataFrame) -> DataFrame:
    """Share of each day's new play sessions per game running each app version."""
    s = _one_per_session(properties, "acquisition_date", "first_game", "first_app_version")
    counts = (s.groupBy(F.col("acquisition_date").alias("date"), F.col("first_game").alias("game"),
                        F.col("first_app_version").alias("app_version"))
              .agg(F.count_distinct("play_session_id").cast("bigint").alias("sessions")))
    day = Window.partitionBy("date", "game")
    return counts.withColumn("share", F.col("sessions") / F.sum("sessions").over(day))


def _seconds_between(later: str, earlier: str) -> F.Column:
    return F.floor((F.unix_micros(F.col(later)) - F.unix_micros(F.col(earlier))) / F.lit(1_000_000)).cast("bigint")


def lower_median(values: DataFrame, group: str, value: str) -> DataFrame:
    """Exact lower median per group: the least value with at least half the rows
    at or below it.  Rows are first counted per (group, value), so the ordered
    window runs over distinct values, not over rows."""
    counts = values.groupBy(group, value).agg(F.count("*").alias("_n"))
    w = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = Window.partitionBy(group)
    ranked = counts.withColumn("_cum", F.sum("_n").over(w)).withColumn("_tot", F.sum("_n").over(total))
    return (ranked.filter(F.col("_cum") * 2 >= F.col("_tot"))
            .groupBy(group).agg(F.min(value).alias("median")))


def time_to_first_purchase(properties: DataFrame) -> DataFrame:
    """Per game, whole seconds from session start to first purchase: purchasing
    sessions, lower median and maximum."""
    s = (properties.filter(F.col("play_session_id").isNotNull() & F.col("first_purchase_time").isNotNull())
         .select("play_session_id", F.col("first_game").alias("game"),
                 _seconds_between("first_purchase_time", "acquisition_time").alias("seconds"))
         .distinct())
    stats = s.groupBy("game").agg(F.count("*").cast("bigint").alias("purchasing_sessions"),
                                  F.max("seconds").alias("max_seconds"))
    med = lower_median(s, "game", "seconds").withColumnRenamed("median", "median_seconds")
    from playtrace.functions.joins import join_null_safe
    out = join_null_safe(stats, med, ["game"], "left")
    return out.select("game", "purchasing_sessions", "median_seconds", "max_seconds")


def session_length_quantiles(conformed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 play-session length (whole seconds) per game.

    A session's game is the game of its earliest row.  ``percentile_approx``
    keeps a bounded sketch per game, so a large game does not gather its
    sessions in one task; the rank error is at most 1/accuracy of the count.
    """
    sessions = (conformed.filter(F.col("play_session_id").isNotNull())
                .groupBy("play_session_id")
                .agg(F.min(F.struct("time", "game"))["game"].alias("game"),
                     F.min("time").alias("t0"), F.max("time").alias("t1")))
    sessions = sessions.withColumn("length", _seconds_between("t1", "t0"))
    q = F.percentile_approx("length", [0.5, 0.9, 0.99], accuracy)
    out = sessions.groupBy("game").agg(F.count("*").cast("bigint").alias("sessions"), q.alias("q"))
    return out.select("game", "sessions", *[F.col("q")[i].cast("bigint").alias(n)
                                             for i, n in enumerate(["p50", "p90", "p99"])])


def session_channel_switches(properties: DataFrame) -> DataFrame:
    """Per acquisition day and game: play sessions, sessions seen on more than one
    channel, and the extra property rows those switches add (one row per channel)."""
    per = (properties.filter(F.col("play_session_id").isNotNull())
           .groupBy("play_session_id", F.col("acquisition_date").alias("date"), F.col("first_game").alias("game"))
           .agg(F.count("*").alias("_ids")))
    return per.groupBy("date", "game").agg(
        F.count("*").cast("bigint").alias("sessions"),
        F.sum(F.when(F.col("_ids") > 1, 1).otherwise(0)).cast("bigint").alias("switching_sessions"),
        (F.sum("_ids") - F.count("*")).cast("bigint").alias("extra_rows"))
