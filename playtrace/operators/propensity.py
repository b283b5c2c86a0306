"""Models that learn from past players, judged on later ones.

All rows are split by time: the model is fitted on the earliest ones, its probabilities are calibrated on the next, and the latest show
how good it is.  A row helps to fit or calibrate only if its outcome was known before the next part begins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, functions as F

from playtrace.functions import utc_date
from playtrace.functions.joins import join_null_safe
from playtrace.operators.social import social_events
from playtrace.operators.users import active_days, last_activity_date

#: Share of the rows before the calibration part, and before the latest part.
CALIBRATE_FROM, HOLD_OUT_FROM = 0.6, 0.8
DECILES = 10
#: Penalty on large weights, so that rare categories don't mislead.
SHRINK = 0.01


def time_parts(rows: DataFrame, when: str, known: str) -> tuple[DataFrame, DataFrame, DataFrame] | None:
    """Rows to fit, to calibrate and to judge by, or None if there are no rows."""
    dates = rows.select(F.percentile(F.unix_date(when), F.array(F.lit(CALIBRATE_FROM), F.lit(HOLD_OUT_FROM))).alias("q")).first().q
    if dates is None:
        return None
    second, third = (F.date_from_unix_date(F.lit(int(q))) for q in dates)
    return (rows.filter(F.col(known) < second), rows.filter((F.col(when) >= second) & (F.col(known) < third)),
            rows.filter(F.col(when) >= third))


def _can_learn(rows: DataFrame) -> bool:
    return rows.agg(F.count_distinct("label")).first()[0] == 2


def fitted(rows: DataFrame, categories: Sequence[str], numbers: Sequence[str], shrink: float = 0.0):
    """A logistic regression on `label`, fitted on all rows.  A category that is NULL, or not met here, is one of its own."""
    codes = [f"{c}_code" for c in categories]
    steps = [StringIndexer(inputCols=list(categories), outputCols=codes, handleInvalid="keep"),
             OneHotEncoder(inputCols=codes, outputCols=[f"{c}_flags" for c in categories], dropLast=False)] if categories else []
    features = VectorAssembler(inputCols=[*(f"{c}_flags" for c in categories), *numbers], outputCol="features")
    model = Pipeline(stages=[*steps, features, LogisticRegression(regParam=shrink)]).fit(rows)
    return lambda new: model.transform(new).withColumn("score", vector_to_array("probability")[1])


REPORT = "decile int, n bigint, expected double, observed double, auc double, base_rate double"


def propensity_report(rows: DataFrame, when: str, known: str, categories: Sequence[str], numbers: Sequence[str]) -> DataFrame:
    """How a model's probabilities compare with what happened, for tenths of the latest rows by probability.

    Returns decile (1 has the least likely rows), n, expected (mean probability), observed (share with label 1), and, alike in all
    rows, auc (chance that a row with label 1 has the higher probability) and base_rate (observed share before the latest
    rows).  Without both labels to learn from there are no rows.
    """
    # Empty text counts as NULL, since Spark's encoders take no empty names.
    rows = rows.select(*(F.nullif(c, F.lit("")).alias(c) for c in categories), *(F.col(c).cast("double").alias(c) for c in numbers), F.col("label").cast("double").alias("label"), when, known).checkpoint()
    parts = time_parts(rows, when, known)
    if parts is None or not all(map(_can_learn, parts)):
        return rows.sparkSession.createDataFrame([], REPORT)
    fit, calibrate, latest = parts
    score = fitted(fit, categories, numbers, SHRINK)
    steps = IsotonicRegression(featuresCol="score", predictionCol="calibrated").fit(score(calibrate).select("score", "label"))
    judged = steps.transform(score(latest).select("score", "label"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(judged)
    base_rate = fit.agg(F.avg("label")).first()[0]
    # Bounds of the tenths rather than an ordering of all rows, which would take place in one task.
    bounds = judged.select(F.percentile_approx("score", [i / DECILES for i in range(1, DECILES)], 10_000)).first()[0]
    decile = sum((F.col("score") > b).cast("int") for b in bounds) + 1
    return (judged.groupBy(decile.alias("decile")).agg(F.count("*").alias("n"), F.avg("calibrated").alias("expected"), F.avg("label").alias("observed"))
            .withColumns({"auc": F.lit(auc), "base_rate": F.lit(base_rate)}))


def retention_rows(users: DataFrame, properties: DataFrame, instances: DataFrame, day: int = 7) -> DataFrame:
    """New players with what was known at the end of their first day, and whether they play on day `day`.

    Players too recent to tell are left out."""
    who = ["user_id", "game"]
    first = users.select(*who, "acquisition_date", "first_channel", "first_entry_point", "first_country_code", "first_app_version")
    sessions = properties.select(F.col("first_user_id").alias("user_id"), F.col("first_game").alias("game"), "acquisition_date",
                                 "play_session_id", "first_purchase_time", "ab_test")
    that_day = utc_date("first_purchase_time") == F.col("acquisition_date")
    played = sessions.groupBy(*who, "acquisition_date").agg(
        F.count_distinct("play_session_id").alias("sessions"), F.max(F.coalesce(that_day, F.lit(False)).cast("int")).alias("bought"),
        F.max(F.col("ab_test").isNotNull().cast("int")).alias("in_test"))
    social = instances.groupBy(*who, F.col("date").alias("acquisition_date")).agg(F.count_distinct("social_session_id").alias("social_sessions"))
    back = active_days(properties).select(*who, F.date_sub("active_date", day).alias("acquisition_date"), F.lit(1).alias("label")).distinct()
    known = F.date_add("acquisition_date", day)
    rows = first
    for more in (played, social, back):
        rows = join_null_safe(rows, more, [*who, "acquisition_date"], "left")
    return (rows.fillna(0, ["sessions", "bought", "in_test", "social_sessions", "label"]).withColumn("known", known)
            .filter(F.col("known") <= last_activity_date(properties)))


def retention_propensity(users: DataFrame, properties: DataFrame, instances: DataFrame, day: int = 7) -> DataFrame:
    """Whether new players return on day `day`, learned from their first session and first day; see ``propensity_report``."""
    return propensity_report(retention_rows(users, properties, instances, day), "acquisition_date", "known",
                             ["game", "first_channel", "first_entry_point", "first_country_code", "first_app_version"],
                             ["sessions", "bought", "in_test", "social_sessions"])


def purchase_propensity(properties: DataFrame) -> DataFrame:
    """Whether a play session ends in a purchase, learned from how it began; see ``propensity_report``."""
    rows = properties.dropDuplicates(["play_session_id"]).select(
        "*", F.col("first_purchase_time").isNotNull().cast("int").alias("label"), F.hour("acquisition_time").cast("string").alias("hour"),
        F.coalesce("entry_point_local_notification_open", F.lit(0)).alias("notified"), F.col("web_url").isNotNull().cast("int").alias("from_web"))
    return propensity_report(rows, "acquisition_date", "acquisition_date",
                             ["first_game", "first_channel", "first_entry_point", "first_app_version", "first_country_code", "ab_test", "ab_group", "hour"],
                             ["notified", "from_web"])


# ---- who created a social session ------------------------------------------------------------

SESSION = ["game", "social_session_id"]
CREATOR_SIGNS = ["is_first", "delay", "touches", "active_days", "kinds", "share", "behind", "participants"]


def participants(feed: DataFrame) -> DataFrame:
    """Each social session's participants, with signs of who created it: how long after the first one they came, and how much
    they took part in it."""
    own = social_events(feed).filter(F.col("user_id").isNotNull()).groupBy(*SESSION, "user_id").agg(
        F.min("time").alias("time"), F.count("*").alias("touches"), F.count_distinct(utc_date("time")).alias("active_days"),
        F.count_distinct("event").alias("kinds"))
    whole = own.groupBy(*SESSION).agg(F.min("time").alias("start"), F.sum("touches").alias("all_touches"),
                                    F.max("active_days").alias("most_days"), F.log1p(F.count("*")).alias("participants"))
    delay = F.unix_timestamp("time") - F.unix_timestamp("start")
    return own.join(whole, SESSION).select(
        *SESSION, "user_id", utc_date("start").alias("started"), (delay == 0).cast("int").alias("is_first"), F.log1p(delay).alias("delay"),
        F.log1p("touches").alias("touches"), F.log1p("active_days").alias("active_days"), "kinds",
        (F.log1p("most_days") - F.log1p("active_days")).alias("behind"),
        (F.col("touches") / F.col("all_touches")).alias("share"), "participants")


def named_creators(receipts: DataFrame) -> DataFrame:
    """The creator of each social session whose receipts name one user and no other."""
    return (receipts.filter(F.col("user_id").isNotNull()).groupBy(*SESSION)
            .agg(F.min("user_id").alias("creator"), F.max("user_id").alias("other")).filter("creator = other").drop("other"))


def _likeliest(score: str) -> Column:
    """The participant with the highest score; of equal ones, the one with the smallest id."""
    return F.min(F.struct((-F.col(score)).alias("s"), F.col("user_id").alias("u")))["u"]


def identified_creators(feed: DataFrame, receipts: DataFrame) -> DataFrame:
    """The most likely creator of every social session, learned from the sessions that have creation receipts.

    Returns game, social_session_id, creator, probability (among the participants), earliest (who touched it first), receipt (whom the
    receipts name, or NULL), unseen (whether the session began after those the model was fitted on) and people (how many took
    part).  Without receipts to learn from there are no rows.
    """
    people = participants(feed).join(named_creators(receipts), SESSION, "left").checkpoint()
    labelled = people.filter(F.col("creator").isNotNull()).withColumn("label", (F.col("user_id") == F.col("creator")).cast("double"))
    border = labelled.select(F.percentile(F.unix_date("started"), F.lit(CALIBRATE_FROM)).alias("q")).first().q
    if border is None or not _can_learn(early := labelled.filter(F.col("started") < (later := F.date_from_unix_date(F.lit(int(border)))))):
        return feed.sparkSession.createDataFrame([], "game string, social_session_id string, creator string, probability double, "
                                                     "earliest string, receipt string, unseen boolean, people bigint")
    scored = fitted(early, [], CREATOR_SIGNS)(people)
    return scored.groupBy(*SESSION).agg(
        _likeliest("score").alias("found"), (F.max("score") / F.sum("score")).alias("probability"),
        F.min(F.struct("delay", "user_id"))["user_id"].alias("earliest"), F.max("creator").alias("receipt"),
        F.max(F.col("started") >= later).alias("unseen"), F.count("*").alias("people")).withColumnRenamed("found", "creator")


def creator_identification(feed: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per game, how often the learned creator and the earliest participant are the one that receipts name, over sessions with
    several participants that began after those learned from."""
    judged = identified_creators(feed, receipts).filter("unseen AND receipt IS NOT NULL AND people > 1")
    return judged.groupBy("game").agg(
        F.count("*").alias("sessions"), F.avg((F.col("creator") == F.col("receipt")).cast("int")).alias("model_accuracy"),
        F.avg((F.col("earliest") == F.col("receipt")).cast("int")).alias("earliest_accuracy"))
