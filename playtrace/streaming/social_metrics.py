"""Stream maintenance of the whole social chain, ending in the social metrics.

The play feeds and the social feed arrive as one stream of tagged rows.  Each
micro-batch updates, in order and only for what it touched:

1. session properties of the play sessions it has rows for, then the
   acquisition dates of the (user, game) pairs those sessions name;
2. the earliest rows of its (feed date, game, session, user) groups and the
   instance days they fall on;
3. creators: a session's creators change only when the batch brings an
   instance at or before the stored creator time (earlier replaces, equal
   joins), or when a creator's acquisition date changed;
4. interactions and metrics, per (game, session, day) whose instances changed,
   and over all days of a session whose creators changed.

So a hot social session costs only its new days per batch, unless an earlier
touch really changes its creator.  Every write is by key from landed data.  What
a batch changes is worked out and stored before its first write, since a replay
would compare the changed tables with themselves and see no change.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from playtrace import schemas
from playtrace.functions import surrogate_key, utc_date
from playtrace.operators.play_sessions import (LIFECYCLE_EVENTS, lifecycle_events, play_session_properties,
                                                user_acquisition_dates)
from playtrace.operators.social import (SOCIAL_EVENTS, SOCIAL_HISTORY_START, earliest_rows, social_events,
                                        social_session_interactions, social_session_metrics)
from playtrace.sources.sinks import finish_replacements, overwrite_partitions, replace_groups, settled
from playtrace.streaming.maintain import _EARLIEST_SCHEMA, _GROUP, _land, _landed, _null_safe_semi, _start

SESSION = ["game", "social_session_id"]
SESSION_DAY = ["game", "social_session_id", "date"]
ACQ_SCHEMA = schemas.USER_ACQUISITION_DATES


def tagged_stream(play: DataFrame, social: DataFrame) -> DataFrame:
    """One stream of play rows (conformed) and social rows, tagged by ``_source``."""
    play_cols = schemas.CONFORMED_EVENTS.fieldNames()
    social_cols = schemas.SOCIAL_FEED.fieldNames()
    cols = play_cols + [c for c in social_cols if c not in play_cols]
    types = {f.name: f.dataType for f in schemas.CONFORMED_EVENTS.fields + schemas.SOCIAL_FEED.fields}

    def widen(df: DataFrame, tag: str) -> DataFrame:
        return df.select(F.lit(tag).alias("_source"),
                         *[(F.col(c) if c in df.columns else F.lit(None).cast(types[c])).alias(c) for c in cols])
    return widen(play, "play").unionByName(widen(social, "social"))


class SocialChain:
    """Locations of the tables the chain maintains, under one work folder."""

    def __init__(self, work: str):
        self.work = work
        self.landing = f"{work}/_landing/batches"
        self.social_landing = f"{work}/_landing/social"
        self.properties = f"{work}/play_session_properties"
        self.acquisitions = f"{work}/user_acquisition_dates"
        self.earliest = f"{work}/_earliest"
        self.instances = f"{work}/social_session_instances"
        self.creators = f"{work}/social_session_creators"
        self.interactions = f"{work}/social_session_interactions"
        self.metrics = f"{work}/social_session_metrics"

    def batch(self, batch_id: int, name: str) -> str:
        """Where a batch keeps what it found before it changed any table."""
        return f"{self.work}/_batches/{batch_id}/{name}"


def _dates(df: DataFrame, col: str) -> list:
    return sorted({r[0] for r in df.select(col).distinct().collect()})


def _isin(col: str, values) -> F.Column:
    return F.col(col).isin([F.lit(v) for v in values])


def _land_batch(ch: SocialChain, batch: DataFrame, batch_id: int) -> None:
    """Store the rows of a batch that any table of the chain depends on, in one pass, since each use of a batch reads its
    input again.  Play rows are looked up by session, so they aren't split by date."""
    rows = lifecycle_events(batch, [*LIFECYCLE_EVENTS, *SOCIAL_EVENTS])
    (rows.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("_source", "batch_id").parquet(ch.landing))


def _landed_rows(spark: SparkSession, ch: SocialChain, source: str, schema: StructType, batch_id: int | None = None) -> DataFrame:
    """Landed play or social rows, of one batch or of all."""
    partitions = [StructField("_source", StringType()), StructField("batch_id", LongType())]
    rows = spark.read.schema(StructType([*schema.fields, *partitions])).parquet(ch.landing).filter(F.col("_source") == source)
    return (rows if batch_id is None else rows.filter(F.col("batch_id") == batch_id)).select(*schema.fieldNames())


def _update_properties(spark: SparkSession, ch: SocialChain, batch_id: int) -> DataFrame:
    """Recompute the batch's play sessions; return the (user, game) pairs whose
    acquisition date changed."""
    mine = _landed_rows(spark, ch, "play", schemas.CONFORMED_EVENTS, batch_id)
    sessions = mine.select("play_session_id").distinct().checkpoint(eager=True)
    landed = _landed_rows(spark, ch, "play", schemas.CONFORMED_EVENTS)
    props_new = play_session_properties(_null_safe_semi(landed, sessions, ["play_session_id"])).checkpoint(eager=True)
    props_old = _null_safe_semi(_landed(spark, ch.properties, schemas.PLAY_SESSION_PROPERTIES),
                                sessions, ["play_session_id"])
    pairs = (props_old.unionByName(props_new).filter(F.col("first_user_id").isNotNull())
             .select(F.col("first_user_id").alias("user_id"), F.col("first_game").alias("game")).distinct())
    acq = _landed(spark, ch.acquisitions, ACQ_SCHEMA)
    same = pairs["user_id"].eqNullSafe(acq["user_id"]) & pairs["game"].eqNullSafe(acq["game"])
    before = settled(spark, ch.batch(batch_id, "acquisitions"), lambda: pairs.join(acq, same, "left").select(
        pairs["user_id"], pairs["game"], F.col("acquisition_date").alias("_before")))
    pairs = before.select("user_id", "game")
    replace_groups(spark, props_new, props_new.select("id"), ch.properties, ["id"], "acquisition_date",
                   schemas.PLAY_SESSION_PROPERTIES)
    props = _landed(spark, ch.properties, schemas.PLAY_SESSION_PROPERTIES)
    scoped = props.join(pairs, (props["first_user_id"] == pairs["user_id"])
                        & props["first_game"].eqNullSafe(pairs["game"]), "left_semi")
    acq_new = user_acquisition_dates(scoped).checkpoint(eager=True)
    replace_groups(spark, acq_new, pairs, ch.acquisitions, ["user_id", "game"], "acquisition_date", ACQ_SCHEMA)
    # Creators never match a NULL user or game, so an ordinary join will do.
    return (before.join(acq_new, ["user_id", "game"], "left")
            .filter(~F.col("_before").eqNullSafe(F.col("acquisition_date"))).select("user_id", "game").checkpoint(eager=True))


def _update_instances(spark: SparkSession, ch: SocialChain, social: DataFrame, batch_id: int):
    """Recompute the batch's instance groups; return (new instance rows of those
    groups, changed (game, session, day) keys)."""
    rows = social_events(social.filter(F.col("date") >= F.lit(SOCIAL_HISTORY_START)))
    _land(rows.select(*schemas.SOCIAL_FEED.fieldNames()), ch.social_landing, batch_id)
    mine = spark.read.parquet(ch.social_landing).filter(F.col("batch_id") == batch_id)
    groups = (mine.select(F.col("date").alias("src_date"), "game", "social_session_id", "user_id")
              .distinct().checkpoint(eager=True))
    src_dates = _dates(groups, "src_date")
    empty_keys = spark.createDataFrame([], "game string, social_session_id string, date date")
    if not src_dates:
        return spark.createDataFrame([], schemas.SOCIAL_SESSION_INSTANCES), empty_keys
    landed = (_landed(spark, ch.social_landing, schemas.SOCIAL_FEED).filter(_isin("date", src_dates))
              .withColumnRenamed("date", "src_date"))
    first = (earliest_rows(_null_safe_semi(landed, groups, _GROUP), _GROUP)
             .select("src_date", utc_date("time").alias("date"), "time", "user_id", "game", "country_code",
                     "social_session_id").distinct().checkpoint(eager=True))
    old = _null_safe_semi(_landed(spark, ch.earliest, _EARLIEST_SCHEMA), groups, _GROUP)
    keys = settled(spark, ch.batch(batch_id, "session-days"), lambda: old.select(*SESSION_DAY).unionByName(
        first.select(*SESSION_DAY)).distinct())
    days = _dates(keys, "date")
    replace_groups(spark, first, groups, ch.earliest, _GROUP, "date", _EARLIEST_SCHEMA)
    inst = (_landed(spark, ch.earliest, _EARLIEST_SCHEMA).filter(_isin("date", days)).drop("src_date").distinct())
    overwrite_partitions(spark, inst, ch.instances, "date", days, schemas.SOCIAL_SESSION_INSTANCES,
                         ("game", "country_code"))
    return first.drop("src_date").distinct(), keys


def _update_creators(spark: SparkSession, ch: SocialChain, added: DataFrame, changed_users: DataFrame) -> DataFrame:
    """Apply the creator rule to the sessions with new instance rows and re-attach
    acquisition dates for changed users; return the sessions whose creators changed."""
    cre_schema = schemas.SOCIAL_SESSION_CREATORS
    stored = _landed(spark, ch.creators, cre_schema)
    a = added.filter(F.col("date") >= F.lit(SOCIAL_HISTORY_START))
    a_min = a.groupBy(*SESSION).agg(F.min("time").alias("_a"))
    old_c = stored.join(a_min.select(*SESSION), SESSION, "left_semi")
    old_min = old_c.groupBy(*SESSION).agg(F.min("time").alias("_o"))
    cmp = a_min.join(old_min, SESSION, "left")
    gain = cmp.filter(F.col("_o").isNull() | (F.col("_a") <= F.col("_o")))
    from_new = (a.join(gain, SESSION).filter(F.col("time") == F.col("_a"))
                .select(*schemas.SOCIAL_SESSION_INSTANCES.fieldNames()))
    # Only rows of the earliest time: after a stop, creators that were replaced may still be there.
    keep_old = (old_c.join(gain.filter(F.col("_a") == F.col("_o")).select(*SESSION, F.col("_o").alias("time")),
                           [*SESSION, "time"], "left_semi")
                .select(*schemas.SOCIAL_SESSION_INSTANCES.fieldNames()))
    by_user = stored.join(changed_users, ["user_id", "game"], "left_semi").select(*SESSION).distinct()
    reattach = (stored.join(by_user, SESSION, "left_semi").join(gain.select(*SESSION), SESSION, "left_anti")
                .select(*schemas.SOCIAL_SESSION_INSTANCES.fieldNames()))
    touched = gain.select(*SESSION).unionByName(by_user).distinct().checkpoint(eager=True)
    rows = from_new.unionByName(keep_old).unionByName(reattach).distinct()
    acq = _landed(spark, ch.acquisitions, ACQ_SCHEMA).filter(F.col("user_id").isNotNull())
    new_c = (rows.withColumn("id", surrogate_key("user_id", "game", "social_session_id"))
             .join(acq, ["user_id", "game"], "left").select(*cre_schema.fieldNames())).checkpoint(eager=True)
    replace_groups(spark, new_c, touched, ch.creators, SESSION, "date", cre_schema)
    return touched


def _update_interactions_and_metrics(spark: SparkSession, ch: SocialChain, day_keys: DataFrame,
                                     sessions: DataFrame, labels: DataFrame) -> None:
    inter_schema = schemas.SOCIAL_SESSION_INTERACTIONS
    inst = _landed(spark, ch.instances, schemas.SOCIAL_SESSION_INSTANCES).filter(
        F.col("date") >= F.lit(SOCIAL_HISTORY_START))
    whole_days = (inst.join(sessions, SESSION, "left_semi").select(*SESSION_DAY)
                  .unionByName(_landed(spark, ch.interactions, inter_schema).join(sessions, SESSION, "left_semi")
                               .select("game", "social_session_id", F.col("date_interaction").alias("date"))))
    keys = day_keys.unionByName(whole_days).distinct().checkpoint(eager=True)
    scoped = inst.join(keys, SESSION_DAY, "left_semi")
    creators = _landed(spark, ch.creators, schemas.SOCIAL_SESSION_CREATORS).join(keys.select(*SESSION).distinct(),
                                                                                 SESSION, "left_semi")
    inter_new = social_session_interactions(scoped, creators).checkpoint(eager=True)
    ikeys = keys.withColumnRenamed("date", "date_interaction")
    replace_groups(spark, inter_new, ikeys, ch.interactions, ["game", "social_session_id", "date_interaction"],
                   "date_interaction", inter_schema, ("game", "country_code"))
    inter = _landed(spark, ch.interactions, inter_schema).join(ikeys, ["game", "social_session_id", "date_interaction"],
                                                               "left_semi")
    metrics = social_session_metrics(inter, labels).checkpoint(eager=True)
    replace_groups(spark, metrics, ikeys, ch.metrics, ["game", "social_session_id", "date_interaction"],
                   "date_interaction", schemas.SOCIAL_SESSION_METRICS, ("game", "country_code"))


def maintain_social_metrics(spark: SparkSession, stream: DataFrame, labels: DataFrame, ch: SocialChain,
                            checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the query that keeps the social chain current from a tagged stream."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        _land_batch(ch, batch, batch_id)
        finish_replacements(spark, ch.properties, ch.acquisitions, ch.earliest, ch.creators, ch.interactions, ch.metrics)
        social = _landed_rows(spark, ch, "social", schemas.SOCIAL_FEED, batch_id)
        changed_users = _update_properties(spark, ch, batch_id)
        added, day_keys = _update_instances(spark, ch, social, batch_id)
        sessions = _update_creators(spark, ch, added, changed_users)
        _update_interactions_and_metrics(spark, ch, day_keys, sessions, labels)

    return _start(stream, handle, checkpoint, available_now)


