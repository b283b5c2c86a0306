"""Stream-maintained tables.

Session properties are merged into a stored state, batch by batch.  The other
queries land every micro-batch in a landing table first, under a
``batch_id`` partition written with dynamic overwrite, so a batch replayed after
a failure replaces its own landing instead of adding to it.  The derived table
is then recomputed only for the keys the batch touched, from all landed rows of
those keys, and written by key.  What a batch finds in the tables before it
changes them, such as the days whose rows move, is kept under its ``batch_id``
first, so a replayed batch works on the same and ends with the same table.  No
row is ever dropped as late: there is no watermark.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from playtrace import schemas
from playtrace.functions import utc_date
from playtrace.operators.session_state import merge_into_state, session_state
from playtrace.operators.social import SOCIAL_HISTORY_START, earliest_rows, social_events
from playtrace.operators.users import enriched_events
from playtrace.sources.sinks import finish_replacements, overwrite_partitions, replace_groups, settled, table_layout
from playtrace.sources.tables import path_exists


def _land(batch: DataFrame, location: str, batch_id: int, partition_col: str = "date") -> None:
    (table_layout(batch.withColumn("batch_id", F.lit(batch_id)), partition_col).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy(partition_col, "batch_id").parquet(location))


def _landed(spark: SparkSession, location: str, schema) -> DataFrame:
    if not path_exists(spark, location):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(location).select(*schema.fieldNames())


def _null_safe_semi(df: DataFrame, keys_df: DataFrame, keys: list[str]) -> DataFrame:
    cond = reduce(lambda a, b: a & b, [df[k].eqNullSafe(keys_df[k]) for k in keys])
    return df.join(keys_df, cond, "left_semi")


def _start(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
           available_now: bool = True) -> StreamingQuery:
    w = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


# ---- landing and enrichment: plain file sinks (exactly once through the sink log) ----------

def land_conformed_feeds(stream: DataFrame, location: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Append the conformed feed stream to the staging table, partitioned by date."""
    w = (stream.writeStream.format("parquet").partitionBy("date").option("checkpointLocation", checkpoint)
         .outputMode("append"))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start(location)


def enrich_event_stream(stream: DataFrame, properties: DataFrame, location: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Stream-static left join of live events to stored session properties."""
    return land_conformed_feeds(enriched_events(stream, properties), location, checkpoint, available_now)


# ---- play-session properties ------------------------------------------------------------

def maintain_play_session_properties(spark: SparkSession, stream: DataFrame, table: str, state: str,
                                     checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep session properties current.  A batch is merged into the stored state of its sessions, so its cost doesn't
    grow with the events before it, and a replayed batch changes nothing."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_into_state(spark, session_state(batch), state, table)

    return _start(stream, handle, checkpoint, available_now)


# ---- social instances -------------------------------------------------------------------

_GROUP = ["src_date", "game", "social_session_id", "user_id"]
_EARLIEST_SCHEMA = schemas._struct(
    ("src_date", schemas.D), ("date", schemas.D), ("time", schemas.TS), ("user_id", schemas.S), ("game", schemas.S),
    ("country_code", schemas.S), ("social_session_id", schemas.S))


def maintain_social_instances(spark: SparkSession, stream: DataFrame, table: str, work: str, checkpoint: str,
                              available_now: bool = True) -> StreamingQuery:
    """Keep the social instances table equal to its batch build.

    The earliest rows of each (feed date, game, session, user) group are kept
    in an intermediate table partitioned by the touch's UTC day; a batch
    recomputes only its own groups (from landed rows of those feed dates) and
    then rewrites the instance partitions of the days those groups touch, as the
    distinct projection of the intermediate rows of those days.
    """
    landing, earliest_t = f"{work}/landing", f"{work}/earliest"
    land_schema = schemas.SOCIAL_FEED

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = social_events(batch.filter(F.col("date") >= F.lit(SOCIAL_HISTORY_START)))
        _land(rows.select(*land_schema.fieldNames()), landing, batch_id)
        mine = spark.read.parquet(landing).filter(F.col("batch_id") == batch_id)
        groups = mine.select(F.col("date").alias("src_date"), "game", "social_session_id", "user_id").distinct()
        dates = sorted({r[0] for r in groups.select("src_date").distinct().collect()})
        if not dates:
            return
        landed = _landed(spark, landing, land_schema).filter(F.col("date").isin([F.lit(d) for d in dates]))
        landed = landed.withColumnRenamed("date", "src_date")
        scoped = _null_safe_semi(landed, groups, _GROUP)
        first = earliest_rows(scoped, _GROUP).select(
            "src_date", utc_date("time").alias("date"), "time", "user_id", "game", "country_code",
            "social_session_id").distinct()
        finish_replacements(spark, earliest_t)
        touched = settled(spark, f"{work}/batches/{batch_id}/days", lambda: _null_safe_semi(
            _landed(spark, earliest_t, _EARLIEST_SCHEMA), groups, _GROUP).select("date").union(first.select("date")).distinct())
        days = sorted({r[0] for r in touched.distinct().collect()})
        replace_groups(spark, first, groups, earliest_t, _GROUP, "date", _EARLIEST_SCHEMA)
        inst = (_landed(spark, earliest_t, _EARLIEST_SCHEMA).filter(F.col("date").isin([F.lit(d) for d in days]))
                .drop("src_date").distinct())
        overwrite_partitions(spark, inst, table, "date", days, schemas.SOCIAL_SESSION_INSTANCES,
                             ("game", "country_code"))

    return _start(stream, handle, checkpoint, available_now)


# ---- daily active users -------------------------------------------------------------------

_ACTIVE_SCHEMA = schemas._struct(("date", schemas.D), ("game", schemas.S), ("user_id", schemas.S))
DAU_SCHEMA = schemas._struct(("date", schemas.D), ("game", schemas.S), ("active_users", schemas.L))


def maintain_daily_active_users(spark: SparkSession, stream: DataFrame, table: str, landing: str,
                                checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Exact running distinct users per UTC day and game: a batch lands its
    distinct (day, game, user) triples and recounts only the (day, game) pairs
    it touched."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        active = (batch.filter(F.col("user_id").isNotNull())
                  .select(utc_date("time").alias("date"), "game", F.col("user_id").cast("string")).distinct())
        _land(active, landing, batch_id)
        mine = spark.read.parquet(landing).filter(F.col("batch_id") == batch_id)
        touched = mine.select("date", "game").distinct()
        dates = sorted({r[0] for r in touched.select("date").distinct().collect()})
        if not dates:
            return
        landed = _landed(spark, landing, _ACTIVE_SCHEMA).filter(F.col("date").isin([F.lit(d) for d in dates]))
        counts = (_null_safe_semi(landed, touched, ["date", "game"]).groupBy("date", "game")
                  .agg(F.count_distinct("user_id").cast("bigint").alias("active_users")))
        replace_groups(spark, counts, touched, table, ["date", "game"], "date", DAU_SCHEMA)

    return _start(stream, handle, checkpoint, available_now)


def activity_stream(streams: dict[str, DataFrame]) -> DataFrame:
    parts = [s.select("time", "game", F.col("user_id").cast("string").alias("user_id")) for s in streams.values()]
    return reduce(DataFrame.unionByName, parts)
