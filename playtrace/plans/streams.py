"""Streaming jobs over a folder of input tables.

Each job reads its inputs as file streams with declared schemas, processes all
available input (``availableNow``), restarts once from its checkpoint to show
that a restart adds nothing, and returns the maintained table.  Run the same
queries with a processing-time trigger to keep them running.
``max_files_per_trigger`` bounds how many new files one micro-batch takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playtrace import schemas
from playtrace.plans import models
from playtrace.plans.workspace import Warehouse
from playtrace.sources.feeds import ALL_ACTIVITY_TABLES
from playtrace.sources.tables import TablePaths, read_stored
from playtrace.streaming import maintain
from playtrace.streaming.sources import conformed_feed_stream, input_stream


def _run_twice(start) -> None:
    """Run a query to the end of its input, then restart it from its checkpoint."""
    for _ in range(2):
        q = start()
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))


def _setup(spark: SparkSession, source_dir: str, name: str) -> tuple[TablePaths, Warehouse]:
    return TablePaths.in_folder(source_dir), Warehouse.fresh(spark, name)


def streaming_feed_landing(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Land the five conformed feed readings, read as streams, exactly once."""
    paths, wh = _setup(spark, source_dir, "streaming_feed_landing")
    ckpt = wh.table("_checkpoints/feed_landing")
    _run_twice(lambda: maintain.land_conformed_feeds(conformed_feed_stream(spark, paths, max_files_per_trigger=max_files_per_trigger), wh.conformed, ckpt))
    return read_stored(spark, wh.conformed, schemas.CONFORMED_EVENTS)


def streaming_event_enrichment(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Enrich the live conformed event stream with stored session properties."""
    paths, wh = _setup(spark, source_dir, "streaming_event_enrichment")
    models.build_properties(spark, paths, wh)
    props = read_stored(spark, wh.properties, schemas.PLAY_SESSION_PROPERTIES)
    out, ckpt = wh.table("enriched_events"), wh.table("_checkpoints/enrichment")
    _run_twice(lambda: maintain.enrich_event_stream(conformed_feed_stream(spark, paths, max_files_per_trigger=max_files_per_trigger), props, out, ckpt))
    return read_stored(spark, out, schemas.ENRICHED_EVENTS)


def streaming_play_session_properties(spark: SparkSession, source_dir: str,
                                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Session properties kept current from the feed streams, revised by id."""
    paths, wh = _setup(spark, source_dir, "streaming_play_session_properties")
    ckpt = wh.table("_checkpoints/properties")
    _run_twice(lambda: maintain.maintain_play_session_properties(
        spark, conformed_feed_stream(spark, paths, max_files_per_trigger=max_files_per_trigger), wh.properties, wh.session_state, ckpt))
    return read_stored(spark, wh.properties, schemas.PLAY_SESSION_PROPERTIES)


def streaming_social_instances(spark: SparkSession, source_dir: str,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily social instances maintained from the social feed stream."""
    paths, wh = _setup(spark, source_dir, "streaming_social_instances")
    work, ckpt = wh.table("_work/instances"), wh.table("_checkpoints/instances")
    _run_twice(lambda: maintain.maintain_social_instances(
        spark, input_stream(spark, paths, "social_feed", max_files_per_trigger=max_files_per_trigger), wh.instances, work, ckpt))
    return read_stored(spark, wh.instances, schemas.SOCIAL_SESSION_INSTANCES)


def streaming_daily_active_users(spark: SparkSession, source_dir: str,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Running exact distinct users per day and game from all six feed streams."""
    paths, wh = _setup(spark, source_dir, "streaming_daily_active_users")
    table, landing, ckpt = wh.table("daily_active_users"), wh.table("_landing/active"), wh.table("_checkpoints/dau")
    _run_twice(lambda: maintain.maintain_daily_active_users(
        spark, maintain.activity_stream({t: input_stream(spark, paths, t, max_files_per_trigger=max_files_per_trigger)
                                  for t in ALL_ACTIVITY_TABLES}),
        table, landing, ckpt))
    return read_stored(spark, table, maintain.DAU_SCHEMA)


def streaming_social_metrics(spark: SparkSession, source_dir: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """The social chain maintained from the play and social feed streams, with
    campaign labels as a static table; returns the metrics table."""
    from playtrace.sources.tables import read_input
    from playtrace.streaming.social_metrics import SocialChain, maintain_social_metrics, tagged_stream
    paths, wh = _setup(spark, source_dir, "streaming_social_metrics")
    chain, ckpt = SocialChain(wh.table("chain")), wh.table("_checkpoints/social_metrics")
    labels = read_input(spark, paths, "campaign_users")

    def start():
        stream = tagged_stream(conformed_feed_stream(spark, paths, max_files_per_trigger=max_files_per_trigger),
                               input_stream(spark, paths, "social_feed", max_files_per_trigger=max_files_per_trigger))
        return maintain_social_metrics(spark, stream, labels, chain, ckpt)
    _run_twice(start)
    return read_stored(spark, chain.metrics, schemas.SOCIAL_SESSION_METRICS)
