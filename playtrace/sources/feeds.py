"""The five play-feed readings and their conformed, stacked form.

Each reading names a topic table, the inclusive history floor of a full build,
and the renames that bring it to the shared 17-column staging row.  The caller
supplies the list, so both the historical wiring (the third reading takes
topic 2 again) and the topic-3 wiring are just different lists.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from playtrace.functions import experiment_group, experiment_name, surrogate_key
from playtrace.sources.tables import TablePaths, read_input

HISTORY_START = dt.date(2020, 9, 10)
THIRD_FEED_START = dt.date(2022, 4, 1)


@dataclass(frozen=True)
class FeedReading:
    """One reading of one topic table."""

    table: str
    floor: dt.date | None = HISTORY_START
    renames: Mapping[str, str] = field(default_factory=dict)


# The historical wiring: the third reading reads topic 2 again, from its own floor.
STANDARD_READINGS: tuple[FeedReading, ...] = (
    FeedReading("topic1_events"),
    FeedReading("topic2_events"),
    FeedReading("topic2_events", THIRD_FEED_START, {"anonymous_user_id": "global_user_id"}),
    FeedReading("topic4_events"),
    FeedReading("topic5_events", renames={"facebook_entrypoint": "entry_point"}),
)

# The evident intent: the third reading takes its own topic.
TOPIC3_READINGS: tuple[FeedReading, ...] = (
    FeedReading("topic1_events"),
    FeedReading("topic2_events"),
    FeedReading("topic3_events", THIRD_FEED_START, {"anonymous_user_id": "global_user_id"}),
    FeedReading("topic4_events"),
    FeedReading("topic5_events", renames={"facebook_entrypoint": "entry_point"}),
)


@dataclass(frozen=True)
class DateScope:
    """Which partition dates a run scans.

    ``floors`` applies each reading's history floor; ``since`` and ``before``
    bound the scan (inclusive / exclusive); ``dates`` lists exact dates.  Every
    bound is a literal filter on the partition column, so it prunes partitions.
    """

    floors: bool = True
    since: dt.date | None = None
    before: dt.date | None = None
    dates: Sequence[dt.date] | None = None

    def apply(self, df: DataFrame, col: str = "date", floor: dt.date | None = None) -> DataFrame:
        c = F.col(col)
        if self.floors and floor is not None:
            df = df.filter(c >= F.lit(floor))
        if self.since is not None:
            df = df.filter(c >= F.lit(self.since))
        if self.before is not None:
            df = df.filter(c < F.lit(self.before))
        if self.dates is not None:
            df = df.filter(c.isin([F.lit(d) for d in self.dates]))
        return df


FULL_HISTORY = DateScope()


def conform_feed(df: DataFrame, renames: Mapping[str, str] | None = None) -> DataFrame:
    """Bring one feed to the 17-column staging row.

    Adds the session key ``id`` (MD5 of play session and channel), casts
    ``user_id`` to text and derives the row's own experiment name and group.
    """
    for src, dst in (renames or {}).items():
        if dst in df.columns:
            df = df.drop(dst)
        df = df.withColumnRenamed(src, dst)
    event = F.col("event")
    cols: list[Column] = [
        surrogate_key("play_session_id", "channel").alias("id"),
        F.col("date"), F.col("time"), F.col("global_user_id"),
        F.col("user_id").cast("string").alias("user_id"),
        F.col("country_code"), F.col("country_name"), F.col("play_session_id"), F.col("channel"),
        F.col("game"), F.col("app_version"), F.col("app_build"), event, F.col("web_url"),
        F.col("entry_point"),
        experiment_name(event).alias("ab_test"),
        experiment_group(F.col("_params"), event).alias("ab_group"),
    ]
    return df.select(*cols)


def union_feeds(dfs: Sequence[DataFrame]) -> DataFrame:
    """Stack conformed feeds as a bag (UNION ALL): duplicates are kept."""
    return reduce(DataFrame.unionByName, dfs)


def conformed_feeds(spark: SparkSession, paths: TablePaths,
                    readings: Sequence[FeedReading] = STANDARD_READINGS,
                    scope: DateScope = FULL_HISTORY) -> DataFrame:
    """Read every feed with its declared schema, apply its dates, conform and stack."""
    parts = []
    for r in readings:
        raw = scope.apply(read_input(spark, paths, r.table), "date", r.floor)
        parts.append(conform_feed(raw, r.renames))
    return union_feeds(parts)


PLAY_TABLES = ("topic1_events", "topic2_events", "topic3_events", "topic4_events", "topic5_events")
ALL_ACTIVITY_TABLES = PLAY_TABLES + ("social_feed",)
