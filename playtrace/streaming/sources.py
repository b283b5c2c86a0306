"""Reading the raw tables as file streams."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from playtrace import schemas
from playtrace.sources.feeds import STANDARD_READINGS, FeedReading, conform_feed, union_feeds
from playtrace.sources.tables import TablePaths


def _watch_path(spark: SparkSession, path: str) -> str:
    """A file stream watches a directory; a single file is watched through a
    one-file glob of its own name."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_watch_path(spark, path)).select(*schema.fieldNames())


def input_stream(spark: SparkSession, paths: TablePaths, name: str, **kw) -> DataFrame:
    return read_stream(spark, paths[name], schemas.INPUTS[name], **kw)


def conformed_feed_stream(spark: SparkSession, paths: TablePaths,
                          readings: Sequence[FeedReading] = STANDARD_READINGS, **kw) -> DataFrame:
    """The conformed, stacked play feeds as one stream, with each reading's floor."""
    parts = []
    for r in readings:
        raw = input_stream(spark, paths, r.table, **kw)
        if r.floor is not None:
            raw = raw.filter(F.col("date") >= F.lit(r.floor))
        parts.append(conform_feed(raw, r.renames))
    return union_feeds(parts)
