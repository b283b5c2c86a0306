"""Locating and reading tables.

Inputs are addressed through ``TablePaths``, a name -> location map the caller
supplies; nothing here knows where data lives.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from playtrace import schemas


@dataclass(frozen=True)
class TablePaths:
    """Where each named input table lives."""

    paths: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def in_folder(cls, folder: str, names=tuple(schemas.INPUTS)) -> "TablePaths":
        """One ``<name>.parquet`` file or directory per table inside ``folder``."""
        base = folder.rstrip("/")
        return cls({n: f"{base}/{n}.parquet" for n in names})

    def __getitem__(self, name: str) -> str:
        return self.paths[name]


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Scan a Parquet table with a declared schema, columns in schema order.

    Works for a single file and for a ``date=...`` partitioned directory; date
    filters on the partition column then prune directories.
    """
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_input(spark: SparkSession, paths: TablePaths, name: str) -> DataFrame:
    """Scan one of the named raw inputs with its declared schema."""
    return read_table(spark, paths[name], schemas.INPUTS[name])


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path as it takes it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return fs.exists(p)


def write_note(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small file in one go."""
    fs, p = file_system(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode()))
    out.close()


def read_note(spark: SparkSession, path: str) -> str:
    fs, p = file_system(spark, path)
    stream = fs.open(p)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_stored(spark: SparkSession, location: str, schema: T.StructType) -> DataFrame:
    """Read a table this library stored; an absent table reads as empty with its schema.

    The schema is always passed because an empty table cannot infer one and the
    partition column would otherwise move to the end.
    """
    if not path_exists(spark, location):
        return spark.createDataFrame([], schema)
    return read_table(spark, location, schema)
