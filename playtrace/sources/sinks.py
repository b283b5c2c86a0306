"""Writing date-partitioned Parquet tables.

Four ways to write cover the stored models:

* ``write_full``           replace the whole table;
* ``overwrite_partitions`` replace an explicit list of date partitions, clear the
  listed dates that produced no rows, and add rows that fall outside the list
  unless an identical row is already stored;
* ``append_rows``          add rows;
* ``upsert_by_key``        replace stored rows by key and insert new keys.

Replacements go through Spark's dynamic partition overwrite, which deletes each
partition before it moves the new one into place.  A run that stops in between
is put right by running it again: ``overwrite_partitions`` works its rows out
anew, and ``replace_groups``, whose rows come from the table itself, leaves a
staged copy that ``finish_replacements`` puts in place.  Appends put every row
of one ``keep_together`` group in the same file, and each file is committed
whole, so a group is stored completely or not at all.

``settled`` keeps what a run decided from tables that it is about to change, so
that a second attempt decides the same.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from playtrace.functions.joins import possible_matches
from playtrace.sources.tables import file_system, path_exists, read_note, read_stored, read_table, write_note


def table_layout(df: DataFrame, partition_col: str, cluster_by: Sequence[str] = ()) -> DataFrame:
    """Layout for a whole-table write: rebalance on the partition column, then
    sort within each task by the partition and cluster columns.

    Rebalancing hashes each date to one task, and adaptive execution coalesces
    small dates and splits an oversized one into tasks of the advisory size, so
    files stay few and large while a huge day or a hot (game, country) slice
    never lands in a single task.  Unlike range partitioning it needs no
    sampling pass over the input.
    """
    return df.hint("rebalance", partition_col).sortWithinPartitions(partition_col, *cluster_by)


def hash_layout(df: DataFrame, partition_col: str, cluster_by: Sequence[str] = (),
                keep_together: Sequence[str] | None = None) -> DataFrame:
    """Layout for a write of a few dates: hash-partition (no sampling pass), then
    sort within each task by the partition and cluster columns.

    With ``keep_together`` the hash key is the partition column plus those
    columns, so each group's rows share one file; otherwise a row hash spreads
    any hot slice evenly over all tasks.  The task count is left to adaptive
    execution, which coalesces a small daily batch into few files instead of
    one per configured shuffle partition.
    """
    order = [partition_col, *cluster_by]
    if keep_together:
        key = [F.col(partition_col), *[F.col(c) for c in keep_together]]
    else:
        key = [F.col(partition_col), F.xxhash64(*[F.col(c) for c in df.columns])]
    return df.repartition(*key).sortWithinPartitions(*order)


def write_full(df: DataFrame, location: str, partition_col: str, schema: T.StructType,
               cluster_by: Sequence[str] = ()) -> None:
    """Replace the whole table at ``location`` with ``df``, partitioned by date."""
    out = df.select(*schema.fieldNames())
    table_layout(out, partition_col, cluster_by).write.partitionBy(partition_col).mode("overwrite").parquet(location)


def append_rows(df: DataFrame, location: str, partition_col: str, schema: T.StructType,
                cluster_by: Sequence[str] = (), keep_together: Sequence[str] | None = None) -> None:
    """Add ``df``'s rows to the table; rows of one ``keep_together`` group share a file."""
    out = df.select(*schema.fieldNames())
    (hash_layout(out, partition_col, cluster_by, keep_together)
        .write.partitionBy(partition_col).mode("append").parquet(location))


def _replace(df: DataFrame, location: str, partition_col: str, cluster_by: Sequence[str]) -> None:
    """Replace the partitions that ``df`` has rows for.  Its rows must be laid out for a write; they are only sorted here."""
    (df.sortWithinPartitions(partition_col, *cluster_by).write.partitionBy(partition_col).mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").parquet(location))


def _clear_partitions(spark: SparkSession, location: str, partition_col: str, schema: T.StructType,
                      dates: Sequence[dt.date]) -> None:
    """Overwrite each listed, existing partition with no rows, so it reads as empty."""
    data_schema = T.StructType([f for f in schema.fields if f.name != partition_col])
    empty = spark.createDataFrame([], data_schema)
    for d in dates:
        part = f"{location.rstrip('/')}/{partition_col}={d.isoformat()}"
        if path_exists(spark, part):
            empty.write.mode("overwrite").parquet(part)


def _null_safe_anti(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> DataFrame:
    cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])
    return left.join(right, cond, "left_anti")


def _dates(df: DataFrame, col: str) -> set:
    return {r[0] for r in df.select(col).distinct().collect()}


def overwrite_partitions(spark: SparkSession, df: DataFrame, location: str, partition_col: str,
                         dates: Sequence[dt.date], schema: T.StructType,
                         cluster_by: Sequence[str] = ()) -> None:
    """Replace the listed date partitions with ``df``'s rows for those dates.

    Rows of ``df`` dated outside the list are added to their own partition unless
    an identical row is already stored there; other partitions are left as they
    are.  A listed date with no rows ends empty.  ``df`` is computed once
    (persisted) and must not read the partitions it replaces.
    """
    dates = sorted(set(dates))
    listed = F.col(partition_col).isin([F.lit(d) for d in dates])
    out = df.select(*schema.fieldNames()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        present = _dates(out, partition_col)
        in_list = present & set(dates)
        if in_list:
            _replace(hash_layout(out.filter(listed), partition_col, cluster_by), location, partition_col, cluster_by)
        _clear_partitions(spark, location, partition_col, schema, [d for d in dates if d not in in_list])
        elsewhere = present - set(dates)
        if elsewhere:
            stored = read_stored(spark, location, schema).filter(F.col(partition_col).isin([F.lit(d) for d in elsewhere]))
            strays = _null_safe_anti(out.filter(~listed).distinct(), stored, schema.fieldNames())
            append_rows(strays, location, partition_col, schema, cluster_by)
    finally:
        out.unpersist()


def new_keys_only(spark: SparkSession, df: DataFrame, location: str, key: Sequence[str],
                  schema: T.StructType) -> DataFrame:
    """Rows of ``df`` whose key is not stored at ``location`` yet.

    The stored keys are first narrowed to those the batch mentions, by hashes, so
    the anti join does not shuffle the table's whole key column against the batch.
    """
    key = list(key)
    if not path_exists(spark, location):
        return df
    stored_keys = read_stored(spark, location, schema).select(*key)
    known = possible_matches(stored_keys, df, key).distinct()
    return df.join(known, key, "left_anti")


def is_settled(spark: SparkSession, path: str) -> bool:
    """Whether an attempt has finished writing what ``settled`` keeps at ``path``."""
    return path_exists(spark, f"{path}.done")


def settled(spark: SparkSession, path: str, make: Callable[[], DataFrame]) -> DataFrame:
    """The rows of ``make()`` as the first finished attempt wrote them to ``path``; later attempts read them again."""
    if not is_settled(spark, path):
        make().write.mode("overwrite").parquet(path)
        write_note(spark, f"{path}.done")
    return spark.read.parquet(path)


def _staging_path(location: str) -> str:
    return f"{location.rstrip('/')}/_staging-{uuid.uuid4().hex}"


def _remove_own(spark: SparkSession, path: str) -> None:
    """Remove a staging file or folder this module created in the current call."""
    fs, p = file_system(spark, path)
    fs.delete(p, True)


@contextmanager
def staged(spark: SparkSession, df: DataFrame, location: str) -> Iterator[DataFrame]:
    """The rows of ``df``, written to a hidden folder inside the table at ``location`` while in use.

    Rows that come from a table must be held like this while the table changes: Spark works persisted ones out again."""
    path = _staging_path(location)
    df.write.parquet(path)
    try:
        yield read_table(spark, path, df.schema)
    finally:
        _remove_own(spark, path)


def _put_in_place(spark: SparkSession, content_path: str, location: str, partition_col: str, dates: Sequence[str],
                  cluster_by: Sequence[str]) -> None:
    """Give the listed partitions the staged rows; those without any end empty.

    The staged files have the layout of the table already, so their rows are not shuffled again."""
    content = spark.read.parquet(content_path)
    filled = _dates(content, partition_col)
    if filled:
        _replace(content, location, partition_col, cluster_by)
    empty = [d for d in map(dt.date.fromisoformat, dates) if d not in filled]
    _clear_partitions(spark, location, partition_col, content.schema, empty)


def finish_replacements(spark: SparkSession, *locations: str) -> None:
    """Complete the replacements that stopped runs left half done in these tables.

    Call it before a run reads or changes tables that ``replace_groups`` maintains, while no other run writes them.
    Staged folders of earlier runs stay where they are, noted as applied.
    """
    for location in locations:
        if not path_exists(spark, location):
            continue
        fs, folder = file_system(spark, location)
        names = {status.getPath().getName() for status in fs.listStatus(folder)}
        for name in sorted(n.removesuffix(".ready") for n in names if n.startswith("_staging-") and n.endswith(".ready")):
            if f"{name}.applied" not in names:
                staged = f"{location.rstrip('/')}/{name}"
                _put_in_place(spark, staged, location, **json.loads(read_note(spark, f"{staged}.ready")))
                write_note(spark, f"{staged}.applied")


def partitions_with(stored: DataFrame, keys: DataFrame, key: Sequence[str], partition_col: str) -> DataFrame:
    """The dates of the partitions of ``stored`` that hold a row with one of the keys, and seldom one more.

    Only dates and hashes of keys are compared, so that a large table's rows are not shuffled to find a few."""
    if partition_col in key:
        return keys.select(partition_col)
    return possible_matches(stored, keys, key).select(partition_col)


def replace_groups(spark: SparkSession, df: DataFrame, groups: DataFrame | None, location: str, key: Sequence[str],
                   partition_col: str, schema: T.StructType, cluster_by: Sequence[str] = ()) -> None:
    """Delete stored rows whose ``key`` (NULL matching NULL) is in ``groups``, or in ``df`` when None, and
    insert ``df``'s rows.

    Only partitions that hold a deleted row or receive a new row are rewritten.
    Their new content is first materialised in a hidden ``_staging-*`` folder
    inside the table (readers of the table skip it), since it is derived from
    the partitions being replaced.  If the run stops while partitions are being
    replaced, ``finish_replacements`` completes it from there.
    """
    key = list(key)
    finish_replacements(spark, location)
    out = df.select(*schema.fieldNames())
    if not path_exists(spark, location):
        table_layout(out, partition_col, cluster_by).write.partitionBy(partition_col).mode("overwrite").parquet(location)
        return
    stored = read_stored(spark, location, schema)
    staged_paths = [_staging_path(location)]
    out.write.mode("overwrite").parquet(staged_paths[0])
    new = read_table(spark, staged_paths[0], schema)
    if groups is None:
        keys = new.select(*key)
    else:
        staged_paths.append(_staging_path(location))
        groups.select(*key).distinct().write.mode("overwrite").parquet(staged_paths[1])
        keys = spark.read.parquet(staged_paths[1])
    touched = sorted(_dates(partitions_with(stored, keys, key, partition_col).union(new.select(partition_col)), partition_col))
    part = stored.filter(F.col(partition_col).isin([F.lit(d) for d in touched]))
    kept = _null_safe_anti(part, keys, key).select(*schema.fieldNames())
    content_path = _staging_path(location)
    # Each staged file holds few dates, so that the tasks that put them in place write few files.
    table_layout(kept.unionByName(new), partition_col, cluster_by).write.mode("overwrite").parquet(content_path)
    todo = {"partition_col": partition_col, "dates": [d.isoformat() for d in touched], "cluster_by": list(cluster_by)}
    write_note(spark, f"{content_path}.ready", json.dumps(todo))
    _put_in_place(spark, content_path, location, **todo)
    # The note goes first: without it, nobody applies the staged rows again.
    for path in (f"{content_path}.ready", content_path, *staged_paths):
        _remove_own(spark, path)


def upsert_by_key(spark: SparkSession, df: DataFrame, location: str, key: Sequence[str],
                  partition_col: str, schema: T.StructType, cluster_by: Sequence[str] = ()) -> None:
    """Replace stored rows whose key appears in ``df`` and insert new keys."""
    replace_groups(spark, df, None, location, key, partition_col, schema, cluster_by)
