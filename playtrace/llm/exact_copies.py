"""Exact duplicates, found through an extendible-hash index in shared files.

Texts are equal when they are the same bytes once each run of white space is one space.  Every distinct text has one
index entry, so a text copied a billion times costs one row a task.  The index directory starts with one bucket and
doubles until no bucket holds more than its capacity; each bucket is a range of hash values, and one task owns and
writes the entries of a range.  Entries whose hashes collide are chained, told apart by their bytes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, functions as F

from playtrace.llm.tables import GAP, stored

#: Hash bits that the directory can tell apart: it has 2**12 cells at most, whatever the input.
DIRECTORY_BITS = 12


def normalised_text(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), GAP, " ")


def _cell(key: Column) -> Column:
    """The top DIRECTORY_BITS bits of a hash."""
    return F.shiftrightunsigned(key, 64 - DIRECTORY_BITS).cast("int")


def split_buckets(cells: dict[int, int], capacity: int) -> list[int]:
    """First cell of the bucket of each cell.

    The directory doubles, and each bucket over capacity splits in two by the next bit, until all fit or the bits
    are used up.
    """
    size = 1 << DIRECTORY_BITS
    owner = [0] * size
    overfull = [(0, size)] if sum(cells.values()) > capacity else []
    while overfull:
        halves = [half for start, width in overfull if width > 1
                  for half in ((start, width // 2), (start + width // 2, width // 2))]
        for start, width in halves:
            owner[start:start + width] = [start] * width
        overfull = [(s, w) for s, w in halves if sum(cells.get(c, 0) for c in range(s, s + w)) > capacity]
    return owner


def _bucket(key: Column, directory: list[int]) -> Column:
    return F.element_at(F.from_json(F.lit(str(directory)), "array<int>"), _cell(key) + 1)


@dataclass(frozen=True)
class TextIndex:
    """Stored entries, one per distinct text, and the directory that leads to their buckets."""

    #: bucket, key, chained (whether other texts have the same key), text_sha256, keep_id and group_size.
    entries: DataFrame
    #: Keys of several texts, as one column.
    chained_keys: DataFrame
    directory: list[int]


def _distinct_texts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("key", "text").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")).withColumn(
        "text_sha256", F.sha2("text", 256))


def text_index(rows: DataFrame, capacity: int) -> TextIndex:
    """Index the distinct texts of rows with doc_id, text and key, each bucket in one task's files."""
    texts = stored(_distinct_texts(rows).drop("text"), "texts")
    cells = {r["cell"]: r["n"] for r in texts.groupBy(_cell(F.col("key")).alias("cell")).agg(F.count("*").alias("n")).collect()}
    directory = split_buckets(cells, capacity)
    chain = Window.partitionBy("bucket", "key")
    entries = stored(texts.withColumn("bucket", _bucket(F.col("key"), directory)).repartitionByRange("bucket")
                     .withColumn("chained", F.count("*").over(chain) > 1), "text-index")
    # There are hardly any, so Spark knows from the stored table that it can broadcast them.
    return TextIndex(entries, stored(entries.filter("chained").select("key").distinct(), "chained-keys"), directory)


def exact_copies(documents: DataFrame, capacity: int = 1_000_000, key: Column | None = None) -> DataFrame:
    """Each document with the one that stands for its text.

    Takes doc_id and text, ignoring other columns.  Returns a row per input row: doc_id, keep_id (the smallest doc_id
    with an equal text), group_size, kept and text_sha256.  A NULL text counts as empty.  Rows that repeat the
    smallest doc_id all stay; a NULL doc_id never does unless all of its group are NULL.  `key` is the hash of the
    normalised column `text`; any whole number gives the same result.

    A document's key leads through the directory to its bucket and there to its entry.  Only where several texts share the key
    are the texts themselves compared.
    """
    key = F.xxhash64("text") if key is None else key
    rows = documents.select("doc_id", normalised_text(F.col("text")).alias("text")).withColumn("key", key)
    index = text_index(rows, capacity)
    alone = rows.select("doc_id", "key", _bucket(F.col("key"), index.directory).alias("bucket")).join(index.entries.filter("NOT chained"), ["bucket", "key"])
    chained = rows.join(index.chained_keys, "key", "left_semi")
    compared = chained.select("doc_id", "key", "text").join(_distinct_texts(chained), ["key", "text"])
    columns = ["doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"]
    return alone.select(*columns).unionByName(compared.select(*columns))


def without_copies(documents: DataFrame) -> DataFrame:
    """The documents that stay, with their columns unchanged."""
    digest = F.sha2(normalised_text(documents["text"]), 256)
    copies = exact_copies(documents).filter(~F.col("kept")).select(
        F.col("doc_id").alias("_copy"), F.col("text_sha256").alias("_digest")).distinct()
    return documents.join(copies, documents["doc_id"].eqNullSafe(F.col("_copy")) & (digest == F.col("_digest")), "left_anti")


def exact_copies_of_folder(spark, folder: str) -> DataFrame:
    """Exact duplicates among the `documents` table of a folder."""
    return exact_copies(spark.read.parquet(f"{folder}/documents.parquet"))
