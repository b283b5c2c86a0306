"""Joining documents whose sets of word n-grams are alike, and grouping what the join links.

A document's shingles are its five-word windows, ignoring the case of A-Z; documents with equal sets count as one.  Two
steps find all pairs of a Jaccard similarity of 3/4 or more:

1.  Lists by position.  Each set is put in order of hash, and an index list holds the sets that have the same shingles in a
    row among their first 96.  So a set skips all lists but those where it agrees with another on neighbours.  In two
    alike sets, three quarters of the shingles are common, so such a run is missing with a chance of about 10**-12 for
    large sets and never for small ones.  Sets that share lists, also through others, make a cluster.
2.  Within a cluster, an inverted index counts the shingles that a set shares with every other.  The counts of a set that
    is much like the cluster's most typical one are derived from that one's counts, by the lists of the shingles in which the
    two differ; the long lists of what they share are skipped.

The second step is exact.  A large cluster is cut in blocks, and each pair of blocks is a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from playtrace.llm.tables import stored
from playtrace.llm.words import TextBlock, mix, span_hashes, text_blocks, window_hashes, window_starts
from playtrace.operators.components import connected_components

SHINGLE = 5
FIRST = 96
RUN = 3
#: Sets of up to this size need shorter runs, for they may differ within every run of RUN.
SMALL = 8
#: Shingles in a block of a cluster, about: what a task holds, twice.
BLOCK_SHINGLES = 1_500_000


def shingle_sets(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """All texts' distinct shingles, by text and hash, and where each text's begin.  A shorter text is one shingle."""
    hashes, bounds = block.hashes(fold_case=True), block.word_bounds
    at = np.flatnonzero(window_starts(bounds, SHINGLE)[:max(0, len(hashes) - SHINGLE + 1)])
    words = np.diff(bounds)
    short = np.flatnonzero((words > 0) & (words < SHINGLE))
    text = np.concatenate((np.searchsorted(bounds, at, "right") - 1, short))
    shingles = np.concatenate((window_hashes(hashes, SHINGLE)[at], span_hashes(hashes, bounds[short], bounds[short + 1])))
    order = np.lexsort((shingles, text))
    text, shingles = text[order], shingles[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (shingles[1:] != shingles[:-1])
    return shingles[new], np.searchsorted(text[new], np.arange(len(bounds)))


def _runs(first: np.ndarray, size: int) -> np.ndarray:
    at = np.arange(max(0, len(first) - size + 1))
    return span_hashes(first, at, at + size) ^ np.uint64(size)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, identity and index lists of each document's set."""
    for batch in batches:
        for part, block in text_blocks(batch):
            shingles, bounds = shingle_sets(block)
            size = np.diff(bounds)
            total = np.append(np.uint64(0), np.cumsum(mix(shingles), dtype=np.uint64))
            lists = []
            for a, b in zip(bounds[:-1], bounds[1:]):
                first = shingles[a:min(b, a + FIRST)]
                runs = _runs(first, RUN)
                lists.append((np.concatenate((runs, _runs(first, 2))) if b - a <= SMALL else runs).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(size, pa.int64()), pa.array((total[bounds[1:]] - total[bounds[:-1]]).view(np.int64)),
                 pa.array((shingles[np.minimum(bounds[:-1], len(shingles) - 1)] if len(shingles) else np.zeros(len(size), np.uint64)).view(np.int64)),
                 pa.array(lists, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "total", "least", "lists"])


class _Cluster:
    """The sets of some documents of one cluster, with an inverted index of their shingles."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        shingles = np.concatenate(sets)
        order = np.argsort(shingles, kind="stable")
        self.owner = owner[order]
        self.keys, self.first, counts = np.unique(shingles[order], return_index=True, return_counts=True)
        self.last = self.first + counts
        ids = np.empty(len(order), np.int64)
        ids[order] = np.repeat(np.arange(len(self.keys)), counts)
        self.sets = np.split(ids, np.cumsum(self.sizes)[:-1])
        typical = np.add.reduceat(counts[ids], np.cumsum(self.sizes) - self.sizes) / self.sizes
        self.centre = self.sets[int(np.argmax(typical))]
        self.in_centre = np.zeros(len(self.keys), bool)
        self.in_centre[self.centre] = True
        self.centre_shared = self._count(self.centre)

    def _count(self, ids: np.ndarray) -> np.ndarray:
        """How many of these shingles each set has, by their index lists."""
        length = self.last[ids] - self.first[ids]
        at = np.repeat(self.first[ids] - np.cumsum(length) + length, length) + np.arange(length.sum())
        return np.bincount(self.owner[at], minlength=len(self.sizes))

    def shared(self, i: int) -> np.ndarray:
        """Shingles that set i shares with every set."""
        own = self.sets[i]
        common = self.in_centre[own]
        if 2 * common.sum() <= len(self.centre):
            return self._count(own)
        self.in_centre[own[common]] = False
        missing = self.centre[self.in_centre[self.centre]]
        self.in_centre[own[common]] = True
        return self.centre_shared - self._count(missing) + self._count(own[~common])


def _links(ids: np.ndarray, second: np.ndarray, sets: list[np.ndarray], across: bool) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Links of each set in the first block, or only those into the second: counts of both ends, and a spanning link.

    Yields, for each set with links, its id, the least linked id or its own, and the numbers of links.
    """
    cluster = _Cluster(sets)
    for i in np.flatnonzero(~second) if across else range(len(ids)):
        shared = cluster.shared(i)
        linked = 7 * shared >= 3 * (cluster.sizes[i] + cluster.sizes)  # shared / (a + b - shared) >= 3/4
        linked[i] = False
        if across:
            linked &= second
        yield i, np.flatnonzero(linked)


def _spanning(groups: Iterator[tuple[list, list[bool], list[np.ndarray], bool]]) -> Iterator[pa.RecordBatch]:
    """Per document and task: its number of links there, and a document of the group that links make there."""
    for ids, second, sets, across in groups:
        group, count = np.arange(len(ids)), np.zeros(len(ids), np.int64)
        for i, linked in _links(np.arange(len(ids)), np.array(second), sets, across):
            if not len(linked):
                continue
            count[i] += len(linked)
            if across:
                count[linked] += 1
            roots = np.unique(group[np.append(linked, i)])
            if len(roots) > 1:
                group[np.isin(group, roots)] = roots[0]
        found = np.flatnonzero(count)
        ids = pa.array(ids)
        yield pa.RecordBatch.from_arrays([ids.take(pa.array(found)), ids.take(pa.array(group[found])), pa.array(count[found])], ["a", "b", "links"])


def _join_clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts arrive sorted by cluster and pair of blocks; each such group is joined once it is complete."""
    def groups():
        here, ids, second, sets = None, [], [], []
        for batch in batches:
            for part, block in text_blocks(batch):
                shingles, bounds = shingle_sets(block)
                for i, row in enumerate(zip(*(part.column(c).to_pylist() for c in ("cluster", "x", "y", "block", "doc_id")))):
                    if row[:3] != here:
                        if len(ids) > 1:
                            yield ids, second, sets, here[1] != here[2]
                        here, ids, second, sets = row[:3], [], [], []
                    ids.append(row[4])
                    second.append(row[3] != row[1])
                    sets.append(shingles[bounds[i]:bounds[i + 1]])
        if len(ids) > 1:
            yield ids, second, sets, here[1] != here[2]

    return _spanning(groups())


def similar_documents(documents: DataFrame) -> DataFrame:
    """Group documents by links of a Jaccard similarity of 3/4 or more.

    Takes doc_id and text, ignoring other columns.  Returns a row per input row: doc_id, n_shingles, component_id (the smallest
    doc_id that links lead to, its own included), set_id (the smallest doc_id with an equal set) and n_links (other sets
    that its set links to).  Texts without words, NULL ones too, link with nothing.  Rows that repeat a doc_id are joined
    by it; a row without doc_id is never linked.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    sets = stored(documents.select("doc_id", "text").mapInArrow(
        _describe, f"doc_id {kind}, n_shingles long, total long, least long, lists array<long>"), "shingles")
    same = ["n_shingles", "total", "least"]
    alike = sets.filter("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*same).agg(F.min("doc_id").alias("set_id"))
    alike = stored(sets.drop("lists").join(alike, same, "left").select("doc_id", "n_shingles", "set_id"), "sets")
    unique = alike.filter("doc_id = set_id").select("doc_id", F.col("n_shingles").alias("n")).distinct()
    lists = sets.filter("doc_id IS NOT NULL").select("doc_id", F.explode("lists").alias("list"))
    heads = lists.groupBy("list").agg(F.min("doc_id").alias("b"))
    near = stored(lists.join(heads, "list").filter("doc_id != b").select(F.col("doc_id").alias("a"), "b").distinct(), "near")
    clusters = stored(connected_components(near).withColumnRenamed("node", "doc_id").withColumnRenamed("component", "cluster")
                      .join(unique, "doc_id"), "clusters")
    blocks = clusters.groupBy("cluster").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    tasks = (clusters.join(blocks, "cluster").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("doc_id", "cluster", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"), "block"))
    # A merge join at every size: the documents with near copies grow with the corpus, and so would a broadcast of them.
    links = stored(documents.select("doc_id", "text").join(tasks.hint("merge"), "doc_id").repartition("cluster", "x", "y")
                   .sortWithinPartitions("cluster", "x", "y", "doc_id").mapInArrow(_join_clusters, f"a {kind}, b {kind}, links long"), "links")
    groups = connected_components(links).select(F.col("node").alias("set_id"), "component")
    counts = links.groupBy(F.col("a").alias("set_id")).agg(F.sum("links").alias("n_links"))
    return alike.join(groups.join(counts, "set_id"), "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "set_id", "doc_id").alias("component_id"), F.coalesce("set_id", "doc_id").alias("set_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))


def one_of_each_group(documents: DataFrame) -> DataFrame:
    """The document with the smallest doc_id of each group, with its columns unchanged."""
    others = similar_documents(documents).filter("doc_id != component_id").select("doc_id").distinct()
    return documents.join(others, "doc_id", "left_anti").select(*documents.columns)


def similar_documents_of_folder(spark, folder: str) -> DataFrame:
    """Groups among the `documents` table of a folder."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet"))
