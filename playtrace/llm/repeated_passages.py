"""Removing passages that occur more than once, by counting windows of words over the whole corpus.

Every `size` words in a row are a window.  A window that occurs twice, in any documents, marks all its words as repeated;
marked words in a row are one span, so spans of any length come out whole without matching documents with each other.

The index holds one anchor in about 14 words: of each window, the eight-word phrase with the smallest hash.
Equal windows have equal anchors.  So only windows whose anchor occurs at least twice are compared, by their hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from playtrace.llm.tables import stored
from playtrace.llm.words import TextBlock, covered, text_blocks, window_hashes, window_starts

SIZE = 35
PHRASE = 8


def sliding(values: np.ndarray, size: int, least: bool) -> np.ndarray:
    """Smallest or largest of each `size` values in a row."""
    pick, span = np.minimum if least else np.maximum, 1
    while span * 2 <= size:
        values, span = pick(values[:-span], values[span:]), span * 2
    return pick(values[:span - size], values[size - span:]) if span < size else values


def _window_anchors(block: TextBlock, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Phrase hashes, each window's anchor, and which windows lie in one text."""
    phrases = window_hashes(hashes, PHRASE)
    return phrases, sliding(phrases, size - PHRASE + 1, True), window_starts(block.word_bounds, size)[:len(hashes) - size + 1]


def _anchor_rows(size: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, block in text_blocks(batch):
                hashes = block.hashes()
                if len(hashes) < size:
                    continue
                phrases, anchors, inside = _window_anchors(block, hashes, size)
                reach = size - PHRASE + 1
                edge = np.zeros(reach - 1, np.uint64)
                chosen = np.flatnonzero(sliding(np.concatenate((edge, np.where(inside, anchors, 0), edge)), reach, False) == phrases)
                text = np.searchsorted(block.word_bounds, chosen, "right") - 1
                yield pa.RecordBatch.from_arrays([phrases[chosen].view(np.int64), part.column("part").take(text)], ["anchor", "part"])
    return rows


def _known(part: pa.RecordBatch) -> np.ndarray:
    """All values in the lists of the column `known`."""
    lists = part.column("known")
    return np.unique(lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)).view(np.uint64)


def _window_rows(size: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, block in text_blocks(batch):
                hashes = block.hashes()
                if len(hashes) < size:
                    continue
                _, anchors, inside = _window_anchors(block, hashes, size)
                at = np.flatnonzero(inside & np.isin(anchors, _known(part)))
                text = np.searchsorted(block.word_bounds, at, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [window_hashes(hashes, size)[at].view(np.int64), part.column("part").take(text)], ["window", "part"])
    return rows


def _cut(size: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, block in text_blocks(batch):
                hashes, bounds = block.hashes(), block.word_bounds
                repeated = np.zeros(len(hashes), bool)
                if len(hashes) >= size and len(known := _known(part)):
                    inside = window_starts(bounds, size)[:len(hashes) - size + 1]
                    repeated = covered(np.flatnonzero(inside & np.isin(window_hashes(hashes, size), known)), size, len(hashes))
                kept, spans = [], []
                for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                    gone = repeated[a:b]
                    words = block.text(i).split()
                    edges = np.flatnonzero(np.diff(gone, prepend=False, append=False)).tolist()
                    kept.append(b" ".join(compress(words, ~gone) if edges else words).decode())
                    spans.append([{"start": s, "end": e} for s, e in zip(edges[::2], edges[1::2])])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(bounds), pa.int64()),
                     pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.string())],
                    ["doc_id", "n_words", "spans", "kept_text"])
    return rows


def _repeated(rows: DataFrame, value: str) -> DataFrame:
    """Per part, the values that have at least two rows."""
    twice = rows.groupBy(value).agg(F.count("*").alias("_n")).filter("_n > 1").select(value)
    return rows.join(twice, value).groupBy("part").agg(F.collect_set(value).alias("known"))


def without_repeated_passages(documents: DataFrame, size: int = SIZE) -> DataFrame:
    """Remove every word inside a run of `size` words that also starts at another place, in any document.

    Takes doc_id and text, ignoring other columns.  All occurrences go, the first too, judged on the texts as given.
    Returns a row per input row: doc_id, n_words, spans (removed words, numbered from 0, end excluded) and kept_text (the
    other words joined by one space).  A NULL text has no words.  Rows with equal or NULL doc_id are documents of their
    own.  A task holds a few megabytes of text at a time, or one longer text.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    # Rows with the same part are worked on together; what repeats in one of them repeats in all.
    texts = documents.select("doc_id", "text", F.xxhash64("doc_id").alias("part"))
    anchors = stored(texts.select("text", "part").mapInArrow(_anchor_rows(size), "anchor long, part long"), "anchors")
    # Both joins deal out the same columns by part, so Spark shuffles the texts once.
    windows = (texts.join(_repeated(anchors, "anchor"), "part", "left").filter("known IS NOT NULL")
               .select("doc_id", "text", "part", "known").mapInArrow(_window_rows(size), "window long, part long"))
    return texts.join(_repeated(windows, "window"), "part", "left").select("doc_id", "text", "part", "known").mapInArrow(
        _cut(size), f"doc_id {kind}, n_words long, spans array<struct<start:long,end:long>>, kept_text string")


def repeated_passages_of_folder(spark, folder: str) -> DataFrame:
    """Per document of a folder: words, removed words and a digest of the kept text."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return without_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept_text", 256).alias("kept_sha256"))
