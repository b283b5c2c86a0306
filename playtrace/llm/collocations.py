"""Phrases whose words occur together more often than apart, for each language.

Phrases are counted level by level.  A phrase can only be frequent if its parts are, so the frequent phrases of one level go to
all tasks as a trie, and of the next level's phrases only those are counted whose parts the trie accepts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.window import Window

from playtrace.llm.phrase_trie import NOWHERE, ROOT, TrieLevel
from playtrace.llm.tables import stored
from playtrace.llm.words import TextBlock, mix, text_blocks, window_hashes

LEAST_COUNT = 10
#: A phrase goes if a longer one has this share of its occurrences.
COVERED_PERCENT = 50
BEST = 2000
NO_LANGUAGE = "und"
#: Phrases in one trie, of about 15 bytes each.  If there are more, they are dealt to several by their first word, and each
#: trie has a pass over the texts of its own, so that a task's memory doesn't grow with the corpus.
TRIE_PHRASES = 8_000_000

#: Bytes of text whose phrases are counted at a time; a task needs about 100 times as much memory.
BLOCK_BYTES = 1 << 19

_BREAK = np.zeros(256, bool)
_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_GAP = _BREAK.copy()
_GAP[[0x20, 0x09]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def _word_keys(block: TextBlock, languages: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Key of each word and its language, and whether the next word follows in the same piece of text."""
    of_language = np.array([int.from_bytes(blake2b(x.encode(), digest_size=8).digest()) for x in languages], np.uint64)
    text = np.searchsorted(block.bounds, block.starts, "right") - 1
    breaks = np.append(0, np.cumsum(_BREAK[block.data]))
    follows = np.zeros(len(text), bool)
    follows[:-1] = (text[1:] == text[:-1]) & (breaks[block.starts[1:]] == breaks[block.ends[:-1]])
    return mix(block.hashes(fold_case=True) ^ of_language[text]), follows


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[TextBlock, list[str], np.ndarray, np.ndarray]]:
    for batch in batches:
        for part, block in text_blocks(batch, gaps=_GAP, size=BLOCK_BYTES):
            if len(block.starts):
                languages = part.column("lang").to_pylist()
                yield block, languages, *_word_keys(block, languages)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block, languages, keys, _ in _blocks(batches):
        keys, at, n = np.unique(keys, return_index=True, return_counts=True)
        starts, sizes = block.starts[at], block.ends[at] - block.starts[at]
        ends = np.append(0, np.cumsum(sizes))
        letters = _LOWER[block.data[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])]]
        words = pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(letters))
        text = np.searchsorted(block.bounds, starts, "right") - 1
        yield pa.RecordBatch.from_arrays([pa.array(languages).take(pa.array(text)), words.cast(pa.string()), pa.array(keys.view(np.int64)), pa.array(n)],
                                         ["lang", "word", "key", "n"])


class _Trie:
    """The frequent phrases that start with this part of all words."""

    def __init__(self, part: int, parts: int, words: np.ndarray, pairs: tuple[np.ndarray, np.ndarray] | None):
        self.part, self.parts = np.uint64(part), np.uint64(parts)
        self.levels = [TrieLevel(ROOT, words)]
        if pairs:
            self.levels.append(TrieLevel(self.levels[0].follow(ROOT, pairs[0]), pairs[1]))

    def may_start(self, keys: np.ndarray, follows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions at which a phrase of this trie starts, and those at which one of any trie may."""
        states, elsewhere = self.levels[0].follow(ROOT, keys), keys % self.parts != self.part
        for level in self.levels[1:]:
            states = np.where(follows, level.follow(states, np.roll(keys, -1)), NOWHERE)
            elsewhere &= follows
        own = states != NOWHERE
        return own, own | elsewhere


def _count_phrases(trie, size: int):
    """Counts of the phrases of `size` words whose first and last words but one the trie accepts."""
    names = ["first", "second", "third"][:size]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, keys, follows in _blocks(batches):
            own, any_trie = trie.value.may_start(keys, follows)
            at = np.flatnonzero(own[:-1] & follows[:-1] & any_trie[1:])
            _, met, n = np.unique(window_hashes(keys, size)[at[at <= len(keys) - size]], return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([*(pa.array(keys[at[met] + i].view(np.int64)) for i in range(size)), pa.array(n)], [*names, "n"])
    return rows


def _frequent_phrases(texts: DataFrame, words: DataFrame, pairs: DataFrame | None) -> DataFrame:
    """Frequent phrases of one word more than the given ones have, as keys and count."""
    names = ["first", "second", "third"][:3 if pairs else 2]
    parts = (words.count() + (pairs.count() if pairs else 0)) // TRIE_PHRASES + 1

    def keys(phrases: DataFrame, *columns: str) -> list[np.ndarray]:
        # The remainder of the key as an unsigned number, as NumPy has it.
        own = phrases.filter(F.pmod(F.conv(F.hex(columns[0]), 16, 10).cast("decimal(20,0)"), F.lit(parts)) == part) if parts > 1 else phrases
        found = own.select(*columns).toArrow()
        return [found.column(c).to_numpy().view(np.uint64) for c in columns]

    found = []
    for part in range(parts):
        trie = texts.sparkSession.sparkContext.broadcast(
            _Trie(part, parts, *keys(words, "key"), keys(pairs, "first", "second") if pairs else None))
        counts = texts.mapInArrow(_count_phrases(trie, len(names)), ", ".join(f"{c} long" for c in [*names, "n"]))
        found.append(stored(counts.groupBy(*names).agg(F.sum("n").alias("n")).filter(F.col("n") >= LEAST_COUNT), "phrases"))
        trie.unpersist()
    return reduce(DataFrame.unionAll, found)


def _score(a: str, left: str, right: str):
    """floor(1000000 * a * a / (left * right)) in exact arithmetic."""
    return F.expr(f"(CAST({a} AS DECIMAL(15)) * CAST({a} AS DECIMAL(15)) * CAST(1000000 AS DECIMAL(7))) div (CAST({left} AS DECIMAL(15)) * CAST({right} AS DECIMAL(15)))")


def collocations(documents: DataFrame, best: int = BEST) -> DataFrame:
    """The `best` phrases of two and three words of each language.

    Takes text and lang, ignoring other columns.  A NULL text is empty, a NULL language counts as 'und', and repeated rows count
    each.  Words are folded to lower case (A-Z) and never form a phrase across punctuation or a line's end.  A phrase counts
    if it occurs LEAST_COUNT times.  Its score compares its count `a` with those of its two parts, `l` and `r`, at the cut
    that gives the lowest score; of equal cuts, the first counts.  A pair is left out if a frequent phrase of three words
    holds it in COVERED_PERCENT of its places.  Returns lang, rank, phrase, a, l, r, n (words of the language) and score.
    """
    texts = documents.select("text", F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"))
    counted = stored(texts.mapInArrow(_count_words, "lang string, word string, key long, n long")
                     .groupBy("lang", "word", "key").agg(F.sum("n").alias("n")), "words")
    words = counted.filter(F.col("n") >= LEAST_COUNT)
    pairs = _frequent_phrases(texts, words, None)
    triples = _frequent_phrases(texts, words, pairs)

    def word(position: str) -> DataFrame:
        return words.select(F.col("key").alias(position), F.col("word").alias(f"{position}_word"), F.col("n").alias(f"{position}_n"),
                            *(["lang"] if position == "first" else []))

    def pair(first: str, second: str) -> DataFrame:
        return pairs.select(F.col("first").alias(first), F.col("second").alias(second), F.col("n").alias(f"{first}_{second}_n"))

    covered = (triples.select("first", "second", "n").unionAll(triples.select("second", "third", "n"))
               .groupBy("first", "second").agg(F.max("n").alias("longer")))
    of_two = (pairs.join(covered, ["first", "second"], "left").filter(F.coalesce(100 * F.col("longer") < COVERED_PERCENT * F.col("n"), F.lit(True)))
              .join(word("first"), "first").join(word("second"), "second")
              .select("lang", F.concat_ws(" ", "first_word", "second_word").alias("phrase"), F.col("n").alias("a"),
                      F.col("first_n").alias("l"), F.col("second_n").alias("r"), _score("n", "first_n", "second_n").alias("score")))
    after_one, after_two = _score("n", "first_n", "second_third_n"), _score("n", "first_second_n", "third_n")
    of_three = (triples.join(pair("first", "second"), ["first", "second"]).join(pair("second", "third"), ["second", "third"])
                .join(word("first"), "first").join(word("second"), "second").join(word("third"), "third")
                .select("*", (after_one <= after_two).alias("one"))
                .select("lang", F.concat_ws(" ", "first_word", "second_word", "third_word").alias("phrase"), F.col("n").alias("a"),
                        F.when(F.col("one"), F.col("first_n")).otherwise(F.col("first_second_n")).alias("l"),
                        F.when(F.col("one"), F.col("second_third_n")).otherwise(F.col("third_n")).alias("r"),
                        F.least(after_one, after_two).alias("score")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    top = of_two.unionByName(of_three).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)
    sizes = counted.groupBy("lang").agg(F.sum("n").alias("n"))
    return top.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def collocations_of_folder(spark, folder: str) -> DataFrame:
    """Collocations of the `documents` table of a folder."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
