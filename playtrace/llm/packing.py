"""Packing tokenised documents into as few sequences of a fixed length as possible, by bin completion.

Only documents longer than a sequence are cut.  Pieces are dealt at random to groups, each packed on its own, so that
no task has all of them; a group wastes less than one sequence more than packing everything together would.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from playtrace.llm.tables import stored
from playtrace.llm.words import text_slices

LENGTH = 2048
END_OF_TEXT = 0
#: Pieces of a group, about.
GROUP_PIECES = 20_000
#: Bytes of text that a task splits into words at a time, and how many of the new words it encodes at a time.
SLICE_BYTES = 4 << 20
NEW_WORDS = 5_000
#: Words whose ids a task remembers, and how many fillings it tries for a sequence.
REMEMBERED = 500_000
TRIES = 400

_tokenizers: dict[str, tuple] = {}


def _word_ids(tokenizer_file: str):
    """The tokenizer, and its ids of words met before, kept for the tasks that the same Python worker runs later."""
    if tokenizer_file not in _tokenizers:
        # Spark already has a task for every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        _tokenizers[tokenizer_file] = Tokenizer.from_file(tokenizer_file), {}
    return _tokenizers[tokenizer_file]


def tokenise(texts: list[str], tokenizer_file: str) -> list[bytes]:
    """Ids of each text as little-endian unsigned 32-bit numbers.

    The tokenizer must drop white space and never join what it parts, so that a text's ids are those of its words.
    """
    tokenizer, known = _word_ids(tokenizer_file)
    split = [text.encode().split() for text in texts]
    new = list(set().union(*split).difference(known))
    for at in range(0, len(new), NEW_WORDS):
        some = new[at:at + NEW_WORDS]
        for word, encoding in zip(some, tokenizer.encode_batch_fast([w.decode() for w in some], add_special_tokens=False)):
            known[word] = np.array(encoding.ids, "<u4").tobytes()
    ids = [b"".join(map(known.__getitem__, words)) for words in split]
    for word in new[:max(0, len(known) - REMEMBERED)]:  # the words met first are the frequent ones
        del known[word]
    return ids


def _pieces(tokenizer_file: str, length: int):
    end = np.array([END_OF_TEXT], "<u4").tobytes()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                source, start, size, crc = [], [], [], []
                for i, ids in enumerate(tokenise([t or "" for t in part.column("text").to_pylist()], tokenizer_file)):
                    ids += end
                    for a in range(0, len(ids), 4 * length):
                        piece = ids[a:a + 4 * length]
                        source.append(i)
                        start.append(a // 4)
                        size.append(len(piece) // 4)
                        crc.append(zlib.crc32(piece))
                start = np.array(start, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(source)), pa.array((start // length).astype(np.int32)), pa.array(start),
                     pa.array(size, pa.int64()), pa.array(crc, pa.int64())], ["doc_id", "piece", "start", "length", "ids_crc32"])
    return rows


def _best_filling(counts: np.ndarray, lengths: list[int], room: int) -> list[int]:
    """Lengths to put into `room` so that the least is wasted.

    Depth-first over fillings of falling lengths.  The first filling tried is best fit: always the longest that still
    fits.  A branch ends when even all shorter pieces together can't beat the best filling so far.  Undominated fillings suffice: one that
    leaves room for another available piece is never kept, since that piece is tried with it.
    """
    best: list[int] = []
    waste, tries = room, TRIES
    total = np.cumsum(counts * np.arange(len(counts)))  # of all pieces up to a length
    stack = [(room, len(lengths) - 1, ())]
    while stack and waste and tries:
        left, upto, chosen = stack.pop()
        tries -= 1
        while upto >= 0 and (lengths[upto] > left or counts[lengths[upto]] <= chosen.count(lengths[upto])):
            upto = min(upto - 1, int(np.searchsorted(lengths, left, "right")) - 1) if lengths[upto] > left else upto - 1
        if upto < 0:
            if left < waste:
                best, waste = list(chosen), left
            continue
        longest = lengths[upto]
        if left - total[longest - 1] < waste:
            stack.append((left, upto - 1, chosen))  # without the longest that fits
        stack.append((left - longest, upto, (*chosen, longest)))
    return best


def complete_bins(sizes: np.ndarray, length: int) -> np.ndarray:
    """Sequence number of each piece.  Each sequence starts with the longest piece left and gets the best filling."""
    order = np.argsort(-sizes, kind="stable")
    counts = np.bincount(sizes, minlength=length + 1)
    ends = np.cumsum(counts[::-1])[::-1]  # pieces of a length are order[ends - counts : ends], taken from the back
    free = ends.copy()
    lengths = np.flatnonzero(counts).tolist()
    sequence, number = np.empty(len(sizes), np.int64), 0
    while lengths:
        longest = lengths[-1]
        counts[longest] -= 1
        filling = [longest, *_best_filling(counts, lengths, length - longest)]
        counts[longest] += 1
        times = max(1, min(counts[x] // filling.count(x) for x in set(filling)))
        for _ in range(times):
            for x in filling:
                free[x] -= 1
                sequence[order[free[x]]] = number
            number += 1
        for x in set(filling):
            counts[x] -= times * filling.count(x)
            if not counts[x]:
                lengths.remove(x)
    return sequence


def _pack(length: int):
    def group(table: pa.Table) -> pa.Table:
        sizes = table.column("length").to_numpy()
        sequence = complete_bins(sizes, length)
        order = np.argsort(sequence, kind="stable")
        before = np.cumsum(sizes[order]) - sizes[order]
        first = np.searchsorted(sequence[order], sequence[order])
        offset = np.empty(len(sizes), np.int64)
        offset[order] = before - before[first]
        number = table.column("pack").to_numpy().astype(np.int64) << 32 | sequence
        return table.drop_columns("pack").append_column("sequence_id", pa.array(number)).append_column("offset", pa.array(offset))
    return group


def pack(documents: DataFrame, tokenizer_file: str, length: int = LENGTH) -> DataFrame:
    """Place every document in sequences of at most `length` tokens.

    Takes doc_id and text, ignoring other columns; a NULL text is empty, and every document ends with END_OF_TEXT.
    Returns a row per piece: doc_id, piece (from 0), start (ids of the document before it), length, ids_crc32 (of its ids as
    little-endian unsigned 32-bit numbers), sequence_id and offset.  A sequence has no gaps.  Repeated rows are packed
    each.  The tokenizer's file must be readable under the same path on every executor.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
    pieces = stored(documents.select("doc_id", "text").mapInArrow(_pieces(tokenizer_file, length), columns), "pieces")
    groups = max(1, round(pieces.count() / GROUP_PIECES))
    return (pieces.withColumn("pack", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
            .groupBy("pack").applyInArrow(_pack(length), f"{columns}, sequence_id long, offset long"))


def packing_of_folder(spark, folder: str) -> DataFrame:
    """The `documents` table of a folder in sequences, tokenised by the word vocabulary in TOKENIZER_DIR."""
    return pack(spark.read.parquet(f"{folder}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
