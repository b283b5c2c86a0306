"""Byte-pair encoding and decoding as streaming transducers.

Text is read from left to right.  What follows can still change the tokens at the end of what was read, but only so
far back: each merge that reaches further left must come later in the merge list than the one that set it off.  The
longest such chain is the list's lookahead.  Tokens that end before it are final and leave the encoder, so its memory
doesn't grow with a word's length.
"""

from __future__ import annotations

import codecs
import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

from playtrace.llm.words import text_slices

#: Bytes of text that a task splits into words at a time.  A longer text is taken alone.
SLICE_BYTES = 4 << 20
#: Words whose ids a task remembers, and the longest of them.
REMEMBERED = 500_000
LONGEST_REMEMBERED = 64
#: Pairs of tokens of which a task remembers whether they stay apart.
REMEMBERED_PAIRS = 1 << 17
#: Ids decoded at a time.
DECODED_IDS = 1 << 16

NEVER = 1 << 60


class Merges:
    """The tokens of a vocabulary and the merges that make them.

    Every token of several symbols must be made by one merge, of tokens made before it; trained lists are like this.  Then
    a row of tokens is a text's encoding if and only if each two neighbours are the encoding of their own text.
    """

    def __init__(self, vocabulary: dict[str, int], merges: list[list[str]], word_end: str):
        self.rank: dict[tuple[int, int], int] = {}
        self.made = dict.fromkeys(vocabulary.values(), -1)
        self.parts: dict[int, tuple[int, int]] = {}
        self.inner, self.last = {}, {}  # tokens by their text, within a word and at its end
        shown = {}
        for text, token in vocabulary.items():
            symbol = text.removesuffix(word_end) if word_end and len(text) > len(word_end) else text
            if len(symbol) == 1:
                shown[token] = symbol
                (self.last if symbol != text else self.inner)[symbol] = token
        if not word_end:
            self.last = self.inner
        for rank, pair in enumerate(merges):
            a, b = (vocabulary[part] for part in pair)
            token = vocabulary["".join(pair)]
            if token in shown or a not in shown or b not in shown:
                raise ValueError(f"merge {rank} makes a token again or from parts made later")
            shown[token] = shown[a] + shown[b]
            self.rank[a, b], self.made[token], self.parts[token] = rank, rank, (a, b)
            if self.stay_apart(a, b, rank):  # else merges never lead to this token
                (self.last if "".join(pair).endswith(word_end) else self.inner)[shown[token]] = token
        self.longest = max(map(len, shown.values()), default=0)
        self.longest_from: dict[str, int] = {}  # by the first two symbols
        for text in shown.values():
            self.longest_from[text[:2]] = max(len(text), self.longest_from.get(text[:2], 0))
        self.length = {token: len(text) for token, text in shown.items()}
        self.lookahead = self._lookahead()
        self.stay_apart = lru_cache(REMEMBERED_PAIRS)(self.stay_apart)

    def stay_apart(self, left: int, right: int, until: int = NEVER) -> bool:
        """Whether merges before `until` leave two neighbouring tokens apart.

        Goes back in time: the later made of the two is taken apart, and the tokens that face each other then must not
        have been merged in the meantime.  Equal merges run from left to right.
        """
        while True:
            if self.rank.get((left, right), NEVER) < until:
                return False
            made_left, made_right = self.made[left], self.made[right]
            if made_left > made_right:
                until, left = made_left, self.parts[left][1]
            elif made_right >= 0:
                until, right = made_right + 1, self.parts[right][0]
            else:
                return True

    def _lookahead(self) -> int:
        """How many symbols before the end of what was read can still change.

        A merge that happens in one continuation and not in another moves the first difference to the start of its left
        part.  The next one must merge something that starts there, and come later in the list.
        """
        reach = dict.fromkeys(self.length, 0)  # of merges so far, by left part
        for (left, right), _ in sorted(self.rank.items(), key=lambda item: item[1]):
            further = reach[right]
            while right in self.parts:
                right = self.parts[right][0]
                further = max(further, reach[right])
            reach[left] = max(reach[left], self.length[left] + further)
        return max(reach.values(), default=0)


class Encoder:
    """Turns words into ids with one of the vocabulary files whose tokens mark word ends."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        with open(tokenizer_file, encoding="utf-8") as file:
            settings = json.load(file)
        library = Tokenizer.from_file(tokenizer_file)
        model, (split, *_) = settings["model"], settings["pre_tokenizer"]["pretokenizers"]
        self.merges = Merges(model["vocab"], model["merges"], model["end_of_word_suffix"] or "")
        self.normalise = library.normalizer.normalize_str
        self.ascii = {i: self.normalise(chr(i)) for i in range(128)}
        self.find_pieces = regex.compile(split["pattern"]["Regex"]).findall
        self.as_symbols = library.pre_tokenizer.pre_tokenize_str
        self.special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        self.find_special = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or "(?!)")

    def piece(self, parts: Iterable[str]) -> Iterator[int]:
        """Ids of one piece of a word, whose symbols may come in parts of any length.

        The tokens on the way are always the encoding of what they cover.  If nothing that could follow stays apart from the
        last one, the text after it changes it, so it is taken back.
        """
        merges, parts = self.merges, iter(parts)
        inner, last, longest, longest_from, stay_apart = merges.inner, merges.last, merges.longest, merges.longest_from, merges.stay_apart
        text, at, more = "", 0, True
        final, path, dead = None, [], set()  # the last token sent, those after it, and places that no token leads on from
        while True:
            while more and len(text) - at <= longest:
                part = next(parts, None)
                more = part is not None
                text += part or ""
            left = len(text) - at
            if not left:
                break
            before = path[-1] if path else final
            for size in range(min(left, longest_from.get(text[at:at + 2], 1)), 0, -1):
                token = (last if size == left else inner).get(text[at:at + size])
                if token is not None and at + size not in dead and (before is None or stay_apart(before, token)):
                    path.append(token)
                    at += size
                    break
            else:
                dead.add(at)
                at -= merges.length[path.pop()]
            if at > 2 * merges.lookahead + longest:
                start = n = 0
                while start + merges.length[path[n]] <= at - merges.lookahead:
                    start += merges.length[path[n]]
                    n += 1
                yield from path[:n]
                final, path, text, at = path[n - 1], path[n:], text[start:], at - start
                dead = {d - start for d in dead if d > start}
        yield from path

    def word(self, word: str) -> list[int]:
        """Ids of a text without ASCII white space."""
        ids, at = [], 0
        for found in self.find_special.finditer(word) if "<" in word else ():
            ids += self._plain(word[at:found.start()])
            ids.append(self.special[found.group()])
            at = found.end()
        return ids + self._plain(word[at:])

    def _plain(self, word: str) -> list[int]:
        ids, text = [], word.translate(self.ascii) if word.isascii() else self.normalise(word)
        # The library splits other text itself: which characters are letters depends on its version of Unicode.
        plain = text.isascii() and text.isprintable()
        for piece in self.find_pieces(text) if plain else [symbols for symbols, _ in self.as_symbols(text)]:
            whole = self.merges.last.get(piece)
            ids += self.piece((piece,)) if whole is None else (whole,)
        return ids


def _byte_symbols() -> dict[str, int]:
    """The byte that each symbol of a byte-level vocabulary stands for: printable ones as in Latin-1, then all others in order."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)).difference(printable))
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Decoder:
    """Turns ids back into text, some at a time.  Bytes of a character that isn't complete yet wait for the next ids.

    A vocabulary file says how: by the bytes that its symbols stand for, or else by the tokens as written there, with
    spaces between them.
    """

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as file:
            settings = json.load(file)
        tokens = settings["model"]["vocab"] | {t["content"]: t["id"] for t in settings["added_tokens"]}
        if settings["decoder"] is None:
            self.gap, self.bytes = b" ", {i: text.encode() for text, i in tokens.items()}
        elif settings["decoder"]["type"] == "ByteLevel":
            symbols = _byte_symbols()
            self.gap, self.bytes = b"", {i: bytes(map(symbols.get, text)) for text, i in tokens.items()}
        else:
            raise ValueError(f"no way to decode {settings['decoder']['type']} tokens")

    def texts(self, parts: Iterable[list[int]]) -> Iterator[str]:
        """The text of some ids, in as many parts as they come in, and a last one."""
        characters = codecs.getincrementaldecoder("utf-8")("replace")
        gap = b""
        for ids in parts:
            if ids:
                yield characters.decode(gap + self.gap.join(map(self.bytes.__getitem__, ids)))
                gap = self.gap
        yield characters.decode(b"", final=True)


@lru_cache(1)
def _encoder(tokenizer_file: str) -> tuple[Encoder, dict[bytes, bytes]]:
    """An encoder, and the ids of words met before, kept for the tasks that the same Python worker runs later."""
    return Encoder(tokenizer_file), {}


def encode_texts(texts: list[bytes], tokenizer_file: str) -> list[bytes]:
    """Ids of each text as little-endian unsigned 32-bit numbers."""
    encoder, known = _encoder(tokenizer_file)
    split = [text.split() for text in texts]
    new = list(set().union(*split).difference(known))
    for word in new:
        known[word] = np.array(encoder.word(word.decode()), "<u4").tobytes()
    ids = [b"".join(map(known.__getitem__, words)) for words in split]
    room = REMEMBERED - len(known) + len(new)
    for i, word in enumerate(new):  # the words met first are the frequent ones
        if i >= room or len(word) > LONGEST_REMEMBERED:
            del known[word]
    return ids


def encode(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Token ids of each document, as (doc_id, ids); ids are little-endian unsigned 32-bit numbers in a row.

    Takes doc_id and text, ignoring other columns.  A NULL text is empty and has no ids.  Repeated rows are encoded each.
    The vocabulary must drop white space, mark word ends, and treat ASCII characters each by itself.  Its file must be
    readable under the same path on every executor.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                texts = part.column("text").cast(pa.binary()).fill_null(b"").to_pylist()
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(encode_texts(texts, tokenizer_file), pa.binary())],
                                                 ["doc_id", "ids"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(rows, f"doc_id {kind}, ids binary")


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Text of each row of (doc_id, ids), as (doc_id, ids, text).  NULL ids have an empty text, special tokens are kept."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(tokenizer_file)
        for batch in batches:
            for part in text_slices(batch, "ids", SLICE_BYTES):
                texts = []
                for ids in part.column("ids").fill_null(b"").to_pylist():
                    ids = np.frombuffer(ids, "<u4")
                    texts.append("".join(decoder.texts(ids[i:i + DECODED_IDS].tolist() for i in range(0, len(ids), DECODED_IDS))))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(rows, f"doc_id {kind}, ids binary, text string")


def round_trip_of_folder(spark, folder: str) -> DataFrame:
    """The `documents` table of a folder, encoded by the word vocabulary in TOKENIZER_DIR and decoded again: the number of
    ids, and digests of the ids and of the decoded text."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    both = decode(encode(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file), tokenizer_file)
    return both.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
