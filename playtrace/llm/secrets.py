"""Secrets in texts: known forms, and strings too random to be words.

Everything is Spark SQL functions.  A string of key-like characters counts as random when a window sliding over it
reaches the entropy set for its class of characters.  If it has separators, as in key-<key>, and isn't random as a whole,
its parts are judged on their own.  The entropy follows the characters that enter and leave the
window, so it takes one step a character however long the string is.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


@dataclass(frozen=True)
class CharacterClass:
    """Strings made only of some characters, with the bits a character that make one of them a secret."""

    pattern: str
    bits: float


WINDOW = 20
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
#: Letters and digits next to a separator.
PART = r"(?<=[+/_=-])[A-Za-z0-9]{20,}+|(?<![A-Za-z0-9])[A-Za-z0-9]{20,}+(?=[+/_=-])"
#: The first class that fits a string decides.  A window of 20 has 4.3 bits at most, and 3.3 if of ten digits.
#: One of random letters of one case and digits has 3.84 on average, and in one of a hundred less than 3.4.  Words joined to a
#: number come near that, so strings with all digits in one place need more.
CLASSES = (CharacterClass(r"^[0-9a-f]+$|^[0-9A-F]+$", 2.9),
           CharacterClass(r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])", 3.6),
           CharacterClass(r"^(?=.*[0-9][A-Za-z]+[0-9])[A-Za-z0-9]+$", 3.4),
           CharacterClass(r"^(?=.*[0-9])[A-Za-z0-9]+$", 3.8))
#: Harmless strings: numbers, UUIDs, placeholders.
ALLOWED = (r"^[0-9+/_=-]+$", r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$", r"(?i)example|placeholder|xxxx")


SPAN = "struct<start:int,rank:int,end:int,kind:string>"
#: Results are appended in blocks of this many steps, since each append copies what is there.
BLOCK = 256


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use` of a value that is worked out only once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _collect(items: Column, start: Column, step: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """Go through an array with a state; `step` gives the next state and the spans found.  Returns the last state as `state` and
    all spans as `spans`."""
    none = F.array().cast(f"array<{SPAN}>")

    def one(x: Column, item: Column) -> Column:
        state, found = step(x["state"], item)
        return F.struct(state.alias("state"), F.concat(x["spans"], found).alias("spans"))

    def block(items: Column, x: Column, i: Column) -> Column:
        done = F.aggregate(F.slice(items, i * BLOCK + 1, BLOCK), F.struct(x["state"].alias("state"), none.alias("spans")), one)
        return _with(done, lambda d: F.struct(d["state"].alias("state"), F.concat(x["spans"], F.array(d["spans"])).alias("spans")))

    def over(items: Column) -> Column:
        blocks = F.sequence(F.lit(0), (F.size(items) / BLOCK).cast("int"))
        first = F.struct(start.alias("state"), F.array().cast(f"array<array<{SPAN}>>").alias("spans"))
        return F.aggregate(blocks, first, lambda x, i: block(items, x, i),
                           lambda x: F.struct(x["state"].alias("state"), F.flatten(x["spans"]).alias("spans")))

    return _with(items, over)


def _matches(text: Column, pattern: str, kind: str, rank: int, fits: Callable[[Column], Column] | None = None) -> Column:
    """Leftmost non-overlapping matches as an array of (start, rank, end, kind), in code points.

    The text between matches and the matches themselves alternate, so their lengths add up to the positions.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("match"))

    def step(at: Column, x: Column) -> tuple[Column, Column]:
        start = at + F.length(x["gap"])
        end = start + F.coalesce(F.length(x["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"))
        good = x["match"].isNotNull() & (F.lit(True) if fits is None else fits(x["match"]))
        return end, F.when(good, F.array(span)).otherwise(F.array().cast(f"array<{SPAN}>"))

    return F.when(text.rlike(pattern), _collect(pairs, F.lit(0), step)["spans"]).otherwise(F.array().cast(f"array<{SPAN}>"))


def _apart(more: Column, spans: Column) -> Column:
    """Those of `more` that overlap none of `spans`, in one pass over both by start.  `more` must not overlap each other.

    A span waits until the next one of `more`, since only those of `spans` that start before it can still overlap it.
    """
    def marked(x: Column, new: bool) -> Column:
        return F.transform(x, lambda s: F.struct(*[s[c].alias(c) for c in ("start", "rank", "end", "kind")], F.lit(new).alias("new")))

    def step(state: Column, x: Column) -> tuple[Column, Column]:
        waiting, reach = state["waiting"], state["reach"]
        span = F.struct(*[x[c].alias(c) for c in ("start", "rank", "end", "kind")])
        next_waiting = F.when(x["new"], F.when(reach <= x["start"], span)).otherwise(F.when(waiting["end"] <= x["start"], waiting))
        next_reach = F.when(x["new"], reach).otherwise(F.greatest(reach, x["end"]))
        found = F.when(x["new"] & waiting.isNotNull(), F.array(waiting)).otherwise(F.array().cast(f"array<{SPAN}>"))
        return F.struct(next_reach.alias("reach"), next_waiting.alias("waiting")), found

    start = F.struct(F.lit(0).alias("reach"), F.lit(None).cast(SPAN).alias("waiting"))
    passed = _collect(F.array_sort(F.concat(marked(spans, False), marked(more, True))), start, step)
    whole = _with(passed, lambda x: F.concat(x["spans"], F.array_compact(F.array(x["state"]["waiting"]))))
    return F.when(F.size(more) > 0, whole).otherwise(more)


def window_entropy(string: Column, size: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits a character, of any `size` characters in a row; NULL for shorter strings."""
    def weight(n: Column) -> Column:  # n log2 n
        return F.when(n > 0, n * F.log2(F.greatest(n, F.lit(1)))).otherwise(0.0)

    def count(chars: Column, start: Column, length: Column, char: Column) -> Column:
        return F.size(F.filter(F.slice(chars, start, length), lambda c: c == char))

    def over(chars: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            leaving, full = F.get(chars, i - size - 1), i > size
            gone = F.when(full, count(chars, F.greatest(i - size, F.lit(1)), F.lit(size), leaving)).otherwise(0)
            kept = count(chars, F.greatest(i - size + 1, F.lit(1)), F.least(i - 1, F.lit(size - 1)), F.get(chars, i - 1))
            total = state["sum"] - weight(gone) + weight(gone - 1) + weight(kept + 1) - weight(kept)
            best = F.when(i >= size, F.greatest(state["best"], F.log2(F.lit(size)) - total / size)).otherwise(state["best"])
            return F.struct(total.alias("sum"), best.alias("best"))

        first = F.struct(F.lit(0.0).alias("sum"), F.lit(None).cast("double").alias("best"))
        return F.aggregate(F.sequence(F.lit(1), F.size(chars)), first, step, lambda s: s["best"])

    return F.when(F.length(string) >= size, _with(F.split(string, ""), over))


def looks_random(string: Column) -> Column:
    """True for a string of enough entropy for its class that isn't on the allow-list."""
    bits = F.coalesce(*[F.when(string.rlike(c.pattern), F.lit(c.bits)) for c in CLASSES])
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | string.rlike(pattern)
    return F.when(allowed | bits.isNull(), False).otherwise(window_entropy(string) >= bits)


def find_secrets(documents: DataFrame) -> DataFrame:
    """Spans of likely secrets in each document.

    Takes doc_id and text, ignoring other columns; a NULL text counts as empty.  Returns a row per input row: doc_id,
    known and spans, both arrays of (start, rank, end, kind) by start, then rank.  `known` has values assigned to names
    such as password (assign), cloud access ids (access) and long hexadecimal strings (hex); `spans` also has random
    strings outside those (random).  Positions count code points and exclude the end.
    """
    text = F.col("text")
    known = F.array_sort(F.concat(
        _matches(text, ASSIGN, "assign", 0, lambda m: F.length(F.regexp_extract(m, ASSIGN, 2)) >= 6),
        _matches(text, r"AKIA[A-Z0-9]{16,}", "access", 1),
        _matches(text, r"[0-9a-f]{24,}", "hex", 2)))

    return (documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .select("doc_id", known.alias("known"), _matches(text, CANDIDATE, "random", 3, looks_random).alias("random"),
                    _matches(text, PART, "random", 3, looks_random).alias("parts"))
            .select("doc_id", "known", "parts", F.array_sort(F.concat("known", _apart(F.col("random"), F.col("known")))).alias("spans"))
            .select("doc_id", "known", F.array_sort(F.concat("spans", _apart(F.col("parts"), F.col("spans")))).alias("spans")))


def spans_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets_of_folder(spark, folder: str) -> DataFrame:
    """Per document of a folder: counts of the known kinds, a digest of their spans, and all spans."""
    def count(kind: str) -> Column:
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return find_secrets(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(spans_text(F.col("known")), 256).alias("base_sha256"),
        spans_text(F.col("spans")).alias("spans"))
