"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL; the key columns appear once,
    taken from the left side (from the right for rows only it has)."""
    r = right.select(*[right[c].alias(f"_r_{c}") if c in keys else right[c] for c in right.columns])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys])
    out = left.join(r, cond, how)
    if how in ("right", "full", "outer", "right_outer", "full_outer"):
        for k in keys:
            out = out.withColumn(k, F.coalesce(out[k], out[f"_r_{k}"]))
    if how in ("left_semi", "left_anti", "semi", "anti"):
        return out
    return out.drop(*[f"_r_{k}" for k in keys])


def possible_matches(table: DataFrame, keys: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows of ``table`` whose ``columns`` equal those of a row of ``keys`` (NULL matching NULL), and seldom others.

    Hashes are compared: they are small enough to be sent to a large table, whose rows then need no shuffle.  Where it
    matters, an exact join has to follow.
    """
    hashed = F.xxhash64(*[F.col(c).cast(table.schema[c].dataType) for c in columns])
    return table.join(keys.select(hashed.alias("_hash")).distinct(), hashed == F.col("_hash"), "left_semi")
