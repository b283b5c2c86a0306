"""Whole-session "first value" aggregates.

A window over a whole partition ordered by time equals a grouped aggregate, and
the aggregate combines map-side before the shuffle, so a hot session id is
pre-reduced in every task instead of being sorted in one.  Each function returns
an aggregate ``Column`` for ``groupBy(...).agg``.

Ties on time are settled per column by the least value, NULL least: the order
key is ``struct(time, value)`` and Spark orders NULL struct fields first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, functions as F


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_value(col: str | Column, order: str | Column = "time", tie_break: Sequence[str | Column] = ()) -> Column:
    """Value at the earliest row, even when that value is NULL."""
    v = _c(col)
    return F.min(F.struct(_c(order).alias("o"), *[_c(t) for t in tie_break], v.alias("v")))["v"]


def first_non_null(col: str | Column, order: str | Column = "time", tie_break: Sequence[str | Column] = ()) -> Column:
    """Value at the earliest row where it is not NULL."""
    v = _c(col)
    key = F.struct(_c(order).alias("o"), *[_c(t) for t in tie_break], v.alias("v"))
    return F.min(F.when(v.isNotNull(), key))["v"]


def first_time_of(events: Sequence[str], event: str | Column = "event", time: str | Column = "time") -> Column:
    """Earliest time of any of the named events, NULL when none occurred."""
    return F.min(F.when(_c(event).isin(list(events)), _c(time)))


def event_flag(name: str, event: str | Column = "event") -> Column:
    """1 when the event occurred in the group, NULL (never 0) otherwise."""
    return F.max(F.when(_c(event) == F.lit(name), F.lit(1).cast("bigint")))


def lower_max(col: str | Column) -> Column:
    """Lower-cased code-point maximum: the maximum is taken before lower-casing,
    so ``Z`` beats ``a`` and yields ``z``."""
    return F.lower(F.max(_c(col)))
