"""Exact distinct counts of one column under many conditions, without ``Expand``.

``count(distinct if(cond_i, user))`` for many ``i`` makes Spark copy each row
once per distinct expression.  The same exact result comes from two ordinary
aggregations: first one row per group and user holding a 0/1 flag per measure
(combined map-side), then a sum of the flags per group.  A NULL user adds 0 to
every measure but still keeps its group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, functions as F


def distinct_counts(df: DataFrame, keys: Sequence[str], value: str, measures: Mapping[str, Column | None]) -> DataFrame:
    """Per group of ``keys``, the number of distinct non-NULL ``value`` s meeting each
    measure's condition (``None`` means no condition).  Output columns: keys, then
    measures in the given order, as bigint."""
    v = F.col(value)
    flags = []
    for name, cond in measures.items():
        hit = v.isNotNull() if cond is None else (v.isNotNull() & cond)
        flags.append(F.max(F.when(hit, F.lit(1)).otherwise(F.lit(0))).alias(name))
    per_value = df.groupBy(*keys, value).agg(*flags)
    sums = [F.sum(F.col(name)).cast("bigint").alias(name) for name in measures]
    return per_value.groupBy(*keys).agg(*sums)
