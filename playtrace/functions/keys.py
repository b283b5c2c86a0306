"""Surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def surrogate_key(*cols: str | Column) -> Column:
    """Lower-hex MD5 of the columns joined by '-', each NULL taken as empty text.

    The NULL handling matters: ``concat_ws`` alone would skip a NULL and shift
    the separators, so ``(NULL, 'web')`` and ``('web', NULL)`` would collide.
    """
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("")) for c in cols]
    return F.md5(F.concat_ws("-", *parts))
