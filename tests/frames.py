"""Comparing a Spark result with rows from another engine as bags of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def _norm(v, kind):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if kind == "date":
        if isinstance(v, (pd.Timestamp, dt.datetime)):
            return v.date() if not isinstance(v, pd.Timestamp) else v.to_pydatetime().date()
        return v
    if kind == "ts":
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.to_pydatetime()
    if kind == "float":
        return round(float(v), 9)
    if kind == "int":
        return int(v)
    if kind == "bool":
        return bool(v)
    return v


def _kinds(schema: T.StructType) -> list[str]:
    out = []
    for f in schema.fields:
        t = f.dataType
        out.append("date" if isinstance(t, T.DateType) else
                   "ts" if isinstance(t, (T.TimestampType, T.TimestampNTZType)) else
                   "float" if isinstance(t, (T.DoubleType, T.FloatType)) else
                   "int" if isinstance(t, (T.LongType, T.IntegerType, T.ShortType)) else
                   "bool" if isinstance(t, T.BooleanType) else "str")
    return out


def spark_rows(df: DataFrame) -> Counter:
    kinds = _kinds(df.schema)
    return Counter(tuple(_norm(v, k) for v, k in zip(r, kinds)) for r in df.collect())


def pandas_rows(pdf: pd.DataFrame, schema: T.StructType) -> Counter:
    kinds = _kinds(schema)
    pdf = pdf[schema.fieldNames()]
    return Counter(tuple(_norm(v, k) for v, k in zip(row, kinds)) for row in pdf.itertuples(index=False))


def assert_same_rows(df: DataFrame, other: pd.DataFrame, limit: int = 10) -> None:
    a, b = spark_rows(df), pandas_rows(other, df.schema)
    if a != b:
        only_a = list((a - b).items())[:limit]
        only_b = list((b - a).items())[:limit]
        raise AssertionError(f"rows differ: {sum(a.values())} vs {sum(b.values())}\n"
                             f"only in Spark: {only_a}\nonly in the SQL result: {only_b}")
