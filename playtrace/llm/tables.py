"""Intermediate tables of the corpus jobs, kept in the session's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from playtrace.plans.workspace import shared_root

#: A word, and the white space between words, as Java regular expressions.
WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"


def new_folder(df: DataFrame, name: str) -> str:
    """A path in the shared folder that no other run uses."""
    return f"{shared_root(df.sparkSession)}/corpus/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back, so later steps neither recompute it nor lose it
    with an executor."""
    path = new_folder(df, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
