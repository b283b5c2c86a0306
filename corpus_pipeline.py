"""From raw documents to packed training sequences: quality rules, exact and near duplicates, source mix, packing.

Each stage takes the documents that the one before it returned, read again from Parquet, and the input folder.
"""

from __future__ import annotations

import os

from playtrace.llm.exact_copies import without_copies
from playtrace.llm.packing import pack
from playtrace.llm.quality_rules import good_documents
from playtrace.llm.similar_documents import one_of_each_group
from playtrace.llm.source_mix import mixed_documents
from playtrace.llm.tables import stored


def keep_good(spark, docs, sf_dir):
    return good_documents(docs)


def drop_copies(spark, docs, sf_dir):
    return without_copies(docs)


def drop_near_copies(spark, docs, sf_dir):
    return one_of_each_group(docs)


def mix_sources(spark, docs, sf_dir):
    return mixed_documents(docs)


def pack_sequences(spark, docs, sf_dir):
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [("quality rules", keep_good), ("exact copies", drop_copies), ("near copies", drop_near_copies),
          ("source mix", mix_sources), ("packing", pack_sequences)]


def run(spark, sf_dir):
    """Packed sequences of the `documents` table of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
