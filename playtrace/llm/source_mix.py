"""Mixing sources to target weights by Sainte-Lague apportionment.

The mix is made of blocks of equally many words.  Blocks go to sources by highest quotients, and each source's blocks
to its shards likewise, which gives every shard a whole number of blocks.  A shard's documents are then laid end to end
in a seeded random order and its blocks taken from there, so the same documents give the same mix in every run.  A source too
small to win a block gets one cut to its target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from playtrace.llm.tables import WORD, stored

BLOCK_WORDS = 256
#: Words of a shard, as long as its source has no more than MOST_SHARDS of them; larger sources have larger shards.
SHARD_WORDS = 65_536
MOST_SHARDS = 1024


def apportion(parties: DataFrame, group: list[str], party: list[str]) -> DataFrame:
    """Share out each group's `seats` in proportion to its parties' `votes`, by highest quotients votes / (2k - 1).

    Adds the column `won`.  Rounding votes to seats already gives each party its seats but for a few, so only the
    quotients next to those are ranked; a tie goes to the first party.  A group without votes wins nothing.
    """
    everyone = Window.partitionBy(*group)
    near = parties.withColumn("_votes", F.sum("votes").over(everyone)).withColumn(
        "_base", F.when(F.col("_votes") > 0, F.floor(F.col("votes") / F.col("_votes") * F.col("seats") + 0.5))
        .otherwise(0).cast("long"))
    near = near.withColumn("_left", F.when(F.col("_votes") > 0, F.col("seats") - F.sum("_base").over(everyone))
                           .otherwise(0))
    reach = F.ceil(F.col("votes") / F.col("_votes") * (F.abs("_left") + F.count("*").over(everyone))) + 1
    near = near.withColumn("_reach", reach)
    first = F.when(F.col("_left") > 0, F.col("_base") + 1).otherwise(F.greatest(F.lit(1), F.col("_base") - F.col("_reach") + 1))
    last = F.when(F.col("_left") > 0, F.col("_base") + F.col("_reach")).otherwise(F.col("_base"))
    seats = (near.filter((F.col("_left") != 0) & (F.col("votes") > 0) & (last >= first))
             .select(*group, *party, "_left", F.col("votes").alias("_v"), F.explode(F.sequence(first, last)).alias("_k"))
             .withColumn("_q", F.signum("_left") * F.col("_v") / (2 * F.col("_k") - 1)))
    order = Window.partitionBy(*group).orderBy(F.desc("_q"), *[F.asc_nulls_last(p) for p in party], "_k")
    moved = (seats.withColumn("_rank", F.row_number().over(order)).filter(F.col("_rank") <= F.abs("_left"))
             .groupBy(*[F.col(c).alias(f"_{c}") for c in group + party]).agg(F.sum(F.signum("_left")).cast("long").alias("_moved")))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in group + party]
    return near.join(moved, same, "left").select(
        *parties.columns, (F.col("_base") + F.coalesce("_moved", F.lit(0))).alias("won"))


def source_targets(sources: DataFrame, weights: tuple[float, ...], share: float, most_repeats: float) -> DataFrame:
    """Add each source's `target`: its weight's part of `share` times all words, at most `most_repeats` times its own.

    What a full source can't take goes to the others by weight.  So all sources that aren't full get the same number of
    words per unit of weight, the highest level that any prefix of the sources, ordered by when they fill up, allows.
    """
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int"))
    full = Window.orderBy("_fills", F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    rest = Window.orderBy("_fills", F.asc_nulls_last("source")).rowsBetween(0, Window.unboundedFollowing)
    everyone = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (sources.withColumn("_weight", weight)
            .withColumn("_most", most_repeats * F.col("source_size"))
            .withColumn("_fills", F.col("_most") / F.col("_weight"))
            .withColumn("_all", share * F.sum("source_size").over(everyone))
            .withColumn("_level", (F.col("_all") - F.coalesce(F.sum("_most").over(full), F.lit(0.0))) / F.sum("_weight").over(rest))
            .withColumn("target", F.least("_most", F.col("_weight") * F.max("_level").over(everyone)))
            .select(*sources.columns, "target"))


def source_mix(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
               most_repeats: float = 2, seed: int = 1) -> DataFrame:
    """How many words of each document the mix takes.

    Takes doc_id, source and text, ignoring other columns; a NULL text has no words, and NULL is a source like any
    other.  Sources in code-point order, NULL last, weigh `weights`, repeating.  Returns a row per input row: doc_id,
    source, size, source_size, target (of its source) and taken.  A document is taken whole once, several times or not
    at all, but for one in each shard of which the last block ends part-way.
    """
    sized = stored(documents.select(
        "doc_id", "source", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("size")), "sizes")
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most_repeats)
    blocks = F.round(F.sum("target").over(Window.partitionBy("_one")) / BLOCK_WORDS).cast("long")
    sources = stored(
        apportion(sources.withColumn("_one", F.lit(1)).withColumn("votes", F.col("target")).withColumn("seats", blocks), ["_one"], ["source"])
        .select("source", "source_size", "target", F.when(F.col("target") > 0, F.greatest("won", F.lit(1))).otherwise(0).alias("source_blocks"),
                F.when(F.col("won") > 0, BLOCK_WORDS).otherwise(F.ceil("target")).alias("block_words"),
                F.least(F.lit(MOST_SHARDS), F.greatest(F.lit(1), F.ceil(F.col("source_size") / SHARD_WORDS))).alias("shards")), "sources")
    of = sources.withColumnRenamed("source", "_source")
    placed = (sized.join(of, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
              .withColumn("shard", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.col("shards"))))
    shards = placed.groupBy("source", "shard").agg(F.sum("size").alias("votes"), F.first("source_blocks").alias("seats"),
                                                  F.first("block_words").alias("block_words"))
    quotas = apportion(shards, ["source"], ["shard"]).select(
        F.col("source").alias("_source"), F.col("shard").alias("_shard"), F.col("votes").alias("shard_size"),
        F.least(F.col("won") * F.col("block_words"), F.floor(most_repeats * F.col("votes"))).alias("quota"))
    drawn = Window.partitionBy("source", "shard").orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id", "size")
    before = F.sum("size").over(drawn.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    laid = placed.withColumn("before", before).join(
        quotas, F.col("source").eqNullSafe(F.col("_source")) & (F.col("shard") == F.col("_shard")))
    rounds = F.when(F.col("shard_size") > 0, F.floor(F.col("quota") / F.col("shard_size"))).otherwise(0)
    last = F.least("size", F.greatest(F.lit(0), F.col("quota") - rounds * F.col("shard_size") - F.col("before")))
    return laid.select("doc_id", "source", "size", "source_size", "target",
                       (rounds * F.col("size") + last).cast("long").alias("taken"))


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The mix as documents: each as often as it is taken, to the nearest whole number, with its columns unchanged."""
    copies = F.round(F.col("taken") / F.col("size")).cast("int")
    taken = (source_mix(documents).filter(F.col("size") > 0).select("doc_id", copies.alias("_copies"))
             .filter(F.col("_copies") > 0).groupBy("doc_id").agg(F.max("_copies").alias("_copies")))
    return (documents.join(taken, "doc_id").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
            .select(*documents.columns))


def source_mix_of_folder(spark, folder: str) -> DataFrame:
    """The mix of the `documents` table of a folder."""
    return source_mix(spark.read.parquet(f"{folder}/documents.parquet"))
