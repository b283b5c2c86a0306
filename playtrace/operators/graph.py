"""Graph views of social sessions: connected player groups, referral depth,
transitive campaign credit and creator influence.

All are iterative DataFrame jobs: each round is a join plus a grouped
aggregate, every round's result is checkpointed to the shared checkpoint folder
so lineage stays short, and the loop ends when a round changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from playtrace.operators.components import connected_components


def _cut(df: DataFrame) -> DataFrame:
    """Materialise a round's result in the reliable checkpoint folder."""
    return df.checkpoint(eager=True)


def social_graph_components(instances: DataFrame) -> DataFrame:
    """Connected groups of players linked by shared social sessions, per game.

    Players and sessions are the nodes of one graph.  A player's node sorts before any session's of the same game, so the
    least node of a component is its least player.  Rows without player or session link nothing.
    """
    def node(kind: str, value: str):
        return F.concat("game", F.lit("\u0001" + kind), value)

    links = instances.select(node("0", "user_id").alias("a"), node("1", "social_session_id").alias("b"))
    parts = F.split("node", "\u0001")
    labels = connected_components(links).filter(parts[1].startswith("0")).select(
        parts[0].alias("game"), F.substring(parts[1], 2, 1 << 30).alias("user_id"),
        F.substring(F.split("component", "\u0001")[1], 2, 1 << 30).alias("component"))
    sizes = labels.groupBy("game", "component").agg(F.count("*").cast("bigint").alias("component_size"))
    return labels.join(sizes, ["game", "component"]).select("game", "user_id", "component", "component_size")


def referral_edges(interactions: DataFrame) -> DataFrame:
    """(game, src, dst): a creator brought a different, known participant in."""
    i = interactions.filter(F.col("user_id").isNotNull() & F.col("session_creator").isNotNull()
                            & (F.col("user_id") != F.col("session_creator")))
    return i.select("game", F.col("session_creator").alias("src"), F.col("user_id").alias("dst")).distinct()


def referral_nodes(interactions: DataFrame) -> DataFrame:
    users = interactions.select("game", "user_id")
    makers = interactions.select("game", F.col("session_creator").alias("user_id"))
    return users.unionByName(makers).filter(F.col("user_id").isNotNull()).distinct()


def _roots(creators: DataFrame, edges: DataFrame) -> DataFrame:
    c = creators.filter(F.col("user_id").isNotNull()).select("game", "user_id").distinct()
    targets = edges.select("game", F.col("dst").alias("user_id")).distinct()
    return c.join(targets, ["game", "user_id"], "left_anti")


def breadth_first(edges: DataFrame, sources: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Shortest hop count from any source to every reachable node, per game.

    ``sources`` has (game, user_id) and optional ``carry`` columns; a node
    reached at its least depth keeps the least carried values among the
    frontier nodes that reached it.  Returns (game, user_id, generation, *carry).
    """
    carry = carry or []
    edges = _cut(edges)
    frontier = sources.select("game", "user_id", *carry)
    if carry:
        frontier = frontier.groupBy("game", "user_id").agg(F.min(F.struct(*carry)).alias("_c")).select(
            "game", "user_id", *[F.col("_c")[c].alias(c) for c in carry])
    visited = _cut(frontier.withColumn("generation", F.lit(0)))
    frontier = visited
    depth = 0
    while True:
        depth += 1
        step = (frontier.select("game", F.col("user_id").alias("src"), *carry)
                .join(edges, ["game", "src"]).select("game", F.col("dst").alias("user_id"), *carry))
        step = step.join(visited.select("game", "user_id"), ["game", "user_id"], "left_anti")
        if carry:
            step = step.groupBy("game", "user_id").agg(F.min(F.struct(*carry)).alias("_c")).select(
                "game", "user_id", *[F.col("_c")[c].alias(c) for c in carry])
        else:
            step = step.distinct()
        step = _cut(step.withColumn("generation", F.lit(depth)))
        if step.isEmpty():
            break
        visited = _cut(visited.unionByName(step))
        frontier = step
    return visited


def referral_generations(interactions: DataFrame, creators: DataFrame) -> DataFrame:
    """Depth of each player in the chains of who brought whom, per game.

    Roots are recorded creators nobody brought in; NULL marks players no root
    reaches (for example players only on cycles).
    """
    edges = referral_edges(interactions)
    reached = breadth_first(edges, _roots(creators, edges))
    nodes = referral_nodes(interactions)
    return (nodes.join(reached.select("game", "user_id", "generation"), ["game", "user_id"], "left")
            .select("game", "user_id", F.col("generation").cast("int")))


def transitive_campaign_credit(interactions: DataFrame, creators: DataFrame, labels: DataFrame) -> DataFrame:
    """Credit every player reached through chains of social sessions to the campaign
    of the chain's originating creator.

    Origins are the roots of the referral graph; each player is credited to its
    nearest origin (the least origin id among equally near ones) and then to
    every campaign labelled on that origin.  Returns one row per player,
    origin and campaign ad, with the player's generation.
    """
    edges = referral_edges(interactions)
    roots = _roots(creators, edges).withColumn("origin_creator", F.col("user_id"))
    reached = breadth_first(edges, roots, carry=["origin_creator"])
    lab = (labels.filter(F.col("campaign_name").isNotNull())
           .select(F.col("user_id").alias("origin_creator"), "campaign_name", "adset_id", "ad_id").distinct())
    return (reached.join(lab, "origin_creator", "inner")
            .select("game", "user_id", "origin_creator", F.col("generation").cast("int"),
                    "campaign_name", "adset_id", "ad_id"))


def influence_rank(interactions: DataFrame, damping: float = 0.85, tolerance: float = 1e-5) -> DataFrame:
    """Score creators by direct and indirect influence over the referral graph.

    PageRank on reversed referral edges: each player passes its score, split
    evenly, to the creators who brought it in, so a creator whose participants
    themselves bring many players in scores higher.  Scores are normalised per
    game to sum to the node count; ``direct_participants`` is the out-degree.
    Rounds go on until no score changes by more than ``tolerance``.
    """
    spark = interactions.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Numbers stand for players, whose names would be most of what each round moves.
    nodes = _cut(referral_nodes(interactions)).withColumn("id", F.monotonically_increasing_id())
    named = _cut(referral_edges(interactions)
                 .join(nodes.select("game", F.col("user_id").alias("src"), F.col("id").alias("src_id")), ["game", "src"])
                 .join(nodes.select("game", F.col("user_id").alias("dst"), F.col("id").alias("dst_id")), ["game", "dst"])
                 .select(F.col("src_id").alias("src"), F.col("dst_id").alias("dst")))
    brought_by = named.groupBy("dst").agg((1 / F.count("*")).alias("weight"))
    makers = named.groupBy(F.col("src").alias("id")).agg(F.count("*").cast("bigint").alias("direct_participants"))
    edges = _cut(named.join(brought_by, "dst").join(makers.select(F.col("id").alias("dst"), F.lit(True).alias("inner")), "dst", "left"))
    # Players who brought nobody in have the same score in every round after the first, so rounds are for the others.
    plain = edges.filter("inner IS NULL").groupBy(F.col("src").alias("id")).agg(F.sum("weight").alias("plain"))
    inner = _cut(edges.filter("inner").select("src", "dst", "weight").repartition(parts, "dst"))
    rank = _cut(makers.join(plain, "id", "left").select(
        "id", "direct_participants", F.coalesce("plain", F.lit(0.0)).alias("plain"), F.lit(1.0).alias("score")).repartition(parts, "id"))
    plain_score = 1.0
    while True:
        inflow = (inner.join(rank.select(F.col("id").alias("dst"), "score"), "dst").groupBy(F.col("src").alias("id"))
                  .agg(F.sum(F.col("weight") * F.col("score")).alias("_inflow")))
        score = F.lit(1.0 - damping) + F.lit(damping) * (F.coalesce("_inflow", F.lit(0.0)) + F.col("plain") * F.lit(plain_score))
        new = _cut(rank.withColumnRenamed("score", "_old").join(inflow, "id", "left").select(
            "id", "direct_participants", "plain", score.alias("score"), (F.abs(score - F.col("_old")) > tolerance).alias("_moved")))
        rank = new.drop("_moved")
        if plain_score != 1.0 and new.filter("_moved").isEmpty():
            break
        plain_score = 1.0 - damping
    scored = nodes.join(rank, "id", "left")
    total = scored.groupBy("game").agg(F.count("*").alias("_n"), F.sum(F.coalesce("score", F.lit(plain_score))).alias("_tot"))
    return scored.filter("score IS NOT NULL").join(total, "game").select(
        "game", F.col("user_id").alias("session_creator"), "direct_participants",
        (F.col("score") * F.col("_n") / F.col("_tot")).alias("influence_score"))
