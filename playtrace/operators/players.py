"""Players over time: what held for them when, and the removal of those who have long been gone."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from playtrace.operators.components import connected_components

IDENTIFIERS = ("user_id", "global_user_id", "anonymous_user_id", "play_session_id")
#: Kinds of identifiers in the columns of the stored tables that hold any.
HELD = {
    "play_session_properties": {"play_session_id": ["play_session_id"], "first_user_id": ["user_id"],
                                "first_global_user_id": ["global_user_id", "anonymous_user_id"]},
    "social_session_instances": {"user_id": ["user_id"]},
    "social_session_creators": {"user_id": ["user_id"]},
    "social_session_interactions": {"user_id": ["user_id"], "session_creator": ["user_id"]},
    "social_session_metrics": {"session_creator": ["user_id"]},
}


def _identifier(kind: str, column: str) -> Column:
    """An identifier with its kind, so that equal text of different kinds stays apart; NULL for NULL and empty text."""
    return F.concat(F.lit(f"{kind}:"), F.nullif(F.col(column).cast("string"), F.lit("")))


def identifiers_in(feed: DataFrame) -> Column:
    """All identifiers that a row of a feed carries, as an array."""
    return F.array_compact(F.array(*[_identifier(c, c) for c in IDENTIFIERS if c in feed.columns]))


def identifier_links(rows: DataFrame) -> DataFrame:
    """Links (a, b) between identifiers in one array of the column ids; one met alone is linked with itself."""
    return rows.select(F.get("ids", F.lit(0)).alias("a"), F.explode("ids").alias("b")).distinct()


def inactive_identifiers(feeds: Sequence[DataFrame], since: dt.date) -> DataFrame:
    """Identifiers of players none of whose identifiers is in a row dated ``since`` or later, as one column, node.

    Most older rows hold an identifier that is also in a late row, which settles all that they hold.  Only identifiers met
    in other rows are grouped into players.
    """
    rows = reduce(DataFrame.unionByName, [feed.select(*[
        (F.col(c) if c in feed.columns else F.lit(None)).cast("string").alias(c) for c in IDENTIFIERS], "date") for feed in feeds])
    rows = rows.groupBy(*IDENTIFIERS).agg(F.coalesce(F.max("date") >= F.lit(since), F.lit(False)).alias("late")).checkpoint()
    rows = rows.select(identifiers_in(rows).alias("ids"), "late")
    active = rows.filter("late").select(F.explode("ids").alias("node")).distinct()
    links = identifier_links(rows.filter("NOT late"))
    for end in ("a", "b"):
        links = links.join(active.select(F.col("node").alias(end), F.lit(True).alias(f"{end}_active")), end, "left")
    links = links.select("a", "b", *[F.col(c).isNotNull().alias(c) for c in ("a_active", "b_active")]).checkpoint()
    # One end is known to be active, so the other is as well, and with it all that is linked to it.
    reached = links.filter("a_active != b_active").select(F.when(F.col("a_active"), F.col("b")).otherwise(F.col("a")).alias("node"))
    players = connected_components(links.filter("NOT a_active AND NOT b_active")).checkpoint()
    return players.join(players.join(reached, "node", "left_semi").select("component").distinct(), "component", "left_anti").select("node")


def rows_holding(table: DataFrame, identifiers: DataFrame, columns: Mapping[str, Sequence[str]], partition: str) -> DataFrame:
    """The distinct values of ``columns`` and of the partition column in rows of a table that hold one of the identifiers."""
    held = F.array_compact(F.array(*[_identifier(kind, c) for c, kinds in columns.items() for kind in kinds]))
    return (table.select(*columns, partition, F.explode(held).alias("node"))
            .join(identifiers, "node", "left_semi").drop("node").distinct())


def player_attribute_history(properties: DataFrame) -> DataFrame:
    """Each player's country, app version and channel as numbered versions with the time from and until which they held.

    A version is a run of sessions that agree in all three, NULL being a value like others.  Values that come back start
    a new one.
    """
    values = {"country_code": "first_country_code", "app_version": "first_app_version", "channel": "first_channel"}
    sessions = properties.filter("play_session_id IS NOT NULL AND first_user_id IS NOT NULL").select(
        "play_session_id", F.col("first_user_id").alias("user_id"), F.col("first_game").alias("game"), "acquisition_time",
        F.struct(*[F.col(c).alias(name) for name, c in values.items()]).alias("v")).distinct()
    own = Window.partitionBy("user_id", "game")
    by_time = own.orderBy("acquisition_time", "play_session_id")
    new = ~F.col("v").eqNullSafe(F.lag("v").over(by_time))
    versions = (sessions.withColumn("new", new.cast("int")).withColumn("version", F.sum("new").over(by_time).cast("int"))
                .groupBy("user_id", "game", "version")
                .agg(F.first("v").alias("v"), F.min("acquisition_time").alias("valid_from"), F.count("*").alias("sessions")))
    return versions.select("user_id", "game", "version", "v.*", "valid_from",
                           F.lead("valid_from").over(own.orderBy("version")).alias("valid_to"), "sessions")
