"""What happens in the course of play sessions: how many are open at once, and which events lead to a purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from playtrace.functions import first_time_of
from playtrace.functions.joins import join_null_safe
from playtrace.operators.play_sessions import PURCHASE_EVENT

_DAY = 86_400_000_000
#: Longest path looked for, and the share of a game's sessions, in percent, that makes one common.
PATH_LENGTH, COMMON = 3, 5


def _sessions(conformed: DataFrame, *measures) -> DataFrame:
    """One row per play session, with the game of its earliest event (the least game on ties)."""
    return conformed.filter(F.col("play_session_id").isNotNull()).groupBy("play_session_id").agg(
        F.min(F.struct("time", "game"))["game"].alias("game"), *measures)


def peak_concurrent_sessions(conformed: DataFrame) -> DataFrame:
    """Per UTC day and game: sessions open at some time, the most open at the same instant, and the first such instant.

    A session is open from its first event to its last, both included.  It counts on each day it touches, from midnight on if it
    began earlier.  Openings and closings are added up per instant first, so a busy day costs one row per instant, however
    many sessions it has.
    """
    spans = _sessions(conformed, F.min(F.unix_micros("time")).alias("first"), F.max(F.unix_micros("time")).alias("last"))
    day = F.col("day")
    days = spans.withColumn("day", F.explode(F.sequence(F.expr(f"first div {_DAY}"), F.expr(f"last div {_DAY}"))))
    changes = days.select("day", "game", F.explode(F.array(
        F.struct(F.greatest("first", day * _DAY).alias("at"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
        F.struct(F.col("last").alias("at"), F.lit(0).alias("opened"), F.lit(1).alias("closed")))).alias("x")).select("day", "game", "x.*")
    instants = changes.filter(F.col("at") < (day + 1) * _DAY).groupBy("day", "game", "at").agg(
        F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    so_far = Window.partitionBy("day", "game").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Sessions that close at an instant are still open then.
    still_open = F.sum("opened").over(so_far) - F.sum("closed").over(so_far) + F.col("closed")
    peak = F.min(F.struct((-F.col("open")).alias("fewest"), "at"))
    return instants.withColumn("open", still_open).groupBy("day", "game").agg(F.sum("opened").alias("sessions"), peak.alias("peak")).select(
        F.date_from_unix_date(day.cast("int")).alias("date"), "game", "sessions", (-F.col("peak.fewest")).alias("peak_sessions"),
        F.timestamp_micros("peak.at").alias("peak_time"))


def _continued(followed: DataFrame) -> DataFrame:
    """Each path with each event name that comes later in its session, at the first time it does."""
    names, times = F.col("events.event"), F.col("events.time")
    firsts = F.transform(F.array_distinct(names), lambda name: F.struct(
        name.alias("event"), F.get(times, (F.array_position(names, name) - 1).cast("int")).alias("time")))
    return followed.withColumn("next", F.explode(firsts)).select(
        "game", "buys", F.array_append("path", F.col("next.event")).alias("path"),
        F.filter("events", lambda e: e["time"] > F.col("next.time")).alias("events"))


def purchase_paths(conformed: DataFrame, longest: int = PATH_LENGTH, common: int = COMMON) -> DataFrame:
    """Common event paths through each game's play sessions, and how often sessions that follow them go on to a purchase.

    A session follows a path if it has events of these names in this order at rising times, before its first purchase if it has one.

    Paths grow by one event at a time, and only common ones grow: no path is more common than its start.  A session's events are
    brought together once, in order of time.  Its paths are then found row by row and only counted, so no task holds those of many
    sessions.
    """
    event = F.when(F.col("event").isNotNull() & F.col("time").isNotNull(), F.struct("time", "event"))
    bought = F.col("bought")
    sessions = _sessions(conformed, first_time_of([PURCHASE_EVENT]).alias("bought"), F.sort_array(F.collect_set(event)).alias("events")).select(
        "game", bought.isNotNull().alias("buys"), F.filter("events", lambda e: bought.isNull() | (e["time"] < bought)).alias("events")).checkpoint()
    totals = sessions.groupBy("game").agg(F.count("*").alias("of"))
    followed = sessions.withColumn("path", F.array().cast("array<string>"))
    found = []
    for _ in range(longest):
        followed = _continued(followed)
        counts = followed.groupBy("game", "path").agg(F.count("*").alias("sessions"), F.count_if("buys").alias("purchasing_sessions"))
        frequent = join_null_safe(counts, totals, ["game"]).filter(100 * F.col("sessions") >= common * F.col("of")).select(
            "game", "path", "sessions", "purchasing_sessions", (F.col("sessions") / F.col("of")).alias("support")).checkpoint()
        found.append(frequent)
        # Common paths are few however many sessions there are, so every task can have them all.
        followed = join_null_safe(followed, F.broadcast(frequent.select("game", "path")), ["game", "path"], "left_semi")
    paths = found[0]
    for more in found[1:]:
        paths = paths.unionByName(more)
    return paths.select("game", F.array_join("path", " > ").alias("path"), "sessions", "purchasing_sessions", "support",
                        (F.col("purchasing_sessions") / F.col("sessions")).alias("purchase_rate"))
