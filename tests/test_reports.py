"""Reports agree with their SQL statements; approximate reports stay within their
error bounds of the exact counts; graph reports agree with plain-Python searches."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from playtrace.operators import graph
from playtrace.operators.statements import chained_sql
from playtrace.plans import reports

EXACT = [
    "enriched_events", "user_properties", "cohort_retention", "retention_by_first_attributes",
    "new_vs_returning_daily", "social_vs_nonsocial_retention", "campaign_cohort_retention",
    "session_funnel_daily", "experiment_conversion", "experiment_exposures", "experiment_assignment_conflicts",
    "app_version_adoption", "time_to_first_purchase", "daily_active_users", "late_row_restatement_plan",
    "feed_quality_profile", "creator_tie_audit", "creator_acquisition_lag", "session_age_distribution",
    "social_session_reach", "top_creators", "campaign_social_summary", "viral_coefficient_by_campaign",
    "country_mismatch_dropouts", "heavy_hitter_social_sessions", "session_channel_switches",
    "peak_concurrent_sessions", "purchase_paths", "player_attribute_history",
]


def _within(est: int, exact: int) -> bool:
    return abs(est - exact) <= max(1, 0.05 * exact) and (exact != 0 or est == 0)


def test_approx_daily_active_users_within_bound(spark, sf01, duck01):
    exact = {(r.date, r.game): r.active_users for r in duck01.execute(chained_sql("daily_active_users")).df().itertuples()}
    approx = {(r.date, r.game): r.active_users for r in reports.approx_daily_active_users(spark, sf01).collect()}
    assert set(approx) == {(k[0].date() if hasattr(k[0], "date") else k[0], k[1]) for k in exact}
    exact = {(k[0].date() if hasattr(k[0], "date") else k[0], k[1]): v for k, v in exact.items()}
    assert all(_within(approx[k], exact[k]) for k in exact)


def test_session_length_quantiles_within_rank_bound(spark, sf01, duck01):
    lengths = duck01.execute(chained_sql("session_lengths")).df()
    by_game = defaultdict(list)
    for g, length in zip(lengths["game"], lengths["length"]):
        by_game[g].append(int(length))
    rows = {r.game: r for r in reports.session_length_quantiles(spark, sf01).collect()}
    assert set(rows) == set(by_game)
    for g, vals in by_game.items():
        vals.sort()
        n = len(vals)
        assert rows[g].sessions == n
        for q, v in ((50, rows[g].p50), (90, rows[g].p90), (99, rows[g].p99)):
            target = math.ceil(q / 100 * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n), (g, q)


def _referral_graph(duck):
    inter = duck.execute(chained_sql("social_session_interactions")).df()
    creators = duck.execute(chained_sql("social_session_creators")).df()
    edges = defaultdict(set)
    nodes, targets = set(), set()
    for g, u, c in zip(inter["game"], inter["user_id"], inter["session_creator"]):
        for x in (u, c):
            if x is not None:
                nodes.add((g, x))
        if u is not None and c is not None and u != c:
            edges[(g, c)].add((g, u))
            targets.add((g, u))
    roots = {(g, u) for g, u in zip(creators["game"], creators["user_id"]) if u is not None} - targets
    return nodes, edges, roots


def test_rounds_of_influence_rank_move_numbers_only(spark, monkeypatch):
    kept, cut = [], graph._cut
    monkeypatch.setattr(graph, "_cut", lambda df: kept.append(df) or cut(df))
    rows = [("g", "b", "a"), ("g", "c", "b"), ("g", "d", "b"), ("g", "a", "c")]
    graph.influence_rank(spark.createDataFrame(rows, "game string, user_id string, session_creator string"))
    with_names = [df for df in kept if "string" in dict(df.dtypes).values()]
    assert len(kept) > 5 and len(with_names) == 1

