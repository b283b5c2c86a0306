"""Plain-SQL statements of what the models compute, for checking them.

Each ``.sql`` file beside the operators is one SELECT over named inputs (raw
tables or other statements).  ``chained_sql`` chains a statement with every
statement it depends on as WITH clauses, giving one query over the raw tables.
They follow the tables' definitions, not the steps of the Spark operators, so the
two forms check each other.
"""

from __future__ import annotations

from importlib import resources

# statement name -> names of the statements it reads (raw tables are not listed)
DEPENDENCIES: dict[str, tuple[str, ...]] = {
    "conformed_events": (),
    "play_session_properties": ("conformed_events",),
    "user_acquisition_dates": ("play_session_properties",),
    "social_session_instances": (),
    "social_session_creators": ("social_session_instances", "user_acquisition_dates"),
    "social_session_interactions": ("social_session_instances", "social_session_creators"),
    "social_session_metrics": ("social_session_interactions",),
    "enriched_events": ("conformed_events", "play_session_properties"),
    "user_properties": ("play_session_properties",),
    "user_activity": ("play_session_properties",),
    "cohort_retention": ("user_properties", "user_activity"),
    "retention_by_first_attributes": ("user_properties", "user_activity"),
    "new_vs_returning_daily": ("user_properties", "user_activity"),
    "social_vs_nonsocial_retention": ("user_properties", "user_activity", "social_session_instances"),
    "campaign_cohort_retention": ("user_activity",),
    "session_funnel_daily": ("play_session_properties",),
    "experiment_conversion": ("play_session_properties",),
    "experiment_exposures": ("conformed_events",),
    "experiment_assignment_conflicts": ("experiment_exposures",),
    "app_version_adoption": ("play_session_properties",),
    "time_to_first_purchase": ("play_session_properties",),
    "session_lengths": ("conformed_events",),
    "daily_active_users": (),
    "late_row_restatement_plan": (),
    "feed_quality_profile": (),
    "creator_tie_audit": ("social_session_creators",),
    "creator_acquisition_lag": ("social_session_creators",),
    "session_age_distribution": ("social_session_interactions",),
    "social_session_reach": ("social_session_interactions",),
    "top_creators": ("social_session_interactions",),
    "campaign_matches": ("social_session_interactions",),
    "campaign_social_summary": ("campaign_matches",),
    "viral_coefficient_by_campaign": ("campaign_matches",),
    "country_mismatch_dropouts": ("social_session_instances", "social_session_creators"),
    "heavy_hitter_social_sessions": (),
    "session_channel_switches": ("play_session_properties",),
    "peak_concurrent_sessions": ("conformed_events",),
    "purchase_paths": ("conformed_events",),
    "player_attribute_history": ("play_session_properties",),
}

STANDARD_FEEDS = {"floor": "2020-09-10", "third_table": "topic2_events", "third_floor": "2022-04-01",
                  "since": "0001-01-01"}
TOPIC3_FEEDS = dict(STANDARD_FEEDS, third_table="topic3_events")


def local_feeds(since: str) -> dict[str, str]:
    """Every reading from ``since`` on, with no history floor."""
    return {"floor": "0001-01-01", "third_table": "topic2_events", "third_floor": "0001-01-01", "since": since}


def statement(name: str, package: str = "playtrace.operators") -> str:
    """The text of one statement file, without its trailing semicolon."""
    return resources.files(package).joinpath(f"{name}.sql").read_text().strip().rstrip(";")


def _order(target: str, deps: dict[str, tuple[str, ...]]) -> list[str]:
    seen: list[str] = []

    def visit(n: str) -> None:
        for d in deps.get(n, ()):
            visit(d)
        if n not in seen:
            seen.append(n)

    visit(target)
    return seen


def chained_sql(target: str, feeds: dict[str, str] | None = None, final: str | None = None,
                  extra: dict[str, tuple[str, ...]] | None = None) -> str:
    """One query computing ``target`` from the raw tables.

    ``feeds`` fills the feed-reading template; ``final`` replaces the last
    SELECT (it may read ``target`` by name); ``extra`` adds dependencies of
    statements defined outside this package's list.
    """
    deps = dict(DEPENDENCIES, **(extra or {}))
    names = _order(target, deps)
    fill = feeds or STANDARD_FEEDS
    ctes = []
    for n in names:
        text = statement(n)
        if n == "conformed_events":
            text = text.format(**fill)
        ctes.append(f"{n} AS (\n{_strip_comments(text)}\n)")
    last = final or f"SELECT * FROM {target}"
    return "WITH " + ",\n".join(ctes) + "\n" + last


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
