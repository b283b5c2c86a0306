"""Report jobs over a folder of input tables.

Each job builds (and stores) the models its report reads, then returns the
report as a DataFrame computed from the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playtrace import schemas
from playtrace.operators import (activity, ad_credit, audiences, graph, players, propensity, readouts, session_flow, session_reports,
                                 social_reports, users)
from playtrace.plans import jobs, models
from playtrace.plans.workspace import Warehouse
from playtrace.sources.feeds import ALL_ACTIVITY_TABLES, PLAY_TABLES, conformed_feeds
from playtrace.sources.tables import TablePaths, read_input, read_stored

#: The stored models that each model is made of.
_READS = {"properties": (), "instances": (), "creators": ("properties", "instances"), "interactions": ("instances", "creators")}


class Stored:
    """The stored models of one report run, built on first use in dependency order."""

    def __init__(self, spark: SparkSession, source_dir: str, name: str):
        self.spark = spark
        self.paths = TablePaths.in_folder(source_dir)
        self.wh = Warehouse.fresh(spark, name)
        self._built: set[str] = set()

    def _need(self, model: str) -> None:
        if model in self._built:
            return
        for earlier in _READS[model]:
            self._need(earlier)
        if model == "properties":
            models.build_properties(self.spark, self.paths, self.wh)
        elif model == "instances":
            models.build_instances(self.spark, self.paths, self.wh)
        elif model == "creators":
            models.build_creators(self.spark, self.wh)
        else:
            models.build_interactions(self.spark, self.wh)
        self._built.add(model)

    def properties(self) -> DataFrame:
        self._need("properties")
        return read_stored(self.spark, self.wh.properties, schemas.PLAY_SESSION_PROPERTIES)

    def instances(self) -> DataFrame:
        self._need("instances")
        return read_stored(self.spark, self.wh.instances, schemas.SOCIAL_SESSION_INSTANCES)

    def creators(self) -> DataFrame:
        self._need("properties")
        self._need("creators")
        return read_stored(self.spark, self.wh.creators, schemas.SOCIAL_SESSION_CREATORS)

    def interactions(self) -> DataFrame:
        self._need("properties")
        self._need("interactions")
        return read_stored(self.spark, self.wh.interactions, schemas.SOCIAL_SESSION_INTERACTIONS)

    def conformed(self) -> DataFrame:
        """The conformed feeds, read from the raw tables (pruned scans) rather than
        stored: a second copy of every event would cost more than rescanning."""
        return conformed_feeds(self.spark, self.paths)

    def user_properties(self) -> DataFrame:
        """User properties aggregated from the stored session properties."""
        return users.user_properties(self.properties())

    def labels(self) -> DataFrame:
        return read_input(self.spark, self.paths, "campaign_users")

    def raw(self) -> dict[str, DataFrame]:
        return {t: read_input(self.spark, self.paths, t) for t in ALL_ACTIVITY_TABLES}


# ---- users and retention ------------------------------------------------------------

def enriched_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every conformed play event with six properties of its session."""
    s = Stored(spark, source_dir, "enriched_events")
    return users.enriched_events(s.conformed(), s.properties())


def user_properties(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user and game: acquisition date and time and first-session attributes."""
    return Stored(spark, source_dir, "user_properties").user_properties()


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Day-N retention (N = 0..30) per game and acquisition cohort."""
    s = Stored(spark, source_dir, "cohort_retention")
    return users.cohort_retention(s.user_properties(), s.properties())


def retention_by_first_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Day-1 and day-7 retention by game, first channel and first entry point."""
    s = Stored(spark, source_dir, "retention_by_first_attributes")
    return users.retention_by_first_attributes(s.user_properties(), s.properties())


def new_vs_returning_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day and game: active users split into new and returning."""
    s = Stored(spark, source_dir, "new_vs_returning_daily")
    return users.new_vs_returning_daily(s.properties(), s.user_properties())


def social_vs_nonsocial_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Day-7 retention of users social on their acquisition day versus the rest."""
    s = Stored(spark, source_dir, "social_vs_nonsocial_retention")
    return users.social_vs_nonsocial_retention(s.user_properties(), s.properties(), s.instances())


def campaign_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Day-1 and day-7 retention of campaign-labelled users per campaign and cohort."""
    s = Stored(spark, source_dir, "campaign_cohort_retention")
    return users.campaign_cohort_retention(s.labels(), s.properties())


# ---- sessions and experiments ---------------------------------------------------------

def session_funnel_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per acquisition day and game: sessions reaching each milestone."""
    return session_reports.session_funnel_daily(Stored(spark, source_dir, "session_funnel_daily").properties())


def experiment_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchase conversion per game, experiment and group."""
    return session_reports.experiment_conversion(Stored(spark, source_dir, "experiment_conversion").properties())


def experiment_exposures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each user's exposures per game, test and group."""
    return session_reports.experiment_exposures(Stored(spark, source_dir, "experiment_exposures").conformed())


def experiment_assignment_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per game and test: users in several groups or in none."""
    s = Stored(spark, source_dir, "experiment_assignment_conflicts")
    return session_reports.experiment_assignment_conflicts(session_reports.experiment_exposures(s.conformed()))


def app_version_adoption(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each day's new sessions per game running each app version."""
    return session_reports.app_version_adoption(Stored(spark, source_dir, "app_version_adoption").properties())


def time_to_first_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per game: seconds from session start to first purchase."""
    return session_reports.time_to_first_purchase(Stored(spark, source_dir, "time_to_first_purchase").properties())


def session_length_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate p50/p90/p99 session length per game."""
    s = Stored(spark, source_dir, "session_length_quantiles")
    return session_reports.session_length_quantiles(s.conformed())


def session_channel_switches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per acquisition day and game: sessions that switched channel part-way."""
    return session_reports.session_channel_switches(Stored(spark, source_dir, "session_channel_switches").properties())


# ---- activity and feed quality --------------------------------------------------------

def daily_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact distinct active users per event day and game across all feeds."""
    return activity.daily_active_users(Stored(spark, source_dir, "daily_active_users").raw())


def approx_daily_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """HyperLogLog estimate of daily active users per day and game."""
    return activity.approx_daily_active_users(Stored(spark, source_dir, "approx_daily_active_users").raw())


def feed_quality_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per feed and partition date: rows, repeats, missing ids, late and early rows."""
    return activity.feed_quality_profile(Stored(spark, source_dir, "feed_quality_profile").raw())


def late_row_restatement_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Event days with rows too late for the two-day restatement window."""
    return activity.late_row_restatement_plan(Stored(spark, source_dir, "late_row_restatement_plan").raw())


# ---- social reports ---------------------------------------------------------------------

def creator_tie_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Social sessions whose creator is ambiguous because of tied first touches."""
    return social_reports.creator_tie_audit(Stored(spark, source_dir, "creator_tie_audit").creators())


def creator_acquisition_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from acquisition to creating a social session, per game."""
    return social_reports.creator_acquisition_lag(Stored(spark, source_dir, "creator_acquisition_lag").creators())


def session_age_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Interactions by social session age per game."""
    s = Stored(spark, source_dir, "session_age_distribution")
    return social_reports.session_age_distribution(s.interactions())


def social_session_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lifetime reach of each social session."""
    return social_reports.social_session_reach(Stored(spark, source_dir, "social_session_reach").interactions())


def top_creators(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top ten creators per game by users brought in, ties kept."""
    return social_reports.top_creators(Stored(spark, source_dir, "top_creators").interactions())


def campaign_social_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day, game and campaign: creators, sessions, reached and new users."""
    s = Stored(spark, source_dir, "campaign_social_summary")
    return social_reports.campaign_social_summary(s.interactions(), s.labels())


def viral_coefficient_by_campaign(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per campaign: creators, users they brought in, and users per creator."""
    s = Stored(spark, source_dir, "viral_coefficient_by_campaign")
    return social_reports.viral_coefficient_by_campaign(s.interactions(), s.labels())


def country_mismatch_dropouts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day and game: instances matched, lost to country mismatch or NULL, or sessionless."""
    s = Stored(spark, source_dir, "country_mismatch_dropouts")
    return social_reports.country_mismatch_dropouts(s.instances(), s.creators())


def heavy_hitter_social_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Social session ids carrying more than 1% of social feed rows."""
    s = Stored(spark, source_dir, "heavy_hitter_social_sessions")
    return social_reports.heavy_hitter_social_sessions(read_input(spark, s.paths, "social_feed"))


def approx_social_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Social metrics with approximate distinct counts."""
    s = Stored(spark, source_dir, "approx_social_metrics")
    return social_reports.approx_social_metrics(s.interactions(), s.labels())


# ---- graph ---------------------------------------------------------------------------------

def social_graph_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Connected groups of players linked by shared social sessions, per game."""
    return graph.social_graph_components(Stored(spark, source_dir, "social_graph_components").instances())


def referral_generations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Depth of each player in the chains of who brought whom, per game."""
    s = Stored(spark, source_dir, "referral_generations")
    return graph.referral_generations(s.interactions(), s.creators())


def transitive_campaign_credit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Players reached through social chains, credited to the origin creator's campaigns."""
    s = Stored(spark, source_dir, "transitive_campaign_credit")
    return graph.transitive_campaign_credit(s.interactions(), s.creators(), s.labels())


def influence_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Creators scored by direct and indirect influence over the referral graph."""
    return graph.influence_rank(Stored(spark, source_dir, "influence_rank").interactions())


# ---- readouts -----------------------------------------------------------------------------

def creator_rule_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per game: how often inferred creators are those of the creation receipts."""
    s = Stored(spark, source_dir, "creator_rule_accuracy")
    return readouts.creator_rule_accuracy(s.creators(), read_input(spark, s.paths, "creation_receipts"))


def lapsed_player_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day and game: lapsed players who come back, socially or not, and stay."""
    s = Stored(spark, source_dir, "lapsed_player_returns")
    return readouts.lapsed_player_returns(s.properties(), s.interactions())


def experiment_readout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per experiment group: later return and purchases against the test's other users."""
    s = Stored(spark, source_dir, "experiment_readout")
    return readouts.experiment_readout(session_reports.experiment_exposures(s.conformed()), s.properties())


def social_uplift_on_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per game: effect of social play on the first day on day-7 retention."""
    s = Stored(spark, source_dir, "social_uplift_on_retention")
    return readouts.social_uplift_on_retention(s.user_properties(), s.properties(), s.instances())


def player_identity_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The player behind each id of the five play feeds."""
    paths = TablePaths.in_folder(source_dir)
    return readouts.player_identity_groups([read_input(spark, paths, t) for t in PLAY_TABLES])


def stored_session_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per acquisition date: what insert-only session properties lack against a fresh build."""
    return readouts.stored_session_drift(jobs.play_session_properties_daily(spark, source_dir),
                                         jobs.play_session_properties_build(spark, source_dir))


def creator_identification_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per game: how often a learned creator and the earliest participant are the one that creation receipts name."""
    paths = TablePaths.in_folder(source_dir)
    return propensity.creator_identification(read_input(spark, paths, "social_feed"), read_input(spark, paths, "creation_receipts"))


def retention_propensity_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """How well first-day behaviour predicts which new players return on day 7, on the latest cohorts."""
    s = Stored(spark, source_dir, "retention_propensity_model")
    return propensity.retention_propensity(s.user_properties(), s.properties(), s.instances())


def purchase_propensity_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """How well a play session's start predicts a purchase in it, on the latest sessions."""
    return propensity.purchase_propensity(Stored(spark, source_dir, "purchase_propensity_model").properties())


def player_lifetime_curves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per game and monthly cohort: share of players who haven't lapsed after so many days, with bounds."""
    return audiences.player_lifetime_curves(Stored(spark, source_dir, "player_lifetime_curves").properties())


def campaign_audience_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per pair of campaigns: socially reached users that both have, and those of only one."""
    s = Stored(spark, source_dir, "campaign_audience_overlap")
    return audiences.campaign_audience_overlap(s.interactions(), s.labels())


def ad_credit_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per game and ad: its part in the purchases of socially reached users, by what would be lost without it."""
    s = Stored(spark, source_dir, "ad_credit_split")
    return ad_credit.ad_credit_split(s.interactions(), s.labels(), s.properties())


def purchase_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per game: common event paths through play sessions, and how often they lead to a purchase."""
    return session_flow.purchase_paths(Stored(spark, source_dir, "purchase_paths").conformed())


def peak_concurrent_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day and game: the most play sessions open at once, and when."""
    return session_flow.peak_concurrent_sessions(Stored(spark, source_dir, "peak_concurrent_sessions").conformed())


def player_attribute_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per player and game: country, app version and channel with the times from and until which they held."""
    return players.player_attribute_history(Stored(spark, source_dir, "player_attribute_history").properties())
