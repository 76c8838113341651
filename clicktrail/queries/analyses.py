"""Audits, breakdowns and journey analyses over the full export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clicktrail.analysis import (
    ads,
    audits,
    breakdowns,
    multi_touch,
    orders,
    shopping,
    tracking,
    trends,
)
from clicktrail.columns import SESSION
from clicktrail.operators.identity import resolve_identities
from clicktrail.operators.journeys import add_step_numbers
from clicktrail.operators.normalize import normalize_events
from clicktrail.queries import inputs
from clicktrail.sources.export import read_table


def event_param_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile event parameter keys, their value types and whether they are extracted."""
    return tracking.profile_event_params(inputs.read_raw_events(spark, data_dir))


def tracking_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events that lack consent or need session or source repair, by day and platform."""
    return tracking.summarize_tracking_health(inputs.treated(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each platform's cumulative share of events and revenue by arrival delay in days."""
    events = normalize_events(
        inputs.read_raw_events(spark, data_dir), keep=["table_suffix"]
    )
    return tracking.summarize_arrival_delays(events)


def mid_session_touch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize mid-session touches and the later sessions reattributed to them."""
    return audits.summarize_mid_session_touches(inputs.treated(spark, data_dir))


def native_reclassification_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sessions and revenue by exported native label and final channel."""
    return audits.summarize_native_reclassification(inputs.treated(spark, data_dir))


def lookback_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare channel attribution across lookback windows from 1 to 90 days."""
    return audits.compare_lookbacks(inputs.sessions(spark, data_dir))


def duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transactions and count the sessions and channels they affect."""
    return audits.find_duplicate_transactions(inputs.treated(spark, data_dir))


def cross_platform_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize attribution across signed-in users' apps, browsers and devices."""
    return audits.summarize_cross_platform_flows(inputs.facts(spark, data_dir))


def channel_traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies in each channel's daily sessions against a trailing four-week baseline."""
    return trends.detect_traffic_anomalies(inputs.facts(spark, data_dir))


def campaign_keyword_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily sessions and sales by last-click channel, campaign, ad content and keyword."""
    return breakdowns.aggregate_by_campaign_and_keyword(inputs.treated(spark, data_dir))


def channel_period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up channel totals by day, week, month and all time, with exact distinct user counts."""
    return breakdowns.aggregate_by_period(inputs.facts(spark, data_dir))


def channel_segment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of sessions, engagement and sales over channel, device type and region."""
    return breakdowns.aggregate_by_segment(inputs.treated(spark, data_dir))


def landing_page_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sessions, engagement and revenue by channel and landing page."""
    return breakdowns.aggregate_by_landing_page(inputs.treated(spark, data_dir))


def new_and_returning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report new and returning visits by channel, separating those with missing export history."""
    return breakdowns.aggregate_by_visit_kind(inputs.treated(spark, data_dir))


def acquisition_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention and cumulative revenue of device cohorts by acquisition channel."""
    return breakdowns.aggregate_by_acquisition_cohort(inputs.treated(spark, data_dir))


def identity_graph_last_click(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily channel totals using person-level last click, including anonymous sessions."""
    identities = resolve_identities(inputs.read_raw_events(spark, data_dir))
    return breakdowns.aggregate_by_person_last_click(
        inputs.facts(spark, data_dir), identities
    )


def channel_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ordered funnel from product view to purchase for each channel."""
    return shopping.build_shopping_funnel(inputs.treated(spark, data_dir))


def promotion_last_click(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views, clicks and last-click-attributed purchases for each on-site promotion."""
    return shopping.compute_promotion_credit(inputs.treated(spark, data_dir))


def site_search_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report site search terms by channel, with subsequent refinements, exits and purchases."""
    return shopping.summarize_search_outcomes(inputs.treated(spark, data_dir))


def click_id_campaign_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich paid search events with the campaign and keyword from the ad click log."""
    columns = (*inputs.EVENT_COLUMNS, "gclid", "treated_manual_campaign_name")
    return ads.enrich_with_campaigns(
        inputs.treated(spark, data_dir).select(*columns),
        read_table(spark, data_dir, "ad_click_log"),
        read_table(spark, data_dir, "ad_campaigns"),
    )


def channel_return_on_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare attributed revenue with revised ad spend by week and channel."""
    return ads.return_on_spend(
        inputs.facts(spark, data_dir), inputs.spend(spark, data_dir)
    )


def net_revenue_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gross and net revenue by channel, attributing each recorded order once.

    Net revenue excludes cancellations and refunds.
    """
    current_orders = orders.current_orders(read_table(spark, data_dir, "order_updates"))
    return orders.net_revenue(current_orders, inputs.treated(spark, data_dir))


def purchase_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence of sessions that led to each purchase."""
    return add_step_numbers(inputs.steps(spark, data_dir)).select(
        *SESSION,
        col("closing_key").alias("purchase_session_key"),
        "step_number",
        "step_count",
        "channel",
        "seconds_before",
        "journey_revenue",
    )


def multi_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute channel credit under last, first, linear, position-based and time-decay models."""
    return multi_touch.compute_credit_by_model(inputs.steps(spark, data_dir))


def top_conversion_paths(
    spark: SparkSession, data_dir: str, limit: int = 100
) -> DataFrame:
    """Return the most frequent channel sequences that end in a purchase."""
    return multi_touch.get_top_paths(inputs.steps(spark, data_dir), limit)


def assisted_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count last-touch and assisted conversions for each channel."""
    return multi_touch.count_assisted_conversions(inputs.steps(spark, data_dir))
