"""Build reports of sessions and sales metrics by date and channel from treated events."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from operator import attrgetter

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, col, isnotnull

from clicktrail.functions.aggregates import earliest_value, count_where
from clicktrail.functions.dates import DateRange
from clicktrail.operators import last_click, metrics
from clicktrail.operators.repair import filter_events_with_key
from clicktrail.operators.sessions import (
    explode_platforms_and_native_labels,
    summarize_sessions,
    touch_measures,
)
from clicktrail.operators.touches import (
    TOUCH_COLUMNS,
    filter_platform,
    scan_lookback_window,
    scan_report_window,
)
from clicktrail.plans.rules import DEVICE_RANGE, Rules
from clicktrail.runtime import write_and_reread


def channel_report(
    treated: DataFrame, dates: DateRange | None = None, rules: Rules = DEVICE_RANGE
) -> DataFrame:
    """Aggregate revenue, shipping, sessions, purchases and users by report date and final channel.

    If `dates` is None, the report covers all dates.
    """
    return aggregate_report_totals(build_report_sessions(treated, dates, rules), rules)


def build_channel_reports(
    treated: DataFrame, dates: DateRange | None, variants: Mapping[str, Rules]
) -> dict[str, DataFrame]:
    """Build a `channel_report` for each named rule set in `variants`.

    Variants with the same `session_settings` share one pass over the events, which labels them once
    per distinct `touch_settings`. Those that also have the same `credit_settings` share the
    attribution lookback.
    """
    reports = {}
    for session_group in _group_variants_by_settings("session_settings", variants):
        rules_by_touch_settings = {
            rules.touch_settings: rules for rules in session_group.values()
        }
        base_rules, *other_rules = rules_by_touch_settings.values()
        events = filter_report_events(treated, dates, base_rules)
        sessions = aggregate_sessions(events, base_rules, dates, other_rules)
        if not any(rules.one_row_per_session for rules in session_group.values()):
            sessions = sessions.drop("first_native_label")
        attribution_groups = _group_variants_by_settings(
            "credit_settings", session_group
        )
        sessions = _materialize_if_reused(sessions, len(attribution_groups))
        suffixed_columns = [
            f"{column}_{n}"
            for column in touch_measures()
            for n in range(1, len(rules_by_touch_settings))
        ]
        for attribution_group in attribution_groups:
            # Compute full labels for all required identities; truncate and blend them per report.
            shared_rules = max(
                attribution_group.values(), key=attrgetter("blend_users")
            ).but(cut_at_hyphen=False)
            index = list(rules_by_touch_settings).index(shared_rules.touch_settings)
            touch_overrides = {
                column: col(f"{column}_{index}") for column in touch_measures() if index
            }
            labelled = sessions.withColumns(touch_overrides).drop(*suffixed_columns)
            attributed = _materialize_if_reused(
                _attribute_report_window(labelled, dates, shared_rules),
                len(attribution_group),
            )
            for name, rules in attribution_group.items():
                report_rows = _build_report_rows(
                    combine_attributions(attributed, rules), events, dates, rules
                )
                reports[name] = aggregate_report_totals(report_rows, rules)
    return reports


def build_report_sessions(
    treated: DataFrame, dates: DateRange | None, rules: Rules
) -> DataFrame:
    """Build the session rows that `channel_report` aggregates, with all labels and sales metrics."""
    events = filter_report_events(treated, dates, rules)
    attributed = _attribute_report_window(
        aggregate_sessions(events, rules, dates), dates, rules
    )
    return _build_report_rows(attributed, events, dates, rules)


def filter_report_events(
    treated: DataFrame, dates: DateRange | None, rules: Rules
) -> DataFrame:
    """Filter events to the report's input platform and date range, including warm-up days."""
    events = (
        scan_lookback_window(treated, dates, rules.warm_up_days) if dates else treated
    )
    return (
        filter_platform(events, rules.input_platform)
        if rules.input_platform
        else events
    )


def aggregate_sessions(
    treated: DataFrame,
    rules: Rules,
    metric_dates: DateRange | None = None,
    other_rules: Sequence[Rules] = (),
) -> DataFrame:
    """Aggregate sessions together with their sales metrics for `metric_dates` (default: all dates).

    Repair preserves existing session ids, so this is equivalent to a join with `session_metrics`
    but avoids a second scan and shuffle of the events. `counted_events` is 0 for sessions that the
    join would drop. Touches for `other_rules` are returned as `entry_touch_1`, `last_touch_1` and
    so on.
    """
    required_column = (
        "event_timestamp" if rules.metrics_on_repaired_key else "ep_ga_session_id"
    )
    is_counted = isnotnull(required_column)
    if metric_dates:
        is_counted &= metric_dates.covers()
    measures = {
        "first_native_label": earliest_value(col("ga_session_attr")),
        "counted_events": count_where(is_counted),
        **metrics.sales_measures(is_counted),
    }
    events = filter_events_with_key(treated.selectExpr(*TOUCH_COLUMNS))
    for index, variant in enumerate(other_rules, 1):
        labelled = variant.label_touches(events, variant.sentinel)
        events = labelled.withColumnRenamed("touch_label", f"touch_label_{index}")
        measures |= touch_measures(suffix=f"_{index}")
    labelled = rules.label_touches(events, rules.sentinel)
    return summarize_sessions(labelled, measures, tolerance=rules.repair_tolerance)


def credit_sessions(sessions: DataFrame, rules: Rules) -> DataFrame:
    """Add device-level last-click attribution, plus user-level and blended labels if enabled."""
    attribution_fn = (
        last_click.both_last_clicks
        if rules.blend_users
        else last_click.device_last_click
    )
    return combine_attributions(attribution_fn(sessions, rules.lookback_days), rules)


def combine_attributions(attributed: DataFrame, rules: Rules) -> DataFrame:
    """Truncate and blend the last-click labels as configured in `rules`."""
    label_columns = ["session_attribution"]
    if rules.blend_users:
        label_columns.append("session_attribution_user_id")
    if rules.cut_at_hyphen:
        attributed = last_click.cut_at_hyphen(attributed, *label_columns)
    return last_click.blend_identities(attributed) if rules.blend_users else attributed


def trim_to_report_window(attributed: DataFrame, dates: DateRange) -> DataFrame:
    """Drop warm-up sessions. Only safe after attribution, which needs their touches."""
    return attributed.filter(dates.covers())


def resolve_final_labels(attributed: DataFrame, rules: Rules) -> DataFrame:
    """Convert attributed sessions into report rows with a `final_session_attribution`."""
    purchases_column = (
        "distinct_transactions" if rules.distinct_transactions else "purchase_events"
    )
    report_rows = attributed.filter(col("counted_events") > 0).withColumnRenamed(
        purchases_column, "purchases"
    )
    if rules.shipping_in_revenue:
        report_rows = metrics.add_shipping_to_revenue(report_rows)
    if rules.one_row_per_session:
        report_rows = report_rows.withColumnRenamed(
            "first_native_label", "ga_session_attr"
        )
        if rules.report_platform:
            report_rows = report_rows.filter(
                array_contains("native_labels.platform", rules.report_platform)
            )
    else:
        report_rows = explode_platforms_and_native_labels(report_rows)
        if rules.report_platform:
            report_rows = filter_platform(report_rows, rules.report_platform)
    return with_final_label(report_rows, rules)


def with_final_label(report_rows: DataFrame, rules: Rules) -> DataFrame:
    attribution_column = (
        "attr_w_user_id" if rules.blend_users else "session_attribution"
    )
    return last_click.reconcile_native_label(
        report_rows, attribution_column, rules.weak_native_labels
    )


def aggregate_report_totals(report_rows: DataFrame, rules: Rules) -> DataFrame:
    split_by = ["session_attribution"] if rules.show_device_label else []
    return metrics.total_by_channel(report_rows, split_by)


def _group_variants_by_settings(
    settings_attr: str, variants: Mapping[str, Rules]
) -> list[dict[str, Rules]]:
    groups = defaultdict(dict)
    for name, rules in variants.items():
        groups[getattr(rules, settings_attr)][name] = rules
    return list(groups.values())


def _materialize_if_reused(df: DataFrame, num_consumers: int) -> DataFrame:
    return write_and_reread(df) if num_consumers > 1 else df


def _attribute_report_window(
    sessions: DataFrame, dates: DateRange | None, rules: Rules
) -> DataFrame:
    if dates is None:
        return credit_sessions(sessions, rules)
    # Warm-up sessions only supply touches, so filter out those without one before the lookback.
    relevant_sessions = sessions.filter(dates.covers() | isnotnull("last_touch"))
    return trim_to_report_window(credit_sessions(relevant_sessions, rules), dates)


def _build_report_rows(
    attributed: DataFrame, events: DataFrame, dates: DateRange | None, rules: Rules
) -> DataFrame:
    if rules.distinct_transactions:
        # Partial distinct counts cannot be merged, so this measure is computed separately and joined.
        report_events = scan_report_window(events, dates) if dates else events
        placeholders = rules.placeholder_transactions
        attributed = metrics.with_distinct_transactions(
            attributed, report_events, placeholders
        )
    return resolve_final_labels(attributed, rules)
