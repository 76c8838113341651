"""Session queries: sessionization, summaries, metrics and attribution."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, concat, lit

from clicktrail.columns import DEVICE, SESSION
from clicktrail.functions.dates import DateRange, local_day
from clicktrail.operators import identity, last_click, metrics, repair, touches, visits
from clicktrail.operators.sessions import (
    explode_native_labels,
    explode_platforms_and_native_labels,
    with_session_user,
)
from clicktrail.plans import channel_report
from clicktrail.plans.rules import DEVICE_RANGE
from clicktrail.plans.session_facts import label_valid_events
from clicktrail.queries import inputs
from clicktrail.queries.inputs import EVENT_COLUMNS, REPORT_DATES
from clicktrail.runtime import write_and_reread

METRICS_INSTANT = datetime(2026, 1, 13, 1, 30, tzinfo=timezone.utc)

_METRICS_KEY = (DEVICE, "ga_session_id")
_MONEY = ("shipping", "total_revenue")
_LABELS = ("session_attribution", "session_attribution_user_id")
_STAMPS = ("session_attribution_date", "session_attribution_date_user_id")


def next_session_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first session id at or after each valid event, within its device and date."""
    events = repair.next_session_id(_read_valid_events(spark, data_dir))
    return events.select(*EVENT_COLUMNS, "event_date", "next_id")


def repair_session_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid event's session key and whether it is original, backfilled or synthetic."""
    exported_id = col("ep_ga_session_id").alias("ga_session_id")
    events = repair.repair_session_ids(_read_valid_events(spark, data_dir))
    return events.select(
        *EVENT_COLUMNS, "event_date", exported_id, "session_key", "repair"
    )


def repair_session_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each valid event's device id and session key into a session id for display."""
    events = repair.repair_session_ids(_read_valid_events(spark, data_dir))
    return events.select(*EVENT_COLUMNS, concat(*SESSION).alias("session_id"))


def summarize_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each session and count its report rows, one per platform and native label pair."""
    summary_columns = (
        "event_date",
        "start_second",
        "user_id",
        "entry_touch",
        "last_touch",
    )
    row_count = array_size("native_labels").alias("report_rows")
    return inputs.sessions(spark, data_dir, native_labels=True).select(
        *SESSION, *summary_columns, row_count
    )


def backfill_user_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid event with the first user id seen in its session."""
    required_columns = *EVENT_COLUMNS, "event_date", "ep_ga_session_id", "user_id"
    events = write_and_reread(
        _read_valid_events(spark, data_dir).select(*required_columns)
    )
    repaired = repair.repair_session_ids(events).select(
        *EVENT_COLUMNS, "session_key", "user_id"
    )
    return with_session_user(write_and_reread(repaired))


def session_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date of each session's first event."""
    return inputs.sessions(spark, data_dir).select(*SESSION, "event_date")


def session_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp of each session's first event, in epoch seconds."""
    return inputs.sessions(spark, data_dir).select(*SESSION, "start_second")


def session_entry_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label of each session's first event, if that event is a touch."""
    return inputs.sessions(spark, data_dir).select(*SESSION, "entry_touch")


def session_last_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label of each session's last touch."""
    return inputs.sessions(spark, data_dir).select(*SESSION, "last_touch")


def session_touch_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's date, user, start time and touches, per platform and native label."""
    sessions = inputs.sessions(spark, data_dir, native_labels=True)
    return explode_platforms_and_native_labels(sessions).select(
        *SESSION,
        "platform",
        "ga_session_attr",
        "event_date",
        "user_id",
        col("start_second").alias("first_event_timestamp_seconds"),
        col("entry_touch").alias("first_value_traffic_source"),
        col("last_touch").alias("last_attribution_event_traffic_source"),
    )


def device_last_click(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each session to its entry touch, or else its device's last touch within 30 days."""
    return last_click.device_last_click(inputs.sessions(spark, data_dir)).select(
        *SESSION,
        "event_date",
        "session_attribution",
        "basis",
        "session_attribution_date",
    )


def user_last_click(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each session to its entry touch, or else its user's last touch on any device."""
    return last_click.user_last_click(inputs.sessions(spark, data_dir)).select(
        *SESSION,
        "event_date",
        "user_id",
        "session_attribution_user_id",
        col("basis_user_id").alias("basis"),
        "session_attribution_date_user_id",
    )


def untruncated_last_click(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's device- and user-level last-click labels without truncation."""
    return _attribute_by_device_and_user(spark, data_dir).select(*SESSION, *_LABELS)


def stamp_attribution_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source session start times for each session's device and user attribution."""
    return _attribute_by_device_and_user(spark, data_dir).select(*SESSION, *_STAMPS)


def default_to_direct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions that default to direct because they have no attributable touch."""
    unattributed = device_last_click(spark, data_dir).filter(col("basis") == "default")
    return unattributed.select(*SESSION, "event_date", "session_attribution")


def trim_to_report_window(
    spark: SparkSession, data_dir: str, dates: DateRange = REPORT_DATES
) -> DataFrame:
    """Return web sessions in the report window, using the warm-up days as attribution history."""
    rules = DEVICE_RANGE
    treated_events = inputs.treated(
        spark, data_dir, dates.with_history(rules.warm_up_days)
    )
    events = channel_report.filter_report_events(treated_events, dates, rules)
    attributed = channel_report.credit_sessions(
        channel_report.aggregate_sessions(events, rules), rules
    )
    report_sessions = channel_report.trim_to_report_window(attributed, dates)
    return report_sessions.select(*SESSION, "event_date", "session_attribution")


def blend_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the more recent of each session's device- and user-level last clicks."""
    truncated = last_click.cut_at_hyphen(
        _attribute_by_device_and_user(spark, data_dir), *_LABELS
    )
    blended = last_click.blend_identities(truncated)
    return blended.select(*SESSION, "event_date", *_LABELS, *_STAMPS, "attr_w_user_id")


def reconcile_native_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final channel and the matching rule for each session and native label."""
    sessions = inputs.sessions(spark, data_dir, native_labels=True)
    exploded = explode_native_labels(last_click.device_last_click(sessions))
    return last_click.reconcile_native_label(exploded, "session_attribution").select(
        *SESSION,
        "ga_session_attr",
        "event_date",
        "session_attribution",
        "final_session_attribution",
        "rule_number",
    )


def chained_last_click(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's last click, resetting the 30-day attribution window on every visit."""
    attributed = last_click.chained_last_click(inputs.sessions(spark, data_dir))
    return attributed.select(*SESSION, "channel", "hops")


def inactivity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize with a 30-minute inactivity timeout and count the repaired sessions per visit."""
    return visits.sessionize_by_inactivity(
        label_valid_events(inputs.treated(spark, data_dir))
    )


def identity_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each device to a person by transitively linking devices that share a user id."""
    return identity.resolve_identities(inputs.read_raw_events(spark, data_dir))


def session_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchases, distinct transactions, shipping and revenue.

    Results are grouped by device and exported session id.
    """
    metrics_df = metrics.session_metrics(inputs.treated(spark, data_dir))
    return metrics_df.select(
        *_METRICS_KEY, "purchase_events", "distinct_transactions", *_MONEY
    )


def session_purchase_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchase events per device and exported session id."""
    return session_metrics(spark, data_dir).select(*_METRICS_KEY, "purchase_events")


def session_distinct_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct valid transaction ids per device and exported session id."""
    return session_metrics(spark, data_dir).select(
        *_METRICS_KEY, "distinct_transactions"
    )


def session_shipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum shipping charged on purchases per device and exported session id."""
    return session_metrics(spark, data_dir).select(*_METRICS_KEY, "shipping")


def session_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue per device and exported session id, returning null where there is none."""
    return session_metrics(spark, data_dir).select(*_METRICS_KEY, "total_revenue")


def revenue_with_shipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum shipping on all events and add it to revenue, per device and exported session id."""
    metrics_df = metrics.session_metrics(inputs.treated(spark, data_dir))
    return metrics.add_shipping_to_revenue(metrics_df).select(*_METRICS_KEY, *_MONEY)


def join_session_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join device-level last-click attribution to metrics for sessions with an exported id."""
    attributed = device_last_click(spark, data_dir).select(
        *SESSION, "event_date", _LABELS[0]
    )
    return metrics.join_session_metrics(attributed, session_metrics(spark, data_dir))


def session_metrics_by_user(
    spark: SparkSession, data_dir: str, dates: DateRange = REPORT_DATES
) -> DataFrame:
    """Group web session metrics by event user id, separating activity before and after sign-in."""
    metrics_df = metrics.session_metrics(
        _read_web_events(spark, data_dir, dates), split_by=["user_id"]
    )
    return metrics_df.select(*_METRICS_KEY, "user_id", "purchase_events", *_MONEY)


def local_day_metrics(
    spark: SparkSession,
    data_dir: str,
    now: datetime = METRICS_INSTANT,
    time_zone: str = "America/Sao_Paulo",
    lag_days: int = 2,
) -> DataFrame:
    """Return web session metrics for the date `lag_days` before `now` in the shop's time zone."""
    day = local_day(now, time_zone, lag_days)
    metrics_df = metrics.session_metrics(
        _read_web_events(spark, data_dir, DateRange.single(day))
    )
    metrics_date = lit(day).alias("metrics_date")
    return metrics_df.select(*_METRICS_KEY, metrics_date, "purchase_events", *_MONEY)


def _read_valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return repair.filter_valid_events(
        touches.select_touch_columns(inputs.treated(spark, data_dir))
    )


def _attribute_by_device_and_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return last_click.both_last_clicks(inputs.sessions(spark, data_dir))


def _read_web_events(spark: SparkSession, data_dir: str, dates: DateRange) -> DataFrame:
    treated_events = inputs.treated(spark, data_dir, dates)
    return touches.filter_platform(touches.scan_report_window(treated_events, dates))
