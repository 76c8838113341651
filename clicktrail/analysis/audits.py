"""Audit where attribution rules reassign, drop or double-count credit and revenue."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from clicktrail.columns import DEVICE, SESSION
from clicktrail.functions.aggregates import Measure, sum_or_zero, total
from clicktrail.functions.dates import DateRange
from clicktrail.functions.labels import DIRECT, coalesce_to_direct
from clicktrail.functions.purchases import is_tracked_purchase
from clicktrail.operators.last_click import (
    find_prior_touches,
    attribute_last_click,
    reconcile_native_label,
)
from clicktrail.operators.repair import repair_selected_events
from clicktrail.operators.sessions import explode_native_labels
from clicktrail.operators.touches import scan_report_window
from clicktrail.plans.channel_report import (
    build_channel_reports,
    combine_attributions,
    aggregate_sessions,
    filter_report_events,
    build_report_sessions,
    with_final_label,
)
from clicktrail.plans.rules import BLENDED, DEVICE_RANGE, Rules
from clicktrail.plans.session_facts import (
    sales_aggregates,
    session_count,
    session_facts,
)
from clicktrail.runtime import materialize, scoped_parallelism

LOOKBACKS_TO_COMPARE = (1, 7, 14, 30, 60, 90)


def find_identity_mismatches(
    events_df: DataFrame, dates: DateRange, rules: Rules = BLENDED
) -> DataFrame:
    """Return report session rows where user-level and device-level attribution disagree.

    Covers all platforms and excludes rows whose user-level attribution is direct.
    """
    user_attribution = col("session_attribution_user_id")
    return (
        build_report_sessions(
            events_df, dates, rules.but(report_platform=None, blend_users=True)
        )
        .filter(~user_attribution.isin(col("session_attribution"), DIRECT))
        .select(
            *SESSION,
            "platform",
            "ga_session_attr",
            "event_date",
            "session_attribution",
            "session_attribution_user_id",
            "session_attribution_date",
            "session_attribution_date_user_id",
            "attr_w_user_id",
            "final_session_attribution",
            "purchases",
            "total_revenue",
            "shipping",
        )
    )


def compare_attribution_rules(
    events_df: DataFrame, dates: DateRange, variants: Mapping[str, Rules]
) -> DataFrame:
    """Return sessions, purchases and revenue per channel, pivoted by named rule variant."""
    measures = {
        "sessions": "sessions",
        "purchases": "purchases",
        "revenue": "total_revenue",
    }
    report_dfs = (
        df.select(
            "final_session_attribution", lit(name).alias("variant"), *measures.values()
        )
        for name, df in build_channel_reports(events_df, dates, variants).items()
    )
    totals = (
        sum_or_zero(when(col("variant") == name, col(column))).alias(
            f"{name}_{measure}"
        )
        for name in variants
        for measure, column in measures.items()
    )
    return (
        reduce(DataFrame.union, report_dfs)
        .groupBy("final_session_attribution")
        .agg(*totals)
    )


def summarize_native_reclassification(events_df: DataFrame) -> DataFrame:
    """Aggregate sessions and sales by native label, final channel and reconciliation rule.

    The totals are materialized eagerly so that parallelism can be sized for the input events.
    """
    facts_df = session_facts(events_df, native_labels=True)
    with scoped_parallelism(events_df):
        totals_df = materialize(
            reconcile_native_label(explode_native_labels(facts_df), computed="channel")
            .groupBy("ga_session_attr", "final_session_attribution", "rule_number")
            .agg(session_count(), *sales_aggregates())
        )
    native_sessions = F.sum("sessions").over(Window.partitionBy("ga_session_attr"))
    return totals_df.withColumn("share_of_native", col("sessions") / native_sessions)


def audit_hyphen_truncation(
    events_df: DataFrame, dates: DateRange, rules: Rules = BLENDED
) -> DataFrame:
    """Return the totals that hyphen truncation reassigns from each full `channel` to a `cut_label`.

    Both labels are final channels of the same report rows, so the result explains the entire
    difference between the report with and without truncation. `channels_merged` counts the full
    channels that map to the truncated label, including any channel already equal to it.
    """
    final_col = "final_session_attribution"
    untruncated_df = build_report_sessions(
        events_df, dates, rules.but(cut_at_hyphen=False)
    )
    truncated_df = combine_attributions(
        untruncated_df.withColumnRenamed(final_col, "channel"),
        rules.but(cut_at_hyphen=True),
    )
    return (
        with_final_label(truncated_df, rules)
        .groupBy("channel", col(final_col).alias("cut_label"))
        .agg(
            count_distinct(*SESSION).alias("sessions"),
            F.sum("purchases").alias("purchases"),
            sum_or_zero("total_revenue").alias("revenue"),
        )
        .withColumn("channels_merged", count("*").over(Window.partitionBy("cut_label")))
        .filter(col("channel") != col("cut_label"))
    )


def compare_lookbacks(
    sessions_df: DataFrame, days: Sequence[int] = LOOKBACKS_TO_COMPARE
) -> DataFrame:
    """Compare channel attribution of `aggregate_session_totals` rows across lookback windows.

    A session's prior touch (`donor`) is the same for every window; only its expiry differs. Prior
    touches are therefore computed once, regardless of how many windows are compared.
    """
    credit = attribute_last_click(col("lookback_days"))
    touch_age = when(
        credit.basis == "inherited", col("start_second") - col("donor.start_second")
    )
    return (
        find_prior_touches(sessions_df, DEVICE)
        .withColumn("lookback_days", explode(lit(list(days))))
        .groupBy("lookback_days", coalesce_to_direct(credit.touch).alias("channel"))
        .agg(
            session_count(),
            count(touch_age).alias("inherited_sessions"),
            *sales_aggregates(),
            avg(touch_age).alias("mean_donor_age_seconds"),
        )
    )


def audit_revenue_leakage(events_df: DataFrame, dates: DateRange) -> DataFrame:
    """Classify daily tracked web revenue by how the `DEVICE_RANGE` report counts it.

    Dropped revenue is labelled `no_device`, `no_session_id` or `outside_window` (by session date).
    The rest is `multiplied` if its session has several native labels, or else `reported_once`.
    """
    report_events_df = filter_report_events(events_df, dates, DEVICE_RANGE)
    sessions_df = aggregate_sessions(report_events_df, DEVICE_RANGE).filter(
        dates.covers()
    )
    label_counts_df = sessions_df.select(
        *SESSION, array_size("native_labels").alias("repeats")
    )
    revenue_df = (
        scan_report_window(report_events_df, dates)
        .filter(isnotnull("ec_purchase_revenue"))
        .groupBy("event_date", DEVICE, col("ep_ga_session_id").alias("session_key"))
        .agg(count("*").alias("events"), F.sum("ec_purchase_revenue").alias("revenue"))
    )
    outcome = (
        when(isnull(DEVICE), "no_device")
        .when(isnull("session_key"), "no_session_id")
        .when(isnull("repeats"), "outside_window")
        .when(col("repeats") > 1, "multiplied")
        .otherwise("reported_once")
    )
    return (
        revenue_df.join(label_counts_df, SESSION, "left")
        .groupBy("event_date", outcome.alias("outcome"))
        .agg(
            F.sum("events").alias("events"),
            F.sum("revenue").alias("revenue"),
            sum_or_zero(col("revenue") * col("repeats")).alias("reported_revenue"),
        )
    )


def find_duplicate_transactions(events_df: DataFrame) -> DataFrame:
    """Return transactions with multiple purchase events, with session, device and channel counts."""
    channels_df = session_facts(events_df).select(*SESSION, "channel")
    revenue = col("ec_purchase_revenue")
    purchases_df = repair_selected_events(
        events_df,
        is_tracked_purchase(),
        ["ec_transaction_id"],
        counted=total(revenue),
        greatest=Measure(F.max, revenue),
    )
    return (
        purchases_df.join(channels_df, SESSION)
        .groupBy(col("ec_transaction_id").alias("transaction_id"))
        .agg(
            F.sum("events").alias("purchase_events"),
            count_distinct(*SESSION).alias("sessions"),
            count_distinct(DEVICE).alias("devices"),
            count_distinct("channel").alias("channels"),
            F.min("event_timestamp").alias("first_timestamp"),
            F.max("event_timestamp").alias("last_timestamp"),
            F.sum("counted").alias("counted_revenue"),
            F.max("greatest").alias("single_revenue"),
        )
        .filter(col("purchase_events") > 1)
    )


def summarize_mid_session_touches(events_df: DataFrame) -> DataFrame:
    """Aggregate mid-session touches and the sessions inheriting them by `channel` and `last_touch`.

    A mid-session touch is a `last_touch` that occurs after the session's first timestamp and
    differs from its channel. It gets no credit for those `touched_sessions`, but is credited with
    the device's later untagged `sessions` and their `revenue`. Payment pages and coupon sites
    typically gain credit this way.
    """
    event_time = col("event_timestamp")
    facts_df = session_facts(
        events_df,
        first_instant=Measure(F.min, event_time),
        touch_instant=Measure(F.max, when(isnotnull("touch_label"), event_time)),
    )
    is_mid_session = col("touch_instant") > col("first_instant")
    flagged_df = facts_df.withColumn(
        "displaces", is_mid_session & (col("last_touch") != col("channel"))
    )

    def build_role(prefix: str, condition: Column, is_inherited: bool) -> Column:
        labels = (
            col(f"{prefix}{name}").alias(name) for name in ("channel", "last_touch")
        )
        return when(condition, struct(*labels, lit(is_inherited).alias("is_heir")))

    inherits_touch = (attribute_last_click().basis == "inherited") & col(
        "donor.displaces"
    )
    roles = array(
        build_role("", col("displaces"), False),
        build_role("donor.", inherits_touch, True),
    )
    is_inherited = col("is_heir")
    return (
        find_prior_touches(flagged_df, DEVICE, also=["channel", "displaces"])
        .select(inline(array_compact(roles)), "purchases", "revenue")
        .groupBy("channel", "last_touch")
        .agg(
            count_if(~is_inherited).alias("touched_sessions"),
            count_if(is_inherited).alias("sessions"),
            count_if(is_inherited & (col("purchases") > 0)).alias("buying_sessions"),
            sum_or_zero(when(is_inherited, col("revenue"))).alias("revenue"),
        )
    )


def summarize_cross_platform_flows(facts_df: DataFrame) -> DataFrame:
    """Aggregate sessions that inherit their user's last click by source and target platform."""
    credit = attribute_last_click()
    return (
        find_prior_touches(facts_df, "user_id", also=[*SESSION, "platform"])
        .filter(credit.basis == "inherited")
        .withColumnRenamed("channel", "device_channel")
        .groupBy(
            col("donor.platform").alias("donor_platform"),
            "platform",
            (col(f"donor.{DEVICE}") == col(DEVICE)).alias("same_device"),
            credit.touch.alias("channel"),
        )
        .agg(
            session_count(),
            count_if(col("device_channel") != credit.touch).alias(
                "relabelled_sessions"
            ),
            *sales_aggregates(),
        )
    )
