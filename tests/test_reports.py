"""Test revenue attribution for each preset, including intentionally preserved quirks."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from clicktrail import (
    BLENDED,
    CORRECTED_BLENDED,
    DEVICE_DAILY,
    DEVICE_RANGE,
    DateRange,
    Rules,
    channel_report,
)
from clicktrail.columns import SESSION
from clicktrail.functions.dates import local_day
from clicktrail.operators.metrics import (
    join_session_metrics,
    sales_measures,
    session_metrics,
)
from clicktrail.operators.repair import filter_valid_events
from clicktrail.plans.channel_report import aggregate_sessions
from tests.builders import (
    DECEMBER,
    DIRECT,
    T,
    event,
    param,
    purchase,
    treated,
    values,
    visit,
)
from tests.comparison import assert_same_rows

CHANNEL_COLUMN = "final_session_attribution"


def collect_report_values(spark, rows, rules, *columns, dates=DECEMBER):
    return values(
        channel_report(treated(spark, rows), dates, rules), *columns, by="event_date"
    )


def test_revenue_is_counted_once_per_native_label_unless_corrected(spark):
    rows = [visit(T), purchase(T + 1, T, native="b / email")]
    assert collect_report_values(
        spark, rows, DEVICE_RANGE, CHANNEL_COLUMN, "total_revenue"
    ) == [
        (DIRECT, 10.0),
        ("b / email", 10.0),
    ]
    corrected = collect_report_values(
        spark, rows, CORRECTED_BLENDED, CHANNEL_COLUMN, "total_revenue"
    )
    assert corrected == [("b / email", 10.0)]


def test_purchase_without_session_id_is_dropped_unless_corrected(spark):
    rows = [purchase(T, None), visit(T + 5)]
    columns = ("sessions", "purchases", "total_revenue")
    assert collect_report_values(spark, rows, DEVICE_RANGE, *columns) == [(1, 0, None)]
    assert collect_report_values(spark, rows, CORRECTED_BLENDED, *columns) == [
        (1, 1, 10.0)
    ]


def test_purchase_without_timestamp_adds_revenue_but_is_not_sessionized(spark):
    overrides = {"event_timestamp": None, "native": "b / email"}
    rows = [visit(T), purchase(T, T, **overrides), purchase(T, 5, **overrides)]
    assert collect_report_values(
        spark, rows, DEVICE_RANGE, CHANNEL_COLUMN, "total_revenue"
    ) == [(DIRECT, 10.0)]


def test_cross_midnight_revenue_is_reported_only_when_range_covers_both_days(spark):
    rows = [visit(T + 42_600), purchase(T + 43_800, T + 42_600)]
    first_day = date(2025, 12, 1)
    second_day = date(2025, 12, 2)

    def collect_revenue(*bounds):
        dates = DateRange(*bounds)
        return collect_report_values(
            spark, rows, DEVICE_DAILY, "event_date", "total_revenue", dates=dates
        )

    assert collect_revenue(first_day, first_day) == [(first_day, None)]
    assert collect_revenue(second_day, second_day) == []
    assert collect_revenue(first_day, second_day) == [(first_day, 10.0)]


def test_only_blended_preset_truncates_labels_and_includes_app_touches(spark):
    rows = [
        visit(T, "my-blog / referral", user="u"),
        visit(T + 9, "in-app / push", user="u", device="phone", platform="IOS"),
        visit(T + 99, user="u"),
    ]
    assert collect_report_values(spark, rows, BLENDED, CHANNEL_COLUMN, "sessions") == [
        ("in", 1),
        ("my", 1),
    ]
    assert collect_report_values(
        spark, rows, DEVICE_RANGE, CHANNEL_COLUMN, "sessions"
    ) == [("my-blog / referral", 2)]


def test_daily_preset_counts_distinct_valid_transactions_but_sums_all_revenue(spark):
    transaction_ids = ["T1", "T1", "(not set)", "nao-aplicavel"]
    rows = [
        purchase(T, T, transaction=transaction_id) for transaction_id in transaction_ids
    ]
    assert collect_report_values(
        spark, rows, DEVICE_DAILY, "purchases", "total_revenue"
    ) == [(1, 40.0)]
    assert collect_report_values(
        spark, rows, DEVICE_RANGE, "purchases", "total_revenue"
    ) == [(4, 40.0)]


def test_revenue_with_shipping_includes_checkout_events_and_requires_both_amounts(
    spark,
):
    shipping_params = (param("shipping", 2.0),)
    rows = [
        event(T, T, params=shipping_params),
        purchase(T, T, params=shipping_params),
        purchase(T + 9, T + 9),
    ]
    rules = DEVICE_RANGE.but(shipping_in_revenue=True)
    assert collect_report_values(
        spark, rows, DEVICE_RANGE, "total_revenue", "shipping"
    ) == [(20.0, 2.0)]
    assert collect_report_values(spark, rows, rules, "total_revenue", "shipping") == [
        (14.0, 4.0)
    ]


def test_blending_is_noop_for_anonymous_web_traffic(dirty_treated):
    anonymous_df = dirty_treated.withColumn("user_id", lit(None).cast("string"))
    web_df = anonymous_df.filter(col("platform") == "WEB")
    assert_same_rows(
        channel_report(web_df, DECEMBER, BLENDED.but(cut_at_hyphen=False)),
        channel_report(web_df, DECEMBER, DEVICE_RANGE),
    )


def test_corrected_report_counts_all_valid_revenue_exactly_once(dirty_treated):
    report_df = channel_report(
        dirty_treated, rules=CORRECTED_BLENDED.but(report_platform=None)
    )
    (expected_revenue,) = (
        filter_valid_events(dirty_treated).agg(F.sum("ec_purchase_revenue")).first()
    )
    assert report_df.agg(F.sum("total_revenue")).first()[0] == pytest.approx(
        expected_revenue
    )


def test_report_is_independent_of_row_order_and_partitioning(configure, dirty_treated):
    expected = channel_report(dirty_treated, DECEMBER, BLENDED).toArrow()
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.shuffle.partitions", 5)
    reordered_df = dirty_treated.repartition(7).sortWithinPartitions(desc("event_name"))
    assert_same_rows(channel_report(reordered_df, DECEMBER, BLENDED), expected)


def test_sales_metrics_from_session_aggregation_match_joined_metrics(dirty_treated):
    sessions_df = aggregate_sessions(dirty_treated, BLENDED)
    columns = [*SESSION, *sales_measures()]
    joined_df = join_session_metrics(
        sessions_df.select(SESSION), session_metrics(dirty_treated)
    )
    assert_same_rows(
        sessions_df.filter("counted_events > 0").select(columns),
        joined_df.select(columns),
    )


def test_local_day_uses_given_timezone():
    timestamp = datetime(2026, 1, 13, 1, 30, tzinfo=timezone.utc)
    assert local_day(timestamp, "America/Sao_Paulo", lag_days=2) == date(2026, 1, 10)
    assert local_day(timestamp, "UTC", lag_days=2) == date(2026, 1, 11)


@pytest.mark.parametrize(
    "build",
    [
        lambda: DateRange(date(2025, 12, 2), date(2025, 12, 1)),
        lambda: Rules(lookback_days=-1),
        lambda: DEVICE_DAILY.but(metrics_on_repaired_key=True),
        lambda: local_day(datetime(2026, 1, 13), "UTC"),
    ],
)
def test_invalid_parameters_raise_value_error(build):
    with pytest.raises(ValueError):
        build()


def test_sentinel_and_placeholder_transactions_are_configurable(spark):
    rows = [visit(T, "n.a. / n.a."), purchase(T + 1, T, transaction="TEST-1")]
    rules = DEVICE_DAILY.but(sentinel="n.a.", placeholder_transactions=("TEST-%",))
    assert collect_report_values(
        spark, rows, DEVICE_DAILY, CHANNEL_COLUMN, "purchases"
    ) == [("n.a. / n.a.", 1)]
    assert collect_report_values(spark, rows, rules, CHANNEL_COLUMN, "purchases") == [
        (DIRECT, 0)
    ]
    assert collect_report_values(
        spark, rows, DEVICE_RANGE.but(sentinel="n.a."), CHANNEL_COLUMN
    ) == [DIRECT]
