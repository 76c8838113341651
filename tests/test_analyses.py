"""Test audit and breakdown queries against hand-computed results for a small synthetic shop.

Ann is referred by a blog on her phone. Two days later she purchases on her laptop, where a payment
page adds a mid-session touch. A week after that she reloads the receipt, duplicating the purchase
event. Bob arrives via a paid click, gets a mid-session touch from a coupon site, and returns the
next day to purchase. One more purchase comes from a visitor who did not consent to tracking.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timezone

import pytest

from clicktrail.analysis.audits import summarize_mid_session_touches
from clicktrail.analysis.trends import detect_traffic_anomalies
from clicktrail.queries import maintenance
from clicktrail.queries.catalog import QUERIES
from tests.builders import (
    DAY,
    DIRECT,
    T,
    event,
    param,
    purchase,
    treated,
    visit,
    write_table,
)

BLOG = "my-blog / referral"
PAID = "google / cpc"
COUPON = "coupon / site"
PAYMENT = "pay / page"
APP = "in-app / push"
DEC_1, DEC_2, DEC_3, DEC_8, DEC_10 = (date(2025, 12, day) for day in (1, 2, 3, 8, 10))
SALE = T + 2 * DAY
RELOAD = T + 9 * DAY
RETURN = T + DAY
NOON = datetime.fromtimestamp(T, timezone.utc)

ANN = {"device": "laptop", "user": "ann"}
BANNER = {"params": (param("promotion_id", "banner"),)}
FROM_SEARCH = {
    "traffic_source": {"source": "google", "medium": "cpc"},
    "geo": {"region": "North"},
}
CLICK = {"gclid": "g1", "manual_campaign_name": "winter", "manual_term": "boots"}
TABLES = {
    "raw_events": [
        visit(T, BLOG, device="phone", user="ann", url="/post?x=1"),
        visit(SALE, name="view_item", url="/boots", **ANN),
        event(SALE + 1, SALE, name="view_promotion", **ANN, **BANNER),
        event(SALE + 2, SALE, name="select_promotion", **ANN, **BANNER),
        event(SALE + 3, None, name="add_to_cart", **ANN),
        event(SALE + 4, SALE, name="begin_checkout", **ANN),
        purchase(SALE + 5, SALE, 700.0, touch=PAYMENT, transaction="A", **ANN),
        purchase(RELOAD, RELOAD, 700.0, transaction="A", **ANN),
        visit(
            T,
            device="bob",
            name="view_item",
            url="/boots#top",
            collected=CLICK,
            **FROM_SEARCH,
        ),
        event(T + 60, T, COUPON, device="bob"),
        purchase(
            RETURN, RETURN, 50.0, device="bob", transaction="B", native="mail / email"
        ),
        visit(T, APP, device="tablet", platform="IOS"),
        purchase(T, None, 9.0, device=None, table_suffix="20251203"),
    ],
    "ad_campaigns": [
        {
            "campaign_id": 1,
            "ad_source": "google",
            "ad_medium": "cpc",
            "campaign_name": "Boots",
        }
    ],
    "ad_click_log": [
        {"gclid": "g1", "campaign_id": 1, "search_keyword": "k", "clicked_at": NOON}
    ],
    "ad_costs": [
        {
            "ad_id": 1,
            "campaign_id": 1,
            "cost_date": DEC_2,
            "spend": spend,
            "loaded_at": loaded_at,
        }
        for spend, loaded_at in ((99.0, NOON), (20.0, NOON.replace(day=5)))
    ],
    "order_updates": [
        {
            "update_id": n,
            "transaction_id": order_id,
            "order_status": status,
            "order_total": total,
        }
        for n, (order_id, status, total) in enumerate(
            [
                ("A", "paid", 690.0),
                ("B", "paid", 50.0),
                ("B", "refunded", 50.0),
                ("C", "paid", 5.0),
            ]
        )
    ],
}

# Query name -> (filter condition, selected columns, complete set of expected rows).
EXPECTED_RESULTS = {
    "attribution_disagreements": (
        "true",
        "session_key session_attribution session_attribution_user_id total_revenue",
        [(SALE, DIRECT, "my", 700)],
    ),
    "hyphen_cut_audit": ("true", "*", [(BLOG, "my", 2, 1, 700, 1)]),
    "mid_session_touch_audit": (
        "true",
        "*",
        [(PAID, COUPON, 1, 1, 1, 50), (DIRECT, PAYMENT, 1, 1, 1, 700)],
    ),
    "report_variant_comparison": (
        "range_revenue != blended_revenue",
        "final_session_attribution daily_purchases daily_revenue range_revenue blended_revenue",
        [(DIRECT, 1, 700, 700, 0), ("my", 0, 0, 0, 700)],
    ),
    "native_reclassification_matrix": (
        "purchases > 0",
        "ga_session_attr final_session_attribution rule_number revenue share_of_native",
        [
            ("mail / email", "mail / email", 5, 50, 1),
            (None, DIRECT, 4, 700, 0.2),
            (None, PAYMENT, 4, 700, 0.2),
        ],
    ),
    "lookback_sensitivity": (
        "lookback_days <= 7 AND purchases > 0",
        "lookback_days channel revenue mean_donor_age_seconds",
        [
            (1, COUPON, 50, DAY),
            (1, DIRECT, 1400, None),
            (7, COUPON, 50, DAY),
            (7, DIRECT, 700, None),
            (7, PAYMENT, 700, 7 * DAY),
        ],
    ),
    "revenue_leakage_audit": (
        "true",
        "*",
        [
            (DEC_1, "no_device", 1, 9, 0),
            (DEC_2, "reported_once", 1, 50, 50),
            (DEC_3, "reported_once", 1, 700, 700),
            (DEC_10, "reported_once", 1, 700, 700),
        ],
    ),
    "duplicate_transactions": (
        "true",
        "transaction_id purchase_events sessions devices channels counted_revenue single_revenue",
        [("A", 2, 2, 1, 2, 1400, 700)],
    ),
    "cross_platform_credit": (
        "true",
        "same_device channel sessions relabelled_sessions revenue",
        [(False, BLOG, 1, 1, 700), (True, PAYMENT, 1, 0, 700)],
    ),
    "campaign_keyword_report": (
        "campaign IS NOT NULL OR purchases > 0",
        "event_date channel campaign keyword revenue",
        [
            (DEC_1, PAID, "winter", "boots", 0),
            (DEC_2, COUPON, None, None, 50),
            (DEC_3, DIRECT, None, None, 700),
            (DEC_10, PAYMENT, None, None, 700),
        ],
    ),
    "channel_period_rollup": (
        "channel IS NULL AND grain IN ('week', 'all')",
        "period_start sessions users signed_in_users revenue",
        [(DEC_1, 5, 4, 1, 750), (DEC_8, 1, 1, 1, 700), (None, 6, 4, 1, 1450)],
    ),
    "channel_segment_cube": (
        "channel IS NULL AND canal_dispositivo IS NULL",
        "state sessions users revenue conversion_rate",
        [
            ("North", 1, 1, 0, 0),
            ("(unknown)", 5, 4, 1450, 0.6),
            (None, 6, 4, 1450, 0.5),
        ],
    ),
    "landing_page_report": (
        "landing_page IS NOT NULL",
        "channel landing_page buying_sessions revenue",
        [(BLOG, "/post", 0, 0), (PAID, "/boots", 0, 0), (DIRECT, "/boots", 1, 700)],
    ),
    "acquisition_cohorts": (
        "true",
        "acquisition_channel week_number cohort_devices active_devices cumulative_revenue",
        [
            (PAID, 0, 1, 1, 50),
            ("(unknown)", 0, 3, 3, 700),
            ("(unknown)", 1, 3, 1, 1400),
        ],
    ),
    "identity_graph_last_click": (
        "relabelled_sessions > 0",
        "event_date channel people revenue",
        [(DEC_3, BLOG, 1, 700)],
    ),
    "event_param_profile": (
        "true",
        "param_key events string_values int_values last_shard",
        [
            ("ga_session_id", 11, 0, 11, "20251210"),
            ("page_location", 3, 3, 0, "20251203"),
            ("promotion_id", 2, 2, 0, "20251203"),
        ],
    ),
    "tracking_health_daily": (
        "events > 1",
        "event_date events no_device borrowed_ids synthetic_ids source_corrected",
        [(DEC_1, 4, 1, 0, 0, 1), (DEC_3, 6, 0, 1, 0, 0)],
    ),
    "late_arrival_profile": (
        "platform = 'WEB'",
        "days_late events revenue events_share_so_far",
        [(0, 11, 1450, 11 / 12), (2, 1, 9, 1)],
    ),
    "channel_funnel": (
        "viewed > 0",
        "*",
        [(DIRECT, 1, 1, 1, 1, 1), (PAID, 1, 1, 0, 0, 0)],
    ),
    "promotion_last_click": (
        "true",
        "*",
        [("banner", 1, 1, 1, 700), (None, 0, 0, 2, 750)],
    ),
    "click_id_campaign_lookup": (
        "true",
        "user_pseudo_id matched search_keyword campaign_name",
        [("bob", True, "k", "Boots")],
    ),
    "channel_return_on_spend": (
        f"channel IN ('{PAID}', '{COUPON}')",
        "week_start channel spend sessions revenue return_on_spend",
        [(DEC_1, PAID, 20, 1, 0, 0), (DEC_1, COUPON, 0, 1, 50, None)],
    ),
    "net_revenue_by_channel": (
        "true",
        "*",
        [(DIRECT, 1, 0, 690, 690), (COUPON, 1, 1, 50, 0), ("(untracked)", 1, 0, 5, 5)],
    ),
    "assisted_conversions": (
        "true",
        "*",
        [
            (PAYMENT, 1, 0, 700, 0, 0),
            (DIRECT, 2, 0, 750, 0, 0),
            (COUPON, 0, 1, 0, 50, None),
        ],
    ),
    "select_touch_columns": (
        "gclid IS NOT NULL",
        "gclid treated_manual_campaign_name CONTEUDO_ANUNCIO KEYWORD ep_ga_session_number",
        [("g1", "winter", None, "boots", None)],
    ),
}


@pytest.fixture(scope="module")
def answers(request, spark, tmp_path_factory):
    """Yield a future per selected query. Queries run concurrently as planning dominates runtime."""
    data_dir = tmp_path_factory.mktemp("shop")
    for table, rows in TABLES.items():
        write_table(data_dir, table, rows)

    def run_query(name):
        condition, cols, _ = EXPECTED_RESULTS[name]
        return (
            QUERIES[name](spark, str(data_dir))
            .where(condition)
            .select(cols.split())
            .collect()
        )

    selected_tests = [
        item for item in request.session.items if "answers" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        query_names = (item.callspec.params["name"] for item in selected_tests)
        yield {name: pool.submit(run_query, name) for name in query_names}


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_returns_expected_rows(answers, name):
    actual = answers[name].result()
    expected = EXPECTED_RESULTS[name][-1]
    assert (len(actual), set(map(tuple, actual))) == (len(expected), set(expected))


def test_audits_reconcile_with_reports(spark, dirty_dir):
    names = (
        "blended_report untruncated_blended_report hyphen_cut_audit device_range_report"
    )
    names += " revenue_leakage_audit report_variant_comparison"
    with ThreadPoolExecutor(4) as pool:
        results = pool.map(
            lambda name: QUERIES[name](spark, dirty_dir).toPandas(), names.split()
        )
    truncated_pdf, untruncated_pdf, audit_pdf, device_pdf, leakage_pdf, variants_pdf = (
        results
    )

    def sum_revenue_by_channel(report_pdf):
        return report_pdf.groupby("final_session_attribution").total_revenue.sum()

    gained, lost = (
        audit_pdf.groupby(column).revenue.sum() for column in ("cut_label", "channel")
    )
    adjusted = (
        sum_revenue_by_channel(untruncated_pdf)
        .add(gained, fill_value=0)
        .sub(lost, fill_value=0)
    )
    assert audit_pdf.revenue.sum() > 0
    assert (
        adjusted.sub(sum_revenue_by_channel(truncated_pdf), fill_value=0).abs().max()
        < 1e-6
    )
    for revenue in (
        leakage_pdf.reported_revenue,
        variants_pdf.daily_revenue,
        variants_pdf.range_revenue,
    ):
        assert revenue.sum() == pytest.approx(device_pdf.total_revenue.sum())


def test_mid_session_touch_audit_counts_only_inherited_attribution(spark):
    uninherited_touch = [visit(T, "a / a"), purchase(T + 5, T, 50.0, touch=PAYMENT)]
    tied_entry_touches = [visit(T, touch, device="d2") for touch in ("a / a", "b / b")]
    rows = [
        *uninherited_touch,
        *tied_entry_touches,
        purchase(RETURN, RETURN, device="d2"),
    ]
    assert summarize_mid_session_touches(treated(spark, rows)).collect() == [
        ("a / a", PAYMENT, 1, 0, 0, 0)
    ]


def test_detects_spike_and_drop_against_flat_four_week_baseline(spark):
    baseline = [
        (channel, date(2025, 11, day)) for channel in "abc" for day in range(3, 31)
    ] * 10
    today = [("a", DEC_1)] * 16 + [("b", DEC_1)] * 15
    facts_df = spark.createDataFrame(
        baseline + today, "channel string, event_date date"
    )
    assert sorted(detect_traffic_anomalies(facts_df).collect()) == [
        ("a", DEC_1, 16, 10, 0, "spike"),
        ("b", DEC_1, 15, 10, 0, "normal"),
        ("c", DEC_1, 0, 10, 0, "drop"),
    ]


def test_snapshot_deduplicates_redelivered_intraday_purchase(spark, tmp_path):
    deliveries = [
        purchase(RETURN, RETURN, 40.0, received_at=NOON.replace(day=n)) for n in (2, 3)
    ]
    write_table(tmp_path, "raw_events", [visit(T, PAID)])
    data_dir = write_table(tmp_path, "intraday_events", deliveries)
    attributed_df = maintenance.snapshot_last_click(
        spark, data_dir, NOON.replace(day=2, hour=3)
    )
    assert attributed_df.collect() == [("d1", RETURN, PAID, "inherited", 1, 40)]
