"""DuckDB SQL equivalents of the queries in `reports`."""

from clicktrail.queries.inputs_sql import (
    DIRECT,
    SESSION_KEY,
    channel_label_sql,
    final_label_sql,
    first_non_null_sql,
    build_query,
)

DECEMBER = ("2025-12-01", "2025-12-31")
ALL_DATES = ("0001-01-01", "9999-12-31")

WITH_INTRADAY_EVENTS = """
    SELECT *, 'daily' AS origin FROM raw_events
    UNION ALL
    FROM (
        SELECT DISTINCT * EXCLUDE (received_at)
            REPLACE (regexp_replace(table_suffix, '^intraday_', '') AS table_suffix), 'intraday'
        FROM intraday_events)
    WHERE table_suffix NOT IN (SELECT table_suffix FROM raw_events)"""

_DEVICE_ATTRIBUTION = f"""
    SELECT {SESSION_KEY}, event_date, channel AS session_attribution, channel AS attr_w_user_id
    FROM facts"""


def _totals_sql(purchases: str, revenue: str, shipping: str, extra_columns: str) -> str:
    return f"""
        SELECT event_date, final_session_attribution, sum({revenue}) AS total_revenue,
            sum({shipping}) AS shipping, count(DISTINCT ({SESSION_KEY})) AS sessions,
            sum({purchases})::BIGINT AS purchases, count(DISTINCT user_pseudo_id) AS users, {extra_columns}
        FROM paired WHERE platform = 'WEB' GROUP BY ALL"""


_RANGE_TOTALS = _totals_sql(
    "purchase_events", "total_revenue", "shipping", "session_attribution"
)


def blended(
    dates: tuple[str, str] = DECEMBER,
    body: str = _RANGE_TOTALS,
    history: int = 30,
    only: str = "true",
    money: str = "SELECT *, ep_ga_session_id AS session_key FROM seen",
    **stages: str,
) -> str:
    start_date, end_date = (f"DATE '{day}'" for day in dates)
    default_stages = {
        "seen": f"FROM treated WHERE {only} AND event_date BETWEEN {start_date} - {history} AND {end_date}",
        "paying": f"{money} WHERE event_date >= {start_date}",
        "paired": f"""
            SELECT *, {final_label_sql("attr_w_user_id")} AS final_session_attribution
            FROM natives JOIN blend USING ({SESSION_KEY}) JOIN metrics USING ({SESSION_KEY})
            WHERE event_date >= {start_date}""",
    }
    return build_query(body, **default_stages | stages)


def device_range(dates: tuple[str, str] = DECEMBER, **overrides: str) -> str:
    return blended(
        dates, only="platform = 'WEB'", blend=_DEVICE_ATTRIBUTION, **overrides
    )


def device_daily(dates: tuple[str, str], **stages: str) -> str:
    body = _totals_sql("distinct_transactions", "total_revenue", "shipping", "")
    touch_sql = "SELECT *, daily_label AS touch FROM repaired"
    return device_range(dates, body=body, touched=touch_sql, **stages)


DEVICE_DAILY_REPORT = device_daily(("2026-01-12", "2026-01-12"))
DEVICE_DAILY_BACKFILL = device_daily(("2025-12-01", "2026-01-07"))
CHANNEL_REPORT = device_daily(ALL_DATES)
INTRADAY_CHANNEL_REPORT = device_daily(
    ("2026-01-13", "2026-01-13"), exported=WITH_INTRADAY_EVENTS
)

DEVICE_RANGE_REPORT = device_range()
CHANNEL_COMPARISON_REPORT = device_range(ALL_DATES)
RAW_UTM_REPORT = device_range(
    touched=f"SELECT *, {channel_label_sql('raw_utm_source', 'raw_utm_medium')} AS touch FROM repaired"
)
LAST_NON_DIRECT_REPORT = device_range(
    touched=f"SELECT *, nullif(touch_label, {DIRECT}) AS touch FROM repaired"
)
REVENUE_WITH_SHIPPING_REPORT = device_range(
    body=_totals_sql(
        "purchase_events",
        "total_revenue + any_shipping",
        "any_shipping",
        "session_attribution",
    )
)

BLENDED_REPORT = blended()
EXTENDED_HISTORY_REPORT = blended(("2025-06-01", "2025-12-28"), history=90)
BLENDED_WEB_ONLY_REPORT = blended(only="platform = 'WEB'")
UNTRUNCATED_BLENDED_REPORT = blended(shortened="FROM both_clicks")
HYPHEN_CUT_AUDIT = f"""
    SELECT whole.final_session_attribution AS channel, cut.final_session_attribution AS cut_label,
        count(DISTINCT ({SESSION_KEY})) AS sessions, sum(cut.purchase_events)::BIGINT AS purchases,
        coalesce(sum(cut.total_revenue), 0) AS revenue,
        count(*) OVER (PARTITION BY cut_label) AS channels_merged
    FROM ({blended(body="FROM paired", shortened="FROM both_clicks")}) AS whole
    JOIN ({blended(body="FROM paired")}) AS cut USING ({SESSION_KEY}, platform)
    WHERE platform = 'WEB' AND whole.ga_session_attr IS NOT DISTINCT FROM cut.ga_session_attr
    GROUP BY 1, 2 QUALIFY channel <> cut_label"""
CORRECTED_BLENDED_REPORT = blended(
    shortened="FROM both_clicks",
    money="FROM repaired",
    natives=f"""
        SELECT {SESSION_KEY}, max(platform) FILTER (platform = 'WEB') AS platform,
            {first_non_null_sql("ga_session_attr")} AS ga_session_attr
        FROM repaired GROUP BY {SESSION_KEY}""",
)

ATTRIBUTION_DISAGREEMENTS = blended(
    body=f"""
    SELECT {SESSION_KEY}, platform, ga_session_attr, event_date, COLUMNS('^session_attribution'),
        attr_w_user_id, final_session_attribution, purchase_events AS purchases,
        total_revenue, shipping
    FROM paired WHERE session_attribution_user_id NOT IN (session_attribution, {DIRECT})"""
)

_VARIANTS = {
    "daily": device_daily(DECEMBER),
    "range": DEVICE_RANGE_REPORT,
    "blended": BLENDED_REPORT,
}
REPORT_VARIANT_COMPARISON = "SELECT final_session_attribution, {} FROM ({}) GROUP BY ALL".format(
    ", ".join(
        f"""coalesce(sum(sessions) FILTER (variant = '{name}'), 0)::BIGINT AS {name}_sessions,
            coalesce(sum(purchases) FILTER (variant = '{name}'), 0)::BIGINT AS {name}_purchases,
            coalesce(sum(total_revenue) FILTER (variant = '{name}'), 0) AS {name}_revenue"""
        for name in _VARIANTS
    ),
    " UNION ALL BY NAME ".join(
        f"SELECT *, '{name}' AS variant FROM ({report})"
        for name, report in _VARIANTS.items()
    ),
)

REVENUE_LEAKAGE_AUDIT = device_range(body=f"""
    SELECT event_date,
        CASE WHEN user_pseudo_id IS NULL THEN 'no_device'
             WHEN session_key IS NULL THEN 'no_session_id'
             WHEN copies = 1 THEN 'reported_once'
             WHEN copies > 1 THEN 'multiplied'
             ELSE 'outside_window' END AS outcome,
        count(*) AS events, sum(ec_purchase_revenue) AS revenue,
        sum(ec_purchase_revenue * coalesce(copies, 0)) AS reported_revenue
    FROM paying LEFT JOIN (SELECT {SESSION_KEY}, count(*) AS copies FROM paired GROUP BY ALL)
        USING ({SESSION_KEY})
    WHERE ec_purchase_revenue IS NOT NULL GROUP BY ALL""")
