"""DuckDB SQL equivalents of the queries in `maintenance`."""

from clicktrail.queries import events_sql, reports_sql
from clicktrail.queries.inputs_sql import (
    DIRECT,
    EVENT_KEY,
    IS_REAL_TRANSACTION,
    PARAM_KEYS,
    SESSION_KEY,
    last_click,
    param,
    build_query,
)

_WITH_RESTATED_SHARDS = """
    SELECT *, false AS restated FROM raw_events ANTI JOIN restated_events USING (table_suffix)
    UNION ALL
    SELECT * EXCLUDE (exported_at), true FROM restated_events
    QUALIFY exported_at = max(exported_at) OVER (PARTITION BY table_suffix)"""


def _build_summary_query(group_cols: str, counts: str, source_sql: str) -> str:
    return build_query(
        f"""SELECT {group_cols}, count(*) AS events, count(DISTINCT user_pseudo_id) AS devices, {counts},
                sum(ec_purchase_revenue) AS revenue
            FROM treated GROUP BY ALL""",
        exported=source_sql,
    )


def _build_nightly_query(day: int) -> str:
    available_shards_sql = f"FROM raw_events WHERE table_suffix <= '202601{day}'"
    return reports_sql.device_daily(
        (f"2026-01-{day}", f"2026-01-{day}"), exported=available_shards_sql
    )


def _recovered_amount_sql(key: str) -> str:
    parsed_amount_sql = (
        rf"nullif(regexp_extract({param(key)}, '^-?[0-9]+(\.[0-9]+)?$'), '')::DOUBLE"
    )
    return f"coalesce(ep_{key}, {param(key, 'int')}, {parsed_amount_sql}) AS full_{key}"


WRITE_TREATED_EVENTS = events_sql.NORMALIZE_DAILY_EVENTS

BACKFILL_TREATED_EVENTS = _build_summary_query(
    "event_date",
    "count(ep_ga_session_id) AS with_session_id, count(treated_manual_source) AS with_source",
    "FROM raw_events WHERE table_suffix >= '20250901' AND table_suffix <= '20260112'",
)
MERGE_RESTATED_SHARDS = _build_summary_query(
    "original.table_suffix, event_date, original.restated",
    "count(session_traffic_source_source) AS with_native_source",
    _WITH_RESTATED_SHARDS,
)
MERGE_INTRADAY_EVENTS = _build_summary_query(
    "original.table_suffix AS shard_day, original.origin",
    "count(*) FILTER (event_name = 'purchase') AS purchases",
    reports_sql.WITH_INTRADAY_EVENTS,
)

NIGHTLY_ATTRIBUTION_RUN = " UNION ALL ".join(
    f"FROM ({_build_nightly_query(day)})" for day in (10, 11, 12)
)

RECOVER_MISTYPED_PARAMS = build_query(f"""
    SELECT {EVENT_KEY}, {_recovered_amount_sql("shipping")}, {_recovered_amount_sql("tax")}, {_recovered_amount_sql("value")},
        coalesce(
            ep_ga_session_id,
            nullif(regexp_extract({param("ga_session_id")}, '^[0-9]{{1,18}}$'), '')::BIGINT
        ) AS full_session_id,
        (list_count([full_shipping, full_tax, full_value, full_session_id])
            - list_count([ep_shipping, ep_tax, ep_value, ep_ga_session_id]))::INT AS recovered
    FROM (SELECT *, original.event_params FROM treated) WHERE recovered > 0""")

REFRESH_RESTATED_REPORT = f"""
    SELECT event_date, final_session_attribution, fresh.total_revenue, fresh.shipping,
        fresh.sessions, fresh.purchases, fresh.users, session_attribution,
        CASE WHEN stale.sessions IS NULL THEN 'added'
             WHEN fresh.sessions IS NULL THEN 'removed'
             WHEN [fresh.sessions, fresh.purchases, fresh.users]
                    <> [stale.sessions, stale.purchases, stale.users]
                OR abs(fresh.total_revenue - stale.total_revenue) > 0.005
                OR abs(fresh.shipping - stale.shipping) > 0.005
                OR [fresh.total_revenue IS NULL, fresh.shipping IS NULL]
                    <> [stale.total_revenue IS NULL, stale.shipping IS NULL] THEN 'changed'
             ELSE 'same' END AS outcome,
        stale.total_revenue AS old_total_revenue, stale.sessions AS old_sessions
    FROM ({reports_sql.device_range(exported=_WITH_RESTATED_SHARDS)}) AS fresh
    FULL JOIN ({reports_sql.DEVICE_RANGE_REPORT}) AS stale
        USING (event_date, final_session_attribution, session_attribution)"""

SESSION_FACTS = build_query(f"""
    SELECT {SESSION_KEY}, event_date, user_id, platform, channel, start_second, end_second, events,
        purchases, revenue, engaged
    FROM facts""")

LAST_TOUCH_SNAPSHOT = build_query("""
    SELECT DISTINCT ON (id_kind, id_value) id_kind, id_value, last_touch,
        start_second AS touch_second
    FROM (SELECT 'device' AS id_kind, user_pseudo_id AS id_value, * FROM sessions
          UNION ALL SELECT 'user', user_id, * FROM sessions WHERE user_id IS NOT NULL)
    WHERE last_touch IS NOT NULL AND 1768273200 - start_second BETWEEN 1 AND 2592000
    ORDER BY start_second DESC, last_touch DESC""")

_DEDUPLICATED_INTRADAY_EVENTS = (
    "SELECT DISTINCT * EXCLUDE (received_at) FROM intraday_events"
)
SNAPSHOT_LAST_CLICK = f"""
    WITH past AS (FROM ({build_query("FROM sessions")}) WHERE start_second < 1768273200),
    live AS (
        FROM ({build_query("FROM sessions", exported=_DEDUPLICATED_INTRADAY_EVENTS)})
        WHERE start_second >= 1768273200),
    together AS (FROM live UNION ALL BY NAME SELECT * EXCLUDE (session_key) FROM past)
    SELECT {SESSION_KEY}, coalesce(touch, {DIRECT}) AS session_attribution, basis, purchases, revenue
    FROM live JOIN ({last_click("user_pseudo_id", "together")}) USING ({SESSION_KEY})"""

VALIDATE_RAW_EXPORT = build_query(
    """
    SELECT table_suffix, count(*) AS total_rows, count(*) FILTER (NOT quarantined) AS accepted,
        count(*) FILTER (quarantined) AS quarantined,
        sum((COLUMNS(* EXCLUDE (table_suffix, quarantined)) IS TRUE)::INT)::BIGINT
    FROM findings GROUP BY table_suffix""",
    findings=f"""
        SELECT original.table_suffix, event_date IS NULL AS bad_date,
            event_timestamp IS NULL AS no_timestamp, user_pseudo_id IS NULL AS no_device,
            coalesce(len(read_keys) > list_unique(read_keys), false) AS repeated_param,
            ep_ga_session_id IS NULL AS no_session_id,
            strftime(event_date, '%Y%m%d') <> original.table_suffix AS other_shard,
            bad_date OR no_timestamp OR no_device OR repeated_param AS quarantined
        FROM (SELECT *, [p.key FOR p IN original.event_params IF p.key IN {PARAM_KEYS}] AS read_keys
              FROM treated)""",
)

DEDUPLICATE_EVENTS = """
    SELECT table_suffix, count(*) AS total_rows, count(*) FILTER (NOT is_repeat) AS kept_rows,
        count(*) FILTER (is_repeat) AS dropped_rows,
        count(*) FILTER (is_repeat AND event_name = 'purchase') AS dropped_purchases,
        coalesce(sum(ecommerce.purchase_revenue) FILTER (is_repeat), 0) AS dropped_revenue
    FROM (
        SELECT *, row_number() OVER (PARTITION BY whole_row ORDER BY table_suffix) > 1 AS is_repeat
        FROM (SELECT *, to_json(struct_pack(*COLUMNS(* EXCLUDE (table_suffix)))) AS whole_row
              FROM raw_events))
    GROUP BY ALL"""

ORDER_RECONCILIATION = build_query(
    """
    SELECT transaction_id, order_status, order_total, coalesce(copies, 0) AS purchase_events,
        tracked_revenue,
        CASE WHEN copies IS NULL THEN 'untracked'
             WHEN order_status IS NULL THEN 'unknown_order'
             WHEN abs(order_total - tracked_revenue) > 0.005 THEN 'amount_differs'
             WHEN abs(order_total - tracked_revenue) <= 0.005 THEN 'matched'
             ELSE 'amount_missing' END AS outcome
    FROM current_orders FULL JOIN tracked USING (transaction_id)""",
    tracked=f"""
        SELECT ec_transaction_id AS transaction_id, count(*) AS copies,
            max(ec_purchase_revenue) AS tracked_revenue
        FROM treated WHERE event_name = 'purchase' AND {IS_REAL_TRANSACTION} GROUP BY ALL""",
)

PAID_CLICK_CONVERSIONS = build_query(
    """
    SELECT transaction_id, gclid, click_timestamp, conversion_timestamp,
        coalesce(order_total, 0) AS conversion_value,
        CASE WHEN bool_or('No' IN (click_consent, sale_consent)) THEN 'withhold'
             WHEN order_status IN ('cancelled', 'refunded') THEN 'retract'
             ELSE 'upload' END AS action
    FROM current_orders JOIN last_clicks USING (transaction_id)
    GROUP BY 1, 2, 3, 4, 5, order_status""",
    first_sales=f"""
        SELECT ec_transaction_id AS transaction_id, user_pseudo_id,
            event_timestamp AS conversion_timestamp, privacy_info_ads_storage AS sale_consent
        FROM repaired WHERE event_name = 'purchase'
        QUALIFY rank() OVER (
            PARTITION BY ec_transaction_id ORDER BY event_timestamp, {SESSION_KEY}) = 1""",
    last_clicks="""
        SELECT first_sales.*, gclid, event_timestamp AS click_timestamp,
            privacy_info_ads_storage AS click_consent
        FROM first_sales JOIN usable USING (user_pseudo_id)
        WHERE gclid <> '' AND conversion_timestamp - event_timestamp BETWEEN 0 AND 2592000000000
        QUALIFY rank() OVER (
            PARTITION BY transaction_id ORDER BY event_timestamp DESC, gclid DESC) = 1""",
)

_PUBLISHED_REPORTS = " UNION ALL BY NAME ".join(
    f"SELECT '{name}' AS report, * FROM ({query})"
    for name, query in {
        "device_daily_report": reports_sql.DEVICE_DAILY_REPORT,
        "device_range_report": reports_sql.DEVICE_RANGE_REPORT,
        "blended_report": reports_sql.BLENDED_REPORT,
        "raw_utm_report": reports_sql.RAW_UTM_REPORT,
        "blended_web_only_report": reports_sql.BLENDED_WEB_ONLY_REPORT,
        "untruncated_blended_report": reports_sql.UNTRUNCATED_BLENDED_REPORT,
        "revenue_with_shipping_report": reports_sql.REVENUE_WITH_SHIPPING_REPORT,
    }.items()
)

PUBLISH_REPORT_SUITE = f"""
    SELECT report, event_date, final_session_attribution, session_attribution, total_revenue,
        shipping, sessions, purchases, users
    FROM ({_PUBLISHED_REPORTS})"""
