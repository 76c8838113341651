"""DuckDB SQL equivalents of the queries in `sessions`."""

from clicktrail.queries.inputs_sql import (
    DIRECT,
    EVENT_KEY,
    SESSION_KEY,
    CTES,
    final_label_sql,
    rule_number,
    build_query,
)


def _build_session_query(columns: str, stage: str = "sessions") -> str:
    return build_query(f"SELECT {SESSION_KEY}, {columns} FROM {stage}")


def _build_session_metrics_query(columns: str, **stages: str) -> str:
    body = (
        f"SELECT user_pseudo_id, session_key AS ga_session_id, {columns} FROM metrics"
    )
    return build_query(body, **stages)


NEXT_SESSION_ID = build_query(f"SELECT {EVENT_KEY}, event_date, next_id FROM repaired")
REPAIR_SESSION_IDS = build_query(f"""
    SELECT {EVENT_KEY}, event_date, ep_ga_session_id AS ga_session_id, session_key, repair
    FROM repaired""")
REPAIR_SESSION_KEY = build_query(
    f"SELECT {EVENT_KEY}, user_pseudo_id || session_key AS session_id FROM repaired"
)

SUMMARIZE_SESSIONS = build_query(f"""
    SELECT {SESSION_KEY}, event_date, start_second, user_id, entry_touch, last_touch,
        count(*)::INT AS report_rows
    FROM sessions JOIN natives USING ({SESSION_KEY}) GROUP BY ALL""")
BACKFILL_USER_ID = build_query(
    f"""
    SELECT {EVENT_KEY}, session_key, sessions.user_id FROM repaired JOIN sessions USING ({SESSION_KEY})"""
)
SESSION_DATE = _build_session_query("event_date")
SESSION_START = _build_session_query("start_second")
SESSION_ENTRY_TOUCH = _build_session_query("entry_touch")
SESSION_LAST_TOUCH = _build_session_query("last_touch")
SESSION_TOUCH_TABLE = build_query(f"""
    SELECT natives.*, event_date, user_id, start_second AS first_event_timestamp_seconds,
        entry_touch AS first_value_traffic_source,
        last_touch AS last_attribution_event_traffic_source
    FROM natives JOIN sessions USING ({SESSION_KEY})""")

DEVICE_LAST_CLICK = _build_session_query(
    "event_date, channel AS session_attribution, basis, stamp AS session_attribution_date",
    "facts",
)
USER_LAST_CLICK = build_query(f"""
    SELECT {SESSION_KEY}, event_date, user_id, coalesce(touch, {DIRECT}) AS session_attribution_user_id,
        basis, stamp AS session_attribution_date_user_id
    FROM sessions JOIN by_user USING ({SESSION_KEY})""")
UNTRUNCATED_LAST_CLICK = _build_session_query(
    "session_attribution, session_attribution_user_id", "both_clicks"
)
STAMP_ATTRIBUTION_TIME = _build_session_query(
    "COLUMNS('^session_attribution_date')", "both_clicks"
)
DEFAULT_TO_DIRECT = build_query(
    f"""
    SELECT {SESSION_KEY}, event_date, {DIRECT} AS session_attribution FROM facts WHERE touch IS NULL"""
)
TRIM_TO_REPORT_WINDOW = build_query(
    f"""SELECT {SESSION_KEY}, event_date, channel AS session_attribution
        FROM facts WHERE month(event_date) = 12""",
    seen="FROM treated WHERE platform = 'WEB' AND event_date BETWEEN '2025-11-01' AND '2025-12-31'",
)
BLEND_IDENTITIES = build_query("FROM blend")
RECONCILE_NATIVE_LABEL = build_query(f"""
    SELECT DISTINCT {SESSION_KEY}, ga_session_attr, event_date, channel AS session_attribution,
        {final_label_sql("channel")} AS final_session_attribution,
        {rule_number("channel")} AS rule_number
    FROM natives JOIN facts USING ({SESSION_KEY})""")

CHAINED_LAST_CLICK = build_query(
    f"""
    SELECT {SESSION_KEY}, coalesce(entry_touch, offer, {DIRECT}) AS channel,
        if(entry_touch IS NULL, visit - offered_at, 0) AS hops
    FROM chains ASOF LEFT JOIN (
        SELECT user_pseudo_id AS giver, absences AS offered_in, visit AS offered_at,
            max(last_touch) AS offer
        FROM chains WHERE last_touch IS NOT NULL GROUP BY ALL
    ) ON user_pseudo_id = giver AND absences = offered_in AND visit > offered_at""",
    gaps="""
        SELECT *, start_second - lag(start_second) OVER (
            PARTITION BY user_pseudo_id ORDER BY start_second) AS gap
        FROM sessions""",
    chains="""
        SELECT *, dense_rank() OVER so_far AS visit,
            count(*) FILTER (gap > 2592000) OVER so_far AS absences
        FROM gaps WINDOW so_far AS (PARTITION BY user_pseudo_id ORDER BY start_second)""",
)

INACTIVITY_SESSIONS = build_query(
    """
    SELECT user_pseudo_id, min(event_timestamp) AS start_timestamp,
        max(event_timestamp) AS end_timestamp, count(*) AS events,
        count(DISTINCT session_key) AS repaired_sessions,
        first(touch_label ORDER BY event_timestamp, touch_label NULLS LAST) AS entry_touch,
        coalesce(sum(ec_purchase_revenue), 0) AS revenue
    FROM visits GROUP BY user_pseudo_id, visit""",
    gaps="""
        SELECT *, event_timestamp - lag(event_timestamp) OVER (
            PARTITION BY user_pseudo_id ORDER BY event_timestamp) AS gap
        FROM repaired""",
    visits="""
        SELECT *, count(*) FILTER (gap > 1800000000) OVER (
            PARTITION BY user_pseudo_id ORDER BY event_timestamp) AS visit
        FROM gaps""",
)

IDENTITY_GRAPH = """
    WITH RECURSIVE links AS (
        SELECT DISTINCT user_pseudo_id AS linked, user_id FROM raw_events
        WHERE user_pseudo_id IS NOT NULL AND user_id NOT IN ('', 'undefined')
    ), reached(user_pseudo_id, linked) AS (
        SELECT user_pseudo_id, user_pseudo_id FROM raw_events WHERE user_pseudo_id IS NOT NULL
        UNION
        SELECT user_pseudo_id, onward.linked
        FROM reached JOIN links USING (linked) JOIN links AS onward USING (user_id)
    )
    SELECT user_pseudo_id, min(linked) AS person_id, count(DISTINCT linked) AS person_devices,
        count(DISTINCT user_id) AS person_users
    FROM reached LEFT JOIN links USING (linked) GROUP BY ALL"""

SESSION_METRICS = _build_session_metrics_query(
    "purchase_events, distinct_transactions, shipping, total_revenue"
)
SESSION_PURCHASE_EVENTS = _build_session_metrics_query("purchase_events")
SESSION_DISTINCT_TRANSACTIONS = _build_session_metrics_query("distinct_transactions")
SESSION_SHIPPING = _build_session_metrics_query("shipping")
SESSION_REVENUE = _build_session_metrics_query("total_revenue")
REVENUE_WITH_SHIPPING = _build_session_metrics_query(
    "any_shipping AS shipping, total_revenue + any_shipping AS total_revenue"
)
JOIN_SESSION_METRICS = build_query(f"""
    SELECT {SESSION_KEY}, event_date, channel AS session_attribution,
        purchase_events, distinct_transactions, shipping, total_revenue
    FROM facts JOIN metrics USING ({SESSION_KEY})""")
SESSION_METRICS_BY_USER = _build_session_metrics_query(
    "user_id, purchase_events, shipping, total_revenue",
    seen="FROM treated WHERE platform = 'WEB' AND event_date BETWEEN '2025-12-01' AND '2025-12-31'",
    metrics=CTES["metrics"].replace(SESSION_KEY, f"{SESSION_KEY}, user_id"),
)
LOCAL_DAY_METRICS = _build_session_metrics_query(
    "DATE '2026-01-10' AS metrics_date, purchase_events, shipping, total_revenue",
    seen="FROM treated WHERE platform = 'WEB' AND event_date = '2026-01-10'",
)
