"""DuckDB reference queries for `events`."""

from clicktrail.queries.inputs_sql import EVENT_KEY, build_query

_TOUCH_COLUMNS = """
    event_date, event_timestamp, event_name, user_pseudo_id, user_id, platform,
    treated_manual_source, treated_manual_medium,
    session_traffic_source_source, session_traffic_source_medium,
    ep_page_location, ep_ga_session_id, ep_shipping, ec_transaction_id, ec_purchase_revenue"""


def _build_event_query(columns: str, cte_name: str = "treated") -> str:
    return build_query(f"SELECT {EVENT_KEY}, {columns} FROM {cte_name}")


def _fill_not_set_sql(source: str, medium: str) -> str:
    return f"""
        if({source} IS NULL AND {medium} IS NOT NULL, '(not set)', {source}) AS source,
        if({medium} IS NULL AND {source} IS NOT NULL, '(not set)', {medium}) AS medium"""


SCAN_DAILY_SHARD = f"""
    SELECT table_suffix, event_date, {EVENT_KEY} FROM raw_events WHERE table_suffix = '20260112'"""

NORMALIZE_EVENTS = build_query("SELECT * EXCLUDE (original) FROM treated")
NORMALIZE_DAILY_EVENTS = f"{NORMALIZE_EVENTS} WHERE original.table_suffix = '20260112'"

NORMALIZE_TIME = _build_event_query("event_date, event_timestamp_seconds")
FLATTEN_CONTEXT = _build_event_query("""
    user_id, is_active_user, platform, stream_id, COLUMNS('^privacy_info_'), state, city,
    device_category, operating_system, browser""")
FLATTEN_TRAFFIC_SCOPES = _build_event_query(
    "COLUMNS('^(first_user_|session_traffic_|collected_traffic_|CONTEUDO_ANUNCIO|KEYWORD|gclid)')"
)
FLATTEN_ECOMMERCE = _build_event_query("COLUMNS('^ec_')")
EXTRACT_EVENT_PARAMS = _build_event_query("COLUMNS('^ep_')")
CLASSIFY_DATA_ORIGIN = _build_event_query("origem_dados")
CLASSIFY_DEVICE_CHANNEL = _build_event_query("canal_dispositivo")
DETECT_PAID_CLICKS = _build_event_query("is_search_click, is_display_click", "flagged")
TREAT_SOURCE = _build_event_query("treated_manual_source")
TREAT_MEDIUM = _build_event_query("treated_manual_medium")
TREAT_CAMPAIGN = _build_event_query("treated_manual_campaign_name")
TREAT_TRAFFIC_SOURCE = _build_event_query("COLUMNS('^treated_')")

SCAN_LOOKBACK_WINDOW = build_query(
    f"""
    SELECT {_TOUCH_COLUMNS} FROM treated WHERE event_date BETWEEN '2025-11-01' AND '2025-12-31'"""
)
SCAN_REPORT_WINDOW = f"{SCAN_LOOKBACK_WINDOW} AND month(event_date) = 12"
SELECT_TOUCH_COLUMNS = build_query(f"""
    SELECT {_TOUCH_COLUMNS},
        ep_ga_session_number, gclid, treated_manual_campaign_name, "CONTEUDO_ANUNCIO", "KEYWORD"
    FROM treated""")
FILTER_PLATFORM = f"SELECT {EVENT_KEY}, platform FROM raw_events WHERE platform = 'WEB'"

SCRUB_SENTINEL_FIELDS = _build_event_query(
    "real_source AS source, real_medium AS medium", "labelled"
)
SCRUB_SENTINEL_LABEL = _build_event_query("daily_label AS touch_label", "labelled")
FILL_NOT_SET = _build_event_query(
    _fill_not_set_sql("treated_manual_source", "treated_manual_medium")
)
EXTRACT_UTM = _build_event_query("utm_source, utm_medium", "labelled")
EXTRACT_UTM_TAGS = build_query(
    f"""
    SELECT {EVENT_KEY}, utm_source, utm_medium, raw_utm_source, raw_utm_medium FROM labelled
    WHERE coalesce(utm_source, utm_medium, raw_utm_source, raw_utm_medium) IS NOT NULL"""
)
BUILD_CHANNEL_LABELS = _build_event_query(
    "treated_manual_source || ' / ' || treated_manual_medium AS touch_label, ga_session_attr",
    "labelled",
)
APPLY_UTM_FALLBACK = _build_event_query(
    f"{_fill_not_set_sql('real_source', 'real_medium')}, utm_source, utm_medium, touch_label",
    "labelled",
)
LABEL_TOUCHES = _build_event_query(
    "touch_label, daily_label, ga_session_attr", "labelled"
)
