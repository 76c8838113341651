"""Shared DuckDB SQL fragments and CTEs for the `_sql` modules.

These share no code or constants with the Spark implementation and use different techniques, such
as as-of joins and plain window functions, so the same bug is unlikely to appear in both.
"""

import re

DIRECT = "'(direct) / (none)'"
EVENT_KEY = "user_pseudo_id, event_timestamp, event_name"
SESSION_KEY = "user_pseudo_id, session_key"
SALES_AGGREGATES = "sum(purchases)::BIGINT AS purchases, sum(revenue) AS revenue"
IS_REAL_TRANSACTION = """
    ec_transaction_id NOT LIKE '%nao_aplicavel%' AND ec_transaction_id NOT LIKE '%(not set)%'"""

# Event parameters as (key, value type) pairs, in column order.
_PARAMS = (
    ("page_location", "string"),
    ("page_referrer", "string"),
    ("page_title", "string"),
    ("application", "string"),
    ("engaged_session_event", "int"),
    ("ga_session_id", "int"),
    ("ga_session_number", "int"),
    ("content_type", "string"),
    ("search_term", "string"),
    ("payment_type", "string"),
    ("shipping_tier", "string"),
    ("session_engaged", "int"),
    ("session_engaged", "string"),
    ("firebase_screen", "string"),
    ("firebase_screen_class", "string"),
    ("method", "string"),
    ("coupon", "string"),
    ("engagement_time_msec", "int"),
    ("shipping", "double"),
    ("tax", "double"),
    ("item_list", "string"),
    ("item_list_id", "string"),
    ("item_list_name", "string"),
    ("item_id", "string"),
    ("content_group", "string"),
    ("creative_name", "string"),
    ("creative_slot", "string"),
    ("promotion_id", "string"),
    ("promotion_name", "string"),
    ("currency", "string"),
    ("value", "double"),
    ("transaction_id", "string"),
)
PARAM_KEYS = tuple(key for key, _ in _PARAMS)

# Percent-encoded UTF-8 patterns: a complete character, or the longest prefix of a truncated one.
_UTF8_CONTINUATION_BYTE = "%[89AB][0-9A-F]"
_UTF8_THREE_BYTE_PREFIX = (
    f"%E0%[AB][0-9A-F]|%ED%[89][0-9A-F]|%E[1-9ABCEF]{_UTF8_CONTINUATION_BYTE}"
)
_UTF8_FOUR_BYTE_PREFIX = (
    f"%F0%[9AB][0-9A-F]|%F4%8[0-9A-F]|%F[123]{_UTF8_CONTINUATION_BYTE}"
)
_UTF8_VALID_SEQUENCE = f"%[0-7][0-9A-F]|(%C[2-9A-F]|%D[0-9A-F]|{_UTF8_THREE_BYTE_PREFIX}|({_UTF8_FOUR_BYTE_PREFIX}){_UTF8_CONTINUATION_BYTE}){_UTF8_CONTINUATION_BYTE}"
_UTF8_INVALID_SEQUENCE = f"({_UTF8_FOUR_BYTE_PREFIX})({_UTF8_CONTINUATION_BYTE})?|{_UTF8_THREE_BYTE_PREFIX}|%.."


def param(key: str, value_type: str = "string") -> str:
    return f"list_filter(event_params, lambda p: p.key = '{key}')[1].value.{value_type}_value"


def first_non_null_sql(column: str) -> str:
    return f"first({column} ORDER BY event_timestamp, {column}) FILTER ({column} IS NOT NULL)"


def channel_label_sql(source: str, medium: str) -> str:
    return f"""coalesce(
        {source} || ' / ' || {medium}, {source} || ' / (not set)', '(not set) / ' || {medium})"""


def rule_number(computed_label: str) -> str:
    return f"""list_position([
        ga_session_attr IN ('(not set) / (not set)', 'google / organic', {DIRECT}),
        contains(ga_session_attr, 'safeframe.googlesyndication'),
        contains({computed_label}, 'safeframe.googlesyndication'),
        ga_session_attr IS NULL,
        true], true)"""


def final_label_sql(computed_label: str) -> str:
    choices = f"[{computed_label}, {computed_label}, 'google / cpc', {computed_label}, ga_session_attr]"
    return f"{choices}[{rule_number(computed_label)}]"


def last_click(
    identity_col: str, sessions_table: str = "sessions", days: int = 30
) -> str:
    """Build SQL for each session's last-click `touch`, `basis` and `stamp` by `identity_col`."""
    return f"""
        SELECT {SESSION_KEY},
            CASE WHEN entry_touch IS NOT NULL THEN 'entry'
                 WHEN start_second - offered_at <= {days} * 86400 THEN 'inherited'
                 ELSE 'default' END AS basis,
            CASE basis WHEN 'entry' THEN entry_touch WHEN 'inherited' THEN offer END AS touch,
            CASE basis WHEN 'entry' THEN start_second WHEN 'inherited' THEN offered_at END AS stamp
        FROM {sessions_table} ASOF LEFT JOIN (
            SELECT {identity_col} AS giver, start_second AS offered_at, max(last_touch) AS offer
            FROM {sessions_table} WHERE last_touch IS NOT NULL GROUP BY 1, 2
        ) ON {identity_col} = giver AND start_second > offered_at"""


def _param_columns_sql() -> str:
    columns = []
    for key, value_type in _PARAMS:
        name = f"{value_type}_{key}" if key == "session_engaged" else key
        columns.append(f"{param(key, value_type)} AS ep_{name}")
    return ", ".join(columns)


def _corrected_field_sql(
    field: str,
    first_user_field: str,
    search_flag: str,
    search_value: str,
    display_value: str,
) -> str:
    return f"""if(is_first_visit AND tags.{field} IS NULL, traffic_source.{first_user_field},
        coalesce(if({search_flag}, '{search_value}', NULL), if(is_display_click, '{display_value}', NULL),
            tags.{field})
    ) AS treated_{field}"""


def _utm_tags_sql(url_col: str, prefix: str) -> str:
    return ", ".join(
        f"regexp_extract_all({url_col}, '(?s){tag}=(.*?)(&|{tag}=|$)', 1)[1] AS {prefix}{tag}"
        for tag in ("utm_source", "utm_medium")
    )


CTES = {
    "exported": "FROM raw_events",
    "flagged": f"""
        SELECT *, session_traffic_source_last_click.manual_campaign AS native,
            event_name IN ('first_visit', 'first_open') AS is_first_visit,
            tags.gclid IS NOT NULL
                OR regexp_matches({param("page_location")}, 'gbraid|wbraid') IS TRUE
                AS is_search_click,
            tags.gclid IS NULL AND tags.dclid IS NOT NULL AS is_display_click,
            tags.gclid IS NOT NULL AND tags.manual_source = 'google'
                AND tags.manual_medium IN ('organic', 'youtube') AS is_disguised
        FROM (SELECT *, collected_traffic_source AS tags FROM exported)""",
    "treated": f"""
        SELECT
            if(regexp_full_match(event_date, '[0-9]{{8}}') AND event_date >= '0001',
               try_cast(format('{{}}-{{}}-{{}}', event_date[:4], event_date[5:6], event_date[7:])
                   AS DATE),
               NULL) AS event_date,
            user_pseudo_id, user_id, event_name, event_timestamp,
            event_timestamp // 1000000 - (event_timestamp % 1000000 < 0)::INT
                AS event_timestamp_seconds,
            is_active_user,
            privacy_info.analytics_storage AS privacy_info_analytics_storage,
            privacy_info.ads_storage AS privacy_info_ads_storage,
            privacy_info.uses_transient_token AS privacy_info_uses_transient_token,
            geo.region AS state, geo.city, platform,
            if(platform ILIKE 'web', 'web', 'app') AS origem_dados,
            device.category AS device_category, device.operating_system, device.browser, stream_id,
            traffic_source.name AS first_user_campaign_name,
            traffic_source.medium AS first_user_medium,
            traffic_source.source AS first_user_source,
            native.campaign_id AS session_traffic_source_campaign_id,
            native.campaign_name AS session_traffic_source_campaign_name,
            native.source AS session_traffic_source_source,
            native.medium AS session_traffic_source_medium,
            native.term AS session_traffic_source_term,
            native.content AS session_traffic_source_content,
            tags.manual_source AS collected_traffic_source_manual_source,
            tags.manual_medium AS collected_traffic_source_manual_medium,
            tags.manual_campaign_name AS collected_traffic_source_manual_campaign_name,
            tags.manual_content AS "CONTEUDO_ANUNCIO", tags.manual_term AS "KEYWORD", tags.gclid,
            {_corrected_field_sql("manual_source", "source", "is_search_click", "google", "dbm")},
            {_corrected_field_sql("manual_medium", "medium", "is_search_click", "cpc", "cpm")},
            {_corrected_field_sql("manual_campaign_name", "name", "is_disguised", "(cpc)", "(cpm)")},
            if(origem_dados = 'web',
               MAP {{'desktop': 'Site Desktop', 'mobile': 'Site Mobile', 'tablet': 'Site Mobile'}}
                   [lower(device.category)],
               MAP {{'ios': 'App', 'android': 'App'}}[lower(platform)]) AS canal_dispositivo,
            {_param_columns_sql()},
            ecommerce.total_item_quantity AS ec_total_item_quantity,
            ecommerce.tax_value AS ec_tax_value,
            ecommerce.unique_items AS ec_unique_items,
            ecommerce.transaction_id AS ec_transaction_id,
            ecommerce.purchase_revenue AS ec_purchase_revenue,
            flagged AS original
        FROM flagged""",
    "seen": "FROM treated",
    "decoded": f"""
        SELECT *, if(
            regexp_full_match(ep_page_location, '([^%]|%[0-9A-Fa-f]{{2}})*'),
            array_to_string([
                if(regexp_full_match(piece, '(?i)[^%]+|{_UTF8_VALID_SEQUENCE}'),
                   try(url_decode(replace(piece, '+', ' '))), chr(65533))
                FOR piece IN regexp_extract_all(ep_page_location, '(?i)[^%]+|{_UTF8_VALID_SEQUENCE}|{_UTF8_INVALID_SEQUENCE}')
            ], ''),
            ep_page_location) AS url
        FROM seen""",
    "labelled": f"""
        SELECT *, {_utm_tags_sql("url", "")}, {_utm_tags_sql("ep_page_location", "raw_")},
            nullif(treated_manual_source, 'Data Not Available') AS real_source,
            nullif(treated_manual_medium, 'Data Not Available') AS real_medium,
            {channel_label_sql("real_source", "real_medium")} AS collected_label,
            coalesce(collected_label, utm_source || ' / ' || utm_medium) AS touch_label,
            {channel_label_sql("treated_manual_source", "treated_manual_medium")} AS unscrubbed_label,
            if(unscrubbed_label ILIKE 'data not available / data not available',
               NULL, unscrubbed_label) AS daily_label,
            session_traffic_source_source || ' / ' || session_traffic_source_medium
                AS ga_session_attr
        FROM decoded""",
    "usable": """
        FROM labelled
        WHERE user_pseudo_id IS NOT NULL AND event_date IS NOT NULL
            AND event_timestamp IS NOT NULL""",
    "repaired": """
        SELECT usable.*, coalesce(ep_ga_session_id, lent_id) AS next_id,
            CASE WHEN ep_ga_session_id IS NOT NULL THEN 'kept'
                 WHEN lent_id <= event_timestamp_seconds + 1800 THEN 'borrowed'
                 ELSE 'synthetic' END AS repair,
            if(repair = 'synthetic', event_timestamp_seconds, next_id) AS session_key
        FROM usable ASOF LEFT JOIN (
            SELECT user_pseudo_id AS lender, event_date AS lent_on, event_timestamp AS lent_at,
                min(ep_ga_session_id) AS lent_id
            FROM usable WHERE ep_ga_session_id IS NOT NULL GROUP BY 1, 2, 3
        ) ON user_pseudo_id = lender AND event_date = lent_on AND event_timestamp <= lent_at""",
    "touched": "SELECT *, touch_label AS touch FROM repaired",
    "sessions": f"""
        SELECT {SESSION_KEY},
            {first_non_null_sql("event_date")} AS event_date,
            {first_non_null_sql("user_id")} AS user_id,
            {first_non_null_sql("platform")} AS platform,
            min(event_timestamp_seconds) AS start_second,
            max(event_timestamp_seconds) AS end_second,
            first(touch ORDER BY event_timestamp, touch NULLS LAST) AS entry_touch,
            last(touch ORDER BY event_timestamp, touch) FILTER (touch IS NOT NULL) AS last_touch,
            count(*) AS events,
            count(*) FILTER (event_name = 'purchase') AS purchases,
            coalesce(sum(ec_purchase_revenue), 0) AS revenue,
            count(*) FILTER (ep_int_session_engaged = 1 OR ep_string_session_engaged = '1') > 0
                AS engaged
        FROM touched GROUP BY {SESSION_KEY}""",
    "natives": f"SELECT DISTINCT {SESSION_KEY}, platform, ga_session_attr FROM repaired",
    "by_device": last_click("user_pseudo_id"),
    "by_user": last_click("user_id"),
    "facts": f"""
        SELECT *, coalesce(touch, {DIRECT}) AS channel
        FROM sessions JOIN by_device USING ({SESSION_KEY})""",
    "both_clicks": f"""
        SELECT {SESSION_KEY}, event_date,
            channel AS session_attribution,
            coalesce(by_user.touch, {DIRECT}) AS session_attribution_user_id,
            facts.stamp AS session_attribution_date,
            by_user.stamp AS session_attribution_date_user_id
        FROM facts JOIN by_user USING ({SESSION_KEY})""",
    "shortened": """
        SELECT * REPLACE (
            regexp_extract(session_attribution, '^[^-]*') AS session_attribution,
            regexp_extract(session_attribution_user_id, '^[^-]*') AS session_attribution_user_id)
        FROM both_clicks""",
    "blend": f"""
        SELECT *, if(
            session_attribution <> {DIRECT}
                AND session_attribution_date > coalesce(session_attribution_date_user_id, 0),
            session_attribution, session_attribution_user_id) AS attr_w_user_id
        FROM shortened""",
    "paying": "SELECT *, ep_ga_session_id AS session_key FROM seen",
    "metrics": f"""
        SELECT {SESSION_KEY},
            count(*) FILTER (event_name = 'purchase') AS purchase_events,
            count(DISTINCT ec_transaction_id) FILTER ({IS_REAL_TRANSACTION})
                AS distinct_transactions,
            sum(CASE event_name WHEN 'purchase' THEN ep_shipping ELSE 0 END) AS shipping,
            sum(ec_purchase_revenue) AS total_revenue,
            sum(ep_shipping) AS any_shipping
        FROM paying
        WHERE user_pseudo_id IS NOT NULL AND event_date IS NOT NULL AND session_key IS NOT NULL
        GROUP BY {SESSION_KEY}""",
    "current_orders": """
        SELECT DISTINCT ON (transaction_id) * FROM order_updates
        ORDER BY updated_at DESC, update_id DESC""",
    "numbered": f"""
        SELECT *, coalesce(last_touch, {DIRECT}) AS channel,
            count(*) FILTER (purchases > 0) OVER (
                PARTITION BY user_pseudo_id ORDER BY start_second, session_key
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS journey
        FROM sessions""",
    "all_steps": f"""
        SELECT *, row_number() OVER (whole ORDER BY start_second, session_key) AS step_number,
            count(*) OVER whole AS step_count
        FROM (
            SELECT {SESSION_KEY}, start_second, journey, channel,
                first(session_key) OVER backward AS purchase_session_key,
                first(start_second) OVER backward - start_second AS seconds_before,
                first(revenue) OVER backward AS journey_revenue,
                first(purchases) OVER backward > 0 AS bought
            FROM numbered
            WINDOW backward AS (
                PARTITION BY user_pseudo_id, journey ORDER BY start_second DESC, session_key DESC))
        WHERE seconds_before <= 2592000
        WINDOW whole AS (PARTITION BY user_pseudo_id, journey)""",
    "steps": "FROM all_steps WHERE bought",
}


def build_query(body: str, **stages: str) -> str:
    """Prepend the `CTES` that `body` depends on. Keyword arguments override or append CTEs."""
    required_ctes = []
    for name, cte_sql in reversed((CTES | stages).items()):
        if re.search(rf"(FROM|JOIN)\s+{name}\b", " ".join([body, *required_ctes])):
            required_ctes.insert(0, f"{name} AS ({cte_sql})")
    return "WITH " + ",\n".join(required_ctes) + "\n" + body
