"""DuckDB SQL that reproduces the final results of the queries in `streams`."""

from clicktrail.queries import reports_sql, sessions_sql
from clicktrail.queries.inputs_sql import IS_REAL_TRANSACTION, build_query

STREAM_SESSION_METRICS = sessions_sql.SESSION_METRICS
STREAM_DEVICE_LAST_CLICK = sessions_sql.DEVICE_LAST_CLICK
STREAM_BLENDED_REPORT = reports_sql.blended(reports_sql.ALL_DATES)

STREAM_UNIQUE_PURCHASES = build_query(
    f"""
    SELECT DISTINCT ON (transaction_id) ec_transaction_id AS transaction_id, user_pseudo_id,
        event_timestamp, ec_purchase_revenue AS revenue,
        count(*) OVER (PARTITION BY ec_transaction_id) AS deliveries
    FROM treated WHERE event_name = 'purchase' AND {IS_REAL_TRANSACTION}
    ORDER BY original.received_at, event_timestamp NULLS LAST, user_pseudo_id NULLS LAST,
        revenue NULLS LAST""",
    exported="FROM intraday_events",
)

STREAM_HOURLY_TOUCHES = build_query(
    """
    SELECT floor(event_timestamp_seconds / 3600)::BIGINT * 3600 AS hour_start,
        touch_label AS channel, count(*) FILTER (NOT late) AS touches,
        count(coalesce(gclid, original.tags.dclid)) FILTER (NOT late) AS paid_clicks,
        count(*) FILTER (late) AS late_touches
    FROM (SELECT *, epoch_us(original.received_at) - event_timestamp > 3600000000 AS late
          FROM labelled)
    WHERE event_timestamp IS NOT NULL AND touch_label IS NOT NULL GROUP BY ALL""",
    exported="FROM intraday_events",
)

STREAM_CLICK_LANDINGS = """
    SELECT gclid, clicked_micros, count(event_timestamp) AS landing_events,
        min(event_timestamp) AS first_landing_micros
    FROM (SELECT DISTINCT gclid, epoch_us(clicked_at) AS clicked_micros FROM ad_click_log)
    LEFT JOIN raw_events ON gclid = collected_traffic_source.gclid
        AND event_timestamp - clicked_micros BETWEEN -60000000 AND 1800000000
    GROUP BY ALL"""
