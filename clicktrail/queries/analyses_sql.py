"""DuckDB reference queries for `analyses`."""

from clicktrail.queries import sessions_sql
from clicktrail.queries.inputs_sql import (
    DIRECT,
    EVENT_KEY,
    IS_REAL_TRANSACTION,
    PARAM_KEYS,
    SALES_AGGREGATES,
    SESSION_KEY,
    final_label_sql,
    first_non_null_sql,
    last_click,
    rule_number,
    build_query,
)

EVENT_PARAM_PROFILE = f"""
    SELECT p.key AS param_key, count(*) AS entries, count(DISTINCT event) AS events,
        count(DISTINCT event) FILTER (namesakes > 1) AS events_with_repeat,
        count(p.value.string_value) AS string_values, count(p.value.int_value) AS int_values,
        count(p.value.double_value) AS double_values,
        count(*) FILTER (p.value.string_value IS NULL AND p.value.int_value IS NULL
            AND p.value.double_value IS NULL) AS empty_values,
        min(table_suffix) AS first_shard, max(table_suffix) AS last_shard,
        (p.key IN {PARAM_KEYS}) IS TRUE AS extracted
    FROM (
        SELECT *, count(*) OVER (PARTITION BY event, p.key) AS namesakes
        FROM (SELECT table_suffix, event, unnest(event_params) AS p
              FROM (SELECT *, row_number() OVER () AS event FROM raw_events)))
    GROUP BY ALL"""

TRACKING_HEALTH_DAILY = build_query("""
    SELECT event_date, platform, count(*) FILTER (repair IS NULL) AS events,
        count(*) FILTER (repair IS NULL AND user_pseudo_id IS NULL) AS no_device,
        count(*) FILTER (privacy_info_analytics_storage = 'No') AS consent_denied,
        count(*) FILTER (repair = 'borrowed') AS borrowed_ids,
        count(*) FILTER (repair = 'synthetic') AS synthetic_ids,
        count(*) FILTER (treated_manual_source IS DISTINCT FROM original.tags.manual_source
            OR treated_manual_medium IS DISTINCT FROM original.tags.manual_medium)
            AS source_corrected,
        count(*) FILTER ('Data Not Available' IN (treated_manual_source, treated_manual_medium))
            AS unavailable_source,
        count(touch_label) - count(collected_label) AS url_rescued
    FROM (FROM labelled UNION ALL BY NAME SELECT event_date, platform, repair FROM repaired)
    WHERE event_date IS NOT NULL GROUP BY ALL""")

LATE_ARRIVAL_PROFILE = build_query(
    """
    SELECT *, sum(events) OVER so_far / sum(events) OVER whole AS events_share_so_far,
        sum(revenue) OVER so_far / nullif(sum(revenue) OVER whole, 0) AS revenue_share_so_far
    FROM delays WHERE days_late IS NOT NULL
    WINDOW whole AS (PARTITION BY platform), so_far AS (whole ORDER BY days_late)""",
    delays="""
        SELECT platform,
            (try_strptime(original.table_suffix, '%Y%m%d')::DATE - event_date)::INT AS days_late,
            count(*) AS events, coalesce(sum(ec_purchase_revenue), 0) AS revenue
        FROM treated GROUP BY ALL""",
)

MID_SESSION_TOUCH_AUDIT = build_query(
    """
    SELECT channel, last_touch, count(*) FILTER (purchases IS NULL) AS touched_sessions,
        count(purchases) AS sessions, count(*) FILTER (purchases > 0) AS buying_sessions,
        coalesce(sum(revenue), 0) AS revenue
    FROM (SELECT channel, last_touch, displaces FROM donors UNION ALL BY NAME FROM heirs)
    WHERE displaces GROUP BY ALL""",
    donors=f"""
        SELECT *, last_touch <> channel AND midway AS displaces
        FROM facts JOIN (
            SELECT {SESSION_KEY},
                max(event_timestamp) FILTER (touch IS NOT NULL) > min(event_timestamp) AS midway
            FROM touched GROUP BY ALL) USING ({SESSION_KEY})
        WHERE last_touch IS NOT NULL""",
    heirs="""
        SELECT donor.channel, donor.last_touch, donor.displaces, heir.purchases, heir.revenue
        FROM facts AS heir ASOF JOIN (
            SELECT DISTINCT ON (user_pseudo_id, start_second) * FROM donors
            ORDER BY last_touch DESC, channel DESC, displaces DESC) AS donor
        ON heir.user_pseudo_id = donor.user_pseudo_id AND heir.start_second > donor.start_second
        WHERE heir.basis = 'inherited'""",
)

NATIVE_RECLASSIFICATION_MATRIX = build_query(f"""
    SELECT ga_session_attr, {final_label_sql("channel")} AS final_session_attribution,
        {rule_number("channel")} AS rule_number, count(*) AS sessions, {SALES_AGGREGATES},
        count(*) / sum(count(*)) OVER (PARTITION BY ga_session_attr) AS share_of_native
    FROM facts JOIN (SELECT DISTINCT * EXCLUDE (platform) FROM natives) USING ({SESSION_KEY})
    GROUP BY 1, 2, 3""")

LOOKBACK_SENSITIVITY = build_query(
    f"""
    SELECT lookback_days, coalesce(touch, {DIRECT}) AS channel, count(*) AS sessions,
        count(*) FILTER (basis = 'inherited') AS inherited_sessions, {SALES_AGGREGATES},
        avg(start_second - stamp) FILTER (basis = 'inherited') AS mean_donor_age_seconds
    FROM lookbacks JOIN sessions USING ({SESSION_KEY}) GROUP BY ALL""",
    lookbacks=" UNION ALL ".join(
        f"SELECT {days} AS lookback_days, * FROM ({last_click('user_pseudo_id', days=days)})"
        for days in (1, 7, 14, 30, 60, 90)
    ),
)

DUPLICATE_TRANSACTIONS = build_query(
    f"""
    SELECT ec_transaction_id AS transaction_id, count(*) AS purchase_events,
        count(DISTINCT ({SESSION_KEY})) AS sessions, count(DISTINCT user_pseudo_id) AS devices,
        count(DISTINCT channel) AS channels, min(event_timestamp) AS first_timestamp,
        max(event_timestamp) AS last_timestamp, sum(ec_purchase_revenue) AS counted_revenue,
        max(ec_purchase_revenue) AS single_revenue
    FROM repaired JOIN facts USING ({SESSION_KEY})
    WHERE event_name = 'purchase' AND {IS_REAL_TRANSACTION} GROUP BY 1 HAVING count(*) >= 2"""
)

CROSS_PLATFORM_CREDIT = build_query(
    f"""
    SELECT donor_platform, platform, same_device, inherited AS channel, count(*) AS sessions,
        count(*) FILTER (flows.channel <> inherited) AS relabelled_sessions, {SALES_AGGREGATES}
    FROM flows GROUP BY 1, 2, 3, 4""",
    flows="""
        SELECT DISTINCT ON (heir.user_pseudo_id, heir.session_key) heir.*,
            donor.platform AS donor_platform, donor.last_touch AS inherited,
            donor.user_pseudo_id = heir.user_pseudo_id AS same_device
        FROM facts AS heir JOIN sessions AS donor ON heir.user_id = donor.user_id
        WHERE heir.entry_touch IS NULL AND donor.last_touch IS NOT NULL
            AND heir.start_second - donor.start_second BETWEEN 1 AND 2592000
        ORDER BY donor.start_second DESC, donor.last_touch DESC, donor.user_pseudo_id DESC,
            donor.session_key DESC""",
)

CHANNEL_TRAFFIC_ANOMALIES = build_query(
    """
    SELECT channel, event_date, n AS sessions, avg(n) OVER baseline AS baseline_mean,
        stddev_pop(n) OVER baseline AS baseline_stddev,
        CASE WHEN abs(n - baseline_mean) <= greatest(3 * baseline_stddev, 5) + 1e-9 THEN 'normal'
             WHEN n > baseline_mean THEN 'spike' ELSE 'drop' END AS verdict
    FROM grid
    WINDOW baseline AS (
        PARTITION BY channel ORDER BY event_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER baseline = 28 AND n + baseline_mean > 0""",
    calendar="""
        SELECT channel, unnest((
            SELECT generate_series(min(event_date), max(event_date), INTERVAL 1 DAY) FROM facts
        ))::DATE AS event_date
        FROM (SELECT DISTINCT channel FROM facts)""",
    grid="""
        SELECT channel, event_date, count(session_key) AS n
        FROM calendar LEFT JOIN facts USING (channel, event_date) GROUP BY ALL""",
)

# Prefix every non-null value so that nulls can be encoded as empty strings and sort first.
CAMPAIGN_KEYWORD_REPORT = build_query(
    f"""
    SELECT event_date, coalesce(touch[1][2:], {DIRECT}) AS channel,
        nullif(touch[2], '')[2:] AS campaign, nullif(touch[3], '')[2:] AS ad_content,
        nullif(touch[4], '')[2:] AS keyword, count(*) AS sessions,
        count(DISTINCT user_pseudo_id) AS users, {SALES_AGGREGATES}
    FROM sessions JOIN by_device USING ({SESSION_KEY}) GROUP BY ALL""",
    touched="""
        SELECT *, if(touch_label IS NULL, NULL, [
            coalesce('=' || field, '')
            FOR field IN [touch_label, treated_manual_campaign_name, "CONTEUDO_ANUNCIO", "KEYWORD"]
        ]) AS touch
        FROM repaired""",
)

CHANNEL_PERIOD_ROLLUP = build_query(
    f"""
    SELECT grain, period_start, channel, count(*) AS sessions,
        count(DISTINCT user_pseudo_id) AS users, count(DISTINCT user_id) AS signed_in_users, {SALES_AGGREGATES}
    FROM periods GROUP BY grain, period_start, ROLLUP (channel)""",
    periods="""
        SELECT *, unnest(['day', 'week', 'month', 'all']) AS grain,
            unnest([event_date, date_trunc('week', event_date), date_trunc('month', event_date)])
                ::DATE AS period_start
        FROM facts""",
)

CHANNEL_SEGMENT_CUBE = build_query(
    f"""
    SELECT channel, canal_dispositivo, state, count(*) AS sessions,
        count(*) FILTER (engaged) AS engaged_sessions, count(DISTINCT user_pseudo_id) AS users,
        {SALES_AGGREGATES}, count(*) FILTER (facts.purchases > 0) / count(*) AS conversion_rate
    FROM facts JOIN segments USING ({SESSION_KEY})
    GROUP BY CUBE (channel, canal_dispositivo, state) HAVING count(*) > 0""",
    segments=f"""
        SELECT {SESSION_KEY}, coalesce({first_non_null_sql("state")}, '(unknown)') AS state,
            coalesce({first_non_null_sql("canal_dispositivo")}, '(unknown)') AS canal_dispositivo
        FROM repaired GROUP BY {SESSION_KEY}""",
)

LANDING_PAGE_REPORT = build_query(
    f"""
    SELECT channel, regexp_replace(landing_url, '(?s)[?#].*', '') AS landing_page,
        count(*) AS sessions, count(*) FILTER (engaged) AS engaged_sessions,
        count(*) FILTER (purchases > 0) AS buying_sessions, sum(revenue) AS revenue
    FROM facts JOIN landings USING ({SESSION_KEY}) GROUP BY ALL""",
    landings=f"""
        SELECT {SESSION_KEY}, {first_non_null_sql("ep_page_location")} AS landing_url
        FROM repaired GROUP BY {SESSION_KEY}""",
)

NEW_AND_RETURNING_REPORT = build_query(
    f"""
    SELECT event_date, channel, basis, visit_kind, count(*) AS sessions,
        count(DISTINCT user_pseudo_id) AS users, {SALES_AGGREGATES}
    FROM kinds GROUP BY ALL""",
    visits=f"""
        FROM facts JOIN (
            SELECT {SESSION_KEY}, min(ep_ga_session_number) FILTER (ep_ga_session_number > 0) AS visit
            FROM repaired GROUP BY ALL
        ) USING ({SESSION_KEY})""",
    kinds="""
        SELECT *, CASE
            WHEN visit IS NULL THEN 'unnumbered'
            WHEN visit = 1 THEN 'new'
            WHEN EXISTS (
                FROM visits AS earlier
                WHERE earlier.user_pseudo_id = this.user_pseudo_id
                    AND earlier.visit = this.visit - 1 AND earlier.start_second <= this.start_second
            ) THEN 'returning'
            ELSE 'returning_unseen' END AS visit_kind
        FROM visits AS this""",
)

ACQUISITION_COHORTS = build_query(
    """
    SELECT cohort_week, acquisition_channel, ((event_date - cohort_week) // 7)::INT AS week_number,
        cohort_devices, count(DISTINCT user_pseudo_id) AS active_devices, count(*) AS sessions,
        sum(revenue) AS revenue,
        sum(sum(revenue)) OVER (
            PARTITION BY cohort_week, acquisition_channel ORDER BY min(event_date)
        ) AS cumulative_revenue
    FROM sessions JOIN cohorts USING (user_pseudo_id) GROUP BY 1, 2, 3, 4""",
    acquired=f"""
        SELECT user_pseudo_id, coalesce(
            {first_non_null_sql("(first_user_source || ' / ' || first_user_medium)")}, '(unknown)'
        ) AS acquisition_channel
        FROM usable GROUP BY 1""",
    cohorts="""
        SELECT *, count(*) OVER (PARTITION BY cohort_week, acquisition_channel) AS cohort_devices
        FROM acquired JOIN (
            SELECT user_pseudo_id, date_trunc('week', min(event_date))::DATE AS cohort_week
            FROM sessions GROUP BY 1
        ) USING (user_pseudo_id)""",
)

IDENTITY_GRAPH_LAST_CLICK = build_query(
    f"""
    SELECT event_date, coalesce(by_person.touch, {DIRECT}) AS channel, count(*) AS sessions,
        count(DISTINCT person_id) AS people,
        count(*) FILTER (owned.channel <> coalesce(by_person.touch, {DIRECT}))
            AS relabelled_sessions,
        {SALES_AGGREGATES}
    FROM owned JOIN by_person USING ({SESSION_KEY}) GROUP BY 1, 2""",
    owned=f"FROM facts JOIN ({sessions_sql.IDENTITY_GRAPH}) USING (user_pseudo_id)",
    by_person=last_click(
        "person_id", "(SELECT * EXCLUDE (basis, touch, stamp) FROM owned)"
    ),
)


def _funnel_step_sql(previous_cte: str, event_name: str) -> str:
    return f"""
        SELECT {SESSION_KEY}, min(event_timestamp) AS reached_at
        FROM {previous_cte} JOIN repaired USING ({SESSION_KEY})
        WHERE event_name = '{event_name}' AND event_timestamp >= {previous_cte}.reached_at GROUP BY ALL"""


CHANNEL_FUNNEL = build_query(
    f"""
    SELECT channel, count(*) AS sessions, count(looked.reached_at) AS viewed,
        count(chose.reached_at) AS carted, count(ordered.reached_at) AS checked_out,
        count(paid.reached_at) AS purchased
    FROM facts LEFT JOIN looked USING ({SESSION_KEY}) LEFT JOIN chose USING ({SESSION_KEY})
        LEFT JOIN ordered USING ({SESSION_KEY}) LEFT JOIN paid USING ({SESSION_KEY})
    GROUP BY ALL""",
    came=f"SELECT {SESSION_KEY}, start_second * 1000000 AS reached_at FROM sessions",
    looked=_funnel_step_sql("came", "view_item"),
    chose=_funnel_step_sql("looked", "add_to_cart"),
    ordered=_funnel_step_sql("chose", "begin_checkout"),
    paid=_funnel_step_sql("ordered", "purchase"),
)

PROMOTION_LAST_CLICK = build_query(
    """
    SELECT if(event_name = 'purchase', picked, ep_promotion_id) AS promotion_id,
        count(*) FILTER (event_name = 'view_promotion') AS views,
        count(*) FILTER (event_name = 'select_promotion') AS selections,
        count(*) FILTER (event_name = 'purchase') AS purchases,
        coalesce(sum(ec_purchase_revenue) FILTER (event_name = 'purchase'), 0) AS revenue
    FROM repaired ASOF LEFT JOIN (
        SELECT user_pseudo_id AS picker, session_key AS picked_in, event_timestamp AS picked_at,
            max(ep_promotion_id) AS picked
        FROM repaired WHERE event_name = 'select_promotion' AND ep_promotion_id IS NOT NULL
        GROUP BY ALL
    ) ON user_pseudo_id = picker AND session_key = picked_in AND event_timestamp >= picked_at
    WHERE event_name IN ('view_promotion', 'select_promotion', 'purchase') GROUP BY ALL"""
)

SITE_SEARCH_REPORT = build_query(
    f"""
    SELECT channel, search_term, sum(searches)::BIGINT AS searches, count(*) AS sessions,
        count(*) FILTER (other_terms > 0) AS refined_sessions,
        count(*) FILTER (later_events = 0) AS exit_sessions,
        count(*) FILTER (later_purchases > 0) AS buying_sessions,
        coalesce(sum(later_revenue), 0) AS revenue
    FROM sequels JOIN facts USING ({SESSION_KEY}) GROUP BY ALL""",
    termed="SELECT *, nullif(lower(trim(ep_search_term, ' ')), '') AS term FROM repaired",
    searched=f"""
        SELECT {SESSION_KEY}, term AS search_term, count(*) AS searches, min(event_timestamp) AS since
        FROM termed WHERE term IS NOT NULL GROUP BY ALL""",
    sequels=f"""
        SELECT {SESSION_KEY}, search_term, searches, count(*) FILTER (is_later) AS later_events,
            count(*) FILTER (is_later AND term <> search_term) AS other_terms,
            count(*) FILTER (is_later AND event_name = 'purchase') AS later_purchases,
            sum(ec_purchase_revenue) FILTER (is_later AND event_name = 'purchase') AS later_revenue
        FROM (SELECT *, event_timestamp > since AS is_later
              FROM searched JOIN termed USING ({SESSION_KEY}))
        GROUP BY ALL""",
)

CLICK_ID_CAMPAIGN_LOOKUP = build_query(f"""
    SELECT {EVENT_KEY}, gclid, treated_manual_campaign_name, clicked_at IS NOT NULL AS matched,
        campaign_id, search_keyword,
        coalesce(campaign_name, treated_manual_campaign_name) AS campaign_name
    FROM treated LEFT JOIN (
        SELECT DISTINCT ON (gclid) * FROM ad_click_log
        ORDER BY clicked_at, campaign_id NULLS LAST, search_keyword NULLS LAST
    ) USING (gclid) LEFT JOIN ad_campaigns USING (campaign_id)
    WHERE gclid IS NOT NULL""")

CHANNEL_RETURN_ON_SPEND = build_query(
    """
    SELECT week_start, channel, coalesce(cost, 0) AS spend, coalesce(visits, 0) AS sessions,
        coalesce(sales, 0) AS purchases, coalesce(takings, 0) AS revenue,
        revenue / nullif(spend, 0) AS return_on_spend,
        spend / nullif(purchases, 0) AS cost_per_purchase
    FROM spent FULL JOIN earned USING (week_start, channel)""",
    spent="""
        SELECT date_trunc('week', cost_date)::DATE AS week_start,
            coalesce(ad_source || ' / ' || ad_medium, '(unknown)') AS channel, sum(spend) AS cost
        FROM (SELECT DISTINCT ON (ad_id, cost_date) * FROM ad_costs ORDER BY loaded_at DESC)
            LEFT JOIN ad_campaigns USING (campaign_id)
        GROUP BY ALL""",
    earned="""
        SELECT date_trunc('week', event_date)::DATE AS week_start, channel, count(*) AS visits,
            sum(purchases)::BIGINT AS sales, sum(revenue) AS takings
        FROM facts GROUP BY ALL""",
)

NET_REVENUE_BY_CHANNEL = build_query(f"""
    SELECT coalesce(channel, '(untracked)') AS channel, count(*) AS orders,
        count(*) FILTER (order_status IN ('cancelled', 'refunded')) AS lost_orders,
        coalesce(sum(order_total), 0) AS gross_revenue,
        coalesce(sum(order_total) FILTER (order_status NOT IN ('cancelled', 'refunded')), 0)
            AS net_revenue
    FROM current_orders LEFT JOIN (
        SELECT DISTINCT ON (ec_transaction_id) ec_transaction_id AS transaction_id, channel
        FROM repaired JOIN facts USING ({SESSION_KEY})
        WHERE event_name = 'purchase' ORDER BY event_timestamp, {SESSION_KEY}
    ) USING (transaction_id) GROUP BY 1""")

PURCHASE_JOURNEYS = build_query(f"""
    SELECT {SESSION_KEY}, purchase_session_key, step_number, step_count, channel, seconds_before,
        journey_revenue
    FROM steps""")

MULTI_TOUCH_ATTRIBUTION = build_query(
    """
    SELECT model, channel, sum(weight) AS credited_journeys,
        sum(weight * journey_revenue) AS credited_revenue
    FROM weights GROUP BY ALL""",
    decayed="""
        SELECT *, 0.5 ** (seconds_before / 604800) AS decay,
            sum(decay) OVER (PARTITION BY user_pseudo_id, journey) AS all_decay
        FROM steps""",
    weights="""
        SELECT *, unnest(['last', 'first', 'linear', 'position', 'time_decay']) AS model,
            unnest([
                (step_number = step_count)::DOUBLE,
                (step_number = 1)::DOUBLE,
                1 / step_count,
                CASE WHEN step_count <= 2 THEN 1 / step_count
                     WHEN step_number IN (1, step_count) THEN 0.4
                     ELSE 0.2 / (step_count - 2) END,
                decay / all_decay]) AS weight
        FROM decayed""",
)

TOP_CONVERSION_PATHS = build_query(
    """
    SELECT (row_number() OVER (ORDER BY count(*) DESC, path))::INT AS path_rank, path,
        count(*) AS journeys, sum(takings) AS revenue, avg(length) AS mean_steps,
        avg(duration) AS mean_seconds
    FROM paths GROUP BY path QUALIFY path_rank <= 100""",
    turns="""
        FROM steps
        QUALIFY channel IS DISTINCT FROM
            lag(channel) OVER (PARTITION BY user_pseudo_id, journey ORDER BY step_number)""",
    paths="""
        SELECT string_agg(channel, ' > ' ORDER BY step_number) AS path,
            max(journey_revenue) AS takings, max(step_count) AS length,
            max(seconds_before) AS duration
        FROM turns GROUP BY user_pseudo_id, journey""",
)

ASSISTED_CONVERSIONS = build_query("""
    SELECT channel, count(*) FILTER (closes) AS closed_journeys,
        count(*) FILTER (NOT closes) AS assisted_journeys,
        coalesce(sum(journey_revenue) FILTER (closes), 0) AS closed_revenue,
        coalesce(sum(journey_revenue) FILTER (NOT closes), 0) AS assisted_revenue,
        assisted_journeys / nullif(closed_journeys, 0) AS assist_ratio
    FROM (SELECT DISTINCT user_pseudo_id, journey, channel, journey_revenue,
              step_number = step_count AS closes
          FROM steps)
    GROUP BY channel""")
