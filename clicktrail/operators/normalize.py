"""Normalize nested raw events into the flat, 74-column treated events used by all attribution.

Every step is a projection: it preserves the row count, needs no shuffle and supports streaming.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import assert_true, coalesce, col, lower, when

from clicktrail.functions.dates import micros_to_seconds, parse_compact_date
from clicktrail.functions.params import (
    DOUBLE,
    INTEGER,
    TREATED_PARAMS,
    Param,
    param_columns,
    param_value,
    has_duplicate_param,
)

_NATIVE_CAMPAIGN_PATH = "session_traffic_source_last_click.manual_campaign"
_COLLECTED_SOURCE_PATH = "collected_traffic_source"

# Treated columns that are copied unchanged, mapped to their source fields in the export.
CONSENT_FIELDS = {
    "privacy_info_analytics_storage": "privacy_info.analytics_storage",
    "privacy_info_ads_storage": "privacy_info.ads_storage",
    "privacy_info_uses_transient_token": "privacy_info.uses_transient_token",
}
PLACE_FIELDS = {"state": "geo.region", "city": "geo.city"}
DEVICE_FIELDS = {
    "device_category": "device.category",
    "operating_system": "device.operating_system",
    "browser": "device.browser",
}
TRAFFIC_FIELDS = {
    "first_user_campaign_name": "traffic_source.name",
    "first_user_medium": "traffic_source.medium",
    "first_user_source": "traffic_source.source",
    "session_traffic_source_campaign_id": f"{_NATIVE_CAMPAIGN_PATH}.campaign_id",
    "session_traffic_source_campaign_name": f"{_NATIVE_CAMPAIGN_PATH}.campaign_name",
    "session_traffic_source_source": f"{_NATIVE_CAMPAIGN_PATH}.source",
    "session_traffic_source_medium": f"{_NATIVE_CAMPAIGN_PATH}.medium",
    "session_traffic_source_term": f"{_NATIVE_CAMPAIGN_PATH}.term",
    "session_traffic_source_content": f"{_NATIVE_CAMPAIGN_PATH}.content",
    "collected_traffic_source_manual_source": f"{_COLLECTED_SOURCE_PATH}.manual_source",
    "collected_traffic_source_manual_medium": f"{_COLLECTED_SOURCE_PATH}.manual_medium",
    "collected_traffic_source_manual_campaign_name": f"{_COLLECTED_SOURCE_PATH}.manual_campaign_name",
    "CONTEUDO_ANUNCIO": f"{_COLLECTED_SOURCE_PATH}.manual_content",
    "KEYWORD": f"{_COLLECTED_SOURCE_PATH}.manual_term",
    "gclid": f"{_COLLECTED_SOURCE_PATH}.gclid",
}
ECOMMERCE_FIELDS = {
    "ec_total_item_quantity": "ecommerce.total_item_quantity",
    "ec_tax_value": "ecommerce.tax_value",
    "ec_unique_items": "ecommerce.unique_items",
    "ec_transaction_id": "ecommerce.transaction_id",
    "ec_purchase_revenue": "ecommerce.purchase_revenue",
}

# Event names of a device's first visit, URL parameters that mark a paid search click, and the
# source and medium values found on mislabelled paid search clicks.
FIRST_VISIT_EVENTS = ("first_visit", "first_open")
SEARCH_CLICK_MARKERS = ("gbraid", "wbraid")
MISLABELLED_SOURCE = "google"
MISLABELLED_MEDIUMS = ("organic", "youtube")


class TrafficFieldRule(NamedTuple):
    """Correction rule for source, medium or campaign: its columns and its value per click type."""

    column: str
    collected: str
    first_user: str
    click_values: dict[str, str]


# If an event matches several click types, the first one listed takes precedence.
SOURCE = TrafficFieldRule(
    "treated_manual_source",
    "collected_traffic_source_manual_source",
    "first_user_source",
    {"is_search_click": "google", "is_display_click": "dbm"},
)
MEDIUM = TrafficFieldRule(
    "treated_manual_medium",
    "collected_traffic_source_manual_medium",
    "first_user_medium",
    {"is_search_click": "cpc", "is_display_click": "cpm"},
)
CAMPAIGN = TrafficFieldRule(
    "treated_manual_campaign_name",
    "collected_traffic_source_manual_campaign_name",
    "first_user_campaign_name",
    {"is_disguised_click": "(cpc)", "is_display_click": "(cpm)"},
)

# Output columns of `recover_mistyped_params`, mapped to the treated columns whose nulls they fill.
RECOVERED_COLUMNS = {
    "full_shipping": "ep_shipping",
    "full_tax": "ep_tax",
    "full_value": "ep_value",
    "full_session_id": "ep_ga_session_id",
}


def get_treated_columns(params: Sequence[Param] = TREATED_PARAMS) -> list[str]:
    """Return the column names of the treated table, in schema order."""
    return [
        "event_date",
        "user_pseudo_id",
        "user_id",
        "event_name",
        "event_timestamp",
        "event_timestamp_seconds",
        "is_active_user",
        *CONSENT_FIELDS,
        *PLACE_FIELDS,
        "platform",
        "origem_dados",
        *DEVICE_FIELDS,
        "stream_id",
        *TRAFFIC_FIELDS,
        *(rule.column for rule in (SOURCE, MEDIUM, CAMPAIGN)),
        "canal_dispositivo",
        *(param.column for param in params),
        *ECOMMERCE_FIELDS,
    ]


def normalize_events(
    raw: DataFrame,
    keep: Sequence[str] = (),
    params: Sequence[Param] = TREATED_PARAMS,
    strict_params: bool = False,
) -> DataFrame:
    """Convert raw events to the treated schema, appending the input columns named in `keep`."""
    return (
        raw.transform(extract_event_params, params, strict_params)
        .transform(normalize_time)
        .transform(flatten_context)
        .transform(flatten_ecommerce)
        .transform(classify_data_origin)
        .transform(classify_device_channel)
        .transform(treat_traffic_source)
        .select(*get_treated_columns(params), *keep)
    )


def normalize_time(raw: DataFrame) -> DataFrame:
    """Parse `event_date` (null if malformed) and add `event_timestamp_seconds`.

    The date is in the shop's time zone and the timestamp is UTC, so neither derives from the other.
    """
    return raw.withColumns(
        {
            "event_date": parse_compact_date(col("event_date")),
            "event_timestamp_seconds": micros_to_seconds("event_timestamp"),
        }
    )


def flatten_context(raw: DataFrame) -> DataFrame:
    """Flatten the consent, location and device fields into top-level columns."""
    return _copy_fields(raw, CONSENT_FIELDS | PLACE_FIELDS | DEVICE_FIELDS)


def flatten_traffic_scopes(raw: DataFrame) -> DataFrame:
    """Flatten the first-visit, session and event traffic sources into top-level columns."""
    return _copy_fields(raw, TRAFFIC_FIELDS)


def flatten_ecommerce(raw: DataFrame) -> DataFrame:
    """Flatten the ecommerce fields into `ec_` columns."""
    return _copy_fields(raw, ECOMMERCE_FIELDS)


def extract_event_params(
    raw: DataFrame, params: Sequence[Param] = TREATED_PARAMS, strict: bool = False
) -> DataFrame:
    """Add an `ep_` column per parameter. On duplicate keys, take the first or fail if `strict`."""
    if strict:
        check = assert_true(
            ~has_duplicate_param(params), "An event repeats an extracted parameter."
        )
        raw = raw.filter(check.isNull())
    return raw.withColumns(param_columns(params))


def classify_data_origin(events: DataFrame) -> DataFrame:
    """Add `origem_dados`: `web` for the web platform and `app` for any other, including null."""
    is_web = lower("platform") == "web"
    return events.withColumn("origem_dados", when(is_web, "web").otherwise("app"))


def classify_device_channel(raw: DataFrame) -> DataFrame:
    """Add `canal_dispositivo`: app, desktop site or mobile site; otherwise null."""
    platform = lower("platform")
    category = lower("device.category")
    web_channel = when(category == "desktop", "Site Desktop").when(
        category.isin("mobile", "tablet"), "Site Mobile"
    )
    device_channel = when(platform.isin("ios", "android"), "App").when(
        platform == "web", web_channel
    )
    return raw.withColumn("canal_dispositivo", device_channel)


def detect_paid_clicks(raw: DataFrame) -> DataFrame:
    """Add three non-null flags for the paid click types detected on each event.

    `is_search_click` and `is_display_click` are based on click ids. `is_disguised_click` marks a
    search click whose collected tags mislabel it as unpaid.
    """
    collected = col(_COLLECTED_SOURCE_PATH)
    url = param_value("page_location")
    has_gclid = collected["gclid"].isNotNull()
    is_search_click = has_gclid
    for marker in SEARCH_CLICK_MARKERS:
        is_search_click |= url.contains(marker)
    has_unpaid_tags = (collected["manual_source"] == MISLABELLED_SOURCE) & collected[
        "manual_medium"
    ].isin(*MISLABELLED_MEDIUMS)
    return raw.withColumns(
        {
            "is_search_click": is_search_click.eqNullSafe(True),
            "is_disguised_click": (has_gclid & has_unpaid_tags).eqNullSafe(True),
            "is_display_click": collected["dclid"].isNotNull() & ~has_gclid,
        }
    )


def treat_traffic_source(
    raw: DataFrame, parts: Sequence[TrafficFieldRule] = (SOURCE, MEDIUM, CAMPAIGN)
) -> DataFrame:
    """Flatten the traffic fields and add source, medium and campaign, each corrected independently.

    A first visit with no collected value falls back to the device's acquisition value, even if it
    has a click id. Otherwise a paid click overrides the collected value.
    """
    # Flatten first: if a struct were still needed here, the scan would read all of its fields.
    flattened = detect_paid_clicks(flatten_traffic_scopes(raw))
    return flattened.withColumns(
        {rule.column: _correct_traffic_field(rule) for rule in parts}
    )


def recover_mistyped_params(raw: DataFrame) -> DataFrame:
    """Add `RECOVERED_COLUMNS`: amounts and session id, including values sent as the wrong type."""

    def get_matching_text(key: str, pattern: str) -> Column:
        text = param_value(key)
        return when(text.rlike(rf"^{pattern}\z"), text)

    amounts = {
        f"full_{key}": coalesce(
            param_value(key, DOUBLE),
            param_value(key, INTEGER).cast("double"),
            get_matching_text(key, r"-?[0-9]+(\.[0-9]+)?").try_cast("double"),
        )
        for key in ("shipping", "tax", "value")
    }
    session_id = coalesce(
        param_value("ga_session_id", INTEGER),
        get_matching_text("ga_session_id", "[0-9]{1,18}").try_cast("long"),
    )
    return raw.withColumns(amounts | {"full_session_id": session_id})


def _copy_fields(raw: DataFrame, fields: dict[str, str]) -> DataFrame:
    return raw.selectExpr(
        "*", *(f"{field} AS {name}" for name, field in fields.items())
    )


def _correct_traffic_field(rule: TrafficFieldRule) -> Column:
    collected = col(rule.collected)
    is_untagged_first_visit = (
        col("event_name").isin(*FIRST_VISIT_EVENTS) & collected.isNull()
    )
    value = when(is_untagged_first_visit, col(rule.first_user))
    for flag, click_value in rule.click_values.items():
        value = value.when(col(flag), click_value)
    return value.otherwise(collected)
