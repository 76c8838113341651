"""Assign channel labels to individual events.

An event with a `touch_label` is a touch: it identifies the visitor's traffic source.
`ga_session_attr` is the native label, the session attribution provided by the export. The helper
transforms operate on the `source` and `medium` columns; the `label_` functions at the end chain
them into the labelling strategies used by the reports.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, lower, nullif, when

from clicktrail.functions.dates import DateRange
from clicktrail.functions.labels import (
    DIRECT,
    NOT_SET,
    SEPARATOR,
    UNAVAILABLE,
    channel_label,
)
from clicktrail.functions.urls import decode_url, extract_url_tag

WEB = "WEB"

_LABEL_FIELDS = ("source", "medium")

# Treated columns required to compute sessions, their channels and their sales metrics.
TOUCH_COLUMNS = (
    "event_date",
    "event_timestamp",
    "event_name",
    "user_pseudo_id",
    "user_id",
    "platform",
    "treated_manual_source",
    "treated_manual_medium",
    "session_traffic_source_source",
    "session_traffic_source_medium",
    "ep_page_location",
    "ep_ga_session_id",
    "ep_shipping",
    "ec_transaction_id",
    "ec_purchase_revenue",
)
# Additional touch attributes, used by breakdowns but not by channel reports.
TOUCH_DETAIL_COLUMNS = (
    "ep_ga_session_number",
    "gclid",
    "treated_manual_campaign_name",
    "CONTEUDO_ANUNCIO",
    "KEYWORD",
)


def filter_platform(df: DataFrame, platform: str = WEB) -> DataFrame:
    """Keep rows that match `platform` exactly (case-sensitive)."""
    return df.filter(col("platform") == platform)


def scan_report_window(treated: DataFrame, dates: DateRange) -> DataFrame:
    """Keep events in the report date range, which count toward its sales metrics."""
    return treated.filter(dates.covers())


def scan_lookback_window(
    treated: DataFrame, dates: DateRange, history_days: int
) -> DataFrame:
    """Keep events in the report date range, plus the history needed to attribute early sessions."""
    return scan_report_window(treated, dates.with_history(history_days))


def select_touch_columns(treated: DataFrame) -> DataFrame:
    return treated.selectExpr(*TOUCH_COLUMNS, *TOUCH_DETAIL_COLUMNS)


def start_from_corrected_source(treated: DataFrame) -> DataFrame:
    """Initialize `source` and `medium` from the corresponding `treated_manual_*` columns."""
    return treated.withColumns(
        {field: col(f"treated_manual_{field}") for field in _LABEL_FIELDS}
    )


def scrub_sentinel_fields(events: DataFrame, sentinel: str = UNAVAILABLE) -> DataFrame:
    """Replace exact matches of `sentinel` with null, independently in `source` and `medium`."""
    return events.withColumns(
        {field: nullif(field, lit(sentinel)) for field in _LABEL_FIELDS}
    )


def scrub_sentinel_label(events: DataFrame, sentinel: str = UNAVAILABLE) -> DataFrame:
    """Set `touch_label` to null if its source and medium both match `sentinel`, ignoring case."""
    label = col("touch_label")
    sentinel_label = SEPARATOR.join([sentinel.lower()] * 2)
    return events.withColumn("touch_label", when(lower(label) != sentinel_label, label))


def fill_not_set(events: DataFrame) -> DataFrame:
    """Fill a null source or medium with `(not set)`, unless both are null."""
    fill_value = when(coalesce("source", "medium").isNotNull(), NOT_SET)
    return events.withColumns(
        {field: coalesce(field, fill_value) for field in _LABEL_FIELDS}
    )


def extract_utm(
    events: DataFrame, decode: bool = True, prefix: str = "utm_"
) -> DataFrame:
    """Extract the page URL's UTM parameters into `<prefix>source` and `<prefix>medium`."""
    url = col("ep_page_location")
    if decode:
        # Skip decoding for most URLs, which cannot contain a plain or percent-encoded UTM parameter.
        url = when(url.contains("utm_") | url.contains("%"), decode_url(url))
    utm_columns = {
        prefix + field: extract_url_tag(col("_url"), f"utm_{field}")
        for field in _LABEL_FIELDS
    }
    return events.withColumn("_url", url).withColumns(utm_columns).drop("_url")


def build_channel_labels(events: DataFrame) -> DataFrame:
    """Add `touch_label` and the native label `ga_session_attr`."""
    native_label = channel_label(
        "session_traffic_source_source", "session_traffic_source_medium"
    )
    return events.withColumns(
        {
            "touch_label": channel_label("source", "medium"),
            "ga_session_attr": native_label,
        }
    )


def apply_utm_fallback(events: DataFrame) -> DataFrame:
    """Fill a null `touch_label` from `utm_source` and `utm_medium` when both are present."""
    utm_label = channel_label("utm_source", "utm_medium")
    return events.withColumn("touch_label", coalesce("touch_label", utm_label))


def label_with_url_fallback(
    events: DataFrame, sentinel: str = UNAVAILABLE
) -> DataFrame:
    """Apply the default labelling: corrected source and medium, falling back to UTM parameters."""
    return (
        events.transform(start_from_corrected_source)
        .transform(scrub_sentinel_fields, sentinel)
        .transform(fill_not_set)
        .transform(build_channel_labels)
        .transform(extract_utm)
        .transform(apply_utm_fallback)
    )


def label_without_url(events: DataFrame, sentinel: str = UNAVAILABLE) -> DataFrame:
    """Apply the daily report labelling: corrected source and medium, unless both are `sentinel`."""
    return (
        events.transform(start_from_corrected_source)
        .transform(fill_not_set)
        .transform(build_channel_labels)
        .transform(scrub_sentinel_label, sentinel)
    )


def label_from_raw_url(events: DataFrame, sentinel: str = UNAVAILABLE) -> DataFrame:
    """Label touches using only the undecoded URL's UTM parameters. `sentinel` is ignored."""
    return (
        events.transform(extract_utm, decode=False, prefix="")
        .transform(fill_not_set)
        .transform(build_channel_labels)
    )


def label_ignoring_direct(events: DataFrame, sentinel: str = UNAVAILABLE) -> DataFrame:
    """Apply the default labelling, nulling direct touches so earlier campaigns keep the credit."""
    labelled = label_with_url_fallback(events, sentinel)
    return labelled.withColumn("touch_label", nullif("touch_label", lit(DIRECT)))
