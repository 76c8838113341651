"""Event-level queries: the normalized table and each normalization and labelling step."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from clicktrail.functions.dates import DateRange
from clicktrail.functions.params import TREATED_PARAMS
from clicktrail.operators import normalize, touches
from clicktrail.operators.last_click import LOOKBACK_DAYS
from clicktrail.operators.relational import where_computed
from clicktrail.queries import inputs
from clicktrail.queries.inputs import EVENT_COLUMNS, REPORT_DATES, RUN_DATE
from clicktrail.sources import export


def scan_daily_shard(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Read the events in the previous day's shard, with their reported event dates."""
    shard = export.scan_daily_shard(spark, data_dir, run_date)
    return shard.select("table_suffix", "event_date", *EVENT_COLUMNS)


def normalize_daily_events(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Normalize the previous day's shard to the flat, 74-column event schema."""
    return normalize.normalize_events(
        export.scan_daily_shard(spark, data_dir, run_date)
    )


def normalize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the full export to the flat, 74-column event schema."""
    return inputs.treated(spark, data_dir)


def normalize_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each event's date and convert its timestamp to epoch seconds."""
    events = normalize.normalize_time(inputs.read_raw_events(spark, data_dir))
    return events.select(*EVENT_COLUMNS, "event_date", "event_timestamp_seconds")


def flatten_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each event's user, consent, location and device fields."""
    nested_fields = (
        normalize.CONSENT_FIELDS | normalize.PLACE_FIELDS | normalize.DEVICE_FIELDS
    )
    events = normalize.flatten_context(inputs.read_raw_events(spark, data_dir))
    top_level_fields = ("user_id", "is_active_user", "platform", "stream_id")
    return events.select(*EVENT_COLUMNS, *top_level_fields, *nested_fields)


def flatten_traffic_scopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the first-visit, session-level and event-level traffic source fields."""
    events = normalize.flatten_traffic_scopes(inputs.read_raw_events(spark, data_dir))
    return events.select(*EVENT_COLUMNS, *normalize.TRAFFIC_FIELDS)


def flatten_ecommerce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each event's quantity, tax, transaction ID and revenue fields."""
    events = normalize.flatten_ecommerce(inputs.read_raw_events(spark, data_dir))
    return events.select(*EVENT_COLUMNS, *normalize.ECOMMERCE_FIELDS)


def extract_event_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract event parameters into typed columns."""
    events = normalize.extract_event_params(inputs.read_raw_events(spark, data_dir))
    return events.select(*EVENT_COLUMNS, *(param.column for param in TREATED_PARAMS))


def classify_data_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each event's origin as web or app."""
    events = normalize.classify_data_origin(inputs.read_raw_events(spark, data_dir))
    return events.select(*EVENT_COLUMNS, "origem_dados")


def classify_device_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each event's device channel as app, desktop web or mobile web."""
    events = normalize.classify_device_channel(inputs.read_raw_events(spark, data_dir))
    return events.select(*EVENT_COLUMNS, "canal_dispositivo")


def detect_paid_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag events that have a paid search or display click ID."""
    events = normalize.detect_paid_clicks(inputs.read_raw_events(spark, data_dir))
    return events.select(*EVENT_COLUMNS, "is_search_click", "is_display_click")


def treat_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct each event's source using first-visit data and paid click IDs."""
    return _select_corrected_fields(spark, data_dir, normalize.SOURCE)


def treat_medium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct each event's medium using first-visit data and paid click IDs."""
    return _select_corrected_fields(spark, data_dir, normalize.MEDIUM)


def treat_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct each event's campaign using first-visit data and paid click IDs."""
    return _select_corrected_fields(spark, data_dir, normalize.CAMPAIGN)


def treat_traffic_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct each event's source, medium and campaign."""
    return _select_corrected_fields(
        spark, data_dir, normalize.SOURCE, normalize.MEDIUM, normalize.CAMPAIGN
    )


def scan_lookback_window(
    spark: SparkSession, data_dir: str, dates: DateRange = REPORT_DATES
) -> DataFrame:
    """Read the events eligible as touches: those in the report date range or 30-day lookback."""
    normalized_events = inputs.treated(
        spark, data_dir, dates.with_history(LOOKBACK_DAYS)
    )
    events = touches.scan_lookback_window(normalized_events, dates, LOOKBACK_DAYS)
    return events.select(*touches.TOUCH_COLUMNS)


def scan_report_window(
    spark: SparkSession, data_dir: str, dates: DateRange = REPORT_DATES
) -> DataFrame:
    """Read the events eligible to contribute revenue: those in the report date range."""
    events = touches.scan_report_window(inputs.treated(spark, data_dir, dates), dates)
    return events.select(*touches.TOUCH_COLUMNS)


def select_touch_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the columns required for attribution from all events."""
    return touches.select_touch_columns(inputs.treated(spark, data_dir))


def filter_platform(
    spark: SparkSession, data_dir: str, platform: str = touches.WEB
) -> DataFrame:
    """Filter events to the given platform."""
    events = touches.filter_platform(inputs.read_raw_events(spark, data_dir), platform)
    return events.select(*EVENT_COLUMNS, "platform")


def scrub_sentinel_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the export's sentinel values from each event's source and medium."""
    events = touches.scrub_sentinel_fields(_with_source_and_medium(spark, data_dir))
    return events.select(*EVENT_COLUMNS, "source", "medium")


def scrub_sentinel_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's label, or null if both source and medium are sentinel values."""
    events = touches.label_without_url(inputs.treated(spark, data_dir))
    return events.select(*EVENT_COLUMNS, "touch_label")


def fill_not_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill a null source or medium with `(not set)` when the other field is present."""
    events = touches.fill_not_set(_with_source_and_medium(spark, data_dir))
    return events.select(*EVENT_COLUMNS, "source", "medium")


def extract_utm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the UTM source and medium from each event's decoded page URL."""
    events = touches.extract_utm(inputs.treated(spark, data_dir))
    return events.select(*EVENT_COLUMNS, "utm_source", "utm_medium")


def extract_utm_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return decoded and raw UTM tags for events with a source or medium in their page URL."""
    utm_columns = ["utm_source", "utm_medium", "raw_utm_source", "raw_utm_medium"]
    return (
        touches.extract_utm(inputs.treated(spark, data_dir))
        .transform(touches.extract_utm, decode=False, prefix="raw_utm_")
        .select(*EVENT_COLUMNS, *utm_columns)
        .transform(where_computed, coalesce(*utm_columns).isNotNull())
    )


def build_channel_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each event's touch and native labels, without sentinel cleanup, filling or fallback."""
    events = touches.build_channel_labels(_with_source_and_medium(spark, data_dir))
    return events.select(*EVENT_COLUMNS, "touch_label", "ga_session_attr")


def apply_utm_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's standard touch label with the fields and UTM tags used to derive it."""
    events = touches.label_with_url_fallback(inputs.treated(spark, data_dir))
    candidate_columns = ("source", "medium", "utm_source", "utm_medium")
    return events.select(*EVENT_COLUMNS, *candidate_columns, "touch_label")


def label_touches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's touch labels for the range and daily reports, plus its native label."""
    with_daily_labels = touches.label_without_url(inputs.treated(spark, data_dir))
    events = touches.label_with_url_fallback(
        with_daily_labels.withColumnRenamed("touch_label", "daily_label")
    )
    return events.select(
        *EVENT_COLUMNS, "touch_label", "daily_label", "ga_session_attr"
    )


def _with_source_and_medium(spark: SparkSession, data_dir: str) -> DataFrame:
    return touches.start_from_corrected_source(inputs.treated(spark, data_dir))


def _select_corrected_fields(
    spark: SparkSession, data_dir: str, *parts: normalize.TrafficFieldRule
) -> DataFrame:
    events = normalize.treat_traffic_source(
        inputs.read_raw_events(spark, data_dir), parts
    )
    return events.select(*EVENT_COLUMNS, *(rule.column for rule in parts))
