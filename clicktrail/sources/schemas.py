"""Schemas for the event export and its supplementary feeds. All fields are nullable."""

from collections.abc import Iterator

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
LONG = LongType()
DOUBLE = DoubleType()
INSTANT = TimestampType()


def _struct(*base_fields: StructField, **fields: DataType) -> StructType:
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in fields.items()),
        ]
    )


def _string_struct(*names: str) -> StructType:
    return _struct(**dict.fromkeys(names, TEXT))


EVENT_SCHEMA = _struct(
    event_date=TEXT,
    event_timestamp=LONG,
    user_pseudo_id=TEXT,
    user_id=TEXT,
    event_name=TEXT,
    is_active_user=BooleanType(),
    platform=TEXT,
    stream_id=TEXT,
    privacy_info=_string_struct(
        "analytics_storage", "ads_storage", "uses_transient_token"
    ),
    geo=_string_struct("region", "city"),
    device=_string_struct("category", "operating_system", "browser"),
    traffic_source=_string_struct("name", "medium", "source"),
    session_traffic_source_last_click=_struct(
        manual_campaign=_string_struct(
            "campaign_id", "campaign_name", "source", "medium", "term", "content"
        )
    ),
    collected_traffic_source=_string_struct(
        "manual_source",
        "manual_medium",
        "manual_campaign_name",
        "manual_content",
        "manual_term",
        "gclid",
        "dclid",
    ),
    event_params=ArrayType(
        _struct(
            key=TEXT,
            value=_struct(string_value=TEXT, int_value=LONG, double_value=DOUBLE),
        )
    ),
    ecommerce=_struct(
        total_item_quantity=LONG,
        tax_value=DOUBLE,
        unique_items=LONG,
        transaction_id=TEXT,
        purchase_revenue=DOUBLE,
    ),
)

RAW_EVENTS_SCHEMA = _struct(StructField("table_suffix", TEXT), *EVENT_SCHEMA)

SCHEMAS = {
    "raw_events": RAW_EVENTS_SCHEMA,
    "restated_events": _struct(*RAW_EVENTS_SCHEMA, exported_at=INSTANT),
    "intraday_events": _struct(*RAW_EVENTS_SCHEMA, received_at=INSTANT),
    "export_lines": _struct(file_name=TEXT, line_number=LONG, line_text=TEXT),
    "ad_campaigns": _struct(
        campaign_id=LONG, ad_source=TEXT, ad_medium=TEXT, campaign_name=TEXT
    ),
    "ad_click_log": _struct(
        gclid=TEXT, campaign_id=LONG, search_keyword=TEXT, clicked_at=INSTANT
    ),
    "ad_costs": _struct(
        ad_id=LONG,
        campaign_id=LONG,
        cost_date=DateType(),
        impressions=LONG,
        click_count=LONG,
        spend=DOUBLE,
        loaded_at=INSTANT,
    ),
    "order_updates": _struct(
        update_id=LONG,
        transaction_id=TEXT,
        order_status=TEXT,
        order_total=DOUBLE,
        updated_at=INSTANT,
    ),
}


class SchemaMismatch(ValueError):
    """Raised when an expected field is missing or has the wrong type."""


def validate_schema(actual: StructType, expected: StructType) -> None:
    """Raise `SchemaMismatch` listing any differences. Extra fields are allowed at any depth."""
    mismatches = list(_diff_schemas(actual, expected, ()))
    if mismatches:
        raise SchemaMismatch("; ".join(mismatches))


def _diff_schemas(
    actual: DataType, expected: DataType, path: tuple[str, ...]
) -> Iterator[str]:
    if type(actual) is not type(expected):
        yield f"{'.'.join(path)} is {actual.simpleString()}, not {expected.simpleString()}"
    elif isinstance(expected, ArrayType):
        yield from _diff_schemas(actual.elementType, expected.elementType, path)
    elif isinstance(expected, StructType):
        for field in expected:
            field_path = (*path, field.name)
            if field.name in actual.names:
                yield from _diff_schemas(
                    actual[field.name].dataType, field.dataType, field_path
                )
            else:
                yield f"{'.'.join(field_path)} is missing"
