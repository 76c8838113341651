"""Parse export shards stored as JSON Lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    exists,
    from_json,
    get,
    lit,
    trim,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from clicktrail.sources.schemas import EVENT_SCHEMA

LOADED = "loaded"

_CORRUPT_RECORD_COLUMN = "_mismatch"
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def parse_export_lines(lines_df: DataFrame) -> DataFrame:
    """Parse `line_text`, adding a `status` column and, for `loaded` lines, the raw `event` struct.

    Rejected lines are marked `blank`, `malformed` (not exactly one JSON object) or `wrong_type`
    (a known non-string field has a value of another type). Integers may be quoted. Missing fields
    are null and unknown fields are ignored.
    """
    text = col("line_text")
    parsed = col("_parsed")
    schema = _replace_longs_with_strings(EVENT_SCHEMA).add(
        _CORRUPT_RECORD_COLUMN, StringType()
    )
    status = (
        when(text.isNull() | (trim(text) == ""), "blank")
        .when(~_is_single_json_object(text), "malformed")
        .when(
            parsed[_CORRUPT_RECORD_COLUMN].isNotNull()
            | _has_invalid_integer(parsed, EVENT_SCHEMA),
            "wrong_type",
        )
        .otherwise(LOADED)
    )
    event = when(
        col("status") == LOADED,
        parsed.dropFields(_CORRUPT_RECORD_COLUMN).cast(EVENT_SCHEMA),
    )
    return (
        lines_df.withColumn("_parsed", from_json(text, schema, _STRICT_JSON))
        .withColumn("status", status)
        .withColumn("event", event)
        .drop("_parsed")
    )


def _is_single_json_object(text: Column) -> Column:
    # The parser ignores anything after the first value. To detect trailing content, wrap the line
    # in an array with a sentinel it cannot contain (its own hash), which must be the second element.
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(lit("["), text, lit(","), sentinel, lit("]"))
    values = from_json(wrapped, ArrayType(StringType()), _STRICT_JSON)
    return text.rlike(r"^\s*\{") & get(values, 1).eqNullSafe(sentinel)


def _replace_longs_with_strings(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(f.name, _replace_longs_with_strings(f.dataType))
                for f in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_replace_longs_with_strings(data_type.elementType))
    return StringType() if isinstance(data_type, LongType) else data_type


def _has_invalid_integer(value: Column, expected_type: DataType) -> Column:
    if isinstance(expected_type, LongType):
        return value.isNotNull() & (
            ~value.rlike(r"^-?[0-9]+\z") | value.try_cast("long").isNull()
        )
    if isinstance(expected_type, ArrayType):
        return exists(
            value, lambda item: _has_invalid_integer(item, expected_type.elementType)
        )
    has_invalid = lit(False)
    for field in expected_type:
        if _replace_longs_with_strings(field.dataType) != field.dataType:
            has_invalid |= _has_invalid_integer(value[field.name], field.dataType)
    return has_invalid
