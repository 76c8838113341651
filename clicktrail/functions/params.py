"""Lookups in `event_params`, the export's array of key-value pairs.

Each value is a struct with one field (slot) per type. Lookups index into parallel arrays of keys
and value fields. This avoids an explode or join, supports whole-stage codegen, and lets Parquet
prune the fields that a query does not use.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    coalesce,
    col,
    expr,
    get,
    lit,
)

TEXT = "string_value"
INTEGER = "int_value"
DOUBLE = "double_value"


class Param(NamedTuple):
    """A typed value field of an event parameter, extracted into the column `ep_<alias or key>`."""

    key: str
    slot: str = TEXT
    alias: str | None = None

    @property
    def column(self) -> str:
        return f"ep_{self.alias or self.key}"


# The parameters that become columns of the treated table, in column order.
TREATED_PARAMS = (
    Param("page_location"),
    Param("page_referrer"),
    Param("page_title"),
    Param("application"),
    Param("engaged_session_event", INTEGER),
    Param("ga_session_id", INTEGER),
    Param("ga_session_number", INTEGER),
    Param("content_type"),
    Param("search_term"),
    Param("payment_type"),
    Param("shipping_tier"),
    Param("session_engaged", INTEGER, "int_session_engaged"),
    Param("session_engaged", TEXT, "string_session_engaged"),
    Param("firebase_screen"),
    Param("firebase_screen_class"),
    Param("method"),
    Param("coupon"),
    Param("engagement_time_msec", INTEGER),
    Param("shipping", DOUBLE),
    Param("tax", DOUBLE),
    Param("item_list"),
    Param("item_list_id"),
    Param("item_list_name"),
    Param("item_id"),
    Param("content_group"),
    Param("creative_name"),
    Param("creative_slot"),
    Param("promotion_id"),
    Param("promotion_name"),
    Param("currency"),
    Param("value", DOUBLE),
    Param("transaction_id"),
)


def param_keys(params: Iterable[Param] = TREATED_PARAMS) -> list[str]:
    """Return the distinct keys of `params`, preserving order."""
    return list(dict.fromkeys(param.key for param in params))


def param_value(key: str, slot: str = TEXT) -> Column:
    """Return the `slot` field of the first parameter matching `key`; null if either is missing."""
    escaped_key = key.replace("\\", "\\\\").replace("'", "\\'")
    position = f"CAST(array_position(event_params.key, '{escaped_key}') AS INT)"
    return expr(f"get(event_params.value.{slot}, {position} - 1)")


def param_columns(params: Sequence[Param]) -> dict[str, Column]:
    """Build a lookup expression for each parameter, keyed by column name.

    Whole-stage codegen puts a projection in one method. With dozens of lookups, that method exceeds
    the JVM's JIT size limit and runs ten times slower. A higher-order function makes Spark
    generate small methods instead, so the last lookup uses one. Queries that need just a few
    parameters prune that lookup and keep whole-stage codegen.
    """
    columns = {param.column: param_value(param.key, param.slot) for param in params}
    if params:
        last_param = params[-1]
        entries = F.filter("event_params", lambda entry: entry["key"] == last_param.key)
        columns[last_param.column] = get(entries, 0)["value"][last_param.slot]
    return columns


def has_duplicate_keys() -> Column:
    """Check whether `event_params` has duplicate keys. Cheap enough to guard costlier checks."""
    keys = col("event_params.key")
    return coalesce(array_size(array_distinct(keys)) < array_size(keys), lit(False))


def has_duplicate_param(params: Iterable[Param] = TREATED_PARAMS) -> Column:
    """Check whether any key in `params` occurs more than once, making its value ambiguous."""
    target_keys = param_keys(params)
    matches = F.filter("event_params.key", lambda key: key.isin(target_keys))
    return has_duplicate_keys() & (
        array_size(array_distinct(matches)) < array_size(matches)
    )
