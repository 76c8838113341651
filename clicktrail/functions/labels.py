"""Channel labels, written `source / medium`."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, substring_index

SEPARATOR = " / "

# Labels and label parts with a fixed meaning in the export.
DIRECT = "(direct) / (none)"
PAID_SEARCH = "google / cpc"
NOT_SET = "(not set)"
UNAVAILABLE = "Data Not Available"
SAFEFRAME_HOST = "safeframe.googlesyndication"

# Native export labels that are too vague or unreliable to take precedence over a computed label.
WEAK_NATIVE_LABELS = ("(not set) / (not set)", "google / organic", "(direct) / (none)")

# Placeholder for a missing dimension value in breakdowns.
UNKNOWN = "(unknown)"


def channel_label(source: Column | str, medium: Column | str) -> Column:
    """Build a `source / medium` label, or return null if either part is null."""
    return concat(source, lit(SEPARATOR), medium)


def medium_of(label: Column | str) -> Column:
    return substring_index(label, SEPARATOR, -1)


def coalesce_to_direct(label: Column | str) -> Column:
    return coalesce(label, lit(DIRECT))


def coalesce_to_unknown(value: Column | str) -> Column:
    return coalesce(value, lit(UNKNOWN))


def is_safeframe(label: Column) -> Column:
    """Check for the SafeFrame host, which serves display ads and is not a real referrer."""
    return label.contains(SAFEFRAME_HOST)
