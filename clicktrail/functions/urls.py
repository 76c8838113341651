"""String operations on page URLs, which are often too malformed for a standard URL parser."""

from pyspark.sql import Column
from pyspark.sql.functions import substring_index, try_url_decode, when


def decode_url(url: Column) -> Column:
    """Decode `+` and `%XX` once. A URL with any malformed escape is returned unchanged."""
    # The explicit check is needed because the JVM's decoder accepts signs, as in "%+1".
    is_malformed = url.contains("%") & url.rlike("%(?![0-9A-Fa-f]{2})")
    return when(is_malformed, url).otherwise(try_url_decode(url))


def extract_url_tag(url: Column, name: str) -> Column:
    """Extract the text after the first `name=`, up to the next `&` or `name=`; null if not found.

    This is a substring match: it can match the suffix of a longer name, and keeps any `#fragment`.
    """
    marker = f"{name}="
    after_marker = substring_index(substring_index(url, marker, 2), marker, -1)
    return when(url.contains(marker), substring_index(after_marker, "&", 1))


def strip_query(url: Column) -> Column:
    """Remove the query string and fragment from a URL."""
    return substring_index(substring_index(url, "?", 1), "#", 1)
