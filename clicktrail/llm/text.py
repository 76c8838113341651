"""Shared column expressions for normalizing document text and splitting it into words."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    size,
)

# Words are delimited by ASCII whitespace only, because Java's \s matches nothing else.
WORD_PATTERN = r"\S+"


def text_or_empty(text: Column | str = "text") -> Column:
    """Return the text, replacing null with an empty string."""
    return coalesce(text, lit(""))


def text_bytes(text: Column | str = "text") -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return text_or_empty(text).cast("binary")


def sanitize_utf8(text: Column | str = "text") -> Column:
    """Replace invalid UTF-8 sequences with U+FFFD so that Python can decode the text."""
    return make_valid_utf8(text_or_empty(text))


def split_words(text: Column | str = "text") -> Column:
    return regexp_extract_all(text_or_empty(text), lit(WORD_PATTERN), 0)


def word_count(text: Column | str = "text") -> Column:
    return size(split_words(text)).cast("long")
