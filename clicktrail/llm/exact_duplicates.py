"""Exact deduplication by most-significant-digit radix partitioning.

Texts are first grouped by byte length. Each pass splits the groups on the next byte range (the
radix digit). A text is resolved once it is the only member of its group or all its bytes have been
compared, so duplicates are verified byte for byte without relying on a hash.

The first digit is short because it already distinguishes most texts. Later digits grow, so a 1 MB
text takes five passes. Groups are only counted, which uses map-side aggregation, and the counts are
joined back in a join that adaptive query execution can split. No group is collected in one task.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    monotonically_increasing_id,
    struct,
    substring,
    when,
)

from clicktrail.llm.frames import (
    get_input_aliases,
    restore_input_columns,
    alias_input_columns,
    checkpoint_to_storage,
    tiebreak,
)
from clicktrail.llm.text import text_bytes
from clicktrail.operators.relational import look_up

FIRST_DIGIT_BYTES = 64
DIGIT_GROWTH = 16
LARGEST_DIGIT_BYTES = 4 * 2**20


def mark_exact_copies(docs: DataFrame) -> DataFrame:
    """Flag exact duplicates, adding `keep_id`, `group_size` and `kept` and dropping `text`.

    Texts are compared byte for byte, with null treated as empty. Exactly one row is kept per
    distinct text: the one with the largest `doc_id`, where null sorts lowest. Ties on `doc_id` are
    broken by the other columns, and only one of any fully identical rows is kept.
    """
    marked_df = _group_exact_duplicates(docs, with_texts=False)
    return restore_input_columns(marked_df, docs, "keep_id", "group_size", "kept").drop(
        "text"
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """Deduplicate by text, returning the rows `mark_exact_copies` keeps with columns unchanged."""
    return restore_input_columns(
        _group_exact_duplicates(docs, with_texts=True).filter("kept"), docs
    )


def _group_exact_duplicates(docs: DataFrame, with_texts: bool) -> DataFrame:
    """Add deduplication results to every row, nulling out texts once they are no longer needed."""
    columns = get_input_aliases(docs)
    text_column = columns.pop([name.lower() for name in docs.columns].index("text"))
    byte_length = length(text_bytes(text_column))
    pending_df = alias_input_columns(docs, doc_id=col("doc_id")).withColumns(
        {
            "group": byte_length.cast("long"),
            "tiebreak": tiebreak(*columns),
            "row": lit(0).cast("long"),
        }
    )

    resolved_dfs = []
    bytes_compared = 0
    digit_width = FIRST_DIGIT_BYTES
    while not resolved_dfs or not pending_df.isEmpty():
        digit = substring(text_bytes(text_column), bytes_compared + 1, digit_width)
        bytes_compared = bytes_compared + digit_width
        digit_width = min(digit_width * DIGIT_GROWTH, LARGEST_DIGIT_BYTES)
        split_df = _split_groups(pending_df.withColumn("digit", digit))

        # Identical rows differ only by the row IDs assigned at the first checkpoint.
        fully_compared = (byte_length <= bytes_compared) & lit(bool(resolved_dfs))
        needs_text = ~col("settled") | (col("kept") & lit(with_texts))
        checkpointed_df = checkpoint_to_storage(
            split_df.withColumn(
                "settled", (col("group_size") == 1) | fully_compared
            ).withColumns(
                {
                    text_column: when(needs_text, col(text_column)),
                    "row": monotonically_increasing_id(),
                }
            )
        )
        resolved_dfs.append(checkpointed_df.filter("settled"))
        pending_df = checkpointed_df.filter(~col("settled")).select(pending_df.columns)
    return reduce(DataFrame.unionByName, resolved_dfs)


def _split_groups(df: DataFrame) -> DataFrame:
    """Split each `group` by `digit` and compute deduplication results within each subgroup."""
    sort_key = struct("doc_id", "tiebreak", "row")
    subgroups_df = df.groupBy("group", "digit").agg(
        count("*").alias("size"), F.max(sort_key).alias("best")
    )
    duplicate_groups_df = subgroups_df.filter(col("size") > 1).withColumn(
        "part", monotonically_increasing_id()
    )
    max_sort_key = coalesce("best", sort_key)
    result_columns = {
        "group": col("part"),
        "keep_id": max_sort_key["doc_id"],
        "group_size": coalesce("size", lit(1)),
        "kept": max_sort_key == sort_key,
    }
    # Force a sort-merge join: digits can compress so well that size on disk is a poor estimate of
    # broadcast size.
    joined_df = look_up(
        df, checkpoint_to_storage(duplicate_groups_df).hint("merge"), "group", "digit"
    )
    return joined_df.withColumns(result_columns).drop("digit", "part", "size", "best")
