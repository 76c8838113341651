r"""Format conversations as training text with a loss mask.

A turn is serialized as `<|im_start|>role\ntext<|im_end|>\n`. In roles and texts, backslashes are
doubled and `<|` is escaped as `<\|`, so content cannot inject a control token of the form `<|...|>`
and `parse_turns` recovers the original turns exactly.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    ceil,
    col,
    collect_list,
    concat,
    count,
    floor,
    isnull,
    length,
    lit,
    posexplode,
    replace,
    row_number,
    size,
    sort_array,
    struct,
    to_json,
    when,
)

from clicktrail.llm.chat_layouts import LAYOUTS, Layouts, LayoutSelector
from clicktrail.llm.frames import (
    compute_once,
    add_row_numbers,
    restore_input_columns,
    alias_input_columns,
    checkpoint_to_storage,
)
from clicktrail.llm.text import sanitize_utf8
from clicktrail.llm.workers import make_scalar_udf
from clicktrail.operators.relational import look_up

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
RECORDS_PER_PART = 256


def detect_layouts(
    records: DataFrame, json_column: str | None = None, layouts: Layouts = LAYOUTS
) -> DataFrame:
    """Add each record's schema `fingerprint`, detected `layout`, and `turns` (role and text).

    Null roles and texts become empty strings. Records that are null, are invalid JSON or match no
    layout get a null `layout` and no turns; count them by `fingerprint` to find missing layouts.

    Args:
        json_column: The column containing each record as JSON. Defaults to using the whole row.
    """
    row_json = to_json(struct("*"), {"ignoreNullFields": "false"})
    return_type = "fingerprint string, layout string, turns array<struct<role string, text string>>"
    convert_udf = make_scalar_udf(
        records.sparkSession, LayoutSelector(layouts).convert, return_type
    )
    aliased_df = alias_input_columns(
        records, record=sanitize_utf8(json_column or row_json)
    )
    converted_df = compute_once(aliased_df, converted=convert_udf("record")).select(
        "*", "converted.*"
    )
    return restore_input_columns(
        converted_df, records, "fingerprint", "layout", "turns"
    )


def format_conversations(
    records: DataFrame,
    json_column: str | None = None,
    layouts: Layouts = LAYOUTS,
    records_per_part: int = RECORDS_PER_PART,
) -> DataFrame:
    """Return `conv_id`, `part`, `parts`, `formatted` and `loss_spans` for each conversation part.

    A record may contain one or more turns, in any of the `layouts`. Records with the same
    `conv_id`, including null, form one conversation, ordered by the `turn` column if present.
    Null turn numbers sort last, ties are broken by role and text, and duplicate records produce
    duplicate turns. Other columns are ignored, as are records that `detect_layouts` cannot match.

    `loss_spans` holds the `start` and exclusive `end` of each assistant text as zero-based code
    point offsets. Conversations with more than `records_per_part` records are split into `parts`,
    numbered from 0, so that no conversation has to fit in one task. Turns are never truncated or
    dropped.
    """
    turn = col("turn") if "turn" in map(str.lower, records.columns) else lit(0)
    recognized_df = detect_layouts(records, json_column, layouts).filter(
        size("turns") > 0
    )
    checkpointed_df = checkpoint_to_storage(
        recognized_df.select("conv_id", turn.alias("turn"), "turns")
    )

    order_by = asc_nulls_last("turn"), col("turns")
    part_window = Window.partitionBy("conv_id", "part")
    turns_df = (
        _with_parts(checkpointed_df, order_by, records_per_part)
        .withColumn("record", row_number().over(part_window.orderBy(*order_by)))
        .select(
            "conv_id",
            "part",
            "parts",
            "record",
            posexplode("turns").alias("place", "said"),
        )
    )

    body = _escape("said.text")
    segment = concat(lit(TURN_START), _escape_role("said.role"), lit("\n"), body)
    cumulative_length = F.sum(length(segment) + len(TURN_END)).over(
        part_window.orderBy("record", "place")
    )
    end = col("so_far") - len(TURN_END)
    span = struct((end - length(body)).alias("start"), end.alias("end"))
    sortable_turn = struct("so_far", concat(segment, lit(TURN_END)).alias("text"))
    return (
        turns_df.withColumn("so_far", cumulative_length)
        .groupBy("conv_id", "part", "parts")
        .agg(
            array_join(_sorted_list(sortable_turn)["text"], "").alias("formatted"),
            _sorted_list(when(col("said.role") == "assistant", span)).alias(
                "loss_spans"
            ),
        )
    )


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation into (role, text) pairs."""
    turns = (
        turn.removesuffix(TURN_END).split("\n", 1)
        for turn in formatted.split(TURN_START)[1:]
    )
    return [(unescape(role), unescape(text)) for role, text in turns]


def unescape(escaped: str) -> str:
    return re.sub(
        r"\\(.)", lambda match: "\n" if match[1] == "n" else match[1], escaped
    )


def _escape(text: Column | str) -> Column:
    return replace(replace(text, lit("\\"), lit("\\\\")), lit("<|"), lit("<\\|"))


def _escape_role(role: Column | str) -> Column:
    return replace(_escape(role), lit("\n"), lit("\\n"))


def _sorted_list(value: Column) -> Column:
    return sort_array(collect_list(value))


def _with_parts(
    records: DataFrame, order_by: Sequence[Column], records_per_part: int
) -> DataFrame:
    """Add `part` and `parts`, computing row numbers only for multi-part conversations."""
    num_parts = ceil(count("*") / records_per_part).alias("parts")
    multi_part_counts_df = checkpoint_to_storage(
        records.groupBy("conv_id").agg(num_parts).filter(col("parts") > 1)
    )
    joined_df = look_up(records, multi_part_counts_df, "conv_id")

    single_part_df = joined_df.filter(isnull("parts")).withColumns(
        {"part": lit(0), "parts": lit(1)}
    )
    numbered_df = add_row_numbers(
        joined_df.filter(col("parts") > 1), "part", ["conv_id"], order_by
    )
    return single_part_df.unionByName(
        numbered_df.withColumn("part", floor(col("part") / records_per_part))
    )
