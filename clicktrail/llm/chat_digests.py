"""Parse and hash formatted conversations to verify their content and loss mask coverage."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clicktrail.llm.chat_format import parse_turns, unescape
from clicktrail.llm.workers import prepare_workers

DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
ROWS_PER_BATCH = 4096


def digest_conversations(formatted: DataFrame) -> DataFrame:
    r"""Compute one row of counts and digests per conversation from `format_conversations` output.

    `turns_sha256` hashes `role\ntext\n` for every turn. `loss_chars` and `loss_sha256` cover the
    unescaped text under the loss mask. Hashing is sequential, so the parts of a multi-part
    conversation are streamed through one task in batches. Single-part conversations are hashed
    without a shuffle.
    """
    prepare_workers(formatted.sparkSession)
    schema = StructType(
        [formatted.schema["conv_id"], *StructType.fromDDL(DIGEST_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in batch.to_pylist())
        digests = (
            _digest_conversation(*conversation)
            for conversation in groupby(parts, itemgetter("conv_id"))
        )
        while batch_rows := list(islice(digests, ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    single_part = formatted.where(col("parts") == 1)
    multi_part = formatted.where(col("parts") > 1).repartition("conv_id")
    sorted_parts = multi_part.sortWithinPartitions("conv_id", "part")
    return single_part.mapInArrow(digest_partition, schema).union(
        sorted_parts.mapInArrow(digest_partition, schema)
    )


def _digest_conversation(conv_id, parts: Iterable[dict]) -> dict:
    turns_hasher = hashlib.sha256()
    loss_hasher = hashlib.sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        counts["formatted_chars"] += len(part["formatted"])
        for role, text in parse_turns(part["formatted"]):
            counts["n_turns"] += 1
            turns_hasher.update(f"{role}\n{text}\n".encode())
        for span in part["loss_spans"]:
            text = unescape(part["formatted"][span["start"] : span["end"]])
            counts["loss_chars"] += len(text)
            loss_hasher.update(text.encode())
    digests = {
        "turns_sha256": turns_hasher.hexdigest(),
        "loss_sha256": loss_hasher.hexdigest(),
    }
    return {"conv_id": conv_id, **counts, **digests}
