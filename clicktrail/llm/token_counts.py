"""Exact token counts using a two-tier map-side lookup.

A byte-level BPE tokenizer encodes each pre-token independently, so a text's token count is the sum
of its pre-tokens' encoded lengths. Frequent pre-tokens are looked up in a broadcast table. The rest
are encoded and cached on each worker. Neither texts nor pre-tokens are ever shuffled.
"""

import math
import pickle
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from clicktrail.llm.frames import (
    compute_once,
    restore_input_columns,
    alias_input_columns,
)
from clicktrail.llm.length_table import KEY_BYTES, TokenLengthTable
from clicktrail.llm.pre_tokens import ByteLevelTokenizer
from clicktrail.llm.text import sanitize_utf8
from clicktrail.llm.workers import make_arrow_udf, prepare_workers

# Caps the lookup table at 4.5 MB.
TABLE_ENTRIES = 2**17
SKETCHES_PER_MERGE = 32
EMPTY_SKETCH = pa.schema(
    {"values": pa.large_string(), "counts": pa.int64()}
).empty_table()


def count_tokens(
    docs: DataFrame, tokenizer_path: str, length_table: TokenLengthTable | None = None
) -> DataFrame:
    """Add `n_tokens`, the number of token IDs the `tokenizers` library returns for the full text.

    BOS and EOS tokens are excluded, and a special token that appears in the text counts as one.
    Null and empty texts have 0 tokens. Rows are counted independently, so duplicate rows and nulls
    in other columns do not affect the result.

    Args:
        tokenizer_path: Path to a byte-level BPE tokenizer's JSON file on the submitting machine.
        length_table: A table from `build_token_length_table` for the same tokenizer, which saves a
            pass over `docs`. Its contents affect only performance.
    """
    spark = docs.sparkSession
    if length_table is None:
        length_table = build_token_length_table(docs, tokenizer_path)
    lookup_broadcast = spark.sparkContext.broadcast(
        (length_table, _load_tokenizer(tokenizer_path))
    )
    count_udf = make_arrow_udf(
        spark, lambda texts: _count_batch(texts, *lookup_broadcast.value), "long"
    )
    counted_df = compute_once(
        alias_input_columns(docs, text=sanitize_utf8()), n_tokens=count_udf("text")
    )
    return restore_input_columns(counted_df, docs, "n_tokens")


def build_token_length_table(
    docs: DataFrame, tokenizer_path: str, entries: int = TABLE_ENTRIES
) -> TokenLengthTable:
    """Build a lookup table of encoded lengths for up to `entries` frequent pre-tokens in `docs`.

    Each task summarizes its texts in a fixed-size Misra-Gries sketch, and a tree reduction merges
    the sketches. Every short pre-token with a relative frequency above 1 / `entries` is retained.
    """
    prepare_workers(docs.sparkSession)
    tokenizer = _load_tokenizer(tokenizer_path)
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer)
    merge = partial(_merge_sketches, entries=entries)

    def count_short_pre_tokens(batch: pa.RecordBatch) -> pa.Table:
        pre_tokens = tokenizer_broadcast.value.split(batch[0].to_pylist()).strings
        counts = pa.Table.from_struct_array(pre_tokens.value_counts())
        return counts.filter(
            pc.less_equal(pc.binary_length(counts["values"]), KEY_BYTES)
        )

    def merge_and_serialize(sketches: Iterable[pa.Table]) -> pa.RecordBatch:
        return pa.record_batch(
            {"sketch": [pickle.dumps(reduce(merge, sketches, EMPTY_SKETCH))]}
        )

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield merge_and_serialize(map(count_short_pre_tokens, batches))

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield merge_and_serialize(
            pickle.loads(payload.as_py()) for batch in batches for payload in batch[0]
        )

    sketches_df = docs.select(sanitize_utf8()).mapInArrow(
        sketch_partition, "sketch binary"
    )
    for num_tasks in _merge_levels(docs.sparkSession.sparkContext.defaultParallelism):
        sketches_df = sketches_df.repartition(num_tasks).mapInArrow(
            merge_partition, sketches_df.schema
        )
    merged_sketches = (pickle.loads(row.sketch) for row in sketches_df.collect())
    pre_tokens = next(merged_sketches, EMPTY_SKETCH)["values"].combine_chunks()
    return TokenLengthTable(
        pre_tokens, list(map(tokenizer.encoded_length, pre_tokens.to_pylist()))
    )


def _load_tokenizer(tokenizer_path: str) -> ByteLevelTokenizer:
    return ByteLevelTokenizer(Path(tokenizer_path).read_text(encoding="utf-8"))


def _merge_levels(num_cores: int) -> Iterator[int]:
    """Yield the task count at each level of the tree reduction, from one per core down to 1."""
    yield (num_tasks := num_cores)
    while num_tasks > 1:
        yield (num_tasks := math.ceil(num_tasks / SKETCHES_PER_MERGE))


def _merge_sketches(one: pa.Table, other: pa.Table, entries: int) -> pa.Table:
    """Sum two sketches, then decrement all counts equally until at most `entries` are positive."""
    combined = pa.concat_tables([one, other])
    pre_tokens = combined["values"].combine_chunks().dictionary_encode()
    counts = np.zeros(len(pre_tokens.dictionary), np.int64)
    np.add.at(counts, pre_tokens.indices.to_numpy(), combined["counts"].to_numpy())
    if len(counts) > entries:
        counts -= np.partition(counts, -entries - 1)[-entries - 1]
    return pa.table({"values": pre_tokens.dictionary, "counts": counts}).filter(
        counts > 0
    )


def _count_batch(
    texts: pa.Array, length_table: TokenLengthTable, tokenizer: ByteLevelTokenizer
) -> pa.Array:
    pre_tokens, offsets, special_token_counts = tokenizer.split(texts.to_pylist())
    dict_encoded = pre_tokens.dictionary_encode()
    lengths = length_table.look_up(dict_encoded.dictionary)
    misses = np.flatnonzero(lengths == 0)
    lengths[misses] = tokenizer.cached_lengths(
        dict_encoded.dictionary.take(misses).to_pylist()
    )
    prefix_sums = np.concatenate(
        [[0], lengths[dict_encoded.indices.to_numpy()].cumsum()]
    )
    return pa.array(np.diff(prefix_sums[offsets]) + special_token_counts)
