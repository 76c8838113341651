"""Stable shard assignment using jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the shard count, so no hash ring or lookup table is
needed. Adding shards moves the minimum number of rows, and only into the new shards.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64

from clicktrail.llm.frames import (
    get_input_aliases,
    add_row_numbers,
    restore_input_columns,
    alias_input_columns,
    tiebreak,
)
from clicktrail.llm.workers import make_arrow_udf

# The multiplier of the paper's linear congruential generator.
JUMP_HASH_MULTIPLIER = np.uint64(2862933555777941757)


def assign_shards(docs: DataFrame, num_shards: int, key: str = "doc_id") -> DataFrame:
    """Add a `shard` column, from 0 to `num_shards` - 1, without a shuffle.

    Keys are cast to strings, so 7 and "7" are equal. Rows with equal keys share a shard, as do all
    rows with a null key. Only the key column is read; `key="text"` co-locates duplicate texts.
    """
    return restore_input_columns(
        alias_input_columns(docs, shard=_compute_shard_id(docs, key, num_shards)),
        docs,
        "shard",
    )


def assign_slots(docs: DataFrame, num_shards: int, key: str = "doc_id") -> DataFrame:
    """Add `shard` as in `assign_shards`, and `slot`, a contiguous 0-based row index per shard.

    Slots are ordered by a hash of the whole row, giving a deterministic pseudo-random order.
    Duplicate rows get consecutive slots. A shard does not need to fit in a single task.
    """
    sharded_df = alias_input_columns(
        docs, shard=_compute_shard_id(docs, key, num_shards)
    )
    hashed_df = sharded_df.withColumn("order", tiebreak(*get_input_aliases(docs)))
    return restore_input_columns(
        add_row_numbers(hashed_df, "slot", ["shard"], ["order"]), docs, "shard", "slot"
    )


def plan_resharding(
    sharded_df: DataFrame, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Add `grown_shard` for a larger shard count, and `moves`, true if it differs from `shard`."""
    aliased_df = alias_input_columns(
        sharded_df,
        shard=col("shard"),
        grown_shard=_compute_shard_id(sharded_df, key, new_num_shards),
    )
    plan_df = aliased_df.withColumn("moves", col("shard") != col("grown_shard"))
    return restore_input_columns(plan_df, sharded_df, "grown_shard", "moves")


def write_shards(
    docs: DataFrame, path: str, num_shards: int, key: str = "doc_id"
) -> None:
    """Write a new Parquet dataset partitioned by `shard`, with each file sorted by `slot`."""
    sorted_df = assign_slots(docs, num_shards, key).sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard ID of each 64-bit key: its last pseudo-random jump that is in range."""
    rng_states = keys.astype(np.uint64)
    shard_ids = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    while len(active_indices):
        rng_states = rng_states * JUMP_HASH_MULTIPLIER + np.uint64(1)
        targets = (shard_ids[active_indices] + 1.0) * (
            2.0**31 / ((rng_states >> np.uint64(33)) + 1.0)
        )
        in_range = targets < num_shards
        active_indices = active_indices[in_range]
        rng_states = rng_states[in_range]
        shard_ids[active_indices] = targets[in_range]
    return shard_ids


def _compute_shard_id(docs: DataFrame, key: str, num_shards: int) -> Column:
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")

    def hash_batch(keys: pa.Array) -> pa.Array:
        return pa.array(jump_hash(keys.to_numpy(), num_shards))

    return make_arrow_udf(docs.sparkSession, hash_batch, "int")(
        xxhash64(col(key).cast("string"))
    )
