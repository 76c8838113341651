"""Mix sources to target weights using hash-based threshold sampling.

Each document gets a deterministic pseudo-random hash, its `draw`. If a source's target is 1.3 times
its size, all its documents are included once, and those that hash below its threshold are included
again. The threshold comes from a histogram of document sizes by hash, in which only the boundary
bucket is refined. Documents are never sorted, and sources of any size use map-side aggregation.

Mixes are nested: with the same seed, a larger budget yields a superset of a smaller one.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    shiftright,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from clicktrail.llm.frames import (
    compute_once,
    add_row_numbers,
    restore_input_columns,
    alias_input_columns,
    checkpoint_to_storage,
)
from clicktrail.llm.text import text_or_empty, word_count
from clicktrail.operators.relational import look_up

DRAW_BITS = 60
BUCKET_BITS = 12

Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: int = 2,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add `size`, `source_size`, the source's `target`, `copies`, and `taken` (copies times size).

    Documents are never split, so a source deviates from its target by at most half a document.
    Rows with the same ID and text have the same hash and count as a single document for this bound.
    Null is treated as a separate source. Null and empty texts have size 0, and a source of size 0
    contributes nothing.

    Args:
        weights: A mapping from source to weight, where unlisted sources get 0, or a sequence of
            weights cycled over the sources in code point order, nulls last.
        budget: The size of the mix, as a multiple of the total size of all documents.
        max_epochs: The maximum number of copies of a document. Any shortfall from a source that
            reaches this cap is redistributed to the other sources by weight.
        size: A document's size, such as a column of token counts. Defaults to its word count.
    """
    plan_df = _build_mix_plan(docs, weights, budget, max_epochs, size, seed)
    return restore_input_columns(
        plan_df, docs, "size", "source_size", "target", "copies", "taken"
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: int = 2,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed dataset, repeating each row unchanged by its `copies` from `plan_mix`."""
    plan_df = _build_mix_plan(docs, weights, budget, max_epochs, size, seed)
    return restore_input_columns(
        plan_df.select("*", explode(array_repeat(lit(True), "copies"))), docs
    )


def _build_mix_plan(
    docs: DataFrame,
    weights: Weights,
    budget: float,
    max_epochs: int,
    size: Column | None,
    seed: int,
) -> DataFrame:
    aliased_df = alias_input_columns(
        docs,
        source=col("source").cast("string"),
        size=word_count() if size is None else greatest(size.cast("long"), lit(0)),
        draw=shiftrightunsigned(
            xxhash64(lit(seed), "doc_id", text_or_empty()), 64 - DRAW_BITS
        ),
    )
    hashes_df = checkpoint_to_storage(aliased_df.select("source", "size", "draw"))
    sources_df = hashes_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets_df = _allocate_budget(
        checkpoint_to_storage(_assign_weights(sources_df, weights)), budget, max_epochs
    )
    quotas_df = checkpoint_to_storage(
        look_up(
            targets_df, _compute_sampling_thresholds(hashes_df, targets_df), "source"
        )
    )

    extra_copy = (col("draw") < coalesce("threshold", lit(0))).cast("int")
    plan_df = compute_once(
        look_up(aliased_df, quotas_df, "source"), copies=col("epochs") + extra_copy
    )
    return plan_df.withColumn("taken", col("copies") * col("size"))


def _assign_weights(sources_df: DataFrame, weights: Weights) -> DataFrame:
    values = [
        float(w)
        for w in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("There must be weights, and none may be negative.")
    if isinstance(weights, Mapping):
        schema = "source string, weight double"
        weights_df = sources_df.sparkSession.createDataFrame(
            list(zip(weights, values)), schema
        )
        return look_up(sources_df, weights_df, "source").fillna({"weight": 0.0})
    ranked_df = add_row_numbers(sources_df, "rank", [], [asc_nulls_last("source")])
    return ranked_df.withColumn("weight", lit(values)[col("rank") % len(values)])


def _allocate_budget(
    sources_df: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Compute each source's `target` size and number of full `epochs`.

    Uses water-filling: the allocation per unit of weight grows until no more sources hit their cap.
    """
    weight = col("weight")
    max_size = col("source_size") * max_epochs
    size_per_weight, prev_capped_count = 0.0, None
    while True:
        is_capped = max_size <= weight * size_per_weight
        stats = sources_df.agg(
            count_if(is_capped).alias("full"),
            (
                F.sum("source_size") * budget
                - F.sum(when(is_capped, max_size).otherwise(0))
            ).alias("left"),
            F.sum(when(~is_capped, weight.cast("decimal(30,15)")))
            .cast("double")
            .alias("weight"),
        ).first()
        if stats.full == prev_capped_count or not stats.weight:
            break
        size_per_weight = max(size_per_weight, stats.left / stats.weight)
        prev_capped_count = stats.full

    target = least(max_size.cast("double"), weight * size_per_weight)
    epochs = coalesce(floor(try_divide(target, "source_size")), lit(0)).cast("int")
    return sources_df.select(
        "source", "source_size", target.alias("target"), epochs.alias("epochs")
    )


def _compute_sampling_thresholds(
    hashes_df: DataFrame, targets_df: DataFrame
) -> DataFrame:
    """Compute the hash threshold below which documents fill each source's fractional epoch."""
    remaining_size = col("target") - col("epochs") * col("source_size")
    full_range = lit(0).alias("low"), lit(2**DRAW_BITS).alias("high")
    boundaries_df = targets_df.filter(remaining_size > 0).select(
        "source", remaining_size.alias("missing"), *full_range
    )
    for shift in range(DRAW_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        boundaries_df = checkpoint_to_storage(
            _refine_boundary_buckets(hashes_df, boundaries_df.drop("size"), shift)
        )
        if boundaries_df.filter(col("low") < col("high")).isEmpty():
            break
    include_boundary_doc = (2 * col("missing") >= col("size")).cast("long")
    return boundaries_df.select(
        "source", (col("low") + include_boundary_doc).alias("threshold")
    )


def _refine_boundary_buckets(
    hashes_df: DataFrame, boundaries_df: DataFrame, shift: int
) -> DataFrame:
    """Split each boundary bucket and keep the sub-bucket where cumulative size passes `missing`."""
    in_range_df = look_up(hashes_df, boundaries_df, "source").filter(
        expr("draw BETWEEN low AND high")
    )
    histogram_df = in_range_df.groupBy(
        "source", "missing", shiftright("draw", shift)
    ).agg(
        F.sum("size").alias("size"),
        F.min("draw").alias("low"),
        F.max("draw").alias("high"),
    )
    preceding_size = F.sum("size").over(
        Window.partitionBy("source").orderBy("low")
    ) - col("size")
    remaining_size = (col("missing") - preceding_size).alias("missing")
    buckets_df = histogram_df.select("source", "low", "high", "size", remaining_size)
    return buckets_df.filter((col("missing") >= 0) & (col("missing") < col("size")))
