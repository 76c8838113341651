"""Rule-based multi-touch attribution and path analysis on the output of `build_journey_steps`."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_size,
    avg,
    bit_xor,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    lit,
    map_from_arrays,
    nullif,
    posexplode,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from clicktrail.functions.aggregates import sum_or_zero
from clicktrail.operators.journeys import JOURNEY_KEY, aggregate_journey_channels
from clicktrail.operators.relational import filter_by_matching_keys
from clicktrail.operators.timeline import with_time_slice
from clicktrail.runtime import materialize

# Share of credit that the position-based model gives to each of the first and last steps.
ENDPOINT_CREDIT_SHARE = 0.4

PATH_SEPARATOR = " > "


def compute_credit_by_model(steps_df: DataFrame) -> DataFrame:
    """Return the journeys and revenue credited to each channel under five attribution models."""
    journey_window = Window.partitionBy(JOURNEY_KEY)
    channel_steps = col("steps")
    length = col("length")
    first = col("opens").cast("double")
    last = col("closes").cast("double")
    middle_share = (1 - 2 * ENDPOINT_CREDIT_SHARE) * try_divide(
        channel_steps - first - last, length - 2
    )
    weights = {
        "last": last,
        "first": first,
        "linear": channel_steps / length,
        "position": when(
            length > 2, ENDPOINT_CREDIT_SHARE * (first + last) + middle_share
        ).otherwise(channel_steps / length),
        "time_decay": col("decayed_steps") / col("decayed_length"),
    }
    weight_map = map_from_arrays(lit(list(weights)), array(*weights.values()))
    length_cols = {
        "length": F.sum("steps").over(journey_window),
        "decayed_length": F.sum("decayed_steps").over(journey_window),
    }
    return (
        aggregate_journey_channels(steps_df)
        .withColumns(length_cols)
        .select(
            "channel", "journey_revenue", explode(weight_map).alias("model", "weight")
        )
        .groupBy("model", "channel")
        .agg(
            F.sum("weight").alias("credited_journeys"),
            F.sum(col("weight") * col("journey_revenue")).alias("credited_revenue"),
        )
    )


def count_assisted_conversions(steps_df: DataFrame) -> DataFrame:
    """Count the journeys that each channel closed (last step) or assisted (any earlier step)."""
    is_closing = col("closes")
    revenue = col("journey_revenue")
    is_assisting = col("steps") > is_closing.cast("int")
    return (
        aggregate_journey_channels(steps_df)
        .groupBy("channel")
        .agg(
            count_if(is_closing).alias("closed_journeys"),
            count_if(is_assisting).alias("assisted_journeys"),
            sum_or_zero(when(is_closing, revenue)).alias("closed_revenue"),
            sum_or_zero(when(is_assisting, revenue)).alias("assisted_revenue"),
        )
        .withColumn("assist_ratio", try_divide("assisted_journeys", "closed_journeys"))
    )


def get_top_paths(steps_df: DataFrame, limit: int = 100) -> DataFrame:
    """Return the top conversion paths ranked by frequency, with ties broken lexicographically.

    A journey's `path` lists its channels in order, with consecutive duplicates collapsed. Bot paths
    can be very long, so journeys are grouped by a 128-bit digest of the path. The full string is
    built only for the top paths and any ties, using one example journey for each.
    """
    segments_df = materialize(_build_path_segments(steps_df))
    metrics = {
        "journeys": count("*"),
        "revenue": F.sum("journey_revenue"),
        "mean_steps": avg("steps"),
        "mean_seconds": avg("seconds_before"),
    }
    example_key = F.min(struct(*JOURNEY_KEY)).alias("example")
    by_digest = _compute_path_digests(segments_df).groupBy("digest")
    paths_df = materialize(
        by_digest.agg(
            example_key, *(expr.alias(name) for name, expr in metrics.items())
        )
    )
    (min_journeys,) = (
        paths_df.orderBy(desc("journeys")).limit(limit).agg(F.min("journeys")).first()
    )
    candidates_df = paths_df.filter(col("journeys") >= min_journeys).select(
        "example.*", *metrics
    )

    by_journey = filter_by_matching_keys(
        segments_df, candidates_df, *JOURNEY_KEY
    ).groupBy(JOURNEY_KEY)
    path_strings_df = by_journey.agg(_concat_ordered_paths(struct("_slice", "path")))
    path_metrics_df = path_strings_df.join(candidates_df, JOURNEY_KEY).select(
        "path", *metrics
    )
    top_df = path_metrics_df.orderBy(desc("journeys"), "path").limit(limit)
    entry = struct(-col("journeys"), struct(*top_df.columns).alias("row"))
    return (
        top_df.agg(sort_array(collect_list(entry)).alias("ranking"))
        .select(posexplode("ranking").alias("position", "entry"))
        .select((col("position") + 1).alias("path_rank"), "entry.row.*")
    )


def _build_path_segments(steps_df: DataFrame) -> DataFrame:
    """Return one row per journey and time slice, with that slice's segment of the `path`."""
    is_run_end = ~col("channel").eqNullSafe(col("next_channel"))
    step = struct("start_second", "session_key", col("channel").alias("path"))
    return (
        with_time_slice(steps_df, "start_second")
        .groupBy(*JOURNEY_KEY, "_slice")
        .agg(
            _concat_ordered_paths(when(is_run_end, step)),
            count("*").alias("steps"),
            *_journey_max_aggregates()
        )
    )


def _compute_path_digests(segments_df: DataFrame) -> DataFrame:
    """Return one row per journey, with a `digest` that depends only on its path string."""
    # A label may itself contain the separator, so tokenize the path string.
    tokens = split(concat(lit(" "), "path", lit(" ")), PATH_SEPARATOR.strip())
    token_count = array_size(tokens)
    offset = (
        F.sum(token_count).over(Window.partitionBy(JOURNEY_KEY).orderBy("_slice"))
        - token_count
    )

    def hash_path(seed: int) -> Column:
        hashes = transform(
            "pieces",
            lambda token, index: xxhash64(lit(seed), col("before") + index, token),
        )
        return bit_xor(
            aggregate(hashes, lit(0).cast("long"), lambda acc, x: acc.bitwiseXOR(x))
        )

    return (
        segments_df.withColumns({"pieces": tokens, "before": offset})
        .groupBy(JOURNEY_KEY)
        .agg(
            struct(hash_path(0), hash_path(1)).alias("digest"),
            F.sum("steps").alias("steps"),
            *_journey_max_aggregates()
        )
    )


def _journey_max_aggregates() -> list[Column]:
    return [F.max(name).alias(name) for name in ("seconds_before", "journey_revenue")]


def _concat_ordered_paths(path_struct: Column) -> Column:
    """Collect and sort structs, then concatenate their `path` fields; null if there are none."""
    path = array_join(sort_array(collect_list(path_struct))["path"], PATH_SEPARATOR)
    return nullif(path, lit("")).alias("path")
