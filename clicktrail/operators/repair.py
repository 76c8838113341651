"""Assign every event to a session, including events exported without a session id.

Existing ids are kept. A missing id is backfilled from the next id for the same device and date, if
that id is within the tolerance; timestamp ties resolve to the smallest id. Otherwise the event's
epoch second is used as a synthetic key.

The next-id lookup uses time-sliced windows, as in `timeline`. Slicing cannot split a burst of
duplicate events, so events with the same timestamp are first pre-aggregated on the map side. Nearly
all rows then resolve within their own slice, and only data the caller needs is shuffled further.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    first,
    get,
    isnotnull,
    isnull,
    last,
    lead,
    lit,
    posexplode_outer,
    sort_array,
    when,
    zeroifnull,
)

from clicktrail.columns import DEVICE
from clicktrail.functions.aggregates import Measure, to_agg_columns
from clicktrail.functions.dates import MICROS_PER_SECOND, micros_to_seconds
from clicktrail.operators.relational import look_up
from clicktrail.operators.timeline import (
    slice_summary_window,
    slice_summary_key,
    with_time_slice,
)
from clicktrail.runtime import estimate_sort_partitions, repartition_by_key

# A session id approximates the session's start time in epoch seconds. An id is only backfilled if
# it is at most this many seconds after the event.
REPAIR_TOLERANCE_SECONDS = 1800

DEVICE_DAY = [DEVICE, "event_date"]

# Time columns come first because Spark sorts fastest when the first column decides the comparison.
INSTANT = ["event_timestamp", *DEVICE_DAY]
_SLICE = ["_slice", *DEVICE_DAY]


def has_device_and_date() -> Column:
    return isnotnull(DEVICE) & isnotnull("event_date")


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Keep events with a non-null device, date and timestamp."""
    return events.filter(has_device_and_date() & isnotnull("event_timestamp"))


def base_session_key() -> Column:
    """Return the session key before backfilling: the session id, or the epoch second if null."""
    return coalesce("ep_ga_session_id", micros_to_seconds("event_timestamp"))


def filter_events_with_key(events: DataFrame) -> DataFrame:
    """Keep valid events, plus those with a session id but no timestamp, whose sales still count."""
    has_key = isnotnull("event_timestamp") | isnotnull("ep_ga_session_id")
    return events.filter(has_device_and_date() & has_key)


def repair_session_ids(
    events: DataFrame, tolerance: int = REPAIR_TOLERANCE_SECONDS
) -> DataFrame:
    """Add `next_id`, `session_key` and a `repair` status of `kept`, `borrowed` or `synthetic`."""
    return _with_session_key(next_session_id(events), tolerance)


def next_session_id(events: DataFrame) -> DataFrame:
    """Add `next_id` to valid events: the event's session id, or the next one if it is null."""
    session_id = col("ep_ga_session_id")
    next_ids = _find_next_ids_in_day(events, session_id.isNull(), (), {}).select(
        *INSTANT, "next_id"
    )
    backfilled = look_up(events.filter(session_id.isNull()), next_ids, *INSTANT)
    return (
        events.filter(session_id.isNotNull())
        .withColumn("next_id", session_id)
        .union(backfilled)
    )


def repair_selected_events(
    events: DataFrame,
    condition: Column,
    split_by: Sequence[str] = (),
    **measures: Measure,
) -> DataFrame:
    """Repair valid events matching `condition`, using all valid events as backfill sources.

    Works like `repair_session_ids`, but events with the same `INSTANT` key, session id and
    `split_by` values are aggregated into one row, with an `events` count and any `measures`.
    """
    with_next_ids = _find_next_ids_in_day(
        filter_valid_events(events), condition, split_by, measures
    )
    return _with_session_key(with_next_ids, REPAIR_TOLERANCE_SECONDS)


def session_pieces(
    events: DataFrame,
    measures: Mapping[str, Measure],
    split_by: Sequence[str] = (),
    tolerance: int = REPAIR_TOLERANCE_SECONDS,
) -> DataFrame:
    """Repair events and partially aggregate them by session, time slice and `split_by`.

    Grouping the result with `final_aggregates(measures)` is equivalent to aggregating the output of
    `repair_session_ids`, but scans and shuffles the events only once. Events with an id are
    aggregated on the map side, retaining only their timestamps for backfilling. Events with no next
    id in their slice are flagged `_stranded` and aggregated by epoch second, since that alone
    determines how they are resolved later.

    Each lookup task holds three sorts of its partial aggregates at once, and each id propagation
    task holds two if the caller's aggregation also sorts. The partition counts of both stages
    therefore scale with input size, as does that of the stage combining the slice summary rows.
    """
    num_partitions = estimate_sort_partitions(events)
    timestamp = col("event_timestamp")
    has_id = isnotnull("ep_ga_session_id")
    preaggregated = (
        with_time_slice(events, "event_timestamp", MICROS_PER_SECOND)
        .groupBy(
            *_SLICE,
            "ep_ga_session_id",
            when(~has_id, timestamp).alias("_instant"),
            *split_by,
        )
        .agg(
            sort_array(collect_set(timestamp)).alias("_instants"),
            *(
                m.fold(m.stamp(m.value)).alias(f"_{name}")
                for name, m in measures.items()
            ),
        )
    )
    # Explode the timestamps only after the shuffle, in the task that processes their slice.
    is_first = zeroifnull("_place") == 0
    exploded = (
        _prune_redundant_timestamps(
            repartition_by_key(preaggregated, num_partitions, "_slice", DEVICE)
        )
        .select("*", posexplode_outer("_instants").alias("_place", "event_timestamp"))
        .withColumns({f"_{name}": when(is_first, col(f"_{name}")) for name in measures})
    )

    key = col("session_key")
    is_unresolved = col("_stranded")
    is_summary_row = col("_envoy")
    partials = (
        _with_session_key(_search_own_slice(exploded, *split_by), tolerance)
        .groupBy(*_SLICE, key, isnull("next_id").alias("_stranded"), *split_by)
        .agg(
            bool_or(is_summary_row).alias("_envoy"),
            F.max(when(is_summary_row, col("next_id"))).alias("next_id"),
            *(
                m.fold(col(f"_{name}")).alias(f"_{name}")
                for name, m in measures.items()
            ),
        )
    )
    if num_partitions:
        partials = repartition_by_key(
            partials, num_partitions, *slice_summary_key(DEVICE_DAY)
        )
    backfilled_id = when(
        is_unresolved,
        _id_within_tolerance(_propagate_id_within_slice(), key, tolerance),
    )
    with_carry = repartition_by_key(
        partials.withColumn("_carry", _next_id_from_later_slices()),
        num_partitions,
        "_slice",
        DEVICE,
    )
    return with_carry.withColumn("session_key", coalesce(backfilled_id, key))


def final_aggregates(measures: Mapping[str, Measure]) -> list[Column]:
    """Return expressions that merge and finalize the partial `measures` from `session_pieces`."""
    return [
        m.finish(m.fold(col(f"_{name}"))).alias(name) for name, m in measures.items()
    ]


def _prune_redundant_timestamps(preaggregated: DataFrame) -> DataFrame:
    """Reduce each sorted `_instants` array to its first timestamp and any backfill candidates.

    A later timestamp only matters if an event without an id falls between it and the previous one.
    Most slices have no such event, so the lookup sorts about one row per partial aggregate instead
    of one per event.
    """
    slice_window = Window.partitionBy(_SLICE)
    missing_id_bounds = {
        "_first_orphan": F.min("_instant").over(slice_window),
        "_last_orphan": F.max("_instant").over(slice_window),
    }

    def is_required(timestamp: Column, index: Column) -> Column:
        previous = get("_instants", index - 1)
        is_candidate = (previous < col("_last_orphan")) & (
            timestamp >= col("_first_orphan")
        )
        return (index == 0) | is_candidate

    required_timestamps = F.filter("_instants", is_required)
    return (
        preaggregated.withColumns(missing_id_bounds)
        .withColumn("_instants", required_timestamps)
        .drop(*missing_id_bounds)
    )


def _with_session_key(df: DataFrame, tolerance: int) -> DataFrame:
    has_id = isnotnull("ep_ga_session_id")
    backfilled_id = when(
        ~has_id, _id_within_tolerance(col("next_id"), base_session_key(), tolerance)
    )
    repair_status = (
        when(has_id, "kept")
        .when(backfilled_id.isNotNull(), "borrowed")
        .otherwise("synthetic")
    )
    key = coalesce(backfilled_id, base_session_key())
    return df.withColumns({"session_key": key, "repair": repair_status})


def _id_within_tolerance(next_id: Column, second: Column, tolerance: int) -> Column:
    return when(next_id <= second + tolerance, next_id)


def _find_next_ids_in_day(
    events: DataFrame,
    condition: Column,
    split_by: Sequence[str],
    measures: dict[str, Measure],
) -> DataFrame:
    """Aggregate events matching `condition` as in `repair_selected_events` and add `next_id`."""
    split_columns = (when(condition, col(column)).alias(column) for column in split_by)
    preaggregated = events.groupBy(
        *INSTANT, "ep_ga_session_id", condition.alias("_chosen"), *split_columns
    ).agg(count("*").alias("events"), *to_agg_columns(measures))
    # The summary row is an extra copy, so it does not matter which tied row it is copied from.
    is_summary_row = col("_envoy")
    copy_flags = array(when(is_summary_row, True), when(col("_chosen"), False))
    return (
        _search_own_slice(
            with_time_slice(preaggregated, "event_timestamp", MICROS_PER_SECOND)
        )
        .withColumn("_envoy", explode(copy_flags))
        .filter(is_summary_row.isNotNull())
        .withColumn("_carry", _next_id_from_later_slices())
        .filter(~is_summary_row | isnotnull("_carry"))
        .withColumn("next_id", coalesce("next_id", _propagate_id_within_slice()))
        .filter(~is_summary_row)
        .drop("_chosen", "_slice", "_envoy", "_carry")
    )


def _search_own_slice(events: DataFrame, *tiebreak: str) -> DataFrame:
    """Compute `next_id` within each `_slice` and flag its first row as the summary row (`_envoy`).

    Events without a timestamp have a null slice, so their ids are never used for backfilling.
    """
    # Sort descending because Spark re-evaluates an unbounded-following frame for every row.
    descending_window = Window.partitionBy(_SLICE).orderBy(
        desc("event_timestamp"), desc("ep_ga_session_id"), *tiebreak
    )
    running_window = descending_window.rowsBetween(Window.unboundedPreceding, 0)
    return events.withColumns(
        {
            "next_id": last("ep_ga_session_id", ignorenulls=True).over(running_window),
            "_envoy": lead(lit(False), default=True).over(descending_window),
        }
    )


def _next_id_from_later_slices() -> Column:
    """For summary rows, return the first id found in later slices of the same device-day."""
    summary_window = slice_summary_window(DEVICE_DAY).orderBy(desc("_slice"))
    slice_first_id = when(col("_envoy"), col("next_id"))
    return last(slice_first_id, ignorenulls=True).over(
        summary_window.rowsBetween(Window.unboundedPreceding, -1)
    )


def _propagate_id_within_slice() -> Column:
    """Propagate the summary row's `_carry` id to every row in its slice."""
    return first("_carry", ignorenulls=True).over(Window.partitionBy(_SLICE))
