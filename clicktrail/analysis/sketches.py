"""Approximate aggregations using fixed-size sketches that support map-side merging."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    date_add,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    least,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    trunc,
    when,
    xxhash64,
)

from clicktrail.columns import DEVICE, IDENTITIES
from clicktrail.functions.dates import DateRange
from clicktrail.operators.journeys import JOURNEY_KEY
from clicktrail.plans.session_facts import session_count
from clicktrail.sources.tables import PartitionedTable

# Distinct-count sketches use 2**14 buckets, for a standard error of about 0.8%.
HLL_LG_CONFIG_K = 14

SKETCH_MERGE_PARALLELISM = 512

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


class AudienceSketches:
    """A table of HyperLogLog device sketches per channel and day, mergeable over any date range."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "channel string, event_date date, sessions bigint, devices binary"
        self._table = PartitionedTable(spark, path, schema, ["event_date"])

    def update(self, facts: DataFrame) -> None:
        """Overwrite the sketches for the dates in `facts`. Each date's data must be complete."""
        sketch = hll_sketch_agg(xxhash64(DEVICE), HLL_LG_CONFIG_K).alias("devices")
        self._table.replace(
            facts.groupBy("channel", "event_date").agg(session_count(), sketch)
        )

    def users(self, dates: DateRange) -> DataFrame:
        """Estimate distinct devices per channel over a date range."""
        estimate = hll_sketch_estimate(hll_union_agg("devices"))
        return (
            self._table.read(event_date=dates)
            .groupBy("channel")
            .agg(estimate.alias("users"))
        )

    def rolling_users(self, window_days: tuple[int, ...] = (7, 30)) -> DataFrame:
        """Estimate distinct devices over trailing windows for each stored channel and day."""
        age = col("age")
        estimates = (
            hll_sketch_estimate(hll_union_agg(when(age < days, col("devices")))).alias(
                f"users_{days}d"
            )
            for days in window_days
        )
        return (
            self._table.read()
            # Colocate each channel's month before exploding its sketches to later days.
            .repartition("channel", trunc("event_date", "month"))
            .withColumn("age", explode(sequence(lit(0), lit(max(window_days) - 1))))
            .groupBy("channel", date_add("event_date", age).alias("event_date"))
            .agg(F.sum(when(age == 0, col("sessions"))).alias("sessions"), *estimates)
            .filter(isnotnull("sessions"))
        )


def estimate_channel_overlap(facts: DataFrame, top_n: int = 20) -> DataFrame:
    """Estimate audience sizes and shared devices for each pair of the top channels by sessions."""
    sketch = theta_sketch_agg(xxhash64(DEVICE), HLL_LG_CONFIG_K).alias("sketch")
    top_channels = (
        facts.groupBy("channel")
        .agg(session_count(), sketch)
        .orderBy(desc("sessions"), "channel")
        .limit(top_n)
        .agg(collect_list(struct("channel", "sketch")).alias("audiences"))
    )
    a, b = col("a"), col("b")
    size_a = theta_sketch_estimate(a["sketch"])
    size_b = theta_sketch_estimate(b["sketch"])
    overlap = theta_sketch_estimate(theta_intersection(a["sketch"], b["sketch"]))
    return (
        top_channels.withColumn("a", explode("audiences"))
        .withColumn(
            "b", explode(F.filter("audiences", lambda x: x["channel"] > a["channel"]))
        )
        .select(
            a["channel"].alias("channel_a"),
            b["channel"].alias("channel_b"),
            size_a.alias("devices_a"),
            size_b.alias("devices_b"),
            least(overlap, size_a, size_b).alias("shared_devices"),
        )
    )


def estimate_journey_quantiles(steps: DataFrame) -> DataFrame:
    """Estimate `QUANTILES` of revenue and time to purchase per closing channel.

    `steps` is the output of `build_journey_steps`.
    """
    journeys = steps.groupBy(JOURNEY_KEY).agg(
        F.max(when(col("closes"), col("channel"))).alias("channel"),
        F.max("journey_revenue").alias("revenue"),
        F.max("seconds_before").cast("double").alias("seconds_to_purchase"),
    )
    estimates = percentile_approx("value", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        journeys.unpivot(
            "channel", ["revenue", "seconds_to_purchase"], "measure", "value"
        )
        .groupBy("channel", "measure")
        .agg(
            count("*").alias("journeys"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def find_heavy_hitter_ids(events: DataFrame, k: int = 1000) -> DataFrame:
    """Find device and user ids that appear in at least 1/`k` of the events with that id type.

    A frequent-items sketch selects at most `2 * k` candidates per id type, with no false negatives.
    Only the candidates are then counted, so the long tail of ids is never shuffled.
    """
    wide_ids = events.select(
        *(col(column).alias(kind) for kind, column in IDENTITIES.items())
    )
    ids = wide_ids.unpivot([], list(IDENTITIES), "id_kind", "id_value").dropna()

    # Merge sketches in two stages, since merging them all in one task would be a bottleneck.
    merge_bucket = (spark_partition_id() % SKETCH_MERGE_PARALLELISM).alias("merger")
    capacity, top_n = 10 * k, 2 * k
    top_items = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {capacity}), {top_n})"
    )
    candidates = (
        ids.select("*", merge_bucket)
        .groupBy("id_kind", "merger")
        .agg(
            expr(f"approx_top_k_accumulate(id_value, {capacity})").alias("sketch"),
            count("*").alias("events"),
        )
        .groupBy("id_kind")
        .agg(top_items["item"].alias("id_value"), F.sum("events").alias("total_events"))
        .withColumn("id_value", explode("id_value"))
    )
    return (
        ids.join(broadcast(candidates), ["id_kind", "id_value"])
        .groupBy("id_kind", "id_value")
        .agg(
            count("*").alias("estimated_events"),
            F.max("total_events").alias("total_events"),
        )
        .filter(col("estimated_events") * k >= col("total_events"))
    )
