"""Ingestion jobs that run before normalization: validation, deduplication and JSON Lines loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    arrays_overlap,
    col,
    count,
    count_if,
    isnull,
    lit,
    when,
    xxhash64,
)

from clicktrail.columns import DEVICE
from clicktrail.functions.aggregates import sum_or_zero
from clicktrail.functions.dates import parse_compact_date
from clicktrail.functions.params import INTEGER, param_value, has_duplicate_param
from clicktrail.functions.purchases import is_purchase
from clicktrail.operators.normalize import normalize_events
from clicktrail.operators.relational import flag_candidates
from clicktrail.runtime import materialize, use_wide_row_settings
from clicktrail.sources.deliveries import is_clustered_by_shard, restore_shard_name
from clicktrail.sources.json_lines import LOADED, parse_export_lines
from clicktrail.sources.schemas import RAW_EVENTS_SCHEMA, SCHEMAS, validate_schema
from clicktrail.sources.tables import PartitionedTable


def validate_export(raw_events: DataFrame, output_dir: str) -> DataFrame:
    """Validate raw events, write them partitioned by verdict and shard, and return shard counts.

    The export is scanned once and written to a new directory. The `verdict=accepted` and
    `verdict=quarantined` partitions contain the original rows plus a `findings` array of failed
    checks. Warnings alone do not quarantine a row. The accepted partition can be used in place of
    `raw_events` in a data directory.

    Read the export with `read_with_inferred_schema`, as an explicit schema hides missing columns.

    Raises:
        SchemaMismatch: If an export field is missing or has the wrong type.
    """
    validate_schema(raw_events.schema, RAW_EVENTS_SCHEMA)
    has_valid_date = parse_compact_date(col("event_date")).isNotNull()
    error_checks = {
        "bad_date": ~has_valid_date,
        "no_timestamp": isnull("event_timestamp"),
        "no_device": isnull(DEVICE),
        "repeated_param": has_duplicate_param(),
    }
    warning_checks = {
        "no_session_id": param_value("ga_session_id", INTEGER).isNull(),
        "other_shard": has_valid_date & (col("event_date") != col("table_suffix")),
    }
    checks = error_checks | warning_checks
    findings = array_compact(
        array(*(when(failed, name) for name, failed in checks.items()))
    )
    has_errors = arrays_overlap("findings", lit(list(error_checks)))
    verdict = when(has_errors, "quarantined").otherwise("accepted")
    flagged = raw_events.withColumn("findings", findings).withColumn("verdict", verdict)
    stored = _write_by_shard(flagged, output_dir, "verdict")

    count_conditions = {"accepted": ~has_errors, "quarantined": has_errors}
    count_conditions |= {name: array_contains("findings", name) for name in checks}
    return stored.groupBy(restore_shard_name().alias("table_suffix")).agg(
        count("*").alias("total_rows"),
        *(
            count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ),
    )


def drop_duplicate_events(raw_events: DataFrame) -> DataFrame:
    """Deduplicate on all columns except the shard, keeping the row from the earliest shard.

    Only candidate duplicates by device, timestamp and event name are compared in full. The
    comparison is an aggregation, so any number of copies are combined map-side before the shuffle.
    Other rows are not shuffled, and input that is clustered by shard stays clustered.
    """
    key_hash = xxhash64(DEVICE, "event_timestamp", "event_name")
    is_candidate = col("_suspect")
    duplicate_hashes = (
        raw_events.groupBy(key_hash).count().filter(col("count") > 1).drop("count")
    )
    flagged = flag_candidates(raw_events, "_suspect", key_hash, duplicate_hashes)
    # Spark sorts by the grouping columns. The timestamp goes first as it resolves most comparisons.
    payload_cols = [
        name
        for name in raw_events.columns
        if name not in ("event_timestamp", "table_suffix")
    ]
    first_shard = F.min("table_suffix").alias("table_suffix")
    deduped = (
        flagged.filter(is_candidate)
        .groupBy("event_timestamp", *payload_cols)
        .agg(first_shard)
    )
    unique_events = flagged.filter(~is_candidate).select(raw_events.columns)
    return unique_events.unionByName(deduped.hint("rebalance", "table_suffix"))


def deduplicate_export(raw_events: DataFrame, path: str) -> DataFrame:
    """Write `drop_duplicate_events` output to a new directory and return dedup stats per shard."""
    with use_wide_row_settings(raw_events.sparkSession):
        deduped = _write_by_shard(
            drop_duplicate_events(raw_events),
            path,
            grouped=is_clustered_by_shard(raw_events),
        )

    def select_stats_columns(df: DataFrame, is_kept: bool) -> DataFrame:
        return df.select(
            restore_shard_name().alias("table_suffix"),
            is_purchase().alias("is_purchase"),
            col("ecommerce.purchase_revenue").alias("revenue"),
            lit(is_kept).alias("is_kept"),
        )

    # Subtract row counts per revenue value, since subtracting two large float sums loses precision.
    is_kept = col("is_kept")
    num_dropped = col("total_rows") - col("kept_rows")
    return (
        select_stats_columns(raw_events, False)
        .union(select_stats_columns(deduped, True))
        .groupBy("table_suffix", "is_purchase", "revenue")
        .agg(
            count_if(~is_kept).alias("total_rows"), count_if(is_kept).alias("kept_rows")
        )
        .groupBy("table_suffix")
        .agg(
            F.sum("total_rows").alias("total_rows"),
            F.sum("kept_rows").alias("kept_rows"),
            F.sum(num_dropped).alias("dropped_rows"),
            sum_or_zero(when(col("is_purchase"), num_dropped)).alias(
                "dropped_purchases"
            ),
            sum_or_zero(when(num_dropped > 0, num_dropped * col("revenue"))).alias(
                "dropped_revenue"
            ),
        )
    )


def load_json_lines(
    lines: DataFrame, output_dir: str, delivery: str
) -> tuple[DataFrame, DataFrame]:
    """Load JSON lines into the `treated` and `quarantined` tables in `output_dir`; return both.

    Every row keeps its `file_name` and `line_number`. Reloading a `delivery` overwrites it.
    """
    lineage_cols = ["file_name", "line_number", "delivery"]
    is_valid = col("status") == LOADED
    parsed = materialize(
        parse_export_lines(lines.to(SCHEMAS["export_lines"])).withColumns(
            {"line_text": when(~is_valid, col("line_text")), "delivery": lit(delivery)}
        )
    )

    def write_table(df: DataFrame, name: str, partition_by: list[str]) -> DataFrame:
        table = PartitionedTable(
            lines.sparkSession, f"{output_dir}/{name}", df.schema, partition_by
        )
        table.replace(df, clear={"delivery": [delivery]})
        return table.read(delivery=[delivery])

    treated = normalize_events(
        parsed.filter(is_valid).select("event.*", *lineage_cols), keep=lineage_cols
    )
    return (
        write_table(treated, "treated", ["event_date", "delivery"]),
        write_table(
            parsed.filter(~is_valid).drop("event"), "quarantined", ["delivery"]
        ),
    )


def _write_by_shard(
    df: DataFrame, path: str, *parent_cols: str, grouped: bool = False
) -> DataFrame:
    """Write plain Parquet partitioned by `parent_cols` and then by shard, and read it back."""
    partition_by = [*parent_cols, "table_suffix"]
    clustered = df if grouped else df.hint("rebalance", *partition_by)
    clustered.write.partitionBy(partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
