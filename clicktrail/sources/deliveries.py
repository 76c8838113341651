"""Intraday, daily and restated event deliveries, and their order of precedence.

A shard first appears in the intraday feed, is then exported as a daily shard, and may be restated
later. Each delivery is a full snapshot that supersedes the earlier ones. There is only one shard
per day, so lists of shard names are small enough to collect to the driver.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    isnull,
    lit,
    regexp_replace,
    spark_partition_id,
    unix_micros,
    xxhash64,
)

# Shard origins, from lowest to highest precedence.
INTRADAY, DAILY, RESTATED = ORIGINS = ("intraday", "daily", "restated")

# Approximate number of events that can be shuffled for the cost of one extra output file.
ROWS_PER_EXTRA_FILE = 5_000


class Shard(NamedTuple):
    """Metadata for one shard of a delivery.

    Attributes:
        version: Export timestamp of a restated shard, or 0 for other shards, which have none.
        rows: Number of delivered events.
    """

    version: int
    rows: int


class Delivery(NamedTuple):
    """Complete shards from one origin: raw events and shard metadata keyed by `table_suffix`."""

    origin: str
    events: DataFrame
    shards: dict[str, Shard]


def list_shard_names(raw: DataFrame) -> list[str]:
    return sorted(shard for (shard,) in raw.select("table_suffix").distinct().collect())


def of_shards(events: DataFrame, names: list[str]) -> DataFrame:
    return events.filter(col("table_suffix").isin(names))


def restore_shard_name(column: str = "table_suffix") -> Column:
    """Restore empty shard names, which Spark stores as null in a partition column."""
    return coalesce(column, lit(""))


def is_clustered_by_shard(events: DataFrame) -> bool:
    """Check whether shards can be written without a shuffle while avoiding many small files.

    This holds when each shard's events are colocated, as in an export with separate files per
    shard. Only the shard column is read.
    """
    shard_partitions = events.select("table_suffix", spark_partition_id().alias("task"))
    row_counts = shard_partitions.groupBy(shard_partitions.columns).count()
    shard_stats = (
        row_counts.groupBy("table_suffix").agg(F.sum("count"), count("*") - 1).collect()
    )
    return (
        sum(
            num_rows - extra_files * ROWS_PER_EXTRA_FILE
            for _, num_rows, extra_files in shard_stats
        )
        >= 0
    )


def find_changed_shards(
    left: DataFrame, right: DataFrame, shard_column: str = "table_suffix"
) -> list[str]:
    """Return the shards whose rows differ between two flat tables with the same schema.

    Each shard's checksum is the sum of its row hashes, so it counts duplicates, ignores row order
    and shuffles only one value per shard and task.
    """
    data_columns = left.drop(shard_column).columns
    # xxhash64 skips nulls, so add null flags to detect a value moving to an adjacent column.
    row_hash = xxhash64(*data_columns, *map(isnull, data_columns)).cast(
        "decimal(28, 0)"
    )
    signed_hashes = left.select(restore_shard_name(shard_column), row_hash).toDF(
        "shard", "hash"
    )
    signed_hashes = signed_hashes.union(
        right.select(restore_shard_name(shard_column), -row_hash)
    )
    checksum_diffs = signed_hashes.groupBy("shard").sum("hash").collect()
    return sorted(name for name, diff in checksum_diffs if diff)


def daily_delivery(raw: DataFrame) -> Delivery:
    return Delivery(DAILY, raw, _collect_shard_metadata(raw, version=lit(0)))


def restated_delivery(restated: DataFrame) -> Delivery:
    """Build a delivery from the latest export of each restated shard."""
    exported_micros = unix_micros("exported_at")
    shards = _collect_shard_metadata(restated, version=F.max(exported_micros))
    latest_keys = [f"{name}@{shard.version}" for name, shard in shards.items()]
    events = restated.filter(
        concat_ws("@", "table_suffix", exported_micros).isin(latest_keys)
    )
    return Delivery(RESTATED, events.drop("exported_at"), shards)


def intraday_delivery(feed: DataFrame) -> Delivery:
    """Build a delivery from the current intraday feed, deduplicating redelivered events."""
    shard_name = regexp_replace("table_suffix", "^intraday_", "")
    events = feed.drop("received_at").distinct().withColumn("table_suffix", shard_name)
    shards = _collect_shard_metadata(
        feed.withColumn("table_suffix", shard_name), version=lit(0)
    )
    return Delivery(INTRADAY, events, shards)


def union_restated_versions(raw: DataFrame, restated: DataFrame) -> DataFrame:
    """Union all versions of the restated shards, covering any events that were added or removed."""
    return of_shards(raw, list_shard_names(restated)).unionByName(
        restated.drop("exported_at")
    )


def apply_restatements(raw: DataFrame, restated: DataFrame) -> DataFrame:
    """Return raw events with each restated shard replaced by its latest export."""
    latest = restated_delivery(restated)
    return _exclude_shards(raw, list(latest.shards)).unionByName(latest.events)


def union_intraday_events(raw: DataFrame, feed: DataFrame) -> DataFrame:
    """Union raw events with intraday events for the days that have no daily shard yet."""
    intraday = intraday_delivery(feed)
    exported_shards = list_shard_names(of_shards(raw, list(intraday.shards)))
    return raw.unionByName(_exclude_shards(intraday.events, exported_shards))


def _exclude_shards(events: DataFrame, names: list[str]) -> DataFrame:
    return events.filter(~col("table_suffix").isin(names))


def _collect_shard_metadata(events: DataFrame, version: Column) -> dict[str, Shard]:
    shard_stats = events.groupBy("table_suffix").agg(version, count("*"))
    return {name: Shard(*metadata) for name, *metadata in shard_stats.collect()}
