"""Batch and streaming readers for a data directory.

A data directory contains one `<table>.parquet` per table in `schemas.SCHEMAS`. Each may be a single
file or a directory of files, optionally partitioned.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clicktrail.functions.dates import DateRange, format_compact_date, day_before
from clicktrail.sources.folders import Folder
from clicktrail.sources.schemas import SCHEMAS

# Split larger backlogs into multiple micro-batches so a failure loses only one batch of work.
BYTES_PER_BATCH = 512 * 2**30


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def has_table(spark: SparkSession, data_dir: str, table: str) -> bool:
    return bool(Folder(spark, data_dir).names(f"{table}.parquet"))


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, table: str
) -> DataFrame:
    """Read a table with its inferred schema, so missing columns are absent instead of null."""
    path = table_path(data_dir, table)
    df = spark.read.parquet(path)
    if not Folder(spark, path).names("table_suffix=*"):
        return df
    # Partition directory names are untyped, and Spark would infer these values as numeric.
    schema = df.withColumn("table_suffix", col("table_suffix").cast("string")).schema
    return spark.read.schema(schema).parquet(path)


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream that processes each file once, including files added later."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
    if Folder(spark, data_dir).holds_file(f"{table}.parquet"):
        # The file stream source rejects a single file path but accepts a glob matching that file.
        return reader.parquet(table_path(data_dir, f"{{{table}}}"))
    return reader.parquet(table_path(data_dir, table))


def scan_shards(
    spark: SparkSession,
    data_dir: str,
    start_shard: str,
    end_shard: str,
    table: str = "raw_events",
) -> DataFrame:
    """Read raw events from `start_shard` to `end_shard` inclusive, comparing names as strings."""
    return read_table(spark, data_dir, table).filter(
        col("table_suffix").between(start_shard, end_shard)
    )


def scan_daily_shard(spark: SparkSession, data_dir: str, run_date: date) -> DataFrame:
    """Read raw events from the shard for the day before `run_date`."""
    shard = format_compact_date(day_before(run_date))
    return scan_shards(spark, data_dir, shard, shard)


def filter_by_date_range(raw: DataFrame, dates: DateRange) -> DataFrame:
    """Filter raw events on the date string, allowing predicate pushdown to the Parquet scan.

    Malformed dates may pass this filter, so a filter on the parsed date is still needed.
    """
    return raw.filter(
        col("event_date").between(
            format_compact_date(dates.first), format_compact_date(dates.last)
        )
    )
