"""DataFrame utilities shared by multiple operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from clicktrail.operators.relational import look_up
from clicktrail.runtime import create_scratch_dir

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def alias_input_columns(input_df: DataFrame, **working_columns: Column) -> DataFrame:
    """Add working columns and give the input columns positional aliases to avoid collisions."""
    return input_df.select("*", *working_columns.values()).toDF(
        *get_input_aliases(input_df), *working_columns
    )


def restore_input_columns(
    df: DataFrame, input_df: DataFrame, *result_columns: str
) -> DataFrame:
    """Undo `alias_input_columns` and append `result_columns`, dropping inputs of the same name."""
    replaced_names = {name.lower() for name in result_columns}
    alias_pairs = zip(get_input_aliases(input_df), input_df.columns)
    restored_columns = [
        col(alias).alias(name)
        for alias, name in alias_pairs
        if name.lower() not in replaced_names
    ]
    return df.select(*restored_columns, *result_columns)


def get_input_aliases(input_df: DataFrame) -> list[str]:
    return [f"_input_{index}" for index in range(len(input_df.columns))]


def tiebreak(*columns: str) -> Column:
    """Hash columns of any type into a deterministic tiebreaker for ordering rows."""
    return xxhash64(to_json(struct(*columns)))


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream references do not recompute them.

    The optimizer inlines a regular column's expression into the filters and array lambdas that
    reference it, whereas a generator's output is evaluated once per row.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(values)))


def checkpoint_to_storage(df: DataFrame) -> DataFrame:
    """Write `df` to shared storage and read it back, so that it survives executor loss.

    Upstream shuffle files are cleaned up immediately rather than at a later garbage collection,
    which limits a multi-step job's disk usage to that of its largest step.
    """
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark, 'corpus')}/rows"
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def add_row_numbers(
    df: DataFrame,
    output_column: str,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add zero-based row numbers per group without shuffling a whole group into one task.

    Rows are range-partitioned, then sorted and numbered within each partition. Only the row counts
    per group and partition go through a window. Rows that tie on `order_by` may also span
    partitions.
    """
    partitioned_df = (
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*group_by, *order_by, "_origin")
        .sortWithinPartitions(*group_by, *order_by)
    )
    position_columns = {
        "_range": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    indexed_df = checkpoint_to_storage(
        partitioned_df.withColumns(position_columns).drop("_origin")
    )

    counts_df = indexed_df.groupBy(*group_by, "_range").agg(
        F.min("_place").alias("_first"), count("*").alias("_length")
    )
    cumulative_count = F.sum("_length").over(
        Window.partitionBy(*group_by).orderBy("_range")
    )
    offset = (cumulative_count - col("_length") - col("_first")).alias("_shift")
    joined_df = look_up(
        indexed_df,
        checkpoint_to_storage(counts_df.select(*group_by, "_range", offset)),
        *group_by,
        "_range",
    )
    numbered_df = joined_df.withColumn(output_column, col("_place") + col("_shift"))
    return numbered_df.drop("_range", "_place", "_shift")
