from pyspark.sql.functions import desc

from clicktrail.llm.frames import (
    SHUFFLE_CLEANUP_SETTING,
    add_row_numbers,
    checkpoint_to_storage,
)


def test_row_numbering_splits_skewed_group_of_identical_rows_across_tasks(
    spark, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(4000, numPartitions=8).selectExpr(
        "if(id % 4 = 0, id % 3, NULL) AS team", "if(id % 4 = 0, id, 0) AS value"
    )
    numbered_df = add_row_numbers(df, "number", ["team"], [desc("value")])
    for _, group in numbered_df.toPandas().groupby("team", dropna=False):
        assert sorted(group.number) == list(range(len(group)))
        assert group.sort_values("number").value.is_monotonic_decreasing

    checkpoint_df = spark.read.schema("team long, value long").parquet(
        *numbered_df.inputFiles()
    )
    hot_key_counts = (
        checkpoint_df.where("team IS NULL AND value = 0")
        .groupBy("_metadata.file_path")
        .count()
    )
    assert max(count for _, count in hot_key_counts.collect()) <= 1000


def test_checkpoint_writes_to_shared_directory_and_restores_config(spark):
    original_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    checkpoint_df = checkpoint_to_storage(spark.range(10).repartition(2))
    shared_dir = (
        spark.sparkContext.getCheckpointDir().removeprefix("file:").rpartition("/")[0]
    )
    assert checkpoint_df.count() == 10
    assert all(shared_dir in file for file in checkpoint_df.inputFiles())
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == original_setting
