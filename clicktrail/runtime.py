"""Spark session setup and shared checkpoint storage that lets long jobs survive executor loss."""

import math
import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

from clicktrail.sources.folders import Folder, estimate_input_bytes

INPUT_BYTES_PER_SORT_KEY = "spark.clicktrail.inputBytesPerSort"
DEFAULT_INPUT_BYTES_PER_SORT = 16 * 2**20

WIDE_ROW_SETTINGS = {
    # Events are dozens of times larger in memory than in Parquet, and writers sort all their input.
    "spark.sql.files.maxPartitionBytes": "16m",
    # Repeat the `build_session` setting for sessions created elsewhere.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the value passed to spark-submit."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # The JVM does not JIT-compile larger methods, so Spark should split them.
        "spark.sql.codegen.hugeMethodLimit": "8000",
        # A report generates more classes than the default codegen cache holds.
        "spark.sql.codegen.cache.maxEntries": "1000",
        # Recording the Python call site of every Column operation doubles the time to build a plan.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName("clicktrail").config(
        map=defaults | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def use_wide_row_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Apply `WIDE_ROW_SETTINGS` to actions in the block, then restore the previous settings."""
    return _override_conf(spark, WIDE_ROW_SETTINGS)


@contextmanager
def _override_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def estimate_sort_partitions(rows: DataFrame) -> int | None:
    """Estimate the partition count for sorting `rows`, targeting a fixed input size per partition.

    The shuffle partition count does not scale with input size, and adaptive execution coalesces
    partitions by compressed size, regardless of how many sorts a task holds in memory at once.
    Return None if the existing parallelism is sufficient.
    """
    spark = rows.sparkSession
    target_bytes = int(
        spark.conf.get(INPUT_BYTES_PER_SORT_KEY, str(DEFAULT_INPUT_BYTES_PER_SORT))
    )
    if target_bytes < 1:
        raise ValueError(
            f"{INPUT_BYTES_PER_SORT_KEY} must be at least 1, not {target_bytes}."
        )
    num_partitions = math.ceil(estimate_input_bytes(rows) / target_bytes)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        num_partitions
        if num_partitions
        > min(shuffle_partitions, spark.sparkContext.defaultParallelism)
        else None
    )


def repartition_by_key(
    rows: DataFrame, num_partitions: int | None, *keys: Column | str
) -> DataFrame:
    """Repartition `rows` by `keys`, with an optional count from `estimate_sort_partitions`."""
    return (
        rows.repartition(num_partitions, *keys)
        if num_partitions
        else rows.repartition(*keys)
    )


def scoped_parallelism(rows: DataFrame) -> AbstractContextManager[None]:
    """Run scans and shuffles in the block with about `estimate_sort_partitions(rows)` partitions.

    Aggregating strings or sets sorts each task's entire input, both before and after the shuffle.
    `repartition_by_key` cannot size either stage without shuffling unaggregated rows, so this has
    to be done through configuration.
    """
    num_partitions = estimate_sort_partitions(rows)
    settings = {
        "spark.sql.files.minPartitionNum": str(num_partitions),
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return _override_conf(rows.sparkSession, settings if num_partitions else {})


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, which every executor can reach.

    A local session without that setting gets a temporary folder. A cluster never does, because
    each of its machines would see a different one.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="clicktrail-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage so multiple consumers can reuse the result."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def create_scratch_dir(spark: SparkSession, name: str) -> str:
    """Create a subdirectory of the checkpoint directory that is deleted on application exit."""
    return Folder(spark, get_checkpoint_dir(spark)).temporary_child(name).path


def write_and_reread(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet, for iterative jobs and readers that need column pruning.

    A checkpoint inherits its plan's size estimate, which squares with every self-join until
    planning stalls. Reading the data back from Parquet resets the estimate to its actual size.
    """
    path = f"{create_scratch_dir(rows.sparkSession, 'iteration')}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
