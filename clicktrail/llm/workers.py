"""Helpers for running Python UDFs on executors in size-limited Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterator
from importlib import resources
from importlib.resources.abc import Traversable
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from clicktrail.runtime import create_scratch_dir
from clicktrail.sources.folders import Folder

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Processing a batch of text uses tens of times its size in memory.
BATCH_BYTES = 4 * 2**20

_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors, and limit the Arrow batch size if it is not yet set."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    if spark.sparkContext not in _prepared_contexts:
        scratch_dir = Folder(spark, create_scratch_dir(spark, "clicktrail"))
        archive_name = f"{scratch_dir.path.rpartition('/')[2]}.zip"
        scratch_dir.write_bytes(archive_name, _zip_package("clicktrail"))
        spark.sparkContext.addPyFile(f"{scratch_dir.path}/{archive_name}")
        _prepared_contexts.add(spark.sparkContext)


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap a function of Arrow arrays as a vectorized UDF."""
    prepare_workers(spark)

    def batch_function(*arrays: pa.Array) -> pa.Array:
        return func(*arrays)

    return arrow_udf(batch_function, return_type)


def make_scalar_udf(
    spark: SparkSession, func: Callable, return_type: str
) -> Callable[..., Column]:
    """Wrap a row-wise function as a UDF that still transfers data in Arrow batches."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def compute_batch(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, *(array.to_pylist() for array in arrays))), arrow_type
        )

    return make_arrow_udf(spark, compute_batch, return_type)


def _zip_package(package: str) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for path, module in _iter_modules(resources.files(package), package):
            archive.writestr(path, module.read_bytes())
    return buffer.getvalue()


def _iter_modules(
    directory: Traversable, path: str
) -> Iterator[tuple[str, Traversable]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_modules(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry
