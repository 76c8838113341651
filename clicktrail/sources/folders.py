"""Directory listing and small-file I/O on any file system that Spark can write to."""

import copy
import random
import uuid

from pyspark.sql import DataFrame, SparkSession

# Each size lookup costs a file system request, so cap the sample in `estimate_input_bytes`.
MAX_SAMPLED_FILES = 128


class Folder:
    """A directory on HDFS, an object store or the local disk. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        self._file_system = self._hadoop_path().getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> "Folder":
        child = copy.copy(self)
        child.path = f"{self.path}/{name}"
        return child

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted relative paths in this directory that match a glob pattern."""
        depth = pattern.count("/") + 1
        statuses = self._file_system.globStatus(self._hadoop_path(pattern)) or []
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def holds(self, name: str) -> bool:
        return self._file_system.exists(self._hadoop_path(name))

    def holds_file(self, name: str) -> bool:
        return self._file_system.isFile(self._hadoop_path(name))

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory, failing if the destination already exists."""
        target = self._hadoop_path(new_name)
        if not self._file_system.exists(target.getParent()):
            self._file_system.mkdirs(target.getParent())
        if self.holds(new_name) or not self._file_system.rename(
            self._hadoop_path(name), target
        ):
            raise FileExistsError(
                f"{self.path}/{new_name} was written by someone else."
            )

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._file_system.create(self._hadoop_path(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        stream = self._file_system.open(self._hadoop_path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def temporary_child(self, prefix: str) -> "Folder":
        """Create a temporary subdirectory that is deleted on application exit."""
        child = self / f"{prefix}-{uuid.uuid4().hex}"
        self._file_system.mkdirs(child._hadoop_path())
        self._file_system.deleteOnExit(child._hadoop_path())
        return child

    def _hadoop_path(self, name: str = ""):
        return self._path_type(f"{self.path}/{name}")


def estimate_input_bytes(df: DataFrame) -> int:
    """Return the total input file size of `df`, estimated from a sample if there are many files."""
    # Listing input files triggers plan optimization, so drop all columns to keep it cheap.
    files = sorted(df.select().inputFiles())
    spark = df.sparkSession
    if not files:
        return 0
    path_type = spark._jvm.org.apache.hadoop.fs.Path
    uri_type = spark._jvm.java.net.URI
    hadoop_conf = spark._jsc.hadoopConfiguration()

    def get_file_size(file_uri: str) -> int:
        path = path_type(uri_type(file_uri))
        file_system = path.getFileSystem(hadoop_conf)
        # A pruned partition may have been replaced since it was listed.
        return (
            file_system.getFileStatus(path).getLen() if file_system.exists(path) else 0
        )

    sampled_files = random.Random(0).sample(files, min(len(files), MAX_SAMPLED_FILES))
    return sum(map(get_file_size, sampled_files)) * len(files) // len(sampled_files)
