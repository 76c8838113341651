from unittest.mock import Mock

import pytest

from clicktrail.runtime import (
    INPUT_BYTES_PER_SORT_KEY,
    create_scratch_dir,
    get_checkpoint_dir,
    scoped_parallelism,
    estimate_sort_partitions,
)
from clicktrail.sources.folders import MAX_SAMPLED_FILES, Folder
from tests.builders import SimulatedCrash


def make_session(master, checkpoint_dir=None):
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_uses_configured_checkpoint_dir():
    spark = make_session("yarn", "hdfs:///scratch")
    assert get_checkpoint_dir(spark) == "hdfs:///scratch"
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///scratch")


@pytest.mark.parametrize(
    "master", ["yarn", "spark://localhost:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_session(master))


def test_local_session_falls_back_to_local_checkpoint_dir():
    assert "clicktrail-" in get_checkpoint_dir(make_session("local[8]"))


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    checkpoint_dir = Folder(spark, get_checkpoint_dir(spark))
    scratch_dirs = {create_scratch_dir(spark, "job") for _ in range(2)}
    assert len(scratch_dirs) == 2
    assert scratch_dirs <= {
        f"{checkpoint_dir.path}/{name}" for name in checkpoint_dir.names()
    }


@pytest.mark.parametrize("files", [10, 2 * MAX_SAMPLED_FILES])
def test_sort_partitions_scale_with_input_size(spark, configure, tmp_path, files):
    for i in range(files):
        (tmp_path / f"{i}% of a log.txt").write_text("x" * 300)
    configure(INPUT_BYTES_PER_SORT_KEY, 100)
    assert estimate_sort_partitions(spark.read.text(str(tmp_path))) == 3 * files


def test_no_partition_estimate_for_small_or_non_file_input(spark, dirty_raw):
    assert estimate_sort_partitions(dirty_raw) is None
    assert estimate_sort_partitions(spark.range(5)) is None


def test_scoped_parallelism_restores_config_on_failure(spark, configure, dirty_raw):
    configure(INPUT_BYTES_PER_SORT_KEY, 100)
    original_conf = spark.conf.getAll
    with pytest.raises(SimulatedCrash), scoped_parallelism(dirty_raw):
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(
            estimate_sort_partitions(dirty_raw)
        )
        raise SimulatedCrash
    assert spark.conf.getAll == original_conf
