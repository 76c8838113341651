import os
from pathlib import Path

import pytest

from clicktrail import build_session
from clicktrail.operators.normalize import normalize_events
from clicktrail.sources.export import read_table
from tests.dirty_data import write_dirty_tables

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone far from both UTC and the shop's to expose time-zone-dependent results.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_values = {}

    def set_config(key, value):
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_config
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def get_sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale_factor}.", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of the shop's small sample dataset."""
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    """Return the directory of a sample dataset large enough for model training."""
    return get_sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def dirty_dir(tmp_path_factory):
    """Write small synthetic tables with many ties, nulls, duplicates and boundary values."""
    folder = tmp_path_factory.mktemp("dirty")
    write_dirty_tables(folder)
    return str(folder)


@pytest.fixture(scope="session")
def dirty_raw(spark, dirty_dir):
    return read_table(spark, dirty_dir, "raw_events")


@pytest.fixture(scope="session")
def dirty_treated(dirty_raw):
    return normalize_events(dirty_raw)
