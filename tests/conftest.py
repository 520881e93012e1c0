import os
from pathlib import Path

import pytest

from ebbline import Warehouse
from ebbline.operators.skew import MIN_SLICE_ROWS_SETTING
from ebbline.session import SMALL_DATA_SETTINGS, build_session
from tests.harsh import write_adversarial_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local session in a time zone with daylight saving time, which must not affect any result."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            **SMALL_DATA_SETTINGS,
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.checkpoint.dir": str(base_dir / "shared folder"),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture
def fine_slices(spark):
    """Lower the hot-key threshold so that small tables exercise the skew-handling code paths."""
    spark.conf.set(MIN_SLICE_ROWS_SETTING, "4")
    yield
    spark.conf.unset(MIN_SLICE_ROWS_SETTING)


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(scope="session")
def harsh_dir(data_dir, tmp_path_factory) -> Path:
    output_dir = tmp_path_factory.mktemp("harsh")
    write_adversarial_tables(data_dir / "sf0.001", output_dir)
    return output_dir
