"""Shared fixtures, including the local Spark session and sample data paths."""

import os

import pytest

from rotorlens.models.fault_model import FaultModel
from rotorlens.operators.joins import BROADCAST_THRESHOLD_KEY
from rotorlens.session import build_session
from tests.support import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return build_session(
        {
            # Allow one retry per task so tests can exercise failure recovery.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.log.level": "ERROR",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # This time zone enters DST during the sample week and has a fractional-hour UTC offset.
            "spark.sql.session.timeZone": "America/St_Johns",
        }
    )


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def larger_data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def saved_model(spark, data_dir):
    return FaultModel.load(spark, data_dir)


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request, spark):
    """Run a test twice: with broadcast joins, and with the salted joins used for lookups too large to broadcast."""
    with settings(
        spark, {BROADCAST_THRESHOLD_KEY: "-1"} if request.param == "salted" else {}
    ):
        yield
