import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from screenline.operators.skew import SLICE_ROWS_SETTING
from screenline.plans.warehouse import Warehouse
from screenline.session import PLANNING_SETTINGS
from screenline.storage.table import BUCKETS_SETTING
from tests.clinic import Clinic, make_edge_case_clinic

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with DST gaps at midnight to expose time zone bugs."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Sao_Paulo")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config(map=PLANNING_SETTINGS)
        .config(BUCKETS_SETTING, "4")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def at_scale(spark):
    """Create a session that forces large-table plans: no auto-broadcast, and skewed keys split."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(SLICE_ROWS_SETTING, "2")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return make_edge_case_clinic(tmp_path_factory.mktemp("awkward")).save()


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return Clinic(tmp_path_factory.mktemp("empty")).save()


@pytest.fixture
def clinic(tmp_path) -> Clinic:
    return Clinic(tmp_path)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse.at(spark, tmp_path / "warehouse")
