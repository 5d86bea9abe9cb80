import os

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from tests import awkward
from tests.support import SKEW_SETTINGS, get_physical_plan, settings, write_tables


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Use a time zone with daylight saving time to expose time-zone-dependent results.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture
def skewed(spark):
    """Treat keys with a few dozen rows as hot keys, and never broadcast data of unknown size."""
    with settings(spark, SKEW_SETTINGS):
        yield


@pytest.fixture
def scans(spark, monkeypatch):
    """Yield a function that counts scans of a path across Parquet writes, counts and collects."""
    plans, dataframe_cls = [], type(spark.range(0))

    def patch_action(cls, method_name):
        action = getattr(cls, method_name)

        def record_and_run(self, *args, **kwargs):
            plans.append(
                get_physical_plan(
                    (self if cls is dataframe_cls else self._df).select("*")
                )
            )
            return action(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, record_and_run)

    patch_action(DataFrameWriter, "parquet")
    patch_action(dataframe_cls, "count")
    patch_action(dataframe_cls, "collect")
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield lambda path: "".join(plans).count(path)
