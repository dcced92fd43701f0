import os

import pytest
from pyspark.sql import DataFrameWriter

from tallypress.support.scratch import SHARED_FOLDER_SETTING, scratch_scope
from tallypress.support.session import build_session, using_settings
from tests.awkward_tables import generate_edge_case_rows
from tests.helpers import FORCE_SKEW_SETTINGS, write_tables

# Tests run many tiny queries, for which the JVM's optimising JIT compiler only adds overhead.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tallypress-tests",
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with DST to verify that results don't depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(SHARED_FOLDER_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(autouse=True)
def tidy_scratch():
    with scratch_scope():
        yield


@pytest.fixture
def split_hot_keys(spark):
    with using_settings(spark, FORCE_SKEW_SETTINGS):
        yield


@pytest.fixture
def scratch_writes(monkeypatch):
    """Return a function that lists the DataFrames written to scratch tables with a given label."""
    writes = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, path, *args, **options):
        writes.append((path, writer._df))
        original_parquet(writer, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return lambda label: [df for path, df in writes if f"/tallypress-{label}-" in path]


def get_data_folder(scale_factor: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def sample_tables():
    return get_data_folder("sf0.01")


@pytest.fixture(scope="session")
def larger_tables():
    return get_data_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **generate_edge_case_rows())


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
