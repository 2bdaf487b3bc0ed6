import os
from pathlib import Path

import pytest

from tests.support import write_skewed_dataset, write_dataset
from tillcraft.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A Spark session configured to expose bugs: a non-UTC time zone and no coalescing of small partitions."""
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "tests",
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-XX:+UseParallelGC -Dderby.system.home={scratch_dir}",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            # Some tests rely on Hadoop's read metrics, which do not include vectored reads.
            "spark.hadoop.parquet.hadoop.vectored.io.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data() -> Path:
    """The directory that contains the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(data) -> str:
    return str(data / "sf0.001")


@pytest.fixture(scope="session")
def small(data) -> str:
    return str(data / "sf0.01")


@pytest.fixture(scope="session")
def skewed(small, tmp_path_factory) -> str:
    """The small dataset with about a third of each table's rows reassigned to hot keys."""
    return write_skewed_dataset(small, tmp_path_factory.mktemp("skewed"))


@pytest.fixture
def make_world(spark, tmp_path):
    """Return a factory that writes a dataset from given rows. Omitted tables are empty, except for the calendar."""
    return lambda **tables: write_dataset(tmp_path / "source", tables)


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins so that Spark plans queries as it would for large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
