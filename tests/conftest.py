import os
import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from quayside.session import build_session
from tests.support import TABLES


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "quayside-tests",
        {
            # Allow one retry per task, as would happen after executor loss.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            # A time zone with daylight saving time exposes unintended timestamp conversions.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the datasets sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def empty_data_dir(data_root, tmp_path_factory):
    """Create a dataset of empty tables with the same schemas as the test data."""
    folder = tmp_path_factory.mktemp("empty-dataset")
    for name in TABLES:
        schema = pq.ParquetDataset(data_root / "sf0.001" / f"{name}.parquet").schema
        pq.write_table(schema.empty_table(), folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture
def namespace():
    return f"test_{uuid.uuid4().hex[:10]}"


@pytest.fixture
def table(namespace):
    return f"{namespace}.trips"


@pytest.fixture
def warehouse(tmp_path):
    return str(tmp_path / "warehouse")


@pytest.fixture
def raw(tmp_path):
    return str(tmp_path / "raw")
