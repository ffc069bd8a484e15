import os
import shutil

import pyarrow.parquet as pq
import pytest

from routepulse.schemas import STORED_TABLES
from routepulse.session import session_builder
from routepulse.sources.tables import PARTNER_TABLES
from tests import samples


def get_test_data_dir(scale_factor: str) -> str:
    if not (base_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale_factor}", pytrace=False
        )
    return f"{base_dir}/{scale_factor}"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("routepulse-tests")
        .master("local[*, 2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data():
    """Path to a dataset large enough to give meaningful statistics."""
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    """Path to the smallest dataset combined with the messy sample feeds."""
    source_dir = get_test_data_dir("sf0.001")
    messy_tables = samples.make_messy_tables(seed=1)
    tables = {
        name: pq.read_table(f"{source_dir}/{name}.parquet").to_pylist()
        + messy_tables.get(name, [])
        for name in STORED_TABLES
    }
    data_dir = samples.save(tmp_path_factory.mktemp("odd"), tables)
    for name in PARTNER_TABLES:
        shutil.copy(f"{source_dir}/partner_{name}.parquet", data_dir)
    return data_dir


@pytest.fixture(scope="session")
def town(spark):
    return samples.make_town_feed(spark)
