import os
from pathlib import Path

import pytest

from civicspark.session import build_session
from civicspark.sinks.warehouse import Warehouse
from tests.support.data import DataFolder
from tests.support.odd_data import write_edge_case_data

# Folders under TEST_DATA_DIR, or seeds for synthetic edge-case data. Override with a comma-separated TEST_DATASETS.
DATASETS = os.environ.get("TEST_DATASETS", "sf0.001,seed1").split(",")


@pytest.fixture(scope="session")
def spark():
    return build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "2g"}
    )


@pytest.fixture(scope="session")
def realistic(spark) -> DataFolder:
    """Return a dataset with realistic patterns for model evaluation."""
    return DataFolder(spark, Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory) -> DataFolder:
    return _make_edge_case_folder(spark, tmp_path_factory, seed=0)


@pytest.fixture(scope="session", params=DATASETS)
def data(request, spark, tmp_path_factory) -> DataFolder:
    if request.param.startswith("seed"):
        return _make_edge_case_folder(
            spark, tmp_path_factory, int(request.param.removeprefix("seed"))
        )
    return DataFolder(spark, Path(os.environ["TEST_DATA_DIR"]) / request.param)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


def _make_edge_case_folder(spark, tmp_path_factory, seed: int) -> DataFolder:
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_data(folder, seed)
    return DataFolder(spark, folder)
