import os
import tempfile

import pytest

from trailhead.session import local_session


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


def sf_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    warehouse = tempfile.mkdtemp(prefix="trailhead-warehouse-")
    session = local_session("trailhead-tests", cores=4, shuffle_partitions=8,
                            extra={"spark.sql.warehouse.dir": warehouse})
    yield session


@pytest.fixture()
def scratch():
    """A fresh folder for one test's outputs."""
    return tempfile.mkdtemp(prefix="trailhead-test-")
