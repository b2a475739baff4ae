import os
import tempfile

import pytest

from claimlens.session import local_session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def spark():
    session = local_session(
        app_name="claimlens-tests",
        shuffle_partitions=8,
        checkpoint_dir=tempfile.mkdtemp(prefix="run-", dir="/tmp"),
    )
    yield session
    session.stop()
