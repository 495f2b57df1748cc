import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).parent))

import tesserae.session as tesserae_session


@pytest.fixture(scope="session")
def spark():
    session = tesserae_session.build_session("local[4]", shuffle_partitions=4)
    yield session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])
