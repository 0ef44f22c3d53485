import os
import tempfile

import pytest

from dealerlake.session import local_session


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


def table_folders():
    """The table folders the report comparisons run on: sf0.01 and, when present, the
    small copy with nulls, repeated rows and repeated keys."""
    root = data_root()
    names = ["sf0.01"] + (["odd"] if os.path.isdir(os.path.join(root, "odd")) else [])
    return [os.path.join(root, n) for n in names]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="dealerlake-tests-")
    session = local_session("dealerlake-tests", cores="8", shuffle_partitions=8,
                            checkpoint_dir=os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="dealerlake-run-")
