import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(__file__))

from kernelcluster.session import local_session


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="kc-test-")


@pytest.fixture(scope="session")
def spark(scratch):
    s = local_session(cores=4, shuffle_partitions=4, checkpoint_dir=os.path.join(scratch, "checkpoints"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")
