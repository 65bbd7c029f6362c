import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, ROOT)
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, os.environ.get("PYTHONPATH", "")])  # for Spark's Python workers

from quarry.session import local_session  # noqa: E402


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=4, shuffle_partitions=4, app="quarry-tests",
                      checkpoint_dir=tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield s


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def topic_frame(spark, messages):
    """Raw-topic rows from (partition, offset, ts_seconds, key, value bytes or text) tuples."""
    import datetime as dt

    from quarry.sources.tables import RAW_TOPIC_SCHEMA

    rows = []
    for p, o, ts, key, value in messages:
        if isinstance(value, str):
            value = value.encode("utf-8")
        rows.append(("raw-events", p, o, dt.datetime.fromtimestamp(ts, dt.timezone.utc), key,
                     bytearray(value) if value is not None else None))
    return spark.createDataFrame(rows, RAW_TOPIC_SCHEMA)
