import datetime as dt
import os
import tempfile
from pathlib import Path

import pytest

from review_mart.schemas import STAGING_SCHEMAS
from review_mart.session import build_session
from review_mart.sources.staging import Staging


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="review_mart_tests", shuffle_partitions=4)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="review-mart-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture()
def work(tmp_path) -> str:
    return str(tmp_path)


def ts(text):
    return None if text is None else dt.datetime.fromisoformat(text)


def staging_frame(spark, table, rows):
    """A staging table from tuples of its leading columns; later columns are NULL."""
    schema = STAGING_SCHEMAS[table]
    width = len(schema.fields)
    full = [tuple(r) + (None,) * (width - len(r)) for r in rows]
    return spark.createDataFrame(full, schema)


def build_staging(spark, tables: dict) -> Staging:
    return Staging(**{name: staging_frame(spark, name, tables.get(name, [])) for name in Staging.__dataclass_fields__})
