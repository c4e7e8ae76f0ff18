import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from landfall.sources.landing import LANDING_SCHEMA


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[4]").appName("landfall-tests")
               .config("spark.sql.shuffle.partitions", "4")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.ansi.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None) and session.sparkContext.getCheckpointDir() is None:
        scratch = tempfile.mkdtemp(prefix="landfall-checkpoints-")
        session.sparkContext.setCheckpointDir(scratch)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)


def landing(spark, lines, source="landing/f0", start_id=1, received_at=None):
    """A landing table holding ``lines`` as one file."""
    when = received_at or dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(start_id + i, source, i + 1, when, text) for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, LANDING_SCHEMA)


def landing_files(spark, files, start_id=1):
    """A landing table from ``{source: [lines]}`` (or ``{source: (lines, received_at)}``)."""
    df = None
    next_id = start_id
    for source, spec in files.items():
        lines, when = spec if isinstance(spec, tuple) else (spec, None)
        part = landing(spark, lines, source, next_id, when)
        next_id += len(lines)
        df = part if df is None else df.unionByName(part)
    return df


def rows(df, *order):
    """Collected rows as plain lists, sorted (by all columns unless ``order`` is given)."""
    out = [list(r) for r in df.collect()]
    if order:
        idx = [df.columns.index(c) for c in order]
        return sorted(out, key=lambda r: [(r[i] is not None, r[i]) for i in idx])
    return sorted(out, key=lambda r: [(v is not None, v) for v in r])
