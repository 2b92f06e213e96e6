import os
import tempfile

import duckdb
import pytest

from tributary.session import ensure_work_dir, local_session


@pytest.fixture(scope="session")
def data_root():
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = local_session(8, shuffle_partitions=8)
    ensure_work_dir(session, tempfile.mkdtemp(prefix="tributary-tests-"))
    yield session


def duck(folder):
    """A DuckDB connection with every Parquet table of ``folder`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


def normalize(value):
    import datetime as dt

    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def same_rows(df, con, sql):
    got = sorted((tuple(normalize(v) for v in r) for r in df.collect()), key=repr)
    want = sorted((tuple(normalize(v) for v in r) for r in con.execute(sql).fetchall()), key=repr)
    return got, want
