import os
import tempfile

import duckdb
import pytest

from podium.session import build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]
RAW_TABLES = ["region_codes", "summer_entries", "winter_entries", "team_entries", "landing_files"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", **{"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="podium-test-"))
    yield session


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


def duck(folder: str):
    con = duckdb.connect()
    for t in RAW_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalise(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def as_bag(rows):
    from collections import Counter
    return Counter(tuple(normalise(v) for v in r) for r in rows)
