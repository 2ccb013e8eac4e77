import math
import os

import duckdb
import pytest

from cohortlab.session import local_session

DATA_DIR = os.environ["TEST_DATA_DIR"]
TABLES = (
    "fhir_resources",
    "lab_observations",
    "sheet_cells",
    "scored_samples",
    "triage_batch",
    "result_cells",
    "tree_nodes",
    "reference_stats",
)


def data_folder(sf: str) -> str:
    """Folder of one scale (sf0.001, sf0.01, sf0.1) or of the odd-rows copy, which sits beside them."""
    path = os.path.join(DATA_DIR, sf)
    if not os.path.isdir(path):
        pytest.skip(f"no test tables at {path}")
    return path


@pytest.fixture(scope="session")
def spark():
    return local_session(cores=4, shuffle_partitions=8, app="cohortlab-tests")


@pytest.fixture(scope="session")
def small():
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return data_folder("odd")


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return round(v, digits)
    return v


def rows_of_spark(df, digits=9):
    return sorted((tuple(_norm(x, digits) for x in r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql, digits=9):
    return sorted((tuple(_norm(x, digits) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same(df, con, sql, digits=9):
    """The Spark result equals the SQL result as a multiset of rows, doubles rounded."""
    cols = df.columns
    a = rows_of_spark(df.select(*cols), digits)
    b = rows_of_duck(con, f"SELECT {', '.join(chr(34) + c + chr(34) for c in cols)} FROM ({sql})", digits)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert x == y, (x, y)
