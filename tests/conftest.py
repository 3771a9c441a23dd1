"""Shared fixtures: one local Spark session, the test data folder, DuckDB comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pandas as pd
import pytest

from wearcast.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", "wearcast-tests", 8,
                            checkpoint_dir=tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def duck(sql: str, data_dir: str) -> pd.DataFrame:
    import duckdb

    con = duckdb.connect()
    for name in ("source_lines", "telemetry_feed", "score_requests", "model_deployments", "blend_weight_files"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, keys: list[str], rel: float = 1e-9, abs_: float = 1e-9):
    """Same columns, same row multiset, floats within tolerance (matched by ``keys``)."""
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    g = got.sort_values(keys, na_position="first").reset_index(drop=True)
    w = want.sort_values(keys, na_position="first").reset_index(drop=True)
    bad = []
    for c in g.columns:
        for i, (a, b) in enumerate(zip(g[c].tolist(), w[c].tolist())):
            a, b = _norm(a), _norm(b)
            if a is None or b is None:
                ok = a is None and b is None
            elif isinstance(a, float) or isinstance(b, float):
                ok = math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
            elif isinstance(a, dt.datetime) != isinstance(b, dt.datetime):
                ok = (a.date() if isinstance(a, dt.datetime) else a) == (b.date() if isinstance(b, dt.datetime) else b)
            else:
                ok = a == b
            if not ok:
                bad.append((c, i, a, b))
                if len(bad) > 5:
                    break
    assert not bad, bad
