"""Every result with reference SQL matches DuckDB over the same tables at sf0.01."""

from __future__ import annotations

import os

import duckdb
import pytest

from tarifa.plans import jobs
from tarifa.sql import oracle_queries
from tests.compare import assert_same_rows
from tests.conftest import data_root

TABLES = ("policies", "claims", "scenarios", "coefficients", "quotes")
NAMES = sorted(n for n in oracle_queries() if hasattr(jobs, n))


# The regular small scale, and the copy with nulls, repeated rows and repeated keys.
FOLDERS = ("sf0.001", "odd")


@pytest.fixture(scope="module")
def ducks():
    root = data_root()
    out = {}
    for folder in FOLDERS:
        con = duckdb.connect()
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(root, folder)}/{t}.parquet'")
        out[folder] = con
    return out


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, ducks, folder, name):
    tables_dir = os.path.join(data_root(), folder)
    actual = getattr(jobs, name)(spark, tables_dir).toPandas()
    expected = ducks[folder].execute(oracle_queries()[name]).df()
    assert_same_rows(actual, expected)
