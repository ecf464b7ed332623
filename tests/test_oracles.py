"""Each job against DuckDB SQL that states what it returns.

Runs over the sf0.01 tables and over the small 'odd' copy, whose rows
include NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.compare import assert_same, duck
from tests.conftest import data_root
from wardflow.plans import jobs

SQL_DIR = Path(__file__).resolve().parent.parent / "wardflow" / "operators"
ORACLES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))
FOLDERS = ["sf0.01", "odd"]
_connections = {}


def _con(folder):
    if folder not in _connections:
        _connections[folder] = duck(os.path.join(data_root(), folder))
    return _connections[folder]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", ORACLES)
def test_job_matches_sql(spark, name, folder):
    data_dir = os.path.join(data_root(), folder)
    df = getattr(jobs, name)(spark, data_dir)
    assert_same(df, _con(folder), (SQL_DIR / f"{name}.sql").read_text())
