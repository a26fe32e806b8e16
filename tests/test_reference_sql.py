"""Every job that has a ``<JOB>_SQL`` constant beside it must return the same
rows as that DuckDB query, on sf0.01 and on the small table with odd rows."""

from __future__ import annotations

import importlib
import inspect
import pkgutil

import pytest

import ticketlens.plans
from tests.compare import assert_same_rows
from tests.conftest import data_root, duck_for


def _pairs():
    out = []
    for info in pkgutil.iter_modules(ticketlens.plans.__path__):
        module = importlib.import_module(f"ticketlens.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__:
                continue
            sql = getattr(module, f"{name.upper()}_SQL", None)
            if isinstance(sql, str):
                out.append(pytest.param(fn, sql, id=f"{info.name}.{name}"))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", _pairs())
def test_matches_reference_sql(spark, job, sql, folder):
    tables = data_root() / folder
    if not tables.exists():
        pytest.skip(f"no {folder} tables")
    got = job(spark, str(tables)).collect()
    expected = duck_for(tables).execute(sql).fetchall()
    assert_same_rows(got, expected, job.__name__)
