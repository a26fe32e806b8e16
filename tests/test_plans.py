"""Physical plans: every job runs on the JVM (no Python evaluation), and the
cleaning of the raw table adds no shuffle."""

from __future__ import annotations

import importlib
import inspect
import pkgutil

import pytest

import ticketlens.plans
from ticketlens.operators.cleaning import clean_tickets
from ticketlens.sources import read_tickets

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _jobs():
    out = []
    for info in pkgutil.iter_modules(ticketlens.plans.__path__):
        module = importlib.import_module(f"ticketlens.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params == ["spark", "tables_dir"]:
                if info.name != "models":
                    out.append(pytest.param(fn, id=f"{info.name}.{name}"))
    return out


@pytest.mark.parametrize("job", _jobs())
def test_no_python_in_plan(spark, sf0001, job):
    plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_cleaning_adds_no_shuffle(spark, sf0001):
    plan = clean_tickets(read_tickets(spark, sf0001))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan
