"""Every job with a SQL statement of its result is compared with DuckDB at sf0.01
and on the odd tables (nulls, repeated rows and keys).

Convention: a plan module defines a job ``name(spark, root)`` and beside it the
constant ``NAME_SQL`` stating the same result over the raw tables.
"""

import importlib
import pkgutil

import pytest

import civitas.plans
from tests.conftest import data_root
from tests.helpers import assert_same, duck


def _pairs():
    out = []
    for info in pkgutil.iter_modules(civitas.plans.__path__):
        mod = importlib.import_module(f"civitas.plans.{info.name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and attr.isupper():
                fn = getattr(mod, attr[:-4].lower(), None)
                if callable(fn):
                    out.append(pytest.param(fn, getattr(mod, attr), id=attr[:-4].lower()))
    return out


FORBIDDEN_PLAN_NODES = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"]


@pytest.mark.parametrize("job,sql", _pairs())
def test_plan_has_no_cross_products_or_row_udfs(spark, job, sql):
    plan = job(spark, data_root("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert not [n for n in FORBIDDEN_PLAN_NODES if n in plan]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", _pairs())
def test_job_matches_sql(spark, job, sql, sf):
    root = data_root(sf)
    assert_same(job(spark, root), duck(root), sql)
