"""Every job that has a SQL statement of its result must agree with it, on the
regular tables and on the small table copy with nulls, repeats and repeated keys."""

import inspect
import os

import pytest

import importlib

from .compare import assert_same, duck, rows_of_duck, rows_of_spark

MODULE_NAMES = ["batch", "joins", "text_jobs", "windows", "temporal", "alerts", "graph_jobs", "streams", "udf_jobs"]
MODULES = [importlib.import_module(f"tidegraph.plans.{n}") for n in MODULE_NAMES
           if importlib.util.find_spec(f"tidegraph.plans.{n}") is not None]


def pairs():
    out = []
    for m in MODULES:
        for name, fn in inspect.getmembers(m, inspect.isfunction):
            sql = getattr(m, name.upper() + "_SQL", None)
            if sql is not None and fn.__module__ == m.__name__:
                out.append(pytest.param(fn, sql, id=name))
    return out


@pytest.mark.parametrize("fn,sql", pairs())
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_job_matches_sql(spark, fn, sql, which):
    root = os.environ["TEST_DATA_DIR"]
    table_dir = os.path.join(root, which)
    if not os.path.isdir(table_dir):
        table_dir = os.path.join(os.path.dirname(root.rstrip("/")), which)
    con = duck(table_dir)
    assert_same(rows_of_spark(fn(spark, table_dir)), rows_of_duck(con, sql), fn.__name__)
