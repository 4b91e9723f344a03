"""Every job with result SQL returns exactly what the SQL states, at sf0.01 and
on the small tables with nulls, repeated rows and repeated keys.

The result SQL is DuckDB over the raw tables; it is discovered from the
``*_SQL`` constants that sit beside each job in ``churnforge.plans``.
"""

from __future__ import annotations

import importlib
import os
import pkgutil

import pytest

import churnforge.plans
from support import mismatches, rows_of, sql_rows


def _cases():
    out = []
    for info in pkgutil.iter_modules(churnforge.plans.__path__):
        mod = importlib.import_module(f"churnforge.plans.{info.name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                job = attr[:-4].lower()
                if callable(getattr(mod, job, None)):
                    out.append(pytest.param(mod, job, getattr(mod, attr), id=job))
    return out


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,job,sql", _cases())
def test_job_matches_result_sql(spark, module, job, sql, tables):
    root = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    df = getattr(module, job)(spark, root)
    got = rows_of(df)
    want = sql_rows(root, sql, df.columns)
    assert len(got) == len(want)
    bad = mismatches(got, want)
    assert not bad, bad[:3]


def test_every_result_sql_is_discovered():
    assert len(_cases()) >= 45
