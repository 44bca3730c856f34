"""Every job with reference SQL returns the same rows as DuckDB running that SQL.

The SQL for job ``name`` is the constant ``NAME_SQL`` beside the operator code.
Runs on the small and medium scale tables and on the odd-rows copy.
"""

from __future__ import annotations

import pytest

from blotter.operators import boundaries_sql, cleaning_sql, history_sql, profiles_sql, reports_sql, runs_sql, surges_sql, updates_sql
from blotter.streaming import counts_sql
from blotter.plans import jobs
from tests.conftest import data_dir, duck_over, duck_rows, spark_rows

SQL_MODULES = (boundaries_sql, cleaning_sql, history_sql, profiles_sql, reports_sql, runs_sql, surges_sql, updates_sql, counts_sql)


def reference_sql(name: str) -> str | None:
    for module in SQL_MODULES:
        sql = getattr(module, f"{name.upper()}_SQL", None)
        if sql:
            return sql
    return None


JOB_NAMES = sorted(
    name for name, fn in vars(jobs).items()
    if callable(fn) and getattr(fn, "__module__", "") == jobs.__name__ and reference_sql(name)
)


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("name", JOB_NAMES)
def test_job_matches_reference_sql(spark, name, scale):
    tables = data_dir(scale)
    got = spark_rows(getattr(jobs, name)(spark, tables))
    want = duck_rows(duck_over(tables), reference_sql(name))
    assert got == want, f"{name} differs: only Spark {list((got - want).items())[:3]}, only SQL {list((want - got).items())[:3]}"
