"""Every job that has reference SQL must return the same rows as DuckDB running that SQL.

The comparison runs over the small table copy that carries nulls, repeated rows and repeated keys
(``odd``), and over the sf0.001 tables.
"""

from __future__ import annotations

import pytest

from compare import diff_rows, duckdb_over, reference_rows
from ledgerkite.plans import marketplace, marketplace_sql, outreach, outreach_sql

CASES = [(name, marketplace, sql) for name, sql in marketplace_sql.REFERENCE_SQL.items()] + [
    (name, outreach, sql) for name, sql in outreach_sql.REFERENCE_SQL.items()
]


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, data_dir):
    path = data_dir / request.param
    if not path.is_dir():
        pytest.skip(f"{path} is missing")
    return str(path)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb_over(folder)
    yield con
    con.close()


@pytest.mark.parametrize("name,module,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, folder, duck, name, module, sql):
    df = getattr(module, name)(spark, folder)
    rows = [tuple(r) for r in df.collect()]
    ref = reference_rows(duck, sql, df.columns)
    problem = diff_rows(rows, ref)
    assert problem is None, f"{name}: {problem}"
