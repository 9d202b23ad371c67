"""Every query with a DuckDB statement of its result agrees with it on the
sf0.01 tables and on the small copy with nulls, repeated rows and repeated
keys: same columns, same rows."""

from __future__ import annotations

import pytest

from batchledger import oracle
from batchledger.plans import catalog
from tests.compare import diff, duckdb_rows
from tests.conftest import tables_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", oracle.names())
def test_query_matches_sql(spark, name, scale):
    tables = tables_dir(scale)
    result = getattr(catalog, name)(spark, tables)
    columns, want = duckdb_rows(tables, oracle.sql(name))
    assert result.columns == columns
    problem = diff([tuple(r) for r in result.collect()], want)
    assert problem is None, problem
