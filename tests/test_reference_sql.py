"""Every job with a reference SQL statement returns the same rows as DuckDB on it."""

import pytest

from tests.helpers import duckdb_rows, normalise
from vitalflow.plans import queries, reference_sql


@pytest.mark.parametrize("name", sorted(reference_sql.BY_QUERY))
def test_job_equals_reference_sql(spark, small, name):
    job = getattr(queries, name)
    df = job(spark, small)
    got = normalise(df.collect())
    cols, rows = duckdb_rows(small, reference_sql.BY_QUERY[name])
    assert df.columns == cols
    assert got == normalise(rows)
