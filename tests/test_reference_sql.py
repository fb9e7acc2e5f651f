"""Jobs against their DuckDB reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from pagewright import jobs
from pagewright.reference_sql import reference_sql

from compare import diff, rows_of_duckdb, rows_of_spark

SQL = reference_sql()


def job_named(name: str):
    return getattr(jobs, name, None) or getattr(jobs, f"{name}_job")


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, data_root, tables, name):
    folder = f"{data_root}/{tables}"
    df = job_named(name)(spark, folder)
    cols, expected = rows_of_duckdb(folder, SQL[name])
    assert df.columns == cols
    actual = rows_of_spark(df)
    assert actual == expected, diff(expected, actual)
