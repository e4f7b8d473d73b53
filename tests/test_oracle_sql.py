"""Each report that has an SQL statement of its result matches DuckDB over the same tables."""

import pytest

from ledgerframe import jobs
from ledgerframe.plans import sql as report_sql
from tests.compare import assert_same_rows, duck_connection, duck_rows, spark_rows

STATEMENTS = report_sql.statements()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_report_matches_sql(spark, request, name, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    cols, got = spark_rows(getattr(jobs, name)(spark, folder))
    dcols, want = duck_rows(duck_connection(folder), STATEMENTS[name])
    assert cols == dcols, f"columns differ: {cols} vs {dcols}"
    assert_same_rows(got, want)
