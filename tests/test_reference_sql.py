"""Jobs with fully determined results against their reference SQL, on the small and the odd tables."""

from __future__ import annotations

import pytest

from lectern import jobs
from lectern.reference_sql import QUERY_SQL_FILES, reference_sql
from tests.compare import duckdb_rows, rows_of_spark


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERY_SQL_FILES))
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    tables = f"{data_dir}/{folder}"
    result = getattr(jobs, name)(spark, tables)
    cols, expected = duckdb_rows(reference_sql(name), tables)
    assert result.columns == cols
    assert rows_of_spark(result) == expected
