"""Each query with reference SQL gives the same rows in Spark and in DuckDB."""

from __future__ import annotations

import pytest

from shopfloor import jobs
from shopfloor.plans import questions
from tests.conftest import data_dir
from tests.oracle import canonical, reference_names, reference_sql, run_duckdb

FOLDERS = ["sf0.01", "odd"]


def query_function(name: str):
    return getattr(questions, name, None) or getattr(jobs, name)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", reference_names())
def test_matches_reference_sql(spark, name, folder):
    location = data_dir(folder)
    result = query_function(name)(spark, location)
    cols, expected = run_duckdb(location, reference_sql(name))
    assert result.columns == cols
    assert canonical(result.collect()) == canonical(expected)
