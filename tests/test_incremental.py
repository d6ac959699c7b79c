"""Incremental jobs: snapshot merges and diffs against reference SQL, and
merges of batches compared with the one-shot models."""

import pytest

from qastar import runners
from qastar.plans.star import Star
from qastar.reference_sql import reference_sql
from tests.compare import assert_same_rows, duckdb_result
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["upsert_dim_users", "user_snapshot_changes", "dim_users_history"])
def test_query_matches_reference(spark, name, scale):
    source = data_dir(scale)
    expected = duckdb_result(source, reference_sql(name))
    assert_same_rows(getattr(runners, name)(spark, source), expected)
