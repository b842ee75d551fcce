"""Verify that each job with an exact result matches its reference SQL query."""

import pytest

from freguesia.cli import get_jobs
from freguesia.jobs import sql
from freguesia.operators import lookup
from freguesia.plans import gold
from tests.support import TABLES, assert_same_rows, connect, copy_tables, query

EXACT_MATCH_JOBS = [name for name in get_jobs() if name in sql.names()]


@pytest.fixture(scope="module")
def empty(small, tmp_path_factory) -> str:
    transforms = {name: lambda table: table.slice(0, 0) for name in TABLES}
    return copy_tables(small, tmp_path_factory.mktemp("empty"), **transforms)


@pytest.mark.parametrize("name", EXACT_MATCH_JOBS)
def test_job_matches_sql(spark, awkward, awkward_db, name):
    result = get_jobs()[name](spark, awkward)
    expected = query(awkward_db, name)
    assert result.columns == expected.columns
    expected_rows = expected.fetchall()
    assert expected_rows
    assert_same_rows(result, expected_rows)


@pytest.mark.parametrize(
    "name",
    [
        "gold_sanity_checks",
        "check_ranges",
        "profile_tables",
        "customer_upsert",
        "snapshot_backfill",
        "stream_file_ingest",
        "stream_rfv_segments",
    ],
)
def test_job_matches_sql_on_empty_tables(spark, empty, name):
    assert_same_rows(
        get_jobs()[name](spark, empty), query(connect(empty), name).fetchall()
    )


@pytest.mark.parametrize(
    "name", ["rfv_cube", "store_scorecard", "silver_customers", "revenue_concentration"]
)
def test_job_matches_sql_on_large_data_code_paths(
    wide, awkward, awkward_db, monkeypatch, name
):
    """Lower the thresholds so no mapping is fully broadcast and many accounts are treated as hot keys."""
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 300)
    monkeypatch.setattr(gold, "MAX_ACCOUNT_ROWS", 1)
    assert_same_rows(
        get_jobs()[name](wide, awkward), query(awkward_db, name).fetchall()
    )
