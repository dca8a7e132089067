"""Test that each job with a reference SQL query returns exactly the same result as that query."""

import pytest

from burstwatch.plans import catalog
from tests.sql_check import diff_against_sql

JOBS = catalog.all_jobs()
REFERENCE_SQL = catalog.load_reference_sql()


@pytest.mark.parametrize("name", REFERENCE_SQL)
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_job_matches_reference_sql(spark, data_dirs, tables, name):
    data_dir = data_dirs[tables]
    assert (
        diff_against_sql(JOBS[name](spark, data_dir), REFERENCE_SQL[name], data_dir)
        == {}
    )


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_job_matches_reference_sql_with_auto_broadcast_disabled(
    spark, awkward_dir, name
):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert (
        diff_against_sql(
            JOBS[name](spark, awkward_dir), REFERENCE_SQL[name], awkward_dir
        )
        == {}
    )


@pytest.mark.parametrize("name", sorted(set(JOBS) - set(REFERENCE_SQL)))
def test_job_without_reference_sql_handles_empty_tables(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).collect() == []
