"""End-to-end tests that run the LLM jobs on data directories."""

import pytest

from burstwatch.llm import queries
from burstwatch.llm.__main__ import main
from tests.builders import to_multiset
from tests.llm.corpora import write_corpus
from tests.sql_check import diff_against_sql


@pytest.mark.parametrize(
    "job",
    [
        queries.near_duplicate_components,
        queries.archived_pages,
        queries.benchmark_overlap,
    ],
)
def test_job_matches_reference_sql(spark, sample_dir, job):
    assert (
        diff_against_sql(
            job(spark, sample_dir), queries.result_sql(job.__name__), sample_dir
        )
        == {}
    )


@pytest.mark.parametrize("job", queries.JOBS)
@pytest.mark.parametrize("rows", [0, 2])
def test_job_preserves_row_count_for_empty_and_all_null_input(
    spark, tmp_path, job, rows
):
    tables = dict.fromkeys(["documents", "labels", "benchmark", "pages"], [()] * rows)
    assert len(job(spark, write_corpus(tmp_path, **tables)).collect()) == rows


def test_cli_saves_job_result(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path, documents=[(1, "same"), (2, "same"), (3, "other")]
    )
    main(f"text_fingerprints --data {data_dir} --save {tmp_path}/saved".split())
    assert sorted(
        to_multiset(spark.read.parquet(f"{tmp_path}/saved"), "fingerprint").values()
    ) == [1, 2]
