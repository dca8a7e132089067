"""Test that each pipeline stage removes exactly the content it targets."""

from __future__ import annotations

from collections import Counter

from pyspark.sql.functions import length

import corpus_pipeline
from burstwatch.sources.folders import materialize
from tests.builders import to_multiset
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    generate_text,
    table,
    with_conflicting_columns,
    write_corpus,
)

PASSAGE = generate_text(500, 60)
ITEM = generate_text(501, 30)
CLEAN_DOCS = [(n, generate_text(n, 150)) for n in range(80)] + [
    (80, f"{generate_text(80, 150)} {PASSAGE}")
]
LOW_QUALITY_DOCS = [
    (n, generate_text(n, 150).upper().replace(" ", "!! ")) for n in range(100, 120)
]
DUPLICATE_DOCS = [(200, CLEAN_DOCS[0][1]), (201, f"{CLEAN_DOCS[1][1]} And more.")]
REPEATED_PASSAGE_DOC = (300, f"{PASSAGE} {generate_text(300, 150)}")
CONTAMINATED_DOC = (400, f"{generate_text(400, 150)} {ITEM}")
CORPUS = [
    *CLEAN_DOCS,
    *LOW_QUALITY_DOCS,
    *DUPLICATE_DOCS,
    REPEATED_PASSAGE_DOC,
    CONTAMINATED_DOC,
]
TABLES = {"labels": [(n, 1, 0) for n in range(40)], "benchmark": [(1, ITEM)]}


def test_each_stage_applies_expected_changes_and_handles_edge_cases(spark, tmp_path):
    data_dir = write_corpus(tmp_path, **TABLES)
    docs_df = with_conflicting_columns(table(spark, CORPUS + EDGE_CASE_DOCUMENTS))
    docs_df = docs_df.withColumn("n_chars", length("text").cast("long"))
    blank_docs = [doc for doc in EDGE_CASE_DOCUMENTS if not (doc[1] or "").strip()]
    duplicate_row = Counter(EDGE_CASE_DOCUMENTS).most_common(1)[0][0]
    expected_changes = [
        ([*LOW_QUALITY_DOCS, *blank_docs], []),
        ([*DUPLICATE_DOCS, duplicate_row], []),
        ([REPEATED_PASSAGE_DOC], [(300, generate_text(300, 150))]),
        ([CONTAMINATED_DOC], []),
    ]
    expected = Counter(CORPUS + EDGE_CASE_DOCUMENTS)
    for (_, stage), (removed, added) in zip(corpus_pipeline.STAGES, expected_changes):
        result_df = materialize(stage(spark, docs_df, data_dir))
        expected = expected - Counter(removed) + Counter(added)
        assert (
            result_df.dtypes == docs_df.dtypes
            and to_multiset(result_df, "doc_id", "text") == expected
        )
        assert result_df.where("n_chars <> length(text)").isEmpty()
        docs_df = result_df
    first_chunks_df = corpus_pipeline.pack(spark, docs_df, data_dir).where("start = 0")
    assert to_multiset(first_chunks_df, "doc_id") == to_multiset(docs_df, "doc_id")


def test_run_packs_documents_that_pass_all_stages(spark, tmp_path):
    packed_df = corpus_pipeline.run(
        spark, write_corpus(tmp_path, documents=CORPUS, **TABLES)
    )
    assert {row.doc_id for row in packed_df.collect()} == {*range(81), 300}


def test_run_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
