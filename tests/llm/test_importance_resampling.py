"""Test that resampling selects target-like documents and samples in proportion to their weights."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col, when

from burstwatch.llm import queries
from burstwatch.llm.importance_resampling import Resampler, ResamplingRound
from tests.builders import to_multiset
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    generate_text,
    table,
    with_conflicting_columns,
)


def ids(spark, doc_ids):
    return table(spark, [(doc_id,) for doc_id in doc_ids], "labels")


def test_weights_are_probability_ratios_and_sampling_is_proportional(spark):
    docs_df = table(spark, [(n, "aa" if n < 20_000 else "bb") for n in range(40_000)])
    target_df = ids(spark, [*range(3_000), *range(20_000, 21_000)])
    decisions = (
        Resampler.fit(docs_df, target_df, [ResamplingRound(size=2_000)])
        .judge(docs_df)
        .collect()
    )
    weights = {row.doc_id < 20_000: math.exp(row.log_weight) for row in decisions}
    assert weights == pytest.approx({True: 0.75 / 0.5, False: 0.25 / 0.5}, rel=1e-3)
    sampled = [row for row in decisions if row.keep]
    assert sorted(sampled) == sorted(
        sorted(decisions, key=lambda row: row.gumbel_key)[-2_000:]
    )
    assert sum(row.doc_id < 20_000 for row in sampled) == pytest.approx(1_500, abs=70)


def test_filters_held_out_documents_by_quality(spark, sample_dir):
    docs_df, labels_df = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 4 == 0
    decisions_df = Resampler.fit(
        docs_df, queries.approved_ids(labels_df.where(~is_held_out))
    ).judge(docs_df)
    by_label = decisions_df.join(labels_df.where(is_held_out), "doc_id").groupBy(
        "quality", "toxic"
    )
    keep_rates = {
        row[:2]: row[2] for row in by_label.agg(avg(col("keep").cast("int"))).collect()
    }
    assert keep_rates[1, 0] > 0.98 and keep_rates[0, 0] < 0.1 and keep_rates[1, 1] < 0.7


def test_second_round_rejects_documents_with_sparse_toxic_words(spark):
    good_docs = [(n, generate_text(n, 200)) for n in range(300)]
    low_quality_docs = [
        (n, generate_text(n, 200).replace(" ", " ### ")) for n in range(300, 450)
    ]
    toxic_docs = [
        (n, generate_text(n, 200).replace(". ", ". zork ", 4)) for n in range(450, 490)
    ]
    docs_df = table(spark, good_docs + low_quality_docs + toxic_docs)
    decisions_df = Resampler.fit(
        docs_df, ids(spark, range(200)), max_target_documents=150
    ).judge(docs_df)
    category = when(col("doc_id") < 300, "good").when(col("doc_id") < 450, "junk")
    assert to_multiset(
        decisions_df.select(category.otherwise("rude"), "last_round", "keep").toDF(
            *"abc"
        )
    ) == {
        ("good", 2, True): 300,
        ("junk", 1, False): 150,
        ("rude", 2, False): 40,
    }


@pytest.mark.parametrize("target", [[], [None, 9006, 9006, 12345]])
def test_empty_or_tiny_target_drops_only_blank_documents(spark, target):
    docs_df = with_conflicting_columns(table(spark, EDGE_CASE_DOCUMENTS))
    resampler = Resampler.fit(docs_df, ids(spark, target))
    selected_df = resampler.select(docs_df)
    non_blank_docs = [doc for doc in EDGE_CASE_DOCUMENTS if (doc[1] or "").strip()]
    assert selected_df.dtypes == docs_df.dtypes and to_multiset(
        selected_df, "doc_id", "text"
    ) == Counter(non_blank_docs)
    rejected_df = resampler.judge(docs_df).where("NOT keep")
    assert to_multiset(rejected_df.drop("doc_id")) == {(None, None, 0, False): 4}


@pytest.mark.parametrize(("size", "kept"), [(0, 0), (1, 3), (4, 6), (99, 6)])
def test_duplicate_rows_are_sampled_together(spark, size, kept):
    docs_df = table(spark, [(1, "one"), (2, "two")] * 3)
    assert (
        Resampler.fit(docs_df, ids(spark, []), [ResamplingRound(size=size)])
        .select(docs_df)
        .count()
        == kept
    )


def test_approved_ids_require_a_positive_label_and_no_negative_labels(spark):
    labels = [
        (1, 1, 0),
        (2, 1, None),
        (3, None, 0),
        (4, 1, 1),
        (5, 1, 0),
        (5, 0, 0),
        (1, None, 0),
    ]
    assert set(
        to_multiset(queries.approved_ids(table(spark, labels, "labels")), "doc_id")
    ) == {(1,), (2,)}
