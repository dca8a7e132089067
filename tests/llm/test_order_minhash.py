"""Test Order MinHash similarity estimates and detection of reordering that plain MinHash misses."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from burstwatch.llm.order_minhash import OrderMinHash
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    generate_text,
    table,
    with_conflicting_columns,
)

TEXT = generate_text(1, 1500)


def compute_similarities(spark, minhash: OrderMinHash, texts: list[str]) -> list[float]:
    pairs_df = table(spark, enumerate(texts)).withColumn("original", lit(TEXT))
    fingerprints_df = minhash.fingerprint(
        pairs_df, {"one": "original", "other": "text"}
    )
    similarities_df = fingerprints_df.select("doc_id", minhash.likeness("one", "other"))
    return [row[1] for row in sorted(similarities_df.collect())]


def collision_probability(left_text: str, right_text: str, k: int) -> float:
    """Return the probability that two random k-mers appear in both texts in the same order.

    The k-mers are numbered by occurrence and sampled from the union of both texts.
    """

    def index_kmers(text: str) -> dict[tuple[str, int], int]:
        text, occurrences, positions = (
            "#" * (k - 1) + text + "#" * (k - 1),
            Counter(),
            {},
        )
        for i in range(len(text) - k + 1):
            occurrences[kmer := text[i : i + k]] += 1
            positions[kmer, occurrences[kmer]] = i
        return positions

    left_index = index_kmers(left_text)
    right_index = index_kmers(right_text)
    order = np.array([right_index[kmer] for kmer in left_index if kmer in right_index])
    union_size = len(left_index | right_index)
    concordant_pairs = sum(
        (order[i:] > position).sum() for i, position in enumerate(order)
    )
    return 2 * concordant_pairs / (union_size * (union_size - 1))


def test_similarity_estimates_tuple_collision_probability(spark):
    mid = len(TEXT) // 2
    texts = [
        TEXT[:mid] + generate_text(2, 700),
        TEXT[mid:] + TEXT[:mid],
        TEXT * 2,
        generate_text(3, 1500),
    ]
    expected = [collision_probability(TEXT, text, 5) for text in texts]
    assert compute_similarities(
        spark, OrderMinHash(slots=2048), texts
    ) == pytest.approx(expected, abs=0.04)


def test_similarity_decreases_with_more_edits(spark):
    def apply_edits(interval: int) -> str:
        return "".join(
            "_" if i % interval == 1 else char for i, char in enumerate(TEXT)
        )

    similarities = compute_similarities(
        spark, OrderMinHash(slots=512), [TEXT, *map(apply_edits, [300, 60, 20, 4])]
    )
    assert similarities[0] == 1 and similarities[-1] == 0
    assert similarities == sorted(set(similarities), reverse=True)


def test_detecting_reordered_sentences_requires_tuple_size_above_one(spark):
    reordered = [". ".join(reversed(TEXT.split(". ")))]
    assert compute_similarities(spark, OrderMinHash(8, 1, 512), reordered)[0] > 0.8
    assert compute_similarities(spark, OrderMinHash(8, 3, 512), reordered)[0] < 0.1


def test_identical_texts_have_same_fingerprint_regardless_of_row_position(spark):
    docs_df = with_conflicting_columns(table(spark, EDGE_CASE_DOCUMENTS * 2))
    fingerprints_df = OrderMinHash().fingerprint(docs_df, {"digest": "text"})
    assert fingerprints_df.columns == docs_df.columns
    text_digests = {(row.text or "", row.digest) for row in fingerprints_df.collect()}
    distinct_texts = {text or "" for _, text in EDGE_CASE_DOCUMENTS}
    assert (
        len(text_digests)
        == len({digest for _, digest in text_digests})
        == len(distinct_texts)
    )
    assert {len(digest) for _, digest in text_digests} == {256}


def test_empty_input_produces_no_fingerprints(spark):
    assert (
        OrderMinHash().fingerprint(table(spark, []), {"digest": "text"}).collect() == []
    )
