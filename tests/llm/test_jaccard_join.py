"""Test the grouped prefix join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from burstwatch.llm.jaccard_join import JaccardJoin
from tests.builders import to_multiset
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    generate_text,
    table,
    with_conflicting_columns,
    split_words,
)


def expected_components(docs: list[tuple], width: int, threshold: str) -> Counter:
    shingle_sets = [
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        - {()}
        for words in (split_words(text) for _, text in docs)
    ]
    components = [{i} for i in range(len(docs))]
    for left, right in combinations(range(len(docs)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and overlap >= Fraction(threshold) * len(
            shingle_sets[left] | shingle_sets[right]
        ):
            merged = components[left] | components[right]
            for i in merged:
                components[i] = merged
    member_ids = [
        [docs[i][0] for i in members if docs[i][0] is not None]
        for members in components
    ]
    return Counter(
        (doc[0], len(shingles), min(doc_ids, default=None), len(members))
        for doc, shingles, doc_ids, members in zip(
            docs, shingle_sets, member_ids, components
        )
    )


def make_near_duplicates(seed: int) -> list[tuple]:
    """Generate chains of lightly edited copies so that many pairs fall near any threshold."""
    rng = random.Random(seed)
    boilerplate = generate_text(0, 25).split()
    texts = [
        generate_text(n, rng.choice([2, 4, 12, 40, 90])).split() for n in range(1, 12)
    ]
    while len(texts) < 260:
        words = list(rng.choice(texts))
        for _ in range(rng.choice([0, 1, 1, 2, 4])):
            position = rng.choice([0, len(words), rng.randint(0, len(words))])
            replacement = rng.choice([[], ["the"], [f"w{rng.randrange(99)}"]])
            words[position : position + rng.randint(0, 1)] = replacement
        texts.append(words + boilerplate * (rng.random() < 0.05))
    doc_ids = rng.sample(range(1000), len(texts))
    return [
        (doc_id, rng.choice([" ", "\n "]).join(words))
        for doc_id, words in zip(doc_ids, texts)
    ]


@pytest.mark.parametrize(
    ("width", "threshold", "block_bytes"),
    [(3, "0.9", 20_000), (5, "0.8", 10**7), (1, "0.7", 10**7), (2, "1", 50_000)],
)
def test_components_match_all_pairs_comparison(spark, width, threshold, block_bytes):
    docs = make_near_duplicates(width) + EDGE_CASE_DOCUMENTS
    join = JaccardJoin(width, float(threshold), block_bytes)
    expected = expected_components(docs, width, threshold)
    assert 15 < len({row[2] for row in expected}) < 250
    assert (
        to_multiset(join.components(with_conflicting_columns(table(spark, docs))))
        == expected
    )


def test_threshold_is_inclusive_and_case_folding_is_ascii_only(spark):
    docs = [
        (1, "a b c d e f g h i j"),
        (2, "A B C D E F G H I"),
        (3, "c d e f g h i j"),
    ]
    docs += [(4, "É"), (5, "é")]
    components_df = JaccardJoin(1, 0.9).components(table(spark, docs))
    assert dict(to_multiset(components_df, "doc_id", "component_id").keys()) == {
        1: 1,
        2: 1,
        3: 3,
        4: 4,
        5: 5,
    }


def components_and_comparisons(spark, docs: list[tuple]) -> tuple[Counter, int]:
    pair_counts = []

    class CountingJoin(JaccardJoin):
        def _verified(self, pairs_df, sets_df, just_one=False):
            pair_counts.append(pairs_df.count())
            return super()._verified(pairs_df, sets_df, just_one)

    components_df = CountingJoin(3, 0.9).components(table(spark, docs))
    return to_multiset(components_df, "component_id", "component_size"), sum(
        pair_counts
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark):
    words = generate_text(1, 150).split()
    docs = [
        (n, " ".join([*words[: n % 150], f"w{n}", *words[n % 150 + 1 :]]))
        for n in range(2000)
    ]
    components, num_comparisons = components_and_comparisons(spark, docs)
    assert components == {(0, 2000): 2000}
    assert num_comparisons < 20 * len(docs)


def test_two_large_clusters_just_below_threshold_avoid_all_pairs_comparison(spark):
    # The endings are frequent, so both clusters share the same prefix and pass all filters.
    body = generate_text(1, 100)
    endings = [generate_text(2, 8), generate_text(3, 8)]
    docs = [(n, f"{body} {endings[n % 2]} w{n}") for n in range(1000)]
    docs += [(n, f"w{n} x{n} y{n} {endings[n % 2]}") for n in range(1000, 3000)]
    components, num_comparisons = components_and_comparisons(spark, docs)
    assert components == {
        (0, 500): 500,
        (1, 500): 500,
        **{(n, 1): 1 for n in range(1000, 3000)},
    }
    assert num_comparisons < 20 * len(docs)


def test_deduplicate_keeps_one_row_per_component(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    docs = [
        (5, text + " more"),
        (7, text),
        (None, text),
        (5, text + " more"),
        (5, other_text),
    ]
    docs += [(None, "no id"), (None, "No  ID"), (8, None), (9, ""), (9, "")]
    docs_df = with_conflicting_columns(table(spark, docs))
    deduped_df = JaccardJoin().deduplicate(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    actual = (
        (row.doc_id, " ".join(split_words(row.text)), row[3:])
        for row in deduped_df.collect()
    )
    assert Counter(actual) == {
        (*doc, tuple(CONFLICTING_COLUMNS)): 1
        for doc in [
            (5, text + " more"),
            (5, other_text),
            (None, "no id"),
            (8, ""),
            (9, ""),
        ]
    }
