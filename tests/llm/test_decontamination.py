"""Test the prefix-filtered join against a brute-force sliding-window search."""

from __future__ import annotations

import random
import re
from collections import Counter
from fractions import Fraction

import pytest

from burstwatch.llm.decontamination import Decontaminator
from tests.builders import to_multiset
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    lower_ascii,
    generate_text,
    table,
    with_conflicting_columns,
)

COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def word_ngrams(words: list[str], n: int) -> list[list[str]]:
    return (
        [words[start : start + n] for start in range(len(words) - n + 1)] if n else []
    )


def expected_report(
    doc: tuple, items: list[tuple], window_words: int, containment: Fraction
) -> tuple:
    words = split_words(doc[1])
    hit_positions = set()
    matched_ids = set()
    for item_id, text in items:
        for window in word_ngrams(
            split_words(text), min(window_words, len(split_words(text)))
        ):
            shingles = word_ngrams(window, min(3, len(window)))
            for start, span in enumerate(word_ngrams(words, len(window))):
                num_matches = sum(
                    map(list.__eq__, shingles, word_ngrams(span, len(shingles[0])))
                )
                if num_matches >= containment * len(shingles):
                    hit_positions.update(range(start, start + len(window)))
                    matched_ids.add(item_id)
    item_ids = tuple(sorted(map(str, matched_ids - {None})))
    return (
        doc[0],
        len(words),
        len(hit_positions),
        item_ids,
        0 < len(hit_positions) and len(words) <= 20 * len(hit_positions),
    )


@pytest.mark.parametrize(
    ("window_words", "containment", "broadcast"),
    [(13, "1", 10**8), (6, "1", 0), (9, "0.5", 10**8)],
)
def test_report_matches_brute_force_search(spark, window_words, containment, broadcast):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    rng = random.Random(window_words)

    def make_text(num_words: int) -> str:
        return "".join(
            rng.choice("abcAÉé7") + rng.choice("  ,\n_") for _ in range(num_words)
        )

    items = [
        (n, make_text(num_words))
        for n, num_words in enumerate([3, 4, 12, 13, 14, 20, 20], 5)
    ]
    items += [
        (20, "Q!"),
        (21, "q r"),
        (None, "s t u"),
        (5, make_text(15)),
        (22, "?"),
        (23, None),
    ]
    items += [(24, items[5][1]), items[0]]
    docs = [(None, "q"), (None, None), (1, "S-T-U"), (1, "q r"), (1, "q r")]
    for n in range(2, 70):
        excerpt = (rng.choice(items)[1] or "")[rng.choice([0, 0, 2, 4]) :]
        excerpt = excerpt.replace("a", "x", rng.random() < 0.3)
        docs.append(
            (
                n,
                make_text(rng.choice([0, 3, 30]))
                + excerpt
                + " "
                + make_text(rng.choice([0, 9])),
            )
        )
    expected = Counter(
        expected_report(doc, items, window_words, Fraction(containment)) for doc in docs
    )
    assert {row[-1] for row in expected} == {True, False}

    decontaminator = Decontaminator(
        window_words, float(containment), max_broadcast_bytes=broadcast
    )
    benchmark_df = with_conflicting_columns(table(spark, items, "benchmark"))
    assert (
        to_multiset(decontaminator.report(table(spark, docs), benchmark_df), *COLUMNS)
        == expected
    )


def test_clean_drops_only_documents_with_at_least_five_percent_overlap(spark):
    item = " ".join(f"item{n}" for n in range(13))
    clean_docs = [*EDGE_CASE_DOCUMENTS, (1, f"{generate_text(1, 248)} {item}")]
    docs_df = with_conflicting_columns(
        table(spark, [*clean_docs, *[(2, f"{generate_text(1, 247)} {item}")] * 2])
    )
    clean_df = Decontaminator().clean(docs_df, table(spark, [(1, item)], "benchmark"))
    assert clean_df.dtypes == docs_df.dtypes and to_multiset(
        clean_df, "doc_id", "text"
    ) == Counter(clean_docs)


def test_empty_benchmark_produces_no_matches(spark):
    report_df = Decontaminator().report(
        table(spark, EDGE_CASE_DOCUMENTS), table(spark, [], "benchmark")
    )
    assert to_multiset(report_df, *COLUMNS) == Counter(
        expected_report(doc, [], 13, 1) for doc in EDGE_CASE_DOCUMENTS
    )
