"""Test sentence span deduplication against a sequential, single-pass reference implementation."""

from __future__ import annotations

import random
import re
from collections import Counter
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pytest

from burstwatch.llm.arrays import hash_segments
from burstwatch.llm.sentence_spans import SentenceSpanDeduplicator
from tests.builders import to_multiset
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    generate_text,
    table,
    with_conflicting_columns,
)

PASSAGE = generate_text(1, 60)


def split_sentence(sentence: str, deduplicator: SentenceSpanDeduplicator) -> list[str]:
    data = sentence.encode()
    radius = deduplicator.reach
    if not radius or len(data) <= deduplicator.min_bytes:
        return [sentence]
    word_offsets = [
        space.end() for space in re.finditer(rb"\s(?=\S)", data) if space.end() >= 8
    ]
    starts = np.array(word_offsets, dtype=np.int64) - 8
    hashes = hash_segments(
        np.frombuffer(data, np.uint8), starts, np.full_like(starts, 8)
    )
    boundaries = [
        word_offsets[i]
        for i in range(radius, len(word_offsets) - radius)
        if sum(hashes[i - radius : i + radius + 1] <= hashes[i]) == 1
    ]
    return [
        data[start:end].decode() for start, end in pairwise([0, *boundaries, len(data)])
    ]


def remove_repeated_spans(
    docs: list[list[str]], deduplicator: SentenceSpanDeduplicator
) -> list[str]:
    def meets_min_size(span: list[str]) -> bool:
        return (
            len(span) >= deduplicator.min_sentences
            and len("".join(span).encode()) >= deduplicator.min_bytes
        )

    seen, texts = set(), []
    for doc in docs:
        sentences = [
            part for sentence in doc for part in split_sentence(sentence, deduplicator)
        ]
        removed = set()
        for start in range(len(sentences)):
            for end in range(start + 1, len(sentences) + 1):
                span = [sentence.strip() for sentence in sentences[start:end]]
                if meets_min_size(span) and not (
                    meets_min_size(span[1:]) and meets_min_size(span[:-1])
                ):
                    removed.update(range(start, end) if tuple(span) in seen else [])
                    seen.add(tuple(span))
        texts.append(
            "".join(text for i, text in enumerate(sentences) if i not in removed)
        )
    return texts


@pytest.mark.parametrize(
    "spans",
    [
        SentenceSpanDeduplicator(),
        SentenceSpanDeduplicator(1, 3),
        SentenceSpanDeduplicator(40, 2),
    ],
)
@pytest.mark.parametrize("reach", [0, 3])
def test_deduplication_matches_sequential_reference(spark, spans, reach):
    spans = replace(spans, reach=reach)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    rng = random.Random(0)
    endings = [". ", "! ", '?" ', "\n", "。", ".\n\n "]
    sentences = [
        generate_text(n, 1 + n + n // 16 * 20).replace(".", "é") + endings[n % 6]
        for n in range(18)
    ]
    docs = [rng.choices(sentences, k=rng.randrange(16)) for _ in range(200)]
    expected = remove_repeated_spans(docs, spans)
    assert 20 < sum(text != "".join(doc) for text, doc in zip(expected, docs)) < 190

    result_df = spans.find(table(spark, enumerate(map("".join, docs))))
    assert to_multiset(result_df, "doc_id", "text", "n_chars_removed") == Counter(
        (n, text, len("".join(docs[n])) - len(text)) for n, text in enumerate(expected)
    )


def test_keeps_duplicate_passage_only_in_first_document(spark):
    docs = [(n, f"Start {n}. {PASSAGE}\nEnd {n}. Yes. No. So.") for n in range(5, 3000)]
    result_df = SentenceSpanDeduplicator().find(table(spark, [*docs, (None, PASSAGE)]))
    cleaned = [(n, f"Start {n}. End {n}. Yes. No. So.") for n in range(6, 3000)]
    assert to_multiset(result_df, "doc_id", "text") == Counter(
        [docs[0], *cleaned, (None, "")]
    )
    assert result_df.where("doc_id = 6").first().cuts == [(9, 10 + len(PASSAGE))]


@pytest.mark.parametrize("full_stop", [".", ""])
def test_detects_duplicates_over_fifty_words_within_sentences(spark, full_stop):
    passages = [
        generate_text(n, 51).rstrip(".").replace(".", full_stop) for n in range(200)
    ]
    contexts = [
        [generate_text(n, 12).rstrip(".") for n in (1000 + n, 2000 + n)]
        for n in range(400)
    ]
    texts = [
        f"{prefix} {passages[n % 200]} {suffix}"
        for n, (prefix, suffix) in enumerate(contexts)
    ]
    deduplicated = dict(
        to_multiset(
            SentenceSpanDeduplicator().find(table(spark, enumerate(texts))),
            "doc_id",
            "text",
        ).keys()
    )
    assert [deduplicated[n] for n in range(200)] == texts[:200]
    assert sum(passages[n] in deduplicated[200 + n] for n in range(200)) <= 2
    for n, (prefix, suffix) in enumerate(contexts):
        assert deduplicated[n].startswith(prefix) and deduplicated[n].endswith(suffix)


def test_preserves_edge_case_rows_and_drops_fully_duplicated_rows(spark):
    docs = [
        *EDGE_CASE_DOCUMENTS,
        (1, f"{PASSAGE} Again: x. {PASSAGE}"),
        (2, PASSAGE),
        (2, PASSAGE),
    ]
    docs_df = with_conflicting_columns(table(spark, docs))
    deduplicated_df = SentenceSpanDeduplicator().remove(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert Counter(map(tuple, deduplicated_df.collect())) == Counter(
        (*doc, None, *CONFLICTING_COLUMNS)
        for doc in [*EDGE_CASE_DOCUMENTS, (1, f"{PASSAGE} Again: x. ")]
    )
