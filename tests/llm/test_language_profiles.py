"""Test language profiles against reference vector arithmetic and check held-out accuracy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from burstwatch.llm import queries
from burstwatch.llm.language_profiles import LanguageProfiles, ProfileSpace
from tests.builders import to_multiset
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    SYLLABLES,
    generate_text,
    table,
    with_conflicting_columns,
)

# Synthetic languages. Two of them use the same letters in a different order.
LANGUAGES = {
    "plain": SYLLABLES,
    "mirrored": [syllable[::-1] for syllable in SYLLABLES],
    "cyrillic": "да не ко ва ли сто при".split(),
}


def identify_languages(
    spark, profiles: LanguageProfiles, docs: list[tuple]
) -> list[tuple]:
    docs_df = with_conflicting_columns(table(spark, docs))
    return [
        (row[0], *row[1])
        for row in docs_df.select("text", profiles.identify()).collect()
    ]


def test_profile_equals_sum_of_bound_and_rotated_letter_vectors():
    space = ProfileSpace(256)
    text = generate_text(0, 600)

    def encode_letter(letter: str) -> np.ndarray:
        code_point = np.array([0 if letter == " " else ord(letter)], dtype=np.uint64)
        return ProfileSpace(256, ngram=1).bundle(code_point)

    padded_text = f" {text.replace('.', '')} "
    trigrams = {padded_text[i : i + 3] for i in range(len(padded_text) - 2)}
    expected = sum(
        np.prod(
            [
                np.roll(encode_letter(letter), 64 * i)
                for i, letter in enumerate(trigram)
            ],
            axis=0,
        )
        for trigram in trigrams
    )
    (ngrams,) = space.ngrams(pa.array([text.upper()]))
    assert len(trigrams) > 255 and set(encode_letter("a")) == {-1, 1}
    assert (space.bundle(ngrams) == expected).all()
    assert (space.bundle(ngrams, np.full(len(ngrams), 3)) == 3 * expected).all()


def test_identifies_language_of_short_unseen_texts(spark):
    def make_labelled_texts(seeds: range, num_words: int) -> dict[str, str]:
        return {
            generate_text(seed, num_words, syllables): lang
            for seed in seeds
            for lang, syllables in LANGUAGES.items()
        }

    train_docs = [
        (None, *example) for example in make_labelled_texts(range(20), 100).items()
    ]
    train_docs += [
        (1, "unlabelled", None),
        (2, "12 + 3", "digits"),
        (3, None, "nothing"),
    ]
    profiles = LanguageProfiles.fit(with_conflicting_columns(table(spark, train_docs)))
    assert profiles.languages == ("cyrillic", "mirrored", "plain")

    held_out = make_labelled_texts(range(100, 130), 8)
    assert {
        row[0]: row[1]
        for row in identify_languages(spark, profiles, enumerate(held_out))
    } == held_out
    for text, language, score in identify_languages(
        spark, profiles, [*EDGE_CASE_DOCUMENTS, (1, "12 + ² 😀")]
    ):
        assert (language != "und") == any(map(str.isalpha, text or ""))
        assert score == 0 if language == "und" else 0 <= score <= 1


def test_language_ties_are_broken_alphabetically(spark):
    profiles = LanguageProfiles.fit(table(spark, [(1, "café", "b"), (2, "café", "a")]))
    assert identify_languages(spark, profiles, [(3, "Cafe\u0301!")])[0][1:] == (
        "a",
        pytest.approx(1),
    )


def test_empty_training_set_predicts_undetermined(spark):
    profiles = LanguageProfiles.fit(table(spark, []))
    assert identify_languages(spark, profiles, [(1, "words")]) == [("words", "und", 0)]


def test_identifies_language_of_held_out_sample_documents(spark, sample_dir):
    docs_df = queries.read_table(spark, sample_dir, "documents")
    held_out_df = (
        queries.predicted_languages(spark, sample_dir)
        .where("held_out")
        .join(docs_df, "doc_id")
    )
    outcome_counts = to_multiset(held_out_df.selectExpr("lang_pred = lang AS is_right"))
    assert outcome_counts[(True,)] > 0.98 * outcome_counts.total() > 100
