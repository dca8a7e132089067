"""Test the HMM against brute-force path enumeration, and model scores against unigram counts."""

from __future__ import annotations

import math
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from burstwatch.llm import queries
from burstwatch.llm.hidden_markov import SYMBOL_DTYPE, HiddenMarkovModel
from burstwatch.llm.language_model import LanguageModel
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    generate_text,
    table,
    with_conflicting_columns,
    split_words,
)

SEQUENCES = [[0, 3, 1], [2], [1, 1, 0, 3, 2], [3, 0, 0]]


def make_small_hmm() -> HiddenMarkovModel:
    dirichlet = np.random.default_rng(0).dirichlet
    return HiddenMarkovModel(
        dirichlet(np.ones(3)),
        dirichlet(np.ones(3), 3),
        dirichlet(np.ones(4), 3).T.copy(),
    )


def concatenate_sequences(sequences: list) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate(sequences).astype(SYMBOL_DTYPE), np.array(
        list(map(len, sequences))
    )


def path_probabilities(
    hmm: HiddenMarkovModel, symbols: list[int]
) -> dict[tuple, float]:
    return {
        path: hmm.initial[path[0]]
        * math.prod(hmm.transition[state_pair] for state_pair in pairwise(path))
        * math.prod(hmm.emission[symbol_state] for symbol_state in zip(symbols, path))
        for path in product(range(3), repeat=len(symbols))
    }


def test_likelihood_equals_sum_over_all_paths():
    hmm = make_small_hmm()
    expected = [
        math.log10(sum(path_probabilities(hmm, symbols).values()))
        for symbols in SEQUENCES
    ]
    assert hmm.log10_likelihoods(*concatenate_sequences(SEQUENCES)) == pytest.approx(
        expected
    )


def test_expected_counts_are_weighted_by_path_posteriors():
    hmm = make_small_hmm()
    expected = np.zeros((1 + 3 + 4, 3))
    for symbols in SEQUENCES:
        path_probs = path_probabilities(hmm, symbols)
        for path, prob in path_probs.items():
            rows = [
                0,
                *(1 + state for state in path[:-1]),
                *(4 + symbol for symbol in symbols),
            ]
            np.add.at(expected, (rows, [*path, *path]), prob / sum(path_probs.values()))
    assert hmm.expected_counts(*concatenate_sequences(SEQUENCES)) == pytest.approx(
        expected
    )


def test_scores_entire_long_sequence_without_underflow():
    hmm = make_small_hmm()
    symbols = np.random.default_rng(1).integers(4, size=5_000)
    log_forward = np.log(hmm.initial * hmm.emission[symbols[0]])
    for symbol in symbols[1:]:
        step_log_probs = np.log(hmm.transition * hmm.emission[symbol])
        log_forward = np.logaddexp.reduce(log_forward[:, None] + step_log_probs)
    expected = np.logaddexp.reduce(log_forward) / math.log(10)
    assert hmm.log10_likelihoods(*concatenate_sequences([symbols])) == pytest.approx(
        [expected]
    )


def test_em_step_aggregates_counts_across_partitions_and_increases_likelihood(spark):
    rows = [(np.array(symbols, SYMBOL_DTYPE).tobytes(),) for symbols in SEQUENCES * 50]
    sequences_df = spark.createDataFrame(rows, "symbols binary").repartition(4)
    initial_hmm = make_small_hmm()
    data = concatenate_sequences(SEQUENCES * 50)
    updated_hmm = initial_hmm.improved(sequences_df, np.zeros(4))
    emission_counts = initial_hmm.expected_counts(*data)[4:]
    assert updated_hmm.emission == pytest.approx(
        emission_counts / emission_counts.sum(axis=0)
    )
    assert (
        updated_hmm.log10_likelihoods(*data).sum()
        > initial_hmm.log10_likelihoods(*data).sum()
    )


@pytest.mark.parametrize("head_size", [0, 30, 10**6])
def test_base_scores_match_unigram_model_for_any_broadcast_size(spark, head_size):
    train_docs = EDGE_CASE_DOCUMENTS + [
        (n, generate_text(n, 80).title()) for n in range(10)
    ]
    docs = train_docs + [(50, generate_text(50, 80)), (51, "never seen")]
    counts = Counter(
        token for _, text in train_docs for token in [*split_words(text), None]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)

    def compute_expected_row(doc_id: int | None, text: str | None) -> tuple:
        token_counts = [counts[token] for token in [*split_words(text), None]]
        base_score = math.fsum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        return (
            doc_id,
            len(token_counts),
            sum(map(bool, token_counts)),
            round(base_score, 4),
        )

    train_df = with_conflicting_columns(table(spark, train_docs))
    model = LanguageModel.fit(train_df, states=2, iterations=1, head_size=head_size)
    scores = model.score(with_conflicting_columns(table(spark, docs))).collect()
    assert (model.train_tokens, model.distinct_tokens) == (counts.total(), len(counts))
    assert Counter((*row[:3], round(row.base_score, 4)) for row in scores) == Counter(
        compute_expected_row(*doc) for doc in docs
    )
    assert all(-math.inf < row.score < 0 for row in scores)


def test_first_token_probabilities_sum_to_less_than_one(spark):
    train_docs = [(n, generate_text(n, 2_000)) for n in range(20)]
    model = LanguageModel.fit(table(spark, train_docs), states=1, iterations=1)
    vocabulary = sorted({word for _, text in train_docs for word in split_words(text)})
    scores_df = model.score(table(spark, enumerate(["", *vocabulary])))
    scores = dict(scores_df.select("doc_id", "score").collect())
    eos_prob = 10 ** scores.pop(0)
    assert 0.9 < eos_prob + sum(10**score / eos_prob for score in scores.values()) < 1


def test_empty_training_set_treats_all_tokens_as_unknown(spark):
    scores_df = LanguageModel.fit(table(spark, []), iterations=1).score(
        table(spark, [(1, "a b")])
    )
    assert (
        scores_df.first()[:4] == (1, 3, 0, 0.0)
        and -math.inf < scores_df.first().score < 0
    )


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    held_out = (
        queries.language_model_scores(spark, sample_dir).where("held_out").collect()
    )
    assert (
        sum(row.score > row.base_score for row in held_out) > 0.95 * len(held_out) > 100
    )
