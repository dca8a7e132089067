"""Score texts using a hidden Markov language model with an unbounded vocabulary.

Text is tokenized by splitting on ASCII whitespace, lowercasing A-Z and appending an end token.
Hidden states emit *symbols*. The most frequent words each have their own symbol. All other words
map to their suffix class's symbol and split its probability according to their training counts::

    P(text) = P(symbols) x product over tokens of (count + 0.5) / (mass of the token's symbol)

A symbol's mass is the sum of count + 0.5 over its words. Suffix classes get an extra 0.5 for unseen
words. The full vocabulary stays in a DataFrame. Only a bounded head of frequent words is broadcast
to tasks, and tail words are looked up with a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    length,
    log10,
    monotonically_increasing_id,
    octet_length,
)

from burstwatch.functions.columns import coalesce_zero
from burstwatch.llm.arrays import (
    Batches,
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    portions,
    rolling_hashes,
    split_words,
    flatten_text_bytes,
)
from burstwatch.llm.documents import whole_text
from burstwatch.llm.hidden_markov import SYMBOL_DTYPE, HiddenMarkovModel
from burstwatch.llm.totals import tree_aggregate_counts
from burstwatch.sources.folders import ScratchSpace, materialize

# Words are never empty, so the empty string is a safe end-of-text sentinel.
_END_TOKEN = ""
_SMOOTHING = 0.5
_NUM_WORD_SYMBOLS = 2**13
_NUM_CLASS_SYMBOLS = 2**12
_MIN_COUNT_FOR_SYMBOL = 8
_MAX_HEAD_WORD_BYTES = 64
_CHUNK_BYTES = 6 * 2**20
_PARTIAL_SCORES_SCHEMA = """
    doc_id long, n_tokens long, head_tokens long, head_log_counts double, symbol_score double,
    other_words array<string>"""

# The most frequent words and their counts, sorted by descending count.
HeadVocabulary = tuple[pa.Array, np.ndarray]


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A trained model. ``vocabulary`` holds the ``count`` of every ``word`` seen in training."""

    vocabulary: DataFrame
    train_tokens: int
    distinct_tokens: int
    head: Broadcast
    masses: np.ndarray
    chain: HiddenMarkovModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        states: int = 8,
        iterations: int = 5,
        head_size: int = 2**19,
        seed: int = 0,
    ) -> LanguageModel:
        """Train on every token in ``docs``, without deduplicating rows.

        ``head_size`` caps the number of broadcast words. If ``docs`` is empty, the model treats all
        tokens as unseen.
        """
        texts = docs.select(whole_text().alias("text"))
        word_counts = texts.mapInArrow(_count_words, "word string, count long")
        vocabulary = materialize(
            word_counts.groupBy("word").agg(F.sum("count").alias("count"))
        )
        n_tokens, vocab_size = vocabulary.agg(
            coalesce_zero(F.sum("count")), count("*")
        ).first()
        head_bc = docs.sparkSession.sparkContext.broadcast(
            _collect_head_vocabulary(vocabulary, head_size)
        )

        def accumulate_masses(masses: np.ndarray, batches: Batches) -> None:
            for batch in batches:
                symbols, _ = _lookup_words(batch["word"], head_bc.value)
                np.add.at(masses, symbols, batch["count"].to_numpy() + _SMOOTHING)

        def encode(batches: Batches) -> Iterator[pa.RecordBatch]:
            for chunk in portions(batches, "text", _CHUNK_BYTES):
                words, token_ids, lengths = _tokenize(chunk["text"])
                symbols = _lookup_words(words, head_bc.value)[0][token_ids]
                offsets = lengths_to_offsets(lengths) * SYMBOL_DTYPE.itemsize
                yield pa.record_batch({"symbols": to_binary_array(symbols, offsets)})

        masses = tree_aggregate_counts(
            vocabulary, accumulate_masses, (_NUM_CLASS_SYMBOLS + _NUM_WORD_SYMBOLS,)
        )
        masses[:_NUM_CLASS_SYMBOLS] += _SMOOTHING
        background_probs = masses / masses.sum()
        hmm = HiddenMarkovModel.random(background_probs, states, seed)
        with ScratchSpace() as scratch:
            sequences = scratch.store(texts.mapInArrow(encode, "symbols binary"))
            for _ in range(iterations):
                hmm = hmm.improved(
                    sequences, prior_counts=_NUM_CLASS_SYMBOLS * background_probs
                )
        return cls(vocabulary, n_tokens, vocab_size, head_bc, masses, hmm)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` per row.

        ``score`` is the log10 probability of the full text under the model, and ``base_score`` is
        its log10 probability under a smoothed unigram baseline. ``n_known`` counts the tokens seen
        in training. Null and empty texts are scored as a single end token.
        """
        head_bc = self.head
        masses = self.masses
        hmm = self.chain

        def compute_partial_scores(batches: Batches) -> Iterator[pa.RecordBatch]:
            for chunk in portions(batches, "text", _CHUNK_BYTES):
                yield _partial_scores(chunk, head_bc.value, masses, hmm)

        texts = docs.select(col("doc_id").cast("long"), whole_text().alias("text"))
        partial_scores = texts.mapInArrow(
            compute_partial_scores, _PARTIAL_SCORES_SCHEMA
        )
        partial_scores = materialize(
            partial_scores.withColumn("row", monotonically_increasing_id())
        )
        tail_stats = (
            partial_scores.select("row", explode("other_words").alias("word"))
            .join(self.vocabulary, "word")
            .groupBy("row")
            .agg(
                count("*").alias("joined_tokens"),
                F.sum(log10(col("count") + _SMOOTHING)).alias("joined_log_counts"),
            )
        )
        n_tokens = col("n_tokens")
        n_known = col("head_tokens") + coalesce_zero("joined_tokens")
        log_counts = (
            col("head_log_counts")
            + coalesce_zero("joined_log_counts")
            + (n_tokens - n_known) * math.log10(_SMOOTHING)
        )
        log_total = math.log10(
            self.train_tokens + _SMOOTHING * (self.distinct_tokens + 1)
        )
        return partial_scores.join(tail_stats, "row", "left").select(
            "doc_id",
            n_tokens,
            n_known.alias("n_known"),
            (log_counts - n_tokens * log_total).alias("base_score"),
            (log_counts + col("symbol_score")).alias("score"),
        )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the token dictionary, each token's index into it, and the token count per text."""
    words, word_counts = split_words(texts)
    dictionary = pa.concat_arrays(
        [words.dictionary, pa.array([_END_TOKEN], words.dictionary.type)]
    )
    token_ids = np.insert(
        words.indices.to_numpy(), word_counts.cumsum(), len(dictionary) - 1
    )
    return dictionary, token_ids, word_counts + 1


def _count_words(batches: Batches) -> Iterator[pa.RecordBatch]:
    for chunk in portions(batches, "text", 2 * _CHUNK_BYTES):
        words, token_ids, _ = _tokenize(chunk["text"])
        yield pa.record_batch({"word": words, "count": np.bincount(token_ids)})


def _collect_head_vocabulary(vocabulary: DataFrame, capacity: int) -> HeadVocabulary:
    """Collect the most frequent short words and their counts to the driver.

    The minimum count is the smallest power of two that selects at most ``capacity`` words.
    """
    short_words = vocabulary.where(octet_length("word") <= _MAX_HEAD_WORD_BYTES)
    bit_length = length(F.bin("count"))
    cutoff_bits = 0
    for n_bits, n_words in sorted(
        short_words.groupBy(bit_length).count().collect(), reverse=True
    ):
        capacity -= n_words
        if capacity < 0:
            cutoff_bits = n_bits
            break
    head = short_words.where(bit_length > cutoff_bits).toArrow()
    head = head.sort_by([("count", "descending"), ("word", "ascending")])
    return head["word"].combine_chunks(), head["count"].to_numpy()


def _lookup_words(
    words: pa.Array, head: HeadVocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's symbol and count. Words outside the head vocabulary get a count of 0."""
    head_words, head_counts = head
    ranks = pc.index_in(words, head_words).fill_null(len(head_counts)).to_numpy()
    counts = np.append(head_counts, 0)[ranks]
    has_own_symbol = (ranks < _NUM_WORD_SYMBOLS) & (counts >= _MIN_COUNT_FOR_SYMBOL)
    symbols = np.where(
        has_own_symbol, _NUM_CLASS_SYMBOLS + ranks, _suffix_classes(words)
    )
    return symbols.astype(SYMBOL_DTYPE), counts


def _suffix_classes(words: pa.Array) -> np.ndarray:
    """Bucket words by their last 3 bytes, which indicate language, inflection and punctuation."""
    data, offsets = flatten_text_bytes(words)
    indices = offsets[1:, None] - np.arange(1, 4)
    suffixes = np.append(data, np.uint8(0))[
        np.where(indices >= offsets[:-1, None], indices, -1)
    ]
    return (
        rolling_hashes(suffixes.astype(np.uint64), 3)[:, 0] % _NUM_CLASS_SYMBOLS
    ).astype(np.int64)


def _partial_scores(
    docs: pa.RecordBatch,
    head: HeadVocabulary,
    masses: np.ndarray,
    hmm: HiddenMarkovModel,
) -> pa.RecordBatch:
    """Compute all score terms except tail word counts, returning those words in ``other_words``."""
    words, token_ids, lengths = _tokenize(docs["text"])
    symbols, counts = _lookup_words(words, head)
    row_indices = np.repeat(np.arange(len(docs)), lengths)
    is_tail = (counts == 0)[token_ids]

    def sum_per_doc(word_values: np.ndarray) -> np.ndarray:
        return np.bincount(row_indices, word_values[token_ids])

    log_likelihoods = hmm.log10_likelihoods(symbols[token_ids], lengths)
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"],
            "n_tokens": lengths,
            "head_tokens": sum_per_doc(counts > 0).astype(np.int64),
            "head_log_counts": sum_per_doc(
                np.log10(counts + _SMOOTHING) * (counts > 0)
            ),
            "symbol_score": log_likelihoods - sum_per_doc(np.log10(masses[symbols])),
            "other_words": to_list_array(
                words.take(token_ids[is_tail]), row_indices[is_tail], len(docs)
            ),
        }
    )
