"""Select documents that resemble a target corpus using importance resampling.

Bag-of-n-grams models over hashed unigrams and bigrams are fitted to the target and raw corpora. A
document's importance weight is its likelihood ratio under the two models. Adding Gumbel noise to
the log weights and taking the top k gives a weighted sample of k documents without replacement
(Xie, Santurkar, Ma and Liang, "Data selection for language models via importance resampling").

Resampling can run for multiple rounds, refitting the raw model on the selected documents each time.
While the raw corpus contains a lot of obvious junk, all ordinary words raise a document's weight
and mask the few that indicate low quality. Once the junk is removed, those few dominate the weight.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    greatest,
    least,
    lit,
    percentile,
    width_bucket,
    xxhash64,
)

from burstwatch.llm.arrays import Batches, splitmix64, portions, hash_tokens
from burstwatch.llm.documents import whole_text
from burstwatch.llm.totals import tree_aggregate_counts
from burstwatch.sources.folders import ScratchSpace

MAX_TARGET_DOCUMENTS = 200_000
# Unigrams hash to the first half of the buckets and bigrams to the second half.
_BUCKET_BITS = 20
_NUM_BUCKETS = 2**_BUCKET_BITS
# A token is a run of alphanumeric or non-ASCII bytes (class 1), or a run of punctuation (class 2).
_BYTE_CLASSES = bytes(
    0 if byte <= ord(" ") else 1 if byte > 127 or chr(byte).isalnum() else 2
    for byte in range(256)
)
_MIN_EXPECTED_COUNT = 5
_PSEUDO_COUNT = 0.05
_TARGET_SHARE_AT_RISK = 0.01
_MIN_LOG_WEIGHT_FLOOR = -10_000
_HISTOGRAM_BINS = 4096
_CHUNK_BYTES = 2**18
_RESULT_SCHEMA = "log_weight double, gumbel_key double, last_round int, keep boolean"


@dataclass(frozen=True)
class ResamplingRound:
    """Configuration for one resampling round.

    Attributes:
        significance: Number of standard errors by which an n-gram's target count must differ from
            its count in a random sample of the raw corpus. Below this, the target model backs off
            to the raw model, so documents aren't penalized for words missing from a small target.
        size: Number of documents to sample (k). Defaults to the number whose log weight is at least
            ``floor``, so that nothing is dropped from a clean corpus.
        floor: Log weight threshold for the default ``size``. It is lowered until 99% of the target
            documents meet it.
    """

    significance: float = 3.5
    size: int | None = None
    floor: float = -8.0


@dataclass(frozen=True, eq=False)
class Resampler:
    """A fitted resampler, holding per-bucket log ratios and a Gumbel key cutoff for each round.

    A document's noise is a deterministic function of its id, its text and the seed, so its result
    can be recomputed anywhere without a join. Duplicate rows tie, and all ties with the k-th key
    are selected. Null texts and texts without tokens are never selected.
    """

    log_ratios: tuple[Broadcast, ...] = ()
    cutoffs: tuple[float, ...] = ()
    seed: int = 0

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        target_ids: DataFrame,
        rounds: Sequence[ResamplingRound] = (ResamplingRound(), ResamplingRound()),
        max_target_documents: int = MAX_TARGET_DOCUMENTS,
        seed: int = 0,
    ) -> Resampler:
        """Fit each round, using the rows whose ``doc_id`` is in ``target_ids`` as the target.

        Target ids are randomly downsampled to at most ``max_target_documents``. The raw model and
        the top-k selection cover all rows. If the target is empty, all documents get equal weight.
        """
        resampler = cls(seed=seed)
        ids = target_ids.select("doc_id").dropna().distinct()
        sample = ids.orderBy(xxhash64("doc_id", lit(seed))).limit(max_target_documents)
        with ScratchSpace() as scratch:
            sample = broadcast(scratch.store(sample).withColumn("is_target", lit(True)))
            flagged_docs = docs.select("doc_id", "text").join(sample, "doc_id", "left")
            flagged_docs = flagged_docs.fillna(False, ["is_target"])
            for config in rounds:
                resampler = resampler._with_round(flagged_docs, config, scratch)
        return resampler

    def judge(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``log_weight``, ``gumbel_key``, ``last_round`` and ``keep`` per row.

        The weight and key come from the last round (1-based) that the document reached. Documents
        without tokens enter no rounds, so their weight and key are null.
        """
        return docs.select("doc_id", self._verdict().alias("verdict")).select(
            "doc_id", "verdict.*"
        )

    def select(self, docs: DataFrame) -> DataFrame:
        """Return the rows selected in every round, preserving all columns."""
        return docs.where(self._verdict()["keep"])

    def _with_round(
        self, docs: DataFrame, config: ResamplingRound, scratch: ScratchSpace
    ) -> Resampler:
        texts = docs.select(*self._inputs(), "is_target")
        totals = tree_aggregate_counts(texts, self._count_into, (4, _NUM_BUCKETS + 1))
        log_ratios = _log_ratios(totals, config.significance)
        log_ratios_bc = docs.sparkSession.sparkContext.broadcast(
            log_ratios.astype(np.float32)
        )
        scorer = Resampler(
            (*self.log_ratios, log_ratios_bc), (*self.cutoffs, -math.inf), self.seed
        )
        scored_docs = scratch.store(
            docs.select("is_target", scorer._verdict().alias("verdict"))
        )
        candidates = scored_docs.select("is_target", "verdict.*").where("keep")
        k = (
            _count_above_floor(candidates, config.floor)
            if config.size is None
            else config.size
        )
        return replace(
            scorer, cutoffs=(*self.cutoffs, _find_top_k_cutoff(candidates, k))
        )

    def _inputs(self) -> list[Column]:
        row_seed = xxhash64(lit(self.seed), col("doc_id").cast("long"), whole_text())
        return [whole_text().alias("text"), row_seed.alias("lot")]

    def _verdict(self) -> Column:
        def score_batch(texts: pa.Array, row_seeds: pa.Array) -> pa.Array:
            batch = pa.record_batch({"text": texts, "lot": row_seeds})
            chunks = portions([batch], "text", _CHUNK_BYTES)
            return pa.concat_arrays(
                [self._draw(chunk, *_hash_ngrams(chunk["text"])) for chunk in chunks]
            )

        return arrow_udf(score_batch, _RESULT_SCHEMA)(*self._inputs())

    def _count_into(self, totals: np.ndarray, batches: Batches) -> None:
        """Accumulate n-gram counts for the documents selected so far into ``totals``.

        The rows hold the raw and target counts, then the sums of their per-document square roots.
        The extra column after the last bucket holds the document counts.
        """
        for chunk in portions(batches, "text", _CHUNK_BYTES):
            row_indices, buckets = _hash_ngrams(chunk["text"])
            is_selected = np.asarray(
                self._draw(chunk, row_indices, buckets).field("keep")
            )
            is_target = is_selected & np.asarray(chunk["is_target"])
            totals[:2, _NUM_BUCKETS] += is_selected.sum(), is_target.sum()
            packed_keys = (row_indices << _BUCKET_BITS | buckets)[
                is_selected[row_indices]
            ]
            packed_keys, counts = np.unique(packed_keys, return_counts=True)
            buckets = packed_keys & _NUM_BUCKETS - 1
            counts = counts.astype(np.float64)
            in_target = is_target[packed_keys >> _BUCKET_BITS]
            for (raw, target), values in (
                (totals[:2], counts),
                (totals[2:], np.sqrt(counts)),
            ):
                np.add.at(raw, buckets, values)
                np.add.at(target, buckets[in_target], values[in_target])

    def _draw(
        self, docs: pa.RecordBatch, row_indices: np.ndarray, buckets: np.ndarray
    ) -> pa.StructArray:
        is_blank = np.bincount(row_indices, minlength=len(docs)) == 0
        is_selected = ~is_blank
        last_round = np.zeros(len(docs), dtype=np.int32)
        log_weights, gumbel_keys = np.zeros((2, len(docs)))
        rng_states = docs["lot"].to_numpy().view(np.uint64)
        for log_ratios, cutoff in zip(self.log_ratios, self.cutoffs):
            rng_states = splitmix64(rng_states)
            uniform = ((rng_states >> 12) + 0.5) / 2**52
            round_log_weights = np.bincount(
                row_indices, log_ratios.value.take(buckets), len(docs)
            )
            log_weights[is_selected] = round_log_weights[is_selected]
            gumbel_keys[is_selected] = (round_log_weights - np.log(-np.log(uniform)))[
                is_selected
            ]
            last_round += is_selected
            is_selected &= gumbel_keys >= cutoff
        score_arrays = [
            pa.array(values, mask=is_blank) for values in (log_weights, gumbel_keys)
        ]
        field_names = ["log_weight", "gumbel_key", "last_round", "keep"]
        return pa.StructArray.from_arrays(
            [*score_arrays, last_round, is_selected], field_names
        )


def _hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of every unigram and bigram (case-sensitive)."""
    tokens, token_counts = hash_tokens(texts, _BYTE_CLASSES)
    row_indices = np.repeat(np.arange(len(texts)), token_counts)
    # Repeated-word bigrams share one bucket because each is too rare to be significant on its own.
    bigrams = np.where(
        tokens[1:] == tokens[:-1], 0, splitmix64(3 * tokens[:-1] + tokens[1:])
    )
    is_same_row = row_indices[1:] == row_indices[:-1]
    hashes = np.concatenate([tokens >> 1, bigrams[is_same_row] | 2**63])
    buckets = (hashes >> 64 - _BUCKET_BITS).view(np.int64)
    return np.concatenate([row_indices, row_indices[1:][is_same_row]]), buckets


def _log_ratios(totals: np.ndarray, significance: float) -> np.ndarray:
    """Compute the log ratio of target probability to raw probability for each bucket.

    The target is made up of whole documents, so repeats of an n-gram within a document are not
    independent trials. A bucket must pass two likelihood-ratio tests: its counts against the
    target's fraction of all n-grams, and the square roots of its per-document counts against the
    target's fraction of all documents.
    """
    raw, target, raw_sqrt, target_sqrt = totals[:, :_NUM_BUCKETS]
    n_docs, n_target_docs = totals[:2, _NUM_BUCKETS]
    if not 0 < n_target_docs < n_docs:
        return np.zeros_like(raw)
    target_rate = target.sum() / raw.sum()
    testable = np.flatnonzero(target_rate * raw >= _MIN_EXPECTED_COUNT)

    def kl_divergence(
        subset: np.ndarray, total: np.ndarray, expected: float
    ) -> np.ndarray:
        observed = np.clip(subset[testable] / total[testable], 1e-9, 1 - 1e-9)
        return observed * np.log(observed / expected) + (1 - observed) * np.log(
            (1 - observed) / (1 - expected)
        )

    effective_trials = raw_sqrt[testable] ** 2 / raw[testable]
    doc_llr = effective_trials * kl_divergence(
        target_sqrt, raw_sqrt, n_target_docs / n_docs
    )
    count_llr = raw[testable] * kl_divergence(target, raw, target_rate)
    significant = testable[2 * np.minimum(count_llr, doc_llr) > significance**2]
    ratios = np.ones_like(raw)
    ratios[significant] = (target[significant] + _PSEUDO_COUNT) / (
        target_rate * raw[significant] + _PSEUDO_COUNT
    )
    return np.log(ratios / np.average(ratios, weights=raw))


def _count_above_floor(candidates: DataFrame, floor: float) -> int:
    # Round down and clamp so the exact percentile only has to track a few distinct values.
    clamped = greatest(
        least(F.floor("log_weight"), lit(floor)), lit(_MIN_LOG_WEIGHT_FLOOR)
    )
    target_docs = candidates.where("is_target")
    quantile = target_docs.agg(percentile(clamped, _TARGET_SHARE_AT_RISK)).first()[0]
    return candidates.where(
        col("log_weight") >= (floor if quantile is None else quantile)
    ).count()


def _find_top_k_cutoff(candidates: DataFrame, k: int) -> float:
    """Return the midpoint between the k-th largest Gumbel key and the next lower key.

    Uses iterative histogram refinement to avoid sorting or shuffling the keys.
    """
    key = col("gumbel_key")
    agg_exprs = F.min(key), F.max(key), F.count(key)
    low, high, count = candidates.agg(*agg_exprs).first()
    if not 0 < k < count:
        return math.inf if k <= 0 else -math.inf
    next_lower = -math.inf
    while low < high:
        in_range = candidates.where(key.between(low, high))
        bins = in_range.groupBy(width_bucket(key, lit(low), lit(high), _HISTOGRAM_BINS))
        histogram = sorted(bins.agg(*agg_exprs).collect())
        _, low, high, count = histogram.pop()
        while count < k:
            k -= count
            _, low, high, count = histogram.pop()
        if histogram:
            _, _, next_lower, _ = histogram.pop()
    return (low + next_lower) / 2
