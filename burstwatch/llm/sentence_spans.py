"""Passage-level deduplication using sliding windows of sentences (spans).

A span is a run of consecutive sentences just long enough not to repeat by chance, about three in
typical prose. Every sentence starts one span and ends another, so the spans within a passage cover
it completely. Spans are joined by hash across the corpus, and every sentence in a previously seen
span is removed.

Sentences longer than a span are split by content-defined chunking, and each part counts as a
sentence. Split points depend only on nearby bytes, so a duplicate passage is detected even if it
starts and ends mid-sentence or has no punctuation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    get,
    length,
    lit,
    octet_length,
    sort_array,
    struct,
    substring,
    when,
    zip_with,
)

from burstwatch.functions.columns import let, expand_struct
from burstwatch.llm.arrays import (
    NON_WHITESPACE_TABLE,
    Batches,
    distinct,
    splitmix64,
    lengths_to_offsets,
    portions,
    run_start_mask,
    hash_segments,
    flatten_text_bytes,
)
from burstwatch.llm.documents import (
    DOCUMENT_KEY,
    document_key,
    whole_text,
    join_findings,
)
from burstwatch.sources.folders import ScratchSpace, materialize

# A sentence ends at whitespace after . ! or ? (with an optional closing quote or bracket between),
# at a line break, or at the full-width forms of those marks.
_SENTENCE_BOUNDARY = re.compile(
    r"""[.!?]["')\]]?\s+|\n\s*|。\s*|！\s*|？\s*""".encode()
)
# Number of preceding bytes hashed at each word start when choosing split points.
_CONTEXT_BYTES = 8
_CHUNK_BYTES = 2**19
_SPANS_SCHEMA = "doc_order long, text_hash long, span long, start int, end int"
_REMOVAL_RANGES_TYPE = "array<struct<start:int,end:int>>"


@dataclass(frozen=True)
class SentenceSpanDeduplicator:
    """Finds and removes sentences that belong to duplicate spans.

    A span's first occurrence is the earliest one in the document with the lowest id (nulls last).
    Rows that share an id are not deduplicated against each other. Sentences are compared by 64-bit
    hash after trimming surrounding whitespace. Text that is null, empty or shorter than a span is
    left unchanged.

    Attributes:
        min_bytes: Minimum total UTF-8 length of a span's sentences. The default is about 20 words.
        min_sentences: Minimum number of sentences in a span, regardless of their length.
        reach: Window radius in words. A long sentence is split at each word whose hash is lower
            than those of the ``reach`` words on either side, giving parts of ``2 * reach + 1``
            words on average. Set to 0 to disable splitting.
    """

    min_bytes: int = 120
    min_sentences: int = 1
    reach: int = 3

    def __post_init__(self) -> None:
        if min(self.min_bytes, self.min_sentences) < 1 or self.reach < 0:
            raise ValueError(
                "a span needs at least a byte and a sentence, and a reach from 0 up"
            )

    def find(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, deduplicated ``text``, ``n_chars_removed`` and ``cuts`` for each row.

        ``cuts`` lists the removed ranges as ``start`` and ``end`` byte offsets in the input text.
        """
        chars_removed = coalesce(length("row.text") - length("left"), lit(0))
        return self._cut(docs.select("doc_id", "text")).select(
            "row.doc_id",
            col("left").alias("text"),
            chars_removed.cast("long").alias("n_chars_removed"),
            coalesce("cuts", array().cast(_REMOVAL_RANGES_TYPE)).alias("cuts"),
        )

    def remove(self, docs: DataFrame) -> DataFrame:
        """Remove duplicate passages from ``text``, dropping rows that become blank as a result."""
        rows = self._cut(docs).where(col("cuts").isNull() | col("left").rlike(r"\S"))
        return rows.select(rows.row.withField("text", rows.left).alias("row")).select(
            "row.*"
        )

    def _cut(self, docs: DataFrame) -> DataFrame:
        """Return each ``row`` with its ``cuts`` (null if none) and remaining text (``left``)."""
        rows = join_findings(docs, self._find_cuts(docs))
        remaining_text = let(whole_text("row.text").cast("binary"), _remove_spans)
        remaining_text = when(col("cuts").isNull(), col("row.text")).otherwise(
            remaining_text
        )
        return rows.select(
            "row", "cuts", expand_struct(struct(remaining_text.alias("left")))
        )

    def _find_cuts(self, docs: DataFrame) -> DataFrame:
        texts = docs.select(*document_key(), whole_text().cast("binary").alias("text"))
        with ScratchSpace() as scratch:
            spans = scratch.store(texts.mapInArrow(self._spans, _SPANS_SCHEMA))
            shared_spans = scratch.store(
                spans.where(col("span").isNotNull())
                .groupBy("span")
                .agg(
                    F.min("doc_order").alias("first"), F.max("doc_order").alias("last")
                )
                .where(col("first") < col("last"))
                .drop("last")
            )
            cross_doc_duplicates = spans.join(shared_spans, "span").where(
                col("doc_order") > col("first")
            )
            duplicates = cross_doc_duplicates.select(spans.columns).union(
                spans.where(col("span").isNull())
            )
            sorted_ranges = sort_array(collect_set(struct("start", "end")))
            ranges_by_doc = duplicates.groupBy(*DOCUMENT_KEY).agg(
                sorted_ranges.alias("cuts")
            )
            return materialize(
                ranges_by_doc.withColumn("cuts", _merge_spans(col("cuts")))
            )

    def _spans(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Emit one row per span. Duplicates within a document get a null hash and skip the join."""
        for chunk in portions(batches, "text", _CHUNK_BYTES):
            data, offsets = flatten_text_bytes(chunk["text"])
            nonspace_positions = np.flatnonzero(
                np.frombuffer(data.tobytes().translate(NON_WHITESPACE_TABLE), bool)
            )
            boundaries = self._borders(data, offsets, nonspace_positions)
            starts, lengths = _trim_sentence_bounds(boundaries, nonspace_positions)
            doc_indices = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
            span_starts, span_ends = self._runs(
                lengths_to_offsets(lengths), doc_indices
            )
            doc_indices = doc_indices[span_starts]

            sentence_digests = hash_segments(data, starts, lengths).view(np.uint8)
            span_hashes = hash_segments(
                sentence_digests, 8 * span_starts, 8 * (span_ends - span_starts)
            )
            codes = (
                pa.array(span_hashes ^ splitmix64(doc_indices.astype(np.uint64)))
                .dictionary_encode()
                .indices
            )
            is_first_in_doc = run_start_mask(np.maximum.accumulate(codes.to_numpy()))
            yield pa.record_batch(
                {
                    **{name: chunk[name].take(doc_indices) for name in DOCUMENT_KEY},
                    "span": pa.array(span_hashes.view(np.int64), mask=~is_first_in_doc),
                    "start": (boundaries[span_starts] - offsets[doc_indices]).astype(
                        np.int32
                    ),
                    "end": (boundaries[span_ends] - offsets[doc_indices]).astype(
                        np.int32
                    ),
                }
            )

    def _borders(
        self, data: np.ndarray, offsets: np.ndarray, nonspace_positions: np.ndarray
    ) -> np.ndarray:
        """Return sentence start offsets and the final end. Sentences keep trailing whitespace."""
        text_bytes = data.tobytes()
        matches_by_doc = (
            _SENTENCE_BOUNDARY.finditer(text_bytes, start, end)
            for start, end in pairwise(offsets)
        )
        ends = np.fromiter(
            (match.end() for matches in matches_by_doc for match in matches), np.int64
        )
        boundaries = distinct(np.concatenate([offsets, ends]))
        if not self.reach:
            return boundaries
        word_starts = nonspace_positions[1:][np.diff(nonspace_positions) > 1]
        sentence_indices = np.searchsorted(boundaries, word_starts, side="right") - 1
        is_long = np.diff(boundaries)[sentence_indices] > self.min_bytes
        can_split = is_long & (
            word_starts - boundaries[sentence_indices] >= _CONTEXT_BYTES
        )
        word_starts = word_starts[can_split]
        sentence_indices = sentence_indices[can_split]
        hashes = hash_segments(
            data,
            word_starts - _CONTEXT_BYTES,
            np.full_like(word_starts, _CONTEXT_BYTES),
        )
        minima = np.arange(self.reach, len(word_starts) - self.reach)
        minima = minima[
            sentence_indices[minima - self.reach]
            == sentence_indices[minima + self.reach]
        ]
        for distance in range(1, self.reach + 1):
            minima = minima[
                hashes[minima]
                < np.minimum(hashes[minima - distance], hashes[minima + distance])
            ]
        return distinct(np.concatenate([boundaries, word_starts[minima]]))

    def _runs(
        self, offsets: np.ndarray, doc_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each span's start and exclusive end sentence indices, in document order."""
        boundaries = np.arange(len(offsets))
        forward_ends = np.searchsorted(offsets, offsets + self.min_bytes)
        backward_starts = (
            np.searchsorted(offsets, offsets - self.min_bytes, side="right") - 1
        )
        starts = np.concatenate(
            [boundaries, np.minimum(backward_starts, boundaries - self.min_sentences)]
        )
        ends = np.concatenate(
            [np.maximum(forward_ends, boundaries + self.min_sentences), boundaries]
        )
        in_bounds = (starts >= 0) & (ends <= len(doc_indices))
        starts, ends = np.divmod(
            distinct(starts[in_bounds] << 32 | ends[in_bounds]), 2**32
        )
        in_same_doc = doc_indices[starts] == doc_indices[ends - 1]
        return starts[in_same_doc], ends[in_same_doc]


def _trim_sentence_bounds(
    boundaries: np.ndarray, nonspace_positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sentence's start offset and length after trimming surrounding whitespace."""
    ranks = np.searchsorted(nonspace_positions, boundaries)
    padded = np.append(nonspace_positions, 0)
    starts = padded[ranks[:-1]]
    inclusive_ends = padded[ranks[1:] - 1]
    return starts, np.where(np.diff(ranks) > 0, inclusive_ends - starts + 1, 0)


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Assumes sorted starts and non-decreasing ends."""

    def has_gap(left: Column, right: Column) -> Column:
        return coalesce(left["end"] < right["start"], lit(True))

    first_spans = F.filter(spans, lambda span, i: has_gap(get(spans, i - 1), span))
    last_spans = F.filter(spans, lambda span, i: has_gap(span, get(spans, i + 1)))
    return zip_with(
        first_spans, last_spans, lambda first, last: first.withField("end", last["end"])
    )


def _remove_spans(text: Column) -> Column:
    starts = concat(array(lit(0)), "cuts.end")
    ends = concat("cuts.start", array(octet_length(text)))
    retained_segments = zip_with(
        starts, ends, lambda start, end: substring(text, start + 1, end - start)
    )
    return array_join(retained_segments.cast("array<string>"), "")
