"""Sequence packing for training, using shortest-pack-first histogram packing.

The packing plan is built from the histogram of piece lengths (Krell et al., "Efficient sequence
packing without cross-contamination"), so its size depends only on the sequence length. Each piece
is then assigned to a slot in the plan by its rank among pieces of the same length::

    pieces = tokenize_and_split(docs, tokenizer_file)
    sequences = assemble_sequences(assign_pieces_to_sequences(pieces))

Token ids are serialized as ``binary`` values of little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    rpad,
    sort_array,
    struct,
    when,
)

from burstwatch.llm.arrays import (
    Batches,
    to_binary_array,
    lengths_to_offsets,
    portions,
    positions_within_segments,
)
from burstwatch.llm.documents import whole_text
from burstwatch.llm.token_ids import Encoder
from burstwatch.operators.hot_keys import with_row_number
from burstwatch.sources.folders import ScratchSpace

DEFAULT_CAPACITY = 2048
_TOKEN_ID_DTYPE = np.dtype("<u4")
# Larger chunks have a higher share of repeated words, which only need to be encoded once.
_CHUNK_BYTES = 20 * 2**20
_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_SLOT_COLUMNS = ("slot_length", "copies", "first_rank", "end_rank", "sequence", "place")


class PackingPattern(NamedTuple):
    """A layout of piece lengths shared by ``count`` sequences.

    ``runs`` is the run-length encoded layout: ``(piece length, copies)`` pairs, longest first.
    """

    tokens: int
    runs: tuple[tuple[int, int], ...]
    count: int

    def extended(self, length: int, count: int) -> PackingPattern:
        """Return a pattern for ``count`` sequences with one piece of ``length`` appended."""
        last_length, copies = self.runs[-1]
        if last_length == length:
            return PackingPattern(
                self.tokens + length, (*self.runs[:-1], (length, copies + 1)), count
            )
        return PackingPattern(self.tokens + length, (*self.runs, (length, 1)), count)


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = DEFAULT_CAPACITY,
    eos_id: int = 1,
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split into pieces of up to ``capacity`` ids.

    Returns one row per piece with ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids``.
    Null or empty text yields only the EOS token. Duplicate rows and rows with a null id are
    processed too. The tokenizer is broadcast, so executors don't need access to its file.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )

    def tokenize_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        encoder = None
        for chunk in portions(batches, "text", _CHUNK_BYTES):
            encoder = encoder or Encoder(tokenizer_broadcast.value)
            ids, offsets = encoder.encode(chunk["text"])
            ids = np.insert(ids, offsets[1:], eos_id).astype(
                _TOKEN_ID_DTYPE, copy=False
            )
            doc_tokens = np.diff(offsets) + 1
            piece_counts = -(-doc_tokens // capacity)
            doc_indices = np.repeat(np.arange(len(chunk)), piece_counts)
            starts = positions_within_segments(piece_counts) * capacity
            lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_indices),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": doc_tokens[doc_indices],
                    "ids": to_binary_array(
                        ids, lengths_to_offsets(lengths) * _TOKEN_ID_DTYPE.itemsize
                    ),
                }
            )

    texts = docs.select(col("doc_id").cast("long"), whole_text().alias("text"))
    return texts.mapInArrow(tokenize_partition, _PIECES_SCHEMA)


def plan_packing_patterns(
    histogram: Mapping[int, int], capacity: int = DEFAULT_CAPACITY
) -> list[PackingPattern]:
    """Build a packing plan by assigning pieces, longest first, to the shortest sequence with room.

    All sequences of a pattern are extended in one step. Each length splits at most one pattern and
    creates at most two, so there are at most three patterns per length.
    """
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece must have 1 to {capacity} tokens")
    patterns: list[PackingPattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and patterns and patterns[0].tokens + length <= capacity:
            shortest = patterns[0]
            num_assigned = min(remaining, shortest.count)
            heapq.heapreplace(patterns, shortest.extended(length, num_assigned))
            if num_assigned < shortest.count:
                heapq.heappush(
                    patterns, shortest._replace(count=shortest.count - num_assigned)
                )
            remaining -= num_assigned
        # Only a new sequence has room at this point, so fill each one before starting the next.
        num_full, remainder = divmod(remaining, capacity // length)
        for copies, count in ((capacity // length, num_full), (remainder, 1)):
            if copies and count:
                heapq.heappush(
                    patterns,
                    PackingPattern(copies * length, ((length, copies),), count),
                )
    return sorted(patterns, reverse=True)


def assign_pieces_to_sequences(
    pieces: DataFrame, capacity: int = DEFAULT_CAPACITY
) -> DataFrame:
    """Set ``sequence_id`` and ``offset`` for pieces with a ``doc_id``, ``start`` and ``length``.

    Sequences are numbered from 0, fullest first, and have no gaps. Pieces of equal length are
    assigned in ``(doc_id, start)`` order; any remaining ties get consecutive ranks.
    """
    wrapped = pieces.select("length", "doc_id", "start", struct("*").alias("row"))
    with ScratchSpace() as scratch:
        staged = scratch.store(wrapped)
        histogram = dict(staged.groupBy("length").count().take(capacity + 1))
        slots = np.fromiter(
            _iter_slots(plan_packing_patterns(histogram, capacity)),
            (np.int64, len(_SLOT_COLUMNS)),
        )
        ranked = with_row_number(staged, ["length"], ["doc_id", "start"], "rank")
    join_condition = (
        (col("length") == col("slot_length"))
        & (col("rank") >= col("first_rank"))
        & (col("rank") < col("end_rank"))
    )
    sequence_id = expr("sequence + (rank - first_rank) div copies")
    offset = expr("place + (rank - first_rank) % copies * length")
    assigned_row = (
        col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    )
    # Safe to broadcast: at most 3 x capacity patterns, each with < sqrt(2 x capacity) distinct lengths.
    plan = broadcast(
        pieces.sparkSession.createDataFrame(pa.table(dict(zip(_SLOT_COLUMNS, slots.T))))
    )
    return (
        ranked.join(plan, join_condition)
        .select(assigned_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(
    assigned_pieces: DataFrame, capacity: int = DEFAULT_CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Concatenate the assigned pieces into one row per sequence.

    Returns ``sequence_id``, ``n_tokens``, ``doc_ids``, ``offsets`` and ``ids``. ``ids`` is padded
    to ``capacity`` unless ``n_tokens`` is a power of two.
    """
    sequences = assigned_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces"),
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        capacity
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padding = lit(np.array(pad_id, dtype=_TOKEN_ID_DTYPE).tobytes())
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
        rpad(
            ids, (padded_length * _TOKEN_ID_DTYPE.itemsize).cast("int"), padding
        ).alias("ids"),
    )


def _iter_slots(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield one slot per run of each pattern, with its rank range, first sequence id and offset."""
    next_rank: dict[int, int] = {}
    sequence_id = 0
    for pattern in patterns:
        offset = 0
        for length, copies in pattern.runs:
            first_rank = next_rank.get(length, 1)
            next_rank[length] = first_rank + copies * pattern.count
            yield length, copies, first_rank, next_rank[length], sequence_id, offset
            offset += copies * length
        sequence_id += pattern.count
