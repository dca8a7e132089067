"""Build the shingle sets of a corpus, each sorted by ascending document frequency.

A corpus has about one shingle per word, too many to shuffle as individual rows. Instead, texts are
hash-partitioned into blocks, and shingle hashes are range-partitioned into the same number of
shards. Each block sends one row of local counts to each shard and receives one row of global
counts back. A shingle that appears in every text therefore costs only one entry per block.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from burstwatch.llm.arrays import (
    NON_WHITESPACE_TABLE,
    Batches,
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    portions,
    positions_within_segments,
    rolling_hashes,
    run_start_mask,
    flatten_text_bytes,
    hash_tokens,
)

BLOCK_BYTES = 4 * 2**20
PARITY_WORDS = 16
_CHUNK_BYTES = 2**18
_COUNTS_SCHEMA = "block long, shard long, keys binary, counts binary"
_TOTALS_SCHEMA = "block long, shard long, totals binary"
_SETS_SCHEMA = """
    text_id binary, set_id long, size long, unshared long, shared_sum long,
    prefix array<long>, parity array<long>, shared array<long>"""


def build_ordered_sets(
    texts: DataFrame, num_blocks: int, shingle_size: int, threshold: Fraction
) -> DataFrame:
    """Return one shingle set per distinct ``text_id`` (a digest of the non-null ``text``).

    * ``set_id``: a unique id for the set.
    * ``size``: the number of distinct shingles of ``shingle_size`` words.
    * ``unshared``: the number of shingles unique to this text. They sort first and aren't stored.
    * ``shared``: the 64-bit hashes of the remaining shingles, with ``shared_sum`` as a checksum.
    * ``prefix``: the leading shared shingles, for prefix filtering. Two sets whose Jaccard
      similarity meets the threshold must have one in common. If it is empty, so is ``shared``.
    * ``parity``: a bitmap of ``PARITY_WORDS`` words, in which each shared shingle flips one bit.
    """

    def count_shingles(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        shingles, _ = _distinct_shingles(_deduplicate_block(block), shingle_size)
        return _counts_by_shard(key[0].as_py(), shingles, num_blocks)

    def build_sets(
        key: tuple[pa.Scalar, ...], block: pa.Table, totals: pa.Table
    ) -> pa.Table:
        frequencies, _ = _unpack(totals.sort_by("shard")["totals"])
        return _build_block_sets(
            key[0].as_py(),
            _deduplicate_block(block),
            frequencies,
            shingle_size,
            threshold,
        )

    texts = texts.select("text_id", "text")
    texts_with_block = texts.mapInArrow(
        _deduplicate_partition, texts.schema
    ).withColumn("block", pmod(xxhash64("text_id"), lit(num_blocks)))
    counts = texts_with_block.groupBy("block").applyInArrow(
        count_shingles, _COUNTS_SCHEMA
    )
    totals = counts.groupBy("shard").applyInArrow(_total_counts, _TOTALS_SCHEMA)
    return (
        texts_with_block.groupBy("block")
        .cogroup(totals.groupBy("block"))
        .applyInArrow(build_sets, _SETS_SCHEMA)
    )


def _deduplicate_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Deduplicate texts within a partition before the shuffle so duplicates don't skew a block."""
    seen_ids = set()
    for batch in portions(batches, "text", BLOCK_BYTES):
        index_by_id = {
            text_id: index for index, text_id in enumerate(batch["text_id"].to_pylist())
        }
        unseen_indices = [
            index for text_id, index in index_by_id.items() if text_id not in seen_ids
        ]
        seen_ids.update(index_by_id)
        yield batch.take(pa.array(unseen_indices, pa.int64()))


def _deduplicate_block(block: pa.Table) -> pa.RecordBatch:
    """Deduplicate and sort a block by ``text_id`` so that its row order is deterministic."""
    row_indices = pc.index_in(block["text_id"].unique().sort(), block["text_id"])
    return block.take(row_indices).combine_chunks().to_batches()[0]


def _distinct_shingles(
    block: pa.RecordBatch, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (shingle hash, row index) pairs as parallel arrays, sorted by hash."""
    chunks = portions([block], "text", _CHUNK_BYTES)
    shingles, counts = zip(
        *(_hash_shingles(chunk["text"], shingle_size) for chunk in chunks)
    )
    shingles = np.concatenate(shingles)
    counts = np.concatenate(counts)
    sort_order = np.argsort(shingles, kind="stable")
    shingles = shingles[sort_order]
    row_indices = np.repeat(np.arange(len(block), dtype=np.int32), counts)[sort_order]
    is_first = run_start_mask(shingles) | run_start_mask(row_indices)
    return shingles[is_first], row_indices[is_first]


def _hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes and the number of shingles per text."""
    word_hashes, word_counts = hash_tokens(pc.ascii_lower(texts), NON_WHITESPACE_TABLE)
    # Zero-pad short, non-blank texts to one full shingle.
    pad_counts = np.where(word_counts > 0, np.maximum(shingle_size - word_counts, 0), 0)
    word_hashes = np.insert(word_hashes, np.repeat(word_counts.cumsum(), pad_counts), 0)
    is_shingle_end = (
        positions_within_segments(word_counts + pad_counts)[shingle_size - 1 :]
        >= shingle_size - 1
    )
    counts = np.maximum(word_counts + pad_counts - shingle_size + 1, 0)
    return rolling_hashes(word_hashes, shingle_size)[is_shingle_end], counts


def _counts_by_shard(block_id: int, shingles: np.ndarray, num_shards: int) -> pa.Table:
    """Count a block's shingles, sharded by the upper 32 hash bits and keyed by the lower 32.

    Shingles with colliding keys are counted together. This affects their sort order identically in
    every set, so it can't cause a similar pair to be missed.
    """
    run_starts = np.flatnonzero(run_start_mask(shingles))
    hashes = shingles[run_starts]
    counts = np.diff(run_starts, append=len(shingles))
    shard_ids = ((hashes >> 32) * num_shards >> 32).astype(np.int64)
    shard_starts = np.flatnonzero(run_start_mask(shard_ids))
    offsets = np.append(shard_starts, len(hashes))
    return pa.table(
        {
            "block": np.full(len(shard_starts), block_id),
            "shard": shard_ids[shard_starts],
            "keys": _pack(hashes, offsets),
            "counts": _pack(counts, offsets),
        }
    )


def _total_counts(shard: pa.Table) -> pa.Table:
    (keys, offsets), (counts, _) = _unpack(shard["keys"]), _unpack(shard["counts"])
    codes = pa.array(keys).dictionary_encode().indices.to_numpy()
    totals = np.minimum(np.bincount(codes, counts), 2**32 - 1)[codes]
    return shard.select(["block", "shard"]).append_column(
        "totals", _pack(totals, offsets)
    )


def _build_block_sets(
    block_id: int,
    block: pa.RecordBatch,
    frequencies: np.ndarray,
    shingle_size: int,
    threshold: Fraction,
) -> pa.Table:
    """Build a block's shingle sets. ``frequencies`` must be ordered by shingle hash."""
    num_rows = len(block)
    shingles, row_indices = _distinct_shingles(block, shingle_size)
    frequencies = frequencies[run_start_mask(shingles).cumsum() - 1]
    sizes = np.bincount(row_indices, minlength=num_rows)
    unshared_counts = np.bincount(row_indices[frequencies == 1], minlength=num_rows)
    min_overlaps = -(-sizes * threshold.numerator // threshold.denominator)
    prefix_lengths = sizes - min_overlaps + 1 - unshared_counts

    shared_indices = np.flatnonzero(
        (frequencies > 1) & (prefix_lengths > 0)[row_indices]
    )
    shared_indices = shared_indices[
        np.lexsort((frequencies[shared_indices], row_indices[shared_indices]))
    ]
    shingles = shingles[shared_indices].view(np.int64)
    row_indices = row_indices[shared_indices]
    in_prefix = (
        positions_within_segments(np.bincount(row_indices, minlength=num_rows))
        < prefix_lengths[row_indices]
    )
    parity = np.zeros((num_rows, PARITY_WORDS), dtype=np.int64)
    np.bitwise_xor.at(
        parity, (row_indices, (shingles >> 6) % PARITY_WORDS), 1 << (shingles & 63)
    )
    shared_sums = np.zeros(num_rows, dtype=np.int64)
    np.add.at(shared_sums, row_indices, shingles)
    return pa.table(
        {
            "text_id": block["text_id"],
            "set_id": (block_id << 32) + np.arange(num_rows),
            "size": sizes,
            "unshared": unshared_counts,
            "shared_sum": shared_sums,
            "prefix": to_list_array(
                shingles[in_prefix], row_indices[in_prefix], num_rows
            ),
            "parity": pa.ListArray.from_arrays(
                lengths_to_offsets([PARITY_WORDS] * num_rows), parity.ravel()
            ),
            "shared": to_list_array(shingles, row_indices, num_rows),
        }
    )


def _pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return to_binary_array(values.astype(np.uint32), offsets * 4)


def _unpack(packed: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_text_bytes(packed.combine_chunks())
    return data.view(np.uint32), offsets // 4
