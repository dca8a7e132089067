"""NumPy and Arrow helpers for the work inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]
# For each byte, 0 if it is ASCII white space and else 1.
NON_WHITESPACE_TABLE = bytes(not bytes([byte]).isspace() for byte in range(256))
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], dtype=np.uint64)


def portions(batches: Batches, column: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut batches evenly, so that a portion has at most ``max_bytes`` of a column plus one row."""
    for batch in filter(len, batches):
        sizes = pc.binary_length(batch[column]).to_numpy().astype(np.int64) + 1
        total = sizes.sum()
        portion = (sizes.cumsum() - sizes) * (total // max_bytes + 1) // total
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(portion)), len(batch)]
        ):
            yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where stretches of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_segments(lengths: np.ndarray) -> np.ndarray:
    """Each element's position within its own stretch: ``[2, 3]`` gives ``[0, 1, 0, 1, 2]``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    differs = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=differs[1:])
    return differs


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values. On hashes, sorting is many times faster than ``np.unique``."""
    ordered = np.sort(values, axis=None)
    return ordered[run_start_mask(ordered)]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one, by the output function of SplitMix64."""
    values = values + 0x9E3779B97F4A7C15
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= factor
    return values ^ values >> 31


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` unsigned 64-bit integers along the last axis."""
    runs = max(values.shape[-1] - width + 1, 0)
    hashes = values[..., :runs].copy()
    for shift in range(1, width):
        hashes *= 0xD6E8FEB86659FD93
        hashes += values[..., shift : shift + runs]
    return splitmix64(hashes)


def hash_segments(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """A 64-bit hash of each stretch of bytes, which is read eight bytes at a time."""
    padded = np.append(data, np.zeros(8, dtype=np.uint8))
    eights = np.ndarray(len(data) + 1, "<u8", padded, strides=1)

    def chunks(places: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        return eights[places] & _LOW_BYTE_MASKS.take(bytes_left, mode="clip")

    hashes = splitmix64(chunks(starts, lengths)) + lengths.astype(np.uint64)
    longer = np.flatnonzero(lengths > 8)
    further_chunks = (lengths[longer] - 1) // 8
    owners = np.repeat(longer, further_chunks)
    skipped = 8 * positions_within_segments(further_chunks) + 8
    further = chunks(starts[owners] + skipped, lengths[owners] - skipped)
    np.add.at(hashes, owners, splitmix64(further ^ splitmix64(skipped.view(np.uint64))))
    return hashes


def hash_tokens(texts: pa.Array, kinds: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each run of bytes of one kind, except kind 0, and each text's count of them."""
    data, offsets = flatten_text_bytes(texts)
    kind = np.frombuffer(data.tobytes().translate(kinds), np.uint8)
    is_cut = np.append(run_start_mask(kind), True)
    is_cut[offsets] = True
    cuts = np.flatnonzero(is_cut)
    tokens = np.flatnonzero(kind[cuts[:-1]] != 0)
    starts, ends = cuts[tokens], cuts[1:][tokens]
    return hash_segments(data, starts, ends - starts), np.diff(
        np.searchsorted(starts, offsets)
    )


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts without nulls, end to end, and the texts' offsets in them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The stretches of ``data`` between neighbouring byte offsets, as binary values."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(
    values: np.ndarray | pa.Array, owners: np.ndarray, rows: int
) -> pa.ListArray:
    """One list per row, of the values that it owns. ``owners`` must ascend."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(owners, minlength=rows)), values
    )


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words between ASCII white space, with A-Z in lower case, and each text's word count."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = lists.flatten()
    is_word = pc.greater(pc.binary_length(words), 0)
    owners = pc.list_parent_indices(lists).filter(is_word).to_numpy()
    return words.filter(is_word).dictionary_encode(), np.bincount(
        owners, minlength=len(texts)
    )
