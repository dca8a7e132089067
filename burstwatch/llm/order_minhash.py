"""Order MinHash fingerprints for approximating the edit similarity of texts.

Standard MinHash treats a text as a set, so it can't detect reordered or repeated paragraphs. Order
MinHash numbers the occurrences of each k-mer and preserves the relative order of the selected
k-mers (Marçais, DeBlasio, Pandey and Kingsford, "Locality-sensitive hashing for the edit
distance").
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit, size, substring

from burstwatch.llm.arrays import splitmix64, rolling_hashes, run_start_mask
from burstwatch.llm.documents import whole_text

_SLOT_DTYPE = np.dtype("<u4")
# Sort keys pack a hash into the upper 32 bits and a text position into the lower 32 bits.
_HASH = 0xFFFFFFFF00000000
_POSITION = 0x00000000FFFFFFFF
_CODE_POINT_LIMIT = 0x110000


@dataclass(frozen=True)
class OrderMinHash:
    """Computes text fingerprints, which are only comparable if built with the same settings.

    Attributes:
        kmer_length: Number of code points per k-mer. Texts are padded at both ends, so short texts
            still produce k-mers.
        tuple_length: Number of k-mers selected per slot. A value of 1 ignores k-mer order.
        slots: Number of hashed tuples per fingerprint, at four bytes each.
        seed: Random seed for the permutations.
    """

    kmer_length: int = 5
    tuple_length: int = 2
    slots: int = 64
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.kmer_length < 2
            or min(self.tuple_length, self.slots) < 1
            or self.seed < 0
        ):
            raise ValueError(f"{self} has a setting that is too small")

    def fingerprint(self, df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
        """Add binary fingerprint columns, given a mapping of ``{output column: text column}``.

        Identical texts get identical fingerprints, and nulls are treated as empty strings. Existing
        columns with the same names are overwritten. Does not trigger a shuffle.
        """

        def compute_signatures(*texts: pa.Array) -> pa.Array:
            # Cache signatures so text repeated across columns or adjacent rows is hashed only once.
            get_signature = lru_cache(2 * len(texts))(self._signature)
            signatures = (
                tuple(get_signature(text.as_py()) for text in row)
                for row in zip(*texts)
            )
            return pa.array(signatures, pa.struct(dict.fromkeys(fields, pa.binary())))

        fields = [f"signature_{i}" for i in range(len(columns))]
        schema = ", ".join(f"{field} binary" for field in fields)
        signatures = arrow_udf(compute_signatures, schema)(
            *map(whole_text, columns.values())
        )
        return df.withColumns(
            {column: signatures[field] for column, field in zip(columns, fields)}
        )

    def likeness(self, left_col: str, right_col: str) -> Column:
        """Return the fraction of slots that match between two fingerprint columns, from 0 to 1."""
        slot_starts = lit(
            list(range(1, self.slots * _SLOT_DTYPE.itemsize, _SLOT_DTYPE.itemsize))
        )

        def slot_matches(start: Column) -> Column:
            return substring(left_col, start, _SLOT_DTYPE.itemsize) == substring(
                right_col, start, _SLOT_DTYPE.itemsize
            )

        return size(F.filter(slot_starts, slot_matches)) / self.slots

    def _signature(self, text: str) -> bytes:
        """Compute the Order MinHash signature of a text.

        Each slot reads a shared hash ring from its own offset, so one sort serves all slots.
        """
        padding = np.full(self.kmer_length - 1, _CODE_POINT_LIMIT, dtype=np.uint64)
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        kmers = (
            rolling_hashes(np.hstack([padding, code_points, padding]), self.kmer_length)
            & _HASH
        )
        positions = np.arange(len(kmers), dtype=np.uint64)

        sorted_keys = np.sort(kmers | positions)
        kmers = sorted_keys & _HASH
        occurrences = positions - np.maximum.accumulate(
            positions * run_start_mask(kmers)
        )
        occurrence_hashes = splitmix64(
            (kmers | occurrences) ^ splitmix64(np.array([self.seed], dtype=np.uint64))
        )
        hash_ring = np.sort(occurrence_hashes & _HASH | sorted_keys & _POSITION)

        slot_starts = (
            np.arange(self.slots, dtype=np.uint64) * (2**32 // self.slots) << 32
        )
        indices = np.searchsorted(hash_ring, slot_starts)[:, None] + np.arange(
            self.tuple_length
        )
        selected = hash_ring[indices % len(hash_ring)]
        in_text_order = np.take_along_axis(
            selected, np.argsort(selected & _POSITION), axis=1
        )
        return (
            rolling_hashes(in_text_order >> 32, self.tuple_length)
            .astype(_SLOT_DTYPE)
            .tobytes()
        )
