"""Language identification using hyperdimensional text profiles.

Each letter is assigned a random vector of +1 and -1 values. An n-gram is encoded by rotating each
letter's vector by its position and binding the results with element-wise multiplication. A text's
profile is the sum of its n-gram vectors, and a language's prototype is the sum of its text profiles
(Joshi, Halseth and Kanerva, "Language geometry using random indexing"). N-grams are deduplicated
within each text so that a repeated word can't dominate the profile.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from burstwatch.llm.arrays import Batches, distinct, splitmix64, portions
from burstwatch.llm.documents import whole_text
from burstwatch.llm.totals import tree_aggregate_counts

UNDETERMINED = "und"
MAX_LANGUAGES = 2000
_LETTER_BITS = 21
_CHUNK_BYTES = 4 * 2**20
# The maximum number of bits that can be summed in one byte without overflow.
_VECTOR_BATCH_SIZE = 255


@dataclass(frozen=True)
class ProfileSpace:
    """Encodes letters and n-grams as bit-packed vectors, using XOR for binding.

    Attributes:
        dimensions: Vector length. Must be a multiple of 64.
        ngram: Number of characters per n-gram, up to 3. Runs of non-letters collapse to one space.
    """

    dimensions: int = 2048
    ngram: int = 3

    def __post_init__(self) -> None:
        if not 1 <= self.ngram <= 3 or self.dimensions < 256 or self.dimensions % 64:
            raise ValueError(
                "use 1 to 3 letters, and 256 or more dimensions in steps of 64"
            )

    def ngrams(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct n-grams, packing each n-gram's code points into an integer."""
        for text in texts:
            normalized = unicodedata.normalize("NFC", f" {text.as_py()} ").lower()
            letters = _build_letter_table().take(
                np.frombuffer(normalized.encode("utf-32-le"), "<u4")
            )
            letters = letters[np.append(True, letters[1:] | letters[:-1] > 0)].astype(
                np.uint64
            )
            ngram_count = max(len(letters) - self.ngram + 1, 0)
            packed_ngrams = sum(
                letters[position : position + ngram_count] << position * _LETTER_BITS
                for position in range(self.ngram)
            )
            yield distinct(packed_ngrams[packed_ngrams > 0])

    def bundle(
        self, ngrams: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the sum of the n-gram vectors, optionally weighted by ``weights``."""
        shifts = np.arange(self.ngram, dtype=np.uint64)[:, None] * _LETTER_BITS
        letters = ngrams >> shifts & 2**_LETTER_BITS - 1
        alphabet = distinct(letters)
        vectors = splitmix64(
            splitmix64(alphabet)[:, None]
            + np.arange(self.dimensions // 64, dtype=np.uint64)
        )
        rotated = [np.roll(vectors, position, axis=1) for position in range(self.ngram)]
        letters = np.searchsorted(alphabet, letters)

        bit_counts = np.zeros(self.dimensions)
        for start in range(0, len(ngrams), _VECTOR_BATCH_SIZE):
            batch_slice = slice(start, start + _VECTOR_BATCH_SIZE)
            ngram_vectors = rotated[0][letters[0, batch_slice]]
            for position in range(1, self.ngram):
                ngram_vectors ^= rotated[position][letters[position, batch_slice]]
            bits = np.unpackbits(ngram_vectors.view(np.uint8)).reshape(
                -1, self.dimensions
            )
            if weights is None:
                bit_counts += bits.view(np.uint64).sum(axis=0).view(np.uint8)
            else:
                bit_counts += weights[batch_slice].astype(np.float32) @ bits
        return (len(ngrams) if weights is None else weights.sum()) - 2 * bit_counts


@dataclass(frozen=True, eq=False)
class LanguageProfiles:
    """A language classifier with one unit-length prototype per language, in alphabetical order."""

    space: ProfileSpace
    languages: tuple[str, ...]
    prototypes: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, space: ProfileSpace = ProfileSpace()
    ) -> LanguageProfiles:
        """Train on the ``text`` of all rows with a non-null ``lang``, without deduplicating rows.

        Languages whose texts contain no letters are skipped. Raises ``ValueError`` if there are
        more than ``MAX_LANGUAGES`` distinct languages.
        """
        labeled_docs = docs.where(col("lang").isNotNull())
        labeled_docs = labeled_docs.select(
            col("lang").cast("string"), whole_text().alias("text")
        )
        language_rows = labeled_docs.select("lang").distinct().take(MAX_LANGUAGES + 1)
        if len(language_rows) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
        languages = sorted(row.lang for row in language_rows)

        def accumulate_profiles(sums: np.ndarray, batches: Batches) -> None:
            for chunk in portions(batches, "text", _CHUNK_BYTES):
                for language in chunk["lang"].unique():
                    texts = chunk["text"].filter(pc.equal(chunk["lang"], language))
                    # Summing profiles is equivalent to a count-weighted sum of n-gram vectors.
                    ngrams = np.concatenate(list(space.ngrams(texts)))
                    ngrams_and_counts = np.unique(ngrams, return_counts=True)
                    sums[languages.index(language.as_py())] += space.bundle(
                        *ngrams_and_counts
                    )

        sums = tree_aggregate_counts(
            labeled_docs, accumulate_profiles, (len(languages), space.dimensions)
        )
        norms = np.linalg.norm(sums, axis=1)
        fitted_languages = tuple(
            language for language, norm in zip(languages, norms) if norm
        )
        return cls(space, fitted_languages, sums[norms > 0] / norms[norms > 0, None])

    def identify(self, text_col: str = "text") -> Column:
        """Predict the language of a text column, returning a struct of ``lang_pred`` and ``score``.

        The score is the cosine similarity to the nearest prototype, floored at 0. Ties are broken
        alphabetically. Null texts and texts without letters get ``und`` and 0, as do all texts if
        no languages were fitted.
        """

        def predict(texts: pa.Array) -> pa.Array:
            result_type = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
            return pa.array(map(self._nearest, self.space.ngrams(texts)), result_type)

        return arrow_udf(predict, "lang_pred string, score double")(
            whole_text(text_col)
        )

    def _nearest(self, ngrams: np.ndarray) -> tuple[str, float]:
        if not len(ngrams) or not self.languages:
            return UNDETERMINED, 0.0
        profile = self.space.bundle(ngrams)
        similarities = (self.prototypes @ profile / np.linalg.norm(profile)).round(12)
        return self.languages[similarities.argmax()], max(
            float(similarities.max()), 0.0
        )


@cache
def _build_letter_table() -> np.ndarray:
    """Build a lookup table that maps letter code points to themselves and all others to 0."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    return code_points * np.char.isalpha(code_points.view("<U1"))
