"""Word shingling for batches of texts: hashed shingles for candidate search and raw shingles for verification.

Texts are ASCII-lowercased and split on ASCII whitespace. A text shorter than the shingle width yields a single
shingle, and a text with no words yields none.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from waymark.llm.arrays import (
    GOLDEN_GAMMA,
    row_offsets,
    mix64,
    parent_indices,
    concat_ranges,
)

_GOLDEN_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all words as a flat array, and the word count of each text."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten().cast(pa.binary()).dictionary_encode()
    distinct_words = words.dictionary
    indices = words.indices.to_numpy()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_words.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    non_empty = (pc.binary_length(distinct_words).to_numpy() > 0)[indices]
    return hashes[indices[non_empty]], np.diff(
        row_offsets(non_empty)[row_offsets(word_lists.value_lengths().to_numpy())]
    )


def rolling_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash the window of `width` words starting at each position, zero-padding past the end.

    The polynomial hash is computed as a difference of suffix sums, so the cost per position is independent of `width`.
    """
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    suffix_sums = np.cumsum(
        (padded * np.cumprod(np.full(len(padded), GOLDEN_GAMMA)))[::-1]
    )[::-1]
    return mix64(
        (suffix_sums[:-width] - suffix_sums[width:])
        * np.cumprod(np.full(len(words), _GOLDEN_INVERSE))
    )


@dataclass(frozen=True)
class Similarity:
    """Two texts are similar if their sets of `width`-word shingles have a Jaccard index of at least `threshold`."""

    threshold: float = 0.8
    width: int = 5

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.width < 1:
            raise ValueError(
                "A similarity needs a threshold above 0 and up to 1, and shingles of at least one word"
            )

    def enough(self, overlap, total_size):
        """Check whether two sets meet the threshold, given their intersection size and the sum of their sizes.

        Both arguments may be integers or columns. The comparison uses integer arithmetic to avoid rounding.
        """
        numerator, denominator = (
            Fraction(str(self.threshold)).limit_denominator().as_integer_ratio()
        )
        return overlap * (numerator + denominator) >= total_size * numerator

    def hashed_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes as one flat array, and the number of hashes per text."""
        words, word_counts = word_hashes(texts)
        offsets = row_offsets(word_counts + self.width)
        padded = np.zeros(offsets[-1], np.uint64)
        padded[concat_ranges(offsets[:-1], word_counts)] = words
        sizes = np.maximum(word_counts - self.width + 1, np.minimum(word_counts, 1))
        shingles = rolling_hashes(padded, self.width)[
            concat_ranges(offsets[:-1], sizes)
        ]
        text_indices = parent_indices(sizes)
        for start, stop in pairwise(row_offsets(sizes)):
            shingles[start:stop].sort()
        is_first = np.ones(len(shingles), bool)
        is_first[1:] = (shingles[1:] != shingles[:-1]) | (
            text_indices[1:] != text_indices[:-1]
        )
        return shingles[is_first], np.bincount(
            text_indices[is_first], minlength=len(texts)
        )

    def _whole_set(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(*(words[offset:] for offset in range(min(self.width, len(words)))))
        )

    def holds(self, left: str, right: str) -> Column:
        """Check whether two text columns are similar, comparing raw shingles rather than hashes."""

        @F.arrow_udf("boolean")
        def is_similar(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
            pairs = (
                (self._whole_set(a.as_py()), self._whole_set(b.as_py()))
                for a, b in zip(left_texts, right_texts)
            )
            return pa.array(
                [
                    bool(a) and self.enough(len(a & b), len(a) + len(b))
                    for a, b in pairs
                ],
                pa.bool_(),
            )

        return is_similar(F.col(left).cast("binary"), F.col(right).cast("binary"))
