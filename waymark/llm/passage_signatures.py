"""Single-pass computation of the paragraph and sliding-window signatures used to detect duplicate passages."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.llm.arrays import (
    to_list_array,
    row_offsets,
    map_slices,
    mix64,
    parent_indices,
    concat_ranges,
)
from waymark.llm.banding import LshBanding
from waymark.llm.shingles import Similarity, rolling_hashes, word_hashes

NUM_MINHASHES = 96
FALSE_NEGATIVE_RATE = 1e-5
"""Probability that LSH banding misses a pair of paragraphs exactly at the similarity threshold."""

_BATCH_BYTES = 2**20
_SIGNATURE_SCHEMA = """
    paragraphs array<struct<start: long, stop: long, digest: binary, buckets: array<long>>>,
    stretches array<struct<start: long, stop: long, anchor: long, digest: long>>
"""


def compute_minhashes(
    elements: np.ndarray, sizes: np.ndarray, num_permutations: int
) -> np.ndarray:
    """Compute a MinHash signature of `num_permutations` values for each non-empty set of 64-bit hashes."""
    hashes32 = elements.astype(np.uint32)
    starts = row_offsets(sizes)[:-1]
    multipliers = (
        mix64(np.arange(1, num_permutations + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    return np.stack(
        [
            np.minimum.reduceat(hashes32 * multiplier, starts)
            for multiplier in multipliers
        ],
        axis=1,
    )


def sliding_window_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in the window of `width` hashes starting at each position.

    Only the upper 32 bits are compared, and ties resolve to the first index.
    """
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while step := min(covered, width - covered):
        minima[:-step] = np.minimum(minima[:-step], minima[step:])
        covered += step
    return minima.astype(np.uint32).astype(np.int64)


def _group_spans_by_text(
    text_sizes: np.ndarray, starts: np.ndarray, sizes: np.ndarray, **fields
) -> pa.Array:
    """Group word spans into one list per text, with offsets relative to that text's first word."""
    offsets = row_offsets(text_sizes)
    text_indices = np.searchsorted(offsets, starts, side="right") - 1
    spans = pa.record_batch(
        {
            "start": starts - offsets[text_indices],
            "stop": starts - offsets[text_indices] + sizes,
            **fields,
        }
    )
    return to_list_array(
        spans.to_struct_array(), np.bincount(text_indices, minlength=len(text_sizes))
    )


def _paragraph_spans(
    text_sizes: np.ndarray, line_sizes: np.ndarray, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and word count of each line, or run of shorter lines, with at least `min_words` words."""
    offsets = row_offsets(line_sizes)
    is_boundary = (line_sizes == 0) | (line_sizes >= min_words)
    breaks = np.unique(
        np.concatenate(
            [
                row_offsets(text_sizes),
                offsets[:-1][is_boundary],
                offsets[1:][is_boundary],
            ]
        )
    )
    sizes = np.diff(breaks)
    return breaks[:-1][sizes >= min_words], sizes[sizes >= min_words]


def _paragraph_signatures(
    words: np.ndarray,
    text_sizes: np.ndarray,
    line_sizes: np.ndarray,
    similarity: Similarity,
    min_words: int,
) -> pa.Array:
    banding = LshBanding.tuned(similarity.threshold, NUM_MINHASHES, FALSE_NEGATIVE_RATE)
    starts, sizes = _paragraph_spans(text_sizes, line_sizes, min_words)
    shingles = rolling_hashes(words, similarity.width)[
        concat_ranges(starts, sizes - similarity.width + 1)
    ]
    signatures = compute_minhashes(
        shingles, sizes - similarity.width + 1, banding.bands * banding.rows
    )
    digests = [
        xxhash.xxh3_128_digest(words[start : start + size])
        for start, size in zip(starts, sizes)
    ]
    return _group_spans_by_text(
        text_sizes,
        starts,
        sizes,
        digest=pa.array(digests, pa.binary()),
        buckets=banding.buckets(signatures),
    )


def _anchored_span_signatures(
    words: np.ndarray, text_sizes: np.ndarray, min_words: int
) -> pa.Array:
    window_counts = np.maximum(text_sizes - min_words + 1, 0)
    ngram_words = min_words // 2 + 1
    windows = concat_ranges(row_offsets(text_sizes)[:-1], window_counts)
    ngrams = rolling_hashes(words, ngram_words)
    anchors = sliding_window_argmin(ngrams, min_words - ngram_words + 1)[windows]
    span_starts = np.flatnonzero(np.diff(anchors, prepend=-1))
    digests = np.add.reduceat(
        rolling_hashes(words, min_words)[windows], span_starts
    ).view(np.int64)
    # Periodic text yields consecutive identical spans. Extend the second occurrence to the end of the last one.
    is_repeat = np.zeros(len(span_starts), bool)
    is_repeat[1:] = (digests[1:] == digests[:-1]) & (
        np.diff(parent_indices(window_counts)[span_starts]) == 0
    )
    span_starts, digests = (
        values[~(is_repeat & np.roll(is_repeat, 1))]
        for values in (span_starts, digests)
    )
    sizes = np.diff(span_starts, append=len(windows)) + min_words - 1
    return _group_spans_by_text(
        text_sizes,
        windows[span_starts],
        sizes,
        anchor=ngrams[anchors[span_starts]].view(np.int64),
        digest=digests,
    )


def compute_passage_signatures(
    texts_df: DataFrame, similarity: Similarity, min_words: int
) -> DataFrame:
    """Compute two arrays of word spans per document, each span running from `start` to `stop` (exclusive):

    - `paragraphs`: each line of at least `min_words` words, and each run of shorter lines that reaches that total
      before a blank or long line ends it, with its MinHash LSH buckets.
    - `stretches`: each window of `min_words` words has a single MinHash over long shingles, its `anchor`. About a
      dozen consecutive windows share an anchor and are merged into one span with a combined `digest`.
    """

    def compute_slice_signatures(text_slice: pa.Array) -> pa.Array:
        lines = pc.split_pattern(text_slice, "\n")
        words, line_sizes = word_hashes(lines.flatten())
        text_sizes = np.diff(
            row_offsets(line_sizes)[row_offsets(lines.value_lengths().to_numpy())]
        )
        paragraphs = _paragraph_signatures(
            words, text_sizes, line_sizes, similarity, min_words
        )
        anchored_spans = _anchored_span_signatures(words, text_sizes, min_words)
        return pa.StructArray.from_arrays(
            [paragraphs, anchored_spans], ["paragraphs", "stretches"]
        )

    @F.arrow_udf(_SIGNATURE_SCHEMA)
    def compute_signatures(batch: pa.Array) -> pa.Array:
        return map_slices(compute_slice_signatures, batch, _BATCH_BYTES)

    return texts_df.select(
        "doc_id", compute_signatures("text").alias("signatures")
    ).select("doc_id", "signatures.*")
