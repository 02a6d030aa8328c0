"""Exact similarity join by prefix filtering, for texts that LSH banding cannot separate.

With shingles ordered by ascending frequency, two similar texts must share a shingle in their prefixes (Xiao et al.,
WWW 2008). A passage shared by many texts is frequent, so it only becomes a join key if it makes up most of a text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waymark.llm.arrays import to_list_array, map_slices, parent_indices
from waymark.llm.shingles import Similarity
from waymark.operators.joins import skew_join, tiled_join
from waymark.runtime import stored, stores_only_result

_PARITY_BITMAP_WORDS = 16
_BATCH_BYTES = 2**20


def _build_shingle_sets(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Replace `text` with its `shingles`, their count as `size`, and a `parity` bitmap where each flips one bit.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference.
    """

    def shingle_slice(chunk: pa.Array) -> pa.Array:
        shingles, sizes = similarity.hashed_sets(chunk)
        num_bits = 64 * _PARITY_BITMAP_WORDS
        flip_counts = np.bincount(
            parent_indices(sizes) * num_bits + (shingles % num_bits).astype(np.int64),
            minlength=len(chunk) * num_bits,
        )
        parity = to_list_array(
            np.packbits(flip_counts & 1).view(np.int64),
            np.full(len(chunk), _PARITY_BITMAP_WORDS),
        )
        columns = [
            to_list_array(shingles.view(np.int64), sizes),
            pa.array(sizes),
            parity,
        ]
        return pa.StructArray.from_arrays(columns, ["shingles", "size", "parity"])

    @F.arrow_udf("shingles array<long>, size long, parity array<long>")
    def shingle_batch(batch: pa.Array) -> pa.Array:
        return map_slices(shingle_slice, batch, _BATCH_BYTES)

    return stored(
        texts.withColumn("set", shingle_batch("text")).select(
            "id", "component", "set.*"
        )
    )


def _extract_prefix_shingles(
    shingle_sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return each text's prefix: the shingles that could be the rarest one it shares with a similar text.

    `overlap` is the upper bound on shared shingles in that case. `major` flags the component in which the shingle
    is most frequent. Shingles that occur in only one component are dropped.
    """
    occurrences = shingle_sets.selectExpr("id", "explode(shingles) AS shingle")
    frequency_window = Window.partitionBy("id").orderBy(F.desc("count"), "shingle")
    ranked = skew_join(
        occurrences,
        occurrences.groupBy("shingle").count().filter("count > 1"),
        ["shingle"],
        "inner",
    ).select(
        "id",
        "shingle",
        F.row_number().over(frequency_window).cast("long").alias("overlap"),
    )
    in_prefix = similarity.enough(F.col("overlap"), F.col("size") + F.col("overlap"))
    prefixes = stored(
        ranked.join(shingle_sets.drop("shingles"), "id").filter(in_prefix)
    )
    by_shingle = prefixes.groupBy("shingle", "component").count().groupBy("shingle")
    major_components = by_shingle.agg(
        F.expr("max(struct(count, component)).component AS major"),
        F.count("*").alias("components"),
    )
    shared_prefixes = skew_join(
        prefixes,
        major_components.filter("components > 1").drop("components"),
        ["shingle"],
        "inner",
    )
    return stored(
        shared_prefixes.withColumn("major", F.col("major") == F.col("component"))
    )


@stores_only_result
def pairs_across_components(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Given (id, text, component), return candidate pairs (a, b) covering all similar texts in different components.

    The smaller text of a pair could also match a text of its own size at that shingle, so only such rows are indexed.
    Members of a shingle's major component are never joined with each other, however large that component is.
    """
    prefixes = _extract_prefix_shingles(
        _build_shingle_sets(texts, similarity), similarity
    )
    payload = F.struct("id", "component", "size", "overlap", "parity")
    index_side = prefixes.filter(similarity.enough(F.col("overlap"), 2 * F.col("size")))
    index_side = index_side.select("shingle", "major", payload.alias("x"))
    probe_flags = F.expr(
        "explode(IF(major, array(false), array(false, true))) AS major"
    )
    probe_side = prefixes.select("shingle", probe_flags, payload.alias("y"))
    total_size = F.expr("x.size + y.size")
    hamming_distance = sum(
        F.expr(f"bit_count(x.parity[{i}] ^ y.parity[{i}])")
        for i in range(_PARITY_BITMAP_WORDS)
    )
    is_candidate = (
        F.expr("x.component != y.component")
        & similarity.enough(F.least("x.overlap", "y.overlap"), total_size)
        & similarity.enough(total_size - hamming_distance, 2 * total_size)
    )
    pairs = tiled_join(
        probe_side, index_side, ["shingle", "major"], "x.id", is_candidate
    )
    return pairs.selectExpr(
        "least(x.id, y.id) AS a", "greatest(x.id, y.id) AS b"
    ).distinct()
