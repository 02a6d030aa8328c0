"""Near-duplicate document detection using SetSketch and LSH banding.

A single pass sketches each text into 256 registers. Documents that share a band of register values become candidate
pairs, a joint likelihood test over all registers prunes unlikely pairs, and the rest are verified against their full
shingle sets. Only the texts of those candidates are shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.llm.arrays import map_slices
from waymark.llm.banding import LshBanding, find_similar_components
from waymark.llm.corpus import drop_documents, get_valid_texts, to_valid_utf8
from waymark.llm.joins import bloom_filter_join
from waymark.llm.setsketch import (
    REGISTER_DTYPE,
    NUM_REGISTERS,
    JointLikelihood,
    sketch_sets,
)
from waymark.llm.shingles import Similarity
from waymark.operators.joins import skew_join
from waymark.runtime import stored, stores_only_result

FALSE_NEGATIVE_RATE = 1e-6
"""Probability that LSH banding, or the likelihood test, misses a pair exactly at the similarity threshold."""

_BATCH_BYTES = 2**20


def sketch_documents(
    texts_df: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Sketch each (id, text) row into `id`, the text's `digest`, `n_shingles`, `registers` and LSH `buckets`."""
    banding = LshBanding.tuned(similarity.threshold, NUM_REGISTERS, FALSE_NEGATIVE_RATE)

    def sketch_slice(text_slice: pa.Array) -> pa.Array:
        shingles, sizes = similarity.hashed_sets(text_slice)
        registers = sketch_sets(shingles, sizes)
        columns = [
            pa.array(sizes),
            pa.array(map(bytes, registers), pa.binary()),
            banding.buckets(registers),
        ]
        return pa.StructArray.from_arrays(
            columns, ["n_shingles", "registers", "buckets"]
        )

    @F.arrow_udf("n_shingles long, registers binary, buckets array<long>")
    def sketch(batch: pa.Array) -> pa.Array:
        return map_slices(sketch_slice, batch, _BATCH_BYTES)

    sketches_df = texts_df.select(
        "id", F.expr("unhex(sha2(text, 256)) AS digest"), sketch("text").alias("sketch")
    )
    return sketches_df.select("id", "digest", "sketch.*")


def _may_be_similar(threshold: float) -> Column:
    """Build a predicate that applies the likelihood test to the `sketch_a` and `sketch_b` struct columns."""

    @F.arrow_udf("boolean")
    def may_reach_threshold(left: pa.Array, right: pa.Array) -> pa.Array:
        sides = left, right
        registers = [
            np.frombuffer(b"".join(side.field("registers").to_pylist()), REGISTER_DTYPE)
            for side in sides
        ]
        sizes = [side.field("n_shingles").to_numpy() for side in sides]
        likelihood = JointLikelihood(
            *(values.reshape(-1, NUM_REGISTERS) for values in registers), *sizes
        )
        return pa.array(likelihood.may_reach(threshold, FALSE_NEGATIVE_RATE))

    return may_reach_threshold("sketch_a", "sketch_b")


@stores_only_result
def near_duplicate_groups(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Cluster similar documents into connected components, returning `n_shingles`, `component_id` and `kept` for each.

    `component_id` is the minimum id in the component. Null texts and texts with no words have no shingles and match
    nothing, not even each other. The threshold is inclusive. Rows are deduplicated by id, rows with a null id are
    dropped, other columns are ignored, and empty input returns no rows.
    """
    texts_df = get_valid_texts(docs).select(
        F.col("doc_id").alias("id"), to_valid_utf8("text").alias("text")
    )
    sketches_df = stored(sketch_documents(texts_df, similarity))

    def filter_candidates(pairs_df: DataFrame) -> DataFrame:
        lookup_df = sketches_df.select("id", F.struct("n_shingles", "registers"))
        for side in ("b", "a"):
            pairs_df = skew_join(
                pairs_df, lookup_df.toDF(side, f"sketch_{side}"), [side], "inner"
            )
        return pairs_df.filter(_may_be_similar(similarity.threshold)).select("a", "b")

    def fetch_texts(ids_df: DataFrame) -> DataFrame:
        return bloom_filter_join(texts_df, stored(ids_df), "id")

    components_df = find_similar_components(
        sketches_df.filter("n_shingles > 0"), fetch_texts, similarity, filter_candidates
    )
    return sketches_df.join(components_df, "id", "left").selectExpr(
        "id AS doc_id",
        "n_shingles",
        "coalesce(component, id) AS component_id",
        "component IS NULL AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Drop near duplicates, keeping the document with the minimum id in each group."""
    return drop_documents(
        docs, near_duplicate_groups(docs, similarity).filter("NOT kept")
    )
