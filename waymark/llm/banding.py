"""Cluster similar texts from LSH band collisions without generating all pairs within large buckets.

1. Exact duplicates inherit the component of their first occurrence and skip the remaining steps.
2. Small buckets generate all pairs. In a large bucket, each member is compared only with the leader (minimum id).
3. A large bucket is resolved if its non-leader members are now in one component, as near-duplicates of one text are.
   Members of unresolved buckets, which share a passage but not their whole text, go through an exact search
   for edges between different components (`prefix_filter`).

The resulting components are therefore the same as if every colliding pair had been verified.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.llm.arrays import GOLDEN_GAMMA, to_list_array, mix64
from waymark.llm.joins import (
    get_non_leader_rows,
    filter_duplicate_keys,
    bloom_filter_join,
)
from waymark.llm.prefix_filter import pairs_across_components
from waymark.llm.shingles import Similarity
from waymark.operators.components import connected_components
from waymark.operators.joins import skew_join
from waymark.runtime import stored

MAX_SMALL_BUCKET_SIZE = 8


@dataclass(frozen=True)
class LshBanding:
    """Splits a signature into `bands` bands of `rows` values. Two signatures collide if any band matches in full."""

    bands: int
    rows: int

    @classmethod
    def tuned(
        cls, threshold: float, num_hashes: int, max_miss_prob: float
    ) -> LshBanding:
        """Choose the longest bands within `num_hashes` whose miss rate at `threshold` is at most `max_miss_prob`."""
        for rows in range(num_hashes, 0, -1):
            band_prob = threshold**rows
            if (1 - band_prob) ** (num_hashes // rows) <= max_miss_prob:
                return cls(
                    (
                        math.ceil(math.log(max_miss_prob) / math.log1p(-band_prob))
                        if band_prob < 1
                        else 1
                    ),
                    rows,
                )
        raise ValueError(
            f"{num_hashes} values are too few to find pairs with a similarity of {threshold}"
        )

    def buckets(self, signatures: np.ndarray) -> pa.Array:
        """Return the list of band hashes for each signature."""
        values = signatures[:, : self.bands * self.rows].reshape(
            len(signatures), self.rows, self.bands
        )
        hashes = np.arange(1, self.bands + 1, dtype=np.uint64) * GOLDEN_GAMMA
        for row in range(self.rows):
            hashes = mix64(hashes + values[:, row])
        return to_list_array(
            hashes.ravel().view(np.int64), np.full(len(signatures), self.bands)
        )


def _small_bucket_pairs(members: DataFrame) -> DataFrame:
    groups = (
        members.groupBy("bucket")
        .agg(F.expr("sort_array(collect_list(id)) AS ids"))
        .select("ids")
        .distinct()
    )
    return groups.selectExpr("ids", "posexplode(ids) AS (i, b)").selectExpr(
        "explode(slice(ids, 1, i)) AS a", "b"
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    # Join on the bucket leader (`a`) last: by then its skewed partitions are large enough for Spark to split them.
    for side in ("b", "a"):
        pairs = skew_join(
            pairs,
            texts.select("id", "text").toDF(side, f"text_{side}"),
            [side],
            "inner",
        )
    return pairs.filter(similarity.holds("text_a", "text_b")).select("a", "b")


def _with_component(df: DataFrame, labels: DataFrame, id_col: str = "id") -> DataFrame:
    return skew_join(df, labels.toDF(id_col, "component"), [id_col]).withColumn(
        "component", F.coalesce("component", id_col)
    )


def _find_unresolved_members(large_buckets: DataFrame, labels: DataFrame) -> DataFrame:
    """Return `id` and `component` for the non-leader members of buckets where those members span several components."""
    labelled = _with_component(large_buckets.select("bucket", "id"), labels)
    mixed_buckets = (
        labelled.groupBy("bucket")
        .agg(F.expr("min(component) != max(component) AS mixed"))
        .filter("mixed")
    )
    return (
        skew_join(labelled, mixed_buckets, ["bucket"], "left_semi")
        .select("id", "component")
        .distinct()
    )


def find_similar_components(
    items: DataFrame,
    load_texts: Callable[[DataFrame], DataFrame],
    similarity: Similarity,
    prefilter: Callable[[DataFrame], DataFrame] = lambda pairs: pairs,
) -> DataFrame:
    """Map each `id` to the minimum id in its `component` of similar texts, omitting the minimum ids themselves.

    `items` is a materialized DataFrame of `id`, `digest` (equal only for exact duplicates) and `buckets`.
    `load_texts` maps distinct ids to (id, text) and is called once. `prefilter` may drop candidate pairs (a, b)
    that cannot be similar before their texts are loaded.
    """
    duplicates = stored(
        get_non_leader_rows(items.select("id", "digest"), "digest", "id").select(
            "id", "leader"
        )
    )
    unique_items = bloom_filter_join(
        items.select("id", "buckets"), duplicates, "id", "left_anti"
    )
    members = filter_duplicate_keys(
        unique_items.selectExpr("id", "explode(buckets) AS bucket"), "bucket"
    )
    is_small = F.col("size") <= MAX_SMALL_BUCKET_SIZE
    large_buckets = stored(
        get_non_leader_rows(members.filter(~is_small), "bucket", "id")
    )
    pairs = _small_bucket_pairs(members.filter(is_small)).union(
        large_buckets.select("leader", "id")
    )
    pairs = stored(prefilter(pairs.distinct()))
    texts = stored(
        load_texts(
            pairs.selectExpr("explode(array(a, b)) AS id")
            .union(large_buckets.select("id"))
            .distinct()
        )
    )
    labels = connected_components(_verify_pairs(pairs, texts, similarity))

    unresolved = stored(
        texts.join(_find_unresolved_members(large_buckets, labels), "id")
    )
    if unresolved.count():
        pairs = prefilter(pairs_across_components(unresolved, similarity))
        labels = connected_components(
            labels.union(_verify_pairs(pairs, unresolved, similarity))
        )
    non_root_labels = labels.filter("node != component").toDF("id", "component")
    return non_root_labels.union(
        _with_component(duplicates, labels, "leader").select("id", "component")
    )
