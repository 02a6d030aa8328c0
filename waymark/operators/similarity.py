"""Top-k Jaccard similarity search over the item sets within each group.

Identical sets are deduplicated first. A group's sets are then sorted several times, each time under a different
random permutation of the items, so that similar sets tend to be adjacent, and each set is compared with the others
in its block of the sorted list. This gives most sets good matches at a fixed cost. An exact search, using prefix
filtering on combinations of each set's rarest items, then adds every match that a set still lacks or that beats its
k-th best. Blocking therefore affects only how much is left to search, and how ties in similarity are broken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.operators.columns import with_columns_no_pushdown
from waymark.operators.dedup import top_n_per_key
from waymark.operators.joins import skew_join, tiled_join, union_all
from waymark.operators.ordering import add_row_number
from waymark.runtime import checkpoint

BLOCK_SIZE = 64
NUM_ORDERINGS = 16
KEY_ITEMS = 3

_SET_COLUMNS = ("set_id", "items", "ids")
_BLOCK_KEYS = ("group", "ordering", "block")
# Distinct similarities differ by more than `_STEP`, and floating-point errors are far below `_SLACK`.
_STEP, _SLACK = "1e-9", "1e-10"


def _assign_sorted_blocks(
    sets: DataFrame, block_size: int, orderings: int
) -> DataFrame:
    permuted = sets.selectExpr(
        "*", f"explode(sequence(1, {orderings})) AS ordering"
    ).withColumn(
        "sort_key", F.expr("sort_array(transform(items, item -> hash(ordering, item)))")
    )
    numbered = add_row_number(
        permuted, ["sort_key", "set_id"], "place", keys=["group", "ordering"]
    )
    return numbered.selectExpr(
        "group", "ordering", *_SET_COLUMNS, f"(place - 1) DIV {block_size} AS block"
    )


def _compare_within_blocks(blocks: DataFrame, threshold: float) -> DataFrame:
    """Compare each pair of sets in a block once, and emit the pairs that meet `threshold` in both directions."""
    other_sets = blocks.selectExpr(
        *_BLOCK_KEYS, *[f"{name} AS other_{name}" for name in _SET_COLUMNS]
    )
    pairs = skew_join(
        blocks, other_sets, _BLOCK_KEYS, "inner", F.expr("set_id < other_set_id")
    )
    both_directions = "array(struct(set_id, other_ids), struct(other_set_id AS set_id, ids AS other_ids))"
    return (
        with_columns_no_pushdown(
            pairs, shared=F.expr("size(array_intersect(items, other_items))")
        )
        .withColumn(
            "similarity", F.expr("shared / (size(items) + size(other_items) - shared)")
        )
        .filter(F.col("similarity") >= threshold)
        .selectExpr(f"inline({both_directions})", "similarity")
    )


def _top_k_matches(pairs: DataFrame, k: int) -> DataFrame:
    matches = pairs.selectExpr(
        "set_id", "explode(other_ids) AS partner_id", "similarity"
    ).distinct()
    return top_n_per_key(
        matches, ["set_id"], [F.desc("similarity"), "partner_id"], k, "place"
    )


def _sort_items_by_frequency(sets: DataFrame) -> DataFrame:
    """Add each set's `size`, the items it shares within its group (`rarest`, rarest first) and their bitmap (`bits`)."""
    set_items = sets.selectExpr("group", "set_id", "explode(items) AS item")
    shared_item_counts = (
        set_items.groupBy("group", "item")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    sorted_items = skew_join(
        set_items, shared_item_counts, ["group", "item"], "inner"
    ).groupBy("set_id")
    sorted_items = sorted_items.agg(
        F.expr("sort_array(collect_list(struct(holders, item))).item AS rarest"),
        F.expr("bit_or(shiftleft(1L, int(item & 63))) AS bits"),
    )
    # Each row is about to explode into many, so set the partition count explicitly rather than by input size.
    num_partitions = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        sets.join(sorted_items, "set_id")
        .withColumn("size", F.size("items"))
        .repartition(num_partitions, "group", "set_id")
    )


def _generate_prefix_keys(sets: DataFrame) -> DataFrame:
    """Emit a prefix-filter `key` for every `width` items that could be the rarest ones a set shares with a match.

    A match with similarity of at least `least` shares at least `overlap` items, so the first `width` shared items
    must leave room for the rest after them. Keys with fewer than `KEY_ITEMS` items cover small sets that match by
    sharing only those items.
    """
    keyed = (
        sets.withColumn(
            "overlap", F.expr(f"greatest(int(ceil(least * size - {_SLACK})), 1)")
        )
        .withColumn(
            "width",
            F.expr(f"explode(sequence(least(overlap, {KEY_ITEMS}), {KEY_ITEMS}))"),
        )
        .selectExpr(
            "*",
            "size(rarest) - greatest(overlap, width) AS spare",
            "0 AS skipped",
            "0L AS key",
        )
        .filter("spare >= 0")
    )
    for position in range(KEY_ITEMS):
        keyed = keyed.withColumn(
            "skipped",
            F.expr(
                f"explode(sequence(skipped, IF({position} < width, spare, skipped)))"
            ),
        )
        keyed = keyed.withColumn(
            "key",
            F.expr(
                f"IF({position} < width, xxhash64(key, rarest[{position} + skipped]), key)"
            ),
        )
    return keyed


def _find_missed_pairs(
    sets: DataFrame, initial_matches: DataFrame, k: int, threshold: float
) -> DataFrame:
    """Find all pairs that beat a set's k-th initial match, or that meet `threshold` if it has fewer than `k`.

    Keys with fewer than `KEY_ITEMS` items also encode the target set's size, so only true matches join on them.
    """
    sets = checkpoint(
        _sort_items_by_frequency(
            sets.join(initial_matches.filter(f"place = {k}"), "set_id", "left")
        )
    )
    probes = sets.withColumn(
        "least", F.expr(f"coalesce(similarity + {_STEP}, {threshold}D)")
    ).filter("least <= 1")
    max_target_size = f"greatest(int(width / least + {_SLACK}) + width - size, width)"
    probes = (
        _generate_prefix_keys(probes)
        .withColumn(
            "sought",
            F.expr(
                f"explode(IF(width < {KEY_ITEMS}, sequence(width, {max_target_size}), array(0)))"
            ),
        )
        .selectExpr(
            "group",
            "xxhash64(key, sought) AS key",
            "set_id",
            "items",
            "size",
            "bits",
            "least",
        )
    )
    targets = _generate_prefix_keys(
        sets.withColumn("least", F.lit(threshold))
    ).selectExpr(
        "group",
        f"xxhash64(key, IF(width < {KEY_ITEMS}, size, 0)) AS key",
        *[f"{name} AS other_{name}" for name in (*_SET_COLUMNS, "size", "bits")],
    )
    # A bit set in only one bitmap implies an item in only that set, which cheaply rules out most pairs.
    bitmap_filter = f"bit_count(bits ^ other_bits) * (1 + least) <= (size + other_size) * (1 - least) + {_SLACK}"
    similarity = "size(array_intersect(items, other_items)) / size(array_union(items, other_items))"
    is_missed = F.expr(
        f"IF({bitmap_filter} AND set_id != other_set_id, {similarity} >= least, false)"
    )
    pairs = tiled_join(probes, targets, ["group", "key"], "other_set_id", is_missed)
    return pairs.selectExpr("set_id", "other_ids", f"{similarity} AS similarity")


def find_most_similar_sets(
    rows: DataFrame,
    count: int,
    threshold: float,
    block_size: int = BLOCK_SIZE,
    orderings: int = NUM_ORDERINGS,
) -> DataFrame:
    """Return up to `count` matches per row, as `id`, `partner_id` and `similarity`.

    `rows` must have `id`, `group` and an array of distinct `items`. Matches are the most similar other rows in the
    same group with a similarity of at least `threshold`, which must be positive.
    """
    hashed_items = "sort_array(transform(items, item -> xxhash64(item))) AS items"
    rows = checkpoint(
        rows.filter("size(items) > 0").selectExpr("id", "group", hashed_items)
    )
    # Self-matches are removed at the end, so each set needs one extra match.
    k = count + 1
    sets = checkpoint(
        top_n_per_key(rows, ["group", "items"], ["id"], k, "place")
        .groupBy("group", "items")
        .agg(F.min("id").alias("set_id"), F.collect_list("id").alias("ids"))
    )
    identical_pairs = sets.selectExpr("set_id", "ids AS other_ids", "1D AS similarity")
    pairs = union_all(
        [
            identical_pairs,
            _compare_within_blocks(
                _assign_sorted_blocks(sets, block_size, orderings), threshold
            ),
        ]
    )
    initial_matches = checkpoint(_top_k_matches(pairs, k))
    initial_pairs = initial_matches.selectExpr(
        "set_id", "array(partner_id) AS other_ids", "similarity"
    )
    top_matches = (
        _top_k_matches(
            union_all(
                [initial_pairs, _find_missed_pairs(sets, initial_matches, k, threshold)]
            ),
            k,
        )
        .groupBy("set_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(place, partner_id, similarity))) AS partners"
            )
        )
    )
    matches_by_set = sets.join(top_matches, "set_id").select(
        "group", "items", "partners"
    )
    non_self_matches = (
        f"slice(filter(partners, partner -> partner.partner_id != id), 1, {count})"
    )
    return (
        skew_join(rows, matches_by_set, ["group", "items"], "inner")
        .selectExpr("id", f"inline({non_self_matches})")
        .drop("place")
    )
