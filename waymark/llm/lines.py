"""Exact and near-duplicate line removal using native Spark expressions.

Near duplicates are found with a segment-partition join (Li et al., VLDB 2012). Each line is indexed under one more
segment than the allowed number of edits, so any near duplicate contains one of those segments unchanged, at nearly
the same position. The join is a semi-join that stops at a line's first match, so line pairs are never materialized.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.llm.corpus import get_valid_texts, unwrap_rows, join_changes
from waymark.llm.edit_distance import is_within_edit_distance
from waymark.llm.joins import get_non_leader_rows, bloom_filter_join
from waymark.operators.dedup import top_n_per_key
from waymark.operators.joins import skew_join, tiled_join
from waymark.runtime import stored, stores_only_result

MAX_SMALL_BUCKET_SIZE = 16

_SPLIT_LINES_SQL = r"split(text, '\n')"
# `btrim` scans the whole line, so only apply it to lines that start or end with a space or control character.
_TRIM_SQL_TEMPLATE = (
    r"IF({0} >= '!' AND substr(binary({0}), -1) >= X'21', {0}, btrim({0}, ' \t\r'))"
)
_WIDTH_STEP = 4
_PARITY_BITMAP_WORDS = 4


def _min_length_by_edits(max_edits: int, min_chars: int) -> dict[int, int]:
    """Map each edit count, in ascending order, to the minimum line length that allows that many edits."""
    lower_tiers = {
        n: max(math.ceil(n * min_chars / max_edits), _WIDTH_STEP * (n + 1))
        for n in range(1, max_edits)
    }
    return {**lower_tiers, max_edits: min_chars}


def _segment_width(length: str, max_edits: int) -> str:
    """Build SQL for the segment width, rounded down so that a single probe covers several similar line lengths."""
    return f"int(({length}) DIV {_WIDTH_STEP * (max_edits + 1)}) * {_WIDTH_STEP}"


def _segment_keys(width: str, max_edits: int) -> tuple[str, str]:
    """Build SQL for a line's segment keys, and for shifted keys that could match a near duplicate's segments.

    Segments are laid out from both ends of the line. At least one segment matches with no more edits on either side
    than there are segments on that side, so its shift is bounded by its index from the nearer end. ASCII lines are
    sliced from `ascii_bytes` to avoid counting their characters again.
    """
    segment_keys, shifted_keys = [], []
    for segment in range(max_edits + 1):
        edge_index = min(segment, max_edits - segment)
        start = (
            f"1 + {edge_index} * {width}"
            if edge_index == segment
            else f"length + 1 - {edge_index + 1} * {width}"
        )
        for shift in range(-edge_index, edge_index + 1):
            substr_args = f"{start} + {shift}, {width}"
            key = f"xxhash64({segment}, coalesce(substr(ascii_bytes, {substr_args}), binary(substr(line, {substr_args}))))"
            (shifted_keys if shift else segment_keys).append(key)
    return f"array({', '.join(segment_keys)})", f"array({', '.join(shifted_keys)})"


def _line_blocking_keys(max_edits: int, min_chars: int) -> tuple[str, str]:
    """Build SQL for a line's index keys, given the edits its length allows, and its probe keys.

    The probe keys look up lines of equal or shorter length.
    """
    min_lengths = _min_length_by_edits(max_edits, min_chars)
    segments = "NULL"
    probes = []
    for edits, min_length in min_lengths.items():
        max_length = (
            "length"
            if edits == max_edits
            else f"least(length, {min_lengths[edits + 1] - 1})"
        )
        width = _segment_width(max_length, edits)
        min_width = _segment_width(f"length - {edits}", edits)
        segment_keys, probe_keys = _segment_keys(width, edits)
        probe_keys += f" || IF({min_width} < {width}, {' || '.join(_segment_keys(min_width, edits))}, array())"
        if edits < max_edits:
            probe_keys += f" || IF(length > {max_length}, {segment_keys}, array())"
        segments = f"IF(length >= {min_length}, {segment_keys}, {segments})"
        probes.append(
            f"IF(length >= {min_length} AND length <= {max_length} + {edits}, {probe_keys}, array())"
        )
    return segments, " || ".join(probes)


def _compute_line_signatures(
    texts_df: DataFrame, max_edits: int, min_chars: int
) -> DataFrame:
    """Return each non-blank line's location (`place`), `digest`, index keys (`segments`) and additional `probes`."""
    explode_sql = f"posexplode(transform({_SPLIT_LINES_SQL}, line -> {_TRIM_SQL_TEMPLATE.format('line')})) AS (line_no, line)"
    lines_df = (
        texts_df.selectExpr("doc_id", explode_sql)
        .filter("line != ''")
        .withColumn("length", F.length("line"))
    )
    segments, probes = _line_blocking_keys(max_edits, min_chars)
    return lines_df.withColumn(
        "ascii_bytes", F.expr("IF(length = octet_length(line), binary(line), NULL)")
    ).selectExpr(
        "struct(doc_id, line_no) AS place",
        "unhex(left(sha2(line, 256), 32)) AS digest",
        f"{segments} AS segments",
        f"array_except({probes}, segments) AS probes",
    )


def _find_bucket_collisions(signatures_df: DataFrame, max_edits: int) -> DataFrame:
    """Return (`key`, `place`, `size`) rows for keys that several lines share and at least one has as a segment."""
    keys_df = signatures_df.selectExpr(
        "place", "posexplode(segments || probes) AS (slot, key)"
    )
    sizes_df = keys_df.groupBy("key").agg(
        F.count("*").alias("size"), F.min("slot").alias("first_slot")
    )
    shared_keys_df = stored(
        sizes_df.filter(f"size > 1 AND first_slot <= {max_edits}").drop("first_slot")
    )
    return stored(bloom_filter_join(keys_df.drop("slot"), shared_keys_df, "key"))


def _fetch_candidate_lines(texts_df: DataFrame, collisions_df: DataFrame) -> DataFrame:
    """Fetch the `line`, `length` and `parity` of each candidate `place`, shuffling only lines, never whole texts.

    Each character bigram flips one bit of the parity bitmap, so one edit flips at most four. This cheaply prunes most
    candidates in an oversized bucket. The bitmap is skipped for lines that appear only in small buckets.
    """
    candidates_df = collisions_df.groupBy("place").agg(
        F.expr(f"max(size) > {MAX_SMALL_BUCKET_SIZE} AS crowded")
    )
    exploded_df = texts_df.selectExpr(
        "doc_id", f"posexplode({_SPLIT_LINES_SQL}) AS (line_no, line)"
    )
    bit_index_sql = f"pmod(hash(c, get(chars, i + 1)), {64 * _PARITY_BITMAP_WORDS})"
    lines_df = (
        bloom_filter_join(
            exploded_df.selectExpr("struct(doc_id, line_no) AS place", "line"),
            stored(candidates_df),
            "place",
        )
        .withColumn("line", F.expr(_TRIM_SQL_TEMPLATE.format("line")))
        .withColumn("chars", F.expr("IF(crowded, split(line, ''), NULL)"))
        .withColumn("bits", F.expr(f"transform(chars, (c, i) -> {bit_index_sql})"))
    )
    xor_template = "aggregate(bits, 0L, (word, bit) -> IF(bit DIV 64 = {}, word ^ shiftleft(1L, bit % 64), word))"
    parity_sql = f"array({', '.join(xor_template.format(word) for word in range(_PARITY_BITMAP_WORDS))})"
    return stored(
        lines_df.selectExpr(
            "place", "line", "length(line) AS length", f"{parity_sql} AS parity"
        )
    )


def _split_oversized_buckets(oversized_df: DataFrame, max_edits: int) -> DataFrame:
    """Re-key oversized buckets using segments that partition the region where each bucket's lines differ.

    These lines usually share a template and differ only in a date or number, so a small sample shows which positions
    vary. Any segmentation finds every match; the choice only affects how well the bucket splits.
    """
    samples = top_n_per_key(
        oversized_df,
        ["key"],
        [F.xxhash64("place"), "place"],
        MAX_SMALL_BUCKET_SIZE,
        "rank",
    ).groupBy("key")
    samples = samples.agg(
        F.expr("collect_list(split(line, '')) AS few"), F.max("length").alias("longest")
    )
    distinct_count_sql = (
        "size(array_distinct(transform(few, chars -> get(chars, p - 1))))"
    )
    varying_sql = f"flatten(transform(sequence(1, longest), p -> array_repeat(p, {distinct_count_sql} - 1))) AS varying"
    split_points = [
        f"coalesce(get(varying, int(size(varying) * {n / (max_edits + 1)})), 1)"
        for n in range(1, max_edits + 1)
    ]
    boundaries_df = samples.selectExpr("key", "longest", varying_sql).selectExpr(
        "key",
        "longest",
        f"array({', '.join(['1', *split_points, 'longest + 1'])}) AS cuts",
    )
    keys = [
        f"xxhash64(key, {n}, substr(padded, cuts[{n}] + {shift}, cuts[{n + 1}] - cuts[{n}])), {shift == 0}"
        for n in range(max_edits + 1)
        for shift in range(-n, n + 1)
    ]
    return (
        skew_join(oversized_df, boundaries_df, ["key"], "inner")
        .withColumn("padded", F.expr(rf"rpad(line, longest + {max_edits}, '\n')"))
        .selectExpr("place", f"stack({len(keys)}, {', '.join(keys)}) AS (key, indexed)")
    )


def _is_near_duplicate(max_edits: int, min_chars: int) -> Column:
    """Build the join condition that line `own` comes after line `other` and is within the allowed edit distance."""
    hamming_sql = " + ".join(
        f"bit_count(own.parity[{word}] ^ other.parity[{word}])"
        for word in range(_PARITY_BITMAP_WORDS)
    )
    prefilter = F.expr(
        f"coalesce({hamming_sql}, 0) + abs(own.length - other.length) <= {4 * max_edits}"
    )
    allowed_edits = "0"
    for edits, min_length in _min_length_by_edits(max_edits, min_chars).items():
        allowed_edits = f"IF(least(own.length, other.length) >= {min_length}, {edits}, {allowed_edits})"
    return (
        prefilter
        & F.expr("other.place < own.place")
        & is_within_edit_distance("own.line", "other.line", max_edits, allowed_edits)
    )


def _find_near_duplicate_lines(
    texts_df: DataFrame, distinct_df: DataFrame, max_edits: int, min_chars: int
) -> DataFrame:
    """Return the `place` of each line in `distinct_df` that is a near duplicate of an earlier line.

    Each line is first compared with the earliest few lines in each of its buckets. This covers most buckets entirely
    and resolves most lines in the rest. Lines still unmatched are compared with the whole bucket in a tiled join.
    """
    collisions_df = _find_bucket_collisions(distinct_df, max_edits)
    is_duplicate = _is_near_duplicate(max_edits, min_chars)
    lines_df = _fetch_candidate_lines(texts_df, collisions_df)
    is_small = F.col("size") <= MAX_SMALL_BUCKET_SIZE
    entries_df = collisions_df.filter(is_small).selectExpr(
        "place", "key", "true AS indexed"
    )
    entries_df = stored(
        entries_df.union(
            _split_oversized_buckets(
                collisions_df.filter(~is_small).join(lines_df, "place"), max_edits
            )
        )
    )
    sizes_df = entries_df.groupBy("key").agg(
        F.count_if("indexed").alias("size"), F.count("*").alias("visitors")
    )
    entries_df = skew_join(
        entries_df, sizes_df.filter("size > 0 AND visitors > 1"), ["key"], "inner"
    ).join(lines_df, "place")
    entries_df = stored(
        entries_df.select(
            "place", "key", "indexed", "size", F.struct(*lines_df.columns).alias("own")
        )
    )

    def select_indexed(df: DataFrame) -> DataFrame:
        return df.filter("indexed").selectExpr("key", "own AS other")

    earliest_df = top_n_per_key(
        select_indexed(entries_df),
        ["key"],
        ["other.place"],
        MAX_SMALL_BUCKET_SIZE,
        "rank",
    )
    matched_df = stored(
        skew_join(entries_df, earliest_df, ["key"], "left_semi", is_duplicate).select(
            "place"
        )
    )
    oversized_df = entries_df.filter(~is_small)
    unmatched_df = oversized_df.join(matched_df, "place", "left_anti")
    tiled_matches_df = tiled_join(
        unmatched_df,
        select_indexed(oversized_df),
        ["key"],
        "other.place",
        is_duplicate,
        "left_semi",
    )
    return matched_df.union(tiled_matches_df.select("place")).distinct()


@stores_only_result
def repeated_lines(
    docs: DataFrame, max_edits: int = 2, min_chars: int = 36
) -> DataFrame:
    """Return the `doc_id`, zero-based `line_no` and `exact` flag of each line that duplicates an earlier one.

    Lines are ordered by id and line number, and compared after trimming spaces, tabs and carriage returns. A line is
    a duplicate if an earlier line is equal to it, or within `max_edits` edits when both have at least `min_chars`
    characters. Shorter lines allow proportionally fewer edits, based on the shorter of the two: by default, one edit
    from 18 characters. The earlier line counts even if it is itself a duplicate.

    Blank lines are never duplicates, so null and empty texts produce no rows. Rows are deduplicated by id, rows with
    a null id are dropped, and empty input returns no rows.
    """
    if min_chars < _WIDTH_STEP * (max_edits + 1):
        raise ValueError(
            f"{max_edits} edits need lines of at least {_WIDTH_STEP * (max_edits + 1)} characters"
        )
    texts_df = get_valid_texts(docs)
    signatures_df = stored(_compute_line_signatures(texts_df, max_edits, min_chars))
    exact_df = stored(
        get_non_leader_rows(
            signatures_df.select("place", "digest"), "digest", "place"
        ).select("place")
    )
    near_df = _find_near_duplicate_lines(
        texts_df,
        bloom_filter_join(signatures_df, exact_df, "place", "left_anti"),
        max_edits,
        min_chars,
    )
    return exact_df.selectExpr("place.*", "true AS exact").union(
        near_df.selectExpr("place.*", "false AS exact")
    )


def _deduplicate_lines(docs: DataFrame, max_edits: int, min_chars: int) -> DataFrame:
    duplicates_by_doc = repeated_lines(docs, max_edits, min_chars).groupBy("doc_id")
    changes_df = duplicates_by_doc.agg(
        F.collect_list("line_no").alias("repeats"), F.count_if("exact").alias("n_exact")
    )
    remaining_sql = r"array_join(transform(array_except(sequence(0, size(lines) - 1), repeats), i -> lines[i]), '\n')"
    text_sql = f"IF(repeats IS NULL, text, transform(array({_SPLIT_LINES_SQL}), lines -> {remaining_sql})[0])"
    # Use a generator so the text is built once; a filter on a plain column would be pushed down and recompute it.
    rebuilt_df = join_changes(docs, changes_df).withColumn(
        "text", F.expr(f"explode(array({text_sql}))")
    )
    return rebuilt_df.withColumn(
        "kept", F.col("repeats").isNull() | F.col("text").rlike(r"[^ \t\r\n]")
    )


def build_line_dedup_report(
    docs: DataFrame, max_edits: int = 2, min_chars: int = 36
) -> DataFrame:
    """Return each document's `text` without `repeated_lines`, the `n_exact` and `n_near` removal counts, and `kept`.

    A document is kept unless lines were removed from it and only blank lines remain.
    """
    valid_df = docs.select("doc_id", "text").filter("doc_id IS NOT NULL")
    return _deduplicate_lines(valid_df, max_edits, min_chars).selectExpr(
        "doc_id",
        "coalesce(n_exact, 0) AS n_exact",
        "coalesce(size(repeats) - n_exact, 0) AS n_near",
        "kept",
        "text",
    )


def remove_repeated_lines(
    docs: DataFrame, max_edits: int = 2, min_chars: int = 36
) -> DataFrame:
    """Return the documents that `build_line_dedup_report` keeps, with all their columns and the deduplicated text."""
    return unwrap_rows(_deduplicate_lines(docs, max_edits, min_chars).filter("kept"))
