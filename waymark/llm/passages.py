"""Remove duplicate passages from documents using paragraph-level MinHash LSH.

Paragraphs that collide in a band are verified on their shingles and grouped into connected components, and the first
paragraph of each component is kept. This misses passages embedded in a longer paragraph or spread over short ones,
so every sliding window of words is also treated as a paragraph with a single band, its anchor, which exact copies
always share. Colliding windows are considered equal if a second 64-bit hash, over all their words, also matches.

A span is a struct of `doc_id` and the half-open word range [`start`, `stop`).
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waymark.llm.banding import find_similar_components
from waymark.llm.corpus import get_valid_texts, to_valid_utf8, unwrap_rows, join_changes
from waymark.llm.joins import (
    get_non_leader_rows,
    filter_duplicate_keys,
    bloom_filter_join,
)
from waymark.llm.passage_signatures import compute_passage_signatures
from waymark.llm.shingles import Similarity
from waymark.operators.joins import skew_join, union_all
from waymark.runtime import stored, stores_only_result

_WORD_PATTERN = re.compile(r"([^ \t-\r]+)")
_BATCH_WORDS = 2**19


def _span_struct(doc_id: str, start: str, stop: str, alias: str) -> Column:
    return F.expr(
        f"struct({doc_id} AS doc_id, {start} AS start, {stop} AS stop) AS {alias}"
    )


def excerpts(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Return the `text` of each distinct span `id`, ASCII-lowercased and with words separated by single spaces."""

    def extract_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["ids"].flatten()
            buffer = []
            buffered_words = 0
            for text, doc_spans in zip(batch["text"], batch["ids"]):
                words = text.as_py().lower().split()
                for span in doc_spans.as_py():
                    buffer.append(b" ".join(words[span["start"] : span["stop"]]))
                    buffered_words += span["stop"] - span["start"]
                    if buffered_words >= _BATCH_WORDS or len(buffer) == len(ids):
                        yield pa.record_batch(
                            [ids[: len(buffer)], pa.array(buffer, pa.string())],
                            ["id", "text"],
                        )
                        ids = ids[len(buffer) :]
                        buffer = []
                        buffered_words = 0

    spans_by_doc = stored(
        spans.groupBy("id.doc_id").agg(F.collect_list("id").alias("ids"))
    )
    texts_with_spans = bloom_filter_join(texts, spans_by_doc, "doc_id").select(
        F.col("text").cast("binary"), "ids"
    )
    return texts_with_spans.mapInArrow(
        extract_spans, f"id {spans.schema['id'].dataType.simpleString()}, text string"
    )


@stores_only_result
def _find_similar_paragraphs(
    texts: DataFrame, signatures: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return each duplicate paragraph's `span`, with the document of its component's first paragraph as `source_id`."""
    paragraphs = signatures.selectExpr("doc_id", "inline(paragraphs)")
    items = paragraphs.select(
        _span_struct("doc_id", "start", "stop", "id"), "digest", "buckets"
    )
    components = find_similar_components(items, partial(excerpts, texts), similarity)
    return components.selectExpr("id AS span", "component.doc_id AS source_id")


@stores_only_result
def _find_candidate_spans(
    texts: DataFrame, min_words: int, similarity: Similarity
) -> DataFrame:
    """Use signatures to find each `span` to remove (with a `source_id`) or to recheck (with its `anchor`).

    If a stretch (a run of windows sharing an anchor) equals an earlier one, all its windows are duplicates. Distinct
    stretches with the same anchor lie at the boundaries of a duplicate, and only those need window-level matching.
    """
    signatures = stored(compute_passage_signatures(texts, similarity, min_words))
    paragraphs = _find_similar_paragraphs(texts, signatures, similarity)
    stretches = signatures.selectExpr("doc_id", "inline(stretches)")
    collisions = filter_duplicate_keys(
        stretches.select(
            _span_struct("doc_id", "start", "stop", "span"), "anchor", "digest"
        ),
        "anchor",
    )
    by_digest = collisions.groupBy("anchor", "digest", "size")
    leaders = stored(
        by_digest.agg(F.min("span").alias("leader"), F.count("*").alias("n"))
    )
    duplicates = skew_join(
        collisions.drop("size"), leaders.filter("n > 1"), ["anchor", "digest"], "inner"
    ).filter("span != leader")
    boundary_spans = leaders.filter("n < size").selectExpr("leader AS span", "anchor")
    return union_all(
        [
            paragraphs,
            duplicates.selectExpr("span", "leader.doc_id AS source_id"),
            boundary_spans,
        ]
    )


def _find_duplicate_windows(
    texts: DataFrame, boundary_spans: DataFrame, min_words: int
) -> DataFrame:
    """Return `span` and `source_id` for each window in `boundary_spans` (span, anchor) that repeats an earlier one."""
    stretches = excerpts(
        texts, boundary_spans.selectExpr("struct(span.*, anchor) AS id")
    )
    words = stretches.selectExpr("id.*", "split(text, ' ') AS words")
    windows = words.selectExpr(
        "*", f"explode(sequence(0, size(words) - {min_words})) AS i"
    ).selectExpr(
        "struct(doc_id, start + i AS start) AS place",
        f"struct(anchor, xxhash64(slice(words, i + 1, {min_words})) AS digest) AS content",
    )
    span = _span_struct(
        "place.doc_id", "place.start", f"place.start + {min_words}", "span"
    )
    return get_non_leader_rows(stored(windows), "content", "place").select(
        span, F.col("leader.doc_id").alias("source_id")
    )


@stores_only_result
def repeated_passages(
    docs: DataFrame, min_words: int = 50, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the passages to remove: doc_id, word range [`start`, `stop`), and the `source_id` of an earlier match.

    A paragraph is a line of at least `min_words` words, or a run of shorter lines that reaches that length before a
    blank or long line ends it. It is removed if a chain of similar paragraphs connects it to an earlier one. Any run
    of `min_words` words that repeats an earlier one is also removed, even within a document, so none remains twice.
    Occurrences are ordered by document id, then by position. Overlapping and adjacent spans are merged.

    Null, empty and shorter texts yield no passages. Rows with the same id count once, rows with a null id are
    dropped, other columns are ignored, and empty input returns no rows.
    """
    if min_words < similarity.width:
        raise ValueError("A passage must be at least as long as a shingle")
    texts = get_valid_texts(docs).withColumn("text", to_valid_utf8("text"))
    spans = _find_candidate_spans(texts, min_words, similarity)
    is_boundary = F.col("anchor").isNotNull()
    duplicates = (
        spans.filter(~is_boundary)
        .drop("anchor")
        .union(_find_duplicate_windows(texts, spans.filter(is_boundary), min_words))
    )
    doc_window = Window.partitionBy("doc_id").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        duplicates.select("span.*", "source_id")
        .withColumn("apart", F.col("start") > prev_max_stop)
        .withColumn("passage", F.count_if("apart").over(doc_window))
        .groupBy("doc_id", "passage")
        .agg(
            F.min("start").alias("start"),
            F.max("stop").alias("stop"),
            F.min("source_id").alias("source_id"),
        )
        .drop("passage")
    )


def remove_word_spans(text: str, spans: Sequence[Sequence[int]]) -> str:
    """Remove each [start, stop) word range. Interior spans keep the adjacent separator with more line breaks."""
    parts = _WORD_PATTERN.split(text)
    for start, stop in sorted(spans, reverse=True):
        is_interior = 0 < start and 2 * stop + 1 < len(parts)
        separator = (
            max(parts[2 * start], parts[2 * stop], key=lambda sep: sep.count("\n"))
            if is_interior
            else ""
        )
        parts[2 * start : 2 * stop + 1] = [separator]
    return "".join(parts)


def _deduplicate_passages(
    docs: DataFrame, min_words: int, similarity: Similarity
) -> DataFrame:
    @F.arrow_udf("string")
    def remove_spans(texts: pa.Array, passages: pa.Array) -> pa.Array:
        rows = zip(texts, passages.to_pylist())
        return pa.array(
            [
                remove_word_spans(text.as_py(), spans) if spans else None
                for text, spans in rows
            ],
            pa.string(),
        )

    by_doc = repeated_passages(docs, min_words, similarity).groupBy("doc_id")
    changes = by_doc.agg(
        F.expr("collect_list(array(start, stop)) AS passages"),
        F.expr("sum(stop - start) AS n_words"),
    )
    changed_text = F.when(F.col("passages").isNotNull(), to_valid_utf8("text"))
    return join_changes(docs, changes).withColumn(
        "text", F.coalesce(remove_spans(changed_text, "passages"), "text")
    )


def build_passage_dedup_report(
    docs: DataFrame, min_words: int = 50, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return each document's `changed` flag, removal counts (`n_passages`, `n_removed_words`) and remaining `text`."""
    docs_with_id = docs.select("doc_id", "text").filter("doc_id IS NOT NULL")
    return _deduplicate_passages(docs_with_id, min_words, similarity).selectExpr(
        "doc_id",
        "passages IS NOT NULL AS changed",
        "bigint(coalesce(array_size(passages), 0)) AS n_passages",
        "coalesce(n_words, 0) AS n_removed_words",
        "text",
    )


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, similarity: Similarity = Similarity()
) -> DataFrame:
    """Remove `repeated_passages` from each text, preserving all rows and columns. A text may become empty."""
    return unwrap_rows(_deduplicate_passages(docs, min_words, similarity))
