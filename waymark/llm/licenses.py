"""Detect license names and notices by n-gram diagonal voting, using native Spark expressions.

Each word trigram in a document is joined to its occurrences in the templates. An exact copy of a template puts all
its matches on one diagonal (document position minus template position); inserted or deleted words shift the remaining
matches to a nearby diagonal. Only the matches are shuffled, never the document text.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.llm.corpus import ascii_lower, get_valid_texts, to_valid_utf8
from waymark.llm.joins import assign_island_ids
from waymark.llm.license_texts import TEMPLATES
from waymark.runtime import create_report_df

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
"""Matches a run of ASCII letters, ASCII digits and non-ASCII characters."""

NGRAM_WORDS = 3
MAX_NAME_WORDS = 7
MAX_TEMPLATE_WORDS = 500_000

_FIRST_SYMBOL_CODE_POINT = 0x10000


def word_count(text: Column | str) -> Column:
    """Count the words in a text, returning 0 for null."""
    return F.regexp_count(to_valid_utf8(text), F.lit(WORD_PATTERN)).cast("long")


def _build_template_df(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> tuple[DataFrame, int]:
    """Return one row per template, with each word encoded as one character, and the shortest n-gram's word count."""
    rows = []
    for template_id, (label, text) in enumerate(templates):
        words = re.findall(WORD_PATTERN, text.encode().lower().decode())
        if not words:
            raise ValueError(f"A template for {label!r} has no words")
        symbols = {
            word: chr(_FIRST_SYMBOL_CODE_POINT + position)
            for position, word in enumerate(words)
        }
        rows.append(
            {
                "template": template_id,
                "label": label,
                "words": words,
                "spelling": "".join(map(symbols.get, words)),
            }
        )
    if sum(len(row["words"]) for row in rows) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"Templates are broadcast; scan for at most {MAX_TEMPLATE_WORDS} words of them at a time"
        )
    schema = {
        "template": "int",
        "label": "string",
        "words": "array<string>",
        "spelling": "string",
    }
    return create_report_df(spark, rows, schema), min(
        [NGRAM_WORDS, *(len(row["words"]) for row in rows)]
    )


def _explode_ngrams(
    df: DataFrame, num_hashed_words: int, position_col: str, ngram_col: str
) -> DataFrame:
    """Explode `words` into one row per position, with the n-gram starting there and its `hash` join key.

    The hash covers no more words than the shortest template has, so a single join handles all templates.
    """
    shifted_cols = [
        F.expr(f"slice(words, {k + 1}, size(words)) AS w{k}")
        for k in range(NGRAM_WORDS)
    ]
    ngrams_df = df.select(
        "*", F.posexplode(F.arrays_zip(*shifted_cols)).alias(position_col, ngram_col)
    ).drop("words")
    return ngrams_df.withColumn(
        "hash", F.xxhash64(*[f"{ngram_col}.w{k}" for k in range(num_hashed_words)])
    )


def _match_ngrams(
    texts_df: DataFrame, templates_df: DataFrame, num_hashed_words: int
) -> DataFrame:
    """Return the exact n-gram matches between documents and templates."""
    words_df = texts_df.select(
        "doc_id",
        F.regexp_extract_all(
            ascii_lower(to_valid_utf8("text")), F.lit(WORD_PATTERN), 0
        ).alias("words"),
    )
    template_ngrams_df = _explode_ngrams(
        templates_df, num_hashed_words, "offset", "wanted"
    ).filter(f"offset <= greatest(length(spelling) - {NGRAM_WORDS}, 0)")
    index_df = template_ngrams_df.selectExpr(
        "hash",
        "wanted",
        "template",
        "offset",
        f"substr(spelling, offset + 1, {NGRAM_WORDS}) AS symbols",
    )
    words_match = " AND ".join(
        f"(wanted.w{k} IS NULL OR wanted.w{k} = gram.w{k})" for k in range(NGRAM_WORDS)
    )
    hits_df = (
        _explode_ngrams(words_df, num_hashed_words, "position", "gram")
        .join(F.broadcast(index_df), "hash")
        .filter(words_match)
    )
    return hits_df.selectExpr(
        "doc_id",
        "template",
        "position - offset AS diagonal",
        "struct(position, symbols) AS hit",
    )


def find_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_score: float = 0.7,
    max_drift: int = 4,
) -> DataFrame:
    """Return one row per span that matches one of the (label, text) `templates`, ignoring ASCII case and punctuation.

    The output columns are `doc_id`, `template` (its index), `label`, `first_word` and `last_word` (zero-based), and
    `score`. A license name, of up to `MAX_NAME_WORDS` words, must match in full, and every occurrence is reported.
    A longer notice may have substituted words, and up to `max_drift` words inserted or deleted at a time. Its score
    is one minus the normalized word-level edit distance, where a word outside all matching n-grams counts as changed.

    Null and empty texts produce no spans. Rows are deduplicated by id, rows with a null id are dropped, other columns
    are ignored, and empty input returns no rows.
    """
    templates_df, num_hashed_words = _build_template_df(docs.sparkSession, templates)
    metadata_df = F.broadcast(
        templates_df.selectExpr(
            "template",
            "label",
            "spelling",
            f"IF(size(words) > {MAX_NAME_WORDS}, {max_drift}, 0) AS drift",
            f"IF(size(words) > {MAX_NAME_WORDS}, {min_score}D, 1D) AS min_score",
        )
    )
    hits_by_diagonal = _match_ngrams(
        get_valid_texts(docs), templates_df, num_hashed_words
    ).groupBy("doc_id", "template", "diagonal")
    diagonals_df = hits_by_diagonal.agg(F.collect_list("hit").alias("hits")).join(
        metadata_df.select("template", "drift"), "template"
    )
    bands_df = (
        assign_island_ids(
            diagonals_df, ["doc_id", "template"], "diagonal", F.col("drift"), "band"
        )
        .groupBy("doc_id", "template", "band")
        .agg(F.expr("sort_array(flatten(collect_list(hits))) AS hits"))
        .join(metadata_df, "template")
        .filter(f"size(hits) * {NGRAM_WORDS} >= min_score * length(spelling)")
    )
    hit_symbols_sql = "IF(i + 1 < size(hits), rpad(hit.symbols, hits[i + 1].position - hit.position, '?'), hit.symbols)"
    spans_df = bands_df.withColumn(
        "span",
        F.expr(f"array_join(transform(hits, (hit, i) -> {hit_symbols_sql}), '')"),
    )
    return (
        spans_df.withColumn(
            "score",
            F.expr(
                "1 - levenshtein(span, spelling) / greatest(length(span), length(spelling))"
            ),
        )
        .filter("score >= min_score")
        .selectExpr(
            "doc_id",
            "template",
            "label",
            "bigint(hits[0].position) AS first_word",
            "bigint(hits[0].position) + length(span) - 1 AS last_word",
            "score",
        )
    )
