"""Job entry points that run each corpus operator with production settings, given a session and an input folder.

The folder contains `documents.parquet` (doc_id, text, lang), `pages.parquet` (page_id, url, html) and
`benchmark.parquet` (item_id, text). The files in `sql/` are DuckDB reference queries, run only by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.llm import (
    contamination,
    exact_duplicates,
    languages,
    licenses,
    lines,
    near_duplicates,
    packing,
    passages,
    token_counts,
    urls,
)
from waymark.llm.corpus import get_valid_texts, read_table, configure_arrow_batch_size
from waymark.llm.license_texts import BASE_PHRASES
from waymark.llm.shingles import Similarity
from waymark.llm.vocabulary import tokenizer_path
from waymark.runtime import create_report_df

SEQUENCE_TOKENS = 2048
PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "word_bpe_49k.json"

URL_RULES = (
    {"verdict": "allow", "host": "org", "path": "/"},
    {"verdict": "block", "host": "example.org", "path": "/es/"},
    {"verdict": "block", "host": "example.org", "path": "/en/1"},
    {"verdict": "allow", "host": "com", "path": "/fr/"},
    {"verdict": "block", "host": "com", "path": "/de/"},
)


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    configure_arrow_batch_size(spark)
    return read_table(spark, folder, "documents")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the minimum id in its near-duplicate group (Jaccard >= 0.85 on five-word shingles)."""
    return near_duplicates.near_duplicate_groups(
        _read_documents(spark, folder), Similarity(0.85)
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the maximum id and the size of its exact-duplicate group."""
    return exact_duplicates.find_exact_duplicate_groups(_read_documents(spark, folder))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that duplicate an earlier line, exactly or within an edit distance of two."""
    return lines.build_line_dedup_report(_read_documents(spark, folder))


def license_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the licenses that each document names or quotes.

    `n_base`, `first_word`, `last_word` and `base_labels` describe where matches of the three base phrases start.
    `labels` covers all templates and `score` is the best span's score; they are empty and 0 if nothing matches.
    """
    docs = _read_documents(spark, folder)
    base_filter = f"FILTER (WHERE template < {len(BASE_PHRASES)})"
    matches_by_doc = licenses.find_licenses(docs).groupBy("doc_id")
    matches_by_doc = matches_by_doc.agg(
        F.expr(f"count(*) {base_filter} AS n_base"),
        F.expr(f"min(first_word) {base_filter} AS first_word"),
        F.expr(f"max(first_word) {base_filter} AS last_word"),
        F.expr(f"sort_array(collect_set(label) {base_filter}) AS base_labels"),
        F.expr("sort_array(collect_set(label)) AS labels"),
        F.expr("max(score) AS score"),
    )
    word_counts = get_valid_texts(docs).select(
        "doc_id", licenses.word_count("text").alias("n_words")
    )
    return word_counts.join(matches_by_doc, "doc_id", "left").selectExpr(
        "doc_id",
        "n_words",
        "coalesce(n_base, 0) AS n_base",
        "first_word",
        "last_word",
        "concat_ws(',', base_labels) AS base_labels",
        "concat_ws(',', labels) AS labels",
        "coalesce(score, 0) AS score",
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and a checksum of its token ids."""
    tokenizer_file = tokenizer_path(PACKING_TOKENIZER, tokenizer_folder)
    pieces = packing.tokenize_into_pieces(
        _read_documents(spark, folder), tokenizer_file, SEQUENCE_TOKENS
    )
    return packing.assign_pieces_to_sequences(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, excluding the `held_out` quarter of the documents from training."""
    docs = _read_documents(spark, folder)
    is_held_out = F.expr("crc32(string(doc_id)) % 4 <=> 2")
    predictions = languages.identify_languages(
        docs, languages.train_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by its URL, segmenting URLs with a unigram model built from the pages' own text."""
    pages = read_table(spark, folder, "pages")
    rules = create_report_df(spark, URL_RULES, dict.fromkeys(URL_RULES[0], "string"))
    unigrams = urls.count_words(
        pages.select(urls.extract_visible_text("html").alias("text"))
    )
    return urls.classify_urls(pages, rules, unigrams).withColumn(
        "tokens", F.concat_ws(" ", "tokens")
    )


def document_token_counts(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the training sequence length."""
    docs = _read_documents(spark, folder)
    return token_counts.add_token_counts(
        docs, tokenizer_path(COUNTING_TOKENIZER, tokenizer_folder)
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "n_tokens",
        f"n_tokens > {SEQUENCE_TOKENS} AS over_limit",
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents contaminated with benchmark items and list the matching items."""
    docs = _read_documents(spark, folder)
    matches = contamination.find_contamination(
        docs, read_table(spark, folder, "benchmark")
    )
    matches_by_doc = matches.groupBy("doc_id").agg(
        F.count("*").alias("n_items"),
        F.expr("sort_array(collect_list(item_id)) AS items"),
    )
    return (
        get_valid_texts(docs)
        .join(matches_by_doc, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "n_items IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            "concat_ws(',', CAST(items AS array<string>)) AS items",
        )
    )


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of at least 50 words that duplicate an earlier passage."""
    return passages.build_passage_dedup_report(_read_documents(spark, folder))
