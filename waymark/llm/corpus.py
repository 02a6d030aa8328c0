"""Helpers for reading, filtering and updating documents with arbitrary additional columns."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.llm.joins import bloom_filter_join
from waymark.operators.dedup import first_per_key
from waymark.runtime import stored
from waymark.sources.inputs import input_path

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 2 MB unless already configured, since a task holds several copies of each batch."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "2m")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read all columns of `<name>.parquet` from an input folder."""
    return spark.read.parquet(input_path(folder, name))


def to_valid_utf8(text: Column | str) -> Column:
    """Sanitize text for Python UDFs: replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase the ASCII letters A to Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def wrap_rows(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, `text` and the full row as the struct `row`, avoiding name clashes with temporary columns."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep the row with the greatest text for each non-null `doc_id`. Texts are shuffled only if duplicates exist."""
    has_id = F.col("doc_id").isNotNull()
    if not docs.filter(has_id).groupBy("doc_id").count().filter("count > 1").count():
        return docs
    order_by = [F.desc("text"), F.xxhash64(F.col("row").cast("string"))]
    deduplicated = first_per_key(
        wrap_rows(docs.filter(has_id)), ["doc_id"], order_by
    ).select("row.*")
    return deduplicated.union(docs.filter(~has_id))


def get_valid_texts(docs: DataFrame) -> DataFrame:
    """Return one (doc_id, text) row per non-null id, replacing null text with an empty string."""
    docs_with_id = docs.select("doc_id", F.col("text").cast("string")).filter(
        "doc_id IS NOT NULL"
    )
    return deduplicate_by_id(docs_with_id).selectExpr(
        "doc_id", "coalesce(text, '') AS text"
    )


def drop_documents(docs: DataFrame, docs_to_drop: DataFrame) -> DataFrame:
    """Drop documents whose `doc_id` appears in `docs_to_drop`."""
    ids = stored(docs_to_drop.select("doc_id").filter("doc_id IS NOT NULL").distinct())
    return bloom_filter_join(
        wrap_rows(deduplicate_by_id(docs)), ids, "doc_id", "left_anti"
    ).select("row.*")


def join_changes(docs: DataFrame, changes: DataFrame) -> DataFrame:
    """Wrap documents with `wrap_rows` and left join `changes`. Most unchanged documents are not shuffled."""
    return bloom_filter_join(
        wrap_rows(deduplicate_by_id(docs)), stored(changes), "doc_id", "left"
    )


def unwrap_rows(df: DataFrame) -> DataFrame:
    """Restore the schema from before `wrap_rows`, using the current `text` and updating `n_chars` if present."""
    row_schema = df.schema["row"].dataType
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in row_schema.names:
        length = F.when(F.expr("text <=> row.text"), F.col("row.n_chars")).otherwise(
            F.length("text")
        )
        row = row.withField("n_chars", length.cast(row_schema["n_chars"].dataType))
    return df.select(row.alias("row")).select("row.*")
