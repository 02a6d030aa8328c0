"""Pipeline from raw documents to packed training sequences: `python corpus_pipeline.py --inputs FOLDER --output FOLDER`.

Each stage reads the previous stage's output, and all but the last preserve the input schema, including extra columns.
Every stage accepts an empty table. From the second stage on, rows with the same `doc_id` are treated as one document.
Rows with a null id are filtered by language and packed, but skip deduplication and decontamination.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from waymark.llm.contamination import drop_contaminated
from waymark.llm.corpus import read_table, configure_arrow_batch_size
from waymark.llm.languages import filter_by_language, train_language_model
from waymark.llm.lines import remove_repeated_lines
from waymark.llm.near_duplicates import drop_near_duplicates
from waymark.llm.packing import pack_documents
from waymark.llm.queries import PACKING_TOKENIZER, SEQUENCE_TOKENS
from waymark.llm.vocabulary import tokenizer_path
from waymark.runtime import build_session, new_scratch_path, stored


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language ID model on rows labelled with `lang`, and keep texts likely to be in one of those languages.

    Null texts and texts with no letters are dropped. If no row has a `lang`, all remaining texts are kept.
    """
    configure_arrow_batch_size(spark)
    return filter_by_language(docs, train_language_model(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line, and drop documents left blank as a result.

    For duplicate lines, keep the first occurrence in the lowest `doc_id`. Null and empty texts pass through unchanged.
    """
    return remove_repeated_lines(docs)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (80% similar 5-word shingles). Texts with no words are all kept."""
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table in `sf_dir`, allowing up to 20% edits.

    13-word excerpts of an item also match, since deduplication may have removed the rest. Texts and items that are
    null or have no words never match, and an empty benchmark drops nothing.
    """
    configure_arrow_batch_size(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sequence of up to 2,048 tokens, with token `ids` and the `doc_ids` and `offsets` of its chunks.

    Token ids are little-endian 16-bit integers. Documents are split only if they exceed the sequence length. A null or
    empty text is encoded as just the EOS token.
    """
    configure_arrow_batch_size(spark)
    return pack_documents(
        docs, tokenizer_path(PACKING_TOKENIZER), SEQUENCE_TOKENS, id_bytes=2
    )


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed sequences.

    Each stage's result is written to `<output>/<name>` and read back. `output` defaults to a new shared scratch path.
    """
    docs = read_table(spark, sf_dir, "documents")
    output = output or new_scratch_path(spark)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"{output}/{name}")
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (the command-line arguments by default) and run the pipeline."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences on Spark."
    )
    parser.add_argument(
        "--inputs",
        required=True,
        help="folder that holds documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the result of every stage"
    )
    parser.add_argument("--master", help="Spark master, if not given by spark-submit")
    args = parser.parse_args(argv)
    sequences_df = run(build_session(args.master), args.inputs, args.output)
    print(f"{sequences_df.count()} sequences in {args.output}/{STAGES[-1][0]}")


if __name__ == "__main__":
    main()
