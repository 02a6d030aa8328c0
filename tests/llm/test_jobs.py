"""Test the corpus jobs on sample tables against SQL or Python references, and through the CLI."""

import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.support import assert_same_rows, run_sql_definition, read_sample_rows
from waymark.llm import queries
from waymark.llm.__main__ import JOBS, main
from waymark.llm.vocabulary import tokenizer_path


@pytest.fixture
def corpus(duck, sample):
    """Return a DuckDB connection with the sample documents registered as a view."""
    duck.execute(f"CREATE VIEW documents AS FROM '{sample}/documents.parquet'")
    return duck


@pytest.mark.samples("sf0.01")
@pytest.mark.parametrize("name", ["exact_copies", "near_copies"])
def test_job_matches_sql_definition(spark, sample, corpus, name):
    assert_same_rows(JOBS[name](spark, sample), run_sql_definition(corpus, name))


@pytest.mark.samples("sf0.01")
def test_license_summary_includes_all_base_phrases(spark, sample, corpus):
    summary_df = queries.license_summary(spark, sample).drop("labels", "score")
    assert_same_rows(summary_df, run_sql_definition(corpus, "license_base_phrases"))


@pytest.mark.samples("sf0.01")
def test_packed_pieces_match_reference_token_ids_and_are_contiguous(spark, sample):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.PACKING_TOKENIZER))
    expected = []
    for doc in read_sample_rows(sample, "documents"):
        token_ids = np.array(
            [*tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids, 0],
            "<u4",
        )
        for piece, stop in enumerate(reversed(range(len(token_ids), 0, -2048))):
            start = max(stop - 2048, 0)
            expected.append(
                (
                    doc["doc_id"],
                    piece,
                    start,
                    stop - start,
                    zlib.crc32(token_ids[start:stop]),
                )
            )
    pieces_df = queries.packed_pieces(spark, sample)
    sequence_lengths = Counter()
    assert_same_rows(pieces_df.drop("sequence_id", "offset"), expected)
    for piece in pieces_df.orderBy("offset").collect():
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert (
        max(sequence_lengths.values()) == 2048
        and len(sequence_lengths) <= 1.005 * sequence_lengths.total() / 2048 + 1
    )


@pytest.mark.samples("sf0.01")
def test_benchmark_overlap_reports_items_contained_in_documents(spark, sample):
    def normalize_text(text):
        return " ".join(["", *re.findall(r"\w+", (text or "").lower()), ""])

    items = sorted(
        (item["item_id"], normalize_text(item["text"]))
        for item in read_sample_rows(sample, "benchmark")
    )
    expected = []
    for doc in read_sample_rows(sample, "documents"):
        text = normalize_text(doc["text"])
        matched_ids = [str(item_id) for item_id, item in items if item in text]
        expected.append(
            (doc["doc_id"], bool(matched_ids), len(matched_ids), ",".join(matched_ids))
        )
    assert_same_rows(queries.benchmark_overlap(spark, sample), expected)
    assert any(contaminated for _, contaminated, *_ in expected)


@pytest.mark.samples("sf0.001")
def test_cli_saves_job_output(spark, sample, corpus, tmp_path):
    main(["exact_copies", "--inputs", sample, "--save", str(tmp_path / "copies")])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "copies")),
        run_sql_definition(corpus, "exact_copies"),
    )
