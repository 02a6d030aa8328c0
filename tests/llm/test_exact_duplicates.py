"""Test exact deduplication against a Python reference, and that the chunk store round-trips texts."""

import hashlib

import pytest

from tests.llm.support import (
    get_texts_by_id,
    create_documents_df,
    edge_case_rows,
    random_text,
    uses_python_udf,
)
from tests.support import assert_same_rows, to_sorted_rows
from waymark.llm.exact_duplicates import (
    build_chunk_store,
    split_into_chunks,
    drop_exact_duplicates,
    find_exact_duplicate_groups,
)

SENTENCES = [f"{random_text(number, 8)}. " for number in range(400)]
ROWS = [
    *edge_case_rows(),
    *enumerate(
        [
            "Same.",
            "same.",
            "Same. ",
            "Same.",
            "café",
            "café",
            "x" * 70_000,
            "x" * 70_001,
            "." * 999,
        ]
    ),
    *((100 + number, "".join(SENTENCES)) for number in range(50)),
    (200, "".join(reversed(SENTENCES))),
    (201, "".join(SENTENCES * 2)),
]


@pytest.mark.parametrize("id_bytes", [12, 1])
def test_duplicate_groups_are_exact_despite_hash_collisions(spark, id_bytes):
    texts, expected = get_texts_by_id(ROWS), []
    for doc_id, text in texts.items():
        group = [other_id for other_id in texts if texts[other_id] == text]
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected.append((doc_id, max(group), len(group), doc_id == max(group), digest))
    assert_same_rows(
        find_exact_duplicate_groups(
            create_documents_df(spark, ROWS), id_bytes=id_bytes
        ),
        expected,
    )


def test_chunk_store_deduplicates_chunks_and_restores_all_texts(spark):
    store = build_chunk_store(create_documents_df(spark, ROWS))
    chunk_ids, chunks = zip(*to_sorted_rows(store.chunks))
    assert len(set(chunk_ids)) == len(set(chunks)) == len(chunks)
    assert dict(to_sorted_rows(store.restore())) == get_texts_by_id(ROWS)
    assert not uses_python_udf(store.chunks)


def test_insertion_changes_only_adjacent_chunks(spark):
    text = "".join(SENTENCES[:200])
    chunked_df = split_into_chunks(
        create_documents_df(spark, {1: text, 2: f"A new start. {text}"}),
        atoms_per_chunk=8,
    )
    (_, before), (_, after) = to_sorted_rows(chunked_df.select("doc_id", "chunks"))
    assert len(before) > 10 and after[1 - len(before) :] == before[1:]


def test_invalid_utf8_is_compared_as_raw_bytes(spark):
    # Deliberately corrupted text.
    docs = spark.sql(
        "SELECT doc_id, string(raw) AS text FROM VALUES (1, X'FF'), (2, X'FE'), (3, X'FF') t(doc_id, raw)"
    )
    assert to_sorted_rows(drop_exact_duplicates(docs).select("doc_id")) == [(2,), (3,)]


def test_empty_table(spark):
    assert find_exact_duplicate_groups(create_documents_df(spark, [])).count() == 0
