"""Test packing plans against the lower bound on sequence count, and that packed sequences round-trip."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.support import (
    get_texts_by_id,
    create_documents_df,
    edge_case_rows,
    random_text,
)
from waymark.llm.packing import (
    assemble_sequences,
    pack_documents,
    assign_pieces_to_sequences,
    tokenize_into_pieces,
)
from waymark.llm.packing_plan import plan_sequences, round_up_lengths
from waymark.llm.queries import PACKING_TOKENIZER
from waymark.llm.vocabulary import tokenizer_path


def validate_and_count_sequences(histogram, capacity):
    """Assert that the plan places every piece exactly once within capacity, and return its sequence count."""
    runs = plan_sequences(histogram, capacity)
    placed_counts = Counter()
    for run in runs:
        assert (
            run.sequences > 0
            and 0 <= run.room == capacity - sum(run.lengths) < capacity
        )
        for length in run.lengths:
            placed_counts[length] += run.sequences
    assert placed_counts == Counter(histogram)
    return sum(run.sequences for run in runs)


def test_round_up_lengths_creates_equal_sized_groups():
    assert round_up_lengths({90: 1, 80: 4, 70: 1, 60: 2}, groups=3) == {
        90: 3,
        80: 3,
        60: 2,
    }


def test_plan_beats_best_fit_decreasing_on_its_worst_case():
    assert (
        validate_and_count_sequences({510: 600, 270: 600, 260: 600, 230: 1200}, 1000)
        == 900
    )


def test_plan_places_all_pieces_of_random_histograms():
    rng = random.Random(7)
    for _ in range(150):
        capacity = rng.randint(1, 60)
        validate_and_count_sequences(
            Counter(rng.randint(1, capacity) for _ in range(rng.randint(0, 200))),
            capacity,
        )
    with pytest.raises(ValueError, match="length"):
        plan_sequences({11: 1}, 10)


@pytest.mark.parametrize("copies", [1, 10**7])
def test_plan_is_near_lower_bound_at_any_corpus_size(copies):
    rng = random.Random(8)
    length_counts = Counter(
        int(rng.lognormvariate(6.5, 1)) % 2048 + 1 for _ in range(50_000)
    )
    histogram = {length: count * copies for length, count in length_counts.items()}
    assert (
        validate_and_count_sequences(histogram, 2048)
        <= 1.001 * sum(length * count for length, count in histogram.items()) / 2048
    )


def make_mixed_length_rows():
    """Build short texts, many equal-length texts, texts close to a multiple of 64 tokens, and edge cases."""
    boundary_rows = [(1000 + count, " the" * count) for count in (62, 63, 64, 127, 128)]
    rows = [
        *((n, random_text(n, n % 23)) for n in range(300)),
        *((n, "hot") for n in range(300, 500)),
        *boundary_rows,
    ]
    return rows + [row for row in edge_case_rows() if row != (None, None)]


def reference_token_ids(rows):
    tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
    texts = {**get_texts_by_id(rows), None: random_text("twice", 60)}
    return {doc_id: [*tokenizer.encode(text).ids, 0] for doc_id, text in texts.items()}


def unpack_token_ids(sequence):
    return np.frombuffer(sequence.ids, "<u4").tolist()


def test_sequences_contain_all_document_token_ids(spark, many_partitions):
    pieces_df = tokenize_into_pieces(
        create_documents_df(spark, make_mixed_length_rows()),
        tokenizer_path(PACKING_TOKENIZER),
        capacity=64,
    )
    assigned_df = assign_pieces_to_sequences(pieces_df, capacity=64)
    sequences = {
        row.sequence_id: unpack_token_ids(row)
        for row in assemble_sequences(assigned_df).collect()
    }
    restored = defaultdict(list)
    for piece in sorted(assigned_df.collect(), key=lambda piece: piece.piece):
        assert piece.start == len(restored[piece.doc_id]) and (
            piece.piece == 0 or piece.length == 64
        )
        restored[piece.doc_id] += sequences[piece.sequence_id][
            piece.offset : piece.offset + piece.length
        ]

    assert restored == reference_token_ids(make_mixed_length_rows())
    total_tokens = sum(map(len, restored.values()))
    assert (
        sum(map(len, sequences.values())) == total_tokens
        and max(map(len, sequences.values())) == 64
    )
    assert (
        sorted(sequences) == list(range(len(sequences)))
        and len(sequences) <= 1.01 * total_tokens / 64
    )


def test_packed_sequences_unpack_into_original_pieces(spark, many_partitions):
    sequences = pack_documents(
        create_documents_df(spark, make_mixed_length_rows()),
        tokenizer_path(PACKING_TOKENIZER),
        64,
    ).collect()
    actual_pieces = Counter(
        (doc_id, *unpack_token_ids(row)[start:stop])
        for row in sequences
        for doc_id, (start, stop) in zip(row.doc_ids, pairwise([*row.offsets, None]))
    )
    expected = reference_token_ids(make_mixed_length_rows())
    piece_ends = [
        (doc_id, end)
        for doc_id, ids in expected.items()
        for end in range(len(ids), 0, -64)
    ]
    assert actual_pieces == Counter(
        (doc_id, *expected[doc_id][max(end - 64, 0) : end])
        for doc_id, end in piece_ends
    )
    assert (
        len({row.sequence_id for row in sequences})
        == len(sequences)
        <= 1.01 * sum(map(len, expected.values())) / 64
    )
    assert max(len(unpack_token_ids(row)) for row in sequences) == 64


def test_rejects_id_bytes_too_small_for_vocabulary(spark):
    with pytest.raises(ValueError, match="do not fit"):
        pack_documents(
            create_documents_df(spark, []),
            tokenizer_path(PACKING_TOKENIZER),
            id_bytes=1,
        )


def test_empty_table(spark):
    assert (
        pack_documents(
            create_documents_df(spark, []), tokenizer_path(PACKING_TOKENIZER)
        ).count()
        == 0
    )
