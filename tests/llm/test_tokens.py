"""Test token counts and token IDs against the `tokenizers` library applied to whole texts."""

import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.support import create_documents_df, edge_case_rows
from tests.support import assert_same_rows, read_sample_rows
from waymark.llm.queries import (
    COUNTING_TOKENIZER,
    PACKING_TOKENIZER,
    document_token_counts,
)
from waymark.llm.token_counts import add_token_counts, make_word_token_counter
from waymark.llm.token_ids import Encoder, validate_byte_level_bpe
from waymark.llm.vocabulary import Vocabulary, tokenizer_path

TEXT_FRAGMENTS = [
    *[
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\t",
        "\r\n",
        "\x1c",
        "\x85",
        "\xa0",
        " ",
        "　",
        "​",
        "\x00",
    ],
    *[
        ".",
        ",",
        "'",
        "'s",
        "'LL",
        "!",
        "7",
        "2024",
        "the",
        "The",
        "unbelievably",
        "é",
        "́",
        "İ",
    ],
    *[
        "ΟΣ",
        "世界",
        "\U0001f30d",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "</w>",
    ],
]


def make_edge_case_texts():
    rng = random.Random(6)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 12))) for _ in range(6000)
    ]


def reference_token_ids(tokenizer_name, texts):
    encodings = Tokenizer.from_file(tokenizer_path(tokenizer_name)).encode_batch(
        texts, add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, PACKING_TOKENIZER])
def test_token_counts_match_reference_tokenizer(spark, name):
    rows = [*enumerate(make_edge_case_texts()), *edge_case_rows()]
    expected = [
        (doc_id, len(ids))
        for (doc_id, _), ids in zip(
            rows, reference_token_ids(name, [text or "" for _, text in rows])
        )
    ]
    counts_df = add_token_counts(
        create_documents_df(spark, rows), tokenizer_path(name), "count"
    )
    assert_same_rows(counts_df.select("doc_id", "count"), expected)


def test_token_ids_match_reference_tokenizer():
    characters = [
        chr(code_point)
        for code_point in range(0x32400)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        *make_edge_case_texts(),
        "",
        *(f"a{character}'s" for character in characters),
    ]
    encoder = Encoder(Vocabulary.load(tokenizer_path(PACKING_TOKENIZER)))
    actual_ids = [ids.tolist() for ids in encoder.encode(pa.array(texts))]
    assert [
        text
        for text, actual, expected in zip(
            texts, actual_ids, reference_token_ids(PACKING_TOKENIZER, texts)
        )
        if actual != expected
    ] == []
    assert [len(ids) for ids in encoder.encode(pa.array(["", ""]))] == [0, 0]


def test_encodes_very_long_runs_of_one_character():
    texts = [f"before{character * 1_100_000}after" for character in " \na"]
    encoder = Encoder(Vocabulary.load(tokenizer_path(PACKING_TOKENIZER)))
    assert [
        ids.tolist() for ids in encoder.encode(pa.array(texts))
    ] == reference_token_ids(PACKING_TOKENIZER, texts)


def build_small_tokenizer(path, pre_tokenizer):
    """Write a BPE tokenizer whose vocabulary contains 'abc' but whose merges encode it as 'a' and 'bc'."""
    tokens = ["a", "b", "c", " ", "bc", "ab", "abc", "a "]
    merges = [("b", "c"), ("a", "b"), ("ab", "c"), ("a", " ")]
    tokenizer = Tokenizer(
        models.BPE({token: token_id for token_id, token in enumerate(tokens)}, merges)
    )
    tokenizer.pre_tokenizer = pre_tokenizer
    path.write_text(tokenizer.to_str())
    return str(path)


def test_token_unreachable_by_merges_is_excluded_from_fast_path(tmp_path):
    vocabulary = Vocabulary.load(
        build_small_tokenizer(tmp_path / "small.json", pre_tokenizers.Whitespace())
    )
    assert {
        "ab",
        "bc",
    } <= vocabulary.whole_tokens and "abc" not in vocabulary.whole_tokens
    assert make_word_token_counter(vocabulary)("abc") == 2
    with pytest.raises(ValueError, match="byte-level"):
        validate_byte_level_bpe(vocabulary)


def test_rejects_tokenizer_that_merges_across_words(tmp_path):
    with pytest.raises(ValueError, match="word by word"):
        Vocabulary.load(
            build_small_tokenizer(tmp_path / "small.json", pre_tokenizers.Digits())
        )


def test_empty_table(spark):
    assert (
        add_token_counts(
            create_documents_df(spark, []), tokenizer_path(COUNTING_TOKENIZER)
        ).collect()
        == []
    )


@pytest.mark.samples("sf0.001")
def test_token_count_job_matches_reference_on_sample(spark, sample):
    docs = read_sample_rows(sample, "documents")
    counts = map(
        len, reference_token_ids(COUNTING_TOKENIZER, [doc["text"] for doc in docs])
    )
    expected = [
        (doc["doc_id"], len(doc["text"].encode()), count, count > 2048)
        for doc, count in zip(docs, counts)
    ]
    assert_same_rows(document_token_counts(spark, sample), expected)
