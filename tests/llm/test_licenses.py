"""Test license detection against a brute-force word search and on edited notices."""

import random
import re

import pytest

from tests.llm.support import (
    get_texts_by_id,
    create_documents_df,
    edge_case_rows,
    random_text,
    uses_python_udf,
)
from tests.support import assert_same_rows, to_sorted_rows
from waymark.llm.license_texts import NOTICES
from waymark.llm.licenses import find_licenses
from waymark.llm.queries import license_summary

PHRASES = {
    "mit": ["mit", "license"],
    "apache": ["apache", "license"],
    "gpl": ["general", "public", "license"],
}


def test_base_phrases_match_brute_force_search(spark, tmp_path):
    rng = random.Random(5)
    vocabulary = [
        "MIT",
        "mit",
        "License",
        "license",
        "licenses",
        "Apache",
        "general",
        "PUBLIC",
        "MİT",
        "submit",
        "2",
    ]
    separators = [" ", " ", " ", "\n", "-", "_", ", ", "\xa0", ""]
    texts = [
        "".join(rng.choice(vocabulary) + rng.choice(separators) for _ in range(length))
        for length in range(150)
    ]
    rows = [
        *enumerate([*texts, "mit license " * 300, "General Public License"]),
        *edge_case_rows(),
    ]
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = []
    for doc_id, text in get_texts_by_id(rows).items():
        tokens = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
        )
        matches = {
            i: name
            for name, phrase in PHRASES.items()
            for i in range(len(tokens))
            if tokens[i : i + len(phrase)] == phrase
        }
        labels = ",".join(sorted(set(matches.values())))
        first = min(matches, default=None)
        last = max(matches, default=None)
        expected.append(
            (
                doc_id,
                len(tokens),
                len(matches),
                first,
                last,
                labels,
                labels,
                float(bool(matches)),
            )
        )
    assert_same_rows(license_summary(spark, str(tmp_path)), expected)


def test_finds_notices_across_adjacent_alignment_diagonals(spark):
    notice = re.findall(r"\w+", dict(NOTICES)["bsd"])
    num_words = len(notice)
    tokens_by_id = {
        1: [random_text(1, 10), *notice, random_text(2, 10)],
        2: [*notice[:12], "two", "more", *notice[12:25], *notice[26:]],
        3: notice * 2,
        4: notice[: num_words // 2],
        5: [*notice[num_words // 2 :], *notice[: num_words // 2]],
    }
    spans_df = find_licenses(
        create_documents_df(
            spark, {doc_id: " ".join(tokens) for doc_id, tokens in tokens_by_id.items()}
        )
    )
    assert not uses_python_udf(spans_df)
    assert_same_rows(
        spans_df.drop("template"),
        [
            (1, "bsd", 10, num_words + 9, 1.0),
            (2, "bsd", 0, num_words, 1 - 3 / (num_words + 1)),
            (3, "bsd", 0, num_words - 1, 1.0),
            (3, "bsd", num_words, 2 * num_words - 1, 1.0),
        ],
    )


def test_supports_custom_templates_of_any_length(spark):
    docs = create_documents_df(spark, {1: "Marked PROPRIETARY; see CC BY-NC 4.0"})
    spans_df = find_licenses(docs, [("closed", "Proprietary"), ("nc", "cc by nc")])
    assert to_sorted_rows(spans_df.select("label", "first_word", "last_word")) == [
        ("closed", 1, 1),
        ("nc", 3, 5),
    ]
    with pytest.raises(ValueError, match="no words"):
        find_licenses(docs, [("none", "...")])


def test_empty_table(spark):
    assert find_licenses(create_documents_df(spark, [])).count() == 0
