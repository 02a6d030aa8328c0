"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    get_texts_by_id,
    create_documents_df,
    edit_distances,
    apply_random_edits,
    edge_case_rows,
    random_text,
    uses_python_udf,
)
from tests.support import assert_same_rows, create_df, to_sorted_rows
from waymark.llm import lines
from waymark.llm.edit_distance import is_within_edit_distance


@pytest.mark.parametrize("max_edits", [0, 1, 2, 5])
def test_banded_edit_distance_matches_full_matrix(spark, max_edits):
    rng = random.Random(max_edits)
    alphabet = "ab^\U0001f30d"
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 24))) for _ in range(1500)]
    pairs = [
        (
            text,
            "".join(
                apply_random_edits(
                    rng, text, rng.randint(0, 2 * max_edits + 2), alphabet
                )
            ),
        )
        for text in texts
    ]
    expected = [(a, b, edit_distances(a, b)[-1] <= max_edits) for a, b in pairs] + [
        (None, "a", False)
    ]
    pairs_df = create_df(spark, {"a": "string", "b": "string"}, expected)
    assert_same_rows(
        pairs_df.withColumn("near", is_within_edit_distance("a", "b", max_edits)),
        expected,
    )


def make_edge_case_corpus():
    """Build documents from edited lines near the length thresholds and clusters that differ by a number, code or typo."""
    rng, all_lines = random.Random(4), []
    for length in [*range(8, 64), 500]:
        line = random_text(length, 100).replace(" ", "-")[:length]
        all_lines += [
            "".join(apply_random_edits(rng, line, rng.randint(0, 4), "xyé"))
            for _ in range(6)
        ]
    all_lines += [
        f"This page has been viewed by our readers {rng.randrange(100_000)} times"
        for _ in range(300)
    ]
    all_lines += [
        f"https://example.com/archive/articles/{rng.randrange(16**4):x}"
        for _ in range(300)
    ]
    all_lines += [
        "".join(
            apply_random_edits(rng, random_text("typo", 15), rng.randint(1, 4), "xyz")
        )
        for _ in range(300)
    ]
    all_lines += [
        "Home",
        " Home\r",
        "Home\t",
        "\tHome",
        "Home\x0b",
        "Homé",
        "Homes",
        "",
        " ",
    ] * 20
    rng.shuffle(all_lines)
    return [*((n, "\n".join(all_lines[n::90])) for n in range(90)), *edge_case_rows()]


@pytest.mark.parametrize("max_edits", [2, 3])
def test_repeated_lines_match_brute_force(spark, max_edits):
    texts = get_texts_by_id(make_edge_case_corpus()).items()
    line_rows = [
        (doc_id, n, line.strip(" \t\r"))
        for doc_id, text in texts
        for n, line in enumerate(text.split("\n"))
    ]
    lines_df = create_df(
        spark, {"doc_id": "bigint", "line_no": "int", "line": "string"}, line_rows
    ).filter("line != ''")
    allowed_edits = f"least(length(a.line), length(b.line)) * {max_edits} DIV 36"
    is_near_duplicate = (
        f"levenshtein(a.line, b.line, {max_edits}) BETWEEN 0 AND {allowed_edits}"
    )
    join_condition = F.expr(
        f"(b.doc_id, b.line_no) < (a.doc_id, a.line_no) AND (a.line = b.line OR {is_near_duplicate})"
    )
    pairs_df = lines_df.alias("a").join(lines_df.alias("b"), join_condition)
    expected = to_sorted_rows(
        pairs_df.groupBy("a.doc_id", "a.line_no").agg(F.expr("any(a.line = b.line)"))
    )
    assert_same_rows(
        lines.repeated_lines(
            create_documents_df(spark, make_edge_case_corpus()), max_edits
        ),
        expected,
    )


def test_edit_threshold_depends_on_shorter_line(spark):
    # The lines and their typos are synthetic.
    cases = [
        (17, 1, False),
        (18, 1, True),
        (23, 1, True),
        (35, 1, True),
        (35, 2, False),
        (36, 2, True),
    ]
    original_lines = [
        random_text(n, 20).replace(" ", "-")[:length]
        for n, (length, _, _) in enumerate(cases)
    ]
    edited_lines = [
        line[:5] + "," * edits + line[5:]
        for line, (_, edits, _) in zip(original_lines, cases)
    ]
    duplicates_df = lines.repeated_lines(
        create_documents_df(
            spark, {1: "\n".join(original_lines), 2: "\n".join(edited_lines)}
        )
    )
    assert_same_rows(
        duplicates_df,
        [(2, n, False) for n, (_, _, is_duplicate) in enumerate(cases) if is_duplicate],
    )


def test_removes_repeated_lines_without_python_udfs(spark, monkeypatch):
    def check_no_udf_and_store(df, original_stored=lines.stored):
        assert not uses_python_udf(df)
        return original_stored(df)

    monkeypatch.setattr(lines, "stored", check_no_udf_and_store)
    notice = "All rights reserved by the owners, 2025."
    rows = [
        (1, f"{notice}\nfirst"),
        (2, f"second\n\n{notice.replace('5', '6')}\nsecond\nlast\n"),
        (3, "first\n \n"),
        (4, None),
        (5, ""),
        (None, "first"),
    ]
    docs = create_documents_df(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    cleaned_df = lines.remove_repeated_lines(docs)
    assert cleaned_df.dtypes == docs.dtypes and not uses_python_udf(cleaned_df)
    expected = [
        (*rows[0], 46),
        (2, "second\n\nlast\n", 13),
        (4, None, None),
        (5, "", 0),
        (None, "first", 5),
    ]
    assert_same_rows(cleaned_df.select("doc_id", "text", "n_chars"), expected)
    assert to_sorted_rows(cleaned_df.select("repeats", "kept").distinct()) == [
        ("my repeats", "my kept")
    ]


def test_repeated_lines_does_not_shuffle_text_column(
    spark, many_partitions, monkeypatch, capsys
):
    def explain_and_store(df, original_stored=lines.stored):
        df.explain("formatted")
        return original_stored(df)

    monkeypatch.setattr(lines, "stored", explain_and_store)
    texts = {
        n: f"{random_text(n, 30)}\n All rights reserved by the owners, 202{n}.\r"
        for n in (1, 2)
    }
    assert_same_rows(
        lines.repeated_lines(create_documents_df(spark, texts).localCheckpoint()),
        [(2, 1, False)],
    )
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert exchange_inputs and not any(
        re.search(r"\btext#", columns) for columns in exchange_inputs
    )


def test_empty_table(spark):
    assert lines.build_line_dedup_report(create_documents_df(spark, [])).count() == 0
