"""Test passage deduplication against a brute-force comparison of all word windows and paragraph pairs."""

import random
import textwrap
from collections import Counter

from tests.llm.support import (
    get_texts_by_id,
    connected_components,
    create_documents_df,
    apply_random_edits,
    edge_case_rows,
    random_text,
    shingles,
    words,
)
from tests.support import assert_same_rows, to_sorted_rows
from waymark.llm.passages import (
    remove_word_spans,
    build_passage_dedup_report,
    remove_repeated_passages,
    repeated_passages,
)


def make_edge_case_corpus():
    """Build overlapping excerpts of one text at arbitrary offsets, near-duplicate paragraphs, and periodic texts."""
    rng = random.Random(11)
    source = words("source", 400)
    paragraph = words("paragraph", 90)
    texts = []
    for n in range(80):
        start = rng.randrange(330)
        excerpt = source[start : start + rng.randint(30, 70)]
        texts.append(
            " ".join(
                [
                    random_text(f"a{n}", n),
                    *excerpt,
                    random_text(f"b{n}", rng.randint(0, 80)),
                ]
            )
        )
    for n in range(40):
        edited_words = apply_random_edits(
            rng, paragraph, rng.randint(1, 4), words(n, 5)
        )
        texts.append(
            f"{random_text(f'c{n}', 7)}\n{' '.join(edited_words)}\n{random_text(f'd{n}', 60)}"
        )
    for n, period in enumerate([1, 1, 2, 2, 7, 7, 24, 24, 30, 60]):
        periodic_words = (words(f"loop{period}", period) * 200)[
            n : n + rng.choice([50, 55, 130])
        ]
        texts.append(" ".join([random_text(f"e{n}", n), *periodic_words]))
    rng.shuffle(texts)
    texts += ["echo " * length for length in (51, 50, 50, 50, 49, 300)]
    return [*enumerate(texts), *edge_case_rows()]


def test_repeated_passages_match_brute_force_and_leave_no_duplicates(spark):
    texts = get_texts_by_id(make_edge_case_corpus())
    spans = to_sorted_rows(
        repeated_passages(create_documents_df(spark, make_edge_case_corpus()))
    )
    removed_positions = {
        (doc_id, position)
        for doc_id, start, stop, _ in spans
        for position in range(start, stop)
    }
    assert len(removed_positions) == sum(stop - start for _, start, stop, _ in spans)

    paragraphs = {}
    exact_dup_positions = set()
    seen_windows = set()
    remaining_counts = Counter()
    for doc_id, text in texts.items():
        start, all_words = 0, text.split()
        for line in text.split("\n"):
            if (num_words := len(line.split())) >= 50:
                paragraphs[doc_id, start, start + num_words] = shingles(line)
            start += num_words
        for start in range(len(all_words) - 49):
            window = tuple(all_words[start : start + 50])
            positions = {(doc_id, start + n) for n in range(50)}
            exact_dup_positions |= positions if window in seen_windows else set()
            seen_windows.add(window)
            remaining_counts[window] += removed_positions.isdisjoint(positions)
    near_dup_spans = [
        span
        for span, first_span in connected_components(paragraphs, 80).items()
        if span != first_span
    ]
    near_dup_positions = {
        (doc_id, position)
        for doc_id, start, stop in near_dup_spans
        for position in range(start, stop)
    }
    assert (
        near_dup_positions - exact_dup_positions
        and removed_positions == near_dup_positions | exact_dup_positions
    )
    assert max(remaining_counts.values()) == 1


def test_removes_duplicate_passage_at_exact_word_boundaries(spark):
    passage = random_text("passage", 50)
    short_passage = random_text("short", 49)
    texts = {
        1: f"{random_text(1, 90)} {passage} {random_text(2, 90)} {short_passage}",
        2: f"{short_passage} {random_text(3, 70)} {passage.upper()} {random_text(4, 70)}",
        3: f"Before\n{passage.replace(' ', chr(10))} after",
        4: passage,
        5: None,
    }
    docs = create_documents_df(spark, [*texts.items(), (None, passage)])
    cleaned_df = remove_repeated_passages(docs)
    expected = {
        **texts,
        2: f"{short_passage} {random_text(3, 70)} {random_text(4, 70)}",
        3: "Before\nafter",
        4: "",
        None: passage,
    }
    assert cleaned_df.columns == docs.columns
    assert_same_rows(
        cleaned_df.select("doc_id", "text", "passages"),
        [(*row, "my passages") for row in expected.items()],
    )


def test_detects_near_duplicate_passage_regardless_of_line_wrapping(spark):
    # The passage and its edits are synthetic. No two variants share 50 consecutive words.
    def make_variant(replacement, width):
        return textwrap.fill(
            " ".join(
                replacement if n % 45 == 44 else word
                for n, word in enumerate(words(0, 130))
            ),
            width,
        )

    texts = {
        1: make_variant("one", 70),
        2: f"{random_text(2, 8)}\n \r\n{make_variant('two', 40)}\n\n{random_text(3, 8)}",
        3: f"{random_text(4, 60)}\n{make_variant('three', 90)}",
        4: make_variant("four", 10_000),
        5: make_variant("five", 20),
        6: random_text(6, 40),
    }
    spans_df = repeated_passages(create_documents_df(spark, texts, partitions=1))
    assert_same_rows(
        spans_df, [(2, 8, 138, 1), (3, 60, 190, 1), (4, 0, 130, 1), (5, 0, 130, 1)]
    )


def test_remove_word_spans_preserves_other_whitespace():
    assert remove_word_spans(" a  b c\nd e\tf g ", [(5, 7), (2, 3)]) == " a  b\nd e"


def test_empty_table(spark):
    assert build_passage_dedup_report(create_documents_df(spark, [])).collect() == []
