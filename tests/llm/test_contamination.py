"""Test benchmark contamination matching against brute-force edit distances for every item and document."""

import random

from tests.llm.support import (
    get_texts_by_id,
    create_documents_df,
    edit_distances,
    apply_random_edits,
    edge_case_rows,
    random_text,
    words,
)
from tests.support import assert_same_rows, create_df, to_sorted_rows
from waymark.llm.contamination import (
    ItemIndex,
    MatchTolerance,
    drop_contaminated,
    find_contamination,
)

BENCHMARK_SCHEMA = {"item_id": "bigint", "text": "string", "item": "string"}


def sliding_windows(tokens, size):
    return [tokens[start : start + size] for start in range(len(tokens) - size + 1)]


def test_finds_all_matches_within_tolerance_with_minimum_edit_distance():
    rng = random.Random(10)
    vocabulary = words("few", 5)
    items = [rng.choices(vocabulary, k=length) for length in (8, 9, 10, 14, 15, 25, 70)]
    index = ItemIndex([(item_id, " ".join(item)) for item_id, item in enumerate(items)])
    match_count = 0
    for _ in range(300):
        source = rng.choice(items)
        prefix, suffix = (
            rng.choices(vocabulary, k=rng.choice([0, 3, 40])) for _ in range(2)
        )
        tokens = [
            *prefix,
            *apply_random_edits(
                rng, source, rng.randint(0, len(source) // 3), vocabulary
            ),
            *suffix,
        ]
        distances = {
            item_id: min(edit_distances(item, tokens, anywhere=True))
            for item_id, item in enumerate(items)
        }
        matches = index.search(" ".join(tokens))
        expected_full = {
            item_id: edits
            for item_id, edits in distances.items()
            if edits <= len(items[item_id]) // 5
        }
        assert {
            item_id: edits
            for item_id, _, _, edits, size in matches
            if size == len(items[item_id])
        } == expected_full
        unmatched_ids = [
            item_id
            for item_id, item in enumerate(items)
            if item_id not in expected_full and len(item) > 16
        ]
        window_distances = {
            n: min(
                min(edit_distances(window, tokens, anywhere=True))
                for window in sliding_windows(items[n], 16)
            )
            for n in unmatched_ids
        }
        partial_matches = {
            item_id: (edits, size)
            for item_id, _, _, edits, size in matches
            if size != len(items[item_id])
        }
        assert partial_matches == {
            item_id: (edits, 16)
            for item_id, edits in window_distances.items()
            if edits <= 3
        }
        for item_id, start, end, edits, size in matches:
            assert (
                min(
                    edit_distances(window, tokens[start : end + 1])[-1]
                    for window in sliding_windows(items[item_id], size)
                )
                == edits
            )
        match_count += len(expected_full)
    assert match_count > 200


def test_matches_subset_of_item_lines_that_meets_minimum_length():
    context = random_text("context", 30)
    question = random_text("question", 7)
    choices = random_text("choices", 6)
    answer = random_text(1, 12)
    item = "\n".join([context, question, "", choices, answer])
    index = ItemIndex([(4, item)])
    assert index.search(f"{context} and again {item}") == [(4, 32, 86, 0, 55)]
    assert index.search(f"before {context} {answer}") == [(4, 1, 30, 0, 30)]
    assert index.search(f"{question} or {choices}") == [(4, 0, 13, 1, 13)]
    assert index.search(f"{answer} {question}") == []
    assert (
        ItemIndex([(4, item)], MatchTolerance(excerpt_words=None)).search(
            f"{context} {answer}"
        )
        == []
    )


def test_short_items_require_exact_match():
    question = words("question", 7)
    phrase = random_text("phrase", 3)
    index = ItemIndex([(1, " ".join(question)), (2, phrase)])
    assert index.search(
        f"{random_text(1, 5)} {' '.join(question)}? {phrase} {random_text(2, 5)}"
    ) == [(1, 5, 11, 0, 7)]
    assert index.search(" ".join([*question[:3], "other", *question[4:]])) == []
    assert index.search(phrase) == [(2, 0, 2, 0, 3)]


def test_matches_partial_line_with_edits():
    item = words("item", 59)
    index = ItemIndex([(1, " ".join(item))])
    assert index.search(" ".join(["before", *item[9:49], "after"])) == [
        (1, 1, 16, 0, 16)
    ]
    edited_excerpt = [
        "other" if n % 8 == 7 else word for n, word in enumerate(item[9:49])
    ]
    assert index.search(" ".join(edited_excerpt)) == [(1, 0, 14, 2, 16)]
    assert all(index.search(" ".join(window)) for window in sliding_windows(item, 13))
    assert not any(
        index.search(" ".join(window)) for window in sliding_windows(item, 12)
    )


def test_matches_across_block_boundaries_and_handles_edge_cases(spark):
    question = words("question", 20)
    long_item = words("long", 30_000)[20_000:20_100]
    items = [
        (1, " ".join(question)),
        (1, " ".join(question)),
        (None, " ".join(question)),
        (2, " ".join(long_item)),
    ]
    items += [(3, "Yes."), (4, None), (5, "?!"), (6, "一二三四五六七八九十")]
    rows = [
        (1, f"{random_text(1, 5)} {', '.join(question).upper()}!\n{random_text(2, 5)}"),
        (
            2,
            " ".join(
                "other" if n % 5 == 2 else word for n, word in enumerate(question)
            ),
        ),
        (
            3,
            " ".join(
                "other" if n % 4 == 2 else word for n, word in enumerate(question)
            ),
        ),
        (4, "yes"),
        (5, "yes and no"),
        (6, "口一二三四口六七八九十口"),
        *edge_case_rows(),
    ]
    matches_df = find_contamination(
        create_documents_df(spark, rows),
        create_df(spark, BENCHMARK_SCHEMA, items),
        block_chars=200,
    )
    expected = [(1, item_id, 5, 24, 0, 20) for item_id in (1, None)] + [
        (2, item_id, 0, 19, 4, 20) for item_id in (1, None)
    ]
    expected += [
        (4, 3, 0, 0, 0, 1),
        (6, 6, 1, 10, 1, 10),
        *((doc_id, 2, 20_000, 20_099, 0, 100) for doc_id in (-5, 2**62)),
    ]
    assert_same_rows(matches_df, expected)


def test_drops_only_contaminated_documents(spark):
    docs = create_documents_df(spark, edge_case_rows())
    benchmark = create_df(spark, BENCHMARK_SCHEMA, [(1, random_text("twice", 20))])
    expected = [
        (doc_id,)
        for doc_id in [*get_texts_by_id(edge_case_rows()), None, None]
        if doc_id != -6
    ]
    assert to_sorted_rows(
        drop_contaminated(docs, benchmark).select("doc_id")
    ) == to_sorted_rows(expected)
    assert find_contamination(create_documents_df(spark, []), benchmark).count() == 0
    assert find_contamination(docs, create_df(spark, BENCHMARK_SCHEMA, [])).count() == 0
