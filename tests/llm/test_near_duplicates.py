"""Test SetSketch properties, and near-duplicate groups against a brute-force pairwise comparison."""

import random

import numpy as np
import pytest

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
from tests.support import assert_same_rows, create_df, to_sorted_rows
from waymark.llm.banding import LshBanding
from waymark.llm.near_duplicates import near_duplicate_groups
from waymark.llm.prefix_filter import pairs_across_components
from waymark.llm.setsketch import JointLikelihood, sketch_sets
from waymark.llm.shingles import Similarity

MEMBERS_SCHEMA = {"id": "bigint", "text": "string", "component": "bigint"}


def build_sketches(*sets):
    return sketch_sets(
        np.concatenate(sets), np.array([len(elements) for elements in sets])
    )


def test_elementwise_max_of_sketches_equals_sketch_of_union():
    elements = np.random.default_rng(1).integers(2**64, size=3000, dtype=np.uint64)
    singleton, left, right, union, empty = build_sketches(
        elements[:1], elements[1:2000], elements[1500:], elements, elements[:0]
    )
    assert (
        (np.maximum.reduce([singleton, left, right]) == union).all()
        and singleton.all()
        and not empty.any()
    )


@pytest.mark.parametrize(
    ("left", "right", "shared"),
    [(200, 200, 100), (185, 185, 170), (200, 170, 170), (9, 9, 9)],
)
def test_joint_likelihood_estimates_jaccard_index(left, right, shared):
    unions = np.random.default_rng(2).integers(
        2**64, size=(300, left + right - shared), dtype=np.uint64
    )
    pairs = (
        build_sketches(*unions[:, :left]),
        build_sketches(*unions[:, -right:]),
        np.full(300, left),
        np.full(300, right),
    )
    likelihood = JointLikelihood(*pairs)
    jaccard = shared / (left + right - shared)
    assert (
        abs(likelihood.estimate().mean() - jaccard) < 0.01
        and likelihood.estimate().std() < 0.035
    )
    assert set(likelihood.may_reach(0.85, 1e-6)) == {jaccard >= 0.85}


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.85, 1.0])
def test_lsh_banding_meets_target_false_negative_rate(threshold):
    banding = LshBanding.tuned(threshold, 256, 1e-6)
    assert (
        banding.bands * banding.rows <= 256
        and (1 - threshold**banding.rows) ** banding.bands <= 1e-6
    )


def make_edge_case_corpus():
    """Build near-duplicates around the threshold, a transitive chain, texts sharing a long passage, and short texts."""
    rng = random.Random(3)
    base_words = words("base", 120)
    chain_words = words("chain", 200)
    boundary_words = words("border", 24)
    texts = [
        " ".join(apply_random_edits(rng, base_words, rng.randint(0, 4), words(n, 9)))
        for n in range(120)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 100, 6)]
    texts += [
        f"{random_text('passage', 100)} {random_text(n // 2, 14)} {n % 2}"
        for n in range(60)
    ]
    texts += [" ".join(boundary_words[:length]) for length in (24, 21, 18)]
    texts += ["One two", "one\tTWO\n", "one two three", "É", "é", "a\xa0b", "a b"]
    rng.shuffle(texts)
    return [*enumerate(texts), *edge_case_rows()]


def test_near_duplicate_groups_match_brute_force(spark):
    shingle_sets = {
        doc_id: shingles(text)
        for doc_id, text in get_texts_by_id(make_edge_case_corpus()).items()
    }
    expected = [
        (doc_id, len(shingle_sets[doc_id]), min_id, min_id == doc_id)
        for doc_id, min_id in connected_components(shingle_sets, 85).items()
    ]
    assert_same_rows(
        near_duplicate_groups(
            create_documents_df(spark, make_edge_case_corpus()), Similarity(0.85)
        ),
        expected,
    )


def test_prefix_filter_finds_all_similar_pairs_across_components(spark):
    texts = {
        doc_id: text
        for doc_id, text in get_texts_by_id(make_edge_case_corpus()).items()
        if 0 <= doc_id < 1000
    }
    members_df = create_df(
        spark,
        MEMBERS_SCHEMA,
        [(doc_id, text, doc_id % 3) for doc_id, text in texts.items()],
    )
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    cross_component_pairs = [
        (a, b) for a in shingle_sets for b in shingle_sets if a < b and a % 3 != b % 3
    ]
    similar_pairs = {
        (a, b)
        for a, b in cross_component_pairs
        if 5 * len(shingle_sets[a] & shingle_sets[b])
        >= 4 * len(shingle_sets[a] | shingle_sets[b])
    }
    assert similar_pairs and similar_pairs <= set(
        to_sorted_rows(pairs_across_components(members_df, Similarity()))
    ) <= set(cross_component_pairs)


def test_prefix_filter_skips_shared_passage_and_same_component_pairs(spark):
    shared_passage_rows = [
        (n, f"{random_text('passage', 100)} {random_text(n, 14)}", n)
        for n in range(1500)
    ]
    same_component_rows = [
        (-n, f"{random_text('copy', 100)} {n}", -1) for n in range(1, 1500)
    ]
    assert (
        pairs_across_components(
            create_df(spark, MEMBERS_SCHEMA, shared_passage_rows + same_component_rows),
            Similarity(),
        ).count()
        == 0
    )


def test_empty_table(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).count() == 0
