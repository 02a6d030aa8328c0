"""Test URL rules, segmentation against brute force, and the classifier on held-out hosts. All hosts are synthetic."""

import itertools
import math
import random

import pytest

from tests.support import assert_same_rows, create_df, to_sorted_rows
from waymark.llm.queries import url_verdicts
from waymark.llm.urls import (
    UrlClassifier,
    tokenize_urls,
    count_words,
    classify_urls,
    most_likely_segmentation,
)

PAGES_SCHEMA = {
    "page_id": "bigint",
    "url": "string",
    "html": "string",
    "host": "string",
    "verdict": "string",
}
RULES_SCHEMA = {"host": "string", "path": "string", "verdict": "string"}


def run_url_verdicts(spark, input_dir, rows):
    create_df(spark, PAGES_SCHEMA, rows).write.parquet(str(input_dir / "pages.parquet"))
    return url_verdicts(spark, str(input_dir))


def test_applies_longest_matching_rule_and_falls_back_to_classifier(spark, tmp_path):
    long_host = "a." * 3000 + "b" * 3000
    cases = [
        (
            "https://WWW.Example.ORG/es/7?x=/#y",
            "www.example.org",
            "/es/7",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/12#top",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://casinoexample.org/es/", "casinoexample.org", "/es/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
        ("://com/de/a://b", "com", "/de/a://b", "com/de/", "block"),
        ("http://É.com/fr/", "É.com", "/fr/", "com/fr/", "allow"),
        ("http://cheappillsnow.net/en/", "cheappillsnow.net", "/en/", None, "block"),
        ("http://roads.net/en/", "roads.net", "/en/", None, "allow"),
        (f"http://{long_host}/", long_host, "/", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    cases_with_ids = [*enumerate(cases), (0, cases[0]), (None, cases[1])]
    html = "<script>cheappillsnow</script><p>Cheap roads, now</p>"
    verdicts_df = run_url_verdicts(
        spark,
        tmp_path,
        [
            (n, case[0], html if n else None, "mine", "mine")
            for n, case in cases_with_ids
        ],
    )
    assert_same_rows(
        verdicts_df.drop("score", "tokens"),
        [(n, *case[1:]) for n, case in cases_with_ids],
    )
    assert verdicts_df.filter("page_id = 8").first().tokens == "cheap en net now pills"


@pytest.mark.parametrize("name", ["thereareseats", "seaqxthere", "q"])
def test_viterbi_segmentation_matches_brute_force(name):
    counts = {
        "the": 500,
        "there": 80,
        "are": 200,
        "area": 30,
        "rear": 9,
        "re": 3,
        "sea": 20,
        "seats": 7,
        "eats": 8,
    }

    def compute_likelihood(words):
        return math.prod(counts.get(word, 0.1 ** len(word)) / 1000 for word in words)

    separator_combinations = itertools.product(["", " "], repeat=len(name))
    segmentations = [
        "".join(
            separator + letter for separator, letter in zip(separators, name)
        ).split()
        for separators in separator_combinations
    ]
    assert most_likely_segmentation(name, counts, 1000) == max(
        segmentations, key=compute_likelihood
    )


def test_classifier_generalizes_to_held_out_concatenated_hosts(spark):
    rng = random.Random(9)
    neutral_words = ["best", "online", "daily", "world", "club"]
    topics = {
        "bad": ["lucky", "slots", "bonus", "wager"],
        "good": ["garden", "recipe", "museum", "travel", "library"],
    }
    host_labels = {
        "".join(permutation): label
        for label, topic_words in topics.items()
        for combination in itertools.product(topic_words, neutral_words, neutral_words)
        for permutation in itertools.permutations(combination)
    }
    held_out_hosts = set(rng.sample(sorted(host_labels), 150))
    lexicon = " ".join([*neutral_words, *topics["bad"], *topics["good"]])
    unigrams = count_words(
        create_df(spark, {"text": "string"}, [(lexicon,), (None,)]), known=[]
    )

    def create_pages_df(names):
        return create_df(
            spark, PAGES_SCHEMA, [(None, f"http://{name}.test/") for name in names]
        )

    labels_df = create_df(
        spark,
        {"host": "string", "blocked": "boolean"},
        [(f"{name}.test", host_labels[name] == "bad") for name in host_labels],
    )
    classifier = UrlClassifier.train(
        tokenize_urls(
            create_pages_df(host_labels.keys() - held_out_hosts), unigrams
        ).join(labels_df, "host")
    )
    verdicts_df = classify_urls(
        create_pages_df(held_out_hosts),
        create_df(spark, RULES_SCHEMA, []),
        unigrams,
        classifier,
    )
    expected = [
        (f"{name}.test", "block" if host_labels[name] == "bad" else "allow")
        for name in held_out_hosts
    ]
    assert to_sorted_rows(verdicts_df.select("host", "verdict")) == to_sorted_rows(
        expected
    )


def test_empty_table(spark, tmp_path):
    assert run_url_verdicts(spark, tmp_path, []).collect() == []
