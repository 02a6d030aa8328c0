"""Rule-based URL filtering, with a word-based classifier as the fallback when no rule matches.

Names such as `cheappillsnow` are segmented by Viterbi search under a unigram model, and multinomial naive Bayes scores
the resulting words. Rules, word counts and classifier weights are all joined as DataFrames, so none has a size limit.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.llm.corpus import ascii_lower, to_valid_utf8
from waymark.operators.joins import skew_join
from waymark.runtime import create_report_df, stored

# Keywords for gambling, pharma, adult, fraud and ad sites. Used to label examples when no curated list is available.
BLOCKLIST_WORDS = (
    *("casino", "poker", "roulette", "bets", "betting", "lottery", "jackpot"),
    *("viagra", "cialis", "pills", "steroids"),
    *("porn", "xxx", "adult", "escort"),
    *("spam", "phishing", "malware", "warez", "keygen", "payday"),
    *("ads", "adserver", "popunder"),
)

MAX_WORD_LETTERS = 24

# A hostname label has at most 63 characters. Longer runs of letters are split into multiple names.
_NAME_PATTERN = r"\p{L}{1,63}"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_MARKUP_PATTERN = r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<[^<>]*>"


def parse_host_and_path(url: Column | str) -> list[Column]:
    """Extract a URL's ASCII-lowercased `host` and its `path`. Both are empty if the URL is null or has no '://'."""
    host, path = (
        F.regexp_extract(to_valid_utf8(url), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return [ascii_lower(host).alias("host"), path.alias("path")]


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the `rule` and `rule_verdict` for each (host, path) matched by one of the `rules` (host, path, verdict).

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. The longest rule takes
    precedence, with ties broken by the longer host, then in favor of 'block'.
    """
    max_depth = rules.agg(F.expr(r"max(size(split(host, r'\.')))")).first()[0] or 1
    suffixes_expr = f"explode(array_distinct(transform(sequence(1, {max_depth}), n -> substring_index(host, '.', -n))))"
    rules_by_suffix = rules.select(
        ascii_lower("host").alias("suffix"),
        F.expr("coalesce(path, '') AS prefix"),
        "verdict",
    )
    matches = skew_join(
        urls.selectExpr("host", "path", f"{suffixes_expr} AS suffix"),
        rules_by_suffix,
        ["suffix"],
        "inner",
        F.expr("startswith(path, prefix)"),
    )
    best_rule = F.expr(
        "max(struct(length(suffix || prefix), length(suffix), verdict, suffix || prefix AS rule)) AS best"
    )
    best_matches = matches.groupBy("host", "path").agg(best_rule)
    return best_matches.selectExpr(
        "host", "path", "best.rule", "best.verdict AS rule_verdict"
    )


def extract_visible_text(html: Column | str) -> Column:
    """Strip tags, scripts and styles from HTML."""
    return F.regexp_replace(to_valid_utf8(html), _MARKUP_PATTERN, " ")


def count_words(
    texts: DataFrame, known: Sequence[str] = BLOCKLIST_WORDS, known_count: int = 10
) -> DataFrame:
    """Build a unigram model: the `count` of each lowercased `word` in `text`, plus `known_count` for `known` words."""
    corpus_words = texts.selectExpr(
        f"explode(regexp_extract_all(lower(text), r'{_NAME_PATTERN}', 0)) AS word",
        "1L AS count",
    )
    known_rows = [{"word": word, "count": known_count} for word in known]
    known_words = create_report_df(
        texts.sparkSession, known_rows, {"word": "string", "count": "bigint"}
    )
    return stored(
        corpus_words.union(known_words)
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )


def most_likely_segmentation(
    name: str, counts: Mapping[str, int], total_count: int
) -> list[str]:
    """Return the segmentation of `name` that maximizes the product of word probabilities.

    An out-of-vocabulary word gets a count of one, divided by ten for each of its letters. Ties are broken in favor
    of the longer last word.
    """

    def cost(word: str) -> float:
        return math.log10(total_count) + (
            -math.log10(counts[word]) if word in counts else len(word)
        )

    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        best.append(
            min((best[start][0] + cost(name[start:end]), start) for start in range(end))
        )
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


def segment_names(names: DataFrame, unigrams: DataFrame) -> DataFrame:
    """Segment each distinct `name` into `words`, joining in unigram counts only for that name's substrings."""
    total_count = unigrams.agg(F.sum("count")).first()[0] or 1

    @F.arrow_udf("array<string>")
    def segment(batch: pa.Array, count_maps: pa.Array) -> pa.Array:
        segmentations = [
            most_likely_segmentation(name.as_py(), dict(counts.as_py()), total_count)
            for name, counts in zip(batch, count_maps)
        ]
        return pa.array(segmentations, pa.list_(pa.string()))

    prefixes_expr = f"transform(sequence(1, {MAX_WORD_LETTERS}), letters -> substr(name, start, letters))"
    substrings_expr = f"explode(array_distinct(flatten(transform(sequence(1, length(name)), start -> {prefixes_expr}))))"
    substrings = (
        names.select("name").distinct().selectExpr("name", f"{substrings_expr} AS word")
    )
    known_counts = F.expr(
        "map_from_entries(collect_list(struct(word, count)) FILTER (WHERE count > 0)) AS counts"
    )
    lattices = (
        skew_join(substrings, unigrams, ["word"]).groupBy("name").agg(known_counts)
    )
    return lattices.select("name", segment("name", "counts").alias("words"))


def tokenize_urls(urls: DataFrame, unigrams: DataFrame) -> DataFrame:
    """Return each distinct (`host`, `path`) in the `url` column, with the distinct words of both as `tokens`."""
    parsed_urls = (
        urls.select(*parse_host_and_path("url"))
        .distinct()
        .withColumn("address", _url_key())
    )
    names = parsed_urls.selectExpr(
        "address",
        f"explode(regexp_extract_all(lower(host || path), r'{_NAME_PATTERN}', 0)) AS name",
    )
    segmented = skew_join(
        names, stored(segment_names(names, unigrams)), ["name"], "inner"
    )
    tokens = segmented.groupBy("address").agg(
        F.expr("sort_array(array_distinct(flatten(collect_set(words)))) AS tokens")
    )
    tokenized = parsed_urls.join(tokens, "address", "left")
    return stored(
        tokenized.selectExpr("host", "path", "coalesce(tokens, array()) AS tokens")
    )


def _url_key() -> Column:
    """Hash the host and path into a compact join key, so a long URL is not repeated for each of its words."""
    return F.expr("unhex(sha2(host || path, 256))")


@dataclass(frozen=True)
class UrlClassifier:
    """Multinomial naive Bayes: the log odds of blocking are the `prior` plus the `weight` of each `token`."""

    weights: DataFrame
    prior: float

    @classmethod
    def train(cls, examples: DataFrame, smoothing: float = 0.1) -> UrlClassifier:
        """Fit the classifier on `tokens` and the boolean label `blocked`, skipping examples with a null label.

        The `smoothing` pseudo-count is split between the classes in proportion to their sizes. An equal split
        would bias every rare word toward the minority class.
        """
        class_sizes = (
            examples.groupBy("blocked")
            .agg(F.count("*"), F.sum(F.size("tokens")))
            .collect()
        )
        totals = {
            label: (n_urls, n_tokens or 0) for label, n_urls, n_tokens in class_sizes
        }
        (n_blocked, n_blocked_tokens), (n_allowed, n_allowed_tokens) = (
            totals.get(label, (0, 0)) for label in (True, False)
        )
        by_token = examples.selectExpr("explode(tokens) AS token", "blocked").groupBy(
            "token"
        )
        counts = by_token.agg(
            F.expr("count_if(blocked) AS bad"), F.expr("count_if(NOT blocked) AS good")
        )
        epsilon = smoothing / max(n_blocked_tokens + n_allowed_tokens, 1)
        likelihood_ratio = (F.col("bad") / max(n_blocked_tokens, 1) + epsilon) / (
            F.col("good") / max(n_allowed_tokens, 1) + epsilon
        )
        weights = stored(
            counts.select("token", F.log(likelihood_ratio).alias("weight"))
        )
        return cls(weights, math.log((n_blocked + smoothing) / (n_allowed + smoothing)))

    def score(self, urls: DataFrame) -> DataFrame:
        """Add `score`, the probability of blocking, to distinct URLs with `tokens`. Unseen tokens have zero weight."""
        keyed = urls.withColumn("address", _url_key())
        token_weights = skew_join(
            keyed.selectExpr("address", "explode(tokens) AS token"),
            self.weights,
            ["token"],
            "inner",
        )
        weight_sums = token_weights.groupBy("address").agg(
            F.sum("weight").alias("evidence")
        )
        score = 1 / (1 + F.exp(-self.prior - F.zeroifnull("evidence")))
        return keyed.join(weight_sums, "address", "left").select(
            *urls.columns, score.alias("score")
        )


def label_by_keywords(
    urls: DataFrame, keywords: Sequence[str] = BLOCKLIST_WORDS
) -> DataFrame:
    """Label training examples without a curated list: a URL is `blocked` if any of its `tokens` is in `keywords`."""
    return urls.withColumn("blocked", F.arrays_overlap("tokens", F.lit(list(keywords))))


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    unigrams: DataFrame,
    classifier: UrlClassifier | None = None,
) -> DataFrame:
    """Return page_id, host, path, `rule`, `verdict`, and the classifier's `score` and `tokens` for each page.

    A matching rule determines the verdict. Otherwise it is 'block' for a score above 0.5 and 'allow' for the rest.
    If no classifier is given, one is trained on the pages' own URLs as labeled by `label_by_keywords`, so it learns
    which other words co-occur with the blocklist keywords.

    Every row is classified, regardless of id. A null or malformed URL has no tokens, so it is scored by the prior
    alone. Other columns are ignored, and empty input returns no rows.
    """
    tokenized = tokenize_urls(pages, unigrams)
    scored = (classifier or UrlClassifier.train(label_by_keywords(tokenized))).score(
        tokenized
    )
    scored_with_rules = scored.join(
        match_rules(tokenized, rules), ["host", "path"], "left"
    )
    return skew_join(
        pages.select("page_id", *parse_host_and_path("url")),
        scored_with_rules,
        ["host", "path"],
    ).selectExpr(
        "page_id",
        "host",
        "path",
        "rule",
        "coalesce(rule_verdict, IF(score > 0.5, 'block', 'allow')) AS verdict",
        "score",
        "tokens",
    )
