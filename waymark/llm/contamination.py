"""Detect benchmark contamination in documents with approximate matching based on the pigeonhole principle.

An item that allows k word substitutions, insertions or deletions is split into k + 1 segments, so every match contains
at least one segment unchanged. An Aho-Corasick automaton finds all segments in a text, and Myers' bit-parallel
algorithm (1999) computes the edit distance around each hit. The search runs map-side; only the matches are shuffled.

A document often contains only part of an item: the question without its answer, a quotation, or what remains after
line deduplication. These excerpts (whole lines and sliding word windows) are matched in the same way as the full item.
"""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.llm.corpus import drop_documents, get_valid_texts, to_valid_utf8
from waymark.operators.joins import skew_join, union_all
from waymark.operators.ordering import add_exclusive_running_sum
from waymark.runtime import stored

# Kana and Han are written without spaces, so each character counts as one word.
_WORD_PATTERN = re.compile(r"[^\W぀-ヿ㐀-鿿]+|\w")
_MATCH_COLUMNS = ("item", "first_word", "last_word", "edits", "item_words")


def tokenize_words(text: str) -> list[str]:
    """Split a text into NFKC-normalized, case-folded words, ignoring punctuation and whitespace."""
    return _WORD_PATTERN.findall(unicodedata.normalize("NFKC", text).casefold())


def extract_excerpts(text: str, min_words: int) -> list[list[str]]:
    """Return the words of the shortest run of whole lines with at least `min_words` words, for each starting line."""
    lines = [words for line in text.splitlines() if (words := tokenize_words(line))]
    runs_by_start = (
        accumulate(lines[start : start + min_words]) for start in range(len(lines))
    )
    return [
        excerpt
        for runs in runs_by_start
        if (excerpt := next((run for run in runs if len(run) >= min_words), None))
    ]


def sliding_windows(words: list[str], width: int) -> list[list[str]]:
    """Return every window of `width` consecutive words."""
    return [words[start : start + width] for start in range(len(words) - width + 1)]


def find_best_match_end(
    pattern: Sequence[str], words: Sequence[str]
) -> tuple[int, int]:
    """Return the minimum edit distance from `pattern` to any span of `words`, and the end of the first such span."""
    position_masks: dict[str, int] = defaultdict(int)
    for position, word in enumerate(pattern):
        position_masks[word] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << (len(pattern) - 1)
    v_pos = full_mask
    v_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, word in enumerate(words, start=1):
        match_mask = position_masks.get(word, 0)
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = diag_zero & v_pos
        distance += bool(h_pos & high_bit) - bool(h_neg & high_bit)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = h_pos << 1 & diag_zero & full_mask
        best = min(best, (distance, end))
    return best


@dataclass(frozen=True)
class MatchTolerance:
    """Thresholds that determine whether a text contains a benchmark item.

    A match may have up to `error_rate` edits per word. Items shorter than `min_words` words must match exactly. Items
    shorter than `phrase_words` can occur anywhere by chance, so they must match the entire text. Whole lines of an
    item match on their own if they have at least `excerpt_words` words, as does any window of the item that retains
    that many words after edits. Set `excerpt_words` to None to match only complete items.
    """

    error_rate: float = 0.2
    min_words: int = 8
    excerpt_words: int | None = 13
    phrase_words: int = 4

    def __post_init__(self):
        if not 0 <= self.error_rate < 1:
            raise ValueError("error_rate must be at least 0 and less than 1")

    @property
    def window_words(self) -> int:
        """The smallest window size that retains `excerpt_words` words after the maximum number of edits."""
        return int((self.excerpt_words - 1) / (1 - Fraction(str(self.error_rate)))) + 1


class _Pattern(NamedTuple):
    item: int
    words: tuple[str, ...]
    budget: int


class ItemIndex:
    """Aho-Corasick index over the segments of a block of (number, text) benchmark items. Built once per task."""

    def __init__(
        self,
        items: Sequence[tuple[int, str]],
        tolerance: MatchTolerance = MatchTolerance(),
    ):
        postings_by_segment = defaultdict(list)
        error_rate = Fraction(str(tolerance.error_rate))
        for item, text in items:
            tokens, min_len = tokenize_words(text), tolerance.excerpt_words
            excerpts = (
                [
                    *extract_excerpts(text, min_len),
                    *sliding_windows(tokens, tolerance.window_words),
                ]
                if min_len
                else []
            )
            for words in {
                tuple(candidate) for candidate in (tokens, *excerpts) if candidate
            }:
                if len(words) < tolerance.min_words:
                    phrase = f" {' '.join(words)} "
                    segment = (
                        phrase
                        if len(words) >= tolerance.phrase_words
                        else f"^{phrase}$"
                    )
                    postings_by_segment[segment].append(
                        (_Pattern(item, words, 0), len(words))
                    )
                    continue
                num_segments = int(error_rate * len(words)) + 1
                pattern = _Pattern(item, words, num_segments - 1)
                for start, stop in pairwise(
                    len(words) * i // num_segments for i in range(num_segments + 1)
                ):
                    postings_by_segment[f" {' '.join(words[start:stop])} "].append(
                        (pattern, stop)
                    )
        self._automaton = ahocorasick.Automaton()
        for segment, postings in postings_by_segment.items():
            self._automaton.add_word(segment, postings)
        self._automaton.make_automaton()

    def _windows(self, words: list[str]) -> Iterator[tuple[_Pattern, int, int]]:
        """Yield (pattern, start, stop) for candidate spans of `words` around segment hits, merging overlaps."""
        haystack = f"^ {' '.join(words)} $"
        starts_by_pattern = defaultdict(set)
        words_read, char_offset = -1, 0
        for hit_end, postings in (
            self._automaton.iter(haystack) if len(self._automaton) else ()
        ):
            words_read = words_read + haystack.count(" ", char_offset, hit_end + 1)
            char_offset = hit_end + 1
            for pattern, stop in postings:
                starts_by_pattern[pattern].add(words_read - stop)
        for pattern, starts in starts_by_pattern.items():
            span_start, *other_starts = sorted(starts)
            for start, next_start in pairwise([span_start, *other_starts, None]):
                if (
                    next_start is None
                    or next_start - start > len(pattern.words) + 2 * pattern.budget
                ):
                    yield pattern, max(span_start - pattern.budget, 0), start + len(
                        pattern.words
                    ) + pattern.budget
                    span_start = next_start

    def search(self, text: str) -> list[tuple[int, ...]]:
        """Return the best match per item as `_MATCH_COLUMNS`: longest pattern, then fewest edits, then earliest."""
        words = tokenize_words(text)
        matches = defaultdict(list)
        for (item, pattern, max_edits), start, stop in self._windows(words):
            edits, end = find_best_match_end(pattern, words[start:stop])
            if edits <= max_edits:
                _, length = find_best_match_end(
                    pattern[::-1], words[start : start + end][::-1]
                )
                matches[item].append(
                    (-len(pattern), edits, start + end - length, start + end - 1)
                )
        best_matches = {
            item: min(item_matches) for item, item_matches in matches.items()
        }
        return [
            (item, first, last, edits, -neg_size)
            for item, (neg_size, edits, first, last) in best_matches.items()
        ]


def _search_block(
    texts: DataFrame, items: list[tuple[int, str]], tolerance: MatchTolerance
) -> DataFrame:
    broadcast_items = texts.sparkSession.sparkContext.broadcast(items)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(broadcast_items.value, tolerance)
        for batch in batches:
            match_rows = [
                (i, *match)
                for i, text in enumerate(batch["text"])
                for match in index.search(text.as_py())
            ]
            if match_rows:
                row_indices, *columns = map(pa.array, zip(*match_rows))
                yield pa.record_batch(
                    [batch["doc_id"].take(row_indices), *columns],
                    ["doc_id", *_MATCH_COLUMNS],
                )

    id_type = texts.schema["doc_id"].dataType.simpleString()
    schema = ", ".join(
        [f"doc_id {id_type}", *(f"{name} long" for name in _MATCH_COLUMNS)]
    )
    matches = stored(texts.mapInArrow(search_partition, schema))
    broadcast_items.unpersist()
    return matches


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_chars: int = 2**21,
) -> DataFrame:
    """Return one row for each document and each `benchmark` item (item_id, text) that it contains.

    The columns are doc_id, item_id, the match's zero-based `first_word` and `last_word`, its number of `edits`, and
    `item_words`, the length of the matched item or excerpt. Items are broadcast in blocks of up to `block_chars`
    characters plus one item, and each block requires one scan of the documents.

    Texts and items that are null or have no words never match. Duplicate items count once, and identical items with
    different ids are all reported. Documents are deduplicated by id, those with a null id are dropped, and other
    columns are ignored. The result is empty if either input is empty.
    """
    texts = get_valid_texts(docs).withColumn("text", to_valid_utf8("text"))
    items = benchmark.select("item_id", to_valid_utf8("text").alias("text")).distinct()
    offsets = stored(
        add_exclusive_running_sum(
            items.select("text").distinct(), F.length("text") + 1, ["text"], "item"
        )
    )
    max_offset = offsets.agg(F.max("item")).first()[0] or 0
    block_matches = []
    for block_start in range(0, max_offset + 1, block_chars):
        block = offsets.filter(
            F.col("item").between(block_start, block_start + block_chars - 1)
        ).select("item", "text")
        if (rows := block.collect()) or not block_matches:
            block_matches.append(
                _search_block(texts, list(map(tuple, rows)), tolerance)
            )
    matches = skew_join(
        union_all(block_matches),
        skew_join(items, offsets, ["text"]).drop("text"),
        ["item"],
        "inner",
    )
    return matches.select("doc_id", "item_id", *_MATCH_COLUMNS[1:])


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Drop documents that contain any `benchmark` item."""
    return drop_documents(docs, find_contamination(docs, benchmark, tolerance))
