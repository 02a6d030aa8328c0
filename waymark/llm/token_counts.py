"""Exact token counting with a fast path for single-token pre-tokens.

Most pre-tokens are vocabulary entries that encode to one token. Vocabulary membership alone does not guarantee this,
since the merges may never produce the entry, so `Vocabulary.load` verifies each entry by encoding it once. Verified
entries are counted with a set lookup, and BPE merges run only on the remaining pre-tokens.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.llm.arrays import row_offsets, map_slices
from waymark.llm.corpus import to_valid_utf8
from waymark.llm.vocabulary import Vocabulary, pretokenize

_BATCH_BYTES = 2**22
_WORD_CACHE_SIZE = 2**18


def make_word_token_counter(vocabulary: Vocabulary) -> Callable[[str], int]:
    """Return a function that counts the tokens in a word."""
    tokenizer = vocabulary.tokenizer()
    whole_tokens = vocabulary.whole_tokens
    normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    split = tokenizer.pre_tokenizer.pre_tokenize_str
    apply_bpe = tokenizer.model.tokenize
    special_patterns = [
        re.escape(token.content)
        for token in tokenizer.get_added_tokens_decoder().values()
    ]
    has_special_token = re.compile("|".join(special_patterns) or "(?!)").search

    def count_word_tokens(word: str) -> int:
        if has_special_token(word):
            return len(tokenizer.encode(word, add_special_tokens=False))
        return sum(
            [
                1 if pretoken in whole_tokens else len(apply_bpe(pretoken))
                for pretoken, _ in split(normalize(word))
            ]
        )

    return count_word_tokens


def add_token_counts(
    docs: DataFrame, tokenizer_file: str, output_col: str = "n_tokens"
) -> DataFrame:
    """Add a column with each text's token count, excluding BOS and EOS tokens.

    A special token's string inside a text counts as one token. Null and empty texts count as 0. Rows are counted
    independently, regardless of id, with no shuffle. An existing `output_col` column is overwritten.
    """
    vocabulary = Vocabulary.load(tokenizer_file)

    @F.arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count_word_tokens = lru_cache(_WORD_CACHE_SIZE)(
            make_word_token_counter(vocabulary)
        )

        def count_text_tokens(texts: pa.Array) -> pa.Array:
            words, text_offsets = pretokenize(texts)
            counts = np.fromiter(
                map(count_word_tokens, words.dictionary.to_numpy(zero_copy_only=False)),
                np.int64,
            )
            return pa.array(
                np.diff(row_offsets(counts[words.indices.to_numpy()])[text_offsets])
            )

        for batch in batches:
            yield map_slices(count_text_tokens, batch, _BATCH_BYTES)

    return docs.withColumn(output_col, count_tokens(to_valid_utf8("text")))
