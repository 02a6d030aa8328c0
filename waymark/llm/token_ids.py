"""Batch encoding of texts to token ids for byte-level BPE tokenizers.

Merges run in tiktoken, which is several times faster than `tokenizers` but ranks by the merged string rather than
the pair. The two agree if ids follow merge order and every token encodes to itself in isolation, which
`validate_byte_level_bpe` checks before a vocabulary is used.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import tiktoken

from waymark.llm.arrays import row_offsets, concat_ranges
from waymark.llm.vocabulary import (
    Vocabulary,
    pretokenize,
    find_whitespace_boundaries,
    from_utf8_buffer,
    to_utf8_buffer,
)

# The ByteLevel pre-tokenizer's split pattern, and the bytes it maps to the code point of the same value.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def validate_byte_level_bpe(vocabulary: Vocabulary) -> None:
    """Raise ValueError unless `Encoder` is guaranteed to produce the same ids as the original tokenizer."""
    definition = json.loads(vocabulary.definition)
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"]
    is_plain_byte_level = (
        pre_tokenizer["type"] == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not definition["normalizer"]
    )
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    ids = [model["vocab"].get(token, -1) for token in merged_tokens]
    if (
        not is_plain_byte_level
        or ids != sorted(set(ids))
        or not vocabulary.whole_tokens.issuperset(merged_tokens)
    ):
        raise ValueError("Token ids need a plain byte-level BPE tokenizer")


class Encoder:
    """Encodes texts as token ids. Each task creates its own instance."""

    def __init__(self, vocabulary: Vocabulary):
        definition = json.loads(vocabulary.definition)
        special_tokens = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        unicode_to_byte = dict(
            enumerate(sorted(set(range(256)) - set(_VISIBLE_BYTES)), start=256)
        )
        ranks = {
            token.translate(unicode_to_byte).encode("latin-1"): token_id
            for token, token_id in definition["model"]["vocab"].items()
            if token not in special_tokens
        }
        self._vocabulary = vocabulary
        self._encoding = tiktoken.Encoding(
            "",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )
        self._token_bytes = np.zeros(self._encoding.n_vocab, np.int32)
        for token, token_id in (
            *ranks.items(),
            *((text.encode(), token_id) for text, token_id in special_tokens.items()),
        ):
            self._token_bytes[token_id] = len(token)

    def _encode_run(self, run: str) -> np.ndarray:
        try:
            return self._encoding.encode_to_numpy(run, allowed_special="all")
        except ValueError:
            # tiktoken's regex engine fails at about a million consecutive whitespace characters.
            return np.array(
                self._vocabulary.tokenizer().encode(run, add_special_tokens=False).ids,
                np.uint32,
            )

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-word offsets. Adjacent words that cannot merge are encoded in one call."""
        data, offsets = to_utf8_buffer(words)
        runs = from_utf8_buffer(
            data,
            np.union1d(
                [0], offsets[~find_whitespace_boundaries(data, offsets)[offsets]]
            ),
        )
        ids = np.concatenate(
            [np.zeros(0, np.uint32), *map(self._encode_run, runs.to_pylist())]
        )
        return ids, np.searchsorted(row_offsets(self._token_bytes[ids]), offsets)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text. A special token's string inside a text is encoded as that token."""
        words, text_offsets = pretokenize(texts)
        ids, offsets = self._encode_words(words.dictionary)
        sizes = np.diff(offsets)
        return [
            ids[concat_ranges(offsets[indices], sizes[indices])]
            for indices in np.split(words.indices.to_numpy(), text_offsets)[1:-1]
        ]
