"""Load BPE tokenizers from `tokenizers` JSON files and pre-tokenize batches so each distinct word is encoded once."""

from __future__ import annotations

import os
import string
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, models


def _byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_LETTER_MASK = _byte_mask(string.ascii_letters.encode())
# UTF-8 leading bytes that can start a whitespace character or a special token.
_POSSIBLE_NON_WORD_MASK = _byte_mask(b"\t\n\v\f\r\x1c\x1d\x1e\x1f <[\xc2\xe1\xe2\xe3")

_PROBE_TEXT = (
    "It's 2024,  don't STOP.. a.b,c\n\nNext \n line\t tab ́e café.  x 世界 ,. end \n"
)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("Pass the folder of the tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, and each text's start offset followed by the final end offset."""
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array without copying `data`. This is the inverse of `to_utf8_buffer`."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)
    )


def find_whitespace_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Flag each space or line feed followed by a word in the same text. No token crosses such a boundary."""
    is_boundary = np.zeros(len(data) + 1, bool)
    space_positions = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
    is_boundary[space_positions] = ~_POSSIBLE_NON_WORD_MASK[data[space_positions + 1]]
    is_boundary[offsets[offsets > 0] - 1] = False
    return is_boundary


def pretokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into independently tokenizable words, and return them with the word offset of each text.

    A word keeps its leading space. A period or comma after a letter starts a new word.
    """
    data, offsets = to_utf8_buffer(texts)
    is_boundary = find_whitespace_boundaries(data, offsets)
    before_punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    is_boundary[before_punctuation + 1] = _LETTER_MASK[data[before_punctuation]]
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return from_utf8_buffer(data, word_offsets).dictionary_encode(), np.searchsorted(
        word_offsets, offsets
    )


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON `definition` and the vocabulary entries verified to encode to a single token.

    Its size depends on the tokenizer file, not the corpus, so it is serialized with tasks and executors need no file.
    """

    definition: str
    whole_tokens: frozenset[str] = frozenset()
    largest_id: int = 0

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Load a tokenizer file. Raise ValueError unless it is a BPE whose tokens do not cross word boundaries."""
        definition = Path(path).read_text(encoding="utf-8")
        tokenizer = cls(definition).tokenizer()
        special_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        probe = _PROBE_TEXT + "".join(
            f"a {special} b\n\n{special}" for special in special_tokens
        )
        words = pretokenize(pa.array([probe]))[0].to_pylist()
        per_word_ids = [
            token_id
            for word in words
            for token_id in tokenizer.encode(word, add_special_tokens=False).ids
        ]
        model = tokenizer.model
        if (
            not isinstance(model, models.BPE)
            or per_word_ids != tokenizer.encode(probe, add_special_tokens=False).ids
        ):
            raise ValueError(f"{path} is not a BPE tokenizer that works word by word")
        entries = tokenizer.get_vocab(with_added_tokens=False)
        token_strings = {
            entry.removesuffix(model.end_of_word_suffix or "") for entry in entries
        }
        whole_tokens = frozenset(
            token for token in token_strings if len(model.tokenize(token)) == 1
        )
        return cls(definition, whole_tokens, max(tokenizer.get_vocab().values()))

    def tokenizer(self) -> Tokenizer:
        """Build a `tokenizers.Tokenizer` with truncation and padding disabled."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer
