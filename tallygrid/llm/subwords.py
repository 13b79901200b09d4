"""Tokenize words into subwords using a published byte-level BPE vocabulary."""

import base64
import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from tallygrid.llm import arrays
from tallygrid.llm.texts import get_bytes_and_offsets

DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# BPE merging is quadratic in word length, so longer words are split every this many characters.
_MERGE_CHARACTERS = 256


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read a `.tiktoken` rank file, defaulting to the multilingual one in `TOKENIZER_DIR`."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "name a rank file, or set TOKENIZER_DIR to the folder that holds one"
        )
    content = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
    ).read_text()
    entries = (line.split() for line in content.splitlines() if line)
    return {base64.b64decode(subword): int(rank) for subword, rank in entries}


class SubwordTokenizer:
    """Tokenizes each word as if it followed a space, regardless of its context."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        # With no special tokens defined, tiktoken checks for one at every character. A newline is
        # a safe placeholder because it never occurs inside a word.
        self._encoding = tiktoken.Encoding(
            "words",
            pat_str=r" ?[^ \t]+",
            mergeable_ranks=ranks,
            special_tokens={"\n": len(ranks)},
        )
        self._lengths = np.zeros(len(ranks), np.int64)
        self._lengths[list(ranks.values())] = list(map(len, ranks))

    def __call__(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the subword ids of whitespace-free `words` and each word's offset into the ids."""
        data, word_offsets = get_bytes_and_offsets(words)
        text = np.insert(data, word_offsets[:-1], ord(" ")).tobytes().decode()
        if np.diff(word_offsets).max(initial=0) > _MERGE_CHARACTERS:
            text = re.sub(f"[^ ]{{{_MERGE_CHARACTERS}}}", "\\g<0>\t", text)
        ids = self._encoding.encode_to_numpy(text, disallowed_special=()).astype(
            np.int32
        )
        subword_offsets = arrays.lengths_to_offsets(self._lengths[ids])
        return ids, np.searchsorted(
            subword_offsets, word_offsets + np.arange(len(word_offsets))
        )
