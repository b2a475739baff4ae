"""Token ids of texts under a byte-level vocabulary kept as a rank file."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable
from functools import lru_cache, partial

import numpy as np

# How the vocabulary's texts are split before their bytes are merged.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
END_OF_TEXT = "<|endoftext|>"
# The pattern's white space, in runs that are far from its limits.
LONG_BLANK = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]{10000,}")


def read_vocabulary(path: str | None = None) -> bytes:
    """The rank file as bytes; by default ``byte_bpe_50k.tiktoken`` in the folder TOKENIZER_DIR.

    The file is read once, where the job starts, and travels to the tasks
    (under a megabyte), so that executors need no copy of it.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=4)
def encoder(vocabulary: bytes, pattern: str = SPLIT_PATTERN):
    """The tokenizer of a rank file; its one special token follows the last rank."""
    import tiktoken

    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def id_encoder(vocabulary: bytes) -> Callable[[str], np.ndarray]:
    """A function that gives the ids of a text of any length.

    The split pattern gives up on very long white space.  Such a run is
    therefore merged on its own, as one piece; before a word it leaves its last
    character to the word, as the pattern would.
    """
    encode = partial(encoder(vocabulary).encode_to_numpy, allowed_special="all")

    def ids_of(text: str) -> np.ndarray:
        try:
            return encode(text)
        except ValueError:
            whole, found, at = encoder(vocabulary, r"(?s).+").encode_to_numpy, [], 0
            for run in LONG_BLANK.finditer(text):
                start, end = run.span()
                if end < len(text) and not text.startswith(END_OF_TEXT, end):
                    end -= 1
                found += [encode(text[at:start]), whole(text[start:end])]
                at = end
            return np.concatenate([*found, encode(text[at:])])

    return ids_of
