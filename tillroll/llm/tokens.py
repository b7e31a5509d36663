"""Byte-level BPE encoding inside Spark tasks, from a public tokenizer's rank file."""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import tiktoken

#: How byte-level BPE cuts text into words before merging bytes.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
END_OF_TEXT = "<|endoftext|>"


@lru_cache(maxsize=2)
def load_encoding(rank_file: str) -> tiktoken.Encoding:
    """The encoding of a rank file (lines of base64 token and rank), loaded once per process.

    The id after the last rank is the end-of-text marker, which a text may spell out.
    """
    with open(rank_file, encoding="ascii") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding(
        rank_file,
        pat_str=WORD_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={END_OF_TEXT: max(ranks.values()) + 1},
    )


def encode(encoding: tiktoken.Encoding, text: str | None) -> list[int]:
    """Token ids of a text; a missing text has none."""
    return encoding.encode(text, allowed_special="all") if text else []


@lru_cache(maxsize=2)
def token_widths(rank_file: str) -> np.ndarray:
    """UTF-8 bytes that each token id stands for."""
    encoding = load_encoding(rank_file)
    widths = np.zeros(encoding.n_vocab, np.int64)
    for token in encoding.token_byte_values():
        widths[encoding.encode_single_token(token)] = len(token)
    widths[encoding.encode_single_token(END_OF_TEXT)] = len(END_OF_TEXT)
    return widths
