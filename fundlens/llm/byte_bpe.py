"""Byte-level BPE token ids with tiktoken, from a public rank file."""

from __future__ import annotations

import base64
import functools
import os

import tiktoken

RANK_FILE = "byte_bpe_50k.tiktoken"
# The split pattern that belongs to the rank file.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def rank_bytes(path: str | None = None) -> bytes:
    """The rank file, by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as f:
        return f.read()


@functools.lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """One encoding per Python worker."""
    pairs = (line.split() for line in ranks.splitlines())
    return tiktoken.Encoding("byte_bpe", pat_str=PATTERN, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})
