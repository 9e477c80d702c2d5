"""Token ids of texts by a byte-level BPE vocabulary."""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken

#: How GPT-2's vocabulary splits a text before merging: contractions, then letters, digits or
#: signs with the space before them, then white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


@lru_cache(maxsize=2)
def load_encoding(ranks: str) -> tiktoken.Encoding:
    """The encoding with these ranks, a line each: a token in base64 and its id.

    The text ``<|endoftext|>`` has the id after the last.
    """
    merges = {base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks.splitlines())}
    return tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={END_OF_TEXT: len(merges)})


def encode_texts(encoding: tiktoken.Encoding, texts: pa.Array, end_token: int) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts one after the other, each closed by ``end_token``, and their bounds.

    A null text is empty.
    """
    end = np.array([end_token], np.uint32)
    parts, size = [np.zeros(0, np.uint32)], [0]
    for text in texts:
        ids = encoding.encode_to_numpy(text.as_py() or "", allowed_special="all", disallowed_special=())
        parts += [ids, end]
        size.append(len(ids) + 1)
    return np.concatenate(parts), np.cumsum(size)
