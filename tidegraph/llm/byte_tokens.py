"""Token ids of whole texts, as a byte-level BPE file of the ``tokenizers`` library gives them."""

from __future__ import annotations

import json
from functools import lru_cache

import tiktoken

# How byte-level tokenizers split text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# They write a byte as the Latin-1 character of its number, and those that do not
# print as the characters from 256 on, in order.
HIDDEN = [*range(33), *range(127, 161), 173]


@lru_cache(maxsize=1)
def byte_encoding(path: str) -> tiktoken.Encoding:
    """The file's vocabulary as a table of ranks, which encodes about five times faster.

    Special strings inside a text become their ids with ``allowed_special="all"``.
    The merges must be numbered in order, as is usual; other files are refused. All
    tasks of a Python worker share the table.
    """
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    vocabulary = spec["model"]["vocab"]
    merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in spec["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"the merges of {path} are not numbered in order")
    byte = {chr(256 + k): b for k, b in enumerate(HIDDEN)} | {chr(b): b for b in range(256) if b not in HIDDEN}
    ranks = {bytes(map(byte.__getitem__, w)): k for w, k in vocabulary.items() if w not in special}
    return tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
