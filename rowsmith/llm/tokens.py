"""Byte-level BPE token ids of whole texts, fast enough for corpora: each distinct word is encoded once per worker."""

from __future__ import annotations

import base64
import re
from collections.abc import Callable

import numpy as np
import tiktoken

#: How byte-level BPE splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The encoder never merges across a single space between two visible characters.
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
_REMEMBERED = 400_000


class _Irregular(Exception):
    """A text has white space other than single spaces and inner line breaks."""


class _Remembered(dict):
    def __init__(self, encode: Callable[[str], bytes], lead: str):
        self.encode, self.lead = encode, lead

    def __missing__(self, part: str) -> bytes:
        if not part or part[0].isspace() or part[-1].isspace():
            raise _Irregular
        if len(self) >= _REMEMBERED:
            self.clear()
        self[part] = ids = self.encode(self.lead + part)
        return ids


def encoder(ranks: bytes, special: dict[str, int]) -> Callable[[str], bytes]:
    """A function from text to its ids as little-endian unsigned 32-bit integers.

    ``ranks`` is the content of a .tiktoken file; the strings in ``special`` get their own ids.
    """
    vocabulary = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
    model = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=vocabulary, special_tokens=special)

    def encode(text: str) -> bytes:
        return np.array(model.encode(text, allowed_special="all"), "<u4").tobytes()

    first, later = _Remembered(encode, ""), _Remembered(encode, " ")

    def ids(text: str) -> bytes:
        if not text:
            return b""
        head, *rest = text.split(" ")
        try:
            return first[head] + b"".join(map(later.__getitem__, rest))
        except _Irregular:
            head, *rest = _BETWEEN_WORDS.split(text)
            return encode(head) + b"".join(encode(" " + part) if part[-1:].isspace() or part[:1].isspace() else later[part] for part in rest)

    return ids
