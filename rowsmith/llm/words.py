"""Words of many texts at once: where they stand, and 64-bit hashes of words and of runs of words.

A hash is a polynomial in the bytes (or in the words' hashes), taken from running sums, so that a
run of any length costs the same. All arithmetic is modulo 2^64.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from rowsmith.llm.store import text_bytes

U64 = np.uint64
_BASE, _INVERSE = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)
_powers = [np.ones(1, U64), np.ones(1, U64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, so that every output bit depends on every input bit."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=U64) * U64(_BASE))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def bytes_except(separators: bytes) -> np.ndarray:
    """Which byte values belong to words, given those that do not."""
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    return inside


NOT_SPACE = bytes_except(b" \t\n\v\f\r")
LETTERS_AND_DIGITS = bytes_except(bytes(i for i in range(128) if not chr(i).isalnum()))


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(max(n, 1 << 21), base, U64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers[0], _powers[1]


def span_hasher(values: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that hashes the values between given places; its sums are taken once for all calls."""
    power, inverse = _powers_up_to(len(values) + 1)
    total = np.zeros(len(values) + 1, U64)
    np.cumsum(values * power[: len(values)], out=total[1:])
    return lambda first, end: mix((total[end] - total[first]) * inverse[first])


def span_hashes(values: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    return span_hasher(values)(first, end)


@dataclass
class Words:
    """Words of a batch of texts, one after the other.

    ``first[d]`` is the first word of text ``d`` (with one more entry for the end), ``start`` and
    ``end`` are byte positions in ``data``, ``text_start`` says where each text begins there.
    """

    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    data: np.ndarray
    text_start: np.ndarray

    def text_of(self) -> np.ndarray:
        """The text that each word stands in."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def words_of(texts: pa.Array, inside: np.ndarray, fold_case: bool = False) -> Words:
    """Split texts into maximal runs of the bytes marked in ``inside``; ``fold_case`` lower-cases A-Z first."""
    at, data = text_bytes(texts)
    data = LOWER[data] if fold_case else data
    is_word = np.zeros(len(data) + 1, bool)
    is_word[:-1] = inside[data]
    begins, ends = is_word[:-1].copy(), is_word[:-1].copy()
    begins[1:] &= ~is_word[:-2]
    ends &= ~is_word[1:]
    inner = at[(at > 0) & (at < len(data))]  # a word never reaches into the next text
    begins[inner] |= is_word[inner]
    ends[inner - 1] |= is_word[inner - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(np.searchsorted(start, at), start, end, span_hashes(BYTE_VALUES[data], start, end), data, at)


def run_hashes(hashes: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """Hash of each run of ``length`` consecutive values; empty if there are fewer."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, U64)
    at = np.arange(n)
    return span_hashes(mix(hashes + U64(seed)) if seed else hashes, at, at + length)


def whole_hashes(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Hash of all values of each text."""
    return span_hashes(hashes, first[:-1], first[1:])


def ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The integers from each start on, as many as its length, one range after the other."""
    total = np.cumsum(length)
    return np.arange(total[-1] if len(total) else 0) + np.repeat(start - (total - length), length)


def spaced(words: Words, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of the chosen words, one space behind each, and where each begins (with one more entry for the end)."""
    size = words.end[which] - words.start[which] + 1
    at = np.concatenate([[0], np.cumsum(size)])
    data = np.append(words.data, np.uint8(32))[ranges(words.start[which], size)]
    data[at[1:] - 1] = 32
    return data, at


def strings(data: np.ndarray, at: np.ndarray) -> pa.Array:
    """Texts that lie one after the other in ``data``, each from its place in ``at`` to the next."""
    return pa.LargeStringArray.from_buffers(len(at) - 1, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))).cast(pa.string())
