"""Hashes of the words in a batch of texts, computed on whole Arrow buffers.

A word is a run of ASCII letters and digits and of any non-ASCII characters,
in lower case. Its hash depends on its UTF-8 bytes alone, so it is the same in
every batch, task and run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_WORD_BYTE = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
_powers: dict[int, np.ndarray] = {}


@dataclass
class HashedWords:
    """The words of texts ``first`` to ``first + texts - 1`` of a batch, in
    reading order. ``text`` gives each word's text, counted from ``first``."""

    first: int
    texts: int
    word: np.ndarray
    text: np.ndarray
    length: np.ndarray
    stems: list[np.ndarray]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(base: np.uint64, n: int) -> np.ndarray:
    table = _powers.get(int(base))
    if table is None or len(table) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        table = np.multiply.accumulate(steps)
        if n <= CHUNK_BYTES + 1:
            _powers[int(base)] = table
    return table[:n]


def hashed_words(texts: pa.Array, stem_bytes: tuple[int, ...] = ()) -> Iterator[HashedWords]:
    """Hash the words of ``texts`` in chunks of about a megabyte, so memory stays
    bounded by the longest text. A null text has no words. For each number in
    ``stem_bytes``, ``stems`` holds the hash of so many first bytes of each word."""
    if not len(texts):
        return
    texts = pc.utf8_lower(pc.fill_null(texts, "")).cast(pa.large_string())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield _hash_chunk(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], stem_bytes)
        first = last


def _hash_chunk(first: int, data: np.ndarray, offsets: np.ndarray, stem_bytes: tuple[int, ...]) -> HashedWords:
    n = len(data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = _WORD_BYTE[data]
    joined = inside[1:] & inside[:-1]
    joined[offsets] = False
    starts = np.flatnonzero(inside[1:-1] & ~joined[:-1])
    ends = np.flatnonzero(inside[1:-1] & ~joined[1:]) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, n), out=sums[1:])
    shift = _power_table(_BASE_INVERSE, n)[starts] if n else np.empty(0, np.uint64)
    return HashedWords(
        first,
        len(offsets) - 1,
        mix((sums[ends] - sums[starts]) * shift),
        np.searchsorted(offsets, starts, "right") - 1,
        ends - starts,
        [mix((sums[np.minimum(starts + k, ends)] - sums[starts]) * shift + np.uint64(k)) for k in stem_bytes],
    )


def shingles(words: HashedWords, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, with the text of each. A text of
    fewer words has one shingle of all its words; a text without words has none."""
    n = len(words.word)
    total = words.word.copy()
    whole = np.ones(n, bool)
    for k in range(1, size):
        same = np.zeros(n, bool)
        same[: max(n - k, 0)] = words.text[k:] == words.text[: max(n - k, 0)]
        following = np.zeros(n, np.uint64)
        following[: max(n - k, 0)] = words.word[k:]
        total = total * _BASE + np.where(same, following, np.uint64(0))
        whole = same
    opening = np.ones(n, bool)
    opening[1:] = words.text[1:] != words.text[:-1]
    kept = whole | opening
    return mix(total[kept]), words.text[kept]


def occurrence(values: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For each value, how many times it has occurred in its text so far, from 1."""
    order = np.lexsort((values, text))
    fresh = np.ones(len(values), bool)
    fresh[1:] = (values[order[1:]] != values[order[:-1]]) | (text[order[1:]] != text[order[:-1]])
    first = np.flatnonzero(fresh)
    count = np.empty(len(values), np.int64)
    count[order] = np.arange(1, len(values) + 1) - np.repeat(first, np.diff(first, append=len(values)))
    return count
