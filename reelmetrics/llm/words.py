"""The words of many texts as arrays, in blocks of bounded size.

A block holds many short texts or a part of a long one.  Part of a long text goes on for some
words beyond its end, so that no run of words that begins in it is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from reelmetrics.llm.text import CHUNK_BYTES, buffers, mix

_POSITIONS = 1 << 12
_RANDOM = np.random.default_rng(11)
_BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, np.uint64) | np.uint64(1)
_POSITION_VALUES = _RANDOM.integers(1, 2**63, _POSITIONS, np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def byte_set(values: bytes) -> np.ndarray:
    """A table from a byte to whether it is one of ``values``."""
    found = np.zeros(256, bool)
    found[list(values)] = True
    return found


@dataclass
class Block:
    """Words in the order of their texts: byte range, text (row of the column) and number within that text.

    Runs of words begin at the first ``own`` words; the rest only continue them.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    number: np.ndarray
    own: int

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word."""
        if not len(self.starts):
            return np.empty(0, np.uint64)
        lengths = self.ends - self.starts
        first = np.cumsum(lengths) - lengths
        position = np.arange(lengths.sum()) - np.repeat(first, lengths)
        letters = self.data[position + np.repeat(self.starts, lengths)]
        return mix(np.add.reduceat(_BYTE_VALUES[letters] * _POSITION_VALUES[position & _POSITIONS - 1], first))


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` neighbouring words, by its first word."""
    count = max(0, len(hashes) - size + 1)
    found = hashes[:count].copy()
    for i in range(1, size):
        found = mix(found * _STEP + hashes[i:count + i])
    return found


def _find(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte ranges of all words, and where each text's words begin."""
    inside = np.concatenate(([False], ~separators[data], [False]))
    starts, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    # Texts follow each other without a separator: a word at a text's edge begins or ends there.
    edges = offsets[1:-1]
    touching = edges[inside[edges] & inside[np.minimum(edges + 1, len(inside) - 1)]]
    starts[touching] = ends[touching] = True
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    return starts, ends, np.searchsorted(starts, offsets)


def _next_cut(data: np.ndarray, at: int, words: int, separators: np.ndarray) -> int:
    """The first place from ``at`` on that is no word's middle, after ``words`` more whole words."""
    size = 1 << 12
    while at < len(data):
        piece = separators[data[at:at + size]]
        ends = np.flatnonzero(piece[1:] & ~piece[:-1]) + 1
        if words == 0 and piece[0]:
            return at
        if len(ends) > words:
            return at + int(ends[words])
        if at + size >= len(data):
            break
        size *= 4
    return len(data)


def blocks(column: pa.Array, separators: np.ndarray, beyond: int, size: int = CHUNK_BYTES) -> Iterator[Block]:
    """The words of all texts, each word owned by one block; ``beyond`` words follow the parts of a long text."""
    data, offsets = buffers(column)
    first = 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        if last > first:
            part = data[offsets[first]:offsets[last]]
            starts, ends, of_text = _find(part, offsets[first:last + 1] - offsets[first], separators)
            counts = np.diff(of_text)
            number = np.arange(len(starts)) - np.repeat(of_text[:-1], counts)
            yield Block(part, starts, ends, np.repeat(np.arange(first, last), counts), number, len(starts))
            first = last
            continue
        text, at, number = data[offsets[first]:offsets[first + 1]], 0, 0
        while at < len(text):
            cut = _next_cut(text, min(at + size, len(text)), 0, separators)
            part = text[at:_next_cut(text, cut, beyond, separators)]
            starts, ends, _ = _find(part, np.array([0, len(part)]), separators)
            own = int(np.searchsorted(starts, cut - at))
            yield Block(part, starts, ends, np.full(len(starts), first), number + np.arange(len(starts)), own)
            at, number = cut, number + own
        first += 1
