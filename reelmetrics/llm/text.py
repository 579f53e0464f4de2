"""Vectorised access to the texts of an Arrow column, without a Python object per text."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes handled at once; bounds a worker's memory however many rows a batch holds.
CHUNK_BYTES = 4 << 20

_BYTES = np.arange(256)
#: 0-9, a-z, A-Z and every byte of a non-ASCII character.
WORD_BYTES = (_BYTES >= 128) | np.isin(_BYTES, np.frombuffer(
    b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", np.uint8))
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, np.uint64) | np.uint64(1)
_POSITIONS = 1 << 12
with np.errstate(over="ignore"):
    _POSITION_VALUES = np.cumprod(np.full(_POSITIONS, 0x9E3779B97F4A7C15, np.uint64))


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end and the offset of each; null counts as empty."""
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    column = pc.fill_null(column, "") if column.null_count else column
    _, offsets, data = column.buffers()
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``buffers`` of consecutive runs of texts of about ``size`` bytes; a longer text is a run of its own."""
    data, offsets = buffers(column)
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every lower-cased (A-Z) word, and where each text's words begin.

    A word is a longest run of ``WORD_BYTES`` within one text.
    """
    inside = WORD_BYTES[data]
    if len(data) > 2 * CHUNK_BYTES:
        # One very long text: its words are hashed part by part, as hashing takes many times the space of the text.
        cuts = [0]
        while len(data) - cuts[-1] > 2 * CHUNK_BYTES:
            gap = np.flatnonzero(~inside[cuts[-1] + CHUNK_BYTES:cuts[-1] + 2 * CHUNK_BYTES])
            if not len(gap):
                break
            cuts.append(cuts[-1] + CHUNK_BYTES + int(gap[0]))
        if len(cuts) > 1:
            parts = []
            for a, b in pairwise([*cuts, len(data)]):
                # Texts that begin in this part keep their place; the others have no words in it.
                parts.append(hash_words(data[a:b], np.clip(offsets, a, b) - a))
            return np.concatenate([words for words, _ in parts]), sum(of_text for _, of_text in parts)
    start = inside.copy()
    start[1:] &= ~inside[:-1]
    begins = offsets[:-1][offsets[:-1] < offsets[1:]]
    start[begins] = inside[begins]
    of_text = np.searchsorted(np.flatnonzero(start), offsets)
    first = np.flatnonzero(start[inside])
    if not len(first):
        return np.empty(0, np.uint64), of_text
    letters = _LOWER[data[inside]]
    position = np.arange(len(letters)) - np.repeat(first, np.diff(first, append=len(letters)))
    position &= _POSITIONS - 1
    return mix(np.add.reduceat(_BYTE_VALUES[letters] * _POSITION_VALUES[position], first)), of_text
