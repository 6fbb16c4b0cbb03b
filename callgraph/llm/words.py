"""Vectorised word and n-gram hashing over Arrow text columns.

Words are maximal runs of bytes other than space and tab to carriage return,
with A-Z lower-cased. UTF-8 never uses those bytes inside a longer character,
so working on bytes gives the same words as working on characters. Texts are
hashed in blocks of about half a megabyte. A longer text is a block of its own and
hashed piece by piece, so that a task needs memory for its words' hashes only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(1, 257, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
#: One odd multiplier per place in an n-gram.
_PLACES = np.array([pow(0xD6E8FEB86659FD93, i + 1, 1 << 64) for i in range(16)], dtype=np.uint64)
#: For each byte, whether it ends words and what it adds to a word's hash.
BY_SPACE = _SPACE, np.where(_SPACE, np.uint64(0), _LOWER)
_OTHER = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: The same with ASCII punctuation between words too.
BY_PUNCTUATION = _OTHER, np.where(_OTHER, np.uint64(0), _LOWER)
_powers: list[np.ndarray] = []


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables() -> list[np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    if not _powers:
        for base in (_BASE, _BASE_INVERSE):
            table = np.full(BLOCK_BYTES, np.uint64(base))
            table[0] = 1
            _powers.append(np.multiply.accumulate(table))
    return _powers


def text_blocks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) for runs of whole texts; a null counts as empty."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_hashes(data: np.ndarray, offsets: np.ndarray,
                alphabet: tuple[np.ndarray, np.ndarray] = BY_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of a block; the second array says where each text's
    words begin (one entry more than there are texts)."""
    between, letters = alphabet
    power, inverse = _power_tables()
    heads, all_starts, sums = offsets[:-1], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for at in range(0, len(data), BLOCK_BYTES):
        piece = data[at:at + BLOCK_BYTES]
        is_word = ~between[piece]
        begins = is_word.copy()
        begins[1:] &= ~is_word[:-1]
        own = heads[np.searchsorted(heads, at):np.searchsorted(heads, at + len(piece))] - at
        begins[own] = is_word[own]
        starts = np.flatnonzero(begins)
        if not len(starts):
            continue
        values = letters[piece]
        values *= power[:len(piece)]
        found = np.add.reduceat(values, starts) * inverse[starts]
        starts += at
        if at and starts[0] == at and not between[data[at - 1]] and not (len(own) and own[0] == 0):
            # The piece begins inside the last word so far.
            shift = pow(_BASE, at - int(all_starts[-1][-1]), 1 << 64)
            sums[-1][-1:] += found[:1] * np.uint64(shift)
            starts, found = starts[1:], found[1:]
        if len(starts):
            all_starts.append(starts)
            sums.append(found)
    return mix(np.concatenate(sums)), np.searchsorted(np.concatenate(all_starts), offsets)


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash every run of ``n`` words; runs across texts are the caller's to skip."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    size = len(words) - n + 1
    total = words[:size] * _PLACES[0]
    for i in range(1, n):
        total += words[i:i + size] * _PLACES[i]
    return mix(total)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, n: int) -> Iterator[np.ndarray]:
    """Each text's distinct n-word shingles as a sorted array of hashes. A text
    of fewer words is one shingle, a text without words has none."""
    words, bounds = word_hashes(data, offsets)
    grams = ngram_hashes(words, n)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= n:
            row = np.sort(grams[a:b - n + 1])
            if len(row) > 1:
                keep = np.empty(len(row), dtype=bool)
                keep[0] = True
                np.not_equal(row[1:], row[:-1], out=keep[1:])
                row = row[keep]
            yield row
        elif b > a:
            yield mix(np.sum(words[a:b] * _PLACES[:b - a], keepdims=True) + np.uint64(b - a))
        else:
            yield np.zeros(0, np.uint64)
