"""64-bit hashes of all words of a batch of texts, computed with numpy.

Words are runs of bytes other than ASCII white space, which never cut a UTF-8
character. The letters A-Z count as a-z. One pass over the bytes gives running sums
from which the hash of any word follows, so no Python code runs per word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACES = [9, 10, 11, 12, 13, 32]
_BYTES_AT_ONCE = 1 << 22


def _byte_values() -> np.ndarray:
    values = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
    values[65:91] = values[97:123]
    return values


_VALUES = _byte_values()
_IS_WORD = np.ones(256, bool)
_IS_WORD[_SPACES] = False
_IS_LETTER = np.array([b > 127 or chr(b).isalnum() for b in range(256)])
_powers = np.ones((2, 1), np.uint64)


def _power_tables(length: int) -> np.ndarray:
    """Powers of the base and of its inverse, modulo 2^64."""
    global _powers
    if _powers.shape[1] < length:
        steps = np.full((2, length), [[_BASE], [_INVERSE]], np.uint64)
        steps[:, 0] = 1
        _powers = np.multiply.accumulate(steps, axis=1)
    return _powers


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that all their bits look random."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _hash_words(
    data: np.ndarray, cuts: np.ndarray, is_word: np.ndarray, prefixes: tuple[int, ...]
) -> tuple[np.ndarray, np.ndarray]:
    inside = is_word[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    borders = cuts[(cuts > 0) & (cuts < len(data))]
    begins[borders] = inside[borders]
    ends[borders - 1] = inside[borders - 1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    powers = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * powers[0, : len(data)], out=sums[1:])
    upto = [stops, *[np.minimum(stops, starts + length) for length in prefixes]]
    hashes = [mix((sums[to] - sums[starts]) * powers[1, starts]) for to in upto]
    return np.stack(hashes, axis=1), np.searchsorted(starts, cuts)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of `texts`, and where each text's words start.

    Text `i` owns `hashes[starts[i]:starts[i + 1]]`. NULL and blank texts own none.
    """
    hashes, starts = _hash_all(texts, _IS_WORD, ())
    return hashes[:, 0], starts


def letter_hashes(texts: pa.Array, prefixes: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Like `word_hashes` for runs of letters and digits, without ASCII punctuation.

    Each has a row: the hash of the whole, then those of its first bytes, for every
    length in `prefixes`.
    """
    return _hash_all(texts, _IS_LETTER, prefixes)


def _hash_all(texts: pa.Array, is_word: np.ndarray, prefixes: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    hashes, starts, owned, at = [], [np.zeros(1, np.int64)], 0, 0
    while at < len(texts):
        upto = max(at + 1, int(np.searchsorted(offsets, offsets[at] + _BYTES_AT_ONCE, "right")) - 1)
        part, cuts = data[offsets[at] : offsets[upto]], offsets[at : upto + 1] - offsets[at]
        if len(part):
            found, where = _hash_words(part, cuts, is_word, prefixes)
            hashes.append(found)
            starts.append(where[1:] + owned)
            owned += len(found)
        else:
            starts.append(np.full(upto - at, owned, np.int64))
        at = upto
    none = np.zeros((0, 1 + len(prefixes)), np.uint64)
    return np.concatenate(hashes) if hashes else none, np.concatenate(starts)


def shingle_hashes(hashes: np.ndarray, starts: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `words` words within a text, and where each text's start.

    A text with fewer words has one run of all its words; without words, none.
    """
    counts = np.diff(starts)
    sizes = np.where(counts >= words, counts - words + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(first[-1]) + np.repeat(starts[:-1] - first[:-1], sizes)
    left = np.repeat(starts[1:], sizes)
    runs = np.zeros(len(at), np.uint64)
    for k in range(words):
        here = at + k
        known = here < left
        value = np.where(known, hashes[np.minimum(here, len(hashes) - 1)] if len(hashes) else 0, np.uint64(k + 1))
        runs = (runs ^ value) * np.uint64(_BASE)
        runs ^= runs >> np.uint64(29)
    return mix(runs), first
