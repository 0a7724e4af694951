"""Hashes of words and word n-grams of whole Arrow text columns, without a
Python loop over words.

A word is a run of bytes other than ASCII white space, with A-Z lower-cased.
Its hash is a polynomial of its bytes modulo 2**64, read off running sums over
the text, so the cost is a few vector operations per byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once; bounds memory at about 40 bytes for each.
CHUNK_BYTES = 4 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    codes[65:91] += np.uint64(32)
    return mixed(codes * np.uint64(0xD6E8FEB86659FD93) + np.uint64(1))


_VALUE = _byte_values()
_POWERS: list[np.ndarray] = []


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _POWERS or len(_POWERS[0]) < n:
        size = max(n, CHUNK_BYTES + (1 << 20))
        _POWERS[:] = []
        for base in (_BASE, _INVERSE):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS.append(np.cumprod(steps))
    return _POWERS[0], _POWERS[1]


def text_chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about ``size`` bytes.

    Yields the first row, the bytes of the run and where each of its rows
    begins and ends in them. Null texts are empty.
    """
    if texts.null_count:
        texts = texts.fill_null("")
    wide = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if len(texts) == 0:
        return
    at = np.frombuffer(offsets, wide)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(at, at[first] + size, "right")) - 1)
        yield first, raw[at[first]:at[last]], at[first:last + 1] - at[first]
        first = last


def _words(raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last byte of every word; words end where texts do."""
    inside = ~_SPACE[raw]
    starts, stops = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    begins = at[:-1][at[:-1] < len(raw)]
    starts[begins] = inside[begins]
    begins = begins[begins > 0] - 1
    stops[begins] = inside[begins]
    return np.flatnonzero(starts), np.flatnonzero(stops)


def word_hashes(raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of a run of texts, and where each text begins among them."""
    if len(raw) == 0:
        return np.zeros(0, np.uint64), np.zeros(len(at), np.int64)
    first, last = _words(raw, at)
    power, inverse = _powers(len(raw))
    total = np.cumsum(_VALUE[raw] * power[:len(raw)], dtype=np.uint64)
    before = np.where(first > 0, total[first - 1], np.uint64(0))
    words = mixed((total[last] - before) * inverse[first] + (last - first).astype(np.uint64))
    return words, np.searchsorted(first, at)


def ngram_hashes(raw: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` bytes inside a word, told apart at the start of a word.

    Also the number of the word of each, and where each text begins among the words.
    """
    if len(raw) < size:
        return np.zeros(0, np.uint64), np.zeros(0, np.int32), \
            np.searchsorted(_words(raw, at)[0], at) if len(raw) else np.zeros(len(at), np.int64)
    first, last = _words(raw, at)
    held = np.maximum(last - first + 2 - size, 0)
    owner = np.repeat(np.arange(len(first), dtype=np.int32), held)
    place = np.repeat(first - np.insert(np.cumsum(held)[:-1], 0, 0)[:len(first)], held) + np.arange(len(owner))
    values = _VALUE[raw]
    grams = np.zeros(len(raw) - size + 1, np.uint64)
    for k in range(size):
        grams = grams * np.uint64(_BASE) + values[k:k + len(grams)]
    grams = grams[place]
    grams[place == first[owner]] ^= np.uint64(0x5851F42D4C957F2D)
    return grams, owner, np.searchsorted(first, at)


def shingle_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashed word n-grams of each text.

    A text of fewer than ``n`` words has its whole sequence as its one n-gram;
    one without words has none.
    """
    for _, raw, at in text_chunks(texts):
        words, bounds = word_hashes(raw, at)
        grams = np.zeros(max(0, len(words) - n + 1), np.uint64)
        for k in range(n):
            grams = mixed(grams + words[k:k + len(grams)])
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if b - a >= n:
                own = np.sort(grams[a:b - n + 1])
                yield own[np.concatenate(([True], own[1:] != own[:-1]))]
            elif b > a:
                whole = np.uint64(b - a) * np.ones(1, np.uint64)
                for w in words[a:b]:
                    whole = mixed(whole + w)
                yield whole
            else:
                yield grams[:0]
