"""Sets of hashed word shingles of whole texts, computed on the bytes of many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text worked on at once; a longer text is worked on alone.
CHUNK = 1 << 19
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
ODD = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(ODD), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTES = np.arange(256, dtype=np.uint64)
_BYTES[65:91] += np.uint64(32)  # A-Z as a-z
BYTE_HASH = mix((_BYTES + np.uint64(1)) * ODD)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_power_tables = [_powers(ODD, CHUNK), _powers(INVERSE, CHUNK)]


def _hashed_words(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word, A-Z lower-cased, and the text it is in; ``starts`` has the texts' starts and the end."""
    inside = ~SPACE[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    # Words end where their text does.
    first, last = starts[:-1][starts[:-1] < len(data)], starts[1:][starts[1:] > 0] - 1
    begins[first], ends[last] = inside[first], inside[last]
    begin, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    power, inverse = (t if len(data) <= CHUNK else _powers(b, len(data)) for t, b in zip(_power_tables, (ODD, INVERSE)))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_HASH[data] * power[:len(data)], dtype=np.uint64)])
    return mix((sums[end] - sums[begin]) * inverse[begin]), np.searchsorted(starts, begin, "right") - 1


def _joined(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words."""
    n = len(words) - size + 1
    out = np.full(n, size, np.uint64)
    for i in range(size):
        out = mix(out * ODD + words[i:i + n])
    return out


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``size`` words.

    A text with fewer words has one hash, of all its words; one without words, or null, has none.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        stop = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK, "right")) - 1)
        part = data[offsets[first]:offsets[stop]]
        words, text = _hashed_words(part, offsets[first:stop + 1] - offsets[first])
        bounds = np.searchsorted(text, np.arange(stop - first + 1))
        runs = _joined(words, size) if len(words) >= size else np.empty(0, np.uint64)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if b - a >= size:
                yield np.unique(runs[a:b - size + 1])
            else:
                yield _joined(words[a:b], b - a) if b > a else np.empty(0, np.uint64)
        first = stop
