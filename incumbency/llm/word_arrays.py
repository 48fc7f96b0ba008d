"""Words of many texts as flat arrays, for operators that work on Arrow batches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
MIX = np.uint64(0x9E3779B97F4A7C15)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and the n + 1 offsets of the texts; null as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    texts = pa.concat_arrays([texts])  # a slice gets offsets of its own
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each run of bytes that are not ASCII white space, and the number of
    words before each text (n + 1 values). Words never span two texts."""
    word = ~SPACE[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    before = np.concatenate([[False], word[:-1]]) if len(word) else word
    starts = np.flatnonzero(word & (~before | first[:-1]))
    after = np.concatenate([word[1:], [False]]) if len(word) else word
    ends = np.flatnonzero(word & (~after | first[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_HASH = mixed(np.arange(256, dtype=np.uint64) + MIX)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit polynomial hash of each word, from running sums over the bytes.

    With P odd, sum(byte[i] * P^i) over a word, divided by P^start, depends on the word alone.
    """
    power = np.full(len(data) + 1, np.uint64(0x5851F42D4C957F2D))
    power[0] = 1
    np.multiply.accumulate(power, out=power)
    inverse = np.full(len(data) + 1, np.uint64(pow(0x5851F42D4C957F2D, -1, 1 << 64)))
    inverse[0] = 1
    np.multiply.accumulate(inverse, out=inverse)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_HASH[data] * power[:-1], out=total[1:])
    return mixed((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def lowered(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z as a-z."""
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Per text the sorted distinct hashes of its runs of ``width`` lower-cased words; one hash
    for a text with fewer words, none for a text without words."""
    data, offsets = text_bytes(texts)
    data = lowered(data)
    starts, ends, words = word_bounds(data, offsets)
    h = word_hashes(data, starts, ends)
    n = len(h)
    runs = np.zeros(n, np.uint64)
    for i in range(width):
        runs[:max(0, n - i)] = runs[:max(0, n - i)] * MIX + h[i:]
    runs = mixed(runs)
    out = []
    for a, b in zip(words[:-1], words[1:]):
        if b - a >= width:
            s = np.sort(runs[a:b - width + 1])
            out.append(s[np.concatenate([[True], s[1:] != s[:-1]])])
        elif b > a:
            whole = np.uint64(0)
            for x in h[a:b]:
                whole = np.uint64((int(whole) * int(MIX) + int(x)) & 0xFFFFFFFFFFFFFFFF)
            out.append(mixed(np.array([whole + np.uint64(b - a)])))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
