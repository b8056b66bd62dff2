"""Words, lines and shingles of many texts at once, as numpy arrays over their UTF-8 bytes.

A word is a run of bytes other than the six ASCII white-space characters
(space, tab, line feed, vertical tab, form feed, carriage return). All texts of
a batch lie back to back in one byte array, so no Python object is made per word.
Hashes are 64 bits wide and depend on the text alone, never on the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

# Bytes of text handled at once; temporary arrays take about 60 times as much.
SLICE_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit (the SplitMix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def series(n: int, seed: int) -> np.ndarray:
    """``n`` fixed pseudo-random odd 64-bit numbers."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed)) | np.uint64(1)


_CODES = series(256, 1)
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_LOWER_CODES = _CODES[_LOWER]
_STEP = series(1, 2)[0]
_PLACES = series(64, 3)


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``size`` bytes; a longer text gets a run of its own."""
    _, offsets = text_bytes(batch.column(column))
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1)
        yield batch.slice(start, end - start)
        start = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes back to back, and where each begins (one more entry than texts). Null counts as empty."""
    if texts.null_count:
        texts = texts.fill_null(b"" if pa.types.is_binary(texts.type) else "")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, places, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(places, width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and how many words each text has."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~SPACE[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside & (~before | edge))
    ends = np.flatnonzero(before & (~inside | edge))
    counts = np.diff(np.searchsorted(starts, offsets))
    return starts, ends, counts


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of every word; with ``lower``, A-Z count as a-z."""
    return run_hashes((_LOWER_CODES if lower else _CODES)[data[~SPACE[data]]], ends - starts)


def byte_codes(data: np.ndarray) -> np.ndarray:
    """The number that stands for each byte in ``run_hashes``."""
    return _CODES[data]


def run_hashes(codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of codes; the runs lie back to back and none is empty."""
    if not len(lengths):
        return np.zeros(0, np.uint64)
    first = np.cumsum(lengths) - lengths
    place = np.arange(len(codes)) - np.repeat(first, lengths)
    powers = np.multiply.accumulate(np.full(int(lengths.max()), _STEP, np.uint64))
    return mix(np.add.reduceat(codes * powers[place], first))


def window_hashes(words: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words within one text: where each run starts, and its hash."""
    last = np.repeat(np.cumsum(counts), counts)
    starts = np.flatnonzero(np.arange(len(words)) + width <= last)
    total = np.zeros(len(starts), np.uint64)
    for k in range(width):
        total += words[starts + k] * _PLACES[k]
    return starts, mix(total)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """The sorted distinct shingles of each text, lower-cased.

    A text with fewer than ``width`` words has one shingle, its whole sequence
    of words; a text without words has none.
    """
    data, offsets = text_bytes(texts)
    starts, ends, counts = word_spans(data, offsets)
    words = word_hashes(data, starts, ends, lower=True)
    at, hashes = window_hashes(words, counts, width)
    first = np.cumsum(counts) - counts
    cuts = np.searchsorted(at, np.append(first, len(words)))
    sets = []
    for k, n in enumerate(counts):
        if n >= width:
            sets.append(np.unique(hashes[cuts[k] : cuts[k + 1]]))
        else:
            short = words[first[k] : first[k] + n]
            sets.append(mix((short * _PLACES[:n]).sum(keepdims=True) + _PLACES[width + n]) if n else short)
    return sets
