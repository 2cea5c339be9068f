"""Hashes of words and of word n-grams, computed for many texts at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

# Bytes worked on at once; longer texts are cut at white space.
WINDOW = 1 << 19
MULTIPLIER = 0x9E3779B97F4A7C15


@lru_cache(maxsize=1)
def _byte_tables() -> tuple[np.ndarray, np.ndarray]:
    """A random value for each byte (A-Z as a-z), and which bytes belong to words."""
    values = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    values[65:91] = values[97:123]
    inside = np.ones(256, bool)
    inside[[9, 10, 11, 12, 13, 32]] = False
    return values, inside


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse modulo 2**64."""
    out = []
    for base in (MULTIPLIER, pow(MULTIPLIER, -1, 1 << 64)):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _hash_window(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and first bytes of words; no word goes on past a border."""
    values, inside = _byte_tables()
    word = inside[data]
    begins, goes_on = word.copy(), word.copy()
    begins[1:] &= ~word[:-1]
    goes_on[:-1] &= ~word[1:]
    inner = borders[(borders > 0) & (borders < len(data))]
    begins[inner] = word[inner]
    goes_on[inner - 1] = word[inner - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(goes_on) + 1
    powers, inverses = _powers(max(WINDOW, len(data)))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * powers[: len(data)], out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * inverses[starts]
    return mix(hashes + (ends - starts).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)), starts


def _next_cut(data: np.ndarray, start: int, end: int, stop: int) -> int:
    """Where to cut a text of several windows: at white space, if there is any."""
    inside = _byte_tables()[1]
    gaps = np.flatnonzero(~inside[data[start + 1 : end]])
    if len(gaps):
        return start + 1 + int(gaps[-1])
    for at in range(end, stop, WINDOW):  # a word longer than the window
        gaps = np.flatnonzero(~inside[data[at : min(at + WINDOW, stop)]])
        if len(gaps):
            return at + int(gaps[0])
    return stop


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of all texts, A-Z lower-cased, one after another.

    Words are what white space (space, tab to carriage return) separates. The
    second array has a text's first word at its place and one more entry at
    the end. A missing text has no words.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer else np.empty(0, np.uint8)
    hashes, places = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    start, stop = (int(offsets[0]), int(offsets[-1])) if len(offsets) else (0, 0)
    while start < stop:
        end = min(start + WINDOW, stop)
        if end < stop:
            border = int(offsets[np.searchsorted(offsets, end, "right") - 1])
            last = int(offsets[np.searchsorted(offsets, start, "right")])
            end = border if border > start else _next_cut(data, start, end, last)
        inner = offsets[np.searchsorted(offsets, start) : np.searchsorted(offsets, end, "right")] - start
        found, at = _hash_window(data[start:end], inner)
        hashes.append(found)
        places.append(at + start)
        start = end
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), offsets)


def shingles(words: np.ndarray, borders: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct hashes of runs of ``width`` words, in ascending order.

    ``words`` and ``borders`` are as ``word_hashes`` returns them, and so is
    the result. Fewer words make one run; no words make none.
    """
    runs = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        runs = runs * np.uint64(MULTIPLIER) + words[k : k + len(runs)]
    runs = mix(runs)
    parts = []
    for start, end in zip(borders[:-1].tolist(), borders[1:].tolist()):
        if end - start >= width:
            part = np.sort(runs[start : end - width + 1])
        elif end > start:
            whole = 0
            for word in words[start:end].tolist():
                whole = (whole * MULTIPLIER + word) % (1 << 64)
            part = mix(np.array([(whole + end - start) % (1 << 64)], np.uint64))
        else:
            part = runs[:0]
        parts.append(part)
    sizes = np.array([len(part) for part in parts], np.int64)
    values = np.concatenate([runs[:0], *parts])
    first = np.ones(len(values), bool)
    first[1:] = values[1:] != values[:-1]
    at = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    first[at[:-1][sizes > 0]] = True
    return values[first], np.concatenate([[0], np.cumsum(first)]).astype(np.int64)[at]
