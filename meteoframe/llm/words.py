"""Words and word n-grams of many texts at once, as 64-bit hashes, computed on Arrow's own buffers."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are taken in runs of about this many bytes; a longer text is a run of its own.
RUN_BYTES = 2_000_000
# Space, tab, newline, vertical tab, form feed and carriage return end a word.
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


class Words(NamedTuple):
    """Words of a run of texts: ``data[start:end]`` each, with its text's index and hash."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray
    n_texts: int


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, so that sums of them stay well spread."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    p = np.full(n, base, np.uint64)
    p[:1] = 1
    return np.multiply.accumulate(p)


def runs(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Split batches into runs of bounded size: the rows, their bytes and each text's first byte."""
    for batch in batches:
        texts = pc.fill_null(batch.column(column), "").cast(pa.large_string())
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        everything = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + RUN_BYTES, "right")) - 1)
            last = min(last, batch.num_rows)
            yield (batch.slice(first, last - first), everything[bounds[first]:bounds[last]],
                   bounds[first:last + 1] - bounds[first])
            first = last


def words_of(data: np.ndarray, bounds: np.ndarray) -> Words:
    """Words of the texts ``data[bounds[i]:bounds[i + 1]]``, with A-Z in lower case."""
    data = _LOWER[data]
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~_IS_SPACE[data]
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    firsts = bounds[:-1][bounds[:-1] < bounds[1:]]
    begins[firsts] = inside[:-1][firsts]
    start = np.flatnonzero(begins)
    ends = inside[:-1] & ~inside[1:]
    ends[firsts[1:] - 1] = inside[:-1][firsts[1:] - 1]
    end = np.flatnonzero(ends) + 1
    if not len(start):
        none = np.zeros(0, np.int64)
        return Words(data, none, none, none, none.astype(np.uint64), len(bounds) - 1)
    length = end - start
    # A polynomial in an odd base over each word's bytes; spaces add nothing.
    step = np.arange(len(data), dtype=np.int32)
    step[start[0]:] -= np.repeat(start.astype(np.int32), np.diff(np.append(start, len(data))))
    step[~inside[:-1]] = 0
    terms = (data.astype(np.uint64) + np.uint64(1)) * powers(0x9E3779B97F4A7C15, int(length.max()))[step]
    terms[~inside[:-1]] = 0
    value = np.add.reduceat(terms, start)
    text = np.searchsorted(bounds, start, "right") - 1
    return Words(data, start, end, text, mix(value ^ length.astype(np.uint64)), len(bounds) - 1)


def shingle_sets(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-word shingles of each text: (text index, hash), sorted by both.

    A text of fewer than ``n`` words, but at least one, has its whole sequence as one shingle.
    """
    counts = np.bincount(words.text, minlength=words.n_texts)
    first = np.cumsum(counts) - counts
    factor = powers(0xC2B2AE3D27D4EB4F, n + 1)[1:]
    padded = np.concatenate([words.hash, np.zeros(n, np.uint64)])
    total = len(words.hash)
    sums = np.zeros(total, np.uint64)
    left = counts[words.text] - (np.arange(total) - first[words.text])  # words from here to the end of the text
    for k in range(n):
        sums += np.where(left > k, padded[k:k + total], np.uint64(0)) * factor[k]
    keep = (left >= n) | ((counts[words.text] < n) & (left == counts[words.text]))
    text, shingle = words.text[keep], mix(sums[keep])
    order = np.argsort(shingle)
    order = order[np.argsort(text[order], kind="stable")]
    text, shingle = text[order], shingle[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (shingle[1:] != shingle[:-1])
    return text[new], shingle[new]
