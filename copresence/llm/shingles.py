"""Word shingles of many texts at once, as 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5

#: Bytes of text that are hashed together: the arrays for them take some thirty times as much.
CHUNK_BYTES = 1_000_000

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread unsigned 64-bit values over the whole range, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _series(start: int, n: int) -> np.ndarray:
    return mix(np.arange(start, start + n, dtype=np.uint64) * _ODD) | np.uint64(1)


_LETTERS = _series(1, 256)
_ORDER = _series(1000, SHINGLE_WORDS)


def _word_hashes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each run of bytes that are not white space."""
    solid = ~((codes == 32) | ((codes >= 9) & (codes <= 13)))
    edges = np.diff(np.concatenate([[False], solid, [False]]).astype(np.int8))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    lengths = ends - starts
    firsts = np.cumsum(lengths) - lengths
    inside = np.arange(int(lengths.sum())) - np.repeat(firsts, lengths)
    powers = np.multiply.accumulate(np.full(int(lengths.max()), _ODD))
    sums = np.add.reduceat(_LETTERS[codes[solid]] * powers[inside], firsts)
    return starts, mix(sums + lengths.astype(np.uint64))


def shingle_sets(texts: list[bytes]) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each lower-cased text.

    A text of fewer than five words has its whole sequence as one shingle; one
    without words has none.
    """
    codes = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    starts, words = _word_hashes(codes)
    begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
    at = np.searchsorted(starts, begins)
    full = np.zeros(max(0, len(words) - SHINGLE_WORDS + 1), np.uint64)
    for i, factor in enumerate(_ORDER):
        full += words[i : i + len(full)] * factor
    full = mix(full)
    for a, b in zip(at[:-1], at[1:], strict=True):
        if b - a >= SHINGLE_WORDS:
            yield np.unique(full[a : b - SHINGLE_WORDS + 1])
        elif b > a:
            yield mix(np.add.reduce(words[a:b] * _ORDER[: b - a], keepdims=True) + np.uint64(b - a))
        else:
            yield words[:0]


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    """Ids and shingle sets of batches of ``doc_id``, ``text``, some megabytes at a time."""
    for batch in batches:
        ids, texts, size = [], [], 0
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            ids.append(doc)
            texts.append((text.as_py() or "").encode().lower())
            size += len(texts[-1])
            if size > CHUNK_BYTES:
                yield ids, list(shingle_sets(texts))
                ids, texts, size = [], [], 0
        if ids:
            yield ids, list(shingle_sets(texts))
