"""Static binary-fuse filters: about nine bits a key, one false hit in 256."""

from __future__ import annotations

import numpy as np

_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_HEAD = 3  # seed, segment length and segment count, before the table


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    x = keys + np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return x ^ (x >> np.uint64(31))


def _places(keys: np.ndarray, seed: int, length: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Each key's slot in three neighbouring segments, and its fingerprint."""
    x = _mixed(keys, seed)
    first = (x >> np.uint64(40)).astype(np.int64) % segments
    offsets = [((x >> np.uint64(s)) & np.uint64(0xFFFFF)).astype(np.int64) % length for s in (0, 20)]
    offsets.append(((_mixed(x, 1)) >> np.uint64(44)).astype(np.int64) % length)
    slots = np.stack([(first + i) * length + offsets[i] for i in range(3)], axis=1)
    return slots, (_mixed(x, 2) & np.uint64(0xFF)).astype(np.uint8)


def build_filter(keys: np.ndarray) -> bytes:
    """A filter that answers yes for each of these unsigned 64-bit keys.

    Keys that are alone in a slot are peeled off round by round; in reverse
    order, each sets its own slot so that its three slots give its fingerprint.
    """
    keys = np.unique(keys.astype(np.uint64))
    segments = max(1, min(64, len(keys) // 500))
    for seed in range(1, 1000):
        length = int(len(keys) * (1.15 + 0.02 * seed) / segments) + 8
        slots, prints = _places(keys, seed, length, segments)
        size = (segments + 2) * length
        count = np.bincount(slots.ravel(), minlength=size)
        held = np.zeros(size, np.int64)
        for column in slots.T:
            np.bitwise_xor.at(held, column, np.arange(len(keys)))
        rounds, left = [], len(keys)
        while left:
            single = np.flatnonzero(count == 1)
            if not len(single):
                break
            found, at = np.unique(held[single], return_index=True)
            rounds.append((found, single[at]))
            for column in slots[found].T:
                np.subtract.at(count, column, 1)
                np.bitwise_xor.at(held, column, found)
            left -= len(found)
        if left == 0:
            break
    else:
        raise RuntimeError("no seed gives a filter for these keys")
    table = np.zeros(size, np.uint8)
    for found, own in reversed(rounds):
        table[own] = prints[found] ^ np.bitwise_xor.reduce(table[slots[found]], axis=1)
    return np.array([seed, length, segments], np.uint32).tobytes() + table.tobytes()


def maybe_in(filter_bytes: bytes, keys: np.ndarray) -> np.ndarray:
    """For each key, whether the filter may hold it; never false for a key it holds."""
    seed, length, segments = np.frombuffer(filter_bytes, np.uint32, _HEAD).tolist()
    table = np.frombuffer(filter_bytes, np.uint8, offset=4 * _HEAD)
    slots, prints = _places(keys.astype(np.uint64), seed, length, segments)
    return np.bitwise_xor.reduce(table[slots], axis=1) == prints
