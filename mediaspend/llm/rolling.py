"""Rabin-Karp hashes of windows, and anchors that equal windows have in common."""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
#: A random number for each byte, so that no two byte strings hash alike by their values alone.
_BYTES = np.random.default_rng(20).integers(0, 1 << 64, 256, np.uint64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power(base: np.uint64, n: int) -> np.ndarray:
    """base**0 ... base**(n - 1), modulo 2**64."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, 1 << 16), base)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the values over all 64 bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _sums(values: np.ndarray) -> np.ndarray:
    """Polynomial hashes of all prefixes."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(_BASE, len(values)), out=sums[1:])
    return sums


def window_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive values."""
    if len(values) < size:
        return np.zeros(0, np.uint64)
    sums = _sums(values)
    return mixed((sums[size:] - sums[:-size]) * _power(_INVERSE, len(values) - size + 1))


def byte_values(data: bytes) -> np.ndarray:
    return _BYTES[np.frombuffer(data, np.uint8)]


def word_values(data: bytes) -> np.ndarray:
    """A hash of each word; words are separated by ASCII white space."""
    letters = np.frombuffer(data, np.uint8)
    inside = np.zeros(len(letters) + 2, np.int8)
    inside[1:-1] = ~((letters == 32) | ((letters >= 9) & (letters <= 13)))
    change = np.diff(inside)
    starts, ends = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    sums = _sums(_BYTES[letters])
    return mixed((sums[ends] - sums[starts]) * _power(_INVERSE, len(letters) + 1)[starts])


def anchors(values: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window of values the place of its anchor, and the hash of the run at each place.

    The anchor is the run of ``gram`` values with the smallest hash inside the
    window, the first of them if there are several.  Equal windows, wherever
    they are, have equal anchors at equal distances.
    """
    grams = window_hashes(values, gram)
    span = window - gram + 1
    if len(grams) < span:
        return np.zeros(0, np.int64), grams
    keys = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    # The minimum of a window reaches from the end of one block into the start of the next.
    padded = np.full(-(-len(keys) // span) * span, np.iinfo(np.uint64).max)
    padded[:len(keys)] = keys
    blocks = padded.reshape(-1, span)
    to_end = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    from_start = np.minimum.accumulate(blocks, axis=1).ravel()
    n = len(keys) - span + 1
    least = np.minimum(to_end[:n], from_start[span - 1:span - 1 + n])
    return (least & np.uint64(0xFFFFFFFF)).astype(np.int64), grams


def covered(starts: np.ndarray, size: int, length: int) -> np.ndarray:
    """Which of ``length`` places lie in a window of ``size`` that begins at one of ``starts``."""
    change = np.zeros(length + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + size, -1)
    return np.cumsum(change[:-1]) > 0


def runs(mask: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of each maximal run of true values."""
    change = np.flatnonzero(np.diff(np.concatenate(([0], mask.astype(np.int8), [0]))))
    return list(zip(change[::2].tolist(), change[1::2].tolist()))
