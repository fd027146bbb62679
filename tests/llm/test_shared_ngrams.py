"""Counting shared n-grams and picking likely pairs, against plain comparisons."""

import numpy as np
import pytest

from mediaspend.llm.near_copies import BANDS, ROWS, STEP, least_matches, likely_pairs, shared_sizes


def test_shared_sizes_equal_set_intersections():
    rng = np.random.default_rng(8)
    pool = rng.integers(0, 1 << 64, 500, np.uint64)
    sets = [np.unique(rng.choice(pool, size)) for size in (1, 3, 400, 90, 90, 250)] + [np.array([7], np.uint64)]
    sets.append(sets[3])
    shared = shared_sizes(sets)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            assert shared[i, j] == len(set(a.tolist()) & set(b.tolist()))


def test_shared_sizes_of_long_texts():
    """Sets of more members together than are counted at once."""
    rng = np.random.default_rng(9)
    members = np.unique(rng.integers(0, 1 << 64, 1_500_000, np.uint64))
    assert shared_sizes([members, members[::2], members[1::2]])[[0, 0, 1], [1, 2, 2]].tolist() == [
        len(members[::2]), len(members[1::2]), 0]


@pytest.mark.parametrize("band", [0, 3, BANDS - 1])
@pytest.mark.parametrize("sides", [1, 2])
def test_likely_pairs_equal_a_look_at_each_pair(band, sides):
    rng = np.random.default_rng(10)
    base = rng.integers(0, 1 << 32, BANDS * ROWS, np.uint32)
    signatures = np.where(rng.random((40, len(base))) < rng.choice([0.02, 0.2, 0.9], (40, 1)),
                          rng.integers(0, 1 << 32, (40, len(base)), np.uint32), base)
    side = np.arange(40) % sides
    expected = set()
    for a in range(40):
        for b in range(40):
            paired = side[a] < side[b] if sides == 2 else a < b
            same = signatures[a] == signatures[b]
            chance = all(same[:(i + 1) * STEP].sum() >= least for i, least in enumerate(least_matches(0.8, 1e-4)))
            if paired and chance and not same[:band * ROWS].reshape(band, ROWS).all(axis=1).any():
                expected.add((a, b))
    left, right = likely_pairs(signatures, side, band, 0.8, 1e-4)
    assert set(zip(left.tolist(), right.tolist())) == expected
    assert band or expected
