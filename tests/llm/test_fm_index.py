import numpy as np
import pytest

from routerank.llm.fm_index import FmIndex, spread


@pytest.mark.parametrize("top", [1, 2, 5, 300])
def test_every_occurrence_is_found(top):
    rng = np.random.default_rng(top)
    for size in (5, 7, 64, 200):
        symbols = np.concatenate([[0], rng.integers(0, top + 1, size), [1, 0]])
        index = FmIndex(symbols)
        for length in (1, 2, 5):
            cut = [symbols[i : i + length] for i in range(size)] + [rng.integers(1, symbols.max() + 1, length)]
            patterns = np.array([p for p in cut if len(p) == length and p.all()]).reshape(-1, length)
            if not len(patterns):
                continue
            rows, owner = spread(*index.search(patterns))
            windows = np.lib.stride_tricks.sliding_window_view(symbols, length)
            expected = {(i, p) for i, q in enumerate(patterns) for p in np.flatnonzero((windows == q).all(axis=1))}
            assert set(zip(owner, index.locate(rows))) == expected


def test_long_repeats_are_ordered():
    symbols = np.array([0] + [1] * 5000 + [0] + [1] * 5000 + [0])
    low, high = FmIndex(symbols).search(np.ones((1, 4999), np.int64))
    assert (high - low).tolist() == [4]
