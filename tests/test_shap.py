"""Tree attributions against the definition: every feature subset, one row at a time."""

from itertools import combinations
from math import factorial

import numpy as np
import pytest

from cohortlab.operators.trees import leaf_attributions, tree_attributions

FEATURES = 4


def random_tree(rng, depth):
    """A made-up tree that may split on a feature several times along one path."""
    t = {k: [] for k in ("feat", "thr", "yes", "no", "miss", "leaf", "cover")}

    def grow(level, cover):
        n = len(t["feat"])
        for k in t:
            t[k].append(0)
        t["feat"][n], t["cover"][n], t["leaf"][n] = -1, cover, rng.normal()
        if level and rng.random() < 0.9:
            part = cover * rng.uniform(0.1, 0.9)
            t["feat"][n], t["thr"][n] = int(rng.integers(FEATURES)), rng.random()
            t["yes"][n], t["no"][n] = grow(level - 1, part), grow(level - 1, cover - part)
            t["miss"][n] = t["yes"][n] if rng.random() < 0.5 else t["no"][n]
        return n

    grow(depth, 100.0)
    return {k: np.array(v, dtype=np.float32 if k == "thr" else None) for k, v in t.items()}


def expected(t, row, known, n=0):
    f = t["feat"][n]
    if f < 0:
        return t["leaf"][n]
    yes, no = t["yes"][n], t["no"][n]
    if f in known:
        return expected(t, row, known, t["miss"][n] if np.isnan(row[f]) else yes if np.float32(row[f]) < t["thr"][n] else no)
    return (t["cover"][yes] * expected(t, row, known, yes) + t["cover"][no] * expected(t, row, known, no)) / t["cover"][n]


@pytest.mark.parametrize("seed", range(6))
def test_attributions_equal_the_definition(seed):
    rng = np.random.default_rng(seed)
    t = random_tree(rng, 5 if seed else 0)
    x = np.where(rng.random((12, FEATURES)) < 0.2, np.nan, rng.random((12, FEATURES)))
    leaves = leaf_attributions(t)
    got = tree_attributions(t, leaves, x)
    assert sum(leaf[3] for leaf in leaves) == pytest.approx(expected(t, x[0], ()))
    for row, phi in zip(x, got):
        for f in range(FEATURES):
            others = [o for o in range(FEATURES) if o != f]
            want = sum(
                factorial(k) * factorial(FEATURES - k - 1) / factorial(FEATURES) * (expected(t, row, {*s, f}) - expected(t, row, s))
                for k in range(FEATURES) for s in combinations(others, k)
            )
            assert phi[f] == pytest.approx(want, abs=1e-9)
