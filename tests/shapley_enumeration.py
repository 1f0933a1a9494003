"""Shapley values by enumerating every coalition, to check the fast explainer."""

import math


def coalition_shapley(f, x: dict, background: list, features: list) -> dict:
    """Shapley values by enumerating every coalition (small feature sets only).

    ``f`` maps a dict of feature values to a number.
    """
    n = len(features)
    fact = [math.factorial(i) for i in range(n + 1)]

    def v(coalition):
        return sum(f({**b, **{j: x[j] for j in coalition}}) for b in background) / len(background)

    cache: dict = {}
    out = {}
    for j in features:
        others = [g for g in features if g != j]
        total = 0.0
        for mask in range(1 << len(others)):
            s = frozenset(o for i, o in enumerate(others) if mask >> i & 1)
            with_j = s | {j}
            if s not in cache:
                cache[s] = v(s)
            if with_j not in cache:
                cache[with_j] = v(with_j)
            total += fact[len(s)] * fact[n - len(s) - 1] / fact[n] * (cache[with_j] - cache[s])
        out[j] = total
    return out
