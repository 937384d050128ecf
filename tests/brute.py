"""Plain-Python statistics that tests compare the Spark operators with."""

from __future__ import annotations

import itertools
import math


def u_of(x, y) -> float:
    return sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in x for b in y)


def tie_term(values) -> float:
    counts = {}
    for v in values:
        counts[v] = counts.get(v, 0) + 1
    return float(sum(t**3 - t for t in counts.values()))


def mann_whitney_less(x, y):
    """(u, p, method) of the one-sided test that x is smaller."""
    n1, n2 = len(x), len(y)
    if n1 == 0 or n2 == 0:
        return None, None, None
    u = u_of(x, y)
    t = tie_term(list(x) + list(y))
    if t == 0 and min(n1, n2) <= 8:
        pooled = list(x) + list(y)
        at_most = total = 0
        for chosen in itertools.combinations(range(n1 + n2), n1):
            xs = [pooled[i] for i in chosen]
            ys = [pooled[i] for i in range(n1 + n2) if i not in chosen]
            total += 1
            at_most += u_of(xs, ys) <= u
        return u, at_most / total, "exact"
    n = n1 + n2
    var = n1 * n2 / 12.0 * (n + 1 - t / (n * (n - 1)))
    if var == 0:
        return u, 1.0, "asymptotic"
    z = (u - n1 * n2 / 2.0 + 0.5) / math.sqrt(var)
    return u, 0.5 * math.erfc(-z / math.sqrt(2)), "asymptotic"


def upper_gamma_q(a: float, x: float) -> float:
    """Regularized upper incomplete gamma Q(a, x) by series and continued fraction."""
    if x <= 0:
        return 1.0
    if x < a + 1:
        term = total = 1.0 / a
        n = a
        for _ in range(10_000):
            n += 1
            term *= x / n
            total += term
            if abs(term) < abs(total) * 1e-16:
                break
        return max(0.0, 1.0 - total * math.exp(-x + a * math.log(x) - math.lgamma(a)))
    b = x + 1 - a
    c = 1e300
    d = 1 / b
    h = d
    for i in range(1, 10_000):
        an = -i * (i - a)
        b += 2
        d = an * d + b
        d = 1e-300 if abs(d) < 1e-300 else d
        c = b + an / c
        c = 1e-300 if abs(c) < 1e-300 else c
        d = 1 / d
        delta = d * c
        h *= delta
        if abs(delta - 1) < 1e-16:
            break
    return math.exp(-x + a * math.log(x) - math.lgamma(a)) * h


def chi2_test(table):
    """(statistic, dof, p) of a rows x columns table of counts."""
    rows = [sum(r) for r in table]
    cols = [sum(c) for c in zip(*table)]
    total = sum(rows)
    dof = (len(rows) - 1) * (len(cols) - 1)
    if not cols or total == 0 or min(rows) == 0 or min(cols) == 0:
        return None, dof if cols else None, None
    if dof == 0:
        return 0.0, 0, 1.0
    stat = 0.0
    for i, r in enumerate(table):
        for j, o in enumerate(r):
            e = rows[i] * cols[j] / total
            d = abs(o - e)
            if dof == 1:
                d = max(d - 0.5, 0.0)
            stat += d * d / e
    return stat, dof, upper_gamma_q(dof / 2.0, stat / 2.0)
