"""Reference implementations of the statistics on plain lists, independent of the Spark formulas."""

import math
from collections import Counter

import numpy as np
import pandas as pd


def _integrate_tail(log_density, start: float) -> float:
    """Integrate a density from ``start`` to infinity by change of variable and Simpson's rule."""
    u = np.linspace(0, 1, 400_001)[:-2]
    x = start + (u / (1 - u)) ** 2
    with np.errstate(all="ignore"):
        y = np.nan_to_num(np.exp(log_density(x)) * 2 * u / (1 - u) ** 3)
    area = (
        (y[0] + y[-1] + 4 * y[1:-1:2].sum() + 2 * y[2:-1:2].sum()) * (u[1] - u[0]) / 3
    )
    return 0.0 if area < 1e-300 else float(area)


def chi_square_tail(statistic: float, dof: int) -> float:
    shape = dof / 2
    log_norm = shape * math.log(2) + math.lgamma(shape)
    return _integrate_tail(
        lambda x: (shape - 1) * np.log(x) - x / 2 - log_norm, statistic
    )


def student_tail(t: float, dof: int) -> float:
    shape = (dof + 1) / 2
    log_norm = math.lgamma(shape) - math.lgamma(dof / 2) - math.log(dof * math.pi) / 2
    return _integrate_tail(lambda x: log_norm - shape * np.log1p(x * x / dof), t)


def _average_ranks(values) -> np.ndarray:
    return pd.Series(values, dtype=float).rank().to_numpy()


def _tie_correction_term(values) -> int:
    return sum(t**3 - t for t in Counter(values).values())


def mann_whitney(a, b, two_sided=False) -> tuple[float, float]:
    x = np.array(a, dtype=float)[:, None]
    y = np.array(b, dtype=float)
    u = (x > y).sum() + (x == y).sum() / 2
    n_pairs = len(a) * len(b)
    n = len(a) + len(b)
    stddev = math.sqrt(
        n_pairs / 12 * (n + 1 - _tie_correction_term([*a, *b]) / (n * (n - 1)))
    )
    z = ((max(u, n_pairs - u) if two_sided else u) - n_pairs / 2 - 0.5) / stddev
    return u, min(math.erfc(z / math.sqrt(2)) / (1 if two_sided else 2), 1.0)


def kruskal_wallis(groups) -> tuple[float, float]:
    pooled = [value for group in groups for value in group]
    n = len(pooled)
    group_ranks = np.split(
        _average_ranks(pooled), np.cumsum([len(g) for g in groups])[:-1]
    )
    h = 12 / (n * (n + 1)) * sum(
        ranks.sum() ** 2 / len(ranks) for ranks in group_ranks
    ) - 3 * (n + 1)
    h /= 1 - _tie_correction_term(pooled) / (n**3 - n)
    return h, chi_square_tail(h, len(groups) - 1)


def chi_square(pairs) -> tuple[float, float]:
    observed = pd.crosstab(*map(pd.Series, zip(*pairs))).to_numpy()
    expected = np.outer(observed.sum(1), observed.sum(0)) / observed.sum()
    statistic = ((observed - expected) ** 2 / expected).sum()
    return statistic, chi_square_tail(
        statistic, (len(observed) - 1) * (observed.shape[1] - 1)
    )


def spearman(pairs) -> tuple[float, float]:
    rho = np.corrcoef(*map(_average_ranks, zip(*pairs)))[0, 1]
    dof = len(pairs) - 2
    return rho, 2 * student_tail(abs(rho) * math.sqrt(dof / (1 - rho**2)), dof)


def normality_statistic(values) -> float:
    x, n = np.array(values, dtype=float), len(values)
    m2, m3, m4 = (((x - x.mean()) ** power).mean() for power in (2, 3, 4))
    y = m3 / m2**1.5 * math.sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
    beta = (
        3
        * (n * n + 27 * n - 70)
        * (n + 1)
        * (n + 3)
        / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    )
    w2 = math.sqrt(2 * (beta - 1)) - 1
    z1 = math.asinh(y / math.sqrt(2 / (w2 - 1))) / math.sqrt(math.log(math.sqrt(w2)))
    variance = 24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    excess = (m4 / m2**2 - 3 * (n - 1) / (n + 1)) / math.sqrt(variance)
    skew = 6 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9))
    skew *= math.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    a = 6 + 8 / skew * (2 / skew + math.sqrt(1 + 4 / skew**2))
    z2 = 1 - 2 / (9 * a) - np.cbrt((1 - 2 / a) / (1 + excess * math.sqrt(2 / (a - 4))))
    return z1**2 + z2**2 * 9 * a / 2
