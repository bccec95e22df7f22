"""Probability functions that Spark lacks, for whole columns at once."""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

_log_gamma = np.vectorize(math.lgamma, otypes=[float])
_normal_quantile = np.vectorize(NormalDist().inv_cdf, otypes=[float])


def gamma_probability(x: np.ndarray, shape: np.ndarray) -> np.ndarray:
    """The regularised lower incomplete gamma function: the probability that a gamma
    variable of this shape and scale 1 is at most ``x`` (0 for 0)."""
    result = np.zeros(len(x))
    low = (x > 0) & (x < shape + 1)
    high = x >= shape + 1
    result[low] = _by_series(x[low], shape[low])
    result[high] = 1 - _by_fraction(x[high], shape[high])
    return np.clip(result, 0, 1)


def _density(x: np.ndarray, a: np.ndarray) -> np.ndarray:
    return np.exp(a * np.log(x) - x - _log_gamma(a)) if len(x) else x


def _by_series(x: np.ndarray, a: np.ndarray) -> np.ndarray:
    """Sum of x^n / (a (a + 1) ... (a + n)); its terms shrink as long as x < a + n."""
    term = 1 / a
    total, n = term.copy(), 0
    while len(x) and (term > total * 1e-17).any():
        n += 1
        term = term * x / (a + n)
        total += term
    return total * _density(x, a)


def _by_fraction(x: np.ndarray, a: np.ndarray) -> np.ndarray:
    """The upper function as a continued fraction, from its first term on."""
    b = x + 1 - a
    c, d = np.full(len(x), 1e300), 1 / b
    total, change, n = d.copy(), np.full(len(x), 2.0), 0
    while len(x) and (abs(change - 1) > 1e-15).any() and n < 100_000:
        n += 1
        step, b = n * (a - n), b + 2
        d = 1 / (step * d + b)
        c = b + step / c
        change = c * d
        total *= change
    return total * _density(x, a)


@F.pandas_udf(DoubleType())
def gamma_normal_quantile(x: pd.Series, shape: pd.Series, zeros: pd.Series) -> pd.Series:
    """The standard normal quantile, within [-3, 3], of the probability of ``x`` where a
    share ``zeros`` of all values is 0 and the others follow a gamma distribution."""
    share = zeros.to_numpy()
    p = share + (1 - share) * gamma_probability(x.to_numpy(), shape.to_numpy())
    least, most = NormalDist().cdf(-3), NormalDist().cdf(3)
    return pd.Series(np.clip(_normal_quantile(np.clip(p, least, most)), -3, 3))
