"""Distribution functions as Spark Column expressions.

Spark has no built-in normal CDF or ``erf``, and a Python UDF would leave the
JVM for every row. The complementary error function is therefore written as a
fixed-length fold with the ``aggregate`` higher-order function:

* for ``|x| < 2`` the power series of Abramowitz and Stegun 7.1.6,
* for ``|x| >= 2`` the continued fraction of Abramowitz and Stegun 7.1.14,

both evaluated in Horner form over ``k = 60 .. 1``. Relative error against
``math.erfc`` is below 1e-13 on [0, 20]. Everything else (normal tails,
chi-square tails with integer degrees of freedom) is built on it.

These expressions are applied to aggregated rows (one per experiment, arm and
metric), never to unit rows, so their cost does not grow with the data.
"""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

_TERMS = 60
_SQRT_PI = math.sqrt(math.pi)
_SQRT2 = math.sqrt(2.0)


def _col(x) -> Column:
    """A column name, a Column or a numeric constant, as a Column."""
    if isinstance(x, str):
        return F.col(x)
    return x if isinstance(x, Column) else F.lit(x)


def erfc(x) -> Column:
    """Complementary error function of a double column; NULL stays NULL."""
    x = _col(x).cast("double")
    t0 = F.abs(x)
    init = F.struct(
        x.alias("x"),
        t0.alias("t"),
        F.when(t0 < 2, F.lit(1.0)).otherwise(t0).alias("a"),
    )

    def step(acc, k):
        t = acc["t"]
        a = acc["a"]
        series = 1 + 2 * t * t * a / (2 * k + 1)
        fraction = t + (k / 2) / a
        return F.struct(
            acc["x"].alias("x"),
            t.alias("t"),
            F.when(t < 2, series).otherwise(fraction).alias("a"),
        )

    def finish(acc):
        t = acc["t"]
        a = acc["a"]
        upper = F.when(
            t < 2, 1 - (2 / _SQRT_PI) * t * F.exp(-t * t) * a
        ).otherwise(F.exp(-t * t) / (_SQRT_PI * a))
        return F.when(acc["x"].isNull(), F.lit(None).cast("double")).when(
            acc["x"] >= 0, upper
        ).otherwise(2 - upper)

    return F.aggregate(
        F.sequence(F.lit(_TERMS), F.lit(1), F.lit(-1)), init, step, finish
    )


def norm_sf(z) -> Column:
    """Upper tail 1 - Phi(z) of the standard normal distribution."""
    return 0.5 * erfc(_col(z) / _SQRT2)


def norm_cdf(z) -> Column:
    """Standard normal distribution function Phi(z)."""
    return 0.5 * erfc(-_col(z) / _SQRT2)


def two_sided_p(z) -> Column:
    """Two-sided p-value 2 (1 - Phi(|z|)) of a z statistic."""
    return erfc(F.abs(_col(z)) / _SQRT2)


def norm_ppf(p: float) -> float:
    """Standard normal quantile of a constant probability (a plan literal)."""
    return NormalDist().inv_cdf(p)


def chi2_sf(x, df) -> Column:
    """Upper tail of the chi-square distribution with integer ``df`` >= 1.

    Closed forms for integer degrees of freedom: for even ``df`` the tail is
    ``exp(-x/2) * sum_{k<df/2} (x/2)^k / k!``; for odd ``df`` it is
    ``erfc(sqrt(x/2)) + exp(-x/2) * sum_{k=1}^{(df-1)/2} (x/2)^(k-1/2) / Gamma(k+1/2)``.
    ``df`` may be a column (arms per experiment minus one).
    """
    x = _col(x).cast("double")
    df = _col(df).cast("int")
    h = x / 2
    n_even = F.floor(df / 2).cast("int")  # terms k = 0 .. df/2 - 1
    n_odd = F.floor((df - 1) / 2).cast("int")  # terms k = 1 .. (df-1)/2
    empty = F.array().cast("array<int>")

    even_terms = F.when(n_even >= 1, F.sequence(F.lit(1), n_even)).otherwise(empty)
    # sum_{j=0}^{m-1} h^j / j!, carried as (next term, running total).
    even_sum = F.aggregate(
        even_terms,
        F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("total")),
        lambda acc, k: F.struct(
            (acc["term"] * h / k).alias("term"),
            (acc["total"] + acc["term"]).alias("total"),
        ),
        lambda acc: acc["total"],
    )
    odd_terms = F.when(n_odd >= 1, F.sequence(F.lit(1), n_odd)).otherwise(empty)
    odd_sum = F.aggregate(
        odd_terms,
        F.struct(
            (F.sqrt(h) * (2 / _SQRT_PI)).alias("term"), F.lit(0.0).alias("total")
        ),
        lambda acc, k: F.struct(
            (acc["term"] * h / (k + 0.5)).alias("term"),
            (acc["total"] + acc["term"]).alias("total"),
        ),
        lambda acc: acc["total"],
    )
    even = F.exp(-h) * even_sum
    odd = erfc(F.sqrt(h)) + F.exp(-h) * odd_sum
    result = F.when(df % 2 == 0, even).otherwise(odd)
    return F.when(x.isNull() | df.isNull() | (df < 1), F.lit(None).cast("double")).otherwise(
        F.least(F.greatest(result, F.lit(0.0)), F.lit(1.0))
    )
