"""Small Column helpers shared by the operators: exact rounding, hash draws,
flag encoding, label cleaning, safe division and UTC calendar dates."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_TWO_POW_32 = 4294967296.0


def _col(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def encode_flag(text) -> Column:
    """1 for the exact text 'True', 0 for exactly 'False', NULL otherwise.

    Matching is exact (case and white space matter); a boolean cast would
    accept 'yes', '1' or ' true' and hide dirty exports.
    """
    t = _col(text)
    return F.when(t == "True", F.lit(1)).when(t == "False", F.lit(0)).cast("tinyint")


def ratio_half_up(s, n, places: int) -> Column:
    """s / n rounded half away from zero to ``places`` decimals, exactly.

    ``s`` and ``n`` are integer columns. The ratio is rounded once from the
    exact integers, ``sign(s) * ((2|s|10^k + n) div 2n) / 10^k``, so no
    intermediate decimal or double rounding can move a tie. NULL when n is 0.
    """
    s = _col(s).cast("long")
    n = _col(n).cast("long")
    scale = 10**places
    q = F.call_function("div", 2 * F.abs(s) * scale + n, 2 * n)
    return F.when(n > 0, F.signum(s) * q / float(scale))


def safe_div(a, b) -> Column:
    """a / b as double, NULL when b is 0 or NULL (never an error or infinity)."""
    return F.try_divide(_col(a).cast("double"), _col(b).cast("double"))


def hash_uniform(text) -> Column:
    """Uniform draw in [0, 1) from the first 8 hex digits of MD5(text) / 2^32."""
    digits = F.substring(F.md5(_col(text).cast("string")), 1, 8)
    return F.conv(digits, 16, 10).cast("long") / _TWO_POW_32


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / float(_MICROS_PER_DAY)).cast("int"))


def seconds_between(later, earlier) -> Column:
    """Difference of two timestamps in seconds (double), exact to the microsecond."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / 1e6


def clean_label(c) -> Column:
    """Trimmed, lower-cased text (event types, platforms)."""
    return F.lower(F.trim(_col(c)))


def poisson1_draw(u) -> Column:
    """Smallest k >= 0 with u < F(k), F the Poisson(1) distribution function.

    The thresholds F(0), F(1), ... are plan constants; 18 of them reach past
    the largest possible draw (2^32 - 1) / 2^32. ``u`` is compared with each
    threshold in turn, so pass a projected column, not an expensive expression.
    """
    u = _col(u)
    expr = None
    cdf = 0.0
    for k in range(18):
        cdf += math.exp(-1.0) / math.factorial(k)
        expr = F.when(u < cdf, F.lit(k)) if expr is None else expr.when(u < cdf, F.lit(k))
    return expr.otherwise(F.lit(18))
