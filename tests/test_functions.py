"""Column expressions against independent Python implementations."""

import hashlib
import math

import pytest
from pyspark.sql import functions as F

from armature.functions import (
    chi2_sf,
    encode_flag,
    erfc,
    hash_uniform,
    norm_cdf,
    norm_ppf,
    poisson1_draw,
    ratio_half_up,
    two_sided_p,
    utc_date,
)


def test_erfc_matches_math(spark):
    xs = [i / 50 for i in range(-200, 1001)]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = dict(df.select("x", erfc(F.col("x")).alias("e")).collect())
    for x in xs:
        want = math.erfc(x)
        assert got[x] == pytest.approx(want, rel=1e-12, abs=1e-300), x


def test_erfc_null(spark):
    df = spark.createDataFrame([(None,)], "x double")
    assert df.select(erfc(F.col("x"))).first()[0] is None


def test_normal_tails(spark):
    df = spark.createDataFrame([(1.959963984540054,), (-1.0,), (3.164359,)], "z double")
    rows = df.select("z", norm_cdf("z").alias("c"), two_sided_p("z").alias("p")).collect()
    for z, c, p in rows:
        assert c == pytest.approx(0.5 * math.erfc(-z / math.sqrt(2)), rel=1e-12)
        assert p == pytest.approx(math.erfc(abs(z) / math.sqrt(2)), rel=1e-12)
    assert norm_ppf(0.975) == pytest.approx(1.959963984540054, rel=1e-12)


def _chi2_sf_python(x, k):
    # survival function of chi-square with k degrees of freedom by series
    if k % 2 == 0:
        return math.exp(-x / 2) * sum((x / 2) ** j / math.factorial(j) for j in range(k // 2))
    total = math.erfc(math.sqrt(x / 2))
    term = math.sqrt(x / 2) * 2 / math.sqrt(math.pi)
    for j in range(1, (k - 1) // 2 + 1):
        total += math.exp(-x / 2) * term
        term *= (x / 2) / (j + 0.5)
    return total


@pytest.mark.parametrize("k", [1, 2, 3, 4, 5])
def test_chi2_sf(spark, k):
    xs = [0.0, 0.5, 1.0, 3.84, 6.902405, 14.4, 30.0]
    df = spark.createDataFrame([(x, k) for x in xs], "x double, k int")
    for x, _, p in df.select("x", "k", chi2_sf(F.col("x"), F.col("k")).alias("p")).collect():
        assert p == pytest.approx(_chi2_sf_python(x, k), rel=1e-10, abs=1e-15)


def test_chi2_sf_published_srm(spark):
    df = spark.createDataFrame([(6.902405,)], "x double")
    assert df.select(chi2_sf(F.col("x"), 1)).first()[0] == pytest.approx(0.008608, abs=5e-7)


def test_ratio_half_up_rounds_ties_once(spark):
    # 57/200 = 0.285 exactly: half up gives 0.29; 499/100000 = 0.00499 must not become 0.01
    cases = [(57, 200, 2, 0.29), (499, 100000, 2, 0.0), (1, 8, 2, 0.13), (2344795, 44700, 2, 52.46), (0, 3, 4, 0.0)]
    df = spark.createDataFrame([c[:3] for c in cases], "s long, n long, k int")
    for (s, n, k, want) in cases:
        got = df.where((F.col("s") == s) & (F.col("n") == n)).select(ratio_half_up("s", "n", k)).first()[0]
        assert got == pytest.approx(want, abs=1e-12), (s, n)
    empty = spark.createDataFrame([(5, 0)], "s long, n long").select(ratio_half_up("s", "n", 2)).first()[0]
    assert empty is None


def test_hash_uniform_matches_md5(spark):
    texts = ["exp1:5", "5323b0a31dc9e2ef:10000121", "42:7:200", ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = dict(df.select("t", hash_uniform(F.col("t")).alias("u")).collect())
    for t in texts:
        want = int(hashlib.md5(t.encode()).hexdigest()[:8], 16) / 2**32
        assert got[t] == want


def test_poisson_draw(spark):
    cdf, draws = [], []
    c = 0.0
    for k in range(20):
        c += math.exp(-1) / math.factorial(k)
        cdf.append(c)
    us = [0.0, 0.3, 0.3678, 0.368, 0.7357, 0.74, 0.95, 0.999, 0.9999999]
    for u in us:
        draws.append(next(k for k, f in enumerate(cdf) if u < f))
    df = spark.createDataFrame([(u,) for u in us], "u double")
    got = [r[0] for r in df.select(poisson1_draw(F.col("u"))).collect()]
    assert got == draws


def test_encode_flag_is_exact(spark):
    # made-up dirty spellings of a boolean export
    texts = ["True", "False", "true", "TRUE", " True", "True ", "False ", "1", "0", "yes", "no", "N/A", "Ture", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(encode_flag("t")).collect()]
    assert got == [1, 0] + [None] * (len(texts) - 2)


def test_utc_date_ignores_session_zone(spark):
    import datetime as dt

    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        ts = dt.datetime(2026, 3, 1, 1, 30, tzinfo=dt.timezone.utc)
        df = spark.createDataFrame([(ts,)], "ts timestamp")
        assert df.select(utc_date("ts")).first()[0] == dt.date(2026, 3, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
