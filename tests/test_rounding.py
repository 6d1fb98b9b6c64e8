"""Exact rounding against Python fractions, over random and extreme values."""

from __future__ import annotations

import random
from fractions import Fraction

from pyspark.sql import functions as F

from tripmart.functions.rounding import cents, half_away_quotient, ratio_rounded


def _half_away(q: Fraction) -> int:
    sign = -1 if q < 0 else 1
    a = abs(q)
    whole = a.numerator // a.denominator
    return sign * (whole + (1 if a - whole >= Fraction(1, 2) else 0))


def test_quotients_match_fractions(spark):
    rng = random.Random(11)
    pairs = [(rng.randint(-10**15, 10**15), rng.choice([1, 2, 3, 7, 8, 100, 10**6 + 3, -9]))
             for _ in range(400)]
    pairs += [(5, 2), (-5, 2), (1, 2), (-1, 2), (0, 5), (10**17, 3), (-(10**17), 7), (3, 0)]
    df = spark.createDataFrame(pairs, "n bigint, d bigint")
    got = df.select("n", "d", half_away_quotient("n", "d").alias("q"),
                    ratio_rounded("n", "d", places=3, factor=100).alias("pct")).collect()
    for r in got:
        if r.d == 0:
            assert r.q is None and r.pct is None
            continue
        assert int(r.q) == _half_away(Fraction(r.n, r.d))
        assert r.pct == float(Fraction(_half_away(Fraction(100_000 * r.n, r.d)), 1000))


def test_cents_of_two_place_amounts(spark):
    amounts = [round(x / 100, 2) for x in range(-100_000, 100_000, 37)] + [1.005, 17.48, -76.83]
    df = spark.createDataFrame([(a,) for a in amounts], "a double")
    got = [r[0] for r in df.select(cents("a")).collect()]
    assert got == [round(Fraction(str(a)) * 100) for a in amounts]
    assert df.select(F.sum(cents("a"))).first()[0] == sum(got)
