"""Column expressions: exact ratios, bands, regions, DPD buckets, month dates and trimming."""

import datetime as dt
from decimal import Decimal, ROUND_HALF_UP

from pyspark.sql import functions as F

from loanlens.functions import (
    div_round_half_up, dpd_bucket, income_band, parse_month_year, ratio4, state_region, trim_upper,
)


def _one(spark, expr, data, schema):
    return [r[0] for r in spark.createDataFrame(data, schema).select(expr).collect()]


def test_ratio4_is_exact_at_half_points_and_large_sizes(spark):
    big = 10**17
    cases = [(1, 3), (2, 3), (33335, 100000), (-33335, 100000), (5, 0), (0, 7),
             (big + 1, 2 * big), (2 * big * 33335 + 1, 2 * big * 100000), (None, 4)]
    rows = [(None if n is None else Decimal(n), Decimal(d)) for n, d in cases]
    got = _one(spark, ratio4(F.col("n"), F.col("d")), rows, "n decimal(38,0), d decimal(38,0)")
    for (n, d), value in zip(cases, got):
        if n is None or d == 0:
            assert value is None
            continue
        q = (Decimal(abs(n)) / Decimal(abs(d))).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
        assert value == float(q if n * d >= 0 else -q)


def test_div_round_half_up(spark):
    cases = [(7, 2), (-7, 2), (5, 3), (1, 0)]
    assert _one(spark, div_round_half_up(F.col("n"), F.col("d")), cases, "n long, d long") == [4, -4, 2, None]


def test_income_band_edges(spark):
    values = [None, Decimal("24999.99"), Decimal("25000"), Decimal("49999.99"), Decimal("50000"),
              Decimal("75000"), Decimal("99999.99"), Decimal("100000")]
    got = _one(spark, income_band(F.col("x")), [(v,) for v in values], "x decimal(12,2)")
    assert got == ["Unknown", "<25k", "25k-50k", "25k-50k", "50k-75k", "75k-100k", "75k-100k", "100k+"]


def test_state_region_is_exact(spark):
    got = _one(spark, state_region(F.col("s")), [("CA",), ("ca",), ("DC",), ("PR",), (None,), (" NY",)], "s string")
    assert got == ["West", "Unknown", "South", "Unknown", "Unknown", "Unknown"]


def test_dpd_bucket_edges(spark):
    days = [0, 1, 29, 30, 59, 60, 89, 90, -2]
    got = _one(spark, dpd_bucket(F.col("d")), [(d,) for d in days], "d int")
    assert got == ["Current", "1-29 DPD", "1-29 DPD", "30-59 DPD", "30-59 DPD", "60-89 DPD", "60-89 DPD",
                   "90+ DPD", "90+ DPD"]


def test_parse_month_year(spark):
    texts = ["Dec-11", "jan-07", "Jun-69", "Jun-68", "Dec-99", "Dec-2011", " Dec-11", "Foo-11", None, "n/a"]
    got = _one(spark, parse_month_year(F.col("t")), [(t,) for t in texts], "t string")
    assert got == [dt.date(2011, 12, 1), dt.date(2007, 1, 1), dt.date(1969, 6, 1), dt.date(2068, 6, 1),
                   dt.date(1999, 12, 1), None, None, None, None, None]


def test_trim_upper_only_strips_spaces(spark):
    got = _one(spark, trim_upper(F.col("s")), [("  late  ",), ("paid\u00a0",), ("\tpaid",), (None,)], "s string")
    assert got == ["LATE", "PAID\u00a0", "\tPAID", None]


def test_ratio4_matches_decimal_on_random_pairs(spark):
    import random
    rnd = random.Random(12)
    pairs = []
    for _ in range(2000):
        scale = 10 ** rnd.randint(0, 20)
        n = rnd.randint(-scale, scale)
        d = rnd.choice([-1, 1]) * rnd.randint(1, 10 ** rnd.randint(0, 20))
        pairs.append((Decimal(n), Decimal(d)))
    got = _one(spark, ratio4(F.col("n"), F.col("d")), pairs, "n decimal(38,0), d decimal(38,0)")
    for (n, d), value in zip(pairs, got):
        # Half away from zero on the exact quotient, in whole ten-thousandths.
        exact = (abs(n) * 20000 + abs(d)) // (2 * abs(d))
        expected = float(exact if n * d >= 0 else -exact) / 10000
        assert value == expected, (n, d, value, expected)
