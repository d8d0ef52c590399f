"""Column expressions against plain-Python statements of the same rules, on many random values."""

from __future__ import annotations

import calendar
import datetime as dt
import random
from fractions import Fraction

from pyspark.sql import functions as F

from forumlens.functions.columns import elapsed_months, month_start
from forumlens.operators.comments import rate_over_active_months, rate_over_span
from forumlens.plans.jobs import dump_tables
from forumlens.plans.profile import DumpTables, user_profile

from conftest import data_root


def _months(hi: dt.datetime, lo: dt.datetime) -> int:
    def month_end(d):
        return d.day == calendar.monthrange(d.year, d.month)[1]
    borrow = 1 if hi.day < lo.day and not (month_end(hi) and month_end(lo)) else 0
    return (hi.year - lo.year) * 12 + hi.month - lo.month - borrow


def _half_up(value: Fraction, places: int) -> float:
    scaled = value * 10 ** places
    return float(Fraction(int(scaled + Fraction(1, 2)), 10 ** places))


def _random_time(rng: random.Random) -> dt.datetime:
    year, month = rng.randint(2009, 2021), rng.randint(1, 12)
    last = calendar.monthrange(year, month)[1]
    day = rng.choice([1, 28, 29, 30, 31, rng.randint(1, 31)])
    return dt.datetime(year, month, min(day, last), rng.randint(0, 23), rng.randint(0, 59), rng.randint(0, 59),
                       rng.randint(0, 999_999))


def test_elapsed_months_and_month_start(spark):
    rng = random.Random(11)
    pairs = []
    for _ in range(3000):
        a, b = _random_time(rng), _random_time(rng)
        pairs.append((max(a, b), min(a, b)))
    df = spark.createDataFrame(pairs, "hi timestamp_ntz, lo timestamp_ntz")
    got = df.select("hi", "lo", elapsed_months("hi", "lo").alias("m"), month_start("hi").alias("ms")).collect()
    for r in got:
        assert r.m == _months(r.hi, r.lo), (r.hi, r.lo)
        assert r.ms == dt.date(r.hi.year, r.hi.month, 1)


def test_rates_round_half_up(spark):
    rng = random.Random(5)
    cases = [(rng.randint(1, 5000), rng.randint(0, 150), rng.randint(1, 150)) for _ in range(5000)]
    cases += [(23, 39, 2), (5, 1, 2), (7, 0, 2), (1, 0, 8)]
    df = spark.createDataFrame(cases, "n long, span int, months long")
    rows = df.select("n", "span", "months", rate_over_span(F.col("n"), F.col("span")).alias("a"),
                     rate_over_active_months(F.col("n"), F.col("months")).alias("b")).collect()
    for r in rows:
        assert r.a == _half_up(Fraction(r.n, r.span + 1), 2), (r.n, r.span)
        assert r.b == int(_half_up(Fraction(r.n, r.months), 0)), (r.n, r.months)


def test_profile_ignores_repeats_and_partitioning(spark):
    tables = dump_tables(spark, str(data_root() / "odd"))
    doubled = DumpTables(tables.users.union(tables.users).repartition(7), tables.posts.union(tables.posts).repartition(3),
                         tables.comments.union(tables.comments).repartition(5), tables.badges.repartition(2))
    first = sorted(map(tuple, user_profile(tables).collect()), key=repr)
    assert first == sorted(map(tuple, user_profile(doubled).collect()), key=repr)
