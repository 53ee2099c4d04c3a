"""Indicator formulas over arrays of closes, as higher-order-function expressions.

The recursive forecast keeps, per symbol, only the latest closes (enough for
the longest window) and extends them one prediction at a time.  These
helpers compute the last row's indicators from such an array with the same
arithmetic, in the same order, as the window functions in
``operators.indicators`` (a left-to-right sum divided by the count, and the
streaming mean / sum-of-squares update of ``stddev_samp``), so both paths
agree to the last bit.

Lambda bodies re-evaluate any expression they mention for every element, so
each helper evaluates its array argument once (``let``) and folds it in a
single ``aggregate`` pass.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a bound variable."""
    return F.transform(F.array(value), body)[0]


def tail(arr: Column, m: int) -> Column:
    """The last m elements of an array (all of them when it is shorter)."""
    return F.slice(arr, F.greatest(F.size(arr) - F.lit(m - 1), F.lit(1)), F.lit(m))


def _sum_count(arr: Column) -> Column:
    init = F.struct(F.lit(0.0).alias("s"), F.lit(0).alias("n"))
    return F.aggregate(arr, init, lambda acc, x: F.struct((acc["s"] + x).alias("s"), (acc["n"] + 1).alias("n")))


def mean(arr: Column) -> Column:
    """Left-to-right sum divided by the element count; NULL for an empty array."""
    return let(_sum_count(arr), lambda sc: F.when(sc["n"] > 0, sc["s"] / sc["n"]))


def _moments(arr: Column) -> Column:
    init = F.struct(F.lit(0.0).alias("n"), F.lit(0.0).alias("avg"), F.lit(0.0).alias("m2"))

    def step(acc, x):
        return let(x - acc["avg"], lambda delta: let(acc["n"] + F.lit(1.0), lambda n: let(
            delta / n, lambda delta_n: F.struct(
                n.alias("n"),
                (acc["avg"] + delta_n).alias("avg"),
                (acc["m2"] + delta * (delta - delta_n)).alias("m2"),
            ))))

    return F.aggregate(arr, init, step)


def sample_std(arr: Column) -> Column:
    """Sample standard deviation with a streaming mean update; 0 below two elements."""
    return let(_moments(arr), lambda m: F.when(
        m["n"] >= 2, F.sqrt(m["m2"] / (m["n"] - F.lit(1.0)))).otherwise(F.lit(0.0)))


def mean_and_std(arr: Column) -> Column:
    """struct(mean, std) of an array, evaluating it once."""
    return let(arr, lambda a: F.struct(mean(a).alias("mean"), sample_std(a).alias("std")))


def rsi_last(closes: Column, n_rows: Column, window: int = 14, neutral: float = 50.0) -> Column:
    """RSI of the last row of a series whose latest closes are ``closes``.

    ``n_rows`` is the length of the whole series.  The first row's missing
    change counts as 0, so the RSI is neutral until ``window`` rows exist.
    ``closes`` must hold at least min(n_rows, window + 1) elements.
    """
    def from_tail(t: Column) -> Column:
        k = F.size(t) - F.lit(1)
        changes = F.zip_with(F.slice(t, 1, k), F.slice(t, 2, k), lambda a, b: b - a)
        init = F.struct(F.lit(0.0).alias("g"), F.lit(0.0).alias("l"))
        sums = F.aggregate(changes, init, lambda acc, d: F.struct(
            (acc["g"] + F.when(d > 0, d).otherwise(F.lit(0.0))).alias("g"),
            (acc["l"] + F.when(d < 0, -d).otherwise(F.lit(0.0))).alias("l"),
        ))

        def finish(s: Column) -> Column:
            g = s["g"] / F.lit(float(window))
            lo = s["l"] / F.lit(float(window))
            return (
                F.when((n_rows < window) | (F.size(t) < 2), F.lit(neutral))
                .when(lo > 0, F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + g / lo))
                .when(g > 0, F.lit(100.0))
                .otherwise(F.lit(neutral))
            )

        return let(sums, finish)

    return let(tail(closes, window + 1), from_tail)
