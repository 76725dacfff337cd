"""Column-expression builders shared by every operator.

All helpers return built-in Spark expressions, so plans stay inside
whole-stage code generation; none of them evaluates data in Python.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarifa.specs import Band, RangeBand


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_double() -> Column:
    return F.lit(None).cast("double")


def nan_to_null(c: str | Column) -> Column:
    """A NaN becomes null; every other value, null included, is kept."""
    return F.nanvl(col_(c), null_double())


def clamp(c: str | Column, low: float | None = None, high: float | None = None) -> Column:
    """Clip to [low, high]; null stays null (unlike ``greatest``/``least``)."""
    c = col_(c)
    out = c
    if high is not None:
        out = F.when(c > F.lit(high), F.lit(high)).otherwise(out)
    if low is not None:
        out = F.when(c < F.lit(low), F.lit(low)).otherwise(out)
    return out


def floor_at(c: str | Column, low: float) -> Column:
    return clamp(c, low=low)


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den, null when den is 0 or either side is null."""
    return F.try_divide(col_(num), col_(den))


def truncate_to_long(c: str | Column) -> Column:
    """Truncate a double toward zero, as an integer cast does."""
    return col_(c).cast("long")


def band(spec: Band, c: str | Column | None = None) -> Column:
    """Label a value by right-closed intervals; the first interval includes its low edge."""
    value = col_(c if c is not None else spec.source)
    edges = spec.edges
    expr = F.when(value < F.lit(edges[0]), F.lit(None).cast("string"))
    for upper, label in zip(edges[1:], spec.labels):
        expr = expr.when(value <= F.lit(upper), F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))


def range_band(spec: RangeBand, c: str | Column | None = None) -> Column:
    """Label a value by the first inclusive/exclusive range that holds it."""
    value = col_(c if c is not None else spec.source)
    expr = None
    for label, low, low_inc, high, high_inc in spec.ranges:
        cond = F.lit(True)
        if low is not None:
            cond = cond & ((value >= F.lit(low)) if low_inc else (value > F.lit(low)))
        if high is not None:
            cond = cond & ((value <= F.lit(high)) if high_inc else (value < F.lit(high)))
        # A null value makes every comparison null, which never matches.
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(spec.otherwise))


def in_domain(c: str | Column, levels: Iterable[str]) -> Column:
    """Keep a value only when it equals one of ``levels`` exactly."""
    c = col_(c)
    return F.when(c.isin(list(levels)), c).otherwise(F.lit(None).cast("string"))


def weighted_mean(x: str | Column, w: str | Column) -> Column:
    """Aggregate: sum(w*x) / sum(w) over rows where x is not null; null when none."""
    x, w = col_(x), col_(w)
    return F.try_divide(
        F.sum(F.when(x.isNotNull(), x * w)),
        F.sum(F.when(x.isNotNull(), w)),
    )


def premium_load(
    loss_trend: str | Column,
    expense_load: str | Column,
    target_loss_ratio: str | Column,
    profit_load: str | Column,
) -> Column:
    """(1 + trend) * (1 + expense) / target loss ratio * (1 + profit).

    The profit load multiplies; it is not in the denominator. Null when any
    assumption is null or the target loss ratio is 0.
    """
    return (
        F.try_divide(
            (F.lit(1.0) + col_(loss_trend)) * (F.lit(1.0) + col_(expense_load)),
            col_(target_loss_ratio),
        )
        * (F.lit(1.0) + col_(profit_load))
    )


def apply_load(
    premium: str | Column,
    loss_trend: str | Column,
    expense_load: str | Column,
    target_loss_ratio: str | Column,
    profit_load: str | Column,
) -> Column:
    """premium * (1 + trend) * (1 + expense) / target loss ratio * (1 + profit)."""
    trended = col_(premium) * (F.lit(1.0) + col_(loss_trend))
    return F.try_divide(trended * (F.lit(1.0) + col_(expense_load)), col_(target_loss_ratio)) * (
        F.lit(1.0) + col_(profit_load)
    )


def keyed_digest(prefix: str, key: str | Column) -> Column:
    """Lower-case hex MD5 of ``prefix`` followed by the key in decimal."""
    return F.md5(F.concat(F.lit(prefix), col_(key).cast("string")))


def differs(a: str | Column, b: str | Column, rel_tol: float | None = None) -> Column:
    """True when two values disagree; two nulls agree, null against a value differs.

    With ``rel_tol``, numbers agree when |a - b| <= rel_tol * max(|a|, |b|).
    """
    a, b = col_(a), col_(b)
    both_null = a.isNull() & b.isNull()
    one_null = a.isNull() != b.isNull()
    if rel_tol is None:
        value_diff = a != b
    else:
        value_diff = F.abs(a - b) > F.lit(rel_tol) * F.greatest(F.abs(a), F.abs(b))
    return F.when(both_null, F.lit(False)).when(one_null, F.lit(True)).otherwise(value_diff)
