"""Batch quoting: relativities, trend and loads per quote, and rate adequacy.

The factor table has one row per level of seven variables with fixed
domains; only rows of these levels are read, once, and turned into lookup
expressions. Rating a million quotes is then a single
projection over the quote table, with no join and no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarifa import specs
from tarifa.functions import ratio
from tarifa.operators.keys import spread_by_key

RATED_COLUMNS = (
    "quote_id", "base_pure_premium", "combined_relativity", "selected_pure_premium",
    "trended_pure_premium", "technical_premium",
)


def relativity_lookup(factors: DataFrame) -> dict[str, dict[str, float | None]]:
    """{variable: {level: relativity}} from a factor table; null levels match nothing.

    Each variable has a fixed set of levels, and only those are read.
    """
    known = [(F.col("variable") == v) & F.col("level").isin(*specs.FACTOR_LEVELS[v]) for v in specs.RATING_VARIABLES]
    rows = (
        factors.select("variable", "level", "relativity")
        .filter(reduce(or_, known))
        .distinct()
        .collect()
    )
    out: dict[str, dict[str, float | None]] = {}
    for r in rows:
        out.setdefault(r["variable"], {})[r["level"]] = r["relativity"]
    return out


def _lookup(column: str, table: Mapping[str, float | None]) -> Column:
    """Exact-match lookup; a level not in the table gives null."""
    expr = None
    for level, value in sorted(table.items()):
        cond = F.col(column) == F.lit(level)
        lit = F.lit(value).cast("double")
        expr = F.when(cond, lit) if expr is None else expr.when(cond, lit)
    return expr if expr is not None else F.lit(None).cast("double")


def combined_relativity_column(lookup: Mapping[str, Mapping[str, float | None]]) -> Column:
    """Product of the seven relativities, in variable order; null if any is missing."""
    product = None
    for v in specs.RATING_VARIABLES:
        term = _lookup(v, lookup.get(v, {}))
        product = term if product is None else product * term
    return product


def combined_relativity(quotes: DataFrame, factors: DataFrame) -> DataFrame:
    """quote_id and the product of the relativities matching its seven levels."""
    lookup = relativity_lookup(factors)
    return quotes.select("quote_id", combined_relativity_column(lookup).alias("combined_relativity"))


def base_premium_value(summary: DataFrame) -> float | None:
    """The portfolio's selected pure premium from a one-row portfolio summary."""
    rows = summary.select("portfolio_selected_pure_premium").limit(2).collect()
    if len(rows) != 1:
        raise ValueError("portfolio summary must have exactly one row")
    return rows[0][0]


def rate_quotes(quotes: DataFrame, factors: DataFrame, base_pure_premium: float | None) -> DataFrame:
    """Base x relativity, trended, then loaded with each quote's own assumptions.

    Keeps every quote column; adds the rated columns. A value is null when an
    input to it is null or the target loss ratio is 0.
    """
    lookup = relativity_lookup(factors)
    base = F.lit(base_pure_premium).cast("double")
    return (
        quotes.withColumn("base_pure_premium", base)
        .withColumn("combined_relativity", combined_relativity_column(lookup))
        .withColumn("selected_pure_premium", F.col("base_pure_premium") * F.col("combined_relativity"))
        .withColumn("trended_pure_premium", F.col("selected_pure_premium") * (F.lit(1.0) + F.col("loss_trend")))
        .withColumn(
            "technical_premium",
            ratio(F.col("trended_pure_premium") * (F.lit(1.0) + F.col("expense_load")), "target_loss_ratio")
            * (F.lit(1.0) + F.col("profit_load")),
        )
    )


def adequacy_columns() -> dict[str, Column]:
    """Rate change against the supplied current premium, and the recommendation."""
    current = F.col("current_premium")
    supplied = current.isNotNull() & (current > F.lit(0.0))
    change = F.when(supplied, ratio("technical_premium", current) - F.lit(1.0))
    tol = F.lit(specs.ADEQUACY_TOLERANCE)
    recommendation = (
        F.when(~supplied | current.isNull(), F.lit(specs.RECOMMEND_NO_PREMIUM))
        .when(change.isNull(), F.lit(None).cast("string"))
        .when(change > tol, F.lit(specs.RECOMMEND_INCREASE))
        .when(change < -tol, F.lit(specs.RECOMMEND_DECREASE))
        .otherwise(F.lit(specs.RECOMMEND_HOLD))
    )
    return {"rate_change": change, "recommendation": recommendation}


def rate_adequacy(rated: DataFrame) -> DataFrame:
    """Per quote: current premium, technical premium, rate change and recommendation."""
    a = adequacy_columns()
    return rated.select(
        "quote_id", "current_premium", "technical_premium",
        a["rate_change"].alias("rate_change"), a["recommendation"].alias("recommendation"),
    )


def rated_quotes(rated: DataFrame) -> DataFrame:
    """The quoting run's output: rated columns plus rate change and recommendation."""
    a = adequacy_columns()
    return rated.select(
        *RATED_COLUMNS, a["rate_change"].alias("rate_change"), a["recommendation"].alias("recommendation")
    )


def portfolio_quotes(points: DataFrame, current_premium: Column | None = None) -> DataFrame:
    """One quote per distinct (IDpol, seven levels) of model points with all levels known.

    The quote key is the policy key and the assumptions are the calculator
    defaults. ``current_premium`` defaults to 0, meaning not supplied.
    """
    levels = list(specs.RATING_VARIABLES)
    known = F.lit(True)
    for v in levels:
        known = known & F.col(v).isNotNull()
    profiles = points.filter(known).select("IDpol", *levels)
    distinct = spread_by_key(profiles, profiles.count()).distinct()
    premium = current_premium if current_premium is not None else F.lit(0.0)
    return distinct.select(
        F.col("IDpol").alias("quote_id"),
        *(F.col(v) for v in specs.QUOTE_DEFAULT_LEVELS),
        *(F.lit(val).alias(n) for n, val in specs.QUOTE_DEFAULT_ASSUMPTIONS.items()),
        premium.cast("double").alias("current_premium"),
    )


def rate_portfolio_quotes(quotes: DataFrame, factors: DataFrame, base_pure_premium: float | None) -> DataFrame:
    """Rate portfolio quotes and report their levels, premium and recommendation."""
    rated = rate_quotes(quotes, factors, base_pure_premium)
    a = adequacy_columns()
    return rated.select(
        "quote_id", *specs.QUOTE_DEFAULT_LEVELS, "current_premium", "technical_premium",
        a["rate_change"].alias("rate_change"), a["recommendation"].alias("recommendation"),
    )
