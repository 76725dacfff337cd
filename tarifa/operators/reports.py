"""Portfolio reports over scored policies and sql-profile model points.

Every report is a grouped aggregate with map-side partial aggregation, so the
shuffle carries one partial row per group and task, whatever the skew of the
keys. The seven one-way rating tables come from a single pass with grouping
sets. Small one-row totals are cross-joined (a one-row side is bounded).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarifa import specs
from tarifa.functions import apply_load, ratio, weighted_mean
from tarifa.operators.ranking import exact_bins
from tarifa.session import materialize

SUMMARY_MEASURES = (
    "policies", "exposure", "claim_count", "observed_frequency", "observed_pure_premium",
    "predicted_frequency", "predicted_severity", "selected_pure_premium", "technical_premium_base",
)


def _summary_aggs() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("policies"),
        F.sum("Exposure").alias("exposure"),
        F.sum("ClaimNb").alias("claim_count"),
        F.sum("ClaimAmount").alias("_loss"),
        weighted_mean("PredFrequency", "Exposure").alias("predicted_frequency"),
        weighted_mean("PredSeverity", "Exposure").alias("predicted_severity"),
        weighted_mean("SelectedPurePremium", "Exposure").alias("selected_pure_premium"),
        weighted_mean("TechnicalPremium_Base", "Exposure").alias("technical_premium_base"),
    ]


def _summary_select(keys: Sequence[str]) -> list[Column]:
    return [
        *(F.col(k) for k in keys),
        "policies", "exposure", "claim_count",
        ratio("claim_count", "exposure").alias("observed_frequency"),
        ratio("_loss", "exposure").alias("observed_pure_premium"),
        "predicted_frequency", "predicted_severity", "selected_pure_premium", "technical_premium_base",
    ]


def segment_summary(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Exposure-weighted observed and predicted experience by ``keys``.

    Null keys form their own groups; groups without positive exposure are
    skipped; rows come by descending exposure, ties by the keys.
    """
    keys = list(keys)
    agg = scored.groupBy(*keys).agg(*_summary_aggs()).filter(F.col("exposure") > F.lit(0.0))
    return agg.select(*_summary_select(keys)).orderBy(
        F.col("exposure").desc(), *(F.col(k).asc_nulls_first() for k in keys)
    )


def segment_indications(scored: DataFrame) -> DataFrame:
    """Segment rate indications by driver age band, area and vehicle power band."""
    return segment_summary(scored, specs.SEGMENT_KEYS)


def top_segments(indications: DataFrame, k: int = specs.TOP_SEGMENTS_DEFAULT) -> DataFrame:
    """The ``k`` segments with the most exposure; ties broken by the keys, nulls first.

    The report is a top-k by design; Spark keeps only k rows per task.
    """
    return indications.orderBy(
        F.col("exposure").desc(), *(F.col(c).asc_nulls_first() for c in specs.SEGMENT_KEYS)
    ).limit(k)


def portfolio_weighted_premium(scored: DataFrame) -> DataFrame:
    """One row: the exposure-weighted mean selected pure premium of the portfolio."""
    return scored.agg(weighted_mean("SelectedPurePremium", "Exposure").alias("_base"))


def grouped_level(variables: Sequence[str]) -> tuple[Column, Column, Column]:
    """Of grouping sets with one variable each: its name, its level, and whether a row is the total.

    ``_gid`` is the row's ``grouping_id``, where the bit of the grouped variable is clear.
    """
    total = (1 << len(variables)) - 1
    groups = [(F.col("_gid") == F.lit(total - (1 << i)), v) for i, v in enumerate(reversed(variables))]
    variable = F.coalesce(*(F.when(here, F.lit(v)) for here, v in groups))
    level = F.coalesce(*(F.when(here, F.col(v).cast("string")) for here, v in groups))
    return variable, level, F.col("_gid") == F.lit(total)


def rating_factors(
    scored: DataFrame, variables: Sequence[str] = specs.RATING_VARIABLES, with_base: bool = False
) -> DataFrame:
    """One-way relativities of each level of each rating variable, in one pass.

    The scored rows are first added up by all variables together; grouping sets,
    one per variable plus the empty set for the portfolio, then copy only that
    small table. ``grouping_id`` tells which variable a row belongs to (a null
    level stays a level of its own). ``with_base`` adds the portfolio's premium,
    by which every relativity is divided, as ``portfolio_selected_pure_premium``.
    """
    variables = list(variables)
    x, w = F.col("SelectedPurePremium"), F.col("Exposure")
    profiles = scored.groupBy(*variables).agg(
        F.count(F.lit(1)).alias("policies"),
        F.sum("Exposure").alias("exposure"),
        F.sum("ClaimNb").alias("_claims"),
        F.sum("ClaimAmount").alias("_loss"),
        F.sum(F.when(x.isNotNull(), x * w)).alias("_num"),
        F.sum(F.when(x.isNotNull(), w)).alias("_den"),
    )
    grouped = profiles.groupingSets([[v] for v in variables] + [[]], *variables).agg(
        F.grouping_id(*variables).alias("_gid"),
        *(F.sum(c).alias(c) for c in ("policies", "exposure", "_claims", "_loss", "_num", "_den")),
    )
    variable, level, portfolio = grouped_level(variables)
    # The result has a few dozen rows; a window over all of them is one small task.
    everything = Window.partitionBy()
    base = F.try_divide(
        F.max(F.when(portfolio, F.col("_num"))).over(everything),
        F.max(F.when(portfolio, F.col("_den"))).over(everything),
    )
    selected = F.try_divide(F.col("_num"), F.col("_den"))
    return (
        grouped.withColumn("_base", base)
        .filter(~portfolio)
        .select(
            variable.alias("variable"),
            level.alias("level"),
            "policies",
            "exposure",
            ratio("_claims", "exposure").alias("observed_frequency"),
            ratio("_loss", "exposure").alias("observed_pure_premium"),
            selected.alias("selected_pure_premium"),
            F.try_divide(selected, F.col("_base")).alias("relativity"),
            *([F.col("_base").alias("portfolio_selected_pure_premium")] if with_base else []),
        )
    )


def factor_table(factors: DataFrame) -> DataFrame:
    """The consolidated long factor table that quoting reads."""
    return factors.select("variable", "level", "relativity", "policies", "exposure", "selected_pure_premium")


def rating_factor_table(factors: DataFrame, variable: str) -> DataFrame:
    """One variable's rating factors, largest exposure first, with the level under the variable's own name."""
    return factors.filter(F.col("variable") == F.lit(variable)).select(
        "variable",
        F.col("level").alias(variable),
        "policies", "exposure", "observed_frequency", "observed_pure_premium",
        "selected_pure_premium", "relativity",
    ).orderBy(F.col("exposure").desc(), variable)


def portfolio_summary(scored: DataFrame) -> DataFrame:
    """Portfolio totals, observed ratios and weighted premiums, as one row."""
    return scored.agg(
        F.count(F.lit(1)).alias("rows_modelled"),
        F.sum("Exposure").alias("total_exposure"),
        F.sum("ClaimNb").alias("total_claims_recorded"),
        F.sum("ClaimAmount").alias("total_claim_amount"),
        weighted_mean("SelectedPurePremium", "Exposure").alias("portfolio_selected_pure_premium"),
        weighted_mean("TechnicalPremium_Base", "Exposure").alias("portfolio_technical_premium_base"),
    ).select(
        "rows_modelled",
        "total_exposure",
        "total_claims_recorded",
        "total_claim_amount",
        ratio("total_claims_recorded", "total_exposure").alias("portfolio_observed_frequency"),
        ratio("total_claim_amount", "total_exposure").alias("portfolio_observed_pure_premium"),
        "portfolio_selected_pure_premium",
        "portfolio_technical_premium_base",
        F.lit(specs.PORTFOLIO_NOTE).alias("note"),
    )


def _level_order(column: str, levels: Sequence[str]) -> Column:
    """Position of a level in its fixed order; unknown values and nulls sort last."""
    expr = None
    for i, lvl in enumerate(levels):
        cond = F.col(column) == F.lit(lvl)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.otherwise(F.lit(len(levels)))


def premium_by_area(scored: DataFrame) -> DataFrame:
    """Selected pure premium by area, in area order (the data behind the area chart)."""
    agg = (
        scored.groupBy("Area")
        .agg(
            F.sum("Exposure").alias("_exposure"),
            weighted_mean("SelectedPurePremium", "Exposure").alias("selected_pure_premium"),
        )
        .filter(F.col("_exposure") > F.lit(0.0))
    )
    return agg.orderBy(_level_order("Area", specs.AREA_LEVELS), F.col("Area")).select("Area", "selected_pure_premium")


def frequency_by_driver_age(scored: DataFrame) -> DataFrame:
    """Observed against predicted frequency by driver age band (the age chart's data)."""
    agg = (
        scored.groupBy("DrivAgeBand")
        .agg(
            F.sum("Exposure").alias("_exposure"),
            F.sum("ClaimNb").alias("_claims"),
            weighted_mean("PredFrequency", "Exposure").alias("predicted_frequency"),
        )
        .filter(F.col("_exposure") > F.lit(0.0))
    )
    return agg.orderBy(_level_order("DrivAgeBand", specs.DRIV_AGE_BAND.labels), F.col("DrivAgeBand")).select(
        "DrivAgeBand",
        ratio("_claims", "_exposure").alias("observed_frequency"),
        "predicted_frequency",
    )


def experience(points_sql: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Observed experience of sql-profile model points by ``keys`` (null is a value)."""
    keys = list(keys)
    return points_sql.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("PolicyCount"),
        F.sum("Exposure").alias("TotalExposure"),
        F.sum("ClaimNb").alias("TotalClaims"),
        F.sum("ClaimAmount").alias("TotalClaimAmount"),
    ).select(
        *keys,
        "PolicyCount", "TotalExposure", "TotalClaims", "TotalClaimAmount",
        ratio("TotalClaims", "TotalExposure").alias("ObservedFrequency"),
        ratio("TotalClaimAmount", "TotalExposure").alias("ObservedPurePremium"),
        F.when(F.col("TotalClaims") > F.lit(0.0), ratio("TotalClaimAmount", "TotalClaims")).alias("AverageSeverity"),
    )


def experience_by_segment(points_sql: DataFrame) -> DataFrame:
    """By driver age band, area and vehicle power band, largest exposure first."""
    keys = list(specs.SEGMENT_KEYS)
    return experience(points_sql, keys).orderBy(
        F.col("TotalExposure").desc(), *(F.col(k).asc_nulls_first() for k in keys)
    )


def experience_by_area(points_sql: DataFrame) -> DataFrame:
    """By area, highest observed pure premium first."""
    return experience(points_sql, ["Area"]).orderBy(
        F.col("ObservedPurePremium").desc_nulls_last(), F.col("Area").asc_nulls_first()
    )


# ---------------------------------------------------------------- model errors


def _error_aggs(prefix: str, y: Column, p: Column, w: Column, where: Column | None = None) -> list[Column]:
    keep = p.isNotNull() & y.isNotNull() & w.isNotNull()
    if where is not None:
        keep = keep & where
    e = y - p
    return [
        F.sum(F.when(keep, w * F.abs(e))).alias(f"{prefix}_abs"),
        F.sum(F.when(keep, w * e * e)).alias(f"{prefix}_sq"),
        F.sum(F.when(keep, w)).alias(f"{prefix}_w"),
        F.count_if(keep).alias(f"{prefix}_n"),
    ]


def weighted_errors(scored: DataFrame) -> DataFrame:
    """Weighted MAE and RMSE of the three models over the given scored rows.

    Frequency and pure premium are weighted by exposure; severity by
    max(ClaimNb, 1) over rows with a positive loss and count, and its row is
    left out when there are none. Rows without a prediction are skipped.
    """
    claim_weight = F.when(F.col("ClaimNb") < F.lit(1.0), F.lit(1.0)).otherwise(F.col("ClaimNb"))
    severity_row = (F.col("ClaimAmount") > F.lit(0.0)) & (F.col("ClaimNb") > F.lit(0.0))
    one = scored.agg(
        *_error_aggs("f", F.col("Frequency"), F.col("PredFrequency"), F.col("Exposure")),
        *_error_aggs("t", F.col("PurePremiumObserved"), F.col("PredPurePremiumTweedie"), F.col("Exposure")),
        *_error_aggs("s", F.col("AvgClaimAmount"), F.col("PredSeverity"), claim_weight, severity_row),
    )
    parts = []
    for prefix, key in (("f", specs.FREQUENCY_MODEL), ("t", specs.TWEEDIE_MODEL), ("s", specs.SEVERITY_MODEL)):
        model, target = specs.PERFORMANCE_LABELS[key]
        parts.append(
            f"'{model}', try_divide({prefix}_abs, {prefix}_w), "
            f"sqrt(try_divide({prefix}_sq, {prefix}_w)), '{target}', "
            f"{'true' if prefix != 's' else 's_n > 0'}"
        )
    stacked = one.selectExpr(f"stack(3, {', '.join(parts)}) AS (model, mae, rmse, target, _keep)")
    return stacked.filter("_keep").select("model", "mae", "rmse", "target")


def model_performance(scored_with_split: DataFrame) -> DataFrame:
    """Hold-out weighted errors: ``weighted_errors`` over the test rows only."""
    return weighted_errors(scored_with_split.filter(~F.col("is_train")))


# ------------------------------------------------------------- deciles and lift

DECILE_ORDER = ("SelectedPurePremium", "IDpol", "Exposure", "ClaimNb", "ClaimAmount")


def risk_deciles(scored: DataFrame, stored: bool = False) -> DataFrame:
    """Scored rows with a premium, plus their exact decile by premium rank.

    Rank ties break by IDpol, Exposure, ClaimNb and ClaimAmount; bins hold
    near-equal policy counts. Only policies near a cut between deciles are sorted.
    Rows are stored first unless they are read from a ``stored`` table.
    """
    return exact_bins(scored, DECILE_ORDER, specs.DECILES, "decile", stored)


def risk_deciles_approx(scored: DataFrame, rank_error: float = specs.APPROX_DECILE_RANK_ERROR) -> DataFrame:
    """Scored rows with a premium, plus an approximate decile from quantile edges.

    The rows are stored once. One aggregate returns their count and the premium
    at a dense grid of quantiles from a mergeable sketch; the grid step and the
    sketch error together stay below half of ``rank_error``, so each of the nine
    edges sits within ``rank_error * n`` ranks of the exact one. Where many rows
    share the premium of an edge, a second aggregate finds the policy key that
    divides them, as the exact order does. Rows are then placed by comparing
    them with the edges, in a projection.
    """
    stored = materialize(scored, "decile-input")
    premium = F.col("SelectedPurePremium")
    rows = stored.filter(premium.isNotNull())
    bins = specs.DECILES
    steps = int(math.ceil(2.0 / rank_error)) * 5
    grid = [i / steps for i in range(steps + 1)]
    accuracy = int(math.ceil(4.0 / rank_error)) * 2
    summary = rows.agg(
        F.count(premium).alias("n"), F.percentile_approx(premium, grid, accuracy).alias("values")
    ).first()
    n, values = summary["n"], summary["values"]
    if not n:
        return rows.withColumn("decile", F.lit(1))
    # Rank r falls in bins <= d when r <= 1 + d(n-1)/bins; take the grid point at that rank.
    ranks = [1 + (d * (n - 1)) // bins for d in range(1, bins)]
    edges = [values[next(i for i, q in enumerate(grid) if math.ceil(q * n) >= r)] for r in ranks]
    # Ties of at most this many rows stay together, within the error allowed.
    together = max(1.0, rank_error * n / 4)
    shared = sorted({v for v in edges if values.count(v) * n / steps > together})
    key = F.coalesce(F.col("IDpol"), F.lit(-(1 << 63)))
    ties = {}
    if shared:
        found = rows.agg(*(
            column
            for i, v in enumerate(shared)
            for column in (
                F.count_if(premium < F.lit(v)).alias(f"below_{i}"),
                F.count_if(premium == F.lit(v)).alias(f"tied_{i}"),
                F.percentile_approx(F.when(premium == F.lit(v), key), grid, accuracy).alias(f"keys_{i}"),
            )
        )).first()
        ties = {v: (found[f"below_{i}"], found[f"tied_{i}"], found[f"keys_{i}"]) for i, v in enumerate(shared)}
    decile = F.lit(1)
    for rank, v in zip(ranks, edges):
        above = premium > F.lit(v)
        if v in ties:
            below, tied, keys = ties[v]
            lower = rank - below  # so many of the tied rows belong below the edge
            if lower <= 0:
                above = premium >= F.lit(v)
            elif lower < tied:
                last = keys[next(i for i, q in enumerate(grid) if math.ceil(q * tied) >= lower)]
                above = above | ((premium == F.lit(v)) & (key > F.lit(last)))
        decile = decile + above.cast("int")
    return rows.withColumn("decile", decile.cast("int"))


def lift_table(with_deciles: DataFrame) -> DataFrame:
    """Experience by decile, in decile order."""
    return segment_summary(with_deciles, ["decile"]).orderBy("decile")


# ------------------------------------------------------------------ scenarios


def scenario_results(scored: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Portfolio technical premium under every scenario; the portfolio's one row goes to the scenarios."""
    base = portfolio_weighted_premium(scored)
    return scenarios.crossJoin(F.broadcast(base)).select(
        "scenario",
        "description",
        "expense_load",
        "target_loss_ratio",
        "profit_load",
        "loss_trend",
        F.col("_base").alias("portfolio_selected_pure_premium"),
        apply_load("_base", *specs.ASSUMPTIONS).alias("portfolio_technical_premium"),
    )


def segment_scenario_premiums(indications: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Every segment's technical premium under every scenario.

    The segments go to the scenarios: their number is bounded by the levels of three factors.
    """
    return scenarios.select("scenario", "load").crossJoin(F.broadcast(indications)).select(
        *specs.SEGMENT_KEYS,
        "scenario",
        "exposure",
        "selected_pure_premium",
        (F.col("selected_pure_premium") * F.col("load")).alias("technical_premium"),
    )
