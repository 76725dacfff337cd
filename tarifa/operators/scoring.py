"""Scoring model points with published log-link coefficients.

A fitted model is a small coefficient table. Its known terms and levels are read
once on the driver and turned into a column expression, so scoring every
policy is a projection: no join, no shuffle, no Python in the tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarifa import specs
from tarifa.sources.tables import base_assumptions

PREDICTION_COLUMNS = (
    "PredFrequency",
    "PredSeverity",
    "PredPurePremiumFreqSev",
    "PredPurePremiumTweedie",
    "SelectedPurePremium",
    "TechnicalPremium_Base",
)

#: The models that make up a premium.
MODELS = (specs.FREQUENCY_MODEL, specs.SEVERITY_MODEL, specs.TWEEDIE_MODEL)

Coefficients = Mapping[str, Mapping[tuple[str, str | None], float]]


def coefficient_map(coefficients: DataFrame) -> dict[str, dict[tuple[str, str | None], float]]:
    """{model: {(term, level): estimate}} from a coefficient table.

    Only models, terms and levels that scoring knows are read, with the smallest
    and largest estimate of each, so the driver gets few rows from any table.
    """
    known = F.col("level").isNull() & F.col("term").isin(specs.INTERCEPT, specs.LOG_DENSITY)
    for factor in specs.MODEL_FACTORS:
        known |= (F.col("term") == factor) & F.col("level").isin(*specs.FACTOR_LEVELS[factor])
    models = F.col("model").isin(specs.FREQUENCY_MODEL, specs.SEVERITY_MODEL, specs.TWEEDIE_MODEL)
    ends = coefficients.where(models & known).groupBy("model", "term", "level").agg(F.min("estimate").alias("low"), F.max("estimate").alias("high"))
    rows = ends.select("model", "term", "level", F.explode(F.array_distinct(F.array("low", "high"))).alias("estimate")).collect()
    out: dict[str, dict[tuple[str, str | None], float]] = {}
    for r in rows:
        key = (r["term"], r["level"])
        model = out.setdefault(r["model"], {})
        if key in model and model[key] != r["estimate"]:
            raise ValueError(f"coefficients: two estimates for {r['model']} {key}")
        model[key] = r["estimate"]
    return out


def inputs_present(factors: tuple[str, ...] = specs.MODEL_FACTORS) -> Column:
    cond = F.col(specs.LOG_DENSITY).isNotNull()
    for f in factors:
        cond = cond & F.col(f).isNotNull()
    return cond


def level_effects(factor: str, coefs: Coefficients) -> Column:
    """Every model's estimate for the row's level of a factor, from one lookup; 0 when absent."""
    estimates = {m: {lvl: est for (term, lvl), est in coefs.get(m, {}).items() if term == factor and lvl is not None} for m in MODELS}
    of_level = lambda lvl: F.struct(*(F.lit(float(found.get(lvl, 0.0))).alias(m) for m, found in estimates.items()))
    levels = sorted(set().union(*estimates.values()))
    if not levels:
        return of_level(None)
    lookup = F.create_map(*(x for lvl in levels for x in (F.lit(str(lvl)), of_level(lvl))))
    return F.coalesce(F.try_element_at(lookup, F.col(factor).cast("string")), of_level(None))


def prediction(name: str, coefs: Coefficients, effects: Sequence[Column]) -> Column:
    """exp(intercept + level effects + slope * LogDensity); null when an input is missing or the model is absent."""
    model = coefs.get(name)
    if model is None:
        return F.lit(None).cast("double")
    # The condition stands here, not around the sum, so that Spark sees what all models share and works it out once.
    density = F.when(inputs_present(), F.col(specs.LOG_DENSITY))
    eta = F.lit(float(model.get((specs.INTERCEPT, None), 0.0)))
    for effect in effects:
        eta = eta + effect[name]
    slope = model.get((specs.LOG_DENSITY, None))
    eta = F.when(density.isNotNull(), eta) if slope is None else eta + F.lit(float(slope)) * density
    return F.exp(eta)


def score_with(points: DataFrame, coefs: Coefficients, base_load: float | None) -> DataFrame:
    """Model points plus the six prediction columns, from a coefficient mapping.

    Each factor is looked up once for all models. Spark puts such shared lookups into
    methods of their own, so no generated method is too long for the JVM to compile.
    """
    effects = [level_effects(factor, coefs) for factor in specs.MODEL_FACTORS]
    predicted = points.withColumns({
        "PredFrequency": prediction(specs.FREQUENCY_MODEL, coefs, effects),
        "PredSeverity": prediction(specs.SEVERITY_MODEL, coefs, effects),
        "PredPurePremiumTweedie": prediction(specs.TWEEDIE_MODEL, coefs, effects),
    })
    return with_premiums(predicted, base_load).select(*(c for c in points.columns if c not in PREDICTION_COLUMNS), *PREDICTION_COLUMNS)


def with_premiums(predicted: DataFrame, base_load: float | None) -> DataFrame:
    """Rows with the three models' predictions, plus the premiums that follow from them."""
    return (
        predicted.withColumn("PredPurePremiumFreqSev", F.col("PredFrequency") * F.col("PredSeverity"))
        .withColumn("SelectedPurePremium", blend(F.col("PredPurePremiumFreqSev"), F.col("PredPurePremiumTweedie")))
        .withColumn("TechnicalPremium_Base", F.col("SelectedPurePremium") * F.lit(base_load).cast("double"))
    )


def blend(freq_sev: Column, tweedie: Column) -> Column:
    """0.70 x frequency-severity premium + 0.30 x direct premium; null if either is."""
    return F.lit(specs.FREQ_SEV_WEIGHT) * freq_sev + F.lit(specs.TWEEDIE_WEIGHT) * tweedie


def score_policies(points: DataFrame, coefficients: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Score every model point; fails when no scenario is named ``base``."""
    base = base_assumptions(scenarios)
    return score_with(points, coefficient_map(coefficients), base["load"])


def blend_premium(scored: DataFrame) -> DataFrame:
    return scored.select("IDpol", "PredPurePremiumFreqSev", "PredPurePremiumTweedie", "SelectedPurePremium")


def technical_premium(scored: DataFrame) -> DataFrame:
    return scored.select("IDpol", "SelectedPurePremium", "TechnicalPremium_Base")
