"""Model-point preparation in the two profiles.

*Model profile* (``model_points``): the modelling input. Claim losses are
netted per policy and then capped, exposure is floored and capped, values are
banded by right-closed intervals and unknown categories become null.

*Sql profile* (``model_points_sql``): the SQL preparation. Each claim is
floored and capped before summing, bands are inclusive ranges with ``Unknown``
for the rest, density is logged in base 10 and observed measures use the raw
count and exposure.

Both are one lazy plan: an aggregate of claims per key, a left join to the
policy rows and a projection; Catalyst prunes every column not asked for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tarifa import specs
from tarifa.functions import band, clamp, in_domain, range_band, ratio, truncate_to_long
from tarifa.operators.claims import attach_totals, claim_totals, claim_totals_both, claim_totals_capped

POLICY_NAMES = [name for name, _ in specs.POLICY_COLUMNS]

MODEL_POINT_COLUMNS = [
    *POLICY_NAMES,
    "ClaimAmount", "ClaimCountFromSev", "ClaimNbRecorded", "ClaimNbMismatch", "ZeroAmountPositiveClaim",
    *(b.name for b in specs.MODEL_BANDS),
    "LogDensity", "Frequency", "AvgClaimAmount", "PurePremiumObserved",
]

MODEL_POINT_SQL_COLUMNS = [
    "IDpol", "Exposure", "ClaimNb", *POLICY_NAMES[3:],
    "ClaimCountFromSev", "ClaimAmountRaw", "ClaimAmount", "ClaimNbMismatch", "ZeroAmountPositiveClaim",
    *(b.name for b in specs.SQL_BANDS),
    "LogDensity", "ObservedFrequency", "ObservedPurePremium", "AverageClaimSeverity",
]

# Metric name recorded by ``model_points`` when given an Observation.
EXCLUDED_ROWS_METRIC = "rows_without_key_or_count"


def positive_exposure() -> Column:
    """Exposure known and above 0 (NaN was turned into null on read)."""
    return F.col("Exposure").isNotNull() & (F.col("Exposure") > F.lit(0.0))


def valid_exposure(policies: DataFrame) -> DataFrame:
    """Policy rows whose exposure is known and positive, unchanged."""
    return policies.filter(positive_exposure())


# ---------------------------------------------------------------- model profile


def log_density_model(density: Column) -> Column:
    """ln(1 + max(Density, 0)); null stays null."""
    return F.log1p(F.when(density < F.lit(0.0), F.lit(0.0)).otherwise(density))


def log_density_sql(density: Column) -> Column:
    """log10(1 + Density) for Density >= 0, else null."""
    return F.when(density >= F.lit(0.0), F.log10(F.lit(1.0) + density))


def model_measures(loss: str = "ClaimAmount", count: str = "ClaimCountFromSev") -> dict[str, Column]:
    """Model-profile columns of a policy row joined to its signed loss and claim count.

    A null ClaimNb makes the count-based measures null.
    """
    raw_nb = F.col("ClaimNb")
    exposure = clamp("Exposure", specs.EXPOSURE_FLOOR, specs.EXPOSURE_CAP)
    claim_nb = clamp(raw_nb, 0.0, specs.CLAIM_COUNT_CAP)
    amount = clamp(loss, 0.0, specs.LOSS_CAP)
    no_count = raw_nb.isNull()
    return {
        "Exposure": exposure,
        "ClaimNb": claim_nb,
        "ClaimNbRecorded": raw_nb,
        "ClaimAmount": amount,
        "ClaimCountFromSev": F.col(count),
        "ClaimNbMismatch": truncate_to_long(raw_nb) != F.col(count),
        "ZeroAmountPositiveClaim": F.when(~no_count, (amount <= F.lit(0.0)) & (claim_nb > F.lit(0.0))),
        "Area": in_domain("Area", specs.AREA_LEVELS),
        "VehGas": in_domain("VehGas", specs.VEH_GAS_LEVELS),
        **{b.name: band(b) for b in specs.MODEL_BANDS},
        "LogDensity": log_density_model(F.col("Density")),
        "Frequency": F.when(~no_count, claim_nb / exposure),
        "AvgClaimAmount": F.when(
            ~no_count, amount / F.when(claim_nb < F.lit(1.0), F.lit(1.0)).otherwise(claim_nb)
        ),
        "PurePremiumObserved": F.when(~no_count, amount / exposure),
    }


def _with_model_totals(policies: DataFrame, claims: DataFrame, keyed: bool = False) -> DataFrame:
    return attach_totals(valid_exposure(policies), claims, claim_totals, keyed)


def model_points(policies: DataFrame, claims: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Cleaned, capped, banded policy rows with their claim totals (26 columns).

    Rows without a key or a claim count are left out; pass an ``Observation``
    to have their number recorded when the plan runs.
    """
    keyed = F.col("IDpol").isNotNull() & F.col("ClaimNb").isNotNull()
    if observation is not None:
        policies = policies.observe(observation, F.count_if(~keyed).alias(EXCLUDED_ROWS_METRIC))
    joined = _with_model_totals(policies.filter(keyed), claims, keyed=True)
    m = model_measures()
    return joined.select(*(m[c].alias(c) if c in m else F.col(c) for c in MODEL_POINT_COLUMNS))


def severity_rows(points: DataFrame) -> DataFrame:
    """Model points with a positive loss and a positive claim count."""
    return points.filter((F.col("ClaimAmount") > F.lit(0.0)) & (F.col("ClaimNb") > F.lit(0.0)))


def cap_values(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Positive-exposure rows with capped exposure, count and loss, and the recorded count."""
    m = model_measures()
    return _with_model_totals(policies, claims).select(
        "IDpol",
        m["Exposure"].alias("Exposure"),
        m["ClaimNbRecorded"].alias("ClaimNbRecorded"),
        m["ClaimNb"].alias("ClaimNb"),
        m["ClaimAmount"].alias("ClaimAmount"),
    )


def claim_flags(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Count-mismatch and zero-amount flags per positive-exposure row; null without a count."""
    m = model_measures()
    return _with_model_totals(policies, claims).select(
        "IDpol",
        F.col("ClaimCountFromSev"),
        m["ClaimNbMismatch"].alias("ClaimNbMismatch"),
        m["ZeroAmountPositiveClaim"].alias("ZeroAmountPositiveClaim"),
    )


def risk_bands(policies: DataFrame) -> DataFrame:
    """Model-profile bands of every policy row."""
    return policies.select("IDpol", *(band(b).alias(b.name) for b in specs.MODEL_BANDS))


def risk_bands_sql(policies: DataFrame) -> DataFrame:
    """Sql-profile bands of every policy row."""
    return policies.select("IDpol", *(range_band(b).alias(b.name) for b in specs.SQL_BANDS))


def category_domains(policies: DataFrame) -> DataFrame:
    """Area and fuel restricted to their fixed levels; anything else becomes null."""
    return policies.select(
        "IDpol",
        in_domain("Area", specs.AREA_LEVELS).alias("Area"),
        in_domain("VehGas", specs.VEH_GAS_LEVELS).alias("VehGas"),
    )


def log_density(policies: DataFrame) -> DataFrame:
    """Density logged both ways: natural log (model) and base 10 (sql)."""
    d = F.col("Density")
    return policies.select(
        "IDpol", log_density_model(d).alias("LogDensity"), log_density_sql(d).alias("LogDensitySql")
    )


# ------------------------------------------------------------------ sql profile


def sql_measures(raw_loss: str = "ClaimAmountRaw", capped_loss: str = "ClaimAmountCapped") -> dict[str, Column]:
    """Sql-profile columns of a positive-exposure policy row joined to capped totals."""
    raw_nb = F.col("ClaimNb")
    raw_exposure = F.col("Exposure")
    nb_or_zero = F.coalesce(raw_nb, F.lit(0.0))
    capped = F.col(capped_loss)
    return {
        "Exposure": F.when(raw_exposure > F.lit(1.0), F.lit(1.0)).otherwise(raw_exposure),
        "ClaimNb": F.when(raw_nb.isNull() | (raw_nb < F.lit(0.0)), F.lit(0.0))
        .when(raw_nb > F.lit(specs.CLAIM_COUNT_CAP), F.lit(specs.CLAIM_COUNT_CAP))
        .otherwise(raw_nb),
        "ClaimAmountRaw": F.col(raw_loss),
        "ClaimAmount": capped,
        "ClaimNbMismatch": F.when(raw_nb.isNull(), F.lit(0))
        .when(truncate_to_long(raw_nb) != F.col("ClaimCountFromSev"), F.lit(1))
        .otherwise(F.lit(0)),
        "ZeroAmountPositiveClaim": F.when(
            (capped <= F.lit(0.0)) & (nb_or_zero > F.lit(0.0)), F.lit(1)
        ).otherwise(F.lit(0)),
        **{b.name: range_band(b) for b in specs.SQL_BANDS},
        "LogDensity": log_density_sql(F.col("Density")),
        "ObservedFrequency": ratio(nb_or_zero, raw_exposure),
        "ObservedPurePremium": ratio(capped, raw_exposure),
        "AverageClaimSeverity": F.when(nb_or_zero > F.lit(0.0), ratio(capped, raw_nb)),
    }


def model_points_sql(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Sql-profile model points (26 columns) over every positive-exposure policy row."""
    joined = attach_totals(valid_exposure(policies), claims, claim_totals_capped)
    m = sql_measures()
    return joined.select(*(m[c].alias(c) if c in m else F.col(c) for c in MODEL_POINT_SQL_COLUMNS))


def observed_measures(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Per-row observed frequency, average claim and pure premium in both profiles."""
    joined = attach_totals(valid_exposure(policies), claims, claim_totals_both)
    m = model_measures()
    s = sql_measures()
    return joined.select(
        "IDpol",
        m["Frequency"].alias("Frequency"),
        m["AvgClaimAmount"].alias("AvgClaimAmount"),
        m["PurePremiumObserved"].alias("PurePremiumObserved"),
        s["ObservedFrequency"].alias("ObservedFrequency"),
        s["ObservedPurePremium"].alias("ObservedPurePremium"),
        s["AverageClaimSeverity"].alias("AverageClaimSeverity"),
    )


def both_profiles(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Rows kept by both profiles, with each profile's columns side by side.

    Model-profile columns keep their names; sql-profile columns get ``sql_``.
    Used to reconcile the two preparations row by row in a single pass.
    """
    keyed = F.col("IDpol").isNotNull() & F.col("ClaimNb").isNotNull()
    joined = attach_totals(valid_exposure(policies).filter(keyed), claims, claim_totals_both, keyed=True)
    m = model_measures()
    s = sql_measures()
    return joined.select(
        "IDpol",
        *(expr.alias(name) for name, expr in m.items()),
        *(expr.alias("sql_" + name) for name, expr in s.items()),
    )
