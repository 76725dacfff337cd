"""Fixed pricing specification: schemas, bands, factor levels, caps and defaults.

Everything here is plain data. Operators read these values as defaults, so a
different book of business can pass its own specs without touching the code.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Raw policy extract: one row per policy period, twelve named columns.
POLICY_COLUMNS: tuple[tuple[str, T.DataType], ...] = (
    ("IDpol", T.LongType()),
    ("ClaimNb", T.DoubleType()),
    ("Exposure", T.DoubleType()),
    ("Area", T.StringType()),
    ("VehPower", T.IntegerType()),
    ("VehAge", T.IntegerType()),
    ("DrivAge", T.IntegerType()),
    ("BonusMalus", T.IntegerType()),
    ("VehBrand", T.StringType()),
    ("VehGas", T.StringType()),
    ("Density", T.DoubleType()),
    ("Region", T.StringType()),
)

# Raw claim extract: one row per claim.
CLAIM_COLUMNS: tuple[tuple[str, T.DataType], ...] = (
    ("IDpol", T.LongType()),
    ("ClaimAmount", T.DoubleType()),
)

# The four pricing assumptions, in the order reports list them.
ASSUMPTIONS = ("loss_trend", "expense_load", "target_loss_ratio", "profit_load")

SCENARIO_COLUMNS: tuple[tuple[str, T.DataType], ...] = (
    ("scenario", T.StringType()),
    ("description", T.StringType()),
    ("loss_trend", T.DoubleType()),
    ("expense_load", T.DoubleType()),
    ("target_loss_ratio", T.DoubleType()),
    ("profit_load", T.DoubleType()),
)

# The scenario whose assumptions price every policy; matched exactly.
BASE_SCENARIO = "base"

COEFFICIENT_COLUMNS: tuple[tuple[str, T.DataType], ...] = (
    ("model", T.StringType()),
    ("term", T.StringType()),
    ("level", T.StringType()),
    ("estimate", T.DoubleType()),
)

# Model names used in coefficient tables.
FREQUENCY_MODEL = "frequency"
SEVERITY_MODEL = "severity"
TWEEDIE_MODEL = "tweedie"

INTERCEPT = "Intercept"
LOG_DENSITY = "LogDensity"


@dataclass(frozen=True)
class Band:
    """Right-closed intervals (e[i-1], e[i]]; the first interval is closed at both ends.

    Values outside every interval, and nulls, get no label.
    """

    name: str
    source: str
    edges: tuple[float, ...]
    labels: tuple[str, ...]


@dataclass(frozen=True)
class RangeBand:
    """Labelled ranges tested in order; a value in none of them gets ``otherwise``.

    Each range is (label, low, low_inclusive, high, high_inclusive); None is open.
    """

    name: str
    source: str
    ranges: tuple[tuple[str, float | None, bool, float | None, bool], ...]
    otherwise: str = "Unknown"

    @property
    def labels(self) -> tuple[str, ...]:
        return tuple(r[0] for r in self.ranges)


# Model-profile bands: interval edges, then labels.
DRIV_AGE_BAND = Band(
    "DrivAgeBand", "DrivAge",
    (17, 24, 29, 39, 49, 59, 69, 120),
    ("18-24", "25-29", "30-39", "40-49", "50-59", "60-69", "70+"),
)
VEH_AGE_BAND = Band(
    "VehAgeBand", "VehAge",
    (-1, 1, 5, 10, 15, 30, 120),
    ("0-1", "2-5", "6-10", "11-15", "16-30", "31+"),
)
BONUS_MALUS_BAND = Band(
    "BonusMalusBand", "BonusMalus",
    (0, 49, 59, 79, 99, 119, 159, 400),
    ("<50", "50-59", "60-79", "80-99", "100-119", "120-159", "160+"),
)
VEH_POWER_BAND = Band(
    "VehPowerBand", "VehPower",
    (0, 5, 7, 9, 12, 99),
    ("1-5", "6-7", "8-9", "10-12", "13+"),
)
DENSITY_BAND = Band(
    "DensityBand", "Density",
    (0, 100, 500, 1500, 5000, 100000),
    ("0-100", "101-500", "501-1500", "1501-5000", "5001+"),
)
MODEL_BANDS = (DRIV_AGE_BAND, VEH_AGE_BAND, BONUS_MALUS_BAND, VEH_POWER_BAND, DENSITY_BAND)

# Sql-profile bands: each label read literally as an inclusive range, open top bands.
SQL_BANDS = (
    RangeBand("DrivAgeBand", "DrivAge", (
        ("18-24", 18, True, 24, True), ("25-29", 25, True, 29, True),
        ("30-39", 30, True, 39, True), ("40-49", 40, True, 49, True),
        ("50-59", 50, True, 59, True), ("60-69", 60, True, 69, True),
        ("70+", 70, True, None, False),
    )),
    RangeBand("VehAgeBand", "VehAge", (
        ("0-1", 0, True, 1, True), ("2-5", 2, True, 5, True),
        ("6-10", 6, True, 10, True), ("11-15", 11, True, 15, True),
        ("16-30", 16, True, 30, True), ("31+", 31, True, None, False),
    )),
    RangeBand("BonusMalusBand", "BonusMalus", (
        ("<50", None, False, 50, False), ("50-59", 50, True, 59, True),
        ("60-79", 60, True, 79, True), ("80-99", 80, True, 99, True),
        ("100-119", 100, True, 119, True), ("120-159", 120, True, 159, True),
        ("160+", 160, True, None, False),
    )),
    RangeBand("VehPowerBand", "VehPower", (
        ("1-5", 1, True, 5, True), ("6-7", 6, True, 7, True),
        ("8-9", 8, True, 9, True), ("10-12", 10, True, 12, True),
        ("13+", 13, True, None, False),
    )),
    RangeBand("DensityBand", "Density", (
        ("0-100", 0, True, 100, True), ("101-500", 101, True, 500, True),
        ("501-1500", 501, True, 1500, True), ("1501-5000", 1501, True, 5000, True),
        ("5001+", 5000, False, None, False),
    )),
)

# Fixed category domains: area codes rural to urban, fuels in listing order.
AREA_LEVELS = ("A", "B", "C", "D", "E", "F")
VEH_GAS_LEVELS = ("Regular", "Diesel")

# Ordered levels of every rating factor; the first is the modelling baseline.
FACTOR_LEVELS: dict[str, tuple[str, ...]] = {
    "Area": AREA_LEVELS,
    "VehGas": VEH_GAS_LEVELS,
    "DrivAgeBand": DRIV_AGE_BAND.labels,
    "VehAgeBand": VEH_AGE_BAND.labels,
    "BonusMalusBand": BONUS_MALUS_BAND.labels,
    "VehPowerBand": VEH_POWER_BAND.labels,
    "DensityBand": DENSITY_BAND.labels,
}

# Model inputs, in design-matrix order; LogDensity follows as a numeric term.
MODEL_FACTORS = ("Area", "VehPowerBand", "VehGas", "DrivAgeBand", "VehAgeBand", "BonusMalusBand")

# Rating variables, in the order quotes and factor tables list them.
RATING_VARIABLES = (
    "DrivAgeBand", "VehAgeBand", "BonusMalusBand", "Area", "VehGas", "VehPowerBand", "DensityBand",
)

# Model-profile caps.
EXPOSURE_FLOOR = 1e-6
EXPOSURE_CAP = 1.0
CLAIM_COUNT_CAP = 4.0
LOSS_CAP = 200000.0

# Blend of the frequency-severity and the direct pure premium.
FREQ_SEV_WEIGHT = 0.70
TWEEDIE_WEIGHT = 0.30

# Tweedie variance power of the direct pure-premium model.
TWEEDIE_POWER = 1.5

# Quote calculator defaults: the level profile, then the assumptions.
QUOTE_DEFAULT_LEVELS: dict[str, str] = {
    "DrivAgeBand": "30-39",
    "VehAgeBand": "2-5",
    "BonusMalusBand": "50-59",
    "Area": "D",
    "VehGas": "Regular",
    "VehPowerBand": "6-7",
    "DensityBand": "501-1500",
}
QUOTE_DEFAULT_ASSUMPTIONS: dict[str, float] = {
    "loss_trend": 0.04,
    "expense_load": 0.30,
    "target_loss_ratio": 0.65,
    "profit_load": 0.03,
}

QUOTE_COLUMNS: tuple[tuple[str, T.DataType], ...] = (
    ("quote_id", T.LongType()),
    *((name, T.StringType()) for name in QUOTE_DEFAULT_LEVELS),
    *((name, T.DoubleType()) for name in ASSUMPTIONS),
    ("current_premium", T.DoubleType()),
)

# Rate changes within this band either way count as adequate.
ADEQUACY_TOLERANCE = 0.05
RECOMMEND_INCREASE = "Consider increase"
RECOMMEND_DECREASE = "Consider decrease"
RECOMMEND_HOLD = "Near adequate"
RECOMMEND_NO_PREMIUM = "No current premium supplied"

# Repeatable split and sample: MD5 of a prefix and the policy key, in lower-case hex.
SPLIT_PREFIX = "42:split:"
SAMPLE_PREFIX = "42:sample:"
# A key trains when its digest starts with 0-9 or a-b: 12 of 16 first digits.
TRAIN_DIGEST_BELOW = "c"
# Quarters of the policies by the same digest character; fold 1 holds the test rows of the split.
FOLDS = 4
TEST_FOLD = 1

# Stratified sample: minimum count and share of policies with claims.
SAMPLE_MIN_CLAIM_ROWS = 500
SAMPLE_CLAIM_SHARE = 0.15

# Segment keys of the rate indications report.
SEGMENT_KEYS = ("DrivAgeBand", "Area", "VehPowerBand")
TOP_SEGMENTS_DEFAULT = 500

DECILES = 10
# Largest rank error, as a share of rows, allowed in approximate deciles.
APPROX_DECILE_RANK_ERROR = 0.001

PORTFOLIO_NOTE = (
    "Premiums are technical: expected losses from the fitted models with the base scenario's loads. "
    "No premium that customers paid is part of the inputs."
)

# Model-performance labels: (model, target).
PERFORMANCE_LABELS = {
    FREQUENCY_MODEL: ("Frequency - Poisson GLM", "Claim frequency"),
    TWEEDIE_MODEL: ("Aggregate Pure Premium - Tweedie GLM", "Pure premium"),
    SEVERITY_MODEL: ("Severity - Gamma GLM", "Average claim amount"),
}
