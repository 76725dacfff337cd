"""Readers for the raw pricing tables.

Every reader selects its columns by name and casts them to a fixed schema, so
the column order of a file never matters and a missing column fails at once.
Parquet is the default; CSV files with a header row are read by header name.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarifa import specs
from tarifa.functions import nan_to_null, premium_load


class MissingColumnsError(ValueError):
    """Raised when an input lacks a required column."""


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def _load(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "csv":
        # Read every column as text and cast by name afterwards, as the header says.
        return spark.read.option("header", True).option("inferSchema", False).csv(path)
    raise ValueError(f"unsupported format {fmt!r}")


def conform(df: DataFrame, columns: tuple[tuple[str, T.DataType], ...], what: str) -> DataFrame:
    """Select ``columns`` by name, cast them, and turn NaN into null in doubles."""
    present = set(df.columns)
    missing = [name for name, _ in columns if name not in present]
    if missing:
        raise MissingColumnsError(f"{what}: missing required column(s) {', '.join(missing)}")
    source_types = dict(df.dtypes)
    out = []
    for name, dtype in columns:
        c = F.col(name)
        if isinstance(dtype, T.DoubleType):
            c = nan_to_null(c.cast("double"))
        elif isinstance(dtype, (T.IntegerType, T.LongType)) and source_types[name] == "string":
            # Text such as "3.0" from CSV: go through double, then truncate.
            c = c.cast("double").cast(dtype)
        else:
            c = c.cast(dtype)
        out.append(c.alias(name))
    return df.select(*out)


def read_policies(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw policy rows in the fixed twelve-column schema; nothing dropped or trimmed."""
    return conform(_load(spark, path, fmt), specs.POLICY_COLUMNS, "policies")


def read_claims(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw claim rows in the fixed two-column schema; nothing dropped."""
    return conform(_load(spark, path, fmt), specs.CLAIM_COLUMNS, "claims")


def read_coefficients(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Published log-link coefficients: (model, term, level, estimate); copies collapse."""
    return conform(_load(spark, path, fmt), specs.COEFFICIENT_COLUMNS, "coefficients").dropDuplicates()


def scenario_frame(raw: DataFrame) -> DataFrame:
    """Named assumptions with their premium load; no validation."""
    df = conform(raw, specs.SCENARIO_COLUMNS, "scenarios")
    return df.select(
        "scenario",
        F.coalesce(F.col("description"), F.lit("")).alias("description"),
        *specs.ASSUMPTIONS,
        premium_load(*specs.ASSUMPTIONS).alias("load"),
    )


def check_scenarios(scenarios: DataFrame) -> None:
    """Fail unless exactly one row is named ``base`` and names are unique and present."""
    name = F.col("scenario")
    found = scenarios.agg(
        F.count_if(name.isNull()).alias("unnamed"), F.count(name).alias("named"),
        F.count_distinct(name).alias("distinct"), F.count_if(name == specs.BASE_SCENARIO).alias("base"),
    ).first()
    if found["unnamed"]:
        raise ValueError("scenarios: a scenario has no name")
    if found["distinct"] != found["named"]:
        raise ValueError("scenarios: a scenario name is repeated")
    if not found["base"]:
        raise ValueError(f"scenarios: no scenario is named exactly {specs.BASE_SCENARIO!r}")


def load_scenarios(spark: SparkSession, path: str, fmt: str = "parquet", check: bool = True) -> DataFrame:
    """Scenario rows with description defaulted to '' and the derived premium load.

    Fails when no row is named exactly ``base`` or a name repeats.
    """
    df = scenario_frame(_load(spark, path, fmt))
    if check:
        check_scenarios(df)
    return df


def base_assumptions(scenarios: DataFrame) -> dict:
    """The base scenario's assumptions and load, as plain numbers (one row)."""
    rows = scenarios.where(F.col("scenario") == specs.BASE_SCENARIO).limit(2).collect()
    if not rows:
        raise ValueError(f"scenarios: no scenario is named exactly {specs.BASE_SCENARIO!r}")
    if len(rows) > 1:
        raise ValueError("scenarios: the base scenario is repeated")
    return rows[0].asDict()


def quote_inputs(quotes: DataFrame) -> DataFrame:
    """Quotes with every null input replaced by the calculator's default.

    Non-null values are kept byte for byte; unknown levels are not corrected.
    A null current premium becomes 0, meaning not supplied.
    """
    df = conform(quotes, specs.QUOTE_COLUMNS, "quotes")
    return df.select(
        "quote_id",
        *(F.coalesce(F.col(n), F.lit(v)).alias(n) for n, v in specs.QUOTE_DEFAULT_LEVELS.items()),
        *(F.coalesce(F.col(n), F.lit(v)).alias(n) for n, v in specs.QUOTE_DEFAULT_ASSUMPTIONS.items()),
        F.coalesce(F.col("current_premium"), F.lit(0.0)).alias("current_premium"),
    )


def read_quotes(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Batch quotes with defaults filled."""
    return quote_inputs(_load(spark, path, fmt))
