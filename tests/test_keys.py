"""Joins and sums by policy key on tables with more claims than Spark sends to every task."""

import pytest
from pyspark.sql import functions as F

from tarifa import specs
from tarifa.operators import claims as claim_ops
from tarifa.operators import keys, monitoring, prepare, quality, rating
from tarifa.sources import tables


@pytest.fixture
def portfolio(spark):
    """Policies and claims made up for these tests: repeated and missing keys, orphans, and one policy with many claims."""
    n = F.col("id")
    policies = spark.range(2000).select(
        F.when(n % 97 != 0, n % 1900).alias("IDpol"), F.when(n % 89 != 0, (n % 3).cast("double")).alias("ClaimNb"),
        ((n % 12) / 10).alias("Exposure"), F.lit("A").alias("Area"), F.lit(5).alias("VehPower"), (n % 20).alias("VehAge"),
        (18 + n % 70).alias("DrivAge"), (50 + n % 60).alias("BonusMalus"), F.lit("B1").alias("VehBrand"), F.lit("Diesel").alias("VehGas"),
        (n % 3000).cast("double").alias("Density"), F.lit("R24").alias("Region"),
    )
    claims = spark.range(200).select(
        F.when(n % 41 != 0, F.when(n < 50, 7).otherwise(n * 11)).alias("IDpol"), ((n % 30 - 2) * 10000).cast("double").alias("ClaimAmount")
    )
    return tables.conform(policies, specs.POLICY_COLUMNS, "policies"), tables.conform(claims, specs.CLAIM_COLUMNS, "claims")


def rows(df):
    return sorted((tuple(round(v, 4) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)


def results(policies, claims):
    sql, points = prepare.model_points_sql(policies, claims), prepare.model_points(policies, claims)
    return [rows(df) for df in (
        claim_ops.attach_claims(policies, claims), points, quality.qa_report(policies, claims, points), quality.qa_checks_sql(policies, claims, sql),
        monitoring.qa_findings(policies, claims, sql), monitoring.loss_reconciliation(policies, claims, points), rating.portfolio_quotes(points),
    )]


def test_large_tables_give_the_same_results(portfolio, monkeypatch):
    expected = results(*portfolio)
    monkeypatch.setattr(keys, "FEW_CLAIMS", 0)
    monkeypatch.setattr(keys, "KEYS_PER_TASK", 1000)
    assert results(*portfolio) == expected


def test_policies_without_claims_stay_out_of_the_join(portfolio, monkeypatch):
    policies, claims = portfolio
    monkeypatch.setattr(keys, "FEW_CLAIMS", 0)
    claimed, rest = keys.split_by_claims(policies, claims)
    assert claimed.count() + rest.count() == policies.count()
    assert rest.join(claims, "IDpol").count() == 0
    assert claimed.count() < policies.count() / 4


def test_tasks_add_up_a_bounded_number_of_keys(portfolio, monkeypatch):
    policies, _ = portfolio
    monkeypatch.setattr(keys, "KEYS_PER_TASK", 100)
    n = policies.count()
    spread = keys.spread_by_key(policies, n)
    assert spread.rdd.getNumPartitions() >= n / 100
