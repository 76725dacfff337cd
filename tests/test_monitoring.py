"""Tariff balance, refit impact, traced data-quality findings and published rating factors."""

from __future__ import annotations

import os
import re
from itertools import combinations

import numpy as np
import pytest

from tarifa import specs
from tarifa.operators import monitoring, scoring
from tarifa.plans import jobs
from tests.conftest import data_root

FOLDERS = ("sf0.001", "odd")


@pytest.fixture(params=FOLDERS)
def folder(request):
    return os.path.join(data_root(), request.param)


def as_key(values):
    return tuple(None if v != v or v is None else v for v in values)


def test_findings_add_up_to_the_checks(spark, folder):
    found = jobs.qa_findings(spark, folder).toPandas()
    checks = {r["check_name"]: r for r in jobs.qa_checks_sql(spark, folder).collect()}
    warned = {n: r["check_value"] for n, r in checks.items() if r["status"] != "info" and r["check_value"]}
    assert found.groupby("check_name")["affected_rows"].sum().to_dict() == warned
    assert not found.duplicated(["check_name", "IDpol"]).any()
    assert (found["affected_rows"] > 0).all()
    assert all(checks[n]["status"] == s for n, s in zip(found["check_name"], found["status"]))


def test_balance_matches_rating_each_policy(spark, folder):
    scored = jobs.score_policies(spark, folder).toPandas()
    factors = {(r["variable"], r["level"]): r["relativity"] for r in jobs.factor_table(spark, folder).collect()}
    base = jobs.portfolio_summary(spark, folder).first()["portfolio_selected_pure_premium"]
    variables = list(specs.RATING_VARIABLES)
    scored = scored.dropna(subset=[*variables, "SelectedPurePremium"])
    scored["tariff"] = [base * np.prod([factors[v, level] for v, level in zip(variables, row)]) for row in scored[variables].to_numpy()]
    got = {as_key((r["variable"], r["level"])): r for r in jobs.tariff_balance(spark, folder).collect()}
    groups = {("Portfolio", None): scored} | {(v, level): g for v in variables for level, g in scored.groupby(v)}
    assert set(got) == set(groups)
    for key, rows in groups.items():
        w = rows["Exposure"]
        model, tariff = np.average(rows["SelectedPurePremium"], weights=w), np.average(rows["tariff"], weights=w)
        assert got[key]["policies"] == len(rows)
        assert (got[key]["model_pure_premium"], got[key]["tariff_pure_premium"]) == pytest.approx((model, tariff))
        assert got[key]["balance"] == pytest.approx(tariff / model)


def test_published_factors_read_back_unchanged(spark, folder):
    expected = {(r["variable"], r["level"]): r for r in jobs.rating_factors(spark, folder).collect()}
    for _ in range(2):  # a second run replaces the first one's reports
        rows = jobs.rating_factor_report(spark, folder).collect()
    assert len(rows) == len(expected)
    for r in rows:
        source = expected[r["variable"], r[r["variable"]]]
        assert all(r[v] is None for v in specs.RATING_VARIABLES if v != r["variable"])
        for name in ("policies", "exposure", "observed_frequency", "observed_pure_premium", "selected_pure_premium", "relativity"):
            assert r[name] == (None if source[name] is None else pytest.approx(source[name], rel=1e-12))


def test_refit_impact_matches_scoring_twice(spark, sf_small):
    from tarifa.operators import scoring

    points, scenarios = jobs.model_points(spark, sf_small), jobs.load_scenarios(spark, sf_small)
    rows = jobs.score_policies(spark, sf_small).select("IDpol", "Exposure", "TechnicalPremium_Base").toPandas()
    again = scoring.score_policies(points, jobs.fit_models(spark, sf_small), scenarios)
    again = again.select("IDpol", "Exposure", "TechnicalPremium_Base").toPandas()
    # Premiums of both passes are null for the same rows: those without a model input.
    current, refitted = (np.average(t.dropna()["TechnicalPremium_Base"], weights=t.dropna()["Exposure"]) for t in (rows, again))
    impact = jobs.refit_impact(spark, sf_small).toPandas()
    total = impact[impact[list(specs.SEGMENT_KEYS)].isna().all(axis=1)].iloc[0]
    segments = impact.drop(total.name)
    assert (total["current_premium"], total["refitted_premium"]) == pytest.approx((current, refitted))
    assert total["policies"] == segments["policies"].sum() == len(rows.dropna())
    expected = [
        "Consider increase" if x > 1.05 else "Consider decrease" if x < 0.95 else "Near adequate" for x in impact["premium_ratio"]
    ]
    assert list(impact["recommendation"]) == expected


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_losses_add_up_and_match_plain_rows(spark, size):
    folder = os.path.join(data_root(), size)
    rows = {r.step: r for r in jobs.loss_reconciliation(spark, folder).collect()}
    points, claims = jobs.model_points(spark, folder).toPandas(), jobs.read_claims(spark, folder).toPandas()
    policies = jobs.read_policies(spark, folder).toPandas()
    assert sum(r.amount for s, r in rows.items() if s != "model_points") == pytest.approx(rows["model_points"].amount, rel=1e-9)
    assert rows["model_points"].amount == pytest.approx(points["ClaimAmount"].sum()) and rows["model_points"].affected_rows == len(points)
    assert rows["claims_raw"].affected_rows == len(claims)
    orphans = claims[~claims["IDpol"].isin(policies["IDpol"].dropna())]
    assert (rows["no_policy"].affected_rows, rows["no_policy"].amount) == (len(orphans), pytest.approx(-orphans["ClaimAmount"].sum()))
    assert rows["repeated_policy"].affected_rows == len(points) - points["IDpol"].nunique()


def test_interactions_of_hand_worked_rows(spark):
    # Made-up portfolio: only A with Diesel has more claims than expected.
    rows = [("A", "Diesel", 4.0), ("A", None, 1.0), ("B", "Diesel", 1.0), ("B", None, 1.0), ("B", None, 1.0)]
    other = [v for v in monitoring.SCANNED if v not in ("Area", "VehGas")]
    table = spark.createDataFrame(rows, "Area string, VehGas string, ClaimNb double").selectExpr(
        "*", "1.0D as Exposure", "1.0D as PredFrequency", *(f"'x' as {v}" for v in other)
    )
    found = {(r.variable_1, r.level_1, r.variable_2, r.level_2): r for r in monitoring.interaction_scan(table).collect()}
    assert len({k[::2] for k in found}) == 36
    r = found["Area", "A", "VehGas", "Diesel"]
    assert (r.policies, r.claim_count, r.expected_claims) == (1, 4.0, 1.0)
    assert r.interaction == pytest.approx(4 * (8 / 5) / (2.5 * 2.5))
    assert found["Area", "B", "VehGas", None].interaction == pytest.approx(1 * (8 / 5) / (1 * 1))


def longest_method(df):
    """Bytes of the longest method that Spark generates; the JVM compiles none above 8,000."""
    text = df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "codegen")
    return max(int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", text))


@pytest.fixture
def scored_twice(spark, sf_small):
    """Policies scored by two models, the second after the first, planned without adaptive execution."""
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", "65535")
    points, coefficients = jobs.model_points(spark, sf_small), jobs._coefficients(spark, sf_small)
    scenarios, premium = jobs.load_scenarios(spark, sf_small), "TechnicalPremium_Base"
    current = scoring.score_policies(points, coefficients, scenarios).withColumnRenamed(premium, "current")
    yield scoring.score_policies(current, coefficients, scenarios).withColumnRenamed(premium, "refitted")
    spark.conf.set("spark.sql.adaptive.enabled", before)
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")


def premiums_in_filters(df):
    return [line for line in df._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Filter" in line and "EXP(" in line.upper()]


def test_balance_works_each_premium_out_once(spark, sf_small, scored_twice):
    found = monitoring.tariff_balance(scored_twice, jobs.factor_table(spark, sf_small), 100.0)
    assert not premiums_in_filters(found) and longest_method(found) < 8000


def test_refit_impact_works_each_premium_out_once(scored_twice):
    found = monitoring.refit_impact(scored_twice)
    assert not premiums_in_filters(found) and longest_method(found) < 8000


def test_interactions_need_only_sums_by_three_variables(scored_twice):
    found = monitoring.interaction_scan(scored_twice)
    assert not premiums_in_filters(found) and longest_method(found) < 8000
    pairs = sorted(pair for triple in monitoring.TRIPLES for pair in combinations(triple, 2))
    assert pairs == list(combinations(range(len(monitoring.SCANNED)), 2))
