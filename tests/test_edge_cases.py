"""Hand-worked answers on small tables built by the tests.

The policy and claim rows below are made up for the tests: each one exercises
a cap, a flag, a band edge or a missing value.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tarifa import specs
from tarifa.functions import band, range_band
from tarifa.operators import claims as claim_ops
from tarifa.operators import prepare, quality, rating, reports
from tarifa.operators.ranking import decile_of_rank, exact_bins, exact_rank
from tarifa.sources.tables import MissingColumnsError, conform, quote_inputs, scenario_frame, check_scenarios

POLICY_SCHEMA = ", ".join(f"{n} {t.simpleString()}" for n, t in specs.POLICY_COLUMNS)


def policy(idpol, claim_nb, exposure, **kw):
    base = dict(Area="D", VehPower=6, VehAge=3, DrivAge=35, BonusMalus=55, VehBrand="B1", VehGas="Regular",
                Density=999.0, Region="R1")
    base.update(kw)
    return (idpol, claim_nb, exposure, base["Area"], base["VehPower"], base["VehAge"], base["DrivAge"],
            base["BonusMalus"], base["VehBrand"], base["VehGas"], base["Density"], base["Region"])


@pytest.fixture(scope="module")
def edge_tables(spark):
    policies = spark.createDataFrame(
        [
            policy(1, 0.0, 0.5), policy(1, 0.0, 0.5),
            policy(2, 2.0, 1.0), policy(3, 2.0, 0.5), policy(4, 6.0, 2.0), policy(5, 1.0, 0.25),
            policy(6, 1.0, 1.0), policy(7, 0.0, 0.0), policy(8, 0.0, None), policy(9, 3.0, 1.0),
        ],
        POLICY_SCHEMA,
    )
    claims = spark.createDataFrame(
        [(2, 150000.0), (2, 150000.0), (3, 1000.0), (3, -400.0), (4, 1200.0), (6, None), (9, 250000.0),
         (99, 700.0)],
        "IDpol long, ClaimAmount double",
    )
    return policies, claims


def by_key(df, key="IDpol"):
    return {r[key]: r for r in df.collect()}


def test_model_profile_measures(edge_tables):
    policies, claims = edge_tables
    pts = prepare.model_points(policies, claims)
    rows = pts.collect()
    assert len(rows) == 8
    got = {r["IDpol"]: (r["ClaimAmount"], r["Frequency"], r["AvgClaimAmount"], r["PurePremiumObserved"]) for r in rows}
    assert got[1] == (0.0, 0.0, 0.0, 0.0)
    assert got[2] == (200000.0, 2.0, 100000.0, 200000.0)
    assert got[3] == (600.0, 4.0, 300.0, 1200.0)
    assert got[4] == (1200.0, 4.0, 300.0, 1200.0)
    assert got[5] == (0.0, 4.0, 0.0, 0.0)
    assert got[6] == (0.0, 1.0, 0.0, 0.0)
    assert got[9][0] == 200000.0 and got[9][2] == pytest.approx(200000.0 / 3)
    assert sum(r["Exposure"] for r in rows) == 5.75
    assert sum(r["ClaimNb"] for r in rows) == 13
    assert sum(r["ClaimAmount"] for r in rows) == 401800.0
    flags = {r["IDpol"]: (r["ClaimNbMismatch"], r["ZeroAmountPositiveClaim"]) for r in rows}
    assert flags[4] == (True, False) and flags[5] == (True, True) and flags[6] == (False, True)
    assert flags[9] == (True, False) and flags[2] == (False, False)
    assert rows[0]["LogDensity"] == pytest.approx(math.log(1000.0))


def test_sql_profile_measures(edge_tables):
    policies, claims = edge_tables
    rows = prepare.model_points_sql(policies, claims).collect()
    assert len(rows) == 8
    got = {r["IDpol"]: (r["ClaimAmount"], r["ObservedFrequency"], r["AverageClaimSeverity"], r["ObservedPurePremium"])
           for r in rows}
    assert got[1] == (0.0, 0.0, None, 0.0)
    assert got[2] == (300000.0, 2.0, 150000.0, 300000.0)
    assert got[3] == (1000.0, 4.0, 500.0, 2000.0)
    assert got[4] == (1200.0, 3.0, 200.0, 600.0)
    assert got[5] == (0.0, 4.0, 0.0, 0.0)
    assert got[9][0] == 200000.0 and got[9][2] == pytest.approx(200000.0 / 3)
    assert sum(r["ClaimAmount"] for r in rows) == 502200.0
    assert rows[0]["LogDensity"] == pytest.approx(3.0)


def test_qa_reports(edge_tables):
    policies, claims = edge_tables
    pts = prepare.model_points(policies, claims)
    model_qa = [r["value"] for r in quality.qa_report(policies, claims, pts).collect()]
    assert model_qa == [10, 8, 8, 1, 1, 3, 2, 0, 2]
    pts_sql = prepare.model_points_sql(policies, claims)
    sql_qa = [r["check_value"] for r in quality.qa_checks_sql(policies, claims, pts_sql).collect()]
    assert sql_qa == [10, 8, 8, 1, 1, 2, 3, 2, 1, 1]
    statuses = {r["check"]: r["status"] for r in quality.qa_report(policies, claims, pts).collect()}
    assert statuses["nonpositive_exposure_after_cleaning"] == "pass"


def test_qa_sql_sums_are_null_without_points(spark, edge_tables):
    policies, claims = edge_tables
    empty = prepare.model_points_sql(policies.filter(F.lit(False)), claims)
    rows = {r["check_name"]: r["check_value"] for r in quality.qa_checks_sql(policies, claims, empty).collect()}
    assert rows["claimnb_mismatch_policy_rows"] is None
    assert rows["zero_claim_amount_positive_claim_count"] is None


def test_orphans_and_totals(edge_tables):
    policies, claims = edge_tables
    assert [r["IDpol"] for r in claim_ops.orphan_claims(claims, policies).collect()] == [99]
    totals = by_key(claim_ops.claim_totals(claims))
    assert totals[3]["ClaimAmount"] == 600.0 and totals[6]["ClaimAmount"] == 0.0 and totals[6]["ClaimCountFromSev"] == 1
    capped = by_key(claim_ops.claim_totals_capped(claims))
    assert capped[2]["ClaimAmountCapped"] == 300000.0 and capped[3]["ClaimAmountRaw"] == 1000.0
    attached = claim_ops.attach_claims(policies, claims).collect()
    assert len(attached) == 10
    assert [r["ClaimAmount"] for r in attached if r["IDpol"] == 1] == [0.0, 0.0]


@pytest.mark.parametrize(
    "source,value,model_label,sql_label",
    [
        ("DrivAge", 16, None, "Unknown"),
        ("DrivAge", 17, "18-24", "Unknown"),
        ("DrivAge", 24, "18-24", "18-24"),
        ("DrivAge", 25, "25-29", "25-29"),
        ("DrivAge", 121, None, "70+"),
        ("VehAge", -1, "0-1", "Unknown"),
        ("BonusMalus", -1, None, "<50"),
        ("BonusMalus", 401, None, "160+"),
        ("VehPower", 0, "1-5", "Unknown"),
        ("Density", 100.5, "101-500", "Unknown"),
        ("Density", 100001.0, None, "5001+"),
        ("Density", None, None, "Unknown"),
    ],
)
def test_band_edges(spark, source, value, model_label, sql_label):
    model_spec = next(b for b in specs.MODEL_BANDS if b.source == source)
    sql_spec = next(b for b in specs.SQL_BANDS if b.source == source)
    dtype = "double" if source == "Density" else "int"
    df = spark.createDataFrame([(value,)], f"{source} {dtype}")
    row = df.select(band(model_spec).alias("m"), range_band(sql_spec).alias("s")).first()
    assert (row["m"], row["s"]) == (model_label, sql_label)


def test_decile_sizes_for_thirteen_rows(spark):
    df = spark.createDataFrame([(i, float(i % 5)) for i in range(13)], "IDpol long, SelectedPurePremium double")
    ranked = exact_rank(df, ["SelectedPurePremium", "IDpol"], rank_col="r", count_col="n", partitions=4)
    deciles = ranked.withColumn("decile", decile_of_rank("r", "n")).collect()
    assert sorted(r["r"] for r in deciles) == list(range(1, 14))
    sizes = [sum(1 for r in deciles if r["decile"] == d) for d in range(1, 11)]
    assert sizes == [2, 1, 1, 1, 2, 1, 1, 1, 1, 2]
    order = sorted(deciles, key=lambda r: (r["SelectedPurePremium"], r["IDpol"]))
    assert [r["r"] for r in order] == list(range(1, 14))


def test_single_row_is_decile_one(spark):
    df = spark.createDataFrame([(1, 5.0)], "IDpol long, SelectedPurePremium double")
    ranked = exact_rank(df, ["SelectedPurePremium"], rank_col="r", count_col="n")
    assert ranked.withColumn("d", decile_of_rank("r", "n")).first()["d"] == 1


def test_exact_rank_within_groups_with_hot_value(spark):
    # One value holds most rows; ranks within each group must still be 1..n.
    rows = [(i, i % 2, 7.0 if i % 10 else float(i)) for i in range(2000)]
    df = spark.createDataFrame(rows, "IDpol long, g int, v double")
    ranked = exact_rank(df, ["v", "IDpol"], group="g", rank_col="r", count_col="n", partitions=8).collect()
    for g in (0, 1):
        part = sorted((r for r in ranked if r["g"] == g), key=lambda r: (r["v"], r["IDpol"]))
        assert [r["r"] for r in part] == list(range(1, len(part) + 1))
        assert all(r["n"] == len(part) for r in part)


def test_weighted_errors_worked_example(spark):
    df = spark.createDataFrame(
        [(0.0, 1.0, 1.0), (2.0, 1.0, 1.0), (4.0, 1.0, 2.0)], "Frequency double, PredFrequency double, Exposure double"
    ).select(
        "Frequency", "PredFrequency", "Exposure",
        F.col("Frequency").alias("PurePremiumObserved"), F.col("PredFrequency").alias("PredPurePremiumTweedie"),
        F.lit(0.0).alias("ClaimAmount"), F.lit(0.0).alias("ClaimNb"), F.lit(0.0).alias("AvgClaimAmount"),
        F.lit(1.0).alias("PredSeverity"),
    )
    rows = {r["model"]: r for r in reports.weighted_errors(df).collect()}
    assert set(rows) == {"Frequency - Poisson GLM", "Aggregate Pure Premium - Tweedie GLM"}
    freq = rows["Frequency - Poisson GLM"]
    assert freq["mae"] == pytest.approx(2.0) and freq["rmse"] == pytest.approx(math.sqrt(5.0))


def test_rate_quote_worked_example(spark):
    quotes = quote_inputs(spark.createDataFrame(
        [(1, None, None, None, None, None, None, None, None, None, None, None, p) for p in (150.0, 160.0, 180.0, 0.0)],
        ", ".join(f"{n} {t.simpleString()}" for n, t in specs.QUOTE_COLUMNS),
    ).withColumn("quote_id", F.monotonically_increasing_id()))
    # Relativity 0.75 in total: 0.75 on driver age, 1 on the other six defaults.
    factors = spark.createDataFrame(
        [("DrivAgeBand", "30-39", 0.75)] + [(v, lvl, 1.0) for v, lvl in specs.QUOTE_DEFAULT_LEVELS.items()
                                            if v != "DrivAgeBand"],
        "variable string, level string, relativity double",
    )
    rated = rating.rate_quotes(quotes, factors, 100.0)
    out = rating.rate_adequacy(rated).join(rated.select("quote_id", "selected_pure_premium", "trended_pure_premium"),
                                            "quote_id").collect()
    for r in out:
        assert r["selected_pure_premium"] == pytest.approx(75.0)
        assert r["trended_pure_premium"] == pytest.approx(78.0)
        assert r["technical_premium"] == pytest.approx(160.68)
    rec = {r["current_premium"]: r["recommendation"] for r in out}
    assert rec == {150.0: "Consider increase", 160.0: "Near adequate", 180.0: "Consider decrease",
                   0.0: "No current premium supplied"}


def test_unknown_level_prices_null(spark):
    quotes = quote_inputs(spark.createDataFrame(
        [(1, "75+", None, None, None, None, None, None, None, None, None, None, 100.0)],
        ", ".join(f"{n} {t.simpleString()}" for n, t in specs.QUOTE_COLUMNS),
    ))
    factors = spark.createDataFrame([("DrivAgeBand", "30-39", 0.75)], "variable string, level string, relativity double")
    row = rating.rate_adequacy(rating.rate_quotes(quotes, factors, 100.0)).first()
    assert row["technical_premium"] is None and row["rate_change"] is None and row["recommendation"] is None


def test_missing_column_fails(spark):
    df = spark.createDataFrame([(1, 2.0)], "IDpol long, Exposure double")
    with pytest.raises(MissingColumnsError, match="ClaimNb"):
        conform(df, specs.POLICY_COLUMNS, "policies")


def test_nan_becomes_null(spark):
    df = spark.createDataFrame([(1, float("nan"))], "IDpol long, ClaimAmount double")
    assert conform(df, specs.CLAIM_COLUMNS, "claims").first()["ClaimAmount"] is None


@pytest.mark.parametrize(
    "names,message",
    [(["Base ", "lean"], "no scenario is named exactly"), (["base", "base"], "repeated")],
)
def test_scenario_checks(spark, names, message):
    raw = spark.createDataFrame(
        [(n, None, 0.04, 0.3, 0.65, 0.03) for n in names],
        "scenario string, description string, loss_trend double, expense_load double, "
        "target_loss_ratio double, profit_load double",
    )
    with pytest.raises(ValueError, match=message):
        check_scenarios(scenario_frame(raw))


def test_scenario_load(spark):
    raw = spark.createDataFrame(
        [("base", None, 0.04, 0.30, 0.65, 0.03), ("zero", "x", 0.0, 0.0, 0.0, 0.0),
         ("missing", "y", 0.0, 0.0, 1.0, None)],
        "scenario string, description string, loss_trend double, expense_load double, "
        "target_loss_ratio double, profit_load double",
    )
    rows = by_key(scenario_frame(raw), "scenario")
    assert rows["base"]["load"] == pytest.approx(2.1424) and rows["base"]["description"] == ""
    assert rows["zero"]["load"] is None and rows["missing"]["load"] is None


@pytest.mark.parametrize("n", [2, 13, 20_011])
def test_bins_by_exact_rank_where_many_rows_tie(spark, n):
    # Made-up premiums: a third of the rows share one value, others come in small groups, and some have none.
    premium = lambda i: None if i % 50 == 49 else 7.0 if i % 3 == 0 else float(i * 7919 % 1000)
    rows = [(premium(i), i * 31 % n) for i in range(n)]
    got = exact_bins(spark.createDataFrame(rows, "premium double, id long"), ["premium", "id"], 10, "bin").collect()
    ranked = sorted(r for r in rows if r[0] is not None)
    last = len(ranked) - 1
    assert sorted(tuple(r) for r in got) == [(*r, max(1, -(-10 * i // last))) for i, r in enumerate(ranked)]
