"""Sampling sizes, approximate deciles, streaming restarts and whole runs."""

from __future__ import annotations

import hashlib
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tarifa import specs
from tarifa.operators import claims as claim_ops
from tarifa.operators import prepare, reports, sampling, scoring
from tarifa.plans import runs
from tarifa.session import materialize
from tarifa.sources import reports as sinks
from tarifa.sources import tables
from tarifa.streaming import claims_stream


@pytest.fixture(scope="module")
def mid_points(spark, sf_mid):
    policies = tables.read_policies(spark, tables.table_path(sf_mid, "policies"))
    claims = tables.read_claims(spark, tables.table_path(sf_mid, "claims"))
    return materialize(prepare.model_points(policies, claims), "test-mid-points")


def digest(prefix, key):
    return hashlib.md5(f"{prefix}{key}".encode()).hexdigest()


@pytest.mark.parametrize("n", [4000, 100])
def test_stratified_sample_sizes_and_order(mid_points, n):
    counts = mid_points.agg(
        F.count_if(F.col("ClaimNb") > 0).alias("c"), F.count_if(F.col("ClaimNb") == 0).alias("z")
    ).first()
    c, z = sampling.sample_quotas(n, counts["c"], counts["z"])
    sample = sampling.stratified_sample(mid_points, n).select("IDpol", "ClaimNb").toPandas()
    assert (sample["ClaimNb"] > 0).sum() == c
    assert (sample["ClaimNb"] == 0).sum() == z
    if n == 100:
        assert (c, z) == (500, 0)
    else:
        assert c == 600 and z == 3400
    # The chosen rows are those with the smallest digests in each stratum.
    everything = mid_points.select("IDpol", "ClaimNb").toPandas()
    everything["d"] = [digest(specs.SAMPLE_PREFIX, k) for k in everything["IDpol"]]
    for in_stratum, quota in ((everything["ClaimNb"] > 0, c), (everything["ClaimNb"] == 0, z)):
        part = everything[in_stratum].sort_values("d")
        if quota == 0:
            continue
        cut = part["d"].iloc[quota - 1]
        chosen = sample[sample["IDpol"].isin(part["IDpol"])]
        chosen_d = {digest(specs.SAMPLE_PREFIX, k) for k in chosen["IDpol"]}
        assert max(chosen_d) == cut
        assert set(part[part["d"] < cut]["IDpol"]) <= set(chosen["IDpol"])


def test_sample_of_everything_returns_all(mid_points):
    total = mid_points.count()
    assert sampling.stratified_sample(mid_points, total + 1).count() == total


def test_split_is_by_key(mid_points):
    pdf = sampling.train_test_split(mid_points).select("IDpol", "is_train").toPandas()
    expected = [digest(specs.SPLIT_PREFIX, k)[0] < "c" for k in pdf["IDpol"]]
    assert list(pdf["is_train"]) == expected
    share = pdf["is_train"].mean()
    assert 0.70 < share < 0.80


def test_approximate_deciles_stay_within_one(spark, sf_mid, mid_points):
    coefs = tables.read_coefficients(spark, tables.table_path(sf_mid, "coefficients"))
    scen = tables.load_scenarios(spark, tables.table_path(sf_mid, "scenarios"))
    scored = materialize(scoring.score_policies(mid_points, coefs, scen), "test-scored")
    exact = reports.risk_deciles(scored).select("IDpol", "Exposure", "ClaimNb", "ClaimAmount",
                                                "SelectedPurePremium", F.col("decile").alias("exact"))
    approx = reports.risk_deciles_approx(scored).select("IDpol", "Exposure", "ClaimNb", "ClaimAmount",
                                                        F.col("decile").alias("approx"))
    keys = ["IDpol", "Exposure", "ClaimNb", "ClaimAmount"]
    joined = exact.join(approx, keys).toPandas()
    assert len(joined) >= exact.count()
    assert (abs(joined["exact"] - joined["approx"]) <= 1).all()
    ordered = joined.sort_values(["SelectedPurePremium", "approx"])
    assert ordered["approx"].is_monotonic_increasing
    lift_exact = reports.lift_table(reports.risk_deciles(scored)).toPandas()
    lift_approx = reports.lift_table(reports.risk_deciles_approx(scored)).toPandas()
    assert lift_exact["policies"].sum() == lift_approx["policies"].sum()
    assert abs(lift_exact["policies"] - lift_approx["policies"]).max() <= 0.002 * lift_exact["policies"].sum() + 2


@pytest.mark.parametrize("tied", [0, 1000, 2000])
def test_approximate_deciles_divide_policies_of_equal_premium(spark, tied):
    """Ranks stay within 0.1% of the rows, also where half or all of them share one premium."""
    n = 2000
    rows = [(i * 7919 % n, 1.0, 0.0, 0.0, 50.0 if i < tied else 100.0 + i) for i in range(n)]
    scored = spark.createDataFrame(
        rows, "IDpol long, Exposure double, ClaimNb double, ClaimAmount double, SelectedPurePremium double"
    )
    got = {r["IDpol"]: r["decile"] for r in reports.risk_deciles_approx(scored).collect()}
    assert len(got) == n
    slack = specs.APPROX_DECILE_RANK_ERROR * n
    for rank, row in enumerate(sorted(rows, key=lambda r: (r[4], r[0])), 1):
        bounds = [max(1, -(-specs.DECILES * (min(max(r, 1), n) - 1) // (n - 1))) for r in (rank - slack, rank + slack)]
        assert bounds[0] <= got[row[0]] <= bounds[1], (rank, got[row[0]])


def test_top_segments_cut_through_a_tie(spark):
    rows = [(band, area, "6-7", exposure) for band, area, exposure in [
        ("25-29", "C", 1.0), ("25-29", "B", 2.0), ("18-24", "D", 2.0), (None, "E", 2.0), ("25-29", "A", 2.0), ("60-69", "A", 9.0)]]
    segments = spark.createDataFrame(rows, "DrivAgeBand string, Area string, VehPowerBand string, exposure double")
    top = [(r["DrivAgeBand"], r["Area"]) for r in reports.top_segments(segments, 4).collect()]
    assert top == [("60-69", "A"), (None, "E"), ("18-24", "D"), ("25-29", "A")]


def write_claims(folder, name, rows):
    table = pa.table({"IDpol": pa.array([r[0] for r in rows], pa.int64()),
                      "ClaimAmount": pa.array([r[1] for r in rows], pa.float64())})
    pq.write_table(table, os.path.join(folder, name))


def test_claim_totals_stream_resumes_without_double_counting(spark):
    work = tempfile.mkdtemp(prefix="tarifa-stream-", dir="/tmp")
    source = os.path.join(work, "in")
    os.makedirs(source)
    state = os.path.join(work, "state")
    # Claim rows made up for the test: repeats, a null key, a null and a negative amount.
    batches = [
        [(1, 100.0), (1, 100.0), (2, -50.0)],
        [(None, 10.0), (2, 300000.0), (3, None)],
        [(1, 5.0), (4, float("nan"))],
    ]
    write_claims(source, "b0.parquet", batches[0])
    write_claims(source, "b1.parquet", batches[1])
    claims_stream.run_claim_totals(spark, source, None, state)
    write_claims(source, "b2.parquet", batches[2])
    result = claims_stream.run_claim_totals(spark, source, None, state)
    got = {r["IDpol"]: (r["ClaimCountFromSev"], r["ClaimAmountRaw"], r["ClaimAmount"]) for r in result.collect()}
    every = spark.createDataFrame([r for b in batches for r in b], "IDpol long, ClaimAmount double")
    every = tables.conform(every, specs.CLAIM_COLUMNS, "claims")
    expected = {r["IDpol"]: (r["ClaimCountFromSev"], r["ClaimAmountRaw"], r["ClaimAmountCapped"])
                for r in claim_ops.claim_totals_capped(every).collect()}
    assert got == expected
    # Running again with nothing new changes nothing.
    again = claims_stream.run_claim_totals(spark, source, None, state)
    assert {r["IDpol"]: (r["ClaimCountFromSev"], r["ClaimAmountRaw"], r["ClaimAmount"]) for r in again.collect()} \
        == expected


def test_qa_counts_stream(spark):
    work = tempfile.mkdtemp(prefix="tarifa-stream-", dir="/tmp")
    source = os.path.join(work, "in")
    os.makedirs(source)
    # Claim rows made up for the test.
    write_claims(source, "a.parquet", [(1, 250000.0), (2, -1.0), (3, None)])
    claims_stream.run_qa_counts(spark, source, None, os.path.join(work, "state"))
    write_claims(source, "b.parquet", [(1, 250001.0), (1, 250001.0)])
    out = claims_stream.run_qa_counts(spark, source, None, os.path.join(work, "state"))
    got = {r["check_name"]: (r["check_value"], r["status"]) for r in out.collect()}
    assert got == {
        "severity_rows_raw": (5, "info"),
        "claim_amounts_above_200k_raw": (3, "warn"),
        "negative_claim_amounts_raw": (1, "warn"),
    }


def test_quote_run_names_every_missing_report(spark, sf_small):
    empty = tempfile.mkdtemp(prefix="tarifa-reports-", dir="/tmp")
    quotes = tables.read_quotes(spark, tables.table_path(sf_small, "quotes"))
    with pytest.raises(sinks.MissingReportsError) as err:
        runs.quote_run(spark, quotes, empty, os.path.join(empty, "out"))
    for name in sinks.REQUIRED_REPORTS:
        assert name in str(err.value)


def test_fit_and_price_run_publishes_and_reruns(spark, sf_small):
    out = tempfile.mkdtemp(prefix="tarifa-run-", dir="/tmp")
    policies = tables.read_policies(spark, tables.table_path(sf_small, "policies"))
    claims = tables.read_claims(spark, tables.table_path(sf_small, "claims"))
    scen = tables.load_scenarios(spark, tables.table_path(sf_small, "scenarios"))
    first = runs.fit_and_price_run(spark, policies, claims, scen, out).collect()
    second = runs.fit_and_price_run(spark, policies, claims, scen, out).collect()
    assert len(first) == 1 and first == second
    for name in sinks.REQUIRED_REPORTS + ("model_points", "scored_policies", "coefficients", "fit_statistics",
                                          "lift_chart_data.csv", "run_metrics.json"):
        assert os.path.exists(os.path.join(out, name)), name
    stats = spark.read.parquet(os.path.join(out, "fit_statistics")).collect()
    assert all(r["converged"] for r in stats)
    quotes = tables.read_quotes(spark, tables.table_path(sf_small, "quotes"))
    rated = runs.quote_run(spark, quotes, out, os.path.join(out, "quotes"))
    assert rated.count() == quotes.count()
    base = first[0]["portfolio_selected_pure_premium"]
    assert {r["base_pure_premium"] for r in rated.collect()} == {base}


def test_sql_run_returns_qa_view(spark, sf_small):
    out = tempfile.mkdtemp(prefix="tarifa-sqlrun-", dir="/tmp")
    policies = tables.read_policies(spark, tables.table_path(sf_small, "policies"))
    claims = tables.read_claims(spark, tables.table_path(sf_small, "claims"))
    qa = runs.sql_model_point_run(spark, policies, claims, out).collect()
    assert len(qa) == 10
    for name in ("model_points_sql.csv", "sql_qa_checks.csv", "sql_segment_analysis_by_area_age_power.csv",
                 "sql_segment_analysis_by_area.csv", "tables/claim_amount_by_policy"):
        assert os.path.exists(os.path.join(out, name)), name
    assert spark.sql("SELECT COUNT(*) AS n FROM sql_qa_checks").first()["n"] == 10
