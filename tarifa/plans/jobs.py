"""Jobs over a folder of pricing tables: one function per published result.

Every job takes a Spark session and the folder holding the ``policies``,
``claims``, ``scenarios``, ``coefficients`` and ``quotes`` tables, reads only
what it needs, and returns a lazy DataFrame (jobs that publish files run
their writes first). Runs that write outputs use the session's shared
checkpoint folder.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tarifa import specs
from tarifa.operators import claims as claim_ops
from tarifa.operators import glm, monitoring, prepare, quality, rating, reports, sampling, scoring
from tarifa.plans import runs
from tarifa.session import (
    complete_versions, file_versions, is_folder, list_names, materialize, new_version, output_path, put_in_force, version_in_force,
)
from tarifa.streaming import claims_stream
from tarifa.sources import tables
from tarifa.sources.reports import LARGE_TABLES

# Default sample size of the stratified sample job: a typical modelling workload.
DEFAULT_SAMPLE_SIZE = 100_000
Written = TypeVar("Written")


def _policies(spark: SparkSession, d: str) -> DataFrame:
    return tables.read_policies(spark, tables.table_path(d, "policies"))


def _claims(spark: SparkSession, d: str) -> DataFrame:
    return tables.read_claims(spark, tables.table_path(d, "claims"))


def _scenarios(spark: SparkSession, d: str) -> DataFrame:
    return tables.load_scenarios(spark, tables.table_path(d, "scenarios"))


def _coefficients(spark: SparkSession, d: str) -> DataFrame:
    return tables.read_coefficients(spark, tables.table_path(d, "coefficients"))


def _quotes(spark: SparkSession, d: str) -> DataFrame:
    return tables.read_quotes(spark, tables.table_path(d, "quotes"))


def _points(spark: SparkSession, d: str) -> DataFrame:
    return prepare.model_points(_policies(spark, d), _claims(spark, d))


def _points_sql(spark: SparkSession, d: str) -> DataFrame:
    return prepare.model_points_sql(_policies(spark, d), _claims(spark, d))


def _scored(spark: SparkSession, d: str) -> DataFrame:
    return scoring.score_policies(_points(spark, d), _coefficients(spark, d), _scenarios(spark, d))


# ------------------------------------------------------------------- sources


def read_policies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _policies(spark, tables_dir)


def read_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _claims(spark, tables_dir)


def load_scenarios(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scenarios(spark, tables_dir)


def quote_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _quotes(spark, tables_dir)


# --------------------------------------------------------------- preparation


def valid_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare.valid_exposure(_policies(spark, tables_dir))


def cap_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare.cap_values(_policies(spark, tables_dir), _claims(spark, tables_dir))


def claim_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare.claim_flags(_policies(spark, tables_dir), _claims(spark, tables_dir))


def risk_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare.risk_bands(_policies(spark, tables_dir))


def risk_bands_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare.risk_bands_sql(_policies(spark, tables_dir))


def category_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare.category_domains(_policies(spark, tables_dir))


def log_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare.log_density(_policies(spark, tables_dir))


def observed_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare.observed_measures(_policies(spark, tables_dir), _claims(spark, tables_dir))


def severity_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare.severity_rows(_points(spark, tables_dir))


def model_points(spark: SparkSession, tables_dir: str, left_out: Observation | None = None) -> DataFrame:
    """Model points; running them counts the policy rows left out for want of a key or claim count.

    The number is a metric of the Spark query; pass an ``Observation`` to read it.
    """
    return prepare.model_points(
        _policies(spark, tables_dir), _claims(spark, tables_dir), left_out or Observation("model_points")
    )


def model_points_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _points_sql(spark, tables_dir)


def attach_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    return claim_ops.attach_claims(_policies(spark, tables_dir), _claims(spark, tables_dir))


def orphan_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    return claim_ops.orphan_claims(_claims(spark, tables_dir), _policies(spark, tables_dir))


def claim_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return claim_ops.claim_totals(_claims(spark, tables_dir))


def claim_totals_capped(spark: SparkSession, tables_dir: str) -> DataFrame:
    return claim_ops.claim_totals_capped(_claims(spark, tables_dir))


def design_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return glm.design_matrix(_points(spark, tables_dir))


# ------------------------------------------------------------------- quality


def duplicate_policy_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_policy_ids(_policies(spark, tables_dir))


def qa_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    p, c = _policies(spark, tables_dir), _claims(spark, tables_dir)
    return quality.qa_report(p, c, prepare.model_points(p, c))


def qa_checks_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    p, c = _policies(spark, tables_dir), _claims(spark, tables_dir)
    return quality.qa_checks_sql(p, c, prepare.model_points_sql(p, c))


def profile_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.profile_reconciliation(_policies(spark, tables_dir), _claims(spark, tables_dir))


def experience_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.experience_by_segment(_points_sql(spark, tables_dir))


def experience_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.experience_by_area(_points_sql(spark, tables_dir))


# ------------------------------------------------------------------ sampling


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sampling.train_test_split(_points(spark, tables_dir))


def stratified_sample(spark: SparkSession, tables_dir: str, n: int = DEFAULT_SAMPLE_SIZE) -> DataFrame:
    return sampling.stratified_sample(_points(spark, tables_dir), n)


# ------------------------------------------------------------------- scoring


def score_policies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scored(spark, tables_dir)


def blend_premium(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.blend_premium(_scored(spark, tables_dir))


def technical_premium(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.technical_premium(_scored(spark, tables_dir))


# ------------------------------------------------------------------- reports


def segment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Experience by region: any grouping works; region is the one published."""
    return reports.segment_summary(_scored(spark, tables_dir), ["Region"])


def segment_indications(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.segment_indications(_scored(spark, tables_dir))


def top_segments(spark: SparkSession, tables_dir: str, k: int = specs.TOP_SEGMENTS_DEFAULT) -> DataFrame:
    return reports.top_segments(reports.segment_indications(_scored(spark, tables_dir)), k)


def rating_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.rating_factors(_scored(spark, tables_dir))


def factor_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.factor_table(reports.rating_factors(_scored(spark, tables_dir)))


def portfolio_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.portfolio_summary(_scored(spark, tables_dir))


def premium_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.premium_by_area(_scored(spark, tables_dir))


def frequency_by_driver_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.frequency_by_driver_age(_scored(spark, tables_dir))


def weighted_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.weighted_errors(_scored(spark, tables_dir))


def model_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.model_performance(sampling.train_test_split(_scored(spark, tables_dir)))


def _decile_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scored(spark, tables_dir).select(
        "IDpol", "Exposure", "ClaimNb", "ClaimAmount", "PredFrequency", "PredSeverity",
        "SelectedPurePremium", "TechnicalPremium_Base",
    )


def risk_deciles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.risk_deciles(_decile_input(spark, tables_dir)).select(
        "IDpol", "SelectedPurePremium", "Exposure", "decile"
    )


def risk_deciles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.risk_deciles_approx(_decile_input(spark, tables_dir)).select(
        "IDpol", "SelectedPurePremium", "Exposure", "decile"
    )


def lift_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.lift_table(reports.risk_deciles(_decile_input(spark, tables_dir)))


def lift_table_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.lift_table(reports.risk_deciles_approx(_decile_input(spark, tables_dir)))


def scenario_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.scenario_results(_scored(spark, tables_dir), _scenarios(spark, tables_dir))


def segment_scenario_premiums(spark: SparkSession, tables_dir: str) -> DataFrame:
    indications = reports.segment_indications(_scored(spark, tables_dir))
    return reports.segment_scenario_premiums(indications, _scenarios(spark, tables_dir))


# -------------------------------------------------------------------- rating


def _factors_and_base(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, float | None]:
    # A few dozen rows, stored so that the portfolio is scored once for the factors and the base.
    factors = materialize(reports.rating_factors(_scored(spark, tables_dir), with_base=True), "factors")
    base = factors.select("portfolio_selected_pure_premium").first()
    return reports.factor_table(factors), base and base[0]


def combined_relativity(spark: SparkSession, tables_dir: str) -> DataFrame:
    factors = reports.factor_table(reports.rating_factors(_scored(spark, tables_dir)))
    return rating.combined_relativity(_quotes(spark, tables_dir), factors)


def rate_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    factors, base = _factors_and_base(spark, tables_dir)
    return rating.rate_quotes(_quotes(spark, tables_dir), factors, base).select(*rating.RATED_COLUMNS)


def rate_adequacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    factors, base = _factors_and_base(spark, tables_dir)
    return rating.rate_adequacy(rating.rate_quotes(_quotes(spark, tables_dir), factors, base))


def model_point_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-rate every distinct model-point profile through the quote calculator."""
    points = _points(spark, tables_dir)
    factors, base = _factors_and_base(spark, tables_dir)
    return rating.rate_portfolio_quotes(rating.portfolio_quotes(points), factors, base)


def tariff_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether base premium times relativities gives back the modelled premium, in total and per level."""
    factors, base = _factors_and_base(spark, tables_dir)
    return monitoring.tariff_balance(_scored(spark, tables_dir), factors, base)


def rating_factor_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish one rating-factor table per variable and return all of them as read back."""
    factors = reports.rating_factors(_scored(spark, tables_dir))
    return _published(spark, "rating_factors", tables_dir, lambda out: runs.rating_factor_report(spark, factors, out))


def dashboard_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the six dashboard reports and return their figures, read back, as one long table."""
    scored = sampling.train_test_split(_scored(spark, tables_dir))
    qa, scenarios = qa_report(spark, tables_dir), _scenarios(spark, tables_dir)
    return _published(spark, "dashboard", tables_dir, lambda out: runs.dashboard_run(spark, scored, qa, scenarios, out))


def qa_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The policy keys behind every data-quality warning."""
    p, c = _policies(spark, tables_dir), _claims(spark, tables_dir)
    return monitoring.qa_findings(p, c, prepare.model_points_sql(p, c))


def interaction_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual against expected claims for every pair of rating levels."""
    return monitoring.interaction_scan(_scored(spark, tables_dir))


def loss_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claim money from the raw claims to the modelled total, step by step."""
    return monitoring.loss_reconciliation(_policies(spark, tables_dir), _claims(spark, tables_dir), _points(spark, tables_dir))


# -------------------------------------------------------------------- models


def _split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sampling.train_test_split(_points(spark, tables_dir))


def fit_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return glm.coefficients_frame(spark, glm.fit_frequency(_split(spark, tables_dir)))


def fit_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return glm.coefficients_frame(spark, glm.fit_severity(_split(spark, tables_dir)))


def fit_pure_premium(spark: SparkSession, tables_dir: str) -> DataFrame:
    return glm.coefficients_frame(spark, glm.fit_pure_premium(_split(spark, tables_dir)))


def _fit_all(spark: SparkSession, split: DataFrame) -> DataFrame:
    fits = glm.fit_pricing_models(split)
    return materialize(glm.models_frame(spark, fits), "fitted_coefficients")


def fit_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the three models and store their coefficient table."""
    return _fit_all(spark, _split(spark, tables_dir))


def model_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model and term: estimate, standard error, z statistic and p-value."""
    fits = glm.fit_pricing_models(_split(spark, tables_dir))
    return materialize(glm.model_summary_frame(spark, fits), "model_summary")


def fit_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model: rows, patterns, iterations, convergence, deviance, Pearson statistic, dispersion."""
    fits = glm.fit_pricing_models(_split(spark, tables_dir))
    return materialize(glm.fit_statistics_frame(spark, fits), "fit_statistics")


def model_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full log-likelihood of each fitted model against that of an intercept alone."""
    split = materialize(_split(spark, tables_dir), "split")
    return glm.model_likelihoods(split, glm.fit_pricing_models(split))


def score_policies_fitted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every model point with freshly fitted models; writes the scored table."""
    split = _split(spark, tables_dir)
    coefficients = _fit_all(spark, split)
    scored = scoring.score_policies(split, coefficients, _scenarios(spark, tables_dir))
    return materialize(scored.select("IDpol", "is_train", *scoring.PREDICTION_COLUMNS), "scored", LARGE_TABLES)


def factor_ablation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out errors of the pricing models without each of their predictors in turn."""
    return glm.factor_ablation(sampling.with_folds(_points(spark, tables_dir)))


def cross_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out errors of the pricing models on four folds of the policies."""
    return glm.cross_validation(sampling.with_folds(_points(spark, tables_dir)))


def refit_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far technical premiums would move if the models were fitted anew."""
    scenarios, premium = _scenarios(spark, tables_dir), F.col("TechnicalPremium_Base")
    measures = ("Exposure", "ClaimNb", "ClaimAmount", "AvgClaimAmount", "PurePremiumObserved", "is_train")
    columns = dict.fromkeys((*specs.SEGMENT_KEYS, *specs.MODEL_FACTORS, specs.LOG_DENSITY, *measures))
    # Stored once for the fit and both premiums.
    split = materialize(_split(spark, tables_dir).select(*columns), "split")
    current = scoring.score_policies(split, _coefficients(spark, tables_dir), scenarios).select(*columns, premium.alias("current"))
    refitted = scoring.score_policies(current, _fit_all(spark, split), scenarios)
    return monitoring.refit_impact(refitted.select(*specs.SEGMENT_KEYS, "Exposure", "current", premium.alias("refitted")))


# ---------------------------------------------------------------------- runs


def _run_folder(spark: SparkSession, run: str, source: str) -> str:
    """Where a run over one source keeps the versions of its outputs."""
    return output_path(spark, run, hashlib.md5(source.encode()).hexdigest()[:16])


def _published(spark: SparkSession, run: str, tables_dir: str, write: Callable[[str], Written]) -> Written:
    """Write a new version of a run's outputs and put it in force once it is complete.

    What earlier runs returned stays readable, and a run that stops halfway leaves the old version in force.
    """
    version = new_version(spark, _run_folder(spark, run, tables_dir))
    result = write(version)
    put_in_force(spark, version)
    return result


def published_folder(spark: SparkSession, run: str, tables_dir: str) -> str:
    """The outputs in force of ``fit_and_price``, ``sql_preparation``, ``dashboard`` or another run over a source."""
    return version_in_force(spark, _run_folder(spark, run, tables_dir))


def published_versions(spark: SparkSession, run: str, tables_dir: str) -> list[str]:
    """All complete versions of a run's outputs over a source, latest first."""
    return complete_versions(spark, _run_folder(spark, run, tables_dir))


def fit_and_price_run(spark: SparkSession, tables_dir: str, sample_size: int | None = None) -> DataFrame:
    """Whole modelling run into the shared folder; returns the portfolio summary."""
    inputs = _policies(spark, tables_dir), _claims(spark, tables_dir), _scenarios(spark, tables_dir)
    return _published(
        spark, "fit_and_price", tables_dir, lambda out: runs.fit_and_price_run(spark, *inputs, out, sample_size=sample_size)
    )


def sql_model_point_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole SQL preparation run into the shared folder; returns the QA view."""
    inputs = _policies(spark, tables_dir), _claims(spark, tables_dir)
    return _published(spark, "sql_preparation", tables_dir, lambda out: runs.sql_model_point_run(spark, *inputs, out))


def quote_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the reports with the given coefficients (no refit), then rate every quote."""
    inputs = _policies(spark, tables_dir), _claims(spark, tables_dir), _scenarios(spark, tables_dir)
    coefficients = _coefficients(spark, tables_dir)
    _published(spark, "published_reports", tables_dir, lambda out: runs.fit_and_price_run(spark, *inputs, out, coefficients=coefficients))
    reports_dir = published_folder(spark, "published_reports", tables_dir)
    return _published(spark, "quotes", tables_dir, lambda out: runs.quote_run(spark, _quotes(spark, tables_dir), reports_dir, out))


def refresh_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refit the models, publish the new tariff after the one in force, and show how each quote's premium moves.

    Both tariffs are versions of the run ``tariff``; ``published_versions`` lists them in any later session.
    """
    scenarios, measures = _scenarios(spark, tables_dir), ("Exposure", "ClaimNb", "ClaimAmount", "AvgClaimAmount", "PurePremiumObserved", "is_train")
    columns = dict.fromkeys((*specs.RATING_VARIABLES, *specs.MODEL_FACTORS, specs.LOG_DENSITY, *measures))
    split = materialize(_split(spark, tables_dir).select(*columns), "split", LARGE_TABLES)
    published, refreshed = (
        _published(spark, "tariff", tables_dir, partial(runs.publish_tariff, scoring.score_policies(split, coefficients, scenarios)))
        for coefficients in (_coefficients(spark, tables_dir), _fit_all(spark, split))
    )
    return runs.compare_tariffs(spark, _quotes(spark, tables_dir), published, refreshed)


def _claim_files(spark: SparkSession, tables_dir: str) -> tuple[str, str | None]:
    """The folder to watch, and a file name only where the whole claim table is one file."""
    path = tables.table_path(tables_dir, "claims")
    return (path, None) if is_folder(spark, path) else (tables_dir, path.rpartition("/")[2])


def _claim_state(spark: SparkSession, run: str, tables_dir: str) -> str:
    """Where a stream over the claim table keeps its progress.

    A stream adds what new files hold and never takes back what others held. So once
    a file that it may have read is gone or replaced, it starts afresh in a new folder.
    """
    present = file_versions(spark, tables.table_path(tables_dir, "claims"))
    folder = _run_folder(spark, run, tables_dir)
    starts = sorted(int(n.removeprefix("start=")) for n in list_names(spark, folder) if n.startswith("start="))
    state = f"{folder}/start={starts[-1] if starts else 0}"
    seen = {r[0] for r in spark.read.text(f"{state}/files").collect()} if starts else set()
    if not seen <= present:
        state, seen = f"{folder}/start={starts[-1] + 1}", set()
    if present - seen:  # noted before they are read, so a run that stops halfway is no exception
        spark.createDataFrame([(name,) for name in sorted(present - seen)], "value string").coalesce(1).write.mode("append").text(f"{state}/files")
    return state


def claim_totals_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capped claim totals kept by a streaming query over the claim table; a later session resumes it."""
    return claims_stream.run_claim_totals(spark, *_claim_files(spark, tables_dir), _claim_state(spark, "claim_totals", tables_dir))


def qa_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw claim quality counts kept by a streaming query over the claim table; a later session resumes it."""
    return claims_stream.run_qa_counts(spark, *_claim_files(spark, tables_dir), _claim_state(spark, "qa_counts", tables_dir))
