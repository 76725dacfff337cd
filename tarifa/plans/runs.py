"""The three whole runs: fit and price, SQL preparation, and quoting.

Each run takes input frames and an output folder, writes every output with
replace semantics, and returns its headline result. Tables that later steps
read more than once (model points, scored policies) are written once and read
back, so the plan is computed once and survives lost executors.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tarifa import specs
from tarifa.functions import ratio
from tarifa.operators import glm, quality, rating, reports, scoring
from tarifa.operators.claims import claim_totals_capped
from tarifa.operators.prepare import EXCLUDED_ROWS_METRIC, model_points, model_points_sql
from tarifa.operators.sampling import stratified_sample, train_test_split
from tarifa.session import materialize
from tarifa.sources import reports as sinks
from tarifa.sources.tables import base_assumptions, check_scenarios


# Independent report jobs are small; a few run at once to hide scheduling latency.
PUBLISH_THREADS = 4
#: What deciles and the lift table need of the scored policies.
LIFT_COLUMNS = (
    "IDpol", "Exposure", "ClaimNb", "ClaimAmount", "PredFrequency", "PredSeverity", "SelectedPurePremium", "TechnicalPremium_Base",
)
#: What the dashboard's reports need of them, but for the premiums that follow from the predictions.
DASHBOARD_COLUMNS = (
    "IDpol", "Exposure", "ClaimNb", "ClaimAmount", *specs.SEGMENT_KEYS, "Frequency", "AvgClaimAmount", "PurePremiumObserved",
    "PredFrequency", "PredSeverity", "PredPurePremiumTweedie", "is_train",
)
#: What a tariff needs of them.
TARIFF_COLUMNS = (*specs.RATING_VARIABLES, "Exposure", "ClaimNb", "ClaimAmount", "SelectedPurePremium", "TechnicalPremium_Base")


def publish(*writers: Callable[[], None]) -> None:
    """Run independent report writers concurrently; the first failure is raised."""
    with ThreadPoolExecutor(max_workers=PUBLISH_THREADS) as pool:
        for future in [pool.submit(w) for w in writers]:
            future.result()


def _write_json_object(spark: SparkSession, obj: dict, path: str) -> None:
    sinks.write_json_summary(spark.createDataFrame([obj]), path)


def publish_rating_factors(factors: DataFrame, out_dir: str) -> None:
    """Replace the seven rating-factor reports, one per variable."""
    for variable in specs.RATING_VARIABLES:
        sinks.write_report(reports.rating_factor_table(factors, variable), out_dir, f"{sinks.FACTOR_REPORT_PREFIX}{variable}")


def rating_factor_report(spark: SparkSession, factors: DataFrame, out_dir: str) -> DataFrame:
    """Publish the rating factors per variable; returns them read back, each level under its variable's name."""
    publish_rating_factors(materialize(factors, "rating-factors"), out_dir)
    tables = (sinks.read_rating_factors(spark, out_dir, v) for v in specs.RATING_VARIABLES)
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)
    return stacked.select("variable", *specs.RATING_VARIABLES, *(name for name, _ in sinks.RATING_FACTOR_SCHEMA_FIELDS))


def fit_and_price_run(
    spark: SparkSession,
    policies: DataFrame,
    claims: DataFrame,
    scenarios: DataFrame,
    out_dir: str,
    sample_size: int | None = None,
    coefficients: DataFrame | None = None,
) -> DataFrame:
    """Prepare, split, fit, score and publish every report; return the portfolio summary.

    With ``coefficients`` the given models are used and nothing is refitted.
    """
    check_scenarios(scenarios)
    base = base_assumptions(scenarios)

    def out(name: str) -> str:
        return sinks.path_in(out_dir, name)

    excluded = Observation("model_points")
    points = model_points(policies, claims, excluded)
    if sample_size is not None:
        points = stratified_sample(points, sample_size)
    points = sinks.write_table(points, out("model_points"))
    metrics = {"rows_without_key_or_count": excluded.get.get(EXCLUDED_ROWS_METRIC, 0)}
    split = train_test_split(points)

    if coefficients is None:
        fits = glm.fit_pricing_models(split)
        coefficients = glm.models_frame(spark, fits)
        sinks.write_table(glm.fit_statistics_frame(spark, fits), out("fit_statistics"))
        sinks.write_table(glm.model_summary_frame(spark, fits), out("model_summary"))
        metrics["converged"] = {name: fit.converged for name, fit in fits.items()}
    coefficients = sinks.write_table(coefficients, out("coefficients"))
    sinks.write_csv_report(coefficients, out("coefficients.csv"))

    scored = scoring.score_with(split, scoring.coefficient_map(coefficients), base["load"])
    scored = sinks.write_table(scored, out("scored_policies"))

    lift_rows = scored.select(*LIFT_COLUMNS)

    def factor_reports() -> None:
        publish_rating_factors(sinks.write_table(reports.rating_factors(scored), out("rating_factors")), out_dir)

    publish(
        lambda: sinks.write_report(reports.model_performance(scored), out_dir, "model_performance"),
        lambda: sinks.write_report(quality.qa_report(policies, claims, points), out_dir, "qa_report"),
        lambda: sinks.write_report(reports.segment_indications(scored), out_dir, "segment_indications"),
        lambda: sinks.write_report(reports.lift_table(reports.risk_deciles(lift_rows, stored=True)), out_dir, "lift_table"),
        lambda: sinks.write_report(reports.scenario_results(scored, scenarios), out_dir, "scenario_results"),
        lambda: sinks.write_report(reports.portfolio_summary(scored), out_dir, "portfolio_summary"),
        factor_reports,
    )
    _write_json_object(spark, metrics, out("run_metrics.json"))
    return sinks.read_portfolio_summary(spark, out_dir)


def dashboard_run(spark: SparkSession, scored: DataFrame, qa: DataFrame, scenarios: DataFrame, out_dir: str) -> DataFrame:
    """Publish the six reports that the dashboard shows; returns their figures as read back.

    ``scored`` holds the policies scored with the base scenario, and ``is_train``. What the reports need of them is
    stored once for all; premiums are most of its bytes, and those that follow from others are worked out again.
    """
    stored = materialize(scored.select(*DASHBOARD_COLUMNS), "scored", sinks.LARGE_TABLES)
    scored = scoring.with_premiums(stored, base_assumptions(scenarios)["load"])
    tables = {
        "portfolio_summary": reports.portfolio_summary(scored),
        "model_performance": reports.model_performance(scored),
        "segment_indications": reports.segment_indications(scored),
        "lift_table": reports.lift_table(reports.risk_deciles(scored.select(*LIFT_COLUMNS), stored=True)),
        "scenario_results": reports.scenario_results(scored, scenarios),
        "qa_report": qa,
    }
    publish(*(partial(sinks.write_report, table, out_dir, name) for name, table in tables.items()))
    return sinks.dashboard_figures(spark, out_dir)


def sql_model_point_run(spark: SparkSession, policies: DataFrame, claims: DataFrame, out_dir: str) -> DataFrame:
    """Publish raw tables, build sql-profile model points, declare views, export reports.

    Returns the QA view (ten checks).
    """
    def out(name: str) -> str:
        return sinks.path_in(out_dir, name)

    raw_policies = sinks.publish_table(policies, out("tables/policies"), "policies")
    raw_claims = sinks.publish_table(claims, out("tables/claims"), "claims")
    sinks.publish_table(claim_totals_capped(raw_claims), out("tables/claim_amount_by_policy"), "claim_amount_by_policy")
    points = sinks.publish_table(model_points_sql(raw_policies, raw_claims), out("tables/model_points_sql"),
                                 "model_points_sql")
    qa = quality.qa_checks_sql(raw_policies, raw_claims, points)
    qa.createOrReplaceTempView("sql_qa_checks")
    by_segment = reports.experience_by_segment(points)
    by_segment.createOrReplaceTempView("sql_segment_analysis_by_area_age_power")
    by_area = reports.experience_by_area(points)
    by_area.createOrReplaceTempView("sql_segment_analysis_by_area")
    publish(
        lambda: sinks.write_csv_report(points, out("model_points_sql.csv"), single_file=False),
        lambda: sinks.write_csv_report(qa, out("sql_qa_checks.csv")),
        lambda: sinks.write_csv_report(by_segment, out("sql_segment_analysis_by_area_age_power.csv")),
        lambda: sinks.write_csv_report(by_area, out("sql_segment_analysis_by_area.csv")),
    )
    return spark.read.option("header", True).schema("check_name string, check_value long, status string").csv(
        out("sql_qa_checks.csv")
    )


def consolidated_factors(spark: SparkSession, reports_dir: str) -> DataFrame:
    """The seven published rating-factor reports stacked under a shared level column."""
    parts = [
        sinks.read_rating_factors(spark, reports_dir, v).withColumnRenamed(v, "level")
        for v in specs.RATING_VARIABLES
    ]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    return reports.factor_table(stacked)


def publish_tariff(scored: DataFrame, out_dir: str) -> str:
    """Store what quoting needs of a scored portfolio, its factor table and its summary; returns their folder."""
    scored = materialize(scored.select(*TARIFF_COLUMNS), "scored", sinks.LARGE_TABLES)
    publish(
        lambda: sinks.write_table(reports.factor_table(reports.rating_factors(scored)), sinks.path_in(out_dir, "factor_table")),
        lambda: sinks.write_report(reports.portfolio_summary(scored), out_dir, "portfolio_summary"),
    )
    return out_dir


def compare_tariffs(spark: SparkSession, quotes: DataFrame, published_dir: str, refreshed_dir: str) -> DataFrame:
    """Each quote's technical premium under two stored tariffs, and their ratio; both are read back from their folders."""
    rated = quotes
    for name, folder in (("published_premium", published_dir), ("refreshed_premium", refreshed_dir)):
        factors = spark.read.parquet(sinks.path_in(folder, "factor_table"))
        base = rating.base_premium_value(sinks.read_portfolio_summary(spark, folder))
        rated = rating.rate_quotes(rated, factors, base).withColumn(name, F.col("technical_premium"))
    return rated.select(
        "quote_id", "published_premium", "refreshed_premium", ratio("refreshed_premium", "published_premium").alias("premium_ratio")
    )


def quote_run(spark: SparkSession, quotes: DataFrame, reports_dir: str, out_dir: str) -> DataFrame:
    """Check published reports, consolidate factors, rate every quote; return rated quotes."""
    sinks.check_reports(spark, reports_dir)

    def out(name: str) -> str:
        return sinks.path_in(out_dir, name)

    factors = sinks.write_table(consolidated_factors(spark, reports_dir), out("factor_table"))
    sinks.write_csv_report(factors, out("factor_table.csv"))
    base = rating.base_premium_value(sinks.read_portfolio_summary(spark, reports_dir))
    rated = rating.rated_quotes(rating.rate_quotes(quotes, factors, base))
    return sinks.write_table(rated, out("rated_quotes"))
