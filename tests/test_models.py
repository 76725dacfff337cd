"""GLM fits checked against an independent row-level NumPy solver and the score equations."""

from __future__ import annotations

import contextlib
import io
import re

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tarifa import specs
from tarifa.operators import glm, prepare, sampling, scoring
from tarifa.plans import jobs
from tarifa.session import materialize
from tarifa.sources import tables


@pytest.fixture(scope="module")
def split(spark, sf_small):
    policies = tables.read_policies(spark, tables.table_path(sf_small, "policies"))
    claims = tables.read_claims(spark, tables.table_path(sf_small, "claims"))
    return sampling.train_test_split(materialize(prepare.model_points(policies, claims), "test-points"))


@pytest.fixture(scope="module")
def fits(split):
    return glm.fit_pricing_models(split)


def row_design(pdf, terms):
    x = np.zeros((len(pdf), len(terms)))
    for j, (kind, column, level) in enumerate(terms):
        if kind == "intercept":
            x[:, j] = 1.0
        elif kind == "factor":
            x[:, j] = (pdf[column] == level).to_numpy(dtype=float)
        else:
            x[:, j] = pdf[column].to_numpy(dtype=float)
    return x


def brute_force_fit(x, y, w, offset, p, iters=200):
    """Plain Newton on every row, with step halving; zero-response columns are dropped."""
    keep = np.array([np.any((x[:, j] != 0) & (y > 0)) or j == 0 for j in range(x.shape[1])])
    xs = x[:, keep]
    beta = np.zeros(xs.shape[1])
    beta[0] = np.log(np.sum(w * y) / np.sum(w * np.exp(offset)))
    rows = np.all((x[:, ~keep] == 0), axis=1) if (~keep).any() else np.ones(len(y), bool)
    xs, yr, wr, orr = xs[rows], y[rows], w[rows], offset[rows]

    def loglik(b):
        mu = np.exp(xs @ b + orr)
        if p == 1:
            return np.sum(wr * (yr * np.log(mu) - mu))
        if p == 2:
            return np.sum(wr * (-yr / mu - np.log(mu)))
        return np.sum(wr * (yr * mu ** (1 - p) / (1 - p) - mu ** (2 - p) / (2 - p)))

    for _ in range(iters):
        mu = np.exp(xs @ beta + orr)
        g = xs.T @ (wr * (yr - mu) * mu ** (1 - p))
        h = (xs * (wr * mu ** (1 - p) * ((2 - p) * mu + (p - 1) * yr))[:, None]).T @ xs
        step = np.linalg.solve(h, g)
        t, ll0 = 1.0, loglik(beta)
        while loglik(beta + t * step) < ll0 - 1e-12 * abs(ll0) and t > 1e-10:
            t /= 2
        beta = beta + t * step
        if np.max(np.abs(t * step)) < 1e-12:
            break
    mu_all = np.where(rows, np.exp(x[:, keep] @ beta + offset), 0.0)
    return mu_all


CASES = {
    specs.FREQUENCY_MODEL: ("ClaimNb", None, "Exposure", 1.0, False),
    specs.SEVERITY_MODEL: ("AvgClaimAmount", "claims", None, 2.0, True),
    specs.TWEEDIE_MODEL: ("PurePremiumObserved", "Exposure", None, 1.5, False),
}


@pytest.mark.parametrize("model", list(CASES))
def test_fit_matches_row_level_newton(split, fits, model):
    label, weight, offset_col, p, losses_only = CASES[model]
    rows = glm.training_rows(split)
    if losses_only:
        rows = rows.filter((F.col("ClaimAmount") > 0) & (F.col("ClaimNb") > 0))
    pdf = rows.toPandas()
    fit = fits[model]
    assert fit.converged
    x = row_design(pdf, fit.terms)
    y = pdf[label].to_numpy(float)
    if weight is None:
        w = np.ones(len(pdf))
    elif weight == "claims":
        w = np.maximum(pdf["ClaimNb"].to_numpy(float), 1.0)
    else:
        w = pdf[weight].to_numpy(float)
    offset = np.log(pdf[offset_col].to_numpy(float)) if offset_col else np.zeros(len(pdf))
    expected = brute_force_fit(x, y, w, offset, p)
    actual = np.exp(x @ fit.beta + offset)
    big = expected > 1e-8 * expected.mean()
    np.testing.assert_allclose(actual[big], expected[big], rtol=1e-6)
    assert np.all(actual[~big] < 1e-6 * expected.mean() + 1e-300)


def test_poisson_balances_claims_overall_and_per_level(split, fits):
    fit = fits[specs.FREQUENCY_MODEL]
    pdf = glm.training_rows(split).toPandas()
    x = row_design(pdf, fit.terms)
    mu = np.exp(x @ fit.beta) * pdf["Exposure"].to_numpy(float)
    y = pdf["ClaimNb"].to_numpy(float)
    assert mu.sum() == pytest.approx(y.sum(), rel=1e-6)
    for j, (kind, column, level) in enumerate(fit.terms):
        if kind != "factor":
            continue
        on = x[:, j] == 1
        if y[on].sum() == 0:
            assert mu[on].sum() < 1e-6
        else:
            assert mu[on].sum() == pytest.approx(y[on].sum(), rel=1e-6)
    ld = pdf["LogDensity"].to_numpy(float)
    assert abs(np.sum(ld * (y - mu))) <= 1e-6 * np.sum(ld * y)


def test_baselines_have_no_rows(fits):
    for model, fit in fits.items():
        names = {(c, lvl) for kind, c, lvl in fit.terms if kind == "factor"}
        for factor in specs.MODEL_FACTORS:
            assert (factor, specs.FACTOR_LEVELS[factor][0]) not in names


def test_scoring_fitted_models_balances_training_claims(spark, split, fits, sf_small):
    coefs = glm.models_frame(spark, fits)
    scenarios = tables.load_scenarios(spark, tables.table_path(sf_small, "scenarios"))
    scored = scoring.score_policies(split, coefs, scenarios)
    row = scored.filter("is_train AND PredFrequency IS NOT NULL").agg(
        F.sum(F.col("PredFrequency") * F.col("Exposure")).alias("pred"), F.sum("ClaimNb").alias("obs")
    ).first()
    assert row["pred"] == pytest.approx(row["obs"], rel=1e-6)


def test_fit_statistics(spark, fits):
    stats = {r["model"]: r for r in glm.fit_statistics_frame(spark, fits).collect()}
    assert set(stats) == {specs.FREQUENCY_MODEL, specs.SEVERITY_MODEL, specs.TWEEDIE_MODEL}
    assert all(r["converged"] for r in stats.values())
    assert stats[specs.FREQUENCY_MODEL]["dispersion"] == 1.0
    assert all(r["deviance"] >= 0 for r in stats.values())
    summary = glm.model_summary_frame(spark, fits).collect()
    assert all(r["std_error"] >= 0 for r in summary if r["std_error"] == r["std_error"])


def test_standard_errors_match_row_level_information(split, fits):
    """Poisson: the inverse of X'WX with the fitted means as weights, over terms with claims."""
    fit = fits[specs.FREQUENCY_MODEL]
    pdf = glm.training_rows(split).toPandas()
    x = row_design(pdf, fit.terms)
    mean = np.exp(x @ fit.beta) * pdf["Exposure"].to_numpy(float)
    seen = (x * pdf["ClaimNb"].to_numpy(float)[:, None]).sum(axis=0) > 0
    expected = np.sqrt(np.diag(np.linalg.inv((x[:, seen] * mean[:, None]).T @ x[:, seen])))
    np.testing.assert_allclose(fit.std_errors()[seen], expected, rtol=1e-4)


def test_model_that_has_not_converged_warns(split):
    with pytest.warns(RuntimeWarning, match="no convergence"):
        assert not glm.fit_frequency(split, max_iter=1).converged


def test_left_out_policies_are_counted(spark, sf_small):
    left_out = Observation("left_out")
    jobs.model_points(spark, sf_small, left_out).write.format("noop").mode("overwrite").save()
    raw = jobs.read_policies(spark, sf_small)
    assert left_out.get[prepare.EXCLUDED_ROWS_METRIC] == raw.where("IDpol IS NULL OR ClaimNb IS NULL").count() > 0


def weighted_errors(pdf, fit, model):
    """Mean absolute and root mean squared error of a fit over rows, from its definition."""
    label, weight = {
        specs.FREQUENCY_MODEL: ("Frequency", pdf["Exposure"]), specs.TWEEDIE_MODEL: ("PurePremiumObserved", pdf["Exposure"]),
        specs.SEVERITY_MODEL: ("AvgClaimAmount", np.maximum(pdf["ClaimNb"], 1.0) * ((pdf["ClaimAmount"] > 0) & (pdf["ClaimNb"] > 0))),
    }[model]
    e, w = pdf[label].to_numpy(float) - np.exp(row_design(pdf, fit.terms) @ fit.beta), weight.to_numpy(float)
    return np.sum(w * abs(e)) / np.sum(w), np.sqrt(np.sum(w * e * e) / np.sum(w))


def test_factor_ablation_matches_row_level_fits(split):
    rows = {(r.model, r.removed): (r.mae, r.rmse) for r in glm.factor_ablation(sampling.with_folds(split)).collect()}
    assert len(rows) == 24 and all(rmse >= mae for mae, rmse in rows.values())
    train, test = glm.training_rows(split).toPandas(), glm.complete_inputs(split.filter("not is_train")).toPandas()
    full = glm.fit_pricing_models(split)
    for model in CASES:
        assert rows[specs.PERFORMANCE_LABELS[model][0], None] == pytest.approx(weighted_errors(test, full[model], model), rel=1e-6)
    # Without area: fitted anew on single rows.
    terms = [t for t in full[specs.FREQUENCY_MODEL].terms if t[1] != "Area"]
    both = row_design(train, terms), row_design(test, terms)
    y, e = train["ClaimNb"].to_numpy(float), train["Exposure"].to_numpy(float)
    mean = brute_force_fit(both[0], y, np.ones(len(y)), np.log(e), 1.0) / e
    beta = np.linalg.lstsq(both[0], np.log(np.maximum(mean, 1e-12)), rcond=None)[0]
    error = abs(test["Frequency"].to_numpy(float) - np.exp(both[1] @ beta)) * test["Exposure"].to_numpy(float)
    assert rows[specs.PERFORMANCE_LABELS[specs.FREQUENCY_MODEL][0], "Area"][0] == pytest.approx(error.sum() / test["Exposure"].sum(), rel=1e-4)


def test_first_fold_of_cross_validation_is_the_split(split):
    folds = {(r.model, r.fold): r for r in glm.cross_validation(sampling.with_folds(split)).collect()}
    full = glm.fit_pricing_models(split)
    test = glm.complete_inputs(split.filter("not is_train")).toPandas()
    for model in CASES:
        row = folds[specs.PERFORMANCE_LABELS[model][0], 1]
        assert (row.mae, row.rmse) == pytest.approx(weighted_errors(test, full[model], model), rel=1e-6)
    frequency = [r.test_rows for r in folds.values() if r.model == specs.PERFORMANCE_LABELS[specs.FREQUENCY_MODEL][0]]
    assert len(folds) == 12 and sum(frequency) == glm.complete_inputs(split).count()


def test_comparisons_add_up_alike_policies_and_start_near_the_maximum(split):
    points = glm.complete_inputs(sampling.with_folds(split))
    copies = points.unionByName(points.withColumn("Exposure", F.when(F.col("ClaimNb") + F.col("ClaimAmount") == 0, F.col("Exposure") / 2).otherwise(F.col("Exposure"))))
    alike = glm.alike_policies(copies).cache()
    assert alike.count() == glm.alike_policies(points).count() < points.count()
    responses, fits = glm.pricing_responses(), [glm.Fit(m, 1) for m in glm.PRICING_MODELS]
    patterns = glm.alike_statistics(alike, responses).cache()
    exact = glm.fit_together(glm.covariate_patterns(copies, responses, glm.FOLD).cache(), fits)
    near = glm.fit_together(glm.by_rounded_density(patterns), fits)
    for fit, found in glm.fit_together(patterns, fits, starts=near).items():
        assert found.beta == pytest.approx(exact[fit].beta, rel=1e-6, abs=1e-8)
        assert found.deviance == pytest.approx(exact[fit].deviance, rel=1e-9)
        assert found.converged and found.iterations <= 3 < exact[fit].iterations


def test_densities_sum_to_one_and_have_their_mean():
    for family, dispersion, mean in ((glm.GAMMA, 0.7, 3.0), (glm.TWEEDIE, 1.3, 2.0), (glm.TWEEDIE, 0.02, 2.0)):
        edges = np.linspace(0, 60, 600_001)
        y = (edges[1:] + edges[:-1]) / 2
        density = np.exp(glm.log_density(family, y, np.full(len(y), mean), dispersion)) * (edges[1] - edges[0])
        at_zero = np.exp(glm.log_density(family, np.zeros(1), np.full(1, mean), dispersion))[0] if family is glm.TWEEDIE else 0.0
        assert density.sum() + at_zero == pytest.approx(1, rel=1e-3)
        assert density @ y == pytest.approx(mean, rel=1e-3)
        assert density @ (y - mean) ** 2 + at_zero * mean**2 == pytest.approx(dispersion * mean**family.power, rel=1e-2)


def test_likelihoods_against_single_rows(split, fits):
    rows = {r.model: r for r in glm.model_likelihoods(split, fits).collect()}
    pdf = glm.training_rows(split).toPandas()
    y, e = pdf["ClaimNb"].to_numpy(float), pdf["Exposure"].to_numpy(float)
    factorials = np.log(np.array([1, 1, 2, 6, 24]))[y.astype(int)]
    for mean, found in (
        (np.exp(row_design(pdf, fits[specs.FREQUENCY_MODEL].terms) @ fits[specs.FREQUENCY_MODEL].beta) * e, rows[specs.FREQUENCY_MODEL].log_likelihood),
        (y.sum() / e.sum() * e, rows[specs.FREQUENCY_MODEL].null_log_likelihood),
    ):
        assert found == pytest.approx(np.sum(y * np.log(mean) - mean - factorials), rel=1e-9)
    for model, row in rows.items():
        assert row.rows == fits[model].rows and row.log_likelihood >= row.null_log_likelihood and 0 <= row.pseudo_r_squared < 1


def test_scoring_code_is_short_enough_to_be_compiled(spark, sf_small):
    """The JVM interprets methods of more than 8,000 bytes, which takes several times longer."""
    scored = jobs.score_policies(spark, sf_small)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        printed = io.StringIO()
        with contextlib.redirect_stdout(printed):
            scored.select("*").explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", printed.getvalue())]
    assert sizes and max(sizes) <= 8000


def test_sums_by_level_equal_products_with_the_design_matrix():
    rng, terms = np.random.default_rng(5), [("intercept", None, None), *glm.full_design_terms()]
    codes = np.stack([rng.integers(1, len(specs.FACTOR_LEVELS[f]) + 1, 300) for f in specs.MODEL_FACTORS])
    density, weights = rng.random(300), rng.random(300)
    level = dict(zip(specs.MODEL_FACTORS, codes, strict=True))
    columns = {"intercept": lambda f, v: np.ones(300), "numeric": lambda f, v: density}
    x = np.stack([columns.get(kind, lambda f, v: level[f] == specs.FACTOR_LEVELS[f].index(v) + 1)(f, v) for kind, f, v in terms], axis=1).astype(float)
    inputs, at = glm.Inputs.of(density, codes + np.array([*glm.FIRST_PLACES.values()])[:, None]), glm.term_places(terms)
    assert inputs.sums(weights)[at] == pytest.approx(x.T @ weights)
    assert inputs.products(weights)[np.ix_(at, at)] == pytest.approx((x * weights[:, None]).T @ x)
