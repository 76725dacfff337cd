"""Log-link generalized linear models (Poisson, Gamma, Tweedie) fitted as Spark jobs.

The fit never moves training rows. First, one grouped aggregate compresses
the rows to *covariate patterns*: every distinct combination of the six
factors and LogDensity, with weighted sufficient statistics. For a log link
and a Tweedie variance power p, with mu = E * m, m = exp(x.beta) and offset
ln(E), the score, the Hessian, the log-likelihood and the Pearson statistic of
a pattern depend only on

    S_y  = sum w y E^(1-p)      S_mu = sum w E^(2-p)      S_yy = sum w y^2 E^(-p)

so fitting on patterns gives exactly the row-level estimates. Second, damped
Newton iterations of all fits together: each one is a distributed aggregate over
the pattern table (NumPy over Arrow batches, summed by Spark) that returns every
fit's gradient and Hessian, about 2k^2 numbers for k terms; the driver solves the
k-by-k systems and halves a step until its log-likelihood does not fall.

A factor level whose rows have no positive response has no finite estimate;
its coefficient walks toward minus infinity and the fit stops once the level's
predicted total is negligible next to the portfolio's.
"""

from __future__ import annotations

import math
import sys
import warnings
from collections.abc import Generator, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pyspark import cloudpickle

from tarifa import specs
from tarifa.session import materialize

# The per-partition kernels below need only NumPy and pandas; ship them by
# value so executors do not need this package on their Python path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class Family:
    name: str
    power: float


POISSON = Family("poisson", 1.0)
GAMMA = Family("gamma", 2.0)
TWEEDIE = Family("tweedie", specs.TWEEDIE_POWER)

# A term is ("intercept", None, None), ("factor", column, level) or ("numeric", column, None).
Term = tuple[str, str | None, str | None]

#: The column that says to which fold a row belongs; 0 where rows are not divided.
FOLD = "_fold"
STAT_COLUMNS = ("S_w", "S_y", "S_mu", "S_yy", "S_wy", "S_we", "S_k", "S_sat", "n")


@dataclass
class GlmFit:
    """A fitted model: its terms, estimates and fit statistics."""

    family: Family
    terms: list[Term]
    beta: np.ndarray
    iterations: int
    converged: bool
    log_likelihood_kernel: float  # without the terms that do not depend on the coefficients
    deviance: float
    pearson_chi2: float
    sum_weights: float
    null_mean: float  # the fitted mean, per unit of exposure where there is an offset, of an intercept alone
    rows: int
    patterns: int
    fisher: np.ndarray = field(repr=False)

    @property
    def df_resid(self) -> float:
        return self.sum_weights - len(self.terms)

    @property
    def dispersion(self) -> float | None:
        if self.family.power == 1.0:
            return 1.0
        return self.pearson_chi2 / self.df_resid if self.df_resid > 0 else None

    def std_errors(self) -> np.ndarray:
        disp = self.dispersion
        if disp is None:
            return np.full(len(self.terms), np.nan)
        try:
            cov = np.linalg.inv(self.fisher) * disp
        except np.linalg.LinAlgError:
            cov = np.linalg.pinv(self.fisher) * disp
        return np.sqrt(np.clip(np.diag(cov), 0.0, None))


# ------------------------------------------------------------------ design terms


def full_design_terms() -> list[Term]:
    """Every non-baseline level of the six factors, then LogDensity (no intercept)."""
    terms: list[Term] = []
    for factor in specs.MODEL_FACTORS:
        for level in specs.FACTOR_LEVELS[factor][1:]:
            terms.append(("factor", factor, level))
    terms.append(("numeric", specs.LOG_DENSITY, None))
    return terms


def design_matrix(points: DataFrame) -> DataFrame:
    """IDpol and the 28 dummy-coded inputs as an array; null when an input is missing."""
    cols = []
    for kind, column, level in full_design_terms():
        if kind == "factor":
            cols.append(F.when(F.col(column) == F.lit(level), F.lit(1.0)).otherwise(F.lit(0.0)))
        else:
            cols.append(F.col(column).cast("double"))
    present = F.col(specs.LOG_DENSITY).isNotNull()
    for f in specs.MODEL_FACTORS:
        present = present & F.col(f).isNotNull()
    return points.select("IDpol", F.when(present, F.array(*cols)).alias("terms"))


def complete_inputs(df: DataFrame) -> DataFrame:
    """Rows whose six factors and LogDensity are all known."""
    cond = F.col(specs.LOG_DENSITY).isNotNull()
    for f in specs.MODEL_FACTORS:
        cond = cond & F.col(f).isNotNull()
    return df.filter(cond)


# -------------------------------------------------------------- pattern stats


@dataclass(frozen=True)
class Response:
    """What a model learns: its label, weight and exposure offset, and the rows that count."""

    family: Family
    label: str
    weight: Column | None = None
    exposure_offset: str | None = None
    where: Column | None = None


def _row_statistics(response: Response) -> dict[str, Column]:
    """What a policy adds to each statistic but the number of rows; null where it does not count."""
    family, where = response.family, F.lit(True) if response.where is None else response.where
    y = F.col(response.label).cast("double")
    w = F.lit(1.0) if response.weight is None else response.weight
    e = F.lit(1.0) if response.exposure_offset is None else F.col(response.exposure_offset)
    p = family.power
    if p == 1.0:
        s_y = w * y
        s_mu = w * e
        s_k = w * y * F.log(e)
        sat = w * F.when(y > F.lit(0.0), y * F.log(y) - y).otherwise(F.lit(0.0))
    elif p == 2.0:
        s_y = w * y / e
        s_mu = w
        s_k = -w * F.log(e)
        sat = w * (F.lit(-1.0) - F.log(y))
    else:
        s_y = w * y * F.pow(e, F.lit(1.0 - p))
        s_mu = w * F.pow(e, F.lit(2.0 - p))
        s_k = F.lit(0.0)
        sat = w * F.pow(y, F.lit(2.0 - p)) / F.lit((1.0 - p) * (2.0 - p))
    sums = {
        "S_w": w,
        "S_y": s_y,
        "S_mu": s_mu,
        "S_yy": w * y * y * F.pow(e, F.lit(-p)),
        "S_wy": w * y,
        "S_we": w * e,
        "S_k": s_k,
        "S_sat": sat,
    }
    return {name: F.when(where, x) for name, x in sums.items()}


def _pattern_stat_columns(response: Response) -> list[Column]:
    where = F.lit(True) if response.where is None else response.where
    return [*(F.sum(x).alias(name) for name, x in _row_statistics(response).items()), F.count_if(where).alias("n")]


def level_codes() -> list[Column]:
    """1-based position of each factor's level in its fixed order; 0 or null when it is not listed.

    The kernels read these small integers instead of the level text.
    """
    return [
        F.array_position(F.array(*(F.lit(lvl) for lvl in specs.FACTOR_LEVELS[f])), F.col(f)).cast("int").alias(code_column(f))
        for f in specs.MODEL_FACTORS
    ]


def covariate_patterns(rows: DataFrame, responses: dict[str, Response], fold: str | None = None) -> DataFrame:
    """One row per covariate pattern (and fold), with each model's sufficient statistics in columns of its name.

    All models are served by one pass over the rows.
    """
    grouped = rows.groupBy(*specs.MODEL_FACTORS, specs.LOG_DENSITY, *([fold] if fold else [])).agg(
        *(F.struct(*_pattern_stat_columns(r)).alias(name) for name, r in responses.items())
    )
    stats = [
        F.coalesce(F.col(f"{name}.{c}"), F.lit(0).cast("long" if c == "n" else "double")).alias(stat_column(name, c))
        for name in responses for c in STAT_COLUMNS
    ]
    return grouped.select(*specs.MODEL_FACTORS, specs.LOG_DENSITY, (F.col(fold) if fold else F.lit(0)).alias(FOLD), *stats, *level_codes())


#: What the pricing models learn and are measured by, besides the exposure.
MEASURES = ("ClaimNb", "ClaimAmount", "Frequency", "AvgClaimAmount", "PurePremiumObserved")
#: The number of policies that a row stands for.
POLICIES = "_policies"


def alike_policies(points_with_fold: DataFrame) -> DataFrame:
    """Policies with the same inputs, fold and measures as one row, with their number and mean exposure.

    Most policies have no claims, so there are far fewer rows than policies. No sum
    over policies changes: with claims, equal measures mean equal exposure; without,
    statistics and errors are proportional to exposure.
    """
    rows = points_with_fold.select(*level_codes(), specs.LOG_DENSITY, FOLD, *MEASURES, "Exposure")
    return rows.groupBy(*rows.columns[:-1]).agg(F.count(F.lit(1)).alias(POLICIES), F.avg("Exposure").alias("Exposure"))


def alike_statistics(alike: DataFrame, responses: dict[str, Response]) -> DataFrame:
    """The statistics of ``covariate_patterns`` for each row of ``alike_policies``."""
    stats = []
    for name, r in responses.items():
        found = _row_statistics(r) | {"n": F.lit(1) if r.where is None else F.when(r.where, F.lit(1))}
        stats += [F.coalesce(x * F.col(POLICIES), F.lit(0)).alias(stat_column(name, c)) for c, x in found.items()]
    return alike.select(specs.LOG_DENSITY, FOLD, *map(code_column, specs.MODEL_FACTORS), *stats)


def by_rounded_density(patterns: DataFrame) -> DataFrame:
    """Patterns added up over similar densities: a small table whose fits are close to those of all patterns."""
    keys = [*map(code_column, specs.MODEL_FACTORS), FOLD]
    stats = [c for c in patterns.columns if c not in (*keys, specs.LOG_DENSITY)]
    grouped = patterns.groupBy(*keys, F.round(specs.LOG_DENSITY).alias("_rounded"))
    return grouped.agg(F.avg(specs.LOG_DENSITY).alias(specs.LOG_DENSITY), *(F.sum(c).alias(c) for c in stats)).drop("_rounded")


def stat_column(model: str, statistic: str) -> str:
    return f"{model}_{statistic}"


def code_column(factor: str) -> str:
    return f"_code_{factor}"


def _kernel_terms(terms: list[Term]) -> list[Term]:
    """Terms as the per-batch kernel reads them: listed levels become integer codes."""
    out: list[Term] = []
    for kind, column, level in terms:
        levels = specs.FACTOR_LEVELS.get(column or "", ())
        if kind == "factor" and level in levels:
            out.append(("code", code_column(column), levels.index(level) + 1))
        else:
            out.append((kind, column, level))
    return out


@dataclass(frozen=True)
class Fit:
    """What to fit: one of the pricing models, on all folds but one and without some of its predictors."""

    model: str
    held_out: int | None = None
    removed: str | None = None


def fit_inputs(patterns: DataFrame, fits: Sequence[Fit]) -> dict[Fit, tuple[list[Term], dict]]:
    """For each fit its terms and the totals of its rows, from one pass over the patterns.

    Terms are the intercept, each present non-baseline level in design order, then LogDensity.
    """
    models = list(dict.fromkeys(f.model for f in fits))
    columns = []
    for m in models:
        used = F.col(stat_column(m, "n")) > 0
        columns += [F.sum(stat_column(m, c)).alias(stat_column(m, c)) for c in STAT_COLUMNS]
        # A bit for each level that occurs.
        columns += [F.bit_or(F.when(used, F.expr(f"shiftleft(1L, {code_column(f)})"))).alias(f"{m}_{f}") for f in specs.MODEL_FACTORS]
        columns.append(F.count_if(used).alias(f"{m}_patterns"))
    by_fold = patterns.groupBy(FOLD).agg(*columns).collect()  # a row for each fold
    out = {}
    for fit in fits:
        rows = [r for r in by_fold if fit.held_out is None or r[FOLD] not in (None, fit.held_out)]
        terms: list[Term] = [("intercept", None, None)]
        for f in specs.MODEL_FACTORS:
            found = reduce(or_, (r[f"{fit.model}_{f}"] or 0 for r in rows), 0)
            terms += [("factor", f, level) for level in [lvl for i, lvl in enumerate(specs.FACTOR_LEVELS[f], 1) if found >> i & 1][1:]]
        terms.append(("numeric", specs.LOG_DENSITY, None))
        totals = {c: sum(r[stat_column(fit.model, c)] or 0 for r in rows) for c in (*STAT_COLUMNS, "patterns")}
        out[fit] = [t for t in terms if t[1] is None or t[1] != fit.removed], totals
    return out


# ------------------------------------------------------------------- iteration


def _design(pdf: pd.DataFrame, terms: list[Term]) -> np.ndarray:
    x = np.empty((len(pdf), len(terms)), dtype=np.float64)
    for j, (kind, column, level) in enumerate(terms):
        if kind == "intercept":
            x[:, j] = 1.0
        elif kind == "code":
            x[:, j] = pdf[column].to_numpy() == level
        elif kind == "factor":
            x[:, j] = (pdf[column].to_numpy() == level).astype(np.float64)
        else:
            x[:, j] = pdf[column].to_numpy(dtype=np.float64)
    return x


KERNEL_STATS = ("S_y", "S_mu", "S_yy", "S_w", "S_wy")


def _stats_size(k: int) -> int:
    # grad, hessian, fisher, log-lik, pearson, scale, predicted, observed, weights
    return k + 2 * k * k + 2 + 4 * k


#: Tables of sums have a place for the intercept, one for LogDensity, and for each factor one for unlisted levels and one for each level.
FIRST_PLACES = {f: 2 + sum(len(specs.FACTOR_LEVELS[g]) + 1 for g in specs.MODEL_FACTORS[:i]) for i, f in enumerate(specs.MODEL_FACTORS)}
N_PLACES = 2 + sum(len(specs.FACTOR_LEVELS[f]) + 1 for f in specs.MODEL_FACTORS)


def term_places(terms: list[Term]) -> np.ndarray:
    """The place of each term in the tables of sums."""
    first = {"intercept": 0, "numeric": 1}
    return np.array([first[kind] if kind in first else FIRST_PLACES[f] + specs.FACTOR_LEVELS[f].index(level) + 1 for kind, f, level in terms])


@dataclass(frozen=True)
class Inputs:
    """The model inputs of some patterns. Every pattern has one level of each factor, so products with the design
    matrix are sums by level and by pairs of levels; the matrix itself, which is mostly zeros, is never built."""

    density: np.ndarray
    levels: np.ndarray  # the place of each pattern's level: a row for each factor
    pairs: np.ndarray  # likewise for each two factors, in the flat table of all pairs of places

    @classmethod
    def of(cls, density: np.ndarray, levels: np.ndarray) -> Inputs:
        a, b = np.triu_indices(len(levels), 1)
        return cls(density, levels, levels[a] * N_PLACES + levels[b])

    def sums(self, values: np.ndarray) -> np.ndarray:
        """The transposed design matrix times the values."""
        out = np.bincount(self.levels.ravel(), np.tile(values, len(self.levels)), N_PLACES)
        out[:2] = values.sum(), values @ self.density
        return out

    def products(self, weights: np.ndarray) -> np.ndarray:
        """The transposed design matrix times the weighted design matrix."""
        out = np.bincount(self.pairs.ravel(), np.tile(weights, len(self.pairs)), N_PLACES**2).reshape(N_PLACES, N_PLACES)
        out = out + out.T
        single = self.sums(weights)
        np.fill_diagonal(out, single)
        out[0], out[:, 0] = single, single
        out[1] = out[:, 1] = self.sums(weights * self.density)
        return out


def _batch_stats(x: Inputs, stats: dict[str, np.ndarray], at: np.ndarray, beta: np.ndarray, p: float) -> np.ndarray:
    s_y, s_mu, s_yy, s_w, s_wy = (stats[c] for c in KERNEL_STATS)
    effects = np.zeros(N_PLACES)
    effects[at] = beta
    eta = effects[0] + effects[1] * x.density + effects[x.levels].sum(axis=0)
    m = np.exp(eta)
    m1p = np.exp((1.0 - p) * eta)
    expected = m1p * m * s_mu
    block = np.ix_(at, at)
    hess = x.products((2.0 - p) * expected + (p - 1.0) * m1p * s_y)[block]
    fisher = hess if p == 1.0 else x.products(expected)[block]
    if p == 1.0:
        ll = eta * s_y - m * s_mu
    elif p == 2.0:
        ll = -s_y / m - eta * s_w
    else:
        ll = m1p / (1.0 - p) * s_y - expected / (2.0 - p)
    pearson = np.exp(-p * eta) * s_yy - 2.0 * m1p * s_y + expected
    # LogDensity is never negative, so these are sums of absolute values too.
    grad, scale, predicted, observed, weights = (x.sums(v)[at] for v in (m1p * s_y - expected, m1p * s_y + expected, m * s_mu, s_wy, s_w))
    return np.concatenate(
        [grad, hess.ravel(), fisher.ravel(), [ll.sum(), pearson.sum()], scale, predicted, observed, weights]
    )


def _all_terms(terms: Sequence[list[Term]]) -> tuple[list[Term], list[list[int]]]:
    """Every term once, as the kernels read them, and where each fit's terms are among them."""
    every = list(dict.fromkeys(t for own in terms for t in own))
    return _kernel_terms(every), [[every.index(t) for t in own] for own in terms]


def _evaluate(patterns: DataFrame, wanted: list[tuple[Fit, list[Term], np.ndarray, float]]) -> list[dict]:
    """Gradient, Hessian and totals of several fits at their coefficients, in one distributed pass.

    Tasks add up their batches and Spark adds up the tasks, so the driver gets
    one vector of about 2k^2 numbers for each fit, however many tasks there are.
    """
    places = [term_places(terms) for _, terms, _, _ in wanted]
    models = list(dict.fromkeys(fit.model for fit, *_ in wanted))
    codes = {code_column(f): first for f, first in FIRST_PLACES.items()}
    needed = [specs.LOG_DENSITY, *codes, FOLD, *(stat_column(m, c) for m in models for c in KERNEL_STATS)]
    density = specs.LOG_DENSITY

    def add_up(batches):
        sums = [np.zeros(_stats_size(len(beta))) for _, _, beta, _ in wanted]
        for pdf in batches:
            fold, log_density = pdf[FOLD].to_numpy(), pdf[density].to_numpy(np.float64)
            levels = np.stack([first + pdf[c].to_numpy(np.int64) for c, first in codes.items()])
            rows = {}
            for total, (fit, _, beta, p), at in zip(sums, wanted, places, strict=True):
                if (key := (fit.model, fit.held_out)) not in rows:
                    stats = {c: pdf[stat_column(fit.model, c)].to_numpy(np.float64) for c in KERNEL_STATS}
                    used = np.flatnonzero((stats["S_w"] != 0) & (fold != fit.held_out if fit.held_out is not None else True))
                    rows[key] = Inputs.of(log_density[used], levels[:, used]), {c: v[used] for c, v in stats.items()}
                total += _batch_stats(*rows[key], at, beta, p)
        for i, total in enumerate(sums):
            yield pd.DataFrame({"fit": np.full(len(total), i, np.int32), "cell": np.arange(len(total), dtype=np.int32), "value": total})

    cells = patterns.select(*needed).mapInPandas(add_up, "fit int, cell int, value double")
    summed = cells.groupBy("fit", "cell").agg(F.sum("value").alias("value")).toArrow()
    fits, at, values = (summed[c].to_numpy() for c in ("fit", "cell", "value"))
    out = []
    for i, (_, terms, _, _) in enumerate(wanted):
        k = len(terms)
        vec = np.zeros(_stats_size(k))
        vec[at[fits == i]] = values[fits == i]
        sizes = {"grad": k, "hess": k * k, "fisher": k * k, "ll": 1, "pearson": 1, "scale": k, "predicted": k, "observed": k, "weights": k}
        parts = dict(zip(sizes, np.split(vec, np.cumsum(list(sizes.values()))[:-1]), strict=True))
        parts |= {"hess": parts["hess"].reshape(k, k), "fisher": parts["fisher"].reshape(k, k), "ll": parts["ll"][0], "pearson": parts["pearson"][0]}
        out.append(parts)
    return out


def _converged(st: dict, terms: list[Term], tol: float, zero_level_tol: float) -> bool:
    grad, scale = st["grad"], st["scale"]
    total_pred = st["predicted"][0] if terms and terms[0][0] == "intercept" else st["predicted"].max()
    for j, (kind, _, _) in enumerate(terms):
        if abs(grad[j]) <= tol * scale[j] + 1e-300:
            continue
        # A level without positive responses: accept once its prediction is negligible.
        if kind == "factor" and st["observed"][j] == 0.0 and st["predicted"][j] <= zero_level_tol * total_pred:
            continue
        return False
    return True


# Log-scale offset given to a level without positive responses: its fitted mean is
# exp(-35) ~ 6e-16 of the baseline, the finite stand-in for the limit at zero.
ZERO_LEVEL_ESTIMATE = -35.0


def newton(
    family: Family,
    terms: list[Term],
    totals: dict,
    max_iter: int = 100,
    tol: float = 1e-10,
    zero_level_tol: float = 1e-14,
    start: np.ndarray | None = None,
) -> Generator[np.ndarray, dict, GlmFit]:
    """Damped Newton: yields coefficients, is sent their gradient, Hessian and totals, and returns the fit.

    Levels whose rows hold no positive response have their maximum at minus
    infinity. They are pinned at ``ZERO_LEVEL_ESTIMATE`` and left out of the
    Newton system, so the other terms converge in a handful of steps. From a
    ``start`` close to the maximum it takes one or two.
    """
    k = len(terms)
    if start is not None:
        beta = start.copy()
    else:
        beta = np.zeros(k)
        beta[0] = math.log(totals["S_wy"] / totals["S_we"]) if totals["S_wy"] > 0 and totals["S_we"] > 0 else -30.0
    st = yield beta
    zero = np.array([kind == "factor" and st["observed"][j] == 0.0 for j, (kind, _, _) in enumerate(terms)])
    if (beta[zero] != ZERO_LEVEL_ESTIMATE).any():
        beta[zero] = ZERO_LEVEL_ESTIMATE
        st = yield beta
    active = np.flatnonzero(~zero)
    iterations = 0
    converged = _converged(st, terms, tol, zero_level_tol)
    while not converged and iterations < max_iter:
        iterations += 1
        h = st["hess"][np.ix_(active, active)]
        g = st["grad"][active]
        try:
            step_active = np.linalg.solve(h, g)
        except np.linalg.LinAlgError:
            step_active = np.linalg.lstsq(h, g, rcond=None)[0]
        step = np.zeros(k)
        step[active] = step_active
        t = 1.0
        accepted = False
        while t >= 1e-10:
            candidate = beta + t * step
            cst = yield candidate
            if np.isfinite(cst["ll"]) and cst["ll"] >= st["ll"] - 1e-12 * abs(st["ll"]):
                beta, st, accepted = candidate, cst, True
                break
            t /= 2.0
        if not accepted:
            break
        converged = _converged(st, terms, tol, zero_level_tol)
    if not converged:
        warnings.warn(f"{family.name} model: no convergence after {iterations} steps", RuntimeWarning, stacklevel=2)
    ll_total = st["ll"] + totals["S_k"]
    return GlmFit(
        family=family,
        terms=terms,
        beta=beta,
        iterations=iterations,
        converged=converged,
        log_likelihood_kernel=float(ll_total),
        deviance=float(2.0 * (totals["S_sat"] - ll_total)),
        pearson_chi2=float(st["pearson"]),
        sum_weights=float(totals["S_w"]),
        null_mean=float(totals["S_wy"] / totals["S_we"]) if totals["S_we"] > 0 else 0.0,
        rows=int(totals["n"]),
        patterns=int(totals["patterns"]),
        fisher=st["fisher"],
    )


def fit_together(
    patterns: DataFrame, fits: Sequence[Fit], max_iter: int = 100, starts: dict[Fit, GlmFit] | None = None
) -> dict[Fit, GlmFit]:
    """Fit several models on one stored table of covariate patterns; every Newton step is one Spark job for all.

    ``starts`` are fits with the same terms, from whose estimates the steps begin.
    """
    responses = pricing_responses()
    inputs = fit_inputs(patterns, fits)
    if empty := sorted({f.model for f, (_, totals) in inputs.items() if not totals["patterns"]}):
        raise ValueError(f"{', '.join(empty)} model: no training rows")
    running = {
        f: newton(responses[f.model].family, terms, totals, max_iter, start=starts[f].beta if starts else None)
        for f, (terms, totals) in inputs.items()
    }
    asked = {f: next(steps) for f, steps in running.items()}
    done: dict[Fit, GlmFit] = {}
    while asked:
        wanted = [(f, inputs[f][0], beta, responses[f.model].family.power) for f, beta in asked.items()]
        asked = {}
        for (fit, *_), found in zip(wanted, _evaluate(patterns, wanted), strict=True):
            try:
                asked[fit] = running[fit].send(found)
            except StopIteration as end:
                done[fit] = end.value
    return {f: done[f] for f in fits}


# -------------------------------------------------------------- fit outputs

COEFFICIENT_SCHEMA = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("level", T.StringType()),
    T.StructField("estimate", T.DoubleType()),
])


def _term_name(term: Term) -> tuple[str, str | None]:
    kind, column, level = term
    if kind == "intercept":
        return specs.INTERCEPT, None
    return column, level


def coefficient_rows(fit: GlmFit) -> list[tuple[str, str | None, float]]:
    return [(*_term_name(t), float(b)) for t, b in zip(fit.terms, fit.beta)]


def coefficients_frame(spark: SparkSession, fit: GlmFit) -> DataFrame:
    """One row per term: term, level (null for Intercept and LogDensity), estimate."""
    return spark.createDataFrame(coefficient_rows(fit), COEFFICIENT_SCHEMA)


def _normal_two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2.0)) if math.isfinite(z) else float("nan")


def summary_rows(model: str, fit: GlmFit) -> list[tuple]:
    """Per term: estimate, standard error, z statistic and two-sided p-value."""
    se = fit.std_errors()
    out = []
    for (term, level, est), s in zip(coefficient_rows(fit), se):
        s = float(s)
        z = float(est / s) if math.isfinite(s) and s > 0 else float("nan")
        out.append((model, term, level, float(est), s, z, float(_normal_two_sided(z))))
    return out


SUMMARY_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("term", T.StringType()),
    T.StructField("level", T.StringType()),
    T.StructField("estimate", T.DoubleType()),
    T.StructField("std_error", T.DoubleType()),
    T.StructField("z_value", T.DoubleType()),
    T.StructField("p_value", T.DoubleType()),
])

FIT_STATS_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("variance_power", T.DoubleType()),
    T.StructField("rows", T.LongType()),
    T.StructField("patterns", T.LongType()),
    T.StructField("terms", T.IntegerType()),
    T.StructField("sum_weights", T.DoubleType()),
    T.StructField("iterations", T.IntegerType()),
    T.StructField("converged", T.BooleanType()),
    T.StructField("log_likelihood_kernel", T.DoubleType()),
    T.StructField("deviance", T.DoubleType()),
    T.StructField("pearson_chi2", T.DoubleType()),
    T.StructField("df_resid", T.DoubleType()),
    T.StructField("dispersion", T.DoubleType()),
])


def fit_stats_row(model: str, fit: GlmFit) -> tuple:
    dispersion = fit.dispersion
    return (
        model, fit.family.name, float(fit.family.power), int(fit.rows), int(fit.patterns), len(fit.terms),
        float(fit.sum_weights), int(fit.iterations), bool(fit.converged), float(fit.log_likelihood_kernel),
        float(fit.deviance), float(fit.pearson_chi2), float(fit.df_resid),
        None if dispersion is None else float(dispersion),
    )


# ------------------------------------------------------------ pricing models


def training_rows(points_with_split: DataFrame) -> DataFrame:
    """Training rows with every model input known."""
    return complete_inputs(points_with_split.filter(F.col("is_train")))


def claim_count_weight() -> Column:
    return F.when(F.col("ClaimNb") < F.lit(1.0), F.lit(1.0)).otherwise(F.col("ClaimNb"))


def pricing_responses() -> dict[str, Response]:
    """The claim count, the average claim on rows with losses, and the observed pure premium."""
    losses = (F.col("ClaimAmount") > F.lit(0.0)) & (F.col("ClaimNb") > F.lit(0.0))
    return {
        specs.FREQUENCY_MODEL: Response(POISSON, "ClaimNb", exposure_offset="Exposure"),
        specs.SEVERITY_MODEL: Response(GAMMA, "AvgClaimAmount", weight=claim_count_weight(), where=losses),
        specs.TWEEDIE_MODEL: Response(TWEEDIE, "PurePremiumObserved", weight=F.col("Exposure")),
    }


def fit_frequency(points_with_split: DataFrame, max_iter: int = 100) -> GlmFit:
    """Poisson model of the capped claim count with offset ln(Exposure)."""
    return fit_pricing_models(points_with_split, max_iter, (specs.FREQUENCY_MODEL,))[specs.FREQUENCY_MODEL]


def fit_severity(points_with_split: DataFrame, max_iter: int = 100) -> GlmFit:
    """Gamma model of the average claim, weighted by max(ClaimNb, 1), on rows with losses."""
    return fit_pricing_models(points_with_split, max_iter, (specs.SEVERITY_MODEL,))[specs.SEVERITY_MODEL]


def fit_pure_premium(points_with_split: DataFrame, max_iter: int = 100) -> GlmFit:
    """Tweedie (power 1.5) model of the observed pure premium, weighted by exposure."""
    return fit_pricing_models(points_with_split, max_iter, (specs.TWEEDIE_MODEL,))[specs.TWEEDIE_MODEL]


PRICING_MODELS = (specs.FREQUENCY_MODEL, specs.SEVERITY_MODEL, specs.TWEEDIE_MODEL)


def fit_pricing_models(
    points_with_split: DataFrame, max_iter: int = 100, models: tuple[str, ...] = PRICING_MODELS
) -> dict[str, GlmFit]:
    """Pricing models over the same training rows, which are read once for all of them."""
    responses = {name: r for name, r in pricing_responses().items() if name in models}
    # Stored once: every Newton step re-reads the compressed table, never the rows.
    patterns = materialize(covariate_patterns(training_rows(points_with_split), responses), "glm-patterns")
    return {fit.model: found for fit, found in fit_together(patterns, [Fit(name) for name in responses], max_iter).items()}


# ---------------------------------------------------------- comparing fits


def prediction_errors(alike: DataFrame, fits: dict[Fit, GlmFit]) -> DataFrame:
    """``model, removed, fold, test_rows, mae, rmse`` of each fit over the policies of the fold that it has not seen.

    Takes the rows of ``alike_policies``. Errors are weighted as in the hold-out
    report: by exposure, for severity by claims over policies with losses. A fit
    without such policies has no row. All fits are applied in one pass.
    """
    responses, wanted = pricing_responses(), list(fits)
    effects = np.zeros((len(wanted), N_PLACES))
    for own, fit in zip(effects, wanted, strict=True):
        own[term_places(fits[fit].terms)] = fits[fit].beta
    codes = {code_column(f): first for f, first in FIRST_PLACES.items()}
    losses, claims = responses[specs.SEVERITY_MODEL].where, claim_count_weight()
    measured = {
        specs.FREQUENCY_MODEL: ("Frequency", F.col("Exposure")),
        specs.SEVERITY_MODEL: ("AvgClaimAmount", F.when(losses, claims).otherwise(0.0)),
        specs.TWEEDIE_MODEL: ("PurePremiumObserved", F.col("Exposure")),
    }
    used = {f.model for f in wanted}
    columns = [c for m, (label, weight) in measured.items() if m in used for c in (F.col(label).alias(f"{m}_y"), weight.alias(f"{m}_w"))]
    density = specs.LOG_DENSITY

    def add_up(batches):
        sums = np.zeros((len(wanted), 4))
        for pdf in batches:
            fold, policies, log_density = pdf[FOLD].to_numpy(), pdf[POLICIES].to_numpy(), pdf[density].to_numpy(np.float64)
            levels = np.stack([first + pdf[c].to_numpy(np.int64) for c, first in codes.items()])
            for total, fit, effect in zip(sums, wanted, effects, strict=True):
                weight = pdf[f"{fit.model}_w"].to_numpy(np.float64)
                at = np.flatnonzero((fold == fit.held_out) & (weight != 0))
                n, w, y = policies[at], policies[at] * weight[at], pdf[f"{fit.model}_y"].to_numpy(np.float64)[at]
                error = np.abs(y - np.exp(effect[0] + effect[1] * log_density[at] + effect[levels[:, at]].sum(axis=0)))
                total += [n.sum(), w.sum(), w @ error, w @ error**2]
        yield pd.DataFrame({"fit": np.arange(len(wanted)), "n": sums[:, 0].astype(np.int64), "w": sums[:, 1], "e": sums[:, 2], "ee": sums[:, 3]})

    tested = alike.select(density, FOLD, POLICIES, *codes, *columns)
    totals = tested.mapInPandas(add_up, "fit int, n long, w double, e double, ee double").groupBy("fit").agg(*(F.sum(c).alias(c) for c in ("n", "w", "e", "ee")))
    label = lambda values, kind: F.get(F.array(*(F.lit(v).cast(kind) for v in values)), F.col("fit"))
    return totals.where("n > 0").select(
        label([specs.PERFORMANCE_LABELS[f.model][0] for f in wanted], "string").alias("model"),
        label([f.removed for f in wanted], "string").alias("removed"),
        label([f.held_out for f in wanted], "int").alias("fold"),
        F.col("n").alias("test_rows"), (F.col("e") / F.col("w")).alias("mae"), F.sqrt(F.col("ee") / F.col("w")).alias("rmse"),
    )


def compare_fits(points_with_fold: DataFrame, fits: Sequence[Fit]) -> DataFrame:
    """Fit on all folds but the one each fit holds out, and measure the errors there.

    Policies are read once. Most Newton steps run on a small table of rounded
    densities; the last ones, from there, on all patterns.
    """
    # Incomplete rows are left out of the stored table. Before it, every band would be worked out twice for each policy.
    alike = materialize(alike_policies(points_with_fold), "alike-policies").dropna(subset=[specs.LOG_DENSITY, *map(code_column, specs.MODEL_FACTORS)])
    patterns = alike_statistics(alike, pricing_responses())
    starts = fit_together(materialize(by_rounded_density(patterns), "glm-start"), fits)
    return prediction_errors(alike, fit_together(patterns, fits, starts=starts))


def factor_ablation(points_with_fold: DataFrame) -> DataFrame:
    """Hold-out errors of each model with all predictors, and without each one in turn."""
    predictors = (None, *specs.MODEL_FACTORS, specs.LOG_DENSITY)
    return compare_fits(points_with_fold, [Fit(m, specs.TEST_FOLD, p) for m in PRICING_MODELS for p in predictors]).drop("fold", "test_rows")


def cross_validation(points_with_fold: DataFrame) -> DataFrame:
    """Hold-out errors of each model on each fold, fitted on the others."""
    folds = range(1, specs.FOLDS + 1)
    return compare_fits(points_with_fold, [Fit(m, fold) for m in PRICING_MODELS for fold in folds]).drop("removed")


# ------------------------------------------------------------- likelihoods


def log_bessel(z: np.ndarray) -> np.ndarray:
    """ln I1(z), the modified Bessel function of order 1, for z > 0: its series below 50, its expansion above."""
    out = np.empty_like(z)
    small = z < 50
    half, total = z[small] / 2, np.zeros(np.count_nonzero(small))
    term = half.copy()
    for k in range(1, 120):
        total += term
        term = term * half * half / (k * (k + 1))
    out[small] = np.log(total)
    x = 8 * z[~small]
    out[~small] = z[~small] - np.log(2 * np.pi * z[~small]) / 2 + np.log1p(-3 / x - 15 / (2 * x**2) - 315 / (6 * x**3) - 14175 / (24 * x**4))
    return out


def log_density(family: Family, y: np.ndarray, mean: np.ndarray, dispersion: float) -> np.ndarray:
    """ln f(y), with every constant, for the Poisson, Gamma and (power 1.5) Tweedie distributions."""
    if family.power == 1.0:
        values, at = np.unique(y, return_inverse=True)
        return y * np.log(mean) - mean - np.array([math.lgamma(v + 1) for v in values])[at]
    if family.power == 2.0:
        shape = 1 / dispersion
        return shape * np.log(shape * y / mean) - shape * y / mean - np.log(y) - math.lgamma(shape)
    # A Poisson number of exponential amounts: the density of their sum has a Bessel function for its series.
    number, amount = 2 * np.sqrt(mean) / dispersion, dispersion * np.sqrt(mean) / 2
    out, some = -number, y > 0
    root = np.sqrt(y[some])
    out[some] += np.log(2 / (dispersion * root)) + log_bessel(4 * root / dispersion) - y[some] / amount[some]
    return out


def model_likelihoods(points_with_split: DataFrame, fits: dict[str, GlmFit]) -> DataFrame:
    """``model, rows, log_likelihood, null_log_likelihood, pseudo_r_squared`` of fits over their training rows.

    The null model has an intercept alone, with the offset and dispersion of the
    fit. Where the weights do not exceed the terms there is no dispersion, and so no value.
    """
    responses = {m: r for m, r in pricing_responses().items() if m in fits}
    families = {m: r.family for m, r in responses.items()}
    kernel, places = _all_terms([fits[m].terms for m in families])
    columns = []
    for m, r in responses.items():
        weight = F.lit(1.0) if r.weight is None else r.weight
        used = F.lit(True) if r.where is None else r.where
        offset = F.lit(1.0) if r.exposure_offset is None else F.col(r.exposure_offset)
        columns += [F.col(r.label).alias(f"{m}_y"), F.when(used, weight).otherwise(0.0).alias(f"{m}_w"), offset.alias(f"{m}_e")]

    def add_up(batches):
        sums = np.zeros((len(families), 2))
        for pdf in batches:
            x = _design(pdf, kernel)
            for total, (m, family), at in zip(sums, families.items(), places, strict=True):
                y, w, e = (pdf[f"{m}_{c}"].to_numpy(np.float64) for c in "ywe")
                used = np.flatnonzero(w)
                if fits[m].dispersion and len(used):
                    for i, mean in enumerate((np.exp(x[used][:, at] @ fits[m].beta), np.full(len(used), fits[m].null_mean))):
                        total[i] += w[used] @ log_density(family, y[used], e[used] * mean, fits[m].dispersion)
        yield pd.DataFrame({"model": list(families), "fitted": sums[:, 0], "null": sums[:, 1]})

    rows = training_rows(points_with_split).select(specs.LOG_DENSITY, *level_codes(), *columns)
    found = rows.mapInPandas(add_up, "model string, fitted double, null double").groupBy("model").agg(F.sum("fitted").alias("fitted"), F.sum("null").alias("null"))
    out = []
    for r in found.collect():  # a row for each model
        fit = fits[r["model"]]
        known = bool(fit.dispersion)
        gain = 1 - math.exp(2 * (r["null"] - r["fitted"]) / fit.rows) if known else None
        out.append((r["model"], fit.rows, r["fitted"] if known else None, r["null"] if known else None, gain))
    return points_with_split.sparkSession.createDataFrame(out, "model string, rows long, log_likelihood double, null_log_likelihood double, pseudo_r_squared double")


def models_frame(spark: SparkSession, fits: dict[str, GlmFit]) -> DataFrame:
    """All models as one coefficient table (model, term, level, estimate)."""
    rows = [(name, *row) for name, fit in fits.items() for row in coefficient_rows(fit)]
    schema = T.StructType([T.StructField("model", T.StringType()), *COEFFICIENT_SCHEMA.fields])
    return spark.createDataFrame(rows, schema)


def fit_statistics_frame(spark: SparkSession, fits: dict[str, GlmFit]) -> DataFrame:
    return spark.createDataFrame([fit_stats_row(n, f) for n, f in fits.items()], FIT_STATS_SCHEMA)


def model_summary_frame(spark: SparkSession, fits: dict[str, GlmFit]) -> DataFrame:
    rows = [r for n, f in fits.items() for r in summary_rows(n, f)]
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)
