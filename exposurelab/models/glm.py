"""Fixed-effects logistic regression fitted by Newton's method on Spark aggregates."""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exposurelab.models.design import FIXED_TERMS, TERM_COLUMN

Z95 = 1.959964
RESULT_SCHEMA = "term STRING, kind STRING, estimate DOUBLE, std_error DOUBLE, lower DOUBLE, upper DOUBLE, converged BOOLEAN"


@dataclass(frozen=True)
class StudentT:
    """Student-t prior with `df` degrees of freedom, location 0 and `scale`."""

    df: float
    scale: float

    def grad_hess(self, b: float) -> tuple[float, float]:
        """Gradient and second derivative of the log density at b."""
        v, s2 = self.df, self.scale ** 2
        d = v * s2 + b * b
        return -(v + 1) * b / d, -(v + 1) * (v * s2 - b * b) / (d * d)

    def log_density(self, b: float) -> float:
        v, s = self.df, self.scale
        return (
            math.lgamma((v + 1) / 2) - math.lgamma(v / 2) - 0.5 * math.log(v * math.pi) - math.log(s)
            - (v + 1) / 2 * math.log1p((b / s) ** 2 / v)
        )


# Weakly informative priors the study declares: t(3, 0, 10) on the intercept, t(3, 0, 2.5) on the rest.
STUDY_PRIORS = {"intercept": StudentT(3, 10.0), "_default": StudentT(3, 2.5)}


@dataclass
class LogisticFit:
    terms: tuple[str, ...]
    estimate: np.ndarray
    covariance: np.ndarray
    converged: bool
    iterations: int
    log_likelihood: float
    extra_rows: list = field(default_factory=list)

    def std_error(self) -> np.ndarray:
        return np.sqrt(np.clip(np.diag(self.covariance), 0, None))

    def rows(self) -> list[tuple]:
        se = self.std_error()
        out = []
        for t, b, s in zip(self.terms, self.estimate, se):
            out.append((t, "fixed", float(b), float(s), float(b - Z95 * s), float(b + Z95 * s), bool(self.converged)))
        for r in self.extra_rows:
            out.append(tuple(r[:6]) + (bool(self.converged),))
        return out

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.rows(), RESULT_SCHEMA)


def covariate_patterns(design: DataFrame, columns, keys=(), y: str = "download") -> DataFrame:
    """Rows grouped by covariate pattern: successes and trials per distinct design row.

    Binary outcomes with repeated covariates compress to far fewer rows, and every Newton step
    then reads the compressed table.
    """
    return design.groupBy(*keys, *columns).agg(
        F.sum(F.col(y).cast("double")).alias("_s"), F.count(F.lit(1)).cast("double").alias("_n")
    )


def sized(df: DataFrame, rows_per_partition: int = 20_000) -> DataFrame:
    """`df` with a partition count that follows its row count (a few tasks per core at most).

    Iterative fits re-read the same small table many times; a partition count set for the raw
    data would turn every pass into hundreds of near-empty tasks.
    """
    n = df.count()
    sc = df.sparkSession.sparkContext
    parts = max(1, min(sc.defaultParallelism * 4, math.ceil(n / rows_per_partition)))
    return df.coalesce(parts)


def linear_predictor(columns, beta, offset=None) -> F.Column:
    eta = F.lit(0.0)
    for c, b in zip(columns, beta):
        eta = eta + F.lit(float(b)) * F.col(c)
    if offset is not None:
        eta = eta + offset
    return eta


def softplus(eta: F.Column) -> F.Column:
    """log(1 + exp(eta)) without overflow."""
    return F.greatest(eta, F.lit(0.0)) + F.log1p(F.exp(-F.abs(eta)))


def moments(patterns: DataFrame, columns, beta) -> tuple[np.ndarray, np.ndarray, float]:
    """Gradient, information matrix and log-likelihood at beta, from one aggregation."""
    k = len(columns)
    eta = linear_predictor(columns, beta)
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))
    w = F.col("_n") * p * (F.lit(1.0) - p)
    r = F.col("_s") - F.col("_n") * p
    aggs = [F.sum(r * F.col(c)) for c in columns]
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    aggs += [F.sum(w * F.col(columns[i]) * F.col(columns[j])) for i, j in pairs]
    aggs.append(F.sum(F.col("_s") * eta - F.col("_n") * softplus(eta)))
    row = patterns.agg(*aggs).first()
    vals = [float(v) if v is not None else 0.0 for v in row]
    grad = np.array(vals[:k])
    info = np.zeros((k, k))
    for (i, j), v in zip(pairs, vals[k : k + len(pairs)]):
        info[i, j] = info[j, i] = v
    return grad, info, vals[-1]


def _prior_terms(terms, beta, priors):
    k = len(terms)
    g = np.zeros(k)
    h = np.zeros(k)
    lp = 0.0
    if priors:
        for i, t in enumerate(terms):
            prior = priors.get(t, priors.get("_default"))
            if prior is None:
                continue
            gi, hi = prior.grad_hess(beta[i])
            g[i], h[i] = gi, hi
            lp += prior.log_density(beta[i])
    return g, h, lp


def fit_logistic(
    design: DataFrame,
    terms=FIXED_TERMS,
    y: str = "download",
    priors: dict | None = None,
    max_iter: int = 60,
    tol: float = 1e-9,
) -> LogisticFit:
    """Maximum likelihood (or posterior mode with `priors`) of a logistic regression.

    Newton's method with step halving. Standard errors come from the inverse of the observed
    information (plus the prior curvature) at the optimum. Without priors, estimates that keep
    growing (a cell with no downloads, so no finite maximum) are reported as not converged.
    """
    columns = [TERM_COLUMN.get(t, t) for t in terms]
    patterns = sized(covariate_patterns(design, columns, y=y)).persist()
    try:
        k = len(columns)
        beta = np.zeros(k)
        grad, info, ll = moments(patterns, columns, beta)
        pg, ph, lp = _prior_terms(terms, beta, priors)
        obj = ll + lp
        converged = False
        it = 0
        for it in range(1, max_iter + 1):
            g = grad + pg
            # Newton direction on the (concave part of the) objective; the prior curvature is
            # only added where it keeps the system positive definite.
            h = info - np.diag(np.minimum(ph, 0.0))
            try:
                step = np.linalg.solve(h + 1e-12 * np.eye(k), g)
            except np.linalg.LinAlgError:
                step = np.linalg.lstsq(h, g, rcond=None)[0]
            scale = 1.0
            while True:
                cand = beta + scale * step
                c_grad, c_info, c_ll = moments(patterns, columns, cand)
                c_pg, c_ph, c_lp = _prior_terms(terms, cand, priors)
                if c_ll + c_lp >= obj - 1e-12 or scale < 1e-4:
                    break
                scale /= 2
            delta = np.max(np.abs(cand - beta))
            beta, grad, info, ll, pg, ph, lp = cand, c_grad, c_info, c_ll, c_pg, c_ph, c_lp
            improvement = ll + lp - obj
            obj = ll + lp
            if delta < 1e-8 or (abs(improvement) < tol * (1 + abs(obj)) and delta < 1e-5):
                converged = True
                break
        hess = info - np.diag(ph)
        try:
            cov = np.linalg.inv(hess)
        except np.linalg.LinAlgError:
            cov = np.full((k, k), np.nan)
            converged = False
        # At a maximum another Newton step goes nowhere. Without a finite maximum (a cell without
        # outcomes) gradient and curvature vanish together and the step stays near one.
        if not np.all(np.isfinite(cov)) or np.max(np.abs(cov @ (grad + pg))) > 1e-3:
            converged = False
        return LogisticFit(tuple(terms), beta, cov, converged, it, ll)
    finally:
        patterns.unpersist()


def adjusted_predictions(fit: LogisticFit, covariate_means: dict[str, float], spark: SparkSession) -> DataFrame:
    """Predicted probability and 95% interval per arm x attribute cell.

    Numeric covariates sit at the given means, other factors at their baseline (0), group
    effects at zero; the interval transforms eta -/+ 1.959964 * se(eta).
    """
    rows = []
    for arm in (False, True):
        for attr in (False, True):
            x = []
            for t in fit.terms:
                if t == "intercept":
                    x.append(1.0)
                elif t == "coi_shown":
                    x.append(float(arm))
                elif t == "has_coi":
                    x.append(float(attr))
                elif t == "coi_shown:has_coi":
                    x.append(float(arm and attr))
                else:
                    x.append(float(covariate_means.get(t, 0.0)))
            x = np.array(x)
            eta = float(x @ fit.estimate)
            se = float(math.sqrt(max(x @ fit.covariance @ x, 0.0)))
            inv = lambda e: 1.0 / (1.0 + math.exp(-e))
            rows.append((arm, attr, inv(eta), inv(eta - Z95 * se), inv(eta + Z95 * se)))
    return spark.createDataFrame(rows, "coi_shown BOOLEAN, has_coi BOOLEAN, predicted DOUBLE, lower DOUBLE, upper DOUBLE")


CLUSTERED_SCHEMA = (
    "term STRING, estimate DOUBLE, naive_std_error DOUBLE, std_error DOUBLE, lower DOUBLE, upper DOUBLE, converged BOOLEAN"
)


def clustered_errors(design: DataFrame, fit: LogisticFit, first: str, second: str, y: str = "download") -> np.ndarray:
    """Standard errors that allow for rows repeated within two crossing groups; NaN where the variance comes out negative.

    Scores are summed per combination of both groups, then per group, so only one matrix per way of
    grouping reaches the driver.
    """
    columns = [TERM_COLUMN.get(t, t) for t in fit.terms]
    chance = 1 / (1 + F.exp(-linear_predictor(columns, fit.estimate)))
    left = F.col(y) - chance
    names = [f"s{k}" for k in range(len(columns))]
    cells = design.groupBy(first, second).agg(*[F.sum(left * F.col(c)).alias(n) for c, n in zip(columns, names)]).checkpoint()
    pairs = [(a, b) for a in range(len(names)) for b in range(a, len(names))]

    def variance(grouped: DataFrame) -> np.ndarray:
        sums = grouped.agg(*[F.sum(F.col(names[a]) * F.col(names[b])) for a, b in pairs]).first()
        middle = np.zeros((len(names), len(names)))
        for (a, b), value in zip(pairs, sums):
            middle[a, b] = middle[b, a] = value or 0.0
        return fit.covariance @ middle @ fit.covariance

    per = lambda key: cells.groupBy(key).agg(*[F.sum(n).alias(n) for n in names])
    diagonal = np.diag(variance(per(first)) + variance(per(second)) - variance(cells))
    return np.sqrt(np.where(diagonal >= 0, diagonal, np.nan))


def clustered_rows(fit: LogisticFit, errors: np.ndarray) -> list[tuple]:
    rows = []
    for term, estimate, naive, error in zip(fit.terms, fit.estimate, fit.std_error(), errors):
        known = bool(np.isfinite(error))
        around = [float(error), float(estimate - Z95 * error), float(estimate + Z95 * error)] if known else [None] * 3
        rows.append((term, float(estimate), float(naive), *around, bool(fit.converged)))
    return rows
