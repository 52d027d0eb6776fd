"""Logistic fits against closed forms: a saturated 2x2 logit is differences of cell log-odds."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from exposurelab.models.design import arm_attribute_cells
from exposurelab.models.glm import STUDY_PRIORS, adjusted_predictions, fit_logistic

CELLS = [(0, 0, 20, 100), (1, 0, 25, 100), (0, 1, 30, 100), (1, 1, 50, 100)]
TERMS = ("intercept", "coi_shown", "has_coi", "coi_shown:has_coi")


def cell_rows(spark, cells=CELLS):
    rows = []
    for arm, attr, succ, trials in cells:
        for i in range(trials):
            rows.append((f"p{arm}{attr}{i}", 1.0, float(arm), float(attr), float(arm * attr), 1 if i < succ else 0, 0.0, 0.0))
    return spark.createDataFrame(
        rows,
        "participant_id STRING, intercept DOUBLE, coi_shown DOUBLE, has_coi DOUBLE, coi_shown_has_coi DOUBLE, "
        "download INT, pp_published DOUBLE, download_scaled_mean DOUBLE",
    )


def closed_form(cells=CELLS):
    lo = {(a, h): math.log(s / (n - s)) for a, h, s, n in cells}
    var = {(a, h): 1 / s + 1 / (n - s) for a, h, s, n in cells}
    est = [lo[0, 0], lo[1, 0] - lo[0, 0], lo[0, 1] - lo[0, 0], lo[1, 1] - lo[1, 0] - lo[0, 1] + lo[0, 0]]
    se = [
        math.sqrt(var[0, 0]),
        math.sqrt(var[1, 0] + var[0, 0]),
        math.sqrt(var[0, 1] + var[0, 0]),
        math.sqrt(sum(var.values())),
    ]
    return est, se


def test_saturated_fit_equals_cell_log_odds(spark):
    fit = fit_logistic(cell_rows(spark), terms=TERMS)
    est, se = closed_form()
    assert fit.converged
    np.testing.assert_allclose(fit.estimate, est, atol=1e-6)
    np.testing.assert_allclose(fit.std_error(), se, atol=1e-6)
    # Hand-worked values of the same cells.
    np.testing.assert_allclose(fit.estimate, [-1.386294, 0.287682, 0.538997, 0.559616], atol=1e-6)


def test_predictions_equal_cell_rates(spark):
    fit = fit_logistic(cell_rows(spark), terms=TERMS)
    got = {(r.coi_shown, r.has_coi): r.predicted for r in adjusted_predictions(fit, {}, spark).collect()}
    assert got[(False, False)] == pytest.approx(0.20)
    assert got[(True, False)] == pytest.approx(0.25)
    assert got[(False, True)] == pytest.approx(0.30)
    assert got[(True, True)] == pytest.approx(0.50)


def test_cell_without_downloads_is_not_converged(spark):
    cells = [(0, 0, 20, 100), (1, 0, 25, 100), (0, 1, 30, 100), (1, 1, 0, 100)]
    fit = fit_logistic(cell_rows(spark, cells), terms=TERMS)
    assert not fit.converged
    assert all(not r[-1] for r in fit.rows())


def test_priors_give_finite_mode_and_shrink(spark):
    cells = [(0, 0, 20, 100), (1, 0, 25, 100), (0, 1, 30, 100), (1, 1, 0, 100)]
    fit = fit_logistic(cell_rows(spark, cells), terms=TERMS, priors=STUDY_PRIORS)
    assert fit.converged
    assert np.all(np.isfinite(fit.estimate)) and abs(fit.estimate[3]) < 15
    # Gradient of the log posterior vanishes at the reported mode (checked numerically in NumPy).
    x = np.array([[1, a, h, a * h] for a, h, s, n in cells for _ in range(n)], dtype=float)
    y = np.array([1 if i < s else 0 for a, h, s, n in cells for i in range(n)], dtype=float)
    p = 1 / (1 + np.exp(-x @ fit.estimate))
    g = x.T @ (y - p)
    for i, t in enumerate(TERMS):
        prior = STUDY_PRIORS.get(t, STUDY_PRIORS["_default"])
        g[i] += prior.grad_hess(fit.estimate[i])[0]
    np.testing.assert_allclose(g, 0, atol=1e-5)


def test_cells_report(spark):
    got = {(r.coi_shown, r.has_coi): (r.successes, r.trials) for r in arm_attribute_cells(cell_rows(spark)).collect()}
    assert got[(1.0, 1.0)] == (50, 100) and got[(0.0, 0.0)] == (20, 100)


def test_general_fit_matches_numpy_newton(spark):
    rng = np.random.default_rng(7)
    n = 400
    x1 = rng.normal(size=n)
    x2 = (rng.random(n) < 0.5).astype(float)
    eta = -0.5 + 0.8 * x1 - 0.6 * x2
    y = (rng.random(n) < 1 / (1 + np.exp(-eta))).astype(int)
    df = spark.createDataFrame(
        [(1.0, float(a), float(b), int(c)) for a, b, c in zip(x1, x2, y)], "intercept DOUBLE, a DOUBLE, b DOUBLE, download INT"
    )
    fit = fit_logistic(df, terms=("intercept", "a", "b"))
    X = np.column_stack([np.ones(n), x1, x2])
    beta = np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-X @ beta))
        beta = beta + np.linalg.solve(X.T @ (X * (p * (1 - p))[:, None]), X.T @ (y - p))
    np.testing.assert_allclose(fit.estimate, beta, atol=1e-6)
    assert df.where(F.col("download") == 1).count() == int(y.sum())
