"""Shift history, shareable codes, clustered errors and choices of data against plain Python."""

from __future__ import annotations

import datetime as dt
import hmac
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from exposurelab.config import DEFAULT
from exposurelab.models.glm import clustered_errors, fit_logistic
from exposurelab.operators.reports import keyed_code
from exposurelab.plans import jobs, model_jobs
from exposurelab.session import checkpoint_dir
from exposurelab.sources.tables import Tables
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_shift_history_matches_brute_force(spark, folder):
    tables = Tables(spark, data_dir(folder))
    codes = {r.id: r["_id"] for r in tables.preprint_provider.collect()}
    items = defaultdict(list)
    for r in tables.preprint.where("provider_id != 7").collect():
        items[codes.get(r.provider_id)].append((r.created.replace(tzinfo=None), r.machine_state == "initial"))
    start, span = DEFAULT.experiment_start.replace(tzinfo=None), dt.timedelta(days=35)

    def change(rows, at):
        before = [u for c, u in rows if at - span <= c < at]
        during = [u for c, u in rows if at <= c <= at + span]
        return sum(during) / len(during) - sum(before) / len(before) if before and during else None

    got = {r.provider: r for r in jobs.abandonment_shift_history(spark, data_dir(folder)).collect()}
    assert got
    for name, row in got.items():
        now = change(items[name], start)
        oldest = min(c for c, _ in items[name])
        past = [change(items[name], start - dt.timedelta(days=7 * k)) for k in range(5, (start - oldest).days // 7 + 8)]
        past = [c for c in past if c is not None]
        assert row.perc_diff == (now if now is None else pytest.approx(now)) and row.starts == len(past)
        assert row.as_large == (None if now is None else sum(abs(c) >= abs(now) - 1e-9 for c in past))
        assert (row.lowest, row.highest) == (pytest.approx((min(past), max(past))) if past else (None, None))


def test_codes_are_keyed_digests(spark):
    ids = ["abcde", "ABCDE", "", "é", "c" * 300]
    df = spark.createDataFrame([(i,) for i in ids], "id string")
    # Both keys are made up for the test.
    for secret in ("short", "long" * 40):
        got = {r.id: r.code for r in df.select("id", keyed_code("id", secret).alias("code")).collect()}
        assert got == {i: hmac.new(secret.encode(), i.encode(), "sha256").hexdigest() for i in ids}


def test_shareable_rows_hold_no_ids_and_repeat_the_models_input(spark):
    folder = data_dir("sf0.001")
    shared = jobs.shareable_exposures(spark, folder, secret="made up")
    rows = jobs.exposure_table(spark, folder)
    assert shared.count() == rows.count() and "timestamp" not in dict(shared.dtypes).values()
    ids = {r[0] for r in rows.select("participant_id").collect()}
    assert not ids & {r[0] for r in shared.select("participant").collect()}
    single = shared.withColumn("n", F.expr("count(*) OVER (PARTITION BY participant)")).where("n = 1")
    assert single.count() == jobs.model_frame(spark, folder).count()


def test_clustered_errors_match_numpy(spark):
    rng = np.random.default_rng(2)
    # Invented rows; people and items repeat and cross.
    rows = [(f"g{rng.integers(8)}", f"p{rng.integers(30)}", 1.0, float(rng.random() < 0.5), int(rng.random() < 0.4)) for _ in range(400)]
    df = spark.createDataFrame(rows, "guid string, person string, intercept double, coi_shown double, download int")
    checkpoint_dir(spark)
    fit = fit_logistic(df, terms=("intercept", "coi_shown"))
    x, y = np.array([r[2:4] for r in rows]), np.array([r[4] for r in rows])
    scores = (y - 1 / (1 + np.exp(-x @ fit.estimate)))[:, None] * x

    def variance(keys):
        sums = defaultdict(lambda: np.zeros(2))
        for key, s in zip(keys, scores):
            sums[key] += s
        return fit.covariance @ sum(np.outer(s, s) for s in sums.values()) @ fit.covariance

    want = variance([r[0] for r in rows]) + variance([r[1] for r in rows]) - variance([r[:2] for r in rows])
    assert clustered_errors(df, fit, "guid", "person") == pytest.approx(np.sqrt(np.diag(want)))


def test_first_choice_is_the_studys_own_model(spark):
    folder = data_dir("sf0.001")
    rows = model_jobs.analysis_choices(spark, folder).collect()
    assert len(rows) == 48 and len({r[:4] for r in rows}) == 48
    own = {r.term: r for r in jobs.logistic_fit(spark, folder).collect()}
    size = jobs.design_matrix(spark, folder).count()
    for r in rows:
        if r[:3] == ("per_kind", "horizon", "through_view"):
            assert r.n_rows == size and r.converged == own[r.term].converged
            assert not r.converged or r.estimate == pytest.approx(own[r.term].estimate, abs=1e-6)
    assert model_jobs.clustered_exposure_fit(spark, folder).count() == 6


def test_blinded_frames_hold_no_real_labels(spark, tmp_path):
    folder, out = data_dir("sf0.001"), str(tmp_path / "blinded")
    rows = model_jobs.random_label_fits(spark, folder, seed=5, export_dir=out).collect()
    assert {r.model for r in rows} == {"logistic_fit", *model_jobs.MIXED_MODELS}
    assert {r.term for r in rows if r.kind == "fixed"} >= {"random_coi_shown", "random_coi_shown:random_has_coi"}
    for name in ("single_viewers", "all_exposures"):
        frame = spark.read.parquet(f"{out}/{name}")
        assert {"random_coi_shown", "random_has_coi"} <= set(frame.columns) and not {"coi_shown", "has_coi"} & set(frame.columns)
    real = jobs.exposure_table(spark, folder).groupBy("coi_shown").count().collect()
    frame = spark.read.parquet(f"{out}/all_exposures")
    assert {tuple(r) for r in frame.groupBy("random_coi_shown").count().collect()} == {tuple(r) for r in real}
    assert frame.groupBy("guid").agg(F.count_distinct(F.coalesce(F.col("random_has_coi").cast("string"), F.lit("none"))).alias("n")).where("n > 1").count() == 0
