"""The resumable study run writes every stage, equals the individual jobs, and resumes."""

from __future__ import annotations

import os
import tempfile

from exposurelab.plans import jobs
from exposurelab.plans.study_run import StudyRun
from tests.conftest import data_dir, spark_rows


def test_study_run_resumes_and_matches_jobs(spark):
    src = data_dir("sf0.01")
    out = os.path.join(tempfile.mkdtemp(prefix="study-run-"), "run")
    first = StudyRun(spark, src, out)
    frame = first.run()
    assert "model_frame" in first.completed and "eligible_items" in first.completed
    assert spark_rows(frame) == spark_rows(jobs.model_frame(spark, src))
    assert spark_rows(first.table("exposure_table")) == spark_rows(jobs.exposure_table(spark, src))
    assert os.path.isdir(os.path.join(out, "handoff", "exposure_table"))
    # A second run finds every stage done and returns the same rows.
    second = StudyRun(spark, src, out)
    again = second.run()
    assert second.completed == []
    assert spark_rows(again) == spark_rows(frame)


def test_study_run_continues_after_a_stop(spark):
    src = data_dir("sf0.01")
    out = os.path.join(tempfile.mkdtemp(prefix="study-run-"), "run")
    partial = StudyRun(spark, src, out)
    # Simulate a stop after the first stages: only the early stages get written.
    partial.stage("eligible_items", lambda: jobs.eligible_items(spark, src))
    # A half-written table and a half-written hand-off file of the next stage are left behind.
    for folder in ("eligible_item_history/broken", "handoff/eligible_item_history/broken"):
        os.makedirs(os.path.join(out, folder))
        with open(os.path.join(out, folder, "part-0.parquet"), "w") as f:
            f.write("incomplete")
    resumed = StudyRun(spark, src, out)
    frame = resumed.run()
    assert "eligible_items" not in resumed.completed and "model_frame" in resumed.completed
    assert spark_rows(frame) == spark_rows(jobs.model_frame(spark, src))
