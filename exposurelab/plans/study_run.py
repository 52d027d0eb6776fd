"""The whole study as a resumable run: raw tables in, every stage written, model frame out.

Each attempt at a stage writes its table to its own folder, `out_dir/<stage>/<attempt>`, and then a
marker under `out_dir/_stages` that names the attempt, so what a stop left half-written is never read. A rerun skips stages whose marker exists and reads their tables instead, so a stopped run
resumes after the last completed stage and a finished run returns the same outputs. Later
stages read the written tables of earlier ones, which also cuts lineage: a lost executor
recomputes at most the current stage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from exposurelab.config import DEFAULT, StudyConfig
from exposurelab.operators import catalog, events, exposure, guardrails, histograms, identity
from exposurelab.sources.csv_io import write_headed_csv
from exposurelab.sources.tables import Tables

STAGES = "_stages"


class StudyRun:
    def __init__(self, spark: SparkSession, tables_dir: str, out_dir: str, cfg: StudyConfig = DEFAULT):
        self.spark = spark
        self.tables = Tables(spark, tables_dir)
        self.out_dir = out_dir
        self.cfg = cfg
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(out_dir).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.completed: list[str] = []

    def attempt(self, name: str) -> str | None:
        """The completed attempt of a stage, named by its marker."""
        found = self._fs.globStatus(self._Path(os.path.join(self.out_dir, STAGES, f"{name}.*.done")))
        return min((f.getPath().getName().split(".")[1] for f in found or ()), default=None)

    def table(self, name: str) -> DataFrame:
        """The written table of a completed stage."""
        return self.spark.read.parquet(os.path.join(self.out_dir, name, self.attempt(name)))

    def stage(self, name: str, build, csv_name: str | None = None) -> DataFrame:
        """Write `build()` as stage `name` (plus a headed CSV hand-off file) unless already done."""
        if self.attempt(name) is None:
            attempt = uuid.uuid4().hex
            path = os.path.join(self.out_dir, name, attempt)
            build().write.mode("errorifexists").parquet(path)
            if csv_name:
                write_headed_csv(self.spark.read.parquet(path), os.path.join(self.out_dir, "handoff", csv_name, attempt))
            self._fs.create(self._Path(os.path.join(self.out_dir, STAGES, f"{name}.{attempt}.done")), True).close()
            self.completed.append(name)
        return self.table(name)

    def run(self) -> DataFrame:
        t, cfg = self.tables, self.cfg
        items = self.stage("eligible_items", lambda: catalog.eligible_items(t.preprint, t.guid_registry, cfg), "eligible_items")
        history = self.stage(
            "eligible_item_history",
            lambda: catalog.eligible_item_history(t.preprint, t.preprint_log, t.guid_registry, t.preprint_provider, cfg),
            "eligible_item_history",
        )
        contributors = self.stage(
            "item_contributors",
            lambda: catalog.item_contributors(t.preprint, t.preprint_contributor, t.guid_registry, cfg),
            "item_contributors",
        )
        windowed = self.stage("windowed_events", lambda: events.events_in_windows(t.metric_events, items, cfg, dedupe=True))
        for population, units in (
            (histograms.VISITOR, ("hour", "minute", "second")),
            (histograms.ACCOUNT, ("hour", "second")),
            (histograms.ALL_DOWNLOADS, ("hour", "minute", "second")),
        ):
            for unit in units:
                name = f"{population}_per_{unit}"
                self.stage(name, lambda p=population, u=unit: histograms.activity_histogram(windowed, p, u), name)
        idmap = self.stage("identity_map", lambda: events.identity_map(t.metric_events, cfg))
        for kind in ("view", "download"):
            self.stage(f"identity_map_{kind}", lambda k=kind: idmap.where(idmap.kind == k).select("user_id", "visitor_id"), f"identity_map_{kind}")
        touches = self.stage("first_touch", lambda: identity.first_touch(windowed, idmap))
        retained = self.stage(
            "retained_exposures",
            lambda: exposure.retained_exposures(identity.view_download_pairs(touches), contributors, cfg.denylist),
        )
        horizon = self.stage("attribute_at_horizon", lambda: exposure.attribute_at_horizon(history, cfg))
        exposures = self.stage("exposure_table", lambda: exposure.exposure_table(retained, horizon, windowed), "exposure_table")
        counts = self.stage("submission_counts", lambda: catalog.submission_counts(t.preprint, t.preprint_provider, cfg), "submission_counts")
        self.stage("abandonment_shift", lambda: guardrails.abandonment_shift(counts, cfg.year), "abandonment_shift")
        self.stage("year_over_year_shift", lambda: guardrails.year_over_year_shift(counts, cfg.year), "year_over_year_shift")
        return self.stage("model_frame", lambda: exposure.model_frame(exposures, cfg), "model_frame")
