"""The study as one lazy plan: raw tables in, every derived table as a DataFrame attribute.

Nothing runs until a result is written or collected; attributes share sub-plans, so Spark
reuses exchanges where two outputs read the same intermediate.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exposurelab.config import DEFAULT, StudyConfig
from exposurelab.operators import catalog, events, exposure, histograms, identity
from exposurelab.session import checkpoint_dir
from exposurelab.sources.tables import Tables


class Study:
    def __init__(self, tables: Tables, cfg: StudyConfig = DEFAULT):
        self.tables = tables
        self.cfg = cfg

    @classmethod
    def load(cls, spark: SparkSession, base_dir: str, cfg: StudyConfig = DEFAULT, denylist=None) -> "Study":
        if denylist is not None:
            cfg = cfg.with_denylist(denylist)
        return cls(Tables(spark, base_dir), cfg)

    @property
    def spark(self) -> SparkSession:
        return self.tables.spark

    def _frozen(self, df: DataFrame) -> DataFrame:
        """`df` computed once and saved in the shared checkpoint folder.

        Used for tables that later steps read more than once (the exposure rows are both the
        probes of the download-total lookup and the rows it is joined back to; every report,
        the model frame and its covariate mean read the exposure table). Without it each use
        re-runs the event pipeline, since pruned branches do not share exchanges. The saved copy
        also cuts lineage, so a lost executor re-reads files instead of re-running the study.
        """
        checkpoint_dir(self.spark)
        return df.checkpoint(eager=True)

    # Database extracts.
    @cached_property
    def eligible_item_history(self) -> DataFrame:
        t = self.tables
        return catalog.eligible_item_history(t.preprint, t.preprint_log, t.guid_registry, t.preprint_provider, self.cfg)

    @cached_property
    def eligible_items(self) -> DataFrame:
        return catalog.eligible_items(self.tables.preprint, self.tables.guid_registry, self.cfg)

    @cached_property
    def item_contributors(self) -> DataFrame:
        t = self.tables
        return catalog.item_contributors(t.preprint, t.preprint_contributor, t.guid_registry, self.cfg)

    # Events inside item windows.
    @cached_property
    def windows(self) -> DataFrame:
        """Item windows, size-checked once for broadcast and shared by every event join."""
        return events.window_side(self.eligible_items, self.cfg)

    @cached_property
    def windowed_events(self) -> DataFrame:
        """In-window events, one row per event_id (for counts)."""
        return events.events_in_windows(self.tables.metric_events, self.eligible_items, self.cfg, dedupe=True, windows=self.windows)

    @cached_property
    def windowed_touches(self) -> DataFrame:
        """In-window events with copies left in (for minimums, where copies cannot matter)."""
        return events.events_in_windows(
            self.tables.metric_events, self.eligible_items, self.cfg, dedupe=False,
            columns=("kind", "guid", "ts", "visitor_id", "user_id", "coi_shown"), windows=self.windows,
        )

    @cached_property
    def identity_map(self) -> DataFrame:
        return events.identity_map(self.tables.metric_events, self.cfg)

    def first_touch(self, shared: bool = False) -> DataFrame:
        return identity.first_touch(self.windowed_touches, self.identity_map, shared=shared)

    @cached_property
    def view_download_pairs(self) -> DataFrame:
        return identity.stitched_pairs(self.windowed_touches, self.identity_map)

    @cached_property
    def retained_exposures(self) -> DataFrame:
        return self._frozen(exposure.retained_exposures(self.view_download_pairs, self.item_contributors, self.cfg.denylist))

    @cached_property
    def attribute_at_horizon(self) -> DataFrame:
        return exposure.attribute_at_horizon(self.eligible_item_history, self.cfg)

    def exposure_table(self, strict: bool = False) -> DataFrame:
        return exposure.exposure_table(
            self.retained_exposures, self.attribute_at_horizon, self.windowed_events, strict=strict,
        )

    def exposures_with_choices(self, shared: bool) -> DataFrame:
        """The exposure table with one identity map for both kinds of events or one for each, and both download totals."""
        retained = self.retained_exposures
        if shared:
            pairs = identity.stitched_pairs(self.windowed_touches, self.identity_map, shared=True)
            retained = self._frozen(exposure.retained_exposures(pairs, self.item_contributors, self.cfg.denylist))
        through, before = (
            exposure.exposure_table(retained, self.attribute_at_horizon, self.windowed_events, strict=strict) for strict in (False, True)
        )
        key = ["guid", "participant_id", "coi_shown"]
        return through.join(before.select(*key, F.col("cum_downloads").alias("cum_downloads_before")), key)

    @cached_property
    def exposures(self) -> DataFrame:
        return self._frozen(self.exposure_table())

    @cached_property
    def model_frame(self) -> DataFrame:
        return exposure.model_frame(self.exposures, self.cfg)

    def histogram(self, population: str, unit: str) -> DataFrame:
        return histograms.activity_histogram(self.windowed_events, population, unit)
