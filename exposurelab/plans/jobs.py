"""Named jobs: each reads the raw tables under `base_dir` and returns one result DataFrame.

Every job takes (spark, base_dir) plus optional keyword settings, so a scheduler can call any
of them the same way. The study's default calendar and rules apply unless a `cfg` is given.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exposurelab.config import DEFAULT, StudyConfig
from exposurelab.operators import attributes, catalog, exposure, guardrails, histograms, identity, reports
from exposurelab.plans.study import Study
from exposurelab.sources import buckets, ingest, reconcile, snapshot
from exposurelab.sources.csv_io import export_csv, export_folder, through_csv
from exposurelab.sources.tables import Tables


def _study(spark: SparkSession, base_dir: str, cfg: StudyConfig | None = None, denylist=None) -> Study:
    return Study.load(spark, base_dir, cfg or DEFAULT, denylist=denylist)


# Database extracts.

def eligible_item_history(spark: SparkSession, base_dir: str, cfg: StudyConfig | None = None) -> DataFrame:
    """Eligible items with their attribute-change history since experiment start."""
    return _study(spark, base_dir, cfg).eligible_item_history


def eligible_items(spark: SparkSession, base_dir: str, cfg: StudyConfig | None = None, export_dir: str | None = None) -> DataFrame:
    """One row per eligible item public id with its publication instant, exported as a headed CSV."""
    return export_csv(_study(spark, base_dir, cfg).eligible_items, "eligible_items", export_dir)


def item_contributors(spark: SparkSession, base_dir: str, cfg: StudyConfig | None = None) -> DataFrame:
    """Contributor account public ids of non-spam items published during enrolment."""
    return _study(spark, base_dir, cfg).item_contributors


def submission_counts(spark: SparkSession, base_dir: str, cfg: StudyConfig | None = None) -> DataFrame:
    """Items created around the experiment by year, provider, period and finished state."""
    s = _study(spark, base_dir, cfg)
    return catalog.submission_counts(s.tables.preprint, s.tables.preprint_provider, s.cfg)


def abandonment_funnel(spark: SparkSession, base_dir: str, cfg: StudyConfig | None = None) -> DataFrame:
    """Unfinished items reaching each logged action, per period."""
    s = _study(spark, base_dir, cfg)
    return catalog.abandonment_funnel(s.tables.preprint, s.tables.preprint_log, s.cfg).select("action", "timeframe", "num_pps")


def unfinished_by_attribute(spark: SparkSession, base_dir: str, cfg: StudyConfig | None = None) -> DataFrame:
    """Unfinished items created during the experiment, by declared attribute."""
    s = _study(spark, base_dir, cfg)
    return catalog.unfinished_by_attribute(s.tables.preprint, s.cfg).select("has_coi", "num_pp")


# Event collection.

def observation_windows(spark: SparkSession, base_dir: str, cfg: StudyConfig | None = None) -> DataFrame:
    """Fourteen 24-hour windows per eligible item, anchored at its publication second."""
    s = _study(spark, base_dir, cfg)
    return histograms.observation_windows(s.eligible_items, s.cfg)


def identity_map(spark: SparkSession, base_dir: str, cfg: StudyConfig | None = None, export_dir: str | None = None) -> DataFrame:
    """Distinct (kind, account, visitor id) pairs seen together during the experiment.

    Exported as one headed CSV per kind (folders kind=view and kind=download).
    """
    return export_csv(_study(spark, base_dir, cfg).identity_map, "identity_map", export_dir, partition_by=("kind",)).select("kind", "user_id", "visitor_id")


def _histogram(spark, base_dir, cfg, population, unit, export_dir=None, name=None):
    df = _study(spark, base_dir, cfg).histogram(population, unit)
    return export_csv(df, name, export_dir) if name else df


def visitor_activity_per_hour(spark: SparkSession, base_dir: str, cfg: StudyConfig | None = None, export_dir: str | None = None) -> DataFrame:
    """Event counts per item, visitor id, arm, kind and clock hour inside the item's window."""
    return _histogram(spark, base_dir, cfg, histograms.VISITOR, "hour", export_dir, "visitor_activity_per_hour")


def visitor_activity_per_minute(spark: SparkSession, base_dir: str, cfg: StudyConfig | None = None, export_dir: str | None = None) -> DataFrame:
    """Event counts per item, visitor id, arm, kind and clock minute inside the item's window."""
    return _histogram(spark, base_dir, cfg, histograms.VISITOR, "minute", export_dir, "visitor_activity_per_minute")


def visitor_activity_per_second(spark: SparkSession, base_dir: str, cfg: StudyConfig | None = None, export_dir: str | None = None) -> DataFrame:
    """Event counts per item, visitor id, arm, kind and clock second inside the item's window."""
    return _histogram(spark, base_dir, cfg, histograms.VISITOR, "second", export_dir, "visitor_activity_per_second")


def account_activity_per_hour(spark: SparkSession, base_dir: str, cfg: StudyConfig | None = None) -> DataFrame:
    """Hourly counts of events that carry an account but no visitor id."""
    return _histogram(spark, base_dir, cfg, histograms.ACCOUNT, "hour")


def account_activity_per_second(spark: SparkSession, base_dir: str, cfg: StudyConfig | None = None) -> DataFrame:
    """Per-second counts of events that carry an account but no visitor id."""
    return _histogram(spark, base_dir, cfg, histograms.ACCOUNT, "second")


def item_downloads_per_hour(spark: SparkSession, base_dir: str, cfg: StudyConfig | None = None) -> DataFrame:
    """All downloads per item and clock hour inside the item's window."""
    return _histogram(spark, base_dir, cfg, histograms.ALL_DOWNLOADS, "hour")


def item_downloads_per_minute(spark: SparkSession, base_dir: str, cfg: StudyConfig | None = None) -> DataFrame:
    """All downloads per item and clock minute inside the item's window."""
    return _histogram(spark, base_dir, cfg, histograms.ALL_DOWNLOADS, "minute")


def item_downloads_per_second(spark: SparkSession, base_dir: str, cfg: StudyConfig | None = None) -> DataFrame:
    """All downloads per item and clock second inside the item's window."""
    return _histogram(spark, base_dir, cfg, histograms.ALL_DOWNLOADS, "second")


def dense_download_histogram(spark: SparkSession, base_dir: str, cfg: StudyConfig | None = None) -> DataFrame:
    """Hourly downloads per item, zero-filled between its first and last non-empty hour."""
    return histograms.dense_download_histogram(_study(spark, base_dir, cfg).windowed_events)


def top_visitors_per_item(spark: SparkSession, base_dir: str, cfg: StudyConfig | None = None, n: int = 5000) -> DataFrame:
    """The n most active visitor ids per item and kind inside the item's window."""
    return histograms.top_visitors(_study(spark, base_dir, cfg).windowed_events, n=n)


def active_windows(spark: SparkSession, base_dir: str, cfg: StudyConfig | None = None) -> DataFrame:
    """Hours holding some visitor's first touch of an item, as drill-down windows."""
    return histograms.active_windows(_study(spark, base_dir, cfg).windowed_touches, "hour")


def drilldown_windows(spark: SparkSession, base_dir: str, cfg: StudyConfig | None = None) -> DataFrame:
    """Hours and minutes that a finer search must read to find accounts' first touches, visitors' first views and all downloads."""
    return histograms.drilldown_windows(_study(spark, base_dir, cfg).windowed_touches)


def exposure_drilldown_consistency(spark: SparkSession, base_dir: str, cfg: StudyConfig | None = None) -> DataFrame:
    """Whether first touches found through the drill-down windows equal the direct minimum, per item and kind."""
    touches = _study(spark, base_dir, cfg).windowed_touches
    return histograms.drilldown_consistency(touches, histograms.active_windows(touches, "hour"))


def item_window_totals(spark: SparkSession, base_dir: str, cfg: StudyConfig | None = None) -> DataFrame:
    """Views, downloads and distinct visitor ids per eligible item inside its window."""
    s = _study(spark, base_dir, cfg)
    return histograms.item_window_totals(s.eligible_items, s.windowed_events)


# Exposures.

def first_touch(spark: SparkSession, base_dir: str, cfg: StudyConfig | None = None) -> DataFrame:
    """Earliest second per item, participant, arm and kind after stitching."""
    return _study(spark, base_dir, cfg).first_touch()


def first_touch_shared_identity(spark: SparkSession, base_dir: str, cfg: StudyConfig | None = None) -> DataFrame:
    """First touches stitched with one identity map shared by views and downloads."""
    return _study(spark, base_dir, cfg).first_touch(shared=True)


def retained_exposures(spark: SparkSession, base_dir: str, cfg: StudyConfig | None = None, denylist=None) -> DataFrame:
    """First view and download per item, participant and arm after exclusions, earliest arm kept."""
    return _study(spark, base_dir, cfg, denylist).retained_exposures


def exclusion_flow(spark: SparkSession, base_dir: str, cfg: StudyConfig | None = None, denylist=None) -> DataFrame:
    """Exposures, participants and items left after each exclusion, from first touches to the model input."""
    s = _study(spark, base_dir, cfg, denylist)
    return exposure.exclusion_flow(s.view_download_pairs, s.item_contributors, s.cfg.denylist, s.attribute_at_horizon)


def late_change_impact(spark: SparkSession, base_dir: str, cfg: StudyConfig | None = None, denylist=None) -> DataFrame:
    """Exposures before a late declaration change, and those labelled with a value not in force at the view, per item."""
    s = _study(spark, base_dir, cfg, denylist)
    t = s.tables
    at_view = attributes.attribute_at_view(s.exposures, t.guid_registry, t.preprint, attributes.coi_change_log(t.preprint_log), s.cfg)
    return exposure.late_change_impact(s.eligible_item_history, s.exposures, at_view, s.cfg)


def multi_arm_audit(spark: SparkSession, base_dir: str, cfg: StudyConfig | None = None, denylist=None) -> DataFrame:
    """Item and participant pairs seen in more than one arm after exclusions."""
    s = _study(spark, base_dir, cfg, denylist)
    return exposure.multi_arm_audit(s.view_download_pairs, s.item_contributors, s.cfg.denylist)


def contributor_self_views(spark: SparkSession, base_dir: str, cfg: StudyConfig | None = None) -> DataFrame:
    """Exposure candidates removed because the participant authored the item."""
    s = _study(spark, base_dir, cfg)
    return exposure.contributor_self_views(exposure.apply_order_rule(s.view_download_pairs), s.item_contributors)


def attribute_at_horizon(spark: SparkSession, base_dir: str, cfg: StudyConfig | None = None) -> DataFrame:
    """Each eligible item's declared attribute as of publication plus the horizon."""
    return _study(spark, base_dir, cfg).attribute_at_horizon


def attribute_change_audit(spark: SparkSession, base_dir: str, cfg: StudyConfig | None = None) -> DataFrame:
    """Declaration changes per item before enrolment end, by phase."""
    s = _study(spark, base_dir, cfg)
    return exposure.attribute_change_audit(s.eligible_item_history, s.cfg)


def items_changed_in_both_phases(spark: SparkSession, base_dir: str, cfg: StudyConfig | None = None) -> DataFrame:
    """Items whose last declaration change falls in more than one phase."""
    s = _study(spark, base_dir, cfg)
    return exposure.items_changed_in_both_phases(s.eligible_item_history, s.cfg)


def exposure_table(spark: SparkSession, base_dir: str, cfg: StudyConfig | None = None, denylist=None, export_dir: str | None = None) -> DataFrame:
    """The flagship exposure table: exposures, item attributes and running download totals.

    Also written as a headed CSV (NULL as NA), the hand-off file that analysts load. The result holds
    the values as computed, a text equal to NA included.
    """
    return through_csv(_study(spark, base_dir, cfg, denylist).exposures, "exposure_table", export_dir)


def prior_downloads_strict(spark: SparkSession, base_dir: str, cfg: StudyConfig | None = None, denylist=None) -> DataFrame:
    """Each exposure's item download total counting only downloads strictly before the view second."""
    s = _study(spark, base_dir, cfg, denylist)
    return s.exposure_table(strict=True).select(
        "guid", "participant_id", "coi_shown", F.col("cum_downloads").alias("cum_downloads_before")
    )


def exposures_per_participant(spark: SparkSession, base_dir: str, cfg: StudyConfig | None = None, denylist=None) -> DataFrame:
    """Distribution of participants by number of exposure rows."""
    return exposure.exposures_per_participant(_study(spark, base_dir, cfg, denylist).exposures)


def model_frame(spark: SparkSession, base_dir: str, cfg: StudyConfig | None = None, denylist=None) -> DataFrame:
    """Single-viewer exposures with published flag and centred download total."""
    return _study(spark, base_dir, cfg, denylist).model_frame


# Guardrails.

def abandonment_shift(spark: SparkSession, base_dir: str, cfg: StudyConfig | None = None) -> DataFrame:
    """Per provider, change in the unfinished share and count from before to during the experiment."""
    s = _study(spark, base_dir, cfg)
    counts = catalog.submission_counts_year(s.tables.preprint, s.tables.preprint_provider, s.cfg)
    return guardrails.abandonment_shift(counts, s.cfg.year)


def abandonment_shift_history(spark: SparkSession, base_dir: str, cfg: StudyConfig | None = None) -> DataFrame:
    """Each provider's change in unfinished submissions next to the changes around all earlier weeks."""
    s = _study(spark, base_dir, cfg)
    return guardrails.abandonment_shift_history(s.tables.preprint, s.tables.preprint_provider, s.cfg)


def year_over_year_shift(spark: SparkSession, base_dir: str, cfg: StudyConfig | None = None, export_dir: str | None = None) -> DataFrame:
    """Per provider, during-minus-before submissions in the study year and a year earlier (CSV export)."""
    s = _study(spark, base_dir, cfg)
    counts = catalog.submission_counts(s.tables.preprint, s.tables.preprint_provider, s.cfg)
    return export_csv(guardrails.year_over_year_shift(counts, s.cfg.year), "year_over_year_shift", export_dir)


# Reports on the exposure table.

def provider_arm_conversion(spark: SparkSession, base_dir: str, cfg: StudyConfig | None = None, denylist=None) -> DataFrame:
    """Exposures, downloads and conversion rate per provider and arm."""
    return reports.provider_arm_conversion(_study(spark, base_dir, cfg, denylist).exposures)


def conversion_by_days_since_publication(spark: SparkSession, base_dir: str, cfg: StudyConfig | None = None, denylist=None) -> DataFrame:
    """Exposures and downloads by arm and whole days from publication to first view."""
    return reports.conversion_by_days_since_publication(_study(spark, base_dir, cfg, denylist).exposures)


def time_to_download(spark: SparkSession, base_dir: str, cfg: StudyConfig | None = None, denylist=None) -> DataFrame:
    """Seconds from first view to first download for converted exposures."""
    return reports.time_to_download(_study(spark, base_dir, cfg, denylist).exposures)


def shareable_exposures(
    spark: SparkSession, base_dir: str, cfg: StudyConfig | None = None, denylist=None, secret: str | None = None, export_dir: str | None = None
) -> DataFrame:
    """Exposures for open release, also written as a headed CSV; without a `secret` one is drawn and thrown away."""
    rows = reports.shareable_exposures(_study(spark, base_dir, cfg, denylist).exposures, secret or secrets.token_hex(32))
    return export_csv(rows, "shareable_exposures", export_dir)


def arm_balance(spark: SparkSession, base_dir: str, cfg: StudyConfig | None = None, denylist=None) -> DataFrame:
    """Participants per arm, shares and a chi-square statistic against an even split."""
    return reports.arm_balance(_study(spark, base_dir, cfg, denylist).exposures)


def approx_time_to_download_quantiles(spark: SparkSession, base_dir: str, cfg: StudyConfig | None = None, denylist=None) -> DataFrame:
    """Approximate median and 90th percentile of seconds to download, per arm."""
    times = reports.time_to_download(_study(spark, base_dir, cfg, denylist).exposures)
    return reports.approx_time_to_download_quantiles(times)


def approx_unique_visitors_per_item(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct visitor ids per item and UTC day over the whole log."""
    return reports.approx_unique_visitors(Tables(spark, base_dir).metric_events)


def participant_item_sequences(spark: SparkSession, base_dir: str, cfg: StudyConfig | None = None) -> DataFrame:
    """Items each participant viewed, in order of first view."""
    return reports.participant_item_sequences(_study(spark, base_dir, cfg).first_touch())


def enriched_events(spark: SparkSession, base_dir: str, cfg: StudyConfig | None = None) -> DataFrame:
    """Each event with its item's internal id, provider and publication instant."""
    t = Tables(spark, base_dir)
    return reports.enriched_events(t.metric_events, t.preprint, t.guid_registry, t.preprint_provider, cfg or DEFAULT)


def event_quality_report(spark: SparkSession, base_dir: str, cfg: StudyConfig | None = None) -> DataFrame:
    """Daily counts of dirty event rows by reason."""
    t = Tables(spark, base_dir)
    return reports.event_quality_report(t.metric_events, t.guid_registry, cfg or DEFAULT)


# Attribute history.

def coi_change_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed log of declaration changes with the new value as a boolean."""
    return attributes.coi_change_log(Tables(spark, base_dir).preprint_log)


def item_attribute_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validity intervals of each item's declared value."""
    return attributes.item_attribute_history(attributes.coi_change_log(Tables(spark, base_dir).preprint_log))


def attribute_at_view(spark: SparkSession, base_dir: str, cfg: StudyConfig | None = None, denylist=None) -> DataFrame:
    """The declared value in force at each exposure's first view."""
    s = _study(spark, base_dir, cfg, denylist)
    t = s.tables
    return attributes.attribute_at_view(
        s.exposures, t.guid_registry, t.preprint, attributes.coi_change_log(t.preprint_log), s.cfg
    )


# Identity.

def identity_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visitor ids and accounts grouped into people through any chain of shared events."""
    return identity.identity_components(Tables(spark, base_dir).metric_events)


# Archived replies.

def flatten_bucket_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archived nested replies as one row per leaf bucket (unusable replies excluded)."""
    return buckets.flatten_bucket_responses(Tables(spark, base_dir).bucket_responses)


def quarantine_bucket_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archived replies that cannot be flattened, with the reason."""
    return buckets.quarantine_bucket_errors(Tables(spark, base_dir).bucket_responses)


def bucket_response_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archived time-bucket counts next to counts recomputed from the raw log."""
    t = Tables(spark, base_dir)
    return reconcile.bucket_response_reconciliation(t.bucket_responses, t.metric_events)


# Loading.

def ingest_metric_events(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Validate and deduplicate the raw log into the clean event table (day partitions).

    Invalid rows go to a quarantine table beside it. Returns the clean table as written.
    """
    path = table_dir or export_folder(spark, "clean_events")
    ingest.write_clean_table(Tables(spark, base_dir).metric_events, path, quarantine_path=path + "_quarantine")
    return ingest.read_clean_table(spark, path)


def incremental_event_ingest(spark: SparkSession, base_dir: str, table_dir: str | None = None, batch_rows: int = 5_000_000) -> DataFrame:
    """Load the raw log in arrival-order batches, merging each on event_id, resumable by batch.

    Committed batches are skipped on a rerun; replayed rows add nothing.
    """
    import os

    path = table_dir or export_folder(spark, "clean_events_incremental")
    for batch_id, batch in ingest.arrival_batches(spark, os.path.join(base_dir, "metric_events.parquet"), batch_rows):
        ingest.merge_batch(spark, batch, path, batch_id=batch_id, quarantine_path=path + "_quarantine")
    return ingest.read_clean_table(spark, path)


def application_snapshot(spark: SparkSession, base_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Copy the application tables into the lake and summarise the copy per table."""
    _, summary = snapshot.take_snapshot(spark, base_dir, lake_dir or export_folder(spark, "lake"))
    return summary


# Models.

def _design(spark: SparkSession, base_dir: str, cfg: StudyConfig | None, denylist) -> DataFrame:
    from exposurelab.models.design import design_matrix as build

    return build(_study(spark, base_dir, cfg, denylist).model_frame)


def design_matrix(spark: SparkSession, base_dir: str, cfg: StudyConfig | None = None, denylist=None) -> DataFrame:
    """Numeric model inputs per single-viewer exposure with explicit baselines."""
    return _design(spark, base_dir, cfg, denylist)


def arm_attribute_cells(spark: SparkSession, base_dir: str, cfg: StudyConfig | None = None, denylist=None) -> DataFrame:
    """Downloads and exposures per arm and attribute cell of the single-viewer frame."""
    from exposurelab.models.design import arm_attribute_cells as cells

    return cells(_design(spark, base_dir, cfg, denylist))


def blind_model_frame(spark: SparkSession, base_dir: str, cfg: StudyConfig | None = None, denylist=None, seed: int = 20200421) -> DataFrame:
    """The model frame with arm and attribute labels randomly permuted, for blinded model building."""
    from exposurelab.models.design import blind_model_frame as blind

    return blind(_study(spark, base_dir, cfg, denylist).model_frame, seed=seed)


def _frozen_design(spark, base_dir, cfg, denylist) -> DataFrame:
    """The design matrix written once to the checkpoint folder, so iterative fits re-read a
    table instead of recomputing the whole pipeline (and survive a lost executor)."""
    from exposurelab.session import checkpoint_dir

    checkpoint_dir(spark)
    return _design(spark, base_dir, cfg, denylist).checkpoint(eager=True)


def logistic_fit(spark: SparkSession, base_dir: str, cfg: StudyConfig | None = None, denylist=None) -> DataFrame:
    """Fixed-effects logistic regression of download on the study's fixed terms (maximum likelihood)."""
    from exposurelab.models.glm import fit_logistic

    return fit_logistic(_frozen_design(spark, base_dir, cfg, denylist)).to_frame(spark)


def logistic_fit_with_priors(spark: SparkSession, base_dir: str, cfg: StudyConfig | None = None, denylist=None) -> DataFrame:
    """The same regression with the study's weakly informative priors, at the posterior mode."""
    from exposurelab.models.glm import STUDY_PRIORS, fit_logistic

    return fit_logistic(_frozen_design(spark, base_dir, cfg, denylist), priors=STUDY_PRIORS).to_frame(spark)


def adjusted_predictions(spark: SparkSession, base_dir: str, cfg: StudyConfig | None = None, denylist=None) -> DataFrame:
    """Predicted download probability with 95% interval per arm x attribute cell."""
    from exposurelab.models.glm import adjusted_predictions as predict
    from exposurelab.models.glm import fit_logistic

    design = _frozen_design(spark, base_dir, cfg, denylist)
    fit = fit_logistic(design)
    mean = design.agg(F.avg("download_scaled_mean")).first()[0] or 0.0
    return predict(fit, {"download_scaled_mean": float(mean), "pp_published": 0.0}, spark)


# Streaming maintenance.

def _stream(spark: SparkSession, base_dir: str, root: str | None, cfg: StudyConfig | None, publish: bool = False):
    from exposurelab.streaming.pipeline import StudyStream

    stream = StudyStream(spark, base_dir, root or export_folder(spark, "stream"), cfg or DEFAULT, publish_exposures=publish)
    stream.run(base_dir, file_glob="metric_events*.parquet")
    return stream


def streaming_event_dedup(spark: SparkSession, base_dir: str, root: str | None = None, cfg: StudyConfig | None = None) -> DataFrame:
    """Stream the raw log into the clean event table (exactly once per event id)."""
    return _stream(spark, base_dir, root, cfg).clean_events()


def streaming_item_activity(spark: SparkSession, base_dir: str, root: str | None = None, cfg: StudyConfig | None = None) -> DataFrame:
    """Hourly view and download counts per item, maintained from the stream, late rows included."""
    return _stream(spark, base_dir, root, cfg).item_activity()


def streaming_first_touch(spark: SparkSession, base_dir: str, root: str | None = None, cfg: StudyConfig | None = None) -> DataFrame:
    """First touches maintained from the stream; a late earlier event replaces the first."""
    return _stream(spark, base_dir, root, cfg).first_touch()


def streaming_exposure_table(spark: SparkSession, base_dir: str, root: str | None = None, cfg: StudyConfig | None = None) -> DataFrame:
    """The exposure table kept current while events stream in, upserted after every batch."""
    return _stream(spark, base_dir, root, cfg, publish=True).written_exposures()


def study_run(spark: SparkSession, base_dir: str, out_dir: str | None = None, cfg: StudyConfig | None = None, denylist=None) -> DataFrame:
    """Run the whole study, writing every stage; resumes after a stop. Returns the model frame."""
    from exposurelab.plans.study_run import StudyRun

    cfg = cfg or DEFAULT
    if denylist is not None:
        cfg = cfg.with_denylist(denylist)
    return StudyRun(spark, base_dir, out_dir or export_folder(spark, "study_run"), cfg).run()
