"""Extracts from the application database: eligible items, their attribute history,
contributors, and the submission counts behind the guardrail reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exposurelab.config import StudyConfig
from exposurelab.functions.parse import json_value
from exposurelab.functions.time import lit_ts

COI_ACTION = "has_coi_updated"


def public_ids(registry: DataFrame, content_type: int, id_col: str, key_col: str) -> DataFrame:
    """Registry rows of one object type as (key_col, id_col): internal id → public id."""
    return registry.where(F.col("content_type_id") == content_type).select(
        F.col("object_id").alias(key_col), F.col("_id").alias(id_col)
    )


def provider_codes(provider: DataFrame) -> DataFrame:
    """(provider_id, pp_provider) lookup; a small dimension."""
    return provider.select(F.col("id").alias("provider_id"), F.col("_id").alias("pp_provider"))


def in_study_provider(cfg: StudyConfig) -> F.Column:
    """Provider known and not the excluded one (a NULL provider fails the test, as in SQL)."""
    return F.col("provider_id").isNotNull() & (F.col("provider_id") != cfg.excluded_provider)


def published_in_enrolment(cfg: StudyConfig) -> F.Column:
    return F.col("date_published").between(lit_ts(cfg.experiment_start), lit_ts(cfg.enrolment_end))


def not_spam(cfg: StudyConfig) -> F.Column:
    return F.col("spam_status").isNull() | (F.col("spam_status") != cfg.spam_code)


def eligible_preprints(preprint: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Items enrolled in the study: published during enrolment, public, not spam, attribute set."""
    return preprint.where(
        published_in_enrolment(cfg)
        & in_study_provider(cfg)
        & not_spam(cfg)
        & F.col("has_coi").isNotNull()
        & F.col("ever_public").eqNullSafe(True)
        & F.col("is_published").eqNullSafe(True)
    )


def coi_history_rows(log: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Attribute-change log rows since experiment start, kept only for items with two or more.

    The count is taken per item with a window, so the log is shuffled once by item.
    """
    rows = log.where((F.col("action") == COI_ACTION) & (F.col("created") >= lit_ts(cfg.experiment_start))).select(
        "preprint_id",
        F.col("created").alias("log_date"),
        F.col("action").alias("log_action"),
        json_value(F.col("params")).alias("log_value"),
    )
    n = F.count(F.lit(1)).over(Window.partitionBy("preprint_id"))
    return rows.withColumn("_n", n).where(F.col("_n") >= 2).drop("_n")


def eligible_item_history(preprint: DataFrame, log: DataFrame, registry: DataFrame, provider: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Eligible items with their attribute-change history since experiment start.

    One row per history row for items with at least two; otherwise one row with NULL log columns.
    """
    items = eligible_preprints(preprint, cfg)
    guids = public_ids(registry, cfg.item_type, "guid", "id")
    hist = coi_history_rows(log, cfg).withColumnRenamed("preprint_id", "id")
    out = (
        items.join(guids, "id", "left")
        .join(provider_codes(provider), "provider_id", "left")
        .join(hist, "id", "left")
    )
    return out.select(
        "guid",
        "pp_provider",
        F.col("id").alias("pp_num"),
        "machine_state",
        "date_withdrawn",
        "date_published",
        "modified",
        "log_date",
        "log_action",
        "log_value",
        "has_coi",
        "article_doi",
    )


def eligible_items(preprint: DataFrame, registry: DataFrame, cfg: StudyConfig) -> DataFrame:
    """One row per eligible item public id with its publication instant.

    Item public ids are unique, so no deduplication shuffle is needed after the lookup; items
    without a public id are left out.
    """
    items = eligible_preprints(preprint, cfg).select("id", "date_published")
    guids = public_ids(registry, cfg.item_type, "guid", "id")
    return items.join(guids, "id", "inner").select("guid", "date_published")


def item_contributors(preprint: DataFrame, contributor: DataFrame, registry: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Contributor account public ids of non-spam items published during enrolment.

    An item with no contributor rows keeps one row with a NULL account.
    """
    items = preprint.where(published_in_enrolment(cfg) & not_spam(cfg) & in_study_provider(cfg)).select("id")
    item_guid = public_ids(registry, cfg.item_type, "preprint_guid", "id")
    accounts = public_ids(registry, cfg.account_type, "user_guid", "user_id")
    authors = contributor.select(F.col("preprint_id").alias("id"), "user_id").join(accounts, "user_id", "left")
    return (
        items.join(item_guid, "id", "left")
        .join(authors, "id", "left")
        .select("preprint_guid", "user_guid")
    )


def _timeframe(cfg: StudyConfig) -> F.Column:
    return F.when(F.col("created") < lit_ts(cfg.experiment_start), F.lit("pre_exp")).otherwise(F.lit("during_exp"))


def _created_in_study(cfg: StudyConfig) -> F.Column:
    return F.col("created").between(lit_ts(cfg.baseline_start), lit_ts(cfg.experiment_end))


def submission_counts_year(preprint: DataFrame, provider: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Items created around one study calendar, by provider code, period and finished state."""
    finished = F.when(F.col("machine_state").eqNullSafe("initial"), F.lit("not_finished")).otherwise(F.lit("finished"))
    items = preprint.where(_created_in_study(cfg) & in_study_provider(cfg)).select(
        "provider_id", _timeframe(cfg).alias("timeframe"), finished.alias("pp_submit_finished")
    )
    return (
        items.join(provider_codes(provider), "provider_id", "left")
        .groupBy(F.col("pp_provider").alias("provider"), "timeframe", "pp_submit_finished")
        .agg(F.count(F.lit(1)).alias("num_pps"))
        .withColumn("year", F.lit(cfg.year))
        .select("year", "provider", "timeframe", "pp_submit_finished", "num_pps")
    )


def submission_counts(preprint: DataFrame, provider: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Submission counts for the study year and the same calendar one year earlier.

    Both years come from one scan: each item is tagged with the calendar it falls in.
    """
    return submission_counts_year(preprint, provider, cfg).unionByName(
        submission_counts_year(preprint, provider, cfg.year_earlier())
    )


def abandonment_funnel(preprint: DataFrame, log: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Unfinished items created around the experiment, counted once per logged action and period.

    Items with no log row since baseline start count once under a NULL action.
    """
    items = preprint.where(
        _created_in_study(cfg) & in_study_provider(cfg) & (F.col("machine_state") == "initial")
    ).select("id", _timeframe(cfg).alias("timeframe"))
    actions = log.where(F.col("created") >= lit_ts(cfg.baseline_start)).select(F.col("preprint_id").alias("id"), "action")
    # Join first, then deduplicate (item, action): the join output is already partitioned by item,
    # so the deduplication needs no second shuffle of the log.
    return (
        items.join(actions, "id", "left")
        .dropDuplicates(["id", "action"])
        .groupBy("action", "timeframe")
        .agg(F.count(F.lit(1)).alias("num_pps"))
    )


def unfinished_by_attribute(preprint: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Unfinished items created during the experiment, by declared attribute (NULL a group)."""
    return (
        preprint.where(
            F.col("created").between(lit_ts(cfg.experiment_start), lit_ts(cfg.experiment_end))
            & in_study_provider(cfg)
            & (F.col("machine_state") == "initial")
        )
        .groupBy("has_coi")
        .agg(F.count(F.lit(1)).alias("num_pp"))
    )
