"""From first touches to the exposure table: ordering rule, exclusions, earliest arm,
the item attribute at the horizon and the item's running download total."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exposurelab.config import StudyConfig
from exposurelab.functions.parse import to_boolean
from exposurelab.functions.time import lit_ts, plus_days, whole_second

EXPOSURE_COLUMNS = ("guid", "participant_id", "coi_shown", "earliest_view", "earliest_download", "download_after_view", "download")
HISTORY_COLUMNS = (
    "guid", "pp_provider", "pp_num", "machine_state", "date_withdrawn", "date_published", "modified",
    "log_date", "log_action", "log_value", "has_coi", "article_doi",
)
ITEM_COLUMNS = (
    "pp_provider", "machine_state", "date_withdrawn", "date_published", "modified", "log_date", "article_doi",
    "max_log_date", "statement_changed", "has_coi", "last_change",
)


def apply_order_rule(pairs: DataFrame) -> DataFrame:
    """Keep rows with a view whose download, if any, is not before it (same second counts as after).

    download_after_view is NULL without a download and true otherwise; download is its 0/1 form.
    """
    kept = pairs.where(
        F.col("earliest_view").isNotNull()
        & (F.col("earliest_download").isNull() | (F.col("earliest_download") >= F.col("earliest_view")))
    )
    after = F.when(F.col("earliest_download").isNotNull(), F.lit(True))
    return kept.select(
        "guid", "participant_id", "coi_shown", "earliest_view", "earliest_download",
        after.alias("download_after_view"),
        F.when(after, F.lit(1)).otherwise(F.lit(0)).cast("int").alias("download"),
    )


def contributor_pairs(contributors: DataFrame) -> DataFrame:
    """(guid, participant_id) pairs of item authors; ids that are NULL cannot match anyone."""
    return (
        contributors.where(F.col("preprint_guid").isNotNull() & F.col("user_guid").isNotNull())
        .select(F.col("preprint_guid").alias("guid"), F.col("user_guid").alias("participant_id"))
        .distinct()
    )


def drop_contributors(rows: DataFrame, contributors: DataFrame) -> DataFrame:
    return rows.join(contributor_pairs(contributors), ["guid", "participant_id"], "left_anti")


def contributor_self_views(rows: DataFrame, contributors: DataFrame) -> DataFrame:
    """Rows whose participant authored the item viewed (each once, however often listed)."""
    return rows.join(contributor_pairs(contributors), ["guid", "participant_id"], "left_semi")


def drop_denylisted(rows: DataFrame, denylist) -> DataFrame:
    rows = rows.where(F.col("participant_id").isNotNull())
    if denylist:
        rows = rows.where(~F.col("participant_id").isin(*denylist))
    return rows


def before_arm_choice(pairs: DataFrame, contributors: DataFrame, denylist) -> DataFrame:
    """Exposure candidates after the order rule and both exclusions, one row per arm."""
    return drop_denylisted(drop_contributors(apply_order_rule(pairs), contributors), denylist)


def keep_earliest_arm(rows: DataFrame) -> DataFrame:
    """Per (guid, participant_id), every row at the earliest view; arms tied in one second both stay."""
    first = F.min("earliest_view").over(Window.partitionBy("guid", "participant_id"))
    return rows.withColumn("_first", first).where(F.col("earliest_view") == F.col("_first")).select(*EXPOSURE_COLUMNS)


def retained_exposures(pairs: DataFrame, contributors: DataFrame, denylist) -> DataFrame:
    return keep_earliest_arm(before_arm_choice(pairs, contributors, denylist))


STAGES = (
    "touched", "viewed_first", "not_contributor", "not_denied", "earliest_arm", "with_attributes", "single_viewers", "model_input",
)


def exclusion_flow(pairs: DataFrame, contributors: DataFrame, denylist, horizon: DataFrame) -> DataFrame:
    """Exposures, participants and items left after each exclusion, from first touches to the model input.

    Every row of `pairs` (one per item, participant and arm) is tagged with the last stage that it
    reaches, so the event pipeline runs once; counts of all stages come from the tags. Always one
    row per stage of STAGES, with zeros where nothing is left.
    """
    key = ["guid", "participant_id"]
    authors = contributor_pairs(contributors).withColumn("author", F.lit(True))
    attributes = horizon.select("guid", F.lit(True).alias("listed"), "has_coi")
    denied = F.col("participant_id").isNull() | (F.col("participant_id").isin(*denylist) if denylist else F.lit(False))
    in_order = F.col("earliest_view").isNotNull() & (F.col("earliest_download").isNull() | (F.col("earliest_download") >= F.col("earliest_view")))
    # Each test only counts for rows that pass all before it.
    rows = pairs.join(authors, key, "left").select(*key, "coi_shown", "earliest_view", F.coalesce(
        F.when(~in_order, 1).when(F.col("author"), 2).when(denied, 3), F.lit(4)
    ).alias("stage"))
    first = F.min(F.when(F.col("stage") == 4, F.col("earliest_view"))).over(Window.partitionBy(*key))
    rows = rows.withColumn("stage", F.when((F.col("stage") == 4) & (F.col("earliest_view") == first), 5).otherwise(F.col("stage")))
    rows = rows.join(attributes, "guid", "left")
    rows = rows.withColumn("stage", F.when((F.col("stage") == 5) & F.col("listed"), 6).otherwise(F.col("stage")))
    exposures = F.count(F.when(F.col("stage") == 6, 1)).over(Window.partitionBy("participant_id"))
    labelled = F.col("coi_shown").isNotNull() & F.col("has_coi").isNotNull()
    last = F.when((F.col("stage") == 6) & (exposures == 1), F.when(labelled, 8).otherwise(7)).otherwise(F.col("stage"))
    tagged = rows.select(*key, last.alias("stage"))
    # An item or participant is left at every stage up to the furthest that one of its rows reaches.
    spread = tagged.groupBy("stage").agg(F.count(F.lit(1)).alias("exposures"))
    furthest = lambda column, name: (
        tagged.where(F.col(column).isNotNull()).groupBy(column).agg(F.max("stage").alias("stage")).groupBy("stage").agg(F.count(F.lit(1)).alias(name))
    )
    reached = spread.unionByName(furthest("participant_id", "participants"), True).unionByName(furthest("guid", "items"), True)
    steps = pairs.sparkSession.createDataFrame(list(enumerate(STAGES, 1)), "step int, stage string")
    # At most three short rows per stage are left here.
    left = steps.join(F.broadcast(reached.withColumnRenamed("stage", "reached")), F.col("reached") >= F.col("step"), "left")
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name)
    return left.groupBy("step", "stage").agg(total("exposures"), total("participants"), total("items"))


def late_change_impact(history: DataFrame, exposures: DataFrame, at_view: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Per item whose declaration changed after publication and within the horizon: exposures that came before it or are mislabelled.

    `exposures` carry the label at the horizon, `at_view` the one in force at each view. An exposure
    is mislabelled where the two differ, NULL differing from both values.
    """
    late = (F.col("log_date") > F.col("date_published")) & (F.col("log_date") <= plus_days(F.col("date_published"), cfg.horizon_days))
    changed = history.where(F.col("guid").isNotNull() & late).groupBy("guid").agg(F.min("log_date").alias("first_change"))
    seen = at_view.select("guid", "participant_id", F.col("coi_shown").alias("arm"), "has_coi_at_view")
    rows = exposures.select("guid", "participant_id", "coi_shown", "earliest_view", "has_coi").join(changed, "guid")
    matched = rows.join(seen, ["guid", "participant_id"]).where(F.col("coi_shown").eqNullSafe(F.col("arm")))
    counts = matched.groupBy("guid").agg(
        F.count(F.lit(1)).alias("exposures"),
        F.count(F.when(F.col("earliest_view") < F.col("first_change"), 1)).alias("before_change"),
        F.count(F.when(~F.col("has_coi").eqNullSafe(F.col("has_coi_at_view")), 1)).alias("mislabelled"),
    )
    zero = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return changed.join(counts, "guid", "left").select("guid", "first_change", zero("exposures"), zero("before_change"), zero("mislabelled"))


def multi_arm_audit(pairs: DataFrame, contributors: DataFrame, denylist) -> DataFrame:
    """(guid, participant_id) seen in more than one arm after exclusions, with the arm count."""
    return (
        before_arm_choice(pairs, contributors, denylist)
        .groupBy("guid", "participant_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def _phase(date_col: str = "log_date") -> F.Column:
    return F.when(F.col(date_col).isNull(), F.lit(None).cast("string")).when(
        F.col(date_col) <= F.col("date_published"), F.lit("before_pub")
    ).otherwise(F.lit("after_pub"))


def attribute_at_horizon(history: DataFrame, cfg: StudyConfig) -> DataFrame:
    """One row per item: its declared attribute as of publication + horizon.

    The latest log row at or before the horizon wins (ties: true, then false, then NULL); an item
    without log rows keeps its current value; an item whose log rows all fall after the horizon
    has no row.
    """
    max_log_date = plus_days(F.col("date_published"), cfg.horizon_days)
    rows = (
        history.where(F.col("guid").isNotNull())
        .withColumn("max_log_date", max_log_date)
        .where(F.col("log_date").isNull() | (F.col("log_date") <= F.col("max_log_date")))
        .withColumn("statement_changed", _phase())
        .withColumn("has_coi", F.when(F.col("log_date").isNull(), F.col("has_coi")).otherwise(to_boolean(F.col("log_value"))))
        .withColumn("last_change", F.col("log_date"))
    )
    order = Window.partitionBy("guid").orderBy(F.col("log_date").desc_nulls_last(), F.col("has_coi").desc_nulls_last())
    return rows.withColumn("_r", F.row_number().over(order)).where(F.col("_r") == 1).select("guid", *ITEM_COLUMNS)


def _audit_rows(history: DataFrame, cfg: StudyConfig) -> DataFrame:
    """History rows of items with several rows, before enrolment end (whole seconds), deduplicated."""
    n = F.count(F.lit(1)).over(Window.partitionBy("guid"))
    cutoff = lit_ts(whole_second(cfg.enrolment_end))
    return (
        history.withColumn("_n", n)
        .where(F.col("_n") > 1)
        .drop("_n")
        .where(F.col("log_date").isNull() | (F.col("log_date") < cutoff))
        .withColumn("statement_changed", _phase())
        .distinct()
    )


def attribute_change_audit(history: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Declaration changes per item and phase (at or before publication, or after it)."""
    return _audit_rows(history, cfg).groupBy("guid", "statement_changed").agg(F.count(F.lit(1)).alias("n"))


def items_changed_in_both_phases(history: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Last-in-phase change rows of items whose last changes fall in more than one phase."""
    rows = _audit_rows(history, cfg).where(F.col("log_date").isNotNull())
    last = F.max("log_date").over(Window.partitionBy("guid", "statement_changed"))
    kept = rows.withColumn("_last", last).where(F.col("log_date") == F.col("_last"))
    kept = kept.withColumn("_k", F.count(F.lit(1)).over(Window.partitionBy("guid"))).where(F.col("_k") > 1)
    return kept.select("guid", "statement_changed", "log_date", "date_published", to_boolean(F.col("log_value")).alias("coi_statement_state"))


def downloads_up_to(probes: DataFrame, download_seconds: DataFrame, strict: bool = False) -> DataFrame:
    """Running download total of an item at each probe second (an as-of join).

    probes: (guid, t); download_seconds: (guid, sec, n) with n downloads in that second.
    Returns (guid, t, total) with one row per distinct probe: downloads at or before t
    (strictly before with strict=True), 0 if none.

    One running sum per item: an item contributes at most one count row and one probe row per
    second of its window, a bound that does not grow with the event volume.
    """
    # Counts sort before a probe of the same second (inclusive total) or after it (strict).
    probe_rank = 0 if strict else 1
    stream = download_seconds.select(
        "guid", F.col("sec").alias("t"), F.col("n").cast("bigint").alias("n"), F.lit(1 - probe_rank).alias("_p")
    ).unionByName(
        probes.select("guid", "t").distinct().select("guid", "t", F.lit(0).cast("bigint").alias("n"), F.lit(probe_rank).alias("_p"))
    )
    upto = Window.partitionBy("guid").orderBy("t", "_p").rowsBetween(Window.unboundedPreceding, 0)
    return stream.withColumn("total", F.sum("n").over(upto)).where(F.col("_p") == probe_rank).select("guid", "t", "total")


def download_seconds(windowed: DataFrame) -> DataFrame:
    """(guid, sec, n): downloads per item and second inside the window, anyone's."""
    return windowed.where(F.col("kind") == "download").groupBy("guid", "sec").agg(F.count(F.lit(1)).alias("n"))


def exposure_table(
    retained: DataFrame, horizon: DataFrame, windowed: DataFrame, strict: bool = False
) -> DataFrame:
    """Retained exposures with the item's attributes at the horizon and its download total.

    cum_downloads counts the item's in-window downloads at or before the view's second (the
    view's own second included), or strictly before it with strict=True.
    """
    rows = retained.join(horizon, "guid", "inner")
    # Probes come from the retained rows alone: a probe of an item without a horizon row finds
    # no partner below, and the horizon plan is not run a second time for the lookup.
    totals = downloads_up_to(
        retained.select("guid", F.col("earliest_view").alias("t")), download_seconds(windowed), strict=strict,
    ).withColumnRenamed("t", "earliest_view")
    return rows.join(totals, ["guid", "earliest_view"], "left").select(
        *EXPOSURE_COLUMNS, *ITEM_COLUMNS, F.coalesce("total", F.lit(0)).cast("bigint").alias("cum_downloads")
    ).select(
        "guid", "participant_id", "coi_shown", "earliest_view", "earliest_download", "download_after_view", "download",
        "pp_provider", "machine_state", "date_withdrawn", "date_published", "modified", "log_date", "article_doi",
        "max_log_date", "statement_changed", "has_coi", "last_change", "cum_downloads",
    )


def model_frame(exposures: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Single-viewer exposures with the published flag and the centred download total.

    Participants with exactly one exposure row are kept; the covariate is centred on their mean.
    """
    n = F.count(F.lit(1)).over(Window.partitionBy("participant_id"))
    return centred_frame(exposures.withColumn("_n", n).where(F.col("_n") == 1), cfg)


def centred_frame(exposures: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Exposures as model input: published flag, and the download total centred on the mean of these rows."""
    kept = exposures.select(
        "guid", "participant_id", "pp_provider", "coi_shown", "has_coi",
        F.col("article_doi").isNotNull().alias("pp_published"),
        "download", "cum_downloads",
        (F.col("cum_downloads") / F.lit(cfg.covariate_scale)).alias("_scaled"),
    )
    # The mean is a one-row aggregate of the same rows, joined back on a constant key (a
    # broadcast of exactly one row). Both branches share their exchanges, so the pipeline under
    # `kept` runs once.
    mean = kept.agg(F.avg("_scaled").alias("_mean")).withColumn("_one", F.lit(1))
    centred = kept.withColumn("_one", F.lit(1)).join(F.broadcast(mean), "_one")
    return centred.select(
        "guid", "participant_id", "pp_provider", "coi_shown", "has_coi", "pp_published", "download", "cum_downloads",
        (F.col("_scaled") - F.col("_mean")).alias("download_scaled_mean"),
    )


def exposures_per_participant(exposures: DataFrame) -> DataFrame:
    """How many participants have 1, 2, ... exposure rows, with their percentage (half-even, 2 places)."""
    per = exposures.groupBy("participant_id").agg(F.count(F.lit(1)).alias("n_rows"))
    dist = per.groupBy("n_rows").agg(F.count(F.lit(1)).alias("participants"))
    # One row per distinct count: the total is a window over that short table.
    total = F.sum("participants").over(Window.partitionBy(F.lit(1)))
    return dist.select("n_rows", "participants", F.bround(F.lit(100.0) * F.col("participants") / total, 2).alias("percent"))
