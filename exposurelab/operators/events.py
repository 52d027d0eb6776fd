"""The view/download event log: validation, deduplication and matching events to item windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposurelab.config import StudyConfig
from exposurelab.functions.time import lit_ts, plus_days, to_second, whole_second

EVENT_COLUMNS = ("event_id", "kind", "guid", "ts", "visitor_id", "user_id", "coi_shown")
KINDS = ("view", "download")
# Parts of one item's events that can meet its window in different tasks.
ITEM_SLICES = 16


def is_valid_event() -> F.Column:
    """An event is usable when it names an item and is a view or a download."""
    return F.col("guid").isNotNull() & F.col("kind").isin(*KINDS)


def invalid_reason() -> F.Column:
    return F.when(F.col("guid").isNull(), F.lit("no_item")).when(~F.col("kind").isin(*KINDS), F.lit("bad_kind"))


def without_copies(events: DataFrame) -> DataFrame:
    """One row per event_id.

    Rows are dealt out by event_id first. Copies are rare, so looking for them within each task
    before that would hold nearly all of its rows in memory and drop hardly any.
    """
    return events.repartition("event_id").dropDuplicates(["event_id"])


def clean_events(events: DataFrame) -> DataFrame:
    """Valid events, one row per event_id (redelivered copies are identical, any one is kept)."""
    return events.where(is_valid_event()).dropDuplicates(["event_id"]).select(*EVENT_COLUMNS)


def quarantined_events(events: DataFrame) -> DataFrame:
    """Rows that cannot be used, with the reason; copies are kept so the feed can be audited."""
    return events.where(~is_valid_event() | F.col("kind").isNull()).withColumn("reason", invalid_reason())


def item_windows(items: DataFrame, cfg: StudyConfig) -> DataFrame:
    """(guid, win_start, win_end): each item's half-open observation window in whole seconds."""
    start = to_second(F.col("date_published"))
    return items.select("guid", start.alias("win_start"), plus_days(start, cfg.horizon_days).alias("win_end"))


def study_bounds(cfg: StudyConfig) -> tuple[F.Column, F.Column]:
    """Static [lo, hi) bounds on event time that hold every item window.

    Windows start at an enrolled item's publication second, so they lie inside
    [experiment_start, enrolment_end + horizon). Stated as literals, the bounds reach the
    parquet scan (and prune day partitions of a partitioned log).
    """
    lo = whole_second(cfg.experiment_start)
    hi = whole_second(cfg.enrolment_end)
    return lit_ts(lo), plus_days(lit_ts(hi), cfg.horizon_days)


def window_side(items: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Item windows ready to join; the planner broadcasts them when their bytes allow."""
    return item_windows(items, cfg)


def events_in_windows(events: DataFrame, items: DataFrame, cfg: StudyConfig, dedupe: bool = True, columns=None, windows: DataFrame | None = None) -> DataFrame:
    """Events of enrolled items whose second lies in the item's window, with a `sec` column.

    `items` holds (guid, date_published); `windows` may pass a prepared window_side. The item side is broadcast when its size is proven
    small; beyond that the join shuffles by item and slice, so that a hot item never lands in one task.
    Deduplication of redelivered copies happens after the window filter, on far fewer rows.
    Callers that only take minimums or distinct values pass dedupe=False and skip that shuffle.
    """
    lo, hi = study_bounds(cfg)
    cols = list(columns or EVENT_COLUMNS)
    if "event_id" not in cols and dedupe:
        cols.append("event_id")
    ev = events.where(F.col("guid").isNotNull() & (F.col("ts") >= lo) & (F.col("ts") < hi)).select(*cols)
    ev = ev.withColumn("sec", to_second(F.col("ts")))
    win = windows if windows is not None else window_side(items, cfg)
    # One item can hold a tenth of all events, so each item's events are dealt out in slices.
    ev = ev.withColumn("_slice", F.pmod(F.xxhash64("visitor_id", "ts"), F.lit(ITEM_SLICES)).cast("int"))
    win = win.withColumn("_slice", F.explode(F.sequence(F.lit(0), F.lit(ITEM_SLICES - 1))))
    joined = ev.join(win, ["guid", "_slice"], "inner").drop("_slice").where((F.col("sec") >= F.col("win_start")) & (F.col("sec") < F.col("win_end")))
    if dedupe:
        joined = without_copies(joined)
    return joined


def identity_map(events: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Distinct (kind, user_id, visitor_id) pairs seen on one event during the experiment.

    Over all items; the time test is on whole seconds, both ends included. A visitor id seen with
    two accounts gives two rows. Duplicates need no dedup pass: distinct absorbs them.
    """
    lo = lit_ts(whole_second(cfg.experiment_start))
    hi = lit_ts(whole_second(cfg.experiment_end))
    sec = to_second(F.col("ts"))
    return (
        events.where(F.col("user_id").isNotNull() & F.col("visitor_id").isNotNull())
        .where((F.col("ts") >= lo) & (F.col("ts") < hi + F.expr("INTERVAL 1 SECOND")))
        .where(sec.between(lo, hi))
        .select("kind", "user_id", "visitor_id")
        .distinct()
    )
