"""Per-item activity histograms over the observation windows, and the windows themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exposurelab.config import StudyConfig
from exposurelab.functions.time import bucket, iso_text, plus_days, plus_unit, to_second

# Populations a histogram can count, as (filter, identity column).
VISITOR = "visitor"
ACCOUNT = "account"
ALL_DOWNLOADS = "all_downloads"


def observation_windows(items: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Each item's consecutive 24-hour windows anchored at its publication second.

    Windows are half-open, so an event belongs to exactly one of them.
    """
    p = to_second(F.col("date_published"))
    days = F.sequence(F.lit(0), F.lit(cfg.horizon_days - 1))
    out = items.select("guid", p.alias("_p"), F.explode(days).alias("day"))
    gte = plus_days(F.col("_p"), F.col("day"))
    return out.select(
        "guid",
        F.col("day").cast("int").alias("day"),
        gte.alias("gte"),
        plus_days(gte, 1).alias("lt"),
        iso_text(gte).alias("gte_text"),
    )


def activity_histogram(windowed: DataFrame, population: str, unit: str) -> DataFrame:
    """Event counts per clock bucket for one population of the windowed events.

    `windowed` comes from events_in_windows (deduplicated, with `sec`). Populations:
    'visitor' — events with a visitor id and an arm, by (kind, guid, visitor_id, coi_shown);
    'account' — events with an account and an arm but no visitor id, by (kind, guid, user_id, coi_shown);
    'all_downloads' — every download, by guid only. Only non-empty buckets are emitted.
    """
    date = bucket(F.col("sec"), unit).alias("date")
    if population == VISITOR:
        rows = windowed.where(F.col("visitor_id").isNotNull() & F.col("coi_shown").isNotNull())
        keys = ["kind", "guid", "visitor_id", "coi_shown"]
        name = "event_count"
    elif population == ACCOUNT:
        rows = windowed.where(F.col("visitor_id").isNull() & F.col("user_id").isNotNull() & F.col("coi_shown").isNotNull())
        keys = ["kind", "guid", "user_id", "coi_shown"]
        name = "event_count"
    elif population == ALL_DOWNLOADS:
        rows = windowed.where(F.col("kind") == "download")
        keys = ["guid"]
        name = "download_count"
    else:
        raise ValueError(f"unknown population {population!r}")
    return rows.groupBy(*keys, date).agg(F.count(F.lit(1)).alias(name))


def dense_download_histogram(windowed: DataFrame) -> DataFrame:
    """Hourly download counts per item, zero-filled between its first and last non-empty hour.

    The zero fill is generated per item from its hour span, which the 14-day window bounds to a
    few hundred rows, so the expansion never grows with the event volume.
    """
    counts = activity_histogram(windowed, ALL_DOWNLOADS, "hour")
    span = counts.groupBy("guid").agg(F.min("date").alias("_lo"), F.max("date").alias("_hi"))
    grid = span.select("guid", F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 HOUR"))).alias("date"))
    return (
        grid.join(counts, ["guid", "date"], "left")
        .select("guid", "date", F.coalesce("download_count", F.lit(0)).cast("bigint").alias("download_count"))
    )


def top_visitors(windowed: DataFrame, n: int = 5000, salts: int = 64) -> DataFrame:
    """The `n` most active visitor ids per (kind, guid), ranked by count then id.

    Exact top-n in two steps so a hot item is never ranked in one task: visitors are first
    ranked within `salts` hash slices of each item and only each slice's top n survive; the
    final ranking then sees at most salts * n candidates per item.
    """
    counts = (
        windowed.where(F.col("visitor_id").isNotNull())
        .groupBy("kind", "guid", "visitor_id")
        .agg(F.count(F.lit(1)).alias("event_count"))
    )
    order = [F.col("event_count").desc(), F.col("visitor_id").asc()]
    sliced = counts.withColumn("_slice", F.pmod(F.xxhash64("visitor_id"), F.lit(salts)))
    pre = sliced.withColumn("_r", F.row_number().over(Window.partitionBy("kind", "guid", "_slice").orderBy(*order))).where(
        F.col("_r") <= n
    )
    ranked = pre.withColumn("rank", F.row_number().over(Window.partitionBy("kind", "guid").orderBy(*order)))
    return ranked.where(F.col("rank") <= n).select("kind", "guid", "visitor_id", "event_count", F.col("rank").cast("int"))


def active_windows(windowed: DataFrame, unit: str = "hour") -> DataFrame:
    """Clock buckets holding some visitor's first event on an item, as narrower windows.

    Drill-down input: each (kind, guid, visitor_id, coi_shown) contributes the bucket of its
    first second; buckets are deduplicated per (kind, guid).
    """
    firsts = (
        windowed.where(F.col("visitor_id").isNotNull() & F.col("coi_shown").isNotNull())
        .groupBy("kind", "guid", "visitor_id", "coi_shown")
        .agg(F.min("sec").alias("_first"))
    )
    gte = bucket(F.col("_first"), unit)
    return firsts.select("kind", "guid", gte.alias("gte")).distinct().withColumn("lt", plus_unit(F.col("gte"), unit))


def drilldown_windows(windowed: DataFrame) -> DataFrame:
    """Clock hours and minutes that a finer search must read, for three populations of events.

    account (both kinds, hours): where an account without a visitor id first touched an item in an
    arm. visitor (views, minutes): where a visitor first viewed it in an arm. anyone (downloads,
    hours and minutes): every bucket with a download. One pass first takes each identity's first
    second and each second with a download; a second step cuts both into buckets.
    """
    armed = F.col("coi_shown").isNotNull()
    account = armed & F.col("visitor_id").isNull() & F.col("user_id").isNotNull()
    visitor = armed & F.col("visitor_id").isNotNull() & (F.col("kind") == "view")
    searched = lambda name, who, arm, since: F.struct(
        F.lit(name).alias("population"), who.alias("who"), arm.alias("arm"), since.alias("since")
    )
    nobody, no_time = F.lit(None).cast("string"), F.lit(None).cast("timestamp")
    # An event belongs to one identity at most, and a download also to the count of everyone's.
    searches = F.array(
        F.when(account, searched("account", F.col("user_id"), F.col("coi_shown"), no_time))
        .when(visitor, searched("visitor", F.col("visitor_id"), F.col("coi_shown"), no_time)),
        F.when(F.col("kind") == "download", searched("anyone", nobody, F.lit(None).cast("boolean"), bucket(F.col("sec"), "minute"))),
    )
    expanded = windowed.select("kind", "guid", "sec", F.explode(F.array_compact(searches)).alias("search"))
    firsts = expanded.groupBy("kind", "guid", "search").agg(F.min("sec").alias("first"))
    units = F.when(F.col("search.population") == "account", F.array(F.lit("hour"))).when(
        F.col("search.population") == "visitor", F.array(F.lit("minute"))
    ).otherwise(F.array(F.lit("hour"), F.lit("minute")))
    rows = firsts.select(F.col("search.population").alias("population"), "kind", "guid", F.explode(units).alias("unit"), "first")
    by_unit = lambda hour, minute: F.when(F.col("unit") == "hour", hour).otherwise(minute)
    gte = by_unit(bucket(F.col("first"), "hour"), bucket(F.col("first"), "minute"))
    found = rows.select("population", "kind", "guid", "unit", gte.alias("gte")).distinct()
    return found.withColumn("lt", by_unit(plus_unit(F.col("gte"), "hour"), plus_unit(F.col("gte"), "minute")))


def drilldown_consistency(windowed: DataFrame, windows: DataFrame) -> DataFrame:
    """Per (kind, guid), whether first touches found inside `windows` equal those found directly.

    Both searches share one aggregation: an event's second counts for the direct minimum, and for
    the other one only if some [gte, lt) of its item and kind holds it. Windows may have any length
    and may overlap; they are cut into clock hours to be matched by key.
    """
    hours = F.sequence(bucket(F.col("gte"), "hour"), bucket(F.col("lt") - F.expr("INTERVAL 1 MICROSECOND"), "hour"), F.expr("INTERVAL 1 HOUR"))
    cut = windows.where(F.col("lt") > F.col("gte")).select("kind", "guid", "gte", "lt", F.explode(hours).alias("hour"))
    # Windows per item and hour are few; gathered, they meet each event once.
    held = cut.groupBy("kind", "guid", "hour").agg(F.collect_set(F.struct("gte", "lt")).alias("spans"))
    touches = windowed.where(F.col("visitor_id").isNotNull() & F.col("coi_shown").isNotNull())
    keys = ["kind", "guid", "visitor_id", "coi_shown"]
    # One row per identity and hour before the windows are looked up, unless a window cuts the hour.
    seconds = touches.select(*keys, "sec", bucket(F.col("sec"), "hour").alias("hour")).distinct()
    inside = F.exists("spans", lambda s: (F.col("sec") >= s["gte"]) & (F.col("sec") < s["lt"]))
    firsts = seconds.join(held, ["kind", "guid", "hour"], "left").groupBy(*keys).agg(
        F.min("sec").alias("direct"), F.min(F.when(inside, F.col("sec"))).alias("found")
    )
    count = lambda test: F.count(F.when(test, 1))
    return firsts.groupBy("kind", "guid").agg(
        F.count(F.lit(1)).alias("touches"),
        count(F.col("found") == F.col("direct")).alias("equal"),
        count(F.col("found") > F.col("direct")).alias("later"),
        count(F.col("found").isNull()).alias("missing"),
    )


def item_window_totals(items: DataFrame, windowed: DataFrame) -> DataFrame:
    """Views, downloads and distinct visitor ids per enrolled item inside its window.

    Counts are taken per (item, visitor) first and then per item, so the distinct count needs no
    per-item set and a hot item is combined map-side.
    """
    per_visitor = windowed.groupBy("guid", "visitor_id").agg(
        F.count(F.when(F.col("kind") == "view", 1)).alias("_v"),
        F.count(F.when(F.col("kind") == "download", 1)).alias("_d"),
    )
    per_item = per_visitor.groupBy("guid").agg(
        F.sum("_v").alias("views"), F.sum("_d").alias("downloads"), F.count("visitor_id").alias("visitors")
    )
    return items.select("guid").join(per_item, "guid", "left").select(
        "guid",
        F.coalesce("views", F.lit(0)).cast("bigint").alias("views"),
        F.coalesce("downloads", F.lit(0)).cast("bigint").alias("downloads"),
        F.coalesce("visitors", F.lit(0)).cast("bigint").alias("visitors"),
    )
