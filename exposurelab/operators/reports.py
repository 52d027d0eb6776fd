"""Reports over the exposure table and the raw log: conversion, arm balance, timing,
dashboard approximations, navigation sequences, event enrichment and feed quality."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from exposurelab.config import StudyConfig
from exposurelab.functions.time import seconds_between, to_second
from exposurelab.operators.catalog import provider_codes, public_ids


def provider_arm_conversion(exposures: DataFrame) -> DataFrame:
    """Exposures, downloads and conversion rate per provider and arm (NULL provider a group)."""
    return exposures.groupBy("pp_provider", "coi_shown").agg(
        F.count(F.lit(1)).alias("exposures"),
        F.sum("download").cast("bigint").alias("downloads"),
    ).withColumn("rate", F.col("downloads") / F.col("exposures"))


def conversion_by_days_since_publication(exposures: DataFrame) -> DataFrame:
    """Exposures and downloads by arm and whole days from publication second to first view."""
    days = F.floor(seconds_between(F.col("earliest_view"), to_second(F.col("date_published"))) / F.lit(86400)).cast("int")
    return exposures.groupBy(days.alias("day"), "coi_shown").agg(
        F.count(F.lit(1)).alias("exposures"), F.sum("download").cast("bigint").alias("downloads")
    )


def time_to_download(exposures: DataFrame) -> DataFrame:
    """Whole seconds from first view to first download, for converted exposures."""
    return exposures.where(F.col("download") == 1).select(
        "guid", "participant_id", "coi_shown",
        seconds_between(F.col("earliest_download"), F.col("earliest_view")).cast("bigint").alias("seconds"),
    )


def arm_balance(exposures: DataFrame) -> DataFrame:
    """Distinct participants per arm, their share, and a chi-square statistic against an even split.

    Distinct participants are counted with two aggregations (per arm and participant, then per
    arm), so no single task holds an arm's participant set.
    """
    per_arm = (
        exposures.where(F.col("coi_shown").isNotNull())
        .groupBy("coi_shown", "participant_id").agg(F.lit(1).alias("_x"))
        .groupBy("coi_shown").agg(F.count(F.lit(1)).alias("participants"))
    )
    # An arm without participants still has its row and its part of the statistic.
    arms = exposures.sparkSession.range(2).select((F.col("id") == 1).alias("coi_shown"), F.lit(0).cast("bigint").alias("participants"))
    per_arm = per_arm.unionByName(arms).groupBy("coi_shown").agg(F.sum("participants").alias("participants"))
    # per_arm has one row per arm, so the totals are a window over at most three rows.
    everyone = Window.partitionBy(F.lit(1))
    total = F.sum("participants").over(everyone)
    expected = total / F.lit(2.0)
    with_share = per_arm.select("coi_shown", "participants", total.alias("_t"), expected.alias("_e"))
    chi = F.sum(F.try_divide((F.col("participants") - F.col("_e")) ** 2, F.col("_e"))).over(everyone)
    return with_share.select(
        "coi_shown", "participants", F.try_divide("participants", "_t").cast("double").alias("share"),
        chi.cast("double").alias("chi_square"),
    )


def approx_unique_visitors(events: DataFrame, relative_error: float | None = None) -> DataFrame:
    """Distinct visitor ids per item and UTC day, for dashboards over the whole log.

    By default the count is exact, by two aggregations: distinct (item, day, visitor) triples
    (deduplicated map-side, shuffled on all three keys, so a heavily visited item-day spreads
    over many tasks), then a count per (item, day), combined map-side. A HyperLogLog++ sketch
    that meets the dashboards' error budget (5%, and within one visitor below 100) needs 2^14
    registers, about 12 KB per group in every map task, more than the raw ids of almost every
    (item, day) group; it shuffles more bytes than the exact count and runs several times
    slower. Pass `relative_error` to use the sketch (approx_count_distinct) where a looser budget
    and a few very large groups make it pay.
    """
    rows = events.where(F.col("guid").isNotNull() & F.col("visitor_id").isNotNull()).select(
        "guid", F.to_date("ts").alias("day"), "visitor_id"
    )
    if relative_error is not None:
        return rows.groupBy("guid", "day").agg(
            F.approx_count_distinct("visitor_id", rsd=relative_error).cast("double").alias("visitors")
        )
    return (
        rows.groupBy("guid", "day", "visitor_id").agg(F.lit(1).alias("_x"))
        .groupBy("guid", "day").agg(F.count(F.lit(1)).cast("double").alias("visitors"))
    )


def approx_time_to_download_quantiles(times: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of seconds to download per arm; n is exact."""
    q = F.percentile_approx(F.col("seconds").cast("double"), [0.5, 0.9], accuracy)
    return times.groupBy("coi_shown").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "coi_shown", "n", F.col("_q")[0].cast("double").alias("p50"), F.col("_q")[1].cast("double").alias("p90")
    )


def participant_item_sequences(first_touches: DataFrame) -> DataFrame:
    """Items each participant viewed, in order of first view (ties by item id).

    Each item enters a participant's list once (after the per-item minimum), so a list is
    bounded by the number of eligible items, however many events a heavy participant has.
    """
    per_item = (
        first_touches.where(F.col("kind") == "view")
        .groupBy("participant_id", "guid")
        .agg(F.min("earliest").alias("first"))
    )
    seq = per_item.groupBy("participant_id").agg(F.sort_array(F.collect_list(F.struct("first", "guid"))).alias("_s"))
    return seq.select(
        "participant_id",
        F.transform("_s", lambda x: x["guid"]).alias("items"),
        F.size("_s").cast("int").alias("n_items"),
    )


def enriched_events(events: DataFrame, preprint: DataFrame, registry: DataFrame, provider: DataFrame, cfg: StudyConfig) -> DataFrame:
    """One row per event with its item's internal id, provider code and publication instant."""
    items = (
        public_ids(registry, cfg.item_type, "guid", "preprint_id")
        .join(preprint.select(F.col("id").alias("preprint_id"), "provider_id", "date_published"), "preprint_id", "left")
        .join(provider_codes(provider), "provider_id", "left")
        .select("guid", "preprint_id", "pp_provider", "date_published")
    )
    ev = events.select("event_id", "kind", "guid", "ts").dropDuplicates(["event_id"])
    out = ev.join(items, "guid", "left")
    return out.select(
        "event_id", "kind", "guid", "preprint_id", "pp_provider", "date_published",
        seconds_between(to_second(F.col("ts")), to_second(F.col("date_published"))).cast("bigint").alias("seconds_since_publication"),
    )


def event_quality_report(events: DataFrame, registry: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Daily counts of dirty event rows by reason, for monitoring the raw feed.

    'redelivered' counts extra copies; the other reasons count distinct events, and one event
    may fall under several reasons.
    """
    day = F.to_date("ts").alias("day")
    copies = events.groupBy("event_id", day).agg(F.count(F.lit(1)).alias("_c"))
    redelivered = copies.groupBy("day").agg(F.sum(F.col("_c") - 1).alias("rows")).withColumn("reason", F.lit("redelivered"))

    ev = events.dropDuplicates(["event_id"]).select("event_id", "kind", "guid", "visitor_id", "user_id", "coi_shown", day)
    items = public_ids(registry, cfg.item_type, "_known", "_oid").select(F.col("_known").alias("guid"), F.lit(True).alias("_is_item"))
    viewed = ev.where((F.col("kind") == "view") & F.col("guid").isNotNull() & F.col("visitor_id").isNotNull()).select(
        "guid", "visitor_id"
    ).distinct().withColumn("_viewed", F.lit(True))
    flagged = ev.join(items, "guid", "left").join(viewed, ["guid", "visitor_id"], "left")
    reasons = F.array_compact(
        F.array(
            F.when(F.col("guid").isNull(), F.lit("no_item")),
            F.when(F.col("guid").isNotNull() & F.col("_is_item").isNull(), F.lit("not_an_item")),
            F.when(F.col("coi_shown").isNull(), F.lit("no_arm")),
            F.when(F.col("visitor_id").isNull() & F.col("user_id").isNull(), F.lit("no_identity")),
            F.when(
                (F.col("kind") == "download") & F.col("guid").isNotNull() & F.col("visitor_id").isNotNull() & F.col("_viewed").isNull(),
                F.lit("download_without_view"),
            ),
        )
    )
    dirty = flagged.select("day", F.explode(reasons).alias("reason")).groupBy("day", "reason").agg(F.count(F.lit(1)).alias("rows"))
    return dirty.unionByName(redelivered.select("day", "reason", "rows")).where(F.col("rows") > 0).select(
        "day", "reason", F.col("rows").cast("bigint").alias("rows")
    )


def keyed_code(column: str, secret: str) -> Column:
    """HMAC-SHA256 of a text column: equal texts get equal codes, which cannot be found without the secret."""
    key = secret.encode()
    key = (sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner = F.sha2(F.concat(F.lit(bytes(b ^ 0x36 for b in key)), F.col(column).cast("binary")), 256)
    return F.sha2(F.concat(F.lit(bytes(b ^ 0x5C for b in key)), F.unhex(inner)), 256)


def shareable_exposures(exposures: DataFrame, secret: str) -> DataFrame:
    """Exposures without personal ids or times, from which every model of the study can be fitted again."""
    return exposures.select(
        keyed_code("participant_id", secret).alias("participant"), "guid", "pp_provider", "coi_shown", "has_coi",
        F.col("article_doi").isNotNull().alias("pp_published"), "download", "cum_downloads",
    )
