"""Comparing archived time-bucket counts with counts recomputed from the raw log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposurelab.functions.time import to_second
from exposurelab.sources.buckets import SHAPE_TIME, flatten_bucket_responses


def _bucket_of(unit_col, sec) -> F.Column:
    return (
        F.when(unit_col == "hour", F.date_trunc("hour", sec))
        .when(unit_col == "minute", F.date_trunc("minute", sec))
        .when(unit_col == "second", F.date_trunc("second", sec))
        .when(unit_col == "day", F.date_trunc("day", sec))
    )


def bucket_response_reconciliation(responses: DataFrame, events: DataFrame) -> DataFrame:
    """Per archived time bucket: archived count, count recomputed from the log, and the difference.

    The log is restricted to the (item, kind) pairs the archive asks about, deduplicated and
    reduced to per-second counts. Buckets aligned to their clock unit (the normal case) find
    their count with an equi-join on the bucket start; a bucket that starts off the clock grid
    is counted with a range join over the per-second counts of its own item and kind only.
    """
    unit_seconds = (
        F.when(F.col("time_unit") == "second", 1).when(F.col("time_unit") == "minute", 60)
        .when(F.col("time_unit") == "hour", 3600).when(F.col("time_unit") == "day", 86400)
    )
    leaves = (
        flatten_bucket_responses(responses)
        .where(F.col("shape") == SHAPE_TIME)
        .select("response_id", "guid", "kind", "time_unit", "bucket_start", F.col("doc_count").alias("archived"))
        .withColumn("_leaf", F.monotonically_increasing_id())
        .withColumn("_aligned", _bucket_of(F.col("time_unit"), F.col("bucket_start")) == F.col("bucket_start"))
        .withColumn("_end", F.col("bucket_start") + F.make_dt_interval(secs=unit_seconds))
    )
    pairs = leaves.select("guid", "kind").distinct()
    per_second = (
        events.where(F.col("guid").isNotNull())
        .select("event_id", "guid", "kind", "ts")
        .join(pairs, ["guid", "kind"], "left_semi")
        .dropDuplicates(["event_id"])
        .groupBy("guid", "kind", to_second(F.col("ts")).alias("sec"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    units = leaves.where(F.col("_aligned")).select("guid", "kind", "time_unit").distinct()
    grid_counts = (
        per_second.join(units, ["guid", "kind"])
        .groupBy("guid", "kind", "time_unit", _bucket_of(F.col("time_unit"), F.col("sec")).alias("bucket_start"))
        .agg(F.sum("n").alias("recomputed"))
    )
    aligned = leaves.where(F.col("_aligned")).join(grid_counts, ["guid", "kind", "time_unit", "bucket_start"], "left")
    off = leaves.where(~F.col("_aligned") | F.col("_aligned").isNull())
    off_counts = (
        off.alias("l")
        .join(
            per_second.alias("c"),
            (F.col("l.guid") == F.col("c.guid")) & (F.col("l.kind") == F.col("c.kind"))
            & (F.col("c.sec") >= F.col("l.bucket_start")) & (F.col("c.sec") < F.col("l._end")),
            "left",
        )
        .groupBy("l._leaf")
        .agg(F.sum("c.n").alias("recomputed"))
    )
    unaligned = off.join(off_counts, "_leaf", "left")
    cols = ["response_id", "bucket_start", "archived", "recomputed"]
    both = aligned.select(*cols).unionByName(unaligned.select(*cols))
    rec = F.coalesce("recomputed", F.lit(0)).cast("bigint")
    return both.select("response_id", "bucket_start", "archived", rec.alias("recomputed"), (rec - F.col("archived")).alias("diff"))
