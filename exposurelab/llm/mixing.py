"""Mixing sources to target weights by whole documents.

Every document gets a hash-random key. Sorting a source by that key and summing sizes along it
tells which documents fit the source's budget; a budget above the source's size repeats whole
passes first. The sums are computed in two levels (slices of the key range, then rows within a
slice), so a source that holds most rows is still spread over many tasks. The sum is taken again
over what lies behind the document that crossed the budget, until no document left out would fit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from exposurelab.llm.common import WORD, saved

# Slices of the key range within a source. One task sums one slice of one source.
SLICES = 256
MAX_PASSES = 3


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def targets(totals: DataFrame, max_passes: int = MAX_PASSES) -> DataFrame:
    """Add `target` to one row per source (columns part, source_size).

    Sources in code-point order, NULL last, weigh 1, 2, 3, 1, ... A target stops at `max_passes`
    times the source's size and the excess goes to the others by weight. With sources sorted by
    the common level at which they would be full, the level that uses up the whole total follows
    from running sums, without iteration.
    """
    everything = Window.partitionBy()
    filled = Window.orderBy("full_at", "part").rowsBetween(Window.unboundedPreceding, -1)
    level = totals.withColumn("weight", (F.row_number().over(Window.orderBy("part")) - 1) % 3 + 1)
    level = level.withColumn("full_at", max_passes * F.col("source_size") / F.col("weight")).select(
        "*",
        F.sum("source_size").over(everything).alias("total"),
        F.sum("weight").over(everything).alias("weights"),
        F.coalesce(F.sum(max_passes * F.col("source_size")).over(filled), F.lit(0)).alias("full"),
        F.coalesce(F.sum("weight").over(filled), F.lit(0)).alias("full_weights"),
    )
    rate = (F.col("total") - F.col("full")) / (F.col("weights") - F.col("full_weights"))
    # The first source whose own filling level lies above what is left per unit of weight sets the level for all after it.
    level = level.withColumn("rate", F.min(F.when(rate <= F.col("full_at"), F.struct("full_at", "part", rate.alias("rate")))).over(everything)["rate"])
    return level.select("part", "source_size", F.least(F.col("weight") * F.col("rate"), (max_passes * F.col("source_size")).cast("double")).alias("target"))


def with_key(documents: DataFrame) -> DataFrame:
    """Add the columns part (source, sortable with NULL last), size and key."""
    part = F.when(F.col("source").isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), F.col("source")))
    return documents.select(
        "*", part.alias("_part"), word_count().alias("_size"), F.xxhash64("doc_id", "text", "source").alias("_key")
    )


def _crossings(units: DataFrame, sources: DataFrame) -> DataFrame:
    """For each source the first key at which the running sum of its eligible units exceeds `left`, if any, and the sum before it."""
    rows = units.join(sources, "part").where(_eligible(F.col("key"), F.col("size"), F.col("after"), F.col("most")))
    rows = rows.withColumn("slice", F.shiftright("key", 56))
    slices = rows.groupBy("part", "slice").agg(F.sum("size").alias("slice_size"), F.first("left").alias("left"))
    slices = slices.withColumn("upto", F.sum("slice_size").over(Window.partitionBy("part").orderBy("slice")))
    crossed = F.when(F.col("upto") > F.col("left"), F.struct("slice", (F.col("upto") - F.col("slice_size")).alias("before")))
    ends = slices.groupBy("part").agg(F.max("upto").alias("all"), F.min(crossed).alias("at"))
    upto = F.col("before") + F.sum("size").over(Window.partitionBy("part", "slice").orderBy("key"))
    first = (
        rows.join(ends.where("at IS NOT NULL").select("part", "at.*"), ["part", "slice"])
        .withColumn("upto", upto)
        .where(F.col("upto") > F.col("left"))
        .groupBy("part").agg(F.min(F.struct("key", (F.col("upto") - F.col("size")).alias("used"))).alias("first"))
    )
    return ends.join(first, "part", "left").select("part", F.col("first.key").alias("crossing"), F.coalesce("first.used", "all").alias("used"))


def _eligible(key: Column, size: Column, after: Column, most: Column) -> Column:
    """Behind the key `after` and, where `most` is set, neither empty nor larger than that."""
    return (after.isNull() | (key > after)) & (most.isNull() | ((size > 0) & (size <= most)))


def cuts(units: DataFrame, max_passes: int = MAX_PASSES) -> DataFrame:
    """One row per source: its size, target, whole passes, and the ranges and single key of which one more copy is taken.

    `units` holds a row (part, key, size) for each key. The first range ends at the unit that crosses
    the budget. Each further one starts there and takes units up to half of what is left, so what
    is left at least halves with every range, or all such units are taken. Then at most one larger
    unit fits, and it is taken too.
    """
    goals = targets(units.groupBy("part").agg(F.sum("size").alias("source_size")), max_passes)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long")
    goals = goals.withColumn("passes", whole).withColumn("left", F.col("target") - F.col("passes") * F.col("source_size"))
    ends = saved(goals.select(
        "*", F.lit(None).cast("long").alias("after"), F.lit(None).cast("double").alias("most"), F.lit(True).alias("open"),
        F.array().cast("array<struct<after: bigint, before: bigint, most: double>>").alias("ranges"),
    ), "mix-plan")
    while not ends.where("open").isEmpty():
        found = _crossings(units, ends.where("open").select("part", "left", "after", "most"))
        left, crossed = F.col("left") - F.coalesce("used", F.lit(0)), F.col("crossing").isNotNull()
        taken = F.struct("after", F.col("crossing").alias("before"), "most")
        ends = saved(ends.join(found, "part", "left").select(
            "part", "source_size", "target", "passes", left.alias("left"),
            F.coalesce("crossing", "after").alias("after"),
            F.when(crossed, left / 2).otherwise(F.col("most")).alias("most"),
            (crossed & (left >= 1)).alias("open"),
            F.when(F.col("open"), F.array_append("ranges", taken)).otherwise(F.col("ranges")).alias("ranges"),
        ), "mix-plan")
    fits = (F.col("key") > F.col("after")) & (F.col("size") > F.col("most")) & (F.col("size") <= F.col("left"))
    last = units.join(ends, "part").where(fits).groupBy("part").agg(F.max(F.struct("size", "key"))["key"].alias("extra"))
    return saved(ends.join(last, "part", "left").select("part", "source_size", "target", "passes", "ranges", "extra"), "mix-plan")


def _planned(documents: DataFrame, max_passes: int) -> DataFrame:
    """Documents with `_plan`, their source's row of `cuts`, and `_copies`."""
    sizes = with_key(documents.select("doc_id", "text", "source")).groupBy(F.col("_part").alias("part"), F.col("_key").alias("key"))
    units = saved(sizes.agg(F.sum("_size").alias("size"), F.count("*").alias("rows")), "mix-sizes")
    plan = cuts(units.drop("rows"), max_passes)
    rows = with_key(documents).join(plan.select(F.col("part").alias("_part"), F.struct(*plan.columns).alias("_plan")), "_part")
    # Repeated rows are taken together or not at all, so their common size decides. They are few.
    repeated = saved(units.where("rows > 1").select(F.col("part").alias("_part"), F.col("key").alias("_key"), F.col("size").alias("_common")), "mix-repeated")
    rows = rows.join(repeated, ["_part", "_key"], "left")
    key, size = F.col("_key"), F.coalesce("_common", "_size")
    within = F.exists("_plan.ranges", lambda r: _eligible(key, size, r["after"], r["most"]) & (r["before"].isNull() | (key < r["before"])))
    copies = F.col("_plan.passes") + F.when(within | F.coalesce(key == F.col("_plan.extra"), F.lit(False)), 1).otherwise(0)
    return rows.withColumn("_copies", F.least(copies, F.lit(max_passes)).cast("int"))


def mix(documents: DataFrame, max_passes: int = MAX_PASSES) -> DataFrame:
    """Every document with its size, source_size, target and `copies`, the times the mix takes it (0 to `max_passes`).

    The choice depends on the rows alone, so reruns agree; exactly repeated rows share a key and
    are taken alike. NULL and empty texts have size 0 and follow their key. Columns of `documents`
    named like the added ones are replaced.
    """
    added = {"size": "_size", "source_size": "_plan.source_size", "target": "_plan.target", "copies": "_copies"}
    own = [F.col(f"`{c}`") for c in documents.columns if c not in added]
    return _planned(documents, max_passes).select(*own, *[F.col(v).alias(k) for k, v in added.items()])


def mixed_documents(documents: DataFrame, max_passes: int = MAX_PASSES) -> DataFrame:
    """The mix itself: the documents' own columns, a row for each copy taken."""
    taken = _planned(documents, max_passes).where("_copies > 0")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select([F.col(f"`{c}`") for c in documents.columns])
