"""Model inputs: numeric design matrix, arm-by-attribute cells, and the blinded frame."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Fixed terms of the outcome model, in reporting order, with their design-matrix columns.
FIXED_TERMS = ("intercept", "pp_published", "download_scaled_mean", "coi_shown", "has_coi", "coi_shown:has_coi")
TERM_COLUMN = {
    "intercept": "intercept",
    "pp_published": "pp_published",
    "download_scaled_mean": "download_scaled_mean",
    "coi_shown": "coi_shown",
    "has_coi": "has_coi",
    "coi_shown:has_coi": "coi_shown_has_coi",
}


def _flag(c) -> F.Column:
    return F.when(F.col(c), F.lit(1.0)).otherwise(F.lit(0.0))


def design_matrix(frame: DataFrame) -> DataFrame:
    """Explicit 0/1 columns with FALSE baselines, the interaction product, and grouping ids."""
    rows = frame.where(F.col("coi_shown").isNotNull() & F.col("has_coi").isNotNull())
    return rows.select(
        "participant_id", "guid", "pp_provider", F.col("download").cast("int").alias("download"),
        F.lit(1.0).alias("intercept"),
        _flag("pp_published").alias("pp_published"),
        F.col("download_scaled_mean").cast("double").alias("download_scaled_mean"),
        _flag("coi_shown").alias("coi_shown"),
        _flag("has_coi").alias("has_coi"),
        (_flag("coi_shown") * _flag("has_coi")).alias("coi_shown_has_coi"),
    )


def arm_attribute_cells(design: DataFrame) -> DataFrame:
    """Downloads and exposures per arm and attribute cell."""
    return design.groupBy("coi_shown", "has_coi").agg(
        F.sum("download").cast("bigint").alias("successes"), F.count(F.lit(1)).alias("trials")
    ).withColumn("rate", F.col("successes") / F.col("trials"))


def _hash_key(seed: int, col: str) -> F.Column:
    return F.xxhash64(F.lit(int(seed)), F.col(col).cast("string"))


def random_ranks(df: DataFrame, key_col: str, seed: int, buckets_bits: int = 16) -> DataFrame:
    """A uniformly random rank (0-based, no ties) for every row, without a global sort.

    Rows are ordered by a seeded hash of their key. Ranks come from per-bucket counts over the
    hash's top bits (a few thousand numbers, broadcast) plus a row number inside each bucket,
    so no task ever holds more than one bucket.
    """
    h = _hash_key(seed, key_col)
    keyed = df.withColumn("_h", h).withColumn("_bkt", F.shiftright(F.col("_h"), 64 - buckets_bits))
    counts = keyed.groupBy("_bkt").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_bkt", (F.sum("_n").over(Window.orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1))).alias("_off")
    )
    within = F.row_number().over(Window.partitionBy("_bkt").orderBy("_h", key_col)) - 1
    return (
        keyed.withColumn("_in", within)
        .join(F.broadcast(offsets), "_bkt")
        .withColumn("_rank", F.coalesce("_off", F.lit(0)) + F.col("_in"))
        .drop("_h", "_bkt", "_in", "_off")
    )


def permuted(df: DataFrame, key_col: str, value_col: str, out_col: str, seed: int) -> DataFrame:
    """Add `out_col`: a uniformly random permutation of `value_col` over the rows of `df`.

    The values are laid out in a fixed order (true, false, NULL) and dealt to rows in random
    rank order, so the multiset of values is kept exactly.
    """
    counts = df.groupBy(value_col).agg(F.count(F.lit(1)).alias("_c"))
    order = F.when(F.col(value_col).isNull(), 2).when(F.col(value_col), 0).otherwise(1)
    ends = counts.select(
        value_col, order.alias("_o"), "_c",
    ).select(
        F.col(value_col).alias("_v"),
        F.sum("_c").over(Window.orderBy("_o").rowsBetween(Window.unboundedPreceding, 0)).alias("_end"),
        "_c",
    )
    ranked = random_ranks(df, key_col, seed)
    joined = ranked.join(F.broadcast(ends), (F.col("_rank") >= F.col("_end") - F.col("_c")) & (F.col("_rank") < F.col("_end")), "left")
    return joined.withColumn(out_col, F.col("_v")).drop("_v", "_end", "_c", "_rank")


def blind_model_frame(frame: DataFrame, seed: int = 20200421) -> DataFrame:
    """The model frame with arm labels permuted over rows and attribute labels over items.

    Analysts fit models on the random labels before looking at the real ones; the same seed
    gives the same labels.
    """
    rows = permuted(frame, "participant_id", "coi_shown", "random_coi_shown", seed)
    items = frame.groupBy("guid").agg(F.first("has_coi", ignorenulls=False).alias("has_coi"))
    item_labels = permuted(items, "guid", "has_coi", "random_has_coi", seed + 1).select("guid", "random_has_coi")
    return rows.join(item_labels, "guid", "left").select(
        "guid", "participant_id", "pp_provider", "download", "cum_downloads", "download_scaled_mean", "pp_published",
        "random_coi_shown", "random_has_coi",
    )
