"""Cutting a collection into shards along a Hilbert curve over its metadata.

Rows that are close in several metadata columns at once end up in the same shard, so a reader
that filters on any of these columns can skip most files by their column ranges.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from exposurelab.llm.common import saved

# Levels per dimension are 2 to this power.
BITS = 4
SLICES = 256
DIMENSIONS = ("source", "lang", "text")


def hilbert_index(levels: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of each row of `levels` (rows x dimensions, values below 2**bits).

    Bit planes are read from the highest down; each plane's reflections and axis swaps are undone
    on the lower bits, and the Gray code that remains is turned into a number.
    """
    x = levels.astype(np.int64).T.copy()
    n = len(x)
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for d in range(n):
            high = (x[d] >> bit & 1).astype(bool)
            swapped = np.where(high, 0, (x[0] ^ x[d]) & low)
            x[0] = np.where(high, x[0] ^ low, x[0] ^ swapped)
            x[d] ^= swapped
    for d in range(1, n):
        x[d] ^= x[d - 1]
    flip = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where(x[n - 1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= flip
    index = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for d in range(n):
            index = index << 1 | (x[d] >> bit & 1)
    return index


def _measure(documents: DataFrame, column: str) -> Column:
    """A number in the column's order: a text's length, the first bytes of other strings, numbers as they are. NULL is lowest."""
    kind = documents.schema[column].dataType.typeName()
    if column == "text":
        value = F.octet_length(column).cast("double")
    elif kind == "string":
        value = F.conv(F.rpad(F.hex(F.substring(F.col(column).cast("binary"), 1, 6)), 12, "0"), 16, 10).cast("double")
    else:
        value = F.col(column).cast("double")
    return F.coalesce(value, F.lit(-1.0))


def with_curve(documents: DataFrame, dimensions: tuple[str, ...] = DIMENSIONS, bits: int = BITS) -> DataFrame:
    """Add `_curve`, the Hilbert index of the quantised dimensions. Levels hold about equal numbers of rows."""
    measures = [_measure(documents, c) for c in dimensions]
    steps = [k / 2**bits for k in range(1, 2**bits)]
    bounds = [np.unique(b or []) for b in documents.select([F.percentile_approx(m, steps, 1000) for m in measures]).first()]

    @F.pandas_udf("long")
    def curve(*columns: pd.Series) -> pd.Series:
        levels = np.column_stack([np.searchsorted(b, c.to_numpy(), side="left") for b, c in zip(bounds, columns)])
        return pd.Series(hilbert_index(levels, bits))

    return documents.withColumn("_curve", curve(*measures))


def sharded(documents: DataFrame, shards: int = 40, dimensions: tuple[str, ...] = DIMENSIONS, bits: int = BITS) -> DataFrame:
    """Add `shard` (0 to shards - 1) and `slot` (position in the shard, from 0).

    Shards are runs of the curve whose row counts differ by one at most. Ranks come from counts
    per curve cell and hash slice, then a row number within a slice, so neither a crowded cell
    nor a group of copies is sorted in one task. NULLs rank below all values; repeated rows take
    neighbouring slots. Columns named shard or slot are replaced.
    """
    order = F.xxhash64(*[c for c in ("doc_id", "text", "source", "lang") if c in documents.columns])
    base = documents.drop("shard", "slot")
    rows = with_curve(base.withColumn("_order", order), dimensions, bits).withColumn("_slice", F.shiftright("_order", 56))
    counts = saved(rows.groupBy("_curve", "_slice").count(), "shard-counts")
    cells = counts.groupBy("_curve").agg(F.sum("count").alias("cell"))
    # One row per curve cell: at most 2 ** (bits * dimensions) of them, whatever the number of documents.
    cells = cells.select(
        "_curve",
        (F.sum("cell").over(Window.orderBy("_curve")) - F.col("cell")).alias("_cell_start"),
        F.sum("cell").over(Window.partitionBy()).alias("_total"),
    )
    starts = counts.join(F.broadcast(cells), "_curve").select(
        "_curve", "_slice", "_total",
        (F.col("_cell_start") + F.sum("count").over(Window.partitionBy("_curve").orderBy("_slice")) - F.col("count")).alias("_start"),
    )
    within = Window.partitionBy("_curve", "_slice").orderBy("_order", F.col("doc_id"))
    ranked = rows.join(starts, ["_curve", "_slice"]).withColumn("_rank", F.col("_start") + F.row_number().over(within) - 1)
    # The first `_total % shards` shards hold one row more than the others.
    small, larger = F.floor(F.col("_total") / shards), F.col("_total") % shards
    edge = larger * (small + 1)
    inside = F.col("_rank") < edge
    shard = F.when(inside, F.floor(F.col("_rank") / (small + 1))).otherwise(larger + F.floor((F.col("_rank") - edge) / F.greatest(small, F.lit(1))))
    first = F.when(inside, F.col("shard") * (small + 1)).otherwise(edge + (F.col("shard") - larger) * small)
    return (
        ranked.withColumn("shard", shard.cast("int"))
        .withColumn("slot", (F.col("_rank") - first).cast("long"))
        .select([F.col(f"`{c}`") for c in base.columns] + ["shard", "slot"])
    )


def in_shard_order(sharded_documents: DataFrame) -> DataFrame:
    """Lay rows out by shard and slot, so that each written file covers one run of the curve."""
    return sharded_documents.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
