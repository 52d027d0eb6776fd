"""Near-duplicate groups by SimHash: fingerprints that differ in few bits are linked.

A fingerprint has one bit for each bit of the shingles' hashes, set if most shingles set it.
Links are found by exact comparison of tiles of fingerprints (exclusive-or and a bit count over
whole NumPy arrays). Two things spare comparisons without losing a link:

* Fingerprints within `radius` bits agree entirely on at least one of `radius + 1` pieces, so
  tiles are only formed among fingerprints that share a piece.
* The numbers of set bits of two linked fingerprints differ by at most `radius`. A crowded piece
  is cut into tiles by that number, and tile pairs further apart are never built.

Equal texts have equal fingerprints and are reduced to one before any comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposurelab.llm.common import saved
from exposurelab.llm.components import components

SEED = 42
TILE = 2048
LANES = np.uint64(0x0101010101010101)
HASHES_AT_ONCE = 255 * 4096


def bit_totals(hashes: np.ndarray) -> np.ndarray:
    """How many of the 64-bit hashes set each bit, lowest bit first.

    Eight byte-wide counters share one 64-bit word; 255 rows are the most that cannot overflow.
    """
    padded = np.zeros(-(-len(hashes) // 255) * 255, dtype=np.uint64)
    padded[: len(hashes)] = hashes
    rows = padded.reshape(-1, 255)
    totals = np.empty((8, 8), dtype=np.int64)
    for shift in range(8):
        lanes = ((rows >> np.uint64(shift)) & LANES).sum(axis=1, dtype=np.uint64)
        totals[:, shift] = lanes.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return totals.ravel()


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of a whole text as an unsigned 64-bit number; 0 if it has no words."""
    from xxhash import xxh64_intdigest

    words = b" ".join((text or "").encode("utf-8", "replace").lower().split())
    if not words:
        return 0
    gaps = np.flatnonzero(np.frombuffer(words, dtype=np.uint8) == 32)
    starts = np.concatenate(([0], gaps + 1))
    ends = np.concatenate((gaps, [len(words)]))
    width = min(shingle, len(starts))
    starts, ends = starts[: len(starts) - width + 1], ends[width - 1 :]
    totals = np.zeros(64, dtype=np.int64)
    for k in range(0, len(starts), HASHES_AT_ONCE):
        spans = zip(starts[k : k + HASHES_AT_ONCE].tolist(), ends[k : k + HASHES_AT_ONCE].tolist())
        totals += bit_totals(np.fromiter((xxh64_intdigest(words[a:b], SEED) for a, b in spans), dtype=np.uint64))
    return int(np.packbits(2 * totals > len(starts), bitorder="little").view("<u8")[0])


def with_fingerprint(documents: DataFrame, shingle: int = 4, text: str = "text") -> DataFrame:
    """Add `fingerprint` as a signed 64-bit number; a NULL text counts as empty."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        values = np.fromiter((fingerprint(t, shingle) for t in texts), dtype=np.uint64, count=len(texts))
        return pd.Series(values.view(np.int64))

    return documents.withColumn("fingerprint", simhash(F.col(text)))


def linked_roots(left: np.ndarray, right: np.ndarray | None, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Compare two tiles (or one with itself) and return links that join the same groups as all links would.

    Each fingerprint in a group of several is linked to one root of the group, so a tile of n
    near copies gives n - 1 links, not n squared.
    """
    nodes = left if right is None else np.concatenate((left, right))
    others = left if right is None else right
    near = np.bitwise_count(left[:, None] ^ others[None, :]) <= radius
    i, j = np.nonzero(near)
    j = j + (0 if right is None else len(left))
    i, j = i[i < j], j[i < j]
    root = np.arange(len(nodes))
    while len(i):
        low = np.minimum(root[i], root[j])
        before = root.copy()
        np.minimum.at(root, root[i], low)
        np.minimum.at(root, root[j], low)
        root = root[root]
        if (root == before).all() and (root[i] == root[j]).all():
            break
    moved = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[moved], nodes[root[moved]]


def _compare(batches: Iterator[pd.DataFrame], radius: int) -> Iterator[pd.DataFrame]:
    """Rows come sorted by `pair`; a pair's rows may span batches."""

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        pair, value, side = rows["pair"].to_numpy(), rows["fingerprint"].to_numpy().view(np.uint64), rows["side"].to_numpy()
        cuts = np.flatnonzero(pair[1:] != pair[:-1]) + 1
        found = []
        for a, b in zip([0, *cuts], [*cuts, len(pair)]):
            if b - a > 1:
                tile, sides = value[a:b], side[a:b]
                first = sides == 0
                found.append(linked_roots(tile[first], None if first.all() else tile[~first], radius))
        a = np.concatenate([x for x, _ in found] or [np.empty(0, np.uint64)]).view(np.int64)
        b = np.concatenate([x for _, x in found] or [np.empty(0, np.uint64)]).view(np.int64)
        return pd.DataFrame({"a": a, "b": b})

    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        open_pair = rows["pair"].iloc[-1] if len(rows) else None
        whole = rows["pair"] != open_pair
        yield links(rows[whole])
        rest = rows[~whole]
    if rest is not None:
        yield links(rest)


def links(fingerprints: DataFrame, radius: int = 4, tile: int = TILE) -> DataFrame:
    """Links (a, b) between distinct fingerprints that join exactly those within `radius` bits, directly or by chains."""
    pieces = radius + 1
    edges = [64 * k // pieces for k in range(pieces + 1)]
    value = F.col("fingerprint")
    shared = fingerprints.select(
        "fingerprint",
        F.bit_count("fingerprint").alias("ones"),
        F.explode(F.array(*[
            F.struct(F.lit(k).alias("piece"), F.shiftrightunsigned(F.shiftleft(value, 64 - edges[k + 1]), 64 - edges[k + 1] + edges[k]).alias("bits"))
            for k in range(pieces)
        ])).alias("key"),
    ).select("fingerprint", "ones", "key.piece", "key.bits")
    counts = saved(shared.groupBy("piece", "bits", "ones").count(), "tile-counts")
    totals = counts.groupBy("piece", "bits").agg(F.sum("count").alias("total")).where("total > 1")
    few = shared.join(totals.where(F.col("total") <= tile), ["piece", "bits"]).select(
        F.xxhash64("piece", "bits").alias("pair"), "fingerprint", F.lit(0).alias("side")
    )
    # Crowded pieces: tiles by number of set bits, further cut by a hash where one number alone fills more than a tile.
    parts = counts.join(totals.where(F.col("total") > tile), ["piece", "bits"]).select(
        "piece", "bits", "ones", F.ceil(F.col("count") / tile).cast("int").alias("parts")
    )
    tiles = parts.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    one, two = tiles.alias("one"), tiles.alias("two")
    near = one.join(two, [F.col("one.piece") == F.col("two.piece"), F.col("one.bits") == F.col("two.bits")]).where(
        F.col("two.ones").between(F.col("one.ones"), F.col("one.ones") + radius)
        & ((F.col("one.ones") < F.col("two.ones")) | (F.col("one.part") <= F.col("two.part")))
    )
    pair = F.xxhash64("one.piece", "one.bits", "one.ones", "one.part", "two.ones", "two.part").alias("pair")
    same = (F.col("one.ones") == F.col("two.ones")) & (F.col("one.part") == F.col("two.part"))
    seats = near.select("one.piece", "one.bits", "one.ones", "one.part", pair, F.lit(0).alias("side")).unionByName(
        near.where(~same).select("two.piece", "two.bits", "two.ones", "two.part", pair, F.lit(1).alias("side"))
    )
    crowded = (
        shared.join(parts, ["piece", "bits", "ones"])
        .withColumn("part", F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int"))
        .join(seats, ["piece", "bits", "ones", "part"])
        .select("pair", "fingerprint", "side")
    )
    return (
        few.unionByName(crowded)
        .repartition("pair")
        .sortWithinPartitions("pair")
        .mapInPandas(lambda batches: _compare(batches, radius), "a long, b long")
    )


def near_duplicates(documents: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every document.

    component_id is the smallest doc_id reachable over links of at most `radius` differing bits.
    NULL and empty texts share the fingerprint 0 and are linked like any other; repeated rows stay
    repeated. A document without an id gets the group's smallest id, or NULL if the group has none.
    """
    marked = saved(with_fingerprint(documents.select("doc_id", "text"), shingle).select("doc_id", "fingerprint"), "fingerprints")
    distinct = saved(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = saved(components(links(distinct.select("fingerprint"), radius)), "fingerprint-roots")
    linked = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint")
    firsts = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    moved = roots.join(firsts, "root").select(F.col("node").alias("fingerprint"), "component_id")
    ids = distinct.join(moved, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "first_id").alias("component_id")
    )
    return marked.join(ids, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each_group(documents: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """The documents without near copies: of each group the row with the smallest id stays, once.

    Rows without an id cannot be told apart and all stay.
    """
    kept = near_duplicates(documents, shingle, radius).where("doc_id = component_id").select("doc_id").distinct()
    chosen = documents.join(kept, "doc_id").dropDuplicates(["doc_id"])
    return chosen.unionByName(documents.where("doc_id IS NULL")).select([F.col(f"`{c}`") for c in documents.columns])
