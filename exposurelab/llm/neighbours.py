"""Approximate nearest neighbours by multiprobe p-stable hashing.

A hash function projects vectors on a Gaussian direction and cuts the line into equal steps; a
table's bucket is one step along each of its directions. Near vectors often fall into the next
bucket, so a query also visits perturbed buckets, in the order of how likely they hold a
neighbour: by the squared distance from the query's projections to the bucket's edges. Candidates
of all tables are merged and ranked by their exact distance.

How far the visits go is not guessed: a sample of vectors shows which edge distance covers the
wanted share of true neighbours, and how many directions cost least at that distance. Vectors
without clusters need few directions and many visits; clustered ones are found in a few narrow
buckets. Every vector is filed, in the task that reads it, and every task looks up the buckets of
all queries among its own vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TABLES = 2
# Numbers of directions tried, fewest first.
DIRECTIONS = range(4, 18, 2)
# Width of a step in standard deviations of the projections.
STEP = 1.5
# Vectors used to set the hash widths and the reach of the visits, about.
SAMPLE = 8_000
RECALL = 0.98
QUERIES_AT_ONCE = 20_000
# Vectors that a task files at a time, about: what one look into a bucket is weighed against.
FILED_AT_ONCE = 10_000


@dataclass
class Filed:
    """Vectors sorted by bucket: `order` lists them, `buckets` the distinct codes and `starts` where each begins."""

    order: np.ndarray
    buckets: np.ndarray
    starts: np.ndarray

    @classmethod
    def by(cls, codes: np.ndarray) -> Filed:
        buckets, starts = np.unique(np.sort(codes), return_index=True)
        return cls(np.argsort(codes, kind="stable"), buckets, np.append(starts, len(codes)))

    def members(self, visits: np.ndarray) -> np.ndarray:
        """The vectors in the buckets `visits`, in that order."""
        at = np.minimum(np.searchsorted(self.buckets, visits), len(self.buckets) - 1)
        at = at[self.buckets[at] == visits]
        sizes = self.starts[at + 1] - self.starts[at]
        ends = np.cumsum(sizes)
        return self.order[np.repeat(self.starts[at] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


@dataclass
class HashTables:
    """Directions and offsets of each table, the lowest step and number of steps along each, and how far visits reach.

    The outermost steps are open: they also take what lies beyond them.
    """

    directions: np.ndarray
    offsets: np.ndarray
    lowest: np.ndarray
    steps: np.ndarray
    reach: float = 0.0

    @classmethod
    def over(cls, sample: np.ndarray, directions: np.ndarray, offsets: np.ndarray) -> HashTables:
        steps = np.floor(sample @ directions + offsets)
        lowest = steps.min(axis=1, keepdims=True)
        return cls(directions, offsets, lowest, (steps.max(axis=1, keepdims=True) - lowest + 1).astype(np.int64))

    def positions(self, vectors: np.ndarray) -> np.ndarray:
        """Positions in steps from the lowest one: tables x vectors x directions."""
        return np.clip(vectors @ self.directions + self.offsets - self.lowest, 0, self.steps)

    def homes(self, vectors: np.ndarray) -> np.ndarray:
        """The step along each direction that holds each vector."""
        return np.minimum(self.positions(vectors).astype(np.int64), self.steps - 1)

    def file(self, vectors: np.ndarray) -> list[Filed]:
        """The vectors by bucket, for each table."""
        codes = np.zeros((TABLES, len(vectors)), np.int64)
        for d, home in enumerate(np.moveaxis(self.homes(vectors), 2, 0)):
            codes = codes * self.steps[:, :, d] + home
        return [Filed.by(c) for c in codes]

    def visits(self, table: int, position: np.ndarray) -> np.ndarray:
        """Codes of the buckets within reach of a query's position, likeliest first."""
        codes, away = np.zeros(1, np.int64), np.zeros(1)
        for place, steps in zip(position, self.steps[table, 0]):
            total = away[:, None] + edge_distance(place, np.arange(steps))
            bucket, step = np.nonzero(total <= self.reach)
            codes, away = codes[bucket] * steps + step, total[bucket, step]
        return codes[np.argsort(away, kind="stable")]

    def candidates(self, filed: list[Filed], positions: np.ndarray) -> np.ndarray:
        """The filed vectors in the visited buckets of all tables, each once; `positions` is tables x directions."""
        return np.unique(np.concatenate([f.members(self.visits(t, positions[t])) for t, f in enumerate(filed)]))

    @classmethod
    def fit(cls, sample: np.ndarray, k: int, recall: float, seed: int = 11) -> HashTables:
        """Tables whose visits find the share `recall` of the k nearest in the sample at the least cost."""
        rng = np.random.default_rng(seed)
        directions = rng.normal(size=(TABLES, sample.shape[1], max(DIRECTIONS)))
        directions /= max(STEP * float(np.std(sample @ directions[0])), 1e-12)
        offsets = rng.uniform(size=(TABLES, 1, max(DIRECTIONS)))
        probes = sample[:: max(1, len(sample) // 400)]
        near = np.stack([np.argsort(np.square(sample - v).sum(axis=1), kind="stable")[: k + 1] for v in probes])
        best, least = None, np.inf
        for count in DIRECTIONS:
            tables = cls.over(sample, directions[:, :, :count], offsets[:, :, :count])
            positions = tables.positions(probes)
            away = edge_distance(positions[:, :, None], tables.homes(sample)[:, near]).sum(axis=3).min(axis=0)
            # A little more, as sums may differ in their last digits.
            tables.reach = float(np.quantile(away, recall, method="higher")) + 1e-9
            filed, some = tables.file(sample), range(0, len(probes), max(1, len(probes) // 20))
            looks = np.mean([sum(len(tables.visits(t, positions[t, q])) for t in range(TABLES)) for q in some])
            share = np.mean([len(tables.candidates(filed, positions[:, q])) for q in some]) / len(sample)
            cost = looks + share * FILED_AT_ONCE
            if cost >= least:
                break
            best, least = tables, cost
        return best


def edge_distance(position: np.ndarray, step: np.ndarray) -> np.ndarray:
    """Squared distance from a position to the nearest edge of a step, 0 inside it."""
    return np.square(np.maximum(np.abs(position - step - 0.5) - 0.5, 0))


def usable(vector: str) -> Column:
    """True for vectors that are not NULL or zero and whose components are all finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _search(batches: Iterator[pd.DataFrame], tables: HashTables, ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[pd.DataFrame]:
    positions = tables.positions(queries)
    for batch in batches:
        if not len(batch):
            continue
        names, vectors = batch["vec_id"].to_numpy(), np.stack(batch["embedding"]).astype(np.float64)
        filed, squares = tables.file(vectors), np.square(vectors).sum(axis=1)
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for q, query in enumerate(queries):
            near = tables.candidates(filed, positions[:, q])
            near = near[names[near] != ids[q]]
            if len(near) > 4 * k:
                rough = squares[near] - 2 * (vectors[near] @ query)
                near = near[rough <= np.partition(rough, k)[k] + 1e-9 * (1 + squares.max())]
            exact = np.sqrt(np.square(vectors[near] - query).sum(axis=1))
            best = np.lexsort((names[near], exact))[:k]
            found.append((np.full(len(best), ids[q]), names[near][best], exact[best]))
        columns = [np.concatenate(c) for c in zip(*found)]
        yield pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns)))


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, recall: float = RECALL) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest found for each row where `is_query` holds.

    `vectors` has vec_id and embedding. Score is the Euclidean distance in double precision; equal
    distances rank by smaller vec_id. Rows without an id or a usable vector take no part, nor do
    vectors of another length than most; a query's own id is never its neighbour. Queries are sent
    to the tasks in blocks of a fixed size.
    """
    good = vectors.where(usable("embedding") & F.col("vec_id").isNotNull()).select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    usual = good.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    length, total = usual or (0, 0)
    good = good.where(F.size("embedding") == length)
    queries = good.where(is_query).dropDuplicates(["vec_id"])
    asked = queries.count()
    blocks = asked // QUERIES_AT_ONCE + 1
    place = F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000))
    sample = good.where(place < min(1.0, SAMPLE / max(total, 1)) * 1_000_000).orderBy("vec_id").toPandas()
    empty = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if not len(sample) or not asked:
        return empty
    tables = HashTables.fit(np.stack(sample["embedding"]), k, recall)
    found = None
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)) == block).orderBy("vec_id").toPandas()
        if not len(rows):
            continue
        shared = vectors.sparkSession.sparkContext.broadcast((tables, rows["vec_id"].to_numpy(), np.stack(rows["embedding"])))

        def search(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            return _search(batches, *shared.value, k)

        part = good.mapInPandas(search, "query_id long, vec_id long, score double")
        found = part if found is None else found.unionByName(part)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
