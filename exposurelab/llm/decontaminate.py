"""Finding benchmark items inside training documents.

An item is found in a document when the document holds at least `threshold` of the item's
five-word shingles. Comparing MinHash signatures of an item and of a long document would miss
short items, because the document's own shingles win almost every minimum. So only items are
sketched: the lowest hashes of an item's shingles are looked up among all shingles of a document.
Items are partitioned by size, and each partition's sketch is just long enough that an item at
the threshold must share one of its hashes with the document, so no leak is lost. Every
candidate is then verified by comparing whole shingles.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE = 5
THRESHOLD = 0.8
# Characters of benchmark text held by each task at once; a larger benchmark is searched in blocks.
BLOCK_CHARS = 32_000_000
_WORD = re.compile(r"\w+")


def shingle_codes(ids: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and start positions of the shingles all of whose words are known (id above 0)."""
    count = len(ids) - width + 1
    if count < 1:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    code, known = np.zeros(count, np.uint64), np.ones(count, bool)
    for k in range(width):
        part = ids[k : k + count]
        code = code * np.uint64(0x9E3779B97F4A7C15) + part.astype(np.uint64)
        known &= part > 0
    at = np.flatnonzero(known)
    code = code[at]
    for shift in (30, 27):
        code = (code ^ (code >> np.uint64(shift))) * np.uint64(0xBF58476D1CE4E5B9)
    return code ^ (code >> np.uint64(31)), at


def sketch_length(size: int, threshold: float) -> int:
    """Lowest hashes to keep for items in the same size partition (between two powers of two) as `size`.

    An item at the threshold lacks at most (1 - threshold) of its shingles; one more than that
    cannot all be missing.
    """
    largest = (1 << size.bit_length()) - 1
    return int((1 - threshold) * largest + 1e-9) + 1


@dataclass
class ItemIndex:
    """Sketches of one block of benchmark items, by shingle width (items shorter than a shingle are one shingle)."""

    threshold: float = THRESHOLD
    words: dict[str, int] = field(default_factory=dict)
    items: list[tuple[int, int, np.ndarray]] = field(default_factory=list)
    sketches: dict[int, dict[int, list[int]]] = field(default_factory=lambda: defaultdict(lambda: defaultdict(list)))
    sorted_codes: dict[int, np.ndarray] = field(default_factory=dict)

    @classmethod
    def build(cls, rows: list[tuple[int, str | None]], threshold: float = THRESHOLD, shingle: int = SHINGLE) -> ItemIndex:
        index = cls(threshold)
        for item_id, text in rows:
            found = _WORD.findall((text or "").lower())
            if not found:
                continue
            ids = np.array([index.words.setdefault(w, len(index.words) + 1) for w in found])
            width = min(shingle, len(ids))
            shingles = np.unique(np.lib.stride_tricks.sliding_window_view(ids, width), axis=0)
            codes = np.sort(np.concatenate([shingle_codes(s, width)[0] for s in shingles]))
            for code in codes[: sketch_length(len(codes), threshold)].tolist():
                index.sketches[width][code].append(len(index.items))
            index.items.append((item_id, width, shingles))
        index.sketches = {w: dict(s) for w, s in index.sketches.items()}
        index.sorted_codes = {w: np.sort(np.fromiter(s, np.uint64, len(s))) for w, s in index.sketches.items()}
        return index

    def find(self, text: str | None) -> list[dict]:
        """Items that the text contains, each with the share of its shingles found."""
        words = _WORD.findall((text or "").lower())
        ids = np.fromiter(map(self.words.get, words, repeat(0)), np.int64, len(words))
        hits = []
        for width, wanted in self.sorted_codes.items():
            codes, at = shingle_codes(ids, width)
            place = np.minimum(np.searchsorted(wanted, codes), len(wanted) - 1)
            met = np.unique(codes[wanted[place] == codes]).tolist()
            candidates = {i for code in met for i in self.sketches[width][code]}
            if not candidates:
                continue
            windows = np.lib.stride_tricks.sliding_window_view(ids, width)[at]
            own = set(map(tuple, windows.tolist()))
            for i in sorted(candidates):
                item_id, _, shingles = self.items[i]
                share = sum(s in own for s in map(tuple, shingles.tolist())) / len(shingles)
                if share >= self.threshold:
                    hits.append({"item_id": item_id, "containment": share})
        return hits


def _search(index: Broadcast) -> Column:
    @F.pandas_udf("array<struct<item_id: bigint, containment: double>>")
    def search(texts: pd.Series) -> pd.Series:
        return pd.Series([index.value.find(t) for t in texts])

    return search(F.col("text"))


def with_leaks(documents: DataFrame, benchmark: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Add `leaks`, an array of (item_id, containment), empty for clean documents.

    Words are compared in lower case without punctuation. NULL and empty texts contain nothing,
    NULL and empty items are in nothing, and repeated items are each reported. A column named
    leaks is replaced.
    """
    spark = documents.sparkSession
    chars = benchmark.agg(F.coalesce(F.sum(F.length("text") + 16), F.lit(0))).first()[0]
    blocks = chars // BLOCK_CHARS + 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = []
    for k in range(blocks):
        rows = benchmark.where(block == k).select("item_id", "text").collect()
        found.append(_search(spark.sparkContext.broadcast(ItemIndex.build([tuple(r) for r in rows], threshold))))
    return documents.drop("leaks").withColumn("leaks", F.concat(*found))


def without_leaks(documents: DataFrame, benchmark: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that contain no benchmark item."""
    return with_leaks(documents, benchmark, threshold).where(F.size("leaks") == 0).select([F.col(f"`{c}`") for c in documents.columns])
