"""From raw documents to a training corpus.

Five stages in order: drop documents of low quality, keep one of each group of near copies, drop
documents that contain benchmark items, repeat or thin out sources to their target weights, and
lay the result out in shards for fast filtered reads. Each stage takes (spark, docs, sf_dir),
works on all documents that the one before it kept, and returns a DataFrame with the columns of
`docs`; the last one adds shard and slot. Rows with NULLs, empty texts and repeated rows pass
through as each operator defines, and an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from exposurelab.llm import decontaminate, mixing, quality, sharding, simhash
from exposurelab.llm.common import read, saved

SHARDS = 40


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.keep_good(docs, read(spark, sf_dir, "labels"))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose SimHashes of 4-word shingles are linked by 4 bits or fewer."""
    return simhash.keep_one_of_each_group(docs, shingle=4, radius=4)


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return decontaminate.without_leaks(docs, read(spark, sf_dir, "benchmark"))


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's documents up to its word budget, repeating them if the budget allows."""
    return mixing.mixed_documents(docs)


def sharded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Order by source, language and length along a Hilbert curve and cut into equal shards."""
    return sharding.in_shard_order(sharding.sharded(docs, SHARDS))


STAGES = [
    ("quality classifier", good_documents),
    ("near-duplicate removal", distinct_documents),
    ("benchmark decontamination", clean_documents),
    ("source mixing", mixed_documents),
    ("sharding", sharded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result but the last is written and read again."""
    docs = read(spark, sf_dir, "documents")
    for k, (name, stage) in enumerate(STAGES):
        docs = stage(spark, docs, sf_dir)
        if k < len(STAGES) - 1:
            docs = saved(docs, name.replace(" ", "-"))
    return docs
