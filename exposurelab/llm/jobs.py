"""The text operators bound to the tables of a data folder.

Every job takes (spark, base_dir) and returns one row per input row, or per result, with compact
columns that can be compared between runs.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exposurelab.llm import decontaminate, filter_audit, language, mixing, neighbours, quality, sharding, simhash, surrogates, tokens, toxicity
from exposurelab.llm.common import id_bucket, read


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's SimHash (16 hex digits) and the smallest id among its near copies."""
    found = simhash.near_duplicates(read(spark, base_dir, "documents"), shingle=4, radius=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document the mix takes, and the budget of its source."""
    mixed = mixing.mix(read(spark, base_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source")


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's shard and slot out of 40 shards of equal row counts along the metadata curve."""
    text = F.coalesce("text", F.lit(""))
    # Measured before ranking, so that the texts themselves are not shuffled.
    measured = read(spark, base_dir, "documents").withColumns(
        {"size": (F.octet_length(text) + 16).cast("long"), "text_crc32": F.crc32(text.cast("binary"))}
    )
    return sharding.sharded(measured, shards=40).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each (document, benchmark item) where the document contains the item, with the share of its shingles found."""
    found = decontaminate.with_leaks(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.item_id", "leak.containment")


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, learnt from four fifths of the labelled ids; the rest are marked held out."""
    documents, held_out = read(spark, base_dir, "documents"), id_bucket("doc_id", 5) == 0
    model = quality.fit(documents, read(spark, base_dir, "labels").where(~held_out))
    scored = quality.with_score(documents, model)
    predicted = (F.col("score") >= quality.REJECT_BELOW).cast("int")
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", predicted.alias("predicted"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth vector id."""
    return neighbours.nearest(read(spark, base_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def token_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Position, length and checksum of each document's token ids, read back from the written shards."""
    return tokens.read_back(tokens.token_shards(read(spark, base_dir, "documents"), tokens.tokenizer_file()))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from two thirds of the labelled ids; the rest are marked held out."""
    documents, held_out = read(spark, base_dir, "documents"), id_bucket("doc_id", 3) == 1
    scored = toxicity.with_toxicity(documents, toxicity.learn(documents, read(spark, base_dir, "labels").where(~held_out)))
    predicted = (F.col("toxicity") >= toxicity.TOXIC_FROM).cast("int")
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"), predicted.alias("predicted"))


def documents_with_surrogates(spark: SparkSession, base_dir: str, key: str = "surrogates") -> DataFrame:
    """Every document with its personal data replaced, and the number of mentions replaced."""
    return surrogates.with_surrogates(read(spark, base_dir, "documents"), key).select("doc_id", "text", "replaced")


FILTER_COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def filter_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each of five quality filters removes per source, at every step of all their 120 orders."""
    found = filter_audit.audit(read(spark, base_dir, "documents"), read(spark, base_dir, "labels"))
    return found.select("part", "filter_order", "step", *FILTER_COUNTS)


def filter_interactions_sql() -> str:
    """DuckDB SQL that states the same counts over the tables `documents` and `labels`."""
    return resources.files("exposurelab.llm").joinpath("filter_audit.sql").read_text()


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learnt from three quarters of the ids; the rest are marked held out."""
    documents, held_out = read(spark, base_dir, "documents"), id_bucket("doc_id", 4) == 2
    found = language.with_language(documents.select("doc_id", "text"), language.learn(documents.where(~held_out)))
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")
