"""How quality filters interact when they are applied one after another.

What a filter removes depends on the filters before it. This audit applies a set of filters to
every document once, keeps one bit per filter, and counts documents per source and combination of
bits. A recursive query then extends every order of filters letter by letter from those counts
alone, so that all orders of all filters cost one pass over the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exposurelab.llm.common import saved

_SPACE = r"[\x20\x09-\x0D]+"
LETTERS = "ABCDE"
_REPEATED = LETTERS.index("E")


def _text_failures(text: Column) -> Column:
    """Bits 0 to 3: what fails by the text alone.

    A: under 200 words. B: under half of the words are distinct. C: over 2% of the characters are
    capitals A to Z. D: holds one of the characters # $ % & * |.
    """
    words = F.array_remove(F.split(text, _SPACE), "")
    tests = [
        lambda w: F.size(w) < 200,
        lambda w: 100 * F.size(F.array_distinct(w)) < 50 * F.size(w),
        lambda w: 100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 2 * F.length(text),
        lambda w: text.rlike("[#$%&*|]"),
    ]
    # The words are bound once, in a one-element array, instead of being split anew for every test.
    bits = F.transform(F.array(words), lambda w: sum(F.when(test(w), 1 << k).otherwise(0) for k, test in enumerate(tests)))
    return bits[0]


def failure_cells(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, mask, documents, good, toxic): documents per source and combination of failed filters.

    Bit k of `mask` stands for letter k of LETTERS. Filter E fails a document whose text also
    belongs to a smaller doc_id; rows that repeat the smallest id pass, and rows without an id
    rank behind all others. NULL texts are empty, and NULL sources count under the empty name. A
    document labelled more than once counts by its larger label; labels other than 1 count as
    unlabelled. Other columns of both tables are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    once = labels.groupBy(F.col("doc_id").alias("_id")).agg(
        (F.max("quality") == 1).cast("int").alias("good"), (F.max("toxic") == 1).cast("int").alias("toxic")
    )
    measured = documents.select(
        F.col("doc_id").alias("_id"),
        F.coalesce("source", F.lit("")).alias("part"),
        F.sha2(text, 256).alias("copy"),
        _text_failures(text).alias("mask"),
    ).join(once, "_id", "left")
    # Copies are counted by source and label before they meet, so that a text with millions of
    # copies brings a few rows per source to one task.
    place = F.struct(F.col("_id").isNull().alias("unnamed"), F.col("_id").alias("id"))
    keys = ["copy", "mask", "part", "good", "toxic"]
    named = measured.groupBy(*keys, "_id").agg(F.count(F.lit(1)).alias("n"))
    counted = named.groupBy(*keys).agg(F.sum("n").alias("n"), F.min(F.struct(place.alias("place"), "n")).alias("first"))
    earliest = counted.groupBy("copy").agg(F.min("first.place").alias("place"))
    firsts = counted.join(earliest, "copy").where(F.col("first.place") == F.col("place"))
    repeated = F.lit(1 << _REPEATED)
    cells = (
        counted.select("part", F.col("mask").bitwiseOR(repeated).alias("mask"), "good", "toxic", "n")
        .unionByName(firsts.select("part", F.col("mask").bitwiseOR(repeated).alias("mask"), "good", "toxic", (-F.col("first.n")).alias("n")))
        .unionByName(firsts.select("part", "mask", "good", "toxic", F.col("first.n").alias("n")))
    )
    held = lambda flag: F.sum(F.when(F.col(flag) == 1, F.col("n")).otherwise(0))
    return cells.groupBy("part", "mask").agg(F.sum("n").alias("documents"), held("good").alias("good"), held("toxic").alias("toxic"))


def _total(counts: str, condition: str) -> str:
    """SQL for the sum of an array of counts over all combinations `m` that meet a condition."""
    return f"aggregate(sequence(0, size({counts}) - 1), 0L, (total, m) -> total + IF({condition}, {counts}[m], 0L))"


_FAILS_HERE = "m & f.bit != 0 AND m & s.applied = 0"
_STEPS = f"""
WITH RECURSIVE steps(part, prefix, step, applied, kept, removed, redundant, unique_fails, good_lost, toxic_lost) AS (
  SELECT part, '', 0, 0, 0L, 0L, 0L, 0L, 0L, 0L FROM {{cells}}
  UNION ALL
  SELECT s.part, s.prefix || f.letter, s.step + 1, s.applied | f.bit,
    {_total("c.documents", "m & (s.applied | f.bit) = 0")},
    {_total("c.documents", _FAILS_HERE)},
    {_total("c.documents", "m & f.bit != 0 AND m & s.applied != 0")},
    c.documents[f.bit],
    {_total("c.good", _FAILS_HERE)},
    {_total("c.toxic", _FAILS_HERE)}
  FROM steps s
  JOIN {{filters}} f ON s.applied & f.bit = 0
  JOIN {{cells}} c ON c.part = s.part
)
SELECT * FROM steps WHERE step > 0
"""
_ROW_LIMIT = "spark.sql.cteRecursionRowLimit"


def every_order(cells: DataFrame) -> DataFrame:
    """One row per part, order of all filters and step, from the counts of `failure_cells`.

    kept: documents left after the step. removed: removed by it. redundant: fail its filter but
    were removed earlier. unique_fails: fail its filter alone. good_lost, toxic_lost: those among
    the removed. shapley: what its filter removes, summed over all orders. An empty table of cells
    gives no rows.
    """
    spark = cells.sparkSession
    masks = F.sequence(F.lit(0), F.lit((1 << len(LETTERS)) - 1))

    def by_mask(name: str) -> Column:
        held = F.map_from_entries(F.collect_list(F.struct("mask", name)))
        return F.transform(masks, lambda m: F.coalesce(F.try_element_at(held, m), F.lit(0))).alias(name)

    # At most one count per combination and source: some hundred numbers for each source.
    wide = saved(cells.groupBy("part").agg(by_mask("documents"), by_mask("good"), by_mask("toxic")), "failure-cells")
    filters = spark.createDataFrame([(letter, 1 << k) for k, letter in enumerate(LETTERS)], "letter string, bit int")
    limit = spark.conf.get(_ROW_LIMIT)
    # The recursion yields a fixed number of rows per source; sources may be many.
    spark.conf.set(_ROW_LIMIT, "-1")
    try:
        steps = saved(spark.sql(_STEPS, cells=wide, filters=filters), "filter-steps")
    finally:
        spark.conf.set(_ROW_LIMIT, limit)
    # A prefix is shared by every order that begins with it.
    complete = steps.where(F.col("step") == len(LETTERS)).select("part", F.col("prefix").alias("filter_order"))
    places = complete.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(LETTERS)))))
    orders = places.withColumn("prefix", F.expr("left(filter_order, step)")).join(steps.drop("applied"), ["part", "step", "prefix"])
    letter = F.right("prefix", F.lit(1))
    shapley = orders.groupBy("part", letter.alias("letter")).agg(F.sum("removed").alias("shapley"))
    return orders.withColumn("letter", letter).join(shapley, ["part", "letter"]).drop("letter", "prefix")


def audit(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts for every source, order of the five filters and step; see `failure_cells` and `every_order`."""
    return every_order(saved(failure_cells(documents, labels), "failed-filters"))
