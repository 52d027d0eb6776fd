"""Guardrail reports: did the experiment change how many submissions were abandoned?"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposurelab.config import StudyConfig
from exposurelab.functions.time import lit_ts
from exposurelab.operators.catalog import in_study_provider, provider_codes, submission_counts_year


def abandonment_shift(counts: DataFrame, year: int) -> DataFrame:
    """Per provider: change in the unfinished share (a fraction) and count, during minus before.

    `counts` are submission counts. A provider lacking either period gets NULL in both columns.
    """
    c = counts.where(F.col("year") == year)
    per = c.groupBy("provider", "timeframe").agg(
        F.sum(F.when(F.col("pp_submit_finished") == "not_finished", F.col("num_pps")).otherwise(0)).alias("u"),
        F.sum("num_pps").alias("t"),
    )
    share = F.try_divide(F.col("u").cast("double"), F.col("t").cast("double"))

    def at(tf: str, value) -> F.Column:
        return F.max(F.when(F.col("timeframe") == tf, value))

    out = per.groupBy("provider").agg(
        (at("during_exp", share) - at("pre_exp", share)).alias("perc_diff"),
        (at("during_exp", F.col("u")) - at("pre_exp", F.col("u"))).cast("bigint").alias("raw_diff"),
    )
    return out.select("provider", "perc_diff", "raw_diff")


def _during_minus_pre(counts: DataFrame, year: int, name: str) -> DataFrame:
    c = counts.where(F.col("year") == year)
    during = F.sum(F.when(F.col("timeframe") == "during_exp", F.col("num_pps")))
    pre = F.sum(F.when(F.col("timeframe") == "pre_exp", F.col("num_pps")))
    return c.groupBy("provider").agg((during - pre).cast("bigint").alias(name))


def year_over_year_shift(counts: DataFrame, year: int) -> DataFrame:
    """Per provider of the study year: during-minus-before submissions, next to the year before.

    Providers only seen in the earlier year are left out; the NULL provider is matched to itself.
    """
    now = _during_minus_pre(counts, year, f"during_pre_diff_{year}")
    before = _during_minus_pre(counts, year - 1, f"during_pre_diff_{year - 1}").withColumnRenamed("provider", "_p")
    joined = now.join(before, now["provider"].eqNullSafe(before["_p"]), "left")
    return joined.select("provider", f"during_pre_diff_{year}", f"during_pre_diff_{year - 1}")


_WEEK = 7 * 24 * 3600 * 1_000_000
_SPAN = 5


def abandonment_shift_history(preprint: DataFrame, provider: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Each provider's change in the unfinished share next to the changes around all earlier weeks.

    An earlier start lies a whole number of weeks, five or more, before the experiment; its change
    compares the 35 days before it with the 35 days from it on, both ends included. as_large counts
    the earlier changes at least as large as the experiment's, which says how unusual that one is.
    Items are counted per week first, so each week's counts, not its items, serve ten starts.
    """
    since = F.unix_micros("created") - F.unix_micros(lit_ts(cfg.experiment_start))
    unfinished = F.col("machine_state").eqNullSafe("initial").cast("long")
    weeks = (
        preprint.where(in_study_provider(cfg) & (F.col("created") <= lit_ts(cfg.experiment_start)))
        .select("provider_id", F.floor(since / _WEEK).alias("week"), (F.pmod(since, F.lit(_WEEK)) == 0).alias("edge"), unfinished.alias("u"))
        .groupBy("provider_id", "week", "edge")
        .agg(F.sum("u").alias("u"), F.count(F.lit(1)).alias("t"))
        .join(provider_codes(provider), "provider_id", "left")
    )
    # The first instant of a week also closes the 35 days of the start five weeks earlier.
    first = F.col("week") - F.when(F.col("edge"), _SPAN).otherwise(_SPAN - 1)
    starts = weeks.select(F.col("pp_provider").alias("provider"), "week", "u", "t", F.explode(F.sequence(first, F.col("week") + _SPAN)).alias("start"))
    during = F.col("start") <= F.col("week")
    share = lambda period: F.try_divide(F.sum(F.when(period, F.col("u"))).cast("double"), F.sum(F.when(period, F.col("t"))).cast("double"))
    changes = starts.where(F.col("start") <= -_SPAN).groupBy("provider", "start").agg((share(during) - share(~during)).alias("change"))
    now = abandonment_shift(submission_counts_year(preprint, provider, cfg), cfg.year).select(F.col("provider").alias("name"), "perc_diff")
    as_large = F.count(F.when(F.abs("change") >= F.abs("perc_diff") - 1e-9, 1))
    return (
        now.join(changes.where(F.col("change").isNotNull()), F.col("name").eqNullSafe(F.col("provider")), "left")
        .groupBy(F.col("name").alias("provider"), "perc_diff")
        .agg(
            F.count("change").alias("starts"), F.when(F.col("perc_diff").isNotNull(), as_large).alias("as_large"),
            F.min("change").alias("lowest"), F.max("change").alias("highest"),
        )
    )
