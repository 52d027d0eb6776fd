"""Named jobs on the study's mixed models: fits, comparisons, predictions and blinded fits.

Every job takes (spark, base_dir) like those in `jobs`. The fits maximise a Laplace approximation
of the marginal likelihood; a model without a finite optimum is marked as not converged.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exposurelab.config import DEFAULT, StudyConfig
from exposurelab.models.checks import CHECK_SCHEMA, WAIC_SCHEMA
from exposurelab.models.checks import predictive_check as check_predictions
from exposurelab.models.checks import waic as score_waic
from exposurelab.models.design import blind_model_frame, design_matrix, permuted
from exposurelab.models.family import (
    CROSSED, FIXED_MODELS, MIXED_MODELS, MODELS, cell_predictions, correlations, with_study_priors, without_groups,
)
from exposurelab.models.glm import CLUSTERED_SCHEMA, RESULT_SCHEMA, clustered_errors, clustered_rows, fit_logistic
from exposurelab.models.laplace import Data, MixedFit, fit_mixed
from exposurelab.operators import attributes, exposure
from exposurelab.plans.study import Study
from exposurelab.session import checkpoint_dir
from exposurelab.sources.csv_io import export_folder


def crossed_frame(exposures: DataFrame) -> DataFrame:
    """All exposures in the form of the model frame, without a download total."""
    return exposures.select(
        "guid", "pp_provider", "participant_id", "coi_shown", "has_coi", F.col("article_doi").isNotNull().alias("pp_published"),
        "download", F.lit(0.0).alias("download_scaled_mean"),
    )


class Designs:
    """Model inputs that are already saved: of single viewers, and of all exposures for the crossed model."""

    def __init__(self, single: DataFrame | None = None, crossed: DataFrame | None = None):
        self.single, self.crossed = single, crossed

    def design(self, name: str) -> DataFrame:
        return self.crossed if name == CROSSED else self.single

    def mixed(self, name: str) -> MixedFit:
        return fit_mixed(Data.prepare(self.design(name), MIXED_MODELS[name]))

    def checked(self, name: str) -> MixedFit:
        """A fit of any model of the family, in the form that the checks take."""
        if name in MIXED_MODELS:
            return self.mixed(name)
        return without_groups(self.single, fit_logistic(self.single, priors=FIXED_MODELS[name]))

    def each(self, names, work) -> list:
        """`work`(name) for every model, in order. The passes of a fit are short, so several fits share the cluster."""
        for name in names:
            self.design(name)
        with ThreadPoolExecutor(len(names)) as pool:
            return list(pool.map(work, names))


class Fits(Designs):
    """The model inputs of one study, each computed and saved when first needed."""

    def __init__(self, spark: SparkSession, base_dir: str, cfg: StudyConfig | None = None, denylist=None):
        self.study = Study.load(spark, base_dir, cfg or DEFAULT, denylist=denylist)
        checkpoint_dir(spark)

    @cached_property
    def single(self) -> DataFrame:
        return design_matrix(self.study.model_frame).checkpoint()

    @cached_property
    def crossed(self) -> DataFrame:
        return design_matrix(crossed_frame(self.study.exposures)).checkpoint()


def item_intercept_fit(spark: SparkSession, base_dir: str, cfg: StudyConfig | None = None, denylist=None) -> DataFrame:
    """Logistic mixed model with a random intercept per item."""
    return Fits(spark, base_dir, cfg, denylist).mixed("item_intercept_fit").to_frame(spark)


def item_provider_intercept_fit(spark: SparkSession, base_dir: str, cfg: StudyConfig | None = None, denylist=None) -> DataFrame:
    """Logistic mixed model with random intercepts for items nested in providers."""
    return Fits(spark, base_dir, cfg, denylist).mixed("item_provider_intercept_fit").to_frame(spark)


def item_slope_fit(spark: SparkSession, base_dir: str, cfg: StudyConfig | None = None, denylist=None) -> DataFrame:
    """Correlated random intercept and arm slope per item, plus provider intercepts."""
    return Fits(spark, base_dir, cfg, denylist).mixed("item_slope_fit").to_frame(spark)


def provider_interaction_slope_fit(spark: SparkSession, base_dir: str, cfg: StudyConfig | None = None, denylist=None) -> DataFrame:
    """Adds correlated provider slopes for arm, attribute and their interaction to the item slope model."""
    return Fits(spark, base_dir, cfg, denylist).mixed("provider_interaction_slope_fit").to_frame(spark)


def item_participant_crossed_fit(spark: SparkSession, base_dir: str, cfg: StudyConfig | None = None, denylist=None) -> DataFrame:
    """Crossed random intercepts for items and participants over all exposures, without the download total."""
    return Fits(spark, base_dir, cfg, denylist).mixed(CROSSED).to_frame(spark)


def waic(spark: SparkSession, base_dir: str, cfg: StudyConfig | None = None, denylist=None, models=MODELS) -> DataFrame:
    """WAIC of every fitted model; only models of the same rows can be compared, so not the crossed one with the rest."""
    fits = Fits(spark, base_dir, cfg, denylist)
    return spark.createDataFrame(fits.each(models, lambda name: score_waic(fits.checked(name), name)), WAIC_SCHEMA)


def predictive_check(spark: SparkSession, base_dir: str, cfg: StudyConfig | None = None, denylist=None, models=MODELS) -> DataFrame:
    """Observed download share and median next to those replicated from every fitted model."""
    fits = Fits(spark, base_dir, cfg, denylist)
    found = fits.each(models, lambda name: check_predictions(fits.checked(name), name))
    return spark.createDataFrame([row for rows in found for row in rows], CHECK_SCHEMA)


def mixed_predictions(spark: SparkSession, base_dir: str, cfg: StudyConfig | None = None, denylist=None) -> DataFrame:
    """Download chances per arm and attribute from every mixed model: for a typical item, and averaged over all exposures."""
    fits = Fits(spark, base_dir, cfg, denylist)
    found = fits.each(tuple(MIXED_MODELS), lambda name: cell_predictions(name, fits.mixed(name), fits.design(name)))
    schema = "model STRING, coi_shown BOOLEAN, has_coi BOOLEAN, predicted DOUBLE, lower DOUBLE, upper DOUBLE, average DOUBLE"
    return spark.createDataFrame([row for rows in found for row in rows], schema)


def mixed_fit_predictions(spark: SparkSession, base_dir: str, cfg: StudyConfig | None = None, denylist=None) -> DataFrame:
    """Download chance with its 95% interval per arm and attribute for a typical item, from every mixed model."""
    fits = Fits(spark, base_dir, cfg, denylist)
    found = fits.each(tuple(MIXED_MODELS), lambda name: cell_predictions(name, fits.mixed(name), fits.design(name), averages=False))
    schema = "model STRING, coi_shown BOOLEAN, has_coi BOOLEAN, predicted DOUBLE, lower DOUBLE, upper DOUBLE"
    return spark.createDataFrame([row for rows in found for row in rows], schema)


def parameter_correlations(spark: SparkSession, base_dir: str, cfg: StudyConfig | None = None, denylist=None) -> DataFrame:
    """Correlations between the fixed estimates of every model, to spot terms that the data cannot separate."""
    fits = Fits(spark, base_dir, cfg, denylist)

    def work(name: str) -> list[tuple]:
        return correlations(name, fits.mixed(name) if name in MIXED_MODELS else fit_logistic(fits.single, priors=FIXED_MODELS[name]))

    found = fits.each(MODELS, work)
    return spark.createDataFrame([row for rows in found for row in rows], "model STRING, term_a STRING, term_b STRING, correlation DOUBLE")


def prior_sensitivity(spark: SparkSession, base_dir: str, cfg: StudyConfig | None = None, denylist=None) -> DataFrame:
    """How far the study's priors, that on group deviations included, move the estimates of each mixed model."""
    fits = Fits(spark, base_dir, cfg, denylist)

    def work(name: str) -> list[tuple]:
        flat, rows = fits.mixed(name), []
        for before, after in zip(flat.rows(), with_study_priors(flat).rows()):
            term, kind, value, error = before[:4]
            if kind in ("fixed", "sd"):
                shift = (after[2] - value) / error if flat.converged and kind == "fixed" else None
                rows.append((name, term, kind, value if flat.converged else None, after[2], shift))
        return rows

    found = fits.each(tuple(MIXED_MODELS), work)
    schema = "model STRING, term STRING, kind STRING, flat DOUBLE, with_priors DOUBLE, shift DOUBLE"
    return spark.createDataFrame([row for rows in found for row in rows], schema)


def clustered_exposure_fit(spark: SparkSession, base_dir: str, cfg: StudyConfig | None = None, denylist=None) -> DataFrame:
    """The outcome model on all exposures, with errors that allow for repeated people and items."""
    study = Study.load(spark, base_dir, cfg or DEFAULT, denylist=denylist)
    rows = exposure.centred_frame(study.exposures.where(F.col("has_coi").isNotNull()), study.cfg)
    design = design_matrix(rows).checkpoint()
    fit = fit_logistic(design)
    return spark.createDataFrame(clustered_rows(fit, clustered_errors(design, fit, "guid", "participant_id")), CLUSTERED_SCHEMA)


def analysis_choices(spark: SparkSession, base_dir: str, cfg: StudyConfig | None = None, denylist=None) -> DataFrame:
    """The outcome model under every combination of three debatable data choices.

    identity: one identity map per kind of event, or a shared one. attribute: the declaration at the
    horizon, or at the view. downloads: the total through the view's second, or before it.
    """
    study = Study.load(spark, base_dir, cfg or DEFAULT, denylist=denylist)
    tables, designs = study.tables, {}
    changes = attributes.coi_change_log(tables.preprint_log)
    checkpoint_dir(spark)
    for identity in ("per_kind", "shared"):
        rows = study.exposures_with_choices(shared=identity == "shared").checkpoint()
        at_view = attributes.attribute_at_view(rows, tables.guid_registry, tables.preprint, changes, study.cfg)
        key = ["guid", "participant_id", "coi_shown"]
        rows = rows.join(at_view.select(*key, "has_coi_at_view"), key).checkpoint()
        for attribute, declared in (("horizon", "has_coi"), ("at_view", "has_coi_at_view")):
            for downloads, total in (("through_view", "cum_downloads"), ("before_view", "cum_downloads_before")):
                chosen = rows.withColumns({"has_coi": F.col(declared), "cum_downloads": F.col(total)})
                designs[identity, attribute, downloads] = design_matrix(exposure.model_frame(chosen, study.cfg))

    def work(choice: tuple[str, str, str]) -> list[tuple]:
        design = designs[choice].checkpoint()
        count, fit = design.count(), fit_logistic(design)
        return [(*choice, term, count, *rest) for term, _, *rest in fit.rows()]

    with ThreadPoolExecutor(4) as pool:
        found = list(pool.map(work, designs))
    schema = (
        "identity STRING, attribute STRING, downloads STRING, term STRING, n_rows BIGINT, estimate DOUBLE, std_error DOUBLE, "
        "lower DOUBLE, upper DOUBLE, converged BOOLEAN"
    )
    return spark.createDataFrame([row for rows in found for row in rows], schema)


# Fits on randomly permuted labels.

SEED = 20200421
_BLINDED = ("logistic_fit", *[name for name in MIXED_MODELS if name != CROSSED])
_BLIND_SCHEMA = f"model STRING, {RESULT_SCHEMA}"


def blind_exposures(exposures: DataFrame, seed: int) -> DataFrame:
    """All exposures with arms permuted over rows and attributes over items, without the real labels."""
    keyed = exposures.withColumn("row_key", F.to_json(F.struct("guid", "participant_id", "coi_shown")))
    rows = permuted(keyed, "row_key", "coi_shown", "random_coi_shown", seed)
    items = exposures.groupBy("guid").agg(F.first("has_coi").alias("has_coi"))
    labels = permuted(items, "guid", "has_coi", "random_has_coi", seed + 1).select("guid", "random_has_coi")
    return rows.join(labels, "guid").select("guid", "participant_id", "pp_provider", "download", "article_doi", "random_coi_shown", "random_has_coi")


def _unblinded_names(frame: DataFrame) -> DataFrame:
    return frame.withColumnsRenamed({"random_coi_shown": "coi_shown", "random_has_coi": "has_coi"})


def _random_names(name: str, rows: list[tuple]) -> list[tuple]:
    return [(name, r[0].replace("coi_shown", "random_coi_shown").replace("has_coi", "random_has_coi"), *r[1:]) for r in rows]


def _written_frame(frame: DataFrame, folder: str, name: str) -> DataFrame:
    path = f"{folder}/{name}"
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def _blinded_rows(fits: Fits, seed: int, folder: str, names: tuple[str, ...]) -> list[tuple]:
    """Write the blinded frames that the models need, and fit the models on what was written."""
    frame = _written_frame(blind_model_frame(fits.study.model_frame, seed), folder, "single_viewers")
    blinded = Designs(design_matrix(_unblinded_names(frame)).checkpoint())
    if CROSSED in names:
        frame = _written_frame(blind_exposures(fits.study.exposures, seed), folder, "all_exposures")
        blinded.crossed = design_matrix(crossed_frame(_unblinded_names(frame))).checkpoint()
    work = lambda name: _random_names(name, (blinded.mixed(name) if name in MIXED_MODELS else fit_logistic(blinded.single)).rows())
    return [row for rows in blinded.each(names, work) for row in rows]


def blinded_model_fits(
    spark: SparkSession, base_dir: str, cfg: StudyConfig | None = None, denylist=None, seed: int = SEED, export_dir: str | None = None
) -> DataFrame:
    """The model family fitted on random labels, so that models are settled before anyone sees the real ones.

    The frame that was fitted is written to `export_dir`/single_viewers, without the real labels.
    """
    fits = Fits(spark, base_dir, cfg, denylist)
    return spark.createDataFrame(_blinded_rows(fits, seed, export_dir or export_folder(spark, "blinded_frames"), _BLINDED), _BLIND_SCHEMA)


def random_label_fits(
    spark: SparkSession, base_dir: str, cfg: StudyConfig | None = None, denylist=None, seed: int = SEED, export_dir: str | None = None
) -> DataFrame:
    """`blinded_model_fits` and the crossed model on all exposures; both fitted frames are written to `export_dir`."""
    fits, folder = Fits(spark, base_dir, cfg, denylist), export_dir or export_folder(spark, "blinded_frames")
    return spark.createDataFrame(_blinded_rows(fits, seed, folder, (*_BLINDED, CROSSED)), _BLIND_SCHEMA)
