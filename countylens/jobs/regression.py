"""Jobs for the regressions and their diagnostics, each reading a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from countylens.jobs.models import features_from
from countylens.operators import diagnostics as DG
from countylens.operators.stats import correlation_matrix
from countylens.plans import models as M
from countylens.plans import regression as RG
from countylens.plans import reports as R
from countylens.plans.selection import select_features as select
from countylens.session import materialise, new_run_dir
from countylens.tables import Landed


def _design(spark: SparkSession, folder: str) -> DataFrame:
    """Design rows read from the county features, which are stored once and reused."""
    return M.design_matrix(materialise(features_from(Landed(spark, folder))))


def _fits(spark: SparkSession, folder: str):
    reg = RG.regression_design(_design(spark, folder))
    return reg, RG.fit_models(reg)


def corr_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlations of all numeric design columns, target unlogged."""
    return correlation_matrix(_design(spark, folder))


def treatment_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Design rows with an intercept and rural and suburban indicators."""
    return RG.treatment_encode(_design(spark, folder))


def baseline_model(spark: SparkSession, folder: str) -> DataFrame:
    """Classical least-squares fit of the baseline model."""
    reg = RG.regression_design(_design(spark, folder))
    fits = RG.fit_models(reg, [RG.BASELINE])
    return RG.coef_table(fits, [RG.BASELINE]).drop("model")


def robust_model(spark: SparkSession, folder: str) -> DataFrame:
    """HC3 fit of the revised model."""
    reg = RG.regression_design(_design(spark, folder))
    fits = RG.fit_models(reg, [RG.ROBUST])
    return RG.coef_table(fits, [RG.ROBUST]).drop("model")


def _industry_design(spark: SparkSession, folder: str) -> DataFrame:
    t = Landed(spark, folder)
    return RG.industry_design(features_from(t, with_keys=True), R.county_industry_mix(t.wage_annual))


def industry_mix_model(spark: SparkSession, folder: str) -> DataFrame:
    """The revised model with payroll shares of four sectors, beside the fit without them."""
    return RG.industry_mix_fit(_industry_design(spark, folder))


def select_features(spark: SparkSession, folder: str) -> DataFrame:
    """Lasso over all county characteristics, with the penalty that predicts unseen states best."""
    return select(_industry_design(spark, folder), RG.Y, RG.competing_terms(), "state")


def robust_model_by_urbanicity(spark: SparkSession, folder: str) -> DataFrame:
    """The revised model fitted within each urbanicity level, HC3 errors."""
    return RG.fit_within_levels(RG.regression_design(_design(spark, folder)))


def ols_fit_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Size, explained variance, F test, likelihood and condition number of both fits."""
    _, fits = _fits(spark, folder)
    return RG.fit_stats_table(spark, fits)


def ols_residuals(spark: SparkSession, folder: str) -> DataFrame:
    """Fitted value and residual of every design row under both models."""
    _, fits = _fits(spark, folder)
    return RG.residual_table(fits).select("model", "county", "state", "fitted", "residual")


def leverage(spark: SparkSession, folder: str) -> DataFrame:
    """Leverage and Cook's distance of every row in each fit."""
    _, fits = _fits(spark, folder)
    return RG.residual_table(fits).select("model", "county", "state", "leverage",
                                          "cooks_distance")


def vif(spark: SparkSession, folder: str) -> DataFrame:
    """Variance inflation of every design column of both models, intercept included."""
    _, fits = _fits(spark, folder)
    return RG.vif_table(spark, fits)


def breusch_pagan(spark: SparkSession, folder: str) -> DataFrame:
    """Koenker's Breusch-Pagan test for both models."""
    _, fits = _fits(spark, folder)
    return RG.breusch_pagan_table(spark, fits)


def _residuals(spark: SparkSession, folder: str) -> DataFrame:
    _, fits = _fits(spark, folder)
    return materialise(RG.residual_table(fits))


def residual_normality(spark: SparkSession, folder: str) -> DataFrame:
    """Skew, kurtosis, Jarque-Bera and omnibus tests of each model's residuals."""
    return DG.normality(_residuals(spark, folder), ["model"])


def durbin_watson(spark: SparkSession, folder: str) -> DataFrame:
    """Durbin-Watson statistic of each model's residuals in the fixed row order."""
    return DG.durbin_watson(_residuals(spark, folder), ["model"], RG.ROW_ORDER)


def residual_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Fifty-bin density histogram of each model's residuals."""
    return DG.histogram(_residuals(spark, folder), ["model"])


def residual_qq(spark: SparkSession, folder: str) -> DataFrame:
    """Normal Q-Q points of each model's residuals with their least-squares line."""
    return DG.qq_points(_residuals(spark, folder), ["model"])


def residual_box(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts of each model's residuals."""
    return DG.box_stats(_residuals(spark, folder), ["model"])


def residual_box_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate residual quartiles of each model from a quantile sketch."""
    return DG.box_stats_approx(_residuals(spark, folder), ["model"])


def write_diagnostics(spark: SparkSession, fits, residuals: DataFrame, out_dir: str
                      ) -> DataFrame:
    """Write plot data per model under ``out_dir`` and return the diagnostic summary."""
    residuals.select("model", "county", "state", "fitted", "residual").write.mode(
        "overwrite").partitionBy("model").parquet(f"{out_dir}/fitted_vs_residual")
    DG.histogram(residuals, ["model"]).write.mode("overwrite").partitionBy("model").parquet(
        f"{out_dir}/histogram")
    DG.qq_points(residuals, ["model"]).write.mode("overwrite").partitionBy("model").parquet(
        f"{out_dir}/qq")
    box = materialise(DG.box_stats(residuals, ["model"]))
    box.write.mode("overwrite").partitionBy("model").parquet(f"{out_dir}/box")
    summary = RG.diagnostics_summary(spark, fits, residuals, box=box)
    summary.write.mode("overwrite").parquet(f"{out_dir}/summary")
    return spark.read.parquet(f"{out_dir}/summary")


def model_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    """Residual checks of both models, with plot data written as side outputs."""
    _, fits = _fits(spark, folder)
    residuals = materialise(RG.residual_table(fits))
    return write_diagnostics(spark, fits, residuals, new_run_dir(spark, "diagnostics"))

