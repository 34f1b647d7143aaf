"""The two county regressions and their result tables.

The baseline model regresses log wage-adjusted loans on race shares, the
Republican share and urbanicity with classical errors; the robust model swaps
the Black share for job change and uses HC3 errors. The design is checkpointed
once into the session's reliable checkpoint folder, since every fit and
diagnostic reads it again.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from countylens.functions.keys import URBANICITY_BANDS
from countylens.operators import diagnostics as DG
from countylens.operators.ols import OlsFit, fit_ols, treatment_columns
from countylens.plans.models import DESIGN_COLUMNS, DESIGN_ROW_ORDER, complete_rows_filter
from countylens.session import materialise

TARGET = "wage_adjusted_ppp_loan_amount"
Y = "log_target"
URBANICITY_LEVELS = tuple(label for label, _ in URBANICITY_BANDS)
REFERENCE_LEVEL = "urban"
ID_COLUMNS = ("county", "state", "urbanicity")
# Row order for order-dependent statistics: state, county, urbanicity, then numbers.
ROW_ORDER = DESIGN_ROW_ORDER


@dataclass(frozen=True)
class ModelSpec:
    name: str
    terms: tuple[str, ...]
    cov_type: str


BASELINE = ModelSpec("baseline",
                     ("rural", "suburban", "black_pop_share", "white_pop_share",
                      "asian_pop_share", "hispanic_share", "trump_share"), "nonrobust")
ROBUST = ModelSpec("robust",
                   ("rural", "suburban", "yoy_job_change_pct", "white_pop_share",
                    "asian_pop_share", "hispanic_share", "trump_share"), "HC3")
MODELS = (BASELINE, ROBUST)
# Sectors whose share of private payroll tells a county's industry makeup.
INDUSTRY_SHARES = (("manufacturing_share", "31-33"), ("retail_share", "44-45"),
                   ("health_share", "62"), ("lodging_food_share", "72"))
# The robust model within one urbanicity level, where the level indicators are constant.
ROBUST_WITHIN_LEVEL = ModelSpec("robust_within_level",
                                ("yoy_job_change_pct", "white_pop_share", "asian_pop_share",
                                 "hispanic_share", "trump_share"), "HC3")


def regression_design(design: DataFrame, levels=URBANICITY_LEVELS,
                      reference=REFERENCE_LEVEL) -> DataFrame:
    """Design rows with a positive target: log target and urbanicity indicators."""
    rows = design.where(F.col(TARGET) > 0)
    return rows.select(*DESIGN_COLUMNS, F.ln(TARGET).alias(Y),
                       *treatment_columns("urbanicity", levels, reference))


def treatment_encode(design: DataFrame) -> DataFrame:
    """Design rows with an intercept and 0/1 indicators for rural and suburban."""
    return design.select("county", "state", "urbanicity", F.lit(1.0).alias("intercept"),
                         *treatment_columns("urbanicity", URBANICITY_LEVELS, REFERENCE_LEVEL))


def fit_models(reg_design: DataFrame, specs: Sequence[ModelSpec] = MODELS) -> dict[str, OlsFit]:
    return {s.name: fit_ols(reg_design, Y, s.terms, cov_type=s.cov_type) for s in specs}


def coef_table(fits: dict[str, OlsFit], specs: Sequence[ModelSpec] = MODELS) -> DataFrame:
    """One row per model and term with estimate, error, test and 95% interval."""
    parts = [fits[s.name].coef_table(s.cov_type).select(F.lit(s.name).alias("model"), "*")
             for s in specs]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fit_stats_table(spark: SparkSession, fits: dict[str, OlsFit],
                    specs: Sequence[ModelSpec] = MODELS) -> DataFrame:
    cols = ["n", "df_model", "df_resid", "r2", "adj_r2", "f_stat", "f_p", "log_lik", "aic",
            "bic", "cond_no"]
    ints = {"n", "df_model", "df_resid"}
    schema = T.StructType([T.StructField("model", T.StringType())]
                          + [T.StructField(c, T.LongType() if c in ints else T.DoubleType())
                             for c in cols])
    rows = []
    for s in specs:
        (g,) = fits[s.name].ok_groups()
        st = g.fit_stats(s.cov_type)
        rows.append((s.name, *[int(st[c]) if c in ints else float(st[c]) for c in cols]))
    return spark.createDataFrame(rows, schema)


def vif_table(spark: SparkSession, fits: dict[str, OlsFit],
              specs: Sequence[ModelSpec] = MODELS) -> DataFrame:
    rows = []
    for s in specs:
        (g,) = fits[s.name].ok_groups()
        rows += [(s.name, term, v) for term, v in g.vif()]
    return spark.createDataFrame(rows, "model string, term string, vif double")


def breusch_pagan_table(spark: SparkSession, fits: dict[str, OlsFit],
                        specs: Sequence[ModelSpec] = MODELS) -> DataFrame:
    rows = []
    for s in specs:
        (g,) = fits[s.name].ok_groups()
        rows.append((s.name, *g.breusch_pagan()))
    return spark.createDataFrame(rows, "model string, bp_stat double, bp_p double")


def residual_table(fits: dict[str, OlsFit], specs: Sequence[ModelSpec] = MODELS,
                   keep: Sequence[str] = DESIGN_COLUMNS) -> DataFrame:
    """Fitted value, residual, leverage and Cook's distance per model and design row."""
    parts = [fits[s.name].residuals(keep=keep).select(F.lit(s.name).alias("model"), "*")
             for s in specs]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def diagnostics_summary(spark: SparkSession, fits: dict[str, OlsFit], residuals: DataFrame,
                        specs: Sequence[ModelSpec] = MODELS, box: DataFrame | None = None
                        ) -> DataFrame:
    """Breusch-Pagan, normality, Durbin-Watson and outlier count per model, from one residual set.

    ``box`` may pass box statistics already computed from the same residuals.
    """
    bp = breusch_pagan_table(spark, fits, specs)
    norm = DG.normality(residuals, ["model"]).select("model", "skew", "kurtosis", "jarque_bera")
    dw = DG.durbin_watson(residuals, ["model"], ROW_ORDER)
    box = (box if box is not None else DG.box_stats(residuals, ["model"])).select(
        "model", (F.col("low_outliers") + F.col("high_outliers")).alias("outliers"))
    return (bp.join(norm, "model").join(dw, "model").join(box, "model")
            .select("model", "bp_stat", "bp_p", "skew", "kurtosis", "jarque_bera",
                    "durbin_watson", F.col("outliers").cast("long")))


def fit_within_levels(reg_design: DataFrame, spec: ModelSpec = ROBUST_WITHIN_LEVEL
                      ) -> DataFrame:
    """The robust fit within each urbanicity level; levels that cannot be fitted give no rows."""
    fit = fit_ols(reg_design, Y, spec.terms, group_cols=["urbanicity"], cov_type=spec.cov_type,
                  strict=False)
    return fit.coef_table(spec.cov_type).select(
        "urbanicity", "term", "n", "coef", "std_err", "statistic", "p_value", "ci_low", "ci_high")



def fitted_rows(features: DataFrame) -> DataFrame:
    """Feature rows that enter the regressions: complete, with a positive target."""
    return features.where(complete_rows_filter(features, DESIGN_COLUMNS) & (F.col(TARGET) > 0))


def industry_design(features: DataFrame, industry_mix: DataFrame) -> DataFrame:
    """Fitted rows of counties with all industry shares, with these, the log target and indicators.

    ``features`` has the county's code, and ``industry_mix`` payroll shares by
    code and sector. The rows are stored, as fits read them more than once.
    """
    shares = industry_mix.groupBy("area_fips").agg(*[
        F.max(F.when(F.col("industry_code") == code, F.col("wage_share"))).alias(name)
        for name, code in INDUSTRY_SHARES]).dropna()
    return materialise(fitted_rows(features).join(shares, "area_fips").select(
        *DESIGN_COLUMNS, *[name for name, _ in INDUSTRY_SHARES], F.ln(TARGET).alias(Y),
        *treatment_columns("urbanicity", URBANICITY_LEVELS, REFERENCE_LEVEL)))


def industry_mix_fit(design: DataFrame, spec: ModelSpec = ROBUST) -> DataFrame:
    """The robust model extended by the county's industry makeup, and what that adds.

    The plain model is fitted to the same rows; the adjusted R² of both repeat on every row.
    """
    terms = [*spec.terms, *[name for name, _ in INDUSTRY_SHARES]]
    full = fit_ols(design, Y, terms, cov_type=spec.cov_type)
    (extended,), (plain,) = full.ok_groups(), fit_ols(design, Y, spec.terms).ok_groups()
    return full.coef_table(spec.cov_type).select(
        "*", F.lit(extended.n).cast("long").alias("n"), F.lit(extended.adj_r2).alias("adj_r2"),
        F.lit(plain.adj_r2).alias("base_adj_r2"))


def competing_terms(spec: ModelSpec = ROBUST) -> list[str]:
    """Terms among which features are selected: those of the extended model and the shares it leaves out."""
    return [*spec.terms, *[name for name, _ in INDUSTRY_SHARES], "black_pop_share", "native_pop_share"]
