"""Predict base-year scales per zone and demand, to impute missing values and flag suspect ones.

    log scale = study mean for the demand + zone home-size effect +/- zone coldness effect

Larger homes increase every demand, while colder zones need more heating and less cooling. Zones are
split into folds, and the means for a zone are computed out of fold. Its size and coldness effects
are fitted only on its other demands. As a result, no value leaks into its own prediction.

Every step is a grouped aggregation in long format, regardless of the number of demands.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthcast.assumptions import DEFAULTS, Assumptions
from hearthcast.functions.numeric import lookup_value, zero_if_null, positive_or_null
from hearthcast.functions.series import year_column
from hearthcast.operators.baseline import filter_modelled_stock
from hearthcast.operators.joins import null_safe_join
from hearthcast.operators.keys import ZONE_KEY
from hearthcast.sources.scratch import checkpoint
from hearthcast.sources.tables import Tables

N_FOLDS = 8
# Direction in which zone coldness affects each service's demand. Other services are unaffected.
COLD_RESPONSE = {"Space Heating": 1.0, "Space Cooling": -1.0}

# Outlier thresholds in log space, where a tenfold error is 2.3. Values this far from the demand's
# median in their fold, or from their out-of-fold mean, are excluded from the fit.
_FAR_FROM_MEDIAN, _FAR_FROM_USUAL = 2.0, 1.5
# Weights of the cross-study mean and of the prior of no zone effect, relative to one observation.
_ALL_STUDIES_WEIGHT, _RIDGE = 0.05, 0.1
# Clamping log values to this bound keeps their exponential finite and positive.
_LOG_LIMIT = 700.0


def predict_scales(tables: Tables, assumptions: Assumptions = DEFAULTS) -> DataFrame:
    """Return `actual_scale` and `predicted_scale` for every zone and demand.

    If a demand has no values in any other fold, its typical scale defaults to 1.
    """
    scales = checkpoint(
        filter_modelled_stock(tables["demand_scaling"], assumptions)
        .filter(F.col("demand").isNotNull())
        .groupBy(*ZONE_KEY, "demand")
        .agg(
            F.max(positive_or_null(year_column(assumptions.base_year))).alias(
                "actual_scale"
            ),
            zero_if_null(F.max(lookup_value(COLD_RESPONSE, "service_demand"))).alias(
                "response"
            ),
        )
    ).withColumns(
        {
            "log": F.log("actual_scale"),
            "fold": F.pmod(F.hash(*ZONE_KEY), F.lit(N_FOLDS)),
        }
    )
    joined = null_safe_join(
        scales, _compute_out_of_fold_log_means(scales), ["study_id", "demand", "fold"]
    )
    log_prediction = zero_if_null("usual") + F.col("zone_effect")
    clamped = F.least(F.greatest(log_prediction, F.lit(-_LOG_LIMIT)), F.lit(_LOG_LIMIT))
    return _with_zone_effect(checkpoint(joined)).select(
        *ZONE_KEY, "demand", "actual_scale", F.exp(clamped).alias("predicted_scale")
    )


def _compute_out_of_fold_log_means(scales: DataFrame) -> DataFrame:
    """Return the out-of-fold mean log scale, `usual`, per study, demand and fold; null if none."""
    demand_fold_key = ["demand", "fold"]
    medians = scales.groupBy(*demand_fold_key).agg(
        F.percentile_approx("log", 0.5).alias("median")
    )
    inlier_log = F.when(
        F.abs(F.col("log") - F.col("median")) < _FAR_FROM_MEDIAN, F.col("log")
    )
    study_totals = checkpoint(
        null_safe_join(scales, medians, demand_fold_key)
        .groupBy("study_id", *demand_fold_key)
        .agg(F.sum(inlier_log).alias("total"), F.count(inlier_log).alias("n"))
    )
    global_means = (
        study_totals.groupBy(*demand_fold_key)
        .agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
        .select(
            *demand_fold_key, F.try_divide(*_sum_other_folds("demand")).alias("overall")
        )
    )
    total, n = _sum_other_folds("study_id", "demand")
    smoothed_mean = (total + F.col("overall") * _ALL_STUDIES_WEIGHT) / (
        n + _ALL_STUDIES_WEIGHT
    )
    return null_safe_join(study_totals, global_means, demand_fold_key).select(
        "study_id", *demand_fold_key, smoothed_mean.alias("usual")
    )


def _sum_other_folds(*group_cols: str) -> list[Column]:
    """Sum `total` and `n` over all folds in the group except the current row's."""
    window = Window.partitionBy(*group_cols).orderBy("fold")
    frames = [
        window.rowsBetween(Window.unboundedPreceding, -1),
        window.rowsBetween(1, Window.unboundedFollowing),
    ]
    return [
        sum(zero_if_null(F.sum(name).over(frame)) for frame in frames)
        for name in ("total", "n")
    ]


def _with_zone_effect(df: DataFrame) -> DataFrame:
    """Add `zone_effect` from a leave-one-out ridge regression of zone residuals on `response`."""
    residual = F.col("log") - F.col("usual")
    x = F.col("response")
    terms = {"n": F.lit(1.0), "x": x, "xx": x * x, "y": residual, "xy": x * residual}
    row_terms = {
        name: F.when(F.abs(residual) < _FAR_FROM_USUAL, term).otherwise(0.0)
        for name, term in terms.items()
    }
    zone_sums = df.groupBy(*ZONE_KEY).agg(
        *(F.sum(term).alias(name) for name, term in row_terms.items())
    )
    n, sum_x, sum_xx, sum_y, sum_xy = (
        F.col(name) - term for name, term in row_terms.items()
    )
    n, sum_xx = n + _RIDGE, sum_xx + _RIDGE
    size_numerator = sum_xx * sum_y - sum_x * sum_xy
    coldness_numerator = n * sum_xy - sum_x * sum_y
    effect = (size_numerator + x * coldness_numerator) / (n * sum_xx - sum_x * sum_x)
    return null_safe_join(df, zone_sums, ZONE_KEY).withColumn("zone_effect", effect)
