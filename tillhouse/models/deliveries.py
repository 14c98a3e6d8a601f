"""Delivery lead time prediction for purchases."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expm1,
    floor,
    greatest,
    lit,
    log1p,
    log2,
    month,
    to_date,
    when,
    zeroifnull,
)

from tillhouse.functions.dates import days_between
from tillhouse.marts.summaries import ON_TIME_DAYS
from tillhouse.operators.histograms import histogram_by, quantile
from tillhouse.operators.joins import skew_safe_join
from tillhouse.operators.lineage import scratch_table

# Pseudo-count of zero-effect purchases, which shrinks small-sample effects toward zero.
_PRIOR_PURCHASES = 2


def delivery_days_model(purchases: DataFrame, cutoff: date) -> DataFrame:
    """Predict delivery days for delivered purchases placed on or after `cutoff`.

    The promised lead time is adjusted by three factors, fitted sequentially on earlier purchases:
    supplier, lot size and month. Each is based on the median residual, so it is robust to rare
    long delays.
    """
    promised_days = days_between("purchase_date", "expected_delivery")
    delivered = (
        purchases.filter(col("purchase_status") == "DELIVERED")
        .select(
            "purchase_id",
            "supplier_id",
            "purchase_date",
            days_between("purchase_date", "actual_delivery").alias("delivery_days"),
            floor(log2("quantity")).alias("lot_class"),
            month("purchase_date").alias("month"),
            # Use log(1 + days) so that multiplicative factors become additive.
            log1p(
                when(promised_days >= 0, promised_days).otherwise(ON_TIME_DAYS)
            ).alias("estimate"),
        )
        .filter(col("delivery_days") >= 0)
    )
    is_training = to_date("purchase_date") < cutoff
    for feature_col in ("supplier_id", "lot_class", "month"):
        effects = scratch_table(
            _compute_median_residuals(delivered.filter(is_training), feature_col)
        )
        delivered = (
            skew_safe_join(delivered, effects, feature_col, how="left")
            .withColumn("estimate", col("estimate") + zeroifnull("effect"))
            .drop("effect")
        )

    predicted = greatest(expm1("estimate"), lit(0.0)).alias("predicted_days")
    holdout = delivered.filter(~is_training)
    return holdout.select(
        "purchase_id", "supplier_id", "purchase_date", "delivery_days", predicted
    )


def _compute_median_residuals(training: DataFrame, feature_col: str) -> DataFrame:
    """Compute the regularised median log residual per `feature_col` value, using bins of 0.01."""
    residual = F.round(log1p("delivery_days") - col("estimate"), 2)
    shrinkage_factor = F.sum("count") / (F.sum("count") + _PRIOR_PURCHASES)
    histogram = histogram_by(
        training.withColumn("miss", residual), [feature_col], "miss"
    )
    return histogram.agg((quantile("miss", 50) * shrinkage_factor).alias("effect"))
