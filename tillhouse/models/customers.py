"""Customer segmentation and repeat-order prediction. `orders` always means booked orders."""

from datetime import date, datetime, timedelta

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    bool_or,
    count,
    count_if,
    floor,
    get,
    least,
    lit,
    log,
    log1p,
    median,
    stddev_pop,
    struct,
    to_date,
    when,
)

from tillhouse.analytics.customers import customer_activity
from tillhouse.functions.dates import days_between
from tillhouse.operators.lineage import materialize
from tillhouse.settings import SEED
from tillhouse.sources.schemas import CUSTOMER_SEGMENTS

REPEAT_HORIZON_DAYS = 90

_NUM_FEATURES = 6
_MAX_KMEANS_ATTEMPTS = 3


def customer_segments(
    orders: DataFrame, as_of: datetime, seed: int = SEED
) -> DataFrame:
    """Cluster customers by recency, frequency and spend, and label clusters by descending spend.

    The three features are long-tailed, so they are log-transformed and standardised for k-means.
    """
    customers = materialize(customer_activity(orders, as_of))
    log_cols = [log1p("recency_days"), log("total_orders"), log1p("total_spend")]
    stats = customers.agg(
        *(struct(avg(col), stddev_pop(col)) for col in log_cols)
    ).first()
    if stats[0][0] is None:
        return customers.withColumn("segment", lit(None).cast("string"))

    scaled_cols = [
        (col - mean) / stddev if stddev > 1e-12 else lit(0.0)
        for col, (mean, stddev) in zip(log_cols, stats, strict=True)
    ]
    features_df = customers.withColumn("features", array_to_vector(array(*scaled_cols)))
    model = _fit_kmeans(features_df, seed)

    spends = [centroid[-1] for centroid in model.clusterCenters()]
    ranked_clusters = sorted(range(len(spends)), key=lambda cluster: -spends[cluster])
    labels = [
        CUSTOMER_SEGMENTS[ranked_clusters.index(cluster)]
        for cluster in range(len(spends))
    ]
    segment = get(lit(labels), F.col("prediction"))
    return model.transform(features_df).select(
        *customers.columns, segment.alias("segment")
    )


def repeat_order_model(
    orders: DataFrame, cutoff: date, horizon_days: int = REPEAT_HORIZON_DAYS
) -> DataFrame:
    """Predict each existing customer's probability of ordering in the horizon starting at `cutoff`.

    A logistic regression is trained on the label window that ends at the cutoff. Features are
    computed as of the window's start, and the label is whether the customer ordered during it.
    Customers are then scored on their features as of the cutoff.

    Half of all past orders must precede the label window, so a short history shortens the window.
    Scoring features are rescaled to the history length seen in training, and the probability is
    compounded over the full horizon.
    """
    history = orders.filter(to_date("order_date") < cutoff)
    # An exact median is cheap here: it needs only one counter per distinct day.
    median_age = (
        history.agg(median(days_between("order_date", lit(cutoff)))).first()[0] or 1
    )
    label_days = int(min(horizon_days, median_age))
    training = materialize(
        _build_customer_snapshot(history, cutoff - timedelta(label_days), label_days)
    )
    labelled = training.withColumn("label", F.col("ordered_again").cast("double"))

    regression = GeneralizedLinearRegression(family="binomial", regParam=0.001)
    model = regression.fit(
        labelled.select("features", "label").union(
            _build_pseudo_observations(orders.sparkSession)
        )
    )
    scoring_df = _build_customer_snapshot(
        orders, cutoff, horizon_days, shrink=1 - label_days / (2 * median_age)
    )
    probability = 1 - F.pow(1 - F.col("prediction"), horizon_days / label_days)
    return model.transform(scoring_df).select(
        "customer_id", "past_orders", "ordered_again", probability.alias("probability")
    )


def _build_pseudo_observations(spark: SparkSession) -> DataFrame:
    """Build two synthetic rows per class to keep coefficients finite with little or no data."""
    features = array_to_vector(
        array_repeat(floor(F.col("id") / 2).cast("double"), _NUM_FEATURES)
    )
    return spark.range(4, numPartitions=1).select(
        features, (F.col("id") % 2).cast("double")
    )


def _fit_kmeans(features_df: DataFrame, seed: int) -> KMeansModel:
    """Fit k-means, reseeding if a centroid converges on an outlier such as a guest account."""
    models = []
    for attempt in range(_MAX_KMEANS_ATTEMPTS):
        kmeans = KMeans(
            k=len(CUSTOMER_SEGMENTS), seed=seed + attempt, maxIter=100, tol=0.01
        )
        models.append(kmeans.fit(features_df))
        cluster_sizes = models[-1].summary.clusterSizes
        if min(cluster_sizes) * 100 >= sum(cluster_sizes):
            break
    return min(models, key=lambda model: model.summary.trainingCost)


def _build_customer_snapshot(
    orders: DataFrame, snapshot_date: date, horizon_days: int, shrink: float = 1.0
) -> DataFrame:
    """Build point-in-time features and labels for customers who ordered before `snapshot_date`."""
    age_days = days_between("order_date", lit(snapshot_date))
    past_order_age = when(age_days > 0, age_days * shrink)
    features = array(
        log1p(F.min(past_order_age)),
        least(F.min(past_order_age) / 365, lit(2.0)),
        log1p(F.max(past_order_age)),
        log1p(count(past_order_age) * shrink),
        log1p(count_if(past_order_age <= 90) * shrink),
        log1p(count_if(past_order_age <= 365) * shrink),
    )
    customers = orders.groupBy("customer_id").agg(
        count(past_order_age).alias("past_orders"),
        bool_or(age_days.between(1 - horizon_days, 0)).alias("ordered_again"),
        features.alias("features"),
    )
    existing_customers = customers.filter(F.col("past_orders") > 0)
    return existing_customers.withColumn("features", array_to_vector(F.col("features")))
