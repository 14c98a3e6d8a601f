"""Predict a product's category from its name."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    get,
    lit,
    lower,
    min_by,
    regexp_extract_all,
    right,
    struct,
    when,
)

from tillhouse.operators.lineage import materialize
from tillhouse.sources.schemas import CATEGORIES

# Products whose id ends in one of these digits are held out of training as the test set.
HOLDOUT_DIGITS = ("0", "5")

# Match two or more letters. Model numbers are unique per product and do not predict its category.
_WORD_PATTERN = r"(\p{L}[\p{L}\p{M}]+)"

# Words are hashed to this many features, which fixes the size of the model.
_NUM_FEATURES = 2**16


def product_category_model(sales: DataFrame) -> DataFrame:
    """Return each product's most frequent name and category, with a naive Bayes prediction."""
    products = materialize(get_most_frequent_descriptions(sales)).withColumn(
        "held_out", right("product_id", lit(1)).isin(*HOLDOUT_DIGITS)
    )
    words = regexp_extract_all(
        lower(coalesce("product_name", lit(""))), lit(_WORD_PATTERN)
    )
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=_NUM_FEATURES, binary=True
    )
    encoded = hashing_tf.transform(products.withColumn("words", words))

    training = encoded.filter(~col("held_out")).dropna(
        subset=["product_name", "known_category"]
    )
    classes = sorted(
        name for (name,) in training.select("known_category").distinct().collect()
    )
    if len(classes) < 2:
        return products.withColumn(
            "predicted_category", lit((*classes, *CATEGORIES)[0])
        )

    label = array_position(lit(classes), col("known_category")) - 1
    model = NaiveBayes(smoothing=0.01).fit(training.withColumn("label", label))
    predicted = get(lit(classes), col("prediction").cast("int")).alias(
        "predicted_category"
    )
    return model.transform(encoded).select(*products.columns, predicted)


def get_most_frequent_descriptions(sales: DataFrame) -> DataFrame:
    """Return each product's most frequent name and valid category, taking the smallest on ties."""
    valid_category = when(col("category").isin(*CATEGORIES), col("category"))
    attributes = ["product_name", "known_category"]
    value_counts = (
        sales.filter(col("product_id").isNotNull())
        .withColumn("known_category", valid_category)
        .unpivot("product_id", attributes, "trait", "value")
        .groupBy("product_id", "trait", "value")
        .count()
    )

    def get_mode(attribute: str) -> Column:
        is_candidate = (col("trait") == attribute) & col("value").isNotNull()
        return min_by(
            "value", when(is_candidate, struct(-col("count"), "value"))
        ).alias(attribute)

    return value_counts.groupBy("product_id").agg(*map(get_mode, attributes))
