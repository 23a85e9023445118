"""Classify products by name to suggest a category where it is missing or invalid."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_set,
    get,
    lit,
    lower,
    regexp_extract_all,
    when,
)

from tillroll.defaults import CATEGORIES
from tillroll.history.current import PRODUCTS
from tillroll.layers.bronze import read_bronze
from tillroll.storage.scratch import materialize_with_aggregates

# Every fifth labelled product is held out, so that the model can be evaluated directly from the output.
HOLD_OUT_EVERY = 5
_NUM_HASH_FEATURES = 2**18
# Keep smoothing low, because a single occurrence of a noun in one category is already good evidence.
_SMOOTHING = 0.1


def predict_categories(products: DataFrame) -> DataFrame:
    """Return each product's ``role`` and ``predicted_category``, using naive Bayes on the words of its name."""
    name, category = col("name"), col("category")
    role = (
        when(name.isNull() | (name == ""), "unnamed")
        .when(category.isNull() | ~category.isin(*CATEGORIES), "repair")
        .when(col("product_id") % HOLD_OUT_EVERY == 0, "test")
        .otherwise("train")
    )
    products, stats = materialize_with_aggregates(
        products.select("product_id", "name", "category", role.alias("role")),
        "products",
        categories=collect_set(when(col("role") == "train", category)),
    )
    labels = sorted(stats["categories"])
    if not labels:
        return products.drop("name").withColumn(
            "predicted_category", lit(None).cast("string")
        )

    words = regexp_extract_all(lower(coalesce(name, lit(""))), lit(r"[\p{L}\p{N}]+"), 0)
    hashing_tf = HashingTF(
        inputCol="words",
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
        binary=True,
    )
    features_df = hashing_tf.transform(products.withColumn("words", words))
    label = array_position(lit(labels), category) - 1
    train_df = features_df.where(col("role") == "train").withColumn("label", label)
    model = NaiveBayes(smoothing=_SMOOTHING).fit(train_df)
    predicted = when(
        col("role") != "unnamed", get(lit(labels), col("prediction").cast("int"))
    )
    return model.transform(features_df).select(
        "product_id", "category", "role", predicted.alias("predicted_category")
    )


def product_category_repair(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Predict an allowed category for every named product, using a model trained on those with valid categories."""
    return predict_categories(
        PRODUCTS.of(read_bronze(spark, data_dir, warehouse_dir, "products"))
    )
