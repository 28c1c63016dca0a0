"""Predict the return probability of an order line from features known at the time of sale."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.labels import normalize_label
from tillbook.session import materialize

LINE_COLUMNS = ("order_line_id", "product_id", "channel", "order_date")
NUM_HASH_FEATURES = 1024
REG_PARAM = 1e-3


def _feature_columns() -> dict[str, Column]:
    """Return the feature expressions, binning price and discount so lines can be pre-aggregated."""
    return {
        "sold_through": F.col("channel"),
        "category": normalize_label(F.col("product_category")),
        "guest": F.col("customer_id").isNull(),
        "log_price": F.round(F.log("unit_price"), 1),
        "discount": F.round(F.col("discount_pct").cast("double") * 20) / 20,
    }


def score_return_risk(fact: DataFrame, trained_before: date) -> DataFrame:
    """Fit a logistic regression on lines ordered before ``trained_before`` and score the rest.

    Training uses one row per feature combination, weighted by line count, so each iteration scans
    a table that barely grows with the fact table.
    """
    features = _feature_columns()
    lines = materialize(
        fact.select(
            *LINE_COLUMNS,
            (F.col("returned_qty") > 0).alias("returned"),
            *[value.alias(name) for name, value in features.items()],
        )
    )
    is_training = F.col("order_date") < trained_before
    label = F.col("returned").cast("double").alias("label")
    training_df = materialize(
        lines.filter(is_training).groupBy(*features, label).count()
    )

    scoring_df = lines.filter(~is_training)
    probability = F.lit(0.0)
    if not training_df.isEmpty():
        hasher = FeatureHasher(
            inputCols=list(features),
            outputCol="features",
            numFeatures=NUM_HASH_FEATURES,
        )
        regression = LogisticRegression(weightCol="count", regParam=REG_PARAM, tol=1e-4)
        scoring_df = (
            Pipeline(stages=[hasher, regression]).fit(training_df).transform(scoring_df)
        )
        probability = vector_to_array(F.col("probability"))[1]
    return scoring_df.select(
        *LINE_COLUMNS, "returned", probability.alias("return_probability")
    )
