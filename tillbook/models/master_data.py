"""Impute missing product master attributes from complete records."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.feeds import CATEGORIES
from tillbook.functions.arithmetic import ratio
from tillbook.operators.joins import lookup
from tillbook.session import materialize

NUM_HASH_FEATURES = 1 << 16


def estimate_costs(products: DataFrame) -> DataFrame:
    """Estimate each priced product's cost from its category's median cost-to-list-price ratio.

    Categories with no known costs fall back to the median ratio across all products.
    """
    priced = materialize(
        products.filter("product_id IS NOT NULL AND list_price > 0").selectExpr(
            "product_id",
            "product_category",
            "list_price",
            "standard_unit_cost",
            "(standard_unit_cost > 0) IS TRUE AS cost_known",
        )
    )
    category = F.lower(F.regexp_replace("product_category", r"\s", ""))
    normalized = priced.withColumn("category", category)
    known_costs = normalized.filter("cost_known")
    median_ratio = F.percentile_approx(ratio("standard_unit_cost", "list_price"), 0.5)
    category_ratios = known_costs.groupBy("category").agg(median_ratio.alias("share"))
    cost_ratio = F.coalesce("share", F.lit(known_costs.agg(median_ratio).first()[0]))
    return lookup(normalized, category_ratios, ["category"], nulls_match=True).select(
        *priced.columns, (cost_ratio * F.col("list_price")).alias("estimated_cost")
    )


def suggest_categories(products: DataFrame) -> DataFrame:
    """Suggest a standard category for each named product using naive Bayes on name tokens."""
    is_standard = F.col("product_category").isin(sorted(set(CATEGORIES.values())))
    named = materialize(
        products.select("product_id", "product_name", "product_category")
        .dropna(subset=["product_id", "product_name"])
        .withColumn("labelled", is_standard.eqNullSafe(True))
    )
    category_rows = (
        named.filter("labelled").select("product_category").distinct().collect()
    )
    if not category_rows:
        return named.withColumn("suggested_category", F.lit(None).cast("string"))

    categories = F.lit(sorted(row.product_category for row in category_rows))
    tokens = F.regexp_extract_all(F.lower("product_name"), F.lit(r"\p{L}+"), 0)
    hasher = HashingTF(
        inputCol="words",
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
    )
    features_df = hasher.transform(named.withColumn("words", tokens))
    label = F.array_position(categories, F.col("product_category")) - 1
    # Most hash buckets are empty, so the default smoothing of 1 would dominate a small training set.
    model = NaiveBayes(smoothing=0.01).fit(
        features_df.filter("labelled").withColumn("label", label)
    )
    suggestion = F.get(categories, F.col("prediction").cast("int"))
    return model.transform(features_df).select(
        *named.columns, suggestion.alias("suggested_category")
    )
