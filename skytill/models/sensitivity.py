"""Train a classifier on labelled products to predict which others are highly sensitive to rain."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    concat_ws,
    count_if,
    lit,
    log,
    lower,
    regexp_extract_all,
    when,
)

from skytill.operators.relational import union_all
from skytill.session import materialize

# Every labelled product whose id is a multiple of this is held out for testing.
TEST_EVERY = 5
# Pseudo-count that smooths a product's share of rainy sales towards the chain-wide share.
_PRIOR_SALES = 10
_WORD_BUCKETS = 1 << 10


def score_rainfall_sensitivity(products: DataFrame, fact: DataFrame) -> DataFrame:
    """Return every product with its ``split``, its label ``is_high`` and a ``score`` between 0 and 1.

    Fits a logistic regression on the product's category, its name tokens, and the signed and absolute
    log odds ratio of selling in rain relative to the chain. Only training labels are used.
    """
    is_high = col("rainfall_sensitivity").rlike(r"(?i)^high\z")
    is_holdout = col("product_id") % TEST_EVERY == 0
    split = (
        when(is_high.isNull(), "unlabelled").when(is_holdout, "test").otherwise("train")
    )
    tokens = coalesce(
        regexp_extract_all(lower("product_name"), lit(r"\p{L}+"), 0), array()
    )
    sales_counts = fact.groupBy("product_id").agg(
        count_if("is_rainy").alias("rainy"), count_if(~col("is_rainy")).alias("dry")
    )
    # Both sides have a row per product, so a broadcast would save little and grow with the catalogue.
    enriched_df = materialize(
        products.join(sales_counts.hint("merge"), "product_id", "left").select(
            "product_id",
            split.alias("split"),
            is_high.alias("is_high"),
            array_append(tokens, concat_ws(":", lit("category"), "category")).alias(
                "words"
            ),
            "rainy",
            "dry",
        )
    )
    rainy_total, dry_total = (
        count or 0 for count in enriched_df.agg(F.sum("rainy"), F.sum("dry")).first()
    )
    chain_rainy_share = (rainy_total + 1) / (rainy_total + dry_total + 2)

    # One featureless example per class keeps the fit defined when labels are scarce or all of one class.
    prior = products.sparkSession.range(2, numPartitions=1).select(
        (col("id") == 1).alias("is_high")
    )
    train_df = union_all([enriched_df.filter(col("split") == "train"), prior])
    examples = _with_features(train_df, chain_rainy_share).withColumn(
        "label", col("is_high").cast("double")
    )
    model = LogisticRegression(regParam=0.05, elasticNetParam=0.5, tol=1e-4).fit(
        examples
    )
    # Round for reproducibility: later digits depend on task completion order.
    score = F.round(vector_to_array("probability")[1], 6).alias("score")
    return model.transform(_with_features(enriched_df, chain_rainy_share)).select(
        "product_id", "split", "is_high", score
    )


def _with_features(products: DataFrame, chain_rainy_share: float) -> DataFrame:
    smoothed_rainy = coalesce("rainy", lit(0)) / chain_rainy_share + _PRIOR_SALES
    smoothed_dry = coalesce("dry", lit(0)) / (1 - chain_rainy_share) + _PRIOR_SALES
    log_odds_ratio = log(smoothed_rainy / smoothed_dry)
    columns = {
        "leaning": log_odds_ratio,
        "strength": F.abs(log_odds_ratio),
        "words": coalesce("words", array()),
    }
    hasher = HashingTF(
        inputCol="words",
        outputCol="hashed_words",
        numFeatures=_WORD_BUCKETS,
        binary=True,
    )
    assembler = VectorAssembler(
        inputCols=["leaning", "strength", "hashed_words"], outputCol="features"
    )
    return assembler.transform(hasher.transform(products.withColumns(columns)))
