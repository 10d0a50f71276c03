"""Price model: predict a listing's price from its parsed attributes.

One example per listing (its latest valid observation).  Listings are split
by a fixed 64-bit hash of the URL, so the split is stable across runs and
sizes.  Categories are hashed into a fixed number of features, so no list of
models or makes is ever gathered.  A random forest on log price trains
distributed; predictions are returned for the held-out listings.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.operators import analytics

CATEGORICAL = ["body", "drive", "fuel", "transmission_type", "make", "model"]
NUMERIC = ["year_f", "miles_f", "engine_vol_f"]
# xxhash64 values below this cut-off are the lowest 20% of the signed 64-bit range.
HOLDOUT_CUTOFF = -(2**63) + int(0.2 * 2**64)
DEFAULT_SEED = 17
HASHED_FEATURES = 512


def examples(valid: DataFrame) -> DataFrame:
    """Latest valid observation per URL with model features and the label."""
    latest = analytics.latest_observation(valid, extra=["engine_vol", "body", "drive", "fuel", "transmission_type"])
    return latest.select(
        "url",
        "price_usd",
        F.coalesce(F.col("year").cast("double"), F.lit(-1.0)).alias("year_f"),
        F.coalesce(F.col("milage").try_cast("double"), F.lit(-1.0)).alias("miles_f"),
        F.coalesce(F.col("engine_vol"), F.lit(-1.0)).alias("engine_vol_f"),
        *[_category(F.col(c)).alias(c) for c in CATEGORICAL if c not in ("make", "model")],
        _category(F.substring_index(F.col("vehicle"), " ", 1)).alias("make"),
        _category(F.substring_index(F.col("vehicle"), " ", 2)).alias("model"),
        (F.xxhash64("url") < F.lit(HOLDOUT_CUTOFF)).alias("holdout"),
    )


def _category(c: F.Column) -> F.Column:
    """Categorical value with blanks and NULLs folded into one level."""
    return F.when(c.isNull() | (F.trim(c) == ""), F.lit("(none)")).otherwise(c)


def pipeline(seed: int = DEFAULT_SEED) -> Pipeline:
    hasher = FeatureHasher(inputCols=NUMERIC + CATEGORICAL, outputCol="features", numFeatures=HASHED_FEATURES)
    forest = RandomForestRegressor(
        featuresCol="features", labelCol="label", numTrees=60, maxDepth=10, featureSubsetStrategy="onethird",
        seed=seed,
    )
    return Pipeline(stages=[hasher, forest])


def train_and_predict(valid: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Fit on the training listings; (url, price_usd, predicted) for held-out ones."""
    data = examples(valid).withColumn("label", F.log(F.col("price_usd").cast("double") + F.lit(1.0)))
    train = data.where(~F.col("holdout"))
    test = data.where(F.col("holdout"))
    model = pipeline(seed).fit(train)
    scored = model.transform(test)
    return scored.select(
        "url", "price_usd", F.greatest(F.exp("prediction") - F.lit(1.0), F.lit(1.0)).alias("predicted")
    )
