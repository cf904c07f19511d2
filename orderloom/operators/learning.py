"""Small MLlib linear models, and target encoding for high-cardinality columns.

Every input DataFrame has a boolean `is_training` column. Models are fitted on the training rows
only, and the remaining rows are scored.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import lookup
from orderloom.sources.folders import materialized

RIDGE = 1e-3

# Decimal places for predictions; distributed sums are nondeterministic beyond this precision.
DECIMALS = 6


def training_means(df: DataFrame, *columns: str) -> dict[str, float]:
    """Return the mean of each column over the training rows, or 0 if the mean is null."""
    means = df.filter("is_training").agg(*map(F.avg, columns)).first()
    return {name: float(mean or 0) for name, mean in zip(columns, means, strict=True)}


def with_target_encoding(
    df: DataFrame,
    category_col: str,
    residual: Column,
    output_col: str,
    prior_rows: float,
) -> DataFrame:
    """Add the mean `residual` of the training rows with the same value of `category_col`.

    The mean is smoothed with `prior_rows` pseudo-observations of zero, so rare or unseen
    categories get about 0. Training rows use a leave-one-out mean to prevent target leakage.
    `df` is scanned twice, so it should be cheap to read.
    """
    train_residual = F.when(F.col("is_training"), residual)
    totals = df.groupBy(category_col).agg(
        F.sum(train_residual).alias("_sum"), F.count(train_residual).alias("_count")
    )
    leave_one_out_sum = F.coalesce("_sum", F.lit(0)) - F.coalesce(
        train_residual, F.lit(0)
    )
    leave_one_out_count = F.col("_count") - train_residual.isNotNull().cast("int")
    encoding = leave_one_out_sum / (leave_one_out_count + prior_rows)
    with_totals = lookup(df, materialized(totals), [category_col])
    return with_totals.withColumn(output_col, encoding).drop("_sum", "_count")


def fit_linear(df: DataFrame, features: Sequence[Column], label: Column) -> Column:
    """Fit a ridge regression and return its prediction as an expression over the features."""
    return _fit(LinearRegression(regParam=RIDGE, solver="normal"), df, features, label)


def fit_logistic(df: DataFrame, features: Sequence[Column], label: Column) -> Column:
    """Fit a logistic regression and return P(`label` = 1) as an expression over the features."""
    log_odds = _fit(
        LogisticRegression(regParam=RIDGE, family="binomial"), df, features, label
    )
    return 1 / (1 + F.exp(-log_odds))


def _fit(
    estimator: LinearRegression | LogisticRegression,
    df: DataFrame,
    features: Sequence[Column],
    label: Column,
) -> Column:
    """Fit `estimator` and return its linear predictor, or 0 if there are no training rows.

    Null features are imputed with 0.
    """
    features = [F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features]
    train_df = df.filter("is_training").select(
        array_to_vector(F.array(*features)).alias("features"),
        label.cast("double").alias("label"),
    )
    if train_df.isEmpty():
        return F.lit(0.0)
    model = estimator.fit(train_df)
    weights = model.coefficients.toArray().tolist()
    terms = [
        feature * weight for feature, weight in zip(features, weights, strict=True)
    ]
    return sum(terms, F.lit(model.intercept))
