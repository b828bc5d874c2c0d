"""Logistic regression shared by the binary classification models."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit

from lotledger.sources.scratch import checkpoint_with_metrics


def fit_predict_probability(
    df: DataFrame, train_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Fit a logistic regression on ``train_df`` and add the predicted ``probability`` to ``df``.

    The label must be boolean and the features non-null. Identical training examples are first
    aggregated into one weighted row, since the solver makes many passes over the data.
    """
    example_counts = train_df.groupBy(
        *feature_cols, col(label_col).cast("double").alias("label")
    ).count()
    weighted, metrics = checkpoint_with_metrics(
        example_counts, examples=F.sum("count"), hits=F.sum(col("count") * col("label"))
    )
    total = metrics["examples"] or 0
    positives = metrics["hits"] or 0
    if positives in (0, total):
        # With fewer than two classes there is nothing to fit; use the Laplace-smoothed base rate.
        return df.withColumn("probability", lit((positives + 1) / (total + 2)))

    assembled = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(weighted)
    model = LogisticRegression(weightCol="count", regParam=1 / total, tol=1e-4).fit(
        assembled
    )
    terms = (
        col(name) * float(weight)
        for name, weight in zip(feature_cols, model.coefficients)
    )
    log_odds = sum(terms, lit(model.intercept))
    return df.withColumn("probability", 1 / (1 + exp(-log_odds)))
