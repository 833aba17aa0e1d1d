"""Logistic regression with a fallback for empty or single-class training data."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit


def fit_predict_probability(
    estimator: LogisticRegression,
    train_df: DataFrame,
    inference_df: DataFrame,
    output_column: str,
) -> DataFrame:
    """Fit on `train_df(features, label, weight)` and add the positive-class probability to `inference_df(features)`.

    If either class is missing from the training data, every row gets the Laplace-smoothed positive rate.
    """
    positive_weight, total_weight = train_df.selectExpr(
        "coalesce(sum(label * weight), 0)", "coalesce(sum(weight), 0)"
    ).first()
    if positive_weight in (0, total_weight):
        return inference_df.withColumn(
            output_column, lit((positive_weight + 1) / (total_weight + 2))
        )
    model = estimator.copy().setWeightCol("weight").fit(train_df)
    scored_df = (
        model.setRawPredictionCol("").setPredictionCol("").transform(inference_df)
    )
    return scored_df.select(
        *inference_df.columns,
        vector_to_array(col("probability"))[1].alias(output_column)
    )
