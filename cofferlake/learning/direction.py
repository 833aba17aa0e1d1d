"""Classify transactions as credits or debits without using their description."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, count, expr, split

from cofferlake.functions.dates import day
from cofferlake.learning.logistic import fit_predict_probability
from cofferlake.storage import materialize

NUM_HASH_FEATURES = 1 << 16


def _feature_tokens() -> Column:
    """Return feature tokens for the remarks (first word and all words), amount magnitude, currency and scheme."""
    context_tokens = "'first=' || split_part(wording, ' ', 1), 'size=' || size, 'currency=' || currency, 'scheme=' || scheme"
    return concat(expr(f"array({context_tokens})"), split("wording", r"[^\p{L}#]+"))


def suggest_directions(transactions: DataFrame, trained_before: date) -> DataFrame:
    """Train on labelled transactions booked before `trained_before` and predict the direction of the rest.

    `transactions` are Silver rows joined to their account's `schm_type`. The features are the words of the
    remarks, the amount's order of magnitude, the currency and the scheme. Numbers in remarks are masked,
    so most transactions share feature values and training runs on distinct examples weighted by count.
    Later labelled transactions are also scored, providing a holdout set for evaluating the predictions.
    """
    feature_exprs = {
        "wording": "regexp_replace(lower(coalesce(tran_remarks, '')), '[0-9]+', '#')",
        "size": "floor(log1p(tran_amount))",
        "currency": "tran_crncy",
        "scheme": "coalesce(schm_type, '')",
    }
    is_training = expr("tran_direction <> 'OTHER'") & (
        col("tran_date") < day(trained_before)
    )
    features_df = materialize(
        transactions.select(
            "tran_id",
            "tran_direction",
            is_training.alias("is_training"),
            *[
                expr(f"{expression} AS {name}")
                for name, expression in feature_exprs.items()
            ],
        )
    )
    examples = (
        features_df.where("is_training")
        .groupBy(*feature_exprs, expr("double(tran_direction = 'CREDIT') AS label"))
        .agg(count("*").alias("weight"))
    )
    hasher = HashingTF(
        inputCol="tokens",
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
    )
    train_df = hasher.transform(examples.withColumn("tokens", _feature_tokens()))
    inference_df = hasher.transform(
        features_df.where("NOT is_training").withColumn("tokens", _feature_tokens())
    )
    estimator = LogisticRegression(regParam=0.001, tol=1e-4)
    return fit_predict_probability(
        estimator, train_df, inference_df, "credit_probability"
    ).selectExpr(
        "tran_id",
        "tran_direction",
        "credit_probability",
        "IF(credit_probability >= 0.5, 'CREDIT', 'DEBIT') AS predicted_direction",
    )
