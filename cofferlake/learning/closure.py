"""Account closure prediction."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, datediff, expr, lit

from cofferlake.functions.dates import day
from cofferlake.learning.logistic import fit_predict_probability
from cofferlake.operators.frames import union_all
from cofferlake.rules import SCHEME_TYPES
from cofferlake.session import run_concurrently
from cofferlake.storage import materialize

NUM_FOLDS = 3
RECENT_DAYS = 180

_FEATURES = (
    "log1p(abs(coalesce(balance_npr, 0)))",
    "balance_npr IS NULL",
    "log1p(coalesce(txn_count, 0))",
    "log1p(coalesce(recent_count, 0))",
    "coalesce(recent_count, 0) = 0",
    *[f"schm_type <=> '{scheme}'" for scheme in SCHEME_TYPES],
)


def build_closure_examples(
    balances: DataFrame,
    transactions: DataFrame,
    cutoff: datetime,
    later_accounts: DataFrame,
) -> DataFrame:
    """Build one labelled example per account that was open at the cutoff and exists in `later_accounts`.

    Features come only from `balances` and `transactions`, which must be built from data landed by the
    cutoff to avoid leakage. `later_accounts` supplies only the label, `closed_later`.
    """
    is_recent = datediff(day(cutoff.date()), "tran_date") <= RECENT_DAYS
    activity = transactions.groupBy("account_id").agg(
        count("*").alias("txn_count"), count_if(is_recent).alias("recent_count")
    )
    feature_exprs = ", ".join(f"CAST({feature} AS DOUBLE)" for feature in _FEATURES)
    return (
        balances.where("NOT is_closed")
        .join(
            later_accounts.selectExpr("account_id", "is_closed AS closed_later"),
            "account_id",
        )
        .join(activity, "account_id", "left")
        .selectExpr("account_id", "closed_later", f"array({feature_exprs}) AS features")
    )


def out_of_fold_closure_risk(examples: DataFrame) -> DataFrame:
    """Assign each example a `fold` and predict its `closure_probability` with a model trained on the other folds."""
    folds_df = materialize(
        examples.withColumn(
            "fold", expr(f"CAST(pmod(xxhash64(account_id), {NUM_FOLDS}) AS INT)")
        )
    )
    labelled_df = folds_df.withColumns(
        {
            "features": array_to_vector(col("features")),
            "label": expr("double(closed_later)"),
            "weight": lit(1.0),
        }
    )

    def score_fold(fold: int) -> DataFrame:
        estimator = LogisticRegression(regParam=0.001, tol=1e-4)
        train_df = labelled_df.where(f"fold <> {fold}")
        holdout_df = labelled_df.where(f"fold = {fold}")
        return fit_predict_probability(
            estimator, train_df, holdout_df, "closure_probability"
        )

    scored_df = union_all(
        run_concurrently(examples.sparkSession, score_fold, range(NUM_FOLDS))
    )
    return scored_df.select("account_id", "closed_later", "fold", "closure_probability")
