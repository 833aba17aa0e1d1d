"""Transaction anomaly detection against per-account baselines.

Four features are modelled per account: amount, hour of day, branch and inter-arrival time (pace).
Each yields a surprisal (negative log-likelihood), and their sum is the anomaly score. Inter-arrival
time is scored one-sided: only unusually short gaps contribute.

Baselines are leave-one-out, so a transaction cannot mask itself by skewing its account's statistics.
They are smoothed with pseudo-observations from a bank-wide prior, so that accounts with little
history do not get systematically high or low scores.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    expr,
    get,
    greatest,
    lit,
    log,
    log1p,
    negative,
    rint,
    when,
    zeroifnull,
)

from cofferlake.operators.joins import join_skewed
from cofferlake.operators.sequences import OrderedGroups
from cofferlake.storage import materialize

ANOMALY_FEATURES = ("amount", "hour", "branch", "pace")

# Weight of the bank-wide prior in each account's baseline, in pseudo-observations.
PRIOR_WEIGHT = 3

HOURS_PER_BAND = 3
_HOUR_BANDS = range(24 // HOURS_PER_BAND)

# Variance floor on the log scale, equivalent to a standard deviation of about 10%.
MIN_VARIANCE = 0.01


def rank_anomalies(
    transactions: DataFrame, sample_from: DataFrame | None = None
) -> DataFrame:
    """Return each transaction fact row with its surprisals, `anomaly_score`, `main_reason` and `review_rank`.

    Rank 1 is the most anomalous. A null feature value contributes 0 to the
    score. See `OrderedGroups.of` for `sample_from`.
    """
    surprisals = _compute_surprisals(
        materialize(_extract_features(transactions, sample_from))
    )
    score_expr = " + ".join(f"{feature}_surprise" for feature in ANOMALY_FEATURES)
    reasons = ", ".join(
        f"struct({feature}_surprise AS surprise, '{feature.upper()}' AS reason)"
        for feature in ANOMALY_FEATURES
    )
    scored_df = surprisals.withColumns(
        {
            "anomaly_score": _round_score(expr(score_expr)),
            "main_reason": expr(f"greatest({reasons}).reason"),
        }
    )
    sortable_df = materialize(scored_df).withColumn(
        "_descending", negative("anomaly_score")
    )
    ranked = OrderedGroups.of(
        sortable_df, [], ["_descending", "tran_id"]
    ).with_running_sums({"review_rank": "1"})
    return ranked.to_frame().drop("_descending")


def _extract_features(
    transactions: DataFrame, sample_from: DataFrame | None
) -> DataFrame:
    """Extract the four anomaly features for each transaction. Amounts and gaps are log-transformed."""
    ordered = OrderedGroups.of(
        transactions, ["account_id"], ["created_date", "tran_id"], sample_from
    )
    return (
        ordered.with_previous("previous_time", "created_date")
        .to_frame()
        .selectExpr(
            "tran_id",
            "account_id",
            "created_date",
            "tran_amount_npr",
            "log1p(abs(tran_amount_npr)) AS amount",
            f"int(hour(created_date) DIV {HOURS_PER_BAND}) AS band",
            "coalesce(branch_id, '') AS branch",
            "log1p((created_date - previous_time) DIV INTERVAL 1 SECOND) AS gap",
        )
    )


def _compute_surprisals(features_df: DataFrame) -> DataFrame:
    """Compute bank-wide and per-account baselines, and score each transaction's features against them."""
    global_stats = features_df.agg(
        *_baseline_aggregates(), approx_count_distinct("branch").alias("branches")
    ).first()
    by_account = features_df.groupBy("account_id").agg(*_baseline_aggregates())
    by_branch = features_df.groupBy("account_id", "branch").agg(
        F.count("*").alias("visits")
    )
    baselines = join_skewed(
        by_branch, by_account, ["account_id"], sample_from=features_df
    )
    surprisals = {
        "amount": _numeric_surprisal("amount", global_stats),
        "hour": _hour_surprisal(global_stats),
        "branch": _categorical_surprisal(
            "visits", "txn_count", lit(1 / max(global_stats["branches"], 1))
        ),
        "pace": _numeric_surprisal("gap", global_stats, only_below=True),
    }
    return join_skewed(features_df, baselines, ["account_id", "branch"]).select(
        "tran_id",
        "account_id",
        "created_date",
        "tran_amount_npr",
        *[
            _round_score(zeroifnull(surprisals[feature])).alias(f"{feature}_surprise")
            for feature in ANOMALY_FEATURES
        ],
    )


def _round_score(value: Column) -> Column:
    """Round to four decimal places so that floating-point summation order does not reorder tied scores."""
    return rint(value * 10_000) / 10_000


def _baseline_aggregates() -> list[Column]:
    """Return the baseline aggregates. All are additive, so a transaction can be subtracted for leave-one-out scoring."""
    bands = ", ".join(f"count_if(band = {band})" for band in _HOUR_BANDS)
    counts = [
        "count(*) AS txn_count",
        "count(band) AS timed",
        f"array({bands}) AS bands",
    ]
    moments = [
        f"struct(count({name}) AS n, sum({name}) AS sum, sum({name} * {name}) AS squares) AS {name}s"
        for name in ("amount", "gap")
    ]
    return [expr(aggregate) for aggregate in counts + moments]


def _numeric_surprisal(
    column: str, global_stats: Row, only_below: bool = False
) -> Column:
    """Return a value's surprisal under a Student's t distribution fitted to the account's other transactions."""
    global_count, global_sum, global_sum_squares = (
        value or 0 for value in global_stats[f"{column}s"]
    )
    prior_scale = PRIOR_WEIGHT / max(global_count, 1)
    weight = expr(f"{column}s.n - 1 + {PRIOR_WEIGHT}")
    mean = (expr(f"{column}s.sum - {column}") + prior_scale * global_sum) / weight
    variance = (
        expr(f"{column}s.squares - {column} * {column}")
        + prior_scale * global_sum_squares
    ) / weight - F.pow(mean, 2)
    residual = col(column) - mean
    surprisal = (
        (weight + 1)
        / 2
        * log1p(F.pow(residual, 2) / (weight * greatest(variance, lit(MIN_VARIANCE))))
    )
    return when(residual < 0, surprisal) if only_below else surprisal


def _hour_surprisal(global_stats: Row) -> Column:
    band_priors = lit(
        [
            (count + 1) / (global_stats["timed"] + len(_HOUR_BANDS))
            for count in global_stats["bands"]
        ]
    )
    return _categorical_surprisal("get(bands, band)", "timed", get(band_priors, "band"))


def _categorical_surprisal(
    category_count: str, total_count: str, prior: Column
) -> Column:
    """Return a category's smoothed surprisal. Both counts are per account and include the current transaction."""
    return -log(
        (expr(f"{category_count} - 1") + PRIOR_WEIGHT * prior)
        / expr(f"{total_count} - 1 + {PRIOR_WEIGHT}")
    )
