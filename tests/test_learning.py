from collections import Counter
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest

from cofferlake.learning import queries
from cofferlake.learning.segments import MEASURES
from tests.bank import account, at, customer, transaction
from tests.compare import run_duckdb_query, collect_rows, collect_values


def area_under_roc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_closure_risk_is_calibrated_and_meets_balance_baseline(spark, medium_extracts):
    predictions = (
        queries.learn_account_closure(spark, medium_extracts)
        .toPandas()
        .set_index("account_id")
    )
    states = pd.DataFrame(
        run_duckdb_query(medium_extracts, "account_states")
    ).sort_values("place")
    at_cutoff = (
        states[states.landed_at < datetime(2025, 1, 1)]
        .drop_duplicates("account_id")
        .set_index("account_id")
    )
    latest = states[(states.place == 1) & states.is_valid].set_index("account_id")
    rates = {
        row["currency_code"]: float(row["rate"])
        for row in run_duckdb_query(medium_extracts, "rates")
    }
    abs_balance_npr = (
        (at_cutoff.account_balance.astype(float) * at_cutoff.acct_crncy_code.map(rates))
        .abs()
        .fillna(0)
    )

    assert sorted(predictions.index) == sorted(
        at_cutoff[at_cutoff.is_valid & ~at_cutoff.is_closed].index.intersection(
            latest.index
        )
    )
    assert (predictions.closed_later == latest.is_closed[predictions.index]).all()
    assert list(
        predictions.fold.value_counts(normalize=True).sort_index()
    ) == pytest.approx([1 / 3] * 3, abs=0.05)
    assert predictions.closure_probability.mean() == pytest.approx(
        predictions.closed_later.mean(), abs=0.03
    )
    baseline_auc = area_under_roc(
        -abs_balance_npr[predictions.index], predictions.closed_later
    )
    assert (
        area_under_roc(predictions.closure_probability, predictions.closed_later)
        >= baseline_auc
    )


def test_direction_holdout_accuracy_is_comparable_to_first_word_baseline(
    spark, medium_extracts
):
    predictions = {
        row.tran_id: row
        for row in queries.learn_direction(spark, medium_extracts).collect()
    }
    net_credit_votes, holdout = Counter(), []
    for row in run_duckdb_query(medium_extracts, "stg_hist_transactional"):
        word = (row["tran_remarks"] or "").lower().split(" ")[0]
        if row["tran_direction"] != "OTHER" and row["tran_date"] < date(2025, 7, 1):
            net_credit_votes[word] += 1 if row["tran_direction"] == "CREDIT" else -1
        else:
            holdout.append((row["tran_id"], word, row["tran_direction"]))

    assert sorted(predictions) == sorted(tran_id for tran_id, _, _ in holdout)
    assert all(0 <= row.credit_probability <= 1 for row in predictions.values())
    labelled = [example for example in holdout if example[2] != "OTHER"]
    baseline = np.mean(
        [
            (net_credit_votes[word] > 0) == (direction == "CREDIT")
            for _, word, direction in labelled
        ]
    )
    accuracy = np.mean(
        [
            predictions[tran_id].predicted_direction == direction
            for tran_id, _, direction in labelled
        ]
    )
    assert accuracy >= baseline - 0.02


def test_segments_converge_with_inertia_no_worse_than_deposit_quintiles(
    spark, medium_extracts
):
    positions = pd.DataFrame(run_duckdb_query(medium_extracts, "customer_position"))
    positions = positions.sort_values(["deposits_npr", "cust_id"])
    segments = queries.learn_customer_segments(spark, medium_extracts).toPandas()
    assignments = segments.set_index("cust_id").loc[positions.cust_id]
    log_features = np.log1p(np.abs(positions[list(MEASURES)].to_numpy(float)))
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    labels = assignments.segment.to_numpy()
    distances = np.stack(
        [
            np.linalg.norm(points - points[labels == label].mean(axis=0), axis=1)
            for label in range(5)
        ]
    )

    assert set(labels) == set(range(5))
    assert assignments.distance.to_numpy() == pytest.approx(
        distances[labels, np.arange(len(points))]
    )
    assert np.mean(distances.argmin(axis=0) == labels) >= 0.97
    baseline_inertia = sum(
        ((quintile - quintile.mean(axis=0)) ** 2).sum()
        for quintile in np.array_split(points, 5)
    )
    assert (assignments.distance**2).sum() <= baseline_inertia


def test_injected_anomalies_rank_first_with_expected_reasons(spark, warehouse_of):
    rows = [account("A1"), account("A2"), account("A3")]
    rows.append(transaction("ONLY", account_id="A3", created=None, tran_crncy="CHF"))
    for day in range(1, 61):
        rows.append(transaction(f"SMALL{day}", 100 + day % 7, at(day, 10)))
        rows.append(
            transaction(
                f"LARGE{day}",
                90_000 + day,
                at(day, 22),
                account_id="A2",
                branch_id="B2",
            )
        )
    # Each synthetic transaction is designed to be normal for A2 but anomalous for A1.
    rows += [
        transaction("AMOUNT", 90_000, at(61, 10)),
        transaction("HOUR", 100, at(62, 22)),
    ]
    rows += [
        transaction("BRANCH", 100, at(64, 10), branch_id="B2"),
        transaction("PACE", 100, at(30, 10, second=2)),
    ]
    ranked_df = queries.learn_transaction_anomalies(spark, warehouse_of(*rows))

    assert collect_values(ranked_df, "review_rank") == list(range(1, 126))
    top_anomalies = collect_rows(
        ranked_df.where("review_rank <= 4"), "tran_id", "main_reason"
    )
    assert top_anomalies == [
        (reason, reason) for reason in ("AMOUNT", "BRANCH", "HOUR", "PACE")
    ]


def test_models_return_defaults_with_insufficient_training_data(spark, warehouse_of):
    warehouse = warehouse_of(
        customer("C1"), account("A1"), transaction("T1", tran_particular="Unheard Of")
    )
    assert collect_values(
        queries.learn_account_closure(spark, warehouse), "closure_probability"
    ) == [0.5]
    assert collect_rows(queries.learn_direction(spark, warehouse)) == [
        ("T1", "OTHER", 0.5, "CREDIT")
    ]
    assert collect_rows(queries.learn_customer_segments(spark, warehouse)) == [
        ("C1", 0, 0.0)
    ]


def test_forecast_extrapolates_linear_trend(spark, warehouse_of):
    transactions = [
        transaction(f"T{month}", 10 * month, datetime(2024, month, 1))
        for month in range(7, 13)
    ]
    forecast = queries.forecast_branch_value(
        spark, warehouse_of(account("A1"), *transactions), months_ahead=2
    )
    assert collect_rows(forecast) == [
        ("B1", 1, "2025-01", 6, pytest.approx(130)),
        ("B1", 2, "2025-02", 6, pytest.approx(140)),
    ]
