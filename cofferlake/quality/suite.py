"""Declare and run data quality checks on the warehouse models, and report the results."""

from collections import ChainMap
from collections.abc import Callable, Collection, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cofferlake.operators.frames import literal_table
from cofferlake.operators.skew import sampling_once
from cofferlake.plans.catalog import MODELS
from cofferlake.plans.warehouse import Warehouse
from cofferlake.quality import business, generic, kpis, reconcile
from cofferlake.rules import CARD_TYPES, SCHEME_TYPES
from cofferlake.session import run_concurrently
from cofferlake.silver import cards
from cofferlake.sources.declarations import ACCOUNT, CARD, TRANSACTION
from cofferlake.sources.tables import Table

WHOLE_ROW = "*"

# Takes a model's DataFrame and the warehouse (for any other inputs) and returns the violations.
ViolationFinder = Callable[[DataFrame, Warehouse], DataFrame]


class AcceptedValues(NamedTuple):
    """A rule that restricts a column to the listed values or null."""

    model: str
    column: str
    values: Sequence[str]

    def violations(self, df: DataFrame, _: Warehouse) -> DataFrame:
        """Return each `bad_value` with its `row_count`."""
        return generic.find_unaccepted_values(df, self.column, self.values)

    @property
    def tally(self) -> str:
        """SQL aggregate that counts the distinct unaccepted values."""
        accepted = ", ".join(map(repr, self.values))
        return f"count(DISTINCT IF({self.column} IN ({accepted}), NULL, {self.column}))"


class Relationship(NamedTuple):
    """A foreign key rule: the column's non-null values must be keys of the parent model."""

    model: str
    column: str
    parent: str

    def violations(self, df: DataFrame, warehouse: Warehouse) -> DataFrame:
        """Return the `record_id` and `missing_value` of each orphan row."""
        key = MODELS[self.model].key
        sample_from = df
        if key == "tran_id":
            sample_from = warehouse.transaction_traffic()
        elif key == "card_number":
            sample_from = cards.clean(warehouse.source(CARD))
        orphans = generic.find_orphan_rows(
            df, self.column, warehouse[self.parent], sample_from
        )
        return orphans.selectExpr(
            f"{key} AS record_id", f"{self.column} AS missing_value"
        )


class Check(NamedTuple):
    """A data quality check on one model. It passes if `violations` returns no rows.

    Attributes:
        record_id: SQL expression on a violation row that identifies the failing record.
        tally: Optional SQL aggregate that counts the violations directly over the model.
    """

    name: str
    model: str
    column: str
    record_id: str
    violations: ViolationFinder
    tally: str | None = None

    @property
    def id(self) -> str:
        """Identifier used on the command line and in storage, such as `stg_card.unique.card_number`."""
        return f"{self.model}.{self.name}.{self.column}".removesuffix(f".{WHOLE_ROW}")


# Accepted values for each code column. The direction OTHER is excluded because it indicates a missing rule.
ACCEPTED_VALUES = (
    AcceptedValues("stg_product", "schm_type", SCHEME_TYPES),
    AcceptedValues("stg_account", "acct_cls_flg", ("Y", "N")),
    AcceptedValues("stg_card", "card_type", CARD_TYPES),
    AcceptedValues("stg_hist_transactional", "tran_direction", ("CREDIT", "DEBIT")),
)

# The foreign keys between models.
RELATIONSHIPS = (
    Relationship("stg_account", "cust_id", "stg_customer"),
    Relationship("stg_account", "branch_id", "stg_branch"),
    Relationship("stg_account", "product_id", "stg_product"),
    Relationship("stg_card", "account_id", "stg_account"),
    Relationship("stg_hist_transactional", "account_id", "stg_account"),
    Relationship("fct_transactions", "account_id", "dim_account"),
)


def _build_model_check(
    name: str, model: str, record_id: str, find_violations: ViolationFinder
) -> Check:
    return Check(name, model, WHOLE_ROW, record_id, find_violations)


def _build_predicate_check(
    name: str, model: str, column: str, fail_condition: str
) -> Check:
    return Check(
        name,
        model,
        column,
        MODELS[model].key,
        lambda df, _: df.where(fail_condition),
        f"count_if({fail_condition})",
    )


def _build_unique_check(model: str, column: str) -> Check:
    return Check(
        "unique",
        model,
        column,
        column,
        lambda df, _: generic.find_duplicate_values(df, column),
    )


# Reconcile Silver against the raw tables to detect records missed by the incremental loads.
RECONCILIATIONS = (
    _build_model_check(
        "accounts_reconcile",
        "stg_account",
        "missing_account_id",
        lambda df, warehouse: reconcile.missing_accounts(warehouse.source(ACCOUNT), df),
    ),
    _build_model_check(
        "transactions_reconcile",
        "stg_hist_transactional",
        "missing_tran_id",
        lambda df, warehouse: reconcile.missing_transactions(
            warehouse.source(TRANSACTION), warehouse.accounts(), df
        ),
    ),
)

# The remaining multi-column checks. Each is reported under one model.
BUSINESS_RULES = (
    _build_predicate_check(
        "fx_rates_positive", "fx_rates", WHOLE_ROW, business.IS_NON_POSITIVE_RATE
    ),
    _build_predicate_check(
        "no_negative_non_loan", "stg_account", WHOLE_ROW, business.IS_NEGATIVE_DEPOSIT
    ),
    _build_model_check(
        "scheme_matches_product",
        "stg_account",
        "account_id",
        lambda df, warehouse: business.find_scheme_mismatches(
            df, warehouse["stg_product"]
        ),
    ),
    _build_model_check(
        "fx_coverage",
        "stg_hist_transactional",
        "currency_code",
        lambda df, warehouse: business.find_currencies_without_rate(
            warehouse.accounts(), df, warehouse["fx_rates"]
        ),
    ),
    _build_model_check(
        "converted_amounts_not_null",
        "fct_transactions",
        "record_id",
        lambda df, warehouse: business.find_unconverted_amounts(
            warehouse["fct_account_balance"], df
        ),
    ),
    _build_model_check(
        "deposits_reconcile",
        "kpi_account",
        "'ALL'",
        lambda df, _: kpis.reconcile_deposits(df).where("NOT passed"),
    ),
    _build_model_check(
        "casa_ratio_bounds",
        "kpi_summary",
        "grain_value",
        lambda df, _: kpis.find_out_of_bounds_ratios(
            df.where("kpi_name = 'CASA Ratio'")
        ),
    ),
    _build_model_check(
        "all_kpis_present",
        "kpi_summary",
        "kpi_code",
        lambda _, warehouse: kpis.check_kpi_presence(warehouse.kpis()).where(
            "NOT passed"
        ),
    ),
)


def _build_column_checks() -> Iterator[Check]:
    for model in MODELS.values():
        if model.key:
            yield _build_unique_check(model.name, model.key)
            yield _build_predicate_check(
                "not_null", model.name, model.key, f"{model.key} IS NULL"
            )
    yield _build_predicate_check(
        "not_null", "fx_rates", "rate_to_npr", "rate_to_npr IS NULL"
    )
    for rule in ACCEPTED_VALUES:
        yield Check(
            "accepted_values",
            rule.model,
            rule.column,
            "bad_value",
            rule.violations,
            rule.tally,
        )
    for rule in RELATIONSHIPS:
        yield Check(
            "relationships", rule.model, rule.column, "record_id", rule.violations
        )


CHECKS = (*_build_column_checks(), *RECONCILIATIONS, *BUSINESS_RULES)

# Number of violations per check.
FailureCounts = dict[Check, int]


def get_model_checks(models: Collection[str]) -> list[Check]:
    """Return the checks reported under the given models."""
    return [check for check in CHECKS if check.model in models]


@sampling_once()
def run_checks(warehouse: Warehouse, checks: Sequence[Check] = CHECKS) -> FailureCounts:
    """Run checks concurrently, as one Spark query per model. A failing check does not stop the others."""
    warehouse = warehouse.with_views_computed(check.model for check in checks)

    def check_model(model: str) -> FailureCounts:
        df = warehouse[model]
        model_checks = [check for check in checks if check.model == model]
        violations = {
            check: check.violations(df, warehouse)
            for check in model_checks
            if not check.tally
        }
        return generic.count_violations(
            violations,
            df,
            {check: check.tally for check in model_checks if check.tally},
        )

    counts = ChainMap(
        *run_concurrently(
            warehouse.spark, check_model, dict.fromkeys(check.model for check in checks)
        )
    )
    return {check: counts[check] for check in checks}


def get_report_table(warehouse: Warehouse) -> Table:
    """Return the table that stores the latest result of each check."""
    return warehouse.table_in(
        "quality", "check_report", ["check_name", "model", "column_name"]
    )


def build_report(spark: SparkSession, failure_counts: FailureCounts) -> DataFrame:
    """Build a report with one row per check, including its `failures` count and `status`."""
    rows = [
        (*check[:3], count, "FAIL" if count else "PASS")
        for check, count in failure_counts.items()
    ]
    schema = "check_name string, model string, column_name string, failures bigint, status string"
    return literal_table(spark, rows, schema)


def upsert_report(warehouse: Warehouse, failure_counts: FailureCounts) -> None:
    """Upsert the results into the report table. Rows for checks that were not run are left unchanged."""
    get_report_table(warehouse).upsert(build_report(warehouse.spark, failure_counts))
