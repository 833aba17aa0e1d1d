"""The three monthly transaction KPIs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from cofferlake.functions.dates import month_label, month_start
from cofferlake.kpis.long_form import unpivot_kpis

# Monthly KPI codes, mapped to their column aliases in `flow_measures`.
MONTHLY_KPIS = {
    "TXN_COUNT": "txn_count",
    "TXN_VALUE": "txn_value",
    "NET_CASH_FLOW": "net_cash_flow",
}


def flow_measures() -> list[Column]:
    """Return count, value and net flow aggregates for the transaction fact. Sums are null if no row has an FX rate."""
    return [
        count("*").alias("txn_count"),
        F.sum("tran_amount_npr").alias("txn_value"),
        F.sum("signed_amount_npr").alias("net_cash_flow"),
    ]


def transaction_kpis(
    transactions: DataFrame, kpi_codes: Sequence[str] = tuple(MONTHLY_KPIS)
) -> DataFrame:
    """Return the KPIs for each booking month with transactions, including those of closed accounts."""
    monthly_totals = transactions.groupBy(month_start("tran_date").alias("month")).agg(
        *flow_measures()
    )
    return unpivot_kpis(
        monthly_totals,
        lit("MONTH"),
        month_label("month"),
        {code: MONTHLY_KPIS[code] for code in kpi_codes},
    )
