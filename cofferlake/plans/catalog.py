"""The warehouse's models: where each is kept, what it is built on, and how.

To add a model, write a function of the warehouse here and decorate it with `model`. It is then
built in its turn, and its key is checked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from graphlib import TopologicalSorter
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame

from cofferlake.gold import dimensions, facts
from cofferlake.kpis.accounts import account_kpis
from cofferlake.kpis.definitions import build_definitions_table, summary
from cofferlake.kpis.transactions import transaction_kpis
from cofferlake.silver import (
    accounts,
    branches,
    cards,
    customers,
    products,
    transactions,
)
from cofferlake.sources.declarations import (
    ACCOUNT,
    BRANCH,
    CARD,
    CUSTOMER,
    PRODUCT,
    RATES,
    TRANSACTION,
)

if TYPE_CHECKING:
    from cofferlake.plans.warehouse import Warehouse

Derivation = Callable[["Warehouse"], DataFrame]


@dataclass(frozen=True)
class Model:
    """A named result.

    Attributes:
        is_view: Whether it is computed whenever it is read, instead of being stored.
        partitioned_by: The column, if any, that readers mostly filter on. It must be the last.
        marked: The columns whose greatest values incremental loads go by.
    """

    name: str
    derive: Derivation
    layer: str
    key: str | None = None
    parents: Sequence[str] = ()
    is_view: bool = False
    partitioned_by: str | None = None
    marked: Sequence[str] = ()


MODELS: dict[str, Model] = {}

# What the account KPIs read several times over, and is worth storing before they are computed.
ACCOUNT_KPI_INPUTS = ("stg_account", "dim_branch", "dim_product")

# What the transaction fact takes from each transaction's account.
FACT_ACCOUNT_COLUMNS = ("cust_id", "product_id")


def model(layer: str, **attributes) -> Callable[[Derivation], Derivation]:
    """Enter a function in `MODELS` under its own name, with the given attributes of a `Model`."""

    def enter(derive: Derivation) -> Derivation:
        MODELS[derive.__name__] = Model(derive.__name__, derive, layer, **attributes)
        return derive

    return enter


def group_by_dependency_level(names: Iterable[str]) -> Iterator[list[str]]:
    """The named models in groups, none of which is built on its own group or a later one."""
    wanted = set(names)
    lineage = TopologicalSorter({name: entry.parents for name, entry in MODELS.items()})
    lineage.prepare()
    while ready := lineage.get_ready():
        if wave := [name for name in ready if name in wanted]:
            yield wave
        lineage.done(*ready)


def with_descendants(names: Iterable[str]) -> set[str]:
    """The named models and all that are built on them, directly or not."""
    chosen = set(names)
    for wave in group_by_dependency_level(MODELS):
        chosen.update(
            [name for name in wave if chosen.intersection(MODELS[name].parents)]
        )
    return chosen


@model("silver", key="currency_code")
def fx_rates(warehouse: Warehouse) -> DataFrame:
    """NPR per unit of each currency, as delivered."""
    return warehouse.source(RATES)


@model("silver", key="cust_id", is_view=True)
def stg_customer(warehouse: Warehouse) -> DataFrame:
    """One cleaned row per customer."""
    return customers.stage(warehouse.source(CUSTOMER))


@model("silver", key="branch_id", is_view=True)
def stg_branch(warehouse: Warehouse) -> DataFrame:
    """One cleaned row per branch."""
    return branches.stage(warehouse.source(BRANCH))


@model("silver", key="product_id", is_view=True)
def stg_product(warehouse: Warehouse) -> DataFrame:
    """One cleaned row per product of a supported scheme."""
    return products.stage(warehouse.source(PRODUCT))


@model("silver", key="account_id", parents=["stg_product"], marked=["lchg_time"])
def stg_account(warehouse: Warehouse) -> DataFrame:
    """Each account at its latest state. This is the full load; scheduled runs merge into it."""
    return accounts.stage(warehouse.source(ACCOUNT), warehouse["stg_product"])


@model("silver", key="card_number", parents=["stg_account"], is_view=True)
def stg_card(warehouse: Warehouse) -> DataFrame:
    """One cleaned row per card of a Silver account."""
    return cards.stage(
        warehouse.source(CARD), warehouse.accounts(), warehouse.rules.as_of
    )


@model(
    "silver", key="tran_id", parents=["stg_account"], marked=["tran_id", "created_date"]
)
def stg_hist_transactional(warehouse: Warehouse) -> DataFrame:
    """Each transaction at its latest version. This is the full load; scheduled runs append to it."""
    return transactions.stage(
        warehouse.source(TRANSACTION), warehouse.accounts(), warehouse.rules
    )


@model("gold", key="cust_id", parents=["stg_customer"])
def dim_customer(warehouse: Warehouse) -> DataFrame:
    """Customers, without their parents' names."""
    return dimensions.build_customer_dimension(warehouse["stg_customer"])


@model("gold", key="branch_id", parents=["stg_branch"])
def dim_branch(warehouse: Warehouse) -> DataFrame:
    """Branches and where they are."""
    return warehouse["stg_branch"]


@model("gold", key="product_id", parents=["stg_product"])
def dim_product(warehouse: Warehouse) -> DataFrame:
    """Products with their category and group."""
    return dimensions.build_product_dimension(warehouse["stg_product"], warehouse.rules)


@model("gold", key="account_id", parents=["stg_account"])
def dim_account(warehouse: Warehouse) -> DataFrame:
    """Accounts with their status."""
    return dimensions.build_account_dimension(warehouse.accounts())


@model("gold", key="card_number", parents=["stg_card"])
def dim_card(warehouse: Warehouse) -> DataFrame:
    """Cards with a masked number and their status."""
    return dimensions.build_card_dimension(warehouse["stg_card"])


@model("gold", key="account_id", parents=["stg_account", "fx_rates"])
def fct_account_balance(warehouse: Warehouse) -> DataFrame:
    """Each account's balance, also in NPR."""
    return facts.build_balance_fact(warehouse.accounts(), warehouse["fx_rates"])


@model(
    "gold",
    key="tran_id",
    parents=["stg_hist_transactional", "stg_account", "fx_rates"],
    partitioned_by="tran_month",
)
def fct_transactions(warehouse: Warehouse) -> DataFrame:
    """Each transaction with its customer, its product and its amounts in NPR, stored by month."""
    return facts.build_transaction_fact(
        warehouse.transactions(*FACT_ACCOUNT_COLUMNS), warehouse["fx_rates"]
    )


@model("gold")
def kpi_definitions(warehouse: Warehouse) -> DataFrame:
    """What each KPI means."""
    return build_definitions_table(warehouse.spark)


@model("gold", parents=["fct_account_balance", "dim_branch", "dim_product", "dim_card"])
def kpi_account(warehouse: Warehouse) -> DataFrame:
    """The nine KPIs on accounts."""
    return account_kpis(
        warehouse["fct_account_balance"],
        warehouse["dim_branch"],
        warehouse["dim_product"],
        warehouse["dim_card"],
    )


@model("gold", parents=["fct_transactions"])
def kpi_transactions(warehouse: Warehouse) -> DataFrame:
    """The three monthly KPIs on transactions."""
    return transaction_kpis(warehouse["fct_transactions"])


@model("gold", parents=["kpi_account", "kpi_transactions", "kpi_definitions"])
def kpi_summary(warehouse: Warehouse) -> DataFrame:
    """All KPI values with their definitions."""
    return summary(warehouse.kpis(), warehouse["kpi_definitions"])
