"""The `Warehouse` class, which combines source tables, model storage and business rules."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cofferlake.kpis.accounts import with_dimensions
from cofferlake.operators.joins import estimate_size_bytes, fits_broadcast, join_skewed
from cofferlake.operators.skew import sampling_once
from cofferlake.plans.catalog import (
    FACT_ACCOUNT_COLUMNS,
    MODELS,
    group_by_dependency_level,
)
from cofferlake.rules import Rules
from cofferlake.session import run_concurrently
from cofferlake.silver import accounts, transactions
from cofferlake.sources.declarations import ACCOUNT, TRANSACTION
from cofferlake.sources.extracts import Source, landed_before
from cofferlake.sources.tables import PrePublishHook, Table
from cofferlake.storage import Folder, materialize

# Up to this size, a second shuffle of the transactions costs less than the small files it avoids.
FEW_TRANSACTIONS_BYTES = 8 * 1024 * 1024


@dataclass(frozen=True)
class Warehouse:
    """The models built from `source`, stored under `root` as `<layer>/<model>`.

    `warehouse["dim_card"]` reads the model's table if it exists, and otherwise derives the model from
    its parents. The same code therefore works on a built warehouse and for ad hoc queries on raw extracts.
    The object itself is stateless; all state is in storage.
    """

    spark: SparkSession
    source: Source
    root: str
    rules: Rules = field(default_factory=Rules)
    computed_views: Mapping[str, DataFrame] = field(
        default_factory=dict, kw_only=True, compare=False, repr=False
    )

    def __getitem__(self, name: str) -> DataFrame:
        if name in self.computed_views:
            return self.computed_views[name]
        return (
            self.table(name).read()
            if self.is_stored(name)
            else MODELS[name].derive(self)
        )

    def table(self, name: str) -> Table:
        """Return the table that stores a model."""
        model = MODELS[name]
        key = [model.key] if model.key else []
        return self.table_in(
            model.layer,
            name,
            key,
            partitioned_by=model.partitioned_by,
            marked=model.marked,
        )

    def table_in(
        self, layer: str, name: str, key: Sequence[str] = (), **options
    ) -> Table:
        """Return any warehouse table, such as a history, log or quarantine table. `options` are passed to `Table`."""
        return Table(self.spark, f"{self.root}/{layer}/{name}", key, **options)

    def is_stored(self, name: str) -> bool:
        """Return whether a model has been written to storage."""
        return not MODELS[name].is_view and self.table(name).exists()

    def publish(self, name: str, before_publish: PrePublishHook | None = None) -> None:
        """Recompute a model and replace its table or temporary view."""
        model = MODELS[name]
        rows = model.derive(self)
        if model.is_view:
            rows.createOrReplaceTempView(name)
        elif model.partitioned_by and not self._is_spread_by_account(name):
            # Range partitioning gives large partitions several tasks, small ones one, and each file its own key range.
            self.table(name).replace(
                rows.repartitionByRange(model.partitioned_by, model.key), before_publish
            )
        else:
            self.table(name).replace(rows, before_publish)

    @sampling_once()
    def publish_all(self, names: Iterable[str]) -> None:
        """Publish models in dependency order, running independent models concurrently."""
        for level in group_by_dependency_level(names):
            run_concurrently(self.spark, self.publish, level)

    def publish_missing(self, names: Iterable[str]) -> None:
        """Publish any of the named models that are not stored yet."""
        self.publish_all([name for name in names if not self.is_stored(name)])

    def register_views(self) -> None:
        """Register the current state of every model as a temporary view of the same name for `spark.sql`."""
        for name in MODELS:
            self[name].createOrReplaceTempView(name)

    def superseded_paths(self) -> list[str]:
        """List the superseded folders and files of all tables. The library never deletes them; see `Table`."""
        root = Folder(self.spark, self.root)
        tables = [
            self.table_in(layer, name)
            for layer in root.names("*")
            for name in root.names(f"{layer}/*")
        ]
        return [
            path
            for table in tables
            if table.exists()
            for path in table.superseded_paths()
        ]

    def seeing_until(self, cutoff: datetime | None) -> Warehouse:
        """Return a copy whose source contains only the data that landed before `cutoff`."""
        return replace(self, source=landed_before(self.source, cutoff))

    def with_views_computed(self, names: Iterable[str]) -> Warehouse:
        """Return a copy with the large views among `names` eagerly materialized, for jobs that read them repeatedly."""
        views = {name: self[name] for name in set(names) if MODELS[name].is_view}
        large_views = {
            name: rows for name, rows in views.items() if not fits_broadcast(rows)
        }
        materialized = run_concurrently(self.spark, materialize, large_views.values())
        return replace(
            self, computed_views=dict(zip(large_views, materialized, strict=True))
        )

    def accounts(self) -> DataFrame:
        """Return Silver accounts for callers that do not need the two columns joined from the product."""
        return (
            self["stg_account"]
            if self.is_stored("stg_account")
            else accounts.current(self.source(ACCOUNT))
        )

    def transactions(self, *account_columns: str, remarks: bool = False) -> DataFrame:
        """Return Silver transactions with the given account columns, including remarks only if requested.

        If the transactions are not stored, the join that validates their account also adds those columns.
        """
        if self.is_stored("stg_hist_transactional"):
            rows = self["stg_hist_transactional"]
            if account_columns:
                account_lookup = self.accounts().select("account_id", *account_columns)
                rows = join_skewed(
                    rows, account_lookup, ["account_id"], small_tasks=True
                )
        else:
            raw = (
                self.source(TRANSACTION)
                if remarks
                else transactions.without_remarks(self.source(TRANSACTION))
            )
            rows = transactions.stage(raw, self.accounts(), self.rules, account_columns)
        return rows if remarks else rows.drop("tran_remarks")

    def transaction_traffic(self) -> DataFrame:
        """Return an approximation of the Silver transactions that costs only a scan, for hot key detection."""
        if self.is_stored("stg_hist_transactional"):
            return self["stg_hist_transactional"]
        return transactions.clean(self.source(TRANSACTION))

    def book(self) -> DataFrame:
        """Return the balance fact for known branches and products, with their reporting attributes."""
        return with_dimensions(
            self["fct_account_balance"], self["dim_branch"], self["dim_product"]
        )

    def kpis(self) -> DataFrame:
        """Return the rows of all twelve KPIs."""
        return self["kpi_account"].unionByName(self["kpi_transactions"])

    def _is_spread_by_account(self, name: str) -> bool:
        """Return whether the model is a large transaction fact that the account join already shuffles evenly."""
        if (
            name != "fct_transactions"
            or estimate_size_bytes(self.transaction_traffic()) <= FEW_TRANSACTIONS_BYTES
        ):
            return False
        return not fits_broadcast(
            self.accounts().select("account_id", *FACT_ACCOUNT_COLUMNS)
        )
