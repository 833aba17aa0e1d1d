"""SCD Type 2 history: one row per version of a key, each with a validity interval.

A new version starts when a tracked column changes. Comparisons are null-safe.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, inline, struct, when

from cofferlake.functions.dates import timestamp_ntz_literal
from cofferlake.operators.sequences import OrderedGroups


def create_initial_versions(snapshot: DataFrame, as_of: datetime) -> DataFrame:
    """Return the rows of `snapshot` as open versions, valid from `as_of`."""
    return snapshot.withColumns(
        {
            "valid_from": timestamp_ntz_literal(as_of),
            "valid_to": timestamp_ntz_literal(None),
        }
    )


def apply_scd2_snapshot(
    open_versions: DataFrame,
    snapshot: DataFrame,
    key: str,
    tracked_columns: Sequence[str],
    as_of: datetime,
) -> DataFrame:
    """Return the versions closed by `snapshot` and all versions open after it. Keys missing from it stay open."""
    incoming = create_initial_versions(snapshot, as_of)
    row = struct(*incoming.columns)
    joined = incoming.select(key, row.alias("_new")).join(
        open_versions.select(key, row.alias("_old")), key, "full"
    )
    is_unchanged = " AND ".join(
        f"_old.{name} <=> _new.{name}" for name in tracked_columns
    )
    stays_open = expr(f"_new IS NULL OR _old IS NOT NULL AND {is_unchanged}")
    closed_version = col("_old").withField("valid_to", timestamp_ntz_literal(as_of))
    versions = when(stays_open, array("_old")).otherwise(array(closed_version, "_new"))
    return joined.select(inline(versions)).where(f"{key} IS NOT NULL")


@dataclass(frozen=True)
class Timeline:
    """Derives SCD Type 2 versions from each key's states, ordered by a single time column."""

    states: OrderedGroups
    tracked: Sequence[str]

    def version_starts(self) -> DataFrame:
        """Return the states that start a version: each key's first state and any that change a tracked column."""
        return self._compared().where(self._opens).to_frame().drop("_before")

    def versions(self) -> DataFrame:
        """Return the states that start a version, with `valid_to` set to the start of the next version."""
        return (
            self._compared()
            .where(self._opens)
            .with_next("valid_to", self._time)
            .to_frame()
            .drop("_before")
        )

    def annotated_states(self) -> DataFrame:
        """Return all states with an `opens_version` flag and the `valid_to` of their version."""
        with_valid_to = self._compared().with_next(
            "valid_to", f"IF({self._opens}, {self._time}, NULL)"
        )
        return (
            with_valid_to.to_frame()
            .withColumn("opens_version", expr(self._opens))
            .drop("_before")
        )

    @property
    def _time(self) -> str:
        return self.states.order[0]

    @property
    def _values(self) -> str:
        return f"struct({', '.join(self.tracked)})"

    @property
    def _opens(self) -> str:
        return f"_before IS DISTINCT FROM {self._values}"

    def _compared(self) -> OrderedGroups:
        return self.states.with_previous("_before", self._values)
