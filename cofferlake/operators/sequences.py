"""Running totals, lag/lead and as-of joins over ordered groups of any size.

A window partitioned by account sends all rows of a high-volume account to one task. To avoid this skew,
each hot group is range-partitioned into roughly equal slices, using boundaries sampled from its sort order.
The window runs within each slice. Values carried over from other slices are computed from one summary row
per slice and broadcast back. Groups that are not hot are not split, and the rows are shuffled once.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    isnotnull,
    last,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    when,
)

from cofferlake.operators.dedup import first_per_key
from cofferlake.operators.skew import (
    SAMPLED_PER_SHARE,
    join_hot_keys,
    describe_hot_keys,
    share_count,
)

Combine = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and sorted by `order`, ascending with nulls last.

    Create an instance with `OrderedGroups.of`, chain transformations, passing values as SQL expressions,
    and finish with `to_frame`. The `order` values must be unique within each group; use `without_ties`
    to enforce this. If `keys` is empty, the whole DataFrame is one group.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    is_sliced: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        sample_from: DataFrame | None = None,
    ) -> OrderedGroups:
        """Create ordered groups from `df`, splitting any hot groups into slices.

        Args:
            sample_from: A DataFrame with roughly the same keys and order values that is cheaper to scan.
        """
        # This list is collected from the sample, so its size does not grow with the input.
        sampled_positions = sort_array(collect_list(_position(order)))
        boundaries = F.filter(
            sampled_positions, lambda _, index: (index + 1) % SAMPLED_PER_SHARE == 0
        )
        hot_keys_df = describe_hot_keys(
            df if sample_from is None else sample_from, keys, boundaries.alias("_cuts")
        )
        if hot_keys_df is None:
            return cls(df, keys, order)
        with_boundaries_df = (
            join_hot_keys(df, hot_keys_df, keys)
            if keys
            else df.withColumn("_cuts", hot_keys_df.scalar())
        )
        sliced_df = with_boundaries_df.withColumns(
            {
                "_position": _position(order),
                "_is_hot": isnotnull("_cuts"),
                "_slice": lit(0),
            }
        )
        # A row's slice index is the number of boundaries at or before it, found by bitwise binary search.
        for bit in reversed(range(share_count(df.sparkSession).bit_length())):
            increment_sql = (
                f"IF(get(_cuts, _slice + {2**bit - 1}) <= _position, {2**bit}, 0)"
            )
            sliced_df = sliced_df.withColumn(
                "_slice", expr(f"_slice + {increment_sql}")
            )
        return cls(sliced_df.drop("_cuts", "_position"), keys, order, is_sliced=True)

    def without_ties(self, tiebreakers: Sequence[Column]) -> OrderedGroups:
        """Deduplicate each group on its `order` columns, keeping the first row sorted by `tiebreakers`."""
        return replace(
            self,
            rows=first_per_key(self.rows, [*self._partition, *self.order], tiebreakers),
        )

    def where(self, condition: str) -> OrderedGroups:
        """Filter rows by `condition` before any subsequent transformations."""
        return replace(self, rows=self.rows.where(condition))

    def with_running_sums(self, amounts: Mapping[str, str]) -> OrderedGroups:
        """Add running sums that include the current row. `amounts` maps output columns to non-null expressions."""
        sums = {name: expr(f"sum({amount})") for name, amount in amounts.items()}
        running_window = self._window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        df = self.rows.withColumns(
            {name: sum_expr.over(running_window) for name, sum_expr in sums.items()}
        )
        if self.is_sliced:
            preceding_sums = {
                name: F.sum(name).over(self._across_slices(asc("_slice")))
                for name in sums
            }
            df = self._carry(
                df,
                sums,
                preceding_sums,
                lambda slice_sum, offset: slice_sum + coalesce(offset, lit(0)),
            )
        return replace(self, rows=df)

    def with_previous(self, name: str, value: str) -> OrderedGroups:
        """Add column `name` with the previous non-null `value` in the group."""
        return self._with_nearest(name, value, "lag", max_by, asc("_slice"))

    def with_next(self, name: str, value: str) -> OrderedGroups:
        """Add column `name` with the next non-null `value` in the group."""
        return self._with_nearest(name, value, "lead", min_by, desc("_slice"))

    def to_frame(self) -> DataFrame:
        """Return the transformed DataFrame without the internal slicing columns."""
        return self.rows.drop("_is_hot", "_slice")

    @property
    def _partition(self) -> list[str]:
        # Partitioning by `_is_hot` lets Spark push that filter down, so summaries rerun earlier steps on hot rows only.
        return [*self.keys, "_slice", "_is_hot"] if self.is_sliced else list(self.keys)

    @property
    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self._partition).orderBy(
            *map(asc_nulls_last, self.order)
        )

    def _across_slices(self, slice_order: Column) -> WindowSpec:
        return (
            Window.partitionBy(*self.keys)
            .orderBy(slice_order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    def _with_nearest(
        self,
        name: str,
        value: str,
        window_func: str,
        boundary_agg: Combine,
        slice_order: Column,
    ) -> OrderedGroups:
        df = self.rows.withColumn(
            name, expr(f"{window_func}({value}) IGNORE NULLS").over(self._window)
        )
        if self.is_sliced:
            boundary_value = boundary_agg(
                expr(value), when(isnotnull(expr(value)), _position(self.order))
            )
            nearest_value = last(name, ignorenulls=True).over(
                self._across_slices(slice_order)
            )
            df = self._carry(
                df, {name: boundary_value}, {name: nearest_value}, coalesce
            )
        return replace(self, rows=df)

    def _carry(
        self,
        df: DataFrame,
        slice_aggs: Mapping[str, Column],
        carry_exprs: Mapping[str, Column],
        combine: Combine,
    ) -> DataFrame:
        """Merge per-slice window results with values carried over from the group's other slices.

        `slice_aggs` aggregates each hot slice, `carry_exprs` derives each slice's carry-over values from
        those aggregates, and `combine` merges each value into the column of the same name.
        """
        slice_key = [*self.keys, "_slice"]
        hot_slices = self.rows.where("_is_hot").groupBy(*slice_key)
        summaries_df = hot_slices.agg(
            *[agg_expr.alias(name) for name, agg_expr in slice_aggs.items()]
        )
        carry_df = summaries_df.withColumns(dict(carry_exprs)).select(
            *slice_key, struct(*carry_exprs).alias("_carried")
        )
        merged_cols = {
            name: combine(col(name), col(f"_carried.{name}")) for name in carry_exprs
        }
        return (
            join_hot_keys(df, carry_df, slice_key)
            .withColumns(merged_cols)
            .drop("_carried")
        )


def _position(order: Sequence[str]) -> Column:
    """Build a struct sort key from the `order` columns, ascending with nulls last."""
    fields = ", ".join(f"{name} IS NULL AS no_{name}, {name}" for name in order)
    return expr(f"struct({fields})")


def join_as_of(
    events_df: DataFrame,
    states_df: DataFrame,
    key: str,
    time_col: str,
    event_id_col: str,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join each event to the latest state for its key at or before the event time.

    Both inputs must have the `key` and `time_col` columns, and states must be unique on that pair. Events
    with a null time or no matching state get null state columns. The inputs are unioned into one timeline
    rather than joined, so the cost per key is the sum of its event and state counts, not their product.

    Args:
        sample_from: A cheaper-to-scan DataFrame with roughly the keys, times and event ids of both inputs.
    """
    state_cols = [name for name in states_df.columns if name not in (key, time_col)]
    timeline_df = events_df.withColumn("_is_event", lit(True)).unionByName(
        states_df.select(
            key,
            time_col,
            lit(False).alias("_is_event"),
            struct(*state_cols).alias("_state"),
        ),
        allowMissingColumns=True,
    )
    sample_source_df = (
        timeline_df
        if sample_from is None
        else sample_from.withColumn("_is_event", lit(True))
    )
    return (
        OrderedGroups.of(
            timeline_df, [key], [time_col, "_is_event", event_id_col], sample_source_df
        )
        .with_previous("_in_force", "_state")
        .to_frame()
        .where("_is_event")
        .selectExpr(
            *events_df.columns,
            *[
                f"IF({time_col} IS NULL, NULL, _in_force.{name}) AS {name}"
                for name in state_cols
            ],
        )
    )
