"""Versioned Parquet tables with atomic writes.

Overwriting or appending to a Parquet directory exposes partial data to readers while the write runs,
and leaves it behind on failure. Each write therefore goes to its own directory and is committed by
creating a small version file that lists the active paths::

    stg_account/_versions/0000000002.json
    stg_account/write=0000000001-5c1f09aa/part-*.parquet
    stg_account/write=0000000002-90be77d3/part-*.parquet

A read is always a plain scan of those paths. Files are never overwritten or deleted, so a DataFrame
read earlier keeps a consistent snapshot. A table supports one writer at a time. Jobs access storage
only through `Table`, so it is the only class to replace when adopting a transactional table format.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime
from itertools import count
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index

from cofferlake.operators.changes import diff_schemas
from cofferlake.operators.joins import (
    fits_broadcast,
    prefilter_by_batch_keys,
    anti_join_batch,
)
from cofferlake.storage import Folder

# Writes smaller than SMALL_WRITE_BYTES are compacted once MAX_SMALL_WRITES of them accumulate.
SMALL_WRITE_BYTES = 32 * 1024 * 1024
MAX_SMALL_WRITES = 16

# Called with the new rows after they are written to disk but before they are committed. If it
# raises, the table is unchanged.
PrePublishHook = Callable[[DataFrame], None]


class WriteStep(NamedTuple):
    """Identifies one write in a writer's sequence, such as a scheduled run or a micro-batch.

    A table commits each writer's last position together with the data, and skips any write at or
    before that position. This makes writes idempotent across job restarts.
    """

    writer: str
    position: int | str


@dataclass(frozen=True)
class _Version:
    """Metadata for a table snapshot. `greatest` holds the high-water mark of each `marked` column, as a string."""

    number: int = 0
    schema: str = ""
    paths: list[str] = field(default_factory=list)
    small: list[str] = field(default_factory=list)
    greatest: dict[str, str] = field(default_factory=dict)
    positions: dict[str, int | str] = field(default_factory=dict)

    def includes(self, step: WriteStep | None) -> bool:
        return (
            step is not None
            and step.writer in self.positions
            and step.position <= self.positions[step.writer]
        )

    def without(self, removed_paths: Collection[str]) -> "_Version":
        paths, small_paths = (
            [path for path in paths if path not in removed_paths]
            for paths in (self.paths, self.small)
        )
        return replace(self, paths=paths, small=small_paths)


class Table:
    """A table stored at `path`. Each file is sorted by the non-null `key` columns to enable data skipping.

    Rows are partitioned by the `partitioned_by` column, so filters on it benefit from partition pruning.
    Each version records high-water marks for the string and timestamp columns listed in `marked`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        partitioned_by: str | None = None,
        marked: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.partitioned_by = partitioned_by
        self.marked = list(marked)
        self._files = Folder(spark, path)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._files.has(_version_file(1))

    def has_applied(self, step: WriteStep) -> bool:
        """Return whether this step, or a later one from the same writer, has been committed."""
        return self._latest().includes(step)

    def read(self) -> DataFrame:
        """Read the latest snapshot of the table."""
        version = self._existing()
        return self._scan(version, version.paths)

    def read_for(self, batch_df: DataFrame) -> DataFrame:
        """Read a superset of the rows that match `batch_df` on the first key column; see `prefilter_by_batch_keys`.

        If the table does not exist yet, return an empty DataFrame with the batch's schema.
        """
        version = self._latest()
        return (
            self._narrowed(version, self._scan(version, version.paths), batch_df)
            if version.number
            else batch_df.limit(0)
        )

    def latest_time(self, column: str) -> datetime | None:
        """Return the high-water mark of a `marked` timestamp column, or None if unset. Does not run a Spark job."""
        if column not in self.marked:
            raise ValueError(f"{column} is not a marked column of {self.path}")
        high_water_mark = self._existing().greatest.get(column)
        return datetime.fromisoformat(high_water_mark) if high_water_mark else None

    def replace(
        self, rows: DataFrame, before_publish: PrePublishHook | None = None
    ) -> None:
        """Overwrite the table with `rows`, whose schema may differ from the existing one."""
        latest_version = self._latest()
        empty_version = _Version(
            latest_version.number,
            _get_schema_ddl(rows),
            positions=latest_version.positions,
        )
        self._publish(self._add(empty_version, rows, before_publish))

    def append(
        self,
        rows: DataFrame,
        step: WriteStep | None = None,
        before_publish: PrePublishHook | None = None,
        replacing: Collection[str] = (),
    ) -> None:
        """Append rows, creating the table if needed. Partitions whose values are in `replacing` are overwritten."""
        if version := self._awaiting(rows, step):
            partition_suffixes = tuple(
                f"/{self.partitioned_by}={value}" for value in replacing
            )
            pruned_version = version.without(
                [path for path in version.paths if path.endswith(partition_suffixes)]
            )
            self._publish(
                self._tidied(self._add(pruned_version, rows, before_publish)), step
            )

    def upsert(
        self,
        rows: DataFrame,
        step: WriteStep | None = None,
        before_publish: PrePublishHook | None = None,
    ) -> None:
        """Update or insert rows by key. Only files that contain a replaced row are rewritten."""
        if not self.key or self.partitioned_by:
            raise ValueError(
                f"{self.path} must have a key, and no partitions, to upsert on"
            )
        if version := self._awaiting(rows, step):
            staged_version = self._add(version, rows, before_publish)
            written_df = self._scan(
                staged_version, staged_version.paths[len(version.paths) :]
            )
            if version.paths and (
                matched_paths := self._paths_with_keys(version, written_df)
            ):
                affected_folders = {
                    path.partition("/")[0] for path in matched_paths
                }.intersection(version.paths) - matched_paths
                file_paths = [
                    f"{folder}/{name}"
                    for folder in affected_folders
                    for name in self._files.names(f"{folder}/part-*")
                ]
                pruned_version = replace(
                    staged_version, paths=staged_version.paths + file_paths
                ).without(affected_folders | matched_paths)
                staged_version = self._write(
                    pruned_version,
                    anti_join_batch(
                        self._scan(version, matched_paths), written_df, self.key
                    ),
                )
            self._publish(self._tidied(staged_version), step)

    def superseded_paths(self) -> list[str]:
        """List the directories and files that only readers of older snapshots may need, for a retention job to delete."""
        version = self._latest()
        partially_referenced = {
            path.partition("/")[0] for path in version.paths if "/" in path
        }
        finished_folders = [
            name
            for name in self._files.names("write=*")
            if name < _folder_prefix(version.number + 1)
        ]
        child_paths = [
            f"{folder}/{name}"
            for folder in partially_referenced
            for name in self._files.names(f"{folder}/[a-z]*")
        ]
        unreferenced_paths = {*finished_folders, *child_paths}.difference(
            version.paths, partially_referenced
        )
        return [f"{self.path}/{path}" for path in sorted(unreferenced_paths)]

    def _latest(self) -> _Version:
        """Load the latest version. Version numbers are contiguous, so a binary search avoids a directory listing."""

        def is_missing(number: int) -> bool:
            return not self._files.has(_version_file(number))

        upper_bound = next(2**power for power in count() if is_missing(2**power))
        number = (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )
        return (
            _Version(**json.loads(self._files.read(_version_file(number))))
            if number
            else _Version()
        )

    def _existing(self) -> _Version:
        version = self._latest()
        if not version.number:
            raise FileNotFoundError(f"no table has been stored at {self.path}")
        return version

    def _awaiting(self, rows: DataFrame, step: WriteStep | None) -> _Version | None:
        """Validate the schema and return the base version for this write, or None if `step` is already committed."""
        version = self._latest()
        if version.includes(step):
            return None
        if version.schema not in ("", _get_schema_ddl(rows)) and (
            schema_diff := diff_schemas(self.read(), rows)
        ):
            raise ValueError(
                f"the rows do not have the columns of {self.path}: {schema_diff}"
            )
        return replace(version, schema=version.schema or _get_schema_ddl(rows))

    def _scan(self, version: _Version, paths: Collection[str]) -> DataFrame:
        full_paths = [f"{self.path}/{path}" for path in paths]
        if not self.partitioned_by:
            return self.spark.read.schema(version.schema).parquet(*full_paths)
        reader = self.spark.read.schema(f"{version.schema}, write string").option(
            "basePath", self.path
        )
        return reader.parquet(*full_paths).drop("write")

    def _narrowed(
        self, version: _Version, existing_df: DataFrame, batch_df: DataFrame
    ) -> DataFrame:
        key = self.key[0]
        if key in version.greatest:
            batch_df = batch_df.where(col(key) <= version.greatest[key])
        return prefilter_by_batch_keys(existing_df, batch_df, key)

    def _paths_with_keys(self, version: _Version, rows: DataFrame) -> set[str]:
        """Return the files that contain any key in `rows`, or all paths if the table is small enough to broadcast."""
        existing_df = self._scan(version, version.paths)
        if fits_broadcast(existing_df):
            return set(version.paths)
        key_paths_df = existing_df.select(
            *self.key, substring_index("_metadata.file_path", "/", -2).alias("_path")
        )
        matched_files_df = (
            self._narrowed(version, key_paths_df, rows)
            .join(rows, self.key, "left_semi")
            .select("_path")
            .distinct()
        )
        return {path for (path,) in matched_files_df.collect()}

    def _tidied(self, version: _Version) -> _Version:
        if len(version.small) < MAX_SMALL_WRITES:
            return version
        return self._write(
            version.without(version.small), self._scan(version, version.small)
        )

    def _add(
        self, version: _Version, rows: DataFrame, before_publish: PrePublishHook | None
    ) -> _Version:
        """Stage new rows with `_write`, run the pre-publish hook, and advance the high-water marks."""
        staged_version = self._write(version, rows)
        if not (before_publish or self.marked):
            return staged_version
        written_df, high_water_marks = self._scan(
            staged_version, staged_version.paths[len(version.paths) :]
        ), dict(version.greatest)
        if before_publish:
            before_publish(written_df)
        if self.marked:
            # An `Observation` would avoid this scan, but in Spark 4.1 it breaks ML models for the rest of the session.
            max_values = written_df.selectExpr(
                *[f"string(max({name}))" for name in self.marked]
            ).first()
            high_water_marks |= {
                name: max(value, high_water_marks.get(name, ""))
                for name, value in zip(self.marked, max_values)
                if value
            }
        return replace(staged_version, greatest=high_water_marks)

    def _write(self, version: _Version, rows: DataFrame) -> _Version:
        """Write rows to a new directory and return an uncommitted version that includes it."""
        folder = _folder_prefix(version.number + 1) + uuid4().hex[:8]
        partition_cols = [self.partitioned_by] if self.partitioned_by else []
        sorted_df = (
            rows.sortWithinPartitions(*partition_cols, *self.key)
            if partition_cols or self.key
            else rows
        )
        sorted_df.write.parquet(
            f"{self.path}/{folder}", partitionBy=partition_cols, compression="zstd"
        )
        paths = (
            [f"{folder}/{name}" for name in self._files.names(f"{folder}/*=*")]
            if partition_cols
            else [folder]
        )
        small_paths = (
            [folder]
            if not partition_cols and self._files.size(folder) < SMALL_WRITE_BYTES
            else []
        )
        return replace(
            version, paths=version.paths + paths, small=version.small + small_paths
        )

    def _publish(self, version: _Version, step: WriteStep | None = None) -> None:
        positions = (
            {**version.positions, step.writer: step.position}
            if step
            else version.positions
        )
        next_version = replace(version, number=version.number + 1, positions=positions)
        self._files.create(
            _version_file(next_version.number), json.dumps(asdict(next_version))
        )


def _version_file(number: int) -> str:
    return f"_versions/{number:010d}.json"


def _folder_prefix(number: int) -> str:
    return f"write={number:010d}-"


def _get_schema_ddl(rows: DataFrame) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in rows.dtypes)
