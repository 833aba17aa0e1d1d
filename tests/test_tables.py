from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit

from cofferlake.operators.frames import literal_table
from cofferlake.sources import tables
from cofferlake.sources.tables import WriteStep, Table
from cofferlake.storage import (
    Folder,
    IterativeMaterializer,
    materialize,
    scratch_folder,
)
from tests.bank import at
from tests.compare import get_physical_plan, collect_rows


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), ["key"], marked=["key"])


@pytest.fixture
def frame(spark):
    return lambda **values: literal_table(
        spark, values.items(), "key string, value bigint"
    )


def test_table_does_not_exist_until_first_write(table, frame):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(frame())
    assert (
        table.exists()
        and table.read().columns == ["key", "value"]
        and table.read().isEmpty()
    )


def test_reads_are_snapshot_isolated(table, frame):
    table.replace(frame(a=1))
    snapshot_df = table.read()
    table.replace(table.read().withColumn("value", col("value") + 1))
    assert (collect_rows(snapshot_df), collect_rows(table.read())) == (
        [("a", 1)],
        [("a", 2)],
    )


def test_failed_write_leaves_table_unchanged(spark, table, frame):
    table.replace(frame(a=1))
    bad_df = spark.range(0, 100, 1, 4).selectExpr(
        "string(id) AS key", "IF(id = 99, raise_error('lost'), id) AS value"
    )
    with pytest.raises(Exception, match="lost"):
        table.append(bad_df)
    assert collect_rows(table.read()) == [("a", 1)]
    table.append(frame(b=2))
    assert collect_rows(table.read()) == [("a", 1), ("b", 2)]


def test_before_publish_hook_can_abort_commit(table, frame):
    def fail_validation(staged_df):
        raise ValueError(collect_rows(staged_df))

    table.replace(frame(a=1))
    with pytest.raises(ValueError, match="'b', 2"):
        table.replace(frame(b=2), before_publish=fail_validation)
    assert collect_rows(table.read()) == [("a", 1)]


def test_write_steps_are_idempotent_per_writer_after_overwrite(table, frame):
    table.append(frame(a=1), WriteStep("first", 1))
    table.append(frame(b=1), WriteStep("first", 2))
    table.replace(table.read())
    table.append(frame(b=9), WriteStep("first", 2))
    table.upsert(frame(a=9), WriteStep("first", 1))
    table.append(frame(c=1), WriteStep("second", 1))
    assert collect_rows(table.read()) == [("a", 1), ("b", 1), ("c", 1)]


def test_upsert_keeps_latest_value_per_key(table, frame):
    table.upsert(frame(a=1, b=1, c=1))
    table.upsert(frame(b=2, d=2))
    table.upsert(frame(b=3, c=None).select("value", "key"))
    assert collect_rows(table.read()) == [("a", 1), ("b", 3), ("c", None), ("d", 2)]


def test_upsert_rewrites_only_files_with_matching_keys(
    spark, table, frame, nothing_fits_broadcast
):
    expected = {f"k{i:03}": i for i in range(400)}
    table.replace(
        spark.range(0, 400, 1, 4).selectExpr(
            "'k' || lpad(id, 3, '0') AS key", "id AS value"
        )
    )
    original_files = set(table.read().inputFiles())
    for updates, num_retained in [
        ({"k150x": 1, "z": 2}, 4),
        ({"k007": -7}, 3),
        ({"k008": -8, "k399": -9, "z": 3}, 2),
    ]:
        table.upsert(frame(**updates))
        expected |= updates
        assert collect_rows(table.read()) == sorted(expected.items())
        assert (
            len(original_files.intersection(table.read().inputFiles())) == num_retained
        )

    assert "Join" not in get_physical_plan(
        table.read()
    ) and "Exchange" not in get_physical_plan(table.read())
    for uri in original_files:
        assert (uri.removeprefix("file://") in table.superseded_paths()) == (
            uri not in table.read().inputFiles()
        )


@pytest.mark.parametrize("write", ["append", "upsert"])
@pytest.mark.parametrize(("stored_rows", "is_rewritten"), [(1, True), (20_000, False)])
def test_compaction_merges_small_writes_and_skips_large_ones(
    table, frame, setting, monkeypatch, write, stored_rows, is_rewritten
):
    def get_data_dirs():
        return {Path(uri).parent.name for uri in table.read().inputFiles()}

    monkeypatch.setattr(tables, "SMALL_WRITE_BYTES", 10_000)
    expected = {str(i): i for i in range(stored_rows)}
    table.replace(frame(**expected))
    (original_dir,) = get_data_dirs()
    with setting("spark.sql.autoBroadcastJoinThreshold", "100"):
        for i in range(is_rewritten, tables.MAX_SMALL_WRITES):
            getattr(table, write)(frame(**{f"new{i}": i}))
            expected[f"new{i}"] = i

    assert dict(collect_rows(table.read())) == expected
    assert len(get_data_dirs()) == (1 if is_rewritten else 2)
    assert (original_dir not in get_data_dirs()) == is_rewritten


def test_latest_version_is_resolved_without_directory_listing(
    table, frame, monkeypatch
):
    monkeypatch.delattr(Folder, "names")
    for i in range(10):
        table.replace(frame(a=i))
        assert collect_rows(table.read()) == [("a", i)]


def test_superseded_paths_include_only_previous_versions(table, frame):
    table.replace(frame(a=1))
    (first_file,) = table.read().inputFiles()
    table.replace(frame(a=2))
    paths_during_write = []
    table.append(
        frame(b=3),
        before_publish=lambda _: paths_during_write.extend(table.superseded_paths()),
    )
    assert (
        paths_during_write
        == table.superseded_paths()
        == [f"{table.path}/{Path(first_file).parent.name}"]
    )


def test_latest_time_returns_max_timestamp_across_writes(spark, tmp_path):
    table = Table(spark, str(tmp_path), ["key"], marked=["time"])
    for key, timestamp, expected in [
        ("a", None, None),
        ("b", at(5), at(5)),
        ("c", at(2), at(5)),
        ("d", None, at(5)),
    ]:
        table.append(
            literal_table(spark, [(key, timestamp)], "key string, time timestamp_ntz")
        )
        assert table.latest_time("time") == expected


def test_partitions_are_sorted_pruned_and_selectively_overwritten(spark, tmp_path):
    table = Table(spark, str(tmp_path), ["id"], partitioned_by="day")
    df = spark.range(999, -1, -1, 1).selectExpr("id", "id % 20 AS day")
    table.append(df.limit(0))
    assert table.read().columns == ["id", "day"] and table.read().isEmpty()
    table.append(df)
    partition_df = table.read().where("day = 3")
    assert [row.id for row in partition_df.collect()] == list(range(3, 1000, 20))
    assert "PartitionFilters: [isnotnull(day" in get_physical_plan(partition_df)

    table.append(df.where("id = 123"), replacing=["3", "4"])
    assert (
        collect_rows(table.read().where("day IN (3, 4)")) == [(123, 3)]
        and table.read().count() == 901
    )
    empty_write_dir, *overwritten_partitions = [
        Path(path).name for path in table.superseded_paths()
    ]
    assert empty_write_dir.startswith(
        "write=0000000001"
    ) and overwritten_partitions == ["day=3", "day=4"]


def test_append_rejects_schema_mismatch(table, frame):
    table.replace(frame(a=1))
    with pytest.raises(ValueError, match="retyped=\\('value',\\)"):
        table.append(frame(b=2).withColumn("value", lit("two")))


def test_concurrent_write_conflict_is_detected(table, frame):
    with pytest.raises(FileExistsError):
        table.append(
            frame(slow=1), before_publish=lambda _: table.append(frame(fast=1))
        )
    assert collect_rows(table.read()) == [("fast", 1)]


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first_dir = scratch_folder(spark)
    second_dir = scratch_folder(spark)
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first_dir != second_dir and Path(first_dir).parent == Path(checkpoint_dir)
    assert all(
        Path(checkpoint_dir).name in uri
        for uri in materialize(spark.range(3)).inputFiles()
    )


def test_iterative_materializer_deletes_previous_iteration_files(spark):
    materializer = IterativeMaterializer()
    first_df = materializer.materialize(spark.range(3))
    first_files = [Path(uri.removeprefix("file://")) for uri in first_df.inputFiles()]
    assert all(path.exists() for path in first_files)
    second_df = materializer.materialize(first_df.selectExpr("id + 1 AS id"))
    assert collect_rows(second_df) == [(1,), (2,), (3,)] and not any(
        path.exists() for path in first_files
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
