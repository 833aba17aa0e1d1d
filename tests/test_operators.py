import random
from collections import defaultdict
from itertools import accumulate

import pytest
from pyspark.sql.functions import expr

from cofferlake.operators.changes import (
    SchemaDiff,
    find_changed_keys,
    diff_schemas,
    conform_to_schema,
)
from cofferlake.operators.bloom import apply_bloom_filter
from cofferlake.operators.dedup import (
    first_per_key,
    select_upsert_rows,
    build_sort_order,
)
from cofferlake.operators.frames import literal_table
from cofferlake.operators.graph import connected_components, nearest_sources
from cofferlake.operators.joins import (
    get_broadcast_threshold,
    join_lookup,
    join_skewed,
    prefilter_by_batch_keys,
    anti_join_batch,
)
from cofferlake.operators.sequences import OrderedGroups, join_as_of
from tests.compare import (
    sort_rows,
    largest_partition_share,
    get_physical_plan,
    collect_rows,
    collect_values,
)


def test_first_per_key_puts_nulls_last_in_both_directions(spark):
    rows = [
        ("a", 2, "z"),
        ("a", None, "a"),
        ("a", 2, None),
        ("a", 2, "y"),
        ("a", 1, "a"),
        ("b", None, None),
    ]
    df = literal_table(spark, rows, "key string, time bigint, value string")
    assert collect_rows(
        first_per_key(df, ["key"], build_sort_order(["time"], ["value"]))
    ) == [("a", 2, "y"), ("b", None, None)]


def test_first_per_key_partially_deduplicates_before_shuffle(spark):
    plan = get_physical_plan(
        first_per_key(
            spark.range(100).selectExpr("id % 3 AS key", "id"),
            ["key"],
            build_sort_order(["id"]),
        )
    )
    assert plan.index("Exchange") < plan.index("Partial")


def test_select_upsert_rows_returns_only_new_or_newer_rows(spark):
    existing_df = literal_table(
        spark,
        [("kept", 5), ("tied", 5), ("beaten", 5), ("alone", 5)],
        "key string, time bigint",
    )
    incoming_df = literal_table(
        spark,
        [("kept", 4), ("tied", 5), ("beaten", 6), ("new", 1)],
        "key string, time bigint",
    )
    assert collect_rows(
        select_upsert_rows(
            existing_df, incoming_df, ["key"], build_sort_order(["time"])
        )
    ) == [("beaten", 6), ("new", 1)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, nothing_fits_broadcast, how):
    key_expr = "CASE id % 4 WHEN 0 THEN 2 WHEN 1 THEN NULL WHEN 2 THEN -1 ELSE id END"
    left_df = spark.range(0, 3000, 1, 8).selectExpr(f"{key_expr} AS key")
    right_df = spark.range(0, 1000).selectExpr("id % 900 AS key", "id AS parent")
    joined_df = join_skewed(left_df, right_df, ["key"], how)
    assert "_salt" in get_physical_plan(joined_df)
    assert collect_rows(joined_df) == collect_rows(left_df.join(right_df, "key", how))


def test_salted_join_spreads_identical_hot_key_rows_across_partitions(
    spark, nothing_fits_broadcast, many_partitions
):
    skewed_df = spark.range(0, 30_000, 1, 32).selectExpr("IF(id % 3 = 0, 0, id) AS key")
    joined_df = join_skewed(
        skewed_df, spark.range(30_000).selectExpr("id AS key"), ["key"]
    )
    assert largest_partition_share(joined_df) < 0.1


def test_salted_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        join_skewed(spark.range(1), spark.range(1), ["id"], "full")


def test_join_lookup_broadcasts_only_small_tables(spark, nothing_fits_broadcast):
    df = spark.range(10**5)
    assert "BroadcastHashJoin" in get_physical_plan(
        join_lookup(df, spark.range(100), "id")
    )
    assert "Broadcast" not in get_physical_plan(
        join_lookup(df, spark.range(10**9), "id")
    )


@pytest.mark.parametrize(
    ("text", "limit"),
    [("-1", -1), ("100", 100), ("100b", 100), ("64m", 2**26), ("1GB", 2**30)],
)
def test_get_broadcast_threshold_parses_size_units(spark, setting, text, limit):
    with setting("spark.sql.autoBroadcastJoinThreshold", text):
        assert get_broadcast_threshold(spark) == limit


def test_nearest_sources_keeps_visited_nodes_when_levels_are_merged(spark, monkeypatch):
    monkeypatch.setattr("cofferlake.operators.graph.MAX_LEVELS", 2)
    cycle_df = spark.range(4).selectExpr("id AS src", "(id + 1) % 4 AS dst")
    visited_df = nearest_sources(cycle_df, spark.range(1).selectExpr("id AS node"))
    assert collect_rows(visited_df) == [(node, node, 0) for node in range(4)]


def test_prefilter_by_batch_keys_keeps_every_matching_row(spark, setting):
    existing_df = spark.range(1000).selectExpr("lpad(id, 3, '0') AS key")
    batch_df = literal_table(
        spark, [("003",), ("006",), ("006",), (None,)], "key string"
    )
    assert prefilter_by_batch_keys(existing_df, batch_df, "key") is existing_df
    with setting("spark.sql.autoBroadcastJoinThreshold", "100"):
        assert collect_values(
            prefilter_by_batch_keys(existing_df, batch_df, "key"), "key"
        ) == ["003", "006"]
        assert prefilter_by_batch_keys(existing_df, batch_df.limit(0), "key").isEmpty()
    with setting("spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert collect_values(
            prefilter_by_batch_keys(existing_df, batch_df, "key"), "key"
        ) == ["003", "006"]


@pytest.mark.parametrize(
    ("limit", "useful_keys"), [("10m", 1000), ("-1", 1000), ("-1", 10)]
)
def test_anti_join_batch_matches_on_composite_key(
    spark, setting, monkeypatch, limit, useful_keys
):
    monkeypatch.setattr("cofferlake.operators.bloom.MAX_USEFUL_KEYS", useful_keys)
    existing_df = spark.range(1000).selectExpr(
        "string(id DIV 2) AS key", "id % 2 AS version"
    )
    batch_df = existing_df.where("id % 3 = 0")
    with setting("spark.sql.autoBroadcastJoinThreshold", limit):
        assert collect_rows(
            anti_join_batch(existing_df, batch_df, ["key", "version"])
        ) == collect_rows(existing_df.where("id % 3 <> 0"))


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(2_000_000)
    members_df = spark.range(0, 2_000_000, 2)
    match_counts = dict(
        apply_bloom_filter(df, members_df, "id")
        .groupBy(expr("id % 2 = 0"))
        .count()
        .collect()
    )
    assert match_counts[True] == 1_000_000 and match_counts.get(False, 0) < 1000
    assert apply_bloom_filter(
        df, members_df, "id", "left_anti"
    ).count() == 1_000_000 - match_counts.get(False, 0)


@pytest.fixture(scope="module")
def events():
    """Return (key, time, id, value) rows with two hot keys (one null), mostly tied times and mostly null values."""
    choice = random.Random(0).choice
    keys = ["hot"] * 10 + [None] * 6 + [f"cold{i}" for i in range(8)]
    return [
        (choice(keys), choice([1, 1, 1, 1, 2, None]), i, choice([None] * 80 + [i]))
        for i in range(4000)
    ]


@pytest.mark.parametrize("sampled", ["itself", "other rows", "nothing"])
def test_ordered_groups_match_python_reference_for_any_sample(spark, events, sampled):
    df = literal_table(
        spark, events, "key string, time bigint, id bigint, value bigint"
    ).repartition(4)
    sample_sources = {
        "itself": None,
        "other rows": df.withColumn("id", expr("id % 50")),
        "nothing": df.limit(0),
    }
    result_df = (
        OrderedGroups.of(df, ["key"], ["time", "id"], sample_sources[sampled])
        .with_running_sums({"line": "1", "total": "coalesce(value, 0)"})
        .with_previous("previous", "value")
        .with_next("next", "value")
        .to_frame()
    )

    def lag_ignore_nulls(values):
        return list(
            accumulate(
                [None, *values[:-1]],
                lambda last, value: last if value is None else value,
            )
        )

    groups = defaultdict(list)
    for row in sort_rows(events):
        groups[row[0]].append(row)
    expected = []
    for group in groups.values():
        values = [row[3] for row in group]
        totals = accumulate(value or 0 for value in values)
        window_values = zip(
            totals,
            lag_ignore_nulls(values),
            lag_ignore_nulls(values[::-1])[::-1],
            strict=True,
        )
        expected += [
            (*row, row_number, *derived)
            for row_number, (row, derived) in enumerate(
                zip(group, window_values, strict=True), 1
            )
        ]
    assert collect_rows(result_df) == sort_rows(expected)


def test_ordered_groups_without_keys_assign_global_row_numbers(spark):
    numbered_df = (
        OrderedGroups.of(spark.range(5000), [], ["id"])
        .with_running_sums({"line": "1"})
        .to_frame()
    )
    assert collect_rows(numbered_df) == [(i, i + 1) for i in range(5000)]


def test_ordered_groups_split_hot_key_with_tied_times_across_partitions(
    spark, many_partitions
):
    skewed_df = spark.range(0, 30_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "0 AS time", "id"
    )
    numbered_df = (
        OrderedGroups.of(skewed_df, ["key"], ["time", "id"])
        .with_running_sums({"line": "1"})
        .to_frame()
    )
    assert largest_partition_share(numbered_df) < 0.1


def test_as_of_join_matches_python_reference(spark):
    choice = random.Random(1).choice
    keys = ["hot", "hot", "hot", "warm", "stateless"]
    event_rows = [
        (choice(keys), choice([None, *range(40)]), event_id) for event_id in range(3000)
    ]
    state_rows = [
        (key, time, choice([None, f"{key}{time}"]))
        for key in ("hot", "warm", "idle")
        for time in (3, 4, 20, 39)
    ]

    def get_value_as_of(key, time):
        prior_values = [
            value
            for state_key, valid_from, value in state_rows
            if state_key == key and time is not None and valid_from <= time
        ]
        return prior_values[-1] if prior_values else None

    joined_df = join_as_of(
        literal_table(spark, event_rows, "key string, time bigint, id bigint"),
        literal_table(spark, state_rows, "key string, time bigint, value string"),
        "key",
        "time",
        "id",
    )
    assert collect_rows(joined_df) == sort_rows(
        (key, time, event_id, get_value_as_of(key, time))
        for key, time, event_id in event_rows
    )


def test_find_changed_keys_detects_null_swapped_between_columns(spark):
    schema = "key string, a string, b string"
    old_df = literal_table(
        spark, [("same", None, "x"), ("moved", "x", None), ("gone", None, None)], schema
    )
    new_df = literal_table(
        spark, [("same", None, "x"), ("moved", None, "x"), ("new", None, None)], schema
    )
    assert collect_rows(find_changed_keys(old_df, new_df, "key")) == [
        ("gone", "REMOVED"),
        ("moved", "CHANGED"),
        ("new", "ADDED"),
    ]


def test_schemas_are_compared_and_conformed_by_column_name_and_type(spark):
    old_df = spark.sql("SELECT 1 AS kept, 2 AS dropped, 3 AS widened")
    new_df = spark.sql("SELECT 4L AS widened, 5 AS kept, 'x' AS added")
    assert diff_schemas(old_df, new_df) == SchemaDiff(
        added=("added",), removed=("dropped",), retyped=("widened",)
    )
    assert not diff_schemas(conform_to_schema(old_df, new_df), new_df)
    assert collect_rows(conform_to_schema(old_df, new_df)) == [(3, 1, None)]


def test_connected_components_handles_shuffled_chain_star_and_cycle(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = list(zip(chain, chain[1:], strict=False)) + [
        (1500, leaf) for leaf in range(1000, 1500)
    ]
    edges += [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000), (3000, 3000)]
    components_df = connected_components(
        literal_table(spark, edges, "src bigint, dst bigint")
    )
    connected_nodes = [*range(100), *range(1000, 1501), 2000, 2001, 2002]
    assert collect_rows(components_df) == [
        (node, node // 1000 * 1000) for node in connected_nodes
    ]


def test_nearest_sources_breaks_ties_by_smallest_source_id(spark):
    edges = ["ax", "xy", "by", "cy", "cb", "yz", "zx", "zz", "qa"]
    result_df = nearest_sources(
        literal_table(spark, edges, "src string, dst string"),
        literal_table(spark, "abcd", "node string"),
    )
    sources = [(source, 0, source) for source in "abcd"]
    assert collect_rows(result_df) == [
        *sources,
        ("x", 1, "a"),
        ("y", 1, "b"),
        ("z", 2, "b"),
    ]
