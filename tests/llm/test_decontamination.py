import random

import pytest
from pyspark.sql.functions import col, concat, lit, spark_partition_id, when

from cofferlake.llm.decontamination import (
    MatchConfig,
    _join_seeds,
    drop_contaminated,
    find_overlaps,
    with_contamination,
)
from cofferlake.llm.queries import benchmark_contamination
from tests.compare import get_physical_plan, collect_rows, collect_values
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    documents,
    make_prose,
    read_table_records,
    with_clashing_columns,
    words,
)


def benchmark(spark, texts, ids=None):
    return documents(spark, texts, ids).withColumnRenamed("doc_id", "item_id")


def brute_force_overlaps(text, item):
    """Yield overlap spans by checking every window of every alignment, without using seeds."""
    for shift in range(-len(item), len(text)):
        matches = [
            pos
            for pos, word in enumerate(text)
            if 0 <= pos - shift < len(item) and word == item[pos - shift]
        ]
        windows = [
            [pos for pos in matches if start <= pos < start + 13] for start in matches
        ]
        covered = [
            pos
            for window in windows
            if len(window) >= min(11, len(item))
            for pos in window
        ]
        if covered and len(item) >= 8:
            yield min(covered), max(covered) + 1


def test_seed_based_overlaps_match_brute_force(spark, nothing_fits_broadcast):
    rng = random.Random(0)
    items = [words(length, seed=length) for length in (7, 8, 10, 11, 13, 14, 30)] + [
        list("ab" * 10)
    ]
    texts = []
    for i in range(300):
        item, substitution_rate = rng.choice(items), rng.choice([0, 0.1, 0.2, 0.3])
        passage = [
            "other" if rng.random() < substitution_rate else word
            for word in item[rng.choice([0, 0, 2]) :]
        ]
        prefix, suffix = (
            words(rng.randrange(3), f"{side} {i}") for side in ("before", "after")
        )
        texts.append(prefix + passage + suffix)
    expected = sorted(
        (doc_id, item_id, *span)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        for span in brute_force_overlaps(text, item)
    )
    result = find_overlaps(
        documents(spark, list(map(" ".join, texts))),
        benchmark(spark, list(map(" ".join, items))),
    )
    assert (
        collect_rows(result, "document.doc_id", "item_id", "start", "end") == expected
    )
    assert 50 < len({row[0] for row in expected}) < 250
    assert not [
        node
        for node in ("Python", "Arrow", "RDD", "Cartesian", "NestedLoop")
        if node in get_physical_plan(result)
    ]


def test_edge_case_rows_are_flagged_independently_by_text(spark):
    item = make_prose(20, seed=1)
    texts = [
        None,
        "",
        item.upper().replace(" ", ",\n"),
        "clean",
        item,
        item,
        f"{make_prose(300_000, seed=2)} {item}",
    ]
    docs = with_clashing_columns(
        documents(spark, texts, ids=[1, 2, 3, 3, None, None, 4])
    )
    items = benchmark(spark, [item, item, item, None, ""], ids=[1, 1, None, 2, 3])

    flagged = with_contamination(docs, items).drop("text").collect()
    actual = sorted(
        (row.doc_id or 0, row.contaminated, row.n_items, row.longest_overlap)
        for row in flagged
    )
    clean, leaked = (False, 0, 0), (True, 2, 20)
    assert actual == [
        (0, *leaked),
        (0, *leaked),
        (1, *clean),
        (2, *clean),
        (3, *clean),
        (3, *leaked),
        (4, *leaked),
    ]
    assert_clashing_columns_kept(flagged)
    assert collect_values(drop_contaminated(docs, items), "text") == ["", "clean", None]


def test_duplicate_documents_and_items_do_not_cause_join_explosion(spark):
    item = lit(make_prose(20, seed=1))
    docs = spark.range(9000).select(
        col("id").alias("doc_id"), when(col("id") % 3 == 0, item).alias("text")
    )
    items = spark.range(50_000).select(
        col("id").alias("item_id"), concat(item, lit("?")).alias("text")
    )
    counts = (
        with_contamination(docs, items).groupBy("n_items", "longest_overlap").count()
    )
    assert collect_rows(counts) == [(0, 0, 6000), (50_000, 20, 3000)]


def test_hot_seed_does_not_skew_partitions(
    spark, nothing_fits_broadcast, many_partitions
):
    seeds = spark.range(30_000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS seed", "id AS document", "0 AS at"
    )
    hits = _join_seeds(seeds, spark.range(30_000).toDF("seed"))
    partition_sizes = collect_values(
        hits.groupBy(spark_partition_id()).count(), "count"
    )
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 2500


def test_handles_empty_documents_or_benchmark(spark):
    assert with_contamination(
        documents(spark, []), benchmark(spark, [make_prose(20, 1)])
    ).isEmpty()
    assert (
        drop_contaminated(
            documents(spark, [make_prose(20, 1)]), benchmark(spark, [])
        ).count()
        == 1
    )


@pytest.mark.parametrize(
    "settings", [{"masks": ("1111111",)}, {"substitutions": 3}, {"masks": ("011",)}]
)
def test_rejects_masks_that_could_miss_an_overlap(settings):
    with pytest.raises(ValueError, match="mask"):
        MatchConfig(**settings)


def test_flags_only_documents_containing_a_benchmark_item(spark, medium_extracts):
    items = [item["text"] for item in read_table_records(medium_extracts, "benchmark")]
    expected = [
        doc["doc_id"]
        for doc in read_table_records(medium_extracts, "documents")
        if any(i in doc["text"] for i in items)
    ]
    assert (
        collect_values(
            benchmark_contamination(spark, medium_extracts).where("contaminated"),
            "doc_id",
        )
        == expected
        != []
    )
