import duckdb

from cofferlake.cross_check import build_sql_statement
from cofferlake.llm.boilerplate import drop_boilerplate
from cofferlake.llm.queries import documents_without_boilerplate
from cofferlake.operators.frames import literal_table
from tests.compare import sort_rows, largest_partition_share, collect_rows
from tests.llm.corpus import assert_clashing_columns_kept, with_clashing_columns


def pages(spark, rows):
    return literal_table(spark, rows, "source string, text string").repartition(3)


def test_removes_only_lines_exceeding_per_host_ratio(spark):
    rows = [("small", "menu\nown"), *[("small", "menu")] * 2, ("small", None)]
    rows += [
        *[("large", "menu")] * 3,
        *[("large", "echo\necho\necho")] * 2,
        ("large", None),
        ("tiny", "menu"),
    ]
    expected = [
        ("small", "own", 1),
        ("small", "", 1),
        ("small", "", 1),
        *[(*row, 0) for row in rows[3:]],
    ]
    assert collect_rows(
        drop_boilerplate(pages(spark, rows), max_ratio=0.5)
    ) == sort_rows(expected)


def test_keeps_blank_lines_ignores_surrounding_whitespace_and_groups_null_hosts(spark):
    rows = [
        (None, " menu\r\n\n a \n"),
        (None, "\nmenu\t"),
        (None, "menu\n\nb\nmenu"),
        (None, ""),
    ]
    cleaned = drop_boilerplate(with_clashing_columns(pages(spark, rows))).collect()
    assert sorted((row.text, row.removed_lines) for row in cleaned) == [
        ("", 0),
        ("", 1),
        ("\n a \n", 1),
        ("\nb", 2),
    ]
    assert_clashing_columns_kept(cleaned)
    assert drop_boilerplate(pages(spark, [])).isEmpty()


def test_handles_long_pages_that_are_mostly_boilerplate(spark):
    boilerplate = "\n".join(map(str, range(100_000)))
    cleaned = drop_boilerplate(
        pages(spark, [("host", f"{boilerplate}\n{content}") for content in "abc"])
    )
    assert collect_rows(cleaned, "text", "removed_lines") == [
        (content, 100_000) for content in "abc"
    ]


def test_hot_host_does_not_skew_partitions(
    spark, nothing_fits_broadcast, many_partitions
):
    source_expr = "IF(id % 3 = 0, 'hot', string(id)) AS source"
    docs = spark.range(0, 9000, 1, 8).selectExpr(source_expr, "'menu\\n' || id AS text")
    cleaned = drop_boilerplate(docs)
    assert largest_partition_share(cleaned) < 0.1
    assert collect_rows(cleaned.groupBy("removed_lines").count()) == [
        (0, 6000),
        (1, 3000),
    ]


def test_cleaned_documents_match_reference_sql(spark, medium_extracts):
    connection = duckdb.connect()
    connection.read_parquet(f"{medium_extracts}/documents.parquet").create_view(
        "documents"
    )
    expected = sort_rows(
        connection.sql(build_sql_statement("documents_without_boilerplate")).fetchall()
    )
    assert (
        collect_rows(documents_without_boilerplate(spark, medium_extracts)) == expected
    )
    assert any(row[-1] for row in expected)
