"""Remove boilerplate lines, such as menus and notices, that repeat across a site's pages.

Counting shuffles only line hashes, after partial aggregation in each task. Each host's boilerplate is
collected into a short array whose size is bounded by the host's average lines per page divided by the
ratio, regardless of page count. The arrays are broadcast if they fit; otherwise hot hosts are salted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    isnull,
    lit,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from cofferlake.llm.rows import count_at_most, unwrap_rows, wrap_rows
from cofferlake.operators.joins import join_skewed
from cofferlake.storage import materialize


def find_boilerplate_lines(
    docs: DataFrame, host_col: str, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return `(site, line_hash, pages, ratio)` for each line on more than `max_ratio` of its host's pages.

    A line counts once per page and must appear on at least `min_pages`, so small sites do not lose all their text.
    `site` wraps the host in a struct to make the join key null-safe.
    """
    page_counts = materialize(
        docs.groupBy(_site_key(host_col).alias("site")).agg(count("*").alias("total"))
    )
    repeated_lines = materialize(
        docs.select(
            _site_key(host_col).alias("site"),
            explode(array_distinct(_hash_lines(_split_lines()))).alias("line_hash"),
        )
        .where("line_hash IS NOT NULL")
        .groupBy("site", "line_hash")
        .agg(count("*").alias("pages"))
        .where(col("pages") >= min_pages)
    )
    line_ratios = join_skewed(repeated_lines, page_counts, ["site"]).selectExpr(
        "site", "line_hash", "pages", "pages / total AS ratio"
    )
    return line_ratios.where(col("ratio") > max_ratio)


def drop_boilerplate(
    docs: DataFrame,
    host_col: str = "source",
    max_ratio: float = 0.01,
    min_pages: int = 3,
    count_as: str | None = "removed_lines",
) -> DataFrame:
    """Remove each host's boilerplate lines (see `find_boilerplate_lines`) from `text`.

    The number of removed lines is added as column `count_as`, unless that is None.
    Lines are split on line feeds and compared after trimming spaces, tabs and carriage returns.
    Blank and non-boilerplate lines are preserved in order. No row is dropped, even if all its lines are removed.
    A null text stays null but counts as a page, and pages with a null host are treated as one site.
    """
    if not 0 < max_ratio <= 1:
        raise ValueError("max_ratio must be above 0 and at most 1")
    boilerplate_by_site = materialize(
        find_boilerplate_lines(docs, host_col, max_ratio, min_pages)
        .groupBy("site")
        .agg(sort_array(collect_list("line_hash")).alias("boilerplate"))
    )

    def null_if_boilerplate(line: Column, line_hash: Column) -> Column:
        candidate_hash = get(
            "boilerplate", count_at_most(col("boilerplate"), line_hash) - 1
        )
        return when(candidate_hash == line_hash, None).otherwise(line)

    pages = wrap_rows(docs, site=_site_key(host_col), lines=_split_lines())
    masked_pages = join_skewed(pages, boilerplate_by_site, ["site"], "left").select(
        "row",
        zip_with("lines", _hash_lines(col("lines")), null_if_boilerplate).alias(
            "lines"
        ),
    )
    removed_count = coalesce(array_size(F.filter("lines", isnull)), lit(0))
    return unwrap_rows(
        masked_pages,
        text=array_join("lines", "\n"),
        **({count_as: removed_count} if count_as else {})
    )


def _site_key(host_col: str) -> Column:
    return struct(col(host_col).alias("host"))


def _split_lines() -> Column:
    return split("text", "\n")


def _hash_lines(lines: Column) -> Column:
    """Hash each trimmed line, returning null for blank lines."""
    trimmed = transform(lines, lambda line: btrim(line, lit(" \t\r")))
    return transform(trimmed, lambda line: when(line != "", xxhash64(line)))
