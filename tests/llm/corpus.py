"""Helpers that build small tables for the corpus tests. All texts are synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from cofferlake.operators.frames import literal_table

# Names of the temporary columns that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "row document words seed site lines boilerplate first size position point arc nearest _salt _place _block _bits a.b"
).split()


def documents(spark, texts, ids=None):
    """Build a multi-partition `(doc_id, text)` DataFrame, numbered from 0 unless `ids` is given."""
    rows = zip(range(len(texts)) if ids is None else ids, texts, strict=True)
    return literal_table(spark, rows, "doc_id bigint, text string").repartition(3)


def with_clashing_columns(df):
    return df.withColumns({name: lit(name) for name in INTERNAL_COLUMN_NAMES})


def assert_clashing_columns_kept(rows):
    assert {tuple(row[name] for name in INTERNAL_COLUMN_NAMES) for row in rows} == {
        tuple(INTERNAL_COLUMN_NAMES)
    }


def words(count, seed):
    """Generate random six-letter words, varied enough that different seeds share no phrase."""
    choices = random.Random(seed).choices
    return ["".join(choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(count)]


def make_prose(word_count, seed):
    return " ".join(words(word_count, seed))


def read_table_records(data_dir, table_name):
    """Read a Parquet table as a list of dictionaries."""
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()
