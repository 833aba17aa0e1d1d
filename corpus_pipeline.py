"""Turn raw documents into packed training sequences: filter, clean, deduplicate, decontaminate and pack.

Each stage is a function `(spark, docs, sf_dir) -> DataFrame`, where `sf_dir` is the directory containing the
`documents`, `labels` and `benchmark` tables. Every stage except the last preserves the columns of `docs`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from cofferlake.llm.boilerplate import drop_boilerplate
from cofferlake.llm.decontamination import drop_contaminated
from cofferlake.llm.quality import drop_low_quality
from cofferlake.llm.queries import (
    train_quality_classifier,
    read_table,
    pack_training_documents,
)
from cofferlake.llm.simhash import drop_near_duplicates
from cofferlake.storage import IterativeMaterializer


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled documents in `sf_dir`."""
    model = train_quality_classifier(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return drop_low_quality(docs, model)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated across many documents from the same source, and recompute `n_chars`."""
    return drop_boilerplate(docs, count_as=None).withColumn(
        "n_chars", length("text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, using SimHash over 3-word shingles and Hamming distance <= 2."""
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage, including passages with some words replaced."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into 2048-token sequences, returning one row per chunk with its token ids."""
    return pack_training_documents(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`. Each output is kept as Parquet in shared scratch storage until the next is written."""
    docs = read_table(spark, sf_dir, "documents")
    materializer = IterativeMaterializer()
    for _, stage in STAGES:
        docs = materializer.materialize(stage(spark, docs, sf_dir))
    return docs
