"""Queries that run the corpus operators with production settings over a folder of Parquet tables.

The tables are `documents(doc_id, text, lang, source, n_chars)`, `labels(doc_id, quality)`,
`benchmark(item_id, text)`, `pages(page_id, url, html)` and `embeddings(vec_id, embedding)`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from cofferlake.llm.boilerplate import drop_boilerplate
from cofferlake.llm.decontamination import with_contamination
from cofferlake.llm.extraction import train_block_tree, with_main_text
from cofferlake.llm.language import train_language_profiles, with_language
from cofferlake.llm.neighbours import nearest_neighbours
from cofferlake.llm.packing import pack_documents
from cofferlake.llm.personal_data import with_personal_data
from cofferlake.llm.quality import QualityModel, train_quality_model, with_quality
from cofferlake.llm.sharding import assign_shards
from cofferlake.llm.simhash import find_near_duplicate_groups
from cofferlake.llm.texts import encode_utf8
from cofferlake.llm.tokens import Vocabulary
from cofferlake.storage import materialize

TOKENIZER_FILE = "byte_bpe_50k.json"
CORE_KINDS = ("email", "ip", "card", "phone")


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a Parquet table from `folder`."""
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items and longest overlap in words."""
    docs = read_table(spark, folder, "documents")
    flagged = with_contamination(docs, read_table(spark, folder, "benchmark"))
    return flagged.select("doc_id", "contaminated", "n_items", "longest_overlap")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans as `kind:start:end`, with counts and a SHA-256 digest for `CORE_KINDS`."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return with_personal_data(read_table(spark, folder, "documents")).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in CORE_KINDS
        ],
        sha2(format_spans(filter_spans(*CORE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hexadecimal and the lowest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def pack_training_documents(
    docs: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece with its token ids and their checksum."""
    pieces = pack_documents(docs, Vocabulary.load(TOKENIZER_FILE, tokenizer_folder))
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packing_layout(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the training sequences, with a checksum of its token ids."""
    return pack_training_documents(
        read_table(spark, folder, "documents"), tokenizer_folder
    ).drop("ids")


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that occur in over 1% of a source's documents, and count the lines removed per document."""
    return drop_boilerplate(
        read_table(spark, folder, "documents").select("doc_id", "source", "text")
    )


def train_quality_classifier(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train the quality classifier on two thirds of the labels, holding out the rest."""
    return train_quality_model(docs, labels.where(~_in_fold(1, of=3)))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of high quality, predicted label and holdout flag."""
    docs = read_table(spark, folder, "documents")
    return with_quality(
        docs, train_quality_classifier(docs, read_table(spark, folder, "labels"))
    ).select(
        "doc_id",
        _in_fold(1, of=3).alias("held_out"),
        "score",
        expr("int(score >= 0.5) AS predicted"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    pages = with_main_text(read_table(spark, folder, "pages"), train_block_tree())
    return pages.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def embedding_neighbours(
    spark: SparkSession, folder: str, query_every: int = 50
) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each vector whose id is divisible by `query_every`."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where(col("vec_id") % query_every == 0))


def shard_manifest(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """Return each document's shard, slot, size and checksum.

    The balancing guarantee (`law`) is `rows`: shard row counts differ by at most one. With bounded-load
    consistent hashing, a document's shard also depends on the other documents, so its assignment on a
    larger hash ring is not guaranteed and `grown_shard` is null.
    """
    text_bytes = encode_utf8("text")
    entries = read_table(spark, folder, "documents").select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    return assign_shards(materialize(entries), "doc_id", shards).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's predicted language and holdout flag, training on four fifths of the documents."""
    docs = read_table(spark, folder, "documents")
    is_held_out = _in_fold(0, of=5)
    predictions = with_language(
        docs.select("doc_id", "text"), train_language_profiles(docs.where(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether `doc_id` hashes to `fold`, where `of` is the number of folds. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
