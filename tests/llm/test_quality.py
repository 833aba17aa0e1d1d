import zlib

import numpy as np
from pyspark.sql.functions import expr, lit

from cofferlake.llm import quality
from cofferlake.llm.quality import (
    TrainingConfig,
    drop_low_quality,
    fit,
    train_quality_model,
    with_quality,
)
from cofferlake.llm.queries import train_quality_classifier, quality_scores, read_table
from cofferlake.operators.frames import literal_table
from tests.compare import collect_values
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    documents,
    make_prose,
    read_table_records,
    with_clashing_columns,
    words,
)


def make_low_quality_text(word_count, seed):
    # Synthetic corrupted text.
    return "### ".join(words(word_count, seed))


def labels(spark, rows):
    return literal_table(spark, rows, "doc_id bigint, quality int")


def test_predicts_held_out_labels(spark, medium_extracts):
    scores = {
        row.doc_id: row for row in quality_scores(spark, medium_extracts).collect()
    }
    assert len(scores) == len(read_table_records(medium_extracts, "documents"))
    for doc_id, held_out, score, predicted in scores.values():
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= score <= 1 and predicted == (score >= 0.5)
    for label in (0, 1):
        rows = [
            scores[row["doc_id"]]
            for row in read_table_records(medium_extracts, "labels")
            if row["quality"] == label
        ]
        assert np.mean([row.predicted == label for row in rows if row.held_out]) >= 0.95


def test_model_is_independent_of_held_out_labels_and_partitioning(
    spark, small_extracts
):
    docs, labels_df = (
        read_table(spark, small_extracts, name) for name in ("documents", "labels")
    )
    flipped = labels_df.withColumn(
        "quality", expr("IF(crc32(string(doc_id)) % 3 = 1, 1 - quality, quality)")
    )
    assert np.array_equal(
        train_quality_classifier(docs, labels_df).embeddings,
        train_quality_classifier(docs.repartition(5), flipped).embeddings,
    )


def test_training_sample_is_bounded_deduplicated_and_keeps_full_texts(
    spark, monkeypatch
):
    monkeypatch.setattr(quality, "fit", lambda examples, _: examples)
    docs = with_clashing_columns(
        documents(
            spark, [make_prose(10, seed) for seed in range(30)] + [make_prose(999, 0)]
        )
    )
    labels_df = labels(
        spark,
        [(i, i % 2) for i in range(31)] * 2 + [(None, 1), (3, None), (4, 7), (99, 0)],
    )
    assert len(train_quality_model(docs.union(docs), labels_df)) == 31
    assert (
        len(train_quality_model(docs, labels_df, TrainingConfig(max_documents=5))) == 5
    )
    assert [
        len(text)
        for text, _ in train_quality_model(
            docs, labels_df, TrainingConfig(max_bytes=210)
        )
    ] == [69] * 3


def test_scores_edge_case_texts_without_truncation(spark):
    model = fit(
        [
            example
            for seed in range(50)
            for example in (
                (make_prose(40, seed), 1),
                (make_low_quality_text(40, -seed - 1), 0),
            )
        ]
    )
    texts = [
        None,
        "",
        " \n",
        make_prose(40, 100),
        make_low_quality_text(40, 100),
        f"{make_prose(80_000, 101)} {make_low_quality_text(400_000, 102)}",
    ]
    docs = with_clashing_columns(documents(spark, texts)).withColumn(
        "score", lit("replaced")
    )
    scored = with_quality(docs, model).drop("text").orderBy("doc_id").collect()
    assert 0 < scored[0].score == scored[1].score == scored[2].score < 1
    assert_clashing_columns_kept(scored)
    assert collect_values(
        drop_low_quality(docs.union(docs).where("doc_id > 2"), model), "doc_id"
    ) == [3, 3]


def test_empty_training_set_gives_neutral_scores_and_drops_no_rows(spark):
    model = train_quality_model(documents(spark, []), labels(spark, []))
    filtered = drop_low_quality(documents(spark, ["any", None]), model)
    assert collect_values(with_quality(filtered, model), "score") == [0.5, 0.5]
    assert with_quality(documents(spark, []), model).isEmpty()
