import corpus_pipeline
from cofferlake.operators.frames import literal_table
from cofferlake.storage import materialize
from tests.compare import collect_values
from tests.llm.corpus import make_prose, with_clashing_columns, words

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def write_tables(spark, data_dir, documents, labels, benchmark):
    with_clashing_columns(
        literal_table(spark, documents, DOCUMENTS_SCHEMA)
    ).write.parquet(f"{data_dir}/documents.parquet")
    literal_table(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    literal_table(spark, benchmark, "item_id bigint, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )


def test_each_stage_removes_only_its_targeted_data(spark, tmp_path):
    item = make_prose(20, "item")
    texts = {
        doc_id: make_prose(60, doc_id) + "\nShare this page" * (doc_id < 10)
        for doc_id in range(40)
    }
    # Synthetic corrupted text.
    texts |= {doc_id: "### ".join(words(60, doc_id)) for doc_id in range(40, 60)}
    texts |= {
        60: make_prose(60, 0),
        61: f"{make_prose(60, 61)} {item}",
        62: make_prose(100_000, 62),
        63: None,
        64: "",
    }
    rows = [(doc_id, text, None, None, None) for doc_id, text in texts.items()]
    labels = [
        (doc_id, int(doc_id not in range(40, 60)))
        for doc_id in texts
        if doc_id % 4 != 1 and doc_id != 62
    ]
    write_tables(
        spark,
        tmp_path,
        [*rows, rows[20], (None, make_prose(60, 65), "en", "other", 1)],
        labels,
        [(1, item)],
    )

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet").selectExpr(
        "*", "'own' AS removed_lines", "'' AS score"
    )
    input_dtypes, results = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        results.append(docs)
    high_quality, cleaned, deduplicated, decontaminated, pieces = results

    assert all(result.dtypes == input_dtypes for result in results[:-1])
    assert collect_values(high_quality.where("text <> ''"), "doc_id") == [
        *sorted([*range(40), 20]),
        60,
        61,
        62,
        None,
    ]
    assert collect_values(cleaned, "doc_id") == collect_values(high_quality, "doc_id")
    assert cleaned.where(
        "contains(text, 'Share') OR n_chars IS DISTINCT FROM length(text)"
    ).isEmpty()
    assert collect_values(deduplicated.where("text <> ''"), "doc_id") == [
        *range(40),
        61,
        62,
        None,
    ]
    assert collect_values(decontaminated.where("text <> ''"), "doc_id") == [
        *range(40),
        62,
        None,
    ]
    assert collect_values(pieces.where("start = 0"), "doc_id") == collect_values(
        decontaminated, "doc_id"
    )


def test_all_stages_handle_null_and_empty_texts(spark, tmp_path):
    write_tables(
        spark,
        tmp_path,
        [(2, None, None, None, None), (1, "", "en", "", 0)],
        [],
        [(None, None)],
    )
    assert [row[:3] for row in corpus_pipeline.run(spark, str(tmp_path)).collect()] == [
        (1, 0, 1)
    ]


def test_empty_tables_produce_empty_output(spark, tmp_path):
    write_tables(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
