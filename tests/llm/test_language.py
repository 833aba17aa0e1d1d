import re
import zlib
from collections import Counter

import pytest

from cofferlake.llm.language import train_language_profiles, with_language
from cofferlake.llm.queries import language_predictions, read_table
from cofferlake.operators.frames import literal_table
from tests.compare import collect_rows
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    documents,
    read_table_records,
    with_clashing_columns,
)

# Two synthetic languages, plus rows that training should ignore (null label, null text, no letters).
EXAMPLES = [
    ("ab", "abba baba ab"),
    ("xy", "ξψψξ ψξ"),
    (None, "ξξξ"),
    ("none", None),
    ("none", "123"),
]


def make_examples(spark, rows):
    return literal_table(spark, rows, "lang string, text string")


def reference_ngram_profile(text, size):
    padded = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    counts = Counter(
        word[pos : pos + n]
        for word in padded
        for n in (1, 2, 3)
        for pos in range(len(word) - n + 1)
    )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def test_scores_match_reference_rank_distances(spark, small_extracts):
    docs = read_table_records(small_extracts, "documents")
    docs_df = read_table(spark, small_extracts, "documents")
    ranks_by_lang = {}
    for lang in {doc["lang"] for doc in docs}:
        profile = reference_ngram_profile(
            " ".join(doc["text"] for doc in docs if doc["lang"] == lang), 200
        )
        ranks_by_lang[lang] = {ngram: rank for rank, ngram in enumerate(profile)}
    expected = []
    for doc in docs:
        doc_profile = reference_ngram_profile(doc["text"], 50)
        distance, lang = min(
            (
                sum(
                    abs(ranks[ngram] - rank) if ngram in ranks else 200
                    for rank, ngram in enumerate(doc_profile)
                ),
                lang,
            )
            for lang, ranks in ranks_by_lang.items()
        )
        expected.append(
            (
                doc["doc_id"],
                lang,
                pytest.approx(1 - distance / (200 * len(doc_profile))),
            )
        )
    result = with_language(
        docs_df,
        train_language_profiles(docs_df.repartition(3), size=200),
        document_grams=50,
    )
    assert collect_rows(result, "doc_id", "lang_pred", "score") == expected


def test_predicts_language_of_held_out_documents(spark, medium_extracts):
    true_langs = {
        doc["doc_id"]: doc["lang"]
        for doc in read_table_records(medium_extracts, "documents")
    }
    result = language_predictions(spark, medium_extracts).collect()
    assert len(result) == len(true_langs)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        and 0 <= row.score <= 1
        for row in result
    )
    correct = [
        row.lang_pred == true_langs[row.doc_id] for row in result if row.held_out
    ]
    assert sum(correct) >= 0.97 * len(correct)


def test_texts_without_letters_are_undetermined_and_long_texts_are_not_truncated(spark):
    profiles = train_language_profiles(
        with_clashing_columns(make_examples(spark, EXAMPLES))
    )
    texts = [
        None,
        "",
        "12 ²_ ́!",
        "ΨΞ",
        "ΨΞ",
        "unseen",
        "ψ " * 300_000 + "abba baba " * 400_000,
    ]
    docs = with_clashing_columns(documents(spark, texts))
    result = with_language(docs, profiles).drop("text").orderBy("doc_id").collect()
    assert profiles.languages == ["ab", "xy"]
    assert [row.lang_pred for row in result] == [
        "und",
        "und",
        "und",
        "xy",
        "xy",
        "ab",
        "ab",
    ]
    assert [row.score > 0 for row in result] == [
        False,
        False,
        False,
        True,
        True,
        False,
        True,
    ]
    assert_clashing_columns_kept(result)


def test_empty_training_set_predicts_undetermined(spark):
    profiles = train_language_profiles(make_examples(spark, []))
    assert collect_rows(
        with_language(documents(spark, ["text"]), profiles), "lang_pred", "score"
    ) == [("und", 0)]
    assert with_language(documents(spark, []), profiles).isEmpty()


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 1"):
        train_language_profiles(make_examples(spark, EXAMPLES), max_languages=1)
