"""Language identification by rank-order profiles (Cavnar and Trenkle, "N-Gram-Based Text Categorization", 1994).

A profile ranks the most frequent character n-grams of length one to three. Each document is assigned
the language whose profile has the smallest out-of-place distance. N-gram counts are aggregated over all
of a language's training texts; only the top n-grams are collected to the driver.
"""

import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number

from cofferlake.llm.rows import unwrap_rows, wrap_rows
from cofferlake.llm.texts import (
    CHUNK_CHARS,
    iter_chunks,
    decode_utf8,
    prepare_udf_input,
    apply_text_udf,
)

UNDETERMINED = "und"

_SPACE = ord(" ")
_BITS_PER_CHAR = 21


@dataclass(frozen=True)
class LanguageProfiles:
    """N-gram frequency ranks for each language.

    `ranks[g, l]` is the rank of `grams[g]` in `languages[l]`, or `2 * size` if it is missing from that profile.
    `grams` is sorted ascending and ends with a sentinel that exceeds every n-gram and is in no profile.
    """

    size: int
    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray


def train_language_profiles(
    docs: DataFrame, size: int = 1000, max_languages: int = 1000
) -> LanguageProfiles:
    """Build a profile of the `size` most frequent n-grams per language from all of `docs(text, lang)`.

    Ties go to the lower n-gram value. Rows with a null `lang` or no letters are ignored. Raises `ValueError`
    if there are more than `max_languages`, which bounds the data collected to the driver and sent to tasks.
    """
    word_char_mask = _word_character_mask()

    def count_ngrams_by_language(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indices_by_lang = defaultdict(list)
            for index, lang in enumerate(batch["lang"].to_pylist()):
                indices_by_lang[lang].append(index)
            for lang, indices in indices_by_lang.items():
                ngrams, counts = _count_ngrams(
                    _concat_into_chunks(decode_utf8(batch["text"].take(indices))),
                    word_char_mask,
                )
                yield pa.record_batch(
                    [pa.repeat(lang, len(ngrams)), ngrams, counts],
                    ["lang", "gram", "count"],
                )

    rank_window = Window.partitionBy("lang").orderBy(desc("count"), "gram")
    profile_rows = (
        docs.where("lang IS NOT NULL")
        .select(col("lang").cast("string"), prepare_udf_input("text").alias("text"))
        .mapInArrow(count_ngrams_by_language, "lang string, gram long, count long")
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .withColumn("rank", row_number().over(rank_window))
        .where(col("rank") <= size)
        .groupBy("lang")
        .agg(expr("sort_array(collect_list(struct(rank, gram))).gram AS grams"))
        .orderBy("lang")
        .take(max_languages + 1)
    )
    if len(profile_rows) > max_languages:
        raise ValueError(f"lang has more than {max_languages} values")
    ngrams = np.unique(
        np.concatenate([[np.iinfo(np.int64).max], *(row.grams for row in profile_rows)])
    )
    ranks = np.full(
        (len(ngrams), len(profile_rows)), 2 * size, np.min_scalar_type(2 * size)
    )
    for lang_index, row in enumerate(profile_rows):
        ranks[np.searchsorted(ngrams, row.grams), lang_index] = np.arange(
            len(row.grams)
        )
    return LanguageProfiles(size, [row.lang for row in profile_rows], ngrams, ranks)


def with_language(
    docs: DataFrame, profiles: LanguageProfiles, document_grams: int = 300
) -> DataFrame:
    """Add the nearest language as `lang_pred`, and `1 - distance / maximum possible distance` as `score`.

    The distance sums the rank differences of the text's `document_grams` most frequent n-grams, with a penalty
    of the profile size for each one missing from the profile. Ties are broken by language name. The result
    is `und` with score 0 if the text has no letters or `profiles` has no languages.
    """
    word_char_mask = _word_character_mask()

    def detect_language(text: str) -> tuple[str, float]:
        if not profiles.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        ngrams, counts = _count_ngrams(iter_chunks(text), word_char_mask)
        top_ngrams = ngrams[
            np.argsort(-counts, kind="stable")[: min(document_grams, profiles.size)]
        ]
        indices = np.searchsorted(profiles.grams, top_ngrams)
        indices[profiles.grams[indices] != top_ngrams] = -1
        rank_diffs = np.abs(profiles.ranks[indices].T - np.arange(len(top_ngrams)))
        distances = np.minimum(rank_diffs, profiles.size).sum(axis=1)
        return profiles.languages[distances.argmin()], 1 - distances.min() / (
            len(top_ngrams) * profiles.size
        )

    prediction = apply_text_udf(
        detect_language, "struct<lang: string, score: double>", "text"
    )
    return unwrap_rows(
        wrap_rows(docs, nearest=prediction),
        lang_pred=col("nearest.lang"),
        score=col("nearest.score"),
    )


@cache
def _word_character_mask() -> np.ndarray:
    """Return a boolean lookup table, indexed by code point, that is true for letters and combining marks."""
    return np.array(
        [
            unicodedata.category(chr(code_point))[0] in "LM"
            for code_point in range(sys.maxunicode + 1)
        ]
    )


def _concat_into_chunks(texts: Iterable[str]) -> Iterator[str]:
    """Concatenate texts into chunks so that short texts are counted in batches."""
    buffer, buffered_chars = [], 0
    for text in texts:
        for chunk in iter_chunks(text):
            buffer.append(chunk)
            buffered_chars += len(chunk)
            if buffered_chars >= CHUNK_CHARS:
                yield " ".join(buffer)
                buffer, buffered_chars = [], 0
    yield " ".join(buffer)


def _count_ngrams(
    chunks: Iterable[str], word_char_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams and their counts, with each word lowercased and padded with a space on both sides.

    Each n-gram is encoded by packing its code points into one integer, so there are no collisions.
    """
    ngrams = counts = np.empty(0, np.int64)
    for chunk in chunks:
        code_points = np.frombuffer(
            f" {chunk.lower()} ".encode("utf-32-le"), "<u4"
        ).astype(np.int64)
        is_word_char = word_char_mask.take(code_points)
        unigrams = np.where(is_word_char, code_points, _SPACE)
        bigrams = unigrams[:-1] << _BITS_PER_CHAR | unigrams[1:]
        trigrams = bigrams[:-1] << _BITS_PER_CHAR | unigrams[2:]
        chunk_ngrams = [
            unigrams[is_word_char],
            bigrams[is_word_char[:-1] | is_word_char[1:]],
            trigrams[is_word_char[1:-1]],
        ]
        new_ngrams, new_counts = np.unique(
            np.concatenate(chunk_ngrams), return_counts=True
        )
        if ngrams.size:
            new_ngrams, inverse_indices = np.unique(
                np.concatenate([ngrams, new_ngrams]), return_inverse=True
            )
            new_counts = np.bincount(
                inverse_indices, np.concatenate([counts, new_counts])
            ).astype(np.int64)
        ngrams, counts = new_ngrams, new_counts
    return ngrams, counts
