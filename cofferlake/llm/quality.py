"""A fastText-style quality classifier based on learned subword embeddings.

A text is represented by the mean embedding of its hashed words and character n-grams, which a softmax layer
maps to the probability of high quality (Joulin et al., "Bag of Tricks for Efficient Text Classification",
2017). Both layers are trained by stochastic gradient descent on a bounded sample of labelled texts. Scoring
processes each text in full and needs no shuffle.
"""

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, length, lit, xxhash64

from cofferlake.llm.texts import iter_chunks, apply_text_udf, encode_utf8
from cofferlake.storage import materialize

# Odd multipliers that mix the bits of a 32-bit hash.
_ROLL = np.uint32(0x01000193)
_SCATTER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class SubwordHasher:
    """A feature hasher with `2**bits` buckets. Case and punctuation are preserved as signals of low quality."""

    bits: int = 18
    shortest: int = 2
    longest: int = 4

    def of(self, text: str) -> Iterator[np.ndarray]:
        """Yield the hashed word and character n-gram features for each chunk of `text`.

        Consecutive duplicate words also emit one shared feature, once per character, so that
        repetition is detected even for words that were never repeated in the training data.
        """
        for chunk in iter_chunks(text):
            if not (words := chunk.encode().split()):
                continue
            hashes = [np.fromiter(map(zlib.crc32, words), np.uint32, len(words))]
            ngrams = chars = np.frombuffer(
                f" {b' '.join(words).decode()} ".encode("utf-32-le"), "<u4"
            )
            for size in range(1, self.longest + 1):
                if size > 1:
                    ngrams = ngrams[:-1] * _ROLL + chars[size - 1 :]
                if size >= self.shortest:
                    hashes.append(ngrams)
            num_repeats = np.count_nonzero(hashes[0][1:] == hashes[0][:-1])
            hashes.append(np.zeros(num_repeats * len(chars) // len(words), np.uint32))
            yield np.concatenate(hashes) * _SCATTER >> np.uint32(32 - self.bits)


@dataclass(frozen=True)
class TrainingConfig:
    """Configuration for training the quality model.

    Attributes:
        max_documents: Maximum number of full texts in the training sample, selected by id hash.
        max_bytes: Maximum total size of the sampled texts.
    """

    max_documents: int = 4000
    max_bytes: int = 16 * 2**20
    subwords: SubwordHasher = SubwordHasher()
    dimensions: int = 8
    epochs: int = 5
    learning_rate: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """Hashed subword embeddings and a softmax layer over the labels 0 and 1."""

    subwords: SubwordHasher
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray


def train_quality_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train a model on the texts in `docs(doc_id, text)` labelled 0 or 1 in `labels(doc_id, quality)`.

    Null and other labels are ignored. Duplicate rows count once, and conflicting labels are both kept.
    The result is independent of input partitioning. With no training examples, every score is 0.5.
    """
    sample_hash = xxhash64("doc_id", lit(config.seed))
    sampled_labels = (
        labels.select("doc_id", col("quality").cast("int"))
        .where("quality IN (0, 1)")
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .distinct()
        .orderBy(sample_hash, "doc_id", "quality")
        .limit(config.max_documents)
    )
    texts = materialize(
        docs.select("doc_id", encode_utf8("text").alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .where(length("text") <= config.max_bytes)
        .select(
            xxhash64(sample_hash, "text", "quality").alias("draw"), "text", "quality"
        )
        .distinct()
    )
    sizes = (
        texts.select("draw", length("text")).orderBy("draw").take(config.max_documents)
    )
    num_examples = sum(
        total <= config.max_bytes for total in accumulate(size for _, size in sizes)
    )
    sample = (
        texts.where(col("draw") <= sizes[num_examples - 1].draw).collect()
        if num_examples
        else []
    )
    return fit(
        [(text.decode(errors="replace"), label) for _, text, label in sorted(sample)],
        config,
    )


def fit(
    examples: Sequence[tuple[str, int]], config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Fit a model to `(text, label)` pairs using SGD on cross-entropy loss, with linear learning rate decay to zero."""
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((2**config.subwords.bits, config.dimensions), np.float32)
    weights = rng.normal(0, config.dimensions**-0.5, (config.dimensions, 2)).astype(
        np.float32
    )
    bias = np.zeros(2, np.float32)
    order = [
        index for _ in range(config.epochs) for index in rng.permutation(len(examples))
    ]
    for step, index in enumerate(order):
        (text, label), learning_rate = examples[index], config.learning_rate * (
            1 - step / len(order)
        )
        # Recompute features each epoch, since they take six times as much memory as the text.
        features, freqs = _bag_of_subwords(text, config.subwords)
        vectors = embeddings.take(features, axis=0)
        mean_embedding = freqs @ vectors
        error = _softmax(mean_embedding @ weights + bias)
        error[label] -= 1
        if features.size:
            # Divide by the squared norm of the frequencies so the mean embedding's update is independent of text length.
            embeddings[features] = vectors - np.outer(
                freqs / (freqs @ freqs), learning_rate * weights @ error
            )
        weights -= (
            learning_rate
            * np.outer(mean_embedding, error)
            / (1 + mean_embedding @ mean_embedding)
        )
        bias -= learning_rate * error
    return QualityModel(config.subwords, embeddings, weights, bias)


def with_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score`, the predicted probability that `text` has label 1. A text with no words is scored by the bias alone."""
    return docs.withColumn("score", _score(model))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return the documents that score at least `min_score`, with their columns unchanged."""
    return docs.where(_score(model) >= min_score)


def _score(model: QualityModel) -> Column:
    # Mean pooling and the output layer are both linear, so precompute the log odds of each embedding.
    log_odds = model.embeddings @ (model.weights[:, 1] - model.weights[:, 0])
    hasher = model.subwords
    intercept = float(model.bias[1] - model.bias[0])

    def score_text(text: str) -> float:
        total, count = 0.0, 0
        for features in hasher.of(text):
            total += log_odds.take(features).sum(dtype=np.float64)
            count += len(features)
        return float(_softmax(np.array([0, total / max(count, 1) + intercept]))[1])

    return apply_text_udf(score_text, "double", "text")


def _bag_of_subwords(text: str, hasher: SubwordHasher) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct features of a text and their relative frequencies."""
    features, counts = np.unique(
        np.concatenate([np.empty(0, np.uint32), *hasher.of(text)]), return_counts=True
    )
    return features, (counts / max(counts.sum(), 1)).astype(np.float32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max())
    return exp_logits / exp_logits.sum()
