"""Identify languages with averaged subword embeddings and a linear softmax classifier.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017). A text is
represented by the mean embedding of its words and their character n-grams, which are hashed into a
fixed-size table. The model is trained by stochastic gradient descent on a bounded sample.

Probabilities are then calibrated by temperature scaling on held-out documents. The temperature
depends on text length, since the mean embedding of a short text is less reliable. A text is
rejected when its top probability is below the confidence threshold.
"""

from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    xxhash64,
)

from saleslake.llm.arrays import (
    HASH_MULTIPLIER,
    lengths_to_offsets,
    chunk_slices,
    concat_ranges,
)
from saleslake.llm.documents import KEY, key_columns, text_or_empty
from saleslake.llm.sharing import share
from saleslake.llm.words import LETTERS, Words, split_words
from saleslake.operators.balancing import join_group_aggregates

UNDETERMINED = "und"
_MAX_NGRAM_LENGTH = 4
_CHUNK_BYTES = 1 << 20
# Every fifth document per language is held out from training for calibration.
_CALIBRATION_EVERY = 5
_EXCERPT_WORDS = (1, 2, 4, 8, 16, 32)
# Calibration search grid: inverse temperatures, and subword counts at which they are halved.
_SHARPNESS_GRID = np.geomspace(0.25, 4, 17)
_HALF_SATURATION_GRID = (0, 5, 10, 20, 40, 80, 160)


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training.

    `sample_rows` caps the labelled rows collected, and `sample_bytes` their total text size. Texts
    are never truncated: an oversized sample drops the longest texts of the largest languages.
    """

    sample_rows: int = 4000
    sample_bytes: int = 32 << 20
    bucket_bits: int = 17
    dimensions: int = 16
    epochs: int = 3
    learning_rate: float = 0.2
    min_confidence: float = 0.65
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. Its size depends on `TrainingConfig` and the languages, not corpus size."""

    languages: tuple[str, ...]
    embeddings: np.ndarray  # shape: (dimensions, buckets)
    weights: np.ndarray  # shape: (dimensions, languages)
    min_confidence: float
    sharpness: float = 1.0
    half_trust: float = 0.0

    def logits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return uncalibrated per-language logits and subword counts for non-null texts."""
        sums = np.zeros((len(texts), len(self.embeddings)))
        counts = np.zeros(len(texts))
        for rows in chunk_slices(texts, _CHUNK_BYTES):
            words = split_words(texts[rows], LETTERS)
            _, unique_idx, inverse_idx = np.unique(
                words.hashes, return_index=True, return_inverse=True
            )
            buckets, offsets = _hash_subwords(
                words, unique_idx, self.embeddings.shape[1]
            )
            nonempty = np.flatnonzero(np.diff(words.offsets))
            starts = words.offsets[nonempty]
            nonempty = nonempty + rows.start
            counts[nonempty] = np.add.reduceat(np.diff(offsets)[inverse_idx], starts)
            for dimension, table in enumerate(self.embeddings):
                word_sums = np.add.reduceat(table.take(buckets), offsets[:-1]).astype(
                    np.float64
                )
                sums[nonempty, dimension] = np.add.reduceat(
                    word_sums.take(inverse_idx), starts
                )
        means = sums / np.maximum(counts, 1)[:, None]
        return np.einsum("td,dl->tl", means, self.weights), counts

    def probabilities(self, logits: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of each language."""
        inverse_temperature = (
            self.sharpness * counts / np.maximum(counts + self.half_trust, 1)
        )
        return _softmax(logits * inverse_temperature[:, None])

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Predict the language of non-null texts. See `predicted_language` for the output fields."""
        logits, counts = self.logits(texts)
        labels = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        rejected = counts == 0
        if self.languages:
            probs = self.probabilities(logits[~rejected], counts[~rejected])
            labels[~rejected], score[~rejected] = probs.argmax(axis=1), probs.max(
                axis=1
            )
            rejected |= score < self.min_confidence
        names = pa.array([*self.languages, UNDETERMINED]).take(labels)
        return pa.StructArray.from_arrays(
            [names, score, rejected], ["lang", "score", "rejected"]
        )


def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model on the `text` and `lang` columns of a sample balanced across languages.

    Rows with no label or no letters are ignored, and duplicates count once. Document ids only seed
    the sampling, which is deterministic regardless of partitioning.
    """
    rng = np.random.default_rng(config.seed)
    sample = _balanced_sample(docs, config)
    languages = tuple(sorted(sample))
    train_set, holdout_set = [], []
    for label, language in enumerate(languages):
        for position, text in enumerate(sample[language], 1):
            examples = train_set if position % _CALIBRATION_EVERY else holdout_set
            examples += [(text, label), (_sample_excerpt(text, rng), label)]
    embeddings, weights = _fit_sgd(train_set, len(languages), config, rng)
    model = LanguageModel(languages, embeddings, weights, config.min_confidence)
    return _calibrate_temperature(model, holdout_set) if holdout_set else model


def predicted_language(
    spark: SparkSession, model: LanguageModel, text: Column
) -> Column:
    """Return a struct of the predicted `lang`, its calibrated probability `score`, and `rejected`.

    Null texts and texts with no letters are rejected as `und` with score 0. Ties go to the language
    that sorts first. A model trained without labels predicts `und` for everything and never
    rejects a text that contains a letter.
    """
    broadcast_model = share(spark, model)

    @arrow_udf("lang string, score double, rejected boolean")
    def predict(texts: pa.Array) -> pa.Array:
        return broadcast_model.value.predict(texts)

    return predict(coalesce(text.cast("string"), lit("")))


def drop_rejected(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Drop documents whose language prediction is rejected, leaving other rows unchanged."""
    return docs.where(
        ~predicted_language(docs.sparkSession, model, col("text"))["rejected"]
    )


def _balanced_sample(docs: DataFrame, config: TrainingConfig) -> dict[str, list[str]]:
    """Return sampled texts by language. Keys are sampled first to avoid shuffling the corpus text."""
    key_exprs = (expr.alias(name) for name, expr in key_columns().items())
    labelled = docs.select(
        *key_exprs, col("lang").cast("string"), text_or_empty().alias("text")
    )
    labelled = labelled.where(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    key_cols = [*KEY, "lang"]
    doc_sizes = labelled.select(
        *key_cols, octet_length("text").alias("bytes")
    ).distinct()
    # Scaling a uniform hash by the language's row count gives equal expected samples per language.
    sort_key = (xxhash64(lit(config.seed), *KEY) / 2.0**64 + 0.5) * col("count")
    with_counts = join_group_aggregates(
        doc_sizes, doc_sizes.groupBy("lang").count(), ["lang"]
    )
    sampled = with_counts.orderBy(sort_key, *key_cols).limit(config.sample_rows)
    sampled_keys = _limit_sample_bytes(sampled, config.sample_bytes).select(*key_cols)
    rows = (
        labelled.join(broadcast(sampled_keys), key_cols, "left_semi")
        .dropDuplicates(key_cols)
        .collect()
    )
    sample: dict[str, list[str]] = {}
    for row in sorted(rows, key=lambda row: (row.variant, row.doc)):
        sample.setdefault(row.lang, []).append(row.text)
    return sample


def _limit_sample_bytes(sampled: DataFrame, max_bytes: int) -> DataFrame:
    """Cap the sample at `max_bytes`, split evenly across languages with the shortest texts first."""
    language_bytes = F.sum("bytes").over(
        Window.partitionBy("lang").orderBy("bytes", *KEY)
    )
    # This window is unpartitioned, but it processes at most `sample_rows` narrow rows.
    cumulative_bytes = F.sum("bytes").over(Window.orderBy("in_language", "lang"))
    totals = sampled.withColumn("in_language", language_bytes).withColumn(
        "in_all", cumulative_bytes
    )
    return totals.where(col("in_all") <= max_bytes)


def _sample_excerpt(text: str, rng: np.random.Generator) -> str:
    """Sample a few consecutive words to augment the data with short texts."""
    words = text.split()
    length = rng.choice(_EXCERPT_WORDS)
    start = rng.integers(max(len(words) - length, 0) + 1)
    return " ".join(words[start : start + length])


def _hash_subwords(
    words: Words, word_idx: np.ndarray, num_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the subword hash buckets of the selected words, and each word's offset into them.

    Subwords are the word itself and its character 2- to 4-grams, including boundary markers.
    """
    lengths = (words.ends - words.starts)[word_idx] + 2
    offsets = lengths_to_offsets(lengths)
    characters = (
        words.characters[concat_ranges(words.starts[word_idx] - 1, lengths)].astype(
            np.uint64
        )
        + 1
    )
    remaining = np.repeat(offsets[1:], lengths) - np.arange(len(characters))

    hashes = np.empty((len(characters), _MAX_NGRAM_LENGTH - 1), np.uint64)
    ngram = characters * np.uint64(HASH_MULTIPLIER)
    for shift in range(1, _MAX_NGRAM_LENGTH):
        hashes[:, shift - 1] = ngram = (
            ngram + np.roll(characters, -shift)
        ) * np.uint64(HASH_MULTIPLIER)
    is_valid = remaining[:, None] > np.arange(1, _MAX_NGRAM_LENGTH)
    # No n-gram starts at the end marker, so reuse its slot for the whole-word hash.
    hashes[offsets[1:] - 1, 0], is_valid[offsets[1:] - 1, 0] = (
        words.hashes[word_idx],
        True,
    )
    counts = 1 + sum(
        np.maximum(lengths - shift, 0) for shift in range(1, _MAX_NGRAM_LENGTH)
    )
    return (hashes[is_valid] // np.uint64(2**64 // num_buckets)).astype(
        np.int64
    ), lengths_to_offsets(counts)


def _bags_of_subwords(examples: list[tuple[str, int]], num_buckets: int) -> list[tuple]:
    """Return (distinct buckets, relative frequencies, label) for each example that has a word."""
    # One large buffer is released to the OS when freed; thousands of small ones would not be.
    capacity = sum(
        min(_MAX_NGRAM_LENGTH * len(text), num_buckets) for text, _ in examples
    )
    buffer = np.empty(capacity, [("bucket", "i4"), ("share", "f4")])
    bags = []
    for text, label in examples:
        words = split_words(pa.array([text]), LETTERS)
        subwords, _ = _hash_subwords(words, np.arange(len(words.hashes)), num_buckets)
        if len(subwords):
            buckets, counts = np.unique(subwords, return_counts=True)
            bag = buffer[: len(buckets)]
            buffer = buffer[len(buckets) :]
            bag["bucket"], bag["share"] = buckets, counts / len(subwords)
            bags.append((bag["bucket"], bag["share"], label))
    return bags


def _fit_sgd(
    examples: list[tuple[str, int]],
    num_classes: int,
    config: TrainingConfig,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise softmax cross-entropy with per-example SGD and linear learning rate decay."""
    num_buckets = 2**config.bucket_bits
    bags = _bags_of_subwords(examples, num_buckets)
    # Initialise embeddings to zero so that unseen subwords do not favour any language.
    embeddings = np.zeros((num_buckets, config.dimensions), np.float32)
    weights = rng.normal(0, 0.5, (config.dimensions, num_classes)).astype(np.float32)
    order = np.concatenate([rng.permutation(len(bags)) for _ in range(config.epochs)])
    for step, index in enumerate(order):
        buckets, freqs, label = bags[index]
        lr = config.learning_rate * (1 - step / len(order))
        vectors = embeddings.take(buckets, axis=0)
        hidden = freqs @ vectors
        error = _softmax(hidden @ weights)
        error[label] -= 1
        # Divide by the squared norm so the mean embedding's update is independent of text length.
        embeddings[buckets] = vectors - np.outer(
            freqs / (freqs @ freqs), lr * (weights @ error)
        )
        weights -= lr / (1 + hidden @ hidden) * np.outer(hidden, error)
    return np.ascontiguousarray(embeddings.T), weights


def _calibrate_temperature(
    model: LanguageModel, examples: list[tuple[str, int]]
) -> LanguageModel:
    """Return the model with the temperature parameters that minimise held-out cross-entropy."""
    texts, labels = zip(*examples, strict=True)
    logits, counts = model.logits(pa.array(texts))
    # Smooth the labels, as in Platt scaling, to avoid overconfidence on a finite sample.
    smoothing = 1 / (len(labels) + 2)
    targets = np.eye(len(model.languages))[list(labels)] * (
        1 - smoothing
    ) + smoothing / len(model.languages)

    def loss(candidate: LanguageModel) -> float:
        return -np.sum(
            targets * np.log(candidate.probabilities(logits, counts) + 1e-12)
        )

    grid = product(_SHARPNESS_GRID.tolist(), _HALF_SATURATION_GRID)
    return min((replace(model, sharpness=a, half_trust=b) for a, b in grid), key=loss)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
