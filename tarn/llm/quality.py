"""A quality classifier based on learned subword embeddings.

Words, word bigrams and character n-grams are hashed into an embedding table. A document is
represented by the mean of its feature embeddings, which a softmax layer maps to class
probabilities. The embeddings and the layer are trained jointly by stochastic gradient descent.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tarn.llm.arrays import (
    Words,
    combine_hashes,
    objects,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    hash_strings,
)
from tarn.llm.examples import sample_labelled_documents
from tarn.llm.tasks import add_columns, map_partitions, cache_per_worker
from tarn.operators.frames import derive

N_CLASSES = 2
WORDS_AT_ONCE, EXAMPLES_AT_ONCE = 8192, 128

# The only reserved bucket. It ensures that even an empty text has a feature.
END_OF_TEXT = 0
# Placeholder for an immediately repeated word. As whitespace, it shares no n-gram with real words.
WHITESPACE_CHARS = string.whitespace


@dataclass(frozen=True)
class SubwordConfig:
    """Settings for hashing text features into `n_buckets`. Case and punctuation are preserved."""

    n_buckets: int = 1 << 18
    gram_lengths: tuple[int, ...] = (3, 4)

    @staticmethod
    def split(texts: pa.Array) -> Words:
        """Split `texts` into words, replacing consecutive repeats with `WHITESPACE_CHARS`.

        This lets the model learn repetition itself rather than the words being repeated.
        """
        words = Words.split(texts)
        distinct = pa.concat_arrays(
            [words.distinct, pa.array([WHITESPACE_CHARS], words.distinct.type)]
        )
        codes = np.where(
            run_starts(words.codes, words.text_of), words.codes, len(words.distinct)
        )
        return replace(words, distinct=distinct, codes=codes)

    def of_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return (word indices, buckets) for each word and the character n-grams of `<word>`."""
        delimited = "".join(f"<{word}>" for word in objects(words))
        code_points = np.frombuffer(delimited.encode("utf-32-le"), "<u4").astype(
            np.uint64
        )
        word_ids = np.arange(len(words))
        char_word_ids = np.repeat(word_ids, pc.utf8_length(words).to_numpy() + 2)
        feature_word_ids = [word_ids]
        hashes = [hash_strings(words)]
        ngrams = code_points
        for length in range(1, max(self.gram_lengths) + 1):
            if length in self.gram_lengths:
                within_word = (
                    char_word_ids[: len(ngrams)] == char_word_ids[length - 1 :]
                )
                feature_word_ids.append(char_word_ids[: len(ngrams)][within_word])
                hashes.append(ngrams[within_word])
            ngrams = combine_hashes(ngrams[:-1], code_points[length:])
        return np.concatenate(feature_word_ids), self._buckets(np.concatenate(hashes))

    def of_pairs(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return (text indices, buckets) for each word bigram and end-of-text marker."""
        starts = np.flatnonzero(words.text_of[:-1] == words.text_of[1:])
        hashes = hash_strings(words.distinct)[words.codes]
        buckets = self._buckets(combine_hashes(hashes[starts], hashes[starts + 1]))
        text_ids = np.arange(len(words.counts))
        end_buckets = np.full(len(text_ids), END_OF_TEXT)
        return np.append(words.text_of[starts], text_ids), np.append(
            buckets, end_buckets
        )

    def shares(self, texts: pa.Array) -> tuple[pa.ListArray, pa.ListArray]:
        """Return each text's sparse feature vector as buckets and their relative frequencies."""
        words = self.split(texts)
        feature_word_ids, buckets = self.of_words(words.distinct)
        sizes = np.bincount(feature_word_ids, minlength=len(words.distinct))
        text_word_keys, occurrences = np.unique(
            words.text_of * len(sizes) + words.codes, return_counts=True
        )
        text_ids, word_ids = np.divmod(text_word_keys, len(sizes))
        buckets_by_word = buckets[np.argsort(feature_word_ids, kind="stable")]
        feature_keys = buckets_by_word[
            concat_ranges(lengths_to_offsets(sizes)[word_ids], sizes[word_ids])
        ]
        feature_keys += np.repeat(text_ids * self.n_buckets, sizes[word_ids])
        bigram_text_ids, bigram_buckets = self.of_pairs(words)
        feature_keys = np.append(
            feature_keys, bigram_text_ids * self.n_buckets + bigram_buckets
        )
        occurrences = np.append(
            np.repeat(occurrences, sizes[word_ids]), np.ones_like(bigram_text_ids)
        )
        occurrences = occurrences[np.argsort(feature_keys)]
        feature_keys.sort()
        starts = np.flatnonzero(run_starts(feature_keys))
        feature_keys = feature_keys[starts]
        counts = np.add.reduceat(occurrences, starts)
        offsets = np.searchsorted(
            feature_keys, np.arange(len(texts) + 1) * self.n_buckets
        )
        active_buckets = pa.ListArray.from_arrays(
            offsets, (feature_keys % self.n_buckets).astype(np.int32)
        )
        weights = counts / np.repeat(
            np.add.reduceat(counts, offsets[:-1]), np.diff(offsets)
        )
        return active_buckets, pa.ListArray.from_arrays(
            offsets, weights.astype(np.float32)
        )

    def _buckets(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % np.uint64(self.n_buckets - 1)).astype(np.int64) + 1


@dataclass(frozen=True)
class QualityModel:
    """An embedding per hash bucket, and a softmax layer over the mean-pooled embeddings."""

    subwords: SubwordConfig
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of class 1 for each text."""
        # The output layer is linear, so it can be applied before pooling. That leaves one scalar
        # per feature to average: its contribution to the class 1 logit minus the class 0 logit.
        margins = self.embeddings @ (self.output[:, 1] - self.output[:, 0])
        words = self.subwords.split(texts)
        word_sums, word_feature_counts = np.zeros((2, len(words.distinct)))
        for start in range(0, len(words.distinct), WORDS_AT_ONCE):
            batch = slice(start, start + WORDS_AT_ONCE)
            indices, buckets = self.subwords.of_words(words.distinct[batch])
            word_sums[batch] = np.bincount(indices, margins[buckets])
            word_feature_counts[batch] = np.bincount(indices)
        indices, buckets = self.subwords.of_pairs(words)
        sums = words.sum_by_text(word_sums[words.codes]) + np.bincount(
            indices, margins[buckets]
        )
        feature_counts = words.sum_by_text(
            word_feature_counts[words.codes]
        ) + np.bincount(indices)
        margin = sums / feature_counts + self.bias[1] - self.bias[0]
        return np.exp(-np.logaddexp(0, -margin))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = 3000,
    subwords: SubwordConfig = SubwordConfig(),
    dimensions: int = 8,
    steps: int = 20_000,
    learning_rate: float = 1.0,
    seed: int = 0,
) -> QualityModel:
    """Train a model to predict column `label` (0 or 1) of `labels` from each document's full `text`.

    Documents and labels are matched on `doc_id`, and `sample_labelled_documents` selects at most
    `max_examples` rows. Features are counted on the executors, so an example has at most one entry
    per bucket regardless of text length. Each of the `steps` is an SGD update on one example. With
    no training examples, every text scores 0.5.
    """

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for rows in pa.table(batch).to_batches(max_chunksize=EXAMPLES_AT_ONCE):
                buckets, weights = subwords.shares(rows["text"])
                yield dict(
                    key=rows["key"],
                    label=rows["label"],
                    buckets=buckets,
                    shares=weights,
                )

    sample = derive(
        sample_labelled_documents(docs, labels, label, max_examples),
        key="xxhash64(text)",
    )
    schema = "key bigint, label int, buckets array<int>, shares array<float>"
    examples = map_partitions(sample, count_features, schema).toArrow()

    rng = np.random.default_rng(seed)
    model = QualityModel(
        subwords,
        embeddings=np.zeros((subwords.n_buckets, dimensions), np.float32),
        output=rng.normal(0, dimensions**-0.5, (dimensions, N_CLASSES)).astype(
            np.float32
        ),
        bias=np.zeros(N_CLASSES, np.float32),
    )
    if len(examples):
        key_order = np.argsort(examples["key"])
        epochs = [rng.permutation(key_order) for _ in range(0, steps, len(examples))]
        _run_sgd(model, examples, np.concatenate(epochs)[:steps], learning_rate)
    return model


def _run_sgd(
    model: QualityModel, examples: pa.Table, order: np.ndarray, learning_rate: float
) -> None:
    """Minimize cross-entropy with in-place SGD, decaying the learning rate linearly to zero."""
    classes = (examples["label"].to_numpy() > 0).astype(int)
    buckets = [row.values.to_numpy() for row in examples["buckets"]]
    feature_weights = [row.values.to_numpy() for row in examples["shares"]]
    embeddings = model.embeddings
    output = model.output
    bias = model.bias
    # Averaging over many features shrinks their gradients, so scale up the embedding updates.
    step_scale = 1 / np.median([weights @ weights for weights in feature_weights])
    for step_size, example_idx in zip(
        np.linspace(learning_rate, 0, len(order), dtype=np.float32), order
    ):
        active_buckets, weights = buckets[example_idx], feature_weights[example_idx]
        vectors = embeddings.take(active_buckets, axis=0)
        pooled = weights @ vectors
        logits = pooled @ output + bias
        error = np.exp(logits - np.logaddexp.reduce(logits))
        error[classes[example_idx]] -= 1
        update = step_size * min(step_scale, 1 / (weights @ weights)) * (output @ error)
        embeddings[active_buckets] = vectors - np.outer(weights, update)
        output -= step_size * np.outer(pooled, error) / (1 + pooled @ pooled)
        bias -= step_size * error


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace the `score` and `predicted` columns.

    `score` is the probability that the full `text` is high quality, and `predicted` is 1 when it is
    at least 0.5. Null text is scored as empty text, whose only feature is the end-of-text marker.
    Rows are scored independently without a shuffle. Duplicate rows and other columns are preserved,
    and empty input gives empty output.
    """
    get_model = cache_per_worker(docs.sparkSession, lambda: model)
    scored = add_columns(
        docs,
        "text",
        lambda texts: {"score": get_model().probabilities(texts)},
        "score double",
    )
    return derive(scored, predicted="int(score >= 0.5)")


def filter_by_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return the rows of `docs` that `score_quality` classifies as high quality, unchanged."""
    scored = score_quality(docs.selectExpr("struct(*) AS row", "text"), model)
    return scored.filter("predicted = 1").select("row.*")
