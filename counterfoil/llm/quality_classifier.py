"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013). Training is
parallelized with iterative parameter mixing: in each epoch, every shard starts from the broadcast state, and Spark
averages the shards' updates. The size of the state is independent of the corpus.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, floor, xxhash64

from counterfoil.llm.arrays import map_batches, map_slices, find_run_starts, mix64
from counterfoil.llm.corpus import doc_id, store, text_or_empty
from counterfoil.llm.ngrams import Words

_EXAMPLES_PER_UPDATE = 4


@dataclass(frozen=True)
class HashedNgramVectorizer:
    """Converts texts to sparse vectors of ``2 ** bits`` hashed features.

    For each n up to ``longest``, the square roots of the n-grams' relative frequencies form a unit vector. This
    normalization hides text length and repetition, so one extra feature is added for each, plus one for the intercept.
    """

    bits: int = 19
    longest: int = 2

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the feature matrix in COO format: row indices, feature indices and values."""
        words, entries = Words.of(texts), []
        for ngram_size in range(1, self.longest + 1):
            row_indices, hashes = words.ngrams(ngram_size)
            packed_keys = np.sort(row_indices << self.bits | self._slots(hashes))
            run_starts = find_run_starts(packed_keys)
            row_indices, feature_indices = np.divmod(
                packed_keys[run_starts], 1 << self.bits
            )
            frequencies = np.diff(run_starts, append=len(packed_keys)) / (
                words.counts[row_indices] - ngram_size + 1
            )
            entries.append((row_indices, feature_indices, np.sqrt(frequencies)))
        all_rows = np.arange(len(texts))
        ones = np.ones(len(texts))
        repetition_ratio = 1 - np.bincount(
            entries[-1][0], minlength=len(texts)
        ) / np.maximum(words.counts, 1)
        extra_features = (
            (0 * ones, ones / 2),
            (ones, repetition_ratio),
            (2 + np.log2(words.counts + 1), ones / 2),
        )
        entries += [
            (all_rows, self._slots(mix64(feature_id.astype(np.uint64))), value)
            for feature_id, value in extra_features
        ]
        return tuple(map(np.concatenate, zip(*entries)))

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> (64 - self.bits)).astype(np.int64)


@dataclass(frozen=True)
class FtrlParams:
    """FTRL-Proximal learning rate and regularization. Per feature, ``z`` sums gradients and ``n`` their squares."""

    alpha: float = 4.0
    beta: float = 0.02
    l1: float = 0.001
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Return the weights that minimize the cumulative linearized loss plus regularization."""
        return (
            -np.sign(z)
            * np.maximum(np.abs(z) - self.l1, 0)
            / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)
        )

    def learn(
        self,
        z: np.ndarray,
        n: np.ndarray,
        entries: tuple[np.ndarray, ...],
        labels: np.ndarray,
    ) -> None:
        """Update ``z`` and ``n`` in place from the given examples, one mini-batch at a time."""
        order = np.argsort(entries[0], kind="stable")
        split_points = np.searchsorted(
            entries[0][order],
            np.arange(_EXAMPLES_PER_UPDATE, len(labels), _EXAMPLES_PER_UPDATE),
        )
        for batch_indices in np.split(order, split_points):
            row_indices, feature_indices, values = (
                column[batch_indices] for column in entries
            )
            active_features, feature_indices = np.unique(
                feature_indices, return_inverse=True
            )
            n_old = n[active_features]
            weights = self.weights(z[active_features], n_old)
            errors = (
                _predict_probabilities(
                    row_indices, weights[feature_indices] * values, len(labels)
                )
                - labels
            )
            gradient = np.bincount(feature_indices, errors[row_indices] * values)
            n[active_features] = n_new = n_old + gradient**2
            z[active_features] += (
                gradient - (np.sqrt(n_new) - np.sqrt(n_old)) / self.alpha * weights
            )


def _predict_probabilities(
    row_indices: np.ndarray, products: np.ndarray, num_rows: int
) -> np.ndarray:
    """Return the sigmoid of each row's sparse dot product."""
    return 0.5 + 0.5 * np.tanh(np.bincount(row_indices, products, num_rows) / 2)


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted model with one weight per hashed feature."""

    features: HashedNgramVectorizer
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the probability of label 1 given the full text. Does not shuffle.

        Every row is scored, including duplicates and rows with a null id. Null text is treated as empty, and empty
        text is scored on the intercept, length and repetition features alone. Other columns are ignored, and empty
        input returns no rows.
        """
        vectorizer = self.features
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(self.weights)

        def score_slice(ids: pa.Array, texts: pa.Array) -> tuple:
            row_indices, feature_indices, values = vectorizer(texts)
            return ids, _predict_probabilities(
                row_indices,
                broadcast_weights.value[feature_indices] * values,
                len(texts),
            )

        return map_slices(
            docs.select(doc_id(), text_or_empty()),
            score_slice,
            "doc_id bigint, score double",
        )


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    epochs: int = 5,
    num_shards: int = 8,
    vectorizer: HashedNgramVectorizer = HashedNgramVectorizer(),
    ftrl: FtrlParams = FtrlParams(),
) -> QualityClassifier:
    """Train a classifier on document text alone, given a ``label`` of 0 or 1 per ``doc_id`` in ``labels``.

    At most ``max_examples`` labels are sampled, by a hash of the id. This bounds the size of the broadcast join that
    fetches their text, so the corpus isn't shuffled. Labels that are null, not 0 or 1, or have no matching document
    are ignored, and examples are deduplicated. With no examples, every score is 0.5.
    """
    valid_labels = (
        labels.filter(col("label").isin(0, 1))
        .select(doc_id(), col("label").cast("double"))
        .dropna()
    )
    sampled_labels = (
        valid_labels.distinct().orderBy(xxhash64("doc_id"), "label").limit(max_examples)
    )
    labeled_docs = docs.select(doc_id(), text_or_empty()).join(
        broadcast(sampled_labels), "doc_id"
    )
    sharded = labeled_docs.distinct().repartition(num_shards, "doc_id")
    examples = store(
        sharded.sortWithinPartitions(xxhash64("doc_id", "text", "label")).select(
            "text", "label"
        )
    )
    state = np.zeros((2, 1 << vectorizer.bits))
    for _ in range(epochs):
        state = _train_epoch(examples, state, vectorizer, ftrl)
    return QualityClassifier(vectorizer, ftrl.weights(*state))


def _train_epoch(
    examples: DataFrame,
    state: np.ndarray,
    vectorizer: HashedNgramVectorizer,
    ftrl: FtrlParams,
) -> np.ndarray:
    """Return the state after one epoch, averaging each feature's delta over the shards that updated it."""
    broadcast_state = examples.sparkSession.sparkContext.broadcast(state)

    def train_shard(batches):
        local_state = broadcast_state.value.copy()
        for batch in batches:
            ftrl.learn(
                *local_state, vectorizer(batch["text"]), batch["label"].to_numpy()
            )
        local_state -= broadcast_state.value
        updated_features = np.flatnonzero(local_state[1])
        yield updated_features, *local_state[:, updated_features]

    deltas = map_batches(examples, train_shard, "slot bigint, z double, n double")
    # Sum in fixed point: integer addition is order-independent, so reruns give identical results.
    mean_exprs = [
        (F.sum(floor(col(name) * 2**30)) / count("*") / 2**30).alias(name)
        for name in "zn"
    ]
    mean_deltas = deltas.groupBy("slot").agg(*mean_exprs).toArrow()
    broadcast_state.unpersist()
    new_state = state.copy()
    new_state[:, mean_deltas["slot"].to_numpy()] += [
        mean_deltas["z"].to_numpy(),
        mean_deltas["n"].to_numpy(),
    ]
    return new_state
