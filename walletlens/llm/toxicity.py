"""Toxicity scoring with FTRL-proximal logistic regression (McMahan et al., "Ad Click Prediction", 2013).

Features are hashed words, stems, bigrams and skip-grams. Every passage is scored and a text gets the maximum passage
score, so clean text does not dilute a toxic passage and scattered harmless words do not add up. Learning rates are
per-coordinate, and L1 regularization keeps most weights at exactly zero; only nonzero weights are broadcast.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from walletlens.functions.frames import aggregate
from walletlens.llm.batches import (
    SLICE_BYTES,
    apply_in_slices,
    sizes_to_offsets,
    iter_slices,
    span_indices,
    sanitize_text,
)
from walletlens.llm.learning import sample_labelled_documents, logistic, prior_log_odds
from walletlens.llm.passage_features import (
    MAX_TERM_FREQUENCY,
    HASH_BITS,
    PAIR,
    NUM_FEATURE_SLOTS,
    PassageFeatures,
    slot_mask,
    extract_text_features,
)
from walletlens.session import ship_package, spool

log = logging.getLogger(__name__)

# Training scales each feature by its toxic-to-clean log-count ratio (Wang and Manning, "Baselines and Bigrams", 2012),
# with additive smoothing to damp rare features. Word pairs are down-weighted because there are six per word.
_PRIOR_COUNT = 20
_BIGRAM_VALUE = 0.3

# Feature selection thresholds: the minimum log-count ratio, and the minimum z-score of the toxic document frequency.
_MIN_POLARITY = 0.1
_MIN_EVIDENCE = 2

_VECTOR_TYPE = "array<struct<coordinate: int, value: float>>"


@dataclass(frozen=True)
class FtrlSettings:
    """FTRL hyperparameters. The per-coordinate learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``."""

    alpha: float = 4.0
    beta: float = 1.0
    l1: float = 0.5
    l2: float = 0.01
    epochs: int = 8
    toxic_weight: float = 4.0


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model: the intercept, and the nonzero weights with their feature slots."""

    intercept: float
    slots: np.ndarray
    weights: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the maximum toxicity probability over all passages. Text with no words is scored by the intercept.

        Null text is treated as empty. Runs row by row without a shuffle, so duplicate rows and other columns do not
        affect the result, and empty input returns an empty result.
        """
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        return apply_in_slices(
            lambda texts: broadcast_model.value._score(texts),
            sanitize_text(text),
            "double",
        )

    def _score(self, texts: pa.Array) -> pa.Array:
        features = PassageFeatures.of(texts, self._has_weight)
        _, margins = features.strongest(
            self.weights[np.searchsorted(self.slots, features.slots)]
        )
        return pa.array(logistic(self.intercept + margins))

    @cached_property
    def _has_weight(self) -> np.ndarray:
        return slot_mask(self.slots)


class FtrlProximal:
    """An online learner that keeps two accumulators per coordinate and derives the weights from them on demand."""

    def __init__(
        self, coordinates: int, intercept: float, settings: FtrlSettings
    ) -> None:
        self.intercept = intercept
        self._settings = settings
        self._pulls = np.zeros(coordinates)
        self._gradient_norms = np.zeros(coordinates)
        self._squared_errors = 0.0

    def weights(self, coordinates: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return the current weights, which are zero wherever the FTRL accumulator ``z`` is within the L1 threshold."""
        settings = self._settings
        z = self._pulls[coordinates]
        denominator = (
            settings.beta + self._gradient_norms[coordinates]
        ) / settings.alpha + settings.l2
        return (z.clip(-settings.l1, settings.l1) - z) / denominator

    def learn(self, coordinates: np.ndarray, values: np.ndarray, label: int) -> None:
        """Run one update step on a sparse example. ``coordinates`` must not contain duplicates."""
        weights = self.weights(coordinates)
        norms = self._gradient_norms[coordinates]
        error = (logistic(self.intercept + weights @ values) - label) * (
            self._settings.toxic_weight if label else 1
        )
        gradients = error * values
        self._gradient_norms[coordinates] = new_norms = np.sqrt(norms**2 + gradients**2)
        self._pulls[coordinates] += (
            gradients - (new_norms - norms) / self._settings.alpha * weights
        )
        self._squared_errors += error**2
        self.intercept -= float(
            error / (self._settings.beta + self._squared_errors**0.5)
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    settings: FtrlSettings = FtrlSettings(),
) -> ToxicityModel:
    """Train a model on the full text of at most ``max_examples`` documents whose ``label`` is 1 (toxic) or 0.

    Feature extraction and counting are distributed. Training is sequential, so a single task receives one sparse vector
    per example: that of its most polar passage, whose size is bounded regardless of text length. If either class is
    missing, the model has no weights and every text gets the same score.
    """
    examples = spool(
        sample_labelled_documents(documents, labels, max_examples).withColumn(
            "text", sanitize_text("text")
        )
    )
    targets = examples.select("label").toArrow()["label"].to_numpy()
    if len(set(targets)) < 2:
        return ToxicityModel(
            prior_log_odds(targets), np.zeros(0, np.int64), np.zeros(0)
        )

    slots, polarities = _select_polar_features(examples, toxic_share=targets.mean())
    train = partial(_train_partition, coordinates=len(slots), settings=settings)
    vectors = _build_training_vectors(examples, slots, polarities).repartition(1)
    ((intercept, raw_weights),) = vectors.mapInArrow(
        train, "intercept double, weights array<double>"
    ).collect()
    weights = np.array(raw_weights) * polarities
    log.info("toxicity: %d of %d weights kept", np.count_nonzero(weights), len(weights))
    return ToxicityModel(intercept, slots[weights != 0], weights[weights != 0])


def _select_polar_features(
    examples: DataFrame, toxic_share: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted feature slots selected for training and the scale factor (polarity) of each."""
    toxic_counts = (
        _count_slots(examples.filter("label = 1"), slice(None))
        .filter("texts > 1")
        .toArrow()
        .sort_by("slot")
    )
    slots, toxic_doc_freq, toxic_term_freq = (
        column.to_numpy() for column in toxic_counts.columns
    )
    clean_counts = _count_slots(examples.filter("label = 0"), slots).toArrow()
    clean_doc_freq, clean_term_freq = clean_freqs = np.zeros((2, len(slots)))
    clean_freqs[:, np.searchsorted(slots, clean_counts["slot"].to_numpy())] = (
        clean_counts["texts"].to_numpy(),
        clean_counts["uses"].to_numpy(),
    )

    expected_doc_freq = toxic_share * (toxic_doc_freq + clean_doc_freq)
    z_scores = (toxic_doc_freq - expected_doc_freq) / np.sqrt(
        expected_doc_freq * (1 - toxic_share)
    )
    polarities = np.log(
        (toxic_term_freq / toxic_share + _PRIOR_COUNT)
        / (clean_term_freq / (1 - toxic_share) + _PRIOR_COUNT)
    )
    is_selected = (polarities >= _MIN_POLARITY) & (z_scores >= _MIN_EVIDENCE)
    polarities[slots >> HASH_BITS == PAIR] *= _BIGRAM_VALUE
    return slots[is_selected], polarities[is_selected]


def _count_slots(examples: DataFrame, slots: np.ndarray | slice) -> DataFrame:
    """Return the document frequency (``texts``) and summed feature value (``uses``) of each given slot that occurs.

    The result has at most ``NUM_FEATURE_SLOTS`` rows.
    """
    ship_package(examples.sparkSession)
    broadcast_slots = examples.sparkSession.sparkContext.broadcast(slots)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mask, (doc_freq, term_freq) = slot_mask(broadcast_slots.value), np.zeros(
            (2, NUM_FEATURE_SLOTS), np.int32
        )
        # Unlike scoring, counting holds most of a slice's features in memory at once, so use smaller slices.
        for text_slice in (
            text_slice
            for batch in batches
            for text_slice in iter_slices(batch["text"], SLICE_BYTES // 8)
        ):
            feature_slots, feature_counts = extract_text_features(text_slice, mask)
            np.add.at(doc_freq, feature_slots, np.int32(1))
            np.add.at(term_freq, feature_slots, feature_counts.astype(np.int32))
        seen_slots = np.flatnonzero(doc_freq).astype(np.int32)
        yield from pa.table(
            {
                "slot": seen_slots,
                "texts": doc_freq[seen_slots],
                "uses": term_freq[seen_slots],
            }
        ).to_batches(1 << 16)

    partial_counts = examples.select("text").mapInArrow(
        count_partition, "slot int, texts int, uses int"
    )
    return aggregate(
        partial_counts,
        ["slot"],
        texts="int(sum(texts))",
        uses=f"float(sum(uses) / {MAX_TERM_FREQUENCY})",
    )


def _build_training_vectors(
    examples: DataFrame, slots: np.ndarray, polarities: np.ndarray
) -> DataFrame:
    """Return ``doc_id``, ``label`` and the most polar passage's ``vector``, with slots mapped to contiguous indices."""
    broadcast_features = examples.sparkSession.sparkContext.broadcast(
        (slots, polarities)
    )
    vector = apply_in_slices(
        lambda texts: _select_most_polar_passages(texts, *broadcast_features.value),
        col("text"),
        _VECTOR_TYPE,
    )
    return examples.select("doc_id", "label", vector.alias("vector"))


def _select_most_polar_passages(
    texts: pa.Array, slots: np.ndarray, polarities: np.ndarray
) -> pa.Array:
    features = PassageFeatures.of(texts, slot_mask(slots))
    coordinates = np.searchsorted(slots, features.slots).astype(np.int32)
    top_passages, _ = features.strongest(polarities[coordinates] ** 2)
    starts, ends = np.searchsorted(features.passages, [top_passages, top_passages + 1])
    values = (features.values * polarities[coordinates]).astype(np.float32)
    entries = pa.StructArray.from_arrays([coordinates, values], ["coordinate", "value"])
    return pa.ListArray.from_arrays(
        sizes_to_offsets(ends - starts),
        entries.take(span_indices(starts, ends - starts)),
    )


def _train_partition(
    batches: Iterator[pa.RecordBatch], coordinates: int, settings: FtrlSettings
) -> Iterator[pa.RecordBatch]:
    examples = pa.concat_batches(list(batches)).sort_by("doc_id")
    targets = examples["label"].to_numpy()
    split_indices = np.cumsum(examples["vector"].value_lengths().to_numpy())[:-1]
    vectors = list(
        zip(
            *(
                np.split(field.to_numpy(), split_indices)
                for field in examples["vector"].flatten().flatten()
            )
        )
    )
    learner = FtrlProximal(coordinates, prior_log_odds(targets), settings)
    rng = np.random.default_rng(0)
    for _ in range(settings.epochs):
        for index in rng.permutation(len(targets)):
            learner.learn(*vectors[index], targets[index])
    weights = pa.array([learner.weights()], pa.list_(pa.float64()))
    yield pa.record_batch({"intercept": [learner.intercept], "weights": weights})
