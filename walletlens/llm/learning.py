"""Shared classifier utilities: training set sampling, the logistic function and decision trees."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, xxhash64

from walletlens.functions.frames import aggregate, top_n_per_group


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``doc_id``, ``label`` and ``text`` for a deterministic sample of at most ``max_examples`` documents.

    ``labels`` must have ``doc_id`` and ``label`` columns. Labels other than 0 and 1, including null, are ignored.
    Documents and labels are deduplicated by ``doc_id``, and conflicting labels resolve to 1.
    """
    deduped_labels = aggregate(
        labels.filter("label IN (0, 1)"), ["doc_id"], label="int(max(label))"
    )
    matched_labels = deduped_labels.join(
        documents.select("doc_id").distinct(), "doc_id", "semi"
    )
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    return top_n_per_group(
        documents.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id"),
        ["doc_id"],
        "text",
    )


def logistic(margins: np.ndarray | float) -> np.ndarray | float:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def prior_log_odds(labels: np.ndarray) -> float:
    """Return the prior log-odds of label 1, smoothed to stay finite for single-class or empty input."""
    return float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))


@dataclass(frozen=True, order=True)
class Condition:
    """A split predicate on one feature column: ``> threshold`` if ``above`` is true, otherwise ``<= threshold``."""

    column: int
    above: bool
    threshold: float

    def holds(self, features: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the rows that satisfy the condition."""
        return (features[:, self.column] > self.threshold) == self.above


@dataclass(frozen=True)
class Tree:
    """A decision tree node with the mean target of its training rows and two branches, or none for a leaf."""

    value: float
    branches: tuple[tuple[Condition, "Tree"], ...] = ()

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row."""
        predictions = np.full(len(features), self.value)
        for condition, subtree in self.branches:
            mask = condition.holds(features)
            predictions[mask] = subtree.predict(features[mask])
        return predictions

    def paths(self) -> Iterator[tuple[Condition, ...]]:
        """Yield the conditions on the path to each descendant node."""
        for condition, subtree in self.branches:
            yield (condition,)
            yield from ((condition, *path) for path in subtree.paths())


def fit_tree(
    features: np.ndarray,
    targets: np.ndarray,
    columns_by_level: Sequence[Sequence[int]],
    depth: int,
    min_leaf: int = 1,
) -> Tree:
    """Fit a least-squares regression tree. For 0/1 targets this is equivalent to the Gini criterion.

    ``columns_by_level`` lists the columns that each level may split on, and its last entry applies to all deeper
    levels. If no column at a node's level gives a positive gain, the node falls back to the next level's columns.
    """
    mean = float(targets.mean()) if len(targets) else 0.0
    if depth == 0 or len(targets) < 2 * min_leaf:
        return Tree(mean)

    def fit_branch(condition: Condition) -> tuple[Condition, Tree]:
        mask = condition.holds(features)
        return condition, fit_tree(
            features[mask],
            targets[mask],
            columns_by_level[1:] or columns_by_level,
            depth - 1,
            min_leaf,
        )

    for columns in columns_by_level:
        splits = [
            (
                *_find_best_split(features[:, column], targets - mean, min_leaf),
                int(column),
            )
            for column in columns
        ]
        gain, threshold, column = max(splits, key=itemgetter(0))
        if gain > 0:
            return Tree(
                mean,
                tuple(
                    fit_branch(Condition(column, above, threshold))
                    for above in (False, True)
                ),
            )
    return Tree(mean)


def _find_best_split(
    values: np.ndarray, residuals: np.ndarray, min_leaf: int
) -> tuple[float, float]:
    """Return the gain and threshold of the split that reduces squared error the most."""
    order = np.argsort(values, kind="stable")
    values, left_counts = values[order], np.arange(1, len(values))
    right_counts = len(values) - left_counts
    gains = np.cumsum(residuals[order])[:-1] ** 2 * (1 / left_counts + 1 / right_counts)
    gains[
        (values[1:] == values[:-1]) | (np.minimum(left_counts, right_counts) < min_leaf)
    ] = 0
    best = gains.argmax()
    return round(float(gains[best]), 10), float(values[best] + values[best + 1]) / 2
