"""Score text quality with a sparse rule ensemble (Friedman and Popescu, "Predictive Learning via Rule Ensembles", 2008).

Shallow boosted trees are fitted to the statistics of labelled texts. The path to each node is a candidate rule, and a
lasso logistic regression selects and weights a few. The model is interpretable and runs as a single column expression.
"""

import logging
import operator
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, lit, when

from walletlens.llm.learning import (
    Condition,
    fit_tree,
    sample_labelled_documents,
    logistic,
    prior_log_odds,
)
from walletlens.llm.text_statistics import STATISTICS, text_statistics

log = logging.getLogger(__name__)

type Rule = tuple[Condition, ...]

_LEARNING_RATE = 0.1
_NEWTON_STEPS = 25
_COORDINATE_DESCENT_SWEEPS = 20


@dataclass(frozen=True)
class RuleEnsemble:
    """A model whose log-odds that a text is good are the intercept plus the weights of the rules the text matches."""

    intercept: float
    weights: dict[Rule, float]

    def score(self, text: Column | str) -> Column:
        """Return the probability that the whole text is good quality. Null is scored as an empty string.

        Rows are scored independently without a shuffle, so duplicate rows and other columns do not affect the result.
        """
        return self.score_statistics(text_statistics(text))

    def score_statistics(self, statistics: Column) -> Column:
        """Compute the same probability as ``score`` from a ``text_statistics`` struct, as a native Spark expression."""
        terms = [
            when(_compile(rule, statistics), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + exp(-_balanced_sum([lit(self.intercept), *terms])))

    def __str__(self) -> str:
        sorted_rules = sorted(self.weights, key=lambda rule: -abs(self.weights[rule]))
        lines = [
            f"{self.weights[rule]:+.3f} if {' and '.join(map(_format_condition, rule))}"
            for rule in sorted_rules
        ]
        return "\n".join([f"{self.intercept:+.3f} always", *lines])


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    trees: int = 40,
    depth: int = 3,
    penalty: float = 3e-4,
) -> RuleEnsemble:
    """Fit a rule ensemble on at most ``max_examples`` documents whose ``label`` is 1 (good) or 0 (junk).

    A higher lasso ``penalty`` selects fewer rules. Unless both classes are present, the model has no rules and gives
    every text the same score.
    """
    sample = sample_labelled_documents(documents, labels, max_examples).withColumn(
        "statistics", text_statistics("text")
    )
    examples = (
        sample.select("doc_id", "label", "statistics.*").toArrow().sort_by("doc_id")
    )
    features = np.column_stack([examples[name].to_numpy() for name in STATISTICS])
    targets = examples["label"].to_numpy().astype(np.float64)

    rules = _generate_candidate_rules(features, targets, trees, depth)
    if not rules:
        return RuleEnsemble(prior_log_odds(targets), {})
    intercept, weights = fit_lasso_logistic(
        np.column_stack(list(rules.values())), targets, penalty
    )
    ensemble = RuleEnsemble(
        intercept,
        {rule: float(weight) for rule, weight in zip(rules, weights) if weight},
    )
    log.info("quality rules from %d examples:\n%s", len(targets), ensemble)
    return ensemble


def fit_lasso_logistic(
    indicators: np.ndarray, targets: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Fit an L1-regularised logistic regression on binary features and return the intercept and weights.

    Minimises ``mean log loss + penalty * sum(abs(weights))``. Each Newton step runs coordinate descent on a quadratic
    approximation of the loss.
    """
    unique_rows, inverse, counts = np.unique(
        np.packbits(indicators, axis=1), axis=0, return_inverse=True, return_counts=True
    )
    means = indicators.mean(axis=0)
    design = np.column_stack(
        [
            np.ones(len(unique_rows)),
            np.unpackbits(unique_rows, axis=1, count=len(means)) - means,
        ]
    )
    row_fractions = counts / len(targets)
    positive_fractions = np.bincount(inverse, targets) / len(targets)
    penalties = np.append(0, np.full(len(means), penalty))

    weights = np.append(prior_log_odds(targets), np.zeros(len(means)))
    for _ in range(_NEWTON_STEPS):
        predicted = logistic(design @ weights)
        gradient = design.T @ (predicted * row_fractions - positive_fractions)
        active = np.flatnonzero((weights != 0) | (np.abs(gradient) > penalties))
        # Clip the curvature from below to limit the step size where the model is already confident.
        scaled = design[:, active]
        scaled *= np.sqrt(
            np.maximum(predicted * (1 - predicted), 0.01) * row_fractions
        )[:, None]
        weights[active] = _coordinate_descent(
            weights[active], gradient[active], scaled.T @ scaled, penalties[active]
        )
    return float(weights[0] - weights[1:] @ means), weights[1:]


def _coordinate_descent(
    weights: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    for _ in range(_COORDINATE_DESCENT_SWEEPS):
        for column, penalty in enumerate(penalties):
            rho = weights[column] * hessian[column, column] - gradient[column]
            new_weight = (rho - min(max(rho, -penalty), penalty)) / hessian[
                column, column
            ]
            if new_weight != weights[column]:
                gradient += (new_weight - weights[column]) * hessian[column]
                weights[column] = new_weight
    return weights


def _generate_candidate_rules(
    features: np.ndarray, targets: np.ndarray, trees: int, depth: int
) -> dict[Rule, np.ndarray]:
    """Fit boosted trees and map each decision path to a mask of the rows that satisfy it.

    Each tree is fitted on a random half of the rows and features.
    """
    rng = np.random.default_rng(0)
    residuals, rules = targets.copy(), {}
    for _ in range(trees):
        row_mask = rng.random(len(targets)) < 0.5
        columns = rng.permutation(len(STATISTICS))[: len(STATISTICS) // 2]
        tree = fit_tree(
            features[row_mask],
            residuals[row_mask],
            [columns],
            depth,
            min_leaf=1 + len(targets) // 1000,
        )
        residuals -= _LEARNING_RATE * tree.predict(features)
        for path in tree.paths():
            rules[tuple(sorted(path))] = np.logical_and.reduce(
                [condition.holds(features) for condition in path]
            )
    return dict(sorted(rules.items(), key=lambda entry: len(entry[0])))


def _compile(rule: Rule, statistics: Column) -> Column:
    def to_predicate(condition: Condition) -> Column:
        value = statistics[STATISTICS[condition.column]]
        return (
            value > condition.threshold
            if condition.above
            else value <= condition.threshold
        )

    return reduce(operator.and_, map(to_predicate, rule))


def _format_condition(condition: Condition) -> str:
    return f"{STATISTICS[condition.column]} {'>' if condition.above else '<='} {condition.threshold:.4g}"


def _balanced_sum(terms: list[Column]) -> Column:
    """Sum the terms pairwise, so the expression tree stays shallow even with many terms."""
    middle = len(terms) // 2
    return (
        _balanced_sum(terms[:middle]) + _balanced_sum(terms[middle:])
        if middle
        else terms[0]
    )
