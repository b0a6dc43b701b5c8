"""Sparse rule ensembles (Friedman and Popescu, 2008), fitted on a sample and applied as column expressions.

Gradient-boosted trees generate the candidate rules: every path from a root is a conjunction of conditions.
L1-regularized (lasso) logistic regression then selects a small subset.
"""

import functools
import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

_MAX_SPLIT_THRESHOLDS = 512
_MIN_SAMPLES_LEAF = 2
_LEARNING_RATE = 0.3


class Condition(NamedTuple):
    """A predicate on one feature: ``statistic > threshold`` if ``above`` is true, else ``statistic <= threshold``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, features: Column | dict[str, np.ndarray]) -> Column | np.ndarray:
        """Evaluate the condition on a struct column or a dict of arrays keyed by feature name."""
        return (operator.gt if self.above else operator.le)(
            features[self.statistic], self.threshold
        )

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _evaluate_rule(
    rule: Rule, features: Column | dict[str, np.ndarray]
) -> Column | np.ndarray:
    return functools.reduce(
        operator.and_, (condition.holds(features) for condition in rule)
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def _generate_candidate_rules(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    n_trees: int,
    depth: int,
    seed: int,
) -> list[Rule]:
    """Return the distinct root-to-node paths of gradient-boosted trees, each grown on a random half of the features."""
    quantiles = np.linspace(0, 1, _MAX_SPLIT_THRESHOLDS)
    bins = {
        name: np.searchsorted(np.quantile(values, quantiles), values)
        for name, values in features.items()
    }
    margins = np.zeros(len(labels))
    rng = np.random.default_rng(seed)

    def find_best_split(
        name: str, rows: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
    ) -> tuple[float, str, int]:
        left = np.cumsum(
            [
                np.bincount(bins[name][rows], weights, _MAX_SPLIT_THRESHOLDS)
                for weights in (residuals, hessians, None)
            ],
            axis=1,
        )
        right = left[:, -1:] - left
        scores = left[0] ** 2 / (left[1] + 1) + right[0] ** 2 / (right[1] + 1)
        gains = (scores - scores[-1]) * (
            np.minimum(left[2], right[2]) >= _MIN_SAMPLES_LEAF
        )
        return gains.max(), name, gains.argmax()

    def grow_tree(
        path: Rule, rows: np.ndarray, feature_names: Sequence[str]
    ) -> Iterator[Rule]:
        probs = _sigmoid(margins[rows])
        residuals = labels[rows] - probs
        hessians = probs * (1 - probs)
        gain, name, split_bin = max(
            find_best_split(name, rows, residuals, hessians) for name in feature_names
        )
        if len(path) == depth or gain <= 0:
            margins[rows] += _LEARNING_RATE * residuals.sum() / (hessians.sum() + 1)
            return
        values = features[name][rows]
        is_above = bins[name][rows] > split_bin
        threshold = float(values[~is_above].max() + values[is_above].min()) / 2
        for above in (False, True):
            child = (*path, Condition(name, above, threshold))
            yield tuple(sorted(child))
            yield from grow_tree(child, rows[is_above == above], feature_names)

    feature_subsets = (
        rng.permutation(list(features))[: (len(features) + 1) // 2].tolist()
        for _ in range(n_trees)
    )
    paths = dict.fromkeys(
        path
        for subset in feature_subsets
        for path in grow_tree((), np.arange(len(labels)), subset)
    )
    return sorted(paths, key=len)


def _fit_lasso_logistic(
    rule_matrix: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit a weight per column of the boolean ``rule_matrix`` by coordinate descent on reweighted least squares.

    The first column is the intercept and is not penalized. Rows that match the same rules are collapsed into one
    weighted row.
    """
    packed = np.ascontiguousarray(np.packbits(rule_matrix, axis=1))
    _, unique_idx, group_ids = np.unique(
        packed.view(f"S{packed.shape[1]}").ravel(),
        return_index=True,
        return_inverse=True,
    )
    design = rule_matrix[unique_idx].astype(float)
    row_weights = np.bincount(group_ids) / len(labels)
    positive_weights = np.bincount(group_ids, labels) / len(labels)
    weights = np.zeros(design.shape[1])
    for _ in range(15):
        probs = _sigmoid(design @ weights)
        neg_gradient = design.T @ (positive_weights - row_weights * probs)
        hessian = (
            design.T * row_weights * np.maximum(probs * (1 - probs), 1e-3)
        ) @ design
        for _ in range(20):
            for j in np.flatnonzero(
                (weights != 0) | (np.abs(neg_gradient) > penalty)
            ).tolist():
                rho = neg_gradient[j] + hessian[j, j] * weights[j]
                new_weight = (
                    np.sign(rho)
                    * max(abs(rho) - (penalty if j else 0), 0)
                    / hessian[j, j]
                )
                neg_gradient -= hessian[j] * (new_weight - weights[j])
                weights[j] = new_weight
    return weights


@dataclass(frozen=True)
class RuleEnsemble:
    """A binary classifier whose log-odds of label 1 are the ``intercept`` plus the ``weights`` of matching rules."""

    intercept: float
    weights: dict[Rule, float]

    @classmethod
    def fit(
        cls,
        features: dict[str, np.ndarray],
        labels: np.ndarray,
        n_trees: int = 30,
        depth: int = 3,
        penalty: float = 1e-3,
        seed: int = 0,
    ) -> Self:
        """Fit an ensemble to ``features`` and 0/1 ``labels``. With no training rows, every score is 0.5."""
        if not len(labels):
            return cls(0.0, {})
        rules = _generate_candidate_rules(features, labels, n_trees, depth, seed)
        rule_matrix = np.column_stack(
            [
                np.ones(len(labels), bool),
                *(_evaluate_rule(rule, features) for rule in rules),
            ]
        )
        intercept, *weights = _fit_lasso_logistic(rule_matrix, labels, penalty).tolist()
        return cls(
            intercept,
            {
                rule: weight
                for rule, weight in zip(rules, weights, strict=True)
                if abs(weight) > 1e-6
            },
        )

    def score(self, features: Column) -> Column:
        """Return the probability of label 1 as an expression over the ``features`` struct column."""
        terms = [
            when(_evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda entry: -abs(entry[1]))
        rule_lines = [
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        ]
        return "\n".join([f"{self.intercept:+.3f}", *rule_lines])
