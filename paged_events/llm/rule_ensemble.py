"""A sparse rule ensemble (Friedman and Popescu, 2008), fitted on a sample and applied as one Spark expression.

Shallow boosted trees generate candidate rules: the path to each node is a conjunction of threshold conditions. A lasso
logistic regression then weights the rules and shrinks most weights to zero, leaving an interpretable, auditable model.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

_THRESHOLDS_PER_FEATURE = 127
_MIN_LEAF_ROWS = 3
# Pseudo-observations, three positive and one negative, that match no rule. They keep the intercept finite for any labels.
_PRIOR_GOOD, _PRIOR_ROWS = 3, 4


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def holds(self, features):
        """Evaluate the condition. ``features`` maps names to NumPy arrays or Spark columns; the result has the same type."""
        return (
            features[self.feature] > self.threshold
            if self.above
            else features[self.feature] <= self.threshold
        )

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    intercept: float
    weights: dict[Rule, float]

    @classmethod
    def fit(
        cls,
        features: dict[str, np.ndarray],
        labels: np.ndarray,
        num_trees: int = 60,
        max_depth: int = 3,
        penalty: float = 0.15,
    ) -> RuleEnsemble:
        """Fit the model to 0/1 ``labels``. The L1 strength is ``penalty`` times the square root of the row count.

        Deterministic for the same rows in the same order. Empty input gives a model with no rules that predicts 0.75.
        """
        rules = (
            _deduplicate_rules(
                _boosted_rules(features, labels, num_trees, max_depth), features
            )
            if len(labels)
            else []
        )
        matches = np.column_stack(
            [np.ones(len(labels), bool), *(_matches(rule, features) for rule in rules)]
        )
        intercept, *weights = _fit_lasso_logistic(
            matches, labels, penalty * np.sqrt(len(labels))
        ).tolist()
        return cls(
            intercept,
            {
                rule: weight
                for rule, weight in zip(rules, weights, strict=True)
                if weight
            },
        )

    def probability(self, features: Column) -> Column:
        """Return the predicted probability of label 1, given a struct column of features."""
        terms = (
            when(_matches(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        )
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))

    def __str__(self) -> str:
        ranked_rules = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = (
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked_rules
        )
        return "\n".join([f"{self.intercept:+.3f}", *lines])


def _matches(rule: Rule, features):
    return reduce(operator.and_, (condition.holds(features) for condition in rule))


def _boosted_rules(
    features: dict[str, np.ndarray], labels: np.ndarray, num_trees: int, max_depth: int
) -> Iterator[Rule]:
    """Yield the decision paths of gradient-boosted trees. Each tree samples half the rows and features for diversity."""
    rng = np.random.default_rng(0)
    thresholds = {
        name: _candidate_thresholds(values) for name, values in features.items()
    }
    bins = {
        name: np.searchsorted(thresholds[name], values)
        for name, values in features.items()
    }
    margins = np.zeros(len(labels))
    for _ in range(num_trees):
        predicted = _sigmoid(margins)
        residuals = labels - predicted
        hessians = predicted * (1 - predicted)
        is_sampled, names = (
            rng.random(len(labels)) < 0.5,
            rng.permutation(list(features))[: len(features) // 2 + 1].tolist(),
        )
        nodes: list[tuple[Rule, np.ndarray]] = [((), np.arange(len(labels)))]
        while nodes:
            path, rows = nodes.pop()
            sample = rows[is_sampled[rows]]
            split = len(path) < max_depth and _best_split(
                {name: bins[name][sample] for name in names}, residuals[sample]
            )
            if not split:
                margins[rows] += (
                    0.2 * residuals[sample].sum() / (hessians[sample].sum() + 1)
                )
                continue
            name, split_bin = split
            for above in (False, True):
                child = (
                    *path,
                    Condition(name, above, float(thresholds[name][split_bin])),
                )
                nodes.append((child, rows[(bins[name][rows] > split_bin) == above]))
                yield child


def _candidate_thresholds(values: np.ndarray) -> np.ndarray:
    """Return midpoints between adjacent sorted values, at evenly spaced quantiles and in the widest gaps."""
    sorted_values = np.sort(values)
    quantile_indices = (
        np.searchsorted(
            sorted_values,
            np.quantile(sorted_values, np.linspace(0, 1, _THRESHOLDS_PER_FEATURE)),
            "right",
        )
        - 1
    )
    indices = np.union1d(
        quantile_indices,
        np.argsort(np.diff(sorted_values), kind="stable")[
            -_THRESHOLDS_PER_FEATURE // 4 :
        ],
    )
    return (sorted_values[indices] + sorted_values.take(indices + 1, mode="clip")) / 2


def _best_split(
    bins: dict[str, np.ndarray], residuals: np.ndarray
) -> tuple[str, int] | None:
    """Return the feature and last left-side bin of the split that most reduces residual variance, or None if none does."""
    best, best_gain = None, 1e-9
    for name, bin_ids in bins.items():
        num_left = np.bincount(bin_ids).cumsum()
        sums = np.bincount(bin_ids, residuals).cumsum()
        splits = np.flatnonzero(
            (num_left >= _MIN_LEAF_ROWS) & (len(bin_ids) - num_left >= _MIN_LEAF_ROWS)
        )
        if len(splits):
            gains = (sums[splits] - sums[-1] * num_left[splits] / len(bin_ids)) ** 2 / (
                num_left[splits] * (1 - num_left[splits] / len(bin_ids))
            )
            if gains.max() > best_gain:
                tied = splits[gains == gains.max()]
                best = (name, int(tied[len(tied) // 2]))
                best_gain = gains.max()
    return best


def _deduplicate_rules(
    rules: Iterator[Rule], features: dict[str, np.ndarray]
) -> Sequence[Rule]:
    """Deduplicate rules that match the same rows, keeping the shortest."""
    rules_by_mask: dict[bytes, Rule] = {}
    for rule in sorted(rules, key=len):
        rules_by_mask.setdefault(np.packbits(_matches(rule, features)).tobytes(), rule)
    return list(rules_by_mask.values())


def _fit_lasso_logistic(
    matches: np.ndarray, labels: np.ndarray, l1_strength: float
) -> np.ndarray:
    """Fit weights with damped Newton steps, each solved by coordinate descent. Column 0 is the unpenalized intercept."""
    _, first_rows, pattern_ids = np.unique(
        np.packbits(matches, axis=1), axis=0, return_index=True, return_inverse=True
    )
    design = np.vstack([matches[first_rows], np.arange(matches.shape[1]) == 0])
    counts = np.append(np.bincount(pattern_ids), _PRIOR_ROWS)
    positives = np.append(np.bincount(pattern_ids, labels), _PRIOR_GOOD)
    penalties = np.where(np.arange(design.shape[1]) == 0, 0.0, l1_strength)

    def margins(weights: np.ndarray) -> np.ndarray:
        return design[:, weights != 0] @ weights[weights != 0]

    def loss(weights: np.ndarray) -> float:
        return (
            counts @ np.logaddexp(0, margins(weights))
            - positives @ margins(weights)
            + penalties @ np.abs(weights)
        )

    weights = np.zeros(design.shape[1])
    for _ in range(50):
        predicted = _sigmoid(margins(weights))
        neg_gradient = np.einsum("r,rc->c", positives - counts * predicted, design)
        # Restrict each step to an active set: the rules with nonzero weights and the most promising candidates.
        active = np.union1d(
            np.flatnonzero(weights),
            [0, *np.argsort(penalties - np.abs(neg_gradient), kind="stable")[:40]],
        )
        hessian = (
            design[:, active].T
            * (counts * np.maximum(predicted * (1 - predicted), 1e-6))
            @ design[:, active]
        )
        step = np.zeros(len(weights))
        step[active] = (
            _coordinate_descent(
                hessian, neg_gradient[active], weights[active], penalties[active]
            )
            - weights[active]
        )
        trials = (weights + step / 2**halvings for halvings in range(8))
        next_weights = next(
            (trial for trial in trials if loss(trial) < loss(weights) - 1e-4), None
        )
        if next_weights is None:
            break
        weights = next_weights
    return weights


def _coordinate_descent(
    hessian: np.ndarray,
    neg_gradient: np.ndarray,
    weights: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    for _ in range(60):
        for i, curvature in enumerate(hessian.diagonal()):
            linear_term = neg_gradient[i] + curvature * weights[i]
            new_weight = (
                np.sign(linear_term)
                * max(abs(linear_term) - penalties[i], 0)
                / curvature
            )
            neg_gradient -= hessian[i] * (new_weight - weights[i])
            weights[i] = new_weight
    return weights


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
