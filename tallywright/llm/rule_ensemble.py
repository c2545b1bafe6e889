"""Sparse rule ensembles for binary classification (Friedman and Popescu, 2008).

Gradient-boosted trees generate candidate rules: each path from a root is a conjunction of threshold conditions.
L1-regularized logistic regression then selects a sparse subset. The model is interpretable and runs in Spark as a
single column expression.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

_LEARNING_RATE = 0.1


class Condition(NamedTuple):
    """A threshold predicate: ``feature > threshold`` if ``above``, otherwise ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def of(self, features: dict[str, np.ndarray] | Column) -> np.ndarray | Column:
        """Evaluate the condition on a dict of feature arrays or on a struct column."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A binary classifier whose log-odds of label 1 are ``intercept`` plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, features: Column) -> Column:
        """Return the probability of label 1 as a native Spark expression over a struct of features."""
        terms = (
            when(_evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        )
        return 1 / (1 + exp(-reduce(operator.add, terms, lit(self.intercept))))

    def __str__(self) -> str:
        sorted_weights = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        rules = [
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in sorted_weights
        ]
        return "\n".join([f"{self.intercept:+.3f}", *rules])


def fit_rule_ensemble(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    *,
    n_trees: int = 80,
    depth: int = 3,
    penalty: float = 1e-3,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit rules of up to ``depth`` conditions to 0/1 labels. A higher L1 ``penalty`` selects fewer rules.

    If either class is missing, the model has no rules and predicts the smoothed prior probability of label 1.
    """
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    margins = (
        _extract_tree_paths(features, labels, prior, n_trees, depth, seed)
        if 0 < labels.sum() < len(labels)
        else {}
    )
    # Deduplicate rules that split the samples identically. Short rules with wide margins are most likely to generalize.
    unique_rules: dict[bytes, tuple[Rule, np.ndarray]] = {}
    for rule in sorted(margins, key=lambda rule: (len(rule), -margins[rule])):
        mask = _evaluate_rule(rule, features)
        unique_rules.setdefault(np.packbits(mask ^ mask[0]).tobytes(), (rule, mask))
    if not unique_rules:
        return RuleEnsemble(prior, {})
    rules, columns = zip(*unique_rules.values())
    intercept, *weights = _fit_lasso_logistic(columns, labels, penalty).tolist()
    return RuleEnsemble(
        intercept, {rule: weight for rule, weight in zip(rules, weights) if weight}
    )


def _evaluate_rule(
    rule: Rule, features: dict[str, np.ndarray] | Column
) -> np.ndarray | Column:
    return reduce(operator.and_, (condition.of(features) for condition in rule))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _extract_tree_paths(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    prior: float,
    n_trees: int,
    depth: int,
    seed: int,
) -> dict[Rule, float]:
    """Fit gradient-boosted trees and return the path to each node with its minimum split margin.

    Each tree samples between half and all of the features.
    """
    rng = np.random.default_rng(seed)
    sort_indices = {
        name: np.argsort(values, kind="stable") for name, values in features.items()
    }
    log_odds = np.full(len(labels), prior)
    path_margins = {}
    for _ in range(n_trees):
        probs = _sigmoid(log_odds)
        residuals = labels - probs
        hessians = probs * (1 - probs)
        n_sampled = rng.integers((len(features) + 1) // 2, len(features), endpoint=True)
        sampled_features = rng.choice(list(features), n_sampled, replace=False).tolist()
        nodes: list[tuple[Rule, np.ndarray]] = [((), np.ones(len(labels), bool))]
        while nodes:
            path, node_mask = nodes.pop()
            splits = []
            for name in sampled_features if len(path) < depth else ():
                indices = sort_indices[name][node_mask[sort_indices[name]]]
                splits.append(
                    (
                        *_find_best_split(
                            features[name][indices],
                            residuals[indices],
                            hessians[indices],
                        ),
                        name,
                    )
                )
            gain, margin, threshold, name = max(splits, default=(0.0, 0.0, 0.0, ""))
            if gain <= 0:
                log_odds[node_mask] += (
                    _LEARNING_RATE
                    * residuals[node_mask].sum()
                    / (hessians[node_mask].sum() + 1)
                )
                continue
            for condition in (
                Condition(name, above, threshold) for above in (True, False)
            ):
                path_margins[(*path, condition)] = min(
                    margin, path_margins.get(path, 1.0)
                )
                nodes.append(((*path, condition), node_mask & condition.of(features)))
    return path_margins


def _find_best_split(
    values: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
) -> tuple[float, float, float]:
    """Return the gain, margin and threshold of the best split of ``values``, which must be sorted ascending.

    The margin is the gap at the split as a fraction of the value range, and the threshold is that gap's midpoint.
    """
    splits = np.flatnonzero(np.diff(values))
    if not len(splits):
        return 0.0, 0.0, 0.0
    cum_res = np.cumsum(residuals)
    cum_hess = np.cumsum(hessians)
    gains = cum_res[splits] ** 2 / (cum_hess[splits] + 1) + (
        cum_res[-1] - cum_res[splits]
    ) ** 2 / (cum_hess[-1] - cum_hess[splits] + 1)
    lower, upper = values[splits[gains.argmax()] :][:2].tolist()
    gain = round(float(gains.max() - cum_res[-1] ** 2 / (cum_hess[-1] + 1)), 9)
    return gain, (upper - lower) / float(values[-1] - values[0]), (lower + upper) / 2


def _fit_lasso_logistic(
    columns: Sequence[np.ndarray], labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit an intercept and weights for boolean columns using coordinate descent on quadratic approximations."""
    design = np.column_stack([np.ones(len(labels), bool), *columns])
    # Collapse samples that match exactly the same rules into one weighted row.
    _, unique_idx, inverse = np.unique(
        np.packbits(design, axis=1), axis=0, return_index=True, return_inverse=True
    )
    design, row_weights, pos_weights = design[unique_idx].astype(float), *(
        np.bincount(inverse, w) / len(labels) for w in (None, labels)
    )
    penalties = np.append(0, np.full(len(columns), penalty))

    def compute_loss(weights: np.ndarray) -> float:
        log_odds = design @ weights
        return (
            row_weights @ np.logaddexp(0, log_odds)
            - pos_weights @ log_odds
            + penalties @ np.abs(weights)
        )

    weights = np.zeros(design.shape[1])
    for _ in range(40):
        probs = _sigmoid(design @ weights)
        hessian = design.T @ (
            design * (row_weights * np.maximum(probs * (1 - probs), 1e-5))[:, None]
        )
        neg_gradient, candidate = (
            design.T @ (pos_weights - row_weights * probs),
            weights.copy(),
        )
        for _ in range(30):
            for j in np.flatnonzero(
                (candidate != 0) | (np.abs(neg_gradient) > penalties)
            ):
                rho = neg_gradient[j] + hessian[j, j] * candidate[j]
                updated = np.sign(rho) * max(abs(rho) - penalties[j], 0) / hessian[j, j]
                neg_gradient -= hessian[j] * (updated - candidate[j])
                candidate[j] = updated
        best = min(
            (
                weights + (candidate - weights) * step
                for step in (1, 1 / 2, 1 / 8, 1 / 64)
            ),
            key=compute_loss,
        )
        if compute_loss(best) > compute_loss(weights) - 1e-8:
            break
        weights = best
    return weights
