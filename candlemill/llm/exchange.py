"""Cluster words by their bigram counts using the exchange algorithm.

Follows Kneser and Ney, "Improved Clustering Techniques for Class-Based Statistical Language
Modelling" (1993). Up to a constant, the log-likelihood of a class bigram model is
sum(N(c, d) log N(c, d)) - 2 sum(N(c) log N(c)). Each word in turn is reassigned to the class that
maximises this objective.
"""

import numpy as np


def exchange_classes(
    bigrams: np.ndarray, n_classes: int, n_fixed: int, max_iterations: int = 20
) -> np.ndarray:
    """Assign each word a class, given a square bigram count matrix with equal row and column sums.

    The first `n_fixed` words are pinned to the first `n_fixed` classes as singletons. A word is
    reassigned only if the gain exceeds a numerical tolerance, with ties broken by lowest class id.
    Stops when no word is reassigned, or after `max_iterations`.
    """
    word_ids = np.arange(len(bigrams))
    classes = np.where(
        word_ids < n_fixed,
        word_ids,
        n_fixed + (word_ids - n_fixed) % (n_classes - n_fixed),
    )
    counts = class_bigrams(bigrams, classes, n_classes)
    for _ in range(max_iterations):
        n_reassigned = 0
        for word_id in word_ids[n_fixed:]:
            old_class = classes[word_id]
            self_loops = bigrams[word_id, word_id]
            next_counts = np.bincount(classes, bigrams[word_id], n_classes)
            prev_counts = np.bincount(classes, bigrams[:, word_id], n_classes)
            next_counts[old_class] -= self_loops
            prev_counts[old_class] -= self_loops
            _add_word(counts, old_class, -prev_counts, -next_counts, -self_loops)
            gains = _insertion_gains(counts, prev_counts, next_counts, self_loops)
            if gains[n_fixed:].max() > gains[old_class] + 1e-9 * (
                1 + abs(gains[old_class])
            ):
                classes[word_id] = n_fixed + gains[n_fixed:].argmax()
            _add_word(counts, classes[word_id], prev_counts, next_counts, self_loops)
            n_reassigned += classes[word_id] != old_class
        if not n_reassigned:
            break
    return classes


def class_bigrams(
    bigrams: np.ndarray, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    membership = np.eye(n_classes)[classes]
    return membership.T @ bigrams @ membership


def log_likelihood(counts: np.ndarray) -> float:
    """Compute the exchange algorithm's objective from a matrix of class bigram counts."""
    return _x_log_x(counts).sum() - 2 * _x_log_x(counts.sum(axis=1)).sum()


def context_gains(counts: np.ndarray) -> np.ndarray:
    """Return the gain per neighbouring word of assigning a rare word to each class (column).

    Rows index the previous word's class, followed by the next word's class. The gain is the
    derivative of the objective, which is exact for words much rarer than their class.
    """
    smoothed = counts + 0.5
    class_totals = smoothed.sum(axis=1)
    return np.log(np.vstack([smoothed / class_totals, smoothed.T / class_totals]))


def _add_word(
    counts: np.ndarray,
    class_id: int,
    prev_counts: np.ndarray,
    next_counts: np.ndarray,
    self_loops: float,
):
    counts[:, class_id] += prev_counts
    counts[class_id] += next_counts
    counts[class_id, class_id] += self_loops


def _insertion_gains(
    counts: np.ndarray,
    prev_counts: np.ndarray,
    next_counts: np.ndarray,
    self_loops: float,
) -> np.ndarray:
    """Return the objective gain from adding an unassigned word to each class."""
    baseline = _x_log_x(counts)
    totals = counts.sum(axis=1) + prev_counts
    diagonal = counts.diagonal()
    row_gains = _x_log_x(counts + next_counts) - baseline
    column_gains = _x_log_x(counts.T + prev_counts) - baseline.T
    off_diagonal_gains = (row_gains + column_gains).sum(axis=1) - (
        row_gains + column_gains
    ).diagonal()
    diagonal_gains = _x_log_x(
        diagonal + prev_counts + next_counts + self_loops
    ) - _x_log_x(diagonal)
    return (
        off_diagonal_gains
        + diagonal_gains
        - 2 * (_x_log_x(totals + next_counts.sum() + self_loops) - _x_log_x(totals))
    )


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
