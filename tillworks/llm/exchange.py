"""Exchange clustering (Kneser and Ney, 1993): find word classes that maximise class bigram likelihood."""

import numpy as np


def exchange_classes(
    bigrams: np.ndarray, n_classes: int, max_iterations: int
) -> np.ndarray:
    """Assign each unit to a class, given counts of how often each unit (row) is followed by each unit (column).

    Classes are initialised round-robin in frequency order. Each iteration moves every unit to the class with the
    highest likelihood gain, so the likelihood never decreases; ties keep the current class. Class 0 is reserved for
    unit 0, the text boundary.
    """
    frequency = bigrams.sum(axis=0)
    movable = [unit for unit in np.argsort(-frequency, kind="stable") if unit]
    assignments = np.zeros(len(bigrams), np.intp)
    assignments[movable] = 1 + np.arange(len(movable)) % (n_classes - 1)
    class_bigrams = count_class_bigrams(bigrams, assignments, n_classes)
    class_counts = np.bincount(assignments, frequency, n_classes)
    transposed = np.ascontiguousarray(bigrams.T)

    def update_counts(
        unit: int, next_counts: np.ndarray, prev_counts: np.ndarray, sign: int
    ) -> None:
        class_id = assignments[unit]
        class_bigrams[class_id] += sign * next_counts
        class_bigrams[:, class_id] += sign * prev_counts
        class_bigrams[class_id, class_id] += sign * bigrams[unit, unit]
        class_counts[class_id] += sign * frequency[unit]

    for _ in range(max_iterations):
        old_assignments = assignments.copy()
        for unit in movable:
            next_counts, prev_counts = (
                np.bincount(assignments, counts[unit], n_classes)
                for counts in (bigrams, transposed)
            )
            next_counts[assignments[unit]] -= bigrams[unit, unit]
            prev_counts[assignments[unit]] -= bigrams[unit, unit]
            update_counts(unit, next_counts, prev_counts, -1)
            gains = _pair_gains(
                class_bigrams, next_counts, prev_counts, bigrams[unit, unit]
            ) - 2 * _xlogx_delta(class_counts, frequency[unit])
            best_class = 1 + gains[1:].argmax()
            if gains[best_class] > gains[assignments[unit]] + 1e-9 * frequency[unit]:
                assignments[unit] = best_class
            update_counts(unit, next_counts, prev_counts, 1)
        if (assignments == old_assignments).all():
            break
    return assignments


def count_class_bigrams(
    bigrams: np.ndarray, assignments: np.ndarray, n_classes: int
) -> np.ndarray:
    """Aggregate unit bigram counts into class bigram counts."""
    one_hot = np.eye(n_classes)[assignments]
    return one_hot.T @ bigrams @ one_hot


def neighbour_gains(class_bigrams: np.ndarray) -> np.ndarray:
    """Return the per-neighbour likelihood gain of assigning a rare word to each class (column).

    Rows cover the preceding classes, then the following classes. This is the gradient of the likelihood that
    ``exchange_classes`` maximises, with a prior for unseen bigrams.
    """
    class_counts = class_bigrams.sum(axis=0) + 1
    prior = np.tile(class_counts / class_counts.sum(), 2)[:, None]
    return np.log((np.vstack([class_bigrams, class_bigrams.T]) + prior) / class_counts)


def _pair_gains(
    class_bigrams: np.ndarray,
    next_counts: np.ndarray,
    prev_counts: np.ndarray,
    self_loops: float,
) -> np.ndarray:
    """Return, per class, the increase in sum(n log n) over ``class_bigrams`` from adding a unit with these counts."""
    deltas = _xlogx_delta(class_bigrams, next_counts) + _xlogx_delta(
        class_bigrams.T, prev_counts
    )
    return (
        deltas.sum(axis=1)
        - deltas.diagonal()
        + _xlogx_delta(class_bigrams.diagonal(), next_counts + prev_counts + self_loops)
    )


def _xlogx_delta(counts: np.ndarray, increment: np.ndarray | float) -> np.ndarray:
    new_counts = counts + increment
    return new_counts * np.log(np.maximum(new_counts, 1)) - counts * np.log(
        np.maximum(counts, 1)
    )
