"""Word clustering for the model of Brown et al. (1992), using the exchange algorithm (Kneser and Ney, 1993)."""

import numpy as np


def run_exchange_clustering(
    bigrams: np.ndarray, classes: np.ndarray, n_classes: int, fixed: int, sweeps: int
) -> np.ndarray:
    """Greedily reassign each word to the class that maximises the likelihood of the bigram counts.

    The first ``fixed`` words are pinned to the first ``fixed`` classes, which remain singletons. Stops
    after ``sweeps`` passes over the words, or earlier if no move improves the likelihood.
    """
    classes = classes.copy()
    bigrams_t = bigrams.T.copy()
    class_bigrams = count_class_bigrams(bigrams, classes, n_classes)
    for _ in range(sweeps):
        prev_classes = classes.copy()
        for word in range(fixed, len(classes)):
            current_class = classes[word]
            self_count = float(bigrams[word, word])
            following = np.bincount(classes, bigrams[word], n_classes)
            preceding = np.bincount(classes, bigrams_t[word], n_classes)
            following[current_class] -= self_count
            preceding[current_class] -= self_count
            _add_word_to_class(
                class_bigrams, current_class, -following, -preceding, -self_count
            )
            gains = _log_likelihood_gains(
                class_bigrams, following, preceding, self_count
            )
            best_class = fixed + np.argmax(gains[fixed:])
            classes[word] = (
                best_class
                if gains[best_class] > gains[current_class] + 1e-6
                else current_class
            )
            _add_word_to_class(
                class_bigrams, classes[word], following, preceding, self_count
            )
        if np.array_equal(prev_classes, classes):
            break
    return classes


def count_class_bigrams(
    bigrams: np.ndarray, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    """Aggregate word bigram counts into class bigram counts."""
    membership = np.eye(n_classes)[classes]
    return membership.T @ bigrams @ membership


def log_likelihood(class_bigrams: np.ndarray) -> float:
    """Compute the class-dependent term of the training log likelihood from class bigram counts."""
    nonzero = class_bigrams > 0
    marginal_products = np.outer(
        class_bigrams.sum(axis=1, dtype=float), class_bigrams.sum(axis=0)
    )
    return float(
        class_bigrams[nonzero]
        @ np.log(class_bigrams[nonzero] / marginal_products[nonzero])
    )


def context_gains(class_bigrams: np.ndarray) -> np.ndarray:
    """Return the first-order gain, per neighbouring word, of moving a low-frequency word into each class.

    The result has one row per class of the preceding word, then one row per class of the following word.
    """
    smoothed = class_bigrams + 0.5
    return np.log(
        np.vstack((smoothed / smoothed.sum(axis=0), smoothed.T / smoothed.sum(axis=1)))
    )


def _add_word_to_class(
    class_bigrams: np.ndarray,
    class_id: int,
    following: np.ndarray,
    preceding: np.ndarray,
    self_count: float,
) -> None:
    class_bigrams[class_id] += following
    class_bigrams[:, class_id] += preceding
    class_bigrams[class_id, class_id] += self_count


def _log_likelihood_gains(
    class_bigrams: np.ndarray,
    following: np.ndarray,
    preceding: np.ndarray,
    self_count: float,
) -> np.ndarray:
    """Return the log likelihood gain of adding a currently unassigned word to each class."""
    within_class = class_bigrams.diagonal()
    return (
        _n_log_n_delta(class_bigrams, following).sum(axis=1)
        + _n_log_n_delta(class_bigrams.T, preceding).sum(axis=1)
        + _n_log_n_delta(within_class, following + preceding + self_count)
        - _n_log_n_delta(within_class, following)
        - _n_log_n_delta(within_class, preceding)
        - _n_log_n_delta(class_bigrams.sum(axis=1), following.sum() + self_count)
        - _n_log_n_delta(class_bigrams.sum(axis=0), preceding.sum() + self_count)
    )


def _n_log_n_delta(counts: np.ndarray, increment: np.ndarray | float) -> np.ndarray:
    """Return the change in ``n log n`` when ``increment`` is added to ``counts``."""
    new_counts = counts + increment
    return new_counts * np.log(np.maximum(new_counts, 1)) - counts * np.log(
        np.maximum(counts, 1)
    )
