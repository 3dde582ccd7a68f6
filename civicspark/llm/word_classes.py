"""Exchange clustering: reassign each word to the class that maximizes the likelihood of a class bigram model.

See Martin, Liermann and Ney, "Algorithms for bigram and trigram word clustering". In every count matrix, the last
two rows and columns are fixed classes: unassigned words and the text boundary.
"""

import numpy as np

N_FIXED = 2
_WORD_BATCH_SIZE = 2**15


def cluster_words(
    bigrams: np.ndarray, n_classes: int, max_sweeps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster the words of a square bigram count matrix, most frequent first, until convergence or ``max_sweeps``.

    Returns the class of each row and the class bigram counts.
    """
    n_words = len(bigrams) - N_FIXED
    size = n_classes + N_FIXED
    classes = np.concatenate(
        [np.arange(n_words) % n_classes, np.arange(n_classes, size)]
    )
    counts = np.bincount(
        (classes[:, None] * size + classes).ravel(), bigrams.ravel(), size**2
    ).reshape(size, size)

    def update_counts(
        class_id: int, left: np.ndarray, right: np.ndarray, self_count: float
    ) -> None:
        counts[:, class_id] += left
        counts[class_id] += right
        counts[class_id, class_id] += self_count

    for _ in range(max_sweeps):
        previous_classes = classes.copy()
        for word in range(n_words):
            left, right = np.bincount(classes, bigrams[:, word], size), np.bincount(
                classes, bigrams[word], size
            )
            self_count = bigrams[word, word]
            left[classes[word]] -= self_count
            right[classes[word]] -= self_count
            update_counts(classes[word], -left, -right, -self_count)
            classes[word] = _log_likelihood_gains(counts, left, right, self_count)[
                :n_classes
            ].argmax()
            update_counts(classes[word], left, right, self_count)
        if (classes == previous_classes).all():
            break
    return classes, counts


def _log_likelihood_gains(
    counts: np.ndarray, left: np.ndarray, right: np.ndarray, self_count: float
) -> np.ndarray:
    """Compute the log-likelihood gain of adding a word to each class, given its left and right context counts."""
    baseline = _x_log_x(counts)
    diagonal = counts.diagonal()
    totals = counts.sum(axis=1) + left
    context_gain = (_x_log_x(counts + right) - baseline).sum(axis=1) + (
        _x_log_x(counts.T + left) - baseline.T
    ).sum(axis=1)
    diagonal_correction = (
        _x_log_x(diagonal + left) + _x_log_x(diagonal + right) - baseline.diagonal()
    )
    unigram_delta = _x_log_x(totals + right.sum() + self_count) - _x_log_x(totals)
    return (
        context_gain
        + _x_log_x(diagonal + left + right + self_count)
        - diagonal_correction
        - 2 * unigram_delta
    )


def _x_log_x(values: np.ndarray) -> np.ndarray:
    return values * np.log(np.maximum(values, 1))


def assign_rare_word_classes(
    class_counts: np.ndarray,
    word_ids: np.ndarray,
    contexts: np.ndarray,
    counts: np.ndarray,
) -> np.ndarray:
    """Run one exchange step for many unassigned words, each too rare to change ``class_counts`` significantly.

    ``word_ids``, ``contexts`` and ``counts`` are parallel arrays of co-occurrence counts. A context is the preceding
    class, or the following class offset by the number of classes. A word is reassigned only if the log-likelihood gain
    exceeds the cost of encoding the new class.
    """
    n_classes = len(class_counts) - N_FIXED
    context_counts = np.vstack([class_counts, class_counts.T])[:, : n_classes + 1] + 0.5
    log_probs = np.log(context_counts / context_counts.sum(axis=0))
    costs = np.append(np.full(n_classes, np.log(n_classes + 1)), 0)

    classes = np.empty(word_ids.max() + 1, np.int64)
    for start in range(0, len(classes), _WORD_BATCH_SIZE):
        batch = classes[start : start + _WORD_BATCH_SIZE]
        in_batch = (word_ids >= start) & (word_ids < start + len(batch))
        flat_indices = (word_ids[in_batch] - start) * len(context_counts) + contexts[
            in_batch
        ]
        observed = np.bincount(
            flat_indices, counts[in_batch], len(batch) * len(context_counts)
        ).reshape(len(batch), -1)
        batch[:] = (observed @ log_probs - costs).round(6).argmax(axis=1)
    return classes
