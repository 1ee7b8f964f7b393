"""Input and output layers of the language model: a class-factored softmax over subword ids.

A full softmax would cost about 100 times as much as attention, so token ids are grouped into
classes, following Goodman, "Classes for Fast Maximum Entropy Training" (2001). The attention model
predicts the class. A token's probability within that class is estimated from bigram counts,
conditioned on the previous symbol.
"""

import numpy as np

from trastienda.llm.arrays import sum_by_group
from trastienda.llm.pair_counts import PairTable

SMOOTHING = 0.5
# Total pseudocount used to smooth bigram counts towards the unigram distribution.
PRIOR_TOKENS = 5.0
CLUSTERING_ITERATIONS = 25


def count_symbols(counts: np.ndarray, n_classes: int) -> int:
    """Return the number of symbols: one per observed id, plus one shared by all unseen ids.

    The result is raised to at least `n_classes`, then capped at the total number of ids.
    """
    return min(max(int(np.count_nonzero(counts)) + 1, n_classes), len(counts))


def map_ids_to_symbols(counts: np.ndarray, n_symbols: int) -> np.ndarray:
    """Map token ids to symbols by descending frequency. The rarest ids share the last symbol."""
    ranks = np.argsort(np.argsort(-counts, kind="stable"))
    return np.minimum(ranks, n_symbols - 1).astype(np.int32)


class SymbolVocabulary:
    """Maps subword ids to input symbols and output classes. The last id marks a text boundary.

    `counts` holds the frequency of each id. `bigram_counts` is a square matrix of how often each
    row symbol is followed by each column symbol. For a `PairTable`, only frequent bigrams are
    stored, to bound this object's size. Each rare bigram adds its `log_gain` to a text's score.
    """

    def __init__(
        self, counts: np.ndarray, bigram_counts: np.ndarray | PairTable, n_classes: int
    ) -> None:
        self.border = len(counts) - 1
        self.inputs = map_ids_to_symbols(counts, len(bigram_counts))
        token_probs = (counts + SMOOTHING) / (counts + SMOOTHING).sum()
        symbol_probs = sum_by_group(self.inputs, token_probs, len(bigram_counts))
        classes = cluster_by_context(bigram_counts, n_classes)
        self.classes = classes[self.inputs]
        self.class_shares = sum_by_group(classes, symbol_probs, n_classes)

        self.pairs = (
            bigram_counts.frequent
            if isinstance(bigram_counts, PairTable)
            else bigram_counts
        )
        self._priors = PRIOR_TOKENS * symbol_probs / self.class_shares[classes]
        self._class_totals = bigram_counts @ np.eye(n_classes)[classes] + PRIOR_TOKENS
        self._log_share_of_symbol = np.log(token_probs / symbol_probs[self.inputs])

    def log_share_of_class(self, prev_ids: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return ln P(id | its class, previous id) for each of `ids`."""
        prev_symbols = self.inputs[prev_ids]
        symbols = self.inputs[ids]
        smoothed_counts = self.pairs[prev_symbols, symbols] + self._priors[symbols]
        in_class_probs = (
            smoothed_counts / self._class_totals[prev_symbols, self.classes[ids]]
        )
        return np.log(in_class_probs) + self._log_share_of_symbol[ids]

    def log_gain(self, next_symbols: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return each bigram's log-probability gain over an unseen bigram.

        Each bigram is given by its second symbol in `next_symbols` and its frequency in `counts`.
        """
        return np.log1p(counts / self._priors[next_symbols])


def cluster_by_context(
    bigram_counts: np.ndarray | PairTable, n_classes: int
) -> np.ndarray:
    """Assign each symbol to a class by clustering on the distribution of preceding symbols.

    Uses k-means with Kullback-Leibler divergence (Dhillon, Mallela and Kumar, 2003). This separates
    languages, and word prefixes from suffixes, giving classes that are predictable from context.
    Each class is seeded with one of the most frequent symbols and is never left empty.
    """
    seeds = np.arange(n_classes)
    row_totals = bigram_counts @ np.ones((len(bigram_counts), 1))
    marginal_probs = (row_totals + 1) / (row_totals.sum() + len(bigram_counts))
    membership = np.eye(len(bigram_counts), n_classes)
    for _ in range(CLUSTERING_ITERATIONS):
        context_counts = bigram_counts @ membership
        centroids = (
            0.99 * context_counts / context_counts.sum(axis=0).clip(1)
            + 0.01 * marginal_probs
        )
        classes = (
            (bigram_counts.transpose() @ np.log(centroids))
            .argmax(axis=1)
            .astype(np.int32)
        )
        while len(empty_classes := np.setdiff1d(seeds, classes)):
            classes[empty_classes] = empty_classes
        prev_membership = membership
        membership = np.eye(n_classes)[classes]
        if np.array_equal(prev_membership, membership):
            break
    return classes
