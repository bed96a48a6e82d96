"""MinHash signatures of word shingles, and a sequential Bayesian test for comparing them."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from parcelscope.llm import arrays, words

# Only the low bits of each minimum are stored. Collisions can add candidates but never drop them.
SIGNATURE_DTYPE = np.dtype("<u2")


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and recall settings for near-duplicate detection.

    A pair exactly at the default threshold has a 1 in 50,000 chance of sharing no LSH band. A pair
    is pruned only when its probability of reaching the threshold is below ``miss_probability``.
    """

    shingle_words: int = 5
    threshold_percent: int = 75
    bands: int = 40
    band_rows: int = 5
    batch_values: int = 40
    miss_probability: float = 1e-5
    seed: int = 0

    @property
    def values(self) -> int:
        return self.bands * self.band_rows

    def shingles(self, text: bytes) -> set[bytes]:
        """Return the exact shingle set.

        A text with fewer than ``shingle_words`` words has one shingle, or none if it has no words.
        """
        tokens = text.lower().split()
        width = min(self.shingle_words, len(tokens))
        return set(map(b" ".join, zip(*(tokens[offset:] for offset in range(width)))))

    def is_reached(self, a: set[bytes], b: set[bytes]) -> bool:
        intersection_size = len(a & b)
        return 100 * intersection_size >= self.threshold_percent * (
            len(a) + len(b) - intersection_size
        )

    def sketch(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle count and a signature matrix with one row per text."""
        shingle_sets = self.hashed_sets(texts)
        sizes = np.array(list(map(len, shingle_sets)))
        non_empty = np.flatnonzero(sizes)
        hash_seeds = (
            np.arange(1, self.values + 1, dtype=np.uint64) + self.seed * self.values
        )
        hashes32 = np.concatenate(shingle_sets).astype(np.uint32)
        starts = arrays.sizes_to_offsets(sizes)[non_empty]
        permuted = np.empty_like(hashes32)
        minima = np.empty((self.values, len(non_empty)), np.uint32)
        for multiplier, row in zip(
            words.mix64(hash_seeds).astype(np.uint32) | 1, minima
        ):
            np.minimum.reduceat(
                np.multiply(hashes32, multiplier, out=permuted), starts, out=row
            )
        signatures = np.zeros((len(texts), self.values), SIGNATURE_DTYPE)
        signatures[non_empty] = minima.T.astype(SIGNATURE_DTYPE)
        return sizes, signatures

    def hashed_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as 64-bit hashes."""
        tokens = words.tokenize(texts, words.BETWEEN_WHITESPACE)
        shingle_sets = []
        for hashes in words.window_hashes(
            tokens.hashes(), tokens.bounds, self.shingle_words
        ):
            ordered = np.sort(hashes)
            shingle_sets.append(
                np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
            )
        return shingle_sets


def posterior_tail_probability(threshold: float, num_compared: int) -> np.ndarray:
    """Return the posterior P(similarity >= threshold) for 0 to ``num_compared`` matching values.

    Under a uniform prior the posterior is a beta distribution, whose tail is a binomial sum.
    """
    n = num_compared + 1
    terms = (
        math.comb(n, k) * threshold**k * (1 - threshold) ** (n - k) for k in range(n)
    )
    return np.cumsum(list(terms))


class SequentialTest:
    """Compares signatures in batches, pruning pairs once they are unlikely to reach the threshold.

    This is the pruning rule of BayesLSH-Lite (Satuluri and Parthasarathy, 2012), with the miss
    probability split evenly across batches.
    """

    def __init__(self, rules: SimilarityConfig):
        ends = [
            *range(rules.batch_values, rules.values, rules.batch_values),
            rules.values,
        ]
        batch_miss_prob = rules.miss_probability / len(ends)
        threshold = rules.threshold_percent / 100
        min_matches = [
            (posterior_tail_probability(threshold, end)[:-1] < batch_miss_prob).sum()
            for end in ends
        ]
        self.batches = list(zip([0, *ends], ends, min_matches))

    def survivors(
        self, signatures: np.ndarray, a: np.ndarray, b: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index pairs ``a, b`` that pass every batch, with their match counts."""
        match_counts = np.zeros(len(a), np.int64)
        for start, end, min_matches in self.batches:
            batch = signatures[:, start:end]
            match_counts += (batch[a] == batch[b]).sum(axis=1)
            is_candidate = match_counts >= min_matches
            a = a[is_candidate]
            b = b[is_candidate]
            match_counts = match_counts[is_candidate]
        return a, b, match_counts
