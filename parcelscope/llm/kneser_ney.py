"""An interpolated modified Kneser-Ney language model over sharded n-gram counts.

The estimator follows Chen and Goodman (1998): three discounts per order, continuation counts below
the highest order, and a uniform base distribution. With ``g`` as the backoff weight of a context,
the log probability of an n-gram is

    log P(w | h) = log P(w | shorter h) + log g(h) + gain(h w),

where the last two terms are zero for an unseen context or n-gram. Unrolling the recursion gives a
document's log probability as a sum of one single-precision weight per n-gram of each order.

Documents are given as ``tokens`` (packed 64-bit ids or hashes). The model stores counts, which are
much smaller than the weights, and computes the weights at scoring time. Nothing is pruned and no
task holds the whole vocabulary, so the model scales with the training corpus.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from parcelscope.llm import gram_counts
from parcelscope.llm.gram_counts import (
    END,
    FIRST_TOKEN,
    START,
    TOKEN,
    Block,
    Encoder,
    Passage,
)

__all__ = [
    "END",
    "FIRST_TOKEN",
    "START",
    "TOKEN",
    "Model",
    "discounts",
    "perplexities",
    "train",
]

# Discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


class Model(NamedTuple):
    """A trained model: n-gram ``counts`` and per-order ``discounts``, lowest order first.

    ``outcomes`` is the size of the uniform base distribution. ``repetition`` is the log penalty for
    a repetition not seen in training. ``encoder`` tokenizes documents that have no ``tokens``
    column.
    """

    counts: gram_counts.NgramCounts
    discounts: list[tuple[float, ...]]
    outcomes: int
    order: int
    repetition: float
    encoder: Encoder | None = None


def discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the counts of counts 1 to 4."""
    if min(n1, n2, n3, n4) == 0:
        return FALLBACK_DISCOUNTS
    y = n1 / (n1 + 2 * n2)
    estimates = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
    return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


def train(
    training_docs: DataFrame,
    ids: int | None = None,
    order: int = 3,
    encoder: Encoder | None = None,
) -> Model:
    """Train a model on all n-grams in ``tokens``, optionally produced by an ``encoder``.

    The vocabulary is every training token plus one unknown token. To keep repetitive text from
    scoring as fluent, a penalty of one uniform draw applies when an unknown token repeats the
    previous token or an unseen n-gram repeats a token pair. If ``ids`` is set, the vocabulary is
    closed and covers ``[FIRST_TOKEN, ids)``, with no unknown token and no repetition penalty.
    """
    if order < 1:
        raise ValueError(f"The order must be at least 1, not {order}.")
    counts = gram_counts.count(training_docs, order, encoder)
    vocab_size = counts.tallies[0].distinct + 1 if ids is None else ids - END
    repetition_penalty = -math.log(vocab_size) if ids is None else 0.0
    discounts_by_order = [discounts(*stats.rare) for stats in counts.tallies]
    return Model(
        counts, discounts_by_order, vocab_size, order, repetition_penalty, encoder
    )


def perplexities(docs: DataFrame, model: Model) -> DataFrame:
    """Score documents, replacing ``tokens`` with ``n_tokens``, ``perplexity`` and ``left_out``.

    The end-of-document token is also scored, so empty documents have a perplexity. A document whose
    n-grams were all seen in training scores much better than comparable unseen text. For such
    documents, ``left_out`` is the leave-one-out perplexity, with each n-gram occurrence removed
    from the counts in turn. It is null for all other documents.
    """
    counts, discounts_by_order, vocab_size, order, repetition_penalty, encoder = model
    unigram_total, distinct, (n1, n2, *_) = counts.tallies[0]
    extension_counts = np.vstack(
        [n1, n2, distinct - n1 - n2, unigram_total - n1 - 2 * n2]
    )
    empty_context = _compute_context_stats(extension_counts, discounts_by_order[0])
    blocks = gram_counts.build_blocks(docs, encoder)
    schema = StructType(list(blocks.schema["docs"].dataType.elementType))
    schema = schema.add("perplexity", "double").add("left_out", "double")

    def score_passage(passage: Passage) -> np.ndarray:
        prob = leave_one_out = np.full(len(passage.tokens), 1 / vocab_size)
        total, discount_mass, base_log_backoff = empty_context
        weights, seen = np.zeros(len(passage.tokens)), []
        for level, order_counts in enumerate(passage.counts):
            n = order_counts[0]
            order_discounts = discounts_by_order[level]
            weight, prob, leave_one_out = _interpolate(
                n, total, discount_mass, order_discounts, prob, leave_one_out
            )
            if level + 1 < order:
                total, discount_mass, log_backoff = _compute_context_stats(
                    order_counts[1:], discounts_by_order[level + 1]
                )
                total = np.roll(total, 1)
                discount_mass = np.roll(discount_mass, 1)
                weight += log_backoff
            weights += weight.astype(np.float32)
            seen.append(n > 0)
        weights += repetition_penalty * _repetition_mask(passage, seen[0], seen[-1])
        mean_weight = base_log_backoff.astype(np.float32) + _mean_per_token(
            passage, weights
        )
        perplexity = np.exp(math.log(vocab_size) - mean_weight)
        leave_one_out = np.log(np.where(seen[-1], leave_one_out, np.nan)).astype(
            np.float32
        )
        leave_one_out[passage.starts] = 0
        return np.stack([perplexity, np.exp(-_mean_per_token(passage, leave_one_out))])

    def score_block(row: pa.Table, block_responses: pa.Table) -> pa.Table:
        block = Block(row)
        perplexity, loo_perplexity = np.hstack(
            [*map(score_passage, block.passages(block_responses, order))]
        )
        columns = [
            *block.docs.flatten(),
            perplexity,
            pa.array(loo_perplexity, from_pandas=True),
        ]
        return pa.table(columns, schema.names)

    responses = gram_counts.lookup_counts(blocks, counts)
    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(score_block, schema)
    )


def _compute_context_stats(
    extension_counts: np.ndarray, order_discounts: tuple[float, ...]
) -> tuple[np.ndarray, ...]:
    """Return each context's total count, discount mass and log backoff weight (``log g``)."""
    n1, n2, n3_plus, sum3_plus = extension_counts
    total = n1 + 2 * n2 + sum3_plus
    discount_mass = (
        order_discounts[0] * n1 + order_discounts[1] * n2 + order_discounts[2] * n3_plus
    )
    return (
        total,
        discount_mass,
        np.log(
            np.divide(discount_mass, total, out=np.ones(len(total)), where=total > 0)
        ),
    )


def _interpolate(
    n: np.ndarray,
    total: np.ndarray,
    discount_mass: np.ndarray,
    order_discounts: tuple[float, ...],
    lower: np.ndarray,
    lower_loo: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return each token's gain, probability and leave-one-out probability at the next order."""
    discount_by_count = np.array([0.0, *order_discounts])
    discount = discount_by_count.take(n, mode="clip")
    loo_discount = discount_by_count.take(n - 1, mode="clip")
    discounted_count = n - discount
    backoff_count = np.where(total > 0, discount_mass, 1) * lower
    # Removing an n-gram's only occurrence also removes it from the continuation count.
    backoff_prob = np.where(n == 1, lower_loo, lower)
    loo_count = (
        n - 1 - loo_discount + (discount_mass - discount + loo_discount) * backoff_prob
    )
    loo_prob = np.divide(loo_count, total - 1, out=backoff_prob, where=total > 1)
    return (
        np.log1p(discounted_count / backoff_count),
        (discounted_count + backoff_count) / np.maximum(total, 1),
        loo_prob,
    )


def _repetition_mask(
    passage: Passage, known: np.ndarray, seen: np.ndarray
) -> np.ndarray:
    """Flag unknown tokens that repeat the previous token and unseen n-grams that repeat a pair."""
    tokens = passage.tokens
    matches_lag2 = tokens == np.roll(tokens, 2)
    matches_lag2[passage.starts] = False
    return (~known & (tokens == np.roll(tokens, 1))) | (
        ~seen & matches_lag2 & np.roll(matches_lag2, 1)
    )


def _mean_per_token(passage: Passage, values: np.ndarray) -> np.ndarray:
    """Sum ``values`` per document and divide by its token count, including the ``END`` token."""
    token_counts = np.diff(passage.starts, append=len(values)) - 1
    return np.add.reduceat(values, passage.starts, dtype=np.float64) / token_counts
