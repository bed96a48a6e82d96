"""Detect toxic passages as maximal-scoring segments of token log-odds.

Each word is scored by its log-odds ratio in toxic versus clean text, smoothed by a Dirichlet
prior. Rare words back off to the score of their stem (first few bytes), and uninformative words
share a slightly negative background score. A linear scan finds every maximal segment. In clean
text, segment scores have an exponential tail, so the maximum follows an extreme-value distribution
that depends on text length (Karlin and Altschul, 1990). This gives each passage a p-value. Evidence
is summed over a document's significant passages and mapped to a probability by a logistic curve.

The tail and the calibration curve are fitted on out-of-fold scores.

Scores depend only on the text. Null or empty text has no passages and gets the same score as any
other text without passages. Null labels are skipped; an id with conflicting labels counts as
toxic. Without labels, nothing is classified as toxic. Every input row produces one output row,
including duplicates and null ids. Other columns are ignored.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.llm import arrays, words
from parcelscope.llm.sampling import sample_by_hash
from parcelscope.llm.scratch import materialize
from parcelscope.llm.segments import maximal_segments
from parcelscope.sources.scratch import scratch_scope

FOLDS = 4
STEM_BYTES = (6, 4)

# Each word's pseudocount is PRIOR_COUNT plus its pooled frequency times PRIOR_WORDS.
PRIOR_COUNT, PRIOR_WORDS = 0.5, 1000

# Minimum log-odds, likelihood-ratio statistic and share of toxic text for a word to enter the
# lexicon. The share also bounds the size of the lexicon, which is sent to every task.
MIN_LOG_ODDS = 2.0
MIN_G_STATISTIC = 15.0
MIN_TOXIC_SHARE = 1e-6

_MIN_TAIL_SEGMENTS = 500

# The two low bits of a key encode its type: whole word (0), stem (1, 2) or total word count (3).
_ALL_WORDS = 3
_COUNT_COLUMNS = [
    f"{label}_{fold}" for label in ("clean", "toxic") for fold in range(FOLDS)
]
_SEGMENT_SCHEMA = "doc_id long, n_words long, segments array<struct<start long, end long, score double>>"


class Lexicon(NamedTuple):
    """Scores for informative words and stems, and the ``background`` score for all others."""

    keys: np.ndarray
    scores: np.ndarray
    background: float


class ExponentialTail(NamedTuple):
    """Null model: clean text has ``exp(log_rate - decay * s)`` segments per word scoring above ``s``."""

    log_rate: float
    decay: float
    significance: float

    def surprise(self, segment: Column) -> Column:
        """Return the segment's negative log E-value (expected count in clean text of this length)."""
        return self.decay * segment["score"] - self.log_rate - F.log("n_words")

    def p_value(self, segment: Column) -> Column:
        return -F.expm1(-F.exp(-self.surprise(segment)))

    def passages(self) -> Column:
        return F.filter(
            "segments", lambda segment: self.p_value(segment) <= self.significance
        )

    def evidence(self) -> Column:
        total = F.aggregate(
            self.passages(), F.lit(0.0), lambda acc, s: acc + self.surprise(s)
        )
        return F.log1p(F.greatest(total, F.lit(0.0)))


class ToxicityModel(NamedTuple):
    lexicon: Lexicon
    tail: ExponentialTail
    intercept: float
    slope: float


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 100_000,
    significance: float = 0.01,
) -> ToxicityModel:
    """Train a model on the ``doc_id, text`` rows that have a ``doc_id, toxic`` label.

    If there are more than ``max_labelled`` labels, a seeded sample of that size is used. This
    limit allows the labels to be broadcast, which avoids shuffling the text.
    """
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("toxic").isNotNull()
    )
    is_toxic = F.max(F.col("toxic").cast("boolean")).alias("toxic")
    fold = F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(FOLDS)).alias("fold")
    with scratch_scope():
        sample = sample_by_hash(
            valid_labels.groupBy("doc_id").agg(is_toxic), "doc_id", max_labelled
        )
        sample = F.broadcast(materialize(sample.select("*", fold)))
        labelled = _select_texts(docs).join(sample, "doc_id")
        keys, counts = _count_words(labelled)
        total_counts = counts.sum(axis=2)
        fold_lexicons = [
            _build_lexicon(keys, total_counts - counts[:, :, i]) for i in range(FOLDS)
        ]
        held_out = materialize(
            _scan_texts(labelled, fold_lexicons).join(sample, "doc_id")
        )
        tail = _fit_tail(held_out.filter(~F.col("toxic")), significance)
        return ToxicityModel(
            _build_lexicon(keys, total_counts),
            tail,
            *_fit_calibration_curve(held_out, tail),
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each text's ``doc_id``, toxicity ``score`` from 0 to 1, and significant ``passages``.

    A passage has ``start`` and ``end`` in code points, its summed log-odds and its ``p_value``.
    """
    tail = model.tail
    logit = model.intercept + model.slope * tail.evidence()
    passages = F.transform(
        tail.passages(), lambda s: s.withField("p_value", tail.p_value(s))
    )
    scanned = _scan_texts(
        _select_texts(docs).withColumn("fold", F.lit(0)), [model.lexicon]
    )
    probability = 1 / (1 + F.exp(-logit))
    return scanned.select(
        "doc_id", probability.alias("score"), passages.alias("passages")
    )


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), words.utf8("text"))


def _iter_token_keys(tokens: words.Tokens) -> Iterator[np.ndarray]:
    """Yield the tokens' whole-word keys, then their stem keys from longest to shortest."""
    yield tokens.hashes() << 2
    for key_type, width in enumerate(STEM_BYTES, 1):
        ends = np.minimum(tokens.ends, tokens.starts + width)
        yield words.hash_spans(tokens.data, tokens.starts, ends) << 2 | key_type


def _count_words(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys that are frequent enough in toxic text, and their counts by label and fold.

    Words are counted once per document, so repetition in a single text cannot inflate a score.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, "text", 6 * arrays.SLICE_BYTES):
            tokens = words.tokenize(batch["text"], words.WORDS_ONLY)
            column_idx = (
                FOLDS * batch["toxic"].to_numpy(False) + batch["fold"].to_numpy()
            )
            token_doc_idx = np.repeat(np.arange(len(batch)), np.diff(tokens.bounds))
            totals = np.bincount(
                column_idx[token_doc_idx], minlength=len(_COUNT_COLUMNS)
            )
            yield pa.record_batch(
                [[_ALL_WORDS], *totals[:, None]], ["key", *_COUNT_COLUMNS]
            )
            for keys in _iter_token_keys(tokens):
                encoded = pa.array(keys).dictionary_encode()
                key_doc_pairs = np.sort(
                    encoded.indices.to_numpy().astype(np.int64) * len(batch)
                    + token_doc_idx
                )
                key_idx, doc_idx = np.divmod(
                    key_doc_pairs[np.diff(key_doc_pairs, prepend=-1) > 0], len(batch)
                )
                shape = len(_COUNT_COLUMNS), len(encoded.dictionary)
                counts = np.bincount(
                    column_idx[doc_idx] * shape[1] + key_idx, minlength=math.prod(shape)
                )
                yield pa.record_batch(
                    [encoded.dictionary, *counts.reshape(shape)],
                    ["key", *_COUNT_COLUMNS],
                )

    partial = labelled.mapInArrow(
        count_partition, ", ".join(f"{name} long" for name in ["key", *_COUNT_COLUMNS])
    )
    summed = partial.groupBy("key").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
    toxic_count = sum(map(F.col, _COUNT_COLUMNS[FOLDS:]))
    is_total = F.col("key") == _ALL_WORDS
    counts = materialize(summed.filter((toxic_count > 1) | is_total))
    num_toxic_words = counts.agg(F.max(toxic_count)).first()[0] or 0
    frequent = counts.filter(toxic_count >= MIN_TOXIC_SHARE * num_toxic_words).toArrow()
    count_matrix = np.column_stack(
        [frequent[name].to_numpy() for name in _COUNT_COLUMNS]
    )
    return frequent["key"].to_numpy(), count_matrix.reshape(-1, 2, FOLDS)


def _build_lexicon(keys: np.ndarray, counts: np.ndarray) -> Lexicon:
    """Select and score words from their ``counts`` in clean and in toxic text."""
    class_totals = np.maximum(counts[keys == _ALL_WORDS].sum(axis=0), 1)
    keys, counts = keys[keys != _ALL_WORDS], counts[keys != _ALL_WORDS]
    pooled_freq = counts.sum(axis=1, keepdims=True) / class_totals.sum()
    prior = PRIOR_COUNT + PRIOR_WORDS * pooled_freq
    odds = (counts + prior) / (
        class_totals + PRIOR_WORDS + 2 * PRIOR_COUNT - counts - prior
    )
    log_odds = np.log(odds[:, 1] / odds[:, 0])
    ratio = np.divide(
        counts, pooled_freq * class_totals, out=np.ones(counts.shape), where=counts > 0
    )
    g_statistic = 2 * (counts * np.log(ratio)).sum(axis=1)
    selected = (log_odds >= MIN_LOG_ODDS) & (g_statistic >= MIN_G_STATISTIC)
    # Words and stems cover the same tokens, so the key type with the largest excess sets the background.
    excess = np.bincount(
        keys[selected] & 3,
        np.diff(counts[selected] / class_totals).ravel(),
        minlength=1,
    )
    return Lexicon(
        keys[selected], log_odds[selected], -max(float(excess.max()), MIN_TOXIC_SHARE)
    )


def _scan_texts(texts: DataFrame, lexicons: list[Lexicon]) -> DataFrame:
    """Find all maximal segments in each text, using the lexicon for its ``fold``."""
    schema = arrays.arrow_schema(_SEGMENT_SCHEMA)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, "text"):
            for fold, lexicon in enumerate(lexicons):
                fold_batch = batch.filter(batch["fold"].to_numpy() == fold)
                tokens = words.tokenize(fold_batch["text"], words.WORDS_ONLY)
                columns = [
                    fold_batch["doc_id"],
                    np.diff(tokens.bounds),
                    _find_segments(tokens, lexicon),
                ]
                yield pa.record_batch(columns, schema)

    return texts.select("doc_id", "text", "fold").mapInArrow(
        scan_partition, _SEGMENT_SCHEMA
    )


def _find_segments(
    tokens: words.Tokens, lexicon: Lexicon
) -> list[list[tuple[int, int, float]]]:
    lexicon_idx = np.full(len(tokens.starts), -1)
    for keys in _iter_token_keys(tokens):
        lexicon_idx = np.where(
            lexicon_idx >= 0, lexicon_idx, arrays.find_key_indices(keys, lexicon.keys)
        )
    hits = np.flatnonzero(lexicon_idx >= 0)
    hit_bounds = np.searchsorted(hits, tokens.bounds)
    continuation_bytes = np.flatnonzero(tokens.data & 0xC0 == 0x80)

    def to_char_offset(byte_offset: int) -> int:
        return int(byte_offset - np.searchsorted(continuation_bytes, byte_offset))

    segments = [[] for _ in hit_bounds[1:]]
    for doc_idx in np.flatnonzero(np.diff(hit_bounds)):
        doc_hits = hits[hit_bounds[doc_idx] : hit_bounds[doc_idx + 1]]
        token_offset = tokens.bounds[doc_idx]
        scored_hits = zip(
            (doc_hits - token_offset).tolist(),
            lexicon.scores[lexicon_idx[doc_hits]].tolist(),
        )
        doc_start = to_char_offset(tokens.text_offsets[doc_idx])
        for first, last, score in maximal_segments(scored_hits, lexicon.background):
            start = tokens.starts[token_offset + first]
            end = tokens.ends[token_offset + last]
            segments[doc_idx].append(
                (
                    to_char_offset(start) - doc_start,
                    to_char_offset(end) - doc_start,
                    score,
                )
            )
    return segments


def _fit_tail(clean_docs: DataFrame, significance: float) -> ExponentialTail:
    """Fit an exponential tail to two high quantiles, with decay capped at that of exact log-odds.

    Moments are not robust here: one clean text repeating a lexicon word would flatten the tail.
    """
    scores = clean_docs.select(F.explode("segments.score").alias("score"))
    quantile_expr = F.percentile(F.round("score", 2), [0.9, 0.99])
    num_segments, quantiles = scores.agg(F.count("*"), quantile_expr).first()
    p90, p99 = quantiles or (0.0, 0.0)
    num_clean_words = clean_docs.agg(F.sum("n_words")).first()[0] or 0
    # With few segments a single outlier can determine a quantile, so shrink towards the
    # theoretical tail: scale 1, starting at the minimum score of a lexicon word.
    empirical_weight = max(1 - _MIN_TAIL_SEGMENTS / (num_segments + 1), 0)
    scale = 1 + empirical_weight * max((p99 - p90) / math.log(10) - 1, 0)
    p90 = empirical_weight * p90 + (1 - empirical_weight) * (
        MIN_LOG_ODDS + math.log(10)
    )
    log_rate = math.log((num_segments / 10 + 1) / (num_clean_words + 1)) + p90 / scale
    return ExponentialTail(log_rate, 1 / scale, significance)


def _fit_calibration_curve(held_out: DataFrame, tail: ExponentialTail) -> list[float]:
    """Fit a logistic regression of the label on binned evidence; return the intercept and slope."""
    bins = held_out.groupBy(F.round(tail.evidence(), 2).alias("evidence"))
    observed = bins.agg(F.count("*"), F.count_if("toxic")).collect()
    # A soft-labelled pseudo-observation at each end keeps the fit finite under perfect separation.
    evidence, doc_counts, toxic_counts = np.array(
        [*sorted(observed), (0, 1, 0.05), (5, 1, 0.95)]
    ).T
    features = np.column_stack([np.ones(len(doc_counts)), evidence])
    weights = np.zeros(2)
    for _ in range(200):
        probability = 1 / (1 + np.exp(-features @ weights))
        hessian = features.T * (doc_counts * probability * (1 - probability)) @ features
        step = np.linalg.solve(
            hessian, features.T @ (toxic_counts - doc_counts * probability)
        )
        weights += step / max(1, np.abs(step).max())
    return weights.tolist()
