import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import PandasCogroupedOps

from parcelscope.llm import arrays, gram_counts, kneser_ney, quality, queries, words
from parcelscope.llm.kneser_ney import END, FIRST_TOKEN, START
from parcelscope.llm.quality import (
    QualityRules,
    apply_perplexity_thresholds,
    classify_quality,
    encode,
)
from parcelscope.llm.scratch import BucketedRows
from parcelscope.sources import files, scratch
from tests.llm.corpus import create_documents_df, replace_random_words, prose, table
from tests.llm.plain_sql import select
from tests.support import collect_by_key, rows

VOCAB_SIZE = 60


class ReferenceKneserNeyModel:
    """Recursive reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts: list[list[int]], order: int):
        self.order = order
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.grams(text))
        }
        for length in range(order - 1, 0, -1):
            self.counts[length] = Counter(
                ngram[1:] for ngram in self.counts[length + 1]
            )

    def grams(self, tokens: list[int]) -> list[tuple]:
        padded = [START] * (self.order - 1) + tokens + [END]
        return [tuple(padded[i : i + self.order]) for i in range(len(tokens) + 1)]

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (VOCAB_SIZE - 2)
        counts = self.counts[len(ngram)]
        lower_order_prob = self.probability(ngram[1:])
        successor_counts = [
            n for other, n in counts.items() if other[:-1] == ngram[:-1]
        ]
        if not successor_counts:
            return lower_order_prob
        count_of_counts = Counter(counts.values())
        discounts = (
            0,
            *kneser_ney.discounts(*(count_of_counts[n] for n in range(1, 5))),
        )
        backoff_mass = sum(discounts[min(n, 3)] for n in successor_counts)
        return (
            counts[ngram]
            - discounts[min(counts[ngram], 3)]
            + backoff_mass * lower_order_prob
        ) / sum(successor_counts)

    def perplexity(self, tokens: list[int]) -> float:
        return math.exp(
            -np.mean(
                [math.log(self.probability(ngram)) for ngram in self.grams(tokens)]
            )
        )


def test_discounts_match_hand_computed_values():
    assert kneser_ney.discounts(100, 50, 20, 10) == pytest.approx((0.5, 1.4, 2.0))
    assert kneser_ney.discounts(3, 1, 0, 0) == kneser_ney.FALLBACK_DISCOUNTS


@pytest.mark.parametrize("order", [1, 3, 4])
def test_perplexity_matches_reference_model(spark, order):
    rng = random.Random(order)
    token_ids = range(FIRST_TOKEN, VOCAB_SIZE - 5)
    texts = [
        rng.choices(token_ids, [n**-2 for n in token_ids], k=rng.randrange(40))
        for _ in range(60)
    ]
    texts += [[], [VOCAB_SIZE - 1], [VOCAB_SIZE - 1, 3, 3, VOCAB_SIZE - 2]]
    encoded_rows = [
        (n, n % 3, np.array(t, kneser_ney.TOKEN).tobytes()) for n, t in enumerate(texts)
    ]
    encoded_df = table(
        spark, "doc_id long, block long, tokens binary", encoded_rows, clash=False
    )

    model = kneser_ney.train(encoded_df.where("doc_id < 45"), VOCAB_SIZE, order)
    actual = collect_by_key(
        kneser_ney.perplexities(encoded_df.repartition(2), model),
        "doc_id",
        "perplexity",
    )

    reference = ReferenceKneserNeyModel(texts[:45], order)
    assert actual == pytest.approx(
        dict(enumerate(map(reference.perplexity, texts))), rel=1e-5
    )
    context = (3,) * (order - 1)
    assert sum(
        reference.probability((*context, n)) for n in range(END, VOCAB_SIZE)
    ) == pytest.approx(1)


def test_encoding_is_independent_of_preceding_rows(spark):
    docs_df = create_documents_df(spark, [(n, "Echo Echo") for n in range(3)]).coalesce(
        1
    )
    (tokens,) = {tokens for (tokens,) in rows(encode(docs_df), "tokens")}
    (token_hash,) = words.tokenize(
        pa.array([b"Echo"]), words.WORDS_ONLY, lower=False
    ).hashes()
    assert np.frombuffer(tokens, kneser_ney.TOKEN).tolist() == [token_hash, token_hash]


def test_perplexity_distinguishes_rare_word_phrase_from_random_strings(spark):
    training_words = [f"w{n}x" for n in range(70_000)]
    texts = [
        training_words,
        training_words[-20:],
        training_words[:-21:-1],
        [f"q{n}z" for n in range(20)],
    ]
    docs_df = create_documents_df(
        spark, [(n, " ".join(text), "en") for n, text in enumerate(texts)]
    )
    perplexities = collect_by_key(
        classify_quality(docs_df, docs_df.where("doc_id = 0")), "doc_id", "perplexity"
    )
    in_order_score = perplexities[1]
    reversed_score = perplexities[2]
    unseen_score = perplexities[3]
    assert in_order_score < 3
    assert min(reversed_score, unseen_score) > len(training_words)


def test_leave_one_out_perplexity_matches_recounting_without_each_occurrence(
    spark, monkeypatch
):
    monkeypatch.setattr(kneser_ney, "discounts", lambda *_: (0.6, 1.1, 1.4))
    rng = random.Random(0)
    texts = [rng.choices(range(3, 12), range(9, 0, -1), k=25) for _ in range(6)] + [
        [40, 41]
    ]
    encoded_rows = [
        (n, 0, np.array(t, kneser_ney.TOKEN).tobytes())
        for n, t in enumerate([*texts, [50]])
    ]
    encoded_df = table(
        spark, "doc_id long, block long, tokens binary", encoded_rows, clash=False
    )
    model = kneser_ney.train(encoded_df.where("doc_id < 7"), VOCAB_SIZE)
    actual = collect_by_key(
        kneser_ney.perplexities(encoded_df, model), "doc_id", "left_out"
    )

    def leave_one_out_log_prob(ngram: tuple) -> float:
        reference = ReferenceKneserNeyModel(texts, 3)
        reference.counts[3] -= Counter([ngram])
        for length in (2, 1):
            reference.counts[length] = Counter(
                longer_ngram[1:] for longer_ngram in reference.counts[length + 1]
            )
        return math.log(reference.probability(ngram))

    ngrams_per_doc = map(ReferenceKneserNeyModel(texts, 3).grams, texts)
    expected = [
        math.exp(-np.mean(list(map(leave_one_out_log_prob, ngrams))))
        for ngrams in ngrams_per_doc
    ]
    assert actual.pop(7) is None
    assert actual == pytest.approx(dict(enumerate(expected)), rel=1e-5)


@pytest.mark.parametrize("trusted, copies", [(50, 1), (50, 2), (60, 1)])
def test_mostly_trusted_corpus_keeps_unseen_prose_and_rejects_noise(
    spark, trusted, copies
):
    # The last three texts are synthetic and deliberately corrupted.
    texts = [*map(prose, range(60)), "zug " * 60, "kalo " * 60, "kalo, " * 60]
    docs_df = create_documents_df(
        spark, [(n, text, "en") for n, text in enumerate(texts)] * copies
    )
    classified_df = classify_quality(docs_df, docs_df.where(f"doc_id < {trusted}"))
    rejected_counts = Counter(
        doc_id for (doc_id,) in rows(classified_df.where("NOT kept"), "doc_id")
    )
    assert rejected_counts == dict.fromkeys([60, 61, 62], copies)


@pytest.mark.parametrize(
    "numbers", [[], [0, 0], [1, 255, 256, 2**40], [-(2**63), -1, 2**63 - 1]]
)
def test_pack_unpack_round_trip(numbers):
    assert arrays.unpack(arrays.pack(np.array(numbers, np.int64))).tolist() == numbers


def test_distinct_preserves_keys_differing_only_in_low_bits():
    keys = np.array([2**63 + 1, 3, 2**63, 1, 3, 2**63 + 1, 0], np.uint64)
    unique_keys, first_indices, inverse_indices = arrays.distinct(keys)
    assert (
        unique_keys.tolist()
        == keys[first_indices].tolist()
        == sorted(set(keys.tolist()))
    )
    assert unique_keys[inverse_indices].tolist() == keys.tolist()


def test_stored_model_uses_under_ten_bytes_per_ngram(spark):
    texts = np.random.default_rng(0).integers(
        FIRST_TOKEN, 5000, (40, 5000), kneser_ney.TOKEN
    )
    encoded_df = table(
        spark, "tokens binary", [(text.tobytes(),) for text in texts], clash=False
    )
    ngrams = (
        zip(*(text[offset:] for offset in range(n)))
        for text in texts.tolist()
        for n in (1, 2, 3)
    )
    with scratch.scratch_scope():
        scratch_root = scratch.create_scratch_folder(spark).rpartition("/")[0]
        baseline_bytes = files.stored_bytes(spark, scratch_root)
        kneser_ney.train(encoded_df)
        assert files.stored_bytes(spark, scratch_root) - baseline_bytes < 10 * len(
            set().union(*ngrams)
        )


def test_batching_preserves_scores_and_drops_scratch_tables(spark, monkeypatch):
    texts = [*map(prose, range(30)), "", None, "zug " * 9, prose(1)]
    docs_df = create_documents_df(
        spark, [(n, text, "en") for n, text in [*enumerate(texts), (None, prose(40))]]
    )
    trusted_df = docs_df.where("doc_id % 3 = 0")
    initial_table_count = spark.sql("SHOW TABLES").count()
    single_batch_result = Counter(
        rows(classify_quality(docs_df.coalesce(1), trusted_df))
    )
    monkeypatch.setattr(quality, "PORTION_BYTES", files.input_bytes(docs_df) // 2)
    monkeypatch.setattr(gram_counts, "PASS_TOKENS", 1000)
    monkeypatch.setattr(gram_counts, "SHARD_TOKENS", 50)
    assert Counter(rows(classify_quality(docs_df, trusted_df))) == single_batch_result
    assert single_batch_result.total() == len(texts) + 1
    assert spark.sql("SHOW TABLES").count() == initial_table_count


def test_block_counting_and_scoring_stay_within_memory_limit(spark, monkeypatch):
    texts = np.random.default_rng(0).integers(
        FIRST_TOKEN, 5000, (100, 5000), kneser_ney.TOKEN
    )
    encoded_df = table(
        spark, "tokens binary", [(text.tobytes(),) for text in texts], clash=False
    )
    original_apply = PandasCogroupedOps.applyInArrow
    max_bytes = 120 * texts.size

    def apply_with_memory_limit(cogrouped, func, schema):
        def run_with_memory_check(left, right):
            tracemalloc.start()
            result, (_, peak_bytes) = func(left, right), tracemalloc.get_traced_memory()
            tracemalloc.stop()
            if peak_bytes > max_bytes:
                raise MemoryError(
                    f"A task took {peak_bytes} bytes, more than {max_bytes}."
                )
            return result

        return original_apply(cogrouped, run_with_memory_check, schema)

    monkeypatch.setattr(PandasCogroupedOps, "applyInArrow", apply_with_memory_limit)
    with scratch.scratch_scope():
        model = kneser_ney.train(encoded_df.coalesce(1))
        assert len(rows(kneser_ney.perplexities(encoded_df.coalesce(1), model))) == len(
            texts
        )


def test_texts_are_encoded_into_blocks_in_single_map_in_arrow_step(spark, monkeypatch):
    original_append = BucketedRows.append
    map_in_arrow_counts = []

    def append_spy(bucketed_rows, df):
        map_in_arrow_counts.append(
            df._jdf.queryExecution().analyzed().toString().count("MapInArrow")
        )
        return original_append(bucketed_rows, df)

    monkeypatch.setattr(BucketedRows, "append", append_spy)
    docs_df = create_documents_df(spark, [(n, prose(n), "en") for n in range(3)])
    original_batch_bytes = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    assert classify_quality(docs_df, docs_df).count() == 3
    assert max(map_in_arrow_counts) == 1
    assert (
        spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
        == original_batch_bytes
    )


def test_counts_merged_across_partitions_do_not_overflow(spark):
    texts = [
        [3] * 40_000 + [4, 5] * 200,
        [],
        [3] * 40_000 + [4, 5] * 100,
        [5, 4, 3, 3, 6],
    ]
    encoded_rows = [
        (n, np.array(text, kneser_ney.TOKEN).tobytes()) for n, text in enumerate(texts)
    ]
    encoded_df = table(spark, "doc_id long, tokens binary", encoded_rows, clash=False)
    with scratch.scratch_scope():
        model = kneser_ney.train(
            encoded_df.where("doc_id < 3").repartitionByRange(3, "doc_id"), VOCAB_SIZE
        )
        actual = collect_by_key(
            kneser_ney.perplexities(encoded_df.coalesce(1), model),
            "doc_id",
            "perplexity",
        )
    reference = ReferenceKneserNeyModel(texts[:3], 3)
    assert actual == pytest.approx(
        dict(enumerate(map(reference.perplexity, texts))), rel=1e-5
    )


def test_perplexity_thresholds_are_per_language_quantiles(spark, either_size):
    scores = [(n, "en", n, 5, 10.0 * n) for n in range(1, 8)]
    scores += [(10 + n, None, n, 5, 1000.0 * min(n, 2)) for n in range(1, 5)]
    scores += [(20, "", 0, 5, 7.0), (21, "en", 0, 0, 30.0), (22, "xx", 0, 0, 30.0)]
    scores += [(30 + n, "en", 99, 5, 1.0) for n in range(20)]
    schema = "doc_id long, lang string, family long, n_tokens long, perplexity double"
    classified_df = apply_perplexity_thresholds(
        table(spark, schema, scores), QualityRules(quantile=0.5, tolerance=1)
    )
    rejected_ids = (4, 5, 6, 7, 21, 22)
    assert collect_by_key(classified_df, "doc_id", "kept") == {
        row[0]: row[0] not in rejected_ids for row in scores
    }


def test_rejects_noise_and_classifies_edge_case_rows(spark):
    clean_docs = [(n, prose(n), "en") for n in range(80)]
    edge_cases = [(80, prose(80), None), (None, prose(81), "en"), clean_docs[70]]
    edge_cases += [(82, prose(82, 200_000), "en")]
    # Synthetic, deliberately corrupted text.
    noisy_texts = [
        " | ".join(prose(1).split()),
        prose(2).upper().replace(" ", "!! "),
        "zug " * 60,
    ]
    noisy_texts += [
        " ".join(word[::-1] for word in prose(3).lower().split() if word.isalpha())
    ]
    rejected_docs = [
        (100 + n, text, "en") for n, text in enumerate([*noisy_texts, None, "", " \t"])
    ]
    trusted_df = table(
        spark, "doc_id long", [(n % 50,) for n in range(60)] + [(None,), (999,)]
    )

    docs_df = create_documents_df(spark, clean_docs + edge_cases + rejected_docs)
    actual = rows(classify_quality(docs_df, trusted_df), "doc_id", "kept")
    expected = [(row[0], True) for row in clean_docs + edge_cases] + [
        (row[0], False) for row in rejected_docs
    ]
    assert Counter(actual) == Counter(expected)


@pytest.mark.parametrize("trusted", ["doc_id % 2 = 0", "doc_id < 30"])
def test_keeps_all_documents_in_language_dominated_by_near_duplicates(spark, trusted):
    texts = [prose(n) for n in range(40)] + [
        replace_random_words(prose(99), n % 2, n) for n in range(200)
    ]
    docs_df = create_documents_df(
        spark, [(n, text, "en") for n, text in enumerate(texts)]
    )
    assert (
        rows(classify_quality(docs_df, docs_df.where(trusted)).where("NOT kept")) == []
    )


def test_handles_empty_trusted_set_and_empty_input(spark):
    empty_trusted_df = table(spark, "doc_id long", [])
    docs_df = create_documents_df(spark, [(1, "one", "en"), (2, "$$$", "en")])
    assert collect_by_key(
        classify_quality(docs_df, empty_trusted_df), "doc_id", "kept"
    ) == {1: True, 2: True}
    assert (
        rows(classify_quality(create_documents_df(spark, []), empty_trusted_df)) == []
    )


def test_held_out_accuracy(spark, data_dir):
    trusted_df = queries.trusted_ids(spark, data_dir).where("doc_id % 2 = 0")
    docs_df = queries.read_table(spark, data_dir, "documents")
    predictions = collect_by_key(
        classify_quality(docs_df, trusted_df), "doc_id", "kept"
    )
    labels = select(
        data_dir, "SELECT doc_id, quality FROM labels WHERE doc_id % 2 = 1"
    )[1]
    assert (
        np.mean(
            [
                predictions[doc_id]
                for doc_id, is_high_quality in labels
                if is_high_quality
            ]
        )
        >= 0.98
    )
    assert (
        np.mean(
            [
                predictions[doc_id]
                for doc_id, is_high_quality in labels
                if not is_high_quality
            ]
        )
        <= 0.1
    )
