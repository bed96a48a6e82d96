import random
import zlib
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from parcelscope.llm import queries, toxicity
from parcelscope.llm.sampling import sample_by_hash
from parcelscope.llm.segments import maximal_segments
from tests.llm.corpus import create_documents_df, prose, table
from tests.llm.plain_sql import select
from tests.support import collect_by_key, rows

LABELS_SCHEMA = "doc_id long, toxic int"

# Made-up words that stand in for insults.
INSULTS = ["grobnik", "zlörp", "fnargle"]


def brute_force_maximal_segments(
    scores: list[int], start: int, stop: int
) -> list[tuple]:
    """Find the highest-scoring segment (shortest on ties), then recurse on both sides of it."""
    spans = [
        (sum(scores[a:b]), a - b, a, b)
        for a, b in combinations(range(start, stop + 1), 2)
    ]
    total, _, a, b = max(spans, default=(0, 0, 0, 0))
    if total <= 0:
        return []
    return [
        *brute_force_maximal_segments(scores, start, a),
        (a, b - 1, total),
        *brute_force_maximal_segments(scores, b, stop),
    ]


@given(st.lists(st.sampled_from([-2, -2, -2, 1, 2, 3, 7]), max_size=30))
def test_maximal_segments_match_brute_force(scores):
    hits = [(position, score) for position, score in enumerate(scores) if score > 0]
    assert maximal_segments(hits, -2) == brute_force_maximal_segments(
        scores, 0, len(scores)
    )


@pytest.fixture(scope="module")
def model(spark):
    def make_toxic_text(seed: int) -> str:
        rng = random.Random(seed)
        words = prose(seed).split()
        for position in rng.sample(range(len(words)), 4):
            words[position] = rng.choice(INSULTS)
        return " ".join(words)

    docs = [(n, make_toxic_text(n) if n % 5 == 0 else prose(n)) for n in range(300)] + [
        (300, None)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (300, 0),
    ]
    return toxicity.train(
        create_documents_df(spark, docs),
        table(spark, LABELS_SCHEMA, labels),
        max_labelled=250,
    )


def test_finds_all_toxic_passages_with_offsets_in_long_text(spark, model):
    first_passage = "Grobnik the zlörp, fnargle grobnik"
    second_passage = "fnargle zlörp zlörp a grobniks"
    text = (
        f"é😀 {prose(1, 50_000)} {first_passage} {prose(2, 150_000)} {second_passage}."
    )
    scored_df = toxicity.score_toxicity(
        create_documents_df(spark, [(0, "ééé"), (1, text)]), model
    )
    score, passages = collect_by_key(scored_df, "doc_id", "score", "passages")[1]
    assert [text[passage.start : passage.end] for passage in passages] == [
        first_passage,
        second_passage,
    ]
    assert score > 0.9 and all(0 <= passage.p_value <= 0.01 for passage in passages)


def test_passage_p_value_scales_with_text_length(spark, model):
    docs_df = create_documents_df(
        spark, [(n, f"{prose(1, n)} grobnik zlörp") for n in (10, 1000)]
    )
    passages_by_doc = collect_by_key(
        toxicity.score_toxicity(docs_df, model), "doc_id", "passages"
    )
    assert passages_by_doc[1000][0].p_value == pytest.approx(
        passages_by_doc[10][0].p_value * 1002 / 12, rel=0.01
    )


def test_handles_edge_case_rows(spark, model):
    docs_df = create_documents_df(
        spark, [(1, None), (2, ""), (None, "?!"), (3, prose(999)), (3, prose(999))]
    )
    actual = rows(toxicity.score_toxicity(docs_df, model), "score", "passages")
    assert actual == [actual[0]] * 5 and 0 < actual[0][0] < 0.05
    assert rows(toxicity.score_toxicity(create_documents_df(spark, []), model)) == []


@pytest.mark.parametrize(
    "labels, likely", [([], False), ([(1, 0)], False), ([(1, 1)], True)]
)
def test_training_handles_insufficient_labels(spark, labels, likely):
    docs_df = create_documents_df(spark, [(1, "word"), (2, None)])
    scores = rows(
        toxicity.score_toxicity(
            docs_df, toxicity.train(docs_df, table(spark, LABELS_SCHEMA, labels))
        ),
        "score",
    )
    assert [score > 0.3 for (score,) in scores] == [likely, likely]


@pytest.mark.parametrize("ordinary", [3, 3000])
def test_tail_fit_is_robust_to_single_non_toxic_outlier(spark, ordinary):
    scores = [*np.random.default_rng(0).exponential(size=ordinary).tolist(), 5000.0]
    schema = "n_words long, segments array<struct<score double>>"
    tail = toxicity._fit_tail(
        table(spark, schema, [(100, [(s,)]) for s in scores]), 0.01
    )
    expected_above_fifteen = 100 * np.exp(tail.log_rate - 15 * tail.decay)
    assert 0.85 < tail.decay <= 1 and expected_above_fifteen < 1e-4


def test_hash_sample_is_bounded_and_independent_of_partitioning(spark):
    first_sample, second_sample = (
        rows(sample_by_hash(spark.range(0, 9000, 1, n), "id", 50)) for n in (1, 7)
    )
    assert len(first_sample) == 50 and first_sample == second_sample


def test_held_out_accuracy(spark, large_dir):
    predictions = collect_by_key(
        queries.toxic_documents(spark, large_dir), "doc_id", "held_out", "predicted"
    )
    assert all(
        is_held_out == (zlib.crc32(str(n).encode()) % 4 == 2)
        for n, (is_held_out, _) in predictions.items()
    )
    all_labels = select(large_dir, "SELECT doc_id, toxic FROM labels")[1]
    held_out_labels = [
        (doc_id, is_toxic) for doc_id, is_toxic in all_labels if predictions[doc_id][0]
    ]
    assert (
        np.mean(
            [predictions[doc_id][1] for doc_id, is_toxic in held_out_labels if is_toxic]
        )
        >= 0.9
    )
    assert (
        np.mean(
            [
                predictions[doc_id][1]
                for doc_id, is_toxic in held_out_labels
                if not is_toxic
            ]
        )
        <= 0.02
    )
