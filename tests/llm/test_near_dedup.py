import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from parcelscope.llm import near_dedup, queries
from parcelscope.llm.components import connected_components
from parcelscope.llm.minhash import (
    SequentialTest,
    SimilarityConfig,
    posterior_tail_probability,
)
from parcelscope.llm.near_dedup import find_near_duplicates
from tests.llm.corpus import create_documents_df, replace_random_words, prose, table
from tests.llm.plain_sql import select
from tests.support import collect_by_key, rows, settings


def find_connected_components(edges) -> dict:
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_near_dedup(docs: list[tuple]) -> Counter:
    shingles = {}
    for doc_id, text in docs:
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))
        }
    canonical_ids = find_connected_components(
        (a, b)
        for (a, x), (b, y) in combinations(shingles.items(), 2)
        if not x.isdisjoint(y) and 100 * len(x & y) >= 75 * len(x | y)
    )
    return Counter(
        (n, len(shingles[n]), canonical_ids.get(n, n), canonical_ids.get(n, n) == n)
        for n, _ in docs
    )


def make_numbered_words(start: int, stop: int, prefix: str = "w") -> str:
    return " ".join(f"{prefix}{n}" for n in range(start, stop))


def test_posterior_matches_numerical_integration():
    similarity = (np.arange(100_000) + 0.5) / 100_000
    for match_count in (18, 30, 40):
        density = similarity**match_count * (1 - similarity) ** (40 - match_count)
        expected = density[similarity >= 0.75].sum() / density.sum()
        assert posterior_tail_probability(0.75, 40)[match_count] == pytest.approx(
            expected, rel=1e-5
        )


def test_keeps_pairs_at_threshold_and_prunes_dissimilar_pairs():
    config = SimilarityConfig()
    texts = [
        make_numbered_words(0, stop, f"p{n}w").encode()
        for n in range(500)
        for stop in (84, 64, 36)
    ]
    shingle_counts, signatures = config.sketch(pa.array(texts))
    base_indices = np.arange(0, 1500, 3)
    sequential_test = SequentialTest(config)

    assert shingle_counts[:3].tolist() == [80, 60, 32]
    candidates, _, match_counts = sequential_test.survivors(
        signatures, base_indices, base_indices + 1
    )
    assert len(candidates) == 500
    assert match_counts.mean() == pytest.approx(150, abs=1)
    assert match_counts.var() == pytest.approx(37.5, rel=0.2)
    assert (
        len(sequential_test.survivors(signatures, base_indices, base_indices + 2)[0])
        == 0
    )


def test_connected_components_of_chain_and_star_graphs_across_partitions(
    spark, nothing_is_small
):
    ids = random.Random(0).sample(range(-500, 500), 1000)
    edges = [
        *zip(ids[:299], ids[1:300]),
        *((ids[300], n) for n in ids[301:700]),
        (ids[999],) * 2,
    ]
    edges += [*zip(ids[700:800], ids[800:900]), *zip(ids[850:900], ids[700:750])] * 2
    conf_overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
    }
    with settings(spark, conf_overrides):
        components_df = connected_components(table(spark, "a long, b long", edges))
    expected = {
        node: root
        for node, root in find_connected_components(edges).items()
        if node != root
    }
    assert collect_by_key(components_df, "node", "component") == expected


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    long_text = prose(1, 150_000)
    docs = [
        *[
            (1, None),
            (2, ""),
            (3, " \n"),
            (4, "One two"),
            (5, "one\x0b TWO "),
            (5, "one\x0b TWO "),
        ],
        *[(6, "one two three"), (7, "one\xa0two"), (8, "É"), (9, "é")],
        *[(10, "a " * 5), (11, "a " * 9)],
        *[
            (20, make_numbered_words(0, 104)),
            (21, make_numbered_words(0, 79)),
            (22, make_numbered_words(30, 104)),
        ],
        *[(30, long_text), (-31, replace_random_words(long_text, 900, 0))],
    ]
    actual = rows(
        find_near_duplicates(
            create_documents_df(spark, [*docs, (None, "one two")]).repartition(3)
        )
    )
    assert Counter(actual) == brute_force_near_dedup(docs) + Counter(
        [(None, 1, None, True)]
    )
    assert set(actual) >= {(21, 75, 20, False), (22, 70, 22, True)}
    assert set(actual) >= {(11, 1, 10, False), (2, 0, 2, True)}


def test_finds_all_duplicates_in_skewed_buckets(spark, monkeypatch, nothing_is_small):
    monkeypatch.setattr(near_dedup, "TILE_ROWS", 16)
    monkeypatch.setattr(near_dedup, "FIRST_PARTNERS", 1)
    base_text = prose(1, 150)
    shared_prefix = prose(2, 100)
    texts = [base_text] * 40 + [
        replace_random_words(base_text, 1, n) for n in range(60)
    ]
    texts += [replace_random_words(base_text, 4 + n % 3, n) for n in range(60, 110)]
    texts += [replace_random_words(prose(3, 150), 3, n) for n in range(60)]
    texts += [f"{shared_prefix} {prose(10 + n % 45, 30)} {n}" for n in range(60)]
    texts += [make_numbered_words(10 * n, 10 * n + 100) for n in range(30)]
    docs = list(zip(random.Random(0).sample(range(1000), len(texts)), texts))
    actual = rows(find_near_duplicates(create_documents_df(spark, docs).repartition(4)))
    assert Counter(actual) == brute_force_near_dedup(docs)


def test_empty_input_returns_no_rows(spark):
    assert rows(find_near_duplicates(create_documents_df(spark, []))) == []


def test_query_matches_brute_force(spark, data_dir):
    expected = brute_force_near_dedup(
        select(data_dir, "SELECT doc_id, text FROM documents")[1]
    )
    assert Counter(rows(queries.near_duplicates(spark, data_dir))) == expected
