from collections import Counter, defaultdict

import pytest

from parcelscope.llm import mixing, queries
from tests.llm.corpus import create_documents_df, table
from tests.llm.plain_sql import select
from tests.support import collect_by_key, get_physical_plan, rows

SOURCES_SCHEMA = "source string, source_size long, weight double"


def compute_expected_targets(sizes: dict, budget: float, max_epochs: float) -> dict:
    """Compute per-source water-filling targets by bisection, cycling through weights 3, 1, 2."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[n % 3] for n, source in enumerate(sorted_sources)}
    low, high = 0, max_epochs * sum(sizes.values())
    for _ in range(100):
        targets = {
            s: min(max_epochs * sizes[s], weights[s] * (low + high) / 2) for s in sizes
        }
        is_under_budget = sum(targets.values()) < budget * sum(sizes.values())
        low, high = (
            ((low + high) / 2, high) if is_under_budget else (low, (low + high) / 2)
        )
    return targets


def assert_standard_mix(plan_df, docs: list[tuple]) -> None:
    rows_by_source = defaultdict(list)
    sizes = Counter()
    for row in plan_df.collect():
        rows_by_source[row.source].append(row)
    for _, text, source in docs:
        sizes[source] += len((text or "").encode().split())
    assert sum(map(len, rows_by_source.values())) == len(docs)
    for source, target in compute_expected_targets(sizes, 1.5, 2).items():
        source_rows = rows_by_source[source]
        assert all(r.source_size == sizes[source] for r in source_rows)
        assert all(r.target == pytest.approx(target) for r in source_rows)
        assert all(
            r.taken == r.copies * r.size and 0 <= r.copies <= 2 for r in source_rows
        )
        assert (
            max(r.copies for r in source_rows) - min(r.copies for r in source_rows) <= 1
        )
        assert (
            abs(sum(r.taken for r in source_rows) - target)
            <= max(r.size for r in source_rows) / 2 + 1e-6
        )


def test_water_fill_redistributes_excess_until_no_source_exceeds_epoch_cap(spark):
    sources = [
        ("a", 10, 2.0),
        ("b", 35, 1.0),
        ("c", 155, 1.0),
        ("d", 0, 5.0),
        ("e", 40, None),
    ]
    sources_df = table(spark, SOURCES_SCHEMA, sources, clash=False)
    targets = collect_by_key(
        mixing.water_fill(sources_df, budget=1, max_epochs=2), "source", "target"
    )
    assert targets == pytest.approx({"a": 20, "b": 70, "c": 150, "d": 0, "e": 0})
    capped_targets = collect_by_key(
        mixing.water_fill(sources_df, budget=9, max_epochs=2), "source", "target"
    )
    assert capped_targets == pytest.approx({"a": 20, "b": 70, "c": 310, "d": 0, "e": 0})


def test_mix_handles_edge_case_rows_and_is_independent_of_partitioning(
    spark, nothing_is_small
):
    docs = [(n, "w " * (n % 7 + 1), "hot") for n in range(300)]
    edge_case_sources = [None, "", "Z", "😀", "\uffff"] * 4
    docs += [
        (300 + n, "a\xa0b\x0bc\x1cd\r\ne", source)
        for n, source in enumerate(edge_case_sources)
    ]
    docs += [(400, None, "blank"), (401, " ", "hot"), (None, "x y", "hot")]
    docs += [(402, "w " * 500_000, "long")]
    docs += [(5, "w " * 6, "hot")] * 5
    docs_df = create_documents_df(
        spark, [(doc_id, text, None, source) for doc_id, text, source in docs]
    )
    plan_df = queries.standard_mix(docs_df)

    assert_standard_mix(plan_df, docs)
    assert Counter(rows(plan_df)) == Counter(
        rows(queries.standard_mix(docs_df.repartition(5)))
    )
    mixed_df = mixing.apply_mix(docs_df, plan_df)
    assert mixed_df.columns == docs_df.columns
    expected = Counter(
        row.doc_id for row in plan_df.collect() for _ in range(row.copies)
    )
    assert Counter(row[0] for row in rows(mixed_df, "doc_id")) == expected


def test_plan_mix_uses_table_weights_and_seed(spark):
    docs_df = create_documents_df(
        spark, [(n, "w w", None, "abc"[n % 3]) for n in range(300)]
    )
    weights = mixing.table_weights(
        table(spark, "source string, weight int", [("a", 5), ("b", 1)])
    )
    first_plan_df, second_plan_df = (
        mixing.plan_mix(docs_df, weights, seed=seed) for seed in (1, 2)
    )
    sampled_sizes = collect_by_key(
        first_plan_df.groupBy("source").sum("taken"), "source", "sum(taken)"
    )
    assert sampled_sizes == {"a": 500, "b": 100, "c": 0}
    assert set(rows(first_plan_df)) != set(rows(second_plan_df))


def test_empty_input_returns_no_rows(spark):
    empty_df = create_documents_df(spark, [])
    assert rows(mixing.apply_mix(empty_df, queries.standard_mix(empty_df))) == []


def test_query_meets_targets_without_python_udfs(spark, data_dir):
    plan_df = queries.source_mix(spark, data_dir)
    assert_standard_mix(
        plan_df, select(data_dir, "SELECT doc_id, text, source FROM documents")[1]
    )
    assert not any(
        keyword in get_physical_plan(plan_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )
