from collections import Counter

import pytest

from parcelscope.llm import subsets
from parcelscope.llm.subsets import Subset
from tests.llm.corpus import create_documents_df, table
from tests.support import get_physical_plan, rows


@pytest.mark.parametrize("words", [1, subsets.BITMAP_WORDS])
def test_subset_is_exact_regardless_of_bitmap_saturation(spark, monkeypatch, words):
    monkeypatch.setattr(subsets, "BITMAP_WORDS", words)
    subset_ids = [*range(-150, 150, 3), 3, None, 10_000]
    doc_ids = [*range(-200, 200), 3, 4, None]
    subset = Subset(table(spark, "doc_id int", [(n,) for n in subset_ids]))
    docs_df = create_documents_df(spark, [(n, "text") for n in doc_ids]).selectExpr(
        "*", "0 AS _word"
    )

    assert subset.of(docs_df).columns == docs_df.columns
    expected = Counter((n,) for n in doc_ids if n is not None and n in subset_ids)
    assert Counter(rows(subset.of(docs_df), "doc_id")) == expected


def test_empty_subset_returns_no_rows(spark):
    assert (
        rows(
            Subset(table(spark, "doc_id long", [])).of(
                create_documents_df(spark, [(1, "a")])
            )
        )
        == []
    )


def test_bitmap_filter_is_applied_before_shuffle(spark, nothing_is_small):
    docs_df = create_documents_df(spark, [(1, "a"), (2, "b")])
    plan = get_physical_plan(Subset(docs_df).of(docs_df))
    operators = ["ShuffledHashJoin", "Exchange hashpartitioning", "BroadcastHashJoin"]
    assert sorted(operators, key=plan.index) == operators
