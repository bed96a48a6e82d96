import hashlib
from collections import Counter, defaultdict

from parcelscope.llm import queries, sql
from parcelscope.llm.exact_dedup import MAX_DEPTH, TextIndex, exact_duplicates
from tests.llm.corpus import create_documents_df, prose
from tests.llm.plain_sql import assert_matches_sql
from tests.support import rows


def brute_force_exact_dedup(
    new_docs: list[tuple], existing_docs: list[tuple] = ()
) -> Counter:
    ids_by_text = defaultdict(list)
    for doc_id, text in [*existing_docs, *new_docs]:
        ids_by_text[(text or "").encode().lower()].append(doc_id)
    expected = Counter()
    for doc_id, text in new_docs:
        text = (text or "").encode().lower()
        canonical_id = max(
            (n for n in ids_by_text[text] if n is not None), default=None
        )
        digest = hashlib.sha256(text).hexdigest()
        expected[
            doc_id, canonical_id, len(ids_by_text[text]), doc_id == canonical_id, digest
        ] += 1
    return expected


def test_handles_edge_case_rows(spark):
    long_text = "Word " * 1_000_000
    docs = [
        *[(1, "Same"), (7, "sAME"), (7, "sAME"), (None, "same"), (2, "same ")],
        *[(3, "É"), (4, "é"), (5, None), (-6, ""), (None, "alone")],
        *[(8, long_text), (9, long_text.lower()), (10, long_text + "!")],
    ]
    actual = rows(exact_duplicates(create_documents_df(spark, docs).repartition(3)))
    assert Counter(actual) == brute_force_exact_dedup(docs)
    assert {row[:4] for row in actual} >= {
        (1, 7, 4, False),
        (3, 3, 1, True),
        (-6, 5, 2, False),
    }


def test_hash_collisions_are_resolved_by_byte_comparison(spark, tmp_path):
    docs = [(n, f"text {n % 12}") for n in range(40)]
    index = TextIndex(spark, tmp_path, key_of=lambda text: len(text) << 59)
    assert Counter(
        rows(index.insert(create_documents_df(spark, docs).repartition(4)))
    ) == brute_force_exact_dedup(docs)


def test_insert_doubles_hash_directory_and_rewrites_only_affected_buckets(
    spark, tmp_path
):
    def insert_batch(docs):
        index = TextIndex(spark, tmp_path, bucket_bytes=8000)
        actual = Counter(
            rows(index.insert(create_documents_df(spark, docs).repartition(2)))
        )
        slots = [bucket.slots(MAX_DEPTH) for bucket in index.buckets()]
        assert [0, *(s.stop for s in slots)] == [
            *(s.start for s in slots),
            2**MAX_DEPTH,
        ]
        return actual, index.buckets()

    first_batch = [(n, prose(n % 30)) for n in range(50)]
    second_batch = [(n, prose(n - 80)) for n in range(100, 300)]
    third_batch = [(-1, prose(3).upper())]

    actual, initial_buckets = insert_batch(first_batch)
    assert actual == brute_force_exact_dedup(first_batch)
    actual, split_buckets = insert_batch(second_batch)
    assert actual == brute_force_exact_dedup(second_batch, first_batch)
    assert (
        max(bucket.depth for bucket in split_buckets)
        > max(bucket.depth for bucket in initial_buckets)
        > 0
    )
    assert max(bucket.size for bucket in split_buckets) <= 8000
    actual, final_buckets = insert_batch(third_batch)
    assert actual == brute_force_exact_dedup(third_batch, first_batch + second_batch)
    assert len(set(final_buckets) - set(split_buckets)) == 1
    assert insert_batch([]) == (Counter(), final_buckets)


def test_empty_input_returns_no_rows(spark):
    assert rows(exact_duplicates(create_documents_df(spark, []))) == []


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.exact_duplicates(spark, data_dir), data_dir, sql.EXACT_DUPLICATES
    )
