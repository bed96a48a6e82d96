"""Tests for secret scanning. All passwords, keys and tokens in this file are fake."""

import hashlib
import re
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from parcelscope.llm import guess_cost, queries
from parcelscope.llm.guess_cost import min_cost_segmentation, build_ranked_dictionary
from parcelscope.llm.secret_scan import build_corpus_dictionary, find_secrets
from tests.llm.corpus import create_documents_df
from tests.llm.plain_sql import select
from tests.support import collect_by_key, rows

RANKED_DICTIONARY = build_ranked_dictionary()
HEX = "0123456789abcdef01234567"


def extract_secrets(
    spark, texts: list[str | None], dictionary=RANKED_DICTIONARY
) -> list[list[tuple[str, str]]]:
    docs_df = create_documents_df(spark, list(enumerate(texts)))
    secrets_by_doc = collect_by_key(
        find_secrets(docs_df, dictionary), "doc_id", "secrets"
    )
    return [
        [(s.kind, text[s.start : s.end]) for s in secrets_by_doc[n]]
        for n, text in enumerate(texts)
    ]


@pytest.mark.parametrize(
    "value, pieces",
    [
        ("", []),
        ("P@ssw0rd", [("P@ssw0rd", "word")]),
        ("summer1999-12-31", [("summer", "word"), ("1999-12-31", "date")]),
        ("qwertyuiop", [("qwertyuiop", "walk")]),
        ("xk9xk9xk9xk9", [("xk9xk9xk9xk9", "repeat")]),
        (
            "dragon#q8Zmonkey",
            [("dragon", "word"), ("#q8Z", "brute"), ("monkey", "word")],
        ),
    ],
)
def test_segmentation_matches_known_examples(value, pieces):
    segments = min_cost_segmentation(value.encode(), RANKED_DICTIONARY)
    assert [
        (value[segment.start : segment.end], segment.pattern) for segment in segments
    ] == pieces


@settings(deadline=None)
@given(st.lists(st.sampled_from("pass word 2001 0102 asdf zz Q é".split()), max_size=7))
def test_segmentation_has_minimum_cost(parts):
    value = "".join(parts).encode()
    pattern_matches = guess_cost.find_pattern_matches(value, RANKED_DICTIONARY)

    @cache
    def min_cost_from(start: int) -> float:
        ends = range(start + 1, len(value) + 1)
        transitions = [(end, (end - start) * guess_cost.BYTE_COST) for end in ends]
        transitions += [
            (segment.end, segment.cost)
            for segment in pattern_matches
            if segment.start == start
        ]
        total_costs = (
            guess_cost.SEGMENT_COST + cost + min_cost_from(end)
            for end, cost in transitions
        )
        return min(total_costs, default=0)

    segments = min_cost_segmentation(value, RANKED_DICTIONARY)
    assert b"".join(value[segment.start : segment.end] for segment in segments) == value
    assert sum(segment.cost for segment in segments) == pytest.approx(min_cost_from(0))


def test_detects_fixed_secret_patterns(spark):
    cases = {
        f'é😀 "API_Key" :  "{HEX}"': [("assign", HEX), ("hex", HEX)],
        "AKIA" + "Q7" * 8 + " AKIA" + "Q" * 15: [("access", "AKIA" + "Q7" * 8)],
        f"{HEX[1:]} {HEX.upper()} passwd=abcde": [],
        "password=changeme": [("assign", "changeme")],
        "token=token = aaaaaaaa": [],
        "toKen=aaaaaaaa secret\n=aaaaaaaa": [],
    }
    assert extract_secrets(spark, list(cases)) == list(cases.values())


def test_detects_hard_to_guess_values_in_credential_contexts_and_ignores_placeholders(
    spark,
):
    cases = {
        "my password is vX7#pL2q.": [("credential", "vX7#pL2q")],
        "db://app:Zr8!kq2Lm@host/x": [("credential", "Zr8!kq2Lm")],
        "pwd = 'j4 Tq zW9 ux'": [("credential", "j4 Tq zW9 ux")],
        "secret=abc123xyz!Q7#": [
            ("assign", "abc123xyz"),
            ("credential", "abc123xyz!Q7#"),
        ],
        "the password is required. Bearer xxxxxxxxxxxxxxxx, pwd=changeme": [],
        "vX7#pL2q stands in no such place": [],
    }
    assert extract_secrets(spark, list(cases)) == list(cases.values())


def test_corpus_dictionary_suppresses_common_words_but_not_frequently_leaked_keys(
    spark,
):
    texts = ["pwd: abgelaufen, pwd: q7zk2vx9"] * 6 + [
        "Der Code q7zk2vx9 ist abgelaufen."
    ] * 6
    dictionary = build_corpus_dictionary(
        create_documents_df(spark, list(enumerate(texts)))
    )
    assert len(extract_secrets(spark, texts)[0]) == 2
    assert extract_secrets(spark, texts, dictionary)[0] == [("credential", "q7zk2vx9")]


def test_detects_frequently_duplicated_alphabetic_password_in_every_document(spark):
    cases = {
        "é db://app:kqzvhxwmtjrb@host/x": "kqzvhxwmtjrb",
        "pwd=ndwqzkfyvbxu": "ndwqzkfyvbxu",
        "The password is xjfbqzrvmkwy. Once more: xjfbqzrvmkwy": "xjfbqzrvmkwy",
    }
    texts = list(cases) * 20
    dictionary = build_corpus_dictionary(
        create_documents_df(spark, list(enumerate(texts)))
    )
    assert extract_secrets(spark, texts, dictionary) == [
        [("credential", cases[t])] for t in texts
    ]


def test_handles_edge_case_rows(spark):
    texts = [None, "", "é " * 1_000_000 + HEX, "f" * 100_000]
    assert extract_secrets(spark, texts) == [
        [],
        [],
        [("hex", HEX)],
        [("hex", texts[3])],
    ]
    duplicates_df = create_documents_df(spark, [(None, HEX), (1, HEX), (1, HEX)])
    assert [
        len(secrets)
        for _, secrets in rows(find_secrets(duplicates_df, RANKED_DICTIONARY))
    ] == [1, 1, 1]
    empty_df = create_documents_df(spark, [])
    assert rows(find_secrets(empty_df, build_corpus_dictionary(empty_df))) == []


def test_query_reports_full_match_spans_sorted_by_start_offset(spark, tmp_path):
    cases = {
        f'é😀 "API_Key" :  "{HEX}"': "assign:4:41,hex:17:41",
        f"{HEX}apikey=abcdef": "hex:0:25,assign:24:37",
        "AKIA" + "Q7" * 8 + "TOKEN=abcdef": "access:0:25,assign:20:32",
        "password=abcde": "",
        None: "",
    }
    create_documents_df(spark, list(enumerate(cases))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = collect_by_key(
        queries.secret_spans(spark, tmp_path), "doc_id", "spans", "base_sha256"
    )
    expected = [
        (spans, hashlib.sha256(spans.encode()).hexdigest()) for spans in cases.values()
    ]
    assert actual == dict(enumerate(expected))


def test_query_matches_reference_regexes(spark, data_dir):
    keyword_pattern = "(?ai)(password|passwd|secret|token|api_?key)"
    rules = [
        (
            "assign",
            keyword_pattern + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    expected = {}
    for doc_id, text in select(data_dir, "SELECT doc_id, text FROM documents")[1]:
        spans_per_rule = [
            [
                (kind, *m.span())
                for m in re.finditer(pattern, text)
                if len(m[group]) >= min_length
            ]
            for kind, pattern, group, min_length in rules
        ]
        sorted_spans = sorted(sum(spans_per_rule, []), key=lambda span: span[1])
        serialized = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in sorted_spans
        )
        expected[doc_id] = (
            *map(len, spans_per_rule),
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        )
    columns = ["n_assign", "n_access", "n_hex", "base_sha256", "spans"]
    assert (
        collect_by_key(queries.secret_spans(spark, data_dir), "doc_id", *columns)
        == expected
    )
    assert any(row[-1] for row in expected.values())
