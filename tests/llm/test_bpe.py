import hashlib
import random
import sys
import unicodedata

import pytest
import tiktoken

from parcelscope.llm import bpe, queries
from parcelscope.llm.ranks import SPLIT_PATTERN, read_ranks
from tests.llm.corpus import create_documents_df, prose, table
from tests.llm.plain_sql import select
from tests.support import collect_by_key, rows

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(queries.MULTILINGUAL_RANKS)


def build_tiktoken_encoder(ranks):
    options = {"pat_str": SPLIT_PATTERN, "mergeable_ranks": ranks, "special_tokens": {}}
    return tiktoken.Encoding("own", **options).encode_ordinary


def assert_matches_tiktoken(spark, ranks, texts):
    encoded_df = bpe.encode(
        create_documents_df(spark, list(enumerate(texts))), ranks, and_decode=True
    )
    actual = collect_by_key(encoded_df, "doc_id", "token_ids", "decoded")
    encode = build_tiktoken_encoder(ranks)
    mismatches = [
        i
        for i, t in enumerate(texts)
        if actual[i] != (encode(t or ""), (t or "").encode())
    ]
    assert not mismatches, ascii(texts[mismatches[0]][:200])


def test_merges_leftmost_lowest_rank_pair_first(spark):
    ranks = SINGLE_BYTE_RANKS | {
        b"bc": 256,
        b"aa": 257,
        b"ab": 258,
        b"abc": 259,
        b"xyz": 260,
    }
    docs_df = create_documents_df(
        spark, [(1, "aaa"), (2, "abcab"), (3, "aabc"), (4, "xyz"), (5, "xyzz")]
    )
    assert collect_by_key(bpe.encode(docs_df, ranks), "doc_id", "token_ids") == {
        1: [257, 97],
        2: [259, 258],
        3: [257, 256],
        4: [260],
        5: [120, 121, 122, 122],
    }


def test_edge_case_texts_match_tiktoken(spark, ranks):
    rng = random.Random(0)
    parts = [
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\x1c",
        "\x85",
        "\xa0",
        "\u2003",
        "\x00",
        "'s",
        "'",
    ]
    parts += [
        "'ll",
        "a",
        "The",
        "ß",
        "漢字",
        "😀",
        "e\u0301",
        "12",
        "٣",
        "!?",
        "<|endoftext|>",
    ]
    random_texts = [
        "".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(1500)
    ]
    max_length = bpe.MAX_QUERY_WORD_LENGTH
    letters = "".join(filter(str.isalpha, prose(1, 4000)))
    long_texts = [letters[:max_length], letters[: max_length + 1], letters]
    long_texts += ["a" * 200_001, "=" * 5000, " " * 3000 + "x"]
    assert_matches_tiktoken(
        spark, ranks, [None, "", *random_texts, *long_texts, prose(2, 200_000)]
    )


def test_all_assigned_unicode_characters_match_tiktoken(spark, ranks):
    characters = map(chr, range(sys.maxunicode + 1))
    assigned = [
        c for c in characters if unicodedata.category(c) not in ("Cn", "Co", "Cs")
    ]
    texts = [
        "'s".join(assigned[start : start + 500])
        for start in range(0, len(assigned), 500)
    ]
    assert_matches_tiktoken(spark, ranks, texts)


def test_encode_handles_duplicates_nulls_passthrough_columns_and_empty_input(spark):
    docs_df = create_documents_df(spark, [(1, "a"), (1, "a"), (None, "")])
    actual = rows(
        bpe.encode(docs_df, SINGLE_BYTE_RANKS, carry=["doc_id", "text", "tokens"])
    )
    assert actual == [
        (1, "a", "extra", [97]),
        (1, "a", "extra", [97]),
        (None, "", "extra", []),
    ]
    assert rows(
        bpe.encode(create_documents_df(spark, [(1, None)]), SINGLE_BYTE_RANKS)
    ) == [(1, [])]
    assert rows(bpe.encode(create_documents_df(spark, []), SINGLE_BYTE_RANKS)) == []


def test_decode_handles_empty_null_and_unknown_token_ids(spark):
    token_rows = [
        (1, [104, 105, 195]),
        (2, []),
        (3, None),
        (4, [104, 999]),
        (5, [None]),
    ]
    decoded_df = bpe.decode(
        table(spark, "doc_id long, token_ids array<int>", token_rows), SINGLE_BYTE_RANKS
    )
    assert collect_by_key(decoded_df, "doc_id", "decoded") == {
        1: b"hi\xc3",
        2: b"",
        3: b"",
        4: None,
        5: None,
    }


def test_round_trip_query_matches_tiktoken(spark, data_dir, ranks):
    def hash_text(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    expected = {}
    encode = build_tiktoken_encoder(ranks)
    for doc_id, text in select(data_dir, "SELECT doc_id, text FROM documents")[1]:
        ids = encode(text)
        expected[doc_id] = (
            len(ids),
            hash_text(",".join(map(str, ids))),
            hash_text(text),
        )
    columns = ["n_tokens", "ids_sha256", "decoded_sha256"]
    assert (
        collect_by_key(queries.bpe_round_trip(spark, data_dir), "doc_id", *columns)
        == expected
    )
