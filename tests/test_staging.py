from datetime import datetime

from parcelscope.functions.times import parse_timestamp
from parcelscope.operators.staging import Staging
from tests.support import collect_by_key, collect_single_row, rows


def test_parse_timestamp_accepts_only_valid_values_in_exact_format(spark):
    valid = ["2017-01-31 23:59:59", "2016-02-29 00:00:00", "2017-10-15 00:30:00"]
    # Synthetic values, deliberately malformed for this test.
    invalid = [
        *(
            None,
            "",
            "sem data",
            "0000-00-00 00:00:00",
            "0000-01-01 00:00:00",
            "2017-01-31",
        ),
        *(
            "2017-02-29 00:00:00",
            "2017-01-31 24:00:00",
            "2017-01-31 23:59:60",
            "2017-1-31 1:02:03",
        ),
        *(" 2017-01-31 23:59:59", "2017-01-31 23:59:59\n", "2017-01-31T23:59:59"),
        *("2017-01-31 23:59:5Z", "2017-01-31 23:59:5 ", "2017-01-31 23:59:59.5"),
    ]
    df = spark.createDataFrame([(text,) for text in valid + invalid], "text string")
    parsed = collect_by_key(
        df.withColumn("time", parse_timestamp("text")), "text", "time"
    )
    assert parsed == dict.fromkeys(invalid) | {
        t: datetime.fromisoformat(t) for t in valid
    }


def test_parse_timestamp_leaves_timestamp_column_unchanged(spark):
    timestamp = datetime(2017, 10, 15, 0, 30)
    df = spark.createDataFrame([(timestamp,)], "time timestamp_ntz")
    assert rows(df.select(parse_timestamp("time"))) == [(timestamp,)]


def test_keeps_latest_review_per_order(market):
    market.review("newer", 5, "2018-01-01 00:00:00")
    market.review("newer", 2, "2018-01-02 00:00:00")
    market.review("undated", 1, "sem data")
    market.review("undated", 5, "2030-01-01 00:00:00")
    market.review("tied", 3, review_id="b")
    market.review("tied", 4, review_id="a")
    market.review("unscored", 5, "2018-01-01 00:00:00")
    market.review("unscored", None, "2018-01-02 00:00:00")
    scores = collect_by_key(
        Staging(market.save())["order_reviews"], "order_id", "review_score"
    )
    assert scores == {"newer": 2, "undated": 1, "tied": 4, "unscored": None}


def test_centroid_includes_duplicate_points(market):
    market.point(1, 0.0, 4.0, "TO")
    market.point(1, 0.0, 4.0, "TO")
    market.point(1, 3.0, None, "sp")
    assert rows(Staging(market.save())["geolocation"]) == [(1, 1.0, 4.0, "sp")]


def test_address_normalization_trims_spaces_and_preserves_tabs_and_accents(market):
    market.add("raw_customers", "c", "u", 1234, "  SÃO  Paulo\t ", " sp ")
    customer = collect_single_row(Staging(market.save())["customers"])
    assert customer == ("c", "u", "1234", "são  paulo\t", "SP")


def test_category_translation_requires_exact_match(market, either_size):
    market.product("known", "cozinha", "kitchen")
    market.product("other_case", "Cozinha")
    market.product("none")
    products = Staging(market.save())["products"]
    assert collect_by_key(products, "product_id", "categoria_en", "categoria_pt") == {
        "known": ("kitchen", "cozinha"),
        "other_case": ("unknown", "Cozinha"),
        "none": ("unknown", "unknown"),
    }
