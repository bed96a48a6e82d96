"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.llm.arrays import arrow_schema

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

_SYLLABLES = "ka lo mi ne ru sa ti vo ble dra".split()
_STOPWORDS = "the of and to in a is that".split()

# Column names the operators use internally, added to test inputs to catch name collisions.
CONFLICTING_COLUMN_NAMES = (
    "a b block bucket cell component copies digest entry fold key leaf members n row section shard "
    "size slot stretch target tokens toxic kept score weight"
).split()


def table(
    spark: SparkSession, ddl: str, rows: list[tuple], clash: bool = True
) -> DataFrame:
    """Create a DataFrame from ``rows``, adding columns with conflicting names if ``clash``."""
    schema = arrow_schema(ddl)
    df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
    extra_columns = [
        name for name in CONFLICTING_COLUMN_NAMES if clash and name not in schema.names
    ]
    return df.withColumns({name: F.lit("extra") for name in extra_columns})


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``doc_id, text`` rows, with optional ``lang, source``."""
    return table(spark, DOCUMENTS_SCHEMA, rows)


def prose(seed: int, words: int = 120) -> str:
    """Generate random sentences of synthetic words mixed with stopwords."""
    rng, tokens = random.Random(seed), []
    for _ in range(words):
        synthetic_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(_STOPWORDS) if rng.random() < 0.4 else synthetic_word
        word = word.capitalize() if not tokens or tokens[-1].endswith(".") else word
        tokens.append(word + rng.choices(["", ",", "."], [10, 1, 1])[0])
    return " ".join(tokens)


def replace_random_words(text: str, num_replacements: int, seed: int) -> str:
    """Return ``text`` with ``num_replacements`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_replacements):
        words[position] = f"edit{rng.getrandbits(40)}"
    return " ".join(words)
