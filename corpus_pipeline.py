"""Convert raw documents to training tokens: filter, deduplicate (exact and near), mix and encode.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. All but
the last return the ``documents`` schema; any other input column is dropped. Empty input produces
empty output. The filtering stages drop rows with a null ``doc_id``, since it is the join key for
their results. See the operator modules for how null texts, languages and sources are handled.

Run it as ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``.
"""

import sys

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelscope.llm import bpe, exact_dedup, mixing, near_dedup, quality, queries
from parcelscope.llm.ranks import read_ranks
from parcelscope.llm.scratch import materialize
from parcelscope.session import get_spark
from parcelscope.sources.scratch import IterationCheckpointer, scratch_scope

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop empty documents and outliers under a model trained on the trusted documents."""
    return _filter_kept_docs(
        docs, quality.classify_quality(docs, queries.trusted_ids(spark, sf_dir))
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the largest ``doc_id``, then keep one row per id."""
    deduped_df = _filter_kept_docs(docs, exact_dedup.exact_duplicates(docs))
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy(*COLUMNS[1:]))
    return (
        deduped_df.withColumn("number", row_number)
        .filter(F.col("number") == 1)
        .drop("number")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each near-duplicate cluster."""
    return _filter_kept_docs(docs, near_dedup.find_near_duplicates(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the standard mix; each may appear zero or more times."""
    return mixing.apply_mix(docs.select(COLUMNS), queries.standard_mix(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's BPE token ids, token count and the SHA-256 of the decoded text."""
    passthrough_cols = ["doc_id", "lang", "source"]
    encoded_df = bpe.encode(
        docs, read_ranks(queries.MULTILINGUAL_RANKS), passthrough_cols, and_decode=True
    )
    return encoded_df.select(
        *passthrough_cols,
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mix", mix_sources),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents.parquet``, materializing each stage's output.

    Each checkpoint is about as large as the corpus, so it is deleted once the next is written.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer()
    for _, stage in STAGES:
        with checkpointer.next_folder(spark) as checkpoint_dir, scratch_scope():
            docs = materialize(stage(spark, docs, sf_dir), checkpoint_dir)
    return docs


def _filter_kept_docs(docs: DataFrame, keep_flags_df: DataFrame) -> DataFrame:
    kept_ids_df = keep_flags_df.filter("kept").select("doc_id")
    # A shuffle hash join builds its hash table from the ids alone and avoids sorting the texts.
    return docs.select(COLUMNS).join(
        kept_ids_df.hint("shuffle_hash"), "doc_id", "left_semi"
    )


if __name__ == "__main__":
    data_dir, output_dir = sys.argv[1:]
    run(get_spark(), data_dir).write.parquet(output_dir)
