"""Predefined queries that run each operator on a directory of ``<table>.parquet`` tables.

Where an operator's full output is large, the query returns sizes and digests instead, which can be
used to compare two runs or two implementations.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.llm import (
    bpe,
    chat,
    exact_dedup,
    mixing,
    near_dedup,
    neighbours,
    quality,
    secret_scan,
    toxicity,
    warc,
)
from parcelscope.llm.ranks import read_ranks
from parcelscope.sources.scratch import create_scratch_folder

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from any storage that Spark supports."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of documents labelled as high quality."""
    return (
        read_table(spark, data_dir, "labels")
        .filter(F.col("quality") == 1)
        .select("doc_id")
    )


def standard_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix with cyclic source weights 3, 1, 2, a 150% word budget and at most two epochs."""
    return mixing.plan_mix(
        docs, mixing.cyclic_weights([3, 1, 2]), budget=1.5, max_epochs=2
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, read them back and return each record's metadata."""
    folder = create_scratch_folder(spark)
    warc.write_warc(read_table(spark, data_dir, "pages"), folder)
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return warc.read_warc(spark, folder, payloads=False).select(*columns)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether the document is kept."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))


def perplexity_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model of trusted text and whether it is kept."""
    docs = read_table(spark, data_dir, "documents")
    return quality.classify_quality(docs, trusted_ids(spark, data_dir))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, and count and hash the fixed-format ones.

    A fixed-format secret spans its full match, so an assignment includes both name and value.
    """
    docs = read_table(spark, data_dir, "documents")

    def to_match_span(secret: Column) -> Column:
        rank = F.array_position(
            F.lit(list(secret_scan.SECRET_KINDS)), secret["kind"]
        ).alias("rank")
        other_fields = (secret[name].alias(name) for name in ("end", "kind"))
        return F.struct(secret["match_start"].alias("start"), rank, *other_fields)

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("matches", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(spans, ",")

    findings = secret_scan.find_secrets(docs, secret_scan.build_corpus_dictionary(docs))
    return findings.withColumn(
        "matches", F.sort_array(F.transform("secrets", to_match_span))
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.SECRET_FORMATS
        ),
        F.sha2(format_spans(filter_by_kind(*secret_scan.SECRET_FORMATS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("matches")).alias("spans"),
        F.array_max("secrets.log10_guesses").alias("max_log10_guesses"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; report its token count and digests of both results."""
    docs = read_table(spark, data_dir, "documents")
    decimal_ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return bpe.encode(docs, read_ranks(MULTILINGUAL_RANKS), and_decode=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(decimal_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours by cosine similarity for every fiftieth ``vec_id``."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % 50 == 0), k=5
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, decode them from their token ids and masks, and return digests."""
    ranks = read_ranks(MULTILINGUAL_RANKS)
    return chat.compute_digests(
        chat.decode_chats(chat.format_chats(turns, ranks), ranks)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation under :func:`standard_mix`."""
    return standard_mix(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (five-word shingles, Jaccard >= 0.75)."""
    return near_dedup.find_near_duplicates(read_table(spark, data_dir, "documents"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. A quarter of the ids are held out for evaluation."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = toxicity.train(docs, labels.filter(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
        F.size("passages").alias("n_passages"),
    )
