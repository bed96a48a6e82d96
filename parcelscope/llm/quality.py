"""Quality filtering by perplexity under a model of trusted text, with per-language thresholds.

Texts are tokenized into words, runs of symbols and line breaks, preserving case. Every token of the
trusted text is in the vocabulary, identified by its 64-bit hash, with no frequency cutoff. An
out-of-vocabulary token is less likely than any known token in the same context. Repetitions absent
from the trusted text are penalised, so a run of one word is not scored as fluent.

A document is kept when its perplexity is at most its language's quantile times a tolerance, so
nothing is dropped from a corpus without outliers. The model memorises the trusted text. To avoid
biasing the quantile downwards, such text contributes its leave-one-out perplexity, and documents
that share a MinHash value are counted once.

A null text is treated as empty; texts without tokens get a perplexity but are rejected, and do not
count towards the quantiles. Null languages form their own group. Without any trusted text every
text with tokens is kept. Thresholds are inclusive. Every input row gets a result row, including
duplicate rows and null ids. Other columns are ignored.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelscope.llm import arrays, words
from parcelscope.llm.gram_counts import Encoder
from parcelscope.llm.kneser_ney import perplexities, train
from parcelscope.llm.scratch import materialize
from parcelscope.llm.subsets import Subset
from parcelscope.operators.joins import lookup_join, input_split_salt
from parcelscope.sources.files import input_bytes
from parcelscope.sources.scratch import create_scratch_folder, scratch_scope

# Quantiles are exact over log perplexities rounded to this many steps per unit, which bounds the
# distinct values that an aggregate holds for one language.
_STEPS = 1000
_FAMILY_WINDOW = 5

# Scoring shuffles about four times the stored size of its input. A larger corpus is therefore
# scored in chunks, and each chunk's temporary files are deleted before the next starts.
PORTION_BYTES = 2**25
MAX_SPLITS = 8


@dataclass(frozen=True)
class QualityRules:
    """Quality filter settings. ``tolerance=1`` keeps only documents at or below the quantile."""

    order: int = 3
    quantile: float = 0.5
    tolerance: float = 4.0


def classify_quality(
    docs: DataFrame, trusted_ids: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Train on the ``doc_id, lang, text`` rows listed in ``trusted_ids``, then classify all rows.

    Returns ``doc_id, lang, n_tokens, perplexity, max_perplexity, kept``.
    """
    scores_dir = create_scratch_folder(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "lang", "text")
    with scratch_scope():
        model = train(
            _select_encoder_input(Subset(trusted_ids).of(docs)),
            order=rules.order,
            encoder=_build_encoder(),
        )
        for chunk in _split_docs(docs):
            with scratch_scope():
                scored = materialize(
                    perplexities(_select_encoder_input(chunk), model), scores_dir
                )
    return apply_perplexity_thresholds(scored, rules, F.col("left_out")).drop(
        "left_out"
    )


def encode(docs: DataFrame) -> DataFrame:
    """Encode each document into the ``tokens`` used by the language model."""
    return _select_encoder_input(docs).mapInArrow(*_build_encoder())


def apply_perplexity_thresholds(
    scored: DataFrame, rules: QualityRules, loo_perplexity: Column | None = None
) -> DataFrame:
    """Flag ``doc_id, lang, family, n_tokens, perplexity`` rows within their language's threshold.

    ``loo_perplexity`` is the leave-one-out perplexity of rows whose text was seen in training.
    """
    loo_perplexity = (
        F.lit(None).cast("double") if loo_perplexity is None else loo_perplexity
    )
    scored = scored.withColumn("language", F.concat_ws(":", F.lit("lang"), "lang"))
    has_tokens = F.col("n_tokens") > 0
    step = F.max(
        F.round(F.log(F.coalesce(loo_perplexity, "perplexity")) * _STEPS)
    ).alias("step")
    train_count = F.count(loo_perplexity).alias("learnt")
    families = (
        scored.filter(has_tokens).groupBy("language", "family").agg(step, train_count)
    )
    # Duplicated training text leaks into its leave-one-out score, so use it only as a fallback.
    quantile_sql = f"percentile_disc({rules.quantile}) WITHIN GROUP (ORDER BY step)"
    quantile = F.expr(
        f"coalesce({quantile_sql} FILTER (WHERE learnt < 2), {quantile_sql})"
    )
    threshold = F.exp((quantile + 0.5) / _STEPS) * rules.tolerance
    thresholds = materialize(
        families.groupBy("language").agg(threshold.alias("max_perplexity"))
    )
    joined = lookup_join(scored, thresholds, "language", input_split_salt("doc_id"))
    is_kept = has_tokens & (F.col("perplexity") <= F.col("max_perplexity"))
    return joined.drop("language", "family").withColumn("kept", is_kept)


def _select_encoder_input(docs: DataFrame) -> DataFrame:
    """Select and cast the columns that the encoder reads."""
    columns = [
        F.col("doc_id").cast("long"),
        F.col("lang").cast("string"),
        words.utf8("text"),
    ]
    return docs.select(*columns)


def _build_encoder() -> Encoder:
    ddl = "doc_id long, lang string, family long, tokens binary"
    schema = arrays.arrow_schema(ddl)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, "text"):
            tokens = words.tokenize(
                batch["text"], words.WORDS_SYMBOLS_AND_LINES, lower=False
            )
            hashes = tokens.hashes()
            doc_columns = [
                batch["doc_id"],
                batch["lang"],
                _compute_family_hashes(hashes, tokens.bounds),
            ]
            yield pa.record_batch(
                [*doc_columns, arrays.binary_array(hashes, tokens.bounds)], schema
            )

    return Encoder(encode_batches, StructType.fromDDL(ddl))


def _split_docs(docs: DataFrame) -> list[DataFrame]:
    """Split the documents by id hash into disjoint DataFrames of roughly equal size."""
    size = input_bytes(docs)
    num_chunks = (
        MAX_SPLITS if size is None else min(math.ceil(size / PORTION_BYTES), MAX_SPLITS)
    )
    if num_chunks <= 1:
        return [docs]
    # Each input split holds few of a chunk's rows, so coalesce to let each task fill its blocks.
    num_tasks = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        (size or 0) // num_chunks // 2**23,
    )
    chunk_id = F.pmod(F.xxhash64("doc_id"), F.lit(num_chunks))
    return [docs.filter(chunk_id == n).coalesce(num_tasks) for n in range(num_chunks)]


def _compute_family_hashes(hashes: np.ndarray, offsets: np.ndarray) -> list[int]:
    """Return the MinHash of each text's token windows, which near duplicates usually share."""
    windows = words.window_hashes(hashes, offsets, _FAMILY_WINDOW)
    return [doc_windows.min(initial=np.iinfo(np.int64).max) for doc_windows in windows]
