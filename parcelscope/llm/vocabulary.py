"""Find the frequent tokens in a corpus."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.arrays import SLICE_BYTES, split_batches
from parcelscope.llm.scratch import materialize
from parcelscope.llm.words import utf8
from parcelscope.sources.scratch import scratch_scope


def frequent_tokens(
    docs: DataFrame,
    hash_tokens: Callable[[pa.Array], np.ndarray],
    min_share: float,
    min_count: int,
) -> np.ndarray:
    """Return the hashes of tokens that reach ``min_share`` and ``min_count``, most frequent first.

    ``hash_tokens`` maps an array of UTF-8 texts to the token hashes to count. Counts are exact and
    cover the whole corpus. At most ``1 / min_share`` tokens can qualify, so the result is small
    enough to send to every task.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", 16 * SLICE_BYTES):
            hashes = np.concatenate(
                [hash_tokens(chunk["text"]) for chunk in split_batches([batch], "text")]
            )
            yield pa.record_batch(
                list(np.unique(hashes, return_counts=True)), ["token", "n"]
            )

    partial = docs.select(utf8("text")).mapInArrow(
        count_partition, "token long, n long"
    )
    with scratch_scope():
        counts = materialize(partial.groupBy("token").agg(F.sum("n").alias("n")))
        total = counts.agg(F.sum("n")).first()[0] or 0
        frequent = counts.filter(
            F.col("n") >= max(min_count, min_share * total)
        ).toArrow()
    return frequent.sort_by([("n", "descending"), ("token", "ascending")])[
        "token"
    ].to_numpy()
