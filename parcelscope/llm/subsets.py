"""Filter a corpus by document id without shuffling all of its text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.scratch import materialize

# Maximum number of 64-bit words (one per row) in the bitmap, regardless of the number of ids.
BITMAP_WORDS = 2**20


class Subset:
    """A set of documents selected by ``doc_id``. Null ids match nothing and duplicates count once.

    A broadcast bitmap of the hashed ids drops most non-matching rows before the shuffle, and a
    semi join removes the false positives. With tens of millions of ids the bitmap is less
    selective, which affects performance but not correctness.
    """

    def __init__(self, ids: DataFrame):
        self._ids = ids.select("doc_id")
        id_hash = F.xxhash64(F.col("doc_id").cast("long"))
        self._word = F.pmod(F.shiftright(id_hash, 6), F.lit(BITMAP_WORDS))
        self._bit = F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.pmod(id_hash, 64).cast("int")
        )
        ids_by_word = self._ids.groupBy(self._word.alias("_word"))
        self._bitmap = materialize(ids_by_word.agg(F.bit_or(self._bit).alias("_bits")))

    def of(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` that are in the subset, preserving duplicates."""
        word_idx = self._bitmap["_word"]
        bits = self._bitmap["_bits"]
        is_set = (word_idx == self._word) & (bits.bitwiseAND(self._bit) != 0)
        candidates = docs.join(F.broadcast(self._bitmap), is_set, "left_semi")
        return candidates.join(self._ids.hint("shuffle_hash"), "doc_id", "left_semi")
