"""Mix sources to target weights with capped water-filling, using only DataFrame operations.

A word budget is allocated to sources by weight. A source whose allocation exceeds ``max_epochs``
epochs is capped, and the excess is redistributed to the other sources until every target is
feasible. Each document gets one copy per full epoch of its source. The remaining fractional epoch
is filled by sampling documents in seeded random order until the target is reached, so each source
ends up within half a document of its target.

A null source is treated like any other source. A source with no words or no positive weight gets a
target of 0 and no copies. Null text has size 0. If every source is capped, the remaining budget is
unused. Every input row produces one output row, including duplicates and null ids, and the multiset
of results is independent of partitioning. Other columns are ignored.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.llm.scratch import materialize
from parcelscope.operators.joins import null_safe_join

# Each source's random order is split into 2**_RANGE_BITS hash ranges that are summed separately,
# so no window partition holds an entire source.
_RANGE_BITS = 12

WeightFunction = Callable[[DataFrame], DataFrame]


def word_count(text_col: str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text_col, F.lit(r"\S+")), F.lit(0)).cast("long")


def table_weights(weights: DataFrame) -> WeightFunction:
    """Build a weight function from a ``source, weight`` table, summing the weights per source."""
    source_weights = weights.groupBy("source").agg(F.sum("weight").alias("weight"))
    return lambda sources: null_safe_join(sources, source_weights, ["source"], "left")


def cyclic_weights(cycle: Sequence[float]) -> WeightFunction:
    """Build a weight function that assigns ``cycle`` round-robin to the sources.

    Sources are sorted in code point order, with nulls last.
    """

    def assign_weights(sources: DataFrame) -> DataFrame:
        order = F.asc_nulls_last("source")
        partitioned = sources.repartitionByRange(order).withColumn(
            "range", F.spark_partition_id()
        )
        partitioned = materialize(partitioned)
        partition_sizes = partitioned.groupBy("range").count()
        offset = F.sum("count").over(Window.orderBy("range")) - F.col("count")
        rank = (
            F.col("before")
            + F.row_number().over(Window.partitionBy("range").orderBy(order))
            - 1
        )
        weight = F.lit([float(value) for value in cycle])[
            (rank % len(cycle)).cast("int")
        ]
        with_offsets = partitioned.join(
            partition_sizes.select("range", offset.alias("before")), "range"
        )
        return with_offsets.select(*sources.columns, weight.alias("weight"))

    return assign_weights


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add a feasible ``target`` column to rows of ``source_size, weight``.

    ``budget`` is a multiple of the total source size. Each iteration caps the sources that reach
    their limit at the current level, then raises the level for the rest. The level never
    decreases, so the loop terminates.
    """
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_epochs)
    level, prev_clamped = 0.0, -1
    while True:
        is_clamped = (weight > 0) & (cap <= weight * level)
        state = sources.agg(
            F.sum("source_size").alias("size"),
            F.count_if(is_clamped).alias("clamped"),
            F.sum(F.when(is_clamped, cap).otherwise(0.0)).alias("spent"),
            F.sum(F.when((weight > 0) & ~is_clamped, weight)).alias("free_weight"),
        ).first()
        if state.clamped == prev_clamped or not state.free_weight:
            break
        level = max(level, (budget * state.size - state.spent) / state.free_weight)
        prev_clamped = state.clamped
    target = F.when(weight > 0, F.least(cap, weight * level)).otherwise(0.0)
    return sources.withColumn("target", target)


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    budget: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each ``doc_id, source, text`` row to include in the mix.

    Returns ``doc_id, size, source_size, target, taken, source, copies``, with sizes in words.
    """
    if budget < 0 or max_epochs <= 0:
        raise ValueError(
            "The budget must not be negative, and max_epochs must be positive."
        )
    sort_hash = F.xxhash64(F.lit(seed), "doc_id", "size")
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    doc_sizes = doc_sizes.withColumn(
        "stretch", F.shiftright(sort_hash, 64 - _RANGE_BITS)
    )
    sources = materialize(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    weighted = materialize(
        weight_fn(sources).withColumn("weight", F.col("weight").cast("double"))
    )

    range_sizes = doc_sizes.groupBy("source", "stretch").agg(
        F.sum("size").alias("words")
    )
    offset = F.sum("words").over(
        Window.partitionBy("source").orderBy("stretch")
    ) - F.col("words")
    range_offsets = range_sizes.select("source", "stretch", offset.alias("start"))
    range_offsets = null_safe_join(
        range_offsets, water_fill(weighted, budget, max_epochs), ["source"]
    )

    range_window = Window.partitionBy("source", "stretch").orderBy(
        sort_hash, "doc_id", "size"
    )
    running_size = F.sum("size").over(
        range_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = null_safe_join(
        doc_sizes.withColumn("so_far", running_size),
        range_offsets,
        ["source", "stretch"],
    )

    full_epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    remainder = F.col("target") - full_epochs * F.col("source_size")
    midpoint = F.col("start") + F.col("so_far") - F.col("size") / 2
    copies = (full_epochs + (midpoint < remainder).cast("long")).alias("copies")
    sampled_words = (copies * F.col("size")).alias("taken")
    return with_offsets.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", copies
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document according to its ``copies`` in the plan.

    Rows with the same id and source are treated as duplicates of one document, and its copies are
    distributed evenly among them.
    """
    keys = ["doc_id", "source"]
    copy_counts = plan.groupBy(*keys).agg(
        F.sum("copies").alias("copies"), F.count("*").alias("rows")
    )
    doc_rows = docs.select(
        *keys, F.struct(*(docs[n] for n in range(len(docs.columns)))).alias("row")
    )
    combined = doc_rows.unionByName(copy_counts, allowMissingColumns=True)
    # Sort each plan row ahead of its documents so the text is shuffled only once.
    doc_window = Window.partitionBy(*keys).orderBy(
        F.desc_nulls_last("copies"), "row.text"
    )
    running_window = doc_window.rowsBetween(Window.unboundedPreceding, 0)
    total_copies, num_rows = (
        F.first(name).over(running_window) for name in ("copies", "rows")
    )
    row_copies = F.floor(
        (total_copies + num_rows + 1 - F.row_number().over(doc_window)) / num_rows
    ).cast("int")
    with_copies = combined.select("row", row_copies.alias("share")).filter(
        F.col("row").isNotNull()
    )
    return with_copies.select(
        "row", F.explode(F.array_repeat(F.lit(0), "share"))
    ).select("row.*")
