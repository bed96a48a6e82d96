"""Approximate nearest neighbour search by cosine similarity, using a hierarchical k-means tree.

The tree is fitted on a bounded sample, and every row is assigned to one of its leaves. A sample of
the queries is then answered by brute force, and the number of leaves probed per query is increased
until the target recall is reached on that sample.

For the search, leaves are concatenated and partitioned into cells of about ``CELL_ROWS`` rows, which
merges small leaves and splits large ones. A query is routed to the cells that hold its leaves. A hot
cell is salted: its rows are replicated to several lanes, so every cogroup is bounded on both sides.

A row is excluded, as query or candidate, if its id or vector is null, if the vector is zero or has
a null or non-finite component, or if its dimension is not the most common one. Duplicate ids are
resolved to the smallest vector. A query never matches its own id. Ties go to the smaller id.
Without valid rows the result is empty. Other columns are ignored.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.llm import arrays
from parcelscope.llm.kmeans_tree import Tree, fit_tree
from parcelscope.llm.sampling import sample_by_hash
from parcelscope.llm.scratch import materialize
from parcelscope.operators.joins import lookup_join

CELL_ROWS = 2048
LANE_QUERIES = 2048

NEIGHBOUR_SCHEMA = "query_id long, rank int, vec_id long, score double"
_MATCH_SCHEMA = "query_id long, vec_id long, leaf int, score double"

# Matrix products have rounding error, so candidates this close to the k-th score are also rescored.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SearchPlan:
    """Search settings. ``fit_rows`` and ``calibration_queries`` cap the driver-side samples."""

    recall: float = 0.95
    branching: int = 16
    leaf_rows: int = 24
    fit_rows: int = 32_768
    calibration_queries: int = 400
    seed: int = 0


class Index(NamedTuple):
    """A k-means tree index. ``rows`` holds every valid ``vec_id, embedding`` with its ``leaf``."""

    tree: Tree
    rows: DataFrame
    leaf_sizes: np.ndarray


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, plan: SearchPlan = SearchPlan()
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for the ``k`` nearest rows found for each query.

    Both inputs have ``vec_id, embedding``. Scores are exact cosine similarities in double precision.
    """
    dim_counts = (
        _filter_valid_vectors(vectors)
        .groupBy(F.size("embedding").alias("length"))
        .count()
    )
    most_common = dim_counts.orderBy(F.desc("count"), "length").first()
    if most_common is None:
        return vectors.sparkSession.createDataFrame([], NEIGHBOUR_SCHEMA)

    def clean_vectors(rows: DataFrame) -> DataFrame:
        valid = _filter_valid_vectors(rows).filter(
            F.size("embedding") == most_common.length
        )
        return materialize(
            valid.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
        )

    index = build_index(clean_vectors(vectors), plan)
    queries = clean_vectors(queries)
    num_probes, _ = calibrate(index, queries, k, plan)
    return search(index, queries, k, num_probes)


def build_index(vectors: DataFrame, plan: SearchPlan = SearchPlan()) -> Index:
    """Fit the tree on a sample and assign every row to a leaf. Expects valid rows with unique ids."""
    sample = (
        sample_by_hash(vectors, "vec_id", plan.fit_rows, plan.seed)
        .toArrow()
        .sort_by("vec_id")
    )
    tree = fit_tree(
        _l2_normalise(_to_scaled_matrix(sample)),
        plan.branching,
        plan.leaf_rows,
        plan.seed,
    )

    def assign_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield batch.append_column(
                "leaf", pa.array(tree.descend(_to_scaled_matrix(batch)))
            )

    rows = materialize(
        vectors.mapInArrow(assign_leaves, vectors.withColumn("leaf", F.lit(0)).schema)
    )
    counts = rows.groupBy("leaf").count().toArrow()
    sizes = np.zeros(tree.leaves, np.int64)
    sizes[counts["leaf"].to_numpy()] = counts["count"].to_numpy()
    return Index(tree, rows, sizes)


def calibrate(
    index: Index, queries: DataFrame, k: int, plan: SearchPlan
) -> tuple[int, float]:
    """Return the number of leaves to probe and its recall against brute force on a query sample."""
    sample = sample_by_hash(
        queries, "vec_id", plan.calibration_queries, plan.seed + 1
    ).toArrow()
    if not len(sample):
        return 1, 1.0

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 4 * CELL_ROWS):
                block = batch.slice(start, 4 * CELL_ROWS)
                yield _select_top_k_matches(
                    sample,
                    block,
                    _l2_normalise(_to_scaled_matrix(sample))
                    @ _l2_normalise(_to_scaled_matrix(block)).T,
                    k,
                )

    ground_truth = _rank_top_k(
        index.rows.mapInArrow(search_brute_force, _MATCH_SCHEMA), k
    ).toArrow()
    query_ids = ground_truth["query_id"].to_numpy()
    leaves = ground_truth["leaf"].to_numpy()
    probes_needed = np.zeros(len(ground_truth), np.int64)
    for query_id, query in zip(sample["vec_id"].to_numpy(), _to_scaled_matrix(sample)):
        leaf_ranks = np.argsort(list(index.tree.best_bins_first(query))) + 1
        probes_needed[query_ids == query_id] = leaf_ranks[leaves[query_ids == query_id]]
    num_probes = 1
    while (hits := (probes_needed <= num_probes).sum()) < min(plan.recall, 1) * len(
        ground_truth
    ):
        num_probes = math.ceil(1.1 * num_probes)
    return num_probes, hits / len(ground_truth) if len(ground_truth) else 1.0


def search(index: Index, queries: DataFrame, k: int, num_probes: int) -> DataFrame:
    """Return the ``k`` nearest rows in each query's first ``num_probes`` leaves."""
    probes = materialize(_build_probes(index, queries, k, num_probes))
    num_lanes = F.ceil(F.count("*") / LANE_QUERIES).alias("lanes")
    lane_counts = materialize(probes.groupBy("cell").agg(num_lanes))
    salt = F.pmod(F.xxhash64("vec_id"), "lanes")
    probes = (
        lookup_join(probes, lane_counts, "cell", "vec_id")
        .withColumn("lane", salt)
        .drop("lanes")
    )

    sizes = index.leaf_sizes
    leaves = {
        "leaf": np.arange(len(sizes)),
        "first": arrays.sizes_to_offsets(sizes)[:-1],
        "size": sizes,
    }
    # Safe to broadcast: there are fewer leaves than rows in the training sample.
    layout = F.broadcast(queries.sparkSession.createDataFrame(pa.table(leaves)))
    cell = F.floor((F.col("first") + F.pmod(F.xxhash64("vec_id"), "size")) / CELL_ROWS)
    rows = index.rows.join(layout, "leaf").withColumn("cell", cell)
    rows = lookup_join(rows, lane_counts, "cell", "vec_id", "inner")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
    rows = rows.withColumn("lane", all_salts).drop("lanes")
    empty_result = arrays.arrow_schema(_MATCH_SCHEMA).empty_table()

    def search_cell(cell_queries: pa.Table, candidates: pa.Table) -> pa.Table:
        if not len(cell_queries) or not len(candidates):
            return empty_result
        query_matrix = _l2_normalise(_to_scaled_matrix(cell_queries))
        row_matrix = _l2_normalise(_to_scaled_matrix(candidates))
        query_leaves = cell_queries["leaves"].combine_chunks()
        row_leaves = candidates["leaf"].to_numpy()
        probe_queries = query_leaves.value_parent_indices().to_numpy()
        probe_leaves = query_leaves.flatten().to_numpy()
        similarities = np.full((len(cell_queries), len(candidates)), -np.inf)
        for leaf in np.unique(row_leaves):
            query_idx = probe_queries[probe_leaves == leaf]
            row_idx = np.flatnonzero(row_leaves == leaf)
            similarities[np.ix_(query_idx, row_idx)] = (
                query_matrix[query_idx] @ row_matrix[row_idx].T
            )
        return pa.table(
            _select_top_k_matches(cell_queries, candidates, similarities, k)
        )

    groups = probes.groupBy("cell", "lane").cogroup(rows.groupBy("cell", "lane"))
    ranked = _rank_top_k(groups.applyInArrow(search_cell, _MATCH_SCHEMA), k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    is_nonzero = F.exists("embedding", lambda x: x != 0)
    valid = rows.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero)
    return valid.select(F.col("vec_id").cast("long"), "embedding")


def _build_probes(
    index: Index, queries: DataFrame, k: int, num_probes: int
) -> DataFrame:
    """Return one row per query and ``cell``, with the ``leaves`` to probe in that cell."""
    tree = index.tree
    leaf_offsets = arrays.sizes_to_offsets(index.leaf_sizes)

    def route_query(query: np.ndarray) -> dict[int, list[int]]:
        """Group leaves by cell, exceeding ``num_probes`` if needed to cover ``k`` non-self rows."""
        leaves_by_cell, num_candidates = {}, 0
        for rank, leaf in enumerate(tree.best_bins_first(query)):
            if rank >= num_probes and num_candidates > k:
                break
            start, end = leaf_offsets[leaf : leaf + 2].tolist()
            if start == end:
                continue
            num_candidates += end - start
            for cell in range(start // CELL_ROWS, (end - 1) // CELL_ROWS + 1):
                leaves_by_cell.setdefault(cell, []).append(leaf)
        return leaves_by_cell

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for row, query in enumerate(_to_scaled_matrix(batch)):
                leaves_by_cell = route_query(query)
                probes = batch.take(np.full(len(leaves_by_cell), row))
                probes = probes.append_column(
                    "cell", pa.array(list(leaves_by_cell), pa.int64())
                )
                yield probes.append_column(
                    "leaves", pa.array(leaves_by_cell.values(), pa.list_(pa.int32()))
                )

    probe_columns = {
        "cell": F.lit(0).cast("long"),
        "leaves": F.lit(None).cast("array<int>"),
    }
    return queries.mapInArrow(route_batches, queries.withColumns(probe_columns).schema)


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.withColumn("rank", rank).filter(F.col("rank") <= k)


def _select_top_k_matches(
    queries: pa.Table, rows: pa.Table, similarities: np.ndarray, k: int
) -> pa.RecordBatch:
    """Return each query's top ``k`` among the rows whose approximate ``similarities`` are finite."""
    query_ids = queries["vec_id"].to_numpy()
    row_ids = rows["vec_id"].to_numpy()
    query_matrix = _to_scaled_matrix(queries)
    row_matrix = _to_scaled_matrix(rows)
    query_norms = np.linalg.norm(query_matrix, axis=1)
    row_norms = np.linalg.norm(row_matrix, axis=1)
    top_indices = []
    scores = []
    kth = max(len(rows) - k, 0)
    for query_idx, approx_scores in enumerate(similarities):
        approx_scores[row_ids == query_ids[query_idx]] = -np.inf
        candidates = np.flatnonzero(
            approx_scores > np.partition(approx_scores, kth)[kth] - _ROUNDING_TOLERANCE
        )
        dot_products = (row_matrix[candidates] * query_matrix[query_idx]).sum(axis=1)
        exact_scores = dot_products / (row_norms[candidates] * query_norms[query_idx])
        order = np.lexsort((row_ids[candidates], -exact_scores))[:k]
        top_indices.append(candidates[order])
        scores.append(exact_scores[order])
    match_query_ids = np.repeat(query_ids, list(map(len, top_indices)))
    top_indices = np.concatenate(top_indices)
    columns = [
        match_query_ids,
        row_ids[top_indices],
        rows["leaf"].to_numpy()[top_indices],
        np.concatenate(scores),
    ]
    return pa.record_batch(columns, ["query_id", "vec_id", "leaf", "score"])


def _to_scaled_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Return the vectors as float64, each scaled by a power of two so squaring cannot overflow."""
    flat = pc.list_flatten(rows["embedding"])
    matrix = flat.to_numpy().astype(np.float64).reshape(len(rows), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalise(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
