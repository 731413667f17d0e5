"""Approximate nearest neighbour search over unit vectors."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.merging import union_by_name
from playmart.operators.ranking import top_n_per_group
from playmart.operators.sizing import repartition_for_compute
from playmart.storage.scratch import IterationCheckpointer, materialize
from playmart.workers import ship_library

# Centroids are fitted on a sample, which these limits cap at about 130,000 vectors.
_MOST_CELLS, _SAMPLED_PER_CELL = 4096, 32
_KMEANS_ITERATIONS = 10
# Number of vectors searched by brute force to estimate how many cells a query must probe.
_NUM_TRIAL_VECTORS = 1000
_MIN_PROBES = 4
_MAX_DISTANCES_PER_BLOCK = 2**20
_NEIGHBOURS_FIELD_DDL = "found array<struct<neighbour: string, similarity: double>>"
_SIMILARITY_SENTINEL = -2.0


def find_nearest_neighbours(
    vectors: DataFrame,
    k: int,
    *,
    recall: float = 0.9,
    cell_size: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Return up to ``k`` rows of ``neighbour``, ``rank`` and cosine ``similarity`` per ``id``.

    Uses an inverted file (IVF) index: each vector is assigned to the cell of its nearest k-means
    centroid. It searches its own cell exactly, then probes the next nearest cells for candidates
    that improve on those results. The number of probes needed to reach ``recall`` is calibrated
    against brute force on a sample. Cell size grows with the square root of the number of vectors,
    which keeps the probes per vector roughly constant.

    Args:
        vectors: Rows with a string ``id`` and a unit-length ``vector``.
        cell_size: Approximate lower bound on the average number of vectors per cell.
    """
    spark = vectors.sparkSession
    num_vectors = vectors.count()
    if not num_vectors:
        return spark.createDataFrame(
            [], "id string, neighbour string, similarity double, rank int"
        )
    ship_library(spark)
    vectors = vectors.select("id", F.col("vector").cast("array<double>"))
    num_cells = min(
        math.ceil(num_vectors / cell_size), math.isqrt(num_vectors), _MOST_CELLS
    )
    hashed = vectors.withColumn(
        "lot", F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(num_vectors))
    )
    sample = hashed.filter(
        F.col("lot") < _NUM_TRIAL_VECTORS + num_cells * _SAMPLED_PER_CELL
    ).toArrow()
    sample = sample.sort_by([("lot", "ascending"), ("id", "ascending")])
    centroids = _fit_centroids(
        _to_matrix(sample["vector"])[-num_cells * _SAMPLED_PER_CELL :], num_cells
    )

    with IterationCheckpointer() as checkpointer:
        assigned = checkpointer.advance(
            vectors.withColumn("cell", _nearest_cells(centroids, 1)[0])
        )
        num_probes = _estimate_probe_count(
            assigned, sample[:_NUM_TRIAL_VECTORS], centroids, k, recall
        )
        # Salt oversized cells into parts to limit skew; probing a cell probes all of its parts.
        num_parts = F.ceil(
            F.count("*") / (4 * max(cell_size, num_vectors / num_cells))
        ).cast("int")
        cell_parts = assigned.groupBy("cell").agg(num_parts.alias("parts"))
        cell_parts = F.broadcast(spark.createDataFrame(cell_parts.toArrow()))
        salted = assigned.join(cell_parts, "cell").selectExpr(
            "id", "vector", "cell", "int(pmod(xxhash64(id), parts)) AS part"
        )
        own_cell = checkpointer.advance(_search_own_cell(salted, k))
        probed = _search_probed_cells(
            own_cell, _build_probes(own_cell, cell_parts, centroids, num_probes, k), k
        )
        pairs = union_by_name(
            df.select("id", F.inline("found")) for df in (own_cell, probed)
        )
        # Each id has few rows, so also ranking before the shuffle would only add a second sort.
        order_by = [F.desc("similarity"), "neighbour"]
        return materialize(
            top_n_per_group(
                repartition_for_compute(pairs, "id"), ["id"], order_by, k, "rank"
            )
        )


def _fit_centroids(sample: np.ndarray, num_cells: int) -> np.ndarray:
    """Fit spherical k-means. Duplicate vectors may result in fewer than ``num_cells`` centroids."""
    centroids = np.unique(sample[:num_cells], axis=0)
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _nearest_centroids(sample, centroids, 1)[:, 0], sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids


def _nearest_cells(centroids: np.ndarray, k: int) -> Column:
    def assign_cells(vectors: pa.Array) -> pa.Array:
        cells = _nearest_centroids(_to_matrix(vectors), centroids, k).astype("int32")
        return pa.ListArray.from_arrays(np.arange(len(cells) + 1) * k, cells.ravel())

    return F.arrow_udf(assign_cells, "array<int>")("vector")


def _estimate_probe_count(
    assigned: DataFrame, trials: pa.Table, centroids: np.ndarray, k: int, recall: float
) -> int:
    """Estimate how many nearest cells the trial vectors must probe to reach the target recall.

    As a safety margin for the other vectors, the trials may miss only half of the true neighbours
    that ``recall`` would allow them to miss.
    """
    if len(centroids) <= _MIN_PROBES:
        return len(centroids)
    trial_ids = trials["id"].to_pylist()
    queries = _to_matrix(trials["vector"])

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        thresholds = np.full(len(queries), _SIMILARITY_SENTINEL)
        for batch in batches:
            query_idx, match_idx, similarity = _top_k_pairs(
                queries, _to_matrix(batch["vector"]), k + 1, thresholds
            )
            min_similarity = np.full(len(queries), np.inf)
            np.minimum.at(min_similarity, query_idx, similarity)
            thresholds = np.where(
                np.bincount(query_idx, minlength=len(queries)) > k,
                min_similarity,
                thresholds,
            )
            matches = {
                "trial": query_idx,
                "cell": batch["cell"].take(match_idx),
                "similarity": similarity,
            }
            query_ids = pa.array(trial_ids, batch["id"].type).take(query_idx)
            yield pa.record_batch(matches).filter(
                pc.not_equal(query_ids, batch["id"].take(match_idx))
            )

    pairs = assigned.mapInArrow(
        search_brute_force, "trial bigint, cell int, similarity double"
    )
    ground_truth = top_n_per_group(
        pairs, ["trial"], [F.desc("similarity"), "cell"], k, "rank"
    ).toArrow()
    cell_ranks = np.argsort(np.argsort(-queries @ centroids.T, axis=1), axis=1)
    match_ranks = cell_ranks[
        ground_truth["trial"].to_numpy(), ground_truth["cell"].to_numpy()
    ]
    cutoff_rank = (
        np.quantile(match_ranks, (1 + recall) / 2, method="higher")
        if len(match_ranks)
        else 0
    )
    return max(_MIN_PROBES, 1 + int(cutoff_rank))


def _build_probes(
    own_cell: DataFrame,
    cell_parts: DataFrame,
    centroids: np.ndarray,
    num_probes: int,
    k: int,
) -> DataFrame:
    """Return one row per vector and probed part, with the similarity to exceed in ``floor``."""
    threshold = F.when(F.size("found") == k, F.array_min("found.similarity"))
    queries = own_cell.select(
        "id",
        "vector",
        F.struct("cell", "part").alias("home"),
        threshold.otherwise(_SIMILARITY_SENTINEL).alias("floor"),
    ).filter("floor < 1")
    # A vector in a sparse cell probes extra cells so that it can still find k neighbours.
    is_incomplete = F.col("floor") == _SIMILARITY_SENTINEL
    probe_counts = [
        (~is_incomplete, num_probes),
        (is_incomplete, min(len(centroids), num_probes + k)),
    ]
    cell_probes = union_by_name(
        queries.filter(condition).withColumn(
            "cell", F.explode_outer(_nearest_cells(centroids, count))
        )
        for condition, count in probe_counts
    )
    return (
        cell_probes.join(cell_parts, "cell")
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .filter(F.struct("cell", "part") != F.col("home"))
        .drop("home", "parts")
    )


def _search_own_cell(salted: DataFrame, k: int) -> DataFrame:
    def search(part: pa.Table) -> pa.Table:
        part = part.sort_by("id")
        matrix = _to_matrix(part["vector"])
        pairs = _top_k_pairs(matrix, matrix, min(k, len(part) - 1))
        return part.append_column(
            "found", _to_neighbour_lists(*pairs, part["id"], len(part))
        )

    schema = (
        f"id string, vector array<double>, cell int, part int, {_NEIGHBOURS_FIELD_DDL}"
    )
    return (
        repartition_for_compute(salted, "cell", "part")
        .groupBy("cell", "part")
        .applyInArrow(search, schema)
    )


def _search_probed_cells(own_cell: DataFrame, probes: DataFrame, k: int) -> DataFrame:
    def search(part: pa.Table) -> pa.Table:
        candidates = part.filter(pc.is_null(part["floor"])).sort_by("id")
        queries = part.filter(pc.is_valid(part["floor"]))
        candidate_matrix = _to_matrix(candidates["vector"])
        query_matrix = (
            _to_matrix(queries["vector"]) if len(queries) else candidate_matrix[:0]
        )
        pairs = _top_k_pairs(
            query_matrix, candidate_matrix, k, queries["floor"].to_numpy()
        )
        return pa.table(
            {
                "id": queries["id"],
                "found": _to_neighbour_lists(*pairs, candidates["id"], len(queries)),
            }
        )

    combined = repartition_for_compute(
        union_by_name([own_cell.drop("found"), probes]), "cell", "part"
    )
    return combined.groupBy("cell", "part").applyInArrow(
        search, f"id string, {_NEIGHBOURS_FIELD_DDL}"
    )


def _top_k_pairs(
    queries: np.ndarray,
    candidates: np.ndarray,
    k: int,
    thresholds: np.ndarray | None = None,
) -> list[np.ndarray]:
    """Return query indices, candidate indices and similarities for each query's top ``k`` matches.

    Only matches above the query's threshold are kept. Without ``thresholds``, the two matrices
    must be the same, and self-matches are excluded.
    """
    results = [(np.empty(0, "int64"), np.empty(0, "int64"), np.empty(0))]
    for rows in _iter_row_blocks(len(queries), len(candidates)):
        cosines = queries[rows] @ candidates.T
        if thresholds is None:
            cosines[np.arange(len(rows)), rows] = -np.inf
        else:
            has_match = cosines.max(axis=1) > thresholds[rows]
            rows = rows[has_match]
            cosines = cosines[has_match]
        top_idx = np.argpartition(1 - cosines, min(k, len(candidates) - 1), axis=1)[
            :, :k
        ]
        similarity = np.take_along_axis(cosines, top_idx, axis=1).round(6)
        mask = similarity > (
            _SIMILARITY_SENTINEL if thresholds is None else thresholds[rows, None]
        )
        results.append((rows.repeat(mask.sum(axis=1)), top_idx[mask], similarity[mask]))
    return [np.concatenate(column) for column in zip(*results)]


def _to_neighbour_lists(
    query_idx: np.ndarray,
    match_idx: np.ndarray,
    similarity: np.ndarray,
    ids: pa.ChunkedArray,
    num_queries: int,
) -> pa.Array:
    fields = [ids.combine_chunks().take(match_idx), pa.array(similarity)]
    pairs = pa.StructArray.from_arrays(fields, ["neighbour", "similarity"])
    return pa.ListArray.from_arrays(
        np.searchsorted(query_idx, np.arange(num_queries + 1)), pairs
    )


def _nearest_centroids(matrix: np.ndarray, centroids: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each row's ``k`` nearest centroids, unsorted."""
    nearest = np.empty((len(matrix), k), "int64")
    for rows in _iter_row_blocks(len(matrix), len(centroids)):
        nearest[rows] = np.argpartition(-matrix[rows] @ centroids.T, k - 1, axis=1)[
            :, :k
        ]
    return nearest


def _iter_row_blocks(num_rows: int, num_cols: int) -> Iterator[np.ndarray]:
    step = max(1, _MAX_DISTANCES_PER_BLOCK // num_cols)
    return (
        np.arange(start, min(start + step, num_rows))
        for start in range(0, num_rows, step)
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)
