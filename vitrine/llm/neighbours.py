"""Approximate nearest neighbour search by inner product, using an inverted file (IVF) index with blockwise scans.

Each vector is rotated, split into column blocks and assigned to its nearest centroid. A query scans its closest
lists first, then uses the k-th best score as a threshold to prune most candidates in the remaining lists early.
The number of lists to probe is calibrated against brute-force search.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.columns import col
from vitrine.llm.dimension_scan import SphereTransform, lists_of, to_matrix, scan_tile
from vitrine.parallel import pickle_module_by_value
from vitrine.storage import ScratchSpace, materialize

pickle_module_by_value(__name__)

# A tile pairs about this many indexed vectors with as many queries, regardless of skew in list size or query load.
TILE_ROWS = 2048

_SAMPLES_PER_LIST = 32
_LLOYD_ITERATIONS = 10
_ROWS_PER_BATCH = 1024
_SCORES_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index: a materialized table of vectors with their `list_id` and blocks, plus a model of bounded size."""

    entries: DataFrame
    sphere: SphereTransform
    centroids: np.ndarray
    list_sizes: np.ndarray

    @property
    def dimensions(self) -> int:
        return len(self.sphere.rotation) - 1


def build_index(
    vectors: DataFrame,
    *,
    sample: int = 16_384,
    max_lists: int = 65_536,
    block_width: int = 32,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> VectorIndex:
    """Build an index of all valid vectors. Each k-means fit uses at most `sample` vectors, sampled by hash.

    The index has about sqrt(rows) / 2 lists, capped at `max_lists`. A single fit produces one list per 32
    sampled vectors. If more are needed, tasks subdivide each coarse list in proportion to its size.
    Rows are dropped if the id is null, or if the vector is null, zero, differs from the most common dimension,
    or contains a null or non-finite value. Rows are deduplicated by id, keeping the greatest vector.
    Other columns are ignored. Empty input produces an index that returns no results.
    """
    if sample < 1 or block_width < 1:
        raise ValueError("sample and block_width must be at least 1")
    with ScratchSpace(vectors.sparkSession, "vectors") as scratch:
        valid_df = scratch.save(
            _select_valid_vectors(vectors, id_column, vector_column)
        )
        dimension_stats = valid_df.groupBy(F.size("vector").alias("size")).agg(
            F.count("*").alias("rows"), F.max("length")
        )
        dimensions, rows, max_norm = dimension_stats.orderBy(
            F.desc("rows"), "size"
        ).first() or (0, 0, 1.0)
        valid_df = valid_df.filter(F.size("vector") == dimensions).drop("length")

        rotation = np.linalg.qr(
            np.random.default_rng(seed).standard_normal(
                (dimensions + 1, dimensions + 1)
            )
        ).Q
        sphere = SphereTransform(
            max_norm, rotation, math.ceil((dimensions + 1) / block_width)
        )
        points = (
            sphere.place(to_matrix(_sample_vectors(valid_df, sample, seed)["vector"]))
            if rows
            else rotation
        )
        target_lists = min(math.isqrt(rows) // 2, max_lists)
        coarse_centroids = _k_means(
            points, max(1, min(target_lists, len(points) // _SAMPLES_PER_LIST))
        )
        fine_centroids = [centroid[None] for centroid in coarse_centroids]
        if target_lists * _SAMPLES_PER_LIST > sample:
            sampled_df = valid_df.filter(
                F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(rows))
                < target_lists * _SAMPLES_PER_LIST
            )
            fine_centroids = _fit_fine_centroids(
                sampled_df, sphere, coarse_centroids, sample
            )
        entries = materialize(
            _assign_lists(valid_df, sphere, coarse_centroids, fine_centroids),
            "vector-index",
        )

    centroids = np.vstack(fine_centroids)
    sizes = dict(entries.groupBy("list_id").count().collect())
    return VectorIndex(
        entries,
        sphere,
        centroids,
        np.array([sizes.get(n, 0) for n in range(len(centroids))]),
    )


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    *,
    recall: float = 0.97,
    trials: int = 256,
    deviations: float = 3.0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Find the top k indexed vectors by inner product for each query, excluding the query's own id.

    Up to `trials` queries are first answered by brute force to estimate how many lists must be probed to reach
    the target `recall`. A candidate is pruned when its partial distance exceeds the threshold by `deviations`
    standard deviations; at 3, fewer than 1% of true neighbours are pruned.

    Returns `query_id`, `rank` (1-based), `vec_id` and the exact `score` in double precision. Ties go to the
    smaller id. Each query returns k rows, or all candidates if there are fewer. Queries that `build_index`
    would drop, or whose dimension differs from the index's, return no rows.
    """
    if k < 1 or trials < 1 or not 0 < recall <= 1:
        raise ValueError(
            "k and trials must be at least 1, and recall above 0 and at most 1"
        )
    with ScratchSpace(queries.sparkSession, "vector-search") as scratch:
        valid_df = _select_valid_vectors(queries, id_column, vector_column).filter(
            F.size("vector") == index.dimensions
        )
        valid_df = scratch.save(valid_df.drop("length"))
        num_probes = _estimate_probe_count(
            index, _sample_vectors(valid_df, trials, 0), k, recall
        )
        routed = scratch.save(_route_queries(valid_df, index, num_probes, k))

        def scan_lists(query_df: DataFrame, lists_column: str) -> DataFrame:
            probes = query_df.select(
                "id", "vector", "floor", F.explode(lists_column).alias("list_id")
            )
            return _scan(probes, index, k, deviations)

        initial_top_k = scratch.save(
            _top_k(scan_lists(routed.withColumn("floor", F.lit(-math.inf)), "near"), k)
        )
        thresholds = initial_top_k.filter(F.col("rank") == k).selectExpr(
            "query_id AS id", "score AS floor"
        )
        candidates = initial_top_k.drop("rank").union(
            scan_lists(routed.join(thresholds, "id"), "far")
        )
        return materialize(
            _top_k(candidates, k).select("query_id", "rank", "vec_id", "score"),
            "neighbours",
        )


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors = df.select(
        col(id_column).alias("id"),
        col(vector_column).cast("array<double>").alias("vector"),
    )
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x))
    valid_df = vectors.filter(F.col("id").isNotNull() & (norm > 0) & (norm < math.inf))
    return (
        valid_df.groupBy("id")
        .agg(F.max("vector").alias("vector"))
        .withColumn("length", norm)
    )


def _sample_vectors(vectors: DataFrame, count: int, seed: int) -> pa.Table:
    return vectors.orderBy(F.xxhash64(F.lit(seed), "id"), "id").limit(count).toArrow()


def _id_type(df: DataFrame) -> str:
    return df.schema["id"].dataType.simpleString()


def _slice_batches(
    batches: Iterator[pa.RecordBatch], rows: int = _ROWS_PER_BATCH
) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, rows)
        for batch in batches
        for start in range(0, len(batch), rows)
    )


def _nearest_centroid(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    chunks = np.array_split(points, len(points) // _ROWS_PER_BATCH + 1)
    return np.concatenate(
        [(chunk @ centroids.T - half_sq_norms).argmax(axis=1) for chunk in chunks]
    ).astype(np.int32)


def _k_means(points: np.ndarray, count: int) -> np.ndarray:
    """Run Lloyd's algorithm on the distinct points of a shuffled sample, initialized with the first `count`."""
    points = points[np.sort(np.unique(points, axis=0, return_index=True)[1])]
    centroids = points[:count].copy()
    for _ in range(_LLOYD_ITERATIONS):
        labels = _nearest_centroid(points, centroids)
        sums = np.zeros_like(centroids)
        cluster_sizes = np.bincount(labels, minlength=len(centroids))[:, None]
        np.add.at(sums, labels, points)
        np.divide(sums, cluster_sizes, out=centroids, where=cluster_sizes > 0)
    return centroids


def _fit_fine_centroids(
    sampled_df: DataFrame,
    sphere: SphereTransform,
    coarse_centroids: np.ndarray,
    sample: int,
) -> list[np.ndarray]:
    """Fit fine centroids for each coarse cluster in a task, using at most `sample` of its sampled vectors."""

    def fit_cluster(members: pa.Table) -> pa.Table:
        points = sphere.place(to_matrix(members.sort_by("turn")["vector"]))
        centroids = _k_means(points, max(1, len(points) // _SAMPLES_PER_LIST))
        return pa.table(
            {"list_id": members["list_id"][:1], "centroids": [centroids.tobytes()]}
        )

    defaults = [centroid[None] for centroid in coarse_centroids]
    rank = (
        F.row_number()
        .over(Window.partitionBy("list_id").orderBy(F.xxhash64("id"), "id"))
        .alias("turn")
    )
    members = (
        _assign_lists(sampled_df, sphere, coarse_centroids, defaults)
        .select("list_id", "vector", rank)
        .filter(F.col("turn") <= sample)
    )
    fitted = dict(
        members.groupBy("list_id")
        .applyInArrow(fit_cluster, "list_id int, centroids binary")
        .collect()
    )
    return [
        np.frombuffer(fitted.get(list_id, default)).reshape(-1, default.size)
        for list_id, default in enumerate(defaults)
    ]


def _assign_lists(
    vectors: DataFrame,
    sphere: SphereTransform,
    coarse_centroids: np.ndarray,
    fine_centroids: list[np.ndarray],
) -> DataFrame:
    """Assign each vector to the list of the nearest fine centroid within its nearest coarse cluster."""
    block_columns = [f"block_{i}" for i in range(sphere.blocks)]
    list_offsets = np.cumsum([0, *map(len, fine_centroids)])

    def get_list_ids(points: np.ndarray) -> pa.Array:
        labels = _nearest_centroid(points, coarse_centroids)
        ids = list_offsets[labels]
        for label in np.unique(labels[np.diff(list_offsets)[labels] > 1]):
            ids[labels == label] += _nearest_centroid(
                points[labels == label], fine_centroids[label]
            )
        return pa.array(ids, pa.int32())

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            points = sphere.place(to_matrix(batch["vector"]))
            new_columns = [
                get_list_ids(points),
                *map(lists_of, sphere.in_blocks(points)),
            ]
            yield pa.record_batch(
                [*batch.columns, *new_columns],
                ["id", "vector", "list_id", *block_columns],
            )

    block_schema = ", ".join(f"{name} array<float>" for name in block_columns)
    return vectors.mapInArrow(
        assign_batches,
        f"id {_id_type(vectors)}, vector array<double>, list_id int, {block_schema}",
    )


def _probe_orders(
    queries: np.ndarray, sphere: SphereTransform, centroids: np.ndarray
) -> np.ndarray:
    return np.argsort(-sphere.aim(queries) @ centroids.T, axis=1, kind="stable").astype(
        np.int32
    )


def _estimate_probe_count(
    index: VectorIndex, trials: pa.Table, k: int, recall: float
) -> int:
    """Estimate how many lists to probe, closest first, to reach the target recall on the trial queries."""
    if not len(trials):
        return 1
    ids = trials["id"].to_numpy()
    queries = to_matrix(trials["vector"])

    def brute_force_top_k(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        scores = np.full((len(ids), k), -np.inf)
        list_ids = np.zeros((len(ids), k), np.int32)
        for batch in _slice_batches(batches):
            is_self_match = ids[:, None] == batch["id"].to_numpy(zero_copy_only=False)
            scores = np.hstack(
                [
                    scores,
                    np.where(
                        is_self_match, -np.inf, queries @ to_matrix(batch["vector"]).T
                    ),
                ]
            )
            list_ids = np.hstack(
                [
                    list_ids,
                    np.broadcast_to(batch["list_id"].to_numpy(), is_self_match.shape),
                ]
            )
            top_idx = np.argpartition(-scores, k - 1, axis=1)[:, :k]
            scores = np.take_along_axis(scores, top_idx, axis=1)
            list_ids = np.take_along_axis(list_ids, top_idx, axis=1)
        is_valid = scores > -np.inf
        yield pa.record_batch(
            {
                "trial": np.nonzero(is_valid)[0],
                "list_id": list_ids[is_valid],
                "score": scores[is_valid],
            }
        )

    entries = index.entries.select("id", "vector", "list_id")
    candidates = entries.mapInArrow(
        brute_force_top_k, "trial long, list_id int, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("trial").orderBy(F.desc("score"), "list_id")
    )
    ground_truth = (
        candidates.withColumn("rank", rank).filter(F.col("rank") <= k).toArrow()
    )
    probe_ranks = _probe_orders(queries, index.sphere, index.centroids).argsort(axis=1)
    hit_ranks = probe_ranks[
        ground_truth["trial"].to_numpy(), ground_truth["list_id"].to_numpy()
    ]
    return (
        int(np.quantile(hit_ranks, recall, method="higher")) + 1
        if len(hit_ranks)
        else 1
    )


def _route_queries(
    queries: DataFrame, index: VectorIndex, num_probes: int, k: int
) -> DataFrame:
    """Add `near`, the lists to scan first (with at least k candidates), and `far`, the remaining lists to probe."""
    sphere = index.sphere
    centroids = index.centroids
    sizes = index.list_sizes

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches, _SCORES_PER_BATCH // len(centroids) + 1):
            orders = _probe_orders(to_matrix(batch["vector"]), sphere, centroids)
            cutoffs = np.maximum(
                (sizes[orders].cumsum(axis=1) <= k).sum(axis=1) + 1,
                math.isqrt(num_probes),
            )
            near = pa.array(
                [order[:cutoff] for order, cutoff in zip(orders, cutoffs)],
                pa.list_(pa.int32()),
            )
            far = pa.array(
                [order[cutoff:num_probes] for order, cutoff in zip(orders, cutoffs)],
                pa.list_(pa.int32()),
            )
            yield batch.append_column("near", near).append_column("far", far)

    return queries.mapInArrow(
        route_batches,
        f"id {_id_type(queries)}, vector array<double>, near array<int>, far array<int>",
    )


def _scan(
    probes: DataFrame, index: VectorIndex, k: int, deviations: float
) -> DataFrame:
    """Salt each list's vectors (`segments`) and queries (`parties`), and scan each pair of buckets as one tile."""
    sphere, sizes = index.sphere, index.list_sizes
    vector_buckets = pa.table(
        {
            "list_id": np.arange(len(sizes), dtype=np.int32),
            "segments": sizes // TILE_ROWS + 1,
        }
    )
    query_buckets = (
        probes.groupBy("list_id")
        .agg(F.expr(f"count(*) DIV {TILE_ROWS} + 1 AS parties"))
        .toArrow()
    )
    bucket_counts = query_buckets.join(vector_buckets, "list_id")

    def assign_tiles(df: DataFrame, salt_column: str, replica_column: str) -> DataFrame:
        joined = df.join(
            F.broadcast(df.sparkSession.createDataFrame(bucket_counts)), "list_id"
        )
        salted = joined.withColumn(salt_column, F.pmod(F.xxhash64("id"), salt_column))
        return salted.withColumn(
            replica_column, F.explode(F.sequence(F.lit(0), F.col(replica_column) - 1))
        )

    def score_tile(queries: pa.Table, segment: pa.Table) -> pa.Table:
        return scan_tile(queries, segment, sphere, k, deviations)

    tile_keys = ["list_id", "segments", "parties"]
    query_tiles = assign_tiles(probes, "parties", "segments")
    vector_tiles = assign_tiles(index.entries, "segments", "parties")
    schema = (
        f"query_id {_id_type(probes)}, vec_id {_id_type(index.entries)}, score double"
    )
    return (
        query_tiles.groupBy(*tile_keys)
        .cogroup(vector_tiles.groupBy(*tile_keys))
        .applyInArrow(score_tile, schema)
    )


def _top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.withColumn("rank", rank).filter(F.col("rank") <= k)
