"""Graph traversal to arbitrary depth in O(log depth) iterations.

Each iteration is checkpointed to scratch space to truncate lineage, so a lost executor costs at most one iteration.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.columns import col
from vitrine.operators.projection import union_tables
from vitrine.operators.skew import balanced_join
from vitrine.parallel import pickle_module_by_value
from vitrine.storage import ScratchSpace, materialize

pickle_module_by_value(__name__)

# Maximum number of edges a task holds in memory at a time.
LINKS_PER_CHUNK = 1_000_000


def connected_components(
    edges: DataFrame, src_column: str, dst_column: str, chunk: int = LINKS_PER_CHUNK
) -> DataFrame:
    """Label every `node` of an undirected graph with the minimum node ID in its `component`.

    Iterations alternate the large-star and small-star steps of Kiveris et al. (2014). Large-star is an
    aggregation and a balanced join. Small-star merges edges locally within each task, which also
    reduces a high-degree node to at most one edge per chunk before the shuffle by node.
    """

    def merge_within_partitions(df: DataFrame) -> DataFrame:
        return df.mapInArrow(lambda batches: _merge_chunks(batches, chunk), df.schema)

    with ScratchSpace(edges.sparkSession, "components") as scratch:
        parents_df = edges.select(
            col(src_column).alias("node"), col(dst_column).alias("parent")
        ).dropna()
        while True:
            parents_df = scratch.save(merge_within_partitions(parents_df))
            labels_df = scratch.save(
                parents_df.groupBy("node").agg(
                    F.min("parent").alias("component"), F.max("parent").alias("highest")
                )
            )
            # Roots have self-loops, so once every node has a single parent, all parents are roots.
            if labels_df.filter("component <> highest").isEmpty():
                return materialize(labels_df.drop("highest"), "labels")
            joined_df = balanced_join(
                parents_df,
                labels_df.selectExpr("node AS parent", "component"),
                "parent",
            )
            parents_df = (
                joined_df.selectExpr("node", "component AS parent")
                .repartition("node")
                .sortWithinPartitions("node")
            )


def _merge_chunks(
    batches: Iterator[pa.RecordBatch], chunk: int
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        if sum(map(len, buffer)) >= chunk:
            yield _to_star_edges(pa.Table.from_batches(buffer))
            # Overlap chunks by one edge so that the parents of a node on the boundary stay connected.
            buffer = [buffer[-1][-1:]]
        buffer.append(batch)
    if buffer:
        yield _to_star_edges(pa.Table.from_batches(buffer))


def _to_star_edges(edges: pa.Table) -> pa.RecordBatch:
    """Return one edge from each node to the minimum node in its local connected component."""
    nodes = pc.unique(
        pa.chunked_array(edges["node"].chunks + edges["parent"].chunks)
    ).sort()
    endpoints = np.stack(
        [pc.index_in(column, nodes).to_numpy() for column in edges.columns]
    )
    root = np.arange(len(nodes))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    return pa.record_batch([nodes, nodes.take(root)], ["node", "parent"])


def follow_chains(
    edges: DataFrame, node_column: str, successor_column: str
) -> DataFrame:
    """Resolve each node's successor chain to its terminal node. `edges` must have one row per node.

    Returns `node`, `outcome`, `last` and `hops`. The outcome is `ends` if the chain reaches a node
    without a successor, `broken` if it reaches an unknown node, and `loop` otherwise. `last` and `hops`
    are null unless the outcome is `ends`. Each iteration triples the distance covered by unresolved chains.
    """
    initial_df = edges.select(
        col(node_column).alias("node"),
        F.when(col(successor_column).isNull(), "ends").alias("outcome"),
        F.coalesce(col(successor_column), col(node_column)).alias("last"),
        col(successor_column).isNotNull().cast("bigint").alias("hops"),
    )
    with ScratchSpace(edges.sparkSession, "chains") as scratch:
        resolved_dfs, current_df = [], scratch.save(initial_df)
        while True:
            extended_df = _extend_chains(
                current_df.filter("outcome IS NULL"),
                union_tables([*resolved_dfs, current_df]),
            )
            resolved_dfs.append(current_df.filter("outcome IS NOT NULL"))
            current_df = scratch.save(extended_df)
            # Every unresolved acyclic chain contains a subchain that the next iteration resolves,
            # so if an iteration resolves nothing, all remaining chains lead into cycles.
            resolved_count, total_count = current_df.agg(
                F.count("outcome"), F.count("*")
            ).first()
            if resolved_count in (0, total_count):
                break

        terminates = F.col("outcome") == "ends"
        result_df = union_tables([*resolved_dfs, current_df]).select(
            "node",
            F.coalesce("outcome", F.lit("loop")).alias("outcome"),
            *(F.when(terminates, F.col(name)).alias(name) for name in ("last", "hops")),
        )
        return materialize(result_df, "ends")


def _extend_chains(chains: DataFrame, known_paths: DataFrame) -> DataFrame:
    """Extend each unresolved chain twice by the known path from its last node (pointer jumping)."""
    next_df = known_paths.select(
        F.col("node").alias("last"), F.struct("outcome", "last", "hops").alias("next")
    )
    for _ in range(2):
        chains = balanced_join(chains, next_df, "last", "left").selectExpr(
            "node",
            "IF(next IS NULL, 'broken', next.outcome) AS outcome",
            "coalesce(next.last, last) AS last",
            "hops + next.hops AS hops",
        )
    return chains
