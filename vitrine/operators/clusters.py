"""Cluster texts into the connected components of their similarity graph.

In a large group of near-duplicates almost every pair is similar, so enumerating them would be quadratic. As in
Afforest (Sutton, Ben-Nun and Barak, 2018), large components are first connected by a few cheap edges, here
between neighbours in the sort order of the texts and of the reversed texts. The exact search then only needs
the edges that leave each component. Large components are numbered, and each pair is compared in the join for the
highest bit in which their numbers differ, so the number of joins is logarithmic in the number of components.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.columns import col
from vitrine.functions.similarity import similarity
from vitrine.operators.graph import connected_components
from vitrine.operators.groups import rank_in_groups
from vitrine.operators.projection import union_tables
from vitrine.operators.similarity_join import similar_across, similar_pairs
from vitrine.operators.skew import balanced_join
from vitrine.storage import materialize

# Minimum size at which a component is worth excluding from the similarity self-join.
LARGE_COMPONENT_SIZE = 500
# Search for large components only if at least that many texts share a prefix or suffix of this length.
SHARED_SUBSTRING_LENGTH = 10


def similarity_clusters(
    df: DataFrame, column: str, threshold: int, mass: int = LARGE_COMPONENT_SIZE
) -> DataFrame:
    """Add each row's `cluster`, labelled by its first text in sort order. `column` must be unique and non-null."""
    remaining, edges = df.select(col(column).alias("text")), []
    members, num_components = _find_large_components(remaining, threshold, mass)
    if num_components:
        remaining = materialize(remaining.join(members, "text", "anti"), "loose-texts")
        edges += [
            members.select("text", "component"),
            similar_across(remaining, members, "text", threshold).drop("score"),
        ]
        for bit in range((num_components - 1).bit_length()):
            with_higher_bits = members.withColumn(
                "higher_bits", F.shiftright("mass", bit + 1)
            )
            low, high = (
                with_higher_bits.filter(F.bit_get("mass", F.lit(bit)) == bit_value)
                for bit_value in (0, 1)
            )
            edges.append(
                similar_across(
                    low, high, "text", threshold, within="higher_bits"
                ).select("a", "b")
            )
    edges.append(similar_pairs(remaining, "text", threshold).drop("score"))
    components = connected_components(
        union_tables(pairs.toDF("a", "b") for pairs in edges), "a", "b"
    )
    labelled = df.join(components.toDF(column, "cluster"), column, "left")
    return labelled.withColumn("cluster", F.coalesce("cluster", col(column)))


def _find_large_components(
    texts: DataFrame, threshold: int, mass: int
) -> tuple[DataFrame | None, int]:
    """Return the members of large components (`text`, `component`, `mass` index) and the component count."""
    length = F.lit(SHARED_SUBSTRING_LENGTH)
    affixes = texts.select(
        "text",
        F.explode(F.array(F.left("text", length), F.right("text", length))).alias(
            "stretch"
        ),
    )
    frequent_affixes = affixes.groupBy("stretch").count().filter(F.col("count") >= mass)
    if frequent_affixes.isEmpty():
        return None, 0

    sort_keys = F.posexplode(F.array("text", F.reverse("text"))).alias(
        "direction", "spelled"
    )
    candidates = (
        balanced_join(affixes, frequent_affixes, "stretch", "semi")
        .select("*", sort_keys)
        .distinct()
    )
    neighbours = rank_in_groups(
        candidates, ["stretch", "direction"], "spelled", previous="text"
    )
    edges = materialize(
        neighbours.filter(similarity(col("text"), col("previous")) >= threshold),
        "neighbours",
    )
    components = connected_components(edges, "text", "previous").toDF(
        "text", "component"
    )
    large_components = (
        components.groupBy("component").count().filter(F.col("count") >= mass)
    )
    ranked = rank_in_groups(
        large_components.withColumn("all", F.lit(0)), "all", "component"
    )
    component_indices = materialize(
        ranked.selectExpr("component", "position - 1 AS mass"), "masses"
    )
    return (
        materialize(
            balanced_join(components, component_indices, "component"), "mass-members"
        ),
        component_indices.count(),
    )
