"""Exact Jaccard self-join on word shingles, with prefix filtering under multiple global orderings (Rong et al. 2013).

Two sets that meet the threshold have overlapping prefixes under any ordering. The rarest-first ordering
builds the posting lists that generate candidate pairs. Pseudo-random orderings give additional prefixes,
all of which must also overlap before a pair's sets are fetched and intersected.

Three optimizations keep the work proportional to the corpus size, and none causes false negatives:

- A document whose entire prefix consists of shingles unique to it is pruned after one scan.
- Documents with identical sets are deduplicated before the join.
- Each posting list is first compared against one pivot, which merges a large cluster of near-duplicates
  in one pass. Only members that are still in different components are then compared pairwise.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.columns import col
from vitrine.llm.rows import (
    document_key,
    kept,
    lookup,
    packed,
    unpack_row,
    create_scratch,
)
from vitrine.llm.shingles import (
    count_unshared,
    intersection_size,
    rarest_first_prefixes,
    with_shingle_sets,
    with_sampled_shingles,
)
from vitrine.operators.graph import connected_components
from vitrine.operators.projection import union_tables
from vitrine.operators.skew import balanced_join, estimate_input_bytes
from vitrine.storage import ScratchSpace

# Pivot rounds continue while unresolved pairs per posting exceed this and each round resolves at least 10% of them.
OPEN_PAIRS_PER_ENTRY = 16
MAX_SHRINK_RATIO = 0.9
LINK_BYTES_PER_TASK = 4 << 20


@dataclass(frozen=True)
class JoinSettings:
    """Join settings. Two documents are linked if the Jaccard similarity of their sets is at least `threshold`.

    Words are split on ASCII whitespace, with A to Z lowercased. A document's set is its distinct shingles
    of `width` words, or a single shingle of all its words if it has fewer. Shingles are compared by 64-bit
    hash. `orders` is the number of global orderings, including rarest-first, and only affects performance.
    """

    width: int = 5
    threshold: float = 0.8
    orders: int = 3
    id_column: str = "doc_id"
    text_column: str = "text"

    def __post_init__(self):
        if self.width < 1 or self.orders < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "width and orders must be at least 1, and the threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    @property
    def key(self) -> Column:
        return document_key(self.id_column, self.text_column)


def jaccard_groups(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Group directly or transitively linked documents into connected components.

    Returns `doc_id`, `n_shingles`, `component_id` (the smallest id in the group) and `component_size` (its row
    count) for every input row. A text that is null or has no words has an empty set and matches no other
    document. Rows with the same id but different texts are separate documents, and null ids sort last. Other
    columns are ignored, long texts are not truncated, and empty input gives empty output.
    """
    return _assign_representatives(docs, settings).selectExpr(
        "key.id AS doc_id",
        "size AS n_shingles",
        "leader.id AS component_id",
        "members AS component_size",
    )


def jaccard_links(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> tuple[DataFrame, DataFrame]:
    """Return all links between distinct shingle sets, and the mapping from documents to sets.

    Each link has `doc_a` < `doc_b`, the smallest ids of the two sets, and their `similarity`. The second table
    maps the `doc_id` of every row with words to that smallest id, as `representative_id`. Edge cases are handled
    as in `jaccard_groups`. Unlike the groups, the links grow quadratically with the size of a near-duplicate cluster.
    """
    with create_scratch(docs.sparkSession, "jaccard-join") as scratch:
        rows, distinct_sets, prefix_join = _prepared(docs, settings, scratch)
        links = prefix_join.all_links()
        for side in "ab":
            links = balanced_join(
                links,
                distinct_sets.selectExpr(f"node AS {side}", f"key AS key_{side}"),
                side,
            )
        links = links.selectExpr(
            "least(key_a, key_b).id AS doc_a",
            "greatest(key_a, key_b).id AS doc_b",
            "similarity",
        )
        members = balanced_join(
            rows,
            distinct_sets.selectExpr("fingerprint", "key.id AS representative_id"),
            "fingerprint",
        )
        members = members.selectExpr("key.id AS doc_id", "representative_id")
        return kept(docs.sparkSession, links, "jaccard-links"), kept(
            docs.sparkSession, members, "jaccard-members"
        )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep only the row with the smallest id in each `jaccard_groups` group, preserving all columns."""
    representatives = (
        _assign_representatives(docs, settings).filter("key = leader").select("key")
    )
    # The join and the deduplication window share a single shuffle by key.
    rows = packed(docs, key=settings.key).join(
        representatives.hint("merge"), "key", "semi"
    )
    dedup_window = Window.partitionBy("key").orderBy(
        F.xxhash64(F.col("row").cast("string"))
    )
    return unpack_row(
        rows.withColumn("repeat", F.row_number().over(dedup_window)).filter(
            "repeat = 1"
        )
    )


def _prepared(
    docs: DataFrame, settings: JoinSettings, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame, "_PrefixJoin"]:
    """Return all rows, the first row of each distinct set, and a prefix join over the sets that may have links."""
    width, threshold = settings.width, settings.ratio
    texts = docs.select(settings.key, col(settings.text_column).cast("string")).toDF(
        "key", "text"
    )
    with create_scratch(docs.sparkSession, "witnesses") as sample_scratch:
        rows = sample_scratch.save(
            with_sampled_shingles(
                texts.withColumn("node", F.monotonically_increasing_id()),
                width,
                threshold,
            )
        )
        rows, unshared_counts = scratch.save(
            rows.drop("shingles", "piece")
        ), scratch.save(count_unshared(rows))

    first_row = F.min(F.struct("key", "node", "size"))
    # The smallest key is duplicated if its minimum and maximum node ids differ.
    has_duplicate_key = (
        first_row["node"]
        != -F.min(F.struct("key", (-F.col("node")).alias("node")))["node"]
    )
    distinct_sets = scratch.save(
        rows.filter("size > 0")
        .groupBy("fingerprint")
        .agg(
            first_row.alias("first"),
            F.count("*").alias("members"),
            has_duplicate_key.alias("repeated"),
        )
        .select("fingerprint", "first.*", "members", "repeated")
    )
    max_overlap = F.col("size") - F.col("unshared")
    candidates = distinct_sets.join(unshared_counts, "node").filter(
        _meets_threshold(threshold, max_overlap, F.col("size") + max_overlap)
    )
    candidate_texts = lookup(
        texts, scratch.save(candidates.select("key", "node")), "key"
    )
    # Avoid shuffling the texts unless some rows have both the same id and the same text.
    if not distinct_sets.filter("repeated").isEmpty():
        candidate_texts = candidate_texts.dropDuplicates(["node"])
    sets = scratch.save(
        with_shingle_sets(
            candidate_texts.drop("key"), width, threshold, settings.orders - 1
        )
    )
    return rows, distinct_sets, _PrefixJoin(sets, threshold, scratch)


def _assign_representatives(docs: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return each row's `key` and set `size`, with its group's smallest key (`leader`) and row count (`members`)."""
    with create_scratch(docs.sparkSession, "jaccard-join") as scratch:
        rows, distinct_sets, prefix_join = _prepared(docs, settings, scratch)
        distinct_sets = scratch.save(
            _with_component_labels(distinct_sets, prefix_join.components())
        )
        groups = distinct_sets.groupBy("component").agg(
            F.min("key").alias("leader"), F.sum("members").alias("members")
        )
        set_groups = balanced_join(
            distinct_sets.select("fingerprint", "component"), groups, "component"
        )
        grouped = balanced_join(
            rows.filter("size > 0"), set_groups, "fingerprint"
        ).select("key", "size", "leader", "members")
        empty_docs = rows.filter("size = 0").selectExpr(
            "key", "size", "key AS leader", "1L AS members"
        )
        return kept(docs.sparkSession, grouped.union(empty_docs), "jaccard-groups")


def _meets_threshold(threshold: Fraction, overlap: Column, size_sum: Column) -> Column:
    """Check whether two sets with this overlap meet the Jaccard threshold, using exact integer arithmetic."""
    return (
        overlap.cast("long") * (threshold.numerator + threshold.denominator)
        >= size_sum.cast("long") * threshold.numerator
    )


def _compute_components(links: list[DataFrame]) -> DataFrame:
    """Compute connected components. Links span many small files, and coalescing them reduces the number of passes."""
    edges = union_tables(links)
    return connected_components(
        edges.coalesce(estimate_input_bytes(edges) // LINK_BYTES_PER_TASK + 1), "a", "b"
    )


def _with_component_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    return lookup(df, labels, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


class _PrefixJoin:
    """Finds links between distinct shingle sets by prefix filtering."""

    def __init__(self, sets: DataFrame, threshold: Fraction, scratch: ScratchSpace):
        self._sets = sets
        self._ratio = threshold
        self._save = scratch.save

    def all_links(self) -> DataFrame:
        return self._verified(self._across_components(self._inverted_lists()))

    def components(self) -> DataFrame:
        """Return the `component` of every `node` that has a link."""
        postings = self._inverted_lists()
        links = []
        prev_num_pairs = math.inf
        while True:
            pivot = F.min(
                F.struct("unshared", "node", "size", "rest", "component")
            ).alias("other")
            pivot_pairs = lookup(
                postings,
                self._save(
                    postings.filter("NOT majority").groupBy("shingle").agg(pivot)
                ),
                "shingle",
            )
            links.append(self._verified(pivot_pairs))
            labels = _compute_components(links)
            # Each pivot has now been compared with its whole posting list, so remove it from that list.
            remaining = pivot_pairs.filter("node <> other.node").drop(
                "other", "component", "majority"
            )
            postings, num_postings, num_pairs = self._still_open(
                self._save(_with_component_labels(remaining, labels))
            )
            if (
                num_pairs <= OPEN_PAIRS_PER_ENTRY * num_postings
                or num_pairs > MAX_SHRINK_RATIO * prev_num_pairs
            ):
                break
            prev_num_pairs = num_pairs
        if (
            not num_pairs
            or (
                final_links := self._verified(self._across_components(postings))
            ).isEmpty()
        ):
            return labels
        return _compute_components([*links, final_links])

    def _inverted_lists(self) -> DataFrame:
        postings = self._save(rarest_first_prefixes(self._sets, self._ratio))
        return postings.withColumns(
            {"component": F.col("node"), "majority": F.lit(False)}
        )

    def _still_open(self, postings: DataFrame) -> tuple[DataFrame, int, float]:
        """Return the posting lists that span multiple components, flagging each list's largest component as `majority`.

        Also returns the number of postings in them and the number of pairs still in different components.
        """
        count = F.col("count").cast("double")
        list_stats = self._save(
            postings.groupBy("shingle", "component")
            .count()
            .groupBy("shingle")
            .agg(
                F.max_by("component", "count").alias("largest"),
                F.sum("count").alias("entries"),
                ((F.sum(count) ** 2 - F.sum(count * count)) / 2).alias("pairs"),
            )
            .filter("pairs > 0")
        )
        num_postings, num_pairs = list_stats.agg(
            F.sum("entries"), F.sum("pairs")
        ).first()
        unresolved = lookup(
            postings, list_stats.select("shingle", "largest"), "shingle"
        )
        return (
            unresolved.withColumn("majority", F.expr("component = largest")).drop(
                "largest"
            ),
            num_postings or 0,
            num_pairs or 0,
        )

    def _across_components(self, postings: DataFrame) -> DataFrame:
        """Pair each posting with the `other` postings in its list that are outside the majority component.

        The smaller set of a link always matches `early`, within the shorter prefix needed for a set of its own
        size. Pairs where neither posting is early can thus be skipped, which saves comparisons between
        documents that consist mostly of one shared passage.
        """
        flagged = postings.withColumn(
            "early", _meets_threshold(self._ratio, F.col("rest"), 2 * F.col("size"))
        )
        non_majority = flagged.filter("NOT majority").select(
            "shingle",
            F.explode(F.array_distinct(F.array(F.lit(True), ~F.col("early")))).alias(
                "early"
            ),
            F.struct("node", "size", "rest", "component").alias("other"),
        )
        return balanced_join(flagged, non_majority, ["shingle", "early"]).filter(
            "majority OR node < other.node"
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return the links (`a`, `b`) that pass the positional filter, the other prefix filters and exact verification."""
        position_filter = _meets_threshold(
            self._ratio,
            F.least("rest", "other.rest"),
            F.col("size") + F.col("other.size"),
        )
        filtered_pairs = pairs.filter(
            position_filter & F.expr("component <> other.component")
        )
        candidates = self._save(
            filtered_pairs.selectExpr("other.node AS a", "node AS b").distinct()
        )

        prefix_overlaps = F.zip_with(
            "of_a.prefixes", "of_b.prefixes", lambda x, y: F.arrays_overlap(x, y)
        )
        prefix_matches = self._with(candidates, "prefixes").filter(
            ~F.array_contains(prefix_overlaps, False)
        )
        set_pairs = self._with_sets(self._save(prefix_matches.select("a", "b")))

        overlap = intersection_size(F.col("of_a.shingles"), F.col("of_b.shingles"))
        pair_stats = set_pairs.select(
            "a", "b", overlap.alias("common"), F.expr("of_a.size + of_b.size AS sizes")
        )
        links = pair_stats.filter(
            _meets_threshold(self._ratio, F.col("common"), F.col("sizes"))
        )
        return self._save(
            links.selectExpr("a", "b", "common / (sizes - common) AS similarity")
        )

    def _with_sets(self, pairs: DataFrame) -> DataFrame:
        return self._with(pairs, "size, shingles")

    def _with(self, pairs: DataFrame, columns: str) -> DataFrame:
        """Join the given columns of both sets onto each pair. Key `a`, a pivot or non-majority node, may be skewed."""
        struct_expr = f"struct({columns})"
        sets_a, sets_b = (
            self._sets.selectExpr(f"node AS {side}", f"{struct_expr} AS of_{side}")
            for side in "ab"
        )
        return balanced_join(pairs, sets_a, "a").join(sets_b, "b")
