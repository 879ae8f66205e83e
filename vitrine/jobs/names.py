"""Resolve taxon and collector names: determination histories, synonyms and spelling variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.dates import whole_year
from vitrine.functions.text import clean
from vitrine.jobs.cleaning import select_animal_fossil_rows, split_collectors
from vitrine.operators.cleaning import select_clean
from vitrine.operators.clusters import similarity_clusters
from vitrine.operators.graph import connected_components, follow_chains
from vitrine.operators.groups import rank_in_groups
from vitrine.operators.lookups import drop_orphans
from vitrine.operators.ordering import forward_fill
from vitrine.operators.similarity_join import best_matches, similar_pairs
from vitrine.operators.skew import balanced_join
from vitrine.sources.tables import read_table
from vitrine.storage import materialize


def determination_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each cryptogam's determinations by year and flag the current one."""
    determinations_df = select_clean(
        read_table(spark, data_dir, "cryptogam_determinations"),
        "row_id",
        whole_year(clean("aartal")).alias("identified_year"),
        catalogNumber="registreringsnummer",
        scientificName="artnamn_med_auktor",
        identifiedBy="bestaemmare",
    )
    determination_cols = ["scientificName", "identifiedBy", "identified_year"]
    deduplicated_df = (
        determinations_df.dropna(subset=["catalogNumber", "scientificName"])
        .groupBy("catalogNumber", *determination_cols)
        .agg(F.min("row_id").alias("row_id"))
    )
    specimens_df = read_table(spark, data_dir, "cryptogam_specimens")
    matched_df = drop_orphans(
        deduplicated_df,
        select_clean(specimens_df, catalogNumber="registreringsnummer_text"),
        "catalogNumber",
    )
    history_df = rank_in_groups(
        matched_df,
        "catalogNumber",
        ["identified_year", "row_id"],
        previous="scientificName",
    )
    return history_df.selectExpr(
        "catalogNumber",
        "int(position) AS determination_no",
        *determination_cols,
        "previous AS previous_name",
        "position = total AS is_current",
    )


def resolve_accepted_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each superseded cryptogam name to its accepted name, flagging cycles and dangling references."""
    names_df = read_table(spark, data_dir, "cryptogam_names").dropna(subset="namn_id")
    edges_df = names_df.groupBy("namn_id").agg(F.min("ersatt_av_id").alias("successor"))
    return follow_chains(edges_df, "namn_id", "successor").selectExpr(
        "node AS namn_id",
        "CASE WHEN hops = 0 THEN 'accepted' WHEN hops > 0 THEN 'synonym' ELSE outcome END AS status",
        "last AS accepted_id",
        "hops",
    )


def fossil_synonym_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group fossil names into connected components, linking names used for the same specimen."""
    fossils_df = select_animal_fossil_rows(
        read_table(spark, data_dir, "fossil_records"),
        "genus",
        "species",
        "species_name",
    )
    binomial = F.concat(clean("genus"), F.lit(" "), clean("species"))
    specimen_names_df = (
        forward_fill(fossils_df, "catalogNumber")
        .select(
            "catalogNumber",
            F.explode(F.array(binomial, clean("species_name"))).alias("name"),
        )
        .filter("catalogNumber IS NOT NULL AND contains(name, ' ')")
        .distinct()
        .transform(materialize, "names")
    )
    # Linking each name to its record's minimum name yields the same components as linking all pairs.
    min_names_df = specimen_names_df.groupBy("catalogNumber").agg(
        F.min("name").alias("anchor")
    )
    components_df = connected_components(
        balanced_join(specimen_names_df, min_names_df, "catalogNumber"),
        "name",
        "anchor",
    )
    with_sizes_df = balanced_join(
        components_df, components_df.groupBy("component").count(), "component"
    )
    return with_sizes_df.toDF("taxon_name", "group_name", "group_size")


def match_names_to_checklist(
    spark: SparkSession, data_dir: str, threshold: int = 80
) -> DataFrame:
    """Fuzzy-match each herbarium label name to the closest checklist name."""
    label_name = F.lower(F.concat(clean("genus"), F.lit(" "), clean("specie"))).alias(
        "label_name"
    )
    sheets_df = read_table(spark, data_dir, "herbarium_sheets")
    labels_df = materialize(
        sheets_df.groupBy(label_name).agg(F.count("*").alias("n_rows")), "labels"
    ).dropna()

    taxa_df = select_clean(
        read_table(spark, data_dir, "herbarium_taxa"),
        "art_id",
        scientificName="slakte_plus_art",
    )
    candidates_df = taxa_df.dropna().withColumn("spelling", F.lower("scientificName"))
    matches_df = best_matches(
        labels_df,
        "label_name",
        candidates_df,
        "spelling",
        threshold,
        prefer=taxa_df.columns,
    )
    return labels_df.join(matches_df, "label_name", "left").select(
        *labels_df.columns, *taxa_df.columns, "score"
    )


def similar_name_pairs(
    spark: SparkSession, data_dir: str, threshold: int = 90
) -> DataFrame:
    """Find all pairs of cryptogam names that are likely spelling variants."""
    names_df = read_table(spark, data_dir, "cryptogam_names").select(
        F.lower(clean("namn")).alias("name")
    )
    return similar_pairs(names_df, "name", threshold).toDF("name_a", "name_b", "score")


def collector_name_clusters(
    spark: SparkSession, data_dir: str, threshold: int = 90
) -> DataFrame:
    """Cluster spelling variants of collector names, preferring the most frequent spelling in each cluster."""
    collectors_df = split_collectors(spark, data_dir)
    counts_df = collectors_df.groupBy(
        F.lower(clean("collector_name")).alias("spelling")
    ).agg(F.count("*").alias("n_uses"))
    spellings_df = materialize(counts_df, "spellings").dropna()
    members_df = similarity_clusters(spellings_df, "spelling", threshold)
    clusters_df = members_df.groupBy("cluster").agg(
        F.min_by("spelling", F.struct(-F.col("n_uses"), "spelling")).alias(
            "preferred_spelling"
        ),
        F.count("*").alias("cluster_size"),
    )
    return balanced_join(members_df, clusters_df, "cluster").drop("cluster")
