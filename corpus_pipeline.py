"""Five-stage pipeline that turns raw documents into shuffled training shards.

Each stage takes the Spark session, the output of the previous stage, and the input table directory.
All stages except the last preserve the input columns, regardless of their names. Every stage processes texts
of any length in full, and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from vitrine.llm.decontamination import drop_contaminated
from vitrine.llm.jaccard_join import drop_near_duplicates
from vitrine.llm.jobs import SHARDS, read_corpus_table, rotating_weights
from vitrine.llm.language_id import drop_unidentified, train_language_model
from vitrine.llm.mixing import mix_documents
from vitrine.llm.sharding import assign_shards
from vitrine.storage import ScratchSpace


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the documents' labels and drop texts it cannot confidently classify.

    Null and empty texts are dropped. Duplicate rows get the same result, and tied languages score at most 0.5.
    """
    return drop_unidentified(docs, train_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of exact and near duplicates.

    Null ids sort last, and identical rows are reduced to one. Null and empty texts never match other documents.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table, even with substituted values.

    Each row is evaluated on its text alone, so duplicate rows get the same result. Null and empty texts are kept.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its weighted share of the total word count.

    A document appears once per epoch and keeps its id. If it is truncated to fit the word budget, `n_chars`
    is updated to match. Null and empty texts have no words and are dropped; rows with equal ids are
    ordered by content.
    """
    return mix_documents(docs, rotating_weights(docs))


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row, including duplicates, a unique (`shard`, `slot`) pair using a deterministic shuffle.

    Existing columns with these names are overwritten. Rows with equal or null ids are ordered by content.
    """
    return assign_shards(docs, SHARDS)


STAGES = [
    ("language_id", identify_languages),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("sharding", shuffle_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet for the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    scratch = ScratchSpace(spark, "corpus-pipeline")
    for _, stage in STAGES:
        docs = scratch.save(stage(spark, docs, sf_dir))
    return docs
