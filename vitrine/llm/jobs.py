"""Jobs that run the corpus operators with production settings, each over a full table in a Parquet directory."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.alignment import align_tokens, score_links
from vitrine.llm.chat import digest_chats, format_chats
from vitrine.llm.decontamination import flag_contaminated
from vitrine.llm.importance import importance_weights, resample
from vitrine.llm.jaccard_join import jaccard_groups
from vitrine.llm.language_id import identify_language, train_language_model
from vitrine.llm.licenses import scan_licenses
from vitrine.llm.line_dedup import dedup_lines
from vitrine.llm.mixing import plan_mix, word_count
from vitrine.llm.neighbours import build_index, nearest_neighbours
from vitrine.llm.rows import with_row_number
from vitrine.llm.sharding import assign_shards
from vitrine.llm.token_counts import count_tokens
from vitrine.llm.tokenization import load_tokenizer
from vitrine.llm.url_filter import apply_url_rules
from vitrine.storage import ScratchSpace, materialize

SHARDS = 8

# Vocabulary files of public tokenizers, and the maximum number of tokens per training example.
BYTE_BPE = "byte_bpe_50k.json"
PIECE_BPE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 512

# A line that occurs this many times is treated as boilerplate, regardless of its length.
BOILERPLATE_COPIES = 20

URL_RULES = [
    {"verdict": "allow", "host": "com", "path": "/"},
    {"verdict": "block", "host": "example.com", "path": "/en/"},
    {"verdict": "allow", "host": "www.example.com", "path": "/en/"},
    {"verdict": "block", "host": "net", "path": "/es/"},
    {"verdict": "block", "host": "net", "path": "/fr/"},
]


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 20 other embeddings by inner product for each embedding whose id is divisible by 20."""
    embeddings = read_corpus_table(spark, sf_dir, "embeddings")
    return nearest_neighbours(
        build_index(embeddings), embeddings.filter("vec_id % 20 = 0"), k=20
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, verbatim or with different values, and identify the item."""
    return flag_contaminated(
        _read_texts(spark, sf_dir), read_corpus_table(spark, sf_dir, "benchmark")
    ).drop("text")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a Jaccard threshold of 0.8 on five-word shingles."""
    return jaccard_groups(_read_texts(spark, sf_dir))


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove runs of lines that duplicate earlier ones, and report how much was removed from each document."""
    cleaned = dedup_lines(_read_texts(spark, sf_dir), common_copies=BOILERPLATE_COPIES)
    return cleaned.withColumn("removed_runs", F.size("removed_runs").cast("long"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out of training to measure accuracy."""
    docs = read_corpus_table(spark, sf_dir, "documents").selectExpr(
        "doc_id", "crc32(binary(string(doc_id))) % 4 = 2 AS held_out", "text", "lang"
    )
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_language(docs.drop("lang"), model).drop("text")


def rotating_weights(docs: DataFrame) -> DataFrame:
    """Assign the weights 1, 2, 3, 1, ... to the sources in code point order, nulls last."""
    sources = docs.select(F.isnull("source").alias("unnamed"), "source").distinct()
    ranked_sources, _ = with_row_number(
        sources,
        ["unnamed", "source"],
        "place",
        ScratchSpace(docs.sparkSession, "source-weights"),
    )
    return ranked_sources.select("source", (F.col("place") % 3 + 1).alias("weight"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a corpus-sized data mix, using at most three epochs."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    word_counts = materialize(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size")),
        "word-counts",
    )
    return plan_mix(word_counts, rotating_weights(word_counts), F.col("size")).select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def shard_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's position in eight shuffled shards of equal row count, with its size and checksum.

    The size is the text's UTF-8 byte length plus one separator. A null text is treated as empty: size 1, checksum 0.
    """
    entries = read_corpus_table(spark, sf_dir, "documents").selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 1L AS size",
        "coalesce(crc32(binary(text)), 0) AS text_crc32",
    )
    return assign_shards(entries, SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each crawled page by the longest rule matching its URL. Unmatched pages are allowed."""
    pages = read_corpus_table(spark, sf_dir, "pages").select("page_id", "url")
    return apply_url_rules(
        pages, spark.createDataFrame(pa.Table.from_pylist(URL_RULES))
    ).drop("url")


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's governing license, all licenses it declares, and the matching sentences."""
    return scan_licenses(_read_texts(spark, sf_dir)).select(
        "doc_id",
        "license",
        "license_category",
        F.array_join("licenses", " ").alias("licenses"),
        F.array_join("license_sentences", " ").alias("license_sentences"),
    )


def conversation_digests(
    spark: SparkSession, sf_dir: str, extra_turns: DataFrame | None = None
) -> DataFrame:
    """Format all conversations, including those in `extra_turns`, and compute digests from the parsed output."""
    turns = read_corpus_table(spark, sf_dir, "conversations").select(
        "conv_id", "turn", "role", "text"
    )
    return digest_chats(
        format_chats(turns if extra_turns is None else turns.unionByName(extra_turns))
    )


def token_alignment(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level tokens with its subword pieces, and score the links by corpus frequency."""
    byte_tokenizer, piece_tokenizer = (
        load_tokenizer(name, tokenizer_dir) for name in (BYTE_BPE, PIECE_BPE)
    )
    count_columns = ["n_a", "n_b", "n_groups"]
    aligned = align_tokens(
        _read_texts(spark, sf_dir),
        byte_tokenizer,
        piece_tokenizer,
        columns=[*count_columns, "groups", "links"],
    )
    hashed = aligned.selectExpr(
        "doc_id",
        *count_columns,
        "IF(n_a = 0, '', sha2(groups, 256)) AS groups_sha256",
        "links",
    )
    return score_links(hashed).select(
        "doc_id", *count_columns, "n_links", "n_best", "count_sum", "groups_sha256"
    )


def importance_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Weight each document by its similarity to the benchmark, and sample 10% of those with at least 20 words."""
    weighted = importance_weights(
        _read_texts(spark, sf_dir), read_corpus_table(spark, sf_dir, "benchmark")
    ).drop("text")
    return resample(weighted, 0.1, min_words=20, seed=2024).select(
        "doc_id", "n_features", "weight", "score", "rank"
    )


def token_counts(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and byte-level tokens, and flag those that exceed the context length."""
    return count_tokens(
        _read_texts(spark, sf_dir),
        load_tokenizer(BYTE_BPE, tokenizer_dir),
        CONTEXT_TOKENS,
    ).drop("text")
