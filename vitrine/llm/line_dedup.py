"""Deduplicate runs of consecutive lines within and across documents, keeping the first occurrence.

Documents are encoded as sequences of line ids. A suffix array over these groups identical runs regardless
of start position, and its LCP intervals give each duplicate's first occurrence and match length.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.columns import col, quoted
from vitrine.llm.rows import (
    document_key,
    let,
    lookup,
    packed,
    with_ordered_id,
    unpack_row,
    create_scratch,
)
from vitrine.llm.suffix_array import find_previous_occurrences
from vitrine.storage import ScratchSpace, materialize


def dedup_lines(
    docs: DataFrame,
    *,
    min_chars: int = 150,
    min_lines: int = 1,
    common_copies: int | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove runs of whole lines that meet the length thresholds and duplicate an earlier run.

    A run must have at least `min_lines` lines and `min_chars` characters; `min_chars=1` removes every
    duplicate line. Occurrences are ordered by document id, then by position in the text. Lines are split on
    line feeds and compared after trimming spaces, tabs and carriage returns. Blank lines neither count
    towards a run nor interrupt it.

    If `common_copies` is set, exact corpus-wide counts are also used to detect short duplicates, and
    `min_chars` applies only to rare single lines, which can match by chance. The threshold is waived for
    runs of two or more lines, and for a line that occurs at least `common_copies` times, is the only line
    of at least two documents, or totals at least `min_chars` characters across all its occurrences.

    Rewrites the text column and adds `removed_lines` and `removed_runs`. Each run has a zero-based
    `first_line` and `last_line`, and the `source_id` of the document containing its first occurrence. Runs
    from different sources may overlap. No rows are dropped: a fully duplicated text that meets the thresholds
    becomes empty, and null text stays null. Null ids sort last. Rows with the same id and text are treated as
    one document and get the same result. Empty input gives empty output, long texts are not truncated, and
    existing output columns are overwritten.
    """
    if min_chars < 1 or min_lines < 1:
        raise ValueError("min_chars and min_lines must be at least 1")
    keyed_df = packed(docs, doc=document_key(id_column, text_column))
    text = F.col("row")[text_column]

    with create_scratch(docs.sparkSession, "line-dedup") as scratch:
        lines = scratch.save(_hash_lines(docs, id_column, text_column))
        line_ids_df = with_ordered_id(
            _find_repeated_lines(lines, min_chars, common_copies),
            ["digest"],
            "symbol",
            scratch,
        )
        duplicates_df = find_previous_occurrences(
            _find_candidate_sequences(lines, line_ids_df, min_chars, min_lines), scratch
        )
        runs_df = materialize(_merge_overlapping_runs(duplicates_df), "line-cuts")

    edit = F.when(F.col("runs").isNotNull(), let(F.split(text, "\n"), _remove_runs))
    # Avoid a broadcast join: the table of runs grows with the corpus and holds arrays of unbounded length.
    edited_df = keyed_df.join(runs_df.hint("shuffle_hash"), "doc", "left").select(
        "row", F.explode(F.array(edit)).alias("edit")
    )
    return unpack_row(
        edited_df.withColumn(
            "row",
            F.col("row").withField(quoted(text_column), F.coalesce("edit.text", text)),
        ),
        removed_lines=F.coalesce("edit.removed", F.lit(0)).cast("long"),
        removed_runs=F.coalesce("edit.spans", F.array()),
    )


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r"))


def _line_digest(line: Column) -> Column:
    return F.struct(
        F.xxhash64(line).alias("xx"),
        F.hash(line).alias("murmur"),
        F.length(line).alias("chars"),
    )


def _hash_lines(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Return one row per non-blank line, with a `digest` of its hashes and length.

    `pos` is the line's index among the document's non-blank lines, and `alone` is true if it is the only one.
    """
    non_blank = F.array_remove(
        F.transform(F.split(col(text_column), "\n"), _trim_line), ""
    )
    hashed_df = docs.select(
        document_key(id_column, text_column), F.transform(non_blank, _line_digest)
    ).toDF("doc", "digests")
    is_only_line = (F.size("digests") == 1).alias("alone")
    return hashed_df.dropDuplicates(["doc"]).select(
        "doc", is_only_line, F.posexplode("digests").alias("pos", "digest")
    )


def _find_repeated_lines(
    lines: DataFrame, min_chars: int, common_copies: int | None
) -> DataFrame:
    """Return the `digest` of each repeated line and the `chars` it contributes to a run's length.

    If `common_copies` is set, a confirmed duplicate contributes `min_chars` and any other repeated line
    contributes half, so any two lines meet the threshold.
    """
    occurrences = F.col("copies")
    chars = F.col("digest.chars")
    counts_df = lines.groupBy("digest").agg(
        F.count("*").alias("copies"), F.count_if("alone").alias("whole")
    )
    if common_copies is not None:
        is_confirmed = (
            (occurrences >= common_copies)
            | (F.col("whole") > 1)
            | (occurrences * chars >= min_chars)
        )
        chars = F.when(is_confirmed, min_chars).otherwise((min_chars + 1) // 2)
    return counts_df.filter(occurrences > 1).select("digest", chars.alias("chars"))


def _find_candidate_sequences(
    lines: DataFrame, line_ids_df: DataFrame, min_chars: int, min_lines: int
) -> DataFrame:
    """Return the line sequences to index. Unique lines only act as separators, as no duplicate run can span one.

    Runs of `need` to `reach` lines are looked up from each position. These meet the length thresholds and either
    have two lines or would be too short without their first or last line. Every longer run is a chain of these.
    """
    doc_window = Window.partitionBy("doc").orderBy("pos")
    repeated_df = lookup(lines, line_ids_df, "digest").select(
        "doc",
        "pos",
        "symbol",
        "chars",
        (F.col("pos") - F.row_number().over(doc_window)).alias("stretch"),
        (F.sum("chars").over(doc_window) - F.col("chars")).alias("offset"),
    )
    seq_window = Window.partitionBy("doc", "stretch")
    end_offset = F.max(F.col("offset") + F.col("chars")).over(seq_window)
    remaining = F.max("pos").over(seq_window) - F.col("pos") + 1
    min_length = F.greatest(
        F.count("*").over(seq_window.orderBy("offset").rangeBetween(0, min_chars - 1)),
        F.lit(min_lines),
    )
    lengths_df = repeated_df.withColumns(
        {
            "left": remaining,
            "need": F.when(
                (end_offset - F.col("offset") >= min_chars) & (remaining >= min_lines),
                min_length,
            ),
        }
    )
    next_min_length = F.coalesce(
        F.lead("need").over(seq_window.orderBy("offset")), "left"
    )
    max_length = F.least("left", F.greatest("need", next_min_length, F.lit(2)))
    candidates_df = lengths_df.withColumns(
        {"reach": max_length, "openings": F.count("need").over(seq_window)}
    ).filter("openings > 0")
    return candidates_df.select("doc", "pos", "symbol", "left", "need", "reach")


def _merge_overlapping_runs(duplicates_df: DataFrame) -> DataFrame:
    """Merge overlapping duplicates from the same source and return a sorted array of runs per document."""
    doc_window = Window.partitionBy("doc").orderBy("pos")
    last_pos = F.expr("int(pos + length - 1)")
    prev_max_pos = F.coalesce(
        F.max(last_pos).over(doc_window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(-1),
    )
    outermost_df = duplicates_df.withColumns(
        {"last": last_pos, "covered": prev_max_pos}
    ).filter("last > covered")
    is_run_start = (F.col("pos") > F.col("covered")) | (
        F.lag("source.doc").over(doc_window) != F.col("source.doc")
    )
    run_ids_df = outermost_df.withColumn(
        "chain", F.count_if(is_run_start).over(doc_window)
    )
    run = F.struct(
        F.min("pos").alias("pos"),
        F.max("last").alias("last"),
        F.min("source.doc.id").alias("source_id"),
    )
    runs_df = run_ids_df.groupBy("doc", "chain").agg(run.alias("run"))
    return runs_df.groupBy("doc").agg(F.sort_array(F.collect_list("run")).alias("runs"))


def _remove_runs(lines: Column) -> Column:
    """Remove `runs` from the lines and return the remaining `text`, the `removed` count and the removed `spans`."""

    def build_spans(line_numbers: Column) -> Column:
        return F.transform(
            "runs",
            lambda run: F.struct(
                line_numbers[run["pos"]].alias("first_line"),
                line_numbers[run["last"]].alias("last_line"),
                run["source_id"].alias("source_id"),
            ),
        )

    def remove_spans(spans: Column) -> Column:
        prev_ends = F.array_prepend(spans["last_line"], -1)
        next_starts = F.array_append(spans["first_line"], F.size(lines))
        gaps = F.zip_with(
            prev_ends,
            next_starts,
            lambda a, b: F.slice(lines, a + 2, F.greatest(b - a - 1, F.lit(0))),
        )
        return let(
            F.flatten(gaps),
            lambda remaining_lines: F.struct(
                F.array_join(remaining_lines, "\n").alias("text"),
                (F.size(lines) - F.size(remaining_lines)).alias("removed"),
                spans.alias("spans"),
            ),
        )

    non_blank_indices = F.array_compact(
        F.transform(lines, lambda line, idx: F.when(_trim_line(line) != "", idx))
    )
    return let(let(non_blank_indices, build_spans), remove_spans)
