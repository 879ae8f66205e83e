"""Detect benchmark items in a corpus, even when their numbers, names or units have been changed.

Both sides are tokenized into templates, and token windows are joined on their hashes. Matches at the same
offset form an alignment, which counts only if it fills the item's slots consistently: "Tom gives Ann 3
... how many has Ann" may become "Li gives Bo 8 ... how many has Bo", but not "... how many has Li".
This check applies to names and units. Numbers are exempt, as a question often repeats one by chance.

Names are detected by capitalisation, so each item is also matched in lower case and title case. Windows
that match the item literally form separate alignments, which also catches items that are mostly slots.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.columns import col
from vitrine.llm.rows import document_key, lookup, packed, unpack_row
from vitrine.llm.templates import NAME, SLOTS, UNIT, tokenize_with_template
from vitrine.operators.skew import balanced_join
from vitrine.storage import ScratchSpace, materialize

# Maximum number of eight-byte window hashes to broadcast; larger sets use a shuffle join.
MAX_BROADCAST_WINDOWS = 5_000_000

log = logging.getLogger(__name__)

_SENTENCE_BOUNDARY = r'[.!?:;…]+(?:\s|$)|[\r\n"“”()。！？：]'


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 8,
    shortest_item: int = 5,
    shortest_sentence: int = 3,
    min_coverage: float = 0.5,
    min_aligned: int = 13,
    max_conflicts: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document and `benchmark` item (`item_id`, `text`) found in it.

    A document contains an item if its consistent alignments together cover `min_coverage` of the item's
    tokens, or if one of them covers `min_aligned` tokens. An alignment is consistent if it has at most
    `max_conflicts` conflicts, where a name or unit gets an additional replacement or two names map to one.
    Punctuation and line breaks are ignored, and texts are never truncated. An item shorter than `window` must
    match in full. One with fewer than `shortest_item` tokens (a name is a single token) must match verbatim,
    and one with fewer words than that must match a whole sentence or line. An item with fewer than
    `shortest_sentence` words is inconclusive, so it is skipped and logged; see `find_unusable_items`.

    Returns the document's `key` (its id is `key.id`), `item_id`, `coverage`, and whether any value
    differs from the item's (`reparameterised`).
    """
    if not 1 <= shortest_item <= window:
        raise ValueError("shortest_item must lie between 1 and the window length")
    texts = docs.select(
        document_key(id_column, text_column).alias("key"),
        col(text_column).alias("text"),
    )

    with ScratchSpace(docs.sparkSession, "decontamination") as scratch:
        tokenized, items = tokenize_with_template(texts), scratch.save(
            _tokenize_items(benchmark)
        )
        short_items, items = items.filter(
            F.size(_words()) < shortest_item
        ), items.filter(F.size(_words()) >= shortest_item)
        matches = _match_windows(
            tokenized, _build_item_windows(items, window, shortest_item), scratch
        )
        # A capitalised word next to a quoted item changes how its names merge, so also match these at word level.
        few_token_items = items.filter(
            (F.col("key.case") == 0) & (F.size("tokens") < shortest_item)
        )
        if max_words := few_token_items.agg(F.max(F.size(_words()))).first()[0]:
            literal_windows = _build_item_windows(
                _to_word_tokens(few_token_items), max_words, shortest_item
            ).filter("literal")
            matches = matches.unionByName(
                _match_windows(_to_word_tokens(tokenized), literal_windows, scratch)
            )
        alignments = _build_alignments(matches).filter(
            F.col("conflicts") <= max_conflicts
        )
        candidates = alignments.groupBy("key", "item", "item_size").agg(
            (
                F.size(F.array_distinct(F.flatten(F.collect_set("covered"))))
                / F.col("item_size")
            ).alias("coverage"),
            F.max(F.size("covered")).alias("longest"),
            F.max("reparameterised").alias("reparameterised"),
        )
        leaks = candidates.filter(
            (F.col("coverage") >= min_coverage) | (F.col("longest") >= min_aligned)
        )
        leaks = leaks.selectExpr(
            "key", "item.id AS item_id", "coverage", "reparameterised"
        )
        if not short_items.isEmpty():
            _warn_unusable_items(
                find_unusable_items(benchmark, min(shortest_sentence, shortest_item))
            )
            leaks = leaks.union(
                _find_exact_sentence_leaks(
                    texts, short_items, shortest_sentence, scratch
                )
            )
        deduplicated = leaks.groupBy("key", "item_id").agg(
            F.max("coverage").alias("coverage"),
            F.max("reparameterised").alias("reparameterised"),
        )
        return materialize(deduplicated, "leaks")


def find_unusable_items(benchmark: DataFrame, shortest_sentence: int = 3) -> DataFrame:
    """Return the `item_id` and number of `words` of items too short for `find_leaks` to match."""
    items = tokenize_with_template(
        benchmark.select("item_id", "text").fillna("", "text")
    )
    return (
        items.select("item_id", F.size(_words()).alias("words"))
        .filter(F.col("words") < shortest_sentence)
        .distinct()
    )


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    **settings,
) -> DataFrame:
    """Add a `contaminated` flag and match details to every row, passing `settings` to `find_leaks`.

    `n_items` counts the matched items. `item_id`, `coverage` and `reparameterised` describe the match with the
    highest coverage, with ties broken by lowest id. A clean row has 0, null, 0 and false. Null and empty texts
    are clean, as is every row if the benchmark is empty. Each row is checked on its own text, regardless of id.
    Duplicate items count once, and empty input gives empty output. Added columns overwrite those of the same name.
    """
    leaks = find_leaks(
        docs, benchmark, id_column=id_column, text_column=text_column, **settings
    )
    best_match = F.min(
        F.struct(
            (-F.col("coverage")).alias("order"),
            "item_id",
            "coverage",
            "reparameterised",
        )
    )
    summary = materialize(
        leaks.groupBy("key").agg(F.count("*").alias("items"), best_match.alias("best")),
        "contaminated",
    )
    return unpack_row(
        lookup(
            packed(docs, key=document_key(id_column, text_column)),
            summary,
            "key",
            "left",
        ),
        contaminated=F.col("items").isNotNull(),
        n_items=F.coalesce("items", F.lit(0)),
        item_id=F.col("best.item_id"),
        coverage=F.coalesce("best.coverage", F.lit(0.0)),
        reparameterised=F.coalesce("best.reparameterised", F.lit(False)),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    **settings,
) -> DataFrame:
    """Drop the rows that `flag_contaminated` would flag, leaving the rest unchanged."""
    leaks = find_leaks(
        docs, benchmark, id_column=id_column, text_column=text_column, **settings
    )
    return unpack_row(
        lookup(
            packed(docs, key=document_key(id_column, text_column)),
            leaks.select("key"),
            "key",
            "anti",
        )
    )


def _warn_unusable_items(unusable_items: DataFrame) -> None:
    count, example_id = unusable_items.agg(F.count("*"), F.min("item_id")).first()
    if count:
        log.warning(
            "%d benchmark items, such as item %s, are too short to be looked for",
            count,
            example_id,
        )


def _find_exact_sentence_leaks(
    texts: DataFrame, short_items: DataFrame, min_words: int, scratch: ScratchSpace
) -> DataFrame:
    """Find leaks of short items whose words exactly match a whole sentence or line."""
    usable_items = short_items.filter(F.size(_words()) >= max(min_words, 1))
    item_hashes = scratch.save(
        usable_items.selectExpr("key.id AS item_id", "wording").distinct()
    )
    segments = F.array_union(
        F.split("text", _SENTENCE_BOUNDARY), F.split("text", "[\r\n]")
    )
    sentences = texts.select("key", F.explode_outer(segments).alias("text")).select(
        "key", _normalized_text_hash()
    )
    return lookup(sentences, item_hashes, "wording").select(
        "key", "item_id", F.lit(1.0), F.lit(False)
    )


def _normalized_text_hash() -> Column:
    return F.xxhash64(
        F.trim(F.regexp_replace(F.lower("text"), r"[^\p{L}\p{M}\p{N}]+", " "))
    ).alias("wording")


def _match_windows(
    tokenized: DataFrame, item_windows: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Join each document window to its matching benchmark item windows."""
    stored_windows = scratch.save(item_windows)
    widths = sorted(stored_windows.agg(F.collect_set("width")).first()[0]) or [1]
    # Prefilter with one minimum-width prefix hash per token, which prunes nearly every position for all widths.
    prefix_hashes = stored_windows.select(_prefix_hash(F.lit(0), widths[0]))
    starts = lookup(
        _window_starts(tokenized, widths[0], widths[-1]),
        prefix_hashes,
        "opening",
        "semi",
        MAX_BROADCAST_WINDOWS,
    )
    doc_windows = _with_signatures(
        scratch.save(
            _build_windows(starts, F.lit(widths)).select("hash", "key", "at", "tokens")
        )
    )
    return balanced_join(
        doc_windows, stored_windows.drop("literal"), ["hash", "signature"]
    )


def _words() -> Column:
    return F.flatten(F.transform("tokens", lambda token: F.split(token, " ")))


def _to_word_tokens(tokenized: DataFrame) -> DataFrame:
    """Split tokens into single words and use them as the template, with no slots."""
    return tokenized.withColumn("tokens", _words()).withColumn(
        "template", F.col("tokens")
    )


def _prefix_hash(start: Column, length: int) -> Column:
    return F.xxhash64(
        *(F.get("template", start + offset) for offset in range(length))
    ).alias("opening")


def _window_starts(tokenized: DataFrame, min_width: int, max_width: int) -> DataFrame:
    """Return each window start (`at`) with its prefix hash (`opening`) and `tokens` and `template` slices."""
    starts = tokenized.select("*", F.posexplode_outer("template").alias("at", "first"))
    return starts.filter(F.col("at") + min_width <= F.size("template")).select(
        _prefix_hash(F.col("at"), min_width),
        "key",
        "at",
        F.size("template").alias("size"),
        *(
            F.slice(name, F.col("at") + 1, max_width).alias(name)
            for name in ("tokens", "template")
        ),
    )


def _build_windows(starts: DataFrame, widths: Column) -> DataFrame:
    """Build a window for each start position and `width` that fits, and add the `hash` of its template."""
    with_widths = starts.withColumn("width", F.explode(widths)).filter(
        F.col("at") + F.col("width") <= F.col("size")
    )
    windows = with_widths.withColumns(
        {name: F.slice(name, 1, F.col("width")) for name in ("tokens", "template")}
    )
    return windows.withColumn("hash", F.xxhash64("template"))


def _with_signatures(windows: DataFrame) -> DataFrame:
    """Emit each window twice: once to match any slot values, and once with a `signature` of its `literal` tokens."""
    variants = windows.withColumn("literal", F.explode(F.lit([False, True])))
    return variants.withColumn(
        "signature", F.when(F.col("literal"), F.xxhash64("tokens")).otherwise(0)
    )


def _tokenize_items(benchmark: DataFrame) -> DataFrame:
    """Tokenize each item in its original case, lower case and title case."""
    case_variants = F.posexplode(
        F.array("text", F.lower("text"), F.initcap("text"))
    ).alias("case", "text")
    items = (
        benchmark.fillna("", "text")
        .select("item_id", F.xxhash64("text").alias("version"), case_variants)
        .distinct()
    )
    return tokenize_with_template(
        items.select(
            F.expr("struct(item_id AS id, version, `case`) AS key"),
            "text",
            _normalized_text_hash(),
        )
    )


def _build_item_windows(items: DataFrame, max_width: int, min_width: int) -> DataFrame:
    """Build item windows. Short, mostly-slot or case-changed windows only match literally, to avoid false positives."""
    item_widths = F.array(F.least("size", F.lit(max_width)))
    n_fixed_words = F.size(F.filter("template", lambda token: ~token.isin(*SLOTS)))
    is_selective = F.col("literal") | (
        (F.col("key.case") == 0) & F.col("width").between(min_width, 3 * n_fixed_words)
    )
    renames = {
        "key": "item",
        "size": "item_size",
        "at": "item_at",
        "tokens": "item_tokens",
    }
    return (
        _with_signatures(
            _build_windows(_window_starts(items, 1, max_width), item_widths)
        )
        .filter(is_selective)
        .withColumnsRenamed(renames)
    )


def _build_alignments(matches: DataFrame) -> DataFrame:
    """Merge windows that align an item at the same document offset, and count slot conflicts.

    Each group holds at most one entry per item token.
    """
    token_pairs = F.transform(
        "template",
        lambda kind, offset: F.struct(
            (F.col("item_at") + offset).alias("at"),
            kind.alias("kind"),
            F.col("item_tokens")[offset].alias("was"),
            F.col("tokens")[offset].alias("now"),
        ),
    )
    aligned = (
        matches.withColumn("token", F.explode(token_pairs))
        .groupBy(
            "key",
            "item",
            "item_size",
            "literal",
            (F.col("at") - F.col("item_at")).alias("shift"),
        )
        .agg(F.collect_set("token").alias("tokens"))
    )
    tokens = F.col("tokens")
    names = F.filter(tokens, lambda token: token["kind"] == NAME)

    def count_conflicts(slot_tokens: Column, field: str) -> Column:
        pairs = F.array_distinct(
            F.transform(slot_tokens, lambda token: F.array(token["was"], token["now"]))
        )
        return F.size(pairs) - F.size(F.array_distinct(slot_tokens[field]))

    slots = F.filter(tokens, lambda token: token["kind"].isin(NAME, UNIT))
    return aligned.select(
        "key",
        "item",
        "item_size",
        F.sort_array(tokens["at"]).alias("covered"),
        (count_conflicts(slots, "was") + count_conflicts(names, "now")).alias(
            "conflicts"
        ),
        F.exists(tokens, lambda token: token["was"] != token["now"]).alias(
            "reparameterised"
        ),
    )
