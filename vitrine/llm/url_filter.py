"""Match URLs against allowlists and blocklists of any size using an equi-join.

Each URL is expanded into the candidate expressions (`host suffix + path prefix`) that could equal a rule.
Candidates are joined to the rules on the first four bytes of their SHA-256 digest. The full digest confirms
each match, and the matching rule with the highest precedence applies.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from vitrine.columns import col
from vitrine.llm.rows import lookup, packed, unpack_row
from vitrine.operators.skew import balanced_join
from vitrine.storage import ScratchSpace

VERDICTS = ("allow", "block")

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    *,
    default: str = "allow",
    url_column: str = "url",
) -> DataFrame:
    """Add each URL's `host` and `path`, the best matching `rule`, and the `verdict`.

    `rules` has the columns `host`, `path` and `verdict` (allow or block). A rule matches its host and all
    subdomains if its path is a prefix of the URL's path. Precedence goes to the longest rule, then the
    longer host, then block over allow. If no rule matches, `rule` is null and the verdict is `default`.

    The host runs from the first `://` up to `/`, `?` or `#`, with ASCII letters lowercased and any port
    kept. The path follows up to `?` or `#`. A null URL or one without `://` has an empty host and path and
    matches no rule. Each input row produces one output row, including duplicates. A rule with a null path
    matches every path; a missing host or an unknown verdict raises ValueError. Either DataFrame may be empty.
    The added columns overwrite existing columns of the same name.
    """
    if default not in VERDICTS:
        raise ValueError(f"The default verdict must be one of {VERDICTS}")
    scratch = ScratchSpace(pages.sparkSession, "url-filter")
    hashed_rules = scratch.save(_hash_rules(rules))
    host, path = (
        F.regexp_extract(F.coalesce(col(url_column), F.lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    parsed_pages = packed(pages, host=_lower_ascii(host), path=path)

    expressions = _with_digest(
        _expand_url_candidates(
            parsed_pages.select("host", "path").distinct(),
            _collect_rule_lengths(hashed_rules),
        )
    )
    candidates = lookup(
        expressions,
        scratch.save(hashed_rules.select("short_hash").distinct()),
        "short_hash",
        "semi",
    )
    matches = balanced_join(
        candidates.drop("expression"),
        hashed_rules.drop("host", "path"),
        ["short_hash", "digest"],
    )
    best_matches = matches.groupBy("host", "path").agg(
        F.max(F.struct("precedence", "expression", "verdict")).alias("won")
    )
    return unpack_row(
        balanced_join(
            parsed_pages, scratch.save(best_matches), ["host", "path"], "left"
        ),
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("won.expression"),
        verdict=F.coalesce("won.verdict", F.lit(default)),
    )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _with_digest(df: DataFrame) -> DataFrame:
    hashed = df.withColumn("digest", F.unhex(F.sha2("expression", 256)))
    return hashed.withColumn(
        "short_hash", F.conv(F.hex(F.substring("digest", 1, 4)), 16, 10).cast("long")
    )


def _hash_rules(rules: DataFrame) -> DataFrame:
    host = _lower_ascii(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    expression = F.concat(host, path)
    precedence = F.array(
        F.length(expression), F.length(host), (F.col("verdict") == "block").cast("int")
    )
    columns = {
        "host": host,
        "path": path,
        "expression": expression,
        "precedence": precedence,
    }
    return _with_digest(
        rules.select("verdict", *(value.alias(name) for name, value in columns.items()))
    )


def _collect_rule_lengths(hashed_rules: DataFrame) -> Row:
    """Validate the rules and collect their distinct host label counts and path lengths; no others can match."""
    is_directory = F.col("path").endswith("/")
    is_valid = (F.col("host") != "") & F.col("verdict").isin(*VERDICTS)
    rule_stats = hashed_rules.agg(
        F.collect_set(F.size(F.split("host", r"\."))).alias("depths"),
        F.collect_set(F.when(is_directory, F.length("path"))).alias("folder_lengths"),
        F.collect_set(F.when(~is_directory, F.length("path"))).alias("other_lengths"),
        F.count_if(~is_valid.eqNullSafe(True)).alias("invalid"),
    ).first()
    if rule_stats.invalid:
        raise ValueError(
            f"{rule_stats.invalid} rules lack a host or one of the verdicts {VERDICTS}"
        )
    return rule_stats


def _expand_url_candidates(urls: DataFrame, rule_stats: Row) -> DataFrame:
    """Return one row per host suffix and path prefix. The rules bound the row count regardless of URL length."""
    depths, directory_lengths, other_lengths = (
        F.lit(sorted(lengths)).cast("array<int>") for lengths in rule_stats[:3]
    )
    host, path = F.col("host"), F.col("path")
    suffixes = F.transform(
        depths,
        lambda depth: F.call_function("substring_index", host, F.lit("."), -depth),
    )
    prefix_lengths = F.array_union(
        F.filter(directory_lengths, lambda length: F.substring(path, length, 1) == "/"),
        F.filter(other_lengths, lambda length: length <= F.length(path)),
    )
    expanded = urls.withColumn("cut", F.explode(prefix_lengths)).withColumn(
        "suffix", F.explode(F.array_distinct(suffixes))
    )
    return expanded.select(
        "host",
        "path",
        F.concat("suffix", F.left(path, F.col("cut"))).alias("expression"),
    )
