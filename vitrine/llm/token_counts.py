"""Exact token counting that skips unnecessary merges.

Pre-tokens known to encode to a single token count as one, and only the rest are merged; see
`vitrine.llm.tokenization`. Counting takes a single pass with no shuffle and supports streaming DataFrames.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.columns import col
from vitrine.llm.pre_tokens import iter_text_chunks, sums
from vitrine.llm.rows import packed, unpack_row
from vitrine.llm.tokenization import Tokenizer, split_on_special_tokens
from vitrine.parallel import pickle_module_by_value

pickle_module_by_value(__name__)


def token_count(
    text: Column, tokenizer: Tokenizer, special_tokens: bool = True
) -> Column:
    """Return the number of tokens in the full text, excluding BOS and EOS tokens. Null is treated as empty.

    A special token string counts as one token, or is tokenized as plain text if `special_tokens` is False.
    """
    # Broadcast the tokenizer, which is as large as its vocabulary. Workers reuse it and its cache across tasks.
    broadcast_tokenizer = SparkSession.active().sparkContext.broadcast(tokenizer)

    @F.arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = broadcast_tokenizer.value
        for texts in iter_text_chunks(batches):
            if special_tokens and tokenizer.special_strings:
                segments = split_on_special_tokens(texts, tokenizer)
                yield pa.array(
                    sums(
                        tokenizer.count(segments.values) + 1,
                        segments.offsets.to_numpy(),
                    )
                    - 1
                )
            else:
                yield pa.array(tokenizer.count(texts))

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each expression using the result.
    return count_tokens_udf.asNondeterministic()(F.make_valid_utf8(text))


def count_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    limit: int,
    *,
    special_tokens: bool = True,
    text_column: str = "text"
) -> DataFrame:
    """Add each text's UTF-8 size (`n_bytes`), its token count (`n_tokens`) and an `over_limit` flag.

    Null and empty texts have zero bytes and tokens, and a text of exactly `limit` tokens is not flagged.
    Long texts are not truncated; a task needs memory of about fifty times the size of the longest one. Invalid
    UTF-8 bytes count as U+FFFD. Duplicate rows are each counted, and empty input gives empty output. The
    added columns overwrite existing columns of the same name, and all others pass through.
    """
    text = col(text_column)
    with_counts = packed(
        docs,
        size=F.octet_length(text),
        tokens=token_count(text, tokenizer, special_tokens),
    )
    return unpack_row(
        with_counts,
        n_bytes=F.coalesce("size", F.lit(0)).cast("long"),
        n_tokens=F.col("tokens"),
        over_limit=F.col("tokens") > limit,
    )
