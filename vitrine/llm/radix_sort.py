"""Distributed least-significant-digit (LSD) radix sort that assigns each row its exact global position.

Each pass is a stable counting sort on one digit of the composite key. Rows are grouped into blocks of consecutive
positions. A row's new position is the number of rows with a smaller digit, plus those with the same digit in earlier
blocks or earlier in its own block. Keys are not sampled and rows with the same digit are processed at most
one block at a time, so the load stays balanced regardless of key skew.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.columns import col
from vitrine.storage import ScratchSpace

DIGIT_BITS = 16
BLOCK_BITS = 20

POSITION_COLUMN = "place"


def radix_sort(
    df: DataFrame,
    keys: Sequence[str],
    scratch: ScratchSpace,
    digit_bits: int = DIGIT_BITS,
    block_bits: int = BLOCK_BITS,
) -> tuple[DataFrame, int]:
    """Add `place`, each row's 0-based position in ascending key order, and return the result with its row count.

    Keys must be non-null integer columns, most significant first. The sort is stable with respect to storage
    order. The number of passes depends only on the key ranges. Each pass is materialized, so losing an executor
    recomputes at most one pass. All columns are shuffled in every pass, so keep the rows narrow.
    """
    df = scratch.save(df.withColumn(POSITION_COLUMN, F.monotonically_increasing_id()))
    row_count, *key_ranges = df.agg(
        F.count("*"), *(F.array(F.min(col(key)), F.max(col(key))) for key in keys)
    ).first()
    if not row_count:
        return df, 0
    reversed_keys = reversed([*zip(keys, key_ranges)])
    digits = [
        digit
        for key, bounds in reversed_keys
        for digit in _extract_digits(col(key).cast("long"), *bounds, digit_bits)
    ]
    # Even with no digits to sort by, one pass is needed to make the positions consecutive.
    for digit in digits or [F.lit(0).cast("long")]:
        df = scratch.save(_counting_sort_pass(df, digit, block_bits))
    return df, row_count


def _extract_digits(
    key: Column, min_value: int, max_value: int, max_digit_bits: int
) -> Iterator[Column]:
    """Split the key's offset from its minimum into equal-width digits, least significant first."""
    bits = (max_value - min_value).bit_length()
    # A 64-bit offset would overflow; flipping the sign bit gives the same ordering.
    unsigned = key - min_value if bits < 64 else key.bitwiseXOR(-(1 << 63))
    num_passes = -(-bits // max_digit_bits)
    for i in range(num_passes):
        width = -(-bits // num_passes)
        yield F.shiftrightunsigned(unsigned, i * width).bitwiseAND((1 << width) - 1)


def _counting_sort_pass(df: DataFrame, digit: Column, block_bits: int) -> DataFrame:
    bucket_keys = ["_digit", "_block"]
    bucketed = df.withColumns(
        {"_digit": digit, "_block": F.shiftright(POSITION_COLUMN, block_bits)}
    )
    histogram = bucketed.groupBy(bucket_keys).count()

    # The only unpartitioned window processes one row per digit value, regardless of input size.
    totals = histogram.groupBy("_digit").agg(F.sum("count").alias("count"))
    digit_offsets = totals.select(
        "_digit", _exclusive_prefix_sum(Window.orderBy("_digit")).alias("_start")
    )
    block_offsets = histogram.select(
        *bucket_keys,
        _exclusive_prefix_sum(Window.partitionBy("_digit").orderBy("_block")).alias(
            "_earlier"
        )
    )
    offsets = block_offsets.join(F.broadcast(digit_offsets), "_digit")

    local_position = (
        F.row_number().over(Window.partitionBy(bucket_keys).orderBy(POSITION_COLUMN))
        - 1
    )
    new_position = F.col("_start") + F.col("_earlier") + F.col(POSITION_COLUMN)
    ranked = (
        bucketed.withColumn(POSITION_COLUMN, local_position)
        .join(offsets, bucket_keys)
        .withColumn(POSITION_COLUMN, new_position)
    )
    return ranked.select(*map(col, df.columns))


def _exclusive_prefix_sum(window: Window) -> Column:
    return F.sum("count").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("count")
