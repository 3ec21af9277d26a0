"""Gap-free numbering of rows in a given order, without a global sort.

A window over a whole store would put the store into one task.  Instead the
order column is cut into fixed-width ranges ("buckets").  Because the order
column is unique within a group, a bucket holds at most ``bucket_width``
rows, so every window partition is bounded.  Bucket sizes are counted
(a partial aggregation), turned into running offsets on that small table,
and joined back; each row's number is its bucket's offset plus its
position inside the bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows per bucket at most: small enough that mid-sized inputs spread over
# many tasks, large enough that the table of bucket offsets (one row per
# bucket) stays a few megabytes even for tens of billions of rows.
DEFAULT_BUCKET_WIDTH = 1 << 16


def number_rows(
    df: DataFrame,
    order_col: str,
    group_cols: Sequence[str] = (),
    out_col: str = "row_no",
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
    start: Column | None = None,
) -> DataFrame:
    """Add ``out_col``: 0, 1, 2, ... within each group in ascending ``order_col``.

    ``order_col`` must be unique within a group.  ``start``, if given, is a
    per-row base (for example the next free number from an earlier run) that
    is added to every number.
    """
    groups = list(group_cols)
    bucketed = df.withColumn("_bucket", F.floor(F.col(order_col) / F.lit(bucket_width)))
    counts = bucketed.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*groups, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*groups, "_bucket").orderBy(order_col)
    numbered = bucketed.join(offsets, [*groups, "_bucket"]).withColumn(
        out_col, F.col("_offset") + F.row_number().over(within) - F.lit(1)
    )
    if start is not None:
        numbered = numbered.withColumn(out_col, F.col(out_col) + start)
    return numbered.drop("_bucket", "_offset")


def running_offsets(
    df: DataFrame,
    order_col: str,
    weight_col: str,
    group_cols: Sequence[str] = (),
    out_col: str = "offset",
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Add ``out_col``: the sum of ``weight_col`` over the rows before each
    row within its group, in ascending ``order_col`` (unique within a group).

    The same bucketing as :func:`number_rows`: weights are summed per
    bucket, the bucket table gets running offsets, and each row adds the
    weights before it inside its bucket, so no window holds more than
    ``bucket_width`` rows or one row per bucket of a group."""
    groups = list(group_cols)
    bucketed = df.withColumn("_bucket", F.floor(F.col(order_col) / F.lit(bucket_width)))
    sums = bucketed.groupBy(*groups, "_bucket").agg(F.sum(weight_col).alias("_w"))
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*groups, "_bucket", F.coalesce(F.sum("_w").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(*groups, "_bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    return bucketed.join(offsets, [*groups, "_bucket"]).withColumn(
        out_col, F.col("_offset") + F.coalesce(F.sum(weight_col).over(inside), F.lit(0))
    ).drop("_bucket", "_offset")


def format_id(prefix: Column, number: Column) -> Column:
    """Prefix plus the number, zero-padded to at least four digits, never cut."""
    return F.format_string("%s%04d", prefix, number)
