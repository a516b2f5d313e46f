"""Ranks, running totals and first row per key, without sorting a whole table in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outlay.distributed.staging import stage
from outlay.functions.formulas import named_exprs

SortOrder = Sequence[Column | str]


def with_rank(
    df: DataFrame,
    order_by: SortOrder,
    group_cols: Sequence[str] = (),
    amount: str | None = None,
) -> DataFrame:
    """Add a 1-based `rank`, ordered by `order_by` within each `group_cols` group.

    If `amount` is given, also add its `running_total` (including the current row) and
    `grand_total`. `order_by` must not produce ties.

    Rows are range-partitioned, ranked within each partition, then offset by the totals of the
    preceding partitions. Staging ensures both steps use the same sampled range boundaries.
    """
    partitioned_df = stage(
        df.repartitionByRange(*group_cols, *order_by).select(
            "*", *named_exprs(_range="spark_partition_id()", _amount=amount or "0")
        )
    )
    keys = [*group_cols, "_range"]
    partition_clause = f"PARTITION BY {', '.join(group_cols)}" if group_cols else ""
    over_preceding = f"OVER ({partition_clause} ORDER BY _range ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    offsets = (
        partitioned_df.groupBy(*keys)
        .agg(*named_exprs(size="count(*)", subtotal="sum(_amount)"))
        .select(
            *keys,
            *named_exprs(
                _rows_before=f"coalesce(sum(size) {over_preceding}, 0)",
                _amount_before=f"coalesce(sum(subtotal) {over_preceding}, 0)",
                grand_total=f"sum(subtotal) OVER ({partition_clause})",
            ),
        )
    )
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    new_cols = [(F.row_number().over(window) + F.col("_rows_before")).alias("rank")]
    if amount:
        running_total = F.sum("_amount").over(window) + F.col("_amount_before")
        new_cols += [running_total.alias("running_total"), "grand_total"]
    return partitioned_df.join(offsets, keys).select(*df.columns, *new_cols)


def get_top_n(
    df: DataFrame, n: int, order_by: SortOrder, rank_col: str = "position"
) -> DataFrame:
    """Return the top `n` rows by `order_by`, ranked from 1. Each task emits only its own top `n`."""
    row_number = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return df.orderBy(*order_by).limit(n).select(row_number.alias(rank_col), "*")


def get_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Return the first row for each key, ordered by `order_by`.

    Spark also applies the `row_number` filter before the shuffle, so each task emits one row per
    key regardless of the number of duplicates.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_number", row_number).filter("_number = 1").drop("_number")
