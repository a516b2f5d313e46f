"""Attach single-row summaries as scalar subqueries, which stay in the plan and avoid a join."""

from __future__ import annotations

from pyspark.sql import DataFrame

from outlay.functions.formulas import named_exprs


def with_summary(rows: DataFrame, summary_df: DataFrame) -> DataFrame:
    """Append the columns of the single-row `summary_df` to `rows`."""
    summary_struct = summary_df.selectExpr("struct(*)").scalar().alias("_summary")
    return rows.select("*", summary_struct).select("*", "_summary.*").drop("_summary")


def with_totals(rows: DataFrame, **aggregates: str) -> DataFrame:
    """Append global `aggregates` to `rows` as columns. Scans the input twice."""
    return with_summary(rows, rows.agg(*named_exprs(**aggregates)))


def cross_join_summaries(summary_df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    for other_df in other_dfs:
        summary_df = with_summary(summary_df, other_df)
    return summary_df
