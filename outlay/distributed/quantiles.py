"""Exact, linearly interpolated quantiles for groups of any size.

Spark's `percentile` collects all distinct values of a group in one task, which a hot key would
overload. Here only groups within `get_max_group_rows` are sorted in a single task. Larger groups
are first reduced to value counts, which are ranked using range partitioning if still too large.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from outlay.distributed.limits import get_max_group_rows
from outlay.distributed.lookup import Lookup
from outlay.distributed.ranking import with_rank
from outlay.distributed.staging import stage_with_metrics
from outlay.functions.formulas import named_exprs

SIZE_BUCKETS = 4096


class Quantile(NamedTuple):
    """The quantile at `fraction` of the SQL expression `value`, ignoring nulls."""

    value: str
    fraction: float


class _ValueCounts(NamedTuple):
    """A table of keys, `value` and `count`, with `size` rows. Hot keys span all partitions."""

    rows: DataFrame
    size: int


def compute_group_size_bound(df: DataFrame, keys: Sequence[str]) -> int:
    """Return an upper bound on the number of rows in any group.

    Keys are counted in hash buckets, so each task shuffles a few thousand counts regardless of key
    cardinality. The total row count, available from Parquet metadata without a scan, is returned
    instead if it is within the limit or if the average bucket exceeds the limit.
    """
    row_count = df.count()
    max_rows = get_max_group_rows(df.sparkSession)
    if not max_rows < row_count <= max_rows * SIZE_BUCKETS:
        return row_count
    bucket_expr = f"pmod(xxhash64({', '.join(keys)}), {SIZE_BUCKETS})"
    bucket_sizes = (
        _drop_null_keys(df, keys).groupBy(*named_exprs(bucket=bucket_expr)).count()
    )
    return (
        bucket_sizes.agg(*named_exprs(largest="coalesce(max(count), 0)"))
        .first()
        .largest
    )


def compute_group_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, Quantile],
    aggregates: Mapping[str, str] | None = None,
    largest_group: int | None = None,
    distinct_counts: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return one row per non-null key with the named `quantiles` and any other `aggregates`.

    `distinct_counts` names SQL expressions whose distinct values are counted exactly in the same
    shuffle. `df` must have a `row_no` column. Hot key detection is skipped if `largest_group`
    (e.g. from `compute_group_size_bound`) is within the group size limit.
    """
    aggregates = aggregates or {}
    distinct_items = (distinct_counts or {}).items()
    flagged_df, has_hot_keys = _mark_hot_groups(df, keys, largest_group)
    array_exprs = {
        name: _collect_sorted_unless_hot(q.value) for name, q in quantiles.items()
    }
    count_exprs = {
        name: f"bigint(size(collect_set({_null_if_hot(expr)})))"
        for name, expr in distinct_items
    }
    quantile_exprs = {
        name: _array_quantile_expr(name, q.fraction) for name, q in quantiles.items()
    }
    stats_df = (
        flagged_df.groupBy(*keys)
        .agg(*named_exprs(**aggregates, **count_exprs, **array_exprs))
        .select(*keys, *aggregates, *count_exprs, *named_exprs(**quantile_exprs))
    )
    if not has_hot_keys:
        return stats_df

    hot_df = flagged_df.filter("is_hot")
    if distinct_items:
        hot_count_exprs = {
            name: f"count(DISTINCT {expr})" for name, expr in distinct_items
        }
        stats_df = _merge_hot_key_results(
            stats_df, hot_df.groupBy(*keys).agg(*named_exprs(**hot_count_exprs)), keys
        )
    return _merge_hot_key_results(
        stats_df, _compute_hot_key_quantiles(hot_df, keys, quantiles), keys
    )


def compute_median_and_mad(
    df: DataFrame,
    keys: Sequence[str],
    value_expr: str,
    aggregates: Mapping[str, str] | None = None,
    largest_group: int | None = None,
) -> DataFrame:
    """Compute `median` and median absolute deviation (`mad`), as in `compute_group_quantiles`."""
    flagged_df, has_hot_keys = _mark_hot_groups(df, keys, largest_group)
    stats_df = (
        flagged_df.groupBy(*keys)
        .agg(
            *named_exprs(
                **(aggregates or {}), ordered=_collect_sorted_unless_hot(value_expr)
            )
        )
        .select(
            "*",
            *named_exprs(
                middle=_array_quantile_expr("ordered", 0.5),
                distances="sort_array(transform(ordered, one -> abs(one - middle)))",
            ),
        )
        # The generator blocks predicate pushdown, which would repeat the sort for each filter.
        .selectExpr(
            *keys,
            *(aggregates or {}),
            f"inline(array(struct(middle, {_array_quantile_expr('distances', 0.5)}))) AS (median, mad)",
        )
    )
    if not has_hot_keys:
        return stats_df

    counts = _count_values(
        flagged_df.filter("is_hot").select(*keys, *named_exprs(value=value_expr))
    )
    medians = Lookup.build(
        _compute_quantiles_from_counts(counts, keys, "0.5D"), keys, "values"
    )
    deviations = medians.attach(counts.rows, spread_by="value").select(
        *keys, "count", *named_exprs(median="quantile", value="abs(value - quantile)")
    )
    hot_df = _compute_quantiles_from_counts(
        _ValueCounts(deviations, counts.size), [*keys, "median"], "0.5D"
    )
    return _merge_hot_key_results(
        stats_df, hot_df.select(*keys, "median", *named_exprs(mad="quantile")), keys
    )


def _drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))


def _mark_hot_groups(
    df: DataFrame, keys: Sequence[str], largest_group: int | None
) -> tuple[DataFrame, bool]:
    """Drop null keys and flag oversized groups with `is_hot`. Also return whether any exist."""
    max_rows = get_max_group_rows(df.sparkSession)
    keyed_df = _drop_null_keys(df, keys)
    if largest_group is None or largest_group > max_rows:
        group_sizes = keyed_df.groupBy(*keys).agg(*named_exprs(hot_rows="count(*)"))
        hot_keys = Lookup.build(
            group_sizes.filter(f"hot_rows > {max_rows}"), keys, "hot_rows"
        )
        if not hot_keys.is_empty:
            return (
                hot_keys.attach(keyed_df, "left").selectExpr(
                    "*", "hot_rows IS NOT NULL AS is_hot"
                ),
                True,
            )
    return keyed_df.selectExpr("*", "false AS is_hot"), False


def _null_if_hot(value_expr: str) -> str:
    return f"IF(is_hot, NULL, {value_expr})"


def _collect_sorted_unless_hot(value_expr: str) -> str:
    return f"sort_array(collect_list({_null_if_hot(value_expr)}))"


def _interpolate(low: str, high: str, position: str) -> str:
    """Build a SQL expression interpolating between `low` and `high` at a fractional `position`."""
    weight = f"({position} - floor({position}))"
    return f"IF({low} = {high}, {low}, {low} * (1 - {weight}) + {high} * {weight})"


def _array_quantile_expr(sorted_array: str, fraction: float) -> str:
    """Build a SQL expression for a quantile of `sorted_array`, or null if the array is empty."""
    position = f"({fraction}D * (size({sorted_array}) - 1))"
    low, high = (
        f"get({sorted_array}, int({round_fn}({position})))"
        for round_fn in ("floor", "ceil")
    )
    return _interpolate(low, high, position)


def _compute_hot_key_quantiles(
    hot_df: DataFrame, keys: Sequence[str], quantiles: Mapping[str, Quantile]
) -> DataFrame:
    """Compute all `quantiles` for oversized groups from a single table of value counts."""
    stack_args = ", ".join(
        f"'{name}', {q.fraction}D, {q.value}" for name, q in quantiles.items()
    )
    unpivoted_df = hot_df.selectExpr(
        *keys, f"stack({len(quantiles)}, {stack_args}) AS (series, fraction, value)"
    )
    quantiles_df = _compute_quantiles_from_counts(
        _count_values(unpivoted_df), [*keys, "series", "fraction"], "fraction"
    )
    pivot_exprs = {
        name: f"max(quantile) FILTER (WHERE series = '{name}')" for name in quantiles
    }
    return quantiles_df.groupBy(*keys).agg(*named_exprs(**pivot_exprs))


def _count_values(df: DataFrame) -> _ValueCounts:
    counts_df = df.filter("value IS NOT NULL").groupBy(*df.columns).count()
    staged_df, metrics = stage_with_metrics(counts_df, size="count(*)")
    return _ValueCounts(staged_df, metrics["size"])


def _compute_quantiles_from_counts(
    counts: _ValueCounts, keys: Sequence[str], fraction: str
) -> DataFrame:
    """Return the `quantile` and number of distinct `values` for each key in `counts`."""
    if counts.size > get_max_group_rows(counts.rows.sparkSession):
        cumulative_df = with_rank(counts.rows, ["value"], keys, amount="count")
    else:
        sum_prefix = f"sum(count) OVER (PARTITION BY {', '.join(keys)}"
        totals = named_exprs(
            running_total=f"{sum_prefix} ORDER BY value)", grand_total=f"{sum_prefix})"
        )
        cumulative_df = counts.rows.select("*", *totals)
    position = f"({fraction} * (grand_total - 1))"
    low, high = (
        f"min(IF(running_total > {round_fn}({position}), value, NULL))"
        for round_fn in ("floor", "ceil")
    )
    quantile = _interpolate(low, high, f"first({position})")
    return cumulative_df.groupBy(*keys).agg(
        *named_exprs(quantile=quantile, values="count(*)")
    )


def _merge_hot_key_results(
    stats_df: DataFrame, hot_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge the separately computed statistics for hot keys into `stats_df`."""
    stat_cols = [name for name in hot_df.columns if name not in keys]
    hot_df = hot_df.withColumnsRenamed({name: f"hot_{name}" for name in stat_cols})
    select_exprs = {name: name for name in stats_df.columns}
    select_exprs |= {name: f"coalesce(hot_{name}, {name})" for name in stat_cols}
    return stats_df.join(hot_df, list(keys), "left").select(
        *named_exprs(**select_exprs)
    )
