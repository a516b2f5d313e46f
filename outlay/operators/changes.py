"""Change feed processing. Each change is a full order line; the highest `change_no` is applied."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outlay.distributed.lookup import Lookup
from outlay.distributed.ranking import get_first_per_key, with_rank
from outlay.functions.formulas import named_exprs
from outlay.operators.benchmarks import PEER_GROUP
from outlay.operators.quality import find_duplicate_line_ids
from outlay.sources.schema import LEDGER_COLUMNS, to_raw_schema

LINE_KEY = ("po_line_id",)
PRICE_TOLERANCE = 1e-6
MAX_ROW_NO = 2**63 - 1


def get_first_versions(raw_ledger: DataFrame) -> DataFrame:
    """Deduplicate a raw ledger, keeping the first row per line ID. Values remain unparsed."""
    df = to_raw_schema(raw_ledger, row_no="bigint")
    flagged_df = find_duplicate_line_ids(df).attach_to_few(df)
    return flagged_df.filter("first_row_no IS NULL OR row_no = first_row_no").select(
        *df.columns
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each line in a feed. Values remain unparsed."""
    feed = to_raw_schema(changes, change_no="bigint", cancelled="boolean")
    return get_first_per_key(feed, LINE_KEY, [F.desc("change_no")])


def apply_change_feed(raw_ledger: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert changes into a raw ledger, keeping one version per line and dropping cancelled lines."""
    raw_ledger = to_raw_schema(raw_ledger, row_no="bigint")
    versions = raw_ledger.select(*LINE_KEY, "row_no").unionByName(
        changes.select(*LINE_KEY), allowMissingColumns=True
    )
    version_stats = versions.groupBy(*LINE_KEY).agg(
        *named_exprs(
            versions="count(*)",
            first_row_no="min(row_no)",
            changed="any(row_no IS NULL)",
        )
    )
    duplicate_keys = Lookup.build(
        version_stats.filter("versions > 1"), LINE_KEY, "versions"
    )
    unchanged_df = duplicate_keys.attach_to_few(raw_ledger).filter(
        "versions IS NULL OR (row_no = first_row_no AND NOT changed)"
    )
    upserts = (
        get_latest_changes(changes)
        .filter("NOT cancelled")
        .join(duplicate_keys.table, *LINE_KEY, "left")
    )
    return assign_row_numbers(
        unchanged_df.select("row_no", *LEDGER_COLUMNS).unionByName(
            upserts.select(
                *named_exprs(row_no="first_row_no"), "change_no", *LEDGER_COLUMNS
            ),
            allowMissingColumns=True,
        )
    )


def assign_row_numbers(lines: DataFrame) -> DataFrame:
    """Return `lines` as a raw ledger, appending rows without a `row_no` in `change_no` order.

    Existing row numbers are preserved unless the new ones would overflow a bigint, in which case
    all rows are renumbered.
    """
    new_change_no = "IF(row_no IS NULL, change_no, 0)"
    bounds = named_exprs(
        last="coalesce(max(row_no), 0)",
        low=f"min({new_change_no})",
        high=f"max({new_change_no})",
    )
    last_row_no, min_change_no, max_change_no = (
        bound or 0 for bound in lines.agg(*bounds).first()
    )
    if max(last_row_no, 0) + 1 + max_change_no - min_change_no <= MAX_ROW_NO:
        row_no_expr = (
            f"coalesce(row_no, change_no - ({min_change_no}L) + 1 + ({last_row_no}L))"
        )
        return lines.select(*named_exprs(row_no=row_no_expr), *LEDGER_COLUMNS)
    ranked_lines = with_rank(lines, [F.asc_nulls_last("row_no"), "change_no"])
    return ranked_lines.select(*named_exprs(row_no="rank"), *LEDGER_COLUMNS)


def compute_item_digests(raw_ledger: DataFrame) -> DataFrame:
    """Hash each item's raw ledger rows into a `digest` for change detection."""
    df = to_raw_schema(raw_ledger, row_no="bigint").filter("item IS NOT NULL")
    hash_inputs = ", ".join(f"{name} IS NULL, {name}" for name in df.columns)
    return df.groupBy("item").agg(
        *named_exprs(digest=f"bit_xor(xxhash64({hash_inputs}))")
    )


def _join_snapshots(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Full outer join two snapshots on `keys`, prefixing `columns` with `old_` and `new_`."""
    snapshots = [
        df.select(
            *keys, *named_exprs(**{f"{prefix}_{column}": column for column in columns})
        )
        for prefix, df in (("old", old_df), ("new", new_df))
    ]
    prefixed_columns = [
        f"{prefix}_{column}" for column in columns for prefix in ("old", "new")
    ]
    return (
        snapshots[0]
        .join(snapshots[1], list(keys), "full")
        .select(*keys, *prefixed_columns)
    )


def moved_benchmarks(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the peer groups that were added, dropped or changed between two benchmark tables."""
    metrics = ("reference_price", "competitive_price", "n_txns", "benchmarkable")
    status_expr = f"""CASE
        WHEN old_n_txns IS NULL THEN 'added'
        WHEN new_n_txns IS NULL THEN 'dropped'
        WHEN old_n_txns != new_n_txns OR old_n_suppliers != new_n_suppliers
          OR abs(old_reference_price - new_reference_price) > {PRICE_TOLERANCE}D
          OR abs(old_competitive_price - new_competitive_price) > {PRICE_TOLERANCE}D THEN 'changed'
    END"""
    joined_df = _join_snapshots(old_df, new_df, PEER_GROUP, (*metrics, "n_suppliers"))
    metric_columns = joined_df.drop(
        *PEER_GROUP, "old_n_suppliers", "new_n_suppliers"
    ).columns
    return joined_df.select(
        *PEER_GROUP, *named_exprs(status=status_expr), *metric_columns
    ).filter("status IS NOT NULL")


def find_changed_suppliers(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return suppliers whose action, tier or risk band differs between two recommendation tables."""
    compared_columns = ("recommendation", "performance_tier", "risk_band")
    has_changed = " OR ".join(
        f"old_{name} IS DISTINCT FROM new_{name}" for name in compared_columns
    )
    return _join_snapshots(
        old_df, new_df, ["supplier_id"], (*compared_columns, "spend")
    ).filter(has_changed)
