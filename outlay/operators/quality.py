"""Run twelve data quality checks on the raw ledger and produce the clean ledger."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from outlay.distributed.concurrency import run_concurrently, locked_cached_property
from outlay.distributed.lookup import Lookup
from outlay.distributed.quantiles import compute_group_size_bound
from outlay.distributed.staging import stage
from outlay.functions.dates import format_month, format_quarter
from outlay.functions.formulas import named_exprs, is_in, round_even, rounded_ratio
from outlay.functions.summaries import with_summary
from outlay.operators.outliers import is_outlier, find_items_with_outliers
from outlay.settings import QualityRules
from outlay.sources.schema import (
    CONTRACT_LABELS,
    DEFECT_LABELS,
    IS_ON_CONTRACT,
    LEDGER_COLUMNS,
    OFF_CONTRACT,
    ON_CONTRACT,
    QUALITY_LABELS,
    cast_ledger,
)


class QualityCheck(NamedTuple):
    """A quality check. An error removes the row; a warning keeps it."""

    name: str
    severity: str
    action: str


# The checks as listed in the quality report.
CHECKS = (
    QualityCheck("duplicate_po_line_id", "error", "removed (keep first)"),
    QualityCheck("exact_duplicate_rows", "warning", "flagged (subset of above)"),
    QualityCheck("missing_supplier", "error", "removed"),
    QualityCheck("missing_unit_price", "error", "removed"),
    QualityCheck("nonpositive_quantity", "error", "removed"),
    QualityCheck("nonpositive_unit_price", "error", "removed"),
    QualityCheck("delivery_before_order", "error", "removed"),
    QualityCheck("missing_or_unparseable_date", "warning", "flagged"),
    QualityCheck("delivery_slip_gt_120d", "warning", "flagged (kept)"),
    QualityCheck("extreme_unit_price_outlier", "error", "removed"),
    QualityCheck("invalid_contract_status", "warning", "normalized -> Off-Contract"),
    QualityCheck("invalid_quality_label", "warning", "flagged"),
)

# Row-level error predicates for the typed ledger. They never evaluate to null.
ROW_ERRORS = {
    "missing_supplier": "(supplier_id IS NULL OR supplier_name IS NULL)",
    "missing_unit_price": "(unit_price IS NULL)",
    "nonpositive_quantity": "coalesce(quantity <= 0, true)",
    "nonpositive_unit_price": "coalesce(unit_price <= 0, false)",
    "delivery_before_order": "coalesce(delivery_date < order_date, false)",
}
HAS_ROW_ERROR = f"({' OR '.join(ROW_ERRORS.values())})"

IS_REMOVED = " OR ".join(check.name for check in CHECKS if check.severity == "error")
EXACT_DUPLICATE_CHECK = "exact_duplicate_rows"
# Aggregates over the validated rows, used by the quality report.
FLAG_COUNTS = {
    "raw_rows": "count(*)",
    "rows_removed": "count_if(removed)",
    "rows_repaired": "count_if(invalid_contract_status AND NOT removed)",
    **{
        check.name: f"count_if({check.name})"
        for check in CHECKS
        if check.name != EXACT_DUPLICATE_CHECK
    },
}

LINE_SPEND = round_even("quantity * unit_price", 2)
IS_DEFECT = is_in("quality_outcome", DEFECT_LABELS)


def row_warning_exprs(rules: QualityRules) -> dict[str, str]:
    """Return row-level warning predicates for the typed ledger. They never evaluate to null."""
    return {
        "missing_or_unparseable_date": (
            "(order_date IS NULL OR promised_date IS NULL OR delivery_date IS NULL)"
        ),
        "delivery_slip_gt_120d": (
            f"coalesce(datediff(delivery_date, promised_date) > {rules.max_slip_days}, false)"
        ),
        "invalid_contract_status": f"(NOT {is_in('contract_status', CONTRACT_LABELS)})",
        "invalid_quality_label": f"(NOT {is_in('quality_outcome', QUALITY_LABELS)})",
    }


class LedgerValidator:
    """Validate a raw ledger, applying each quality check to all raw rows independently.

    The constructor finds duplicate line ids and items with price outliers, each from a narrow
    projection. One more pass then joins both lookups and flags every row.
    """

    def __init__(self, raw_ledger: DataFrame, rules: QualityRules):
        date_precheck = named_exprs(
            may_be_reversed="string(delivery_date) < string(order_date)"
        )
        self.ledger = cast_ledger(raw_ledger, "row_no", *date_precheck)
        self.rules = rules
        self._suspects, self._repeats = run_concurrently(
            raw_ledger.sparkSession,
            lambda: find_items_with_outliers(self.ledger, rules, self.largest_item),
            lambda: find_duplicate_line_ids(self.ledger),
        )

    @locked_cached_property
    def largest_item(self) -> int:
        """An upper bound on the number of rows per item."""
        return compute_group_size_bound(self.ledger, ["item"])

    @locked_cached_property
    def judged(self) -> DataFrame:
        """The typed rows with a `removed` flag and a flag for each check except `EXACT_DUPLICATE_CHECK`.

        If a lookup is too large to broadcast, only a narrow projection is shuffled. The few full
        rows that may be affected are then joined on `row_no`, which cannot be skewed.
        """
        if self._suspects.is_small and self._repeats.is_small:
            return self._flagged(self._compared())
        row_flags = self._compared().select("row_no", "is_outlier", "is_later_copy")
        violations = Lookup.build(
            row_flags.filter("is_outlier OR is_later_copy"), ["row_no"], "1"
        )
        return self._flagged(violations.attach_to_few(self.ledger))

    @property
    def clean(self) -> DataFrame:
        """The rows without errors, with labels normalized and delivery and period columns added."""
        return to_clean_lines(self.judged.filter("NOT removed"))

    def clean_for_reuse(self, columns: Sequence[str] = ("*",)) -> DataFrame:
        """Return `columns` of `clean`, prepared so that each reuse costs at most one scan."""
        removed = self._flagged(self._compared()).filter("removed").select("row_no")
        removed = Lookup.build(removed, ["row_no"], "1")
        lines = to_clean_lines(removed.attach_to_few(self.ledger, "anti"))
        return (
            lines.select(*columns)
            if removed.is_small
            else stage(lines.select(*columns))
        )

    @locked_cached_property
    def flags(self) -> DataFrame:
        """One row per raw row, with a flag for each check and a `removed` flag."""
        amended = Lookup.build(
            self.amendments.select("*", *named_exprs(amends="true")), ["row_no"]
        )
        check_exprs = {check.name: check.name for check in CHECKS}
        check_exprs[EXACT_DUPLICATE_CHECK] = "duplicate_po_line_id AND amends IS NULL"
        return self.judged.join(amended.join_side, "row_no", "left").select(
            "row_no", "po_line_id", *named_exprs(**check_exprs), "removed"
        )

    @property
    def amendments(self) -> DataFrame:
        """The `row_no` of each row that repeats a line id but differs from all its earlier versions."""
        versions = self._repeats.attach(self.ledger).groupBy(
            *LEDGER_COLUMNS, "first_row_no"
        )
        first_occurrences = versions.agg(*named_exprs(row_no="min(row_no)"))
        return first_occurrences.filter("row_no > first_row_no").select("row_no")

    @property
    def counts(self) -> DataFrame:
        """A single row with the `FLAG_COUNTS` and the number of exact duplicates."""
        amendment_count = self.amendments.agg(*named_exprs(amended="count(*)"))
        all_counts = with_summary(
            self.judged.agg(*named_exprs(**FLAG_COUNTS)), amendment_count
        )
        return all_counts.selectExpr(
            "*", f"duplicate_po_line_id - amended AS {EXACT_DUPLICATE_CHECK}"
        )

    def _compared(self) -> DataFrame:
        with_duplicate_flag = self._repeats.attach_to_few(self.ledger).select(
            *self.ledger.columns, *named_exprs(is_later_copy="row_no > first_row_no")
        )
        return self._suspects.attach(with_duplicate_flag, "left").select(
            *with_duplicate_flag.columns,
            *named_exprs(is_outlier=is_outlier(self.rules)),
        )

    def _flagged(self, df: DataFrame) -> DataFrame:
        # Valid date strings sort chronologically, so only the few rows with out-of-order strings are parsed.
        is_reversed = (
            f"may_be_reversed IS TRUE AND {ROW_ERRORS['delivery_before_order']}"
        )
        check_exprs = {
            **ROW_ERRORS,
            **row_warning_exprs(self.rules),
            "delivery_before_order": is_reversed,
            "duplicate_po_line_id": "is_later_copy IS TRUE",
            "extreme_unit_price_outlier": "is_outlier IS TRUE",
        }
        return df.select("*", *named_exprs(**check_exprs, removed=IS_REMOVED))


def find_duplicate_line_ids(ledger: DataFrame) -> Lookup:
    """Build a lookup of duplicate line ids with their `first_row_no`."""
    id_counts = ledger.groupBy("po_line_id").agg(
        *named_exprs(first_row_no="min(row_no)", copies="count(*)")
    )
    return Lookup.build(id_counts.filter("copies > 1"), ["po_line_id"], "copies")


def to_clean_lines(valid_rows: DataFrame) -> DataFrame:
    """Normalize labels and add derived columns to typed rows that passed validation."""
    column_exprs = {name: name for name in ("row_no", *LEDGER_COLUMNS)} | {
        "line_spend": LINE_SPEND,
        "contract_status": f"IF({IS_ON_CONTRACT}, '{ON_CONTRACT}', '{OFF_CONTRACT}')",
        "on_time": "coalesce(delivery_date <= promised_date, false)",
        "lead_time_days": "datediff(delivery_date, order_date)",
        "promised_lead_days": "datediff(promised_date, order_date)",
        "delay_days": "datediff(delivery_date, promised_date)",
        "is_defect": IS_DEFECT,
        "order_month": format_month("order_date"),
        "order_quarter": format_quarter("order_date"),
        "order_year": "year(order_date)",
    }
    return valid_rows.select(*named_exprs(**column_exprs))


def quality_report(counts: DataFrame) -> DataFrame:
    """Return one row per check with its flagged row count, cleaning action and severity."""
    stack_args = ", ".join(
        f"'{c.name}', {c.name}, '{c.action}', '{c.severity}'" for c in CHECKS
    )
    flagged_pct = f"coalesce({rounded_ratio('100 * flagged', 'raw_rows', 3)}, 0D)"
    return counts.selectExpr(
        "raw_rows",
        f"stack({len(CHECKS)}, {stack_args}) AS (name, flagged, action, severity)",
    ).select(
        "name", "flagged", *named_exprs(pct_of_raw=flagged_pct), "action", "severity"
    )


def build_quality_summary(counts: DataFrame) -> DataFrame:
    """Return a single-row summary of a cleaning run's row counts and the percentage of rows retained."""
    return counts.select(
        "raw_rows",
        *named_exprs(clean_rows="raw_rows - rows_removed"),
        "rows_removed",
        "rows_repaired",
        *named_exprs(dq_score=rounded_ratio("100 * clean_rows", "raw_rows", 2)),
    )
