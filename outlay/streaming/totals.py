"""Incremental aggregates over versioned order lines."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from outlay.distributed.concurrency import run_concurrently
from outlay.distributed.ranking import get_first_per_key
from outlay.distributed.staging import staged_briefly
from outlay.functions.dates import format_month
from outlay.functions.formulas import cents, excess, named_exprs
from outlay.functions.literals import create_literal_df
from outlay.operators.changes import LINE_KEY, get_first_versions
from outlay.operators.quality import HAS_ROW_ERROR, IS_DEFECT
from outlay.settings import RiskRules
from outlay.sources.keyed import KeyedTable
from outlay.sources.schema import (
    CHANGE_FEED_SCHEMA,
    IS_ON_CONTRACT,
    LEDGER_FEED_SCHEMA,
    cast_ledger,
)
from outlay.sources.store import Store
from outlay.streaming.base import StreamJob


class LineTotals(StreamJob):
    """Maintains sums over the current version of each line, grouped by `keys`.

    Streaming aggregations do not support retractions, so the current line versions are stored too.
    Each batch adds its new versions to the totals and subtracts the ones they supersede.
    Batch n reads both tables as of version n and writes version n + 1, so replaying a batch after
    a restart is idempotent. Only the affected lines and totals are written.
    """

    keys: Sequence[str]

    def __init__(self, store: Store):
        super().__init__(store)
        self.lines = KeyedTable(store, f"{self.name}_lines", LINE_KEY, clustered=True)
        self.totals = KeyedTable(store, self.name, self.keys)

    @abstractmethod
    def versions(self, feed_df: DataFrame) -> DataFrame:
        """Project the feed to `po_line_id`, `precedence` (highest wins) and aggregation inputs."""

    @abstractmethod
    def contributions(self, versions_df: DataFrame) -> DataFrame:
        """Return the contributions to the totals: `keys`, a `lines` count and other measures."""

    def opening_versions(self, template_df: DataFrame) -> DataFrame:
        """Return the initial line versions that predate the feed, with null precedence."""
        return create_literal_df(self.store.spark, [], dict(template_df.dtypes))

    def writer(self, feed_df: DataFrame) -> DataStreamWriter:
        versions_df = self.versions(feed_df)
        if not self.totals.exists():
            self.lines.upsert(self.opening_versions(versions_df), version=0)
            self.totals.upsert(
                self._summed(self.contributions(self.lines.read())), version=0
            )
        return versions_df.writeStream.foreachBatch(self._apply)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Staging provides size stats, so Spark broadcasts small batches and stored lines avoid a shuffle.
        with (
            staged_briefly(
                get_first_per_key(batch_df, LINE_KEY, [F.desc("precedence")])
            ) as incoming_df,
            staged_briefly(self._winners(incoming_df, batch_id)) as updates_df,
        ):
            run_concurrently(
                batch_df.sparkSession,
                lambda: self.lines.upsert(
                    updates_df.drop("replaced"), version=batch_id + 1
                ),
                lambda: self._update_totals(updates_df, batch_id),
            )

    def _winners(self, incoming_df: DataFrame, batch_id: int) -> DataFrame:
        """Return new or higher-precedence lines, with any superseded version as `replaced`."""
        existing_df = self.lines.read(as_of=batch_id, among=incoming_df)
        return incoming_df.join(
            existing_df.selectExpr(*LINE_KEY, "struct(*) AS replaced"),
            list(LINE_KEY),
            "left",
        ).filter("replaced.precedence IS NULL OR precedence > replaced.precedence")

    def _update_totals(self, updates_df: DataFrame, batch_id: int) -> None:
        added_df = self.contributions(updates_df)
        retracted_df = self.contributions(
            updates_df.filter("replaced IS NOT NULL").select("replaced.*")
        )
        with staged_briefly(
            self._summed(added_df.unionByName(self._negated(retracted_df)))
        ) as delta_df:
            previous_df = self.totals.read(as_of=batch_id, among=delta_df)
            totals_df = self._summed(previous_df.unionByName(delta_df))
            self.totals.upsert(totals_df, delete="lines = 0", version=batch_id + 1)

    def _summed(self, df: DataFrame) -> DataFrame:
        sum_exprs = {
            name: f"sum({name})" for name in df.columns if name not in self.keys
        }
        return df.groupBy(*self.keys).agg(*named_exprs(**sum_exprs))

    def _negated(self, df: DataFrame) -> DataFrame:
        negated_exprs = {
            name: f"-{name}" for name in df.columns if name not in self.keys
        }
        return df.select(*self.keys, *named_exprs(**negated_exprs))


class MonthlySpend(LineTotals):
    """Spend and contract coverage per month and category, from a ledger and its change feed."""

    name = "monthly_spend"
    feed_schema = CHANGE_FEED_SCHEMA
    keys = ("order_month", "category")
    amounts = {"spend": "amount", "on_contract_spend": "IF(on_contract, amount, 0D)"}

    def __init__(self, store: Store, ledger: DataFrame):
        super().__init__(store)
        self.ledger = ledger

    def versions(self, feed_df: DataFrame) -> DataFrame:
        return self._booked(
            cast_ledger(feed_df, "change_no", "cancelled"), "change_no", "cancelled"
        )

    def opening_versions(self, template_df: DataFrame) -> DataFrame:
        return self._booked(
            cast_ledger(get_first_versions(self.ledger)), "bigint(NULL)", "false"
        )

    @staticmethod
    def _booked(df: DataFrame, precedence_expr: str, cancelled_expr: str) -> DataFrame:
        return df.select(
            *LINE_KEY,
            "category",
            *named_exprs(
                precedence=precedence_expr,
                counts=f"NOT ({cancelled_expr} OR {HAS_ROW_ERROR}) AND category IS NOT NULL",
                order_month=format_month("order_date"),
                amount="quantity * unit_price",
                on_contract=IS_ON_CONTRACT,
            ),
        )

    def contributions(self, versions_df: DataFrame) -> DataFrame:
        """Use decimal cents for exact retractions; sum and count oversized amounts separately."""
        measures = {}
        for name, amount in self.amounts.items():
            measures[f"{name}_cents"] = (
                f"CAST(coalesce({cents(amount)}, 0) AS DECIMAL(38, 0))"
            )
            measures[f"{name}_excess"] = f"coalesce({excess(amount)}, 0D)"
            measures[f"{name}_excess_lines"] = f"bigint({excess(amount)} IS NOT NULL)"
        return versions_df.filter("counts").select(
            *self.keys, *named_exprs(lines="1L", **measures)
        )

    def result(self) -> DataFrame:
        amount_exprs = {
            name: f"double({name}_cents * 0.01) + IF({name}_excess_lines = 0, 0D, {name}_excess)"
            for name in self.amounts
        }
        return self.totals.read().select(
            *self.keys, "lines", *named_exprs(**amount_exprs)
        )


class SupplierOperations(LineTotals):
    """Late and defect rates per supplier over rolling calendar-month windows of delivery date."""

    name = "supplier_periods"
    feed_schema = LEDGER_FEED_SCHEMA
    keys = ("supplier_id", "end_month")

    def __init__(
        self, store: Store, rules: RiskRules = RiskRules(), window_months: int = 3
    ):
        super().__init__(store)
        self.rules = rules
        self.months = window_months

    def versions(self, feed_df: DataFrame) -> DataFrame:
        # Bitwise NOT reverses the order, giving the lowest row number the highest precedence.
        return cast_ledger(feed_df).select(
            *LINE_KEY,
            "supplier_id",
            "delivery_date",
            *named_exprs(
                precedence="~row_no",
                is_late="delivery_date > promised_date",
                is_defect=IS_DEFECT,
                counts=f"NOT {HAS_ROW_ERROR} AND is_late IS NOT NULL",
            ),
        )

    def contributions(self, versions_df: DataFrame) -> DataFrame:
        measures = {
            "lines": "count(*)",
            "late_lines": "count_if(is_late)",
            "defect_lines": "count_if(is_defect)",
        }
        end_months = ", ".join(
            format_month(f"add_months(month, {n})") for n in range(self.months)
        )
        return (
            versions_df.filter("counts")
            .groupBy("supplier_id", *named_exprs(month="trunc(delivery_date, 'month')"))
            .agg(*named_exprs(**measures))
            .select(
                "supplier_id",
                *named_exprs(end_month=f"explode(array({end_months}))"),
                *measures,
            )
        )

    def result(self) -> DataFrame:
        return self.totals.read().select(
            *self.keys,
            "lines",
            *named_exprs(
                late_rate="late_lines / lines",
                defect_rate="defect_lines / lines",
                chronically_late=f"late_rate > {self.rules.chronic_late_rate}D",
                high_defect=f"defect_rate > {self.rules.high_defect_rate}D",
            ),
        )
