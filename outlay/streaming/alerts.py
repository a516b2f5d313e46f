"""Alerts on incoming order lines that are priced well above their benchmark."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from outlay.distributed.lookup import Lookup
from outlay.distributed.staging import stage, staged_briefly
from outlay.functions.formulas import named_exprs
from outlay.operators.benchmarks import PEER_GROUP, with_region_tier
from outlay.operators.quality import HAS_ROW_ERROR
from outlay.operators.savings import exceeds_price_threshold
from outlay.plans.analysis import Analysis
from outlay.sources.keyed import KeyedTable
from outlay.sources.schema import CHANGE_FEED_SCHEMA, cast_ledger
from outlay.sources.store import Store
from outlay.streaming.base import StreamJob

BENCHMARKS = "price_alert_benchmarks"
RULES = "price_alert_rules"

_CHANGE_COLUMNS = ("change_no", "po_line_id", "supplier_id", *PEER_GROUP, "unit_price")


class PriceAlerts(StreamJob):
    """Writes each overpriced change to the `price_alerts` table exactly once.

    Each version of a line is evaluated independently. Benchmarks and rules come from `analyse` on
    the first run and are persisted, so a restarted job uses the same ones.
    """

    name = "price_alerts"
    feed_schema = CHANGE_FEED_SCHEMA

    def __init__(self, store: Store, analyse: Callable[[], Analysis]):
        super().__init__(store)
        self.analyse = analyse
        self.alerts = KeyedTable(store, self.name, ["change_no"], clustered=True)

    def writer(self, feed_df: DataFrame) -> DataStreamWriter:
        if not self.store.has(RULES):
            self._fix_benchmarks(self.analyse())
        rules = self.store.read_document(RULES)
        # No key frequencies are supplied, so a shuffle join salts the hot keys found in each batch.
        price_lookup = Lookup.build(self.store.read(BENCHMARKS), PEER_GROUP)
        valid_df = cast_ledger(feed_df, "change_no", "cancelled").filter(
            f"NOT (cancelled OR {HAS_ROW_ERROR})"
        )
        changes_df = with_region_tier(
            valid_df, rules["region_tiers"], rules["default_tier"]
        )
        process_batch = partial(self._judge, price_lookup, rules["threshold"])
        return changes_df.select(*_CHANGE_COLUMNS, "quantity").writeStream.foreachBatch(
            process_batch
        )

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _fix_benchmarks(self, analysis: Analysis) -> None:
        groups_df = analysis.needing_only(
            "reference_price", "benchmarkable"
        ).peer_groups.table
        self.store.write(
            BENCHMARKS,
            groups_df.filter("benchmarkable").drop("benchmarkable", "n_txns"),
        )
        rules = {
            "threshold": analysis.settings.benchmark.overpriced_premium,
            "default_tier": analysis.settings.benchmark.default_tier,
            "region_tiers": dict(analysis.region_tiers),
        }
        self.store.write_document(RULES, rules)

    def _judge(
        self, price_lookup: Lookup, threshold: float, batch_df: DataFrame, batch_id: int
    ) -> None:
        with staged_briefly(batch_df.distinct()) as changes_df:
            priced_df = price_lookup.attach(changes_df, spread_by="change_no")
            overpriced_df = priced_df.filter(exceeds_price_threshold(threshold))
            metrics = named_exprs(
                price_premium="unit_price / reference_price - 1",
                excess="(unit_price - reference_price) * quantity",
            )
            alerts_df = stage(
                overpriced_df.select(*_CHANGE_COLUMNS, "reference_price", *metrics)
            )
            if batch_id:
                existing_df = self.alerts.read(as_of=batch_id - 1, among=alerts_df)
                alerts_df = alerts_df.join(
                    existing_df.select("change_no"), "change_no", "anti"
                )
            self.alerts.upsert(alerts_df, version=batch_id)
