"""Jobs that incrementally update the stored ledger and benchmarks from the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from outlay.distributed.lookup import Lookup
from outlay.distributed.staging import stage
from outlay.functions.formulas import named_exprs
from outlay.operators import changes as feed
from outlay.operators.benchmarks import PEER_GROUP
from outlay.plans.analysis import Analysis
from outlay.settings import DEFAULTS, Settings
from outlay.sources.inputs import InputFolder
from outlay.sources.keyed import KeyedTable
from outlay.sources.schema import LEDGER_COLUMNS
from outlay.sources.store import Store


class StoredLedger:
    """The current version of every order line, with its raw values.

    Cancelled lines are kept as tombstones so that an older, late-arriving change cannot restore
    them. Merges are therefore idempotent, and feeds can be applied in batches and in any order.
    """

    def __init__(self, store: Store):
        self.table = KeyedTable(store, "ledger", feed.LINE_KEY, clustered=True)

    def load(self, raw_df: DataFrame) -> None:
        """Overwrite the table with the first version of each line in `raw_df`."""
        default_cols = named_exprs(change_no="bigint(NULL)", cancelled="false")
        self.table.replace(feed.get_first_versions(raw_df).select("*", *default_cols))

    def merge(self, changes_df: DataFrame) -> None:
        """Atomically upsert the changes that are newer than the stored versions."""
        latest_changes_df = stage(feed.get_latest_changes(changes_df))
        current_df = self.table.read(among=latest_changes_df).select(
            *feed.LINE_KEY, "row_no", *named_exprs(standing_change_no="change_no")
        )
        upserts_df = latest_changes_df.join(
            current_df, list(feed.LINE_KEY), "left"
        ).filter("standing_change_no IS NULL OR change_no > standing_change_no")
        self.table.upsert(upserts_df.drop("standing_change_no"))

    def lines(self) -> DataFrame:
        """Return the active lines with their `origin` and last applied `change_no`."""
        origin_expr = """CASE
            WHEN change_no IS NULL THEN 'ledger' WHEN row_no IS NULL THEN 'inserted' ELSE 'updated'
        END"""
        active_df = self.table.read().filter("NOT cancelled")
        return active_df.select(
            *LEDGER_COLUMNS, *named_exprs(origin=origin_expr), "change_no"
        )

    def as_raw(self) -> DataFrame:
        """Return the active lines as a raw ledger, ready for cleaning and analysis."""
        return feed.assign_row_numbers(self.table.read().filter("NOT cancelled"))


class StoredBenchmarks:
    """The current reference prices of all peer groups.

    Each item also has a row with a null region tier that stores the digest of its source ledger
    rows. Keeping prices and digests in the same table ensures they are updated atomically.
    """

    def __init__(
        self,
        store: Store,
        settings: Settings = DEFAULTS,
        inputs: InputFolder | None = None,
    ):
        self.table = KeyedTable(store, "standing_benchmarks", PEER_GROUP)
        self._settings = settings
        self._inputs = inputs

    def read(self) -> DataFrame:
        """Return the stored benchmarks, one row per peer group."""
        return self.table.read().filter("region_tier IS NOT NULL").drop("digest")

    def rebuild(self, raw_df: DataFrame) -> None:
        """Recompute and overwrite all benchmarks from a full raw ledger."""
        benchmarks_df = self._benchmarks_of(raw_df)
        digests_df = feed.compute_item_digests(raw_df)
        self.table.replace(
            benchmarks_df.unionByName(digests_df, allowMissingColumns=True)
        )

    def touched_items(self, ledger_df: DataFrame) -> DataFrame:
        """Return each `item` whose rows changed, with its new `digest` (null if no rows remain)."""
        stored_digests_df = (
            self.table.read()
            .filter("region_tier IS NULL")
            .selectExpr("item", "digest AS seen")
        )
        joined_df = feed.compute_item_digests(ledger_df).join(
            stored_digests_df, "item", "full"
        )
        return joined_df.filter("digest IS DISTINCT FROM seen").select("item", "digest")

    def refresh(self, ledger_df: DataFrame) -> DataFrame:
        """Incrementally refresh the benchmarks and return those that changed.

        `ledger_df` must be a merged ledger with one version per line, so that items are cleaned
        and benchmarked independently. Fully recomputing only the items changed since the last
        refresh is then equivalent to a rebuild.
        """
        changed_items = Lookup.build(self.touched_items(ledger_df), ["item"])
        old_df = changed_items.attach(self.read(), columns=[], spread_by="region_tier")
        if changed_items.is_empty:
            return feed.moved_benchmarks(old_df, old_df)
        recomputed_df = self._benchmarks_of(stage(changed_items.candidates(ledger_df)))
        new_df = changed_items.attach(
            recomputed_df, columns=[], spread_by="region_tier"
        )
        affected_groups_df = new_df.join(
            old_df.select(*PEER_GROUP), list(PEER_GROUP), "full"
        )
        self.table.upsert(
            affected_groups_df.unionByName(
                changed_items.table, allowMissingColumns=True
            ),
            delete="n_txns IS NULL AND digest IS NULL",
        )
        return feed.moved_benchmarks(old_df, new_df)

    def _benchmarks_of(self, raw_df: DataFrame) -> DataFrame:
        return Analysis.of_raw(raw_df, self._settings, self._inputs).benchmark_reference
