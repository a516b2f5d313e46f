"""Data quality checks on ledger rows during ingestion."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from outlay.distributed.concurrency import run_concurrently
from outlay.distributed.staging import stage, staged_briefly
from outlay.functions.formulas import case_when, named_exprs
from outlay.operators.changes import LINE_KEY
from outlay.operators.quality import (
    HAS_ROW_ERROR,
    LINE_SPEND,
    ROW_ERRORS,
    row_warning_exprs,
)
from outlay.settings import QualityRules
from outlay.sources.keyed import KeyedTable
from outlay.sources.schema import LEDGER_FEED_SCHEMA, cast_ledger
from outlay.sources.store import Store
from outlay.streaming.base import StreamJob

ACCEPTED = "accepted"


class LedgerIntake(StreamJob):
    """Deduplicates lines and routes them to `accepted_lines` or, if invalid, `quarantined_lines`.

    The version with the lowest `row_no` is kept. It may arrive last and move its line to the other
    table. The two tables are the job's only state. Batch n reads version n - 1 of both and writes
    version n, so replaying a batch after a restart is idempotent.
    """

    name = "ledger_intake"
    feed_schema = LEDGER_FEED_SCHEMA

    def __init__(self, store: Store):
        super().__init__(store)
        self.accepted = KeyedTable(store, "accepted_lines", LINE_KEY, clustered=True)
        self.quarantined = KeyedTable(
            store, "quarantined_lines", LINE_KEY, clustered=True
        )

    def writer(self, feed_df: DataFrame) -> DataStreamWriter:
        error_cases = [
            (condition, f"'{name}'") for name, condition in ROW_ERRORS.items()
        ]
        derived_cols = named_exprs(
            status=case_when(error_cases, f"'{ACCEPTED}'"),
            line_spend=f"IF(status = '{ACCEPTED}', {LINE_SPEND}, NULL)",
        )
        df = (
            cast_ledger(feed_df)
            .drop("line_spend")
            .select("*", *derived_cols, *named_exprs(copies="1L"))
        )
        return df.writeStream.foreachBatch(self._take_in)

    def _take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        with staged_briefly(self._first_versions(batch_df)) as deduped_df:
            if batch_id:
                tables = self.accepted, self.quarantined
                existing_dfs = [
                    table.read(as_of=batch_id - 1, among=deduped_df) for table in tables
                ]
                deduped_df = stage(
                    self._first_versions(
                        reduce(DataFrame.unionByName, existing_dfs, deduped_df)
                    )
                )
            self._route(deduped_df, batch_id)

    @staticmethod
    def _first_versions(df: DataFrame) -> DataFrame:
        value_cols = ", ".join(df.drop(*LINE_KEY, "copies").columns)
        agg_exprs = named_exprs(
            copies="sum(copies)", line=f"min_by(struct({value_cols}), row_no)"
        )
        return (
            df.groupBy(*LINE_KEY).agg(*agg_exprs).select(*LINE_KEY, "copies", "line.*")
        )

    def _route(self, lines_df: DataFrame, batch_id: int) -> None:
        """Upsert each line into its target table. Only duplicates need deleting from the other."""

        def upsert_lines(table: KeyedTable, condition: str) -> None:
            table.upsert(
                lines_df.filter(f"{condition} OR copies > 1"),
                f"NOT {condition}",
                batch_id,
            )

        run_concurrently(
            lines_df.sparkSession,
            lambda: upsert_lines(self.accepted, f"status = '{ACCEPTED}'"),
            lambda: upsert_lines(self.quarantined, f"status != '{ACCEPTED}'"),
        )

    def result(self) -> DataFrame:
        return (
            self.accepted.read()
            .unionByName(self.quarantined.read())
            .select(
                *LINE_KEY, "row_no", "copies", "status", "supplier_id", "line_spend"
            )
        )


class QualityMonitor(StreamJob):
    """Maintains error and warning counts per load date in `daily_quality`."""

    name = "quality_monitor"
    feed_schema = LEDGER_FEED_SCHEMA

    def __init__(self, store: Store, rules: QualityRules = QualityRules()):
        super().__init__(store)
        self.rules = rules
        self.days = KeyedTable(store, "daily_quality", ["load_day"])

    def writer(self, feed_df: DataFrame) -> DataStreamWriter:
        daily_df = (
            cast_ledger(feed_df, "row_no", "loaded_at")
            .groupBy(*named_exprs(load_day="date(loaded_at)"))
            .agg(
                *named_exprs(
                    raw_rows="count(*)",
                    **{
                        name: f"count_if({condition})"
                        for name, condition in ROW_ERRORS.items()
                    },
                    error_rows=f"count_if({HAS_ROW_ERROR})",
                    warning_rows=f"count_if({' OR '.join(row_warning_exprs(self.rules).values())})",
                )
            )
            .select("*", *named_exprs(pass_rate="1 - error_rows / raw_rows"))
        )
        return daily_df.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, batch_id: self.days.upsert(batch_df, version=batch_id)
        )

    def result(self) -> DataFrame:
        return self.days.read()
