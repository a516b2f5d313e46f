"""The command line: `python -m outlay <command>`, or the same through spark-submit."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from outlay.plans import audit, dashboard, export, phases
from outlay.plans.analysis import Analysis
from outlay.plans.maintenance import StoredBenchmarks, StoredLedger
from outlay.queries.catalog import discover_queries, stores_results
from outlay.session import build_session
from outlay.settings import DEFAULTS, Settings, SettingsError, load_settings
from outlay.sources import extracts
from outlay.sources.inputs import InputFolder
from outlay.sources.schema import SchemaError
from outlay.sources.store import MissingResultError, Store
from outlay.sql.layer import SqlLayer
from outlay.streaming.alerts import PriceAlerts
from outlay.streaming.base import read_feed
from outlay.streaming.intake import LedgerIntake, QualityMonitor
from outlay.streaming.totals import MonthlySpend, SupplierOperations

MAX_DISPLAY_ROWS = 100

# Where a command may take its raw ledger from.
LEDGER_SOURCES = {
    "input": lambda job: job.inputs.table("po_lines"),
    "extracts": lambda job: job.store.read(extracts.RAW_LEDGER),
    "merged": lambda job: StoredLedger(job.store).as_raw(),
    "accepted": lambda job: LedgerIntake(job.store).accepted.read(),
}


@dataclass(frozen=True)
class Context:
    """What every command works with."""

    options: argparse.Namespace
    settings: Settings
    inputs: InputFolder
    store: Store

    def raw_ledger(self) -> DataFrame:
        return LEDGER_SOURCES[self.options.ledger or self._current_ledger()](self)

    def stored_analysis(self) -> Analysis:
        return phases.stored_analysis(self.store, self.settings, self.inputs)

    def _current_ledger(self) -> str:
        return "merged" if StoredLedger(self.store).table.exists() else "input"


def run(job: Context) -> None:
    """Run the whole analysis and store all results."""
    _show(
        phases.run_analysis(job.raw_ledger(), job.store.root, job.settings, job.inputs)
    )


def load_csv(job: Context) -> None:
    """Load CSV extracts into a stored raw ledger, for use with --ledger extracts."""
    lines = extracts.read_extract_lines(job.store.spark, job.options.path)
    _show(extracts.load_extracts(lines, job.store).groupBy("reject_reason").count())


def clean(job: Context) -> None:
    """Store the clean ledger and its quality report."""
    phases.run_cleaning(job.raw_ledger(), job.store, job.settings)
    _show(job.store.read(phases.QUALITY_KPIS))


def phase(job: Context) -> None:
    """Run single phases on the stored clean ledger."""
    figures = phases.run_phases(job.options.names, job.stored_analysis(), job.store)
    phases.commit_run(job.store)
    for kpis in figures.values():
        kpis.show(vertical=True)


def sql(job: Context) -> int:
    """Store the standard SQL reports, or show the result of a statement."""
    layer = SqlLayer(job.stored_analysis())
    if job.options.statement:
        _show(layer.sql(job.options.statement))
        return 0
    return 1 if layer.deliver(job.store) else 0


def star(job: Context) -> None:
    """Export a stored run as a star schema."""
    export.export_star_schema(job.store)


def export_csv(job: Context) -> None:
    """Copy stored tables to CSV files with headers, sorted for reading."""
    for name in job.options.tables:
        print(export.export_csv(job.store, name))


def refresh_dashboard(job: Context) -> None:
    """Store the dashboard's panels and charts for a stored run."""
    dashboard.refresh_dashboard(job.store)


def check(job: Context) -> None:
    """Audit a stored run."""
    _show(job.store.write("result_audit", audit.audit_results(job.store, job.settings)))


def merge(job: Context) -> None:
    """Merge the change feed into the stored ledger, which is first loaded if need be."""
    ledger = StoredLedger(job.store)
    if not ledger.table.exists():
        ledger.load(job.raw_ledger())
    ledger.merge(job.inputs.table("po_line_changes"))


def refresh_benchmarks(job: Context) -> None:
    """Merge the change feed, update the standing benchmarks for it and store what moved."""
    benchmarks = StoredBenchmarks(job.store, job.settings, job.inputs)
    if not benchmarks.table.exists():
        benchmarks.rebuild(job.raw_ledger())
    merge(job)
    moved = benchmarks.refresh(StoredLedger(job.store).as_raw())
    _show(job.store.write("moved_benchmarks", moved).groupBy("status").count())


# Each streaming job's input table, and how the job is set up.
STREAMS = {
    "intake": ("po_lines", lambda job: LedgerIntake(job.store)),
    "quality": (
        "po_lines",
        lambda job: QualityMonitor(job.store, job.settings.quality),
    ),
    "suppliers": (
        "po_lines",
        lambda job: SupplierOperations(job.store, job.settings.risk),
    ),
    "spend": ("po_line_changes", lambda job: MonthlySpend(job.store, job.raw_ledger())),
    "alerts": (
        "po_line_changes",
        lambda job: PriceAlerts(job.store, job.stored_analysis),
    ),
}


def stream(job: Context) -> None:
    """Run a streaming job from where it last stopped."""
    table, set_up = STREAMS[job.options.name]
    streaming = set_up(job)
    feed = read_feed(
        job.store.spark,
        job.inputs.path(table),
        streaming.feed_schema,
        job.options.files_per_batch,
    )
    streaming.start(feed, job.options.every).awaitTermination()


def query(job: Context) -> None:
    """Run any one query under the default settings and store its result as `<name>_result`."""
    if job.options.settings or job.options.ledger:
        raise SettingsError(
            "a query takes its ledger from --data and uses the default settings"
        )
    function = discover_queries()[job.options.name]
    destination = {"output_dir": job.store.root} if stores_results(function) else {}
    result = function(job.store.spark, job.inputs.root, **destination)
    _show(job.store.write(f"{job.options.name}_result", result))


def _show(rows: DataFrame) -> None:
    rows.show(MAX_DISPLAY_ROWS, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    shared = argparse.ArgumentParser(add_help=False)
    shared.add_argument("--data", default=".", help="folder of the input tables")
    shared.add_argument("--output", required=True, help="folder of the stored results")
    shared.add_argument(
        "--settings", help="TOML or JSON file that overrides default settings"
    )
    shared.add_argument(
        "--ledger",
        choices=list(LEDGER_SOURCES),
        help="the raw ledger: po_lines, or what load-csv, merge or the intake stream has stored"
        " (default: the merged one if there is one, else po_lines)",
    )
    shared.add_argument(
        "--from-extracts",
        dest="ledger",
        action="store_const",
        const="extracts",
        help="the same as --ledger extracts",
    )
    parser = argparse.ArgumentParser(
        prog="outlay", description="Procurement spend analytics."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(action: Callable[[Context], int | None]) -> argparse.ArgumentParser:
        name = action.__name__.replace("_", "-")
        command = commands.add_parser(name, parents=[shared], help=action.__doc__)
        command.set_defaults(action=action)
        return command

    for action in (
        run,
        clean,
        star,
        refresh_dashboard,
        check,
        merge,
        refresh_benchmarks,
    ):
        add(action)
    add(load_csv).add_argument("path", help="folder or pattern of the CSV files")
    add(export_csv).add_argument("tables", nargs="+")
    add(phase).add_argument("names", nargs="+", choices=list(phases.PHASES))
    add(sql).add_argument(
        "statement", nargs="?", help="SQL over pos, pos_ext and region_tier"
    )
    single = add(query)
    single.add_argument("name", choices=sorted(discover_queries()), metavar="name")
    single.formatter_class = argparse.RawDescriptionHelpFormatter
    single.epilog = "\n".join(
        f"{name}: {one.__doc__}" for name, one in discover_queries().items()
    )
    streaming = add(stream)
    streaming.add_argument("name", choices=list(STREAMS))
    streaming.add_argument(
        "--every", help='keep running, with a batch every "5 minutes" or so'
    )
    streaming.add_argument("--files-per-batch", type=int)
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("outlay").setLevel(logging.INFO)
    try:
        settings = load_settings(options.settings) if options.settings else DEFAULTS
        spark = SparkSession.getActiveSession() or build_session()
        inputs = InputFolder(spark, options.data)
        store = Store(spark, options.output)
        return options.action(Context(options, settings, inputs, store)) or 0
    except (SettingsError, SchemaError, MissingResultError) as problem:
        print(f"outlay: {problem}", file=sys.stderr)
        return 2
