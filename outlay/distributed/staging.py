"""Materialize intermediate tables in the cluster's shared checkpoint directory.

A staged table is plain Parquet. It survives executor loss, truncates the lineage of deep or
iterative plans, and allows column pruning in downstream steps.
"""

from __future__ import annotations

import tempfile
import threading
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import Any
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession

from outlay.distributed.filesystem import SharedPath, escape_glob
from outlay.functions.formulas import named_exprs

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Timeout for observed metrics, which arrive through a listener queue that drops events when full.
OBSERVATION_SECONDS = 10.0

_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}

_lock = threading.Lock()
_scratch_dirs: dict[tuple[str, str], str] = {}
_staged_paths: WeakKeyDictionary[DataFrame, SharedPath] = WeakKeyDictionary()
_staging_scope: ContextVar[list[DataFrame] | None] = ContextVar("scope", default=None)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="outlay-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this application's scratch directory, which is deleted on exit."""
    with _lock:
        root = get_checkpoint_root(spark)
        cache_key = (spark.sparkContext.applicationId, root)
        if cache_key not in _scratch_dirs:
            scratch_dir = f"{root.rstrip('/')}/outlay-{uuid4().hex}"
            SharedPath(spark, scratch_dir).create_folder_until_exit()
            _scratch_dirs[cache_key] = scratch_dir
    return f"{_scratch_dirs[cache_key]}/{label}-{uuid4().hex}"


def stage(rows: DataFrame) -> DataFrame:
    """Eagerly write `rows` to Parquet and return a DataFrame backed by those files."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "stage")
    rows.write.options(**_NO_SUCCESS_MARKER_OPTIONS).parquet(path)
    staged_df = spark.read.schema(rows.schema).parquet(escape_glob(path))
    _staged_paths[staged_df] = SharedPath(spark, path)
    _register_in_scope(staged_df)
    return staged_df


def stage_with_metrics(
    rows: DataFrame, /, **metric_exprs: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Stage `rows` and collect the aggregates in `metric_exprs` in the same pass."""
    observer = MetricsObserver(**metric_exprs)
    staged_df = stage(observer.attach(rows))
    return staged_df, observer.read(otherwise_from=staged_df)


class MetricsObserver:
    """Collects aggregate metrics over the rows in the final stage of a single write."""

    def __init__(self, /, **metric_exprs: str):
        self._measures = named_exprs(**metric_exprs)
        self._observation = Observation()

    def attach(self, rows: DataFrame) -> DataFrame:
        return rows.observe(self._observation, *self._measures)

    def read(self, otherwise_from: DataFrame) -> dict[str, Any]:
        """Return the completed write's metrics, recomputing from `otherwise_from` on timeout."""
        if _wait_for_observation(self._observation):
            return self._observation.get
        return otherwise_from.agg(*self._measures).first().asDict()


def release(*tables: DataFrame) -> None:
    """Delete the files backing staged `tables`. DataFrames that were not staged are ignored."""
    for table in tables:
        if path := _staged_paths.pop(table, None):
            path.remove()


@contextmanager
def scratch_scope() -> Iterator[list[DataFrame]]:
    """Track the tables staged inside a `with` block and release them on exit."""
    tables: list[DataFrame] = []
    token = _staging_scope.set(tables)
    try:
        yield tables
    finally:
        _staging_scope.reset(token)
        release(*tables)


@contextmanager
def staged_briefly(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage `rows` until the block exits, so long-running streams do not accumulate files."""
    with scratch_scope():
        yield stage(rows)


def self_contained[**P](job: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Wrap `job` to stage its result and release its intermediate staged tables."""

    @wraps(job)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        with scratch_scope() as tables:
            result = job(*args, **kwargs)
            if result not in tables:
                result = stage(result)
            tables.remove(result)
        _register_in_scope(result)
        return result

    return wrapper


def _register_in_scope(table: DataFrame) -> None:
    if (tables := _staging_scope.get()) is not None:
        tables.append(table)


def _wait_for_observation(observation: Observation) -> bool:
    future = observation._jo.future()
    deadline = time.monotonic() + OBSERVATION_SECONDS
    while time.monotonic() < deadline:
        if future.isCompleted():
            return True
        time.sleep(0.002)
    return False
