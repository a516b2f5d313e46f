"""Versioned output storage for tables and JSON documents, with atomic commits.

Every write goes to a new folder, `<name>/<version>-<kind>-<unique suffix>`, and is committed only
once its `_SUCCESS` marker exists. Readers therefore see either the old or the new version, and
partial output from interrupted jobs is ignored. Nothing is deleted; `Store.superseded` lists
what a retention job may remove. Concurrent writes to the same table are not supported.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import Any, NamedTuple
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from outlay.distributed.concurrency import run_concurrently
from outlay.distributed.filesystem import SharedPath, escape_glob
from outlay.distributed.staging import new_scratch_path

# Version kinds: a single delta, all deltas since the last full version compacted into one, or the
# whole table. When version numbers are equal, the kind listed later takes precedence.
DELTA, FOLDED, FULL = "delta", "folded", "full"
SUCCESS_MARKER = "_SUCCESS"
# Partition folders do not record column types, and an empty table has no partitions to infer from.
SCHEMA_FILE = "_schema.json"
# Caches the active layers of a frequently updated table to avoid listing its full history. It is
# empty during a write; the success markers remain the source of truth for commits.
POINTER_FILE = "_layers.json"
# Open partition writers per task, and the bytes buffered by each. A task falls back to sorting its
# remaining rows only when it exceeds this number of partitions.
MAX_CONCURRENT_WRITERS = 16
ROW_GROUP_BYTES = 32 * 2**20

_COMMITTED_PATH_PATTERN = re.compile(
    rf".*/([^/]+/(\d+)-({DELTA}|{FOLDED}|{FULL})-\w+)/{SUCCESS_MARKER}"
)
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class MissingResultError(LookupError):
    """Raised when a required result has not been written by an upstream job."""


class Version(NamedTuple):
    """A committed version of a table or document."""

    number: int
    kind: str
    path: str


class Store:
    """Stores named results under `root`, by default an application-scoped scratch folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            str(root).rstrip("/") if root else new_scratch_path(spark, "results")
        )
        self.written: dict[str, str] = {}
        self._schemas: dict[str, StructType] = {}

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace the table `name` and return it read back from storage."""
        return self.read_folder(self.commit_rows(name, df, partition_by=partition_by))

    def write_all(self, **builders: Callable[[], DataFrame]) -> dict[str, DataFrame]:
        """Build and replace several tables concurrently, and return them read back from storage."""

        def build_and_write(name: str) -> DataFrame:
            return self.write(name, builders[name]())

        writes = [partial(build_and_write, name) for name in builders]
        return dict(zip(builders, run_concurrently(self.spark, *writes)))

    def write_csv(self, name: str, df: DataFrame) -> str:
        """Replace `name` with CSV files that have headers, and return their folder."""
        folder = self._new_folder(name)
        df.write.options(**_SUCCESS_MARKER_OPTIONS, **_CSV_OPTIONS).csv(folder)
        return folder

    def write_document(self, name: str, content: Mapping[str, Any]) -> None:
        """Replace the JSON document `name`."""
        folder = self._new_folder(name)
        text = json.dumps(content, indent=2, ensure_ascii=False)
        SharedPath(self.spark, f"{folder}/{name}.json").create(text)
        SharedPath(self.spark, f"{folder}/{SUCCESS_MARKER}").create()
        self.written[name] = _basename(folder)

    def read(self, name: str) -> DataFrame:
        """Read the latest version of a table that has no row-level deltas."""
        base, *deltas = self.layers(name)
        if deltas:
            raise MissingResultError(
                f"{name} has row-level changes; read it as a KeyedTable"
            )
        return self.read_folder(base.path)

    def read_document(self, name: str) -> dict[str, Any]:
        return json.loads(
            SharedPath(self.spark, f"{self.location(name)}/{name}.json").read_text()
        )

    def snapshot(self, manifest: str) -> Snapshot:
        """Return a snapshot pinned to the result versions listed in the `manifest` document."""
        return Snapshot(self, self.read_document(manifest))

    def has(self, name: str) -> bool:
        return bool(self._current(name))

    def names(self) -> list[str]:
        """List the names of all stored tables and documents."""
        return sorted({version.path.split("/")[-2] for version in self.versions("*")})

    def location(self, name: str) -> str:
        """Return the folder of the latest full version of `name`."""
        return self.layers(name)[0].path

    def superseded(self, name: str) -> list[str]:
        """List the version folders that are no longer needed to read `name`."""
        active = self.layers(name)
        return [
            v.path for v in self.versions(name) if v < active[-1] and v not in active
        ]

    def layers(self, name: str, as_of: int | None = None) -> list[Version]:
        """Return the base version of `name`, then its deltas, up to `as_of` (default: latest)."""
        layers = self._current(name)
        if as_of is not None:
            if any(layer.number > as_of and layer.kind != DELTA for layer in layers):
                layers = self.versions(name)
            layers = _get_active_versions(
                layer for layer in layers if layer.number <= as_of
            )
        if not layers:
            raise MissingResultError(
                f"{self.root} holds no {name}; run the job that writes it"
            )
        return layers

    def versions(self, name: str) -> list[Version]:
        """List all committed versions, oldest first."""
        markers = SharedPath(self.spark, self.root).glob(f"{name}/*/{SUCCESS_MARKER}")
        matches = filter(None, map(_COMMITTED_PATH_PATTERN.fullmatch, markers))
        return sorted(Version(int(m[2]), m[3], f"{self.root}/{m[1]}") for m in matches)

    def commit_rows(
        self,
        name: str,
        df: DataFrame,
        kind: str = FULL,
        version_number: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> str:
        """Commit a table version, by default the next one, and return its folder."""
        layers, pointer = self._current(name), self._pointer(name)
        version_number = (
            _next_version_number(layers) if version_number is None else version_number
        )
        folder = self._new_folder(name, kind, version_number)
        if has_pointer := kind != FULL or (bool(layers) and pointer.exists()):
            pointer.create(overwrite=True)
        writer = df.write.options(**_SUCCESS_MARKER_OPTIONS)
        if partition_by:
            SharedPath(self.spark, f"{folder}/{SCHEMA_FILE}").create(df.schema.json())
            writer = writer.mode("append").partitionBy(*partition_by)
            with _enable_concurrent_writers(df.sparkSession):
                writer.option("parquet.block.size", ROW_GROUP_BYTES).parquet(folder)
        else:
            writer.parquet(folder)
        if has_pointer:
            layers = _get_active_versions(
                [*layers, Version(version_number, kind, folder)]
            )
            relative_layers = [
                layer._replace(path=_basename(layer.path)) for layer in layers
            ]
            pointer.create(json.dumps(relative_layers), overwrite=True)
        self.written[name] = _basename(folder)
        self._schemas[_basename(folder)] = df.schema
        return folder

    def read_folder(self, folder: str) -> DataFrame:
        """Read one version, reusing its schema when known to avoid a schema inference job."""
        schema = self._schemas.get(_basename(folder))
        if (
            not schema
            and (
                schema_file := SharedPath(self.spark, f"{folder}/{SCHEMA_FILE}")
            ).exists()
        ):
            schema = StructType.fromJson(json.loads(schema_file.read_text()))
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(escape_glob(folder))

    def _pointer(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.root}/{name}/{POINTER_FILE}")

    def _current(self, name: str) -> list[Version]:
        pointer = self._pointer(name)
        try:
            entries = json.loads(pointer.read_text() if pointer.exists() else "")
        except (ValueError, Py4JJavaError):
            return _get_active_versions(self.versions(name))
        return [
            Version(*fields, f"{self.root}/{name}/{folder}")
            for *fields, folder in entries
        ]

    def _new_folder(
        self, name: str, kind: str = FULL, version_number: int | None = None
    ) -> str:
        if version_number is None:
            version_number = _next_version_number(self._current(name))
        return f"{self.root}/{name}/{version_number:06d}-{kind}-{uuid4().hex[:12]}"


@dataclass(frozen=True)
class Snapshot:
    """A consistent set of result versions, unaffected by later writes to the store."""

    store: Store
    folders: Mapping[str, str]

    def has(self, name: str) -> bool:
        return name in self.folders and self._file(name, SUCCESS_MARKER).exists()

    def read(self, name: str) -> DataFrame:
        self._require(name)
        return self.store.read_folder(self._folder(name))

    def read_document(self, name: str) -> dict[str, Any]:
        self._require(name)
        return json.loads(self._file(name, f"{name}.json").read_text())

    def _require(self, name: str) -> None:
        if not self.has(name):
            raise MissingResultError(
                f"the run in {self.store.root} has no {name}; run the phase that writes it"
            )

    def _folder(self, name: str) -> str:
        return f"{self.store.root}/{name}/{self.folders[name]}"

    def _file(self, name: str, filename: str) -> SharedPath:
        return SharedPath(self.store.spark, f"{self._folder(name)}/{filename}")


@contextmanager
def _enable_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent writers so partitioned writes avoid sorting and spilling.

    An existing session setting is left unchanged.
    """
    if spark.conf.get(_CONCURRENT_WRITERS_KEY, None) is not None:
        yield
        return
    spark.conf.set(_CONCURRENT_WRITERS_KEY, MAX_CONCURRENT_WRITERS)
    try:
        yield
    finally:
        spark.conf.unset(_CONCURRENT_WRITERS_KEY)


def _get_active_versions(versions: Iterable[Version]) -> list[Version]:
    """Return the `versions` that are not superseded. The input must be ordered oldest first."""
    layers: list[Version] = []
    for version in versions:
        layers = [*{FULL: [], FOLDED: layers[:1], DELTA: layers}[version.kind], version]
    return layers


def _next_version_number(layers: Sequence[Version]) -> int:
    return layers[-1].number + 1 if layers else 0


def _basename(folder: str) -> str:
    return folder.rpartition("/")[2]
