"""Versioned tables that support row-level upserts and deletes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outlay.distributed.filesystem import SharedPath
from outlay.distributed.limits import get_max_broadcast_bytes
from outlay.distributed.ranking import get_first_per_key
from outlay.functions.formulas import named_exprs
from outlay.sources.store import DELTA, FOLDED, FULL, Store

MAX_DELTAS = 32
# Compaction rewrites the whole table once its deltas reach this fraction of the base size.
REWRITE_SHARE = 0.25
# Maximum number of key ranges pushed down to Parquet for a key lookup.
KEY_RANGES = 64


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, stored as a full base version plus deltas.

    An upsert writes only the changed rows, and reads merge the deltas into the base. Deltas are
    compacted whenever there are `MAX_DELTAS` of them. The base of a `clustered` table is sorted
    by key, so a lookup of a few keys can skip most of the data.
    """

    store: Store
    name: str
    keys: Sequence[str]
    clustered: bool = False

    def exists(self) -> bool:
        return self.store.has(self.name)

    def has_version(self, version: int) -> bool:
        return self.exists() and self.store.layers(self.name)[-1].number >= version

    def replace(self, rows: DataFrame) -> DataFrame:
        return self.store.write(self.name, self._laid_out(rows))

    def upsert(
        self, rows: DataFrame, delete: str = "false", version: int | None = None
    ) -> None:
        """Upsert `rows`, deleting the keys of those that match the `delete` predicate.

        Writing an existing `version` is a no-op, so replaying a batch is idempotent.
        """
        if version is not None and self.has_version(version):
            return
        if not self.exists():
            initial_df = self._laid_out(rows.filter(f"NOT ({delete})"))
            self.store.commit_rows(self.name, initial_df, FULL, version)
            return
        if len(self.store.layers(self.name)) > MAX_DELTAS:
            self.compact()
        self.store.commit_rows(
            self.name, rows.select("*", *named_exprs(_gone=delete)), DELTA, version
        )

    def read(
        self, as_of: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read version `as_of` (default: latest), optionally filtered to the keys in `among`."""
        paths = [version.path for version in self.store.layers(self.name, as_of)]
        layers = [self.store.read_folder(path) for path in paths]
        if among is not None:
            if self.clustered and self._is_large(paths[0]):
                range_filter = self._key_ranges(among)
                layers = [layer.filter(range_filter) for layer in layers]
            layers = [self._match(layer, among, "left_semi") for layer in layers]
        base_df, *deltas = layers
        if not deltas:
            return base_df
        unchanged_df = self._match(
            base_df, reduce(DataFrame.unionByName, deltas), "left_anti"
        )
        return unchanged_df.unionByName(
            self._newest(deltas).filter("NOT _gone").drop("_gone")
        )

    def compact(self) -> None:
        """Merge the deltas into one, or into a new full version if they reach `REWRITE_SHARE`."""
        base, *deltas = self.store.layers(self.name)
        if not deltas:
            return
        sizes = [
            SharedPath(self.store.spark, layer.path).size() for layer in (base, *deltas)
        ]
        if sum(sizes[1:]) >= REWRITE_SHARE * sizes[0]:
            self.store.commit_rows(
                self.name, self._laid_out(self.read()), FULL, deltas[-1].number
            )
        elif len(deltas) > 1:
            merged_df = self._newest(
                [self.store.read_folder(delta.path) for delta in deltas]
            )
            self.store.commit_rows(
                self.name, self._laid_out(merged_df), FOLDED, deltas[-1].number
            )

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        return rows.orderBy(*self.keys) if self.clustered else rows

    def _is_large(self, path: str) -> bool:
        return SharedPath(self.store.spark, path).size() > get_max_broadcast_bytes(
            self.store.spark
        )

    def _key_ranges(self, among: DataFrame) -> Column:
        """Build a range filter covering all keys in `among`, for Parquet predicate pushdown."""
        key = F.col(self.keys[0])
        ranges_df = (
            among.select(key)
            .distinct()
            .repartitionByRange(KEY_RANGES, key)
            .groupBy(F.spark_partition_id())
            .agg(F.min(key), F.max(key))
        )
        predicates = (key.between(low, high) for _, low, high in ranges_df.collect())
        return reduce(or_, predicates, key.isNull())

    def _newest(self, deltas: Sequence[DataFrame]) -> DataFrame:
        """Return the latest row for each key across `deltas`, which are ordered oldest first."""
        if len(deltas) == 1:
            return deltas[0]
        tagged_dfs = (
            df.selectExpr("*", f"{age} AS _age") for age, df in enumerate(deltas[::-1])
        )
        return get_first_per_key(
            reduce(DataFrame.unionByName, tagged_dfs), self.keys, ["_age"]
        ).drop("_age")

    def _match(self, rows: DataFrame, others: DataFrame, how: str) -> DataFrame:
        """Apply a null-safe semi or anti join on the key columns."""
        keys_df = others.select(*named_exprs(**{f"_{key}": key for key in self.keys}))
        return rows.join(
            keys_df, F.expr(" AND ".join(f"{k} <=> _{k}" for k in self.keys)), how
        )
