"""Many-to-one joins from a large, skewed fact table to a lookup table that grows with it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from outlay.distributed.limits import get_max_broadcast_bytes, get_max_group_rows
from outlay.distributed.staging import stage, stage_with_metrics
from outlay.functions.formulas import named_exprs

# Salt counts are assigned per hash bucket, so any number of hot keys can be salted while the salt
# table never exceeds this many rows.
SALT_BUCKETS = 2**20
# Bloom filter size in 64-bit words, giving a 1% false positive rate at ten million keys.
BLOOM_FILTER_WORDS = 2**21
# Smaller filters achieve the same false positive rate with this many keys per word.
KEYS_PER_WORD = 4

_SALT_COUNT_EXPR = "coalesce(_salts, 1)"


@dataclass(frozen=True)
class Lookup:
    """A staged lookup table with one row per key, and its size metrics.

    Small tables are broadcast. Larger ones use a shuffle join, with each hot key salted across as
    many tasks as it needs.
    """

    table: DataFrame
    keys: Sequence[str]
    frequency: str | None
    measured: Mapping[str, Any]
    may_broadcast: bool = True

    @classmethod
    def build(
        cls,
        table: DataFrame,
        keys: Sequence[str],
        frequency: str | None = None,
        **metric_exprs: str,
    ) -> Lookup:
        """Stage `table` and collect the aggregates in `metric_exprs`.

        `frequency` is a SQL expression over `table` giving the number of fact rows per key. Pass it
        only if `table` contains every hot key; without it, a shuffle join counts the facts first.
        """
        staged_df, metrics = stage_with_metrics(
            table,
            rows="count(*)",
            bytes=f"coalesce(sum({_row_size_expr(table)}), 0)",
            hottest=f"coalesce(max({frequency or 0}), 0)",
            **metric_exprs,
        )
        return cls(staged_df, keys, frequency, metrics)

    @property
    def is_empty(self) -> bool:
        return self.measured["rows"] == 0

    @property
    def is_small(self) -> bool:
        within_limit = self.measured["bytes"] <= get_max_broadcast_bytes(
            self.table.sparkSession
        )
        return self.may_broadcast and within_limit

    @property
    def join_side(self) -> DataFrame:
        """The table, with a broadcast hint if it is small. Use only for joins without key skew."""
        return F.broadcast(self.table) if self.is_small else self.table

    def attach(
        self,
        facts: DataFrame,
        how: str = "inner",
        *,
        columns: Sequence[str] | None = None,
        spread_by: str = "row_no",
    ) -> DataFrame:
        """Join `facts` to the lookup's `columns` (default: all): inner, left, semi or anti.

        `spread_by` is a SQL expression that varies across rows with the same key. Salts are derived
        from it deterministically, so a retried task sends its rows to the same partitions.
        """
        lookup_df = (
            self.table if columns is None else self.table.select(*self.keys, *columns)
        )
        if self.is_small:
            return facts.join(F.broadcast(lookup_df), list(self.keys), how)

        num_salts, hot_df = (
            self._stated_salts() if self.frequency else self._counted_salts(facts)
        )

        def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
            condition = F.expr(f"{self._key_hash} = _key_hash")
            joined_df = (
                df.join(F.broadcast(hot_df), condition, "left")
                if hot_df is not None
                else df
            )
            return joined_df.select(*df.columns, *named_exprs(_salt=salt_expr))

        # Rows with a null join key never match, so they can go to any partition.
        has_null_key = " OR ".join(f"{key} IS NULL" for key in self.keys)
        row_hash = f"xxhash64({spread_by})"
        salted_facts = add_salt(
            facts, f"IF({has_null_key}, {row_hash}, pmod({row_hash}, {num_salts}))"
        )
        salted_lookup = add_salt(lookup_df, f"explode(sequence(0L, {num_salts} - 1))")
        if self._fits_by_partition:
            salted_lookup = salted_lookup.hint("shuffle_hash")
        return salted_facts.join(salted_lookup, [*self.keys, "_salt"], how).drop(
            "_salt"
        )

    def attach_by_frequency(
        self, facts: DataFrame, columns: Sequence[str]
    ) -> DataFrame:
        """Inner join like `attach`, optimized for skewed `facts` that are cheap to scan.

        If the table is too large to broadcast, broadcast `columns` for as many of the most frequent
        keys as fit. A second scan shuffles only the fact rows for the remaining keys.
        """
        if self.is_small or not (self.frequency and self.may_broadcast):
            return self.attach(facts, columns=columns)
        keys = list(self.keys)
        max_bytes = get_max_broadcast_bytes(self.table.sparkSession)
        # Four buckets per doubling of the frequency gives at most 256 buckets.
        bucket_expr = f"floor(4 * log2(greatest({self.frequency}, 1)))"
        size_expr = f"sum({_row_size_expr(self.table.select(*keys, *columns))})"
        sizes = dict(
            self.table.groupBy(*named_exprs(_level=bucket_expr))
            .agg(*named_exprs(_size=size_expr))
            .collect()
        )
        buckets = sorted(sizes, reverse=True)
        num_broadcast = sum(
            total <= max_bytes for total in accumulate(map(sizes.get, buckets))
        )
        if not num_broadcast:
            return self.attach(facts, columns=columns)
        frequent_df = self.table.filter(
            f"{bucket_expr} >= {buckets[num_broadcast - 1]}"
        ).select(*keys, *columns)
        joined_df = facts.join(F.broadcast(frequent_df), keys)
        if num_broadcast == len(buckets):
            return joined_df
        unmatched_df = facts.join(F.broadcast(frequent_df), keys, "anti")
        return joined_df.unionByName(self.attach(unmatched_df, columns=columns))

    def sift(self, facts: DataFrame, *, spread_by: str = "row_no") -> DataFrame:
        """Inner join like `attach`, for `facts` that rarely match and are costly to scan or shuffle.

        If the table is too large to broadcast, broadcast a bounded-size Bloom filter instead, and
        stage and shuffle only the rows that pass it.
        """
        if not self.is_small:
            facts = stage(facts.join(*self._sieve(BLOOM_FILTER_WORDS), "semi"))
        return self.attach(facts, spread_by=spread_by)

    def attach_to_few(self, facts: DataFrame, how: str = "left") -> DataFrame:
        """Left or anti join like `attach`, for `facts` that rarely match and are cheap to scan.

        If the table is too large to broadcast, `facts` is scanned twice: rows that pass a Bloom
        filter are shuffled, while the rest cannot match and skip the shuffle.
        """
        if self.is_small:
            return self.attach(facts, how)
        bloom_filter = self._sieve(self._sieve_words)
        joined_df = self.attach(facts.join(*bloom_filter, "semi"), how)
        return joined_df.unionByName(
            facts.join(*bloom_filter, "anti"), allowMissingColumns=True
        )

    def candidates(self, facts: DataFrame) -> DataFrame:
        """Filter `facts` to the lookup's keys without a shuffle. False positive keys keep all rows."""
        if self.is_small:
            return self.attach(facts, "semi")
        return facts.join(*self._sieve(self._sieve_words), "semi")

    @property
    def _fits_by_partition(self) -> bool:
        """Whether each lookup partition fits in memory, so the join can skip sorting the facts."""
        spark = self.table.sparkSession
        max_bytes = get_max_broadcast_bytes(spark) * int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        return self.may_broadcast and self.measured["bytes"] <= max_bytes

    @property
    def _sieve_words(self) -> int:
        return min(self.measured["rows"] // KEYS_PER_WORD + 1, BLOOM_FILTER_WORDS)

    def _sieve(self, words: int) -> tuple[DataFrame, Column]:
        """Return a Bloom filter of the keys and the join condition that tests membership."""
        key_hash = f"xxhash64({', '.join(self.keys)})"
        word_index = f"pmod({key_hash}, {words})"
        bits = (
            f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
            for shift in (32, 40, 48)
        )
        mask = f"({' | '.join(bits)})"
        bloom_df = self.table.groupBy(*named_exprs(_word=word_index)).agg(
            *named_exprs(_bits=f"bit_or({mask})")
        )
        return F.broadcast(bloom_df), F.expr(
            f"{word_index} = _word AND (_bits & {mask}) = {mask}"
        )

    @property
    def _key_hash(self) -> str:
        return f"pmod(xxhash64({', '.join(self.keys)}), {SALT_BUCKETS})"

    def _stated_salts(self) -> tuple[str, DataFrame | None]:
        """Return a SQL expression for each key's salt count and the salt table it needs, if any.

        All keys use the hottest key's salt count if the extra replicated rows fit in a single task.
        """
        max_rows = get_max_group_rows(self.table.sparkSession)
        max_salts = max(-(-self.measured["hottest"] // max_rows), 1)
        if (max_salts - 1) * self.measured["rows"] <= max_rows:
            return str(max_salts), None
        sizes = self.table.select(
            *named_exprs(_key_hash=self._key_hash, count=self.frequency)
        )
        return _SALT_COUNT_EXPR, _hot_keys(sizes)

    def _counted_salts(self, facts: DataFrame) -> tuple[str, DataFrame | None]:
        sizes = facts.groupBy(*named_exprs(_key_hash=self._key_hash)).count()
        hot_df, metrics = stage_with_metrics(_hot_keys(sizes), rows="count(*)")
        return (_SALT_COUNT_EXPR, hot_df) if metrics["rows"] else ("1", None)


def _hot_keys(sizes: DataFrame) -> DataFrame:
    """Return the salt count per bucket with a hot key. A hash collision only salts an extra key."""
    max_rows = get_max_group_rows(sizes.sparkSession)
    hot_buckets = sizes.filter(f"count > {max_rows}").groupBy("_key_hash")
    return hot_buckets.agg(*named_exprs(_salts=f"ceil(max(count) / {max_rows})"))


def _row_size_expr(df: DataFrame) -> str:
    sizes = [_bytes(f"`{field.name}`", field.dataType) for field in df.schema]
    return " + ".join(["16L", *sizes])


def _bytes(value: str, kind: DataType, depth: int = 0) -> str:
    """Build a SQL expression that estimates the in-memory size of `value` in bytes."""
    if isinstance(kind, StringType | BinaryType):
        return f"8 + coalesce(octet_length({value}), 0)"
    if isinstance(kind, StructType):
        field_sizes = [
            _bytes(f"{value}.`{field.name}`", field.dataType, depth) for field in kind
        ]
        return " + ".join(["16", *field_sizes])
    if isinstance(kind, MapType):
        entry_type = StructType().add("key", kind.keyType).add("value", kind.valueType)
        return _bytes(f"map_entries({value})", ArrayType(entry_type), depth)
    if isinstance(kind, ArrayType):
        acc = f"_bytes{depth}"
        element = f"_element{depth}"
        merge_expr = f"({acc}, {element}) -> {acc} + {_bytes(element, kind.elementType, depth + 1)}"
        return f"coalesce(aggregate({value}, 24L, {merge_expr}), 8)"
    return "8"
