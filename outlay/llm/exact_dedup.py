"""Exact deduplication using a sharded cuckoo-filter index of content digests.

Only 8-byte digests are shuffled to the index. A document whose digest occurs once is unique. The
rest are bucketed by digest and compared by content, so a hash collision never merges two texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession

from outlay.distributed.limits import get_num_partitions
from outlay.distributed.lookup import Lookup
from outlay.distributed.staging import self_contained, stage
from outlay.functions.formulas import named_exprs
from outlay.functions.literals import create_literal_df
from outlay.llm.corpus import PARTITION_ID_EXPR, slice_batches, with_row_key
from outlay.llm.cuckoo import CuckooFilter, DigestShard

# Deduplication keys, as SQL expressions over `text`. The last one avoids shuffling any text, but
# relies on SHA-256 instead of a direct comparison.
VERBATIM = "text"
WITHOUT_WHITESPACE = r"regexp_replace(text, r'[\x20\x09-\x0D]+', '')"
HASHED_WITHOUT_WHITESPACE = f"sha2({WITHOUT_WHITESPACE}, 256)"

SHARD_COLUMNS = {
    "shard": "int",
    "slots": "binary",
    "digests": "array<bigint>",
    "holders": "array<bigint>",
}
# Number of digests per filter probe. Each batch sees the inserts of earlier batches.
DIGEST_BATCH_SIZE = 2048


@dataclass(frozen=True)
class DigestIndex:
    """Reference-counted index of a corpus's digests, stored as one row per shard.

    `shards` can be written out and read back to reuse the index across incremental loads.
    Methods take DataFrames with one `digest` per document, such as the output of `with_digests`.
    """

    shards: DataFrame
    n_shards: int

    @classmethod
    def empty(cls, spark: SparkSession, expected_rows: int) -> DigestIndex:
        """Create an index for `expected_rows`, with several small shards per task to limit skew."""
        return cls(
            create_literal_df(spark, [], SHARD_COLUMNS),
            4 * get_num_partitions(spark, expected_rows),
        )

    def insert(self, df: DataFrame) -> DigestIndex:
        """Return a new index with one reference added per row."""
        return self._changed(df, DigestShard.insert)

    def delete(self, df: DataFrame) -> DigestIndex:
        """Return a new index with one reference removed per row, dropping unreferenced digests."""
        return self._changed(df, DigestShard.delete)

    def probe(self, df: DataFrame) -> DataFrame:
        """Return each possibly indexed `digest` and its `copies` in `df`. Reads only filters."""

        def probe_shard(shard: pa.Table, queries: pa.Table) -> pa.Table:
            if not shard.num_rows:
                return queries.select(["digest", "copies"]).slice(0, 0)
            queries = _count_digests(queries)
            cuckoo_filter = CuckooFilter.from_bytes(shard["slots"][0].as_py())
            return queries.filter(cuckoo_filter.contains(queries["digest"].to_numpy()))

        filters = self.shards.select("shard", "slots").groupBy("shard")
        return filters.cogroup(self._routed(df)).applyInArrow(
            probe_shard, "digest long, copies long"
        )

    def repeated(self) -> DataFrame:
        """Return each `digest` with more than one reference, and its number of `copies`."""
        entries = self.shards.selectExpr(
            "inline(arrays_zip(digests, holders)) AS (digest, copies)"
        )
        return entries.filter("copies > 1")

    def _changed(self, df: DataFrame, update_fn: Callable[..., None]) -> DigestIndex:
        def update_shard(
            key: tuple[pa.Scalar, ...], shard_table: pa.Table, updates: pa.Table
        ) -> pa.Table:
            shard = _deserialize_shard(shard_table)
            for batch in slice_batches(updates.to_batches(), DIGEST_BATCH_SIZE):
                counts = _count_digests(pa.table(batch))
                update_fn(
                    shard, counts["digest"].to_numpy(), counts["copies"].to_numpy()
                )
            return _serialize_shard(key[0].as_py(), shard)

        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in SHARD_COLUMNS.items()
        )
        cogrouped = self.shards.groupBy("shard").cogroup(self._routed(df))
        return replace(self, shards=stage(cogrouped.applyInArrow(update_shard, schema)))

    def _routed(self, df: DataFrame) -> GroupedData:
        """Group digests by shard, pre-aggregating per partition to avoid skew from hot keys."""
        return (
            df.selectExpr("digest", "1L AS copies")
            .mapInArrow(_count_partition_digests, "digest long, copies long")
            .select(
                "*", *named_exprs(shard=f"int(pmod(xxhash64(digest), {self.n_shards}))")
            )
            .groupBy("shard")
        )


def with_digests(
    docs: DataFrame, content: str = WITHOUT_WHITESPACE, digest_bits: int = 64
) -> DataFrame:
    """Return `doc_id`, `row_key`, `n_chars`, `content` and `digest` for each row."""
    normalized = with_row_key(docs).select(
        "doc_id", "row_key", *named_exprs(n_chars="length(text)", content=content)
    )
    return normalized.select(
        "*", *named_exprs(digest=f"shiftright(xxhash64(content), {64 - digest_bits})")
    )


@self_contained
def exact_duplicates(
    docs: DataFrame, content: str = WITHOUT_WHITESPACE, digest_bits: int = 64
) -> DataFrame:
    """Group the rows of `docs` by `content` and select one row to keep per group.

    Returns one row per input row: `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` (of the
    content) and `row_key`. The row with the most code points is kept, with ties broken by smallest
    id, nulls last. Only one of several rows with the same id and text is kept. Null texts are
    treated as empty and compare equal. Texts are never truncated, and empty input gives an empty
    result. Other columns are ignored.
    """
    hashed_docs = with_digests(docs, content, digest_bits)
    index = DigestIndex.empty(docs.sparkSession, docs.count()).insert(hashed_docs)
    duplicate_digests = Lookup.build(index.repeated(), ["digest"], "copies")
    flagged_docs = stage(
        duplicate_digests.attach(
            hashed_docs, "left", spread_by=PARTITION_ID_EXPR
        ).select(
            *("doc_id", "row_key", "n_chars", "digest"),
            *named_exprs(
                row_no="monotonically_increasing_id()",
                text_sha256="sha2(content, 256)",
                is_hit="copies IS NOT NULL",
                content="IF(copies IS NOT NULL, content, NULL)",
            ),
        )
    )

    candidates = flagged_docs.filter("is_hit")
    groups = candidates.groupBy("digest", "content").agg(
        *named_exprs(
            group_size="count(*)", best="min(struct(-n_chars, row_key, row_no, doc_id))"
        )
    )
    verified = Lookup.build(groups, ["digest", "content"], "group_size").attach(
        candidates
    )

    def select_output(df: DataFrame, **output_exprs: str) -> DataFrame:
        return df.select(
            "doc_id", *named_exprs(**output_exprs), "text_sha256", "row_key"
        )

    return select_output(
        verified,
        keep_id="best.doc_id",
        group_size="group_size",
        kept="row_no = best.row_no",
    ).union(
        select_output(
            flagged_docs.filter("NOT is_hit"),
            keep_id="doc_id",
            group_size="1L",
            kept="true",
        )
    )


@self_contained
def already_present(
    delivery: DataFrame,
    corpus: DataFrame,
    index: DigestIndex,
    content: str = WITHOUT_WHITESPACE,
) -> DataFrame:
    """Flag the rows of `delivery` whose content already exists in `corpus`.

    Returns `doc_id`, `present` and `row_key` for each row. `index` must hold the digests of
    `corpus`. Only corpus rows that share a digest with an incoming row are compared.
    """
    incoming = with_digests(delivery, content)
    candidate_digests = Lookup.build(index.probe(incoming), ["digest"])
    candidates = candidate_digests.attach(
        with_digests(corpus, content), "semi", spread_by=PARTITION_ID_EXPR
    )
    existing = candidates.select(
        "digest", "content", *named_exprs(present="true")
    ).distinct()
    joined = Lookup.build(existing, ["digest", "content"]).attach(
        incoming, "left", spread_by=PARTITION_ID_EXPR
    )
    return joined.select(
        "doc_id", *named_exprs(present="coalesce(present, false)"), "row_key"
    )


def _count_digests(digests: pa.Table) -> pa.Table:
    counts = digests.group_by("digest", use_threads=False).aggregate(
        [("copies", "sum")]
    )
    return pa.table({"digest": counts["digest"], "copies": counts["copies_sum"]})


def _count_partition_digests(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batch_counts := [_count_digests(pa.table(batch)) for batch in batches]:
        yield from _count_digests(pa.concat_tables(batch_counts)).to_batches()


def _deserialize_shard(shard_table: pa.Table) -> DigestShard:
    if not shard_table.num_rows:
        return DigestShard()
    digests, ref_counts = (
        np.array(shard_table[name][0].values) for name in ("digests", "holders")
    )
    return DigestShard(
        CuckooFilter.from_bytes(shard_table["slots"][0].as_py()), digests, ref_counts
    )


def _serialize_shard(shard_id: int, shard: DigestShard) -> pa.Table:
    return pa.table(
        {
            "shard": pa.array([shard_id], pa.int32()),
            "slots": [shard.filter.slots.tobytes()],
            "digests": pa.array([shard.digests], pa.list_(pa.int64())),
            "holders": pa.array([shard.holders], pa.list_(pa.int64())),
        }
    )
