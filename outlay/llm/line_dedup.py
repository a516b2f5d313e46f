"""Removing lines that repeat across a corpus, exactly or within a few edits.

A line is cut into one segment more than the edits allowed, so any similar line contains one of the
segments unchanged and nearly in place. Lines are indexed under their segments and length class,
and probe the index with the few substrings that could be such a segment. Only hashes are shuffled
until a bucket turns out to hold several lines; those are fetched and verified.
After Li, Deng, Wang and Feng, "Pass-Join: A Partition-based Method for Similarity Joins".
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from outlay.distributed.lookup import Lookup
from outlay.distributed.staging import self_contained, stage
from outlay.functions.formulas import named_exprs
from outlay.llm.corpus import (
    PARTITION_ID_EXPR,
    TEXT_BATCH_SIZE,
    slice_batches,
    with_row_key,
)
from outlay.llm.edit_distance import (
    BITS_PER_EDIT,
    compute_parity_sketches,
    is_within_edit_distance,
)

MAX_EDITS = 2
MIN_LENGTH = 12
# A larger bucket is cut into blocks of about this many lines, and each two blocks form a tile.
BLOCK_LINES = 2000
# Lines of this many characters count double towards a block.
BLOCK_LINE_LENGTH = 4000
# Leading bits of a segment's width. Lengths that agree in them share one index.
WIDTH_BITS = 4

_LINES_EXPR = r"split(text, '\n')"


class _LineEntry(NamedTuple):
    tile: int
    line_id: bytes
    line: str
    indexed: bool
    sketch: np.ndarray


def deduplicate_lines(
    docs: DataFrame, max_edits: int = MAX_EDITS, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Each row of `docs` without the lines that an earlier line of the corpus matches.

    Lines end at line feeds and are ordered by id, null ids last, then by position. Two match if
    they are equal, or if both have `min_length` code points and are at most `max_edits` edits
    apart. The earlier one need not stay itself. So no two remaining lines match.

    Returns `doc_id`, the new `text`, `n_lines`, `n_exact` and `n_near` (lines removed as repeats,
    and as first occurrences that resemble an earlier line). Blank lines always stay. A null text
    becomes empty, with one line. Lines of any length are compared whole. Rows that repeat both id
    and text are one document and get the same result; no rows give no rows. Other columns are
    ignored.
    """
    if not 0 <= max_edits < min_length:
        raise ValueError("min_length must exceed max_edits, which must not be negative")
    documents = with_row_key(docs)
    removals = Lookup.build(
        _find_duplicate_lines(documents, max_edits, min_length), ["row_key"]
    )
    gone = "coalesce(concat(exact, near), array())"
    remaining = (
        f"transform(array_except(sequence(0, size(lines) - 1), {gone}), n -> lines[n])"
    )
    return (
        removals.attach(documents, "left", spread_by=PARTITION_ID_EXPR)
        .select("doc_id", "exact", "near", *named_exprs(lines=_LINES_EXPR))
        .select(
            "doc_id",
            *named_exprs(
                text=rf"array_join({remaining}, '\n')",
                n_lines="bigint(size(lines))",
                n_exact="coalesce(array_size(exact), 0L)",
                n_near="coalesce(array_size(near), 0L)",
            ),
        )
    )


@self_contained
def _find_duplicate_lines(
    documents: DataFrame, max_edits: int, min_length: int
) -> DataFrame:
    """Per `row_key` that loses lines, the numbers of its `exact` and `near` repeats."""
    occurrences = stage(
        _with_buckets(
            documents.selectExpr(
                "row_key", f"posexplode({_LINES_EXPR}) AS (line_no, line)"
            )
            .filter(r"line RLIKE r'\S'")
            .select(
                "*", *named_exprs(line_id="unhex(md5(line))", length="length(line)")
            ),
            max_edits,
            min_length,
        ).drop("line")
    )
    lines = stage(
        occurrences.groupBy("line_id")
        .agg(
            *named_exprs(
                copies="count(*)",
                first="min(struct(row_key, line_no, length, buckets))",
            )
        )
        .select("line_id", "copies", "first.*")
    )
    firsts = lines.filter("copies > 1").select(
        "line_id", "copies", *named_exprs(first="struct(row_key, line_no)")
    )
    exact = (
        Lookup.build(firsts, ["line_id"], "copies")
        .attach(occurrences, spread_by=PARTITION_ID_EXPR)
        .filter("struct(row_key, line_no) != first")
        .selectExpr("row_key", "line_no AS exact")
    )
    resembling = _find_near_duplicate_lines(
        _build_tiles(documents, lines, max_edits), max_edits
    )
    near = lines.join(Lookup.build(resembling, ["line_id"]).join_side, "line_id")
    return (
        exact.unionByName(
            near.selectExpr("row_key", "line_no AS near"), allowMissingColumns=True
        )
        .groupBy("row_key")
        .agg(*named_exprs(exact="collect_set(exact)", near="collect_set(near)"))
    )


def _with_buckets(lines: DataFrame, max_edits: int, min_length: int) -> DataFrame:
    """`lines` with `buckets`: first those of their own segments, then those that they only probe.

    A line probes for lines of its own length or shorter. Some segment `i` has at most `i` edits
    before it and `max_edits - i` after it, which limits how far it can have moved. The last one is
    counted from the end, so that all lengths of a class are cut alike.
    """

    def width(length: str) -> str:
        third = f"int(greatest({length}, {min_length}) DIV {max_edits + 1})"
        dropped = f"greatest(length(bin({third})) - {WIDTH_BITS}, 0)"
        return f"shiftleft(shiftright({third}, {dropped}), {dropped})"

    def buckets(width: str) -> str:
        moves = [(segment, 0) for segment in range(max_edits)] + [
            (segment, shift)
            for segment in range(max_edits)
            for shift in range(-min(segment, max_edits - segment), segment + 1)
            if shift
        ]
        starts = [(max_edits, f"-{width}")]
        starts += [
            (segment, f"{segment} * {width} + {shift + 1}") for segment, shift in moves
        ]
        hashes = [
            f"xxhash64({n}, {width}, substring(line, {at}, {width}))"
            for n, at in starts
        ]
        return f"array({', '.join(hashes)})"

    own = buckets("own_width")
    shorter = buckets("shorter_width")
    probed = f"array_union({own}, IF(shorter_width = own_width, array(), {shorter}))"
    widths = named_exprs(
        own_width=width("length"), shorter_width=width(f"length - {max_edits}")
    )
    return lines.select("*", *widths).select(
        *lines.columns,
        *named_exprs(buckets=f"IF(length >= {min_length}, {probed}, array())"),
    )


def _build_tiles(documents: DataFrame, lines: DataFrame, max_edits: int) -> DataFrame:
    """The lines of all shared buckets with their text, once for each `tile` they take part in."""
    entries = lines.selectExpr("*", "posexplode(buckets) AS (number, bucket)").select(
        "row_key",
        "line_no",
        "length",
        "bucket",
        *named_exprs(indexed=f"number <= {max_edits}"),
    )
    blocks = f"ceil((members + characters / {BLOCK_LINE_LENGTH}) / {BLOCK_LINES})"
    shared = (
        entries.groupBy("bucket")
        .agg(
            *named_exprs(
                members="count(*)", characters="sum(length)", indexed="bool_or(indexed)"
            )
        )
        .filter("members > 1 AND indexed")
        .select("bucket", "members", *named_exprs(blocks=blocks))
    )
    wanted = (
        Lookup.build(shared, ["bucket"], "members")
        .attach(entries, spread_by="row_key, line_no")
        .groupBy("row_key")
        .agg(
            *named_exprs(
                wanted="collect_list(struct(line_no, bucket, indexed, blocks))"
            )
        )
    )
    fetched = "transform(wanted, entry -> struct(entry, lines[entry.line_no] AS line))"
    return (
        Lookup.build(wanted, ["row_key"])
        .sift(documents, spread_by=PARTITION_ID_EXPR)
        # A generator splits each text once; a projection could be inlined into the lambda.
        .selectExpr("row_key", "wanted", f"explode(array({_LINES_EXPR})) AS lines")
        .selectExpr("row_key", f"inline({fetched})")
        .select("row_key", "entry.*", "line")
        .select(
            "*",
            *named_exprs(
                block="pmod(xxhash64(row_key, line_no), blocks)",
                facing="explode(sequence(0L, blocks - 1))",
            ),
        )
        .select(
            *("row_key", "line_no", "line", "indexed"),
            *named_exprs(
                tile="xxhash64(bucket, least(block, facing), greatest(block, facing))"
            ),
        )
    )


def _find_near_duplicate_lines(tiles: DataFrame, max_edits: int) -> DataFrame:
    """The `line_id` of each line that is at most `max_edits` edits from an earlier one."""

    def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = set()
        for _, tile in groupby(_iter_line_entries(batches), attrgetter("tile")):
            found.update(_find_tile_duplicates(list(tile), max_edits))
        yield pa.record_batch({"line_id": pa.array(found, pa.binary())})

    return (
        # Repeated rows would fetch a line many times.
        tiles.distinct()
        .repartition("tile")
        .sortWithinPartitions("tile", "row_key", "line_no")
        .selectExpr(
            "tile", "unhex(md5(line)) AS line_id", "binary(line) AS line", "indexed"
        )
        .mapInArrow(verify, "line_id binary")
        .distinct()
    )


def _iter_line_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[_LineEntry]:
    for batch in slice_batches(batches, TEXT_BATCH_SIZE):
        tiles, line_ids, encoded, indexed = (
            column.to_pylist() for column in batch.columns
        )
        lines = [line.decode(errors="replace") for line in encoded]
        yield from map(
            _LineEntry, tiles, line_ids, lines, indexed, compute_parity_sketches(lines)
        )


def _find_tile_duplicates(tile: list[_LineEntry], max_edits: int) -> Iterator[bytes]:
    """Ids of the lines of a tile, which is in corpus order, that an earlier one is close to."""
    _, line_ids, lines, indexed, sketches = zip(*tile)
    lengths = np.array([len(line) for line in lines])
    indexed = np.array(indexed)
    sketches = np.array(sketches)
    for place in range(1, len(tile)):
        fits = abs(lengths[:place] - lengths[place]) <= max_edits
        earlier = np.flatnonzero(fits & (indexed[:place] | indexed[place]))
        flipped = np.bitwise_count(sketches[earlier] ^ sketches[place])
        close = earlier[(flipped <= max_edits * BITS_PER_EDIT).all(axis=1)]
        if any(
            is_within_edit_distance(lines[other], lines[place], max_edits)
            for other in close
        ):
            yield line_ids[place]
