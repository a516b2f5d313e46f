"""Sequence packing for training data, using the minimum bin slack heuristic.

Bin assignment depends only on piece lengths, so the search runs on the length histogram, which has
at most `capacity` entries regardless of corpus size, and yields reusable packing patterns. Spark
then assigns the pieces of each length to the slots reserved for that length.
Based on Gupta and Ho, and Fleszar and Hindi, "New heuristics for one-dimensional bin-packing".
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from outlay.distributed.lookup import Lookup
from outlay.distributed.ranking import with_rank
from outlay.distributed.staging import self_contained, stage
from outlay.functions.formulas import named_exprs
from outlay.llm.corpus import TextMapper, flat_map_texts, with_row_key
from outlay.llm.tokenization import build_encoder, read_vocabulary

PIECE_COLUMNS = ("doc_id", "piece", "start", "length", "ids_crc32")
_RUN_COLUMNS = ("length", "first_rank", "places", "first_sequence", "offset")


@self_contained
def pack_documents(
    docs: DataFrame,
    capacity: int,
    end_id: int,
    vocabulary_path: str | None = None,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize `docs` and pack them tightly into sequences of at most `capacity` tokens.

    Each document is encoded as its token ids followed by `end_id`. Only documents longer than
    `capacity` are split: the first piece holds the remainder and the rest are full length. Returns
    one row per piece with `doc_id`, `piece`, `start`, `length`, `ids_crc32`, `sequence_id` and
    `offset`, plus `ids` if `with_ids` is set.

    Null or empty text is encoded as just the end token. Every input row is packed, including rows
    with null or duplicate ids. Pieces of equal length are assigned in hash order, which mixes
    sources and is independent of partitioning. Empty input returns an empty result. Other columns
    are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    pieces = _tokenize_into_pieces(
        with_row_key(docs), capacity, end_id, read_vocabulary(vocabulary_path), with_ids
    )
    pieces = stage(
        pieces.select("*", *named_exprs(piece_no="monotonically_increasing_id()"))
    )
    order_by = ["draw", "row_key", "piece", "piece_no"]
    piece_metadata = pieces.drop("ids").select(
        "*", *named_exprs(draw="xxhash64(row_key, piece)")
    )
    packed = pack_pieces(piece_metadata, capacity, order_by)
    if with_ids:
        packed = packed.join(pieces.select("piece_no", "ids"), "piece_no")
    return packed.select(*PIECE_COLUMNS, "sequence_id", "offset", *["ids"] * with_ids)


def pack_pieces(pieces: DataFrame, capacity: int, order_by: list[str]) -> DataFrame:
    """Add `sequence_id` and `offset` to `pieces`. Each `length` must be between 1 and `capacity`.

    `order_by` must order pieces of the same length without ties.
    """
    histogram = dict(pieces.groupBy("length").count().collect())
    runs = np.array(
        list(_generate_placement_runs(histogram, capacity)), np.int64
    ).reshape(-1, len(_RUN_COLUMNS))
    plan = pieces.sparkSession.createDataFrame(
        pa.table(dict(zip(_RUN_COLUMNS, runs.T)))
    )
    ranked = with_rank(pieces, order_by, ["length"])
    return (
        Lookup.build(plan, ["length"])
        .attach(ranked, spread_by="rank")
        .filter("rank >= first_rank AND rank < first_rank + places")
        .select(
            *pieces.columns,
            *named_exprs(sequence_id="first_sequence + rank - first_rank"),
            "offset",
        )
    )


def build_packed_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `ids` and its pieces' `doc_ids` and `offsets`."""
    grouped = pieces.groupBy("sequence_id").agg(
        *named_exprs(parts="sort_array(collect_list(struct(offset, doc_id, ids)))")
    )
    return grouped.select(
        "sequence_id",
        *named_exprs(
            ids="flatten(parts.ids)", doc_ids="parts.doc_id", offsets="parts.offset"
        ),
    )


def generate_minimum_slack_patterns(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[list[int], int]]:
    """Yield (piece lengths in a bin, number of such bins) until all pieces are packed.

    Each bin is seeded with the longest piece, which would be the hardest to place later, and filled
    with the combination that leaves the least slack. The pattern repeats until a length runs out.
    """
    available = dict(sorted(histogram.items(), reverse=True))
    while available:
        longest = next(iter(available))
        candidates = {**available, longest: available[longest] - 1}
        pattern = [longest, *solve_subset_sum(candidates, capacity - longest)]
        pattern_counts = Counter(pattern)
        num_bins = min(
            available[length] // count for length, count in pattern_counts.items()
        )
        for length, count in pattern_counts.items():
            available[length] -= num_bins * count
            if not available[length]:
                del available[length]
        yield pattern, num_bins


def solve_subset_sum(length_counts: Mapping[int, int], max_sum: int) -> list[int]:
    """Return the lengths with the largest sum up to `max_sum`, given counts ordered longest first.

    Bit `s` of `reachable` is set if some combination sums to `s`. Ties are broken in favour of
    longer pieces, because short ones are easier to place later.
    """
    reachable, mask = 1, (2 << max_sum) - 1
    steps: list[tuple[int, int]] = []
    for length, count in reversed(length_counts.items()):
        if length > max_sum:
            break
        for _ in range(min(count, max_sum // length)):
            steps.append((length, reachable))
            reachable = (reachable | reachable << length) & mask

    selected = []
    remaining = reachable.bit_length() - 1
    for length, prev_reachable in reversed(steps):
        if length <= remaining and prev_reachable >> (remaining - length) & 1:
            selected.append(length)
            remaining -= length
    return selected


def _generate_placement_runs(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield `_RUN_COLUMNS` rows, each mapping same-length pieces to one offset in consecutive bins."""
    assigned_counts: Counter[int] = Counter()
    sequence_id = 0
    for pattern, num_bins in generate_minimum_slack_patterns(histogram, capacity):
        offset = 0
        for length in pattern:
            yield length, assigned_counts[length] + 1, num_bins, sequence_id, offset
            assigned_counts[length] += num_bins
            offset += length
        sequence_id += num_bins


def _tokenize_into_pieces(
    docs: DataFrame, capacity: int, end_id: int, vocabulary: str, with_ids: bool
) -> DataFrame:
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def build_mapper() -> TextMapper:
        encode = build_encoder(broadcast_vocabulary.value)

        def tokenize_and_split(text: bytes) -> Iterator[tuple]:
            ids = np.append(encode(text.decode(errors="replace")), end_id).astype("<i4")
            ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
            for piece_index, (start, end) in enumerate(pairwise([0, *ends])):
                chunk = ids[start:end]
                yield piece_index, start, len(chunk), zlib.crc32(chunk), (
                    chunk if with_ids else None
                )

        return tokenize_and_split

    schema = "piece int, start long, length long, ids_crc32 long, ids array<int>"
    return flat_map_texts(docs, build_mapper, schema)
