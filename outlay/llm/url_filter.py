"""URL filtering with allow and block rules, applied by a sort-merge range join.

The reversed host labels and the path form a sort key, such as `net.example#/en/`, and each rule
covers the interval of keys prefixed by its own. Intervals are either nested or disjoint, so a sweep
over the sorted rules and URLs needs only a stack, with the longest matching rule on top.
Neither side is broadcast, and skewed hosts are split across as many range partitions as needed.
"""

from __future__ import annotations

import string
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from outlay.distributed.limits import get_num_partitions
from outlay.distributed.staging import self_contained, stage, stage_with_metrics
from outlay.functions.formulas import named_exprs, quoted

VERDICTS = ("allow", "block")
# Together these bound the key sample collected to the driver. Larger inputs get larger ranges.
SAMPLES_PER_RANGE = 64
MAX_RANGES = 16_384
# This byte never occurs in UTF-8, so it sorts after every key with the same prefix.
MAX_KEY_SENTINEL = b"\xff"

_HOST_PATH_PATTERN = r"(?s)://([^/?#]*)([^?#]*)"

Boundary = tuple[bytes, int]


@self_contained
def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule` and `verdict` for the `url` of each row of `pages`.

    `rules` has `host`, `path` and `verdict`. A rule matches its host and all subdomains when its
    path is a prefix of the URL's path. The longest combined host and path takes precedence, then
    the longer host, then block over allow. Unmatched URLs get the `default` verdict.

    The host is everything between `://` and the path, with A-Z lowercased. A URL that is null or
    has no `://` gets an empty host and path. Every input row is returned, including rows with null
    or duplicate ids. A rule without a path covers its whole host; rules without a host or a valid
    verdict are ignored. URLs may have any length. Empty `pages` returns an empty result. Other
    columns are ignored.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default verdict must be one of {VERDICTS}")
    intervals, metrics = stage_with_metrics(
        _build_rule_intervals(rules), depths="collect_set(depth)"
    )
    urls = stage(_parse_urls(pages))
    events = intervals.drop("depth").unionByName(
        _build_probe_keys(urls, sorted(metrics["depths"])), allowMissingColumns=True
    )
    best_matches = (
        _match_probes_to_rules(events)
        .groupBy("row_no")
        .agg(*named_exprs(best="max(struct(length(ruling.rule), ruling)).ruling"))
    )
    return urls.join(best_matches, "row_no", "left").select(
        *("page_id", "host", "path"),
        *named_exprs(
            rule="best.rule", verdict=f"coalesce(best.verdict, {quoted(default)})"
        ),
    )


def _ascii_lower(expr: str) -> str:
    return f"translate({expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def _key(depth: str) -> str:
    """Build a key from the last `depth` host labels, reversed, and `path`. Neither can contain #."""
    return f"binary(concat(array_join(slice(reverse(labels), 1, {depth}), '.'), '#', path))"


def _parse_urls(pages: DataFrame) -> DataFrame:
    host, path = (
        f"regexp_extract(coalesce(url, ''), r'{_HOST_PATH_PATTERN}', {group})"
        for group in (1, 2)
    )
    return pages.select(
        "page_id",
        *named_exprs(
            host=_ascii_lower(host), path=path, row_no="monotonically_increasing_id()"
        ),
    )


def _build_rule_intervals(rules: DataFrame) -> DataFrame:
    """Return the distinct valid rules by `key`. A `row_no` of -1 sorts them before same-key URLs."""
    valid_rules = rules.filter(
        rules.verdict.isin(*VERDICTS) & rules.host.rlike("^[^/?#]+$")
    )
    return (
        valid_rules.select(
            "verdict",
            *named_exprs(host=_ascii_lower("host"), path="coalesce(path, '')"),
        )
        .distinct()
        .select("*", *named_exprs(labels="split(host, '[.]')"))
        .select(
            *named_exprs(
                key=_key("size(labels)"),
                row_no="-1L",
                ruling="struct(length(host) AS host_length, verdict, concat(host, path) AS rule)",
                depth="size(labels)",
            )
        )
    )


def _build_probe_keys(urls: DataFrame, depths: Sequence[int]) -> DataFrame:
    """Build a `key` for each suffix of a URL's host that has the same label count as some rule."""
    depth_expr = f"explode(CAST(array({', '.join(map(str, depths))}) AS array<int>))"
    return (
        urls.select(
            "row_no",
            "path",
            *named_exprs(labels="split(host, '[.]')", depth=depth_expr),
        )
        .filter("depth <= size(labels)")
        .select(*named_exprs(key=_key("depth")), "row_no")
    )


def _sample_range_boundaries(events: DataFrame) -> list[Boundary]:
    """Sample boundaries for roughly equal range partitions. They do not affect the join result."""
    row_count = events.count()
    num_ranges = min(get_num_partitions(events.sparkSession, row_count), MAX_RANGES)
    fraction = min(1.0, num_ranges * SAMPLES_PER_RANGE / max(row_count, 1))
    sampled_rows = events.select("key", "row_no").sample(fraction, seed=0).collect()
    sample = sorted((bytes(key), row_no) for key, row_no in sampled_rows)
    return sorted(
        {sample[len(sample) * i // num_ranges] for i in range(1, num_ranges) if sample}
    )


def _match_probes_to_rules(events: DataFrame) -> DataFrame:
    """Return `row_no` and the longest-prefix `ruling` for each probe that matches a rule."""
    boundaries = _sample_range_boundaries(events)

    def assign_partitions(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Assign each probe to its range, and replicate each rule to every range it overlaps."""
        for batch in batches:
            row_indices, partition_ids = [], []
            for row_index, (key, row_no) in enumerate(_iter_sort_keys(batch)):
                first = bisect_right(boundaries, (key, row_no))
                last = (
                    first
                    if row_no >= 0
                    else bisect_left(boundaries, (key + MAX_KEY_SENTINEL, row_no))
                )
                partition_ids.extend(range(first, last + 1))
                row_indices.extend([row_index] * (last + 1 - first))
            replicated = batch.take(pa.array(row_indices, pa.int64()))
            yield replicated.append_column("range", pa.array(partition_ids, pa.int32()))

    assigned = events.mapInArrow(
        assign_partitions, events.select("*", *named_exprs(range="0")).schema
    )
    return (
        assigned.repartitionById(len(boundaries) + 1, "range")
        .drop("range")
        .sortWithinPartitions("key", "row_no", "ruling")
        .mapInArrow(_sweep_partition, events.select("row_no", "ruling").schema)
    )


def _iter_sort_keys(batch: pa.RecordBatch) -> Iterator[Boundary]:
    return zip(batch["key"].to_pylist(), batch["row_no"].to_pylist())


def _sweep_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rule_stack: list[tuple[bytes, dict]] = []
    for batch in batches:
        rules = batch["ruling"]
        matched_row_nos = []
        matched_rules = []
        for row_index, (key, row_no) in enumerate(_iter_sort_keys(batch)):
            while rule_stack and not key.startswith(rule_stack[-1][0]):
                rule_stack.pop()
            if row_no < 0:
                rule_stack.append((key, rules[row_index].as_py()))
            elif rule_stack:
                matched_row_nos.append(row_no)
                matched_rules.append(rule_stack[-1][1])
        yield pa.record_batch(
            {
                "row_no": pa.array(matched_row_nos, pa.int64()),
                "ruling": pa.array(matched_rules, rules.type),
            }
        )
