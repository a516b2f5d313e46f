"""Compare the skew-resistant distributed primitives with brute-force results."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F

from outlay.distributed import staging
from outlay.distributed.components import connected_components
from outlay.distributed.concurrency import run_concurrently, locked_cached_property
from outlay.distributed.limits import MAX_GROUP_ROWS_KEY
from outlay.distributed.lookup import Lookup
from outlay.distributed.quantiles import (
    Quantile,
    compute_group_quantiles,
    compute_group_size_bound,
    compute_median_and_mad,
)
from outlay.distributed.ranking import get_first_per_key, get_top_n, with_rank
from outlay.distributed.staging import get_checkpoint_root, stage, staged_briefly
from tests.support import LARGE_SCALE_CONFIG, assert_same_rows, configured

NO_COALESCE_CONFIG = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def samples():
    rng = random.Random(3)
    return {
        "smooth": [rng.gauss(100, 20) for _ in range(3000)],
        "needle": [1 + rng.random() * 1e-9 for _ in range(500)] + [-1e12, 1e15],
        "few values": [rng.choice([1.0, 2.5, 7.0]) for _ in range(401)],
        "two halves": [1.0] * 50 + [1e6] * 50,
        "constant": [4.2] * 60,
        "mostly null": [None] * 40 + [3.0, 9.0],
        "all null": [None] * 30,
        "single": [5.0],
    }


@pytest.fixture(scope="module")
def sample_rows(spark, samples):
    pairs = [(key, value) for key, values in samples.items() for value in values] + [
        (None, 1.0)
    ]
    rows = [(row_no, *pair) for row_no, pair in enumerate(pairs)]
    return stage(spark.createDataFrame(rows, "row_no long, key string, x double"))


def quantile(values, fraction):
    """Return NumPy's quantile of the non-null values, with a tolerance for interpolation error."""
    non_null = [value for value in values if value is not None]
    return (
        pytest.approx(np.quantile(non_null, fraction), rel=1e-14, abs=0)
        if non_null
        else None
    )


@pytest.mark.usefixtures("any_size")
def test_group_quantiles_are_exact(samples, sample_rows):
    fractions = {
        "lowest": 0.0,
        "quarter": 0.25,
        "middle": 0.5,
        "odd": 0.937,
        "highest": 1.0,
    }
    quantile_specs = {
        name: Quantile("x", fraction) for name, fraction in fractions.items()
    }
    result = compute_group_quantiles(
        sample_rows, ["key"], quantile_specs, {"n": "count(*)"}
    ).collect()
    assert {row.key for row in result} == set(samples)
    for key, count, *actual in result:
        assert count == len(samples[key])
        expected = [quantile(samples[key], fraction) for fraction in fractions.values()]
        assert actual == expected, key


@pytest.mark.usefixtures("any_size")
def test_distinct_counts_are_exact(samples, sample_rows):
    median_spec = {"middle": Quantile("x", 0.5)}
    result_df = compute_group_quantiles(
        sample_rows, ["key"], median_spec, distinct_counts={"values": "x"}
    )
    expected = {key: len(set(values) - {None}) for key, values in samples.items()}
    assert dict(result_df.select("key", "values").collect()) == expected


@pytest.mark.parametrize("limit", [1, 1000, 50_000])
def test_no_group_exceeds_the_size_bound(spark, limit):
    skewed_df = spark.range(30_000).selectExpr("IF(id % 3 = 0, -1, id) AS key")
    with configured(spark, {MAX_GROUP_ROWS_KEY: str(limit)}):
        assert 10_000 <= compute_group_size_bound(skewed_df, ["key"]) <= 30_000


def test_size_bound_is_small_for_uniform_keys(spark):
    with configured(spark, {MAX_GROUP_ROWS_KEY: "1000"}):
        assert compute_group_size_bound(spark.range(30_000), ["id"]) < 100


@pytest.mark.usefixtures("any_size")
def test_median_and_mad_are_exact(samples, sample_rows):
    result = compute_median_and_mad(sample_rows, ["key"], "x").collect()
    assert {row.key for row in result} == set(samples)
    for key, median, mad in result:
        deviations = [
            abs(value - median) for value in samples[key] if value is not None
        ]
        expected = [quantile(samples[key], 0.5), quantile(deviations, 0.5)]
        assert [median, mad] == expected, key


@pytest.fixture
def facts(spark):
    """Return a skewed fact table, split equally among one hot key, null keys and varied keys."""
    key_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN NULL ELSE string(id % 200) END AS key"
    return spark.range(3000).selectExpr("id AS row_no", key_expr)


@pytest.mark.usefixtures("any_size")
@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("frequency", ["count", None])
def test_lookup_matches_plain_join(facts, how, frequency):
    lookup_df = facts.filter("key != '5'").groupBy("key").count()
    joined_df = Lookup.build(lookup_df, ["key"], frequency).attach(facts, how)
    assert_same_rows(joined_df.collect(), facts.join(lookup_df, "key", how).collect())


def test_large_lookup_spreads_hot_and_null_keys_across_partitions(spark, facts):
    with configured(spark, LARGE_SCALE_CONFIG | NO_COALESCE_CONFIG):
        lookup = Lookup.build(facts.groupBy("key").count(), ["key"], "count")
        partition_counts = (
            lookup.attach(facts, "left")
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        assert not lookup.is_small
    assert len(partition_counts) == 8
    assert max(row["count"] for row in partition_counts) < 3000 / 5


def test_lookup_size_includes_string_lengths(spark):
    lookup_df = spark.range(100).selectExpr("id", "repeat('x', 10000) AS text")
    assert Lookup.build(lookup_df, ["id"]).measured["bytes"] > 1_000_000


def test_ranks_and_running_totals_span_range_partitions(spark):
    rng = random.Random(5)
    rows = [
        (rng.choice("ab"), row_id, rng.choice([7, 7, row_id])) for row_id in range(900)
    ]
    df = spark.createDataFrame(rows, "side string, id long, worth long")
    with configured(spark, NO_COALESCE_CONFIG):
        ranked = with_rank(
            df, [F.desc("worth"), "id"], ["side"], amount="worth"
        ).collect()

    expected = []
    for side in "ab":
        sorted_rows = sorted(
            (row for row in rows if row[0] == side), key=lambda r: (-r[2], r[1])
        )
        running_totals = list(accumulate(row[2] for row in sorted_rows))
        expected += [
            (*row, i + 1, running_totals[i], running_totals[-1])
            for i, row in enumerate(sorted_rows)
        ]
    assert_same_rows(ranked, expected)


def test_top_n_returns_ranked_rows(spark):
    assert get_top_n(spark.range(100), 2, [F.desc("id")]).collect() == [
        (1, 99),
        (2, 98),
    ]


def test_first_per_key_reduces_before_the_shuffle(facts, capsys):
    deduplicated_df = get_first_per_key(facts, ["key"], [F.desc("row_no")])
    assert deduplicated_df.filter("key = 'hot'").collect() == [(2997, "hot")]
    deduplicated_df.explain()
    assert "row_number(), 1, Partial" in capsys.readouterr().out


@pytest.mark.usefixtures("any_size")
def test_connected_components_of_chain_star_and_separate_graphs(spark):
    edges = [("g", f"c{i:03d}", f"c{i + 1:03d}") for i in range(120)]
    edges += [("g", "hub", f"leaf{i}") for i in range(80)]
    edges += [("g", "alone", "alone"), ("h", "c000", "hub"), ("h", "hub", "c000")]
    edges_df = spark.createDataFrame(edges, "graph string, node string, other string")

    members = defaultdict(set)
    for graph, node, component in connected_components(edges_df, ["graph"]).collect():
        members[graph, component].add(node)
    assert sorted(map(len, members.values())) == [2, 81, 121]
    assert all(component in nodes for (_, component), nodes in members.items())


def test_staged_tables_are_written_to_checkpoint_dir(spark):
    root = urlparse(get_checkpoint_root(spark)).path
    assert all(root in file for file in stage(spark.range(3)).inputFiles())


def test_temporary_staged_tables_are_deleted_on_exit(spark):
    with staged_briefly(spark.range(3)) as staged_df:
        files = [Path(urlparse(file).path) for file in staged_df.inputFiles()]
        assert staged_df.count() == 3
    assert files and not any(file.exists() for file in files)


def test_job_deletes_intermediate_tables_and_keeps_inputs_and_result(spark, tmp_path):
    def list_files(df):
        return [Path(urlparse(file).path) for file in df.inputFiles()]

    spark.range(3).write.parquet(str(tmp_path / "given"))
    input_df = spark.read.parquet(str(tmp_path / "given"))
    prestaged_df = stage(spark.range(2))
    intermediate_dfs = []

    @staging.self_contained
    def job():
        intermediate_dfs.extend(
            run_concurrently(
                spark, lambda: stage(input_df), lambda: stage(prestaged_df)
            )
        )
        staging.release(input_df)
        return intermediate_dfs[0].union(intermediate_dfs[1])

    assert job().count() == 5
    assert not any(file.exists() for df in intermediate_dfs for file in list_files(df))
    assert all(
        file.exists() for file in list_files(input_df) + list_files(prestaged_df)
    )


def test_metrics_fall_back_to_staged_table_on_observation_timeout(spark, monkeypatch):
    monkeypatch.setattr(staging, "OBSERVATION_SECONDS", 0)
    assert staging.stage_with_metrics(spark.range(5), total="sum(id)")[1] == {
        "total": 10
    }


def test_lookup_prefilter_keeps_all_matches_with_few_false_positives(spark):
    lookup_df = spark.range(0, 50_000, 100).selectExpr("id AS key", "-id AS figure")
    facts_df = spark.range(100_000).selectExpr(
        "id AS row_no", "nullif(id % 50000, 0) AS key"
    )
    with configured(spark, LARGE_SCALE_CONFIG):
        lookup = Lookup.build(lookup_df, ["key"])
        with staging.scratch_scope() as staged_dfs:
            assert_same_rows(
                lookup.sift(facts_df).collect(),
                facts_df.join(lookup_df, "key").collect(),
            )
            assert staged_dfs[0].count() < 1010


def test_lookup_size_includes_nested_columns(spark):
    nested_expr = "array_repeat(struct(map(1, repeat('x', 1000))), 50) AS nested"
    assert (
        Lookup.build(spark.range(2).selectExpr("id", nested_expr), ["id"]).measured[
            "bytes"
        ]
        > 100_000
    )


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))


def test_concurrent_callers_share_one_computation(spark):
    class CallCounter:
        calls = 0

        @locked_cached_property
        def rows(self):
            self.calls += 1
            return spark.range(5).count()

    counter = CallCounter()
    assert run_concurrently(spark, *[lambda: counter.rows] * 4) == [5] * 4
    assert counter.calls == 1
