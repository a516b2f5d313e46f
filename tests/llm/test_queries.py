"""Integration tests for the corpus queries and pipeline, run against the sample tables."""

from __future__ import annotations

import re
import zlib
from hashlib import sha256

import pytest

import corpus_pipeline
from outlay.distributed import staging
from outlay.llm import queries
from tests.llm.corpora import make_corpus, make_edge_case_documents
from tests.llm.test_exact_dedup import brute_force_exact_dedup as exact_groups
from tests.llm.test_near_dedup import brute_force_near_dedup as near_classes
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    load_duckdb,
    get_sample_dir,
)


@pytest.fixture(scope="module")
def small():
    return load_duckdb(get_sample_dir("sf0.001"))


@pytest.mark.parametrize(
    "name", ["near_duplicate_classes", "url_verdicts", "exact_duplicate_groups"]
)
def test_query_matches_reference_sql(spark, small, name):
    result_df = getattr(queries, name)(spark, get_sample_dir("sf0.001"))
    assert_matches_sql(result_df, small.sql(queries.get_reference_sql(name)))


def test_predicts_quality_on_held_out_documents(spark):
    sample_dir = get_sample_dir("sf0.01")
    predictions_df = queries.quality_predictions(spark, sample_dir)
    labelled_rows = predictions_df.join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0)
        for row in labelled_rows
    )
    held_out_rows = [row for row in labelled_rows if row.held_out]
    assert sum(row.predicted == row.quality for row in held_out_rows) >= 0.95 * len(
        held_out_rows
    )
    training_ids = {
        row.doc_id for row in queries.load_training_labels(spark, sample_dir).collect()
    }
    assert training_ids == {row.doc_id for row in labelled_rows if not row.held_out}


@pytest.fixture
def in_the_jvm(spark, monkeypatch):
    """Assert that tables are staged and that their plans use no Python execution or Cartesian products."""
    writer_cls, plans = type(spark.range(0).write), []
    original_parquet = writer_cls.parquet

    def record_plan_and_write(self, *args):
        plans.append(self._df._jdf.queryExecution().sparkPlan().toString())
        original_parquet(self, *args)

    monkeypatch.setattr(writer_cls, "parquet", record_plan_and_write)
    yield
    assert plans and not re.search(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian", "".join(plans)
    )


def test_shards_report_sizes_and_checksums(spark, small, in_the_jvm):
    sharded_df = queries.balanced_shards(spark, get_sample_dir("sf0.001")).drop(
        "shard", "slot"
    )
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in small.sql("SELECT doc_id, text FROM documents").fetchall()
    ]
    assert_same_rows(sharded_df.collect(), expected)


def test_secret_spans_report_counts_and_digests(spark, tmp_path, in_the_jvm):
    # This credential is fake.
    rows = [(1, f'é token = "{"ab" * 12}" user=nobody'), (2, None)]
    make_corpus(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    high_confidence_spans = "assign:11:35,hex:11:35"
    expected = [
        (
            1,
            1,
            0,
            1,
            sha256(high_confidence_spans.encode()).hexdigest(),
            f"{high_confidence_spans},account:42:48",
        ),
        (2, 0, 0, 0, sha256(b"").hexdigest(), ""),
    ]
    assert_same_rows(queries.secret_spans(spark, str(tmp_path)).collect(), expected)


def test_high_confidence_spans_use_code_point_offsets_on_edge_cases(spark, tmp_path):
    # All of these credentials are fake.
    access_key = "AKIA" + "MADEUP00" * 2
    hex_secret = "0a" * 12
    cases = {
        f"😀\0\r\nAPI_KEY': '{access_key}": "assign:15:35,access:15:35",
        f"{access_key[:19]} {hex_secret[:23]} passwd=abcde": "",
        f"AKIA{'0' * 24}": "access:0:28,hex:4:28",
        "token=token: abcdefg": "",
        "secret=token=abcdef": "assign:7:19",
        "ſecret=abcdef token\t=abcdef": "",
        f"{'😀' * 100_000}{hex_secret}": "hex:100000:100024",
    }
    make_corpus(spark, enumerate(cases)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = [
        (
            doc_id,
            *map(spans.count, ("assign", "access", "hex")),
            sha256(spans.encode()).hexdigest(),
        )
        for doc_id, spans in enumerate(cases.values())
    ]
    assert_same_rows(
        queries.secret_spans(spark, str(tmp_path)).drop("spans").collect(), expected
    )


def find_contaminated_doc_ids(connection):
    join_condition = "contains(upper(documents.text), upper(benchmark.text))"
    matches = connection.sql(
        f"SELECT doc_id FROM documents JOIN benchmark ON {join_condition}"
    ).fetchall()
    return {doc_id for (doc_id,) in matches}


def test_flags_exactly_the_documents_containing_benchmark_items(
    spark, small, in_the_jvm
):
    verdicts = queries.benchmark_leaks(spark, get_sample_dir("sf0.001")).collect()
    assert (
        {row.doc_id for row in verdicts if row.contaminated}
        == find_contaminated_doc_ids(small)
        != set()
    )


def test_deduplicated_lines_are_unique(spark):
    rows = queries.deduplicated_lines(spark, get_sample_dir("sf0.001")).collect()
    lines = [line for row in rows for line in row.text.split("\n") if line.strip()]
    assert len(lines) == len(set(lines)) > 1000


def test_each_pipeline_stage_processes_previous_stage_output(spark, small):
    sample_dir = get_sample_dir("sf0.001")
    input_rows = small.sql("SELECT doc_id, text FROM documents").fetchall()
    docs_df = make_corpus(
        spark,
        [
            *input_rows,
            *input_rows[:20],
            (None, input_rows[30][1]),
            *make_edge_case_documents(),
        ],
    )
    input_dtypes, stage_outputs = docs_df.dtypes, []
    for _, run_stage in corpus_pipeline.STAGES[:-1]:
        docs_df = staging.stage(run_stage(spark, docs_df, sample_dir))
        assert docs_df.dtypes == input_dtypes
        stage_outputs.append([(row.doc_id, row.text) for row in docs_df.collect()])
    quality_filtered, exact_deduped, near_deduped, decontaminated = (
        [row[:1] for row in rows] for rows in stage_outputs
    )

    labels = dict(small.sql("SELECT doc_id, quality FROM labels").fetchall())
    assert sum(
        ((doc_id,) in quality_filtered) == label for doc_id, label in labels.items()
    ) >= 0.9 * len(labels)
    assert_same_rows(
        exact_deduped, [row[:1] for row in exact_groups(stage_outputs[0]) if row[3]]
    )
    assert_same_rows(
        near_deduped, [row[:1] for row in near_classes(stage_outputs[1], 5) if row[3]]
    )
    assert_same_rows(
        decontaminated,
        [row for row in near_deduped if row[0] not in find_contaminated_doc_ids(small)],
    )
    assert (
        len(quality_filtered)
        > len(exact_deduped)
        > len(near_deduped)
        > len(decontaminated)
    )
    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, sample_dir)
    assert_same_rows(
        pieces_df.where("piece = 0").select("doc_id").collect(), decontaminated
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    for table_name in ("documents", "labels", "benchmark"):
        sample_df = spark.read.parquet(
            f"{get_sample_dir('sf0.001')}/{table_name}.parquet"
        )
        sample_df.limit(0).write.parquet(str(tmp_path / f"{table_name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
