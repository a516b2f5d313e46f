import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from outlay.functions.literals import create_literal_df
from outlay.sources import keyed
from outlay.sources.keyed import KeyedTable
from outlay.sources.store import MissingResultError, Store
from tests.support import LARGE_SCALE_CONFIG, configured


def pairs(spark, *rows):
    return create_literal_df(spark, rows, {"key": "string", "value": "int"})


def test_write_replaces_table_and_retains_previous_version(spark, store):
    previous_df = store.write("numbers", spark.range(3))
    store.write("numbers", spark.range(5))
    assert Store(spark, store.root).read("numbers").count() == 5
    assert previous_df.count() == 3
    assert len(store.superseded("numbers")) == 1


def test_failed_write_preserves_existing_table(spark, store):
    store.write("numbers", spark.range(3))
    with pytest.raises((PySparkException, Py4JJavaError)):
        store.write(
            "numbers",
            spark.range(9).selectExpr("IF(id < 8, id, raise_error('stop')) id"),
        )
    assert store.read("numbers").count() == 3
    assert (
        store.write("numbers", spark.range(4)).count()
        == store.read("numbers").count()
        == 4
    )


def test_documents_round_trip(store):
    store.write_document("note", {"first": 1})
    store.write_document("note", {"name": "Côte", "value": None})
    assert store.read_document("note") == {"name": "Côte", "value": None}
    assert store.names() == ["note"]


def test_missing_table_error_includes_table_name(store):
    with pytest.raises(MissingResultError, match="savings_register"):
        store.read("savings_register")


def test_glob_characters_in_paths_are_treated_literally(spark, tmp_path):
    root = str(tmp_path / "run [1] {a}")
    Store(spark, root).write("numbers", spark.range(2))
    assert Store(spark, root).read("numbers").count() == 2


def test_literals_preserve_special_characters(spark):
    text = 'it\'s a \\ ${spark.app.name} "quote"\n'
    assert pairs(spark, (text, None)).collect() == [(text, None)]


@pytest.mark.parametrize(("rewrite_share", "superseded"), [(0, 3), (100, 2)])
def test_keyed_table_upserts_and_compacts(
    spark, store, monkeypatch, rewrite_share, superseded
):
    monkeypatch.setattr(keyed, "REWRITE_SHARE", rewrite_share)
    monkeypatch.setattr(keyed, "MAX_DELTAS", 2)
    table = KeyedTable(store, "pairs", ["key"])
    table.replace(pairs(spark, ("a", 1), ("b", 1), (None, 1)))
    table.upsert(pairs(spark, ("a", 2), (None, 2), ("c", 2)))
    table.upsert(pairs(spark, ("a", 0), ("b", 0)), delete="value = 0")
    assert dict(table.read().collect()) == {"c": 2, None: 2}

    table.upsert(pairs(spark, ("b", 4)))
    assert dict(table.read().collect()) == {"b": 4, "c": 2, None: 2}
    assert len(store.superseded("pairs")) == superseded
    assert dict(table.read(as_of=1).collect()) == {"a": 2, "b": 1, "c": 2, None: 2}
    assert table.read(among=pairs(spark, (None, 0))).collect() == [(None, 2)]


def test_upsert_ignores_replayed_version(spark, store):
    table = KeyedTable(store, "pairs", ["key"])
    table.upsert(pairs(spark, ("a", 1)), version=0)
    table.upsert(pairs(spark, ("a", 2)), version=1)
    table.upsert(pairs(spark, ("a", 99)), version=1)
    assert table.read().collect() == [("a", 2)]
    with pytest.raises(MissingResultError, match="row-level changes"):
        store.read("pairs")


def test_empty_partitioned_table_preserves_schema(spark, store):
    store.write("pairs", pairs(spark), partition_by=["value"])
    assert Store(spark, store.root).read("pairs").dtypes == [
        ("key", "string"),
        ("value", "int"),
    ]


def test_upsert_lists_versions_only_after_failed_write(spark, store, monkeypatch):
    table = KeyedTable(store, "pairs", ["key"])
    table.upsert(pairs(spark, ("a", 1)))
    table.upsert(pairs(spark, ("b", 2)))
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.upsert(
            pairs(spark, ("x", 0)).selectExpr("key", "int(1 / value) AS value")
        )
    table.upsert(pairs(spark, ("c", 3)))

    monkeypatch.delattr(Store, "versions")
    reopened_table = KeyedTable(Store(spark, store.root), "pairs", ["key"])
    reopened_table.upsert(pairs(spark, ("a", 4)), version=3)
    assert dict(table.read().collect()) == {"a": 4, "b": 2, "c": 3}
    assert dict(table.read(as_of=2).collect()) == {"a": 1, "b": 2, "c": 3}


def test_key_lookup_on_clustered_table_skips_most_rows(spark, store):
    table = KeyedTable(store, "pairs", ["key"], clustered=True)
    source_df = spark.range(100_000).selectExpr(
        "md5(string(id)) AS key", "int(id) AS value"
    )
    lookup_df = pairs(spark, *source_df.filter("value % 10000 = 0").collect())
    small_page_config = {
        "parquet.page.row.count.limit": "500",
        "spark.sql.adaptive.enabled": "false",
    }
    with configured(spark, LARGE_SCALE_CONFIG | small_page_config):
        table.replace(source_df)
        result_df = table.read(among=lookup_df)
        assert sorted(result_df.collect()) == sorted(lookup_df.collect())
    scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 10 <= scan.metrics().apply("numOutputRows").value() <= 10_000


@pytest.mark.parametrize("years", [5, 20])
def test_partitioned_write_plans_no_sort_and_preserves_rows(spark, store, years):
    source_df = spark.range(0, 2000, 1, 1).selectExpr(
        "id", f"nullif(id % {years}, 0) AS year"
    )
    jvm_context = spark.sparkContext._jsc.sc()
    stored_df = store.write("dated", source_df, partition_by=["year"])
    jvm_context.listenerBus().waitUntilEmpty()
    write_execution = (
        spark._jsparkSession.sharedState().statusStore().executionsList().last()
    )
    assert (
        "InsertIntoHadoopFsRelationCommand" in write_execution.physicalPlanDescription()
    )
    assert ") Sort" not in write_execution.physicalPlanDescription()
    assert sorted(stored_df.collect()) == source_df.collect()
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
