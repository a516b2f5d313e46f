"""Test models against exact solutions, brute-force references and held-out data."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from outlay.functions.literals import create_literal_df
from outlay.models import archetypes, lateness, price_effects, segments
from outlay.operators.scorecard import SCORE_COLUMNS
from outlay.queries import models
from outlay.queries.common import analyse
from outlay.queries.definitions import build_sql_definition
from outlay.sources.inputs import InputFolder
from tests.ledgers import ledger, write_input_folder
from tests.support import assert_same_rows, load_duckdb, get_sample_dir


@pytest.fixture(scope="module")
def large(spark):
    return analyse(spark, get_sample_dir("sf0.1"))


@pytest.mark.parametrize("source", ["sample", "awkward"])
def test_price_effects_match_least_squares_solution(spark, awkward_dir, source):
    data_dir = awkward_dir if source == "awkward" else get_sample_dir("sf0.01")
    observed = (
        load_duckdb(data_dir).sql(build_sql_definition("supplier_item_premium")).df()
    )
    suppliers = pd.get_dummies(observed.supplier_id, dtype=float)
    groups = pd.get_dummies(observed.region_tier + observed["item"], dtype=float)
    count = suppliers.shape[1]
    design = np.vstack(
        [np.hstack([suppliers, groups]), np.eye(count, count + groups.shape[1])]
    )
    target = np.concatenate([np.log(observed.supplier_price), np.zeros(count)])
    exact = dict(zip(suppliers.columns, np.exp(np.linalg.lstsq(design, target)[0])))

    result = models.supplier_price_effects(spark, data_dir).collect()
    assert {row.supplier_id: row.price_factor for row in result} == pytest.approx(
        exact, rel=1e-3
    )
    assert {row.supplier_id: row.observations for row in result} == Counter(
        observed.supplier_id
    )


@pytest.mark.usefixtures("any_size")
def test_price_effects_are_independent_of_group_price_level(spark):
    offers = [
        ("a", "bolt", 1.0),
        ("b", "bolt", 4.0),
        ("a", "pump", 1e3),
        ("b", "pump", 4e3),
    ]
    schema = {"supplier_id": "string", "item": "string", "supplier_price": "double"}
    premiums_df = create_literal_df(spark, offers, schema).withColumn(
        "region_tier", F.lit("LowCost")
    )
    effects_df = price_effects.estimate_supplier_price_effects(premiums_df).select(
        "supplier_id", "price_factor"
    )
    exact = {"a": 2 ** (-2 / 3), "b": 2 ** (2 / 3)}
    assert dict(effects_df.collect()) == pytest.approx(exact, rel=1e-3)


@pytest.mark.parametrize("source", ["sample", "awkward"])
def test_sourcing_clusters_match_connected_components(spark, awkward_dir, source):
    data_dir = awkward_dir if source == "awkward" else get_sample_dir("sf0.01")
    edges = load_duckdb(data_dir).sql(f"""
        SELECT category, supplier_id, item, sum(line_spend) FROM ({build_sql_definition("clean_ledger")})
        WHERE category IS NOT NULL AND item IS NOT NULL GROUP BY ALL
    """)
    by_category, expected = defaultdict(list), []
    for category, *edge in edges.fetchall():
        by_category[category].append(edge)
    for category, remaining in by_category.items():
        while remaining:
            cluster, size = remaining[:1], 0
            while len(cluster) > size:
                size, suppliers, items = (
                    len(cluster),
                    {e[0] for e in cluster},
                    {e[1] for e in cluster},
                )
                cluster = [
                    edge
                    for edge in remaining
                    if edge[0] in suppliers or edge[1] in items
                ]
            stats = (
                min(suppliers),
                len(suppliers),
                len(items),
                sum(edge[2] for edge in cluster),
            )
            expected += [(category, supplier, *stats) for supplier in suppliers]
            remaining = [edge for edge in remaining if edge[0] not in suppliers]
    assert_same_rows(models.sourcing_clusters(spark, data_dir).collect(), expected)


def test_predicts_archetypes_for_held_out_suppliers(spark, store, large):
    master_df = InputFolder(spark, get_sample_dir("sf0.1")).table("supplier_master")
    examples_df = archetypes.build_supplier_examples(
        master_df, large.profiles, large.price_positions
    )
    predicted = archetypes.train_and_predict(examples_df, store).collect()

    correct = [
        row.archetype == row.predicted_archetype
        for row in predicted
        if row.split == "test"
    ]
    assert np.mean(correct) >= 0.7
    assert store.read_document("archetype_report")["test_accuracy"] == pytest.approx(
        np.mean(correct)
    )
    assert all(0 <= row.confidence <= 1 for row in predicted)
    assert_same_rows(
        archetypes.ArchetypeModel.load(store).predict(examples_df).collect(), predicted
    )

    relabelled_df = examples_df.withColumn(
        "archetype", F.expr("IF(split = 'test', 'new', archetype)")
    )
    retrained_predictions = archetypes.train_and_predict(relabelled_df, store).collect()
    assert {(r.supplier_id, r.predicted_archetype) for r in retrained_predictions} == {
        (r.supplier_id, r.predicted_archetype) for r in predicted
    }


@pytest.mark.parametrize(
    ("reviewed_on", "expected"),
    [(date(2026, 2, 28), ("anchor", 1.0)), (None, (None, None))],
)
def test_archetypes_with_one_or_no_training_supplier(
    spark, tmp_path, reviewed_on, expected
):
    data_dir = write_input_folder(
        tmp_path,
        po_lines=ledger(
            {}, {"supplier_id": "S2", "delivery_date": None}, {"supplier_id": "S3"}
        ),
        supplier_master=[
            ("S1", "anchor", reviewed_on),
            ("S2", None, None),
            ("S9", "costly", None),
        ],
    )
    result_df = models.supplier_archetype_model(spark, data_dir)
    assert (
        result_df.select("predicted_archetype", "confidence").collect()
        == [expected] * 2
    )


def test_predicts_lateness_for_later_orders(store, large):
    scores_df = lateness.train_and_score(large.lines, store)
    labelled_pdf = scores_df.where("is_late IS NOT NULL").toPandas()
    is_late = labelled_pdf.is_late.astype(bool)
    ranks = labelled_pdf.late_probability.rank()
    auc = (ranks[is_late].mean() - (is_late.sum() + 1) / 2) / (~is_late).sum()
    assert auc >= 0.65
    assert abs(labelled_pdf.late_probability.mean() - is_late.mean()) <= 0.03
    report = store.read_document("lateness_report")
    assert report["area_under_roc"] == pytest.approx(auc, abs=0.005)

    input_cols = (
        "supplier_id",
        "order_date",
        "promised_lead_days",
        "quantity",
        "contract_status",
    )
    orders_df = large.lines.join(scores_df, "po_line_id", "left_semi")
    rescored_df = lateness.LatenessModel.load(store).score(
        orders_df.select("po_line_id", *input_cols)
    )
    output_cols = ("po_line_id", "late_probability")
    assert_same_rows(
        rescored_df.select(*output_cols).collect(),
        scores_df.select(*output_cols).collect(),
    )


def test_lateness_with_little_or_no_training_data(spark, tmp_path):
    order = {
        "order_date": "2025-02-01",
        "promised_date": "2025-02-09",
        "delivery_date": None,
    }
    unseen_supplier_order = {
        **order,
        "supplier_id": "unseen",
        "item": None,
        "category": None,
    }
    data_dir = write_input_folder(
        tmp_path / "none", po_lines=ledger(unseen_supplier_order)
    )
    assert models.late_delivery_model(spark, data_dir).collect() == [
        ("L1", "unseen", None, None)
    ]

    data_dir = write_input_folder(
        tmp_path / "little", po_lines=ledger({}, unseen_supplier_order)
    )
    assert (
        0 < models.late_delivery_model(spark, data_dir).first().late_probability < 0.5
    )


def assert_valid_segments(result, points, n_segments):
    by_segment = defaultdict(list)
    for row in sorted(result):
        by_segment[row.segment].append(row)
    assert list(by_segment) == list(range(1, n_segments + 1))
    centroids = np.array([rows[0].centre for rows in by_segment.values()])
    for rows, centroid in zip(by_segment.values(), centroids):
        mean = np.mean([points[row.supplier_id] for row in rows], axis=0)
        assert np.abs(mean - centroid).max() <= 1
    for row in result:
        distances = np.linalg.norm(centroids - points[row.supplier_id], axis=1)
        assert [distances[row.segment - 1], distances.min()] == pytest.approx(
            [row.distance] * 2
        )


def test_segments_meet_explained_variance_threshold(large):
    ranked = (
        large.scores.where("rank_confident")
        .select("supplier_id", *SCORE_COLUMNS)
        .collect()
    )
    points = {supplier: point for supplier, *point in ranked}
    result = segments.segment_suppliers(large.scores).collect()
    assert len(result) == len(points)
    assert_valid_segments(result, points, 5)
    total_sum_of_squares = np.var(list(points.values()), axis=0).sum() * len(points)
    assert sum(row.distance**2 for row in result) <= 0.55 * total_sum_of_squares


@pytest.mark.parametrize("distinct", [1, 3, 5])
def test_few_distinct_points_produce_one_segment_each(spark, distinct):
    points = {f"S{i:02d}": [10.1 * max(i - 40 + distinct, 0)] * 5 for i in range(40)}
    schema = {"supplier_id": "string", "spi": "double", "rank_confident": "boolean"}
    rows = [(supplier, 50.0, True, *point) for supplier, point in points.items()]
    scores_df = create_literal_df(
        spark, rows, schema | dict.fromkeys(SCORE_COLUMNS, "double")
    )
    assert_valid_segments(
        segments.segment_suppliers(scores_df).collect(), points, distinct
    )


@pytest.mark.parametrize(
    "query",
    [
        models.supplier_price_effects,
        models.sourcing_clusters,
        models.supplier_archetype_model,
        models.supplier_segments,
    ],
)
def test_models_return_no_rows_for_empty_ledger(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
