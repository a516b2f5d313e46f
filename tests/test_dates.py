"""Tests for formatting period labels from edge-case dates."""

from outlay.functions.dates import format_month


def test_month_labels_are_zero_padded_and_not_truncated(spark):
    expected_labels = {
        "0024-05-31": "0024-05",
        "2024-09-30": "2024-09",
        "2024-10-01": "2024-10",
        "10000-01-01": "10000-01",
        None: None,
    }
    dates_df = spark.createDataFrame([(day,) for day in expected_labels], "day string")
    assert (
        dict(dates_df.selectExpr("day", format_month("date(day)")).collect())
        == expected_labels
    )
