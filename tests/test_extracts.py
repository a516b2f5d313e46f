"""Tests for CSV loading. The malformed lines here are synthetic test data."""

import csv
import random
import re
from datetime import date

from outlay.plans.phases import run_cleaning
from outlay.queries.quality import ledger_csv_load
from outlay.sources import extracts
from outlay.sources.schema import LEDGER_COLUMNS
from tests.ledgers import VALID_LINE, make_dataframe
from tests.support import assert_same_rows, configured, load_duckdb, get_sample_dir


def record(**fields):
    values = {**VALID_LINE, "po_line_id": "L1", **fields}
    return ",".join(str(values[name]) for name in LEDGER_COLUMNS)


def parse_day(text):
    try:
        parsed_date = date.fromisoformat(text)
    except ValueError:
        return None
    return parsed_date if parsed_date.isoformat() == text else None


def parse_with_python_csv(line):
    """Parse a line with Python's CSV reader and return the reject reason and field values.

    An unclosed quote is detected when it consumes the appended `end` sentinel.
    """
    *fields, sentinel = next(csv.reader([f"{line},end"]))
    null_values = [None] * len(LEDGER_COLUMNS)
    if sentinel != "end" or len(fields) != len(LEDGER_COLUMNS):
        return "fields", *null_values
    typed_fields = list(zip(LEDGER_COLUMNS.values(), fields))
    numeric_fields = [
        text for dtype, text in typed_fields if dtype == "double" and text
    ]
    if not all(
        re.fullmatch(r"-?\d+(\.\d+)?", text, re.ASCII) for text in numeric_fields
    ):
        return "number", *null_values
    converters = {"string": str, "double": float, "date": parse_day}
    return None, *(
        converters[dtype](text) if text else None for dtype, text in typed_fields
    )


def expected_records(lines):
    return [
        (record_no, file, *parse_with_python_csv(line))
        for record_no, file, line in lines
        if line not in ("", extracts.HEADER)
    ]


def test_sample_extracts_match_python_csv_reader(spark):
    data_dir = get_sample_dir("sf0.01")
    lines = load_duckdb(data_dir).sql("FROM ledger_csv").fetchall()
    assert_same_rows(
        ledger_csv_load(spark, data_dir).collect(), expected_records(lines)
    )


def test_edge_case_lines_match_python_csv_reader(spark):
    rng = random.Random(11)
    raw_lines = [
        "",
        " ",
        extracts.HEADER,
        "," * 16,
        "," * 17,
        record() + ',"',
        record()[:-3],
    ]
    quantities = ("1e3", "+1", "1.", ".5", " 1", '"2"', '"1,5"', "٣", "")
    raw_lines += [record(quantity=text) for text in quantities]
    raw_lines += [
        record(order_date=text) for text in ("2023-02-29", "2024-3-01", '"2024-02-29"')
    ]
    raw_lines += [
        record(item=text) for text in ('"' + 'a"",' * 5000 + '"', "back\\slash ", '""')
    ]
    for column in ("po_id", "item", "quality_outcome") * 150:
        raw_lines.append(
            record(**{column: "".join(rng.choices('a"", é', k=rng.randint(1, 6)))})
        )
    lines = [(record_no, "odd.csv", text) for record_no, text in enumerate(raw_lines)]

    parsed_df = extracts.parse_extract_lines(
        make_dataframe(spark, lines, "ledger_csv")
    ).drop("raw_line")
    assert_same_rows(parsed_df.collect(), expected_records(lines))


def test_extracts_load_into_ledger_in_file_order(spark, store, tmp_path):
    (tmp_path / "b.csv").write_text(
        f"{extracts.HEADER}\r\n{record(quantity=2)}\r\nbroken\r\n"
    )
    (tmp_path / "a.csv").write_text(
        f"{extracts.HEADER}\n\n{record(quantity=1)}\n", "utf-8-sig"
    )
    extracts.load_extracts(
        extracts.read_extract_lines(spark, f"{tmp_path}/*.csv"), store
    )

    assert store.read("rejected_lines").collect() == [(6, "b.csv", "broken", "fields")]
    clean_df = run_cleaning(store.read(extracts.RAW_LEDGER), store).lines
    result_df = clean_df.select("row_no", "quantity", "order_date")
    assert result_df.collect() == [(3, 1.0, date(2024, 3, 1))]


def test_line_order_is_preserved_across_file_splits(spark, tmp_path):
    raw_lines = [record(po_line_id=f"L{i}") for i in range(400)]
    (tmp_path / "large.csv").write_text("\n".join(raw_lines))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        lines_df = extracts.read_extract_lines(spark, str(tmp_path))
    assert dict(lines_df.select("record_no", "raw_line").collect()) == dict(
        enumerate(raw_lines, start=1)
    )
