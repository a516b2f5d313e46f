"""Ledger extracts: CSV files with the 17 ledger columns and one record per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from outlay.distributed.lookup import Lookup
from outlay.distributed.ranking import with_rank
from outlay.distributed.staging import stage
from outlay.functions.dates import parse_iso_date
from outlay.functions.formulas import named_exprs
from outlay.sources.schema import LEDGER_COLUMNS
from outlay.sources.store import Store

RAW_LEDGER = "raw_ledger"
HEADER = ",".join(LEDGER_COLUMNS)

# A field is either quoted, with inner quotes doubled, or does not start with a quote. The
# quantifiers are possessive so that matching takes linear time on fields of any length.
_QUOTED_TEXT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_FIELD_PATTERN = rf'"{_QUOTED_TEXT_PATTERN}"[^,]*+|(?!")[^,]*+'
_DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"


def read_extract_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of all files under `path` as `record_no, file_name, raw_line`.

    Records are numbered across files in path order, which determines the first occurrence of an
    order line for deduplication. Only the per-block line counts are ranked; the text is staged as
    read and is not shuffled as long as those counts are small enough to broadcast.
    """
    lines = spark.read.text(path).select(
        *named_exprs(
            file_path="_metadata.file_path",
            block="_metadata.file_block_start",
            position="monotonically_increasing_id()",
            file_name="_metadata.file_name",
            raw_line="value",
        )
    )
    lines = stage(lines)
    block_keys = ["file_path", "block"]
    sizes = lines.groupBy(*block_keys).agg(
        *named_exprs(size="count(*)", last="max(position)")
    )
    end_offsets = with_rank(sizes, block_keys, amount="size").select(
        *block_keys, "size", "last", "running_total"
    )
    with_offsets = Lookup.build(end_offsets, block_keys, "size").attach(
        lines, spread_by="position"
    )
    record_no = "running_total - (last - position)"
    return with_offsets.select(
        *named_exprs(record_no=record_no), "file_name", "raw_line"
    )


def parse_extract_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into typed ledger columns; malformed records get nulls and a `reject_reason`.

    Empty lines and headers are skipped wherever they appear. Spark's CSV reader is not used
    because it repairs unclosed quotes and accepts numbers such as `1e3`, which must be rejected.
    """
    field_exprs = {
        name: f"nullif(get(fields, {i}), '')" for i, name in enumerate(LEDGER_COLUMNS)
    }
    has_invalid_number = " OR ".join(
        f"{field_exprs[name]} NOT RLIKE r'{_DECIMAL_PATTERN}'"
        for name, data_type in LEDGER_COLUMNS.items()
        if data_type == "double"
    )
    reject_reason = f"""CASE
        WHEN fields IS NULL OR size(fields) != {len(LEDGER_COLUMNS)} THEN 'fields'
        WHEN {has_invalid_number} THEN 'number'
    END"""
    cast_exprs = {
        name: f"IF(reject_reason IS NULL, {_cast_field(field_exprs[name], data_type)}, NULL)"
        for name, data_type in LEDGER_COLUMNS.items()
    }
    return (
        lines.filter(f"raw_line NOT IN ('', '{HEADER}')")
        .select(
            "*",
            *named_exprs(fields=_split_fields("raw_line"), reject_reason=reject_reason),
        )
        .select(
            "record_no",
            "file_name",
            "raw_line",
            "reject_reason",
            *named_exprs(**cast_exprs),
        )
    )


def _cast_field(expr: str, data_type: str) -> str:
    return (
        parse_iso_date(expr)
        if data_type == "date"
        else f"try_cast({expr} AS {data_type})"
    )


def _split_fields(line: str) -> str:
    """Build SQL to split `line` into an array of unquoted fields; null if a quote is unclosed."""
    quoted_text, suffix = (
        rf"""regexp_extract(token, r'(?s)^"({_QUOTED_TEXT_PATTERN})"(.*)', {group})"""
        for group in (1, 2)
    )
    return rf"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',')
        WHEN {line} || ',' RLIKE r'^(?:(?:{_FIELD_PATTERN}),)++\z' THEN transform(
            regexp_extract_all({line} || ',', r'({_FIELD_PATTERN}),'),
            token -> IF(startswith(token, '"'), replace({quoted_text}, '""', '"') || {suffix}, token)
        )
    END"""


def load_extracts(lines: DataFrame, store: Store) -> DataFrame:
    """Write valid records to `raw_ledger` and malformed ones to `rejected_lines`; return both."""
    records = stage(
        parse_extract_lines(lines)
        .select(
            "*", *named_exprs(rejected_text="IF(reject_reason IS NULL, NULL, raw_line)")
        )
        .drop("raw_line")
    )
    store.write_all(
        raw_ledger=lambda: records.filter("reject_reason IS NULL").select(
            *named_exprs(row_no="record_no"), *LEDGER_COLUMNS, "file_name"
        ),
        rejected_lines=lambda: records.filter("reject_reason IS NOT NULL").select(
            "record_no",
            "file_name",
            *named_exprs(raw_line="rejected_text"),
            "reject_reason",
        ),
    )
    return records.drop("rejected_text")
