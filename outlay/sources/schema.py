"""Schema definitions, validation and type casting for the purchase-order ledger."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from outlay.functions.dates import parse_iso_date
from outlay.functions.formulas import named_exprs

# Ledger columns in file order, mapped to their parsed types.
LEDGER_COLUMNS = {
    "po_id": "string",
    "po_line_id": "string",
    "supplier_id": "string",
    "supplier_name": "string",
    "supplier_country": "string",
    "item": "string",
    "category": "string",
    "business_unit": "string",
    "order_date": "date",
    "promised_date": "date",
    "delivery_date": "date",
    "quantity": "double",
    "unit_price": "double",
    "line_spend": "double",
    "payment_terms": "string",
    "contract_status": "string",
    "quality_outcome": "string",
}

# Allowed contract and quality labels, and the quality outcomes that count as a defect.
ON_CONTRACT = "On-Contract"
OFF_CONTRACT = "Off-Contract"
CONTRACT_LABELS = (ON_CONTRACT, OFF_CONTRACT)
QUALITY_LABELS = ("OK", "MINOR_DEFECT", "MAJOR_DEFECT", "REJECTED")
DEFECT_LABELS = ("MAJOR_DEFECT", "REJECTED")

IS_ON_CONTRACT = f"contract_status = '{ON_CONTRACT}'"
IS_OFF_CONTRACT = f"contract_status = '{OFF_CONTRACT}'"

# Feeds store dates as raw, unparsed strings.
_RAW_LEDGER_DDL = ", ".join(
    f"{name} {'string' if dtype == 'date' else dtype}"
    for name, dtype in LEDGER_COLUMNS.items()
)
LEDGER_FEED_SCHEMA = f"row_no bigint, {_RAW_LEDGER_DDL}, loaded_at timestamp_ntz"
CHANGE_FEED_SCHEMA = (
    f"change_no bigint, {_RAW_LEDGER_DDL}, cancelled boolean, changed_at timestamp_ntz"
)

_COMPATIBLE_TYPES = {
    "string": (StringType,),
    "date": (StringType, DateType, TimestampType, TimestampNTZType),
    "double": (NumericType,),
    "bigint": (IntegralType,),
    "boolean": (BooleanType,),
}


class SchemaError(ValueError):
    """Raised when a required column is missing or has an incompatible type."""


def validate_schema(df: DataFrame, expected_types: Mapping[str, str]) -> None:
    """Raise a `SchemaError` listing any missing or mistyped columns."""
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = [
        (
            f"{name} is {actual_types[name].simpleString()}, expected {dtype}"
            if name in actual_types
            else f"{name} is missing"
        )
        for name, dtype in expected_types.items()
        if not isinstance(actual_types.get(name), _COMPATIBLE_TYPES[dtype])
    ]
    if errors:
        raise SchemaError("; ".join(errors))


def cast_ledger(
    raw_df: DataFrame, sequence_col: str = "row_no", *extra_cols: Column | str
) -> DataFrame:
    """Validate `raw_df` and select `sequence_col`, the typed ledger columns and `extra_cols`.

    NaN values and date strings that are not valid yyyy-MM-dd dates become null.
    """
    validate_schema(raw_df, {sequence_col: "bigint", **LEDGER_COLUMNS})
    source_types = dict(raw_df.dtypes)

    def build_cast_expr(name: str, dtype: str) -> str:
        if dtype == "double":
            return f"nanvl(double({name}), NULL)"
        if dtype == "date":
            return (
                parse_iso_date(name)
                if source_types[name] == "string"
                else f"date({name})"
            )
        return name

    cast_exprs = {
        name: build_cast_expr(name, dtype) for name, dtype in LEDGER_COLUMNS.items()
    }
    return raw_df.select(
        *named_exprs(**{sequence_col: f"bigint({sequence_col})"}, **cast_exprs),
        *extra_cols,
    )


def to_raw_schema(df: DataFrame, **metadata_types: str) -> DataFrame:
    """Validate `df` and select the metadata and ledger columns, with dates as strings.

    Values are not parsed or validated. This allows a typed ledger to be merged with a feed.
    """
    validate_schema(df, {**metadata_types, **LEDGER_COLUMNS})
    source_types = dict(df.dtypes)

    def build_cast_expr(name: str, dtype: str) -> str:
        if dtype == "date":
            return name if source_types[name] == "string" else f"string(date({name}))"
        return f"{dtype}({name})"

    dtypes = {**metadata_types, **LEDGER_COLUMNS}
    return df.select(
        *named_exprs(
            **{name: build_cast_expr(name, dtype) for name, dtype in dtypes.items()}
        )
    )
