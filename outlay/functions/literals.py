"""Inline config rows as literals in the query plan, avoiding joins and Python workers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from outlay.functions.formulas import quoted


def literal(value: Any) -> str:
    """Render a Python scalar or sequence of scalars as a Spark SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return quoted(value)
    if isinstance(value, float):
        return f"double('{value}')"
    if isinstance(value, Sequence):
        return f"array({', '.join(map(literal, value))})"
    return str(value)


def struct_array_literal(
    rows: Iterable[Sequence[Any]], schema: Mapping[str, str]
) -> str:
    """Render `rows` as an array of structs. `schema` maps field names to data types."""
    structs = ", ".join(f"struct({', '.join(map(literal, row))})" for row in rows)
    fields_ddl = ", ".join(
        f"`{name}`: {data_type}" for name, data_type in schema.items()
    )
    return f"CAST(array({structs}) AS array<struct<{fields_ddl}>>)"


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: Mapping[str, str]
) -> DataFrame:
    """Create a DataFrame from `rows` using SQL literals."""
    return spark.range(0, 1, 1, 1).selectExpr(
        f"inline({struct_array_literal(rows, schema)})"
    )
