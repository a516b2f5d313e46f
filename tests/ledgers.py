"""Synthetic ledger test data and helpers for writing it to an input folder."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from outlay.sources.inputs import SETTINGS_TABLES
from outlay.sources.schema import CHANGE_FEED_SCHEMA, LEDGER_FEED_SCHEMA

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}
_SCHEMAS = {
    "po_lines": LEDGER_FEED_SCHEMA,
    "po_line_changes": CHANGE_FEED_SCHEMA,
    "ledger_csv": "record_no bigint, file_name string, raw_line string",
    "supplier_master": "supplier_id string, archetype string, reviewed_on date",
    **SETTINGS_TABLES,
}
_SETTINGS_ROWS = {
    "region_tiers": [
        ("China", "LowCost"),
        ("Côte d'Ivoire", "LowCost"),
        ("Germany", "HighCost"),
    ],
    "payment_term_days": [
        ("NET30", 30),
        ("NET60", 60),
        ("2_10_NET30", 30),
        ("CASH", 0),
    ],
    "scenario_grid": [
        (
            "all",
            0.6,
            0.0,
            ["price", "compliance", "consolidation", "demand", "payment_terms"],
        ),
        ("strict", 0.3, 0.2, ["price"]),
        ("buyer's pick", 0.5, 0.05, ["demand", None, "price", "demand", "freight"]),
        ("nothing", 0.5, 0.05, []),
    ],
    "weight_sets": [
        ("even", 0.2, 0.2, 0.2, 0.2, 0.2),
        ("cost only", 1.0, 0.0, 0.0, 0.0, 0.0),
        ("too much", 0.5, 0.5, 0.5, 0.0, 0.0),
        ("incomplete", 0.5, 0.5, None, 0.0, 0.0),
    ],
}

VALID_LINE = {
    "po_id": "PO-1",
    "supplier_id": "S1",
    "supplier_name": "First Supplier",
    "supplier_country": "Germany",
    "item": "bolt",
    "category": "fasteners",
    "business_unit": "plant",
    "order_date": "2024-03-01",
    "promised_date": "2024-03-11",
    "delivery_date": "2024-03-10",
    "quantity": 10.0,
    "unit_price": 100.0,
    "line_spend": 1000.0,
    "payment_terms": "NET30",
    "contract_status": "On-Contract",
    "quality_outcome": "OK",
}


def ledger(*row_overrides: Mapping) -> list[dict]:
    """Build raw ledger rows numbered from 1. Rows are valid and unique unless overridden."""
    loaded_at = datetime(2024, 3, 12, 8)
    return [
        {
            **VALID_LINE,
            "row_no": row_no,
            "po_line_id": f"L{row_no}",
            "loaded_at": loaded_at,
            **overrides,
        }
        for row_no, overrides in enumerate(row_overrides, start=1)
    ]


def make_change(change_no: int, po_line_id: str, **deviation) -> dict:
    """Build a change feed row, using `deviation` to override the default values."""
    metadata = {
        "change_no": change_no,
        "cancelled": False,
        "changed_at": datetime(2026, 1, 5),
    }
    return {**VALID_LINE, **metadata, "po_line_id": po_line_id, **deviation}


def make_arrow_table(table_name: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    columns = dict(column.split() for column in _SCHEMAS[table_name].split(", "))
    records = [
        row if isinstance(row, Mapping) else dict(zip(columns, row)) for row in rows
    ]
    schema = pa.schema(
        (column, _ARROW_TYPES[dtype]) for column, dtype in columns.items()
    )
    return pa.Table.from_pylist(records, schema)


def make_dataframe(
    spark: SparkSession, rows: Iterable[Mapping | tuple], table_name: str = "po_lines"
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_input_folder(folder: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Write `tables` to `folder` as Parquet. Omitted tables are empty or use the default settings."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name in _SCHEMAS:
        rows = tables.get(table_name, _SETTINGS_ROWS.get(table_name, []))
        pq.write_table(
            make_arrow_table(table_name, rows), folder / f"{table_name}.parquet"
        )
    return str(folder)


def generate_dirty_tables(
    seed: int = 1, num_lines: int = 2400
) -> dict[str, list[dict]]:
    """Generate a dirty, skewed ledger and change feed in which hot keys hold a third of the rows."""
    rng = random.Random(seed)
    rows = [_generate_dirty_line(rng, i) for i in range(num_lines)]
    rows += [
        {**rows[0], "quantity": float(rng.randint(1, 3))} for _ in range(num_lines // 2)
    ]
    rows += [dict(rng.choice(rows[:num_lines])) for _ in range(num_lines // 50)]
    # Add suppliers with tied spend and IDs that sort differently in UTF-16, plus one with near-zero spend.
    for i, supplier_id in enumerate(["\U0001f600", "Ａ", "a", "B"]):
        overrides = {"po_line_id": f"T{i}", "supplier_id": supplier_id}
        rows.append(
            {**rows[1], **VALID_LINE, **overrides, "item": "tie", "category": "ties"}
        )
    rows.append(rows[-1] | {"po_line_id": "Z", "supplier_id": "Z", "category": "z"})
    rows[-1]["quantity"] = 1e-6
    for row, i in zip(rows, rng.sample(range(3 * len(rows)), len(rows))):
        row["row_no"] = i

    changes = [
        {
            **_generate_dirty_line(
                rng, rng.choice([0, rng.randrange(num_lines), num_lines + i // 2])
            ),
            "change_no": i,
            "cancelled": rng.random() < 0.15,
            "changed_at": datetime(2026, 1, 1) + timedelta(hours=rng.randrange(2000)),
        }
        for i in range(num_lines // 8)
    ]
    changes += rng.sample(changes, len(changes) // 10)
    rng.shuffle(changes)
    return {"po_lines": rows, "po_line_changes": changes}


_DIRTY_VALUES = {
    "supplier_id": [None],
    "supplier_name": [None, 'SHARED, "NAME" Ltd', "Ünal " * 80],
    "supplier_country": [None, "Atlantis"],
    "item": [None, "item 0 ", "x" * 4000, ""],
    "category": [None, "miscoded"],
    "business_unit": [None],
    "order_date": [
        None,
        "",
        "TBD",
        "2023-02-29",
        "2024-5-01",
        "2024-05-01 ",
        "2024-05-01\n",
    ],
    "promised_date": [None, "01/05/2024", "2020-01-01"],
    "delivery_date": [None, "0000-01-01", "2021-06-30"],
    "quantity": [None, 0.0, -3.0, float("nan"), 2.37],
    "unit_price": [None, 0.0, -5.0, float("nan"), 0.013, 98765.43],
    "line_spend": [None, float("nan")],
    "payment_terms": [None, "net30"],
    "contract_status": [None, "on-contract"],
    "quality_outcome": [None, "rejected"],
}


def _generate_dirty_line(rng: random.Random, line_no: int) -> dict:
    supplier = rng.choice([0, rng.randrange(12), rng.randrange(60)])
    item = rng.choice([0, rng.randrange(8), rng.randrange(150)])
    order_date = date(2023, 1, 1) + timedelta(days=rng.randrange(1000))
    promised_date = order_date + timedelta(days=rng.randint(5, 30))
    is_late = rng.random() < 0.05 + supplier % 5 * 0.15
    delivery_date = promised_date + timedelta(
        days=rng.randint(1, 40) if is_late else -rng.randint(0, 4)
    )
    price = (
        (37.13 + 41.7 * item) * (0.9 + supplier % 7 * 0.06) * rng.uniform(0.93, 1.07)
    )
    row = {
        "po_id": f"PO-{line_no // 3}",
        "po_line_id": f"L{line_no}",
        "supplier_id": f"S{supplier}",
        "supplier_name": f"Supplier {supplier % 50}",
        "supplier_country": ["China", "Germany", "Côte d'Ivoire"][supplier % 3],
        "item": f"item {item}",
        "category": f"category {item % 6}",
        "business_unit": f"unit {rng.randrange(2 if item == 1 else 5)}",
        "order_date": str(order_date),
        "promised_date": str(promised_date),
        "delivery_date": str(delivery_date),
        "quantity": float(rng.randint(1, 90)),
        "unit_price": 120.5 if item == 2 and rng.random() < 0.7 else round(price, 2),
        "line_spend": 1.0,
        "payment_terms": rng.choice(["NET30", "NET60", "2_10_NET30", "CASH"]),
        "contract_status": "On-Contract" if rng.random() < 0.6 else "Off-Contract",
        "quality_outcome": "REJECTED" if rng.random() < supplier % 4 * 0.05 else "OK",
        "loaded_at": datetime(2025, 11, 1) + timedelta(hours=rng.randrange(500)),
    }
    return row | {
        column: rng.choice(values)
        for column, values in _DIRTY_VALUES.items()
        if rng.random() < 0.025
    }
