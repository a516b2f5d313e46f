"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Document = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row_key row_no node kept score digest shard rank length lines whole host tokens".split()


def table(spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str) -> DataFrame:
    """Build a three-partition DataFrame from `rows`, with extra columns to expose name collisions."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    extra_columns = {
        name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in schema.names
    }
    return spark.createDataFrame(arrow_table).repartition(3).withColumns(extra_columns)


def make_corpus(spark: SparkSession, documents: Iterable[Document]) -> DataFrame:
    return table(spark, documents, "doc_id bigint, text string")


def words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices("bcdfhjkoéuyz", k=rng.randint(4, 8)))
        for _ in range(num_words)
    ]


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(words(rng, num_words))


def make_edge_case_documents(first_id: int = 9000) -> list[Document]:
    """Return documents covering null, blank and very long text, duplicate rows, and duplicate or null IDs."""
    rng = random.Random(first_id)
    duplicate_text = generate_text(rng, 30)
    null_id_text = generate_text(rng, 30)
    texts = [
        None,
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "😀 \u00a0 Éa\x00b",
        generate_text(rng, 40_000),
    ]
    return [
        *enumerate(texts, first_id),
        *[(first_id + 20, duplicate_text)] * 3,
        (first_id + 21, generate_text(rng, 30)),
        (first_id + 21, generate_text(rng, 30)),
        (None, null_id_text),
        (first_id + 22, null_id_text),
        (None, generate_text(rng, 30)),
        (None, None),
        (-(2**63), generate_text(rng, 5)),
    ]


def by_id(doc_id: int | None) -> tuple[bool, int]:
    """Return a sort key that orders IDs ascending with nulls last."""
    return doc_id is None, doc_id or 0
