"""Shared helpers for corpus operators: row keys, text mapping and filtering by verdict.

A corpus is a DataFrame with an integer `doc_id` and a `text` column. Operators read only these
two, so other columns may have any name. IDs may be null or duplicated, so results are joined back
to the input on `row_key` instead of `doc_id`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from outlay.distributed.lookup import Lookup
from outlay.distributed.ranking import get_first_per_key
from outlay.functions.formulas import named_exprs

# Rows with the same ID and text share a key. Keys sort by ID, nulls last.
ROW_KEY = (
    "named_struct('no_id', doc_id IS NULL, 'id', coalesce(bigint(doc_id), 0), "
    "'text_hash', xxhash64(coalesce(text, '')))"
)
# Salt for duplicate rows, which differ only in the partition they are read from.
PARTITION_ID_EXPR = "spark_partition_id()"
# Maximum number of texts a task materializes as Python objects at once.
TEXT_BATCH_SIZE = 512

TextMapper = Callable[[bytes], Iterable[tuple]]


def with_row_key(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, `row_key` and `text`, replacing null text with an empty string."""
    return docs.select(
        *named_exprs(
            doc_id="bigint(doc_id)", row_key=ROW_KEY, text="coalesce(string(text), '')"
        )
    )


def flat_map_texts(
    df: DataFrame, mapper_factory: Callable[[], TextMapper], schema_ddl: str
) -> DataFrame:
    """Emit one row per mapper output tuple, replacing `text` with the columns in `schema_ddl`.

    Each task calls `mapper_factory` once to create the function that maps UTF-8 bytes to tuples.
    """
    passthrough_schema = df.drop("text").schema
    mapped_schema = StructType.fromDDL(schema_ddl)
    arrow_fields = pa.struct(to_arrow_schema(mapped_schema))

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mapper = mapper_factory()
        for batch in slice_batches(batches, TEXT_BATCH_SIZE):
            source_indices, mapped_rows = [], []
            for row_idx, text in enumerate(batch["text"].to_pylist()):
                mapped_rows.extend(mapper(text))
                source_indices.extend(
                    [row_idx] * (len(mapped_rows) - len(source_indices))
                )
            if mapped_rows:
                result = batch.drop_columns("text").take(source_indices)
                for field, values in zip(arrow_fields, zip(*mapped_rows)):
                    result = result.append_column(field, pa.array(values, field.type))
                yield result

    binary_df = df.withColumn("text", F.col("text").cast("binary"))
    return binary_df.mapInArrow(
        map_partition, StructType([*passthrough_schema, *mapped_schema])
    )


def map_texts(
    df: DataFrame, mapper: Callable[[bytes], tuple], schema_ddl: str
) -> DataFrame:
    """Replace `text` with the columns in `schema_ddl` by applying `mapper` to its UTF-8 bytes."""
    return flat_map_texts(df, lambda: lambda text: [mapper(text)], schema_ddl)


def slice_batches(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, batch_size):
            yield batch.slice(start, batch_size)


def filter_by_verdict(
    docs: DataFrame, verdicts: DataFrame, predicate: str = "kept"
) -> DataFrame:
    """Keep the `docs` whose row in `verdicts` satisfies `predicate`, preserving all columns.

    Only rejected keys are joined, so texts are not shuffled as long as those keys fit in a
    broadcast. If only some rows with the same ID and text pass, exactly one is kept.
    """
    rejected_keys = Lookup.build(
        verdicts.groupBy("row_key")
        .agg(*named_exprs(copies="count(*)", staying=f"count_if({predicate})"))
        .where("staying < copies"),
        ["row_key"],
        "copies",
        thinned="count_if(staying > 0)",
    )
    keyed_df = docs.select(*named_exprs(whole="struct(*)", row_key=ROW_KEY))
    joined_df = rejected_keys.attach(
        keyed_df, "left", columns=["staying"], spread_by=PARTITION_ID_EXPR
    )
    retained_df = joined_df.where("staying IS NULL")
    if rejected_keys.measured["thinned"]:
        deduped_df = get_first_per_key(
            joined_df.where("staying > 0"), ["row_key"], [F.to_json("whole")]
        )
        retained_df = retained_df.unionByName(deduped_df)
    return retained_df.select("whole.*")
