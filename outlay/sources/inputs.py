"""The input folder: one Parquet file or folder per table, named `<table>.parquet`."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from outlay.distributed.filesystem import SharedPath

# Explicit schemas for these small tables avoid a schema inference job on every read.
SETTINGS_TABLES = {
    "region_tiers": "supplier_country string, region_tier string",
    "payment_term_days": "payment_terms string, term_days bigint",
    "scenario_grid": (
        "scenario string, capture_rate double, premium_threshold double, levers array<string>"
    ),
    "weight_sets": (
        "weight_set string, w_cost double, w_delivery double, w_quality double, "
        "w_compliance double, w_leadtime double"
    ),
}


@dataclass(frozen=True)
class InputFolder:
    """Reader for the input tables under `root`."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        reader = self.spark.read
        if name in SETTINGS_TABLES:
            reader = reader.schema(SETTINGS_TABLES[name])
        return reader.parquet(self.path(name))

    def optional_table(self, name: str) -> DataFrame | None:
        return (
            self.table(name)
            if SharedPath(self.spark, self.path(name)).exists()
            else None
        )
