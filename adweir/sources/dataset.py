"""Access to a dataset folder containing the five Parquet input tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from adweir import schema
from adweir.sources import parquet
from adweir.sources.bucket import open_landing
from adweir.sources.store import Store
from adweir.sources.tables import bootstrap_from_existing

SCHEMAS = {
    "ad_data": schema.IMPRESSION_SCHEMA,
    "new_impressions": schema.DELIVERY_SCHEMA,
    "raw_impressions": schema.RAW_SCHEMA,
    "landing_files": schema.LANDING_SCHEMA,
    "processed_files": schema.LEDGER_SCHEMA,
}


@dataclass(frozen=True)
class Dataset:
    """The tables in ``SCHEMAS``, each stored as a file or folder named ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the path to a table."""
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read a table with its declared schema."""
        return parquet.read(self.spark, [self.path(table)], SCHEMAS[table])

    def landing(self) -> DataFrame:
        """Read the landing table, partitioned for parallel file processing."""
        return open_landing(self.spark, self.path("landing_files"))

    def text_records(self) -> DataFrame:
        """Read the archived raw records, partitioned for parallel field validation."""
        return parquet.ensure_min_partitions(
            self.read("raw_impressions"), "source_file", "row_no"
        )

    def stream(self, table: str, whole_backlog: bool = False) -> DataFrame:
        """Read a table as a stream with its declared schema."""
        return parquet.stream(
            self.spark, self.path(table), SCHEMAS[table], whole_backlog
        )

    def scratch_store(self, with_ledger: bool = False) -> Store:
        """Bootstrap a scratch store from the dataset's impression table without copying data."""
        ledger_path = self.path("processed_files") if with_ledger else None
        return bootstrap_from_existing(
            Store.in_scratch(self.spark), self.path("ad_data"), ledger_path
        )
