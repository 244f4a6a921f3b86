"""Reading a daily drop of the star schema stored as Parquet.

A drop root holds one ``<table>.parquet`` per table (a file or a folder of
parts). Tables are read with their declared schema, so no footer inference
is needed and a type mismatch fails at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.sources.schemas import drop_schema


def table_path(root: str, table: str) -> str:
    """Path of a table in a Parquet drop."""
    return f"{root.rstrip('/')}/{table}.parquet"


def read_drop_table(spark: SparkSession, root: str, table: str, omit_missing: bool = False) -> DataFrame:
    """One table of a Parquet drop, with its declared drop schema.

    Declared columns that the files lack are NULL, or left out with
    ``omit_missing``, so that a load can give them their defaults.
    """
    declared = spark.read.schema(drop_schema(table)).parquet(table_path(root, table))
    if not omit_missing:
        return declared
    present = set(spark.read.parquet(table_path(root, table)).columns)
    return declared.select(*[c for c in declared.columns if c in present])


class Drop:
    """Lazily opened tables of one Parquet drop root.

    Each table is opened once per instance; every later use shares the same
    logical scan, so Catalyst can reuse exchanges between branches.
    """

    def __init__(self, spark: SparkSession, root: str, omit_missing: bool = False):
        self.spark = spark
        self.root = root
        self.omit_missing = omit_missing
        self._tables: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._tables:
            self._tables[table] = read_drop_table(self.spark, self.root, table, self.omit_missing)
        return self._tables[table]
