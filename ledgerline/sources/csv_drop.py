"""Daily CSV drops: choosing a snapshot, reading it and exporting one.

A drop holds dimensions at its root as ``<table>.csv`` and facts under
``daily/YYYYMMDD/<table>.csv``; each may be a single file or a folder of
parts. Each fact file holds all history, not a delta. Columns are bound by
the declared schema in order, a bad value fails the read, and quoted fields
use doubled quotes.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.records import file_system
from ledgerline.sources.schemas import DIMENSIONS, drop_schema

_DATE = re.compile(r"^\d{8}$")
PART_ROWS = 1_000_000
# Header row, doubled quotes inside quoted fields, and blanks kept as data
# (Spark's writer trims them unless told otherwise).
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def select_daily_snapshot(spark: SparkSession, root: str, run_date: str | None = None) -> str:
    """Folder of the daily snapshot to load.

    With ``run_date`` (8 digits) that folder must exist; without it, the
    all-digit folder name that sorts last is taken. Fails on a missing root
    or when there is no candidate.
    """
    daily = f"{root.rstrip('/')}/daily"
    fs, path = file_system(spark, daily)
    if not fs.exists(path):
        raise FileNotFoundError(f"no daily folder under {root}")
    if run_date is not None:
        if not _DATE.match(run_date):
            raise ValueError(f"run date must be 8 digits YYYYMMDD, got {run_date!r}")
        chosen = f"{daily}/{run_date}"
        if not fs.exists(file_system(spark, chosen)[1]):
            raise FileNotFoundError(f"no snapshot folder {chosen}")
        return chosen
    names = sorted(s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory())
    candidates = [n for n in names if _DATE.match(n)]
    if not candidates:
        raise FileNotFoundError(f"no dated snapshot folder under {daily}")
    return f"{daily}/{candidates[-1]}"


def read_csv_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """One CSV table bound by position to its declared drop schema; bad values fail and text may hold line breaks."""
    return spark.read.options(**CSV_OPTIONS, mode="FAILFAST", multiLine=True).schema(drop_schema(table)).csv(path)


class CsvDrop:
    """Tables of one daily CSV drop, read by name with their declared schemas."""

    def __init__(self, spark: SparkSession, root: str, run_date: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.snapshot = select_daily_snapshot(spark, root, run_date)
        self._tables: dict[str, DataFrame] = {}

    def path(self, table: str) -> str:
        base = self.root if table in DIMENSIONS else self.snapshot
        return f"{base}/{table}.csv"

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._tables:
            self._tables[table] = read_csv_table(self.spark, self.path(table), table)
        return self._tables[table]


def export_csv_snapshot(df: DataFrame, root: str, table: str, run_date: str) -> str:
    """Write one table of a CSV drop; returns its path relative to ``root``.

    Dimensions go to the root, facts under ``daily/<run_date>``. The output
    is a folder of parts with a header each, readable by ``read_csv_table``.
    Text may hold line breaks, so a reader can't split a file; parts of at
    most ``PART_ROWS`` rows keep large tables readable in parallel.
    """
    if not _DATE.match(run_date):
        raise ValueError(f"run date must be 8 digits YYYYMMDD, got {run_date!r}")
    rel = f"{table}.csv" if table in DIMENSIONS else f"daily/{run_date}/{table}.csv"
    cols = [F.col(f.name) for f in drop_schema(table).fields]
    df.select(*cols).write.mode("overwrite").options(**CSV_OPTIONS, maxRecordsPerFile=PART_ROWS).csv(f"{root.rstrip('/')}/{rel}")
    return rel
