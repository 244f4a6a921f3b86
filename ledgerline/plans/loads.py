"""Daily loads: the tables of a drop, validated and replaced together.

Each domain (sales, operations, finance) is read with declared schemas,
cleaned and deduplicated where the model requires it, and conformed to
declared types. A first pass over the key columns alone finds keys without a
parent. If there are none, every table is written as part of a new version,
which counts rows and violations of the declared rules on the way. The
version takes effect at once, for all of the domain's tables, and only if
none has a violation; otherwise, and when a load stops midway, the previous
tables stay.

Facts are written in a fixed order with their positions, from which readers
get reproducible surrogate ids. Ids depend only on the data, so a rerun after
a stop gives identical tables.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import cleaning
from ledgerline.operators.derive import conform_schema, conformed_columns, row_order
from ledgerline.operators.ordering import number_of_stored_row, rows_before_each_part, sorted_with_position
from ledgerline.operators.quality import flag_faults, name_faults, orphan_keys
from ledgerline.sources.csv_drop import CsvDrop
from ledgerline.sources.schemas import FACT_IDS, FACT_ORDER, FOREIGN_KEYS, PRIMARY_KEYS, TABLES, loaded_schema
from ledgerline.sources.warehouse import current_version, discard_old_versions, discard_version, new_version, point_to

PERIOD = "period"
LOADED = "table_name string, rows_read bigint, rows_out bigint, violations bigint, written boolean"


def period_of(table: str):
    """Month partition (``YYYYMM``) of a fact row, from the fact's date key."""
    return (F.col(FACT_ORDER[table][0]) / 100).cast("int")


DOMAINS = {
    "sales": ("dimcustomer", "dimproduct", "dimsalesrep", "factsales", "factsalestarget", "factorders"),
    "operations": ("dimregion", "dimwarehouse", "factinventory", "factproduction"),
    "finance": ("dimglaccount", "factfinancepl", "factfinancebs", "factfinancecf"),
}

_CLEAN = {
    "dimcustomer": lambda df: cleaning.dedup_customer(cleaning.clean_customer(df)),
    "dimproduct": lambda df: cleaning.dedup_product(cleaning.clean_product(df)),
    "dimregion": lambda df: cleaning.dedup_region(cleaning.clean_region(df)),
    "dimglaccount": cleaning.clean_gl_account,
}


def prepare_table(source: Mapping[str, DataFrame], table: str) -> DataFrame:
    """A drop table as it will be stored, cleaned and conformed; a fact still lacks its new ids."""
    out = conform_schema(source[table], table)
    if table in FACT_IDS:
        return out.drop(FACT_IDS[table])
    return _CLEAN[table](out) if table in _CLEAN else out


def parent_tables(source: Mapping[str, DataFrame], prepared: Mapping[str, DataFrame], tables: Iterable[str]) -> dict[str, DataFrame]:
    """The cleaned dimensions that the foreign keys of ``tables`` refer to."""
    wanted = {parent for child, _, parent, _ in FOREIGN_KEYS if child in tables and parent != "calendar"}
    return {p: prepared[p] if p in prepared else prepare_table(source, p) for p in wanted}


def _write(rows: DataFrame, table: str, path: str) -> tuple[dict, int, int]:
    """Write a table of a new version; returns what readers need and its counts of rows and violations.

    ``rows`` has ``_violation``. The counts are taken while the rows are written.
    """
    seen = Observation()
    counted = lambda df: df.observe(seen, F.count(F.lit(1)).alias("rows"), F.count_if("_violation").alias("violations")).drop("_violation")
    entry = {"path": path}
    if table in FACT_IDS:
        # Rows come sorted by date, so each task writes few files per month and no extra shuffle runs.
        order = row_order(rows.drop("_violation"), FACT_IDS[table], FACT_ORDER[table])
        counted(sorted_with_position(rows, order)).withColumn(PERIOD, period_of(table)).write.partitionBy(PERIOD).parquet(path)
        entry["before"] = rows_before_each_part(rows.sparkSession.read.parquet(path)) if seen.get["rows"] else [0]
    else:
        counted(rows).write.parquet(path)
    return entry, seen.get["rows"], seen.get["violations"]


def load_domain(
    spark: SparkSession, source: Mapping[str, DataFrame], domain: str, target_root: str,
    tables: Sequence[str] | None = None, write: bool = True,
) -> DataFrame:
    """Load one domain, or some of its tables; returns ``(table_name, rows_read, rows_out, violations, written)``.

    With ``write`` off, the tables are only validated.
    """
    tables = tables or DOMAINS[domain]
    prepared = {t: prepare_table(source, t) for t in tables}
    parents = parent_tables(source, prepared, tables)
    orphans = {t: orphan_keys(prepared[t], t, parents) for t in tables}
    good = write and all(o is None or o.isEmpty() for o in orphans.values())
    version = new_version(target_root) if good else ""
    stats, entries = [], {}
    for t in tables:
        flagged = flag_faults(prepared[t], t, orphans[t])
        if good:
            entries[t], rows, violations = _write(flagged, t, f"{version}/{t}")
            good = violations == 0
        else:
            rows, violations = flagged.agg(F.count(F.lit(1)), F.count_if("_violation")).first()
        # Facts keep all their rows, so only dimensions are counted apart.
        stats.append((t, rows if t in FACT_IDS else source[t].count(), rows, violations))
    if good:
        point_to(spark, target_root, entries)
        discard_old_versions(spark, target_root)
    elif version:
        discard_version(spark, version)
    return spark.createDataFrame([(*s, good) for s in stats], LOADED)


def load_dated_drop(spark: SparkSession, csv_root: str, run_date: str | None, target_root: str) -> DataFrame:
    """Load all domains of one day's CSV drop in order: sales, operations, finance.

    Without ``run_date`` (``YYYYMMDD``) the newest dated folder is taken. The
    first domain with a violation ends the load: it and the domains after it
    keep their previous tables, but are still checked and reported.
    """
    source, written, out = CsvDrop(spark, csv_root, run_date), True, None
    for domain in DOMAINS:
        loaded = load_domain(spark, source, domain, target_root, write=written)
        written = written and loaded.first()["written"]
        rows = loaded.select(F.lit(domain).alias("domain"), "*")
        out = rows if out is None else out.unionAll(rows)
    return out


def load_with_quarantine(spark: SparkSession, source: Mapping[str, DataFrame], target_root: str) -> DataFrame:
    """Load the good rows of all tables and set the others aside; returns ``(table_name, reasons, row_count)``.

    A row is good if it breaks no declared rule and all its keys have a loaded
    parent. Others are stored as they arrived, with their reasons: the columns
    at fault, or ``duplicate`` for a dimension row that repeats another.
    ``LoadedTables.quarantined`` reads them. All tables take effect together.
    """
    version, entries, counts, parents = new_version(target_root), {}, None, {}
    for t in TABLES:
        arrived, key = source[t], PRIMARY_KEYS.get(t)
        whole = F.struct(*[F.col(c) for c in arrived.columns]).alias("_arrived")
        if key:
            rows = prepare_table(source, t)
        else:
            rows = arrived.select(whole, *[c for c in conformed_columns(arrived, t)]).drop(FACT_IDS[t])
        named = name_faults(rows, t, orphan_keys(rows, t, parents))
        kept = named.where(F.col("_reasons") == "").drop("_reasons", "_arrived").withColumn("_violation", F.lit(False))
        entries[t], good, _ = _write(kept, t, f"{version}/{t}")
        if key:
            parents[t] = spark.read.parquet(entries[t]["path"])
            found = named.select(F.col(key).alias("_key"), "_reasons")
            aside = arrived.select(F.col(key).alias("_key"), whole).join(found, "_key", "left").select(
                "_arrived", F.coalesce("_reasons", F.lit("duplicate")).alias("_reasons"))
        else:
            aside = named.select("_arrived", "_reasons")
        entries[f"quarantine/{t}"] = {"path": f"{version}/quarantine/{t}"}
        aside.where(F.col("_reasons") != "").select("_arrived.*", F.col("_reasons").alias("reasons")).write.parquet(f"{version}/quarantine/{t}")
        bad = spark.read.schema("reasons string").parquet(f"{version}/quarantine/{t}").groupBy("reasons").count()
        own = spark.createDataFrame([("", good)] if good else [], "reasons string, count bigint").unionAll(bad).select(
            F.lit(t).alias("table_name"), "reasons", F.col("count").alias("row_count"))
        counts = own if counts is None else counts.unionAll(own)
    point_to(spark, target_root, entries)
    discard_old_versions(spark, target_root)
    return counts


class LoadedTables:
    """Tables written by earlier loads under ``root``, read by name in declared column order.

    Facts are stored in month folders; ``months`` reads only the folders of
    a month range, so Spark prunes the rest before listing their files.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def exists(self, table: str) -> bool:
        """Whether an earlier load wrote this table."""
        return current_version(self.spark, self.root, table) is not None

    def _read(self, table: str) -> DataFrame:
        entry = current_version(self.spark, self.root, table)
        if entry is None:
            raise LookupError(f"table {table!r} has not been loaded")
        rows = self.spark.read.parquet(entry["path"])
        return rows.withColumn(FACT_IDS[table], number_of_stored_row(entry["before"])) if "before" in entry else rows

    def _declared(self, df: DataFrame, table: str) -> DataFrame:
        return df.select(*[F.col(f.name).cast(f.dataType) for f in loaded_schema(table).fields])

    def __getitem__(self, table: str) -> DataFrame:
        return self._declared(self._read(table), table)

    def months(self, table: str, first: int, last: int) -> DataFrame:
        """Rows of a fact whose month (``YYYYMM``) lies between ``first`` and ``last``."""
        return self._declared(self._read(table).where(F.col(PERIOD).between(first, last)), table)

    def quarantined(self, table: str) -> DataFrame:
        """Rows that the last load with quarantine set aside, as they arrived, with their ``reasons``."""
        return self._read(f"quarantine/{table}")
