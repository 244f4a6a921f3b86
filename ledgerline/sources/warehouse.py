"""Where jobs keep what they publish: tables, models and checkpoints.

Tables live under the session's ``spark.sql.warehouse.dir`` and checkpoints
under ``spark.checkpoint.dir``; on a cluster both name shared storage. A job
never invents a machine-local folder of its own.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerline.sources.records import append_record, file_system, records_newest_first


def warehouse_root(spark: SparkSession) -> str:
    """The session's warehouse folder."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def table_location(spark: SparkSession, name: str) -> str:
    """Where the named table lives in the warehouse."""
    return f"{warehouse_root(spark)}/{name}"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    When the session names none, a folder inside the warehouse is used,
    which is shared storage as well.
    """
    try:
        context = spark.sparkContext
    except Exception:
        context = None  # a remote session: the server reads spark.checkpoint.dir itself
    root = (context.getCheckpointDir() if context else None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = f"{warehouse_root(spark)}/_checkpoints"
        if context is None:
            spark.conf.set("spark.checkpoint.dir", root)
    if context is not None and not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


#: Versions that this process wrote, with their time: the only ones it ever deletes.
_own_versions: dict[str, float] = {}
#: Seconds for which results read from a replaced version stay valid.
KEEP_SECONDS = 86_400


def new_version(root: str) -> str:
    """A folder under ``root`` that no other run writes to."""
    path = f"{root.rstrip('/')}/version-{uuid.uuid4().hex}"
    _own_versions[path] = time.time()
    return path


def point_to(spark: SparkSession, root: str, tables: dict[str, dict]) -> None:
    """Make completely written tables the current ones under ``root``, all at once.

    ``tables`` maps each name to its ``path`` and whatever else readers need.
    Tables it doesn't name keep their current version.
    """
    append_record(spark, f"{root.rstrip('/')}/_commits", tables)


def current_version(spark: SparkSession, root: str, table: str = "") -> dict | None:
    """What ``point_to`` last said about a table under ``root``, or None if it never named it."""
    for tables in records_newest_first(spark, f"{root.rstrip('/')}/_commits"):
        if table in tables:
            return tables[table]
    return None


def discard_version(spark: SparkSession, version: str) -> None:
    """Delete a version that this process wrote; others are left alone."""
    if _own_versions.pop(version, None) is not None:
        fs, path = file_system(spark, version)
        fs.delete(path, True)


def discard_old_versions(spark: SparkSession, root: str, keep_seconds: float = KEEP_SECONDS) -> list[str]:
    """Delete replaced versions under ``root`` that this process wrote over ``keep_seconds`` ago; returns them.

    A version stays as long as it is the current one of any table.
    """
    root, limit = root.rstrip("/"), time.time() - keep_seconds
    old = [v for v, written in _own_versions.items() if v.rsplit("/", 1)[0] == root and written <= limit]
    if old:
        current: dict[str, str] = {}
        for tables in records_newest_first(spark, f"{root}/_commits"):
            current = {name: entry["path"] for name, entry in tables.items()} | current
        old = [v for v in old if not any(path == v or path.startswith(f"{v}/") for path in current.values())]
    for version in old:
        discard_version(spark, version)
    return old


def publish_table(df: DataFrame, name: str, as_view: bool = True) -> DataFrame:
    """Write a new version of a named table, make it current and return it as read back.

    Several runs can publish the same table at once. Results read from an
    earlier version stay valid for a day at least; after that, the process
    that wrote it may delete it. The table is also exposed as a temporary
    view for SQL users. Reading it back cuts the lineage.
    """
    spark = df.sparkSession
    root = table_location(spark, name)
    path = new_version(root)
    df.write.parquet(path)
    point_to(spark, root, {"": {"path": path}})
    discard_old_versions(spark, root)
    out = spark.read.schema(df.schema).parquet(path)
    if as_view:
        out.createOrReplaceTempView(name)
    return out


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """The current version of a table published earlier, by name."""
    current = current_version(spark, table_location(spark, name))
    if current is None:
        raise LookupError(f"no table {name!r} has been published")
    return spark.read.parquet(current["path"])


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame in the shared checkpoint folder.

    Used where a result is consumed by more than one job and must be the same
    every time (for example row numbers that depend on partitioning).
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
