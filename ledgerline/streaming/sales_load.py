"""Continuous load of invoice lines from arriving drop files.

Files landing in a source folder are read by a file stream whose progress
lives in the checkpoint, so a stopped job resumes where it left off. Each
micro-batch is written to its own folder of the target table with
overwrite: if a batch is replayed after a failure it replaces its own
earlier attempt, so no line is lost or loaded twice. Lines are appended as
they arrive, whatever their dates; late lines need no special handling.

Every line gets a ``salesid`` fixed at load time: ids continue after those of
the batches before, which a small table beside the data remembers. A finished
batch is never written again, so its ids never change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.sources.schemas import drop_schema
from ledgerline.sources.records import append_record, records_newest_first


def write_batch(batch: DataFrame, batch_id: int, target_dir: str) -> None:
    """Write one batch with new ids, unless an earlier attempt finished it."""
    spark, root = batch.sparkSession, target_dir.rstrip("/")
    log = f"{root}/_finished_batches"
    last = next(records_newest_first(spark, log), {"batch": -1, "next_id": 0})
    if last["batch"] >= batch_id:
        return
    first = last["next_id"]
    # Ids grow by 2**33 per task, which leaves room for a thousand million tasks over all batches.
    path = f"{root}/batch={batch_id}"
    batch.select((F.lit(first).cast("bigint") + F.monotonically_increasing_id()).alias("salesid"), *batch.columns).write.mode(
        "overwrite").parquet(path)
    highest = spark.read.schema("salesid bigint").parquet(path).agg(F.max("salesid")).first()[0]
    append_record(spark, log, {"batch": batch_id, "next_id": first if highest is None else highest + 1})


def start_sales_load(
    spark: SparkSession,
    source_dir: str,
    target_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start loading every file present in ``source_dir`` and stop when caught up."""
    reader = spark.readStream.schema(drop_schema("factsales"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(source_dir)

    return (
        lines.writeStream.foreachBatch(lambda batch, batch_id: write_batch(batch, batch_id, target_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def loaded_sales(spark: SparkSession, target_dir: str) -> DataFrame:
    """All invoice lines loaded so far, with their ids."""
    cols = ["salesid", *[f.name for f in drop_schema("factsales").fields]]
    return spark.read.parquet(target_dir).select(*cols)
