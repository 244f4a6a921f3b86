"""Daily order-line service counts maintained from a stream of order lines.

A stateful streaming aggregation keeps, per order date and stored region,
the line count, shipped quantity and on-time / in-full / OTIF counts in
the checkpointed state store. Nothing is dropped for lateness: a late line
for an old day updates that day's counts (the state is bounded by days x
regions, not by lines). In update mode each micro-batch emits only the
days that changed; they are written as that batch's change set, with
overwrite so a replayed batch replaces itself. The current table is the
newest version of every day across change sets.

Every micro-batch writes a state file and an output file per partition of
the state. Their number is therefore set for the state's size, not taken
from the session, where it usually follows the volume of lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions.numeric import count_true
from ledgerline.sources.schemas import drop_schema

KEYS = ["orderdatekey", "regionkey"]
MEASURES = ["order_count", "shipped_qty", "on_time_orders", "in_full_orders", "otif_orders"]
#: Partitions of the state: plenty for millions of days x regions.
STATE_PARTITIONS = 12


def service_counts(orders: DataFrame) -> DataFrame:
    """Line count, shipped quantity and service counts per order date and stored region."""
    return orders.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("shippedqty").cast("decimal(28,2)").alias("shipped_qty"),
        count_true("isontime").alias("on_time_orders"),
        count_true("isinfull").alias("in_full_orders"),
        count_true(F.col("isontime") & F.col("isinfull")).alias("otif_orders"),
    )


def start_service_levels(
    spark: SparkSession,
    source_dir: str,
    target_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    state_partitions: int = STATE_PARTITIONS,
) -> StreamingQuery:
    """Start aggregating every order file present in ``source_dir``; stops when caught up.

    A checkpoint keeps the number of state partitions it began with.
    """
    reader = spark.readStream.schema(drop_schema("factorders"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    counts = service_counts(reader.parquet(source_dir))

    def upsert(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{target_dir.rstrip('/')}/batch={batch_id}")

    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
    )
    # A starting query copies the session's settings, so the session gets its own back at once.
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, state_partitions)
    try:
        return query.start()
    finally:
        spark.conf.set(setting, before)


def current_service_levels(spark: SparkSession, target_dir: str) -> DataFrame:
    """The newest counts of every day and region across all change sets."""
    changes = spark.read.parquet(target_dir)
    newest = changes.groupBy(*KEYS).agg(F.max_by(F.struct(*MEASURES), "batch").alias("_v"))
    return newest.select(*KEYS, *[F.col(f"_v.{m}").alias(m) for m in MEASURES])
