"""Streaming loads: exactly once across a stop and restart, late rows included."""

from __future__ import annotations

import os
import uuid

from builders import D, table
from ledgerline.sources.warehouse import checkpoint_root
from ledgerline.streaming.sales_load import loaded_sales, start_sales_load, write_batch
from ledgerline.streaming.service_levels import STATE_PARTITIONS, current_service_levels, service_counts, start_service_levels


def _workspace(spark):
    ws = f"{checkpoint_root(spark)}/tests/{uuid.uuid4().hex[:10]}"
    return f"{ws}/source", f"{ws}/target", f"{ws}/checkpoint"


def _line(i, date):
    return {"datekey": date, "customerkey": 1, "productkey": 2, "invoicenumber": f"I{i}", "invoicelineno": 1,
            "quantity": D("1"), "netsales": D("10")}


def test_sales_stream_loads_each_line_once(spark):
    source, target, ckpt = _workspace(spark)
    # Made-up lines; the second wave holds a repeated line and a late date.
    first = [_line(1, 20240105), _line(2, 20240106)]
    second = [_line(3, 20240107), _line(3, 20240107), _line(4, 20231231)]
    table(spark, "factsales", first).write.mode("append").parquet(source)
    start_sales_load(spark, source, target, ckpt).awaitTermination()
    table(spark, "factsales", second).write.mode("append").parquet(source)
    start_sales_load(spark, source, target, ckpt).awaitTermination()
    start_sales_load(spark, source, target, ckpt).awaitTermination()  # nothing new: no change
    out = loaded_sales(spark, target)
    expected = table(spark, "factsales", first + second)
    assert out.count() == 5 and out.select("salesid").distinct().count() == 5
    assert out.drop("salesid").exceptAll(expected).count() == 0
    assert expected.exceptAll(out.drop("salesid")).count() == 0


def test_ids_stay_distinct_and_a_finished_batch_unchanged(spark):
    _, target, _ = _workspace(spark)
    # Made-up lines, spread over many tasks.
    lines = table(spark, "factsales", [_line(i, 20240105) for i in range(300)])
    write_batch(lines.repartition(100), 0, target)
    write_batch(lines.limit(0), 1, target)
    write_batch(lines.repartition(7), 2, target)
    before = {(r.salesid, r.invoicenumber) for r in loaded_sales(spark, target).collect()}
    assert len({i for i, _ in before}) == 600
    write_batch(lines.repartition(3), 0, target)
    assert {(r.salesid, r.invoicenumber) for r in loaded_sales(spark, target).collect()} == before


def _order(day, region, on_time, in_full, shipped="5"):
    return {"ordernumber": "O", "orderlineno": 1, "orderdatekey": day, "customerkey": 1, "productkey": 1,
            "regionkey": region, "orderedqty": D("5"), "shippedqty": D(shipped) if shipped else None,
            "isontime": on_time, "isinfull": in_full}


def test_service_levels_update_old_days(spark):
    source, target, ckpt = _workspace(spark)
    first = [_order(20240101, 1, True, True), _order(20240102, None, None, True)]
    late = [_order(20240101, 1, False, True, None), _order(20240103, 2, True, None)]
    table(spark, "factorders", first).write.mode("append").parquet(source)
    start_service_levels(spark, source, target, ckpt).awaitTermination()
    table(spark, "factorders", late).write.mode("append").parquet(source)
    start_service_levels(spark, source, target, ckpt).awaitTermination()
    streamed = current_service_levels(spark, target)
    batch = service_counts(table(spark, "factorders", first + late))
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    day1 = streamed.where("orderdatekey = 20240101").first()
    assert (day1.order_count, day1.shipped_qty, day1.on_time_orders, day1.otif_orders) == (2, D("5.00"), 1, 1)


def test_state_files_do_not_follow_the_sessions_partitions(spark):
    source, target, ckpt = _workspace(spark)
    # Made-up lines of more days and regions than there are partitions.
    lines = table(spark, "factorders", [_order(20240101 + i % 28, i % 9, True, i % 2 == 0) for i in range(400)])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        for _ in range(2):
            lines.write.mode("append").parquet(source)
            start_service_levels(spark, source, target, ckpt).awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    state = f"{ckpt}/state/0".removeprefix("file:")
    assert len([d for d in os.listdir(state) if d.isdigit()]) == STATE_PARTITIONS
    streamed, batch = current_service_levels(spark, target), service_counts(lines.unionAll(lines))
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
