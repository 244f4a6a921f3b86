"""Small append-only logs that any number of jobs can write to at once.

Each record is a file of its own under a name no other job uses. It is
written aside and renamed when complete, so readers see whole records only,
and no job touches another's files. No Spark job is needed to add one.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession


def file_system(spark: SparkSession, path: str):
    """Hadoop's file system for a path, and the path as it takes it."""
    context = spark.sparkContext
    where = context._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(context._jsc.hadoopConfiguration()), where


def append_record(spark: SparkSession, log: str, record: dict) -> None:
    """Add a record to the log folder; it becomes the newest one."""
    name = f"{time.time_ns():020d}-{uuid.uuid4().hex}.json"
    fs, draft = file_system(spark, f"{log}/.{name}")
    stream = fs.create(draft)
    stream.write(bytearray(json.dumps(record).encode()))
    stream.close()
    if not fs.rename(draft, file_system(spark, f"{log}/{name}")[1]):
        raise OSError(f"could not add a record to {log}")


def records_newest_first(spark: SparkSession, log: str) -> Iterator[dict]:
    """The log's records, read one by one as they are asked for."""
    fs, folder = file_system(spark, log)
    if not fs.exists(folder):
        return
    names = [f.getPath().getName() for f in fs.listStatus(folder)]
    for name in sorted((n for n in names if not n.startswith(".")), reverse=True):
        stream = fs.open(file_system(spark, f"{log}/{name}")[1])
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        stream.close()
        yield json.loads(text)


def record_table(spark: SparkSession, log: str, schema: str) -> DataFrame:
    """All records of a log as a table; empty if nothing was ever added."""
    fs, folder = file_system(spark, log)
    return spark.read.schema(schema).json(log) if fs.exists(folder) else spark.createDataFrame([], schema)
