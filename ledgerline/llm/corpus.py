"""Shared helpers: opening corpus tables and keeping intermediate results."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.warehouse import checkpoint_root

#: Bits of the table behind ``maybe_among``. It lets one in ten strangers through at about 3.5 million keys.
FILTER_BITS = 1 << 25
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A corpus table stored as ``<name>.parquet`` under a folder."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """Write a result once into the shared checkpoint folder and read it back.

    Later jobs then start from the stored rows, whatever executors are lost.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and leave every other character alone."""
    return F.translate(text, UPPER, LOWER)


def training_rows(key: Column, folds: int, held_out: int) -> Column:
    """True for rows to learn from: CRC-32 of the key's text, modulo ``folds``, is not ``held_out``."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds != held_out, F.lit(False))


def partitions(spark: SparkSession) -> int:
    """The session's shuffle width, which its owner sizes to the input."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def maybe_among(rows: DataFrame, name: str, keys: DataFrame, key: str) -> DataFrame:
    """Adds ``_listed``: true where ``name`` has a value that ``key`` has in ``keys``, and in few other rows.

    Rows without it have no match in ``keys``, so they need no shuffle to a
    join. The table behind it has a bounded size, which any task can hold.
    """
    def place(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))

    # Spark builds bitmaps of 2**15 bits.
    bit = (1 << 15) - 1
    bitmaps = keys.select(place(key).alias("place")).groupBy(F.shiftright("place", 15).alias("_part")).agg(
        F.bitmap_construct_agg(F.col("place").bitwiseAND(F.lit(bit))).alias("_bits"))
    at = F.col("_place").bitwiseAND(F.lit(bit)).cast("int")
    byte = F.conv(F.hex(F.substring("_bits", F.shiftright(at, 3) + 1, F.lit(1))), 16, 10).cast("int")
    placed = rows.withColumn("_place", place(name)).withColumn("_part", F.shiftright("_place", 15))
    return placed.join(F.broadcast(bitmaps), "_part", "left").withColumn(
        "_listed", F.coalesce(F.getbit(byte, at.bitwiseAND(F.lit(7))) == 1, F.lit(False))).drop("_part", "_place", "_bits")


def packed_text(text: str) -> Column:
    """A text's UTF-8 bytes, compressed so that a shuffle moves less; NULL counts as empty."""
    def pack(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        compressor = zstandard.ZstdCompressor(level=5)
        for texts in batches:
            yield pd.Series([compressor.compress((t or "").encode()) for t in texts])

    return F.pandas_udf(pack, "binary")(text)


def united_spans(spans: Column) -> Column:
    """Join structs of ``begin`` and ``end`` that overlap or touch; the result is in order."""
    empty = F.array().cast("array<struct<begin:int,end:int>>")

    def add(done: Column, span: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        longer = F.struct(last.begin.alias("begin"), F.greatest(last.end, span.end).alias("end"))
        joined = F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))
        return F.when(F.coalesce(last.end >= span.begin, F.lit(False)), joined).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(F.array_sort(spans), empty, add)


def valid_text(content: str) -> Column:
    """Bytes as text, without what is left of characters that were cut."""
    def decode(texts: pd.Series) -> pd.Series:
        return pd.Series([t.decode(errors="ignore") for t in texts], dtype=object)

    return F.pandas_udf(decode, "string")(content)
