"""Cleaning pipeline that turns raw documents into token ids for training.

``STAGES`` names the steps in order. Each takes ``(spark, docs, root)``, where
``docs`` is what the step before kept and ``root`` the folder of the corpus
tables. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import language
from ledgerline.llm.corpus import read_table, stored, valid_text
from ledgerline.llm.decontamination import remove_contamination
from ledgerline.llm.near_duplicates import one_of_each_group
from ledgerline.llm.pieces import encode_and_decode
from ledgerline.llm.suffix_dedup import cut_repeats

#: A text is rejected if its words' most likely languages are less likely than this on average.
LEAST_CERTAINTY = 0.4
REPEATED_BYTES = 200


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep texts in a language that the labelled documents teach; fill in a missing ``lang``."""
    model = language.fit(docs, F.lit(True))
    found = language.identify(docs, model)
    kept = found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("certainty") >= LEAST_CERTAINTY))
    return kept.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return one_of_each_group(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut out passages that occur more than once anywhere."""
    cut = cut_repeats(docs, REPEATED_BYTES).withColumn("text", valid_text("kept"))
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut out passages of benchmark items; drop documents that mostly consist of them."""
    clean = remove_contamination(docs, read_table(spark, root, "benchmark"))
    return clean.withColumn("n_chars", F.length("text").cast("long"))


def as_pieces(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode every text and check that its piece ids decode to the same text."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    decoded = encode_and_decode(docs.select("doc_id", "lang", "source", "text"), model)
    return decoded.select("doc_id", "lang", "source", "pieces", F.size("pieces").alias("n_pieces"),
                          F.col("decoded").eqNullSafe(F.col("text")).alias("round_trip"))


STAGES = [
    ("language", known_language),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("benchmark_passages", without_benchmark_passages),
    ("pieces", as_pieces),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``documents``, each written as Parquet and read again by the next."""
    docs = read_table(spark, root, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, root))
    return docs
