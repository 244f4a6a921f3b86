"""Named jobs over a folder of corpus tables: ``(spark, root) -> DataFrame``."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import language, toxicity as toxic_texts
from ledgerline.llm.centroids import cluster_vectors
from ledgerline.llm.corpus import read_table, training_rows
from ledgerline.llm.credentials import find_credentials
from ledgerline.llm.decontamination import find_contamination
from ledgerline.llm.near_duplicates import near_duplicate_groups
from ledgerline.llm.nearest import nearest_neighbours
from ledgerline.llm.phrases import collocations
from ledgerline.llm.pieces import encode_and_decode
from ledgerline.llm.substring_dedup import cut_earlier_passages
from ledgerline.llm.suffix_dedup import cut_repeats
from ledgerline.llm.token_store import read_tokens, write_tokens
from ledgerline.llm.url_rules import HostRule, filter_urls
from ledgerline.sources.warehouse import checkpoint_root

URL_RULES = (
    HostRule("block", "net", "/"),
    HostRule("allow", "example.net", "/en/"),
    HostRule("block", "example.com", "/de/"),
    HostRule("allow", "org", "/fr/"),
)


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, curated rule and verdict for every page's URL."""
    pages = read_table(spark, root, "pages").select("page_id", "url")
    return filter_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many words lie in benchmark passages and which items they come from."""
    found = find_contamination(read_table(spark, root, "documents").select("doc_id", "text"),
                               read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id", F.col("n_words").cast("long"), F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"))


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write every document's token ids to a store and report place, length and checksum as read back."""
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    path = f"{checkpoint_root(spark)}/tokens-{uuid.uuid4().hex}"
    write_tokens(read_table(spark, root, "documents"), tokenizer, path, end_id=2, by_piece=True)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest other vectors for every vector whose id is divisible by 20."""
    return nearest_neighbours(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones outside the held-out fold."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    learn = training_rows(F.col("doc_id"), folds=5, held_out=0)
    model = toxic_texts.fit(documents, read_table(spark, root, "labels"), "toxic", learn)
    return toxic_texts.score_toxicity(documents, model).select(
        "doc_id", (~learn).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from the labelled ones outside the held-out fold."""
    documents = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    learn = training_rows(F.col("doc_id"), folds=3, held_out=1)
    model = language.fit(documents, learn)
    return language.identify(documents.select("doc_id", "text"), model).select(
        "doc_id", (~learn).alias("held_out"), "lang_pred", "score")


def piece_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document into pieces, decode them again and report whether the text came back."""
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    return encode_and_decode(documents, model).select(
        "doc_id", F.coalesce(F.size("pieces"), F.lit(0)).alias("n_pieces"), F.xxhash64("pieces").alias("pieces_hash"),
        F.col("decoded").eqNullSafe(F.col("text")).alias("round_trip"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents linked by sharing nine tenths of their three-word shingles."""
    return near_duplicate_groups(read_table(spark, root, "documents"), width=3, percent=90)


def repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What remains of every document without the 200-byte strings that occur more than once."""
    cut = cut_repeats(read_table(spark, root, "documents").select("doc_id", "text"), length=200)
    return cut.select(
        "doc_id", F.col("n_bytes").cast("long"), (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.coalesce(F.size("spans"), F.lit(0)).cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def repeated_words(spark: SparkSession, root: str) -> DataFrame:
    """What remains of every document without the 13-word passages that earlier documents hold."""
    cut = cut_earlier_passages(read_table(spark, root, "documents").select("doc_id", "text"), window=13)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every 64-component vector after three rounds over 16 centroids."""
    return cluster_vectors(read_table(spark, root, "embeddings"), clusters=16, rounds=3, dims=64, scale=64, seed="1")


def common_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 phrases of two or three words in each language whose words attract each other most."""
    return collocations(read_table(spark, root, "documents"), longest=3, least=10, absorbed=50, top=2000)


def credentials(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many clear secrets of each kind it holds and where all its credentials are."""
    found = find_credentials(read_table(spark, root, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.begin.cast("string"), s.end.cast("string"))), ",")
    count = lambda kind: F.size(F.filter("clear", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed("clear"), 256).alias("base_sha256"), listed("spans").alias("spans"))
