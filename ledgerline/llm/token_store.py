"""Token ids on disk: one compressed frame per document, sharing a dictionary.

A store is a folder with two Parquet tables:

* ``documents``: rows in ascending ``doc_id`` order with the ``part`` and
  ``position`` (ids before the document within its part), ``n_tokens``,
  ``dictionary`` (SHA-256 of the dictionary used) and ``frame``. A frame is
  the Zstandard-compressed array of little-endian unsigned 32-bit ids.
* ``dictionary``: ``hash`` and ``content`` of the shared dictionary.

``read_document`` skips all row groups but its own and decompresses one short frame.
"""

from __future__ import annotations

import hashlib
import json
import re
import struct
from collections.abc import Iterator
from functools import cache
from unicodedata import category, normalize, ucd_3_2_0

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm.corpus import stored

STORED = "doc_id bigint, part int, position bigint, n_tokens bigint, dictionary string, frame binary"
#: Texts encoded at a time, which bounds a task's memory.
ENCODE_CHARS = 1_000_000
#: Pieces whose ids a task remembers before it starts afresh, and the longest of them in characters.
CACHED_PIECES, CACHED_LENGTH = 250_000, 64


@cache
def _plain_characters() -> dict[str, str]:
    """Regex ranges of letters (``L``), numbers (``N``) and others (``-``) that mean the same alone and in any text.

    Left out are characters that join their neighbours or change with them,
    and those that some Unicode version doesn't know or classes differently.
    """
    classes: dict[str, list[list[str]]] = {"L": [], "N": [], "-": []}
    for code in range(32, 0x10000):
        char = chr(code)
        kind, lower = category(char)[0], char.lower()
        steady = len(lower) == 1 and all(c == normalize("NFC", c) and ucd_3_2_0.category(c)[0] == kind for c in (char, lower))
        # Sigmas change at the end of words; Hangul's single sounds join.
        if steady and kind not in "CM" and lower not in "σς" and not 0x1100 <= code < 0x1200:
            ranges = classes.get(kind, classes["-"])
            if ranges and ord(ranges[-1][1]) == code - 1:
                ranges[-1][1] = char
            else:
                ranges.append([char, char])
    return {kind: "".join("-".join(map(re.escape, ends)) for ends in ranges) for kind, ranges in classes.items()}


class _Pieces(dict):
    """Little-endian ids of the pieces into which a tokenizer cuts texts, found when first asked for."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer

    def __missing__(self, piece: str) -> bytes:
        if piece.isascii():  # the model takes these as they are
            ids = [t.id for t in self.tokenizer.model.tokenize(piece)]
        else:
            ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
        found = struct.pack(f"<{len(ids)}I", *ids)
        if len(piece) <= CACHED_LENGTH:
            if len(self) >= CACHED_PIECES:
                self.clear()
            self[piece] = found
        return found


class _Encoder:
    """Little-endian ids of texts, each followed by ``end_id``.

    With ``by_piece``, texts are cut by the tokenizer's own splitting rule and
    the ids of pieces are remembered, as pieces repeat much more often than
    texts. Texts with characters that depend on their neighbours, or with the
    tokenizer's added tokens, are encoded whole.
    """

    def __init__(self, tokenizer_json: str, end_id: int, by_piece: bool):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.end = np.array([end_id], "<u4").tobytes()
        self.by_piece = by_piece
        if by_piece:
            rules = json.loads(tokenizer_json)
            split = next(r for r in rules["pre_tokenizer"]["pretokenizers"] if r["type"] == "Split")
            plain = _plain_characters()
            self.cut = re.compile(split["pattern"]["Regex"].replace(r"\p{L}", plain["L"]).replace(r"\p{N}", plain["N"])).findall
            self.plain = re.compile(f"[\t\n\r{''.join(plain.values())}]*").fullmatch
            self.added = [t["content"] for t in rules["added_tokens"]]
            self.pieces = _Pieces(self.tokenizer)

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def __call__(self, texts: list[str]) -> list[bytes]:
        if not self.by_piece:
            return [ids + self.end for ids in self._whole(texts)]
        ids = [
            b"".join(map(self.pieces.__getitem__, self.cut(t.lower()))) if self.plain(t) and not any(a in t for a in self.added) else None
            for t in texts
        ]
        whole = iter(self._whole([t for t, i in zip(texts, ids, strict=True) if i is None]))
        return [(next(whole) if i is None else i) + self.end for i in ids]


def _groups(texts: pd.Series) -> Iterator[slice]:
    """Slices of about ``ENCODE_CHARS`` characters, at least one text each."""
    begin = chars = 0
    for i, text in enumerate(texts):
        chars += len(text)
        if chars >= ENCODE_CHARS:
            yield slice(begin, i + 1)
            begin, chars = i + 1, 0
    if begin < len(texts):
        yield slice(begin, len(texts))


def train_dictionary(documents: DataFrame, encoder: _Encoder, sample: int, size: int) -> bytes:
    """A dictionary from the ids of at most ``sample`` non-empty texts under 50,000 characters; may be empty."""
    rows = documents.where(F.length("text").between(1, 50_000)).select("text").limit(sample).collect()
    arrays = encoder([r.text for r in rows])
    try:
        return zstandard.train_dictionary(size, arrays).as_bytes()
    except zstandard.ZstdError:  # too few samples to train on: share their plain content
        return b"".join(arrays)[:size]


def write_tokens(
    documents: DataFrame, tokenizer_json: str, path: str, end_id: int, dictionary_sample: int = 1000,
    dictionary_bytes: int = 65_536, by_piece: bool = False,
) -> None:
    """Encode every text, append ``end_id`` and write a store at ``path``, which must not exist yet.

    A NULL or empty text holds ``end_id`` alone. Repeated rows are all kept;
    rows with equal ``doc_id`` are ordered by their text's hash, and a NULL
    ``doc_id`` comes first. Other columns are not stored. ``by_piece`` is faster
    and right only for tokenizers that put texts into lower case and NFC and
    cut them by one ``Split`` rule.
    """
    spark = documents.sparkSession
    content = train_dictionary(documents, _Encoder(tokenizer_json, end_id, by_piece), dictionary_sample, dictionary_bytes)
    name = hashlib.sha256(content).hexdigest()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _Encoder(tokenizer_json, end_id, by_piece)
        shared = zstandard.ZstdCompressionDict(content)
        compressor = zstandard.ZstdCompressor(level=3, dict_data=shared)
        for batch in batches:
            for chunk in _groups(batch.text):
                arrays = encoder(batch.text.iloc[chunk].tolist())
                yield batch[["doc_id", "hash"]].iloc[chunk].assign(
                    n_tokens=[len(a) // 4 for a in arrays], frame=[compressor.compress(a) for a in arrays])

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, position = TaskContext.get().partitionId(), 0
        for batch in batches:
            after = position + batch.n_tokens.cumsum()
            yield batch.drop(columns="hash").assign(part=part, position=after - batch.n_tokens, dictionary=name)
            position = int(after.iloc[-1]) if len(after) else position

    # Frames are much smaller than texts, so these are encoded where they are read and only frames are sorted.
    text = F.coalesce("text", F.lit(""))
    frames = stored(documents.select("doc_id", F.xxhash64(text).alias("hash"), text.alias("text")).mapInPandas(
        encode, "doc_id bigint, hash bigint, n_tokens bigint, frame binary"))
    frames.orderBy("doc_id", "hash").mapInPandas(place, STORED).write.parquet(f"{path}/documents")
    spark.createDataFrame([(name, bytearray(content))], "hash string, content binary").coalesce(1).write.parquet(
        f"{path}/dictionary")


def read_document(spark: SparkSession, path: str, doc_id: int) -> list[np.ndarray]:
    """The ids of one document, without reading others; several arrays if its id was given to several rows, none if to no row."""
    rows = spark.read.schema(STORED).parquet(f"{path}/documents").where(F.col("doc_id") == doc_id).orderBy("part", "position").collect()
    shared = {r.hash: zstandard.ZstdCompressionDict(bytes(r.content)) for r in spark.read.parquet(f"{path}/dictionary").collect()}
    return [np.frombuffer(zstandard.ZstdDecompressor(dict_data=shared[r.dictionary]).decompress(bytes(r.frame)), "<u4") for r in rows]


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` (little-endian uint32 bytes)."""
    known = {r.hash: bytes(r.content) for r in spark.read.parquet(f"{path}/dictionary").collect()}
    stored = spark.read.schema(STORED).parquet(f"{path}/documents")
    # One row per written part.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        readers = {h: zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(c)) for h, c in known.items()}
        for batch in batches:
            ids = [readers[h].decompress(f) for h, f in zip(batch.dictionary, batch.frame, strict=True)]
            yield batch[["doc_id", "start", "n_tokens"]].assign(ids=ids)

    placed = stored.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("offset") + F.col("position")).alias("start"), "n_tokens", "dictionary", "frame")
    return placed.mapInPandas(decode, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
