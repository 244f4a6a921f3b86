"""SentencePiece encoding and decoding with an automaton over the pieces.

An Aho-Corasick automaton reads a text once. At each character its output
links name every piece that ends there, and each piece relaxes the best score
of a segmentation up to that point (Viterbi). A character that no piece covers
falls back to its UTF-8 bytes, so every text decodes exactly.

Pieces hold the word mark only at their start, so a text is cut before each
word and words are encoded on their own; repeated words come from a cache.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor

#: The word mark of piece files. Texts keep plain spaces, so a mark in a text is an ordinary character.
MARK = "▁"
#: Spaces with the word after them.
WORDS = re.compile(" *[^ ]+| +")
#: A character without a piece costs this much more than the worst piece.
FALLBACK_PENALTY = 10.0
CACHED_WORDS = 100_000
#: Texts whose results a task holds at a time.
SLICE_ROWS = 256


def piece_texts(pieces: SentencePieceProcessor) -> list[bytes]:
    """The bytes that each piece id stands for; control pieces have none."""
    texts = []
    for i in range(pieces.get_piece_size()):
        piece = pieces.id_to_piece(i)
        silent = pieces.is_control(i) or pieces.is_unknown(i)
        texts.append(bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else b"" if silent else piece.replace(MARK, " ").encode())
    return texts


def decoded(texts: list[bytes], ids: np.ndarray) -> str:
    """The text that was encoded into these ids."""
    return b"".join([texts[i] for i in ids])[1:].decode()


class PieceCoder:
    """Best-scoring segmentation into the pieces of a model with byte fallback."""

    def __init__(self, model: bytes):
        pieces = SentencePieceProcessor(model_proto=model)
        self.automaton = ahocorasick.Automaton()
        self.byte_ids: dict[int, int] = {}
        self.texts = piece_texts(pieces)
        worst, singles = 0.0, set()
        for i in range(pieces.get_piece_size()):
            piece = pieces.id_to_piece(i)
            if pieces.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
            elif not (pieces.is_control(i) or pieces.is_unknown(i)):
                text, score = piece.replace(MARK, " "), pieces.get_score(i)
                if " " in text.lstrip(" "):
                    raise ValueError(f"piece {piece!r} spans two words")
                self.automaton.add_word(text, (len(text), score, i))
                worst = min(worst, score)
                if len(text) == 1:
                    singles.add(text)
        if len(self.byte_ids) != 256:
            raise ValueError("the model has no byte fallback")
        self.automaton.make_automaton()
        self.singles = singles
        self.fallback = worst - FALLBACK_PENALTY
        self.cache: dict[str, list[int]] = {}

    def _word(self, word: str) -> list[int]:
        """Ids of the best segmentation; between equal scores the longest last piece wins."""
        best = [0.0] + [-np.inf] * len(word)
        last: list[tuple[int, int] | None] = [None] * (len(word) + 1)
        covered = self.singles.issuperset(word)
        ends = self.automaton.iter(word)
        if not covered:  # relax the fallback of each uncovered character before the pieces that end after it
            ends = self._with_fallback(word)
        for end, (length, score, piece) in ends:
            total = best[end + 1 - length] + score
            if total > best[end + 1]:
                best[end + 1], last[end + 1] = total, (length, piece)
        ids: list[int] = []
        at = len(word)
        while at:
            length, piece = last[at]
            at -= length
            ids += [piece] if piece >= 0 else [self.byte_ids[b] for b in reversed(word[at].encode())]
        ids.reverse()
        return ids

    def _with_fallback(self, word: str) -> Iterator[tuple[int, tuple[int, float, int]]]:
        found = self.automaton.iter(word)
        match = next(found, None)
        for i, character in enumerate(word):
            while match is not None and match[0] == i:
                yield match
                match = next(found, None)
            if character not in self.singles:
                yield i, (1, self.fallback, -1)

    def encode(self, text: str) -> np.ndarray:
        """Piece ids; an empty text has none."""
        if not text:
            return np.empty(0, "int32")
        ids: list[int] = []
        cache = self.cache
        for word in WORDS.findall(f" {text}"):
            known = cache.get(word)
            if known is None:
                known = self._word(word)
                if len(word) < 64:
                    if len(cache) >= CACHED_WORDS:
                        cache.clear()
                    cache[word] = known
            ids += known
        return np.array(ids, "int32")

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``encode`` turned into these ids."""
        return decoded(self.texts, ids)


def encode_pieces(documents: DataFrame, model: bytes, text: str = "text", pieces: str = "pieces") -> DataFrame:
    """Add the array of piece ids; a NULL text has NULL ids. An existing column of that name is replaced."""
    base = documents.drop(pieces)

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        coder = PieceCoder(model)
        for texts in batches:
            yield pd.Series([None if t is None else coder.encode(t) for t in texts])

    return base.withColumn(pieces, F.pandas_udf(run, "array<int>")(text))


def decode_pieces(encoded: DataFrame, model: bytes, pieces: str = "pieces", text: str = "text") -> DataFrame:
    """Add the text that an array of piece ids stands for; NULL ids have a NULL text."""
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        texts = piece_texts(SentencePieceProcessor(model_proto=model))
        for ids in batches:
            yield pd.Series([None if i is None else decoded(texts, i) for i in ids], dtype=object)

    return encoded.withColumn(text, F.pandas_udf(run, "string")(pieces))


def encode_and_decode(documents: DataFrame, model: bytes, text: str = "text", pieces: str = "pieces", back: str = "decoded") -> DataFrame:
    """Add the piece ids and the text decoded from them, both in one pass over the texts.

    A NULL text has neither. Existing columns of these names are replaced.
    """
    base = documents.drop(pieces, back)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = PieceCoder(model)
        for batch in batches:
            # Small slices go out at once, so a task never holds the results of a whole batch.
            for begin in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(begin, SLICE_ROWS)
                ids = [None if t is None else coder.encode(t) for t in part.column(text).to_pylist()]
                texts = [None if i is None else coder.decode(i) for i in ids]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(ids, pa.list_(pa.int32())), pa.array(texts, pa.string())],
                                                 names=[*part.schema.names, pieces, back])

    schema = StructType([*base.schema.fields, StructField(pieces, ArrayType(IntegerType())), StructField(back, StringType())])
    return base.mapInArrow(run, schema)
