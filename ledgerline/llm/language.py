"""Language identification with a linear-chain conditional random field.

Every word gets a language from hashed features (prefixes, suffixes, inner
n-grams and the word itself as a lexicon entry) and from learned transitions
between neighbouring words. Forward-backward over each line gives every word's
probabilities, so lines that switch language are labelled word by word. A
text's language is the one with the largest mean probability.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Numerals such as ½ or Ⅷ, which regular expressions take for letters; there are none after these code points.
NUMERALS = "".join(c for c in map(chr, range(0x20000)) if c.isnumeric() and not c.isalpha())
#: A run of letters. Longer runs, as in scripts without spaces, are cut into several words.
WORD = re.compile(rf"[^\W\d_{NUMERALS}]{{1,40}}")
#: The same where there are no such numerals, and many times faster, as no letter is compared with them.
PLAIN_WORD = re.compile(r"[^\W\d_]{1,40}")
BITS = 17
UNKNOWN = "und"
CACHED_WORDS = 300_000
#: Words labelled together, which bounds a task's memory.
CHUNK_WORDS = 500_000
CHAIN_WORDS = 128
#: A text longer than all its excerpts is learned from by these.
EXCERPTS, EXCERPT_CHARS = 20, 1_000
#: Training lines are joined in pairs of different languages this often, so that switches are learned.
SWITCHED = 0.3


class Model(NamedTuple):
    """Weights by hashed feature and language, and log weights of moving from one language to another."""

    languages: tuple[str, ...]
    emission: np.ndarray
    transition: np.ndarray


def features(word: str) -> list[int]:
    """Hashed features: affixes of up to 3 letters, inner pairs and triples, and the whole word."""
    w = f"<{word}>"
    grams = [w[:3], w[:4], f"{w[-3:]}$", f"{w[-4:]}$", f"={w}", w[:2], f"{w[-2:]}$"]
    grams += [w[i : i + 2] for i in range(1, len(w) - 2)] + [w[i : i + 3] for i in range(1, len(w) - 3)]
    return [zlib.crc32(g.encode()) >> (32 - BITS) for g in grams]


def emissions(words: Sequence[str], weights: np.ndarray) -> np.ndarray:
    """Score of each word for each language."""
    found = [features(w) for w in words]
    starts = np.cumsum([0] + [len(f) for f in found[:-1]])
    return np.add.reduceat(weights[np.concatenate(found)], starts)


def posteriors(scores: np.ndarray, lengths: np.ndarray, transition: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many chains at once.

    ``scores`` holds the words of all chains one after the other. Returns each
    word's probabilities, and the expected number of moves between languages.
    """
    count, starts = scores.shape[1], np.cumsum(lengths) - lengths
    order = np.argsort(-lengths, kind="stable")  # the chains still running at a step come first
    running = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
    push = np.exp(scores - scores.max(1, keepdims=True))
    move = np.exp(transition)
    forward, backward = np.empty_like(push), np.empty_like(push)
    for t, n in enumerate(running):
        at = starts[order[:n]] + t
        alpha = push[at] if t == 0 else push[at] * (forward[at - 1] @ move)
        forward[at] = alpha / alpha.sum(1, keepdims=True)
    backward[starts + lengths - 1] = 1 / count
    moves = np.zeros((count, count))
    for t in range(len(running) - 2, -1, -1):
        at = starts[order[: running[t + 1]]] + t
        ahead = push[at + 1] * backward[at + 1]
        beta = ahead @ move.T
        total = (forward[at] * beta).sum(1, keepdims=True)
        moves += (forward[at] / total).T @ ahead * move
        backward[at] = beta / beta.sum(1, keepdims=True)
    both = forward * backward
    return both / both.sum(1, keepdims=True), moves


def lines_of(text: str) -> list[list[str]]:
    """Lower-cased words by line; a longer line continues in another chain after ``CHAIN_WORDS``."""
    chains = []
    for line in text.lower().split("\n"):
        words = PLAIN_WORD.findall(line)
        if words and not "".join(words).isalpha():
            words = WORD.findall(line)
        chains += [words[i : i + CHAIN_WORDS] for i in range(0, len(words), CHAIN_WORDS)]
    return chains


def excerpts(text: Column) -> Column:
    """The text, or ``EXCERPTS`` stretches spread evenly over it if they are shorter; each is a line of its own."""
    step = (F.length(text) - EXCERPT_CHARS) / (EXCERPTS - 1)
    parts = F.transform(F.sequence(F.lit(0), F.lit(EXCERPTS - 1)),
                        lambda i: text.substr((i * step).cast("int") + 1, F.lit(EXCERPT_CHARS)))
    return F.when(F.length(text) <= EXCERPTS * EXCERPT_CHARS, text).otherwise(F.array_join(parts, "\n"))


def draw(documents: DataFrame, usable: Column, each: int) -> pd.DataFrame:
    """``each`` different texts of every ``lang``, the first by a hash of the text, or all if there are fewer.

    Only texts with a letter count. Long ones are represented by ``excerpts``.
    """
    labelled = documents.where(usable & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select(
        "lang", "text", F.xxhash64("text").alias("place"))
    sizes = labelled.groupBy("lang").agg(F.approx_count_distinct("place").alias("size")).collect()
    # About twice as many as needed come from the low end of the hashes, so that the first are surely among them.
    ends = {r.lang: int(2**64 * 2 * each / r.size) - 2**63 for r in sizes if r.size > 2 * each}
    end = F.lit(2**63 - 1)
    if ends:
        end = F.coalesce(F.create_map(*[F.lit(x) for pair in ends.items() for x in pair])[F.col("lang")], end)
    near = labelled.where(F.col("place") <= end).groupBy("lang", "place").agg(F.first(excerpts(F.col("text"))).alias("text"))
    return near.toPandas().sort_values(["place", "lang"]).groupby("lang").head(each)


def fit(documents: DataFrame, usable: Column, each: int = 150, steps: int = 40) -> Model:
    """Learn every ``lang`` from at most ``each`` of its texts, see ``draw``.

    ``usable`` says which rows may be learned from. Words carry the language
    of their document. Without usable rows the model knows no language.
    """
    rows = draw(documents, usable, each)
    languages = tuple(sorted(rows.lang.unique()))
    if not languages:
        return Model((), np.zeros((1 << BITS, 0), "float32"), np.zeros((0, 0)))
    lines = [(languages.index(lang), words) for lang, text in zip(rows.lang, rows.text, strict=True) for words in lines_of(text)]
    rng = np.random.default_rng(5)
    lines = [lines[i] for i in rng.permutation(len(lines))]
    chains: list[list[tuple[int, list[str]]]] = []
    for line in lines:
        if chains and len(chains[-1]) == 1 and chains[-1][0][0] != line[0] and rng.random() < SWITCHED:
            chains[-1].append(line)
        else:
            chains.append([line])
    truth = np.concatenate([np.full(len(w), label) for c in chains for label, w in c] or [np.empty(0, int)])
    number: dict[str, int] = {}
    index = np.array([number.setdefault(w, len(number)) for c in chains for _, words in c for w in words], int)
    lengths = np.array([sum(len(w) for _, w in c) for c in chains], int)
    weights = np.zeros((1 << BITS, len(languages)))
    transition = np.zeros((len(languages), len(languages)))
    if len(truth):
        _train(weights, transition, list(number), index, lengths, truth, steps)
    return Model(languages, weights.astype("float32"), transition)


def _train(weights, transition, vocabulary, index, lengths, truth, steps) -> None:
    """Adagrad ascent of the chains' log likelihood, in place."""
    found = [features(w) for w in vocabulary]
    flat, owner = np.concatenate(found), np.repeat(np.arange(len(found)), [len(f) for f in found])
    count = weights.shape[1]
    ends = np.cumsum(lengths) - 1
    inner = np.ones(len(truth), bool)
    inner[ends] = False
    real = np.zeros((count, count))
    np.add.at(real, (truth[:-1][inner[:-1]], truth[1:][inner[:-1]]), 1)
    squares, move_squares = np.full(weights.shape, 1e-8), np.full(transition.shape, 1e-8)
    used = np.unique(flat)
    for _ in range(steps):
        table = np.stack([np.bincount(owner, weights[flat, k], len(found)) for k in range(count)], 1)
        belief, moves = posteriors(table[index], lengths, transition)
        belief[np.arange(len(truth)), truth] -= 1
        by_word = np.stack([np.bincount(index, belief[:, k], len(found)) for k in range(count)], 1)
        slope = np.stack([np.bincount(flat, by_word[owner, k], len(weights)) for k in range(count)], 1)[used] / len(truth)
        slope += 1e-6 * weights[used]
        squares[used] += slope**2
        weights[used] -= 0.2 * slope / np.sqrt(squares[used])
        pull = (moves - real) / len(truth) + 1e-4 * transition
        move_squares += pull**2
        transition -= 0.2 * pull / np.sqrt(move_squares)


def identify(documents: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``certainty``.

    ``score`` is the mean probability of ``lang_pred`` over all words of the
    text. ``certainty`` is the mean of each word's largest probability, so it
    is also high for a text that clearly switches between languages. A text
    that is NULL or has no letter gets ``und`` with 0 for both, and so does
    every text if the model knows no language. Existing columns of these names
    are replaced.
    """
    languages = np.array(model.languages, object)

    def label(texts: list[str | None], cache: dict[str, np.ndarray]) -> list[tuple[str, float, float]]:
        chains = [lines_of(t) if t else [] for t in texts]
        words = [w for doc in chains for line in doc for w in line]
        found = [(UNKNOWN, 0.0, 0.0)] * len(texts)
        if not words or not len(languages):
            return found
        new = list({w for w in words if w not in cache})
        if len(cache) + len(new) > CACHED_WORDS:
            cache.clear()
            new = list(set(words))
        if new:
            cache.update(zip(new, emissions(new, model.emission), strict=True))
        table = np.array([cache[w] for w in words], "float64")
        lengths = np.array([len(line) for doc in chains for line in doc], int)
        belief, _ = posteriors(table, lengths, model.transition)
        sizes = np.array([sum(map(len, doc)) for doc in chains])
        has = np.nonzero(sizes)[0]
        starts = (np.cumsum(sizes) - sizes)[has]
        mean = np.add.reduceat(belief, starts) / sizes[has, None]
        sure = np.add.reduceat(belief.max(1), starts) / sizes[has]
        for i, best, row, certainty in zip(has, mean.argmax(1), mean, sure, strict=True):
            found[i] = languages[best], float(min(1.0, row[best])), float(min(1.0, certainty))
        return found

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        cache: dict[str, np.ndarray] = {}
        for texts in batches:
            found, part, size = [], [], 0
            for t in [*texts, None]:
                part.append(t)
                size += len(t or "") // 6
                if size >= CHUNK_WORDS:
                    found += label(part, cache)
                    part, size = [], 0
            found += label(part, cache)
            yield pd.DataFrame(found[: len(texts)], columns=["lang_pred", "score", "certainty"])

    # So marked, a later filter on the result doesn't make Spark label every text twice.
    found = F.pandas_udf(run, "lang_pred string, score double, certainty double").asNondeterministic()(text)
    return documents.withColumn("_found", found).withColumns(
        {name: F.col(f"_found.{name}") for name in ("lang_pred", "score", "certainty")}).drop("_found")
