"""URL filtering with curated rules and association rules mined from labelled URLs.

Each URL is cut into tokens (host labels, path segments, query keys).
FP-growth finds token combinations that are frequent among labelled URLs, and
the combinations that predict a label with enough confidence become rules. A
rule is indexed under one of its tokens, so a URL meets only rules that share
a token with it. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.corpus import ascii_lower, partitions, stored

URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)(.*)$"
LABEL = "label="


class HostRule(NamedTuple):
    """``verdict`` for a host, its subdomains and every path starting with ``path``."""

    verdict: str
    host: str
    path: str


def with_host_and_path(urls: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (A to Z lower-cased) and ``path``; both are empty for a NULL URL or one without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(F.col(url), URL_PARTS, i), F.lit(""))
    return urls.withColumns({"host": ascii_lower(part(1)), "path": part(2)})


def curated_rule(rules: Sequence[HostRule], field: str) -> Column:
    """Of the longest rule that fits ``host`` and ``path``: its text or its verdict; NULL if none fits."""
    host, path = F.col("host"), F.col("path")
    choices = []
    for rule in sorted(rules, key=lambda r: len(r.host + r.path), reverse=True):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        choices.append(F.when(fits, F.lit(rule.host + rule.path if field == "rule" else rule.verdict)))
    return F.coalesce(*choices, F.lit(None).cast("string"))


def url_tokens(url: str = "url") -> Column:
    """Distinct tokens: ``h:`` host labels, ``p:`` path segments, ``q:`` query keys."""
    query = F.regexp_extract(F.col(url), URL_PARTS, 3)
    keys = F.regexp_extract_all(query, F.lit(r"[?&]([^=&#]+)"), F.lit(1))
    tag = lambda mark, items: F.transform(items, lambda x: F.concat(F.lit(mark), x))
    hosts = F.split(F.col("host"), r"[.:@-]")
    segments = F.split(F.col("path"), "/")
    tokens = F.flatten(F.array(tag("h:", hosts), tag("p:", segments), tag("q:", keys)))
    return F.array_distinct(F.filter(tokens, lambda x: x.isNotNull() & (F.length(x) > 2)))


def mine_rules(labelled: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """Association rules (``tokens``, ``label``, ``confidence``, ``support``) from ``tokens`` and ``label``.

    A rule is dropped when one with fewer tokens, all among its own, predicts
    the same label at least as confidently.
    """
    items = labelled.select(F.array_append("tokens", F.concat(F.lit(LABEL), "label")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence,
                     numPartitions=partitions(labelled.sparkSession)).fit(items)
    rules = model.associationRules.where(
        F.col("consequent")[0].startswith(LABEL) & ~F.exists("antecedent", lambda x: x.startswith(LABEL))
    ).select(
        F.array_sort("antecedent").alias("tokens"),
        F.substring(F.col("consequent")[0], len(LABEL) + 1, 1 << 20).alias("label"),
        "confidence", "support",
    )
    # A more general rule shares a token with the special one, so they meet under that token.
    general = rules.select(F.explode("tokens").alias("t"), F.col("tokens").alias("g"), F.col("label"),
                           F.col("confidence").alias("gc"))
    special = rules.select(F.explode("tokens").alias("t"), "tokens", "label", "confidence")
    covered = special.join(general, ["t", "label"]).where(
        (F.size("g") < F.size("tokens")) & (F.col("gc") >= F.col("confidence"))
        & (F.size(F.array_except("g", "tokens")) == 0)
    ).select("tokens", "label").distinct()
    return rules.join(covered, ["tokens", "label"], "left_anti")


def predicted(token_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """For each distinct ``tokens``, the ``label`` of its most confident matching rule, if any matches.

    Ties go to higher support, then more tokens, then ``allow``.
    """
    index = rules.select(F.col("tokens")[0].alias("t"), F.col("tokens").alias("need"), "label", "confidence",
                         "support")
    best = F.max_by("label", F.struct("confidence", "support", F.size("need"),
                                      F.when(F.col("label") == "allow", 1).otherwise(0)))
    return (
        token_sets.select("tokens", F.explode("tokens").alias("t"))
        .join(index, "t")
        .where(F.size(F.array_except("need", "tokens")) == 0)
        .groupBy("tokens").agg(best.alias("_mined"))
    )


def filter_urls(
    pages: DataFrame,
    rules: Sequence[HostRule],
    min_support: float = 0.01,
    min_confidence: float = 0.8,
    default: str = "allow",
) -> DataFrame:
    """Every page with ``host``, ``path``, the curated ``rule`` that fits (or NULL) and a ``verdict``.

    URLs that a curated rule decides are the labelled examples from which
    rules for the others are mined. A URL that nothing matches, a NULL or an
    unusable one gets ``default``. Columns named like the added ones are
    replaced; repeated rows stay.
    """
    judged = with_host_and_path(pages).withColumns(
        {"rule": curated_rule(rules, "rule"), "verdict": curated_rule(rules, "verdict"), "_tokens": url_tokens()}
    )
    labelled = judged.where(F.col("rule").isNotNull()).select(F.col("_tokens").alias("tokens"),
                                                              F.col("verdict").alias("label"))
    mined = stored(mine_rules(labelled, min_support, min_confidence))
    # The support limit bounds how many tokens can be in rules. Sets of these alone repeat a lot, so each is matched once.
    known = [r.t for r in mined.select(F.explode("tokens").alias("t")).distinct().collect()]
    judged = judged.withColumn("_tokens", F.array_sort(F.array_intersect("_tokens", F.array(*map(F.lit, known)).cast("array<string>"))))
    open_sets = judged.where(F.col("rule").isNull()).select(F.col("_tokens").alias("tokens")).distinct()
    found = predicted(open_sets, mined).withColumnRenamed("tokens", "_tokens")
    return (
        judged.join(found, "_tokens", "left")
        .withColumn("verdict", F.coalesce("verdict", "_mined", F.lit(default)))
        .drop("_tokens", "_mined")
    )
