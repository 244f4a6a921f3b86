"""Credentials in texts, also those that only give themselves away together.

Some secrets are clear on their own: a long value assigned to ``password``, an
access key, a long hexadecimal string. Others are weak: a short password or a
bare 40-character key looks like anything else, and so do user names and
addresses. They are reported only as a set. An interval join looks for an
identifier and an endpoint near each weak secret, and a secret without both
is left alone; an access key is identifier enough without an endpoint.

Texts are read once, by Spark's own expressions. What follows handles only
the few places that matched.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.corpus import stored


class Kind(NamedTuple):
    """A kind of span: ``pattern`` finds it, and its part ``group`` must have ``least`` characters."""

    name: str
    pattern: str
    group: int
    least: int


_GIVEN = r"""["']?\x20*[:=]\x20*["']?"""
#: Kinds that are secrets on their own.
CLEAR = (
    Kind("assign", rf"(?i:(password|passwd|secret|token|api_?key)){_GIVEN}([A-Za-z0-9+/_.=-]+)", 2, 12),
    Kind("access", "AKIA[A-Z0-9]{14,}", 0, 18),
    Kind("hex", "[0-9a-f]{16,}", 0, 16),
)
#: Kinds that count only together.
WEAK = (
    Kind("identifier", rf"\b(?i:user|user_?name|login|account|client_?id)\b{_GIVEN}([A-Za-z0-9@._+-]+)", 1, 3),
    Kind("secret", rf"(?i:\b(?:password|passwd|pwd|secret|token|api_?key){_GIVEN})[^\s\"',;]{{4,11}}(?![^\s\"',;])"
                   r"|(?<![A-Za-z0-9+/=_-])(?=[a-z0-9+/]*[A-Z])(?=[A-Za-z+/]*[0-9])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_-])", 0, 4),
    Kind("endpoint", rf"\b[a-z][a-z0-9+]{{1,15}}://[^\s\"'<>]+|\b(?i:host|hostname|server|endpoint)\b{_GIVEN}[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", 0, 4),
)
KINDS = CLEAR + WEAK
SPAN = "struct<begin:int,kind:int,end:int>"


def _places(text: Column, number: int, kind: Kind) -> Column:
    """One entry per match: its kind, the characters since the match before, its own length, and whether it counts."""
    whole = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    between = F.split(text, kind.pattern, -1)
    counts = lambda match: F.length(F.regexp_extract(match, kind.pattern, kind.group) if kind.group else match) >= kind.least
    return F.when(F.regexp_like(text, F.lit(kind.pattern)), F.zip_with(whole, F.slice(between, 1, F.size(between) - 1), lambda match, gap: F.struct(
        F.lit(number).alias("kind"), F.length(gap).alias("gap"), F.length(match).alias("size"), counts(match).alias("counts"))))


def _linked(places: DataFrame, reach: int) -> DataFrame:
    """``row``, ``secret``, ``identifier`` and ``endpoint`` of each weak secret with its nearest companions in reach."""
    number = {k.name: i for i, k in enumerate(KINDS)}
    is_a = lambda *names: F.col("kind").isin([number[n] for n in names])
    span = F.struct("begin", "kind", "end")
    scope = F.floor(F.col("begin") / reach)
    # Spans of one kind don't overlap, so their lengths and the reach bound how many can be near a secret.
    secrets = places.where(is_a("secret")).select("row", span.alias("secret"), F.explode(
        F.sequence(scope - 1, F.floor(F.col("end") / reach) + 1)).alias("scope"))
    others = places.where(is_a("identifier", "access", "endpoint")).select("row", span.alias("other"), scope.alias("scope"))
    gap = F.greatest(F.col("other.begin") - F.col("secret.end"), F.col("secret.begin") - F.col("other.end"))
    near = secrets.join(others, ["row", "scope"]).withColumn("gap", gap).where(F.col("gap").between(0, reach))
    nearest = lambda *names: F.min(F.when(F.col("other.kind").isin([number[n] for n in names]), F.struct("gap", "other"))).other
    return near.groupBy("row", "secret").agg(
        nearest("access", "identifier").alias("identifier"), nearest("endpoint").alias("endpoint"), nearest("access").alias("_access"),
    ).select("row", "secret", F.coalesce("_access", "identifier").alias("identifier"), "endpoint").where(
        F.col("identifier").isNotNull() & ((F.col("identifier.kind") == number["access"]) | F.col("endpoint").isNotNull()))


def find_credentials(documents: DataFrame, reach: int = 200, key: str = "doc_id", text: str = "text") -> DataFrame:
    """All credentials of every text: ``key``, ``clear`` and ``spans``.

    Both are arrays of ``kind``, ``begin`` and ``end`` (characters, end
    exclusive) in order of their begin; ``clear`` has only those that are
    secrets on their own. Weak secrets join ``spans`` together with the
    identifier and endpoint found within ``reach`` characters.

    Every row gives one row, also repeated rows and those without a key. NULL
    and empty texts have no spans. Other columns are left out, so their names
    can't clash.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    matches = F.flatten(F.array_compact(F.array(*[_places(content, i, k) for i, k in enumerate(KINDS)])))
    rows = stored(documents.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), matches.alias("matches")))

    before = Window.partitionBy("row", "kind").orderBy("at")
    places = stored(
        rows.select("row", F.posexplode("matches").alias("at", "match")).select("row", "at", "match.*")
        .withColumn("end", F.sum(F.col("gap") + F.col("size")).over(before).cast("int"))
        .where("counts").select("row", "kind", (F.col("end") - F.col("size")).alias("begin"), "end"))

    linked = _linked(places, reach).select("row", F.explode(F.array("secret", "identifier", "endpoint")).alias("span")).where("span is not null")
    clear = places.where(F.col("kind") < len(CLEAR)).select("row", F.struct("begin", "kind", "end").alias("span"))
    spans = clear.unionAll(linked).groupBy("row").agg(F.array_sort(F.collect_set("span")).alias("spans"))

    names = F.array(*[F.lit(k.name) for k in KINDS])
    named = lambda found: F.transform(found, lambda s: F.struct(F.get(names, s.kind).alias("kind"), s.begin.alias("begin"), s.end.alias("end")))
    every = F.coalesce(F.col("spans"), F.array().cast(f"array<{SPAN}>"))
    return rows.select("row", "key").join(spans, "row", "left").select(
        F.col("key").alias(key), named(F.filter(every, lambda s: s.kind < len(CLEAR))).alias("clear"), named(every).alias("spans"))
