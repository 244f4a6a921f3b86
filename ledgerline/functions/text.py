"""Text normalisation expressions used by the dimension cleaning jobs.

All of them are plain Catalyst expressions, so they run inside the JVM and
never ship rows to Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A run of letters or digits in any script, or a run of anything else.
_RUNS = r"[\p{L}\p{N}]+|[^\p{L}\p{N}]+"
_STARTS_ALNUM = r"^[\p{L}\p{N}]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def upper_trim(c: Column | str) -> Column:
    """Strip leading and trailing spaces, then upper-case."""
    return F.upper(F.trim(_col(c)))


def title_case(c: Column | str) -> Column:
    """Strip leading and trailing spaces, then capitalise every word.

    A word is a maximal run of letters and digits in any script; its first
    character is upper-cased (kept as it is when its upper case is several
    letters, as for ß, so cleaning stays idempotent) and the rest
    lower-cased, but for İ, whose lower case would split the word the next
    time. Every other character stays as it is, so ``o'brien-lee`` becomes ``O'Brien-Lee``. Spark's own
    ``initcap`` only splits on white space, which is why this exists.
    NULL stays NULL and an empty string stays empty.
    """
    parts = F.regexp_extract_all(F.trim(_col(c)), F.lit(_RUNS), 0)

    def first_upper(p: Column) -> Column:
        # A first letter whose upper case is several letters (such as ß) is
        # kept, so that cleaning twice gives the same text as cleaning once.
        up = F.upper(p.substr(1, 1))
        return F.when(F.length(up) == 1, up).otherwise(p.substr(1, 1))

    def lower_rest(rest: Column) -> Column:
        return F.array_join(F.transform(F.split(rest, "İ"), F.lower), "İ")

    capped = F.transform(
        parts,
        lambda p: F.when(
            p.rlike(_STARTS_ALNUM),
            F.concat(first_upper(p), lower_rest(p.substr(2, 1 << 30))),
        ).otherwise(p),
    )
    return F.array_join(capped, "")
