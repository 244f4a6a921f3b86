"""Property tests: column expressions agree with plain Python on random text."""

from __future__ import annotations

import re
from decimal import Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerline.functions.text import title_case, upper_trim
from ledgerline.operators.derive import coerce_nullable_key

# Letters of several scripts, digits, blanks and the punctuation names carry.
ALPHABET = "abcXYZéÉöÖøØłŁßçÇñ0129 -'&./_,()"
WORD = re.compile(r"[^\W_]+")


def python_title(s: str | None) -> str | None:
    if s is None:
        return None
    def cap(word: str) -> str:
        first = word[0].upper() if len(word[0].upper()) == 1 else word[0]
        return first + word[1:].lower()

    return WORD.sub(lambda m: cap(m[0]), s.strip(" "))


def python_key(s: str | None) -> int | None:
    if s is None:
        return None
    try:
        d = Decimal(s.strip(" "))
    except InvalidOperation:
        return None
    if not d.is_finite():
        return None
    return int(d)


texts = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=30)), min_size=1, max_size=60)


@settings(max_examples=15, deadline=None)
@given(texts)
def test_title_and_upper_case_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select(title_case("s").alias("t"), upper_trim("s").alias("u"), title_case(title_case("s")).alias("tt")).collect()
    for v, r in zip(values, rows):
        assert r.t == python_title(v)
        assert r.u == (None if v is None else v.strip(" ").upper())
        assert r.tt == r.t


keys = st.lists(
    st.one_of(
        st.none(),
        st.integers(-10**12, 10**12).map(lambda i: f"{i}.0"),
        st.integers(0, 10**6).map(str),
        st.sampled_from(["", " ", "n/a", "UNK", "-", " 7 ", "12.00"]),
    ),
    min_size=1,
    max_size=60,
)


@settings(max_examples=15, deadline=None)
@given(keys)
def test_key_repair_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "k string")
    got = [r[0] for r in df.select(coerce_nullable_key("k")).collect()]
    assert got == [python_key(v) for v in values]
