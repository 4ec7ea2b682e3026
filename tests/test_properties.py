"""Property tests: text cleaning agrees with a plain Python statement of the same rule."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from arearank.functions.text import parse_money, title_name

WHITE = " \t\n\x0b\f\r"


def money_rule(text):
    if text is None:
        return None
    cleaned = "".join(ch for ch in text if ch not in "$,|-").strip(WHITE)
    if cleaned == "":
        return None
    try:
        return float(cleaned)
    except ValueError:
        return None


def title_rule(text):
    if text is None:
        return None
    words = re.split(f"([{WHITE}]+)", text.strip(WHITE).lower())
    return "".join(w[:1].upper() + w[1:] for w in words)


money_text = st.one_of(
    st.none(),
    st.text(alphabet="0123456789$,|- \t.", max_size=14),
)
name_text = st.one_of(st.none(), st.text(alphabet="abcXYZ -/\t", max_size=16))


@settings(max_examples=60, deadline=None)
@given(st.lists(money_text, min_size=1, max_size=40))
def test_parse_money_matches_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_money("s")).collect()]
    assert got == [money_rule(t) for t in texts]


@settings(max_examples=60, deadline=None)
@given(st.lists(name_text, min_size=1, max_size=40))
def test_title_name_matches_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(title_name("s")).collect()]
    assert got == [title_rule(t) for t in texts]
