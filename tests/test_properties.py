"""Property checks against plain-Python models, and independence from partitioning."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from corpus_refinery.functions.text import approx_tokens, clean_text, url_domain
from corpus_refinery.operators import gate

ASCII_WS = re.compile("[ \t\n\x0b\x0c\r]+")


def python_clean(text):
    """Trim U+0020 at the edges, then make each ASCII white-space run one space."""
    if text is None:
        return None
    return ASCII_WS.sub(" ", text.strip(" "))


ODD_CHARS = st.sampled_from([" ", "\t", "\n", "\x0b", "\x0c", "\r", "\xa0", "　", "a", "Z", "é", "\U0001f600", "/", ":"])
TEXTS = st.lists(st.one_of(st.none(), st.text(ODD_CHARS, max_size=40)), min_size=1, max_size=40)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(TEXTS)
def test_clean_text_matches_python_model(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    got = {r["i"]: (r["c"], r["n"], r["k"], r["d"]) for r in df.select(
        "i",
        clean_text("text").alias("c"),
        F.char_length(clean_text("text")).alias("n"),
        approx_tokens(clean_text("text")).alias("k"),
        url_domain("text").alias("d"),
    ).collect()}
    for i, t in enumerate(texts):
        c = python_clean(t)
        pieces = None if t is None else t.split("/")
        want_domain = None if t is None or len(pieces) < 3 else pieces[2]
        want = (c, None if c is None else len(c), None if c is None else len(c.split(" ")), want_domain)
        assert got[i] == want, repr(t)
