"""Normalization, domain, token and gate semantics on small hand-made rows, odd ones included."""

from __future__ import annotations

from itertools import product

import pytest
from pyspark.sql import functions as F

from corpus_refinery.functions.text import approx_tokens, char_length, clean_text, longer_than, url_domain
from corpus_refinery.operators import gate
from corpus_refinery.schema import REJECTION_REASON

NORMALIZE_CASES = [
    (" a  b ", "a b", 3, 2),
    ("\na b\n", " a b ", 5, 4),
    ("a\x0bb", "a b", 3, 2),
    ("a\xa0b", "a\xa0b", 3, 1),
    ("a　b", "a　b", 3, 1),
    ("", "", 0, 1),
    ("\t\n", " ", 1, 2),
    ("a\U0001f600é", "a\U0001f600é", 4, 1),
    ("x\r\ny\f z", "x y z", 5, 3),
    (None, None, None, None),
]


def test_normalization_cases(spark):
    df = spark.createDataFrame([(t,) for t, *_ in NORMALIZE_CASES], "text string")
    out = df.select(
        "text",
        clean_text("text").alias("c"),
        char_length(clean_text("text")).alias("n"),
        approx_tokens(clean_text("text")).alias("t"),
    ).collect()
    got = {(r["text"],): (r["c"], r["n"], r["t"]) for r in out}
    for text, cleaned, length, tokens in NORMALIZE_CASES:
        assert got[(text,)] == (cleaned, length, tokens), text


def test_normalization_laws(spark):
    texts = ["  lead", "trail\t", "\x0b\x0bmid  dle\r\n", "plain", " nbsp ", " \t \n "]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    for row in df.select("text", clean_text("text").alias("c")).collect():
        c = row["c"]
        assert not any(ch in c for ch in "\t\n\x0b\x0c\r")
        assert "  " not in c
        assert len(c) <= len(row["text"])


@pytest.mark.parametrize(
    "url,domain",
    [
        ("https://a.com/x", "a.com"),
        ("https://A.com:8080/x", "A.com:8080"),
        ("http://u:p@a.com/", "u:p@a.com"),
        ("https://a.com?q=1", "a.com?q=1"),
        ("a.com/x/y", "y"),
        ("file:///x", ""),
        ("a.com", None),
        ("a.com/", None),
        (None, None),
    ],
)
def test_url_domain(spark, url, domain):
    row = spark.createDataFrame([(url,)], "url string").select(url_domain("url").alias("d")).first()
    assert row["d"] == domain


# Gate rows: (id, text, int_score, expected verdict).
GATE_CASES = [
    ("a", "x" * 201, 0, True),
    ("b", "x" * 201, 5, True),
    ("c", "x" * 200, 3, False),
    ("d", "  " + "x" * 200 + "  ", 3, False),
    ("e", "x" * 200 + "\n", 3, True),
    ("f", "x" * 100 + " " * 50 + "x" * 99, 3, False),
    ("g", "\U0001f600" * 200, 3, False),
    (None, "x" * 201, 3, False),
    ("h", None, 3, False),
    ("i", "x" * 201, -1, False),
    ("j", "x" * 201, 6, False),
    ("k", "x" * 201, None, None),
    ("l", "x" * 10, None, False),
]


@pytest.fixture()
def gate_rows(spark):
    return spark.createDataFrame(GATE_CASES, "id string, text string, int_score bigint, expected boolean")


def test_three_valued_verdict(gate_rows):
    out = gate.refine(gate_rows, with_failed_rules=True).collect()
    for r in out:
        assert r["verdict"] == r["expected"], r["id"]
        assert r["accepted"] == bool(r["expected"])
        assert (r["failed_rules"] == []) == (r["expected"] is True)


def test_failed_rules_order_and_nulls(gate_rows):
    rows = {r["id"]: r["failed_rules"] for r in gate.refine(gate_rows, with_failed_rules=True).collect()}
    assert rows["h"] == ["text_not_null", "min_length"]
    assert rows["k"] == ["score_range"]
    assert rows["l"] == ["min_length", "score_range"]
    assert rows[None] == ["id_not_null"]


def test_unknown_verdicts_are_rejected_by_default(gate_rows):
    refined = gate.refine(gate_rows, with_failed_rules=True)
    accepted = refined.filter(F.col("accepted")).count()
    rejected = gate.rejected_rows(refined).count()
    dropped = gate.rejected_rows(refined, on_unknown="drop").count()
    assert accepted + rejected == len(GATE_CASES)
    assert rejected - dropped == 1
    reasons = {r["rejection_reason"] for r in gate.rejected_rows(refined).collect()}
    assert reasons == {REJECTION_REASON}


def test_rejected_at_is_one_instant(gate_rows):
    refined = gate.refine(gate_rows, with_failed_rules=True)
    assert gate.rejected_rows(refined).select("rejected_at").distinct().count() == 1


def test_audit_time_forms(spark):
    from corpus_refinery.functions.timeparse import parse_audit_time, parse_crawl_date

    values = [
        "2026-04-15T01:45:11.654309",
        "2026-04-15T01:45:11+00:00",
        "2026-04-15 01:45:11",
        "2026-04-15T01:45:11+05:00",
        "2026-04-15",
        "yesterday",
        None,
    ]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r["p"] for r in df.select(parse_audit_time("t").alias("p")).collect()]
    import datetime as dt

    assert got[:3] == [dt.datetime(2026, 4, 15, 1, 45, 11, 654309), dt.datetime(2026, 4, 15, 1, 45, 11), dt.datetime(2026, 4, 15, 1, 45, 11)]
    assert got[3:] == [None, None, None, None]
    dates = ["2019-08-21T10:00:00Z", "2019-08-21", "2019-02-30T00:00:00Z", "2019-08-21t10:00:00z", " 2019-08-21T10:00:00Z", None]
    parsed = [r["p"] for r in spark.createDataFrame([(d,) for d in dates], "d string").select(parse_crawl_date("d").alias("p")).collect()]
    assert parsed == [dt.datetime(2019, 8, 21, 10, 0, 0), None, None, None, None, None]


def test_every_white_space_run_becomes_one_space(spark):
    runs = ["".join(r) for n in (1, 2, 3) for r in product(" \t\n\x0b\f\r", repeat=n)]
    found = spark.createDataFrame([(f"a{r}b{r}{r}c d",) for r in runs], "text string").select(clean_text("text").alias("c")).distinct().collect()
    assert [r["c"] for r in found] == ["a b c d"]


@pytest.mark.parametrize("sign", ["a", "é", "語", "😀"])
def test_length_rule_counts_code_points(spark, sign):
    rows = [(n, sign * n) for n in (0, 50, 51, 200, 201, 801)] + [(None, None)]
    found = spark.createDataFrame(rows, "n int, text string").select("n", longer_than("text", 200).alias("long")).collect()
    assert {r["n"]: r["long"] for r in found} == {n: None if n is None else n > 200 for n, _ in rows}
