"""Vector search, near duplicates and URL rules against brute-force answers on small odd tables."""

from __future__ import annotations

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from corpus_refinery.llm import simhash, url_filter, vector_search


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = {i: rng.normal(0, 0.2, 12).tolist() for i in range(300)}
    vectors |= {i: vectors[7] for i in range(300, 320)}  # ties
    rows = [(i, v, "x") for i, v in vectors.items()]
    odd = [(900, None, "x"), (910, [0.1, None] * 6, "x"), (920, [float("nan")] * 12, "x"), (930, [float("inf")] * 12, "x"), (940, [], "x"), (None, [0.5] * 12, "x")]
    df = spark.createDataFrame([*rows, *odd, rows[4]], "vec_id long, embedding array<double>, score string")
    got = vector_search.top_k(df, F.col("vec_id") % 10 == 0, k=5, candidate_rows=64, query_rows=10).collect()
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v in vectors.items()}
    expected = []
    for q in (i for i in vectors if i % 10 == 0):
        scored = sorted((-int(whole[q] @ whole[i]), i) for i in vectors if i != q)[:5]
        expected += [(q, k, i, -s) for k, (s, i) in enumerate(scored, 1)]
    assert sorted(map(tuple, got)) == sorted(expected)


def test_repeated_rows_take_one_place(spark):
    rows = [(0, [1.0, 0.0]), *[(1, [9.0, 0.0])] * 40, (1, [2.0, 0.0]), *[(i, [9.0 - i, 0.0]) for i in range(2, 8)]]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = vector_search.top_k(df, F.col("vec_id") == 0, k=5).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in got] == [(1, 9 * 65536), *[(i, (9 - i) * 65536) for i in range(2, 6)]]


def test_top_k_of_few_and_no_rows(spark):
    df = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (2, [1.0, 1.0])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in vector_search.top_k(df, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 256 * 512)]
    assert vector_search.top_k(df.where("false"), F.lit(True)).count() == 0


def test_scores_beyond_double_precision_stay_exact():
    q, x = np.array([[2.0**30, 3.0]]), np.array([[2.0**30, 5.0]])
    assert vector_search.exact_scores(q, x).tolist() == [2**60 + 15]
    assert vector_search.exact_scores(q * 2.0**20, x * 2.0**20).tolist() == [2**63 - 1]


def slow_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(prints: dict[int, int], radius: int) -> dict[int, int]:
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= radius and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(5)
    # Invented words; copies, texts changed in one word, and odd texts.
    words = [f"w{i}" for i in range(500)]
    texts: list[str | None] = [" ".join(rng.choices(words, k=200)) for _ in range(12)]
    for t in texts[:6]:
        for _ in range(4):
            changed = t.split()
            changed[rng.randrange(200)] = "Other"
            texts.append("\t".join(changed))
    texts += [texts[0], texts[0], None, "", " \n ", "one", "ONE", "two words", "naïve CAFÉ é"]
    df = spark.createDataFrame([(i, t, "c") for i, t in enumerate(texts)], "doc_id long, text string, component_id string")
    prints = {i: slow_fingerprint(t) for i, t in enumerate(texts)}
    groups = slow_groups(prints, 4)
    got = {r["doc_id"]: (int(r["fingerprint"], 16), r["component_id"]) for r in simhash.near_duplicates(df).collect()}
    assert got == {i: (prints[i], groups[i]) for i in prints}
    kept = simhash.keep_one_per_group(df)
    assert kept.columns == df.columns and {r["doc_id"] for r in kept.collect()} == set(groups.values())


def test_links_span_tiles_and_chains(spark):
    rng = np.random.default_rng(1)
    values = set()
    for start in rng.integers(0, 2**62, 5).tolist():
        for _ in range(60):  # a chain of near neighbours, whose ends are far apart
            values.add(start)
            start ^= 1 << int(rng.integers(0, 62)) | 1 << int(rng.integers(0, 62))
    df = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    links = [tuple(r) for r in simhash.fingerprint_links(df, 4, tile_rows=7).collect()]
    assert all(0 < (a ^ b).bit_count() for a, b in links)
    from corpus_refinery.llm.components import component_labels

    labels = {r["node"]: r["component"] for r in component_labels(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = slow_groups(dict(zip(sorted(values), sorted(values), strict=True)), 4)
    assert {v: labels.get(v, v) for v in values} == expected


def test_no_documents(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(df).count() == 0


RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/es/"), ("block", "a.net", "/e"), ("block", "org", "")]


def slow_verdict(url: str | None) -> tuple:
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    host = "".join(c.lower() if c.isascii() else c for c in rest[:end])
    path = rest[end:].split("?")[0].split("#")[0]
    fits = [r for r in RULES if (host == r[1] or host.endswith("." + r[1])) and path.startswith(r[2])]
    best = max(fits, key=lambda r: (len(r[1]) + len(r[2]), len(r[1])), default=None)
    return host, path, best and best[1] + best[2], best[0] if best else "allow"


def test_url_rules_match_brute_force(spark):
    urls = ["http://EXAMPLE.com/en/1?x=/es/", "https://www.example.com/en/", "http://b.www.example.com/en/a/b#c", "http://example.com", "http://com/", "http://a.net/es/1", "http://b.a.net/ex", "http://net/es", "ftp://x.org", "http://notexample.com/en/2", "x.com/en/", "", None, "http://?q", "http://É.com/\n/en/", "a://b://c.com/", "http://x..com/y", "http://example.com//en/"]
    df = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r["page_id"]: tuple(r)[1:] for r in url_filter.judge_urls(df, [url_filter.Entry(*r) for r in RULES]).collect()}
    assert got == {i: slow_verdict(u) for i, u in enumerate(urls)}
