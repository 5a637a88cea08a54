"""Approximate aggregates and samples against exact answers computed by brute force."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from corpus_refinery.operators import audit, gate, sampling, sketches
from corpus_refinery.plans import lake_queries
from tests.helpers import bronze, doc


def exact_silver(spark, folder):
    return gate.silver_with_length(spark.read.parquet(f"{folder}/web_docs.parquet"))


def test_approx_distinct_within_five_percent(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        est = lake_queries.approx_distinct_domains(spark, folder).first()["distinct_domains"]
        domains = {r["url"].split("/")[2] for r in exact_silver(spark, folder).select("url").collect() if r["url"] and len(r["url"].split("/")) > 2}
        assert abs(est - len(domains)) <= 0.05 * len(domains)


def _rank_ok(values, q, v, slack):
    values = sorted(values)
    n = len(values)
    lo = sum(1 for x in values if x < v)
    hi = sum(1 for x in values if x <= v)
    return v in values and lo - slack <= q * n <= hi + slack


def test_length_quantiles_rank_error(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        lengths = [r["cleaned_length"] for r in exact_silver(spark, folder).select("cleaned_length").collect()]
        got = lake_queries.approx_length_quantiles(spark, folder).orderBy("quantile").collect()
        assert [r["quantile"] for r in got] == [0.5, 0.9, 0.99]
        assert [r["value"] for r in got] == sorted(r["value"] for r in got)
        for r in got:
            assert _rank_ok(lengths, r["quantile"], r["value"], 0.01 * len(lengths))


def test_score_quantiles_by_dump(spark, sf001):
    silver = exact_silver(spark, sf001)
    known = {r["dump"] for r in spark.read.parquet(f"{sf001}/crawl_dumps.parquet").collect()}
    scores = defaultdict(list)
    for r in silver.select("dump", "score").collect():
        if r["dump"] in known and r["score"] is not None:
            scores[r["dump"]].append(r["score"])
    got = lake_queries.approx_score_quantiles_by_dump(spark, sf001).collect()
    assert {r["dump"] for r in got} == set(scores)
    for r in got:
        slack = max(1, 0.01 * len(scores[r["dump"]]))
        assert r["median_score"] <= r["p90_score"]
        assert _rank_ok(scores[r["dump"]], 0.5, r["median_score"], slack)
        assert _rank_ok(scores[r["dump"]], 0.9, r["p90_score"], slack)


def test_review_sample_size_and_repeatability(spark, sf001):
    silver = exact_silver(spark, sf001)
    n = silver.count()
    first = lake_queries.review_sample(spark, sf001)
    rows = Counter(tuple(r) for r in first.collect())
    again = Counter(tuple(r) for r in lake_queries.review_sample(spark, sf001).collect())
    assert rows == again
    assert abs(sum(rows.values()) - 0.01 * n) <= 4 * math.sqrt(0.01 * 0.99 * n) + 1
    pool = Counter(tuple(r) for r in silver.select("id", "shard", "url", "cleaned_text").collect())
    assert not rows - pool


def test_review_sample_fraction_on_large_input(spark):
    df = spark.range(200_000).withColumn("cleaned_text", F.lit("t"))
    n = sampling.review_sample(df, 0.01, seed=3).count()
    assert abs(n - 2000) <= 4 * math.sqrt(0.01 * 0.99 * 200_000) + 1


def test_stratified_sample_exact_counts_with_hot_domain(spark):
    rows = [doc(id=f"hot{i}", url="https://hot.example.org/p") for i in range(400)]
    rows += [doc(id=f"w{i}", url=f"https://warm{i % 3}.example.org/p") for i in range(9)]
    rows += [doc(id="lone", url="https://lone.example.org/p"), doc(id="nohost", url="nohost")]
    rows += [doc(id="hot0", url="https://hot.example.org/p")]  # a repeated row
    silver = gate.silver_rows(bronze(spark, rows))
    picked = sampling.stratified_sample(silver, per_group=5, seed=5).collect()
    per = Counter(r["domain"] for r in picked)
    assert per == {"hot.example.org": 5, "warm0.example.org": 3, "warm1.example.org": 3, "warm2.example.org": 3, "lone.example.org": 1}
    pool = Counter((r["url"].split("/")[2], r["id"], r["cleaned_text"]) for r in silver.collect() if len(r["url"].split("/")) > 2)
    assert not Counter((r["domain"], r["id"], r["cleaned_text"]) for r in picked) - pool
    again = sampling.stratified_sample(silver, per_group=5, seed=5).collect()
    assert sorted(map(tuple, picked)) == sorted(map(tuple, again))


def test_heavy_hitters_exact_counts(spark):
    rows = [doc(id=f"h{i}", url="https://hot.example.org/p") for i in range(30)]
    rows += [doc(id=f"t{i}", url=f"https://t{i}.example.org/p") for i in range(70)]
    got = {r["domain"]: (r["estimated_rows"], r["share"]) for r in sketches.heavy_hitter_domains(bronze(spark, rows), 0.02).collect()}
    assert got == {"hot.example.org": (30, 0.3)}


def test_latest_audit_run_brute_force(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        raw = spark.read.parquet(f"{folder}/run_audit.parquet")
        got = {(r["job_name"], r["env_mode"]): r for r in audit.latest_runs(raw).collect()}
        best = {}
        for r in raw.collect():
            ts = dt.datetime.fromisoformat(r["execution_timestamp"].replace("+00:00", ""))
            key = (r["job_name"], r["env_mode"])
            if key not in best or ts > best[key][0]:
                best[key] = (ts, r)
        assert set(got) == set(best)
        for key, (ts, r) in best.items():
            assert got[key]["executed_at"] == ts
            assert (got[key]["status"], got[key]["records_processed_clean"]) == (r["status"], r["records_processed_clean"])


def test_capped_batch_query_is_sub_multiset(spark, sf001):
    got = Counter(tuple(r) for r in lake_queries.capped_batch(spark, sf001).collect())
    src = Counter(tuple(r) for r in spark.read.parquet(f"{sf001}/web_docs.parquet").collect())
    assert sum(got.values()) == min(10_000, sum(src.values()))
    assert not got - src


def test_repeatable_cap_takes_first_rows(spark):
    rows = [doc(id=f"r{i:02d}") for i in range(20)] + [doc(id=None)]
    df = bronze(spark, rows)
    got = [r["id"] for r in sampling.capped_batch(df, 3, repeatable=True).collect()]
    assert got == [None, "r00", "r01"]


def test_dead_letter_rows_query(spark, sf001):
    dlq = lake_queries.dead_letter_rows(spark, sf001)
    refined = gate.refine(spark.read.parquet(f"{sf001}/web_docs.parquet"), with_failed_rules=True)
    want = Counter((r["id"], r["landed_at"], tuple(r["failed_rules"])) for r in refined.filter(~F.col("accepted")).collect())
    got = dlq.collect()
    assert Counter((r["id"], r["landed_at"], tuple(r["failed_rules"])) for r in got) == want
    assert len({r["rejected_at"] for r in got}) == 1


def test_silver_run_audit_query(spark, sf001):
    row = lake_queries.silver_run_audit(spark, sf001).collect()
    assert len(row) == 1
    total = spark.read.parquet(f"{sf001}/web_docs.parquet").count()
    assert row[0]["records_processed_clean"] + row[0]["records_rejected_dlq"] == total
    assert row[0]["env_mode"] == "PROD" and row[0]["status"] == "SUCCESS"
    dt.datetime.fromisoformat(row[0]["execution_timestamp"])


def test_upsert_query_brute_force(spark, sf001):
    got = {r["id"]: r for r in lake_queries.silver_upsert_by_id(spark, sf001).collect()}
    silver = gate.silver_rows(spark.read.parquet(f"{sf001}/web_docs.parquet")).collect()
    best = {}
    for r in silver:
        if r["id"] not in best or r["landed_at"] > best[r["id"]]["landed_at"]:
            best[r["id"]] = r
    assert set(got) == set(best)
    assert all(got[k]["landed_at"] == v["landed_at"] for k, v in best.items())


def test_stream_dedupe_query_brute_force(spark, odd_dir):
    got = {r["id"]: r for r in lake_queries.stream_dedupe_by_id(spark, odd_dir).collect()}
    best = {}
    for r in spark.read.parquet(f"{odd_dir}/web_docs.parquet").collect():
        if r["id"] is not None and (r["id"] not in best or r["landed_at"] < best[r["id"]]["landed_at"]):
            best[r["id"]] = r
    assert set(got) == set(best)
    assert all(got[k]["landed_at"] == v["landed_at"] for k, v in best.items())
