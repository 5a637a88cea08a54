"""Streaming jobs: results equal the batch answers, across restarts and arrival orders."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from corpus_refinery.operators import gate, profiles
from corpus_refinery.schema import BRONZE_COLUMNS, SILVER_COLUMNS
from corpus_refinery.streaming import jobs as streams
from tests.helpers import bronze, doc, sample_bronze


def rows_of(df, cols):
    return Counter(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def arrive(df, folder, name):
    df.coalesce(1).write.parquet(f"{folder}/{name}")


def test_refine_stream_survives_restart(spark, scratch):
    src = sample_bronze(spark)
    incoming = f"{scratch}/incoming"
    arrive(src.filter(F.col("shard") == "s-b.parquet"), incoming, "b1")
    silver, dlq, ckpt = f"{scratch}/silver", f"{scratch}/dlq", f"{scratch}/ckpt"
    streams.refine_stream(streams.read_bronze_stream(spark, incoming), silver, dlq, ckpt)
    arrive(src.filter(F.col("shard") == "s-a.parquet"), incoming, "a1")
    streams.refine_stream(streams.read_bronze_stream(spark, incoming), silver, dlq, ckpt)
    streams.refine_stream(streams.read_bronze_stream(spark, incoming), silver, dlq, ckpt)
    got = spark.read.parquet(silver).select(*SILVER_COLUMNS)
    assert rows_of(got, SILVER_COLUMNS) == rows_of(gate.silver_rows(src), SILVER_COLUMNS)
    assert spark.read.parquet(dlq).count() == src.count() - got.count()


def test_dedupe_stream_is_order_independent(spark, scratch):
    t0 = dt.datetime(2026, 3, 1)
    late_first = [doc(id="a", int_score=4, landed_at=t0 + dt.timedelta(days=3)), doc(id=None), doc(id="b", landed_at=t0)]
    early_later = [doc(id="a", int_score=2, landed_at=t0), doc(id="b", landed_at=t0 + dt.timedelta(days=1)), doc(id="B", landed_at=t0)]
    incoming, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    arrive(bronze(spark, late_first), incoming, "1")
    streams.dedupe_stream(streams.read_bronze_stream(spark, incoming), out, ckpt)
    arrive(bronze(spark, early_later), incoming, "2")
    streams.dedupe_stream(streams.read_bronze_stream(spark, incoming), out, ckpt)
    got = {r["id"]: (r["int_score"], r["landed_at"]) for r in streams.read_dedupe(spark.read.parquet(f"{incoming}/*"), out).collect()}
    assert got == {"a": (2, t0), "b": (3, t0), "B": (3, t0)}
    assert "text" not in spark.read.parquet(out).columns


def test_hourly_counts_match_batch(spark, scratch):
    src = sample_bronze(spark)
    incoming, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    arrive(src, incoming, "1")
    streams.hourly_counts_stream(streams.read_bronze_stream(spark, incoming), out, ckpt)
    got = streams.latest_per_key(spark, out, ["window_start"]).collect()
    refined = gate.refine(src).collect()
    want = Counter()
    acc = Counter()
    for r in refined:
        hour = r["landed_at"].replace(minute=0, second=0, microsecond=0)
        want[hour] += 1
        acc[hour] += int(r["accepted"])
    assert {r["window_start"]: (r["rows"], r["accepted"], r["rejected"]) for r in got} == {
        h: (n, acc[h], n - acc[h]) for h, n in want.items()
    }
    assert all(r["window_end"] - r["window_start"] == dt.timedelta(hours=1) for r in got)


def test_daily_drift_flags_and_alerts(spark, scratch):
    t0 = dt.datetime(2026, 3, 1, 8)
    rows = [doc(id="a", int_score=5, landed_at=t0), doc(id="b", text="short", landed_at=t0 + dt.timedelta(days=1))]
    incoming, out, alerts, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/alerts", f"{scratch}/ckpt"
    arrive(bronze(spark, rows), incoming, "1")
    streams.daily_drift_stream(streams.read_bronze_stream(spark, incoming), out, alerts, ckpt, min_length=10.0)
    got = {r["day"]: r for r in streams.latest_per_key(spark, out, ["day"]).collect()}
    first, second = got[dt.date(2026, 3, 1)], got[dt.date(2026, 3, 2)]
    assert (first["documents"], first["quality_passed"], first["length_passed"]) == (1, True, True)
    assert (second["documents"], second["avg_quality"], second["avg_char_length"]) == (0, 0.0, 0.0)
    assert not second["quality_passed"] and not second["length_passed"]
    assert [r["day"] for r in spark.read.parquet(alerts).collect()] == [dt.date(2026, 3, 2)]


def test_domain_profile_stream_equals_batch(spark, scratch):
    src = sample_bronze(spark)
    incoming, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    arrive(src.filter(F.col("shard") == "s-a.parquet"), incoming, "1")
    streams.domain_profile_stream(streams.read_bronze_stream(spark, incoming), out, ckpt)
    arrive(src.filter(F.col("shard") == "s-b.parquet"), incoming, "2")
    streams.domain_profile_stream(streams.read_bronze_stream(spark, incoming), out, ckpt)
    cols = ["domain", "total_documents", "avg_tokens_per_doc", "avg_educational_score"]
    want = profiles.domain_profile(gate.silver_rows(src))
    assert rows_of(streams.latest_per_key(spark, out, ["domain"]), cols) == rows_of(want, cols)


def test_domain_profile_stream_stores_only_changed_domains(spark, scratch):
    incoming, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    pages = {"1": ["https://a.example/1", "https://a.example/2", "https://b.example/1", None, None], "2": ["https://b.example/2"], "3": []}
    for name, urls in pages.items():
        arrive(bronze(spark, [doc(id=f"{name}-{i}", url=url) for i, url in enumerate(urls)]), incoming, name)
        streams.domain_profile_stream(streams.read_bronze_stream(spark, incoming), out, ckpt)
    stored = spark.read.parquet(out).groupBy("domain").count().collect()
    assert {r["domain"]: r["count"] for r in stored} == {"a.example": 1, "b.example": 1, None: 1}


def test_file_landing_stream_lands_each_file_once(spark, scratch):
    src = sample_bronze(spark)
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/bronze", f"{scratch}/ckpt"
    arrive(src.filter(F.col("shard") == "s-a.parquet"), landing, "s-a")
    streams.land_files_stream(spark, landing, out, ckpt)
    streams.land_files_stream(spark, landing, out, ckpt)
    arrive(src.filter(F.col("shard") == "s-b.parquet"), landing, "s-b")
    streams.land_files_stream(spark, landing, out, ckpt)
    landed = spark.read.parquet(out).select(*BRONZE_COLUMNS)
    assert rows_of(landed, BRONZE_COLUMNS) == rows_of(src, BRONZE_COLUMNS)
