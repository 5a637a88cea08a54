"""Builders of small bronze tables for tests."""

from __future__ import annotations

import datetime as dt

from corpus_refinery.schema import BRONZE_COLUMNS, BRONZE_SCHEMA

LONG = "lorem ipsum dolor " * 20  # 360 characters, long enough for the gate


def doc(**values):
    """One bronze row as a tuple in declared column order, with plausible defaults."""
    row = {
        "id": "d1",
        "text": LONG,
        "url": "https://a.example.org/p",
        "dump": "CRAWL-2024-10",
        "date": "2024-03-01T00:00:00Z",
        "file_path": "crawl/part-1.warc.gz",
        "language": "en",
        "language_score": 0.9,
        "token_count": 60,
        "score": 3.2,
        "int_score": 3,
        "shard": "s-a.parquet",
        "landed_at": dt.datetime(2026, 3, 1, 12, 0, 0),
    }
    row.update(values)
    return tuple(row[c] for c in BRONZE_COLUMNS)


def bronze(spark, rows):
    return spark.createDataFrame(rows, BRONZE_SCHEMA)


def sample_bronze(spark):
    """A mix of accepted, rejected, unknown-verdict, repeated and re-versioned rows over two shards."""
    t0 = dt.datetime(2026, 3, 1, 12, 0, 0)
    rows = [
        doc(id="a", shard="s-a.parquet", landed_at=t0),
        doc(id="a", shard="s-a.parquet", landed_at=t0),  # exact repeat
        doc(id="a", text=LONG + " v2", int_score=4, shard="s-b.parquet", landed_at=t0 + dt.timedelta(days=2)),
        doc(id="b", text="short", shard="s-a.parquet"),
        doc(id="c", int_score=None, shard="s-a.parquet"),
        doc(id=None, shard="s-b.parquet"),
        doc(id="d", text=None, shard="s-b.parquet"),
        doc(id="e", int_score=6, shard="s-b.parquet", url=None),
        doc(id="f", text="\t" + LONG + "\n", url="https://A.example.org:8080/x", shard="s-b.parquet", landed_at=t0 + dt.timedelta(days=1)),
        doc(id="g", url="https://a.example.org/q", int_score=1, shard="s-a.parquet", landed_at=t0 + dt.timedelta(hours=30)),
        doc(id="h", text="x" * 150, shard="s-b.parquet"),
    ]
    return bronze(spark, rows)
