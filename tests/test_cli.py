"""The command line runs jobs and named queries in the current session."""

from __future__ import annotations

import json

from corpus_refinery.__main__ import main


def test_list(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "gold_domain_profile:" in out and "stream_refine_to_silver:" in out


def test_query_writes_parquet(spark, scratch, sf0001, capsys):
    assert main(["query", "score_histogram", "--tables", sf0001, "--out", f"{scratch}/hist"]) == 0
    assert json.loads(capsys.readouterr().out.strip().splitlines()[-1])["query"] == "score_histogram"
    assert spark.read.parquet(f"{scratch}/hist").count() == spark.read.parquet(f"{sf0001}/web_docs.parquet").groupBy("dump", "int_score").count().count()


def test_medallion_and_refine(spark, scratch, sf0001, capsys):
    assert main(["medallion", "--source", f"{sf0001}/web_docs.parquet", "--lake", f"{scratch}/lake"]) == 0
    summary = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert summary["accepted"] + summary["rejected"] == spark.read.parquet(f"{sf0001}/web_docs.parquet").count()
    assert main(["refine", "--bronze", f"{scratch}/lake/bronze", "--lake", f"{scratch}/lake2", "--run-id", "r1"]) == 0
    again = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert (again["accepted"], again["rejected"]) == (summary["accepted"], summary["rejected"])


def test_compaction_plan_command(spark, scratch, sf0001, capsys):
    assert main(["medallion", "--source", f"{sf0001}/web_docs.parquet", "--lake", f"{scratch}/lake"]) == 0
    assert main(["compaction-plan", "--lake", f"{scratch}/lake", "--out", f"{scratch}/plan"]) == 0
    plan = spark.read.parquet(f"{scratch}/plan")
    assert plan.columns == ["table_name", "partition_value", "files_before", "files_after", "total_bytes"]
