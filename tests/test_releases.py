"""Frozen releases stay as they were, and histories built in any steps are the same."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from corpus_refinery.plans import jobs, releases
from corpus_refinery.sources.lake import Lake
from tests.helpers import LONG, bronze, doc

START = dt.datetime(2026, 3, 1, 12, 0, 0)


def test_a_release_outlives_changes_of_silver(spark, scratch):
    lake = Lake(spark, scratch)
    jobs.refine(lake, bronze(spark, [doc(id="a"), doc(id="a"), doc(id="b", shard="s-b.parquet"), doc(id="bad", text="short")]))
    frozen = releases.freeze_release(lake, "v1")
    assert {r["shard"]: r["documents"] for r in frozen.collect()} == {"s-a.parquet": 2, "s-b.parquet": 1}
    jobs.refine(lake, bronze(spark, [doc(id="c")]))
    lake = Lake(spark, scratch)
    assert sorted(r["id"] for r in releases.release_rows(lake, "v1").collect()) == ["a", "a", "b"]
    assert releases.manifest(releases.release_rows(lake, "v1")).exceptAll(releases.release_manifest(lake, "v1")).isEmpty()
    with pytest.raises(ValueError, match="exists"):
        releases.freeze_release(lake, "v1")
    for name in ("", "../v1", "a b"):
        with pytest.raises(ValueError, match="release name"):
            releases.freeze_release(lake, name)


def test_a_release_that_differs_from_its_manifest_is_not_shown(spark, scratch, monkeypatch):
    lake = Lake(spark, scratch)
    jobs.refine(lake, bronze(spark, [doc(id="a"), doc(id="b")]))
    true_manifest, calls = releases.manifest, []

    def losing_a_row(rows):
        calls.append(rows)
        return true_manifest(rows.filter("id <> 'b'") if len(calls) == 2 else rows)

    monkeypatch.setattr(releases, "manifest", losing_a_row)
    with pytest.raises(releases.ReleaseMismatchError, match="s-a.parquet"):
        releases.freeze_release(lake, "v1")
    with pytest.raises(KeyError):
        releases.release_rows(lake, "v1")
    monkeypatch.undo()
    assert releases.freeze_release(lake, "v1").count() == 1  # the name is still free


def expected_history(rows: list[dict]) -> list[tuple]:
    """Brute force: the least later landing time among the accepted versions of the same id."""
    accepted = {(r["id"], r["text"], r["landed_at"]) for r in rows if len(r["text"]) > 200}
    later = {(i, at): min((t for j, _, t in accepted if j == i and t and at and t > at), default=None) for i, _, at in accepted}
    return sorted(((i, text, at, later[i, at]) for i, text, at in accepted), key=str)


@pytest.mark.parametrize("steps", [1, 3])
def test_history_in_steps_matches_brute_force(spark, scratch, steps):
    draw = random.Random(5)
    offsets = [0, 1, 30, 59, 60, 61, 3600, 86400, 86401]  # seconds, inside and across minutes
    rows = [
        {"id": draw.choice("aaab"), "text": draw.choice([LONG, LONG + "new", "short"]), "landed_at": draw.choice([None, *[START + dt.timedelta(seconds=s) for s in offsets]])}
        for _ in range(60)
    ]
    lake = Lake(spark, scratch)
    for k in range(steps):
        releases.extend_history(lake, bronze(spark, [doc(**r) for r in rows[k::steps]]))
    assert releases.extend_history(lake, bronze(spark, [doc(**r) for r in rows[::2]])) == 0  # all known
    found = [(r["id"], r["text"], r["landed_at"], r["valid_to"]) for r in releases.version_history(lake).collect()]
    assert sorted(found, key=str) == expected_history(rows)


def test_the_corpus_of_a_past_date(spark, scratch):
    lake = Lake(spark, scratch)
    day = dt.timedelta(days=1)
    versions = [doc(id="a", landed_at=START), doc(id="a", text=LONG + "new", landed_at=START + 2 * day), doc(id="b", landed_at=START + day)]
    releases.extend_history(lake, bronze(spark, versions))

    def corpus(at):
        return sorted((r["id"], r["text"] == LONG) for r in releases.version_history(lake, at.replace(tzinfo=dt.timezone.utc)).collect())

    assert corpus(START - day) == []
    assert corpus(START + day) == [("a", True), ("b", True)]
    assert corpus(START + 2 * day) == [("a", False), ("b", True)]
