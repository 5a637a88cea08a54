"""Allow and block lists for URLs, matched through a trie of host labels and path segments."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MAX_ENTRIES = 1_000_000


class Entry(NamedTuple):
    """A list entry: ``verdict`` (allow or block) for a host with its subdomains, below a path."""

    verdict: str
    host: str
    path: str


class UrlTrie:
    """Entries by reversed host labels, then by whole path segments; a last partial segment is a tail."""

    def __init__(self, entries: Sequence[Entry]) -> None:
        self.root: dict = {}
        for entry in entries:
            node = self.root
            for label in reversed(entry.host.lower().split(".")):
                node = node.setdefault(label, {})
            *segments, tail = entry.path.split("/")
            node = node.setdefault(PATHS, {})
            for segment in segments:
                node = node.setdefault(segment, {})
            node.setdefault(TAILS, {})[tail] = entry

    def match(self, host: str, path: str) -> Entry | None:
        """The longest entry that fits: most characters of host and path, then the longer host."""
        best, node = None, self.root
        for label in reversed(host.split(".")):
            node = node.get(label)
            if node is None:
                break
            if PATHS in node:
                found = self._below(node[PATHS], path)
                if found and (best is None or len(found.host) + len(found.path) >= len(best.host) + len(best.path)):
                    best = found
        return best

    @staticmethod
    def _below(node: dict, path: str) -> Entry | None:
        best, start = None, 0
        while True:
            tails = [(len(tail), entry) for tail, entry in node.get(TAILS, {}).items() if path.startswith(tail, start)]
            if tails:
                best = max(tails, key=lambda x: x[0])[1]
            end = path.find("/", start)
            node = node.get(path[start:end]) if end >= 0 else None
            if node is None:
                return best
            start = end + 1


# Keys of the two special branches; None and a tuple cannot clash with labels or segments.
PATHS, TAILS = None, ()


def judge_urls(pages: DataFrame, entries: Sequence[Entry], page_id: str = "page_id", url: str = "url", default: str = "allow") -> DataFrame:
    """One row per page: page_id, host, path, rule (host and path of the winning entry), verdict.

    The host runs from the first ``://`` to the next ``/``, ``?``, ``#`` or the end, with A-Z
    lower-cased; the path from there to ``?``, ``#`` or the end. A NULL url, or one without
    ``://``, has both empty. Without a fitting entry the rule is NULL and ``default`` holds.
    Of repeated entries the last one counts. Every task gets the trie, so lists over
    ``MAX_ENTRIES`` entries are refused. Other columns of ``pages`` are ignored.
    """
    if len(entries) > MAX_ENTRIES:
        raise ValueError(f"{len(entries)} entries; at most {MAX_ENTRIES} fit in each task")
    trie = pages.sparkSession.sparkContext.broadcast(UrlTrie([Entry(*x) for x in entries]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [trie.value.match(h, p) for h, p in zip(batch["host"].to_pylist(), batch["path"].to_pylist(), strict=True)]
            rule = pa.array([x and x.host + x.path for x in found], pa.string())
            verdict = pa.array([x.verdict if x else default for x in found], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, rule, verdict], ["page_id", "host", "path", "rule", "verdict"])

    parts = (
        pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"))
        .select("page_id", F.expr("CASE WHEN instr(url, '://') > 0 THEN substring(url, instr(url, '://') + 3) ELSE '' END").alias("rest"))
        .select("page_id", F.regexp_extract("rest", r"(?s)^([^/?#]*)([^?#]*)", 1).alias("host"), F.regexp_extract("rest", r"(?s)^([^/?#]*)([^?#]*)", 2).alias("path"))
        .withColumn("host", F.translate("host", UPPER, LOWER))
    )
    return parts.mapInArrow(run, f"page_id {dict(parts.dtypes)['page_id']}, host string, path string, rule string, verdict string")
