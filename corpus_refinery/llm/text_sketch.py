"""Fingerprints that tell how much of a document changed: invertible Bloom lookup sketches.

A text is cut at line breaks and, inside a paragraph, after every few words. Each passage has a
64-bit digest; the second occurrence of a passage has another digest than the first. A sketch adds
every digest to three of its cells, each with a count, a sum and a check sum. Subtracting another
version's sketch cancels what both share. Cells with one digest left give it away; taking it out
of its other cells uncovers more, until all differing digests are known. If a sketch is too small
for the difference this stops early, and both versions are sketched again with twice the cells.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpus_refinery.llm.batches import text_slices

PASSAGE = re.compile(rb"(?:\S++[^\S\n]*+){1,4}\n*+|\s++")
FINGERPRINT_CELLS = 24
LEAST_CELLS = 24


def _mix(x: np.ndarray, n: int) -> np.ndarray:
    """The ``n``-th 64-bit hash of a digest (multiply-xor, wrapping)."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15 + 2 * n)
    return x ^ (x >> np.uint64(29))


def passage_digests(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct digests of each text's passages, text after text, and the text that each belongs to."""
    passages = [PASSAGE.findall(x) for x in texts]
    owner = np.repeat(np.arange(len(texts)), [len(x) for x in passages])
    digests = np.frombuffer(b"".join([xxhash.xxh64_digest(x) for found in passages for x in found]), np.uint64)
    order = np.lexsort((digests, owner))
    owner, digests = owner[order], digests[order]
    fresh = np.ones(owner.size, bool)
    fresh[1:] = (owner[1:] != owner[:-1]) | (digests[1:] != digests[:-1])
    places = np.arange(owner.size)
    repeat = places - np.maximum.accumulate(np.where(fresh, places, 0))
    return _mix(digests + repeat.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93), 9), owner


def _cells(digests: np.ndarray, owner: np.ndarray, starts: np.ndarray, thirds: np.ndarray) -> np.ndarray:
    """The three cells of each digest, one in each third of its owner's sketch."""
    third = thirds[owner]
    return np.stack([starts[owner] + k * third + (_mix(digests, k) % third.astype(np.uint64)).astype(np.int64) for k in range(3)])


def sketch(digests: np.ndarray, owner: np.ndarray, thirds: np.ndarray) -> np.ndarray:
    """Sketches of all owners behind one another: rows of counts, sums and check sums."""
    table = np.zeros((3, 3 * int(thirds.sum())), np.uint64)
    for cells in _cells(digests, owner, 3 * (np.cumsum(thirds) - thirds), thirds):
        for row, value in zip(table, (np.uint64(1), digests, _mix(digests, 5)), strict=True):
            np.add.at(row, cells, value)
    return table


def peel(table: np.ndarray, thirds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Recover what subtracted sketches hold: digests, their owners, +1 or -1, and complete owners."""
    starts = 3 * (np.cumsum(thirds) - thirds)
    owner_of = np.repeat(np.arange(thirds.size), 3 * thirds)
    found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    look = np.arange(table.shape[1])
    while look.size:
        count, total, check = table[:, look]
        sign = np.where(count == 1, np.uint64(1), ~np.uint64(0))  # 1 or -1, wrapping
        pure = ((count == 1) | (count == ~np.uint64(0))) & (_mix(total * sign, 5) == check * sign)
        digests, owner, sign = (total * sign)[pure], owner_of[look[pure]], sign[pure]
        order = np.lexsort((digests, owner))  # a digest may be alone in several cells
        digests, owner, sign = digests[order], owner[order], sign[order]
        once = np.ones(order.size, bool)
        once[1:] = (digests[1:] != digests[:-1]) | (owner[1:] != owner[:-1])
        digests, owner, sign = digests[once], owner[once], sign[once]
        found.append((digests, owner, sign))
        cells = _cells(digests, owner, starts, thirds)
        for own in cells:
            for row, value in zip(table, (np.uint64(1), digests, _mix(digests, 5)), strict=True):
                np.subtract.at(row, own, value * sign)
        look = np.unique(cells)
    digests, owner, sign = (np.concatenate(x) for x in zip(*found, strict=True))
    complete = np.ones(thirds.size, bool)
    complete[owner_of[table.any(axis=0)]] = False
    return digests, owner, sign.astype(np.int64), complete


def differences(old: tuple[np.ndarray, np.ndarray], new: tuple[np.ndarray, np.ndarray], n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Digests that only one version of each of ``n`` texts has: digest, text, +1 (old) or -1 (new)."""
    sizes = np.bincount(old[1], minlength=n) + np.bincount(new[1], minlength=n)
    thirds = np.maximum(LEAST_CELLS, sizes // 3) // 3
    left, results = np.arange(n), []
    while left.size:
        number = np.full(n, -1)
        number[left] = np.arange(left.size)
        tables = []
        for digests, owner in (old, new):
            mine = number[owner] >= 0
            tables.append(sketch(digests[mine], number[owner[mine]], thirds[left]))
        digests, owner, sign, complete = peel(tables[0] - tables[1], thirds[left])
        good = complete[owner]
        results.append((digests[good], left[owner[good]], sign[good]))
        left = left[~complete]
        thirds[left] *= 2
    return tuple(np.concatenate(x) for x in zip(*results, strict=True)) if results else (np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))


def fingerprints(digests: tuple[np.ndarray, np.ndarray], n: int) -> list[str]:
    """A sketch of ``FINGERPRINT_CELLS`` cells of each text, as base64 text; equal texts have equal ones."""
    table = sketch(*digests, np.full(n, FINGERPRINT_CELLS // 3)).reshape(3, n, FINGERPRINT_CELLS)
    return [base64.b64encode(table[:, k].astype("<u8").tobytes()).decode() for k in range(n)]


def compare_fingerprints(old: str, new: str) -> tuple[list[int], list[int]] | None:
    """Digests of the passages that only the old and only the new text has, from stored fingerprints alone.

    None when they differ in more passages than fingerprints can tell (up to about
    ``FINGERPRINT_CELLS`` / 2 are safe); then the texts themselves have to be compared.
    """
    tables = [np.frombuffer(base64.b64decode(x), "<u8").reshape(3, -1).astype(np.uint64) for x in (old, new)]
    digests, _, sign, complete = peel(tables[0] - tables[1], np.array([FINGERPRINT_CELLS // 3]))
    return tuple(np.sort(digests[sign == k].view(np.int64)).tolist() for k in (1, -1)) if complete[0] else None


def compare_versions(docs: DataFrame, versions: Sequence[str], doc_id: str = "doc_id", text: str = "text", digests: bool = True) -> DataFrame:
    """Fingerprint each row's ``text`` and compare it with the other texts named in ``versions``.

    Returns doc_id, fingerprint, and for each version v: v_fingerprint, v_likeness (the share of
    both texts' passages that they have in common, 1 for two empty texts) and, with ``digests``,
    v_removed and v_added, the digests of the passages that only one of them has. NULL texts count
    as empty. Repeated rows are compared each; other columns are ignored.
    """
    names = ["text", *[f"v{k}" for k in range(len(versions))]]
    ready = docs.select(F.col(doc_id).alias("doc_id"), *[F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in zip([text, *versions], names, strict=True)])
    schema = f"doc_id {dict(ready.dtypes)['doc_id']}, fingerprint string"
    for v in versions:
        schema += f", `{v}_fingerprint` string, `{v}_likeness` double" + f", `{v}_removed` array<bigint>, `{v}_added` array<bigint>" * digests

    def lists(values: np.ndarray, owner: np.ndarray, n: int) -> pa.Array:
        order = np.lexsort((values, owner))
        ends = np.cumsum(np.bincount(owner, minlength=n))
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(values[order].view(np.int64)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, "text", 2 << 20):
            n, own = rows.num_rows, passage_digests(texts)
            columns = [rows["doc_id"], pa.array(fingerprints(own, n))]
            for name in names[1:]:
                other = passage_digests(rows[name].cast(pa.binary()).to_pylist())
                changed, owner, sign = differences(own, other, n)
                total = np.bincount(own[1], minlength=n) + np.bincount(other[1], minlength=n)
                columns += [pa.array(fingerprints(other, n)), pa.array(1 - np.bincount(owner, minlength=n) / np.maximum(total, 1))]
                if digests:
                    columns += [lists(changed[sign == k], owner[sign == k], n) for k in (1, -1)]
            yield pa.RecordBatch.from_arrays(columns, fields)

    fields = ready.sparkSession.createDataFrame([], schema).columns
    return ready.mapInArrow(run, schema)
